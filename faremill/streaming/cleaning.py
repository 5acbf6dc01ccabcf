"""Streaming jobs that apply the cleaning rules to incoming batches of trips."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from faremill.operators.cleaning import KEPT, VERDICT, CleaningRules, screen_arrivals
from faremill.operators.fares import FARE_MODEL_COLUMNS
from faremill.operators.fences import Fences, fit_fences
from faremill.operators.joins import broadcast_if_small
from faremill.schema import BATCH_DATE, BATCH_SCHEMA, TRIP_COLUMNS
from faremill.sources.tables import WITHDRAWN, KeyedTable, Workspace
from faremill.streaming.inbox import Inbox


class OutlierFilter:
    """Routes incoming trips to the ``kept`` or ``refused`` table, with their flags and validation result.

    The outlier bounds are fitted once on the stored trips and saved, so results do not depend on arrival time
    or restarts.
    """

    def __init__(
        self,
        workspace: Workspace,
        stored_trips: DataFrame,
        rules: CleaningRules = CleaningRules(),
    ):
        self.spark = workspace.spark
        self.stored = stored_trips
        self.rules = rules
        self.fences = workspace.table("screening_fences")
        self.kept = workspace.table("kept_trips")
        self.refused = workspace.table("refused_trips")

    def start(self, inbox: Inbox) -> StreamingQuery:
        """Start or resume the streaming query over an inbox of batches."""
        if not self.fences.commits():
            self.fences.replace(fit_fences(self.stored, spread=self.rules.spread).table)
        fences = Fences(broadcast_if_small(self.fences.read()))
        validated = screen_arrivals(
            inbox.trips(self.spark, BATCH_SCHEMA), fences, self.rules
        ).drop(*FARE_MODEL_COLUMNS)
        sinks = (
            (self.kept, F.col(VERDICT) == KEPT),
            (self.refused, F.col(VERDICT) != KEPT),
        )
        for table, _ in sinks:
            table.create(validated.schema)

        def route_batch(trips: DataFrame, label: str) -> None:
            trips.persist()
            try:
                for table, predicate in sinks:
                    if label not in table.labels():
                        table.append(trips.where(predicate), [label])
            finally:
                trips.unpersist()

        return inbox.start(validated, self.kept, route_batch)


class NonDuplicatedTrips:
    """Maintains the trips seen exactly once so far. A trip is permanently removed when a duplicate arrives.

    Duplicates can arrive arbitrarily late, so the streaming state holds a count for every distinct trip.
    """

    def __init__(self, workspace: Workspace):
        self.spark = workspace.spark
        self.table = KeyedTable(workspace.table("unrepeated_trips"), TRIP_COLUMNS)

    def start(self, inbox: Inbox) -> StreamingQuery:
        """Start or resume the streaming query over an inbox of batches."""
        grouped = inbox.trips(self.spark, BATCH_SCHEMA).groupBy(*TRIP_COLUMNS)
        updates = grouped.agg(
            F.min(BATCH_DATE).alias(BATCH_DATE), (F.count("*") > 1).alias(WITHDRAWN)
        )
        return inbox.start_upserts(updates, self.table)
