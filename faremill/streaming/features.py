"""Monthly features and forecasts, updated incrementally as trips arrive.

Trips can arrive months late and must still be included, so there is no watermark. The state holds one small entry
per taxi and month, and each micro-batch is partially aggregated before the shuffle to the state store.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from faremill.functions.logic import sum_or_zero
from faremill.functions.periods import periods_of_year
from faremill.models.autoregression import WINDOW_COLUMN, forecast_lag1
from faremill.operators.panel import (
    PERIOD,
    period_breaks,
    period_revenue,
    with_month_start,
    with_period,
)
from faremill.schema import BATCH_SCHEMA, TAXI, TOTAL, TRIP_SCHEMA
from faremill.sources.tables import KeyedTable, Workspace
from faremill.streaming.inbox import Inbox

_MONTHLY_KEY = (TAXI, "month_start")


class MonthlyRevenue:
    """Maintains ``trip_count`` and ``total_sum`` per taxi and month."""

    def __init__(self, workspace: Workspace):
        self.spark = workspace.spark
        self.table = KeyedTable(workspace.table("monthly_revenue"), _MONTHLY_KEY)

    def start(self, inbox: Inbox) -> StreamingQuery:
        """Start or resume the streaming query over an inbox of trips."""
        revenue = period_revenue(inbox.trips(self.spark, TRIP_SCHEMA))
        return inbox.start_upserts(with_month_start(revenue), self.table)


class MonthlyBreaks:
    """Maintains active hours and breaks per taxi and month. A late-arriving trip splits the gap it falls in."""

    def __init__(self, workspace: Workspace):
        self.spark = workspace.spark
        self.table = KeyedTable(workspace.table("monthly_breaks"), _MONTHLY_KEY)

    def start(self, inbox: Inbox) -> StreamingQuery:
        """Start or resume the streaming query over an inbox of trips."""
        breaks = period_breaks(inbox.trips(self.spark, TRIP_SCHEMA))
        return inbox.start_upserts(with_month_start(breaks), self.table)


class NextMonthForecast:
    """Maintains each taxi's lag-1 revenue forecast for a target month, based on the preceding twelve months."""

    def __init__(self, workspace: Workspace, history: DataFrame, month: date):
        self.spark = workspace.spark
        self.history = history
        self.table = KeyedTable(workspace.table(f"forecast_{month:%Y_%m}"), [TAXI])
        self._earlier = workspace.table(f"forecast_{month:%Y_%m}_history")
        target_period = periods_of_year(month.year, "month")[month.month - 1]
        self._months = range(target_period - 12, target_period)

    def start(self, inbox: Inbox) -> StreamingQuery:
        """Start or resume the streaming query over an inbox of batches. History is aggregated only on the first run."""
        if not self._earlier.commits():
            self._earlier.replace(self._windows(self.history))
        if not self.table.versions.commits():
            self.table.upsert(_forecast_windows(self._earlier.read()))
        historical_windows = self._earlier.read().withColumnRenamed(
            WINDOW_COLUMN, "_earlier"
        )

        def forecast_batch(updates: DataFrame) -> DataFrame:
            combined = F.coalesce(
                F.zip_with(WINDOW_COLUMN, "_earlier", lambda new, old: new + old),
                WINDOW_COLUMN,
            )
            return _forecast_windows(
                updates.join(historical_windows, TAXI, "left").withColumn(
                    WINDOW_COLUMN, combined
                )
            )

        return inbox.start_upserts(
            self._windows(inbox.trips(self.spark, BATCH_SCHEMA)),
            self.table,
            forecast_batch,
        )

    def _windows(self, trips: DataFrame) -> DataFrame:
        monthly_totals = (
            sum_or_zero(F.when(F.col(PERIOD) == month, F.col(TOTAL)))
            for month in self._months
        )
        trips_in_window = with_period(trips).where(
            F.col(PERIOD).between(self._months[0], self._months[-1])
        )
        return trips_in_window.groupBy(TAXI).agg(
            F.array(*monthly_totals).alias(WINDOW_COLUMN)
        )


def _forecast_windows(windows: DataFrame) -> DataFrame:
    return forecast_lag1(windows).select(TAXI, WINDOW_COLUMN, "forecast")
