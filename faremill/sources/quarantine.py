"""Quarantine for rejected export lines, including trips that can be replayed once their taxi has a code."""

import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faremill.operators.joins import broadcast_if_small
from faremill.schema import TAXI
from faremill.session import literal_table
from faremill.sources.dictionary import RAW_ID
from faremill.sources.exports import FILE, REJECT_COLUMNS, WAITING
from faremill.sources.tables import COMMIT, Table

REPLAY_PREFIX = "replay/"


class Quarantine:
    """The rejected lines from each file's latest load.

    The quarantine is always written before the ``trips`` table, whose commit labels are the source of truth: a
    file's lines become replayable once the file is committed, and leave the quarantine once their replay is
    committed. A failure between the two writes therefore neither loses nor duplicates a trip.
    """

    def __init__(self, table: Table, trips: Table):
        self.table, self._trips = table, trips

    def add(self, rejects: DataFrame, file_names: Iterable[str]) -> None:
        """Save the rejected lines of the given files, superseding those from earlier load attempts."""
        replay_defaults = {
            "replay": F.lit(None).cast("string"),
            "codes": F.lit(None).cast("array<long>"),
        }
        self.table.append(rejects.withColumns(replay_defaults), file_names)

    def read(self) -> DataFrame:
        """Return the lines still in quarantine, with file name, line number and rejection reason."""
        return self._current().select(*REJECT_COLUMNS)

    def waiting_ids(self) -> DataFrame:
        """Return the distinct ``raw_id`` values of trips quarantined for a missing taxi code."""
        if not self.table.commits():
            return literal_table(self.table.spark, [], f"{RAW_ID} string")
        return self._current().select(f"{WAITING}.{RAW_ID}").dropna().distinct()

    def release(self, codes: DataFrame) -> tuple[str, DataFrame] | None:
        """Mark lines whose taxi now has a code for replay. Return the replay label and trips to store, if any."""
        if not self.table.commits():
            return None
        code_lookup = broadcast_if_small(
            codes.groupBy(RAW_ID).agg(F.collect_list(TAXI).alias("codes"))
        )
        label = f"{REPLAY_PREFIX}{uuid.uuid4().hex}"

        def mark_for_replay() -> DataFrame:
            uncommitted_files = self.table.labels() - self._trips.labels()
            lines = (
                self._current()
                .drop("replay", "codes")
                .withColumn(RAW_ID, F.col(WAITING)[RAW_ID])
            )
            eligible = F.col(RAW_ID).isNotNull() & ~F.col(FILE).isin(
                list(uncommitted_files)
            )
            joined = (
                lines.where(eligible)
                .join(code_lookup, RAW_ID, "left")
                .unionByName(lines.where(~eligible), True)
            )
            return joined.select(
                *REJECT_COLUMNS,
                WAITING,
                F.when(F.isnotnull("codes"), label).alias("replay"),
                "codes",
            )

        if mark_for_replay().where(F.col("replay") == label).isEmpty():
            return None
        self.table.rewrite(mark_for_replay)
        released = self.table.read().where(F.col("replay") == label)
        return label, released.select(F.explode("codes").alias(TAXI), f"{WAITING}.*")

    def _current(self) -> DataFrame:
        attempts = [
            (name, commit.number)
            for commit in self.table.commits()
            for name in commit.labels
        ]
        superseded = set(attempts) - dict(attempts).items()
        superseded_df = literal_table(
            self.table.spark, superseded, f"{FILE} string, {COMMIT} int"
        )
        is_replayed = F.col("replay").isin(
            [label for label in self._trips.labels() if label.startswith(REPLAY_PREFIX)]
        )
        lines = (
            self.table.read_with_commits()
            .join(superseded_df, [FILE, COMMIT], "left_anti")
            .drop(COMMIT)
        )
        return lines.where(~is_replayed.eqNullSafe(True))
