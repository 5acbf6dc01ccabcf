"""The append-only store of typed trips, partitioned by start month."""

from collections.abc import Iterable
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from faremill.schema import START, TRIP_COLUMNS, TRIP_SCHEMA
from faremill.sources.quarantine import REPLAY_PREFIX, Quarantine
from faremill.sources.tables import COMMIT, ConcurrentWriteError, Workspace

START_MONTH = "start_month"


class TripStore:
    """The trips stored at a path, together with the quarantine of rejected export lines."""

    def __init__(self, spark: SparkSession, path: str):
        workspace = Workspace(spark, path)
        self.spark = spark
        self.trips = workspace.table("trips", partition_by=START_MONTH)
        self.quarantine = Quarantine(workspace.table("quarantine"), self.trips)
        self.dictionaries = workspace.table("dictionaries")
        self.merged = workspace.table("merged")

    def create(self) -> None:
        """Create an empty, readable store if it does not exist."""
        self.trips.create(StructType([*TRIP_SCHEMA]).add(START_MONTH, "integer"))

    def append(self, trips: DataFrame, labels: Iterable[str] = ()) -> None:
        """Append trips without deduplicating, creating the store if needed. Fail if a label is already committed."""
        with self.trips.transaction(labels) as commit:
            if duplicate_labels := self.trips.labels().intersection(commit.labels):
                raise ConcurrentWriteError(
                    f"{min(duplicate_labels)} was stored meanwhile"
                )
            self.trips.write(commit, _with_month(trips))

    def replay(self, codes: DataFrame) -> bool:
        """Store, exactly once, the quarantined trips whose taxi is in ``codes``. Return whether there were any."""
        initial_commits = self.trips.commits()
        if (released := self.quarantine.release(codes)) is None:
            return False
        label, trips = released
        with self.trips.transaction([label]) as commit:
            if self.trips.commits() != initial_commits:
                raise ConcurrentWriteError("trips were stored during the replay")
            self.trips.write(commit, _with_month(trips))
        return True

    def read(self) -> DataFrame:
        """Return all trips."""
        return self.scan().drop(START_MONTH)

    def read_with_recovered(self) -> DataFrame:
        """Return all trips, with a ``recovered`` flag marking those replayed since the last compaction."""
        appends = (commit for commit in self.trips.commits() if not commit.replaces)
        replays = [
            commit.number
            for commit in appends
            if any(label.startswith(REPLAY_PREFIX) for label in commit.labels)
        ]
        return self.trips.read_with_commits().select(
            *TRIP_COLUMNS, F.col(COMMIT).isin(replays).alias("recovered")
        )

    def scan(self) -> DataFrame:
        """Return all trips with their partition column, which enables partition pruning in ``slice_trips``."""
        return self.trips.read()

    def year_versions(self) -> dict[int, str]:
        """Return a version token per year that changes whenever trips are written for that year."""
        return {
            int(month) // 100: self.trips.path_of(commit)
            for commit in self.trips.commits()
            for month in commit.partitions
        }

    def months_of(self, trips: DataFrame) -> DataFrame:
        """Return the stored trips from only the start-month partitions that occur in ``trips``."""
        months = [
            month for (month,) in trips.select(start_month()).distinct().collect()
        ]
        return self.scan().where(F.col(START_MONTH).isin(months)).drop(START_MONTH)


def start_month() -> Column:
    """Return a trip's partition value: its start month, such as 201503, or 0 if the start time is null."""
    return F.coalesce(F.year(START) * 100 + F.month(START), F.lit(0))


def slice_trips(
    trips: DataFrame,
    start: date | str | None = None,
    end: date | str | None = None,
    year: int | None = None,
    whole_last_day: bool = False,
) -> DataFrame:
    """Return the trips that start between two dates, formatted like ``20150131`` or ``2015-01-31``.

    Both bounds are inclusive and refer to midnight, so only the first instant of the end date is included unless
    ``whole_last_day`` is set. Omitting a bound leaves that side unbounded. ``year`` overrides both with 1 January
    and 31 December. If ``trips`` comes from ``TripStore.scan``, partitions outside the range are pruned.
    """
    if year is not None:
        start, end = date(year, 1, 1), date(year, 12, 31)
    first_day, last_day = (
        date.fromisoformat(day) if isinstance(day, str) else day for day in (start, end)
    )
    if START_MONTH in trips.columns:
        month_bounds = (
            day.year * 100 + day.month
            for day in (first_day or date.min, last_day or date.max)
        )
        trips = trips.where(F.col(START_MONTH).between(*month_bounds)).drop(START_MONTH)
    return trips.where(starts_between(first_day, last_day, whole_last_day))


def starts_between(
    start: date | None, end: date | None, whole_last_day: bool = False
) -> Column:
    """Return the start-time predicate used by ``slice_trips``."""
    trip_start = F.col(START)
    in_range = trip_start.isNotNull()
    if start is not None:
        in_range &= trip_start >= _midnight(start)
    if end is not None:
        in_range &= (
            trip_start < _midnight(end + timedelta(days=1))
            if whole_last_day
            else trip_start <= _midnight(end)
        )
    return in_range


def _midnight(day: date) -> Column:
    return F.lit(day.isoformat()).cast("timestamp_ntz")


def _with_month(trips: DataFrame) -> DataFrame:
    return trips.select(*TRIP_COLUMNS, start_month().alias(START_MONTH))
