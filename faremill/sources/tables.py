"""Parquet tables with atomic writes backed by a commit log.

Each write goes to a new ``commit=<n>`` folder and becomes visible once it is recorded in ``_log``. A commit can
carry labels, such as its source file or batch, which let a restarted job skip completed work. Data is never
overwritten or deleted, so a DataFrame remains a valid snapshot after later commits. Concurrency is optimistic: if
two writes overlap, the one that finishes later fails with ``ConcurrentWriteError`` and is not committed.
"""

import json
import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager, suppress
from dataclasses import asdict, dataclass, field
from itertools import count

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from faremill.sources.files import Folder

COMPRESSION = "zstd"
COMMIT = "commit"
WITHDRAWN = "withdrawn"
MAX_VERSIONS = 100
# A row version can take a few bytes on disk but a hundred during a sort, so tasks are sized by row count.
VERSIONS_PER_TASK = 2**18


class ConcurrentWriteError(RuntimeError):
    """Raised when another writer commits to the table first. The job is safe to retry."""


@dataclass
class Commit:
    """The log entry for one write. ``notes`` holds small metadata, such as model settings."""

    number: int
    replaces: bool
    labels: list[str]
    schema: dict | None = None
    partitions: list[str] = field(default_factory=list)
    notes: dict = field(default_factory=dict)


class Table:
    """A table that supports append and replace, optionally partitioned by one column."""

    def __init__(self, spark: SparkSession, path: str, partition_by: str | None = None):
        self.spark = spark
        self.folder = Folder(spark, path)
        self.partition_by = partition_by
        self._log = Folder(spark, self.folder.path_of("_log"))
        self._entries: dict[str, Commit] = {}

    def commits(self) -> list[Commit]:
        """Return the commits in the current snapshot, oldest first."""
        active_commits = []
        for name in reversed(self._log.names()):
            if not name.endswith(".json"):
                continue
            if name not in self._entries:
                self._entries[name] = Commit(**json.loads(self._log.read_bytes(name)))
            active_commits.append(self._entries[name])
            if active_commits[-1].replaces:
                break
        return active_commits[::-1]

    def latest(self) -> Commit:
        """Return the latest commit."""
        return self._required_commits()[-1]

    def labels(self) -> set[str]:
        """Return the labels of all commits in the current snapshot."""
        return {label for commit in self.commits() for label in commit.labels}

    def read(self) -> DataFrame:
        """Return the current snapshot of the table."""
        return self.read_with_commits().drop(COMMIT)

    def read_with_commits(self) -> DataFrame:
        """Return the stored rows, each with the number of the commit that wrote it."""
        commits = self._required_commits()
        schema = StructType.fromJson(commits[-1].schema).add(COMMIT, "integer")
        commit_paths = [
            self.folder.pattern_of(f"{COMMIT}={commit.number}") for commit in commits
        ]
        reader = self.spark.read.schema(schema).option("basePath", self.folder.path)
        return reader.parquet(*commit_paths).to(schema)

    def create(self, schema: StructType) -> None:
        """Create an empty table if it does not exist."""
        if not self.commits():
            with self.transaction() as commit:
                commit.schema = schema.toNullable().jsonValue()

    def append(self, df: DataFrame, labels: Iterable[str] = ()) -> None:
        """Append rows, creating the table if needed."""
        with self.transaction(labels) as commit:
            self.write(commit, df)

    def replace(self, df: DataFrame, labels: Iterable[str] = ()) -> None:
        """Replace the table's contents with ``df``."""
        with self.transaction(labels, replaces=True) as commit:
            self.write(commit, df)

    def compact(self) -> None:
        """Compact the current commits into one, preserving their labels."""
        self.rewrite(self.read)

    def rewrite(
        self, build_df: Callable[[], DataFrame], labels: Iterable[str] = ()
    ) -> None:
        """Replace the table with rows derived from it, preserving its labels. Fail if another write commits first."""
        with self.transaction(replaces=True) as commit:
            commit.labels = sorted({*self.labels(), *labels})
            self.write(commit, build_df())

    @contextmanager
    def transaction(
        self, labels: Iterable[str] = (), replaces: bool = False
    ) -> Iterator[Commit]:
        """Reserve a commit and record it in the log only if the block exits without an error."""
        log_versions = (
            int(name.removesuffix(".json"))
            for name in self._log.names()
            if name.endswith(".json")
        )
        next_entry = f"{max(log_versions, default=0) + 1:010d}.json"
        commit = Commit(self._claim_number(), replaces, sorted(labels))
        self.folder.make_folder(f"{COMMIT}={commit.number}")
        yield commit
        try:
            self._log.write_bytes(next_entry, json.dumps(asdict(commit)).encode())
        except FileExistsError as exc:
            raise ConcurrentWriteError(
                f"{self.folder.path} was written to meanwhile"
            ) from exc

    def write(self, commit: Commit, df: DataFrame) -> None:
        """Write the data files for an open transaction."""
        commit.schema = df.schema.toNullable().jsonValue()
        path = self.path_of(commit)
        if self.partition_by is None:
            df.write.parquet(path, "append", compression=COMPRESSION)
        else:
            # Rebalancing writes one file per small partition and splits large partitions across tasks.
            df.hint("rebalance", self.partition_by).write.parquet(
                path, "append", self.partition_by, COMPRESSION
            )
            commit.partitions = _list_partition_values(
                Folder(self.spark, path), self.partition_by
            )

    def path_of(self, commit: Commit) -> str:
        """Return the path of a commit's data folder."""
        return self.folder.path_of(f"{COMMIT}={commit.number}")

    def _claim_number(self) -> int:
        """Reserve a commit number by creating its marker file in ``_claims``, which only one writer can do."""
        claims = Folder(self.spark, self.folder.path_of("_claims"))
        for number in count(
            max(map(int, _list_partition_values(self.folder, COMMIT)), default=0) + 1
        ):
            with suppress(FileExistsError):
                claims.write_bytes(str(number), b"")
                return number

    def _required_commits(self) -> list[Commit]:
        commits = self.commits()
        if not commits:
            raise FileNotFoundError(f"no table has been saved at {self.folder.path}")
        return commits


class KeyedTable:
    """A merge-on-read table with one row per key.

    An upsert writes only the changed rows, and readers select the latest version of each key. Late-arriving trips
    update a few rows in nearly every month, so overwriting monthly partitions would rewrite the whole table.
    An upsert triggers compaction once the number of commits exceeds ``MAX_VERSIONS``.
    """

    def __init__(self, versions: Table, key: Sequence[str]):
        self.versions = versions
        self.key = list(key)

    def labels(self) -> set[str]:
        """Return the labels of all committed upserts."""
        return self.versions.labels()

    def create(self, like: DataFrame) -> None:
        """Create an empty table with the schema of ``like`` if it does not exist."""
        self.versions.create(_ensure_tombstone_column(like).schema)

    def upsert(self, df: DataFrame, labels: Iterable[str] = ()) -> None:
        """Insert or update rows by key. Delete keys whose optional ``withdrawn`` tombstone column is true."""
        self.versions.append(_ensure_tombstone_column(df), labels)
        if len(self.versions.commits()) > MAX_VERSIONS:
            self.compact()

    def read(self) -> DataFrame:
        """Return the current row for each key. Row versions are counted first to limit the sort size per task."""
        df = self.versions.read_with_commits()
        if len(self.versions.commits()) > 1:
            num_tasks = max(
                df.sparkSession.sparkContext.defaultParallelism,
                math.ceil(df.count() / VERSIONS_PER_TASK),
            )
            # Without an explicit repartition, Spark would also sort each scan task's input before the shuffle.
            # Partition by the key's hash; partitioning by a floating-point key itself would shuffle twice.
            df = df.withColumn("_hash", F.xxhash64(*self.key)).repartition(
                num_tasks, "_hash"
            )
            newest_first = Window.partitionBy("_hash", *self.key).orderBy(
                F.desc(COMMIT)
            )
            df = df.withColumn("_age", F.row_number().over(newest_first)).where(
                "_age = 1"
            )
        return df.where(~F.col(WITHDRAWN)).drop("_hash", "_age", COMMIT, WITHDRAWN)

    def compact(self) -> None:
        """Compact all versions into one commit, which can be read without a shuffle."""
        self.versions.rewrite(lambda: _ensure_tombstone_column(self.read()))


class Workspace(Folder):
    """A folder of named tables."""

    def table(self, name: str, partition_by: str | None = None) -> Table:
        """Return the table with this name, whether or not it exists yet."""
        return Table(self.spark, self.path_of(name), partition_by)

    def table_names(self) -> list[str]:
        """Return the names of the tables with at least one commit."""
        return [name for name in self.names() if self.table(name).commits()]


def _list_partition_values(folder: Folder, column: str) -> list[str]:
    return [
        name.removeprefix(f"{column}=")
        for name in folder.names()
        if name.startswith(f"{column}=")
    ]


def _ensure_tombstone_column(df: DataFrame) -> DataFrame:
    return df if WITHDRAWN in df.columns else df.withColumn(WITHDRAWN, F.lit(False))
