"""Spark session configuration and the shared directory for intermediate results."""

import re
import threading
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Keep partitions small: a trip row takes over 10x its on-disk size during an aggregation or sort.
PARTITION_SIZE_CONF = {
    "spark.sql.files.maxPartitionBytes": "32m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
}
DEFAULT_SPARK_CONF = {
    **PARTITION_SIZE_CONF,
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Jobs run the same plans for every year and batch. Caching the generated code keeps it JIT-compiled.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Split skewed join partitions even if that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}
# When enabled, each action deletes its shuffle files on completion, which suits plans that run only once.
SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
INITIAL_PARTITIONS_KEY = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
MAX_CONCURRENT_JOBS = 16

_folder_lock = threading.Lock()


def build_session(overrides: Mapping[str, str] | None = None) -> SparkSession:
    """Return a session with the recommended settings; master and resources are left to ``spark-submit``."""
    return (
        SparkSession.builder.appName("faremill")
        .config(map={**DEFAULT_SPARK_CONF, **(overrides or {})})
        .getOrCreate()
    )


def set_default_partition_sizes(spark: SparkSession) -> None:
    """Apply ``PARTITION_SIZE_CONF`` defaults where unset, so that task size stays bounded as the data grows."""
    for name, size in PARTITION_SIZE_CONF.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, size)


def scale_shuffle_partitions(df: DataFrame) -> DataFrame:
    """Raise the session's initial shuffle partition count to at least the scan partition count and return ``df``.

    Adaptive query execution coalesces small partitions, but never splits those of an aggregation or a window.
    """
    conf = df.sparkSession.conf
    scan_partitions = df.rdd.getNumPartitions()
    if scan_partitions > int(
        conf.get(INITIAL_PARTITIONS_KEY, None)
        or conf.get("spark.sql.shuffle.partitions")
    ):
        conf.set(INITIAL_PARTITIONS_KEY, scan_partitions)
    return df


@contextmanager
def setting(spark: SparkSession, name: str, value: str | int | bool) -> Iterator[None]:
    """Temporarily override a session config value, restoring it on exit."""
    previous_value = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, previous_value)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder named by ``spark.checkpoint.dir``, which every executor can reach.

    Where it is unset, a folder in the warehouse is used, unless that lies on the local disk of a cluster.
    """
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    sc = spark.sparkContext
    with _folder_lock:
        if sc.getCheckpointDir() is None:
            warehouse_dir = spark.conf.get("spark.sql.warehouse.dir", None) or ""
            if not (
                configured_dir
                or sc.master.startswith("local")
                or re.match(r"(?!file:)\w+:", warehouse_dir)
            ):
                raise RuntimeError(
                    "set spark.checkpoint.dir to a folder that all executors share"
                )
            sc.setCheckpointDir(configured_dir or f"{warehouse_dir}/_scratch")
    return configured_dir or sc.getCheckpointDir()


def make_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory."""
    return f"{get_shared_folder(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared directory so that the result survives executor loss."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def materialize_and_free_shuffles(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` and delete its shuffle files without waiting for garbage collection."""
    checkpointed = materialize(df)
    df.rdd.cleanShuffleDependencies(blocking=True)
    return checkpointed


def spread(df: DataFrame, key: str) -> DataFrame:
    """Repartition by ``key`` across all cores, for compute-heavy work whose input size understates its cost."""
    spark = df.sparkSession
    num_partitions = max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )
    return df.repartition(num_partitions, key)


def literal_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from a small list of rows, with exact size statistics for the optimizer."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def run_concurrently[T](
    spark: SparkSession, jobs: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent Spark jobs concurrently in the caller's job group and return their results."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
        return [future.result() for future in futures]
