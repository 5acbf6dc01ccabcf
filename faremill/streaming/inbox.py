"""Shared streaming utilities: a file source and sinks that apply each micro-batch exactly once."""

import threading
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, StreamingQuery
from pyspark.sql.types import StructType

from faremill.session import set_default_partition_sizes
from faremill.sources.tables import KeyedTable, Table

# Late-arriving trips are never dropped, so streaming state never expires and must be able to exceed the heap.
STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

_settings_lock = threading.Lock()


@dataclass(frozen=True)
class Inbox:
    """A landing directory that files are moved into once fully written.

    Jobs poll for new files every ``interval``, such as '1 minute'. Without an interval, they process the
    available files and then stop, which suits scheduled runs.
    """

    path: str
    interval: str | None = None
    files_per_batch: int = 1000

    def reader(self, spark: SparkSession) -> DataStreamReader:
        """Return a stream reader that limits files per trigger and partition size, and accepts files of any age."""
        set_default_partition_sizes(spark)
        return spark.readStream.options(
            maxFilesPerTrigger=self.files_per_batch, maxFileAge="36500d"
        )

    def trips(self, spark: SparkSession, schema: StructType) -> DataFrame:
        """Read the Parquet files in the directory and its subdirectories as a stream."""
        return (
            self.reader(spark)
            .schema(schema)
            .parquet(self.path, recursiveFileLookup=True)
        )

    def start(
        self,
        stream_df: DataFrame,
        sink: Table,
        write_batch: Callable[[DataFrame, str], None],
    ) -> StreamingQuery:
        """Pass each micro-batch of new or updated rows to ``write_batch``, with a label that is stable across restarts.

        The checkpoint is stored in the ``sink`` table's directory, so offsets and state stay with the data.
        """
        trigger = (
            {"availableNow": True}
            if self.interval is None
            else {"processingTime": self.interval}
        )
        writer = (
            stream_df.writeStream.outputMode("update")
            .option("checkpointLocation", sink.folder.path_of("_stream"))
            .foreachBatch(
                lambda batch_df, batch_id: write_batch(
                    batch_df, f"micro-batch/{batch_id}"
                )
            )
            .trigger(**trigger)
        )
        with _state_store_defaults(stream_df.sparkSession):
            return writer.start()

    def start_upserts(
        self,
        stream_df: DataFrame,
        table: KeyedTable,
        transform: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> StreamingQuery:
        """Apply ``transform`` to each micro-batch and upsert the result exactly once."""
        table.create(like=transform(stream_df))

        def upsert_batch(batch_df: DataFrame, label: str) -> None:
            if label in table.labels():
                # This batch was committed before a restart, but must still be consumed to advance the streaming state.
                batch_df.write.format("noop").mode("append").save()
            else:
                table.upsert(transform(batch_df), [label])

        return self.start(stream_df, table.versions, upsert_batch)


@contextmanager
def _state_store_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for unset state store configs. A streaming query copies them when it starts."""
    with _settings_lock:
        unset_keys = [
            key for key in STATE_STORE_CONF if spark.conf.get(key, None) is None
        ]
        for key in unset_keys:
            spark.conf.set(key, STATE_STORE_CONF[key])
        try:
            yield
        finally:
            for key in unset_keys:
                spark.conf.unset(key)
