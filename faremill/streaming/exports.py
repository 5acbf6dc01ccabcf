"""Streaming ingestion of raw exports into the trip store."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from faremill.plans.ingest import ExportLoader
from faremill.sources.lines import is_hidden
from faremill.streaming.inbox import Inbox

_FILE_SCHEMA = "path string, modificationTime timestamp, length long, content binary"


def watch_exports(
    spark: SparkSession, inbox: Inbox, dictionary_path: str, store_path: str
) -> StreamingQuery:
    """Load each new export in the inbox exactly once, quarantining the lines that fail validation.

    The stream contains file paths rather than lines, because parsing a line requires its file's header. The store
    records loaded file names, so batch and streaming loads can alternate on the same store. Spark's file source
    skips names that begin with ``_`` or ``.``, so those files are picked up at startup and in each micro-batch.
    """
    loader = ExportLoader(spark, inbox.path, dictionary_path, store_path)
    loader.load(filter(is_hidden, loader.new_exports()))
    reader = inbox.reader(spark).options(
        pathGlobFilter="*.csv", recursiveFileLookup=True
    )
    file_stream = reader.load(loader.folder.pattern_of(""), "binaryFile", _FILE_SCHEMA)

    def load_batch(files: DataFrame, _: str) -> None:
        file_names = (
            path.removeprefix(loader.folder.path_of("")) for (path,) in files.collect()
        )
        loader.load([*file_names, *filter(is_hidden, loader.new_exports())])

    return inbox.start(file_stream.select("path"), loader.store.trips, load_batch)
