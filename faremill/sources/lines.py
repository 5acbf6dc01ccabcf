"""A line reader for text files with arbitrary file names."""

import re
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

import pyarrow as pa
from pyarrow.fs import copy_files
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faremill.session import literal_table, spread
from faremill.shipping import ship_package
from faremill.sources.files import Folder, open_in_task, scratch_folder

FILE, TEXT = "file_name", "line_text"

_HIDDEN_PATH_PATTERN = re.compile(r"(^|/)[._]|\._COPYING_$")
# Hadoop treats a colon as a URI scheme separator and infers a compression codec from these extensions.
_UNSAFE_PATH_PATTERN = re.compile(
    r":|\.(bz2|deflate|gz|gzip|lz4|snappy|zst|zstd)$", re.IGNORECASE
)


def is_hidden(name: str) -> bool:
    """Return whether Spark readers skip a file as metadata or an incomplete copy."""
    return bool(_HIDDEN_PATH_PATTERN.search(name))


@contextmanager
def read_lines(folder: Folder, names: Sequence[str]) -> Iterator[DataFrame]:
    """Yield a DataFrame of the lines in the given files, splitting large files across tasks.

    The columns are ``file_name``, ``line_text``, ``_split`` (the split's start offset) and ``_serial`` (an ID that
    is consecutive within a split). The executors first copy files whose names Spark would skip or misinterpret to
    safe names in a scratch folder, which is deleted on exit.
    """
    spark = folder.spark
    with scratch_folder(spark, "renamed") as scratch:
        safe_names = {
            name: str(i)
            for i, name in enumerate(names)
            if is_hidden(name) or _UNSAFE_PATH_PATTERN.search(name)
        }
        if safe_names:
            _copy_files(folder, scratch, safe_names)
        locations = {
            name: (scratch, safe_names[name]) if name in safe_names else (folder, name)
            for name in names
        }
        uris = (
            (parent.uri_of(safe_name), name)
            for name, (parent, safe_name) in locations.items()
        )
        lines = spark.read.text(
            [parent.pattern_of(safe_name) for parent, safe_name in locations.values()]
        ).select(
            F.col("_metadata.file_path").alias("_uri"),
            F.col("_metadata.file_block_start").alias("_split"),
            F.monotonically_increasing_id().alias("_serial"),
            F.col("value").alias(TEXT),
        )
        # Safe to broadcast: one row per file name, and the names are already in driver memory.
        joined = lines.join(
            F.broadcast(literal_table(spark, uris, f"_uri string, {FILE} string")),
            "_uri",
            "left",
        )
        unlisted_error = F.raise_error(
            F.concat(F.lit("read a file that was not listed: "), "_uri")
        )
        yield joined.withColumn(FILE, F.coalesce(FILE, unlisted_error)).drop("_uri")


def _copy_files(source: Folder, target: Folder, new_names: dict[str, str]) -> None:
    paths = source.path, target.path

    def copy_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (source_fs, source_path), (target_fs, target_path) = map(open_in_task, paths)
        for batch in batches:
            for old_name, new_name in zip(*batch.to_pydict().values()):
                copy_files(
                    f"{source_path}/{old_name}",
                    f"{target_path}/{new_name}",
                    source_fs,
                    target_fs,
                )
            yield batch

    ship_package(source.spark)
    target.make_folder("")
    name_pairs = spread(
        literal_table(source.spark, new_names.items(), "old string, new string"), "new"
    )
    name_pairs.mapInArrow(copy_partition, name_pairs.schema).collect()
