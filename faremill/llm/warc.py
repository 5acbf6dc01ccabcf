"""Reads and writes sharded WARC archives. Output is byte-for-byte deterministic for a given set of pages.

An archive is a folder of ``.warc.gz`` files plus a ``_manifest`` table. Each task writes to a unique temporary file
and renames it to a name that includes its checksum, so retries and speculative attempts are idempotent.
The manifest is committed last, and readers see only the files it lists.

Payloads are shuffled once, into their shards. Revisits are identified from the digests alone, and each is passed
to the writer as a *marker* row that sorts immediately before its page.
"""

import gzip
import hashlib
import io
import uuid
import zlib
from collections.abc import Iterator, Sequence
from contextlib import suppress
from dataclasses import dataclass
from functools import partial
from itertools import chain, count, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from faremill.llm.batches import CHUNK_BYTES, iter_text_chunks
from faremill.llm.frames import range_partition_id, stored
from faremill.llm.text import text_bytes, text_or_empty
from faremill.llm.warc_format import (
    BLANK_LINE,
    PAGE_ID,
    Capture,
    hex_digest,
    build_warcinfo_record,
    build_page_record,
    parse_records,
)
from faremill.operators.joins import (
    KEY_ROWS,
    skew_join_with_counts,
    skew_join_with_sampling,
)
from faremill.operators.ranking import with_position
from faremill.session import materialize, spread
from faremill.shipping import ship_package
from faremill.sources.files import Folder, open_in_task
from faremill.sources.tables import Table

MAX_SHARDS = 2**16
HEADER_BYTES = 500
# Maximum number of payloads, ranked by redundant bytes, whose duplicates are emptied before the shuffle.
BULKIEST_PAYLOADS = 2**18
MANIFEST = pa.schema(
    {
        "file": pa.string(),
        "shard": pa.int32(),
        "records": pa.int64(),
        "bytes": pa.int64(),
        "sha256": pa.string(),
    }
)
RECORDS = pa.schema(
    {
        "file": pa.string(),
        "record_id": pa.string(),
        "record_type": pa.string(),
        "page_id": pa.int64(),
        "url": pa.string(),
        "refers_to": pa.string(),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
    }
)


@dataclass(frozen=True)
class ArchiveLayout:
    """Sharding, file size and deduplication settings for an archive.

    A shard holds about ``shard_bytes`` uncompressed, and a file rolls over once it reaches ``file_bytes`` compressed.
    Payloads of at least ``revisit_bytes`` are deduplicated. All records use ``date`` as their timestamp.
    """

    shard_bytes: int = 2**28
    min_shards: int = 12
    file_bytes: int = 2**26
    revisit_bytes: int = 1000
    compression_level: int = 6
    date: str = "1970-01-01T00:00:00Z"


def write_warc(
    pages: DataFrame, path: str, layout: ArchiveLayout = ArchiveLayout()
) -> DataFrame:
    """Write a record for each row of ``pages`` (``page_id``, ``url``, ``html``), in URL order; return the manifest.

    When pages share a large payload, the one with the highest id becomes the response and the rest become revisits.
    An interrupted write can be retried, but writing over a committed archive raises ``FileExistsError``.

    Null html becomes an empty payload, and records larger than ``file_bytes`` are not split. A page without a URL
    gets a URI based on its id, and null ids rank lowest. Duplicate rows each get a record with a distinct record
    id. Other columns are ignored, and empty input produces an archive with no files.
    """
    spark = pages.sparkSession
    folder = Folder(spark, path)
    manifest = _manifest(folder)
    if manifest.commits():
        raise FileExistsError(f"an archive has already been written to {folder.path}")
    ship_package(spark)

    captures = pages.select(
        "page_id",
        text_or_empty("url").alias("url"),
        text_bytes("html").alias("payload"),
    )
    captures = captures.withColumns(
        {"digest": F.sha1("payload"), "size": F.octet_length("payload")}
    )
    metadata = materialize(captures.drop("payload"))
    is_large = F.col("size") >= layout.revisit_bytes
    originals = materialize(_find_original_captures(metadata.where(is_large)))
    resolved = _with_original(metadata.where(is_large), originals)
    bounds = _compute_shard_bounds(
        resolved.unionByName(metadata.where(~is_large), allowMissingColumns=True),
        layout,
    )
    revisit_markers = resolved.where(F.col("original").isNotNull()).withColumn(
        "payload", F.lit(b"")
    )
    rows = _null_duplicate_payloads(captures, originals).unionByName(
        revisit_markers, allowMissingColumns=True
    )
    shard_id = range_partition_id(
        _sort_key(), bounds, "struct<url: string, checksum: long>"
    )
    shards = rows.withColumn("shard", shard_id).repartitionById(
        len(bounds) + 1, "shard"
    )
    sorted_shards = shards.sortWithinPartitions(
        "url", _sort_key()["checksum"], "page_id", "digest", F.isnull("original")
    )
    write_partition = partial(_write_shards, folder_uri=folder.path, layout=layout)
    manifest.replace(
        sorted_shards.mapInArrow(write_partition, from_arrow_schema(MANIFEST))
    )
    return manifest.read()


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Return the response and revisit records of a committed archive, with the ``RECORDS`` schema.

    A revisit has a null ``payload``, and ``refers_to`` is the ``record_id`` of its response. Record digests,
    file checksums and record counts are all validated, and a mismatch fails the job.

    Spark estimates the result's size from the manifest, so use the ``merge`` hint when joining with it.
    """
    ship_package(spark)
    folder = Folder(spark, path)
    files = spread(_manifest(folder).read(), "file")
    return files.mapInArrow(
        partial(_read_files, folder_uri=folder.path), from_arrow_schema(RECORDS)
    )


def resolve_revisits(
    records: DataFrame, columns: Sequence[str] = ("payload",)
) -> DataFrame:
    """Fill in each revisit's ``columns`` from its response, and add the response's page id as ``original``.

    If only payload metrics are needed, compute them first and pass them as ``columns`` to avoid shuffling payloads.
    Skewed join keys (responses with many revisits) are salted. A revisit whose response is missing gets nulls.
    """
    records = stored(records, "records")
    responses, revisits = (
        records.where(F.col("record_type") == kind) for kind in ("response", "revisit")
    )
    originals = responses.select(
        F.col("record_id").alias("refers_to"),
        F.col("page_id").alias("original"),
        *columns,
    )
    resolved = skew_join_with_sampling(
        revisits.drop(*columns),
        originals,
        ["refers_to"],
        spread_by=["record_id"],
        how="left",
    )
    return responses.unionByName(resolved, allowMissingColumns=True)


def _manifest(folder: Folder) -> Table:
    return Table(folder.spark, folder.path_of("_manifest"))


def _find_original_captures(metadata: DataFrame) -> DataFrame:
    """Return the capture to store as the response for each duplicated payload."""
    original = F.max(F.struct("page_id", "url")).alias("original")
    return (
        metadata.groupBy("digest", "size")
        .agg(original, F.count("*").alias(KEY_ROWS))
        .where(F.col(KEY_ROWS) > 1)
    )


def _with_original(metadata: DataFrame, originals: DataFrame) -> DataFrame:
    is_revisit = ~F.col("original.page_id").eqNullSafe(F.col("page_id"))
    joined = skew_join_with_counts(
        metadata,
        originals,
        ["digest", "size"],
        spread_by=["page_id", "url"],
        how="left",
    )
    return joined.withColumn("original", F.when(is_revisit, F.col("original")))


def _null_duplicate_payloads(captures: DataFrame, originals: DataFrame) -> DataFrame:
    top_duplicates = originals.orderBy(
        F.desc((F.col(KEY_ROWS) - 1) * F.col("size")), "digest"
    ).limit(BULKIEST_PAYLOADS)
    responses = F.broadcast(
        top_duplicates.select("digest", F.struct("original.page_id").alias("response"))
    )
    payload = F.when(F.col("response") != F.struct("page_id"), b"").otherwise(
        F.col("payload")
    )
    return (
        captures.join(responses, "digest", "left")
        .withColumn("payload", payload)
        .drop("response")
    )


def _sort_key() -> Column:
    # The checksum acts as a salt, distributing the captures of a skewed URL across shards.
    return F.struct("url", F.xxhash64("page_id", "url", "digest").alias("checksum"))


def _compute_shard_bounds(metadata: DataFrame, layout: ArchiveLayout) -> list[dict]:
    """Return the inclusive upper bound of each shard except the last, using exact running totals, not sampling."""
    stored_bytes = (
        F.when(F.isnull("original"), F.col("size")).otherwise(0) + HEADER_BYTES
    )
    key_sizes = metadata.groupBy(_sort_key().alias("key")).agg(
        F.sum(stored_bytes).alias("bytes")
    )
    total_bytes = F.col("group_size")
    num_shards = F.least(
        F.greatest(F.ceil(total_bytes / layout.shard_bytes), F.lit(layout.min_shards)),
        F.lit(MAX_SHARDS),
    )
    by_shard = with_position(key_sizes, ["key"], weight="bytes").groupBy(
        F.floor(F.col("position") / total_bytes * num_shards)
    )
    return [
        row.key.asDict()
        for row in sorted(
            by_shard.agg(F.max("key").alias("key")).select("key").collect()
        )[:-1]
    ]


def _write_shards(
    batches: Iterator[pa.RecordBatch], folder_uri: str, layout: ArchiveLayout
) -> Iterator[pa.RecordBatch]:
    rows = chain.from_iterable(
        chunk.to_pylist() for chunk in iter_text_chunks(batches, "payload")
    )
    for shard_id, shard_rows in groupby(rows, itemgetter("shard")):
        records = _iter_page_records(shard_rows, layout.date)
        # _write_file consumes the same iterator, so this loop only sees the first record of each file.
        for file_index, first_record in enumerate(records):
            entry = _write_file(
                chain([first_record], records),
                folder_uri,
                f"shard-{shard_id:05d}-{file_index:05d}",
                layout,
            )
            yield pa.RecordBatch.from_pylist([entry | {"shard": shard_id}], MANIFEST)


def _iter_page_records(rows: Iterator[dict], date: str) -> Iterator[bytes]:
    for key, capture_rows in groupby(rows, itemgetter(*Capture._fields)):
        original, copy_counter = None, count()
        for row in capture_rows:
            if row["original"]:
                original = Capture(**row["original"], digest=row["digest"])
            else:
                yield build_page_record(
                    Capture(*key),
                    next(copy_counter),
                    row["payload"],
                    row["size"],
                    original,
                    date,
                )


def _write_file(
    records: Iterator[bytes], folder_uri: str, stem: str, layout: ArchiveLayout
) -> dict:
    """Write one gzip member per record until the file reaches its size limit, and return its manifest entry."""
    fs, folder = open_in_task(folder_uri)
    temp_path = f"{folder}/_{stem}-{uuid.uuid4().hex}.open"
    checksum = hashlib.sha256()
    size = 0
    try:
        with fs.open_output_stream(temp_path, compression=None) as stream:
            for page_count, record in enumerate(
                chain([build_warcinfo_record(stem, layout.date)], records)
            ):
                member = zlib.compress(
                    record, layout.compression_level, wbits=16 + zlib.MAX_WBITS
                )
                size += stream.write(member)
                checksum.update(member)
                if page_count and size >= layout.file_bytes:
                    break
        name = f"{stem}-{checksum.hexdigest()[:16]}.warc.gz"
        fs.move(temp_path, f"{folder}/{name}")
    except BaseException:
        with suppress(OSError):
            fs.delete_file(temp_path)
        raise
    return {
        "file": name,
        "records": page_count,
        "bytes": size,
        "sha256": checksum.hexdigest(),
    }


def _read_files(
    batches: Iterator[pa.RecordBatch], folder_uri: str
) -> Iterator[pa.RecordBatch]:
    rows, buffered_bytes = [], 0
    for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
        for row in _read_file(
            folder_uri, entry["file"], entry["records"], entry["sha256"]
        ):
            rows.append(row)
            buffered_bytes += HEADER_BYTES + len(row["payload"] or b"")
            if buffered_bytes >= CHUNK_BYTES:
                yield pa.RecordBatch.from_pylist(rows, RECORDS)
                rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, RECORDS)


class _ChecksumReader:
    """A stream wrapper that computes a running SHA-256 of the bytes read."""

    def __init__(self, stream: pa.NativeFile):
        self._stream = stream
        self.checksum = hashlib.sha256()

    def read(self, size: int) -> bytes:
        data = self._stream.read(size)
        self.checksum.update(data)
        return data


def _read_file(
    folder_uri: str, name: str, expected_count: int, sha256: str
) -> Iterator[dict]:
    fs, folder = open_in_task(folder_uri)
    record_count = 0
    with fs.open_input_stream(f"{folder}/{name}", compression=None) as stream:
        reader = _ChecksumReader(stream)
        for headers, block in parse_records(
            io.BufferedReader(gzip.GzipFile(fileobj=reader), CHUNK_BYTES)
        ):
            if headers["WARC-Type"] == "warcinfo":
                continue
            record_count += 1
            yield {
                "file": name,
                "record_id": headers["WARC-Record-ID"],
                "record_type": headers["WARC-Type"],
                "page_id": int(headers[PAGE_ID]) if PAGE_ID in headers else None,
                "url": headers["WARC-Target-URI"],
                "refers_to": headers.get("WARC-Refers-To"),
                "payload_digest": hex_digest(headers["WARC-Payload-Digest"]),
                "payload": (
                    block.partition(BLANK_LINE)[2]
                    if headers["WARC-Type"] == "response"
                    else None
                ),
            }
    if record_count != expected_count:
        raise ValueError(
            f"{name} has {record_count} records, but the manifest lists {expected_count}"
        )
    if reader.checksum.hexdigest() != sha256:
        raise ValueError(f"{name} does not have the checksum that the manifest lists")
