"""Count and join operations for integer keys that are packed into numbered blocks.

A block sends each of its distinct keys once, to the bucket chosen by the key's hash. A hot key therefore costs no more
than any other key found in every block, and one bucket per ``KEYS_PER_BUCKET`` keys bounds the size of each task.

Keys are partitioned once, when their block is built. The block stores its distinct keys in ``requests``, ready to
shuffle, and each key's index into them in ``codes``. Responses refer to those indices, so no key search is needed.
"""

import math
from collections.abc import Callable, Iterator, Mapping
from contextlib import ExitStack, contextmanager
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema
from pyspark.sql.types import StructType

from faremill.llm.batches import find_run_starts
from faremill.session import SHUFFLE_CLEANUP_KEY, setting
from faremill.sources.files import scratch_folder

KEYS_PER_BUCKET = 2**21
# Large inputs are joined in a few batches, so that only part of the shuffle data is on disk at a time.
KEYS_PER_TURN = 2**23
MAX_TURNS = 3
_PRIME, _MULTIPLIER = 2**31 - 1, 1_583_458_089
# Rows are megabytes in size, so Parquet must check the row group size after every row.
_ROW_GROUPS = {
    "parquet.block.size": 2**24,
    "parquet.page.size.row.check.min": 1,
    "parquet.page.size.row.check.max": 1,
}
# Packed values are already compressed and never repeat, so skip compression and dictionary encoding.
_AS_THEY_ARE = {"compression": "none", "parquet.enable.dictionary": False}
_REQUEST = pa.struct(
    {
        "bucket": pa.int64(),
        "first": pa.int64(),
        "steps": pa.binary(),
        "counts": pa.binary(),
    }
)
KEY_COLUMNS = "codes binary, requests array<struct<bucket long, first long, steps binary, counts binary>>"

# Writes batches of blocks sequentially and returns them as a single DataFrame.
type Step = Callable[..., DataFrame]


def pack(values: np.ndarray) -> bytes:
    """Compress 64-bit values with a byte shuffle and zstd, dropping the high bytes that are zero in every value."""
    bits = np.ascontiguousarray(values).view(np.uint64)
    byte_width = (int(bits.max(initial=0)).bit_length() + 7) // 8
    planes = np.ascontiguousarray(bits.view(np.uint8).reshape(-1, 8).T[:byte_width])
    return (
        len(values).to_bytes(7)
        + byte_width.to_bytes()
        + pa.compress(planes.ravel(), "zstd", asbytes=True)
    )


def unpack(packed: pa.BinaryScalar, dtype: type = np.int64) -> np.ndarray:
    """Decompress the output of ``pack`` into an array."""
    buffer = packed.as_buffer()
    size, byte_width = divmod(int.from_bytes(buffer[:8].to_pybytes()), 256)
    planes = np.frombuffer(
        pa.decompress(buffer[8:], byte_width * size, "zstd"), np.uint8
    ).reshape(byte_width, size)
    value_bytes = np.zeros((size, 8), np.uint8)
    for byte_index, plane in enumerate(planes):
        value_bytes[:, byte_index] = plane
    return value_bytes.view(dtype).ravel()


def unpack_all(packed_arrays: pa.ChunkedArray, dtype: type = np.int64) -> np.ndarray:
    """Unpack and concatenate zero or more packed arrays."""
    return np.concatenate(
        [np.zeros(0, dtype), *(unpack(packed, dtype) for packed in packed_arrays)]
    )


def get_num_buckets(spark: SparkSession, keys: int) -> int:
    """Return the number of buckets to use for the given number of keys."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(
        spark.sparkContext.defaultParallelism,
        shuffle_partitions,
        math.ceil(keys / KEYS_PER_BUCKET),
    )


def split_into_join_batches(blocks: DataFrame, keys: int) -> list[DataFrame]:
    """Split stored blocks into batches to join sequentially, based on the key count. Each reads only its own files."""
    num_batches = min(keys // KEYS_PER_TURN + 1, MAX_TURNS)
    return [
        blocks.where(F.pmod(F.hash("_metadata.file_name"), num_batches) == i)
        for i in range(num_batches)
    ]


@contextmanager
def block_steps(spark: SparkSession) -> Iterator[Step]:
    """Enable shuffle cleanup and yield a function that writes blocks to a scratch table, replacing the previous one."""

    def checkpoint(*batches: DataFrame) -> DataFrame:
        with stack.pop_all():
            path = stack.enter_context(scratch_folder(spark, "blocks")).path
            for batch in batches:
                batch.write.options(**_ROW_GROUPS, **_AS_THEY_ARE).parquet(
                    path, "append"
                )
        return spark.read.schema(batches[0].schema).parquet(path)

    with setting(spark, SHUFFLE_CLEANUP_KEY, True), ExitStack() as stack:
        yield checkpoint


def partition_keys(
    keys: np.ndarray, num_buckets: int, with_counts: bool
) -> dict[str, pa.Array]:
    """Hash-partition one block's keys and return its ``KEY_COLUMNS``. ``count_keys`` requires ``with_counts``.

    A request holds a bucket's sorted distinct keys, delta-encoded in ``steps``, and their start index in ``first``.
    """
    key_order = np.argsort(keys)
    sorted_keys = keys[key_order]
    run_starts = find_run_starts(sorted_keys)
    distinct_keys, counts = sorted_keys[run_starts], np.diff(
        run_starts, append=len(keys)
    )
    bucket = _get_bucket_id(distinct_keys, num_buckets).astype(
        np.min_scalar_type(num_buckets)
    )
    order = np.argsort(bucket, kind="stable")
    key_indices = np.empty_like(order)
    codes = np.empty_like(key_order)
    key_indices[order] = np.arange(len(order))
    codes[key_order] = np.repeat(key_indices, counts)
    distinct_keys, bucket = distinct_keys[order], bucket[order]
    bucket_starts = find_run_starts(bucket)
    deltas = np.diff(distinct_keys, prepend=0)
    deltas[bucket_starts] = distinct_keys[bucket_starts]
    requests = [
        (
            int(bucket[start]),
            start,
            pack(deltas[start:stop]),
            pack(counts[order[start:stop]]) if with_counts else None,
        )
        for start, stop in pairwise([*bucket_starts.tolist(), len(distinct_keys)])
    ]
    return {
        "codes": pa.array([pack(codes)]),
        "requests": pa.array([requests], pa.list_(_REQUEST)),
    }


def count_keys(blocks: DataFrame, num_buckets: int, min_count: int) -> DataFrame:
    """Return each ``key`` that occurs at least ``min_count`` times, with its ``count`` and a small unique ``id``."""

    def aggregate_bucket(requests: pa.Table) -> pa.Table:
        codes, keys = pd.factorize(
            np.concatenate([unpack(deltas).cumsum() for deltas in requests["steps"]])
        )
        counts = np.bincount(
            codes, np.concatenate([*map(unpack, requests["counts"])])
        ).astype(np.int64)
        frequent = np.flatnonzero(counts >= min_count)
        frequent = frequent[np.lexsort([keys[frequent], -counts[frequent]])]
        ids = np.arange(len(frequent)) * num_buckets + requests["bucket"][0].as_py()
        return pa.table({"key": keys[frequent], "count": counts[frequent], "id": ids})

    return (
        blocks.select(F.inline("requests"))
        .groupBy("bucket")
        .applyInArrow(aggregate_bucket, "key long, count long, id long")
    )


def join_keys(
    batches: list[DataFrame],
    lookup_df: DataFrame,
    num_buckets: int,
    update: Callable[..., pa.Table],
    checkpoint: Step,
) -> DataFrame:
    """Join keys to a lookup table of ``key`` and 64-bit value columns, and write the new blocks with ``checkpoint``.

    Each block has its requests dropped and is updated as in ``apply_responses``. The lookup table is packed once for
    all ``batches``, so Spark does not shuffle and sort its individual rows again for each batch.
    """
    value_dtypes = get_numpy_dtypes(lookup_df.drop("key"))
    response_schema = build_response_schema(value_dtypes)

    def lookup_keys(requests: pa.Table, entries: pa.Table) -> pa.Table:
        if not len(requests) or not len(entries):
            return response_schema.empty_table()
        index = pd.Index(unpack_all(entries["key"]))
        rows = []
        columns = [
            unpack_all(entries[name], dtype) for name, dtype in value_dtypes.items()
        ]
        for block, start, deltas in zip(
            requests["block"].to_pylist(),
            requests["first"].to_pylist(),
            requests["steps"],
        ):
            positions = index.get_indexer(unpack(deltas).cumsum())
            matched = np.flatnonzero(positions >= 0)
            if len(matched):
                positions = positions[matched]
                rows.append(
                    (
                        block,
                        pack(np.diff(matched, prepend=-start)),
                        *(pack(col[positions]) for col in columns),
                    )
                )
        return (
            pa.table(list(zip(*rows)), schema=response_schema)
            if rows
            else response_schema.empty_table()
        )

    def join_batch(blocks: DataFrame, entries: DataFrame) -> DataFrame:
        requests = (
            blocks.select("block", F.inline("requests"))
            .drop("counts")
            .groupBy("bucket")
        )
        responses = requests.cogroup(entries.groupBy("bucket")).applyInArrow(
            lookup_keys, from_arrow_schema(response_schema)
        )
        return apply_responses(
            blocks.drop("requests"), responses, value_dtypes, update, blocks.schema
        )

    with block_steps(lookup_df.sparkSession) as checkpoint_lookup:
        entries = checkpoint_lookup(
            pack_table(
                lookup_df,
                _get_bucket_id(F.col("key"), num_buckets),
                lambda values: pack(values.to_numpy()),
            )
        )
        return checkpoint(*(join_batch(blocks, entries) for blocks in batches))


def pack_table(
    df: DataFrame, bucket: Column, pack_column: Callable[[pa.Array], bytes]
) -> DataFrame:
    """Return one row per ``bucket``, with each column packed into a binary value."""
    column_names = df.columns
    schema = pa.schema(
        {"bucket": pa.int64()} | dict.fromkeys(column_names, pa.binary())
    )

    def pack_bucket(entries: pa.Table) -> pa.Table:
        packed = {
            name: [pack_column(entries[name].combine_chunks())] for name in column_names
        }
        return pa.table({"bucket": entries["bucket"][:1]} | packed)

    return (
        df.withColumn("bucket", bucket)
        .groupBy("bucket")
        .applyInArrow(pack_bucket, from_arrow_schema(schema))
    )


def get_numpy_dtypes(df: DataFrame) -> dict[str, type]:
    """Return the NumPy dtype of each column."""
    return {
        field.name: field.type.to_pandas_dtype() for field in to_arrow_schema(df.schema)
    }


def build_response_schema(value_dtypes: Mapping[str, type]) -> pa.Schema:
    """Return the schema of a bucket's response to a ``block``: delta-encoded matched indices (``steps``) and values."""
    return pa.schema(
        {"block": pa.int64()} | dict.fromkeys(["steps", *value_dtypes], pa.binary())
    )


def apply_responses(
    blocks: DataFrame,
    responses: DataFrame,
    value_dtypes: Mapping[str, type],
    update: Callable[..., pa.Table],
    schema: StructType | str,
) -> DataFrame:
    """Replace each block with ``update(block, indices, values)``, given matched indices and their values by column."""

    def update_block(block: pa.Table, responses: pa.Table) -> pa.Table:
        indices = np.concatenate(
            [
                np.zeros(0, np.int64),
                *(unpack(deltas).cumsum() for deltas in responses["steps"]),
            ]
        )
        return update(
            block,
            indices,
            {
                name: unpack_all(responses[name], dtype)
                for name, dtype in value_dtypes.items()
            },
        )

    return (
        blocks.groupBy("block")
        .cogroup(responses.groupBy("block"))
        .applyInArrow(update_block, schema)
    )


def _get_bucket_id[T](keys: T, num_buckets: int) -> T:
    """Hash keys to buckets. NumPy arrays and Spark columns give the same result, and neither overflows."""
    return keys % _PRIME * _MULTIPLIER % _PRIME % num_buckets
