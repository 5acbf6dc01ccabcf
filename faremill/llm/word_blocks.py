"""Word counts and joins over numbered blocks, each storing its distinct ``words`` and their ``counts`` in packed form.

As in ``key_blocks``, each block is shuffled as one packed row per bucket, so Spark never has to explode the words.
"""

from collections.abc import Callable, Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from xxhash import xxh64_intdigest

from faremill.llm.batches import to_list_array, sizes_to_offsets, find_run_starts
from faremill.llm.key_blocks import (
    Step,
    build_response_schema,
    apply_responses,
    block_steps,
    get_numpy_dtypes,
    pack,
    pack_table,
    unpack,
    unpack_all,
)
from faremill.llm.text import HASH_SEED

_REQUEST_SCHEMA = pa.schema(
    {
        "bucket": pa.int64(),
        "block": pa.int64(),
        "words": pa.binary(),
        "steps": pa.binary(),
        "counts": pa.binary(),
    }
)


def pack_words(words: pa.Array) -> bytes:
    """Serialize and compress one or more words. Words may be empty but must not contain spaces."""
    text = pc.binary_join(
        to_list_array(words.cast(pa.string()), np.array([len(words)])), " "
    )[0].as_buffer()
    return len(text).to_bytes(8) + pa.compress(text, "zstd", asbytes=True)


def unpack_words(packed: pa.BinaryScalar) -> pa.Array:
    """Decode the output of ``pack_words`` into an array of words."""
    buffer = packed.as_buffer()
    text = pa.decompress(
        buffer[8:], int.from_bytes(buffer[:8].to_pybytes()), "zstd", asbytes=True
    )
    return (
        pc.split_pattern(pa.array([text], pa.binary()), " ").flatten().view(pa.string())
    )


def count_words(blocks: DataFrame, num_buckets: int) -> DataFrame:
    """Return each ``word`` with its ``count`` and a unique ``key``: 0 for the empty word, small for frequent words."""

    def aggregate_counts(requests: pa.Table) -> pa.Table:
        encoded = pa.concat_arrays(
            [*map(unpack_words, requests["words"])]
        ).dictionary_encode()
        counts = np.bincount(
            encoded.indices.to_numpy(),
            np.concatenate([*map(unpack, requests["counts"])]),
        )
        word_counts = pa.table(
            {"word": encoded.dictionary, "count": counts.astype(np.int64)}
        )
        sort_keys = [
            ("empty", "descending"),
            ("count", "descending"),
            ("word", "ascending"),
        ]
        order = pc.sort_indices(
            word_counts.append_column("empty", pc.equal(encoded.dictionary, "")),
            sort_keys,
        )
        keys = np.arange(len(word_counts)) * num_buckets + requests["bucket"][0].as_py()
        return word_counts.take(order).append_column("key", [keys])

    requests = _build_requests(blocks, num_buckets).drop("steps")
    return requests.groupBy("bucket").applyInArrow(
        aggregate_counts, "word string, count long, key long"
    )


def join_words(
    parts: list[DataFrame],
    lookup: DataFrame,
    num_buckets: int,
    update: Callable[..., pa.Table],
    schema: str,
    step: Step,
) -> DataFrame:
    """Join each block's words to a lookup table of ``word`` and 64-bit numeric columns, like ``join_keys``.

    ``update`` receives the blocks without ``words`` and ``counts`` and must return a table matching ``schema``.
    """
    dtypes = get_numpy_dtypes(lookup.drop("word"))
    response_schema = build_response_schema(dtypes)

    def pack_column(values: pa.Array) -> bytes:
        return (
            pack(values.to_numpy())
            if pa.types.is_primitive(values.type)
            else pack_words(values)
        )

    def look_up_words(requests: pa.Table, entries: pa.Table) -> pa.Table:
        if not len(requests) or not len(entries):
            return response_schema.empty_table()
        words = [*map(unpack_words, requests["words"])]
        rows = []
        columns = [unpack_all(entries[name], dtype) for name, dtype in dtypes.items()]
        indices = (
            pc.index_in(pa.concat_arrays(words), unpack_words(entries["word"][0]))
            .fill_null(-1)
            .to_numpy()
        )
        indices_by_block = np.split(
            indices, sizes_to_offsets(np.array([*map(len, words)]))[1:-1]
        )
        for block, deltas, idx in zip(
            requests["block"].to_pylist(), requests["steps"], indices_by_block
        ):
            positions, idx = unpack(deltas).cumsum()[idx >= 0], idx[idx >= 0]
            rows.append(
                (
                    block,
                    pack(np.diff(positions, prepend=0)),
                    *(pack(column[idx]) for column in columns),
                )
            )
        return pa.table(list(zip(*rows)), schema=response_schema)

    def join_blocks(blocks: DataFrame, entries: DataFrame) -> DataFrame:
        groups = (
            _build_requests(blocks, num_buckets)
            .drop("counts")
            .groupBy("bucket")
            .cogroup(entries.groupBy("bucket"))
        )
        responses = groups.applyInArrow(
            look_up_words, from_arrow_schema(response_schema)
        )
        return apply_responses(
            blocks.drop("words", "counts"), responses, dtypes, update, schema
        )

    bucket = F.when(
        F.col("word") != "", F.pmod(F.xxhash64("word"), num_buckets)
    ).otherwise(0)
    with block_steps(lookup.sparkSession) as store:
        entries = store(pack_table(lookup, bucket, pack_column))
        return step(*(join_blocks(blocks, entries) for blocks in parts))


def _build_requests(blocks: DataFrame, num_buckets: int) -> DataFrame:
    """Return one row per block and bucket with its ``words``, delta-encoded positions (``steps``) and ``counts``."""

    def split_by_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            unpacked = map(unpack_words, batch["words"]), map(unpack, batch["counts"])
            for block, words, counts in zip(batch["block"].to_pylist(), *unpacked):
                bucket_ids = _get_bucket_ids(words, num_buckets)
                rows = []
                order = np.argsort(bucket_ids, kind="stable")
                for idx in np.split(order, find_run_starts(bucket_ids[order]))[1:]:
                    packed = (
                        pack_words(words.take(idx)),
                        pack(np.diff(idx, prepend=0)),
                        pack(counts[idx]),
                    )
                    rows.append((int(bucket_ids[idx[0]]), block, *packed))
                yield pa.record_batch(list(zip(*rows)), schema=_REQUEST_SCHEMA)

    return blocks.select("block", "words", "counts").mapInArrow(
        split_by_bucket, from_arrow_schema(_REQUEST_SCHEMA)
    )


def _get_bucket_ids(words: pa.Array, num_buckets: int) -> np.ndarray:
    """Hash words into buckets, matching Spark's ``xxhash64``. The empty word goes to bucket 0."""
    word_bytes = words.cast(pa.binary()).to_numpy(zero_copy_only=False)
    hashes = np.fromiter(
        map(xxh64_intdigest, word_bytes, repeat(HASH_SEED)), np.uint64, len(word_bytes)
    ).view(np.int64)
    return np.where(
        pc.binary_length(words).to_numpy() > 0, hashes % num_buckets, 0
    ).astype(np.min_scalar_type(num_buckets))
