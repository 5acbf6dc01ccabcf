"""Exact substring deduplication against earlier documents, using relative Lempel-Ziv parsing.

Documents are split into segments by the seeds of their windows. Earlier segments with the same seed form a reference
block. A segment can only have a long factor (match) in that block, so parsing against it is equivalent to parsing
against every block. Hashes are used only for partitioning. Factors come from comparing the words themselves, so the
result is exact.
"""

from collections.abc import Iterator
from functools import partial, reduce
from itertools import chain, count, groupby
from operator import itemgetter

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faremill.llm.batches import (
    to_list_array,
    sizes_to_offsets,
    concat_ranges,
    iter_text_chunks,
    rebatch_by_key,
)
from faremill.llm.frames import let, stored
from faremill.llm.lempel_ziv import (
    ReferenceBlock,
    split_into_segments,
    find_unmatched_spans,
)
from faremill.llm.text import (
    hash_words,
    split_words,
    text_bytes,
    text_or_empty,
    text_words,
)
from faremill.operators.joins import KEY_ROWS, broadcast_if_small, skew_join_with_counts
from faremill.session import materialize
from faremill.shipping import ship_package

WINDOW_WORDS = 50
FIRST_SEED_WORDS = 8
MAX_BLOCK_SEGMENTS = 2048
# Composite document key. The checksum distinguishes different texts that share an id.
DOCUMENT_KEY_COLUMNS = ["doc_id", "checksum"]
_SPAN_SCHEMA = "doc_id long, checksum int, start int, stop int"
_PARSED_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "checksum": pa.int32(),
        "start": pa.int32(),
        "stop": pa.int32(),
        "text": pa.string(),
    }
)


def remove_repeated_passages(
    docs: DataFrame, window: int = WINDOW_WORDS, block_pieces: int = MAX_BLOCK_SEGMENTS
) -> DataFrame:
    """Remove every sequence of ``window`` consecutive words that also occurs in a document with a smaller id.

    Returns ``doc_id``, ``n_words``, ``n_removed`` and ``text`` (the remaining words joined by single spaces) for every
    row. Passages are matched against the original input, and those repeated only within one document are kept.

    Null and empty texts have no words. Rows that share an id are not deduplicated against each other, and rows with
    a null id are excluded from matching. Other columns are ignored, and empty input produces an empty result.
    """

    @F.arrow_udf("struct<n_words: long, n_removed: long, text: string>")
    def remove_spans_udf(texts: pa.Array, bounds: pa.Array) -> pa.Array:
        result_type = pa.struct(
            {"n_words": pa.int64(), "n_removed": pa.int64(), "text": pa.string()}
        )
        return pa.array(
            [
                _remove_spans(text.as_py().split(), doc_bounds.as_py() or [])
                for text, doc_bounds in zip(texts, bounds)
            ],
            result_type,
        )

    spans = find_duplicate_spans(docs, window, block_pieces)
    bounds_by_doc = spans.groupBy(DOCUMENT_KEY_COLUMNS).agg(
        F.flatten(F.collect_set(F.array("start", "stop"))).alias("bounds")
    )
    joined = _with_document_key(docs).join(
        broadcast_if_small(materialize(bounds_by_doc)), DOCUMENT_KEY_COLUMNS, "left"
    )
    return joined.select(
        "doc_id", remove_spans_udf(text_bytes(), "bounds").alias("rest")
    ).select("doc_id", "rest.*")


def find_duplicate_spans(
    docs: DataFrame, window: int = WINDOW_WORDS, block_pieces: int = MAX_BLOCK_SEGMENTS
) -> DataFrame:
    """Return duplicate spans (long factors) as ``doc_id``, ``checksum`` and the word offsets ``start`` and ``stop``.

    Spans may overlap. A seed with more than ``block_pieces`` segments is salted across several blocks. Spans with no
    match in their salted block are segmented again with longer seeds, up to a whole window, until each remaining
    seed fits in a single block.
    """
    ship_package(docs.sparkSession)
    seed_words = min(FIRST_SEED_WORDS, window)
    segments = _get_initial_segments(
        _with_document_key(docs).where(F.col("doc_id").isNotNull()),
        window,
        seed_words,
        block_pieces,
    )
    matched_spans = []
    for iteration in count():
        salt = F.pmod(
            F.xxhash64(*DOCUMENT_KEY_COLUMNS, "start", F.lit(iteration)), "blocks"
        )
        block = F.col("seed").bitwiseXOR(salt).alias("block")
        salted_df = segments.select(
            block,
            (F.col("blocks") > 1).alias("divided"),
            *DOCUMENT_KEY_COLUMNS,
            "start",
            "text",
        )
        sorted_df = salted_df.repartition("block").sortWithinPartitions(
            "block", "doc_id"
        )
        parsed_df = stored(
            sorted_df.mapInArrow(
                partial(_parse_blocks, window=window), f"{_SPAN_SCHEMA}, text string"
            ),
            "factors",
        )
        matched_spans.append(parsed_df.where("text IS NULL").drop("text"))
        unmatched_df = parsed_df.where("text IS NOT NULL")
        if unmatched_df.isEmpty():
            return reduce(DataFrame.union, matched_spans)
        seed_words = window - (window - seed_words) // 7
        segment_texts = partial(
            _segment_batches, window=window, seed_words=seed_words, with_text=True
        )
        segments = _filter_shared_seeds(
            unmatched_df.mapInArrow(
                segment_texts, f"{_SPAN_SCHEMA}, seed long, text string"
            ),
            block_pieces,
        )


def _with_document_key(docs: DataFrame) -> DataFrame:
    return docs.select(
        F.col("doc_id").cast("long"), F.hash("text").alias("checksum"), "text"
    )


def _get_initial_segments(
    docs: DataFrame, window: int, seed_words: int, block_pieces: int
) -> DataFrame:
    """Find segments with shared seeds using offsets only, then join back the text for just those segments."""
    segment_texts = partial(
        _segment_batches, window=window, seed_words=seed_words, with_text=False
    )
    texts = docs.select(
        *DOCUMENT_KEY_COLUMNS, F.lit(0).alias("start"), text_or_empty().alias("text")
    )
    shared_segments = _filter_shared_seeds(
        texts.mapInArrow(segment_texts, f"{_SPAN_SCHEMA}, seed long"), block_pieces
    )
    segments_by_doc = shared_segments.groupBy(DOCUMENT_KEY_COLUMNS).agg(
        F.collect_set(F.struct("start", "stop", "seed", "blocks")).alias("pieces")
    )

    def add_segment_text(words: Column) -> Column:
        def extract_text(segment: Column) -> Column:
            return F.array_join(
                F.slice(
                    words, segment["start"] + 1, segment["stop"] - segment["start"]
                ),
                " ",
            )

        return F.transform(
            "pieces", lambda segment: segment.withField("text", extract_text(segment))
        )

    return docs.join(segments_by_doc, DOCUMENT_KEY_COLUMNS).select(
        *DOCUMENT_KEY_COLUMNS, F.inline(let(text_words(), add_segment_text))
    )


def _filter_shared_seeds(segments: DataFrame, block_pieces: int) -> DataFrame:
    """Keep segments whose seed occurs in multiple documents, and add the number of ``blocks`` the seed needs."""
    segments = stored(segments, "pieces")
    is_shared = (F.min("doc_id") < F.max("doc_id")).alias("several")
    seed_counts = (
        segments.groupBy("seed")
        .agg(is_shared, F.count("*").alias(KEY_ROWS))
        .where("several")
        .drop("several")
    )
    block_counts = materialize(seed_counts).withColumn(
        "blocks", F.ceil(F.col(KEY_ROWS) / block_pieces)
    )
    return skew_join_with_counts(
        segments, block_counts, ["seed"], spread_by=[*DOCUMENT_KEY_COLUMNS, "start"]
    )


def _segment_batches(
    batches: Iterator[pa.RecordBatch], window: int, seed_words: int, with_text: bool
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_text_chunks(batches):
        words, word_counts = split_words(chunk["text"])
        row_idx, starts, stops, seeds = split_into_segments(
            hash_words(words), word_counts, window, seed_words
        )
        offsets = chunk["start"].to_numpy()[row_idx]
        columns = {name: chunk[name].take(row_idx) for name in DOCUMENT_KEY_COLUMNS}
        columns |= {"start": offsets + starts, "stop": offsets + stops, "seed": seeds}
        if with_text:
            segment_words = words.take(
                concat_ranges(
                    sizes_to_offsets(word_counts)[row_idx] + starts, stops - starts
                )
            )
            columns["text"] = pc.binary_join(
                to_list_array(segment_words, stops - starts), pa.scalar(" ", words.type)
            )
        yield pa.record_batch(columns)


def _parse_blocks(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_key(batches, "block"):
        by_block = groupby(batch.to_pylist(), itemgetter("block"))
        if rows := list(
            chain.from_iterable(
                _parse_block(segments, window) for _, segments in by_block
            )
        ):
            yield pa.record_batch(list(zip(*rows)), schema=_PARSED_SCHEMA)


def _parse_block(segments: Iterator[dict], window: int) -> Iterator[tuple]:
    """Yield matched spans in ``doc_id`` order, plus unmatched spans (with text) that may match in another block."""
    reference = ReferenceBlock(window)
    for doc_id, doc_segments in groupby(segments, itemgetter("doc_id")):
        new_segments = {}
        for checksum, offset, text, is_salted in set(
            map(itemgetter("checksum", "start", "text", "divided"), doc_segments)
        ):
            words = tuple(text.encode().split())
            factors = list(reference.factors(words))
            for start, stop in factors:
                yield doc_id, checksum, offset + start, offset + stop, None
            for start, stop in find_unmatched_spans(factors, len(words), window):
                new_segments[words] = None
                if is_salted:
                    yield doc_id, checksum, offset + start, offset + stop, b" ".join(
                        words[start:stop]
                    )
        for words in new_segments:
            reference.add(words)


def _remove_spans(words: list[bytes], bounds: list[int]) -> tuple[int, int, bytes]:
    remaining_words, cursor = [], 0
    for start, stop in sorted(zip(bounds[::2], bounds[1::2])):
        remaining_words += words[cursor:start]
        cursor = max(cursor, stop)
    remaining_words += words[cursor:]
    return len(words), len(words) - len(remaining_words), b" ".join(remaining_words)
