"""Trains a probabilistic suffix tree on the words of a corpus, and scores documents with it.

Tokens are ASCII-lowercased words, plus one end token per text. Every vocabulary word has its own symbol. The
vocabulary and the tree levels are DataFrames that grow with the corpus and are never collected to the driver.

Texts traverse the tree in blocks, with one join per level. A block holds the keys of the candidate sequences for the
next level, a bitmap of their end positions (``ends``) and, when scoring, the running totals of its texts. A sequence
can only be in the tree if its suffix is, so all other sequences are pruned before counting or lookup.
"""

from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faremill.llm.batches import (
    to_list_array,
    sizes_to_offsets,
    concat_ranges,
    slice_by_size,
)
from faremill.llm.frames import stored
from faremill.llm.key_blocks import (
    KEY_COLUMNS,
    Step,
    block_steps,
    get_num_buckets,
    count_keys,
    partition_keys,
    split_into_join_batches,
    join_keys,
    pack,
    unpack,
)
from faremill.llm.suffix_tree import NO_CONTEXT, Level
from faremill.llm.text import split_words, text_or_empty
from faremill.llm.word_blocks import count_words, join_words, pack_words
from faremill.session import setting
from faremill.shipping import ship_package
from faremill.sources.files import staged

# Marks the end of a text, or its start when used as a context. Words are never empty, so it cannot collide.
END_TOKEN = ""
BLOCK_BYTES = 2**23
_TOTALS = "n_tokens array<long>, n_known array<long>, base_score array<double>, score array<double>"
_PENDING = f"ends binary, {KEY_COLUMNS}"


@dataclass(frozen=True)
class TreeSettings:
    """Pruning thresholds for the tree. None depends on the size of the corpus.

    A context has at most ``depth`` tokens and occurs at least ``min_context_count`` times. A word that follows it at
    least ``min_sequence_count`` times gets its own probability; other words back off to the parent's, rescaled.
    """

    depth: int = 3
    min_context_count: int = 20
    min_sequence_count: int = 4
    min_divergence: float = 2.0


@dataclass(frozen=True)
class LanguageModel:
    """A trained model. The first of its ``levels`` is the vocabulary, whose sequences also have a ``word`` column."""

    levels: tuple[Level, ...]
    train_tokens: int
    # Denominator for add-one smoothing: the smoothed counts of all tokens plus one unknown word.
    mass: int
    # Exclusive upper bound on symbols. The last symbol represents unknown words.
    width: int


def train_language_model(
    docs: DataFrame, settings: TreeSettings = TreeSettings()
) -> LanguageModel:
    """Count the tokens in the ``text`` column, then grow the tree with one counting pass per level.

    Null and empty texts consist of a single end token, and duplicate rows are each counted. A model trained on empty
    input gives every token probability 1.
    """
    spark = docs.sparkSession
    ship_package(spark)
    is_frequent = F.col("count") >= settings.min_context_count
    with _prefer_hash_joins(spark), block_steps(spark) as checkpoint:
        blocks = checkpoint(
            _tokenize_into_blocks(docs.select(F.lit(0).alias("doc_id"), "text"))
        )
        num_tokens = _count_tokens(blocks)
        num_buckets = get_num_buckets(spark, num_tokens)
        vocabulary = stored(count_words(blocks, num_buckets), "vocabulary")
        vocab_size, max_symbol = vocabulary.agg(F.count("*"), F.max("key")).first()
        smoothed_total = num_tokens + vocab_size + 1
        probability = (F.col("count") + 1) / smoothed_total
        root = vocabulary.withColumns(
            {
                "id": F.when(is_frequent, F.col("key")).otherwise(NO_CONTEXT),
                "parent": F.lit(0).cast("long"),
                "chance": probability,
                "weight": F.log10(probability),
            }
        )

        levels = [Level(root)]
        num_symbols = (max_symbol or 0) + 2
        traversal = _TreeTraversal(num_symbols, num_buckets, scored=False)
        context_id = F.when(
            is_frequent & (F.col("key") % num_symbols != 0), F.col("id")
        ).otherwise(NO_CONTEXT)
        for depth in range(settings.depth):
            sequences = levels[-1].sequences.where(
                is_frequent | (F.col("count") >= settings.min_sequence_count)
            )
            (max_context_id,) = (
                sequences.where(F.col("id") != NO_CONTEXT).agg(F.max("id")).first()
            )
            if max_context_id is None:
                break
            if (max_context_id + 1) * num_symbols >= 2**63:
                raise OverflowError(
                    f"{max_context_id + 1} contexts times {num_symbols} symbols do not fit a 64-bit key"
                )
            if depth:
                blocks = traversal.descend(
                    split_into_join_batches(blocks, num_tokens), sequences, checkpoint
                )
            else:
                blocks = traversal.at_root(
                    [blocks], sequences, smoothed_total, checkpoint
                )
            counts = count_keys(blocks, num_buckets, settings.min_sequence_count)
            with staged(counts.withColumn("id", context_id)) as staged_counts:
                levels.append(
                    levels[-1].grown(
                        staged_counts, num_symbols, settings.min_divergence
                    )
                )
    return LanguageModel(tuple(levels), num_tokens, smoothed_total, num_symbols)


def score_documents(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``n_known``, ``train_tokens``, ``base_score`` and ``score`` for every row.

    ``score`` is the log10 probability of the whole text. ``base_score`` uses only the unigram (root) level, which gives
    a token ``(count + 1) / (tokens + distinct tokens + 1)``. All unknown words are treated as one word with count 0.
    Each word and sequence is looked up once per block, regardless of its frequency in ``docs``.

    Null and empty texts consist of a single end token. Duplicate rows and rows with a null id are scored normally,
    other columns are ignored, and empty input gives empty output.
    """
    spark = docs.sparkSession
    ship_package(spark)
    root, *deeper_levels = (
        level.weights(next_level)
        for level, next_level in pairwise([*model.levels, None])
    )
    with _prefer_hash_joins(spark), block_steps(spark) as checkpoint:
        blocks = checkpoint(_tokenize_into_blocks(docs))
        num_tokens = _count_tokens(blocks)
        traversal = _TreeTraversal(
            model.width,
            get_num_buckets(spark, max(num_tokens, model.train_tokens)),
            scored=True,
        )
        blocks = traversal.at_root(
            split_into_join_batches(blocks, num_tokens), root, model.mass, checkpoint
        )
        for weights in deeper_levels:
            blocks = traversal.descend(
                split_into_join_batches(blocks, num_tokens), weights, checkpoint
            )
        doc_rows = F.inline(
            F.arrays_zip("doc_id", "n_tokens", "n_known", "base_score", "score")
        )
        scores = stored(blocks.select(doc_rows), "scores")
    train_tokens = F.lit(model.train_tokens).cast("long").alias("train_tokens")
    return scores.select(
        "doc_id", "n_tokens", "n_known", train_tokens, "base_score", "score"
    )


def _prefer_hash_joins(spark: SparkSession) -> AbstractContextManager[None]:
    """Let AQE join levels with a shuffled hash join, avoiding a sort, when every partition of one side is small."""
    advisory_size = spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    return setting(
        spark, "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold", advisory_size
    )


def _tokenize_into_blocks(docs: DataFrame) -> DataFrame:
    """Return blocks of whole texts, with the distinct ``words``, their ``counts``, and the tokens' ``codes``."""

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in slice_by_size(
                pc.binary_length(batch["text"]).to_numpy(), BLOCK_BYTES
            ):
                words, sizes = split_words(pc.ascii_lower(batch["text"][row_slice]))
                encoded = words.dictionary_encode()
                offsets = sizes_to_offsets(sizes + 1)
                codes = np.full(offsets[-1], len(encoded.dictionary))
                codes[concat_ranges(offsets[:-1], sizes)] = encoded.indices.to_numpy()
                vocab = pa.concat_arrays(
                    [encoded.dictionary, pa.array([END_TOKEN], words.type)]
                )
                doc_cols = _to_single_row(
                    doc_id=batch["doc_id"][row_slice], n_tokens=sizes + 1
                )
                token_cols = {
                    "words": [pack_words(vocab)],
                    "counts": [pack(np.bincount(codes))],
                    "codes": [pack(codes)],
                }
                yield pa.record_batch(doc_cols | token_cols)

    schema = f"{_get_ids_field_ddl(docs)}, n_tokens array<long>, words binary, counts binary, codes binary"
    blocks = docs.select("doc_id", text_or_empty().alias("text")).mapInArrow(
        tokenize, schema
    )
    return blocks.withColumn("block", F.monotonically_increasing_id())


def _count_tokens(blocks: DataFrame) -> int:
    return (
        blocks.select(F.explode("n_tokens").alias("n")).agg(F.sum("n")).first()[0] or 0
    )


@dataclass(frozen=True)
class _TreeTraversal:
    """Traverses the tree level by level, scoring the blocks' texts if ``scored`` and otherwise counting sequences."""

    width: int
    buckets: int
    scored: bool

    def at_root(
        self,
        batches: list[DataFrame],
        vocabulary: DataFrame,
        smoothed_total: int,
        checkpoint: Step,
    ) -> DataFrame:
        """Encode the words of tokenized blocks as symbols and, when scoring, compute their context-free scores."""

        def encode(
            block: pa.Table,
            matched_indices: np.ndarray,
            matches: Mapping[str, np.ndarray],
        ) -> pa.Table:
            entries = _entries(block, matched_indices)
            columns = {"block": block["block"]}

            def map_to_tokens(values: np.ndarray, default: float) -> np.ndarray:
                return np.append(values, default)[entries]

            if self.scored:
                sizes = block["n_tokens"][0].values.to_numpy()
                unknown_score = np.log10(1 / smoothed_total)
                sum_by_doc = partial(
                    np.add.reduceat, indices=sizes_to_offsets(sizes)[:-1]
                )
                columns |= {"doc_id": block["doc_id"]} | _to_single_row(
                    n_tokens=sizes,
                    n_known=sum_by_doc(entries >= 0),
                    base_score=sum_by_doc(
                        map_to_tokens(
                            np.log10((matches["count"] + 1) / smoothed_total),
                            unknown_score,
                        )
                    ),
                    score=sum_by_doc(map_to_tokens(matches["weight"], unknown_score)),
                )
            # The last text's end token wraps around to act as the first text's start context.
            ends = np.flatnonzero(
                np.roll(map_to_tokens(matches["frequent"] > 0, False), 1)
                & (entries >= 0)
            )
            symbols = map_to_tokens(matches["key"], self.width - 1)
            return pa.table(
                columns
                | self._pending(ends, symbols[ends - 1] * self.width + symbols[ends])
            )

        # A word's key doubles as its context id.
        lookup_cols = [
            "word",
            "key",
            (F.col("id") != NO_CONTEXT).cast("long").alias("frequent"),
        ]
        schema = "block long"
        if self.scored:
            lookup_cols += ["count", "weight"]
            schema += f", {batches[0].select('doc_id').schema.toDDL()}, {_TOTALS}"
        return join_words(
            batches,
            vocabulary.select(*lookup_cols),
            self.buckets,
            encode,
            f"{schema}, {_PENDING}",
            checkpoint,
        )

    def descend(
        self, batches: list[DataFrame], sequences: DataFrame, checkpoint: Step
    ) -> DataFrame:
        """Add a level's weights to the scores, and extend each sequence that is a context by its next symbol."""

        def extend(
            block: pa.Table,
            matched_indices: np.ndarray,
            matches: Mapping[str, np.ndarray],
        ) -> pa.Table:
            entries = _entries(block, matched_indices)
            columns = dict(zip(block.column_names, block.columns))
            end_mask = np.unpackbits(
                np.frombuffer(block["ends"][0].as_buffer(), np.uint8)
            ).view(bool)
            matched = np.flatnonzero(entries >= 0)
            ends = np.flatnonzero(end_mask)[matched]
            entries = entries[matched]
            if self.scored:
                sizes, scores = (
                    block[name][0].values.to_numpy() for name in ("n_tokens", "score")
                )
                doc_indices = np.repeat(
                    np.arange(len(sizes)),
                    np.diff(np.searchsorted(ends, sizes_to_offsets(sizes))),
                )
                columns |= _to_single_row(
                    score=scores
                    + np.bincount(doc_indices, matches["weight"][entries], len(sizes))
                )
            contexts = (matches["context"] + NO_CONTEXT)[entries]
            prefix_indices = np.flatnonzero(
                (contexts[:-1] != NO_CONTEXT) & (np.diff(ends) == 1)
            )
            keys = (
                contexts[prefix_indices] * self.width
                + matches["symbol"][entries[prefix_indices + 1]]
            )
            return pa.table(columns | self._pending(ends[prefix_indices] + 1, keys))

        # Shift ids to be non-negative, since a negative value needs all eight bytes when packed.
        context = (F.col("id") - NO_CONTEXT).alias("context")
        symbol = (F.col("key") % self.width).alias("symbol")
        lookup_df = sequences.select(
            "key", context, symbol, *(["weight"] if self.scored else [])
        )
        return join_keys(batches, lookup_df, self.buckets, extend, checkpoint)

    def _pending(self, ends: np.ndarray, keys: np.ndarray) -> dict[str, pa.Array]:
        end_mask = np.zeros(ends.max(initial=0) + 1, bool)
        end_mask[ends] = True
        return {"ends": pa.array([np.packbits(end_mask).tobytes()])} | partition_keys(
            keys, self.buckets, not self.scored
        )


def _entries(block: pa.Table, matched_indices: np.ndarray) -> np.ndarray:
    """Return the position in ``matched_indices`` of each of a block's ``codes``, or -1 if it is unmatched."""
    codes = unpack(block["codes"][0])
    positions = np.full(codes.max(initial=0) + 1, -1)
    positions[matched_indices] = np.arange(len(matched_indices))
    return positions[codes]


def _get_ids_field_ddl(docs: DataFrame) -> str:
    return docs.select(F.array("doc_id").alias("doc_id")).schema.toDDL()


def _to_single_row(**columns: np.ndarray | pa.Array) -> dict[str, pa.ListArray]:
    return {
        name: to_list_array(values, np.array([len(values)]))
        for name, values in columns.items()
    }
