"""Mixes sources to target weights by sampling whole documents, solving each source's word budget as a subset sum."""

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faremill.llm.text import text_words
from faremill.operators.joins import KEY_ROWS, skew_join_with_counts
from faremill.operators.ranking import with_position
from faremill.session import materialize
from faremill.shipping import ship_package

MAX_REPEATS = 3
# Word counts to reserve for the knapsack solver, tried in order until the budget is met exactly.
KNAPSACK_MARGINS = (2**12, 2**16, 2**20)


def plan_mix(
    docs: DataFrame, weights: DataFrame, max_repeats: int = MAX_REPEATS, seed: int = 0
) -> DataFrame:
    """Compute how many copies of each document the mix includes.

    The corpus word count is divided among sources by ``weights`` (``source``, ``weight``). Each target is capped at
    ``max_repeats`` times the source size, and the excess is redistributed. Each source gets as many full passes as fit.
    For the remainder, its documents are counted by exact length, ``allocate_word_budget`` sets a quota per length, and
    a seeded hash selects the documents. Returns ``doc_id``, ``size`` in words, ``source_size``, ``target``, ``taken``
    words, ``copies`` and ``source`` for every row.

    Null is treated as a separate source, and sources without a positive weight get no copies. Null and empty texts have
    size 0 and no copies. Duplicate rows and rows with a null id count as separate documents. Other columns are
    ignored, and empty input gives empty output.
    """
    plan = _build_mix_plan(docs, weights, max_repeats, seed).withColumn(
        "taken", F.col("copies") * F.col("size")
    )
    return plan.select(
        "doc.doc_id",
        "size",
        "source_size",
        "target",
        "taken",
        "copies",
        "origin.source",
    )


def mix_sources(
    docs: DataFrame, weights: DataFrame, max_repeats: int = MAX_REPEATS, seed: int = 0
) -> DataFrame:
    """Return each row of ``docs``, with all its columns, as many times as ``plan_mix`` specifies.

    Rows with the same id, source and text are treated as duplicates, and an arbitrary one is used for all their copies.
    """
    selected = _build_mix_plan(docs, weights, max_repeats, seed).where("copies > 0")
    copies = selected.groupBy("doc").agg(F.sum("copies").alias("copies"))
    rows = (
        docs.select(_document_key().alias("doc"), F.struct("*").alias("row"))
        .join(copies, "doc")
        .dropDuplicates(["doc"])
    )
    return rows.withColumn("copy", F.explode(F.sequence(F.lit(1), "copies"))).select(
        "row.*"
    )


def assign_round_robin_weights(docs: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Assign ``weights`` round-robin to the sources, sorted by code point with nulls last."""
    ranked = with_position(
        docs.select("source").distinct(), [F.asc_nulls_last("source")]
    )
    weight_index = (F.col("position") % len(weights)).cast("int")
    return ranked.select(
        "source",
        F.get(F.lit([float(weight) for weight in weights]), weight_index).alias(
            "weight"
        ),
    )


def allocate_word_budget(
    lengths: np.ndarray, counts: np.ndarray, budget: int, rng: np.random.Generator
) -> np.ndarray:
    """Return how many documents of each positive length to sample so that their word count is closest to ``budget``.

    Each length first gets a proportional quota, which preserves the length distribution. Some documents are then
    released, and a bounded knapsack fills the remaining budget.
    """
    gcd = np.gcd.reduce(lengths)
    lengths, budget = lengths // gcd, budget / gcd
    quotas = _allocate_proportionally(lengths, counts, budget, rng)
    for margin in KNAPSACK_MARGINS:
        remaining = budget - lengths @ quotas
        for index in rng.permutation(len(lengths)):
            if remaining >= margin:
                break
            released = min(
                quotas[index], math.ceil((margin - remaining) / lengths[index])
            )
            quotas[index] -= released
            remaining += released * lengths[index]
        is_exhaustive = not quotas.any()
        quotas += _solve_knapsack(lengths, counts - quotas, remaining, rng)
        if is_exhaustive or abs(lengths @ quotas - budget) <= 0.5:
            break
    return quotas


def _allocate_proportionally(
    lengths: np.ndarray, counts: np.ndarray, budget: float, rng: np.random.Generator
) -> np.ndarray:
    """Stochastically round each length's share of the budget, carrying the rounding error in words to the next."""
    fractions, quotas = np.modf(counts * (budget / (lengths @ counts)))
    carry = 0.0
    for index in rng.permutation(np.flatnonzero(fractions)):
        carry += fractions[index] * lengths[index]
        if carry > rng.random() * lengths[index]:
            quotas[index] += 1
            carry -= lengths[index]
    return quotas.astype(np.int64)


def _solve_knapsack(
    lengths: np.ndarray, available: np.ndarray, target: float, rng: np.random.Generator
) -> np.ndarray:
    """Return counts, capped at ``available``, whose word total is closest to ``target``. Ties go to the lower total."""
    budget = round(target)
    max_total = math.ceil(2 * target)
    reachable = np.zeros(max_total + 1, bool)
    backpointers = np.zeros(max_total + 1, np.int32)
    reachable[0] = True
    items = []
    for index in rng.permutation(np.flatnonzero(available)):
        # Binary splitting: items of 1, 2, 4, ... documents can sum to any count up to the number available.
        remaining = min(available[index], max_total // lengths[index])
        count = 1
        while remaining and not reachable[budget]:
            count = min(count, remaining)
            num_words = count * lengths[index]
            totals = (
                np.flatnonzero(reachable[:-num_words] > reachable[num_words:])
                + num_words
            )
            reachable[totals], backpointers[totals] = True, len(items)
            items.append((index, count))
            remaining, count = remaining - count, 2 * count
    totals = np.flatnonzero(reachable)
    total = totals[np.abs(totals - target).argmin()]
    selected = np.zeros_like(available)
    while total:
        index, count = items[backpointers[total]]
        selected[index] += count
        total -= count * lengths[index]
    return selected


def _document_key() -> Column:
    return F.struct(
        "doc_id", F.xxhash64("source", "text", F.isnull("source")).alias("content")
    )


def _build_mix_plan(
    docs: DataFrame, weights: DataFrame, max_repeats: int, seed: int
) -> DataFrame:
    ship_package(docs.sparkSession)
    # Wrap the source in a struct to get a null-safe join key.
    source_key = F.struct("source").alias("origin")
    sizes = materialize(
        docs.select(
            _document_key().alias("doc"),
            source_key,
            F.size(text_words()).cast("long").alias("size"),
        )
    )
    histogram = materialize(
        sizes.groupBy("origin", "size").agg(F.count("*").alias(KEY_ROWS))
    )
    source_weights = (
        weights.where("weight > 0")
        .groupBy(source_key)
        .agg(F.max("weight").cast("double").alias("weight"))
    )
    sources = histogram.groupBy("origin").agg(
        F.sum(F.col("size") * F.col(KEY_ROWS)).alias("source_size")
    )
    targets = _with_target_word_counts(
        materialize(
            sources.join(source_weights, "origin", "left").fillna(0.0, ["weight"])
        ),
        max_repeats,
    )

    # Each source has one row per distinct length, so group size is bounded by its longest document's word count.
    by_source = histogram.join(targets, "origin").withColumn(
        "seed", F.xxhash64(F.lit(seed), "origin")
    )
    schema = f"{by_source.schema.toDDL()}, passes long, quota long"
    quotas = materialize(
        by_source.groupBy("origin").applyInArrow(_allocate_source_quotas, schema)
    )

    hashed = sizes.withColumn("draw", F.xxhash64(F.lit(seed), "doc"))
    ranked = with_position(hashed, ["draw", "doc"], by=["origin", "size"])
    copies = F.col("passes") + (F.col("position") < F.col("quota")).cast("long")
    return skew_join_with_counts(
        ranked, quotas, ["origin", "size"], spread_by=["position"]
    ).withColumn("copies", copies)


def _with_target_word_counts(sources: DataFrame, max_repeats: int) -> DataFrame:
    """Compute targets by water-filling: raise the words per unit weight until uncapped sources absorb the excess."""
    size = F.col("source_size")
    weight = F.col("weight")
    cap = size * max_repeats
    scale = 0.0
    while True:
        is_capped = weight * scale >= cap
        remaining = F.sum(size) - F.sum(F.when(is_capped, cap).otherwise(0))
        next_scale = sources.agg(
            F.try_divide(remaining, F.sum(F.when(~is_capped, weight)))
        ).first()[0]
        if next_scale is None or next_scale <= scale:
            return sources.select(
                "origin",
                size,
                F.least(weight * scale, cap.cast("double")).alias("target"),
            )
        scale = next_scale


def _allocate_source_quotas(histogram: pa.Table) -> pa.Table:
    histogram = histogram.sort_by("size")
    lengths = histogram["size"].to_numpy()
    counts = histogram[KEY_ROWS].to_numpy()
    target, source_size, seed = (
        histogram[name][0].as_py() for name in ("target", "source_size", "seed")
    )
    passes, budget = divmod(round(target), max(source_size, 1))
    quotas = np.zeros_like(counts)
    non_empty = lengths > 0
    if budget:
        quotas[non_empty] = allocate_word_budget(
            lengths[non_empty],
            counts[non_empty],
            budget,
            np.random.default_rng(seed % 2**64),
        )
    return histogram.append_column("passes", [passes * non_empty]).append_column(
        "quota", [quotas]
    )
