from collections import Counter
from itertools import product

import numpy as np
import pytest

from faremill.llm.mixing import (
    assign_round_robin_weights,
    allocate_word_budget,
    mix_sources,
    plan_mix,
)
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_documents_df,
    generate_text,
    split_words,
)

SOURCES = ["web"] * 6 + ["Books"] * 3 + ["code"] * 2 + [None]
ROWS = [(i, generate_text(i, 20 + i * 7 % 190), SOURCES[i % 12]) for i in range(400)]


def reference_mix_targets(sizes):
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights, capped = {
        source: 1 + index % 3 for index, source in enumerate(sorted_sources)
    }, {}
    while True:
        scale = (sum(sizes.values()) - sum(capped.values())) / sum(
            weights[s] for s in sizes if s not in capped
        )
        targets = {source: weights[source] * scale for source in sizes} | capped
        if not (
            newly_capped := {
                source: 3 * size
                for source, size in sizes.items()
                if targets[source] > 3 * size
            }
        ):
            return targets
        capped |= newly_capped


def test_budget_allocation_error_matches_brute_force():
    rng = np.random.default_rng(0)
    for _ in range(300):
        lengths = np.unique(rng.integers(1, 40, 4)) * rng.choice([1, 1, 6, 701])
        counts = rng.integers(1, 5, len(lengths))
        budget = int(rng.integers(1, lengths @ counts + 1))
        min_error = min(
            abs(lengths @ allocation - budget)
            for allocation in product(*(range(count + 1) for count in counts))
        )
        quotas = allocate_word_budget(lengths, counts, budget, rng)
        assert abs(lengths @ quotas - budget) == min_error
        assert ((0 <= quotas) & (quotas <= counts)).all()


def test_large_budget_is_met_exactly_and_preserves_length_distribution():
    lengths = np.arange(3, 20_000)
    counts = 10**11 // lengths**2
    budget = int(lengths @ counts) // 3
    quotas = allocate_word_budget(lengths, counts, budget, np.random.default_rng(0))
    assert lengths @ quotas == budget
    assert np.abs(quotas / counts - 1 / 3).max() < 0.1


def test_sources_meet_target_word_counts(spark):
    rows = ROWS + EDGE_CASE_ROWS
    docs = make_documents_df(spark, rows)
    plan = plan_mix(docs, assign_round_robin_weights(docs, (1, 2, 3))).collect()
    sizes, sampled_sizes = Counter(), Counter()
    for _, text, source in rows:
        sizes[source] += len(split_words(text))
    targets = reference_mix_targets(sizes)
    assert Counter((row.doc_id, row.size) for row in plan) == Counter(
        (row[0], len(split_words(row[1]))) for row in rows
    )
    for row in plan:
        sampled_sizes[row.source] += row.taken
        assert (row.source_size, row.target) == (
            sizes[row.source],
            pytest.approx(targets[row.source]),
        )
        assert row.taken == row.copies * row.size and 0 <= row.copies <= 3
    # The only document in "books" is too long for that source to get any closer to its target.
    assert sampled_sizes == {
        source: round(target) for source, target in targets.items()
    } | {"books": 30_000}


def test_sampling_depends_on_seed_not_partitioning(spark):
    docs = make_documents_df(spark, ROWS)
    weights_df = spark.createDataFrame(
        [("web", 1.0), (None, 1.0), ("code", 0.0)], "source string, weight double"
    )
    baseline, repartitioned, reseeded = (
        sorted(plan_mix(df, weights_df, max_repeats=9, seed=seed).collect())
        for df, seed in [(docs, 0), (docs.repartition(5), 0), (docs, 1)]
    )
    assert baseline == repartitioned != reseeded
    assert {row.source for row in baseline if row.copies} == {"web", None}


def test_mix_repeats_whole_rows_according_to_plan(spark):
    docs = make_documents_df(spark, ROWS[:60] + EDGE_CASE_ROWS)
    weights_df = assign_round_robin_weights(docs, (1, 2, 3))
    planned_counts = Counter(
        row.doc_id
        for row in plan_mix(docs, weights_df).collect()
        for _ in range(row.copies)
    )
    mixed = mix_sources(docs, weights_df).collect()
    assert Counter(row.doc_id for row in mixed) == planned_counts
    assert set(mixed) <= set(docs.collect())


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_handles_input_without_words(spark, rows):
    docs = make_documents_df(spark, rows)
    assert [
        row.taken
        for row in plan_mix(docs, assign_round_robin_weights(docs, (1, 2))).collect()
    ] == [0] * len(rows)
