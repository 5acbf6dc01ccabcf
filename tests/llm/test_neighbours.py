from itertools import product

import numpy as np
import pytest

from faremill.llm.hilbert import hilbert_index
from faremill.llm.neighbours import CurveSearchSettings, nearest_neighbours
from tests.llm.corpora import with_clashing_columns


def table(spark, rows):
    return with_clashing_columns(
        spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    )


def compute_recall(spark, vectors, search_settings):
    vectors = vectors.astype(np.float32).astype(float)
    df = table(spark, list(enumerate(vectors.tolist())))
    actual = nearest_neighbours(
        df, df.where("vec_id % 10 = 0"), 10, search_settings
    ).collect()
    scores = vectors @ vectors.T
    np.fill_diagonal(scores, -np.inf)
    expected = {
        (query_id, vec_id)
        for query_id in range(0, len(vectors), 10)
        for vec_id in np.argsort(-scores[query_id])[:10]
    }
    assert len(actual) == len(expected)
    assert all(
        row.score == pytest.approx(scores[row.query_id, row.vec_id], rel=1e-12)
        for row in actual
    )
    return len(expected & {(row.query_id, row.vec_id) for row in actual}) / len(
        expected
    )


@pytest.mark.parametrize(("dimensions", "bits"), [(1, 4), (2, 4), (3, 3), (5, 2)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(dimensions, bits):
    cells = np.array(list(product(range(2**bits), repeat=dimensions)))
    indices = hilbert_index(cells, bits)
    assert sorted(indices) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(indices)], axis=0)).sum(axis=1) == 1).all()


def test_narrow_window_achieves_high_recall_on_clustered_vectors(spark):
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(100, 32))[rng.integers(100, size=3000)] + rng.normal(
        0, 0.1, (3000, 32)
    )
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    assert (
        compute_recall(spark, vectors, CurveSearchSettings(window=40, block_rows=32))
        >= 0.9
    )


def test_window_widens_for_unclustered_vectors(spark, settings):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "37"})
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(2000, 48)) * rng.uniform(0.5, 2, (2000, 1))
    assert (
        compute_recall(spark, vectors, CurveSearchSettings(probes=50, block_rows=64))
        >= 0.9
    )


def test_breaks_ties_between_duplicates_by_smallest_id(spark):
    df = table(spark, [(vec_id, [0.1, 0.7, 0.3]) for vec_id in range(600)])
    actual = nearest_neighbours(
        df, df.where("vec_id IN (1, 400)"), 3, CurveSearchSettings(block_rows=16)
    ).collect()
    assert sorted(row[:3] for row in actual) == [
        (1, 1, 0),
        (1, 2, 2),
        (1, 3, 3),
        (400, 1, 0),
        (400, 2, 1),
        (400, 3, 2),
    ]


def test_handles_edge_case_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [float("nan"), 1.0],
        [float("-inf"), 1.0],
    ]
    valid_vector_rows = [
        (0, [1.0, 2.0]),
        (1, [3.0]),
        (2, [-1.0, -1.0]),
        (2, [-1.0, -1.0]),
        (None, [9.0, 9.0]),
    ]
    df = table(spark, [*valid_vector_rows, *enumerate(invalid_vectors, 10)])
    actual = nearest_neighbours(df, df.where("vec_id != 1"), 5).collect()
    assert sorted(map(tuple, actual)) == [
        (0, 1, 1, 3.0),
        (0, 2, 2, -3.0),
        (2, 1, 0, -3.0),
        (2, 2, 1, -3.0),
    ]


def test_returns_no_rows_without_queries_or_candidates(spark):
    single_df = table(spark, [(0, [1.0])])
    empty_df = table(spark, [])
    for candidates, queries in [
        (empty_df, empty_df),
        (empty_df, single_df),
        (single_df, empty_df),
        (single_df, single_df),
    ]:
        assert nearest_neighbours(candidates, queries, 3).count() == 0
