"""Verify that approximate queries stay within their documented error bounds."""

import numpy as np

from faremill.queries import cleaning, periods, store
from tests.compare import run_sql


def _join_exact_values(estimates, sql, data_dir):
    expected = run_sql(sql, data_dir).to_pandas()
    joined = estimates.toArrow().to_pandas().merge(expected)
    assert len(joined) == len(expected) == estimates.count()
    return joined


def _is_within_rank_error(estimate, totals, quantile, relative_error):
    min_rank = (totals < estimate).sum()
    max_rank = (totals <= estimate).sum()
    return min_rank <= (quantile + relative_error) * len(
        totals
    ) + 1 and max_rank >= max((quantile - relative_error) * len(totals) - 1, 1)


def test_approx_active_taxis_within_tolerance(spark, data_dir):
    exact_sql = " UNION ALL ".join(
        f"""SELECT '{unit}' AS frequency, date_trunc('{unit}', trip_start_timestamp)::DATE AS period_start,
            count(*) AS row_count, count(DISTINCT taxi_id) AS taxis
        FROM trips WHERE trip_start_timestamp IS NOT NULL GROUP BY 2"""
        for unit in ("day", "month", "year")
    )
    fleet_sizes = _join_exact_values(
        store.approx_active_taxis(spark, data_dir), exact_sql, data_dir
    )
    assert (
        abs(fleet_sizes.active_taxis - fleet_sizes.taxis)
        <= np.maximum(0.05 * fleet_sizes.taxis, 2)
    ).all()


def test_approx_monthly_quartiles_within_rank_error(spark, data_dir):
    exact_sql = """
        SELECT taxi_id, date_trunc('month', trip_start_timestamp)::DATE AS month_start, count(*) AS trip_count,
            list(trip_total) AS totals
        FROM trips WHERE trip_start_timestamp IS NOT NULL AND trip_total IS NOT NULL GROUP BY ALL"""
    for month in _join_exact_values(
        periods.approx_revenue_quantiles(spark, data_dir), exact_sql, data_dir
    ).to_dict("records"):
        assert all(
            _is_within_rank_error(month[f"total_{p}p"], month["totals"], p / 100, 0.01)
            for p in (25, 50, 75)
        )


def test_approx_duration_fences_use_quartiles_within_rank_error(spark, data_dir):
    exact_sql = """
        SELECT (floor(trip_seconds / width) * width)::BIGINT AS bucket_start, count(*) AS positive_totals,
            list(trip_total) AS totals
        FROM (SELECT *, if(trip_seconds < 3600, 600, 3600) AS width FROM trips)
        WHERE trip_seconds >= 0 AND trip_total > 0 GROUP BY ALL"""
    fences = _join_exact_values(
        cleaning.approx_duration_fences(spark, data_dir), exact_sql, data_dir
    )
    for bucket in fences.to_dict("records"):
        assert all(
            _is_within_rank_error(
                bucket[f"total_{p}p"], bucket["totals"], p / 100, 0.001
            )
            for p in (25, 75)
        )
    assert np.allclose(
        fences.upper_fence,
        fences.total_75p * (fences.total_75p / fences.total_25p) ** 1.5,
    )
