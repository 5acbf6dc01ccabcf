"""Verify that every query with a SQL equivalent returns the same rows as its reference SQL."""

import pytest

from faremill.queries import (
    cleaning,
    cleaning_sql,
    forecasts,
    forecasts_sql,
    periods,
    periods_sql,
    store,
    store_sql,
    taxis,
    taxis_sql,
)
from tests.compare import assert_same_rows, run_sql

SQL_MODULES = {
    store: store_sql,
    cleaning: cleaning_sql,
    periods: periods_sql,
    taxis: taxis_sql,
    forecasts: forecasts_sql,
}
QUERY_SQL_PAIRS = {
    name.lower(): (getattr(module, name.lower()), sql)
    for module, sql_module in SQL_MODULES.items()
    for name, sql in vars(sql_module).items()
    if name[0].isupper() and callable(getattr(module, name.lower(), None))
}
# Reports with a fixed output shape, and queries that compute input statistics up front.
SENSITIVE_TO_EMPTY_INPUT = [
    "attrition_report",
    "break_hours",
    "clean_with_rule_sets",
    "cleaning_audit",
    "feature_matrix",
    "federal_holidays",
    "merge_trip_batches",
    "outlier_flag_agreement",
    "preview_trip_rows",
    "revenue_by_frequency",
    "share_box_stats",
    "trip_health_report",
    "trip_histograms",
    "upsert_monthly_stats",
    "year_over_year_fit",
]


@pytest.mark.parametrize("name", QUERY_SQL_PAIRS)
def test_matches_sql_on_sample_with_edge_cases(name, run_query, data_dir):
    query, sql = QUERY_SQL_PAIRS[name]
    expected = run_sql(sql, data_dir)
    assert len(expected) > 0
    assert_same_rows(run_query(query, data_dir), expected)


@pytest.mark.parametrize("name", SENSITIVE_TO_EMPTY_INPUT)
def test_matches_sql_on_empty_tables(name, run_query, empty_dir):
    query, sql = QUERY_SQL_PAIRS[name]
    assert_same_rows(run_query(query, empty_dir), run_sql(sql, empty_dir))
