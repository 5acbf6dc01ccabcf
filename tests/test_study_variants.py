"""Validate studies with custom periods, extra features and late trips against SQL and NumPy least squares."""

import math
from datetime import datetime

import numpy as np
import pytest
from pyspark.sql import functions as F

from faremill.functions.periods import (
    Every,
    period_index,
    period_start,
    periods_of_year,
)
from faremill.operators.activity import AREA_FAMILIES, IDLE_FAMILIES
from faremill.operators.matrix import SERIES_COLUMNS
from faremill.plans.study import StudySettings
from faremill.queries import (
    cleaning_sql,
    models,
    periods_sql,
    store_sql,
    taxis,
    taxis_sql,
)
from tests.compare import assert_same_rows, run_sql


def assert_best_fit(result_pdf, feature_families, prediction_col):
    train_pdf = result_pdf[result_pdf.split == "train"]
    design_matrix = np.hstack(
        [
            np.ones((len(train_pdf), 1)),
            *(np.stack(train_pdf[family]) for family in feature_families),
        ]
    )
    ols_residuals = (
        design_matrix @ np.linalg.lstsq(design_matrix, train_pdf.actual)[0]
        - train_pdf.actual
    )
    assert (
        np.sqrt(np.mean((train_pdf[prediction_col] - train_pdf.actual) ** 2))
        <= 1.001 * np.sqrt(np.mean(ols_residuals**2)) + 1
    )
    assert len(result_pdf) - len(train_pdf) == math.ceil(len(result_pdf) / 5)


@pytest.mark.parametrize(
    ("count", "unit", "periods", "start"),
    [
        (6, "hour", 1460, "2015-03-08 00:00"),
        (10, "day", 37, "2015-03-02"),
        (2, "week", 27, "2015-02-23"),
        (5, "month", 3, "2015-01-01"),
        (2, "year", 1, "2015-01-01"),
    ],
)
def test_multi_unit_periods_are_anchored_to_start_of_year(
    spark, count, unit, periods, start
):
    frequency = Every(count, unit, 2015)
    timestamp = F.lit("2015-03-08 02:30").cast("timestamp_ntz")
    actual_start = (
        spark.range(1)
        .select(period_start(period_index(timestamp, frequency), frequency))
        .first()[0]
    )
    assert (periods_of_year(2015, frequency), actual_start) == (
        range(periods),
        datetime.fromisoformat(start),
    )


def test_rejects_out_of_range_label_period():
    with pytest.raises(ValueError, match="y_1 to y_4"):
        StudySettings(label_period=Every(1, "quarter"), label="y_5")


def test_quarterly_labels_equal_sum_of_monthly_labels(spark, data_dir):
    quarter_exprs = ", ".join(
        f"y_{3 * quarter - 2} + y_{3 * quarter - 1} + y_{3 * quarter} AS y_{quarter}"
        for quarter in range(1, 5)
    )
    expected = run_sql(
        f"SELECT taxi_id, trip_year, y_total, {quarter_exprs} FROM ({taxis_sql.REVENUE_LABELS})",
        data_dir,
    )
    assert_same_rows(taxis.quarterly_revenue_labels(spark, data_dir), expected)


def test_biweekly_features_predict_first_quarter_revenue(spark, data_dir):
    result = models.configured_revenue_study(spark, data_dir).toArrow()
    period_expr = (
        "date_diff('day', DATE '2014-12-29', trip_start_timestamp::DATE) // 14"
    )
    sum_exprs = ", ".join(
        f"sum(if(trip_year = 2015 AND {period_expr} = {period}, trip_total, 0))"
        for period in range(27)
    )
    expected_sql = f"""
        SELECT taxi_id, sum(if(trip_year = 2016 AND quarter(trip_start_timestamp) = 1, trip_total, 0)) AS actual,
            [{sum_exprs}] AS total_sum
        FROM ({cleaning_sql.CLEAN_TRIPS}) GROUP BY taxi_id HAVING count(DISTINCT trip_year) = 2"""
    assert_same_rows(
        result.select(["taxi_id", "actual", "total_sum"]),
        run_sql(expected_sql, data_dir),
    )
    assert_best_fit(result.to_pandas(), SERIES_COLUMNS, "prediction")


def test_added_feature_study_uses_only_taxis_with_complete_features(spark, data_dir):
    result = models.added_feature_study(spark, data_dir).toArrow()
    added_families = IDLE_FAMILIES + AREA_FAMILIES
    expected_sql = f"""
        WITH cleaned AS (FROM ({cleaning_sql.CLEAN_TRIPS}))
        SELECT taxi_id, actual, {", ".join(f"list({name} ORDER BY month_start) AS {name}" for name in added_families)}
        FROM (WITH trips AS (FROM cleaned WHERE trip_year = 2015)
            FROM ({periods_sql.IDLE_TIME_BETWEEN_TRIPS})
            JOIN ({periods_sql.WORKING_AREA_FEATURES}) USING (taxi_id, month_start))
        JOIN (SELECT taxi_id, sum(trip_total) AS actual FROM cleaned WHERE trip_year = 2016 GROUP BY 1) USING (taxi_id)
        GROUP BY ALL HAVING count(max_idle_hrs) = 12"""
    assert len(result) > 1
    assert_same_rows(
        result.select(["taxi_id", "actual", *added_families]),
        run_sql(expected_sql, data_dir),
    )
    base_features_pdf = run_sql(
        f"FROM ({taxis_sql.FEATURE_MATRIX}) WHERE trip_year = 2015", data_dir
    ).to_pandas()
    joined_pdf = result.to_pandas().merge(base_features_pdf, on="taxi_id")
    assert_best_fit(joined_pdf, SERIES_COLUMNS, "base_prediction")
    assert_best_fit(joined_pdf, SERIES_COLUMNS + added_families, "prediction")


def test_refreshed_study_revenue_matches_merged_store(spark, data_dir):
    def build_revenue_sql(source):
        return f"""(
            SELECT taxi_id, sum(trip_total) FILTER (trip_year = 2015) AS revenue_2015,
                sum(trip_total) FILTER (trip_year = 2016) AS actual
            FROM ({cleaning_sql.screened_trips_sql(source)})
            WHERE dropped_at = 8 GROUP BY taxi_id HAVING count(DISTINCT trip_year) = 2)"""

    merged_sql = f"(FROM trips UNION ALL SELECT * EXCLUDE (batch_date) FROM ({store_sql.MERGE_TRIP_BATCHES}))"
    expected_sql = f"""SELECT later.*, earlier.actual AS old_actual
        FROM {build_revenue_sql(merged_sql)} later LEFT JOIN {build_revenue_sql("trips")} earlier USING (taxi_id)"""
    result = models.refresh_saved_study(spark, data_dir).toArrow()
    assert_same_rows(
        result.select(["taxi_id", "revenue_2015", "actual", "old_actual"]),
        run_sql(expected_sql, data_dir),
    )
    refreshed_pdf = result.to_pandas()
    assert (refreshed_pdf.actual - refreshed_pdf.old_actual).abs().max() > 1
    # With fewer taxis than features, least squares fits the training labels exactly, before and after the refresh.
    for prefix in ("", "old_"):
        train_pdf = refreshed_pdf[refreshed_pdf[f"{prefix}split"] == "train"]
        assert np.allclose(
            train_pdf[f"{prefix}prediction"], train_pdf[f"{prefix}actual"], atol=0.01
        )


@pytest.mark.parametrize(
    "name", ["configured_revenue_study", "added_feature_study", "refresh_saved_study"]
)
def test_empty_training_set_returns_no_rows(spark, empty_dir, name):
    assert getattr(models, name)(spark, empty_dir).count() == 0
