"""Per-taxi features and labels computed from the cleaned trips, and their distributions across the fleet."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faremill.functions.logic import map_lookup
from faremill.functions.periods import Every, period_first_day, periods_of_year
from faremill.operators.joins import with_cohorts
from faremill.operators.matrix import (
    LABEL,
    SERIES_COLUMNS,
    fleet_trend,
    matrix_to_series,
    series_means,
)
from faremill.operators.panel import (
    FAMILIES,
    PERIOD,
    SHARE_FAMILIES,
    feature_panel,
    fill_idle_periods,
)
from faremill.operators.profiling import (
    compute_box_plot_stats,
    compute_histograms,
    linear_fit_aggregates,
)
from faremill.operators.splits import SPLIT, attach_labels, count_attrition
from faremill.plans.backtests import build_feature_windows, build_revenue_series
from faremill.plans.study import YEAR, StudySettings
from faremill.queries.inputs import (
    FIRST_YEAR,
    SECOND_YEAR,
    fill_missing_keys,
    create_study,
    read_table,
)
from faremill.schema import TAXI

LABEL_BINS = 50
FEATURE_BINS = {
    "miles_mean": 30,
    "seconds_mean": 30,
    "trip_count": 10,
    "total_sum": 10,
    "max_break_hrs": 10,
    "avg_break_hrs": 10,
}


def revenue_labels(
    spark: SparkSession, data_dir: str, period: Every = Every(1, "month")
) -> DataFrame:
    """Build and save each taxi's yearly and per-period (monthly by default) revenue labels for both years."""
    study = create_study(spark, data_dir, StudySettings(label_period=period))
    labels = study.both_years(study.labels)
    return labels.select(TAXI, YEAR, *labels.drop(TAXI, YEAR).columns)


def quarterly_revenue_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and save each taxi's yearly and quarterly revenue labels for both years."""
    return revenue_labels(spark, data_dir, Every(1, "quarter"))


def feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and save each taxi's 168 monthly features for both years; return one array per feature family."""
    study = create_study(spark, data_dir)
    return matrix_to_series(study.both_years(study.features))


def weekly_feature_panel(
    spark: SparkSession, data_dir: str, year: int = FIRST_YEAR
) -> DataFrame:
    """Build the fourteen feature families for every week of a year, in long format."""
    weeks = periods_of_year(year, "week")
    week = F.col(PERIOD)
    panel = fill_idle_periods(
        feature_panel(create_study(spark, data_dir).cleaned(year), "week"), weeks
    )
    week_no = (week - weeks.start + 1).cast("int")
    return panel.select(
        TAXI,
        week_no.alias("week_no"),
        period_first_day(week, "week").alias("week_start"),
        *FAMILIES,
    )


def training_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join first-year features to second-year revenue, make an 80/20 train/test split and save the four tables."""
    return matrix_to_series(create_study(spark, data_dir).split()).select(
        TAXI, SPLIT, LABEL, *SERIES_COLUMNS
    )


def labels_with_leavers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join next-year revenue to the features, keeping churned taxis with a label of 0."""
    return matrix_to_series(
        attach_labels(
            *create_study(spark, data_dir).features_and_labels(), keep_leavers=True
        )
    )


def attrition_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the taxis that are active in the first year but have no revenue in the second."""
    study = create_study(spark, data_dir)
    return count_attrition(*study.per_year(study.cleaned))


def year_over_year_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each taxi's revenue for both years, as yearly totals and as a 24-month series."""
    return build_revenue_series(create_study(spark, data_dir))


def year_over_year_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear regression of second-year on first-year revenue, with and without the excluded taxis."""
    taxis = with_cohorts(
        year_over_year_revenue(spark, data_dir),
        read_table(spark, data_dir, "taxi_exclusions"),
    )
    fit_aggregates = linear_fit_aggregates(
        f"revenue_{SECOND_YEAR}", f"revenue_{FIRST_YEAR}"
    )
    fits = taxis.groupBy("cohort").agg(F.count("*").alias("taxis"), *fit_aggregates)
    return fill_missing_keys(fits, cohort=("all", "kept")).fillna(0, "taxis")


def rolling_feature_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build twelve rolling one-year feature windows per taxi, each labelled with the next month's revenue."""
    return build_feature_windows(create_study(spark, data_dir))


def fleet_monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fleet-wide mean of each feature family per year and month."""
    return fleet_trend(feature_matrix(spark, data_dir), by=[YEAR]).withColumnRenamed(
        "period_no", "month_no"
    )


def taxi_feature_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean of each feature family per taxi and year."""
    return series_means(feature_matrix(spark, data_dir))


def taxi_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute histograms of per-taxi labels and feature means, with and without the excluded taxis."""
    features, labels = create_study(spark, data_dir).features_and_labels()
    means = series_means(matrix_to_series(features)).unpivot(
        TAXI, list(FEATURE_BINS), "metric", "value"
    )
    values = means.union(labels.unpivot(TAXI, LABEL, "metric", "value"))
    by_cohort = with_cohorts(values, read_table(spark, data_dir, "taxi_exclusions"))
    num_bins = map_lookup({LABEL: LABEL_BINS, **FEATURE_BINS}, F.col("metric"))
    return compute_histograms(
        by_cohort, ["cohort", "metric"], "value", num_bins
    ).withColumnRenamed("row_count", "taxis")


def share_box_stats(
    spark: SparkSession, data_dir: str, year: int = FIRST_YEAR
) -> DataFrame:
    """Compute box plot quartiles and whiskers for the taxis' mean workday and daytime revenue shares."""
    means = series_means(matrix_to_series(create_study(spark, data_dir).features(year)))
    box_stats = compute_box_plot_stats(
        means.unpivot([], list(SHARE_FAMILIES), "family", "value"), ["family"], "value"
    )
    return box_stats.withColumnsRenamed(
        {"row_count": "taxis", "outside_rows": "outside_taxis"}
    )
