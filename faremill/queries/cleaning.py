"""Trip cleaning queries and reports on the effects of the cleaning rules and outlier models."""

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from faremill.functions.logic import sum_or_zero
from faremill.operators import filters
from faremill.operators.cleaning import (
    BOTH_FLAGS,
    KEPT,
    STEPS,
    VERDICT,
    CleaningRules,
    check_trips,
    cleaning_row_counts,
    reaches,
    screen_trips,
    survives,
)
from faremill.operators.fares import FARE_FLAG, flag_fare_outliers, add_modelled_fares
from faremill.operators.fences import (
    FENCE_FLAG,
    approximate_fences,
    fence_report,
    fit_fences,
)
from faremill.operators.filters import COPIES
from faremill.operators.panel import PANEL_KEY, with_month_start, with_period
from faremill.operators.profiling import compute_histograms
from faremill.operators.rule_lists import rule_hit_rates, rule_set_effects
from faremill.plans.study import YEAR
from faremill.queries.inputs import (
    FIRST_YEAR,
    YEARS,
    fill_missing_keys,
    create_study,
    read_study_years,
    read_table,
    read_trips,
)
from faremill.schema import MILES, SECONDS, TOTAL
from faremill.sources.trip_store import slice_trips

log = logging.getLogger(__name__)


def clean_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean and save each study year, dropping duplicates, invalid trips and outliers flagged by both models."""
    study = create_study(spark, data_dir)
    return study.both_years(study.cleaned)


def cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many trips each cleaning step drops per year."""
    counts = (
        _screen_study_trips(spark, data_dir).groupBy(YEAR).agg(cleaning_row_counts())
    )
    return filters.build_drop_report(fill_missing_keys(counts, trip_year=YEARS), STEPS)


def clean_monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each taxi's monthly revenue after cleaning, with stored, retained and dropped row counts."""
    is_valid = F.col(VERDICT) == KEPT
    by_taxi_month = with_period(_screen_study_trips(spark, data_dir)).groupBy(
        *PANEL_KEY
    )
    return with_month_start(
        by_taxi_month.agg(
            F.sum(COPIES).alias("stored_rows"),
            F.count_if(is_valid).alias("trip_count"),
            (F.sum(COPIES) - F.count_if(is_valid)).alias("removed_rows"),
            sum_or_zero(F.when(is_valid, F.col(TOTAL))).alias("revenue"),
        )
    )


def outlier_flag_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate the fare rule and duration fence flags per year, with row counts, shares and revenue."""
    counts = (
        _screen_study_trips(spark, data_dir)
        .where(reaches(BOTH_FLAGS))
        .groupBy(YEAR, FARE_FLAG, FENCE_FLAG)
        .agg(F.count("*").alias("row_count"), F.sum(TOTAL).alias("revenue"))
    )
    share = F.try_divide("row_count", F.sum("row_count").over(Window.partitionBy(YEAR)))
    dense_counts = fill_missing_keys(
        counts, trip_year=YEARS, model_outliers=(0, 1), iqr_outlier=(0, 1)
    ).fillna(0)
    return dense_counts.select(
        YEAR, FARE_FLAG, FENCE_FLAG, "row_count", share.alias("row_share"), "revenue"
    )


def trip_histograms(
    spark: SparkSession, data_dir: str, year: int = FIRST_YEAR
) -> DataFrame:
    """Compute histograms of miles and extras before and after applying their cleaning thresholds."""
    metric_structs = [
        F.struct(
            F.lit(metric).alias("metric"),
            F.lit(stage).alias("stage"),
            F.when(predicate(step), F.col(metric)).alias("value"),
        )
        for metric, step in ((MILES, "long_miles"), ("extras", "high_extras"))
        for stage, predicate in (("before", reaches), ("after", survives))
    ]
    checked = check_trips(slice_trips(read_trips(spark, data_dir), year=year))
    return compute_histograms(
        checked.select(F.inline(F.array(*metric_structs))),
        ["metric", "stage"],
        "value",
        bins=50,
    )


def drop_zero_values(
    spark: SparkSession, data_dir: str, column: str = MILES
) -> DataFrame:
    """Drop trips where ``column`` is zero or missing, and log the row counts."""
    trips = read_trips(spark, data_dir)
    audit = filters.audit_drops(trips, {column: filters.is_zero_or_missing(column)})
    log.info("dropping zeros: %s", audit.first().asDict())
    return filters.drop_zero_or_missing(trips, column)


def drop_repeated_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop every copy of each duplicated trip, across all dates."""
    return filters.drop_all_duplicated(read_trips(spark, data_dir), reread=True)


def drop_impossible_trips(
    spark: SparkSession, data_dir: str, rules: CleaningRules = CleaningRules()
) -> DataFrame:
    """Apply only the cleaning thresholds and the null checks on duration and total, which need no shuffle."""
    return (
        read_trips(spark, data_dir)
        .transform(filters.drop_at_most, TOTAL, rules.low_total)
        .transform(filters.drop_at_least, MILES, rules.long_miles)
        .transform(filters.drop_at_least, "extras", rules.high_extras)
        .transform(filters.drop_missing, SECONDS)
        .transform(filters.drop_missing, TOTAL)
    )


def drop_consensus_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop trips flagged by both the fare rules and the duration fences, with no other cleaning."""
    trips = read_trips(spark, data_dir)
    flagged = flag_fare_outliers(fit_fences(trips).flag(trips))
    return filters.drop_all_flagged(flagged, [FENCE_FLAG, FARE_FLAG]).select(
        *trips.columns
    )


def fare_rule_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each trip's expected fare from the tariff and flag fare outliers."""
    return flag_fare_outliers(read_trips(spark, data_dir))


def fare_rule_hit_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of all trips matched by each analyst-defined fare rule."""
    return rule_hit_rates(
        add_modelled_fares(read_trips(spark, data_dir)),
        read_table(spark, data_dir, "fare_rules"),
    )


def clean_with_rule_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare what cleaning would drop per year under each analyst-defined fare rule set."""
    flagged = _screen_study_trips(spark, data_dir).where(reaches(BOTH_FLAGS))
    rules = read_table(spark, data_dir, "fare_rules")
    key_grid = (
        rules.select("rule_set")
        .distinct()
        .select(F.explode(F.lit(list(YEARS))).alias(YEAR), "rule_set")
    )
    return key_grid.join(
        rule_set_effects(flagged, rules, by=[YEAR]), [YEAR, "rule_set"], "left"
    ).fillna(0)


def duration_fence_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag trips whose total is an outlier within their duration bucket."""
    trips = read_trips(spark, data_dir)
    return fit_fences(trips).flag(trips)


def duration_fence_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the trip total bounds, mean fares and outlier share for each duration bucket."""
    return fence_report(read_trips(spark, data_dir))


def approx_duration_fences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the duration fences in a single pass."""
    return approximate_fences(read_trips(spark, data_dir))


def _screen_study_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return screen_trips(read_study_years(spark, data_dir), by=[YEAR], reread=True)
