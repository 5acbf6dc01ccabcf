"""Data profiling: null counts, previews, histograms, box plot statistics and linear fits."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from faremill.functions.logic import any_of, sum_or_zero
from faremill.operators.joins import broadcast_if_small
from faremill.operators.quantiles import QUARTILES, exact_quantiles, tukey_fences
from faremill.schema import START, TAXI, TOTAL
from faremill.session import materialize

# Well above the floating-point error from summing the same amounts in a different order.
EQUALITY_TOLERANCE = 1e-6


def profile_columns(rows: DataFrame) -> DataFrame:
    """Return one row per column with its position, data type and null rate, computed in a single pass."""
    profile_exprs = (
        f"named_struct('column_name', '{field.name}', 'column_no', {position},"
        f" 'data_type', '{field.dataType.simpleString()}',"
        f" 'row_count', count(*), 'null_count', count(*) - count(`{field.name}`))"
        for position, field in enumerate(rows.schema, start=1)
    )
    return (
        rows.selectExpr(f"array({', '.join(profile_exprs)}) AS entries")
        .select(F.inline("entries"))
        .withColumn("null_share", F.try_divide("null_count", "row_count"))
        .withColumn("has_nulls", F.col("null_count") > 0)
    )


def columns_with_nulls(rows: DataFrame) -> list[str]:
    """Return the names of the columns that contain at least one null."""
    return [
        profile.column_name
        for profile in profile_columns(rows).where("has_nulls").collect()
    ]


def monthly_volume(trips: DataFrame) -> DataFrame:
    """Return the row count, distinct taxi count and revenue per ``trip_month`` (e.g. '2015-03' or 'unknown')."""
    monthly_stats = trips.groupBy(
        F.trunc(F.to_date(START), "month").alias("trip_month")
    ).agg(
        F.count("*").alias("row_count"),
        F.count_distinct(TAXI).alias("taxis"),
        sum_or_zero(TOTAL).alias("revenue"),
    )
    year_month = F.substring_index(F.col("trip_month").cast("string"), "-", 2)
    return monthly_stats.withColumn(
        "trip_month", F.coalesce(year_month, F.lit("unknown"))
    )


def preview_trips(
    trips: DataFrame, then_by: Sequence[str], row_ranges: Sequence[range]
) -> DataFrame:
    """Return the trips whose zero-based ``row_no`` is in ``row_ranges``.

    Trips are numbered by start time and ``then_by``, nulls last. Cumulative daily counts determine a cutoff
    date, so only the required days are sorted. Both unpartitioned windows have bounded input: one row per day
    for the first, and the rows up to the highest requested row number for the second.
    """
    row_limit = max(row_range.stop for row_range in row_ranges)
    trip_date = F.to_date(START)
    daily_counts = (
        trips.where(trip_date.isNotNull()).groupBy(trip_date.alias("day")).count()
    )
    cumulative_counts = daily_counts.withColumn(
        "so_far", F.sum("count").over(Window.orderBy("day"))
    )
    cutoff_date = (
        cumulative_counts.where(F.col("so_far") >= row_limit)
        .agg(F.min("day"))
        .first()[0]
    )
    if cutoff_date is not None:
        trips = trips.where(trip_date <= cutoff_date)

    columns = [START, *then_by]
    order = [F.asc_nulls_last(name) for name in columns]
    row_no = F.row_number().over(Window.orderBy(*order)).cast("long") - 1
    return (
        trips.select(*columns)
        .orderBy(*order)
        .limit(row_limit)
        .select(row_no.alias("row_no"), *columns)
        .where(
            any_of(
                F.col("row_no").between(row_range.start, row_range.stop - 1)
                for row_range in row_ranges
            )
        )
    )


def compute_histograms(
    rows: DataFrame, by: Sequence[str], column: str, bins: Column | int = 10
) -> DataFrame:
    """Compute an equal-width histogram per group, spanning that group's minimum to its maximum.

    Returns a zero-based ``bin_no``, ``bin_low``, ``bin_high`` and ``row_count``, including empty bins. The
    maximum falls in the last bin, and a constant group gets a range of width 1 centred on its value. ``bins``
    may be an expression over the ``by`` columns, which must not be null.
    """
    by, value = list(by), F.col(column)
    value_counts = materialize(
        rows.where(value.isNotNull()).groupBy(*by, column).count()
    )
    padding = F.when(F.min(value) == F.max(value), 0.5).otherwise(0.0)
    bounds = value_counts.groupBy(*by).agg(
        (F.min(value) - padding).alias("_low"),
        (F.max(value) + padding).alias("_high"),
        F.lit(bins).alias("_bins"),
    )
    low = F.col("_low")
    span = F.col("_high") - F.col("_low")
    num_bins = F.col("_bins")
    group_cols = [*by, "_low", "_high", "_bins"]
    bin_no = F.least(F.floor((value - low) / span * num_bins), num_bins - 1).cast("int")
    binned = value_counts.join(broadcast_if_small(bounds), by).select(
        *group_cols, bin_no.alias("bin_no"), "count"
    )
    empty_bins = bounds.select(
        *group_cols, F.explode(F.sequence(F.lit(0), num_bins - 1)), F.lit(0)
    )
    return (
        binned.union(empty_bins)
        .groupBy(*group_cols, "bin_no")
        .agg(
            (low + span * F.col("bin_no") / num_bins).alias("bin_low"),
            (low + span * (F.col("bin_no") + 1) / num_bins).alias("bin_high"),
            F.sum("count").alias("row_count"),
        )
        .drop("_low", "_high", "_bins")
    )


def compute_box_plot_stats(
    rows: DataFrame, by: Sequence[str], column: str, iqr_multiplier: float = 1.5
) -> DataFrame:
    """Return each group's exact quartiles, whiskers and outlier count."""
    by, value = list(by), F.col(column)
    values = materialize(rows.where(value.isNotNull()).select(*by, column))
    quartiles = materialize(
        exact_quantiles(values, by, column, QUARTILES, distinct_values=values.count())
    )
    q1, median, q3 = (F.col("quantiles")[index] for index in range(3))
    within_fences = value.between(*tukey_fences(q1, q3, iqr_multiplier))
    return (
        values.join(broadcast_if_small(quartiles), by)
        .groupBy(*by)
        .agg(
            F.count("*").alias("row_count"),
            F.first(q1).alias("q1"),
            F.first(median).alias("q2"),
            F.first(q3).alias("q3"),
            F.min(F.when(within_fences, value)).alias("whisker_low"),
            F.max(F.when(within_fences, value)).alias("whisker_high"),
            F.count_if(~within_fences).alias("outside_rows"),
        )
    )


def linear_fit_aggregates(y: Column | str, x: Column | str) -> list[Column]:
    """Return aggregate expressions for the least-squares ``slope`` and ``intercept``; null if ``x`` is constant."""
    x_varies = F.max(x) - F.min(x) > EQUALITY_TOLERANCE
    return [
        F.when(x_varies, F.regr_slope(y, x)).alias("slope"),
        F.when(x_varies, F.regr_intercept(y, x)).alias("intercept"),
    ]
