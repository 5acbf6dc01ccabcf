"""Features and labels with one row per taxi.

There are two layouts. *Series* have one array per feature family, with an element per period. The *matrix* has
one column per feature, such as ``total_sum_3``; it is the persisted format, and models select its columns by name.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faremill.functions.logic import sum_or_zero
from faremill.functions.periods import Frequency
from faremill.functions.series import array_mean, array_sum
from faremill.operators.panel import (
    FAMILIES,
    PERIOD,
    feature_panel,
    idle_value,
    period_revenue,
)
from faremill.schema import TAXI, TOTAL

LABEL = "y_total"

# Order of the matrix columns. Families in the same block are interleaved by period.
BLOCKS = (
    ("trip_count",),
    ("total_daytime0", "total_daytime1"),
    ("max_break_hrs",),
    ("avg_break_hrs",),
    ("miles_mean",),
    ("total_25p",),
    ("total_50p",),
    ("total_75p",),
    ("total_mean",),
    ("seconds_mean",),
    ("total_sum",),
    ("total_workday0", "total_workday1"),
)
SERIES_COLUMNS = tuple(family for block in BLOCKS for family in block)


def feature_name(family: str, period_no: int) -> str:
    """Return the matrix column name for a family and 1-based period. Trip counts are named ``count_<n>``."""
    return f"{'count' if family == 'trip_count' else family}_{period_no}"


def feature_names(periods: int = 12) -> list[str]:
    """Return the matrix's feature column names in order."""
    return [
        feature_name(family, period_no)
        for family, period_no in _feature_layout(periods)
    ]


def panel_to_series(
    panel: DataFrame,
    periods: range,
    families: Sequence[str] = SERIES_COLUMNS,
    fill: Callable[[str], float | None] = idle_value,
) -> DataFrame:
    """Pivot a panel to series over ``periods``, filling a taxi's missing periods with ``fill(family)``."""
    features_by_period = F.map_from_entries(
        F.collect_list(F.struct(PERIOD, F.struct(*families)))
    )
    defaults = F.struct(*(F.lit(fill(family)).alias(family) for family in families))
    all_periods = F.sequence(F.lit(periods.start).cast("long"), F.lit(periods.stop - 1))
    return (
        panel.where(F.col(PERIOD).between(periods.start, periods.stop - 1))
        .groupBy(TAXI)
        .agg(features_by_period.alias("_active"))
        .select(
            TAXI,
            F.transform(
                all_periods, lambda p: F.coalesce(F.col("_active")[p], defaults)
            ).alias("_all"),
        )
        .select(TAXI, *(F.col("_all")[family].alias(family) for family in families))
    )


def series_to_matrix(series: DataFrame, periods: int = 12) -> DataFrame:
    """Expand the series arrays into one column per feature; other columns come first."""
    other_columns = [name for name in series.columns if name not in SERIES_COLUMNS]
    feature_exprs = (
        f"{family}[{n - 1}] AS {feature_name(family, n)}"
        for family, n in _feature_layout(periods)
    )
    return series.selectExpr(*other_columns, *feature_exprs)


def matrix_to_series(
    matrix: DataFrame, periods: int = 12, families: Sequence[str] = SERIES_COLUMNS
) -> DataFrame:
    """Combine the feature columns into one array per family; other columns come first."""
    feature_columns = {
        feature_name(family, n) for family in families for n in range(1, periods + 1)
    }
    array_exprs = (
        f"array({', '.join(feature_name(family, n) for n in range(1, periods + 1))}) AS {family}"
        for family in families
    )
    return matrix.selectExpr(
        *(name for name in matrix.columns if name not in feature_columns), *array_exprs
    )


def build_matrix(
    trips: DataFrame,
    periods: range,
    frequency: Frequency = "month",
    distinct_totals: int | None = None,
) -> DataFrame:
    """Build the feature matrix with fourteen features per taxi and period, e.g. 168 columns for twelve months."""
    return series_to_matrix(
        panel_to_series(feature_panel(trips, frequency, distinct_totals), periods),
        len(periods),
    )


def panel_to_block(
    panel: DataFrame, periods: range, families: Sequence[str]
) -> DataFrame:
    """Pivot the given families of a panel to one column per feature, with nulls for missing periods."""
    period_numbers = range(1, len(periods) + 1)
    feature_exprs = (
        f"{family}[{n - 1}] AS {feature_name(family, n)}"
        for family in families
        for n in period_numbers
    )
    return panel_to_series(panel, periods, families, fill=lambda _: None).selectExpr(
        TAXI, *feature_exprs
    )


def build_total_labels(trips: DataFrame) -> DataFrame:
    """Return each taxi's revenue as ``y_total``."""
    return trips.groupBy(TAXI).agg(sum_or_zero(TOTAL).alias(LABEL))


def build_period_labels(
    trips: DataFrame, periods: range, frequency: Frequency = "month"
) -> DataFrame:
    """Return each taxi's total revenue over ``periods`` (``y_total``) and revenue per period (``y_1`` onwards)."""
    series = panel_to_series(period_revenue(trips, frequency), periods, ["total_sum"])
    period_labels = (
        F.expr(f"total_sum[{index}] AS y_{index + 1}") for index in range(len(periods))
    )
    return series.select(TAXI, array_sum("total_sum").alias(LABEL), *period_labels)


def label_series(periods: int = 12) -> Column:
    """Return the per-period columns of ``build_period_labels`` as one array."""
    return F.array(*(f"y_{period_no}" for period_no in range(1, periods + 1)))


def concat_series(
    earlier: DataFrame, later: DataFrame, columns: Sequence[str] = SERIES_COLUMNS
) -> DataFrame:
    """Concatenate each taxi's earlier and later series. Taxis missing from either input are dropped."""
    joined = earlier.withColumnsRenamed(
        {name: f"_earlier_{name}" for name in columns}
    ).join(later, TAXI)
    concatenated = joined.withColumns(
        {name: F.concat(f"_earlier_{name}", name) for name in columns}
    )
    return concatenated.drop(*(f"_earlier_{name}" for name in columns))


def rolling_windows(
    series: DataFrame,
    columns: Sequence[str] = SERIES_COLUMNS,
    target: str = "total_sum",
    length: int = 12,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Return every sliding window of ``length`` periods that is followed by another period.

    ``step`` numbers the windows from 1, and ``label`` is the next period's value of ``target``. The columns
    in ``keep`` are repeated for every window.
    """
    labels = F.slice(target, length + 1, F.array_size(target))
    step = F.col("_index") + 1
    return series.select("*", F.posexplode(labels).alias("_index", "label")).select(
        TAXI,
        step.alias("step"),
        "label",
        *(F.slice(name, step, length).alias(name) for name in columns),
        *keep,
    )


def series_means(series: DataFrame) -> DataFrame:
    """Replace each family's series with its mean, including idle periods."""
    other_columns = [name for name in series.columns if name not in FAMILIES]
    return series.select(
        *other_columns, *(array_mean(family).alias(family) for family in FAMILIES)
    )


def fleet_trend(series: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return each family's mean across taxis per ``period_no``, including idle taxis."""
    return (
        series.select(
            *by, F.posexplode(F.arrays_zip(*FAMILIES)).alias("_index", "_features")
        )
        .groupBy(*by, (F.col("_index") + 1).alias("period_no"))
        .agg(
            F.count("*").alias("taxis"),
            *(F.avg(f"_features.{name}").alias(name) for name in FAMILIES),
        )
    )


def _feature_layout(periods: int) -> list[tuple[str, int]]:
    return [
        (family, n)
        for block in BLOCKS
        for n in range(1, periods + 1)
        for family in block
    ]
