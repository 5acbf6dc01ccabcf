"""End-to-end trip cleaning: duplicates, invalid values, and outliers flagged by both models.

``screen_trips`` labels every distinct trip with a verdict instead of dropping it. The cleaned table and all
cleaning reports are derived from that result by filtering or aggregation.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faremill.functions.logic import first_match
from faremill.operators.fares import (
    FARE_FLAG,
    STANDARD_RULES,
    FareRule,
    Tariff,
    flag_fare_outliers,
)
from faremill.operators.fences import BUCKET, FENCE_FLAG, SPREAD, Fences, fit_fences
from faremill.operators.filters import (
    COPIES,
    all_flagged,
    count_copies,
    count_rare_copies,
    remaining_row_counts,
)
from faremill.schema import MILES, SECONDS, TOTAL, TRIP_COLUMNS

VERDICT = "verdict"
KEPT = "kept"
REPEATS = "repeats"
BOTH_FLAGS = "both_flags"
STEPS = (
    REPEATS,
    "low_total",
    "long_miles",
    "high_extras",
    "null_seconds",
    "null_total",
    BOTH_FLAGS,
)


@dataclass(frozen=True)
class CleaningRules:
    """Cleaning thresholds and outlier model settings. Values equal to a threshold fail its check; nulls pass."""

    low_total: float = 0.1
    long_miles: float = 1000.0
    high_extras: float = 100.0
    fare_rules: Sequence[FareRule] = STANDARD_RULES
    tariff: Tariff = Tariff()
    spread: float = SPREAD

    def check_values(self) -> Column:
        """Return the name of the first row-level validation check that a trip fails, or 'kept'."""
        return first_match(
            {
                "low_total": F.col(TOTAL) <= self.low_total,
                "long_miles": F.col(MILES) >= self.long_miles,
                "high_extras": F.col("extras") >= self.high_extras,
                "null_seconds": F.col(SECONDS).isNull(),
                "null_total": F.col(TOTAL).isNull(),
                KEPT: F.lit(True),
            }
        )


def check_trips(
    trips: DataFrame,
    rules: CleaningRules = CleaningRules(),
    by: Sequence[str] = (),
    reread: bool = False,
) -> DataFrame:
    """Return each distinct trip with its ``copies`` count and the ``verdict`` of the duplicate and value checks."""
    verdict = F.when(F.col(COPIES) > 1, REPEATS).otherwise(rules.check_values())
    count_fn = count_rare_copies if reread else count_copies
    return count_fn(trips, [*TRIP_COLUMNS, *by]).withColumn(VERDICT, verdict)


def screen_trips(
    trips: DataFrame,
    rules: CleaningRules = CleaningRules(),
    by: Sequence[str] = (),
    reread: bool = False,
) -> DataFrame:
    """Return each distinct trip with its ``copies`` count, fare model columns, outlier flags and ``verdict``.

    The verdict is the first of ``STEPS`` that rejects the trip, or 'kept'. Fences are fitted per ``by`` group
    on the trips that reach the last step. Duplicate detection shuffles the trips once. With ``reread``, intended
    for stored tables, the input is scanned several times and only duplicate candidates are shuffled.
    """
    checked = check_trips(trips, rules, by, reread)
    # Null out rejected totals instead of filtering the rows so that both branches reuse the same shuffle.
    masked = checked.withColumn(TOTAL, F.when(F.col(VERDICT) == KEPT, F.col(TOTAL)))
    return _screen_outliers(
        checked, fit_fences(masked, by, rules.spread, superset=trips), rules
    )


def screen_arrivals(
    trips: DataFrame, fences: Fences, rules: CleaningRules = CleaningRules()
) -> DataFrame:
    """Screen each trip against previously fitted fences, skipping duplicate detection. Supports streaming."""
    return _screen_outliers(
        trips.withColumn(VERDICT, rules.check_values()), fences, rules
    )


def reaches(step: str) -> Column:
    """Return whether a screened trip passes all steps before ``step``."""
    return ~F.col(VERDICT).isin(list(STEPS[: STEPS.index(step)]))


def survives(step: str) -> Column:
    """Return whether a screened trip passes all steps up to and including ``step``."""
    return reaches(step) & (F.col(VERDICT) != step)


def kept_trips(screened: DataFrame) -> DataFrame:
    """Return the trips that pass every step."""
    return screened.where(F.col(VERDICT) == KEPT).drop(VERDICT, COPIES)


def cleaning_row_counts() -> Column:
    """Aggregate screened trips to row counts before the first step and after each step, including duplicates."""
    return remaining_row_counts(F.col(VERDICT), STEPS, F.col(COPIES))


def _screen_outliers(
    checked: DataFrame, fences: Fences, rules: CleaningRules
) -> DataFrame:
    flagged = flag_fare_outliers(fences.flag(checked), rules.fare_rules, rules.tariff)
    is_outlier = (F.col(VERDICT) == KEPT) & all_flagged([FENCE_FLAG, FARE_FLAG])
    columns = [
        name for name in flagged.columns if name not in (BUCKET, FENCE_FLAG, VERDICT)
    ]
    return flagged.select(
        *columns,
        FENCE_FLAG,
        F.when(is_outlier, BOTH_FLAGS).otherwise(F.col(VERDICT)).alias(VERDICT)
    )
