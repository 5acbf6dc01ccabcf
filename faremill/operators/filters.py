"""Row filters for cleaning, and audit reports of how many rows each filter step drops."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faremill.functions.logic import all_of, first_match, sum_or_zero
from faremill.operators.fingerprints import SUSPECT, fingerprint, mark_candidates
from faremill.schema import TRIP_COLUMNS

COPIES = "copies"


def count_copies(rows: DataFrame, columns: Sequence[str] = TRIP_COLUMNS) -> DataFrame:
    """Return each distinct row with its occurrence count in ``copies``. Nulls compare as equal.

    Partial aggregation combines duplicates before the shuffle, so heavily duplicated rows do not cause skew.
    """
    return rows.groupBy(*columns).agg(F.count("*").alias(COPIES))


def count_rare_copies(
    rows: DataFrame, columns: Sequence[str] = TRIP_COLUMNS
) -> DataFrame:
    """Return the same result as ``count_copies``, shuffling only hashes and duplicate candidates.

    ``rows`` is scanned several times, so this is best suited to stored tables.
    """
    marked = _mark_duplicate_candidates(rows, columns)
    # Add zero to normalize -0.0 to 0.0, matching the behaviour of groupBy.
    floats = {
        name: F.col(name) + F.lit(0).cast(dtype)
        for name, dtype in marked.dtypes
        if dtype in ("float", "double")
    }
    unique = (
        marked.where(~F.col(SUSPECT))
        .withColumns(floats)
        .select(*columns, F.lit(1).cast("long").alias(COPIES))
    )
    return unique.union(count_copies(marked.where(SUSPECT), columns))


def count_duplicates(
    rows: DataFrame, columns: Sequence[str] = TRIP_COLUMNS
) -> DataFrame:
    """Return each duplicated row with its ``copies`` count. Only hashes and duplicate candidates are shuffled.

    ``rows`` is scanned twice, so this is best suited to stored tables.
    """
    return count_copies(
        _mark_duplicate_candidates(rows, columns).where(SUSPECT), columns
    ).where(F.col(COPIES) > 1)


def drop_all_duplicated(
    rows: DataFrame, columns: Sequence[str] = TRIP_COLUMNS, reread: bool = False
) -> DataFrame:
    """Return the rows that occur exactly once. Unlike ``dropDuplicates``, this drops every copy of a duplicate.

    With ``reread``, intended for stored tables, the input is scanned several times and only duplicate
    candidates are shuffled.
    """
    count_fn = count_rare_copies if reread else count_copies
    return count_fn(rows, columns).where(F.col(COPIES) == 1).drop(COPIES)


def drop_where(rows: DataFrame, condition: Column) -> DataFrame:
    """Drop rows where ``condition`` is true. Rows where it is null are kept."""
    return rows.where(~condition.eqNullSafe(True))


def drop_at_least(rows: DataFrame, column: str, limit: float) -> DataFrame:
    """Drop rows where ``column`` is greater than or equal to ``limit``. Nulls are kept."""
    return drop_where(rows, F.col(column) >= limit)


def drop_at_most(rows: DataFrame, column: str, limit: float) -> DataFrame:
    """Drop rows where ``column`` is less than or equal to ``limit``. Nulls are kept."""
    return drop_where(rows, F.col(column) <= limit)


def drop_missing(rows: DataFrame, column: str) -> DataFrame:
    """Drop rows where ``column`` is null."""
    return rows.where(F.col(column).isNotNull())


def is_zero_or_missing(column: str) -> Column:
    """Return whether a value is zero or null."""
    return F.col(column).isNull() | (F.col(column) == 0)


def drop_zero_or_missing(rows: DataFrame, column: str) -> DataFrame:
    """Drop rows where ``column`` is zero or null."""
    return rows.where(~is_zero_or_missing(column))


def all_flagged(flags: Sequence[str]) -> Column:
    """Return whether all of the 0/1 flag columns are 1."""
    return all_of(F.col(name) == 1 for name in flags)


def drop_all_flagged(rows: DataFrame, flags: Sequence[str]) -> DataFrame:
    """Drop rows where all of the 0/1 flag columns are 1."""
    return drop_where(rows, all_flagged(flags))


def audit_drops(rows: DataFrame, steps: Mapping[str, Column]) -> DataFrame:
    """Count in one pass the rows each named condition would drop, applied in order; see ``build_drop_report``."""
    return build_drop_report(
        rows.agg(remaining_row_counts(first_match(steps), list(steps))), list(steps)
    )


def remaining_row_counts(
    failed_step: Column, steps: Sequence[str], weight: Column | int = 1
) -> Column:
    """Aggregate to ``survivors``: an array of row counts before the first step and after each step."""
    remaining_counts = [
        sum_or_zero(
            F.when(failed_step.isin(list(steps[:num_applied])), 0).otherwise(weight)
        )
        for num_applied in range(len(steps) + 1)
    ]
    return F.array(*remaining_counts).alias("survivors")


def build_drop_report(counts: DataFrame, steps: Sequence[str]) -> DataFrame:
    """Expand ``survivors`` to one row per step, with its row counts before and after and its drop ratio."""
    step_index = F.col("_step")
    before, after = (
        F.coalesce(F.get("survivors", index), F.lit(0))
        for index in (step_index, step_index + 1)
    )
    return counts.select(
        "*", F.posexplode(F.lit(list(steps))).alias("_step", "step_name")
    ).select(
        *(name for name in counts.columns if name != "survivors"),
        (step_index + 1).alias("step_no"),
        "step_name",
        before.alias("rows_before"),
        after.alias("rows_after"),
        F.try_divide(before - after, before).alias("drop_ratio"),
    )


def _mark_duplicate_candidates(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    duplicate_hashes = (
        rows.groupBy(fingerprint(columns))
        .agg(F.count("*").alias(COPIES))
        .where(F.col(COPIES) > 1)
    )
    return mark_candidates(rows.select(*columns), columns, duplicate_hashes)
