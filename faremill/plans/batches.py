"""Incremental updates to the trip store and its derived tables from batches of late-arriving trips.

A batch consists of all rows with the same ``batch_date``. Each commit is labelled with its batch, which makes
jobs idempotent: a rerun or resumed job skips batches that have already been applied.
"""

from collections.abc import Collection, Mapping
from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faremill.models.evaluation import ACTUAL, PREDICTION
from faremill.models.mllib import LeastSquares
from faremill.operators.cleaning import CleaningRules
from faremill.operators.fingerprints import fingerprint, filter_candidates
from faremill.operators.joins import broadcast_if_small
from faremill.operators.panel import (
    PANEL_KEY,
    period_stats,
    with_month_start,
    with_period,
)
from faremill.operators.splits import SPLIT
from faremill.plans.study import (
    YEAR,
    Study,
    StudySettings,
    baseline_predictions,
    clean_year,
    compute_version_label,
)
from faremill.schema import BATCH_DATE, TAXI, TRIP_COLUMNS
from faremill.session import run_concurrently
from faremill.sources.tables import COMMIT, KeyedTable, Table, Workspace
from faremill.sources.trip_store import TripStore


def append_batches(store: TripStore, batches: DataFrame) -> None:
    """Append all pending batches in a single commit, without deduplicating redelivered trips."""
    applied = store.trips.labels()
    pending = {
        label: batch_date
        for label, batch_date in _batch_dates_by_label(batches).items()
        if label not in applied
    }
    if pending:
        store.append(batches.where(F.col(BATCH_DATE).isin(*pending.values())), pending)


def merge_batches(store: TripStore, batches: DataFrame) -> DataFrame:
    """Run an insert-only merge for each batch and return the inserted trips with their ``batch_date``.

    Appending a redelivered trip would create a duplicate, and cleaning would then drop both copies. Only the
    months covered by a batch are read, and no existing files are rewritten. New trips are first written to
    ``store.merged``, so the result includes inserts from earlier runs, even after the store is compacted.
    """
    applied = store.trips.labels()
    batch_dates = _batch_dates_by_label(batches)
    store.merged.create(batches.select(*TRIP_COLUMNS, BATCH_DATE).schema)

    def read_merged_trips(labels: Collection[str]) -> DataFrame:
        # A batch interrupted between the two writes is retried, so read only its latest commit.
        latest = {
            label: commit.number
            for commit in store.merged.commits()
            for label in commit.labels
            if label in labels
        }
        return (
            store.merged.read_with_commits()
            .where(F.col(COMMIT).isin(list(latest.values())))
            .drop(COMMIT)
        )

    for label, batch_date in batch_dates.items():
        if label not in applied:
            batch = _select_batch(batches, batch_date)
            store.merged.append(
                _find_new_trips(batch, store.months_of(batch)).withColumn(
                    BATCH_DATE, F.lit(batch_date)
                ),
                [label],
            )
            store.append(read_merged_trips([label]), [label])
    return read_merged_trips(batch_dates)


def refresh_cleaned_years(
    store: TripStore,
    tables_by_year: Mapping[int, Table],
    rules: CleaningRules = CleaningRules(),
) -> DataFrame:
    """Rebuild the cleaned yearly tables from the store and return the trips that were 'added' or 'removed'.

    Each year is recomputed in full, because late-arriving trips shift its outlier fences and can reclassify
    existing trips. Years with no new trips since their last refresh are neither cleaned nor read.
    """
    versions = store.year_versions()

    def refresh_year(year: int, table: Table) -> DataFrame:
        previous = table.read()
        version_label = compute_version_label(year, versions.get(year), rules)
        is_stale = version_label not in table.labels()
        if is_stale:
            clean_year(store.scan(), year, table, rules, [version_label])
        signed_trips = previous.withColumn("_sign", F.lit(-1)).union(
            table.read().withColumn("_sign", F.lit(1))
        )
        changes = _find_net_changes(signed_trips.where(F.lit(is_stale)))
        change_kind = F.when(F.col("_sign") > 0, "added").otherwise("removed")
        return changes.select(
            *TRIP_COLUMNS, F.lit(year).alias(YEAR), change_kind.alias("change_kind")
        )

    return reduce(
        DataFrame.union,
        run_concurrently(
            store.spark,
            (partial(refresh_year, *item) for item in tables_by_year.items()),
        ),
    )


def refresh_study(
    store: TripStore, workspace: Workspace, settings: StudySettings = StudySettings()
) -> DataFrame:
    """Refresh a study's persisted stages, through the baseline predictions, to match the store and settings.

    Returns the current predictions with ``old_split``, ``old_actual`` and ``old_prediction`` from the most recently
    replaced version, or from the current version if none has been replaced. The previous predictions are
    snapshotted before anything is rebuilt, so a resumed or repeated refresh returns the same rows.
    """
    study = Study.of_store(store, workspace, settings)
    table = workspace.table("linear_predictions")
    snapshot = workspace.table("replaced_linear_predictions")
    if table.commits() and table.labels() not in (
        {study.split_edition(LeastSquares())},
        snapshot.labels(),
    ):
        snapshot.replace(table.read(), table.labels())
    stages = [
        partial(baseline_predictions, study),
        partial(study.features, study.second_year),
    ]
    current, _ = run_concurrently(store.spark, stages)
    previous = (snapshot if snapshot.commits() else table).read()
    previous_cols = (
        F.col(name).alias(f"old_{name}") for name in (SPLIT, ACTUAL, PREDICTION)
    )
    return current.join(previous.select(TAXI, *previous_cols), TAXI, "left")


def maintain_monthly_stats(
    store: TripStore, table: Table, batches: DataFrame
) -> DataFrame:
    """Append the batches to the store, then incrementally update and return the monthly statistics table.

    Exact quartiles cannot be updated from their previous values, so each batch recomputes the affected rows from
    the store and upserts only those. ``last_batch_date`` records the batch that last updated each row.
    """
    stats_table = KeyedTable(table, [TAXI, "month_start"])

    def compute_stats(trips: DataFrame, batch_date: date | None) -> DataFrame:
        return with_month_start(period_stats(trips)).withColumn(
            "last_batch_date", F.lit(batch_date).cast("date")
        )

    if not table.commits():
        stats_table.upsert(compute_stats(store.read(), None), store.trips.labels())
    for label, batch_date in _batch_dates_by_label(batches).items():
        batch = _select_batch(batches, batch_date)
        if label not in store.trips.labels():
            store.append(batch, [label])
        if label not in stats_table.labels():
            affected_keys = broadcast_if_small(
                with_period(batch).select(*PANEL_KEY).distinct()
            )
            affected_trips = with_period(store.months_of(batch)).join(
                affected_keys, list(PANEL_KEY), "left_semi"
            )
            stats_table.upsert(compute_stats(affected_trips, batch_date), [label])
    return stats_table.read()


def _batch_dates_by_label(batches: DataFrame) -> dict[str, date]:
    """Return a mapping of commit label to batch date, in date order."""
    return {
        f"batch/{batch_date}": batch_date
        for (batch_date,) in sorted(batches.select(BATCH_DATE).distinct().collect())
    }


def _select_batch(batches: DataFrame, batch_date: date) -> DataFrame:
    return batches.where(F.col(BATCH_DATE) == batch_date).select(*TRIP_COLUMNS)


def _find_net_changes(signed_trips: DataFrame) -> DataFrame:
    """Return trips with a nonzero net ``_sign``. Unchanged trips shuffle only their taxi ID and a 64-bit hash."""
    net_sign = F.sum("_sign").alias("_sign")
    changed = (
        signed_trips.groupBy(TAXI, fingerprint(TRIP_COLUMNS))
        .agg(net_sign)
        .where("_sign <> 0")
    )
    return (
        filter_candidates(signed_trips, TRIP_COLUMNS, changed)
        .groupBy(*TRIP_COLUMNS)
        .agg(net_sign)
        .where("_sign <> 0")
    )


def _find_new_trips(batch: DataFrame, existing: DataFrame) -> DataFrame:
    """Return the batch's distinct trips not in ``existing``, from which only candidate matches are shuffled."""
    return batch.subtract(
        filter_candidates(
            existing, TRIP_COLUMNS, batch.select(fingerprint(TRIP_COLUMNS))
        ).distinct()
    )
