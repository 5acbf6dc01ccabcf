"""Labelled datasets for modelling, with deterministic train/test splits and cross-validation folds."""

import math
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faremill.functions.logic import flag
from faremill.operators.joins import mark_taxis
from faremill.operators.matrix import LABEL
from faremill.schema import TAXI

SPLIT = "split"
TRAIN = "train"
TEST = "test"
FOLD = "fold"


def attach_labels(
    features: DataFrame,
    labels: DataFrame,
    label_col: str = LABEL,
    keep_leavers: bool = False,
    drop_nulls: bool = False,
) -> DataFrame:
    """Join a label column to each taxi's features.

    Unlabelled taxis are dropped unless ``keep_leavers`` is set, in which case they get a label of 0 and a
    ``has_label`` column identifies them. ``drop_nulls`` also drops taxis with any null feature.
    """
    if drop_nulls:
        features = features.where(~_has_null_feature(features))
    valid_labels = labels.select(TAXI, label_col).where(F.col(label_col).isNotNull())
    if not keep_leavers:
        return features.join(valid_labels, TAXI)
    return (
        features.join(valid_labels, TAXI, "left")
        .withColumn("has_label", F.col(label_col).isNotNull())
        .fillna(0, label_col)
    )


def count_incomplete_examples(
    features: DataFrame, labels: DataFrame, label_col: str = LABEL
) -> DataFrame:
    """Count the taxis in ``features`` that have a missing label or feature.

    Returns one row: ``taxis`` (total), ``no_label`` (unlabelled) and ``null_feature`` (labelled, with a null feature).
    """
    taxis = features.select(TAXI, _has_null_feature(features).alias("_incomplete"))
    has_label = F.col("_labelled")
    return mark_taxis(
        taxis, labels.where(F.col(label_col).isNotNull()), "_labelled"
    ).agg(
        F.count("*").alias("taxis"),
        F.count_if(~has_label).alias("no_label"),
        F.count_if(has_label & F.col("_incomplete")).alias("null_feature"),
    )


def count_attrition(earlier: DataFrame, later: DataFrame) -> DataFrame:
    """Return one row with the number of taxis in ``earlier`` and the count and fraction missing from ``later``."""
    churned_count = F.count_if(~F.col("_stayed"))
    return mark_taxis(earlier.select(TAXI).distinct(), later, "_stayed").agg(
        F.count("*").alias("taxis"),
        churned_count.alias("leavers"),
        F.try_divide(churned_count, F.count("*")).alias("leaver_share"),
    )


def assign_split(
    taxis: DataFrame, test_share: float = 0.2, seed: int = 999
) -> DataFrame:
    """Add a ``split`` column that assigns exactly ``test_share`` of the taxis, rounded up, to 'test'.

    Expects one row per taxi. Assignment uses a seeded hash of the taxi ID, so unlike ``randomSplit`` it is
    independent of row order and cluster size.
    """
    if not 0 <= test_share <= 1:
        raise ValueError(f"test_share must lie between 0 and 1, not {test_share}")
    hash_order = _SeededHashOrder(taxis, seed)
    # Use Decimal because in floating point 25 * 0.28 is just above 7 and would round up to 8.
    is_test = hash_order.among_first(
        math.ceil(hash_order.size * Decimal(str(test_share)))
    )
    return taxis.withColumn(SPLIT, F.when(is_test, TEST).otherwise(TRAIN))


def assign_folds(taxis: DataFrame, num_folds: int, seed: int = 0) -> DataFrame:
    """Add a zero-based ``fold`` column to a table with one row per taxi.

    Fold sizes differ by at most one, with larger folds first. Returns no rows if there are fewer taxis than folds.
    """
    if num_folds < 2:
        raise ValueError(f"cross-validation needs at least two folds, not {num_folds}")
    hash_order = _SeededHashOrder(taxis, seed)
    fold_size, remainder = divmod(hash_order.size, num_folds)
    fold_boundaries = (
        fold * fold_size + min(fold, remainder) for fold in range(1, num_folds)
    )
    fold = sum(flag(~hash_order.among_first(boundary)) for boundary in fold_boundaries)
    return taxis.withColumn(FOLD, fold).where(F.lit(fold_size > 0))


def _has_null_feature(features: DataFrame) -> Column:
    return F.expr(
        f"array_contains(array({', '.join(f'isnull(`{name}`)' for name in features.columns)}), true)"
    )


class _SeededHashOrder:
    """An ordering of taxis by a seeded hash that maps distinct IDs to distinct, uniformly distributed values.

    A histogram of the leading hash bits locates the cutoff for any position. Splitting at that position is
    then a simple comparison, so the full table is never sorted or shuffled.
    """

    _TRAILING_BITS = 48

    def __init__(self, taxis: DataFrame, seed: int):
        self._taxis = taxis
        self._hash = F.xxhash64(F.lit(seed), F.col(TAXI).cast("long"))
        self._bucket = F.shiftright(self._hash, self._TRAILING_BITS)
        self._histogram = sorted(taxis.groupBy(self._bucket).count().collect())
        self.size = sum(count for _, count in self._histogram)

    def among_first(self, taxis: int) -> Column:
        """Return a predicate that matches exactly the first ``taxis`` rows in hash order."""
        for bucket, count in self._histogram:
            if taxis == 0:
                return self._bucket < bucket
            if taxis < count:
                hashes = self._taxis.where(self._bucket == bucket).select(
                    self._hash.alias("hash")
                )
                return self._hash < hashes.orderBy("hash").offset(taxis).first()[0]
            taxis -= count
        return F.lit(True)
