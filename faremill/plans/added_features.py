"""Feature experiments that compare the study's model with and without additional features on the same taxis."""

import logging
import uuid
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, Row

from faremill.models.base import Regressor
from faremill.models.evaluation import ACTUAL, PREDICTION
from faremill.models.mllib import LeastSquares
from faremill.operators.joins import join_feature_blocks
from faremill.operators.profiling import columns_with_nulls
from faremill.operators.splits import (
    SPLIT,
    TRAIN,
    assign_split,
    attach_labels,
    count_incomplete_examples,
)
from faremill.plans.study import SplitTables, Study
from faremill.schema import TAXI
from faremill.session import run_concurrently, materialize

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class FeatureExperiment:
    """The result of ``evaluate_added_features``.

    ``predictions`` contains ``split``, ``actual``, ``base_prediction``, ``prediction`` and the added features for
    each included taxi. ``losses`` holds the counts of excluded taxis from ``count_incomplete_examples``.
    """

    predictions: DataFrame
    features_with_nulls: list[str]
    losses: Row


def evaluate_added_features(
    study: Study,
    feature_blocks: Sequence[DataFrame],
    name: str = "trial",
    regressor: Regressor = LeastSquares(),
) -> FeatureExperiment:
    """Join per-taxi feature tables to the study's feature matrix and predict with and without them.

    Taxis with a missing label or any null feature are dropped. The rest get a new train/test split and are
    saved as four tables prefixed with ``name``.
    """
    spark = study.workspace.spark
    settings = study.settings
    matrix, labels = study.features_and_labels()
    joined = materialize(
        join_feature_blocks([matrix, *feature_blocks], [TAXI]).drop("blocks_present")
    )
    base_cols = list(study.feature_names)
    added_cols = joined.drop(*matrix.columns).columns
    examples = attach_labels(joined, labels, study.label, drop_nulls=True)
    tables = SplitTables(study.workspace, study.label, prefix=f"{name}_")
    # Changes to the caller's feature blocks cannot be detected, so each run gets a unique version.
    save_job = partial(
        tables.save,
        partial(assign_split, examples, settings.test_share, settings.seed),
        uuid.uuid4().hex,
    )
    report_jobs = [
        partial(columns_with_nulls, joined),
        count_incomplete_examples(joined, labels, study.label).first,
    ]
    _, null_cols, drop_counts = run_concurrently(spark, [save_job, *report_jobs])
    log.info("features with nulls: %s", ", ".join(null_cols) or "none")
    log.info("of %d taxis, %d lack a label and %d others a feature", *drop_counts)

    def fit_predict(feature_cols: list[str]) -> DataFrame:
        model = regressor.fit(tables.side(TRAIN), feature_cols, study.label)
        return model.transform(tables.both()).withColumnRenamed(study.label, ACTUAL)

    baseline, augmented = run_concurrently(
        spark,
        [partial(fit_predict, base_cols), partial(fit_predict, base_cols + added_cols)],
    )
    predictions = baseline.withColumnRenamed(PREDICTION, "base_prediction").join(
        augmented.select(TAXI, PREDICTION), TAXI
    )
    return FeatureExperiment(
        predictions.select(
            TAXI, SPLIT, ACTUAL, "base_prediction", PREDICTION, *added_cols
        ),
        null_cols,
        drop_counts,
    )
