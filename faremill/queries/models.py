"""Models that predict each taxi's second-year revenue from its 168 first-year features."""

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faremill.functions.periods import Every, periods_of_year
from faremill.models.evaluation import (
    ACTUAL,
    PREDICTION,
    with_actual_rank,
    with_residual,
)
from faremill.models.mllib import LeastSquares
from faremill.models.tuning import cross_validate
from faremill.operators.activity import (
    AREA_FAMILIES,
    IDLE_FAMILIES,
    idle_times,
    working_areas,
)
from faremill.operators.joins import mark_taxis
from faremill.operators.matrix import (
    LABEL,
    SERIES_COLUMNS,
    matrix_to_series,
    panel_to_block,
)
from faremill.operators.profiling import compute_histograms
from faremill.operators.splits import SPLIT, TRAIN, assign_split, attach_labels
from faremill.plans.added_features import evaluate_added_features
from faremill.plans.batches import merge_batches, refresh_study
from faremill.plans.comparison import (
    REGRESSORS,
    SEARCHES,
    compare_models,
    leading_features,
    saved_model,
    saved_tree_models,
    side_by_side,
)
from faremill.plans.study import FEATURES, StudySettings
from faremill.queries.inputs import (
    FIRST_YEAR,
    SECOND_YEAR,
    new_store,
    create_study,
    new_workspace,
    read_table,
)
from faremill.schema import TAXI
from faremill.session import run_concurrently, materialize

log = logging.getLogger(__name__)

FORTNIGHTS_TO_FIRST_QUARTER = StudySettings(
    feature_period=Every(2, "week"), label_period=Every(1, "quarter"), label="y_1"
)


def linear_revenue_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the linear baseline on the training set and return predictions and residuals for all taxis."""
    study = create_study(spark, data_dir)
    return study.score(study.fit(LeastSquares()))


def linear_cross_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the linear baseline's error and its variability with 3-fold cross-validation on the training set."""
    return cross_validate(
        LeastSquares(), create_study(spark, data_dir).train(), FEATURES, LABEL, folds=3
    )


def rank_by_actual(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the baseline's predictions by actual revenue to show where it over- and underestimates."""
    return with_actual_rank(linear_revenue_model(spark, data_dir), by=[SPLIT])


def prediction_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute histograms of baseline predictions and actual revenue for the train and test splits."""
    values = linear_revenue_model(spark, data_dir).unpivot(
        SPLIT, [ACTUAL, PREDICTION], "series", "value"
    )
    return compute_histograms(
        values, [SPLIT, "series"], "value", bins=30
    ).withColumnRenamed("row_count", "taxis")


def leaver_aware_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and score the linear model with churned taxis included, labelled with zero revenue."""
    labelled = attach_labels(
        *create_study(spark, data_dir).features_and_labels(), keep_leavers=True
    )
    taxis = materialize(assign_split(labelled))
    model = LeastSquares().fit(taxis.where(F.col(SPLIT) == TRAIN), FEATURES, LABEL)
    scored = with_residual(model.transform(taxis).withColumnRenamed(LABEL, ACTUAL))
    return scored.select(TAXI, SPLIT, ACTUAL, PREDICTION, "residual", "has_label")


def configured_revenue_study(
    spark: SparkSession,
    data_dir: str,
    settings: StudySettings = FORTNIGHTS_TO_FIRST_QUARTER,
) -> DataFrame:
    """Run and save the linear study with a custom feature period and label; return predictions and features."""
    study = create_study(spark, data_dir, settings)
    predictions = study.predictions("linear", LeastSquares())
    series = matrix_to_series(
        study.features(study.first_year), settings.feature_periods
    )
    return predictions.join(series.select(TAXI, *SERIES_COLUMNS), TAXI)


def added_feature_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict with and without monthly idle-time and working-area features, for taxis that have all of them."""
    study = create_study(spark, data_dir)
    trips = study.per_year(study.cleaned)[0]
    months = periods_of_year(FIRST_YEAR, "month")
    idle_block = panel_to_block(idle_times(trips), months, IDLE_FAMILIES)
    area_block = panel_to_block(working_areas(trips), months, AREA_FAMILIES)
    return matrix_to_series(
        evaluate_added_features(study, [idle_block, area_block]).predictions,
        families=IDLE_FAMILIES + AREA_FAMILIES,
    )


def refresh_saved_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the linear study, merge late-arriving batches and refresh it; return the old and new predictions."""
    workspace = new_workspace(spark)
    store = new_store(workspace, data_dir)
    refresh_study(store, workspace)
    merge_batches(store, read_table(spark, data_dir, "trip_batches"))
    return refresh_study(store, workspace)


def decision_tree_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save a regression tree; return its predictions and hyperparameters."""
    return _fit_and_score(spark, data_dir, "decision_tree", "max_depth", "min_leaf")


def adaboost_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save an AdaBoost model; return its predictions and hyperparameters."""
    return _fit_and_score(
        spark, data_dir, "adaboost", "n_trees", "learning_rate", "loss"
    )


def random_forest_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save a random forest of 300 trees; return its predictions."""
    return _fit_and_score(spark, data_dir, "random_forest")


def gradient_boosting_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save a gradient boosting model; return its predictions and hyperparameters."""
    param_names = (
        "n_trees",
        "learning_rate",
        "max_depth",
        "min_leaf",
        "feature_fraction",
    )
    return _fit_and_score(spark, data_dir, "gradient_boosting", *param_names)


def decision_tree_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validate 45 regression tree configurations, then refit, test and save the best."""
    return _run_grid_search(spark, data_dir, "decision_tree")


def adaboost_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validate 60 AdaBoost configurations, then refit, test and save the best."""
    return _run_grid_search(spark, data_dir, "adaboost")


def random_forest_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validate 108 random forest configurations, then refit, test and save the best."""
    return _run_grid_search(spark, data_dir, "random_forest")


def gradient_boosting_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validate 128 gradient boosting configurations, then refit, test and save the best."""
    return _run_grid_search(spark, data_dir, "gradient_boosting")


def top_tree_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five candidates from the regression tree grid search, including ties."""
    return SEARCHES["decision_tree"].leaders(decision_tree_search(spark, data_dir))


def model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reload and refit the saved tree models, then return evaluation metrics for all five regressors."""
    scores = materialize(compare_models(create_study(spark, data_dir)))
    log.info(
        "model comparison:\n%s", side_by_side(scores).toPandas().to_string(index=False)
    )
    return scores


def saved_model_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the saved random forest to the latest year's features and save its forecasts for the next year."""
    study = create_study(spark, data_dir)
    jobs = [
        partial(saved_model, study, "random_forest"),
        partial(study.features, SECOND_YEAR),
    ]
    model, features = run_concurrently(spark, jobs)
    scored = mark_taxis(
        model.transform(features).join(study.labels(SECOND_YEAR), TAXI),
        study.split(),
        "in_study",
    )
    renames = {
        LABEL: f"revenue_{SECOND_YEAR}",
        PREDICTION: f"forecast_{SECOND_YEAR + 1}",
    }
    forecast_table = study.workspace.table(renames[PREDICTION])
    forecast_table.replace(
        scored.select(TAXI, "in_study", *renames).withColumnsRenamed(renames)
    )
    return forecast_table.read()


def forest_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all features by their importance in the random forest, including the variability across trees."""
    return saved_model(create_study(spark, data_dir), "random_forest").importances()


def boosting_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all features by their importance in the gradient boosting model."""
    importances = saved_model(
        create_study(spark, data_dir), "gradient_boosting"
    ).importances()
    return importances.select("feature", "feature_rank", "importance")


def top_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the 15 most important features of each of the four tree models."""
    return leading_features(saved_tree_models(create_study(spark, data_dir)), count=15)


def _fit_and_score(
    spark: SparkSession, data_dir: str, name: str, *shown_settings: str
) -> DataFrame:
    study = create_study(spark, data_dir)
    regressor = REGRESSORS[name]
    param_columns = (
        F.lit(getattr(regressor, param)).alias(param) for param in shown_settings
    )
    return study.score(study.model(name, regressor)).select("*", *param_columns)


def _run_grid_search(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return create_study(spark, data_dir).tune(name, SEARCHES[name])
