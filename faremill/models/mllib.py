"""MLlib-backed regressors: the linear baseline and a wrapper for any MLlib regression estimator."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.ml import PipelineModel, regression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faremill.models.base import Regressor, feature_array
from faremill.models.evaluation import PREDICTION
from faremill.sources.tables import Commit, Table

_VECTOR_COLUMN = "_features"


@dataclass(frozen=True)
class LeastSquares:
    """Ordinary least squares with an intercept, solved in a single pass over the data.

    Each pair of revenue shares sums to 1, so the features are collinear. A tiny ``ridge`` penalty on the
    standardized features lets the normal equations be solved directly without changing the predictions.
    """

    ridge: float = 1e-10

    def fit(self, df: DataFrame, features: Sequence[str], label: str) -> "MLlibModel":
        """Fit a model that predicts ``label`` from the given feature columns."""
        label_stddev = df.agg(F.stddev_pop(label)).first()[0]
        if label_stddev is None:
            return MLlibModel(self, features, None)
        # MLlib divides the penalty by the label's standard deviation.
        estimator = regression.LinearRegression(
            solver="normal", regParam=self.ridge * label_stddev
        )
        return MLlibModel(self, features, _fit(estimator, df, features, label))


@dataclass(frozen=True)
class MLlibRegressor:
    """A ``pyspark.ml.regression`` estimator specified by class name, such as 'GBTRegressor', and parameters."""

    estimator: str
    params: Mapping[str, object] = field(default_factory=dict)

    def fit(self, df: DataFrame, features: Sequence[str], label: str) -> "MLlibModel":
        """Fit a model that predicts ``label`` from the given feature columns."""
        estimator = getattr(regression, self.estimator)(**self.params)
        return MLlibModel(
            self,
            features,
            None if df.isEmpty() else _fit(estimator, df, features, label),
        )


@dataclass(frozen=True)
class MLlibModel:
    """A fitted MLlib model that resolves its feature columns by name."""

    settings: Regressor
    features: Sequence[str]
    fitted: PipelineModel | None

    def transform(self, df: DataFrame) -> DataFrame:
        """Replace the feature columns with ``prediction``. Negative predictions are not clipped."""
        if self.fitted is None:
            return (
                df.drop(*self.features)
                .withColumn(PREDICTION, F.lit(0.0))
                .where(F.lit(False))
            )
        return self.fitted.transform(_with_feature_vector(df, self.features)).drop(
            _VECTOR_COLUMN
        )

    def write(self, table: Table, commit: Commit) -> None:
        """Write the model in MLlib's native format."""
        commit.notes["fitted"] = self.fitted is not None
        if self.fitted is not None:
            self.fitted.save(_model_path(table, commit))

    @classmethod
    def read(
        cls, table: Table, settings: Regressor, features: Sequence[str]
    ) -> "MLlibModel":
        """Load the most recently saved model."""
        commit = table.latest()
        fitted = (
            PipelineModel.load(_model_path(table, commit))
            if commit.notes["fitted"]
            else None
        )
        return cls(settings, features, fitted)


def _fit(
    estimator: regression.Regressor, df: DataFrame, features: Sequence[str], label: str
) -> PipelineModel:
    return PipelineModel(
        [
            estimator.setFeaturesCol(_VECTOR_COLUMN)
            .setLabelCol(label)
            .fit(_with_feature_vector(df, features))
        ]
    )


def _with_feature_vector(df: DataFrame, features: Sequence[str]) -> DataFrame:
    return df.withColumn(_VECTOR_COLUMN, array_to_vector(feature_array(features))).drop(
        *features
    )


def _model_path(table: Table, commit: Commit) -> str:
    return f"{table.path_of(commit)}/model"
