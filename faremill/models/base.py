"""Regressor and model interfaces used by the jobs."""

from collections.abc import Sequence
from typing import Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faremill.sources.tables import Commit, Table


class Model(Protocol):
    """A fitted regressor. A model fitted on an empty DataFrame returns no rows."""

    settings: "Regressor"
    features: Sequence[str]

    def transform(self, df: DataFrame) -> DataFrame:
        """Replace the feature columns, which are matched by name, with ``prediction``."""

    def write(self, table: Table, commit: Commit) -> None:
        """Write the fitted model within an open transaction."""


class Regressor(Protocol):
    """An estimator that holds a model's hyperparameters."""

    def fit(self, df: DataFrame, features: Sequence[str], label: str) -> Model:
        """Fit a model on a DataFrame with one row per ``taxi_id`` and no null features or labels."""


def feature_array(features: Sequence[str]) -> Column:
    """Return the named columns as one array of doubles."""
    return F.expr(
        f"CAST(array({', '.join(f'`{name}`' for name in features)}) AS array<double>)"
    )
