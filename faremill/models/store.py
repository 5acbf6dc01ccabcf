"""Save and load fitted models in a workspace."""

from collections.abc import Iterable
from dataclasses import asdict

from faremill.models.base import Model, Regressor
from faremill.models.mllib import LeastSquares, MLlibModel, MLlibRegressor
from faremill.models.trees import (
    AdaBoost,
    DecisionTree,
    GradientBoosting,
    RandomForest,
    TreeModel,
    TreeRegressor,
)
from faremill.sources.tables import Table

_REGRESSOR_TYPES = {
    cls.__name__: cls
    for cls in (
        LeastSquares,
        MLlibRegressor,
        AdaBoost,
        DecisionTree,
        GradientBoosting,
        RandomForest,
    )
}


def save_model(model: Model, table: Table, labels: Iterable[str] = ()) -> None:
    """Save a model with its settings and feature names, replacing any model already in the table."""
    with table.transaction(labels, replaces=True) as commit:
        settings = model.settings
        commit.notes.update(
            kind=type(settings).__name__,
            settings=asdict(settings),
            features=list(model.features),
        )
        model.write(table, commit)


def saved_settings(table: Table) -> Regressor:
    """Return the settings of the most recently saved model."""
    metadata = table.latest().notes
    return _REGRESSOR_TYPES[metadata["kind"]](**metadata["settings"])


def load_model(table: Table) -> Model:
    """Load the most recently saved model. Its ``settings`` can be used to refit it."""
    settings = saved_settings(table)
    model_cls = TreeModel if isinstance(settings, TreeRegressor) else MLlibModel
    return model_cls.read(table, settings, table.latest().notes["features"])
