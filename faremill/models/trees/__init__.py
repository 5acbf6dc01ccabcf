"""Regression trees, random forests and boosting, with hundreds of models fitted in a few Spark jobs.

MLlib fits one model at a time, holds each forest in one process, and supports neither AdaBoost nor a minimum
split size. Tuning requires over a thousand fits, so these models share Spark jobs and are stored as a table of
nodes. See ``ensembles`` for how the work is distributed.
"""

from faremill.models.trees.boosting import AdaBoost, GradientBoosting
from faremill.models.trees.forest import DecisionTree, RandomForest
from faremill.models.trees.model import TreeModel, TreeRegressor

__all__ = [
    "AdaBoost",
    "DecisionTree",
    "GradientBoosting",
    "RandomForest",
    "TreeModel",
    "TreeRegressor",
]
