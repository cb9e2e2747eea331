"""Preconfigured regressors and hyperparameter grids used by the queries and jobs."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.ml import Estimator, Pipeline

from wagecraft.models.adaboost import AdaBoost
from wagecraft.models.boosting import GradientBoosting
from wagecraft.models.forest import DecisionTree, ExtraTrees, RandomForest
from wagecraft.models.linear import LinearRegressor
from wagecraft.models.selection import grid
from wagecraft.operators.scaling import Standardizer

# These factories take the features and the target, like the regressor constructors.
lasso = partial(LinearRegressor, l1=1.0)
elastic_net = partial(LinearRegressor, l1=0.5, l2=0.5)
tuned_forest = partial(RandomForest, n_trees=200, max_depth=15, max_features=8)
tuned_boosting = partial(GradientBoosting, n_stages=100, max_depth=8, rate=0.1)
huber_boosting = partial(tuned_boosting, loss="huber")

FOREST_PARAMS_SCHEMA = "n_trees int, max_depth int, max_features int"
BOOSTING_PARAMS_SCHEMA = "n_stages int, loss string, max_depth int"

# Candidate hidden layer sizes for the neural network search.
TOPOLOGIES = ((32,), (128,), (64, 64), (128, 256), (64, 64, 64), (128, 128, 64))


def default_models(features: Sequence[str], target: str) -> dict[str, Estimator]:
    """Return eight regressors with default hyperparameters, keyed by name."""
    factories = {
        "linear_regression": LinearRegressor,
        "lasso_regression": lasso,
        "elastic_net_regression": elastic_net,
        "decision_tree": DecisionTree,
        "adaboost_regression": AdaBoost,
        "gradient_boosting": GradientBoosting,
        "random_forest": RandomForest,
        "extra_trees": ExtraTrees,
    }
    return {name: factory(features, target) for name, factory in factories.items()}


def scaled_models(features: Sequence[str], target: str) -> dict[str, Estimator]:
    """Return the four best untuned regressors, each in a pipeline with feature scaling."""
    defaults = default_models(features, target)
    scaler = Standardizer(features)
    names = ("linear_regression", "random_forest", "gradient_boosting", "extra_trees")
    return {name: Pipeline(stages=[scaler, defaults[name]]) for name in names}


def linear_models(features: Sequence[str], target: str) -> dict[str, Estimator]:
    defaults = default_models(features, target)
    return {
        name: model
        for name, model in defaults.items()
        if isinstance(model, LinearRegressor)
    }


def production_candidates(features: Sequence[str], target: str) -> dict[str, Estimator]:
    """Return the candidate estimators for model selection in the main job."""
    boosting = tuned_boosting(features, target)
    return {
        "linear": LinearRegressor(features, target),
        "lasso": lasso(features, target),
        "boosting": boosting,
        "scaled_boosting": Pipeline(stages=[Standardizer(features), boosting]),
    }


def forest_grid(features: Sequence[str], target: str) -> dict[tuple, Estimator]:
    forest = RandomForest(features, target)
    return grid(
        forest, n_trees=(50, 100, 200), max_depth=(10, 15), max_features=(8, 10)
    )


def boosting_grid(features: Sequence[str], target: str) -> dict[tuple, Estimator]:
    boosting = GradientBoosting(features, target)
    return grid(
        boosting, n_stages=(50, 100, 200), loss=("squared", "huber"), max_depth=(8, 15)
    )
