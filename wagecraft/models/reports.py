"""Summary DataFrames for fitted models and cross-validation trials."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from wagecraft.models.base import Predictor
from wagecraft.models.linear import LinearModel
from wagecraft.models.selection import Trial, best_trial
from wagecraft.models.trees.ensemble import TreeEnsemble
from wagecraft.models.trees.stored import StoredForest
from wagecraft.runtime import create_local_dataframe


def coefficients(spark: SparkSession, model: LinearModel) -> DataFrame:
    """Return the intercept and each feature's coefficient."""
    rows = [
        ("intercept", model.intercept),
        *zip(model.features, model.coefficients, strict=True),
    ]
    return create_local_dataframe(spark, rows, "term string, coefficient double")


def importances(spark: SparkSession, model: TreeEnsemble | StoredForest) -> DataFrame:
    """Return each feature's share of the total squared error reduction from the model's splits."""
    return create_local_dataframe(
        spark, model.importances().items(), "feature string, importance double"
    )


def explain_model(spark: SparkSession, model: Predictor) -> tuple[str, DataFrame]:
    """Return a report name and a DataFrame of the model's coefficients or feature importances."""
    if isinstance(model, LinearModel):
        return "coefficients", coefficients(spark, model)
    return "importances", importances(spark, model)


def build_fold_errors(spark: SparkSession, trials: Sequence[Trial]) -> DataFrame:
    """Return one row per trial and fold.

    ``model_rank`` ranks the trials by ascending ``mean_mse``, with ties handled as in SQL ``RANK``.
    """
    mean_mses = [trial.mean_mse for trial in trials if trial.mean_mse is not None]
    rank_by_mse = {
        mean_mse: 1 + sum(other < mean_mse for other in mean_mses)
        for mean_mse in mean_mses
    }
    rows = [
        (
            trial.name,
            fold,
            fold_size,
            mse,
            trial.mean_mse,
            rank_by_mse.get(trial.mean_mse),
        )
        for trial in trials
        for fold, (fold_size, mse) in enumerate(
            zip(trial.fold_sizes, trial.fold_mse, strict=True)
        )
    ]
    schema = "model_name string, fold int, n bigint, mse double, mean_mse double, model_rank int"
    return create_local_dataframe(spark, rows, schema)


def build_grid_results(
    spark: SparkSession, trials: Sequence[Trial], params_schema: str
) -> DataFrame:
    """Return one row per grid point. Every trial must have feature importances.

    ``params_schema`` is the DDL schema of the hyperparameter tuple in each trial's ``name``.
    """
    best = best_trial(trials)
    rows = [
        (
            *trial.name,
            trial.fold_mse,
            trial.mean_mse,
            list(trial.importances.values()),
            trial is best,
        )
        for trial in trials
    ]
    results_schema = "fold_mse array<double>, mean_mse double, importances array<double>, is_best boolean"
    return create_local_dataframe(spark, rows, f"{params_schema}, {results_schema}")
