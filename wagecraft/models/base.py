"""Base classes and shared helpers for regressors."""

from __future__ import annotations

from abc import abstractmethod
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml import Estimator, Transformer
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, lit

from wagecraft.functions.arrays import to_matrix
from wagecraft.operators.metrics import PREDICTION, mean_squared_error
from wagecraft.runtime import map_concurrently, ship_package, union
from wagecraft.stages import DataclassModel, DataclassEstimator

DATASET_COL = "_dataset"


class EmptyTrainingSetError(ValueError):
    """Raised when a DataFrame has no row in which the target and all features are present."""

    def __init__(self) -> None:
        super().__init__("There are no complete rows to fit")


class Trial(NamedTuple):
    """An estimator with its training set and an optional test set.

    If ``only_explains`` is set, only feature importances are needed and the model may be omitted.
    """

    estimator: Estimator
    train: DataFrame
    test: DataFrame | None = None
    only_explains: bool = False


class TrialResult(NamedTuple):
    """A trial's MSE if it has a test set, otherwise its fitted model or feature importances."""

    mse: float | None = None
    model: Transformer | None = None
    importances: dict[str, float] | None = None


@dataclass(eq=False)
class Regressor(DataclassEstimator):
    """Base estimator that fits ``target`` on numeric ``features``, skipping incomplete rows.

    Training scans the data more than once, so pass a materialized DataFrame.
    """

    features: Sequence[str]
    target: str

    @property
    def kind(self) -> tuple:
        """Grouping key: regressors with equal keys can and should be fitted together."""
        return type(self), tuple(self.features), self.target

    @classmethod
    @abstractmethod
    def fit_together(
        cls, fits: Sequence[tuple[Regressor, DataFrame]]
    ) -> list[Predictor]:
        """Fit each regressor to its DataFrame in shared Spark jobs. All must have the same ``kind``.

        A search over folds and hyperparameters then takes about as many jobs as a single fit.
        """

    @classmethod
    def try_together(cls, trials: Sequence[Trial]) -> list[TrialResult]:
        """Fit regressors of the same ``kind`` together and evaluate those that have a test set."""
        models = cls.fit_together(
            [(regressor, train_df) for regressor, train_df, *_ in trials]
        )

        def evaluate_trial(trial_and_model: tuple[Trial, Predictor]) -> TrialResult:
            (regressor, _, test_df, _), model = trial_and_model
            if test_df is None:
                return TrialResult(model=model)
            return TrialResult(evaluate_mse(model, test_df, regressor.target))

        spark = trials[0].train.sparkSession
        return map_concurrently(spark, evaluate_trial, zip(trials, models, strict=True))

    def _fit(self, df: DataFrame) -> Predictor:
        return self.fit_together([(self, df)])[0]


@dataclass(eq=False)
class Predictor(DataclassModel):
    """Base model that adds a ``prediction`` column, which is null if any feature is null."""

    features: Sequence[str]


def evaluate_mse(model: Transformer, df: DataFrame, target: str) -> float | None:
    return model.transform(df).agg(mean_squared_error(target)).first()[0]


def union_datasets(dfs: Sequence[DataFrame], columns: Sequence[str]) -> DataFrame:
    """Union the ``columns`` of ``dfs``, prepending each DataFrame's index as ``DATASET_COL``."""
    return union(
        df.select(lit(i).alias(DATASET_COL), *columns) for i, df in enumerate(dfs)
    )


def deduplicate_frames(dfs: Sequence[DataFrame]) -> tuple[list[DataFrame], list[int]]:
    """Return the unique DataFrames by object identity, and each input's index in that list."""
    dfs_by_id = {id(df): df for df in dfs}
    return list(dfs_by_id.values()), [list(dfs_by_id).index(id(df)) for df in dfs]


def with_prediction(
    df: DataFrame, features: Sequence[str], predict: Callable[[np.ndarray], np.ndarray]
) -> DataFrame:
    """Add a prediction column by applying ``predict`` to batches of rows.

    ``predict`` is broadcast, so it must be a model whose size is bounded by its hyperparameters.
    Only the feature columns leave the JVM, and there is no shuffle.
    """
    broadcast_model = df.sparkSession.sparkContext.broadcast(predict)

    @arrow_udf("double")
    def prediction(*columns: pa.Array) -> pa.Array:
        x = to_matrix(columns)
        return pa.array(
            broadcast_model.value(np.nan_to_num(x)),
            pa.float64(),
            mask=np.isnan(x).any(axis=1),
        )

    ship_package(df.sparkSession)
    return df.withColumn(PREDICTION, prediction(*features))
