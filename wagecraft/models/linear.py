"""Least squares, lasso and elastic net, solved exactly from column moments.

Means and cross-products are sufficient statistics for these models. They can be merged across folds
and also determine a model's error, so all fits and scores in a cross-validation share one summary
of the data. Collinear features are supported, which matters because the group statistics are always
collinear.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr

from wagecraft.functions.numbers import quote_identifier
from wagecraft.models.base import (
    DATASET_COL,
    EmptyTrainingSetError,
    Predictor,
    Regressor,
    deduplicate_frames,
    union_datasets,
)
from wagecraft.operators.cleaning import drop_nulls
from wagecraft.operators.metrics import PREDICTION
from wagecraft.operators.moments import Moments, compute_moments_by_group

# Directions with less than this fraction of the largest variance are treated as exactly collinear.
_RANK_CUTOFF = 1e-11
_OPTIMALITY_TOLERANCE = 1e-10
_SWEEPS_PER_CHECK = 50
_MAX_CHECKS = 4_000


@dataclass(eq=False)
class LinearModel(Predictor):
    coefficients: Sequence[float]
    intercept: float

    def formula(self) -> Column:
        terms = zip(self.features, self.coefficients, strict=True)
        products = (
            f"{weight}D * {quote_identifier(feature)}" for feature, weight in terms
        )
        return expr(" + ".join([f"{self.intercept}D", *products]))

    def _transform(self, df: DataFrame) -> DataFrame:
        return df.withColumn(PREDICTION, self.formula())

    def mse(self, moments: Moments) -> float:
        """Compute the mean squared error from the ``moments`` of the features and target."""
        weights = np.append(self.coefficients, -1.0)
        bias = self.intercept + weights @ moments.mean
        return float(max(weights @ moments.covariance @ weights, 0.0) + bias * bias)


@dataclass(eq=False)
class LinearRegressor(Regressor):
    """Minimises ``mse / 2 + l1 * sum(|w|) + l2 * sum(w * w) / 2`` on the unscaled features.

    The intercept is not regularized. Without penalties this is ordinary least squares.
    """

    l1: float = 0.0
    l2: float = 0.0

    @classmethod
    def fit_together(
        cls, fits: Sequence[tuple[LinearRegressor, DataFrame]]
    ) -> list[LinearModel]:
        regressors, dfs = zip(*fits, strict=True)
        columns = [*regressors[0].features, regressors[0].target]
        unique_dfs, df_indices = deduplicate_frames(dfs)
        moments = compute_moments_by_group(
            drop_nulls(union_datasets(unique_dfs, columns)), columns, col(DATASET_COL)
        )
        if len(moments) < len(unique_dfs):
            raise EmptyTrainingSetError
        return [
            regressor.solve(moments[i])
            for regressor, i in zip(regressors, df_indices, strict=True)
        ]

    def solve(self, moments: Moments) -> LinearModel:
        """Fit a model from the ``moments`` of the features and target."""
        covariance = moments.covariance
        gram = covariance[:-1, :-1] + self.l2 * np.eye(len(self.features))
        cov_xy = covariance[:-1, -1]
        weights = (
            _solve_lasso(gram, cov_xy, self.l1)
            if self.l1
            else _solve_least_squares(gram, cov_xy)
        )
        intercept = moments.mean[-1] - weights @ moments.mean[:-1]
        return LinearModel(self.features, weights.tolist(), float(intercept))


def _solve_least_squares(gram: np.ndarray, cov_xy: np.ndarray) -> np.ndarray:
    """Solve ``gram @ w = cov_xy`` at unit scale, so feature units do not affect numerical rank."""
    scale = np.sqrt(np.where(gram.diagonal() > 0, gram.diagonal(), 1))
    return (
        np.linalg.lstsq(gram / np.outer(scale, scale), cov_xy / scale, _RANK_CUTOFF)[0]
        / scale
    )


def _solve_lasso(gram: np.ndarray, cov_xy: np.ndarray, penalty: float) -> np.ndarray:
    """Find the signs of the weights by coordinate descent, then solve directly on the active set."""

    def is_optimal(weights: np.ndarray) -> bool:
        neg_gradient = cov_xy - gram @ weights
        subgradient = np.where(
            weights == 0,
            neg_gradient.clip(-penalty, penalty),
            penalty * np.sign(weights),
        )
        return (
            np.abs(neg_gradient - subgradient).max()
            <= _OPTIMALITY_TOLERANCE * np.abs(cov_xy).max()
        )

    weights = np.zeros(len(cov_xy))
    nonconstant_features = np.flatnonzero(gram.diagonal() > 0).tolist()
    for _ in range(_MAX_CHECKS):
        for j in nonconstant_features * _SWEEPS_PER_CHECK:
            residual_cov = cov_xy[j] - gram[j] @ weights + gram[j, j] * weights[j]
            weights[j] = (
                math.copysign(max(abs(residual_cov) - penalty, 0.0), residual_cov)
                / gram[j, j]
            )
        active_set = np.flatnonzero(weights)
        direct_solution = np.zeros(len(cov_xy))
        penalized_cov = cov_xy[active_set] - penalty * np.sign(weights[active_set])
        direct_solution[active_set] = _solve_least_squares(
            gram[np.ix_(active_set, active_set)], penalized_cov
        )
        for candidate in (direct_solution, weights):
            if is_optimal(candidate):
                return candidate
    raise ArithmeticError(
        f"The L1 fit is unsettled after {_MAX_CHECKS * _SWEEPS_PER_CHECK} sweeps"
    )
