"""Naive reference implementations of the estimators, and small numeric datasets to test them on."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.ml import Transformer
from pyspark.sql import DataFrame, SparkSession

from wagecraft.runtime import materialize

FEATURES = ("a", "b", "c")


def sample(n_rows: int, seed: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """Generate three low-cardinality features and a target nonlinear in ``a`` and ``b``; ``c`` is noise."""
    rng = np.random.default_rng(seed)
    x = rng.integers(0, 12, (n_rows, 3)).astype(float)
    return x, 50 + (x[:, 0] - 4) ** 2 + 10 * (x[:, 1] > 6) + rng.normal(size=n_rows)


def to_dataframe(spark: SparkSession, x: np.ndarray, y: np.ndarray) -> DataFrame:
    """Build a three-partition DataFrame with columns ``(id, fold, a, b, c, y)``."""
    ids = np.arange(len(y))
    features = dict(zip(FEATURES, x.T, strict=True))
    columns = {"id": ids, "fold": ids * 5 // len(y), **features, "y": y}
    return materialize(spark.createDataFrame(pa.table(columns)).repartition(3))


def collect_predictions(model: Transformer, df: DataFrame) -> np.ndarray:
    return model.transform(df).toArrow().sort_by("id")["prediction"].to_numpy()


def mse(predicted: np.ndarray, actual: np.ndarray) -> float:
    return float(np.mean((np.asarray(predicted) - np.asarray(actual)) ** 2))


def fit_reference_elastic_net(
    x: np.ndarray, y: np.ndarray, l1: float = 0.0, l2: float = 0.0
) -> Callable:
    """Fit an elastic net regression with ADMM and return its prediction function."""
    x_mean, y_mean = x.mean(axis=0), y.mean()
    x, y = x - x_mean, y - y_mean
    weights = np.linalg.lstsq(x, y, rcond=1e-9)[0]
    if l1 or l2:
        rho = 10.0
        dual = np.zeros(x.shape[1])
        xy_cov = x.T @ y / len(y)
        inverse = np.linalg.inv(x.T @ x / len(y) + (l2 + rho) * np.eye(x.shape[1]))
        for _ in range(20_000):
            unthresholded = inverse @ (xy_cov + rho * (weights - dual)) + dual
            weights = np.sign(unthresholded) * np.maximum(
                np.abs(unthresholded) - l1 / rho, 0
            )
            dual = unthresholded - weights
    return lambda x_new: y_mean + (x_new - x_mean) @ weights


def leaves(
    x: np.ndarray, y: np.ndarray, depth: int, row_indices: np.ndarray | None = None
) -> list:
    """Return the row indices per leaf of a greedy squared-error tree, using exhaustive split search."""
    row_indices = np.arange(len(y)) if row_indices is None else row_indices
    splits = [
        (row_indices[column <= threshold], row_indices[column > threshold])
        for column in x[row_indices].T
        for threshold in np.unique(column)[:-1]
    ]
    if not depth or not splits:
        return [row_indices]
    best_split = min(
        splits, key=lambda split: sum(y[child].var() * len(child) for child in split)
    )
    return [leaf for child in best_split for leaf in leaves(x, y, depth - 1, child)]


def tree(x: np.ndarray, y: np.ndarray, depth: int) -> np.ndarray:
    predictions = np.empty(len(y))
    for leaf in leaves(x, y, depth):
        predictions[leaf] = y[leaf].mean()
    return predictions
