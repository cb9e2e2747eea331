"""Tree ensembles that are small enough to broadcast to every task."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass, field, replace
from functools import partial
from typing import Any, Literal

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from wagecraft.models.base import Predictor, with_prediction
from wagecraft.models.trees.training_data import BinEdges, to_bins
from wagecraft.models.trees.tree import (
    MAX_DEPTH,
    NODE_BYTES,
    Tree,
    from_table,
    to_arrow_table,
)
from wagecraft.operators.metrics import PREDICTION
from wagecraft.runtime import materialize

# Maximum number of model bytes to broadcast to the tasks at a time.
MODEL_BROADCAST_SETTING = "spark.wagecraft.modelBroadcastBytes"
DEFAULT_MODEL_BROADCAST_BYTES = 320 * 2**20

Aggregation = Literal["mean", "sum", "median"]


def normalize_importances(
    features: Sequence[str], gains: Sequence[float]
) -> dict[str, float]:
    """Return each feature's fraction of the total gain, or all zeros if the total is 0."""
    total = sum(gains) or 1.0
    return {
        name: float(gain / total) for name, gain in zip(features, gains, strict=True)
    }


@dataclass(eq=False)
class TreeEnsemble(Predictor):
    """Predicts ``base`` plus the mean, weighted sum or weighted median of its trees."""

    edges: BinEdges = field(repr=False)
    trees: Sequence[Tree] = field(repr=False)
    vote: Aggregation
    weights: Sequence[float] = field(repr=False)
    base: float = 0.0
    max_depth: int = MAX_DEPTH

    def importances(self) -> dict[str, float]:
        """Return each feature's fraction of the squared-error reduction across all trees."""
        n_features = len(self.features)
        gains = sum(
            tree.gains(n_features)[: self.max_depth].sum(axis=0) for tree in self.trees
        )
        return normalize_importances(self.features, gains)

    def _transform(self, df: DataFrame) -> DataFrame:
        max_bytes = int(
            df.sparkSession.conf.get(
                MODEL_BROADCAST_SETTING, str(DEFAULT_MODEL_BROADCAST_BYTES)
            )
        )
        if (
            sum(tree.size for tree in self.trees) * NODE_BYTES > max_bytes
            and len(self.trees) > 1
        ):
            return self._in_halves(df)
        model_args = (
            self.edges,
            self.trees,
            self.vote,
            self.weights,
            self.base,
            self.max_depth,
        )
        return with_prediction(df, self.features, partial(_predict, *model_args))

    def _in_halves(self, df: DataFrame) -> DataFrame:
        """Sum the predictions in two passes, so that no task holds more than half of the trees."""
        if self.vote == "median":
            raise ValueError(
                f"A median needs all its trees at once; raise {MODEL_BROADCAST_SETTING}"
            )
        weights = np.divide(
            self.weights, sum(self.weights) if self.vote == "mean" else 1
        )
        midpoint = len(self.trees) // 2
        partial_sum_col = f"_sum_of_{len(self.trees)}"
        first_half, second_half = (
            replace(
                self,
                trees=self.trees[half],
                vote="sum",
                weights=weights[half],
                base=base,
            )
            for half, base in (
                (slice(midpoint), self.base),
                (slice(midpoint, None), 0.0),
            )
        )
        partial_df = materialize(
            first_half.transform(df).withColumnRenamed(PREDICTION, partial_sum_col)
        )
        scored_df = second_half.transform(partial_df)
        return scored_df.withColumn(
            PREDICTION, col(partial_sum_col) + col(PREDICTION)
        ).drop(partial_sum_col)

    def stored_fields(self) -> dict[str, Any]:
        """Serialize the trees as a table with one row per tree and one array per node attribute."""
        table = to_arrow_table(self.trees, tree=range(len(self.trees)))
        return super().stored_fields() | {
            "trees": SparkSession.active().createDataFrame(table)
        }

    @classmethod
    def from_stored_fields(cls, stored: dict[str, Any]) -> TreeEnsemble:
        trees = list(from_table(stored["trees"].toArrow().sort_by("tree")))
        return cls(**stored | {"trees": trees})


def _predict(
    edges: BinEdges,
    trees: Sequence[Tree],
    vote: Aggregation,
    weights: Sequence[float],
    base: float,
    max_depth: int,
    x: np.ndarray,
) -> np.ndarray:
    x = np.asfortranarray(to_bins(x, edges))
    tree_predictions = (tree.predict(x, max_depth) for tree in trees)
    if vote == "sum":
        return base + _weighted_sum(tree_predictions, weights)
    values = np.stack(list(tree_predictions))
    if vote == "median":
        return base + _weighted_median(values.T, np.array(weights))
    total = _weighted_sum(values, weights)
    # Clip so that rounding error cannot push the mean outside the range of the tree predictions.
    return base + np.clip(total / sum(weights), values.min(axis=0), values.max(axis=0))


def _weighted_sum(values: Iterable[np.ndarray], weights: Sequence[float]) -> np.ndarray:
    return sum(weight * value for weight, value in zip(weights, values, strict=True))


def _weighted_median(values: np.ndarray, weights: np.ndarray) -> np.ndarray:
    order = values.argsort(axis=1, kind="stable")
    rows = np.arange(len(values))
    median_index = (weights[order].cumsum(axis=1) >= weights.sum() / 2).argmax(axis=1)
    return values[rows, order[rows, median_index]]
