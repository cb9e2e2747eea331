"""A boosted model loaded from three plain tables, such as those exported by another system.

* encodings: ``feature``, ``feature_value`` as a string, and its encoded value ``mean_salary``
* group statistics: the categorical columns and their seven statistics
* trees: ``tree_no``, ``weight`` and ``nodes``. A node has either a ``leaf_value`` or a ``feature``
  to split on. Values <= ``threshold`` go to the index ``left_node``, and others to ``right_node``.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, size

from wagecraft.layout import Layout
from wagecraft.models.base import Predictor, with_prediction
from wagecraft.models.trees.ensemble import (
    DEFAULT_MODEL_BROADCAST_BYTES,
    MODEL_BROADCAST_SETTING,
)
from wagecraft.operators.encoders import CODE, Encoding
from wagecraft.operators.features import (
    STATISTICS,
    FeatureBuilder,
    FeatureModel,
    GroupStatisticsModel,
)
from wagecraft.operators.joins import materialize_lookup
from wagecraft.operators.profiling import FEATURE_VALUE_KEYS

_NODE_BYTES = 40


class _TreeArrays(NamedTuple):
    """One tree in double precision. Leaves point to themselves; ``value`` is already weighted."""

    feature: np.ndarray
    threshold: np.ndarray
    children: np.ndarray
    value: np.ndarray


@dataclass(eq=False)
class TableBackedEnsemble(Predictor):
    """Predicts the weighted sum of leaf values from the trees stored in the ``trees`` table."""

    trees: DataFrame

    def __post_init__(self) -> None:
        super().__post_init__()
        n_trees, n_nodes = self.trees.agg(count("*"), F.sum(size("nodes"))).first()
        max_bytes = int(
            self.trees.sparkSession.conf.get(
                MODEL_BROADCAST_SETTING, str(DEFAULT_MODEL_BROADCAST_BYTES)
            )
        )
        if not n_trees:
            raise ValueError("The stored model has no trees")
        if (n_nodes or 0) * _NODE_BYTES > max_bytes:
            raise ValueError(
                f"The stored model's {n_nodes} nodes exceed {MODEL_BROADCAST_SETTING}"
            )
        table = (
            self.trees.select("tree_no", "weight", "nodes").toArrow().sort_by("tree_no")
        )
        self._trees = [
            _parse_tree(*row, self.features) for row in zip(*table.columns, strict=True)
        ]

    def _transform(self, df: DataFrame) -> DataFrame:
        return with_prediction(df, self.features, partial(_predict, self._trees))


def build_model_from_tables(
    encodings: DataFrame, statistics: DataFrame, trees: DataFrame, layout: Layout
) -> PipelineModel:
    """Build the full pipeline. Unmatched features are imputed with the scoring batch's mean."""
    columns = FeatureBuilder(layout).columns
    group_keys = layout.categories
    model = TableBackedEnsemble(columns, trees)
    codes_df = encodings.select(*FEATURE_VALUE_KEYS, col("mean_salary").alias(CODE))
    group_stats = GroupStatisticsModel(
        group_keys, *materialize_lookup(statistics.select(*group_keys, *STATISTICS))
    )
    encoding = Encoding.from_table(layout.features, "_enc", codes_df)
    return PipelineModel(
        [FeatureModel(encoding, [group_stats], columns, {}, "batch"), model]
    )


def _parse_tree(
    tree_no: pa.Scalar, weight: pa.Scalar, nodes: pa.Scalar, features: Sequence[str]
):
    def require(condition: np.ndarray | bool, message: str) -> None:
        if not np.all(condition):
            raise ValueError(f"Stored tree {tree_no} is broken: {message}")

    def to_float64(values: pa.Array) -> np.ndarray:
        return values.cast(pa.float64()).to_numpy(zero_copy_only=False)

    require(
        nodes.is_valid and len(nodes) > 0 and weight.is_valid,
        "it lacks its nodes or weight",
    )
    threshold, left, right, value = (
        to_float64(nodes.values.field(name))
        for name in ("threshold", "left_node", "right_node", "leaf_value")
    )
    feature = to_float64(pc.index_in(nodes.values.field("feature"), pa.array(features)))
    node_ids = np.arange(len(nodes))
    is_leaf = ~np.isnan(value)
    value = weight.as_py() * value
    children = np.array([left, right])
    require(is_leaf | ~np.isnan(feature), "a node names none of the model's features")
    require(
        np.isfinite(np.where(is_leaf, value, threshold)),
        "a number is missing or infinite",
    )
    require(
        is_leaf | ((children > node_ids) & (children < len(node_ids))),
        "a child is not a later node",
    )
    children = np.where(is_leaf, node_ids, children).T.astype(np.intp, order="C")
    return _TreeArrays(
        np.nan_to_num(feature).astype(np.intp), threshold, children, value
    )


def _predict(trees: Sequence[_TreeArrays], x: np.ndarray) -> np.ndarray:
    total = np.zeros(len(x))
    row_offsets = np.arange(0, x.size, x.shape[1])
    for feature, threshold, children, value in trees:
        node, prev_node = np.zeros(len(x), np.intp), None
        while not np.array_equal(node, prev_node):
            goes_right = x.take(row_offsets + feature[node]) > threshold[node]
            node, prev_node = children.take(2 * node + goes_right), node
        total += value[node]
    return total
