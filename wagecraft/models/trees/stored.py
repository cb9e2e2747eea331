"""Forests stored in a table, because fully grown trees are larger than their training data.

To predict, rows are routed through the top trees and shuffled to the subtrees they reach. The
per-tree predictions are then averaged for each row.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    ceil,
    coalesce,
    col,
    explode,
    inline,
    length,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    when,
)

from wagecraft.functions.arrays import pack_by_key, unpack_rows
from wagecraft.models import blocks
from wagecraft.models.base import DATASET_COL, Predictor
from wagecraft.models.trees.branches import SUBTREE_SCHEMA
from wagecraft.models.trees.ensemble import normalize_importances
from wagecraft.models.trees.training_data import BinEdges, feature_dtype, to_bins
from wagecraft.models.trees.tree import Tree, from_table, to_arrow_table
from wagecraft.operators.cleaning import drop_nulls
from wagecraft.operators.joins import join_lookup, materialize_lookup
from wagecraft.operators.metrics import PREDICTION
from wagecraft.runtime import (
    LARGE_ROW_PARQUET_OPTIONS,
    ScratchTable,
    materialize,
    materialize_with_metrics,
    ship_package,
    union,
)
from wagecraft.stages import DataclassPersistable

# Sentinel ``node`` value for the row that holds a top tree.
TOP_TREE_NODE = -1

# A subtree that receives more rows than this is replicated, with about this many rows per replica.
ROWS_PER_BRANCH_COPY = 2**20

_SUBTREE_KEYS = ["tree", "node"]
_ROUTED_ROWS_SCHEMA = "tree int, node int, fallback double, row binary, x binary"


def top_trees_to_df(spark: SparkSession, trunks: Sequence[Tree]) -> DataFrame:
    """Convert top trees to a DataFrame with the same schema as subtrees."""
    table = to_arrow_table(
        trunks, tree=range(len(trunks)), node=[TOP_TREE_NODE] * len(trunks)
    )
    return spark.createDataFrame(table, SUBTREE_SCHEMA).coalesce(
        1 + table.nbytes // 2**24
    )


@dataclass(eq=False)
class TreeTable(DataclassPersistable):
    """Top trees and subtrees of ``count`` trees; ``per_wave`` top trees fit in memory at a time."""

    parts: DataFrame
    count: int
    per_wave: int

    def waves(self) -> Iterator[DataFrame]:
        for start in range(0, self.count, self.per_wave):
            yield self.parts.where(
                col("tree").between(start, start + self.per_wave - 1)
            )

    @cached_property
    def gains(self) -> DataFrame:
        """Total split gain (squared error reduction) by ``tree``, ``depth`` and ``feature``."""
        nodes = self.parts.select(
            "tree", inline(arrays_zip("depth", "feature", "gain"))
        )
        splits = nodes.where("gain > 0").groupBy("tree", "depth", "feature")
        return materialize(splits.agg(F.sum("gain").alias("gain")))


@dataclass(eq=False)
class StoredForest(Predictor):
    """Predicts the mean of a contiguous range of stored trees, each truncated at ``max_depth``."""

    edges: BinEdges = field(repr=False)
    table: TreeTable = field(repr=False)
    first_tree: int
    n_trees: int
    max_depth: int
    target_range: Sequence[float]

    @property
    def trees(self) -> range:
        return range(self.first_tree, self.first_tree + self.n_trees)

    def importances(self) -> dict[str, float]:
        """Return each feature's share of the total split gain across the forest's trees."""
        in_forest = col("tree").between(self.trees[0], self.trees[-1])
        gains_df = self.table.gains.where(in_forest & (col("depth") < self.max_depth))
        gains = dict(gains_df.groupBy("feature").sum("gain").collect())
        return normalize_importances(
            self.features, [gains.get(i, 0) for i in range(len(self.features))]
        )

    def _transform(self, df: DataFrame) -> DataFrame:
        indexed_df, metrics = materialize_with_metrics(
            df.withColumn("_row", monotonically_increasing_id()), {"rows": F.count("*")}
        )
        inputs = drop_nulls(
            indexed_df.select(lit(0).alias(DATASET_COL), "_row", *self.features)
        )
        may_skew = metrics["rows"] > ROWS_PER_BRANCH_COPY
        if not may_skew:
            # Repartition for parallelism: a small input may be one file, yet every tree scores it.
            inputs = inputs.repartition(
                indexed_df.sparkSession.sparkContext.defaultParallelism, "_row"
            )

        def sum_by_row(predictions: DataFrame) -> DataFrame:
            return predictions.groupBy("_row").agg(F.sum("_total").alias("_total"))

        partial_sums = [
            materialize(
                sum_by_row(_predict_per_tree(self, tree_batch, inputs, may_skew))
            )
            for tree_batch in self.table.waves()
        ]
        joined = indexed_df.join(
            sum_by_row(union(partial_sums)).hint("merge"), "_row", "left"
        )
        # Clip so that rounding error cannot push the mean outside the training target range.
        mean, (lower, upper) = col("_total") / self.n_trees, self.target_range
        prediction = when(mean < lower, lower).when(mean > upper, upper).otherwise(mean)
        return joined.select(*df.columns, prediction.alias(PREDICTION))


def _predict_per_tree(
    forest: StoredForest, parts: DataFrame, inputs: DataFrame, may_skew: bool
) -> DataFrame:
    """Return ``(_row, _total)`` for each input row and each of the forest's trees in ``parts``."""
    row_dtype = np.dtype((feature_dtype(forest.edges), (len(forest.features),)))
    # Multiples of this step sum exactly, so identical rows get identical totals in any order.
    rounding_step = 2 * math.ulp(
        forest.n_trees * max(map(abs, forest.target_range)) or 1.0
    )
    max_depth = forest.max_depth

    def predict_group(routed_rows: pa.Table, subtree_table: pa.Table) -> pa.Table:
        values = np.zeros(0)
        if len(routed_rows):
            fallback = routed_rows["fallback"][0].as_py()
            x = unpack_rows(routed_rows["x"], row_dtype)
            tree = next(from_table(subtree_table), None) or Tree.of_leaves([fallback])
            values = np.rint(tree.predict(x, max_depth) / rounding_step) * rounding_step
        return pa.table(
            {"_row": unpack_rows(routed_rows["row"], np.int64), "_total": values}
        )

    routed_df = _route_to_subtrees(
        forest, parts.where(col("node") == TOP_TREE_NODE).toArrow(), inputs
    )
    subtrees_df = parts.where(col("node") != TOP_TREE_NODE)
    keys = _SUBTREE_KEYS
    if may_skew:
        (routed_df, subtrees_df), keys = _salt_hot_subtrees(routed_df, subtrees_df), [
            *_SUBTREE_KEYS,
            "copy",
        ]
    cogrouped = routed_df.groupBy(*keys).cogroup(subtrees_df.groupBy(*keys))
    return cogrouped.applyInArrow(predict_group, "_row bigint, _total double")


def _route_to_subtrees(
    forest: StoredForest, top_tree_table: pa.Table, inputs: DataFrame
) -> DataFrame:
    """Pack rows by the top-tree node they reach, with that node's value as the fallback."""
    top_trees = dict(
        zip(top_tree_table["tree"].to_pylist(), from_table(top_tree_table), strict=True)
    )
    edges = forest.edges
    tree_ids = forest.trees
    max_depth = forest.max_depth

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, _, features, row_ids, _ in blocks.build_blocks(batches):
            x = to_bins(features, edges)
            for tree_id in top_trees.keys() & tree_ids:
                packed = pack_by_key(
                    np.int32(top_trees[tree_id].descend(x, max_depth)), row=row_ids, x=x
                )
                yield pa.record_batch(
                    {
                        "tree": np.full(len(packed), tree_id, np.int32),
                        "node": packed["key"],
                        "fallback": top_trees[tree_id].value[packed["key"]],
                        "row": packed["row"],
                        "x": packed["x"],
                    }
                )

    ship_package(inputs.sparkSession)
    return inputs.mapInArrow(route, _ROUTED_ROWS_SCHEMA)


def _salt_hot_subtrees(
    routed_df: DataFrame, subtrees_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Replicate each subtree in proportion to its row count and salt the rows across replicas."""
    routed_df = ScratchTable(routed_df, LARGE_ROW_PARQUET_OPTIONS).rows
    required_copies = (
        ceil(F.sum(length("row") / 8) / ROWS_PER_BRANCH_COPY)
        .cast("int")
        .alias("copies")
    )
    hot_keys = materialize_lookup(
        routed_df.groupBy(*_SUBTREE_KEYS).agg(required_copies).where("copies > 1")
    )
    routed_df, subtrees_df = (
        join_lookup(df, *hot_keys, _SUBTREE_KEYS) for df in (routed_df, subtrees_df)
    )
    copies = coalesce("copies", lit(1))
    return (
        routed_df.withColumn("copy", pmod(F.hash("row"), copies)).drop("copies"),
        subtrees_df.withColumn("copy", explode(sequence(lit(0), copies - 1))).drop(
            "copies"
        ),
    )
