"""Fit the subtrees below the top trees by shuffling each pending subtree's rows to one task."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import groupby, islice
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from wagecraft.functions.arrays import pack_by_key, unpack_column, iter_sorted_groups
from wagecraft.models.blocks import Block, BlockDataset, settle_worker, choose_num_tasks
from wagecraft.models.trees.frontier import Frontier, TreeSpec
from wagecraft.models.trees.sprouting import PendingSubtree, fit_subtrees
from wagecraft.models.trees.tree import TREE_COLUMNS, Tree, from_table, to_arrow_table
from wagecraft.models.trees.trunks import MAX_SUBTREE_ROWS, TopTrees, grow_top_trees

# Each row holds the subtree that replaces one node of a top tree.
SUBTREE_SCHEMA = f"tree int, node int, {TREE_COLUMNS}"

_ROWS_PER_TASK = 2**20
_PREDICTION_BATCHES = 16

# A task fits up to this many subtrees per round, if they total at most ``MAX_SUBTREE_ROWS`` rows.
_SUBTREES_PER_ROUND = 16

_ROW_BATCH_SCHEMA = (
    "key int, x binary, y binary, weight binary, visits boolean, turn int"
)


class FittedSubtree(NamedTuple):
    """The subtree (``branch``) at a top tree's ``node``, with its rows and each row's ``leaf``."""

    tree: int
    node: int
    spec: TreeSpec
    branch: Tree
    x: np.ndarray
    y: np.ndarray
    leaf: np.ndarray

    def as_row(self) -> pa.RecordBatch:
        """Serialize the subtree as one row of ``SUBTREE_SCHEMA``."""
        return to_arrow_table(
            [self.branch], tree=[self.tree], node=[self.node]
        ).to_batches()[0]


class PredictionRows(NamedTuple):
    """Rows shuffled to the subtrees only for prediction, so the subtrees need not be stored.

    Rows of dataset ``first_dataset + i`` are scored by the trees of dataset ``i``. ``receive`` is
    called with a subtree and the features and ``Block.row_numbers`` of a batch of rows reaching it.
    """

    first_dataset: int
    receive: Callable[[FittedSubtree, np.ndarray, np.ndarray], pa.RecordBatch]


def grow_trees(
    blocks: BlockDataset, specs: Sequence[TreeSpec], max_subtree_rows: int
) -> list[Tree]:
    """Grow trees that are shallow enough to collect to the driver in full."""
    top_trees = grow_top_trees(blocks, specs, max_subtree_rows)
    if not any(top_trees.buds):
        return top_trees.trees
    return attach_subtrees(
        top_trees.trees, grow_subtrees(blocks, specs, top_trees).toArrow()
    )


def attach_subtrees(top_trees: Sequence[Tree], subtrees: pa.Table) -> list[Tree]:
    """Attach the subtrees in a ``SUBTREE_SCHEMA`` table to their top trees."""
    by_tree = defaultdict(dict)
    locations = subtrees.select(["tree", "node"]).to_pylist()
    for location, subtree in zip(locations, from_table(subtrees), strict=True):
        by_tree[location["tree"]][location["node"]] = subtree
    return [top_tree.graft(by_tree[tree]) for tree, top_tree in enumerate(top_trees)]


def grow_subtrees(
    blocks: BlockDataset, specs: Sequence[TreeSpec], top_trees: TopTrees
) -> DataFrame:
    """Fit all pending subtrees and return them as rows of ``SUBTREE_SCHEMA``."""
    return map_subtrees(
        blocks, specs, top_trees, lambda fitted: [fitted.as_row()], SUBTREE_SCHEMA
    )


def map_subtrees(
    blocks: BlockDataset,
    specs: Sequence[TreeSpec],
    top_trees: TopTrees,
    map_fn: Callable[[FittedSubtree], Iterable[pa.RecordBatch]],
    schema: str,
    prediction_rows: PredictionRows | None = None,
) -> DataFrame:
    """Fit all pending subtrees and return the output of ``map_fn`` and ``prediction_rows``."""
    frontier = Frontier(
        specs, top_trees.trees, [list(pending) for pending in top_trees.buds]
    )
    row_type = blocks.row_type
    node_keys = frontier.by_slot(top_trees.keys)
    # Assign keys in descending order of cost, so round-robin partitioning balances the tasks.
    weights = np.array(
        [weight for pending in top_trees.buds for weight in pending.values()]
    )
    depths = np.repeat(
        [spec.max_depth for spec in specs], list(map(len, top_trees.buds))
    )
    key_to_slot = np.argsort(-weights * depths, kind="stable")
    slot_to_key = np.argsort(key_to_slot).astype(np.int32)
    first_slots = np.array(
        [tree_frontier.first_slot for tree_frontier in frontier.fronts]
    )
    target_tasks = choose_num_tasks(blocks.spark, int(weights.sum()), _ROWS_PER_TASK)
    n_tasks = max(1, min(frontier.slots, target_tasks))
    subtrees_per_round = int(
        np.clip(MAX_SUBTREE_ROWS // weights.max(initial=1), 1, _SUBTREES_PER_ROUND)
    )

    def route_block(block: Block) -> Iterator[pa.RecordBatch]:
        if is_prediction := block.dataset not in frontier.datasets:
            train_dataset = block.dataset - prediction_rows.first_dataset
            block = block._replace(dataset=train_dataset, y=block.row_numbers)
        for tree_frontier, leaf, x, y, weight in frontier.route(
            block, not is_prediction, row_major=True
        ):
            keys = slot_to_key[tree_frontier.first_slot + leaf]
            is_resampled = tree_frontier.spec.resample and not is_prediction
            sample_counts = (
                np.int32(weight) if is_resampled else np.empty((len(y), 0), np.int32)
            )
            packed = pack_by_key(keys, x=x, y=y, weight=sample_counts)
            rounds = pa.array(
                packed["key"].to_numpy() // (n_tasks * subtrees_per_round)
            )
            flagged = packed.append_column(
                "visits", pa.repeat(is_prediction, len(packed))
            )
            yield flagged.append_column("turn", rounds)

    def unpack_subtree(
        slot: int, records: list[dict]
    ) -> tuple[int, int, PendingSubtree]:
        tree_frontier = frontier.fronts[first_slots.searchsorted(slot, "right") - 1]
        node = tree_frontier.leaves[slot - tree_frontier.first_slot]
        spec = tree_frontier.spec
        top_tree = tree_frontier.trunk
        x = unpack_column(records, "x", row_type)
        y = unpack_column(records, "y", np.float64)
        sample_counts = (
            unpack_column(records, "weight", np.int32) if spec.resample else None
        )
        pending = PendingSubtree(
            spec,
            node_keys[slot],
            top_tree.value[node],
            top_tree.depth[node],
            x,
            y,
            sample_counts,
        )
        return tree_frontier.tree, node, pending

    def fit_round(
        by_key: Iterable[tuple[int, Iterable[dict]]],
    ) -> dict[int, FittedSubtree]:
        unpacked = {
            key: unpack_subtree(key_to_slot[key], list(records))
            for key, records in by_key
        }
        results = zip(
            unpacked.items(),
            fit_subtrees([pending for *_, pending in unpacked.values()]),
            strict=True,
        )
        return {
            key: FittedSubtree(
                tree, node, pending.spec, subtree, pending.x, pending.y, leaf
            )
            for (key, (tree, node, pending)), (subtree, leaf) in results
        }

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        settle_worker()
        for (_, is_prediction), group in iter_sorted_groups(batches, "turn", "visits"):
            by_key = groupby(group, itemgetter("key"))
            if not is_prediction:
                fitted = fit_round(by_key)
                for subtree in fitted.values():
                    yield from map_fn(subtree)
                continue
            for key, records in by_key:
                while chunk := list(islice(records, _PREDICTION_BATCHES)):
                    x = unpack_column(chunk, "x", row_type)
                    row_numbers = unpack_column(chunk, "y", np.int64)
                    yield prediction_rows.receive(fitted[key], x, row_numbers)

    datasets = set(frontier.datasets)
    if prediction_rows:
        datasets |= {
            prediction_rows.first_dataset + dataset for dataset in frontier.datasets
        }
    partitioned_df = blocks.map(
        route_block, _ROW_BATCH_SCHEMA, datasets
    ).repartitionById(n_tasks, "key")
    sorted_df = partitioned_df.sortWithinPartitions("turn", "visits", "key")
    return sorted_df.mapInArrow(process_partition, blocks.typed(schema))
