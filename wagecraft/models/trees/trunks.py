"""Train the top levels of many trees at once, with one aggregation over the data per level."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from wagecraft.functions.arrays import find_run_starts
from wagecraft.models.blocks import Block, BlockDataset
from wagecraft.models.trees import draws, huber, splits
from wagecraft.models.trees.frontier import Frontier, TreeSpec
from wagecraft.models.trees.tallies import SparseHistogram, aggregate_histograms
from wagecraft.models.trees.tree import Tree

# A node with at most this many rows becomes the root of a separately trained subtree.
MAX_SUBTREE_ROWS = 2**17

# Collect a level's histograms and cache them for the next level, up to this many cells (32 MB).
MAX_KEPT_CELLS = 2**21

_SLOTS_PER_GROUP, _SKETCHES_PER_GROUP = 64, 4

# After histogram subtraction, a total below this fraction of the parent's is rounding error.
_CANCELLATION_TOLERANCE = 1e-12


class TopTrees(NamedTuple):
    """The top levels of each tree, and the leaves from which subtrees will be grown.

    ``buds`` maps each tree's subtree roots to their weights. ``keys`` holds the key that seeds
    each node's random draws.
    """

    trees: list[Tree]
    buds: list[dict[int, float]]
    keys: list[np.ndarray]

    def finished_leaves(self) -> list[list[int]]:
        """Return the leaves of each top tree that are not subtree roots."""
        pairs = zip(self.trees, self.buds, strict=True)
        return [
            [leaf for leaf in tree.leaves.tolist() if leaf not in subtree_roots]
            for tree, subtree_roots in pairs
        ]


class _ParentHistogram(NamedTuple):
    """The histogram of a split node, and the index of its lower-weight child (``lighter``)."""

    sums: np.ndarray
    lighter: int


def max_top_tree_nodes(rows: int, max_depth: int, branch_rows: int) -> int:
    """Return an upper bound on the number of nodes in a top tree.

    No level has more than ``rows / branch_rows`` nodes to split.
    """
    max_splits_per_level = rows // max(branch_rows, 1) + 1
    return 1 + 2 * sum(
        min(2**depth, max_splits_per_level) for depth in range(max_depth)
    )


def grow_top_trees(
    blocks: BlockDataset,
    specs: Sequence[TreeSpec],
    branch_rows: int,
    root_histograms: np.ndarray | None = None,
) -> TopTrees:
    """Split every root, then keep splitting until no open node exceeds ``branch_rows`` rows.

    For a small number of shallow trees, small nodes are also split whenever a large node needs a
    pass over the data anyway, which avoids shuffling their rows.

    Pass ``root_histograms`` (the weights and totals of all rows, by tree, feature and bin) to
    skip the first pass.
    """
    trees = [Tree.of_leaves([spec.fallback]) for spec in specs]
    node_keys = [draws.root_key(spec.seed) for spec in specs]
    subtree_roots: list[dict[int, float]] = [{} for _ in specs]
    open_nodes = [[0] if spec.max_depth else [] for spec in specs]
    depth = 0
    parents: dict[tuple[int, int], _ParentHistogram] = {}
    can_cache = blocks.largest_dataset > branch_rows and not specs[0].random_cuts
    max_level_cells = (
        sum(2**spec.max_depth // 2 for spec in specs) * blocks.width * splits.BINS
    )
    can_split_small_nodes = can_cache and max_level_cells <= MAX_KEPT_CELLS
    while (frontier := Frontier(specs, trees, open_nodes)).slots:
        histograms = root_histograms
        n_cells = frontier.slots * blocks.width * splits.BINS
        if histograms is None and can_cache and n_cells <= MAX_KEPT_CELLS:
            histograms = _compute_level_histograms(
                blocks, specs, trees, open_nodes, parents
            )
        best_splits, thresholds = _find_best_splits(
            blocks, frontier, frontier.by_slot(node_keys), histograms
        )
        root_histograms = None
        parents = {}
        depth = depth + 1
        subtree_limit = (
            0
            if can_split_small_nodes and (best_splits.weights > branch_rows).any()
            else branch_rows
        )
        for front in frontier.fronts:
            tree_idx = front.tree
            selection = front.own(best_splits.slot)
            tree_splits = best_splits.where(selection)
            nodes = front.leaves[tree_splits.slot - front.first_slot]
            split_params = tree_splits.feature, thresholds[selection], tree_splits.gain
            trees[tree_idx] = front.trunk.split(
                nodes, *split_params, tree_splits.means, depth
            )
            node_keys[tree_idx] = np.append(
                node_keys[tree_idx], draws.child_keys(node_keys[tree_idx][nodes])
            )

            children = np.arange(front.trunk.size, trees[tree_idx].size)
            weights = tree_splits.weights
            can_grow = depth < front.spec.max_depth
            is_small = can_grow & (weights <= subtree_limit)
            subtree_roots[tree_idx].update(
                zip(
                    children[is_small].tolist(), weights[is_small].tolist(), strict=True
                )
            )
            open_nodes[tree_idx] = children[can_grow & ~is_small]
            if histograms is not None:
                smaller_children = children[::2] + (
                    tree_splits.right_weight < tree_splits.left_weight
                )
                for child in open_nodes[tree_idx]:
                    split_idx = (child - front.trunk.size) // 2
                    parents[tree_idx, child] = _ParentHistogram(
                        histograms[:, tree_splits.slot[split_idx]],
                        smaller_children[split_idx],
                    )
    top_trees = TopTrees(trees, subtree_roots, node_keys)
    if any(spec.huber_cut is not None for spec in specs):
        _set_huber_leaves(blocks, specs, top_trees)
    return top_trees


def _compute_level_histograms(
    blocks: BlockDataset,
    specs: Sequence[TreeSpec],
    trees: Sequence[Tree],
    leaves: Sequence[Sequence[int]],
    parents: Mapping[tuple[int, int], _ParentHistogram],
) -> np.ndarray:
    """Compute the weights and totals of each tree's ``leaves``, by slot, feature and bin.

    When ``parents`` are available, only the lower-weight child is aggregated. Its sibling is
    derived by histogram subtraction.
    """
    requested_nodes = [
        (tree_idx, leaf)
        for tree_idx, tree_leaves in enumerate(leaves)
        for leaf in tree_leaves
    ]
    if parents:
        leaves = [
            sorted({parents[tree_idx, leaf].lighter for leaf in tree_leaves})
            for tree_idx, tree_leaves in enumerate(leaves)
        ]
    frontier = Frontier(specs, trees, leaves)
    cells_per_slot = blocks.width * splits.BINS
    build_histograms = partial(_histograms, frontier, None)
    max_cells = frontier.slots * cells_per_slot * blocks.tasks_per_dataset
    merged = aggregate_histograms(
        blocks,
        frontier.datasets,
        build_histograms,
        lambda histogram: histogram,
        max_cells,
        cells_per_slot,
    )
    histograms = np.zeros((2, frontier.slots, blocks.width, splits.BINS))
    histograms.reshape(2, -1)[:, merged.cell] = merged.weight, merged.total
    aggregated_nodes = [
        (tree_idx, leaf)
        for tree_idx, tree_leaves in enumerate(leaves)
        for leaf in tree_leaves
    ]
    histogram_by_node = dict(
        zip(aggregated_nodes, histograms.swapaxes(0, 1), strict=True)
    )

    def get_leaf_histogram(tree_idx: int, leaf: int) -> np.ndarray:
        if (tree_idx, leaf) in histogram_by_node:
            return histogram_by_node[tree_idx, leaf]
        parent_sums, sibling = parents[tree_idx, leaf]
        leaf_sums = parent_sums - histogram_by_node[tree_idx, sibling]
        leaf_sums[1] *= (leaf_sums[0] > 0) & (
            np.abs(leaf_sums[1]) > _CANCELLATION_TOLERANCE * np.abs(parent_sums[1])
        )
        return leaf_sums

    return np.stack([get_leaf_histogram(*node) for node in requested_nodes], axis=1)


def _histograms(
    frontier: Frontier, cuts: np.ndarray | None, block: Block
) -> Iterator[SparseHistogram]:
    """Yield histograms of a block's rows by slot, feature and bin.

    If ``cuts`` is given, there are two bins, one on each side of the threshold.
    """
    n_bins = splits.BINS if cuts is None else 2
    for front, leaf, x, y, weight in frontier.route(block, by_leaf=cuts is not None):
        if cuts is not None:
            run_starts = find_run_starts(leaf)
            leaf_thresholds = cuts[front.first_slot + leaf[run_starts]]
            x = (
                x
                > leaf_thresholds.T.repeat(
                    np.diff(run_starts, append=len(leaf)), axis=1
                ).T
            )
        histogram = splits.histogram(leaf, x, front.spec.split_target(y), weight)
        yield histogram._replace(
            cell=histogram.cell + front.first_slot * x.shape[1] * n_bins
        )


def _compute_feature_ranges(blocks: BlockDataset, frontier: Frontier) -> np.ndarray:
    """Compute the minimum and maximum value by slot and feature."""

    def compute_block_ranges(block: Block) -> Iterator[pa.RecordBatch]:
        for rows in frontier.route(block, by_leaf=True):
            low, high = splits.feature_ranges(rows.leaf, rows.x, len(rows.front.leaves))
            leaf, feature = non_empty = np.nonzero(low <= high)
            columns = (
                rows.front.first_slot + leaf,
                feature,
                low[non_empty],
                high[non_empty],
            )
            yield pa.record_batch(list(columns), ["slot", "feature", "low", "high"])

    schema = "slot bigint, feature bigint, low float, high float"
    block_ranges_df = blocks.map(compute_block_ranges, schema, frontier.datasets)
    ranges_table = (
        block_ranges_df.groupBy("slot", "feature")
        .agg(F.min("low"), F.max("high"))
        .toArrow()
    )
    slot, feature, *bounds = (column.to_numpy() for column in ranges_table.columns)
    ranges = np.zeros((2, frontier.slots, blocks.width), np.float32)
    ranges[:, slot, feature] = bounds
    return ranges


def _find_best_splits(
    blocks: BlockDataset,
    frontier: Frontier,
    node_keys: np.ndarray,
    histograms: np.ndarray | None,
) -> tuple[splits.Splits, np.ndarray]:
    """Return the best splits of the frontier's nodes and their thresholds.

    ``node_keys`` seeds each node's random draws.
    """
    n_features, fronts = blocks.width, frontier.fronts
    n_leaves = [len(front.leaves) for front in fronts]
    n_candidates = np.repeat(
        [front.spec.n_candidates(n_features) for front in fronts], n_leaves
    )
    if histograms is not None:
        best_splits = splits.find_splits_from_histograms(
            histograms,
            draws.draw_feature_priorities(node_keys, n_features),
            n_candidates,
        )
        return best_splits, best_splits.bin
    is_random = fronts[0].spec.random_cuts
    thresholds = (
        draws.draw_thresholds(node_keys, *_compute_feature_ranges(blocks, frontier))
        if is_random
        else None
    )
    n_bins = 2 if is_random else splits.BINS
    cells_per_slot = n_features * n_bins

    def find_group_splits(histogram: SparseHistogram) -> splits.Splits:
        first_slot, last_slot = (
            histogram.cell[[0, -1]] // cells_per_slot if len(histogram.cell) else (0, 0)
        )
        slots = slice(first_slot, last_slot + 1)
        sums = np.zeros((2, last_slot + 1 - first_slot, n_features, n_bins))
        sums.reshape(2, -1)[:, histogram.cell - first_slot * cells_per_slot] = (
            histogram.weight,
            histogram.total,
        )
        group_splits = splits.find_splits_from_histograms(
            sums,
            draws.draw_feature_priorities(node_keys[slots], n_features),
            n_candidates[slots],
        )
        return group_splits._replace(slot=group_splits.slot + first_slot)

    max_cells = frontier.slots * cells_per_slot * blocks.tasks_per_dataset
    build_histograms = partial(_histograms, frontier, thresholds)
    cells_per_group = _SLOTS_PER_GROUP * cells_per_slot
    best_splits = aggregate_histograms(
        blocks,
        frontier.datasets,
        build_histograms,
        find_group_splits,
        max_cells,
        cells_per_group,
    )
    return best_splits, (
        thresholds[best_splits.slot, best_splits.feature]
        if is_random
        else best_splits.bin
    )


def _set_huber_leaves(
    blocks: BlockDataset, specs: Sequence[TreeSpec], top_trees: TopTrees
) -> None:
    """Set the Huber value of each finished leaf in place, using a sketch of its residuals."""
    finished_leaves = top_trees.finished_leaves()
    frontier = Frontier(specs, top_trees.trees, finished_leaves)
    if not frontier.slots:
        return
    delta_by_slot = np.repeat(
        [spec.huber_cut for spec in specs], list(map(len, finished_leaves))
    )

    def build_sketches(block: Block) -> Iterator[SparseHistogram]:
        for rows in frontier.route(block):
            yield huber.build_sketch(rows.front.first_slot + rows.leaf, rows.y)

    def compute_leaf_values(sketch: SparseHistogram) -> huber.SlotValues:
        return huber.compute_leaf_values(
            sketch, delta_by_slot[sketch.cell // huber.BUCKETS]
        )

    cells_per_group = _SKETCHES_PER_GROUP * huber.BUCKETS
    leaf_values = aggregate_histograms(
        blocks,
        frontier.datasets,
        build_sketches,
        compute_leaf_values,
        blocks.rows,
        cells_per_group,
    )
    for front in frontier.fronts:
        selection = front.own(leaf_values.slot)
        front.trunk.value[
            front.leaves[leaf_values.slot[selection] - front.first_slot]
        ] = leaf_values.value[selection]
