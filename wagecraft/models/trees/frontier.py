"""The nodes processed in one pass over the data, across all trees that are trained together."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

from wagecraft.functions.arrays import take_rows
from wagecraft.models.blocks import Block
from wagecraft.models.trees import draws
from wagecraft.models.trees.tree import Tree


class TreeSpec(NamedTuple):
    """Parameters for growing one tree on the blocks of ``dataset``.

    ``resample`` enables Poisson bootstrapping, with each row's weight as the mean.
    ``random_cuts`` tries one uniform threshold per feature instead of every bin edge. If set,
    ``huber_cut`` clips the target used for split finding. An unsplit root predicts ``fallback``.
    """

    dataset: int
    seed: tuple[int, ...]
    max_depth: int
    fallback: float = 0.0
    max_features: int | None = None
    resample: bool = False
    random_cuts: bool = False
    huber_cut: float | None = None

    def n_candidates(self, width: int) -> int:
        """Return the number of candidate features per node, out of ``width`` features."""
        return min(self.max_features or width, width)

    def split_target(self, y: np.ndarray) -> np.ndarray:
        return y if self.huber_cut is None else y.clip(-self.huber_cut, self.huber_cut)


class TreeFrontier(NamedTuple):
    """The frontier leaves of one tree. Leaf ``i`` has the global slot ``first_slot + i``."""

    tree: int
    spec: TreeSpec
    trunk: Tree
    leaves: np.ndarray
    first_slot: int

    def own(self, slots: np.ndarray) -> slice:
        """Return the slice of the sorted ``slots`` that belongs to this tree."""
        return slice(
            *np.searchsorted(
                slots, [self.first_slot, self.first_slot + len(self.leaves)]
            )
        )


class RoutedRows(NamedTuple):
    """The rows of one block that reach a tree's frontier, with each row's ``leaf`` index."""

    front: TreeFrontier
    leaf: np.ndarray
    x: np.ndarray
    y: np.ndarray
    weight: np.ndarray

    @classmethod
    def of(
        cls,
        tree_frontier: TreeFrontier,
        leaf: np.ndarray,
        x: np.ndarray,
        y: np.ndarray,
        weight: np.ndarray | float = 1.0,
    ) -> RoutedRows:
        return cls(
            tree_frontier, leaf.astype(np.intp), x, y, np.broadcast_to(weight, len(y))
        )


class Frontier:
    """The selected ``leaves`` of each of the ``top_trees``, numbered consecutively as slots."""

    def __init__(
        self,
        specs: Sequence[TreeSpec],
        top_trees: Sequence[Tree],
        leaves: Sequence[Sequence[int]],
    ) -> None:
        *first_slots, self.slots = np.cumsum([0, *map(len, leaves)]).tolist()
        self.fronts = [
            TreeFrontier(
                tree,
                specs[tree],
                top_trees[tree],
                np.asarray(tree_leaves),
                first_slots[tree],
            )
            for tree, tree_leaves in enumerate(leaves)
            if len(tree_leaves)
        ]
        self.datasets = {tree_frontier.spec.dataset for tree_frontier in self.fronts}

    def by_slot(self, by_node: Sequence[np.ndarray]) -> np.ndarray:
        """Gather each slot's value from per-tree arrays that are indexed by node."""
        selected = [
            by_node[tree_frontier.tree][tree_frontier.leaves]
            for tree_frontier in self.fronts
        ]
        return np.concatenate([by_node[0][:0], *selected])

    def route(
        self,
        block: Block,
        allow_resample: bool = True,
        row_major: bool = False,
        by_leaf: bool = False,
    ) -> Iterator[RoutedRows]:
        """Route the block's rows through each tree of its dataset, optionally sorting by leaf."""
        x = np.ascontiguousarray(block.x) if row_major else block.x
        tree_frontiers = [
            tree_frontier
            for tree_frontier in self.fronts
            if tree_frontier.spec.dataset == block.dataset
        ]
        allow_resample = allow_resample and any(
            tree_frontier.spec.resample for tree_frontier in tree_frontiers
        )
        row_hashes = draws.hash_rows(block.x, block.y) if allow_resample else None
        for tree_frontier in tree_frontiers:
            node_to_leaf = np.full(
                tree_frontier.trunk.size,
                -1,
                np.min_scalar_type(-len(tree_frontier.leaves)),
            )
            node_to_leaf[tree_frontier.leaves] = np.arange(len(tree_frontier.leaves))
            leaf = node_to_leaf.take(tree_frontier.trunk.descend(block.x))
            rows, columns, weight = np.flatnonzero(leaf >= 0), [leaf, x, block.y], 1.0
            if reordered := by_leaf and len(tree_frontier.leaves) > 1:
                rows = rows.take(leaf.take(rows).argsort(kind="stable"))
            if allow_resample and tree_frontier.spec.resample:
                mean = (
                    block.weight if block.weight.size == 1 else block.weight.take(rows)
                )
                weight = draws.resample(
                    row_hashes.take(rows), tree_frontier.spec.seed, mean
                )
                sampled = np.flatnonzero(weight > 0)
                rows, weight = rows.take(sampled), weight.take(sampled)
            if reordered or len(rows) < len(leaf):
                columns = [take_rows(column, rows) for column in columns]
            if len(rows):
                yield RoutedRows.of(tree_frontier, *columns, weight)
