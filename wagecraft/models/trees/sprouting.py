"""Fit subtrees in memory, within the single task that holds their training rows.

Array operations are batched across subtrees, so the cost of a level depends on its row count, not
on the number of trees. A node's split depends only on its own rows and key, never on its batch.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

from wagecraft.models.trees import draws, huber, splits
from wagecraft.models.trees.frontier import TreeSpec
from wagecraft.models.trees.tree import Tree

# Up to this node size, sort-based split search is faster than histogram-based search.
SORTED_ROWS = 96

# Batch sizes that fit in the CPU cache: rows for small nodes, histograms for large ones.
_ROWS_IN_CACHE, _HISTOGRAMS_IN_CACHE = 12_000, 64

# Minimum ratio of node size to padded size, waived if the batch would have too few rows.
_LEAST_FILL, _FEWEST_TILED_ROWS = 0.65, 1_500

# After this many levels, a node's rows are scattered enough to justify a new contiguous copy.
_LEVELS_PER_COPY = 4


class PendingSubtree(NamedTuple):
    """A top-tree leaf to be expanded into a subtree, with the training rows that reach it.

    Each row of a bootstrap sample appears once, with its multiplicity in ``copies``.
    """

    spec: TreeSpec
    key: np.uint64
    value: float
    depth: int
    x: np.ndarray
    y: np.ndarray
    copies: np.ndarray | None = None


class _TrainingRows(NamedTuple):
    """Features, targets and optional sample weights. If ``weight`` is None, rows have weight 1."""

    x: np.ndarray
    y: np.ndarray
    weight: np.ndarray | None

    def take(self, rows: np.ndarray) -> _TrainingRows:
        return _TrainingRows(
            *[None if arr is None else arr.take(rows, axis=0) for arr in self]
        )

    def weighted(self, values: np.ndarray) -> np.ndarray:
        return values if self.weight is None else values * self.weight


class _OpenNodes(NamedTuple):
    """Nodes that may still be split. Each owns the next ``size`` row indices in ``rows``."""

    rows: np.ndarray
    size: np.ndarray
    number: np.ndarray
    key: np.ndarray
    depth: np.ndarray
    bud: np.ndarray

    @property
    def starts(self) -> np.ndarray:
        return self.size.cumsum() - self.size

    def where(self, mask: np.ndarray) -> _OpenNodes:
        if mask.all():
            return self
        rows = self.rows[mask.repeat(self.size)]
        indices = np.flatnonzero(mask)
        return _OpenNodes(rows, *[column.take(indices) for column in self[1:]])

    def of_like_size(self) -> Iterator[np.ndarray]:
        """Yield the slots of similarly sized nodes in batches, largest first, to limit padding."""
        order = self.size.astype(np.min_scalar_type(self.size.max())).argsort(
            kind="stable"
        )
        sizes, end = self.size[order], len(order)
        while end:
            max_size = int(sizes[end - 1])
            n_similar = end - sizes.searchsorted(math.ceil(max_size * _LEAST_FILL))
            capacity = math.ceil(_ROWS_IN_CACHE / max_size)
            count = min(max(n_similar, _FEWEST_TILED_ROWS // max_size), capacity, end)
            yield order[end - count : end][::-1]
            end -= count


def fit_subtrees(pending: Sequence[PendingSubtree]) -> list[tuple[Tree, np.ndarray]]:
    """Fit each pending subtree and return it with the leaf ID of each of its rows."""
    groups, fitted = defaultdict(dict), {}
    for i, item in enumerate(pending):
        groups[item.spec.max_features, item.spec.random_cuts, item.copies is None][
            i
        ] = item
    for group in groups.values():
        fitted.update(
            zip(group, _SubtreeBuilder(list(group.values())).run(), strict=True)
        )
    for i, item in enumerate(pending):
        if item.spec.huber_cut is not None:
            subtree, leaf_ids = fitted[i]
            leaves, values = huber.compute_leaf_values(
                huber.build_sketch(leaf_ids, item.y), item.spec.huber_cut
            )
            subtree.value[leaves] = values
    return [fitted[i] for i in range(len(pending))]


class _SubtreeBuilder:
    """Fits subtrees with the same split search settings. Node IDs are unique across the batch."""

    def __init__(self, pending: Sequence[PendingSubtree]) -> None:
        self._buds, spec = pending, pending[0].spec
        weights = [item.copies for item in pending if item.copies is not None]
        self._rows = _TrainingRows(
            np.concatenate([item.x for item in pending]),
            np.concatenate([item.spec.split_target(item.y) for item in pending]),
            np.concatenate(weights, dtype=float) if weights else None,
        )
        self._max_depths = np.array([item.spec.max_depth for item in pending])
        self._width = self._rows.x.shape[1]
        self._is_random = spec.random_cuts
        self._n_candidates = spec.n_candidates(self._width)
        self._steps: list[tuple[np.ndarray, ...]] = []
        self._n_nodes = len(pending)
        self._bud_of_node = [np.arange(len(pending))]
        self._sizes = np.array([len(item.y) for item in pending])
        self._leaf = np.arange(len(pending)).repeat(self._sizes)

    def run(self) -> Iterator[tuple[Tree, np.ndarray]]:
        _, keys, values, depths, *_ = zip(*self._buds, strict=True)
        root_leaves = Tree.of_leaves(values, depths)
        root_ids = np.arange(len(keys))
        rows = np.arange(len(self._leaf))
        keys = np.array(keys, np.uint64)
        roots = _OpenNodes(
            rows, self._sizes, root_ids, keys, root_leaves.depth, root_ids
        )
        roots = roots.where(self._may_grow(roots))
        self._finish(roots if self._is_random else self._split_large(roots))
        return self._assembled(root_leaves)

    def _finish(self, nodes: _OpenNodes) -> None:
        """Split ``nodes`` level by level, on a copy in which each node's rows are contiguous."""
        rows = self._rows
        leaf_ids = self._leaf
        order = np.arange(len(self._leaf))
        while len(nodes.size):
            order = order.take(nodes.rows)
            self._rows, self._leaf = self._rows.take(nodes.rows), self._leaf.take(
                nodes.rows
            )
            nodes = nodes._replace(rows=np.arange(len(order)))
            for _ in range(_LEVELS_PER_COPY):
                if len(nodes.size):
                    children = self._split_in_tiles(nodes)
                    nodes = children.where(self._may_grow(children))
            leaf_ids[order] = self._leaf
        self._rows, self._leaf = rows, leaf_ids

    def _split_large(self, roots: _OpenNodes) -> _OpenNodes:
        """Split using histograms until all nodes are small, and return those still splittable."""
        is_large = roots.size > SORTED_ROWS
        if not is_large.any():
            return roots
        thresholds = splits.Thresholds.of(self._rows.x.max(axis=0).astype(np.intp) + 1)
        small_nodes = [roots.where(~is_large)]
        nodes = roots.where(is_large)
        stack = [(nodes, self._left_sides(nodes, thresholds))]
        while stack:
            nodes, left_sums = stack.pop()
            if len(nodes.size) > _HISTOGRAMS_IN_CACHE:
                half = len(nodes.size) // 2
                in_first_half = np.arange(len(nodes.size)) < half
                stack.append((nodes.where(in_first_half), left_sums[:, :half]))
                stack.append((nodes.where(~in_first_half), left_sums[:, half:]))
                continue
            priorities = draws.draw_feature_priorities(nodes.key, self._width)
            totals = left_sums[..., -1]
            best_splits = splits.find_splits_from_left_sums(
                left_sums, totals, thresholds, priorities, self._n_candidates
            )
            children = self._children(nodes, best_splits)
            can_split = self._may_grow(children)
            is_large = children.size > SORTED_ROWS
            small_nodes.append(children.where(can_split & ~is_large))
            if (needs_histogram := can_split & is_large).any():
                child_sums = self._inherited(
                    left_sums, best_splits, children, needs_histogram, thresholds
                )
                stack.append((children.where(needs_histogram), child_sums))
        return _concat_nodes(small_nodes)

    def _inherited(
        self,
        parent_sums: np.ndarray,
        best_splits: splits.Splits,
        children: _OpenNodes,
        mask: np.ndarray,
        thresholds: splits.Thresholds,
    ) -> np.ndarray:
        """Return the left-side sums of the children in ``mask``, using histogram subtraction.

        Only the smaller sibling is scanned. The larger one's sums are the parent's minus those.
        """
        child_idx, (left_sizes, right_sizes) = np.flatnonzero(
            mask
        ), children.size.reshape(2, -1)
        split_idx = child_idx % len(left_sizes)
        smaller_idx = (
            split_idx + len(left_sizes) * (right_sizes < left_sizes)[split_idx]
        )
        needs_scan = np.zeros(len(mask), bool)
        needs_scan[smaller_idx] = True
        child_sums = self._left_sides(children.where(needs_scan), thresholds)
        child_sums = child_sums.take(needs_scan.cumsum()[smaller_idx] - 1, axis=1)
        for i in np.flatnonzero(child_idx != smaller_idx):
            parent = parent_sums[:, best_splits.slot[split_idx[i]]]
            np.subtract(parent, child_sums[:, i], out=child_sums[:, i])
        return child_sums

    def _left_sides(
        self, nodes: _OpenNodes, thresholds: splits.Thresholds
    ) -> np.ndarray:
        x, y, weight = self._rows.take(nodes.rows)
        return splits.left_sides(x, y, nodes.size, thresholds, weight)

    def _split_in_tiles(self, nodes: _OpenNodes) -> _OpenNodes:
        find_splits = (
            splits.from_random_cuts if self._is_random else splits.from_sorted_rows
        )
        parts, starts = [], nodes.starts
        for slots in nodes.of_like_size():
            sizes = nodes.size[slots]
            padding = (
                -sizes[0] % splits.MAX_UNROLLED_LAYERS if sizes[0] > SORTED_ROWS else 0
            )
            offsets = np.arange(sizes[0] + padding)[:, None]
            rows = self._rows.take(
                nodes.rows.take(starts[slots] + np.minimum(offsets, sizes - 1))
            )
            batch = splits.PaddedNodeBatch(
                rows.x, rows.y, rows.weighted((offsets < sizes).astype(float))
            )
            best_splits = find_splits(batch, nodes.key[slots], self._n_candidates)
            parts.append(best_splits._replace(slot=slots[best_splits.slot]))
        best_splits = splits.Splits(*map(np.concatenate, zip(*parts, strict=True)))
        return self._children(nodes, best_splits.where(best_splits.slot.argsort()))

    def _children(self, nodes: _OpenNodes, best_splits: splits.Splits) -> _OpenNodes:
        """Record the splits and return the new nodes: all left children, then all right ones."""
        rows, sizes, parent_ids, key, depth, subtree_ids = nodes.where(
            _split_mask(nodes, best_splits)
        )
        values = self._rows.x.take(
            rows * self._width + best_splits.feature.repeat(sizes)
        )
        goes_left = values <= best_splits.bin.astype(values.dtype).repeat(sizes)
        left_sizes = np.add.reduceat(goes_left, sizes.cumsum() - sizes, dtype=np.intp)
        left_ids = np.arange(self._n_nodes, self._n_nodes + 2 * len(sizes), 2)
        children = _OpenNodes(
            np.concatenate([rows.compress(goes_left), rows.compress(~goes_left)]),
            np.concatenate([left_sizes, sizes - left_sizes]),
            np.concatenate([left_ids, left_ids + 1]),
            draws.child_keys(key).reshape(-1, 2).T.ravel(),
            np.concatenate([depth, depth]) + 1,
            np.concatenate([subtree_ids, subtree_ids]),
        )
        self._steps.append(
            (
                parent_ids,
                best_splits.feature,
                best_splits.bin,
                best_splits.gain,
                depth.repeat(2) + 1,
            )
        )
        self._bud_of_node.append(subtree_ids.repeat(2))
        self._n_nodes += len(children.size)
        self._leaf[children.rows] = children.number.repeat(children.size)
        return children

    def _may_grow(self, nodes: _OpenNodes) -> np.ndarray:
        """Return a mask of nodes that have not reached max depth and have a non-constant target."""
        can_split = nodes.depth < self._max_depths[nodes.bud]
        starts = nodes.starts
        y = self._rows.y
        # Fast path: for most nodes, the first and last rows already have different targets.
        first, last = (y[nodes.rows[idx]] for idx in (starts, starts + nodes.size - 1))
        needs_scan = can_split & (first == last) & (nodes.size > 2)
        can_split &= first != last
        if needs_scan.any():
            subset = nodes.where(needs_scan)
            differs = y[subset.rows] != first[needs_scan].repeat(subset.size)
            can_split[needs_scan] = np.logical_or.reduceat(differs, subset.starts)
        return can_split

    def _means(self) -> np.ndarray:
        """Return the mean target of each non-root node.

        Summing up from the leaves avoids the rounding error that histogram subtraction accumulates.
        """
        rows, end = self._rows, self._n_nodes
        weight = np.bincount(self._leaf, rows.weight, end)
        total = np.bincount(self._leaf, rows.weighted(rows.y), end)
        for parent_ids, *_ in reversed(self._steps):
            start = end - 2 * len(parent_ids)
            for sums in (weight, total):
                sums[parent_ids] = sums[start:end:2] + sums[start + 1 : end : 2]
            end = start
        return total[end:] / weight[end:]

    def _assembled(self, root_leaves: Tree) -> Iterator[tuple[Tree, np.ndarray]]:
        """Yield each subtree as a standalone tree, with the leaf ID of each of its rows."""
        combined, subtree_ids = root_leaves, np.concatenate(self._bud_of_node)
        if self._steps:
            *split_args, depth = (
                np.concatenate(parts) for parts in zip(*self._steps, strict=True)
            )
            combined = root_leaves.split(*split_args, self._means(), depth)
        local_ids = np.empty(combined.size, np.int32)
        for subtree_id, leaf_ids in enumerate(
            np.split(self._leaf, self._sizes.cumsum()[:-1])
        ):
            node_ids = np.flatnonzero(subtree_ids == subtree_id)
            local_ids[node_ids] = np.arange(len(node_ids))
            subtree = Tree(*(column[node_ids] for column in combined))
            yield subtree._replace(left=local_ids[subtree.left]), local_ids[
                leaf_ids
            ].astype(np.intp)


def _concat_nodes(parts: Sequence[_OpenNodes]) -> _OpenNodes:
    return (
        parts[0]
        if len(parts) == 1
        else _OpenNodes(*map(np.concatenate, zip(*parts, strict=True)))
    )


def _split_mask(nodes: _OpenNodes, best_splits: splits.Splits) -> np.ndarray:
    mask = np.zeros(len(nodes.size), bool)
    mask[best_splits.slot] = True
    return mask
