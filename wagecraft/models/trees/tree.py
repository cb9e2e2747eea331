"""A regression tree stored as one array per node attribute, both in memory and in a table row."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.typing import ArrayLike

MAX_DEPTH = 30

TREE_COLUMNS = (
    "feature array<smallint>, threshold array<float>, left array<int>, "
    "value array<double>, gain array<float>, depth array<tinyint>"
)
NODE_BYTES = 2 + 4 + 4 + 8 + 4 + 1

# Comparing whole columns is faster than per-row traversal for up to this many levels of a tree,
# provided there are at least this many rows per node.
_SWEPT_LEVELS, _ROWS_PER_SWEPT_NODE = 6, 512


class Tree(NamedTuple):
    """A binary regression tree in struct-of-arrays layout.

    A row goes to node ``left``, or to ``left + 1`` if its ``feature`` value exceeds ``threshold``.
    A leaf is its own left child and has an infinite threshold, so a row that reaches it stays
    there. Internal nodes also have a ``value``, so a tree can be truncated at any depth. ``gain``
    is the reduction in squared error from a node's split.
    """

    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    value: np.ndarray
    gain: np.ndarray
    depth: np.ndarray

    @classmethod
    def of_leaves(
        cls, values: Sequence[float], depth: ArrayLike = 0, first_id: int = 0
    ) -> Tree:
        """Create unconnected leaves with node IDs starting at ``first_id``."""
        count = len(values)
        return cls(
            feature=np.zeros(count, np.int16),
            threshold=np.full(count, np.inf, np.float32),
            left=np.arange(first_id, first_id + count, dtype=np.int32),
            value=np.array(values, np.float64),
            gain=np.zeros(count, np.float32),
            depth=np.full(count, depth, np.int8),
        )

    @property
    def size(self) -> int:
        return len(self.value)

    @property
    def leaves(self) -> np.ndarray:
        return np.flatnonzero(self.left == np.arange(self.size))

    def descents(self, x: np.ndarray, depths: Sequence[int]) -> np.ndarray:
        """Return each row's node ID at each of the ascending ``depths``, in a single traversal."""
        return np.array(list(self._descents(x, depths))).T

    def descend(self, x: np.ndarray, max_depth: int = MAX_DEPTH) -> np.ndarray:
        """Return the ID of the node each row of ``x`` reaches, stopping at ``max_depth``."""
        return next(self._descents(x, [max_depth]))

    def _descents(self, x: np.ndarray, depths: Sequence[int]) -> Iterator[np.ndarray]:
        offset = self.feature.astype(np.intp)
        left = self.left.astype(np.intp)
        threshold = self.threshold
        level = int(self.depth[0])
        tree_depth = self.depth.max()
        if x.dtype == np.uint8:
            threshold = np.minimum(threshold, 255).astype(np.uint8)
        if np.isfortran(x):
            max_columnar_levels = (len(x) // (2 * _ROWS_PER_SWEPT_NODE)).bit_length()
            level += max(0, min(_SWEPT_LEVELS, max_columnar_levels, depths[0] - level))
            node = self._replace(threshold=threshold)._swept(x.T, level)
            data, stride, offset = x.T, 1, offset * len(x)
        else:
            node = np.zeros(len(x), np.intp)
            data = x
            stride = x.shape[1]
        row_starts = (
            np.arange(0, len(x) * stride, stride) if level < tree_depth else None
        )
        for depth in depths:
            while level < min(depth, tree_depth):
                goes_right = data.take(row_starts + offset.take(node)) > threshold.take(
                    node
                )
                node = left.take(node) + goes_right
                level = level + 1
            yield node

    def _swept(self, columns: np.ndarray, depth: int) -> np.ndarray:
        """Return each row's node ID at a shallow ``depth``, with one column comparison per split."""
        end_nodes: list[int] = []
        indices = np.broadcast_to(
            self._ranks(columns, 0, depth, end_nodes), columns.shape[1]
        )
        return np.array(end_nodes, np.intp).take(indices)

    def _ranks(
        self, columns: np.ndarray, node: int, depth: int, end_nodes: list[int]
    ) -> ArrayLike:
        """Append terminal nodes under ``node`` to ``end_nodes``; return each row's index into it."""
        left = self.left[node]
        if left == node or self.depth[node] >= depth:
            end_nodes.append(node)
            return np.uint8(len(end_nodes) - 1)
        left_idx, right_idx = (
            self._ranks(columns, child, depth, end_nodes) for child in (left, left + 1)
        )
        indices = (columns[self.feature[node]] > self.threshold[node]).view(np.uint8)
        right_idx -= left_idx
        indices *= right_idx
        indices += left_idx
        return indices

    def predict(self, x: np.ndarray, max_depth: int = MAX_DEPTH) -> np.ndarray:
        return self.value.take(self.descend(x, max_depth))

    def split(
        self,
        nodes: np.ndarray,
        feature: np.ndarray,
        threshold: np.ndarray,
        gain: np.ndarray,
        means: np.ndarray,
        depth: ArrayLike,
    ) -> Tree:
        """Split ``nodes``. Their children, with ``means`` and ``depth``, are appended in pairs."""
        children = Tree.of_leaves(means, depth, self.size)
        tree = _concat_trees([self, children])
        tree.feature[nodes], tree.threshold[nodes], tree.gain[nodes] = (
            feature,
            threshold,
            gain,
        )
        tree.left[nodes] = children.left[::2]
        return tree

    def graft(self, subtrees: Mapping[int, Tree]) -> Tree:
        """Return a copy with leaves replaced by ``subtrees``, which are keyed by leaf ID."""
        parts = [Tree(*(column.copy() for column in self))]
        end = self.size
        for leaf, subtree in sorted(subtrees.items()):
            reindexed = subtree._replace(
                left=np.where(subtree.left == 0, leaf, subtree.left + end - 1)
            )
            for column, subtree_column in zip(parts[0], reindexed, strict=True):
                column[leaf] = subtree_column[0]
            parts.append(Tree(*(column[1:] for column in reindexed)))
            end += subtree.size - 1
        return _concat_trees(parts)

    def gains(self, width: int) -> np.ndarray:
        """Return the total split gain (squared error reduction) by depth and feature."""
        flat_idx = self.depth.astype(np.intp) * width + self.feature
        return np.bincount(flat_idx, self.gain, (MAX_DEPTH + 1) * width).reshape(
            -1, width
        )


def _concat_trees(parts: Sequence[Tree]) -> Tree:
    return Tree(*map(np.concatenate, zip(*parts, strict=True)))


def to_arrow_table(trees: Sequence[Tree], **keys: Sequence[int]) -> pa.Table:
    """Return a table with one row per tree: the integer columns ``keys``, then ``TREE_COLUMNS``."""
    offsets = np.cumsum([0, *(tree.size for tree in trees)], dtype=np.int32)
    list_columns = {
        name: pa.ListArray.from_arrays(offsets, values)
        for name, values in _concat_trees(trees)._asdict().items()
    }
    return pa.table(
        {name: np.array(values, np.int32) for name, values in keys.items()}
        | list_columns
    )


def from_table(table: pa.Table) -> Iterator[Tree]:
    """Yield one tree per row of a table that has ``TREE_COLUMNS``."""
    for row in zip(*(table[name] for name in Tree._fields), strict=True):
        yield Tree(*(cell.values.to_numpy() for cell in row))
