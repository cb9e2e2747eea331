"""Vectorized squared-error split finding for many nodes, each identified by its *slot* index.

A histogram has one cell per slot, feature and bin. Histograms are merged by addition, so Spark can
build them in parallel.

All split finders break ties the same way: by lowest left weight, then lowest feature priority
value, then lowest threshold. A node's split therefore does not depend on which one is used.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterable
from itertools import pairwise
from typing import NamedTuple

import numpy as np
from numpy.typing import ArrayLike

from wagecraft.functions.arrays import find_run_starts
from wagecraft.models.trees import draws
from wagecraft.models.trees.tallies import SparseHistogram

BINS = 256

# ``from_sorted_rows`` is meant for nodes of up to this many rows, in batches of under 2**24 rows.
MAX_SORTED_ROWS = 2**10
_ROW_BITS = 24

# For nodes of up to this many rows, an odd-even sort is faster than sorting per node and feature.
_MAX_SWAP_SORT_LAYERS = 16

# A tall batch has few nodes, so unroll up to this many layers to keep NumPy's inner loops long.
MAX_UNROLLED_LAYERS = 16

# A chunk of this many rows stays in the CPU cache while each feature's histogram is accumulated.
_HISTOGRAM_CHUNK_ROWS = 2**14

_LOW_BYTE_INDEX = 0 if sys.byteorder == "little" else 7

# Relative tolerances below which two means or gains are considered equal up to rounding error.
_SAME_MEAN, _SAME_GAIN = 1e-10, 1e-7


class Splits(NamedTuple):
    """Splits sorted by slot. Rows whose ``feature`` is in a bin <= ``bin`` go left."""

    slot: np.ndarray
    feature: np.ndarray
    bin: np.ndarray
    left_weight: np.ndarray
    right_weight: np.ndarray
    left_mean: np.ndarray
    right_mean: np.ndarray

    @property
    def weights(self) -> np.ndarray:
        """The weights of all child nodes, interleaved as left, right."""
        return np.array([self.left_weight, self.right_weight]).T.ravel()

    @property
    def means(self) -> np.ndarray:
        return np.array([self.left_mean, self.right_mean]).T.ravel()

    @property
    def gain(self) -> np.ndarray:
        left, right = self.left_weight, self.right_weight
        return (self.left_mean - self.right_mean) ** 2 * left * right / (left + right)

    def where(self, selector: np.ndarray | slice) -> Splits:
        return Splits(*[column[selector] for column in self])

    def differ(self) -> np.ndarray:
        """Return a mask of the splits whose left and right means differ."""
        return np.abs(self.left_mean - self.right_mean) > _SAME_MEAN * np.abs(
            self.left_mean
        )


class Thresholds(NamedTuple):
    """The flattened thresholds of all features, with each feature's start offset in ``first``."""

    feature: np.ndarray
    bin: np.ndarray
    first: np.ndarray

    @classmethod
    def of(cls, counts: ArrayLike) -> Thresholds:
        """Create a threshold after each of the first ``counts[i]`` bins of every feature ``i``."""
        feature = np.arange(len(counts)).repeat(counts)
        offsets = np.cumsum(counts) - counts
        return cls(feature, np.arange(len(feature)) - offsets[feature], offsets)


class PaddedNodeBatch(NamedTuple):
    """Similar-sized nodes, indexed by row and slot. Padding repeats the last row with weight 0."""

    x: np.ndarray
    y: np.ndarray
    weight: np.ndarray

    @property
    def is_weighted(self) -> bool:
        """Whether any row has a weight greater than 1."""
        return self.weight.max() > 1

    def centred(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each node's weight, mean and weighted mean-centered targets, which sum to 0."""
        weight = self.weight.sum(axis=0)
        mean = (self.weight * self.y).sum(axis=0) / weight
        centered = self.weight * (self.y - mean)
        centered[0] -= centered.sum(axis=0)
        return weight, mean, centered


def feature_ranges(
    slot: np.ndarray, x: np.ndarray, n_slots: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the min and max per slot and feature. Fastest when rows are sorted by slot."""
    low, high = (
        np.full((x.shape[1], n_slots), initial, x.dtype)
        for initial in (np.inf, -np.inf)
    )
    starts = find_run_starts(slot)
    for ufunc, bounds in ((np.minimum, low), (np.maximum, high)):
        ufunc.at(bounds.T, slot[starts], ufunc.reduceat(x.T, starts, axis=1).T)
    return low.T, high.T


def histogram(
    slot: np.ndarray, x: np.ndarray, y: np.ndarray, weight: np.ndarray
) -> SparseHistogram:
    """Aggregate binned rows into the cells ``(slot * n_features + feature) * n_bins + bin``.

    Byte features have ``BINS`` bins. Boolean features have two, and are fastest in slot order.
    """
    n_bins = 2 if x.dtype == bool else BINS
    sums = np.zeros((x.shape[1], slot.max(initial=0) + 1, n_bins), complex)
    if x.dtype == bool:
        _accumulate_split_sums(sums, slot, x, y, weight)
    else:
        _accumulate_histograms(sums.reshape(len(sums), -1), n_bins, slot, x, y, weight)
    sums = sums.swapaxes(0, 1).ravel()
    nonempty = np.flatnonzero(sums.real > 0)
    return SparseHistogram(nonempty, sums.real[nonempty], sums.imag[nonempty])


def node_histogram(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Return one node's row counts and target sums, each indexed by feature and bin."""
    sums = np.zeros((x.shape[1], BINS), complex)
    _accumulate_histograms(sums, BINS, np.broadcast_to(0, len(y)), x, y)
    return np.array([sums.real, sums.imag])


def _accumulate_split_sums(
    sums: np.ndarray,
    slot: np.ndarray,
    goes_right: np.ndarray,
    y: np.ndarray,
    weight: np.ndarray,
) -> None:
    """Accumulate rows into ``sums`` by feature, slot and side, one run of equal slots at a time."""
    starts = np.union1d(
        find_run_starts(slot), np.arange(0, len(y), _HISTOGRAM_CHUNK_ROWS // 4)
    )
    row_stats = np.array([weight, weight * y])
    for start, end in pairwise([*starts.tolist(), len(y)]):
        run_stats = row_stats[:, start:end]
        right_mask = goes_right[start:end].T.astype(float)
        right_sums = right_mask @ run_stats[0] + 1j * (right_mask @ run_stats[1])
        sums[:, slot[start], 0] += complex(*run_stats.sum(axis=1)) - right_sums
        sums[:, slot[start], 1] += right_sums


def _accumulate_histograms(
    histograms: Iterable[np.ndarray],
    stride: int,
    slot: np.ndarray,
    x: np.ndarray,
    y: np.ndarray,
    weight: np.ndarray | None = None,
) -> None:
    """Add each row to the per-feature ``histograms`` at index ``slot * stride + bin``.

    ``stride`` is a multiple of ``BINS``. Real parts hold weights and imaginary parts target sums.
    """
    for start in range(0, len(y), _HISTOGRAM_CHUNK_ROWS):
        rows = slice(start, start + _HISTOGRAM_CHUNK_ROWS)
        cell_index = np.multiply(slot[rows], stride, dtype=np.int64)
        row_stats = np.empty(len(cell_index), complex)
        row_stats.real = 1 if weight is None else weight[rows]
        np.multiply(row_stats.real, y[rows], out=row_stats.imag)
        low_byte = cell_index.view(np.uint8)[_LOW_BYTE_INDEX::8]
        for feature_histogram, bins in zip(histograms, x[rows].T, strict=True):
            # Copying the bin into the unused low byte is much faster than upcasting and adding it.
            low_byte[:] = bins
            np.add.at(feature_histogram, cell_index, row_stats)


def left_sides(
    x: np.ndarray,
    y: np.ndarray,
    sizes: np.ndarray,
    thresholds: Thresholds,
    weight: np.ndarray | None = None,
) -> np.ndarray:
    """Return the weights and target sums left of each threshold, for each node.

    Nodes are consecutive runs of ``sizes`` rows. ``thresholds`` must cover every bin of ``x``, so
    the last threshold has the entire node on its left.
    """
    stride = -(-len(thresholds.bin) // BINS) * BINS
    cells = np.zeros(len(sizes) * stride, complex)
    slot = np.arange(len(sizes)).repeat(sizes)
    _accumulate_histograms(
        [cells[offset:] for offset in thresholds.first.tolist()],
        stride,
        slot,
        x,
        y,
        weight,
    )
    sums = cells.reshape(-1, stride)[:, : len(thresholds.bin)]
    # Subtract the node totals at each feature boundary, so one cumulative sum covers all features.
    node_sums = sums[:, : thresholds.feature.searchsorted(1)].sum(axis=1)
    sums[:, thresholds.first[1:]] -= node_sums[:, None]
    sums.cumsum(axis=1, out=sums)
    return np.array([sums.real, sums.imag])


def find_splits_from_histograms(
    sums: np.ndarray, priorities: np.ndarray, n_candidates: np.ndarray | int
) -> Splits:
    """Find the best splits from weights and target sums, each indexed by slot, feature and bin."""
    (_, n_slots, n_features, n_bins), cum_sums = sums.shape, sums.cumsum(axis=3)
    left = cum_sums[..., :-1].reshape(2, n_slots, n_features * (n_bins - 1))
    node_sums = cum_sums[:, :, 0, -1]
    return find_splits_from_left_sums(
        left,
        node_sums,
        Thresholds.of([n_bins - 1] * n_features),
        priorities,
        n_candidates,
    )


def find_splits_from_left_sums(
    left: np.ndarray,
    node_sums: np.ndarray,
    thresholds: Thresholds,
    priorities: np.ndarray,
    n_candidates: np.ndarray | int,
) -> Splits:
    """Find the best splits from weights and target sums ``left`` of each threshold and per node."""
    (weight, total), (node_weight, node_total), n_thresholds = (
        left,
        node_sums,
        len(thresholds.bin),
    )
    gain = weight * (node_total / np.maximum(node_weight, 1))[:, None]
    gain -= total
    gain *= gain
    denominator = node_weight[:, None] - weight
    denominator *= weight
    denominator[denominator == 0] = np.inf
    gain /= denominator
    if np.min(n_candidates) < priorities.shape[1]:
        is_candidate = (
            priorities
            <= np.sort(priorities)[np.arange(len(priorities)), n_candidates - 1, None]
        )
        gain *= is_candidate.take(thresholds.feature, axis=1)
    tied = np.flatnonzero(gain > gain.max(axis=1, keepdims=True) * (1 - _SAME_GAIN))
    tied = _select_lowest_ranked(tied, weight.take(tied), n_thresholds)
    tied = _select_lowest_ranked(
        tied,
        priorities[tied // n_thresholds, thresholds.feature[tied % n_thresholds]],
        n_thresholds,
    )
    slot, threshold_index = best = np.divmod(
        tied[find_run_starts(tied // n_thresholds)], n_thresholds
    )
    right_weight = node_weight[slot] - weight[best]
    means = total[best] / weight[best], (node_total[slot] - total[best]) / right_weight
    rule = thresholds.feature[threshold_index], thresholds.bin[threshold_index]
    splits = Splits(slot, *rule, weight[best], right_weight, *means)
    return splits.where(splits.differ())


def _select_lowest_ranked(
    cells: np.ndarray, ranks: np.ndarray, cells_per_slot: int
) -> np.ndarray:
    """Filter the sorted ``cells`` to those with the lowest rank in their slot."""
    starts = find_run_starts(cells // cells_per_slot)
    if len(starts) == len(cells):
        return cells
    min_ranks = np.minimum.reduceat(ranks, starts).repeat(
        np.diff(starts, append=len(cells))
    )
    return cells.compress(ranks == min_ranks)


def from_random_cuts(
    tile: PaddedNodeBatch, node_keys: np.ndarray, n_candidates: int
) -> Splits:
    """Find the best splits from one uniform threshold per feature; ``bin`` holds the threshold."""
    n_rows, n_slots, n_features = tile.x.shape
    n_layers = math.gcd(n_rows, MAX_UNROLLED_LAYERS) if n_rows > n_slots else 1
    unrolled = tile.x.reshape(-1, n_layers, n_slots, n_features)
    thresholds = draws.draw_thresholds(
        node_keys, unrolled.min(axis=0).min(axis=0), unrolled.max(axis=0).max(axis=0)
    )
    goes_left = unrolled <= thresholds[None].repeat(n_layers, axis=0)

    def sum_left(values: np.ndarray) -> np.ndarray:
        per_cell = values.repeat(n_features).reshape(unrolled.shape)
        return np.einsum("i...,i...->...", goes_left, per_cell).sum(axis=0)

    node_weight, mean, centered = tile.centred()
    if tile.is_weighted:
        weight = sum_left(tile.weight)
    else:
        counts = goes_left.view(np.uint8).sum(
            axis=0, dtype=np.min_scalar_type(len(unrolled))
        )
        padding = goes_left[-1, -1] * (n_rows - node_weight)[:, None]
        weight = counts.sum(axis=0, dtype=float) - padding
    centered_sums = sum_left(centered).T[None].copy()
    weight = weight.T[None].copy()
    priorities = draws.draw_feature_priorities(node_keys, n_features).T
    if n_candidates < n_features:
        centered_sums *= priorities <= np.sort(priorities, axis=0)[n_candidates - 1]
    splits = _find_splits_from_centered_sums(
        centered_sums, weight, node_weight, mean, priorities
    )
    return splits._replace(bin=thresholds[splits.slot, splits.feature])


def from_sorted_rows(
    tile: PaddedNodeBatch, node_keys: np.ndarray, n_candidates: int
) -> Splits:
    """Find the same splits as the histogram search by sorting, which is faster for small nodes."""
    (n_rows, n_slots, n_features), candidates = tile.x.shape, None
    binned = tile.x.swapaxes(1, 2)
    priorities = draws.draw_feature_priorities(node_keys, n_features).T
    if n_candidates < n_features:
        candidates = priorities.argsort(axis=0)[:n_candidates]
        slots = np.arange(n_slots)
        binned = tile.x.reshape(n_rows, -1).take(
            slots * n_features + candidates, axis=1
        )
        priorities = priorities[candidates, slots]

    # Pack the bin and row index into one integer sort key, with padding rows sorting last.
    keys = binned.astype(np.uint32, order="C")
    keys <<= _ROW_BITS
    row_indices = np.arange(n_rows * n_slots, dtype=np.uint32).reshape(n_rows, n_slots)
    keys |= np.where(tile.weight, row_indices, row_indices | (BINS - 1) << _ROW_BITS)[
        :, None
    ]
    _sort_layers(keys)
    sorted_rows = np.bitwise_and(keys[:-1], 2**_ROW_BITS - 1).astype(np.intp)
    keys >>= _ROW_BITS

    node_weight, mean, centered = tile.centred()
    centered_sums = _cumsum_in_place(centered.take(sorted_rows, mode="wrap"))
    if tile.is_weighted:
        weight = _cumsum_in_place(tile.weight.take(sorted_rows, mode="wrap"))
    else:
        weight = tile.weight[:-1, None].cumsum(axis=0)
    centered_sums *= keys[1:] != keys[:-1]
    splits = _find_splits_from_centered_sums(
        centered_sums, weight, node_weight, mean, priorities
    )
    feature = (
        splits.feature
        if candidates is None
        else candidates[splits.feature, splits.slot]
    )
    return splits._replace(
        feature=feature, bin=np.uint8(keys[splits.bin, splits.feature, splits.slot])
    )


def _sort_layers(keys: np.ndarray) -> None:
    """Sort in place along the first axis, using odd-even transposition sort if it is short."""
    if len(keys) > _MAX_SWAP_SORT_LAYERS:
        keys.sort(axis=0)
        return
    for phase in range(len(keys)):
        low = keys[phase % 2 : -1 : 2]
        high = keys[phase % 2 + 1 :: 2]
        smaller = np.minimum(low, high)
        np.maximum(low, high, out=high)
        low[...] = smaller


def _cumsum_in_place(values: np.ndarray) -> np.ndarray:
    """Accumulate in place along the first axis, a whole layer at a time, unlike ``np.cumsum``."""
    for prev_layer, layer in pairwise(values.reshape(len(values), -1)):
        layer += prev_layer
    return values


def _find_splits_from_centered_sums(
    centered_sums: np.ndarray,
    weight: np.ndarray,
    node_weight: np.ndarray,
    mean: np.ndarray,
    priorities: np.ndarray,
) -> Splits:
    """Find the best splits from left-side statistics indexed by threshold, feature and slot.

    ``centered_sums`` holds each left side's sum of target deviations from the node's ``mean``.
    """
    denominator = node_weight - weight
    denominator *= weight
    denominator[denominator == 0] = np.inf
    gain = centered_sums * centered_sums
    gain /= denominator
    threshold_indices, left_weights = _find_best_thresholds(gain, weight)
    min_left_weight = left_weights.min(axis=0)
    feature = (~priorities * (left_weights == min_left_weight)).argmax(axis=0)

    slot = np.flatnonzero(min_left_weight < np.inf)
    feature = feature[slot]
    left = min_left_weight[slot]
    mean = mean[slot]
    threshold_index = threshold_indices[feature, slot]
    right = node_weight[slot] - left
    left_sum = centered_sums[threshold_index, feature, slot]
    splits = Splits(
        slot,
        feature,
        threshold_index,
        left,
        right,
        mean + left_sum / left,
        mean - left_sum / right,
    )
    return splits.where(splits.differ())


def _find_best_thresholds(
    gain: np.ndarray, weight: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the first threshold with the slot's best gain, and its left weight.

    Both are indexed by feature and slot. The weight is infinite if a feature has no such threshold.
    """
    max_gain = gain.max(axis=0)
    gain_cutoff = max_gain.max(axis=0) * (1 - _SAME_GAIN)
    threshold_indices = np.zeros(max_gain.shape, np.intp)
    if len(gain) == 1:
        return threshold_indices, np.where(max_gain > gain_cutoff, weight[0], np.inf)
    tied = np.flatnonzero(max_gain > gain_cutoff)
    left_weights = np.full(max_gain.shape, np.inf)
    feature, slot = np.divmod(tied, len(gain_cutoff))
    first_best = (
        gain.reshape(len(gain), -1).take(tied, axis=1) > gain_cutoff[slot]
    ).argmax(axis=0)
    threshold_indices.ravel()[tied] = first_best
    left_weights.ravel()[tied] = np.broadcast_to(weight, gain.shape)[
        first_best, feature, slot
    ]
    return threshold_indices, left_weights
