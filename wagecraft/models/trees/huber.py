"""Quantiles and leaf values for Huber boosting (Friedman, 2001).

Both are always computed from a sketch of the residuals: a sparse histogram with one cell per slot
and bucket of nearly equal values. Sketches are merged by addition, and each bucket is represented
by the mean of its rows, so a leaf gets the same value however its rows are partitioned.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from wagecraft.functions.arrays import find_run_starts
from wagecraft.models.trees.tallies import SparseHistogram

# A bucket is the top 16 bits of a float32, so values in the same bucket agree to within 0.8%.
BUCKETS = 2**16

# Up to this many values, sorting them into cells is faster than scanning every bucket.
_MAX_SORTED_VALUES = 2**12


class SlotValues(NamedTuple):
    slot: np.ndarray
    value: np.ndarray


def build_sketch(slot: np.ndarray | int, values: np.ndarray) -> SparseHistogram:
    """Build a quantile sketch whose cells are sorted by slot and then by value."""
    bits = values.astype(np.float32).view(np.int32) >> 16
    bucket = ((bits ^ ((bits >> 15) | BUCKETS // 2)) & (BUCKETS - 1)).astype(np.int64)
    if len(values) <= _MAX_SORTED_VALUES:
        return SparseHistogram.of(slot * BUCKETS + bucket, np.ones(len(values)), values)
    # Few buckets are used, so renumbering them makes the cell range dense enough to count directly.
    is_used = np.zeros(BUCKETS, bool)
    is_used[bucket] = True
    used_buckets = np.flatnonzero(is_used)
    dense_index = np.empty(BUCKETS, np.int64)
    dense_index[used_buckets] = np.arange(len(used_buckets))
    histogram = SparseHistogram.of(
        slot * len(used_buckets) + dense_index.take(bucket),
        np.ones(len(values)),
        values,
    )
    slots, dense_buckets = np.divmod(histogram.cell, len(used_buckets))
    return histogram._replace(cell=slots * BUCKETS + used_buckets[dense_buckets])


def compute_quantiles(sketch: SparseHistogram, quantile: float) -> SlotValues:
    """Return each slot's lowest value whose cumulative weight fraction reaches ``quantile``."""
    slot = sketch.cell // BUCKETS
    weight = sketch.weight
    starts = find_run_starts(slot)
    cum_weight = weight.cumsum()
    target_weight = (
        cum_weight[starts] - weight[starts] + quantile * np.add.reduceat(weight, starts)
    )
    indices = np.searchsorted(cum_weight, target_weight)
    return SlotValues(slot[starts], sketch.total[indices] / weight[indices])


def compute_leaf_values(
    sketch: SparseHistogram, delta: np.ndarray | float
) -> SlotValues:
    """Return each slot's median plus the mean of the deviations from it, clipped to ``delta``."""
    (slots, medians), weight = compute_quantiles(sketch, 0.5), sketch.weight
    slot_index = np.searchsorted(slots, sketch.cell // BUCKETS)
    deviation = np.clip(sketch.total / weight - medians[slot_index], -delta, delta)
    mean_deviation = np.bincount(slot_index, weight * deviation) / np.bincount(
        slot_index, weight
    )
    return SlotValues(slots, medians + mean_deviation)
