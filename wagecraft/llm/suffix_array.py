"""Find the maximal repeats of an integer sequence in linear memory using a suffix array.

The sequence must end with a unique sentinel symbol.
"""

from __future__ import annotations

import numpy as np

from wagecraft.functions.arrays import find_run_starts


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling, re-sorting only the suffixes still tied."""
    size = len(symbols)
    order = np.arange(size)
    rank = np.empty(size, np.int64)
    positions = order.copy()
    suffixes = order.copy()
    keys = symbols
    prefix_len = 1
    while len(positions):
        sort_indices = np.argsort(keys)
        order[positions] = suffixes = suffixes[sort_indices]
        group_starts = find_run_starts(keys[sort_indices])
        group_sizes = np.diff(group_starts, append=len(positions))
        rank[suffixes] = np.repeat(positions[group_starts], group_sizes)
        tied_indices = np.flatnonzero(np.repeat(group_sizes > 1, group_sizes))
        positions = positions[tied_indices]
        suffixes = suffixes[tied_indices]
        keys = rank[suffixes] * size + rank[suffixes + prefix_len]
        prefix_len *= 2
    return order


def _compute_lcp(symbols: np.ndarray, predecessor: np.ndarray) -> np.ndarray:
    """Return each suffix's longest common prefix (LCP) length with its sorted ``predecessor``.

    A pair that continues the previous pair's match is reducible: its LCP is one less. Only the
    irreducible pairs are compared, and their LCP values sum to O(n log n).
    """
    positions = np.arange(len(symbols))
    has_match = (symbols == symbols[predecessor]) & (predecessor != positions)
    is_reducible = np.append(False, has_match[:-1] & (np.diff(predecessor) == 1))
    lengths = has_match.astype(np.int64)
    active_pairs = np.flatnonzero(has_match & ~is_reducible)
    block_size = 1
    while len(active_pairs):
        offsets = lengths[active_pairs, None] + np.arange(block_size)
        suffix_block = symbols.take(active_pairs[:, None] + offsets, mode="clip")
        is_equal = suffix_block == symbols.take(
            predecessor[active_pairs, None] + offsets, mode="clip"
        )
        all_equal = is_equal.all(axis=1)
        lengths[active_pairs] += np.where(
            all_equal, block_size, is_equal.argmin(axis=1)
        )
        active_pairs = active_pairs[all_equal]
        block_size = 2 * block_size
    return np.maximum.accumulate(positions + lengths) - positions


def maximal_repeats(
    symbols: np.ndarray, min_length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and ends of repeated spans that are not contained in a longer one.

    Occurrences may overlap. Both arrays are sorted in ascending order.
    """
    order = suffix_array(symbols)
    predecessor = np.empty_like(order)
    predecessor[order] = np.roll(order, 1)
    lcp_previous = _compute_lcp(symbols, predecessor)
    lcp_next = np.empty_like(lcp_previous)
    lcp_next[predecessor] = lcp_previous
    # The depth of a suffix's innermost LCP interval is the length of the longest repeat it starts.
    depth = np.maximum(lcp_previous, lcp_next)
    extends_left = np.append(False, depth[:-1] > depth[1:])
    starts = np.flatnonzero((depth >= min_length) & ~extends_left)
    return starts, starts + depth[starts]


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent spans, given in ascending order."""
    is_group_start = np.ones(len(starts), bool)
    is_group_start[1:] = starts[1:] > ends[:-1]
    return starts[is_group_start], ends[np.roll(is_group_start, -1)]
