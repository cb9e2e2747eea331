"""Deterministic random draws derived from a seed and a node's path or a row's content.

The generators are stateless, so a tree does not depend on the task, order or round in which its
nodes are grown.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

_SPLITMIX_GAMMA = np.uint64(0x9E3779B97F4A7C15)

# Any excess of a Poisson mean over this cap is added without sampling; its variance is negligible.
_MAX_POISSON_MEAN = 64


def _splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer (Steele et al., 2014)."""
    shifted = values >> 30
    values = values ^ shifted
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= np.right_shift(values, 27, out=shifted)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= np.right_shift(values, 31, out=shifted)
    return values


def _random_bits(keys: np.ndarray, offset: int, count: int) -> np.ndarray:
    return _splitmix64(
        keys[:, None]
        + _SPLITMIX_GAMMA * np.arange(offset + 1, offset + count + 1, dtype=np.uint64)
    )


def _bits_to_uniform(bits: np.ndarray) -> np.ndarray:
    return (bits >> 40).astype(np.float32) / 2**24


def root_key(seed: Sequence[int]) -> np.ndarray:
    return np.random.SeedSequence(seed).generate_state(1, np.uint64)


def child_keys(keys: np.ndarray) -> np.ndarray:
    """Derive the keys of each node's left and right child."""
    return _random_bits(keys, 0, 2).ravel()


def draw_feature_priorities(keys: np.ndarray, width: int) -> np.ndarray:
    """Draw a priority per node and feature. The lowest values are split candidates and win ties."""
    return _random_bits(keys, 2, width)


def draw_thresholds(keys: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Draw a uniform threshold in ``[low, high)`` per node and feature."""
    width = low.shape[1]
    thresholds = low + (high - low) * _bits_to_uniform(
        _random_bits(keys, 2 + width, width)
    )
    return np.where(thresholds < high, thresholds, low)


def hash_rows(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Hash each row's content, so that identical rows are sampled together."""
    keys = _splitmix64(y.view(np.uint64))
    for column in x.view(f"u{x.itemsize}").T:
        keys = _splitmix64(keys + column)
    return keys


def resample(keys: np.ndarray, seed: Sequence[int], mean: np.ndarray) -> np.ndarray:
    """Draw a Poisson count for each row hash in ``keys`` by inverse transform sampling."""
    if mean.size == 1 and mean.item() <= _MAX_POISSON_MEAN:
        return _poisson_counts_shared_mean(
            _bits_to_uniform(_splitmix64(keys + root_key(seed))), mean.item()
        )
    capped_mean = np.broadcast_to(np.minimum(mean, _MAX_POISSON_MEAN), keys.shape)
    counts = np.rint(mean - capped_mean)
    pmf = np.exp(-capped_mean)
    rows = np.arange(len(keys))
    remaining = _bits_to_uniform(_splitmix64(keys + root_key(seed))) - pmf
    count = 0
    while len(active := np.flatnonzero(remaining > 0)):
        rows, count = rows[active], count + 1
        counts[rows] += 1
        pmf = pmf[active] * capped_mean[rows] / count
        remaining = remaining[active] - pmf
    return counts


def _poisson_counts_shared_mean(uniforms: np.ndarray, mean: float) -> np.ndarray:
    """Invert a Poisson CDF shared by all rows, which takes a single comparison per step."""
    counts = np.zeros(len(uniforms), np.uint8)
    uniforms = uniforms.astype(float)
    cdf = pmf = np.exp(-mean)
    count, max_uniform = 0, uniforms.max(initial=0)
    while cdf < max_uniform:
        counts += (uniforms > cdf).view(np.uint8)
        count += 1
        pmf *= mean / count
        cdf += pmf
    return counts.astype(float)
