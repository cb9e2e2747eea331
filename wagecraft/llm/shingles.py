"""Compute the word shingle set of each text as sorted 64-bit hashes."""

from __future__ import annotations

from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from wagecraft.llm.columnar import RaggedArray, split_words

# Each shingle flips one bit across these columns, so the Hamming distance between two parity
# bitmaps is a lower bound on the number of shingles in which the sets differ.
PARITY_COLUMNS = ["parity0", "parity1", "parity2", "parity3"]

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def shingle_sets(texts: pa.Array, width: int) -> RaggedArray:
    """Return the distinct hashes of each text's ``width``-word shingles.

    A text with at least one word but fewer than ``width`` produces a single shingle.
    """
    words = split_words(pc.ascii_lower(texts))
    distinct_words = words.distinct.cast(pa.large_binary()).to_numpy(
        zero_copy_only=False
    )
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, distinct_words), np.uint64, len(distinct_words)
    )

    # Zero-pad each text so that a short text still fills one shingle.
    n_words = np.bincount(words.rows, minlength=len(texts))
    padded_offsets = np.append(0, np.cumsum(n_words + width))
    padded = np.zeros(padded_offsets[-1] + width, np.uint64)
    padded[np.arange(len(words.rows)) + words.rows * width] = word_hashes[words.codes]
    hashes = np.zeros(padded_offsets[-1], np.uint64)
    for i in range(width):
        hashes += padded[i : i + len(hashes)]
        hashes *= _HASH_MULTIPLIER
        hashes ^= hashes >> 32

    n_shingles = np.maximum(n_words - width + 1, n_words > 0)
    signed_hashes = hashes.view(np.int64)
    sorted_hashes = np.concatenate(
        [
            np.sort(signed_hashes[start : start + n])
            for start, n in zip(padded_offsets[:-1], n_shingles, strict=True)
        ]
    )
    row_offsets = np.append(0, np.cumsum(n_shingles))
    is_first = np.ones(len(sorted_hashes) + 1, bool)
    is_first[1:-1] = sorted_hashes[1:] != sorted_hashes[:-1]
    is_first[row_offsets] = True
    return RaggedArray(sorted_hashes, row_offsets).where(is_first[:-1])


def _hash_sets(sets: RaggedArray) -> list[bytes]:
    """Return a 128-bit hash of each set."""
    spans = pairwise(sets.bounds.tolist())
    return [xxhash.xxh3_128_digest(sets.values[start:stop]) for start, stop in spans]


def sketch_sets(texts: pa.Array, width: int, probed_share: float) -> dict[str, Any]:
    """Return each shingle set's size, key and ``probes``.

    The probes are the shingles that fall in the lowest ``probed_share`` of the hash space.
    """
    sets = shingle_sets(texts, width)
    is_probe = sets.values.view(np.uint64) <= int(probed_share * 2**64) - 1
    return {
        "size": sets.sizes,
        "set_key": _hash_sets(sets),
        "probes": sets.where(is_probe).as_lists(),
    }


def whole_sets(texts: pa.Array, width: int) -> dict[str, Any]:
    """Return each shingle set's key, ``shingles`` and ``PARITY_COLUMNS`` values."""
    sets = shingle_sets(texts, width)
    n_bits = 64 * len(PARITY_COLUMNS)
    bit_indices = np.repeat(np.arange(len(texts)) * n_bits, sets.sizes) + (
        sets.values & (n_bits - 1)
    )
    parity_bits = np.bincount(bit_indices, minlength=len(texts) * n_bits) & 1
    parity = (
        np.packbits(parity_bits).view(np.int64).reshape(len(texts), len(PARITY_COLUMNS))
    )
    parity_columns = dict(zip(PARITY_COLUMNS, parity.T, strict=True))
    return {"set_key": _hash_sets(sets), "shingles": sets.as_lists(), **parity_columns}
