"""Cache the token ids of text pieces without allocating a Python object per entry."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from wagecraft.llm.columnar import RaggedArray

_SLOT_BITS = 22
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class PieceCache:
    """Stores pieces and their ``packed_ids`` by index. Index 0 is the empty piece, with no ids."""

    def __init__(self) -> None:
        self._pieces = self.packed_ids = pa.array([b""], pa.large_binary())
        self._number_in_slot = np.zeros(2**_SLOT_BITS, np.int32)

    def __len__(self) -> int:
        return len(self._pieces) - 1

    def find(self, pieces: pa.Array) -> np.ndarray:
        """Return each piece's index, or 0 on a cache miss. Hits are verified byte for byte."""
        indices = self._number_in_slot.take(_hash_slots(pieces))
        return indices * pc.equal(self._pieces.take(indices), pieces).to_numpy(
            zero_copy_only=False
        )

    def add(self, pieces: pa.Array, packed_ids: pa.Array) -> None:
        """Cache ``pieces``, skipping any whose hash slot is already occupied."""
        slots, first_positions = np.unique(_hash_slots(pieces), return_index=True)
        is_free = self._number_in_slot[slots] == 0
        slots = slots[is_free]
        first_positions = first_positions[is_free]
        if len(slots):
            new_indices = len(self._pieces) + np.arange(len(slots))
            self._pieces = pa.concat_arrays(
                [self._pieces, pieces.take(first_positions)]
            )
            self.packed_ids = pa.concat_arrays(
                [self.packed_ids, packed_ids.take(first_positions)]
            )
            self._number_in_slot[slots] = new_indices


def _hash_slots(pieces: pa.Array) -> np.ndarray:
    """Hash each piece to a slot using its length and its first, middle and last eight bytes."""
    piece_bytes = RaggedArray.of_bytes(pieces)
    padded = np.append(piece_bytes.values, np.zeros(8, np.uint8))
    words = np.ndarray(len(piece_bytes.values) + 1, "<u8", padded, strides=(1,))
    starts = piece_bytes.bounds[:-1]
    sizes = piece_bytes.sizes
    last_offset = np.maximum(sizes - 8, 0)
    unused_bits = 8 * np.maximum(8 - sizes, 0).astype(np.uint64)
    hashes = sizes.astype(np.uint64) * _HASH_MULTIPLIER
    for offset in (0, last_offset // 2, last_offset):
        hashes ^= (hashes >> 32) ^ (
            words[starts + offset] << unused_bits >> unused_bits
        )
        hashes *= _HASH_MULTIPLIER
    return (hashes >> (64 - _SLOT_BITS)).astype(np.intp)
