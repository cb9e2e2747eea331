"""Small NumPy helpers for code that runs inside tasks."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa


def to_matrix(columns: Iterable[pa.Array], dtype: type = np.float64) -> np.ndarray:
    """Arrow columns as a row-major matrix, with NaN for null."""
    arrays = [column.to_numpy(zero_copy_only=False) for column in columns]
    return np.stack(arrays, axis=1, dtype=dtype, casting="unsafe")


def as_binary(values: np.ndarray) -> pa.Array:
    """One binary value with all of ``values``, which are not copied if they lie in order."""
    buffers = map(pa.py_buffer, (np.int32([0, values.nbytes]), values.ravel()))
    return pa.Array.from_buffers(pa.binary(), 1, [None, *buffers])


def take_rows(values: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Some ``rows`` of an array. A column-major one stays so, which spares copying it whole."""
    return (
        values.T.take(rows, axis=-1).T
        if np.isfortran(values)
        else values.take(rows, axis=0)
    )


def find_run_starts(ordered: np.ndarray) -> np.ndarray:
    """Where each run of equal values begins."""
    begins = np.ones(len(ordered), bool)
    np.not_equal(ordered[1:], ordered[:-1], out=begins[1:])
    return np.flatnonzero(begins)


def pack_by_key(keys: np.ndarray, **columns: np.ndarray) -> pa.RecordBatch:
    """One row per distinct ``key``, with the rows of each of ``columns`` in one binary value.

    A shuffle of such bundles costs a fraction of one that handles every row on its own.
    """
    # NumPy sorts 16-bit keys in linear time.
    are_close = len(keys) and int(keys.max()) - int(lowest := keys.min()) < 2**16
    order = np.argsort(
        (keys - lowest).astype(np.uint16) if are_close else keys, kind="stable"
    )
    starts = find_run_starts(keys[order])

    def cut_at_starts(values: np.ndarray) -> pa.Array:
        offsets = (np.append(starts, len(keys)) * values[:1].nbytes).astype(np.int32)
        buffers = [
            None,
            pa.py_buffer(offsets),
            pa.py_buffer(values.take(order, axis=0)),
        ]
        return pa.Array.from_buffers(pa.binary(), len(starts), buffers)

    bundled = {name: cut_at_starts(values) for name, values in columns.items()}
    return pa.record_batch({"key": keys[order[starts]], **bundled})


def unpack_rows(column: pa.ChunkedArray, dtype: np.typing.DTypeLike) -> np.ndarray:
    """The rows of all the bundles in ``column``."""
    return np.frombuffer(b"".join(column.to_pylist()), dtype)


def iter_sorted_groups(
    batches: Iterable[pa.RecordBatch], *keys: str
) -> Iterator[tuple]:
    """The values of ``keys`` and the rows, one at a time, of each group of a sorted partition."""
    return groupby(
        (row for batch in batches for row in batch.to_pylist()), itemgetter(*keys)
    )


def unpack_column(
    bundles: Iterable[dict], name: str, dtype: np.typing.DTypeLike
) -> np.ndarray:
    """The rows that some bundles from ``sorted_groups`` have in their column ``name``."""
    return np.frombuffer(b"".join(each[name] for each in bundles), dtype)
