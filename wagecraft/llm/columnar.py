"""Apply a vectorised kernel to a column in Arrow slices of bounded size."""

from __future__ import annotations

import ctypes
import sys
from collections.abc import Callable, Iterator, Mapping
from itertools import pairwise
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    inline,
    lit,
    make_valid_utf8,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wagecraft.functions.arrays import find_run_starts
from wagecraft.functions.numbers import quote_identifier
from wagecraft.runtime import ship_package

# A kernel's temporary arrays are tens of times this size and mostly fit in the CPU cache.
SLICE_BYTES = 2**20

# Sending a batch to Python keeps several copies of it in memory, all outside the JVM heap.
BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4 * 2**20

# Maps a slice of input values to named result columns, each with one entry per input value.
Kernel = Callable[[pa.Array], Mapping[str, Any]]

_OFFSET_TYPES = {
    pa.string(): np.int32,
    pa.binary(): np.int32,
    pa.large_string(): np.int64,
    pa.large_binary(): np.int64,
}


def sanitize_text(col_name: str) -> Column:
    """Return the column as valid UTF-8, replacing nulls with the empty string."""
    return coalesce(make_valid_utf8(col(quote_identifier(col_name))), lit(""))


def with_kernel_columns(
    df: DataFrame,
    input_col: Column,
    kernel: Kernel,
    schema: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Add the columns in the DDL ``schema``, computed by applying ``kernel`` to ``input_col``.

    Only ``input_col`` is sent to Python, and there is no shuffle. Sets ``BATCH_BYTES_CONF`` to
    ``BATCH_BYTES`` on the session unless it is already configured.
    """
    spark = df.sparkSession
    ship_package(spark)
    if spark.conf.get(BATCH_BYTES_CONF, None) is None:
        spark.conf.set(BATCH_BYTES_CONF, BATCH_BYTES)
    result_type = StructType.fromDDL(schema)
    fields = list(to_arrow_schema(result_type))

    def apply_kernel(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for start, stop in slice_bounds(batch, slice_bytes):
                columns = kernel(batch[start:stop])
                arrays = [
                    _to_arrow_array(columns[field.name], field.type) for field in fields
                ]
                yield pa.StructArray.from_arrays(arrays, fields=fields)
        _release_unused_memory()

    passthrough_cols = [
        quote_identifier(name)
        for name in df.columns
        if name.lower() not in result_type.names
    ]
    # Wrap the UDF in a generator so that a filter on a result column cannot make Spark run it twice.
    return df.select(
        *passthrough_cols,
        inline(array(arrow_udf(apply_kernel, result_type)(input_col))),
    )


def _release_unused_memory() -> None:
    """Release freed memory to the OS; a reused worker would otherwise retain its peak usage."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(0)


def _to_arrow_array(values: Any, data_type: pa.DataType) -> pa.Array:
    return (
        values.cast(data_type)
        if isinstance(values, pa.Array)
        else pa.array(values, data_type)
    )


def slice_bounds(values: pa.Array, slice_bytes: int) -> Iterator[tuple[int, int]]:
    """Return consecutive row ranges of roughly ``slice_bytes`` each, never splitting a value."""
    if values.type in _OFFSET_TYPES:
        byte_offsets = _offsets(values)[:-1]
    else:
        byte_offsets = np.arange(len(values)) * values.nbytes // max(len(values), 1)
    return pairwise(
        [*find_run_starts(byte_offsets // slice_bytes).tolist(), len(values)]
    )


def _offsets(values: pa.Array) -> np.ndarray:
    count = values.offset + len(values) + 1
    return np.frombuffer(values.buffers()[1], _OFFSET_TYPES[values.type], count)[
        values.offset :
    ]


class RaggedArray(NamedTuple):
    """Variable-length rows, where row i is ``values[bounds[i]:bounds[i + 1]]``."""

    values: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of_bytes(cls, texts: pa.Array) -> RaggedArray:
        """Create a zero-copy view of the bytes of a string or binary array."""
        offsets = _offsets(texts).astype(np.int64)
        data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
        return cls(data[offsets[0] : offsets[-1]], offsets - offsets[0])

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.bounds)

    def count(self, mask: np.ndarray) -> np.ndarray:
        """Count the values selected by ``mask`` in each row."""
        return np.diff(np.searchsorted(np.flatnonzero(mask), self.bounds))

    def where(self, mask: np.ndarray) -> RaggedArray:
        """Filter each row to the values selected by ``mask``."""
        indices = np.flatnonzero(mask)
        return RaggedArray(self.values[indices], np.searchsorted(indices, self.bounds))

    def as_lists(self) -> pa.Array:
        return pa.LargeListArray.from_arrays(self.bounds, self.values)

    def as_binary(self) -> pa.Array:
        """Return the raw bytes of each row as an Arrow binary array."""
        offsets = self.bounds.astype(np.int64) * self.values.itemsize
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(self.values)]
        return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def build_struct_lists(row_indices: np.ndarray, n_rows: int, **fields: Any) -> pa.Array:
    """Build ``n_rows`` lists of structs; the sorted ``row_indices`` assign each struct to a list."""
    structs = pa.StructArray.from_arrays(list(fields.values()), list(fields))
    return pa.LargeListArray.from_arrays(
        np.searchsorted(row_indices, np.arange(n_rows + 1)), structs
    )


class TextSegments(NamedTuple):
    """Dictionary-encoded words or lines, in order: each has a row and an index into ``distinct``."""

    rows: np.ndarray
    codes: np.ndarray
    distinct: pa.Array

    @classmethod
    def of(cls, lists: pa.ListArray) -> TextSegments:
        encoded = lists.flatten().dictionary_encode()
        row_indices = np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy())
        return cls(
            row_indices, encoded.indices.to_numpy().astype(np.intp), encoded.dictionary
        )

    def without_blanks(self) -> TextSegments:
        is_non_blank = (
            pc.binary_length(pc.ascii_trim_whitespace(self.distinct)).to_numpy() > 0
        )
        if is_non_blank.all():
            return self
        mask = is_non_blank[self.codes]
        return TextSegments(self.rows[mask], self.codes[mask], self.distinct)


def split_words(texts: pa.Array) -> TextSegments:
    """Split texts into words on ASCII whitespace (space and U+0009 to U+000D)."""
    return TextSegments.of(pc.ascii_split_whitespace(texts)).without_blanks()
