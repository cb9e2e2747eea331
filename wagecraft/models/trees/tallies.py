"""Sparse histograms: the per-cell aggregation behind both split search and quantile sketches."""

from __future__ import annotations

import math
from collections.abc import Callable, Collection, Iterable, Iterator
from itertools import islice
from typing import NamedTuple, TypeVar

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from wagecraft.functions.arrays import (
    pack_by_key,
    unpack_column,
    find_run_starts,
    iter_sorted_groups,
)
from wagecraft.models.blocks import Block, BlockDataset

Columns = TypeVar("Columns", bound=tuple)

# Up to this many partial sums are collected directly to the driver, as a shuffle would be slower.
MAX_FETCHED_CELLS = 500_000

# With more blocks than this, histograms are aggregated in two stages.
BLOCKS_PER_SUM = 1_000
_MAX_HISTOGRAMS_IN_MEMORY = 64

# A task merges its buffered histograms whenever their combined cell count exceeds this.
_CELLS_IN_MEMORY = 2**20

PACKED_SCHEMA = "cell binary, weight binary, total binary"


class SparseHistogram(NamedTuple):
    """The summed row ``weight`` and weighted ``total`` of each non-empty ``cell``."""

    cell: np.ndarray
    weight: np.ndarray
    total: np.ndarray

    @classmethod
    def of(
        cls,
        cell: np.ndarray,
        weight: np.ndarray,
        total: np.ndarray,
        in_runs: bool = False,
    ) -> SparseHistogram:
        """Sum the entries by cell and return a histogram with cells in ascending order.

        Set ``in_runs`` if ``cell`` consists of ascending runs, which only need to be merged.
        """
        if len(cell) and cell.max() - (min_cell := cell.min()) < 4 * len(cell):
            weights, totals = (
                np.bincount(cell - min_cell, values) for values in (weight, total)
            )
            occupied = np.flatnonzero(weights > 0)
            return cls(min_cell + occupied, weights[occupied], totals[occupied])
        order = np.argsort(cell, stable=in_runs)
        sorted_cells = cell[order]
        starts = find_run_starts(sorted_cells)
        group_ids = np.empty(len(cell), np.intp)
        # Entries are summed in input order, so the sort does not affect floating-point rounding.
        group_ids[order] = np.arange(len(starts)).repeat(
            np.diff(starts, append=len(cell))
        )
        sums = (
            np.bincount(group_ids, values).astype(float, copy=False)
            for values in (weight, total)
        )
        return cls(sorted_cells[starts], *sums)

    def packed(self) -> pa.RecordBatch:
        """Serialize the histogram as a single row of ``PACKED_SCHEMA``."""
        columns = [pa.array([column.tobytes()], pa.binary()) for column in self]
        return pa.record_batch(columns, self._fields)

    @classmethod
    def of_packed(cls, rows: list[dict]) -> SparseHistogram:
        sums = (unpack_column(rows, name, np.float64) for name in ("weight", "total"))
        return cls.of(unpack_column(rows, "cell", np.int64), *sums, in_runs=True)


def aggregate_histograms(
    blocks: BlockDataset,
    datasets: Collection[int],
    build_histograms: Callable[[Block], Iterable[SparseHistogram]],
    finalize: Callable[[SparseHistogram], Columns],
    max_cells: int,
    cells_per_key: int,
) -> Columns:
    """Build histograms for each block of ``datasets``, sum them, and apply ``finalize`` to the sum.

    ``finalize`` returns a named tuple of columns, which are collected sorted by the first column.
    It runs on executors, over ``cells_per_key`` consecutive cells at a time. If ``max_cells``, the
    upper bound on the number of cells the tasks emit, is small, it runs on the driver instead.
    """

    def aggregate_per_task(
        pack: Callable[[SparseHistogram], pa.RecordBatch], schema: str
    ) -> DataFrame:
        return blocks.map(
            build_histograms,
            schema,
            datasets,
            lambda histograms: map(pack, _added(histograms)),
        )

    if max_cells <= MAX_FETCHED_CELLS:
        packed = aggregate_per_task(SparseHistogram.packed, PACKED_SCHEMA)
        return finalize(SparseHistogram.of_packed(packed.toArrow().to_pylist()))

    def pack_by_cell_range(histogram: SparseHistogram) -> pa.RecordBatch:
        shard = TaskContext.get().partitionId() % n_shards
        return pack_by_key(
            histogram.cell // cells_per_key * n_shards + shard, **histogram._asdict()
        )

    def merge_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for histogram in _sum_histograms_by_key(batches):
            yield pack_by_key(histogram.cell // cells_per_key, **histogram._asdict())

    def finalize_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (
            pa.record_batch(finalize(histogram)._asdict())
            for histogram in _sum_histograms_by_key(batches)
        )

    def shuffle_by_key(df: DataFrame) -> DataFrame:
        return df.repartition(blocks.tasks, "key").sortWithinPartitions("key")

    n_shards = math.ceil(blocks.most_per_dataset / BLOCKS_PER_SUM)
    schema = f"key bigint, {PACKED_SCHEMA}"
    partials = shuffle_by_key(aggregate_per_task(pack_by_cell_range, schema))
    if n_shards > 1:
        partials = shuffle_by_key(partials.mapInArrow(merge_partition, schema))
    empty_result = finalize(SparseHistogram.of_packed([]))
    result_schema = from_arrow_schema(pa.table(empty_result._asdict()).schema)
    result = partials.mapInArrow(finalize_partition, result_schema).toArrow()
    return empty_result._make(
        column.to_numpy() for column in result.sort_by(empty_result._fields[0]).columns
    )


def _added(histograms: Iterable[SparseHistogram]) -> Iterator[SparseHistogram]:
    """Yield the sum of one task's histograms, or several partial sums if it has too many cells."""

    def merge(parts: list[SparseHistogram]) -> SparseHistogram:
        return SparseHistogram.of(
            *map(np.concatenate, zip(*parts, strict=True)), in_runs=True
        )

    buffer, n_cells = [], 0
    for histogram in histograms:
        buffer.append(histogram)
        n_cells += len(histogram.cell)
        if n_cells > _CELLS_IN_MEMORY:
            buffer = [merge(buffer)]
            if (n_cells := len(buffer[0].cell)) > _CELLS_IN_MEMORY // 2:
                yield buffer.pop()
                n_cells = 0
    if buffer:
        yield merge(buffer)


def _sum_histograms_by_key(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[SparseHistogram]:
    """Yield the sum of each key's packed histograms, merging in chunks to bound memory use."""
    for _, packed_rows in iter_sorted_groups(batches, "key"):
        acc = []
        while chunk := list(islice(packed_rows, _MAX_HISTOGRAMS_IN_MEMORY)):
            histogram = SparseHistogram.of_packed(acc + chunk)
            acc = histogram.packed().to_pylist()
        yield histogram
