"""Training data packed into a cached table of blocks for iterative algorithms.

A block is a single table row that holds the features and targets of many training rows as arrays.
Packing once avoids repeating the conversion on each of hundreds of passes. The table is written to
shared storage, so losing an executor only requires rereading its blocks. Multiple datasets, such as
cross-validation folds, can share one table and be processed in the same pass.
"""

from __future__ import annotations

import gc
import math
from collections import defaultdict
from collections.abc import Callable, Collection, Iterable, Iterator, Sequence
from functools import cache, partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    monotonically_increasing_id,
    pmod,
    shiftright,
    spark_partition_id,
    xxhash64,
)
from pyspark.sql.types import StructType

from wagecraft.functions.arrays import as_binary, to_matrix
from wagecraft.runtime import LARGE_ROW_PARQUET_OPTIONS, ScratchTable, ship_package

BLOCK_ROWS = 2**19

# Growing subtrees from fewer rows than this does not justify a separate task.
MIN_TASK_ROWS = 4_000

# Routing a row through this many top trees costs about as much as its share of growing a subtree.
_ROUTINGS = 16

# Updates are replayed on each pass until this many accumulate, then the result is checkpointed.
CHANGES_PER_CHECKPOINT = 6

# With at least this many passes between updates, caching the result is cheaper than recomputing it.
MIN_PASSES_TO_CACHE = 3

# A block number contains the id of the partition that built it, shifted left by this many bits.
_TASK_SHIFT = 16

BLOCK_SCHEMA = "dataset bigint, number bigint, x binary, y binary, weight binary"
_STATE_SCHEMA = "dataset bigint, number bigint, y binary, weight binary"
_KEY_COLUMNS = ["dataset", "number"]

# Each pass runs a fixed plan over a few very large rows, so query planning would dominate its cost.
_ITERATION_CONF = {
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.codegen.wholeStage": "false",
    "spark.sql.constraintPropagation.enabled": "false",
    # Send blocks to Python one at a time, so that transfer overlaps with processing.
    "spark.sql.execution.arrow.maxBytesPerBatch": str(2**20),
    "spark.sql.inMemoryColumnarStorage.batchSize": "1",
    "spark.sql.ui.explainMode": "simple",
}


class Block(NamedTuple):
    """A block of rows from one dataset, with either a per-row or a single shared ``weight``.

    ``number`` is unique within the dataset, so it can seed random sampling for the block.
    """

    dataset: int
    number: int
    x: np.ndarray
    y: np.ndarray
    weight: np.ndarray = np.ones(1)

    @property
    def row_numbers(self) -> np.ndarray:
        """Row ids that are unique across all blocks of the dataset."""
        return self.number * 2 * BLOCK_ROWS + np.arange(len(self.y))


def build_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[Block]:
    """Group a partition's ``(dataset, y, *features)`` rows into blocks of bounded size."""
    buffers, buffered_rows, block_id = (
        defaultdict(list),
        0,
        TaskContext.get().partitionId() << _TASK_SHIFT,
    )

    def flush() -> Iterator[Block]:
        for dataset, chunks in sorted(buffers.items()):
            yield Block(
                dataset, block_id, *map(np.concatenate, zip(*chunks, strict=True))
            )
        buffers.clear()

    for batch in batches:
        datasets = batch.column(0).to_numpy()
        y = batch.column(1).to_numpy()
        x = to_matrix(batch.columns[2:], np.float32)
        for dataset in np.unique(datasets).tolist():
            buffers[dataset].append((x[datasets == dataset], y[datasets == dataset]))
        buffered_rows += len(batch)
        if buffered_rows >= BLOCK_ROWS:
            yield from flush()
            buffered_rows, block_id = 0, block_id + 1
    yield from flush()


def choose_num_tasks(
    spark: SparkSession, rows: int, most_per_task: int, effort: float = 1
) -> int:
    """Return a task count, at least 2, that uses as many cores as the workload can keep busy.

    ``effort`` is the relative cost per row. A count above the number of cores is rounded up to a
    multiple of it, so that no core is idle during the last wave of tasks.
    """
    cores = spark.sparkContext.defaultParallelism
    min_tasks = math.ceil(rows / most_per_task)
    if min_tasks > cores:
        return math.ceil(min_tasks / cores) * cores
    return max(2, min_tasks, min(cores, int(rows * effort / MIN_TASK_ROWS)))


def _repartition_evenly(
    rows: DataFrame, num_partitions: int, partitions_per_dataset: int
) -> DataFrame:
    """Spread each dataset evenly over ``partitions_per_dataset`` partitions, even with duplicates.

    Rows are assigned round-robin in hash order. Each partition therefore gets a random sample,
    retries are deterministic, and one dataset's values do not affect how another is partitioned.
    """
    dataset = rows[0]
    row_index = monotonically_increasing_id() + F.hash(spark_partition_id())
    partition_id = (
        dataset.cast("bigint") * partitions_per_dataset
        + pmod(row_index, partitions_per_dataset)
    ) % num_partitions
    sorted_df = rows.sortWithinPartitions(dataset, xxhash64(*rows.columns))
    assigned_df = sorted_df.withColumn("_task", partition_id.cast("int"))
    return assigned_df.repartitionById(num_partitions, "_task").drop("_task")


def create_iteration_session(spark: SparkSession) -> SparkSession:
    """Clone the session with minimal query planning overhead, for many passes over blocks."""
    session = spark.newSession()
    for name, value in spark.conf.getAll.items() - session.conf.getAll.items():
        if session.conf.isModifiable(name) or name.startswith("spark.wagecraft."):
            session.conf.set(name, value)
    for name, value in _ITERATION_CONF.items():
        session.conf.set(name, value)
    return session


@cache
def settle_worker() -> None:
    """Tune a Python worker's memory management for many short tasks."""
    # Exclude loaded modules from the garbage collection that runs after each task.
    gc.freeze()
    # After freeing an allocation this large, the C allocator reuses memory instead of remapping it.
    np.empty(30 * 2**20, np.uint8)


def as_row(
    block: Block, parts: Sequence[str] = ("x", "y", "weight")
) -> Iterator[pa.RecordBatch]:
    """Serialize a block to one row. Features are column-major, so splits scan contiguous values."""
    arrays = {name: as_binary(getattr(block, name).T) for name in parts}
    yield pa.record_batch(
        {"dataset": [block.dataset], "number": [block.number], **arrays}
    )


def from_rows(batches: Iterable[pa.RecordBatch], row_type: np.dtype) -> Iterator[Block]:
    for batch in batches:
        for dataset, block_id, x, y, weight in zip(*batch.columns, strict=True):
            yield Block(
                dataset.as_py(),
                block_id.as_py(),
                np.frombuffer(x.as_buffer(), row_type.base)
                .reshape(*row_type.shape, -1)
                .T,
                np.frombuffer(y.as_buffer()),
                np.frombuffer(weight.as_buffer()),
            )


class BlockDataset:
    """Context manager that caches ``(dataset, y, *features)`` rows as blocks.

    ``preprocess`` maps each raw block to the blocks to store, whose features have type
    ``feature_dtype``. ``dataset_sizes`` gives the approximate row count of each stored dataset.
    Each pass routes every row through ``trees_per_row`` trees.
    """

    def __init__(
        self,
        rows: DataFrame,
        dataset_sizes: Sequence[int],
        preprocess: Callable[[Block], Iterable[Block]] = lambda block: [block],
        feature_dtype: type = np.float32,
        trees_per_row: int = 1,
    ) -> None:
        def pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for raw_block in build_blocks(batches):
                for block in preprocess(raw_block):
                    yield from as_row(block)

        self.spark = rows.sparkSession
        self.width = len(rows.columns) - 2
        self.row_type = np.dtype((feature_dtype, (self.width,)))
        self.rows = sum(dataset_sizes)
        self.largest_dataset = max(dataset_sizes)
        effort = min(1, trees_per_row / _ROUTINGS)
        self.tasks = choose_num_tasks(self.spark, self.rows, 4 * BLOCK_ROWS, effort)
        partitions_per_dataset = min(
            self.tasks, max(2, max(dataset_sizes) // MIN_TASK_ROWS)
        )
        self.most_per_dataset = partitions_per_dataset + self.rows // BLOCK_ROWS
        ship_package(self.spark)
        repartitioned_df = _repartition_evenly(rows, self.tasks, partitions_per_dataset)
        self.typed = cache(StructType.fromDDL)
        self._table = ScratchTable(
            repartitioned_df.mapInArrow(pack_blocks, BLOCK_SCHEMA),
            LARGE_ROW_PARQUET_OPTIONS,
        )
        self._session = create_iteration_session(self.spark)
        self._features = self._current = self._table.read(self._session).persist()
        num_read_tasks = max(self.tasks, self._features.rdd.getNumPartitions())
        self.tasks_per_dataset = min(num_read_tasks, self.most_per_dataset)
        self._state: tuple[ScratchTable, DataFrame] | None = None
        self._changes: list[Broadcast] = []
        self._cached: list[DataFrame] = []
        self._cached_changes = self._passes = 0

    def __enter__(self) -> BlockDataset:
        return self

    def __exit__(self, *_) -> None:
        self._forget_state()
        self._features.unpersist()
        self._table.drop()

    def map(
        self,
        func: Callable[[Block], Iterable],
        schema: str,
        datasets: Collection[int] | None = None,
        combine: Callable[[Iterator], Iterator[pa.RecordBatch]] = iter,
    ) -> DataFrame:
        """Apply ``func`` to each block of ``datasets`` (default: all) and return the output rows.

        If given, ``combine`` turns all results within a partition into the output rows. Blocks of
        other datasets are filtered out before they leave the JVM.
        """
        pending_updates = self._changes[self._cached_changes :]
        row_type = self.row_type
        self._passes += 1

        def process_partition(batches: Iterator[pa.RecordBatch]) -> Iterator:
            settle_worker()
            for block in from_rows(batches, row_type):
                for update in pending_updates:
                    block = update.value(block)
                yield from func(block)

        blocks_df = self._current
        if datasets is not None:
            in_list = ", ".join(map(str, sorted(datasets)))
            blocks_df = blocks_df.where(f"dataset IN ({in_list or 'NULL'})")
        return blocks_df.mapInArrow(
            lambda batches: combine(process_partition(batches)), self.typed(schema)
        )

    def update(self, func: Callable[[Block], Block]) -> None:
        """Apply ``func`` to every block in all later passes. It must not modify the features.

        Only targets and weights are rewritten. They are cached co-partitioned with the features,
        so joining the two needs no shuffle.
        """
        self._changes.append(self.spark.sparkContext.broadcast(func))
        if len(self._changes) >= CHANGES_PER_CHECKPOINT:
            self._store_changes()
        elif self._passes >= MIN_PASSES_TO_CACHE:
            self._cache_changes()
        self._passes = 0

    def _cache_changes(self) -> None:
        """Cache the updated blocks, keeping the previous cache for the next pass to read from."""
        while len(self._cached) > 1:
            self._cached.pop(0).unpersist()
        self._current = self.map(as_row, BLOCK_SCHEMA).persist()
        self._cached.append(self._current)
        self._cached_changes = len(self._changes)

    def _store_changes(self) -> None:
        state_df = self.map(partial(as_row, parts=("y", "weight")), _STATE_SCHEMA)
        table = ScratchTable(state_df, LARGE_ROW_PARQUET_OPTIONS)
        if self._state is None:
            self._features = self._by_block(
                self._features.unpersist().select(*_KEY_COLUMNS, "x")
            )
        self._forget_state()
        self._state = table, self._by_block(table.rows)
        self._current = self._features.join(
            self._state[1].hint("shuffle_hash"), ["task", *_KEY_COLUMNS]
        )
        self._current = self._current.drop("task")

    def _by_block(self, rows: DataFrame) -> DataFrame:
        """Cache blocks in their original partitions. With so few, hash partitioning would skew."""
        assigned_df = rows.withColumn(
            "task", shiftright("number", _TASK_SHIFT).cast("int")
        )
        return assigned_df.repartitionById(self.tasks, "task").persist()

    def _forget_state(self) -> None:
        self._cached_changes = 0
        while self._cached:
            self._cached.pop().unpersist()
        if self._state:
            table, cached_df = self._state
            cached_df.unpersist()
            table.drop()
        while self._changes:
            self._changes.pop().destroy()
