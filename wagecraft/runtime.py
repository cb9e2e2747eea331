"""Spark runtime utilities for shared storage, materialization and concurrent actions."""

from __future__ import annotations

import logging
import tempfile
import threading
import uuid
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from functools import cache, reduce
from pathlib import Path
from typing import Any, TypeVar

import pyarrow as pa
from pyspark import SparkFiles, inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wagecraft.sources import files

log = logging.getLogger(__name__)

Item = TypeVar("Item")
Result = TypeVar("Result")

MAX_CONCURRENT_ACTIONS = 8

# Parquet options for megabyte-sized rows; the defaults would buffer hundreds of them in memory.
LARGE_ROW_PARQUET_OPTIONS = {
    "parquet.block.size": 8 * 2**20,
    "parquet.page.size.row.check.min": 1,
    "parquet.enable.dictionary": False,
}

# Per-process subdirectory for intermediate tables.
_SCRATCH_DIR_NAME = f"scratch-{uuid.uuid4().hex}"

# Scratch paths to delete when the innermost active ``scratch_scope`` exits.
_scoped_paths: ContextVar[list[str] | None] = ContextVar("scoped_paths", default=None)

_setup_lock = threading.Lock()


def shared_folder(spark: SparkSession) -> str:
    """The folder that all executors can reach, which the cluster names in ``spark.checkpoint.dir``.

    Only a session on a single machine may go without the setting.
    """
    with _setup_lock:
        return _get_configured_dir(spark) or _get_local_temp_dir().name


def _get_configured_dir(spark: SparkSession) -> str | None:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share"
        )
    return None


@cache
def _get_local_temp_dir() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(prefix="wagecraft-", ignore_cleanup_errors=True)


def fresh_folder(spark: SparkSession, purpose: str) -> str:
    """Generate and log a unique path for output that must persist after the process exits."""
    parent = _get_configured_dir(spark) or tempfile.gettempdir()
    path = f"{parent}/{purpose}-{uuid.uuid4().hex}"
    log.warning("No folder was named, so the %s goes to %s", purpose, path)
    return path


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path for intermediate files, deleted when the active ``scratch_scope`` exits."""
    path = f"{shared_folder(spark)}/{_SCRATCH_DIR_NAME}/{uuid.uuid4().hex}"
    if (paths := _scoped_paths.get()) is not None:
        paths.append(path)
    return path


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete this block's scratch tables on exit, invalidating any DataFrames that read them."""
    paths: list[str] = []
    token = _scoped_paths.set(paths)
    try:
        yield
    finally:
        _scoped_paths.reset(token)
        for path in paths:
            files.remove(spark, path)


class ScratchTable:
    """A DataFrame materialized to shared storage so that it survives executor loss.

    Unlike a checkpoint, Parquet is compressed and supports column pruning.
    """

    def __init__(
        self,
        frame: DataFrame,
        options: Mapping[str, Any] | None = None,
        partition_by: list[str] | None = None,
    ) -> None:
        self._path = new_scratch_path(frame.sparkSession)
        self._schema = frame.schema
        frame.write.options(**options or {}).parquet(
            self._path, partitionBy=partition_by
        )
        self.rows = self.read(frame.sparkSession)

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the table using the given session, which need not be the one that wrote it."""
        return spark.read.schema(self._schema).parquet(self._path)

    def drop(self) -> None:
        """Unpersist the table and delete its files."""
        files.remove(self.rows.unpersist().sparkSession, self._path)


def materialize(frame: DataFrame) -> DataFrame:
    """Write ``frame`` to a ``ScratchTable`` and read it back, truncating its lineage."""
    return ScratchTable(frame).rows


def materialize_with_metrics(
    frame: DataFrame, aggregates: Mapping[str, Column]
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize ``frame`` and collect named aggregates as observed metrics during the write."""
    observation = Observation()
    metric_cols = (
        column.alias(f"figure{i}") for i, column in enumerate(aggregates.values())
    )
    materialized_df = materialize(frame.observe(observation, *metric_cols))
    return materialized_df, {
        name: observation.get[f"figure{i}"] for i, name in enumerate(aggregates)
    }


def materialize_result(
    spark: SparkSession, build_fn: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``build_fn`` and delete its intermediate scratch tables."""
    path = new_scratch_path(spark)
    with scratch_scope(spark):
        result = build_fn()
        result.write.parquet(path)
    return spark.read.schema(result.schema).parquet(path)


@contextmanager
def overridden(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override the session configuration, restoring the original values on exit."""
    original_conf = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def clear_scratch(spark: SparkSession) -> None:
    """Delete all of this process's scratch tables, invalidating any DataFrames that read them."""
    files.remove(spark, f"{shared_folder(spark)}/{_SCRATCH_DIR_NAME}")


def compute_aggregates(
    frame: DataFrame, aggregates: Mapping[str, Column]
) -> dict[str, Any]:
    """Compute named global aggregates over ``frame`` in a single pass."""
    return dict(
        zip(aggregates, frame.agg(*aggregates.values()).collect()[0], strict=True)
    )


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame from in-memory rows; reading it does not start a Python worker."""
    struct = StructType.fromDDL(schema)
    names = struct.fieldNames()
    records = [dict(zip(names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def union(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union ``dfs`` by column name."""
    return reduce(lambda left, right: left.unionByName(right), dfs)


def map_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Apply ``action`` to each item in a thread pool so that the Spark jobs run concurrently."""
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(
                copy_context().run, inheritable_thread_target(spark)(action), item
            )
            for item in items
        ]
        return [future.result() for future in futures]


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent ``actions`` with ``map_concurrently`` and return their results in order."""
    return map_concurrently(spark, lambda action: action(), actions)


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in the executors' Python workers."""
    package_dir = Path(__file__).parent
    archive_path = Path(
        SparkFiles.getRootDirectory(), "outgoing", f"{package_dir.name}.zip"
    )
    with _setup_lock:
        # A package that is not a directory was loaded from an archive Spark has already distributed.
        if archive_path.exists() or not package_dir.is_dir():
            return
        archive_path.parent.mkdir(exist_ok=True)
        with zipfile.ZipFile(archive_path, "w") as zip_file:
            for source in sorted(package_dir.rglob("*.py")):
                name = source.relative_to(package_dir.parent).as_posix()
                zip_file.writestr(name, source.read_bytes())
        spark.sparkContext.addPyFile(str(archive_path))
