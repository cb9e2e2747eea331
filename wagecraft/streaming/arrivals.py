"""Helpers for reading file streams and running queries with the ``availableNow`` trigger."""

from __future__ import annotations

import re
import threading

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from wagecraft.functions.numbers import nan_to_null
from wagecraft.runtime import overridden
from wagecraft.sources import files
from wagecraft.sources.tables import prepend_order_column

# Approximate input size per micro-batch. Splitting a backlog means an interrupted query only has
# to reprocess one batch.
BATCH_BYTES_CONF_KEY = "spark.wagecraft.streamBatchBytes"
DEFAULT_BATCH_BYTES = 256 * 2**30

_ROCKSDB_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# Guards temporary config overrides, since a query copies the session config when it starts.
_query_start_lock = threading.Lock()


def read_parquet_stream(
    spark: SparkSession, path: str, schema: StructType, order_column: str
) -> DataFrame:
    """Read a Parquet stream from ``path``, which may be a directory or a single file."""
    if files.is_file(spark, path):
        # The file source only accepts directories and globs, so convert the file name to a glob.
        path = re.sub(r"([^/]+)$", r"{\1}", path)
    batch_bytes = spark.conf.get(BATCH_BYTES_CONF_KEY, str(DEFAULT_BATCH_BYTES))
    reader = spark.readStream.schema(prepend_order_column(schema, order_column))
    return nan_to_null(reader.option("maxBytesPerTrigger", batch_bytes).parquet(path))


def run_available_now(
    spark: SparkSession, writer: DataStreamWriter, base_dir: str
) -> None:
    """Process all new input since the last checkpoint in ``base_dir``, then stop.

    The data has no event-time column, so state never expires. It is stored on disk in RocksDB
    unless the session configures a different state store.
    """
    writer = writer.option("checkpointLocation", f"{base_dir}/progress")
    with _query_start_lock:
        defaults = {
            name: value
            for name, value in _ROCKSDB_STATE_STORE_CONF.items()
            if not spark.conf.get(name, None)
        }
        with overridden(spark, defaults):
            query = writer.trigger(availableNow=True).start()
    query.awaitTermination()


def append_to_table(stream_df: DataFrame, base_dir: str) -> DataFrame:
    """Append new rows to the table in ``base_dir`` exactly once and return the full table."""
    spark = stream_df.sparkSession
    table_path = f"{base_dir}/table"
    run_available_now(
        spark,
        stream_df.writeStream.format("parquet").option("path", table_path),
        base_dir,
    )
    return spark.read.schema(stream_df.schema).parquet(table_path)
