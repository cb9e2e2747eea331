"""Streaming deduplication that handles arbitrarily late duplicates."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, current_timestamp

from wagecraft.streaming.arrivals import run_available_now
from wagecraft.streaming.batch_tables import BatchTable


def foreach_deduplicated_batch(
    stream_df: DataFrame, process_batch: Callable[[DataFrame, int], None], base_dir: str
) -> None:
    """Process available input, calling ``process_batch`` with each batch's unseen rows and ID.

    A streaming ``dropDuplicates`` shuffles every duplicate of a row to one task, whereas an
    aggregation combines duplicates map-side. The aggregation state tracks the timestamp of the
    first batch that contained the row, which Spark checkpoints and reuses if it replays the batch.
    """
    batch_timestamp = current_timestamp()
    deduplicated_df = (
        stream_df.withColumn("_seen", batch_timestamp)
        .groupBy(*stream_df.columns)
        .agg(F.min("_seen").alias("_first"), F.max("_seen").alias("_last"))
        .where(col("_first") == col("_last"))
        .select(*stream_df.columns)
    )
    writer = deduplicated_df.writeStream.outputMode("update").foreachBatch(
        process_batch
    )
    run_available_now(stream_df.sparkSession, writer, base_dir)


def update_distinct_table(stream_df: DataFrame, base_dir: str) -> DataFrame:
    """Append previously unseen rows to the table in ``base_dir`` and return the full table."""
    table = BatchTable(
        stream_df.sparkSession, f"{base_dir}/table", stream_df.schema.toDDL()
    )
    foreach_deduplicated_batch(stream_df, table.write, base_dir)
    return table.read()
