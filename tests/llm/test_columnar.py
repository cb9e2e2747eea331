"""Tests for the size of the Arrow batches that a kernel holds outside the JVM heap."""

import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, count, lit, repeat

from wagecraft.llm.columnar import with_kernel_columns

BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def largest_batch(spark):
    def measure_batch_bytes(texts):
        return {"held": pa.repeat(texts.get_total_buffer_size(), len(texts))}

    text_col = concat(col("id").cast("string"), repeat(lit("x"), 10_000))
    sizes_df = with_kernel_columns(
        spark.range(0, 3_000, 1, 1), text_col, measure_batch_bytes, "held long"
    )
    n_rows, max_bytes = sizes_df.agg(count("*"), F.max("held")).first()
    assert n_rows == 3_000
    return max_bytes


def test_default_batch_size_is_capped_for_long_texts(spark):
    spark.conf.unset(BATCH_BYTES_CONF)
    assert largest_batch(spark) < 5 * 2**20


def test_respects_configured_batch_size(spark, setting):
    setting(BATCH_BYTES_CONF, 20 * 2**20)
    assert largest_batch(spark) > 19 * 2**20
