"""Global row numbers and ranks, computed without a single-partition sort."""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    count,
    desc_nulls_last,
    expr,
    lit,
    monotonically_increasing_id,
    posexplode,
    sort_array,
    spark_partition_id,
    struct,
    xxhash64,
)

from wagecraft.runtime import create_local_dataframe, materialize

POSITION = "pos"

# Tied rows are joined to their rank in buckets of this size, so a large tie is not a hot key.
_TIE_BUCKET_SIZE = 10_000


class NumberedRows(NamedTuple):
    rows: DataFrame
    total: int


def number_rows(
    df: DataFrame,
    order_by: Sequence[str | Column],
    output_col: str = POSITION,
    per: str | None = None,
) -> NumberedRows:
    """Assign zero-based row numbers in ``order_by`` order.

    The rows are range-sorted and materialized so that the numbering is stable across task retries.
    A row's number is its index within its partition plus the sizes of all preceding partitions.

    ``per`` names a string column with a fixed set of labels, such as feature names. Numbering
    restarts for each label.
    """
    sorted_df = materialize(
        df.orderBy(*([per] if per else []), *order_by).withColumns(
            {
                "_label": col(per) if per else lit(""),
                "_partition": spark_partition_id(),
                "_serial": monotonically_increasing_id(),
            }
        )
    )
    partition_stats = sorted_df.groupBy("_partition", "_label").agg(
        F.min("_serial"), count("*")
    )
    offset_rows, label_counts = [], Counter()
    for partition, label, min_id, size in sorted(partition_stats.collect()):
        offset_rows.append((partition, label, label_counts[label] - min_id))
        label_counts[label] += size
    offsets = create_local_dataframe(
        df.sparkSession, offset_rows, "_partition int, _label string, _shift long"
    )
    numbered_df = sorted_df.join(broadcast(offsets), ["_partition", "_label"]).select(
        *df.columns, (col("_serial") + col("_shift")).alias(output_col)
    )
    return NumberedRows(numbered_df, label_counts.total())


def rank_descending(
    df: DataFrame,
    value_col: str,
    keys: Sequence[str],
    output_col: str,
    per: str | None = None,
) -> DataFrame:
    """Add the descending rank of ``value_col``, as in SQL ``RANK``; null values get a null rank.

    ``keys`` identify a row and are used only to spread large ties across partitions.
    """
    order_by = [desc_nulls_last(value_col), xxhash64(*keys)]
    numbered_df = number_rows(df, order_by, "_place", per).rows
    bucketed_df = numbered_df.withColumn(
        "_stretch", expr(f"_place div {_TIE_BUCKET_SIZE}")
    )
    tie_cols = [per, value_col] if per else [value_col]
    rank = F.min(F.min("_place")).over(Window.partitionBy(*tie_cols)) + 1
    ranks = bucketed_df.groupBy(*tie_cols, "_stretch").agg(rank.alias(output_col))
    return bucketed_df.join(ranks, [*tie_cols, "_stretch"], "left").select(
        *df.columns, output_col
    )


def head(df: DataFrame, order_col: str, n: int) -> DataFrame:
    """Return the first ``n`` rows by ``order_col``, with their positions."""
    other_cols = [name for name in df.columns if name != order_col]
    top_df = df.orderBy(order_col).limit(n)
    collected_df = top_df.agg(
        sort_array(collect_list(struct(order_col, *other_cols))).alias("rows")
    )
    return collected_df.select(posexplode("rows").alias(POSITION, "row")).select(
        col(POSITION).cast("bigint"), "row.*"
    )
