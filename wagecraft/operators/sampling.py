"""Sampling and selection of whole row groups for inspection."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, lit, xxhash64

from wagecraft.runtime import create_local_dataframe


def sample_categories(
    df: DataFrame, column: str, count: int, seed: int = 0
) -> DataFrame:
    """Uniformly sample ``count`` distinct values of ``column`` and return all their rows.

    The sample depends only on the seed and the values, not on partitioning or row order.
    """
    values = df.select(column).dropna().distinct()
    sampled_values = values.orderBy(xxhash64(lit(seed), column), column).limit(count)
    return df.join(broadcast(sampled_values), column, "left_semi").select(*df.columns)


def select_values(df: DataFrame, column: str, values: Sequence) -> DataFrame:
    """Return rows matching ``values``, indexed by ``list_pos``; repeated values duplicate rows."""
    schema = f"list_pos int, {column} {df.schema[column].dataType.simpleString()}"
    values_df = create_local_dataframe(df.sparkSession, enumerate(values), schema)
    filtered_df = df.where(col(column).isin(*values))
    return filtered_df.join(broadcast(values_df), column).select(
        "list_pos", *df.columns
    )
