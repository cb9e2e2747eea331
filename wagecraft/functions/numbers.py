"""Column helpers for rounding, outlier fences and missing values."""

from __future__ import annotations

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, lit, nanvl, rint, try_divide, when

# Tukey's fences lie this many interquartile ranges outside the quartiles.
IQR_MULTIPLIER = 1.5


def round_half_even(value: Column, decimals: int = 3) -> Column:
    """Round the scaled binary value to match NumPy; ``bround`` uses the decimal representation."""
    scale = float(10**decimals)
    return rint(value * scale) / scale


def lower_fence(q1: Column, q3: Column) -> Column:
    return q1 - IQR_MULTIPLIER * (q3 - q1)


def upper_fence(q1: Column, q3: Column) -> Column:
    return q3 + IQR_MULTIPLIER * (q3 - q1)


def weighted_mean(value: Column, weight: Column) -> Column:
    """Aggregate the mean of ``value``, using ``weight`` as a frequency weight."""
    return try_divide(F.sum(value.cast("double") * weight), F.sum(weight))


def count_where(condition: Column, weight: Column) -> Column:
    """Aggregate the count of rows matching ``condition``, using ``weight`` as a frequency weight."""
    return coalesce(F.sum(when(condition, weight)), lit(0))


def sketch_shard_key() -> Column:
    """Return a grouping key that limits each merge to the sketches of 1,000 partitions."""
    return expr("spark_partition_id() div 1000")


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.or_, conditions, lit(False))


def quote_identifier(column: str) -> str:
    """Quote a column name for use in a SQL expression."""
    return "`" + column.replace("`", "``") + "`"


def any_null(columns: Iterable[str]) -> Column:
    return expr(
        " OR ".join(f"{quote_identifier(name)} IS NULL" for name in columns) or "false"
    )


def nan_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null, since NaN would pass minimum checks and propagate into means."""
    float_dtypes = {
        name: dtype for name, dtype in df.dtypes if dtype in ("float", "double")
    }
    if not float_dtypes:
        return df
    return df.withColumns(
        {
            name: nanvl(name, lit(None).cast(dtype))
            for name, dtype in float_dtypes.items()
        }
    )
