"""Data profiling: column types, null counts, value distributions and target statistics."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    broadcast,
    col,
    count,
    count_if,
    expr,
    first,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    sqrt,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from wagecraft.functions.numbers import (
    any_null,
    count_where,
    quote_identifier,
    sketch_shard_key,
    weighted_mean,
)
from wagecraft.operators.ordering import number_rows

FEATURE = "feature"
FEATURE_VALUE = "feature_value"
FEATURE_VALUE_KEYS = (FEATURE, FEATURE_VALUE)
OVERALL = "all"

# 2**14 HyperLogLog registers give a standard error of 0.8%.
_SKETCH_BITS = 14


def as_text(column: str) -> Column:
    """Cast a column to string, matching the format of ``feature_value``."""
    return expr(f"CAST({quote_identifier(column)} AS STRING)")


def unpivot_features(
    df: DataFrame, features: Sequence[str], *id_cols: str, overall: bool = False
) -> DataFrame:
    """Unpivot ``features`` into the string columns ``feature`` and ``feature_value``.

    Grouping by those two aggregates all features in one scan and one shuffle. With ``overall``,
    each row also appears with ``all`` as both its feature and its value.
    """
    values = {name: as_text(name) for name in features}
    if overall:
        values[OVERALL] = lit(OVERALL)
    return df.withColumns(values).unpivot(
        list(id_cols), list(values), FEATURE, FEATURE_VALUE
    )


def _aggregate_by_label(
    df: DataFrame, label_col: str, aggregates: Mapping[str, list[Column]]
) -> DataFrame:
    """Compute all aggregates in one pass and return one row per label."""
    structs = [
        struct(lit(name).alias(label_col), *columns)
        for name, columns in aggregates.items()
    ]
    return df.agg(array(*structs).alias("rows")).select(inline("rows"))


def column_profile(df: DataFrame) -> DataFrame:
    """Return ``(column_name, data_type, total_rows, non_null)`` for every column."""
    aggregates = {
        name: [
            lit(dtype).alias("data_type"),
            count("*").alias("total_rows"),
            count(name).alias("non_null"),
        ]
        for name, dtype in df.dtypes
    }
    return _aggregate_by_label(df, "column_name", aggregates)


def value_counts(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Return the row count ``n`` for each non-null value of each feature."""
    return (
        unpivot_features(df, features)
        .dropna()
        .groupBy(*FEATURE_VALUE_KEYS)
        .agg(count("*").alias("n"))
    )


def value_means(df: DataFrame, features: Sequence[str], target: str) -> DataFrame:
    """Return the ``n``, ``total`` and ``mean`` of ``target`` for each non-null feature value."""
    return (
        unpivot_features(df, features, target)
        .dropna()
        .groupBy(*FEATURE_VALUE_KEYS)
        .agg(count("*").alias("n"), F.sum(col(target).cast("double")).alias("total"))
        .withColumn("mean", col("total") / col("n"))
    )


def first_appearances(
    df: DataFrame, features: Sequence[str], order_col: str
) -> DataFrame:
    """Return the minimum ``order_col`` for each value of each feature, including null."""
    return (
        unpivot_features(df, features, order_col)
        .groupBy(*FEATURE_VALUE_KEYS)
        .agg(F.min(order_col).alias(order_col))
    )


def distinct_values(
    df: DataFrame, features: Sequence[str], order_col: str
) -> DataFrame:
    """Return each feature's distinct values with a zero-based ``appearance_no`` in file order."""
    first_seen_df = first_appearances(df, features, order_col)
    return number_rows(first_seen_df, [order_col], "appearance_no", per=FEATURE).rows


def approximate_cardinality(
    df: DataFrame, column_sets: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Return the non-null row count and approximate distinct count of each named column set."""
    shard_aggregates, aggregates = [], {}
    for i, (name, columns) in enumerate(column_sets.items()):
        key_hash = when(~any_null(columns), xxhash64(*columns))
        shard_aggregates.append(count(key_hash).alias(f"rows{i}"))
        shard_aggregates.append(
            hll_sketch_agg(key_hash, _SKETCH_BITS).alias(f"sketch{i}")
        )
        aggregates[name] = [
            zeroifnull(F.sum(f"rows{i}")).alias("non_null"),
            hll_sketch_estimate(hll_union_agg(f"sketch{i}")).alias("approx_distinct"),
        ]
    shards = (
        df.withColumn("_shard", sketch_shard_key())
        .groupBy("_shard")
        .agg(*shard_aggregates)
    )
    return _aggregate_by_label(shards, FEATURE, aggregates)


def unseen_values(
    train: DataFrame, test: DataFrame, column_sets: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Count the ``test`` values missing from ``train``, and their rows, per named column set.

    Both tables go through a single aggregation over grouping sets, which avoids a skewed join.
    """
    columns = list(
        dict.fromkeys(name for key_cols in column_sets.values() for name in key_cols)
    )
    combined_df = train.select(*columns, lit(False).alias("_is_test")).unionByName(
        test.select(*columns, lit(True).alias("_is_test"))
    )
    grouping_sets = dict.fromkeys(
        tuple(sorted(key_cols)) for key_cols in column_sets.values()
    )
    value_stats = combined_df.groupingSets(
        [list(key_cols) for key_cols in grouping_sets], *columns
    ).agg(
        F.grouping_id().alias("_set"),
        count_if("_is_test").alias("_rows"),
        bool_and("_is_test").alias("_unseen"),
    )

    def build_aggregates(key_cols: Sequence[str]) -> list[Column]:
        grouping_id = sum(
            1 << bit
            for bit, name in enumerate(reversed(columns))
            if name not in key_cols
        )
        in_grouping_set = col("_set") == grouping_id
        return [
            count_if(in_grouping_set & col("_unseen")).alias("unseen_values"),
            count_where(in_grouping_set & col("_unseen"), col("_rows")).alias(
                "unseen_rows"
            ),
            count_where(in_grouping_set, col("_rows")).alias("total_rows"),
        ]

    return _aggregate_by_label(
        value_stats,
        FEATURE,
        {name: build_aggregates(column_sets[name]) for name in column_sets},
    )


def fit_weighted_lines(points: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Fit a least-squares line to each group's ``(x, mean)`` points, weighted by ``n``.

    Returns ``slope``, ``intercept`` and the population standard deviation ``x_std``. The line is
    null where ``x`` is constant. ``keys`` must hold a fixed set of labels, such as feature names.
    """
    x = col("x").cast("double")
    y = col("mean")
    n = col("n")
    group_means = points.groupBy(*keys).agg(
        weighted_mean(x, n).alias("_x"), weighted_mean(y, n).alias("_y")
    )
    dx, dy = x - col("_x"), y - col("_y")
    variance = weighted_mean(dx * dx, n)
    slope = when(F.min(x) < F.max(x), try_divide(weighted_mean(dx * dy, n), variance))
    return (
        points.join(broadcast(group_means), list(keys))
        .groupBy(*keys)
        .agg(
            slope.alias("slope"),
            (first("_y") - slope * first("_x")).alias("intercept"),
            sqrt(variance).alias("x_std"),
        )
    )
