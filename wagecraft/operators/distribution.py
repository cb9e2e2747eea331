"""Exact statistics of one numeric column, overall or per group.

Rows are first aggregated into a count per group and value. Aggregation happens map-side before the
shuffle, so a group's cost depends on its number of distinct values rather than its row count. A
group with too many distinct values for one task is compacted across the cluster before sorting.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    col,
    count,
    exp,
    explode,
    expr,
    lit,
    percentile_approx,
    sequence,
    size,
)
from pyspark.sql.types import IntegralType

from wagecraft.functions.numbers import (
    count_where,
    lower_fence,
    upper_fence,
    weighted_mean,
)
from wagecraft.operators.cleaning import drop_nulls
from wagecraft.operators.joins import join_lookup, materialize_lookup
from wagecraft.runtime import materialize, materialize_with_metrics, union

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}

# Approximate maximum number of distinct values in a group that is sorted by a single task.
MAX_SORTED_VALUES = 1_000_000

# Larger groups are split into this many value ranges, of which at most eight stay unmerged.
_VALUE_RANGES = 64

# Gives a rank error of at most 0.1%, with sketches of a few kilobytes.
_SKETCH_ACCURACY = 1_000

# Hash of the group keys. It sorts faster than the keys, and is a constant key when there are none.
_GROUP = "_group"


class Distribution:
    """The distribution of ``value`` in each group of ``keys``. Rows with a null are excluded.

    ``copies`` optionally names a column of frequency weights.
    """

    def __init__(
        self,
        df: DataFrame,
        value: str,
        keys: Sequence[str] = (),
        copies: str | None = None,
        max_sorted_values: int = MAX_SORTED_VALUES,
    ) -> None:
        self._keys = list(keys)
        self._join_keys = [_GROUP, *keys]
        self._limit = max(max_sorted_values, 2 * _VALUE_RANGES)
        self._integral = isinstance(df.schema[value].dataType, IntegralType)
        weight = (col(copies) if copies else lit(1)).alias("_copies")
        non_null_df = drop_nulls(df.select(*keys, col(value).alias("_value"), weight))
        counts_df = non_null_df.groupBy(*keys, "_value").agg(
            F.sum("_copies").alias("_copies")
        )
        self._counts, metrics = materialize_with_metrics(
            counts_df.withColumn(_GROUP, F.hash(lit(0), *keys)),
            {"values": approx_count_distinct("_value", 0.2)},
        )
        self._may_be_wide = metrics["values"] > self._limit

    def quartiles(self) -> DataFrame:
        """Return each group's ``n``, ``mean``, ``min``, quartiles, ``max`` and outlier fences.

        The quartiles ``q1``, ``median`` and ``q3`` are linearly interpolated at the zero-based
        position p(n-1) of the sorted values.
        """
        return self._quartiles().drop(_GROUP)

    def summary(self) -> DataFrame:
        """Return the ``quartiles`` plus ``std``, ``skewness`` and box plot statistics.

        ``std`` is the sample standard deviation and ``skewness`` is bias-corrected. The whiskers
        are the extreme values within the fences; ``n_below`` and ``n_above`` count the outliers.
        Without keys, the result always has exactly one row.
        """
        quartiles_df = self._quartiles()
        passthrough_cols = [
            name for name in quartiles_df.columns if name not in (*self._join_keys, "n")
        ]
        stats_df = _aggregate(
            self._counts_with(quartiles_df),
            self._keys,
            n="coalesce(sum(_copies), 0)",
            **{name: f"first({name})" for name in passthrough_cols},
            whisker_low="min(_value) FILTER (WHERE _value >= lower_fence)",
            whisker_high="max(_value) FILTER (WHERE _value <= upper_fence)",
            n_below="coalesce(sum(_copies) FILTER (WHERE _value < lower_fence), 0)",
            n_above="coalesce(sum(_copies) FILTER (WHERE _value > upper_fence), 0)",
            _m2="sum(pow(_value - mean, 2) * _copies) / sum(_copies)",
            _m3="sum(pow(_value - mean, 3) * _copies) / sum(_copies)",
        )
        skewness_sql = "try_divide(_m3, pow(_m2, 1.5)) * sqrt(n * (n - 1D)) / (n - 2)"
        return stats_df.selectExpr(
            "* EXCEPT (_m2, _m3)",
            "CASE WHEN n > 1 THEN sqrt(_m2 * n / (n - 1)) END AS std",
            f"CASE WHEN n > 2 THEN if(min = max, 0D, {skewness_sql}) END AS skewness",
        )

    def histogram(self, bins: int) -> DataFrame:
        """Return ``bins`` equal-width bins over each group's range, including empty bins.

        Each bin covers ``[bin_low, bin_high)``, and the last also includes the maximum. A group
        with one distinct value uses a range of 0.5 on either side of that value.
        """
        ranges_df = _aggregate(
            self._counts, self._join_keys, _low="min(_value)", _high="max(_value)"
        )
        bin_index_sql = f"floor((_value - _low) * {bins} / (_high - _low))"
        if self._integral:
            # Use integer division so that rounding cannot put an edge value in the previous bin.
            low_sql = "CAST(_low AS DECIMAL(20, 0))"
            bin_index_sql = f"(_value - {low_sql}) * {bins} div (_high - {low_sql})"
        bin_no = expr(
            f"if(_low = _high, {bins // 2}, least({bin_index_sql}, {bins - 1}))"
        )
        bin_counts_df = _aggregate(
            self._counts_with(ranges_df).withColumn("_bin", bin_no),
            [*self._join_keys, "_low", "_high"],
            _size="sum(_copies)",
            _bins=f"array({', '.join(f'sum(if(_bin = {i}, _copies, 0))' for i in range(bins))})",
            _start="_low - if(_low = _high, 0.5D, 0D)",
            _width=f"if(_low = _high, 1D, double(_high) - _low) / {bins}",
        )
        return bin_counts_df.selectExpr("*", "posexplode(_bins) AS (bin_no, n)").select(
            *self._keys,
            "bin_no",
            expr("_start + bin_no * _width AS bin_low"),
            expr("_start + (bin_no + 1) * _width AS bin_high"),
            "n",
            expr("try_divide(n / _size, _width) AS density"),
        )

    def density(self, points: int = 100, bandwidth: float | None = None) -> DataFrame:
        """Evaluate a Gaussian kernel density estimate on a grid of ``points`` values.

        The grid extends three bandwidths beyond the data. The bandwidth defaults to Scott's rule.
        Groups with only one distinct value are omitted.
        """
        scott_bandwidth = col("std") * col("n") ** -0.2
        kde_params_df = self.summary().where(col("min") < col("max"))
        group_hash = F.hash(lit(0), *self._keys)
        kde_params_df = kde_params_df.withColumns(
            {"bandwidth": lit(bandwidth or scott_bandwidth), _GROUP: group_hash}
        )
        kde_params_df = materialize(
            kde_params_df.select(*self._join_keys, "min", "max", "bandwidth")
        )
        bandwidth_col = col("bandwidth")
        grid_start = col("min") - 3 * bandwidth_col
        grid_end = col("max") + 3 * bandwidth_col
        distance = (col("x") - col("_value")) / bandwidth_col
        kernel = exp(-0.5 * distance**2) / (bandwidth_col * math.sqrt(2 * math.pi))
        return (
            self._counts_with(kde_params_df)
            .withColumn("point_no", explode(sequence(lit(0), lit(points - 1))))
            .withColumn(
                "x",
                grid_start + (grid_end - grid_start) * col("point_no") / (points - 1),
            )
            .groupBy(*self._keys, "point_no", "x", "bandwidth")
            .agg(weighted_mean(kernel, col("_copies")).alias("density"))
            .select(*self._keys, "point_no", "x", "density", "bandwidth")
        )

    def errors_around_means(self) -> DataFrame:
        """Return one row ``(n, mse, mae)`` for predicting each value with its group's mean."""
        value, copies = col("_value"), col("_copies")
        means_df = self._counts.groupBy(*self._join_keys).agg(
            weighted_mean(value, copies).alias("_m")
        )
        error = value - col("_m")
        return self._counts_with(means_df).agg(
            count_where(lit(True), copies).alias("n"),
            weighted_mean(error**2, copies).alias("mse"),
            weighted_mean(F.abs(error), copies).alias("mae"),
        )

    def _counts_with(self, group_stats_df: DataFrame) -> DataFrame:
        if self._may_be_wide:
            return _join_large_groups(self._counts, group_stats_df, self._join_keys)
        return self._counts.join(group_stats_df, self._join_keys)

    def _quartiles(self) -> DataFrame:
        counts_df = self._counts.selectExpr("*", "double(_value) * _copies AS _total")
        if self._may_be_wide:
            counts_df = _compact_large_groups(counts_df, self._join_keys, self._limit)

        def build_quantile_sql(probability: float) -> str:
            lower, upper = (
                f"double(min(_value) FILTER (WHERE _through > {position}))"
                for position in _quantile_positions_sql(probability)
            )
            return f"{lower} + ({upper} - {lower}) * ((sum(_copies) - 1) * {probability}D % 1)"

        q1, q3 = col("q1"), col("q3")
        return _aggregate(
            _with_running_counts(counts_df, self._join_keys),
            self._join_keys,
            n="sum(_copies)",
            mean="sum(_total) / sum(_copies)",
            min="min(_value)",
            **{
                name: build_quantile_sql(probability)
                for name, probability in QUARTILES.items()
            },
            max="max(_value)",
        ).withColumns(
            {"lower_fence": lower_fence(q1, q3), "upper_fence": upper_fence(q1, q3)}
        )


def _aggregate(df: DataFrame, keys: Sequence[str], /, **aggregates: str) -> DataFrame:
    """Group by ``keys`` and compute a column for each named SQL aggregate."""
    agg_exprs = (expr(f"{sql} AS {name}") for name, sql in aggregates.items())
    return df.groupBy(*keys).agg(*agg_exprs)


def _quantile_positions_sql(probability: float) -> tuple[str, str]:
    """Return SQL for the two sorted positions between which a group's quantile lies."""
    return f"floor((_size - 1) * {probability}D)", f"ceil((_size - 1) * {probability}D)"


def _with_running_counts(counts_df: DataFrame, keys: list[str]) -> DataFrame:
    value_window = Window.partitionBy(*keys).orderBy("_value")
    cumulative_window = value_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    unbounded_window = value_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    row_count = F.sum("_copies")
    return counts_df.withColumns(
        {
            "_through": row_count.over(cumulative_window),
            "_size": row_count.over(unbounded_window),
        }
    )


def _join_large_groups(
    counts_df: DataFrame, lookup_df: DataFrame, keys: list[str], how: str = "inner"
) -> DataFrame:
    """Join a lookup table without shuffling a large group into a single task."""
    return join_lookup(counts_df, *materialize_lookup(lookup_df), keys, how)


def _compact_large_groups(
    counts_df: DataFrame, keys: list[str], max_rows: int
) -> DataFrame:
    """Reduce each group to at most ``max_rows`` rows, preserving mean, min, max and quartiles."""
    small_group_dfs = []
    while True:
        group_sizes_df = counts_df.groupBy(*keys).agg(count("*").alias("_width"))
        large_groups_df, lookup_size = materialize_lookup(
            group_sizes_df.where(col("_width") > max_rows).select(*keys)
        )
        if not lookup_size:
            return union([*small_group_dfs, counts_df])
        small_group_dfs.append(
            join_lookup(counts_df, large_groups_df, lookup_size, keys, "left_anti")
        )
        counts_df = materialize(
            _merge_value_ranges(
                join_lookup(counts_df, large_groups_df, lookup_size, keys, "left_semi"),
                keys,
            )
        )


def _merge_value_ranges(counts_df: DataFrame, keys: list[str]) -> DataFrame:
    """Bucket each group by value, and merge each bucket with no quartile or extreme into a row."""
    probabilities = [i / _VALUE_RANGES for i in range(1, _VALUE_RANGES)]
    approx_quantiles = percentile_approx("_value", probabilities, _SKETCH_ACCURACY)
    boundaries_df = counts_df.groupBy(*keys).agg(approx_quantiles.alias("_pivots"))
    bucket_id = size(F.filter("_pivots", lambda boundary: boundary < col("_value")))
    bucketed_df = materialize(
        _join_large_groups(counts_df, boundaries_df, keys)
        .withColumn("_run", bucket_id)
        .drop("_pivots")
    )
    bucket_totals_df = bucketed_df.groupBy(*keys, "_run").agg(
        F.min("_value").alias("_value"),
        F.sum("_copies").alias("_copies"),
        F.sum("_total").alias("_total"),
    )
    bucket_totals_df = _with_running_counts(bucket_totals_df, keys)
    positions = [
        position
        for probability in (0, *QUARTILES.values(), 1)
        for position in _quantile_positions_sql(probability)
    ]
    has_quantile = expr(
        " OR ".join(
            f"{p} BETWEEN _through - _copies AND _through - 1" for p in positions
        )
    )
    unmerged_df = _join_large_groups(
        bucketed_df, bucket_totals_df.where(has_quantile), [*keys, "_run"], "left_semi"
    )
    return union(
        df.select(*counts_df.columns)
        for df in (unmerged_df, bucket_totals_df.where(~has_quantile))
    )


def approximate_quartiles(
    df: DataFrame, value: str, keys: Sequence[str], accuracy: int = _SKETCH_ACCURACY
) -> DataFrame:
    """Return ``n``, approximate quartiles and the upper fence per group, in one shuffle.

    The quartiles come from a mergeable sketch and have a rank error of at most ``n / accuracy``.
    """
    sketch = percentile_approx(
        col(value).cast("double"), list(QUARTILES.values()), accuracy
    )
    return (
        df.groupBy(*keys)
        .agg(count(value).alias("n"), sketch.alias("_found"))
        .select(
            *keys,
            "n",
            *(col("_found")[i].alias(name) for i, name in enumerate(QUARTILES)),
        )
        .withColumn("upper_fence", upper_fence(col("q1"), col("q3")))
    )
