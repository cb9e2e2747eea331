"""Single-pass means and cross-products of many columns, for correlations and least squares.

Each task uses matrix multiplication on its batches, which is far cheaper than one aggregate per
column pair. Merging the partial results is numerically stable for large means (Chan et al., 1979).
"""

from __future__ import annotations

import operator
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, spark_partition_id

from wagecraft.functions.arrays import to_matrix
from wagecraft.runtime import create_local_dataframe, ship_package

# Partial results are merged down to at most this many per group before being collected.
_FETCHED_PER_GROUP = 64
_SUMMARY_SCHEMA = "group bigint, figures array<double>"

# A pairwise variance below this fraction of the column's overall variance is rounding error.
_VARIANCE_TOLERANCE = 1e-12


@dataclass(frozen=True)
class Moments:
    """Pairwise moment matrices; entry ``[i, j]`` covers rows where columns i and j are non-null.

    The matrices hold the row count, the mean of i, the sum of squared deviations of i, and the
    sum of products of the deviations of i and j. Adding two instances merges their statistics.
    """

    counts: np.ndarray
    means: np.ndarray
    squares: np.ndarray
    products: np.ndarray

    @classmethod
    def of(cls, x: np.ndarray) -> Moments:
        """Compute the moments of a matrix, treating NaN as missing."""
        # Shift each column by one of its own values so that a constant column is exactly zero.
        shift = np.nan_to_num(np.fmin.reduce(x, axis=0))
        missing = np.isnan(x)
        present = 1.0 - missing
        x = np.where(missing, 0.0, x - shift)
        counts, sums = present.T @ present, x.T @ present
        means = sums / np.maximum(counts, 1)
        squares = (x * x).T @ present - sums * means
        products = x.T @ x - sums * means.T
        return cls(counts, shift[:, None] + means, squares, products)

    def of_columns(self, columns: Sequence[int]) -> Moments:
        """Return the moments restricted to the given column indices."""
        matrices = self.counts, self.means, self.squares, self.products
        return Moments(*(matrix[np.ix_(columns, columns)] for matrix in matrices))

    def __add__(self, other: Moments) -> Moments:
        counts = self.counts + other.counts
        delta = other.means - self.means
        weight = other.counts / np.maximum(counts, 1)
        return Moments(
            counts,
            self.means + delta * weight,
            self.squares + other.squares + delta * delta * self.counts * weight,
            self.products + other.products + delta * delta.T * self.counts * weight,
        )

    @property
    def n(self) -> int:
        """The row count, assuming no missing values."""
        return int(self.counts.max())

    @property
    def mean(self) -> np.ndarray:
        return self.means.diagonal()

    @property
    def covariance(self) -> np.ndarray:
        """Population covariances, exactly zero for a constant column."""
        return self.products / np.maximum(self.counts, 1)

    @property
    def correlation(self) -> np.ndarray:
        """Pearson correlation coefficients; NaN where either column is constant."""
        variance = self.squares / np.maximum(self.counts, 1)
        variance = np.where(
            variance > _VARIANCE_TOLERANCE * variance.diagonal()[:, None],
            variance,
            np.nan,
        )
        pearson = np.clip(self.covariance / np.sqrt(variance * variance.T), -1, 1)
        np.fill_diagonal(pearson, np.sign(pearson.diagonal()))
        return (pearson + pearson.T) / 2


def merge_moments(parts: Iterable[Moments]) -> Moments:
    return reduce(operator.add, parts)


def compute_moments_by_group(
    df: DataFrame, columns: Sequence[str], group: Column
) -> dict[int, Moments]:
    """Compute the moments of ``columns`` per low-cardinality integer ``group``, such as a fold."""
    shape = (-1, 4, len(columns), len(columns))

    def serialize(key: int, moments: Moments) -> pa.RecordBatch:
        values = np.ravel(
            [moments.counts, moments.means, moments.squares, moments.products]
        )
        return pa.record_batch({"group": [key], "figures": [values]})

    def deserialize_and_merge(table: pa.Table) -> Moments:
        values = table["figures"].combine_chunks().flatten().to_numpy().reshape(shape)
        return merge_moments(Moments(*matrices) for matrices in values)

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals: dict[int, Moments] = {}
        for batch in batches:
            groups = batch.column(0).to_numpy()
            x = to_matrix(batch.columns[1:])
            for key in np.unique(groups).tolist():
                batch_moments = Moments.of(x[groups == key])
                totals[key] = (
                    totals[key] + batch_moments if key in totals else batch_moments
                )
        return (serialize(key, total) for key, total in totals.items())

    def merge_shard(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        return pa.table(serialize(key[0].as_py(), deserialize_and_merge(table)))

    ship_package(df.sparkSession)
    summaries = (
        df.select(group.alias("_group"), *columns)
        .mapInArrow(aggregate_partition, _SUMMARY_SCHEMA)
        .withColumn("shard", spark_partition_id() % _FETCHED_PER_GROUP)
        .groupBy("group", "shard")
        .applyInArrow(merge_shard, _SUMMARY_SCHEMA)
        .toArrow()
    )
    groups = summaries["group"].to_numpy()
    return {
        key: deserialize_and_merge(summaries.filter(groups == key))
        for key in np.unique(groups).tolist()
    }


def correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``(column_a, column_b, correlation)`` for every ordered pair of ``columns``.

    Each is the Pearson coefficient over the rows where both values are non-null, or null if either
    column is constant over those rows.
    """
    group_moments = compute_moments_by_group(df, columns, lit(0))
    pearson = (
        group_moments[0].correlation
        if group_moments
        else np.full((len(columns),) * 2, np.nan)
    )
    rows = (
        (columns[i], columns[j], None if np.isnan(value) else float(value))
        for (i, j), value in np.ndenumerate(pearson)
    )
    schema = "column_a string, column_b string, correlation double"
    return create_local_dataframe(df.sparkSession, rows, schema)


def target_correlations(
    df: DataFrame, features: Sequence[str], target: str
) -> DataFrame:
    """Return each feature's correlation with ``target`` as ``(feature, correlation)``."""
    pairs = correlations(df, [*features, target])
    is_target_pair = (col("column_b") == target) & (col("column_a") != target)
    return pairs.where(is_target_pair).select(
        col("column_a").alias("feature"), "correlation"
    )
