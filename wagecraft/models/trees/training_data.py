"""Prepare DataFrames for tree training: bin edges, initial predictions and blocks."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    expr,
    floor,
    get,
    lit,
    log2,
    posexplode,
    signum,
    zeroifnull,
)

from wagecraft.models.base import (
    DATASET_COL,
    EmptyTrainingSetError,
    deduplicate_frames,
    union_datasets,
)
from wagecraft.models.blocks import Block, BlockDataset
from wagecraft.models.trees.splits import BINS
from wagecraft.operators.cleaning import drop_nulls
from wagecraft.runtime import run_concurrently

# Bin edges for each feature, midway between its quantiles; None if trees split on raw values.
BinEdges = Sequence[Sequence[float]] | None


class DatasetProfile(NamedTuple):
    """Training set statistics that a learner needs before fitting the first tree."""

    rows: int
    mean: float
    median: float
    target_range: Sequence[float]
    edges: BinEdges


def feature_dtype(edges: BinEdges) -> type:
    return np.float32 if edges is None else np.uint8


def to_bins(x: np.ndarray, edges: BinEdges) -> np.ndarray:
    """Convert features to uint8 bin indices, or to float32 values if ``edges`` is None."""
    x = x.astype(np.float32, copy=False)
    if edges is None:
        return x
    bins = [
        np.searchsorted(np.float32(col_edges), x[:, i])
        for i, col_edges in enumerate(edges)
    ]
    return np.stack(bins, axis=1, dtype=np.uint8, casting="unsafe")


def prepare_blocks(
    train_dfs: Sequence[DataFrame],
    features: Sequence[str],
    target: str,
    binned: bool = True,
    test_dfs: Sequence[DataFrame | None] = (),
    trees_per_row: int = 1,
) -> tuple[BlockDataset, list[DatasetProfile]]:
    """Return blocks with one dataset per DataFrame, and the profile of each training set.

    A repeated DataFrame is read only once. ``test_dfs[i]`` becomes dataset ``len(train_dfs) + i``
    and uses the bin edges of ``train_dfs[i]``.
    """

    def union_non_null_rows(parts: Sequence[DataFrame]) -> DataFrame:
        double_cols = [col(name).cast("double") for name in (target, *features)]
        return drop_nulls(
            union_datasets(parts, [target, *features]).select(DATASET_COL, *double_cols)
        )

    unique_train_dfs, profile_ids = deduplicate_frames(train_dfs)
    unique_profiles = _compute_profiles(
        union_non_null_rows(unique_train_dfs), features if binned else (), target
    )
    if len(unique_profiles) < len(unique_train_dfs):
        raise EmptyTrainingSetError
    profiles = [unique_profiles[profile_id] for profile_id in profile_ids]

    datasets = {i: df for i, df in enumerate([*train_dfs, *test_dfs]) if df is not None}
    source_dfs, source_ids = deduplicate_frames(list(datasets.values()))
    dataset_mappings = [
        (source_id, dataset_id, profiles[dataset_id % len(profiles)].edges)
        for source_id, dataset_id in zip(source_ids, datasets, strict=True)
    ]

    def bin_per_dataset(block: Block) -> Iterator[Block]:
        for source_id, dataset_id, edges in dataset_mappings:
            if source_id == block.dataset:
                yield block._replace(dataset=dataset_id, x=to_bins(block.x, edges))

    sizes = [profile.rows for profile in profiles]
    dtype = feature_dtype(profiles[0].edges)
    return (
        BlockDataset(
            union_non_null_rows(source_dfs),
            sizes,
            bin_per_dataset,
            dtype,
            trees_per_row,
        ),
        profiles,
    )


def _compute_profiles(
    df: DataFrame, binned: Sequence[str], target: str
) -> dict[int, DatasetProfile]:
    agg_exprs = [count("*"), avg(target), F.min(target), F.max(target)]
    summaries, quantiles = run_concurrently(
        df.sparkSession,
        df.groupBy(DATASET_COL).agg(*agg_exprs).collect,
        lambda: _compute_quantiles(df, {target: 2, **dict.fromkeys(binned, BINS - 1)}),
    )
    profiles = {}
    for dataset_id, size, mean, *target_range in summaries:
        target_quantiles, *feature_quantiles = quantiles[dataset_id]
        median = next(value for value, quantile_idx in target_quantiles if quantile_idx)
        edges = [
            [(a + b) / 2 for (a, _), (b, _) in pairwise(points)]
            for points in feature_quantiles
        ]
        profiles[dataset_id] = DatasetProfile(
            size, mean, median, target_range, edges or None
        )
    return profiles


def _compute_quantiles(
    df: DataFrame, parts: Mapping[str, int]
) -> dict[int, list[list[tuple]]]:
    """Return the minimum and the quantiles of each column, by dataset.

    ``parts`` maps each column to its number of equal-frequency buckets. Each returned value is
    paired with the number of buckets filled up to and including it. Results are exact to float32
    precision, so they do not depend on partitioning. Values are ranked within narrow log-scale
    bands: there are fewer than 2**17 bands, each with fewer than 2**17 float32 values.
    """
    value = col("value")
    n = col("n")
    group_keys = [DATASET_COL, "pos"]
    band = signum(value) * (floor(128 * log2(F.abs(value))) + 2**18)
    counts = (
        df.select(DATASET_COL, posexplode(array(*parts)))
        .groupBy(*group_keys, col("col").cast("float").alias("rounded"))
        .agg(F.min("col").alias("value"), count("*").alias("n"))
        .select(*group_keys, zeroifnull(band).alias("band"), value, n)
    )
    column_window = Window.partitionBy(*group_keys)
    bands = counts.groupBy(*group_keys, "band").agg(
        (F.sum(F.sum(n)).over(column_window.orderBy("band")) - F.sum(n)).alias("below"),
        F.sum(F.sum(n)).over(column_window).alias("total"),
        F.min(value).alias("least"),
    )
    band_window = Window.partitionBy(*group_keys, "band").orderBy(value)
    ranked = counts.join(bands, [*group_keys, "band"]).withColumns(
        {
            "rank": col("below") + F.sum(n).over(band_window),
            "parts": get(lit(list(parts.values())), "pos"),
        }
    )
    quantiles_df = ranked.withColumn("passed", expr("rank * parts div total")).where(
        "passed > (rank - n) * parts div total OR (below = 0 AND value = least)"
    )
    quantiles = defaultdict(lambda: [[] for _ in parts])
    for dataset_id, col_idx, *point in sorted(
        quantiles_df.select(*group_keys, value, "passed").collect()
    ):
        quantiles[dataset_id][col_idx].append(tuple(point))
    return quantiles
