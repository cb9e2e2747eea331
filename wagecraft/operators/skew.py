"""Equi-joins on skewed keys.

Hot keys are detected up front and salted. Adaptive query execution alone is not enough: it only
splits partitions that are already very large, and does not apply to stateful streams.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, pmod, sequence, when

from wagecraft.runtime import union

# Hash of the join keys. Using it as the first join column avoids most string comparisons in sorts.
KEY_HASH = "_digest"

# Fraction of rows sampled to count keys. Affects a join's partitioning, never its result.
SAMPLE_FRACTION = 0.02
MIN_HOT_ROWS = 500
MIN_PARTITIONS = 50

# Maps the hash of each hot key to its number of salt buckets, a power of two.
HotKeys = Mapping[int, int]


def hash_keys(keys: Sequence[str]) -> Column:
    return F.hash(*keys)


def find_hot_keys(dfs: Sequence[DataFrame], keys: Sequence[str]) -> list[HotKeys]:
    """For each side of a join, find the keys that would each fill at least one shuffle partition.

    There are thus no more hot keys than partitions, and no unsalted key exceeds one partition.
    """
    num_partitions = max(MIN_PARTITIONS, _shuffle_partitions(dfs[0]))
    sampled_df = union(
        df.select(*keys)
        .sample(SAMPLE_FRACTION, seed=side)
        .withColumn("_side", lit(side))
        for side, df in enumerate(dfs)
    )
    counts = sampled_df.groupBy("_side", hash_keys(keys)).count()
    total, max_count = counts.agg(F.sum("count"), F.max("count")).first()

    hot_keys = [{} for _ in dfs]
    threshold = max((total or 0) / num_partitions, MIN_HOT_ROWS * SAMPLE_FRACTION)
    if total and max_count >= threshold:
        for side, key_hash, count in counts.where(col("count") >= threshold).collect():
            hot_keys[side][key_hash] = 2 ** math.ceil(
                math.log2(min(count, 4 * num_partitions * count / total))
            )
    return hot_keys


def salted_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    left_hot_keys: HotKeys,
    right_hot_keys: HotKeys,
    how: str = "inner",
) -> DataFrame:
    """Join on ``keys``, salting each side's hot keys. Key types must match on both sides.

    Each side distributes the rows of its hot keys across salt buckets, and the other side's
    matching rows are replicated to every bucket, so each pair is still joined exactly once.
    """
    if right_hot_keys and how != "inner":
        raise ValueError("Only an inner join can copy the rows of its left side")
    left, right = (df.withColumn(KEY_HASH, hash_keys(keys)) for df in (left, right))
    if not left_hot_keys and not right_hot_keys:
        return left.join(right.hint("merge"), [KEY_HASH, *keys], how).drop(KEY_HASH)

    salt_cols = [KEY_HASH, "_left", "_right"]

    def add_salt(
        df: DataFrame,
        salt_col: str,
        hot_keys: HotKeys,
        other_salt_col: str,
        other_hot_keys: HotKeys,
    ) -> DataFrame:
        salt = pmod(F.hash(*df.columns), _salt_bucket_count(hot_keys))
        exploded_salt = explode(
            sequence(lit(0), _salt_bucket_count(other_hot_keys) - 1)
        )
        salted_df = df.select(
            "*", salt.alias(salt_col), exploded_salt.alias(other_salt_col)
        )
        # Fix the partition count, or AQE would coalesce small partitions with a large join output.
        return salted_df.repartition(_shuffle_partitions(df), *salt_cols, *keys)

    left = add_salt(left, "_left", left_hot_keys, "_right", right_hot_keys)
    right = add_salt(right, "_right", right_hot_keys, "_left", left_hot_keys)
    return left.join(right.hint("merge"), [*salt_cols, *keys], how).drop(*salt_cols)


def _shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _salt_bucket_count(hot_keys: HotKeys) -> Column:
    """Return the number of salt buckets for a row's key, or 1 if the key is not hot."""
    num_buckets = lit(1)
    for count in set(hot_keys.values()):
        key_hashes = [key_hash for key_hash in hot_keys if hot_keys[key_hash] == count]
        num_buckets = when(col(KEY_HASH).isin(key_hashes), count).otherwise(num_buckets)
    return num_buckets


def skew_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Inner join on ``keys``, detecting and salting the hot keys of both sides."""
    return salted_join(left, right, keys, *find_hot_keys([left, right], keys))


def salted_lookup_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df`` to a large ``lookup_df`` with unique keys, salting the hot keys of ``df``."""
    (hot_keys,) = find_hot_keys([df], keys)
    return salted_join(df, lookup_df, keys, hot_keys, {}, how)
