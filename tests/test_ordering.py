import random
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from tests.compare import assert_rows_equal, collect_rows
from wagecraft.operators import ordering, sampling, splits


@pytest.fixture(autouse=True)
def several_partitions(setting):
    setting("spark.sql.adaptive.coalescePartitions.enabled", False)


def test_row_numbers_ignore_key_gaps_and_input_order(frame):
    keys = [-(2**63), *range(0, 900, 3), *range(10**15, 10**15 + 300), 2**63 - 1]
    shuffled = random.Random(0).sample(keys, len(keys))
    numbered = ordering.number_rows(frame("at long", zip(shuffled)), ["at"])
    assert numbered.total == len(keys)
    assert_rows_equal(
        numbered.rows, [(key, position) for position, key in enumerate(keys)]
    )


def test_row_numbers_restart_for_each_group(frame):
    sizes = {"a": 200, "b": 1, "c": 90}
    rows = [(label, 7 * i) for label, size in sizes.items() for i in range(size)]
    numbered = ordering.number_rows(
        frame("label string, at long", rows), ["at"], per="label"
    )
    assert_rows_equal(numbered.rows, [(label, key, key // 7) for label, key in rows])


def test_ties_across_partitions_get_same_rank(frame):
    values = [9.0, 9.0, *[5.0] * 25_000, 1.0, None]
    df = frame("id long, x double", enumerate(values))
    ranked_df = ordering.rank_descending(df, "x", ["id"], "r")
    expected = [(9.0, 1, 2), (5.0, 3, 25_000), (1.0, 25_003, 1), (None, None, 1)]
    assert_rows_equal(ranked_df.groupBy("x", "r").count(), expected)


@pytest.mark.parametrize(
    ("total", "sizes"), [(13, [3, 3, 3, 2, 2]), (10, [2] * 5), (3, [1, 1, 1])]
)
def test_contiguous_folds(spark, total, sizes):
    folds_df = spark.range(total).select("id", splits.contiguous_fold(col("id"), total))
    assert_rows_equal(
        folds_df,
        enumerate(fold for fold, size in enumerate(sizes) for _ in range(size)),
    )


def test_hashed_folds_are_roughly_balanced(spark):
    sizes = Counter(
        collect_rows(spark.range(10_000).select(splits.hashed_fold(col("id"))))
    )
    assert sorted(sizes) == [(fold,) for fold in range(5)]
    assert all(1_800 < size < 2_200 for size in sizes.values())


@pytest.mark.parametrize(
    ("total", "held_out"), [(25, 3), (10, 1), (70, 7), (999_995, 100_000)]
)
def test_holdout_is_last_ten_percent(spark, total, held_out):
    holdout_df = spark.range(total).where(splits.is_in_tail(col("id"), total))
    assert_rows_equal(
        holdout_df.agg(count("*"), F.min("id")), [(held_out, total - held_out)]
    )


def test_sampling_keeps_whole_categories_regardless_of_size_or_partitioning(frame):
    df = frame(
        "kind long",
        [(category,) for category in range(30) for _ in range(category + 1)],
    )

    def count_sampled_rows(source_df, seed):
        sample_df = sampling.sample_categories(source_df, "kind", 10, seed)
        return Counter(category for (category,) in collect_rows(sample_df))

    samples = [count_sampled_rows(df, seed) for seed in range(6)]
    assert all(
        len(s) == 10 and all(n == category + 1 for category, n in s.items())
        for s in samples
    )
    assert count_sampled_rows(df.repartition(5), 0) == samples[0]
    assert 20 <= sum(category < 15 for sample in samples for category in sample) <= 40


def test_select_values_repeats_rows_for_duplicate_values(frame):
    df = frame("kind string, x long", [("a", 1), ("b", 2), (None, 3)])
    assert_rows_equal(
        sampling.select_values(df, "kind", ["a", "z", "a"]), [(0, "a", 1), (2, "a", 1)]
    )
