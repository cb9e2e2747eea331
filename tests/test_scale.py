"""Tests for query plan properties that only matter at scale."""

import pytest
from pyspark.sql.functions import col, when

from tests.compare import max_partition_fraction, get_query_plan
from wagecraft.operators import cleaning
from wagecraft.plans import deliveries, encoding, postings, quality
from wagecraft.sources.tables import Inputs


def test_cleaning_pushes_down_filters_and_shuffles_each_input_once(spark, small_dir):
    plan = get_query_plan(postings.clean_training(Inputs.in_folder(spark, small_dir)))
    assert plan.count(") Exchange") == 2
    assert "GreaterThanOrEqual(salary,1)" in plan and "IsNotNull(degree)" in plan


def test_group_size_prunes_unused_columns(spark, small_dir):
    assert "job_id" not in get_query_plan(quality.group_size(spark, small_dir))


@pytest.mark.parametrize("hot_side", ["x", "y"])
def test_join_distinct_spreads_skewed_key_across_partitions(spark, setting, hot_side):
    setting("spark.sql.adaptive.enabled", False)
    skewed_key = when(col("id") % 3 == 0, 0).otherwise(col("id"))
    features_df, labels_df = (
        spark.range(9_000)
        .withColumns({"key": skewed_key if name == hot_side else col("id")})
        .withColumn(name, col("id"))
        for name in "xy"
    )
    joined_df = cleaning.join_distinct(features_df, labels_df, "key", "id")
    assert joined_df.count() == joined_df.select(hot_side).distinct().count() == 9_000
    assert max_partition_fraction(joined_df) < 0.15
