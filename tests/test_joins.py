import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from tests.compare import (
    assert_rows_equal,
    max_partition_fraction,
    get_query_plan,
    collect_rows,
)
from wagecraft.operators import joins, skew


@pytest.fixture
def plain_shuffles(setting):
    setting("spark.sql.adaptive.enabled", False)
    setting("spark.sql.autoBroadcastJoinThreshold", -1)


def make_skewed_df(spark, id_col, hot_key, n_rows=6_000):
    key = when(col("id") % 2 == 0, lit(hot_key)).otherwise(col("id").cast("string"))
    return spark.range(n_rows).select(col("id").alias(id_col), key.alias("key"))


def test_find_hot_keys_returns_only_skewed_keys(spark):
    uniform_df = spark.range(50_000).select(
        (col("id") % 200).cast("string").alias("key")
    )
    [[key_hash]] = collect_rows(spark.range(1).select(F.hash(lit("hot"))))
    dfs = [make_skewed_df(spark, "a", "hot"), uniform_df, uniform_df.limit(0)]
    assert list(map(list, skew.find_hot_keys(dfs, ["key"]))) == [[key_hash], [], []]


def test_salts_hot_key_on_either_side_and_matches_plain_join(spark, plain_shuffles):
    left_df = make_skewed_df(spark, "a", "1")
    right_df = make_skewed_df(spark, "b", "3")
    joined_df = joins.attach_labels(left_df, right_df, "key")
    assert_rows_equal(
        joined_df, collect_rows(left_df.join(right_df, "key").select("a", "key", "b"))
    )
    assert (
        max_partition_fraction(joined_df)
        < 0.25
        < max_partition_fraction(left_df.join(right_df, "key"))
    )


def test_high_fanout_join_of_small_inputs_is_not_coalesced_into_one_partition(spark):
    left_df = make_skewed_df(spark, "a", "x")
    right_df = make_skewed_df(spark, "b", "x", 100)
    assert max_partition_fraction(joins.attach_labels(left_df, right_df, "key")) < 0.25


def test_salted_join_matches_plain_join_when_key_is_hot_on_both_sides(spark):
    left_df = make_skewed_df(spark, "a", "x", 40)
    right_df = make_skewed_df(spark, "b", "x", 30)
    [[key_hash]] = collect_rows(spark.range(1).select(F.hash(lit("x"))))
    salted_df = skew.salted_join(
        left_df, right_df, ["key"], {key_hash: 7}, {key_hash: 5}
    )
    assert_rows_equal(salted_df, collect_rows(left_df.join(right_df, "key")))


@pytest.mark.parametrize("hot", ["1", "unknown", None])
def test_large_lookup_falls_back_to_shuffle_join_without_skew(
    spark, setting, plain_shuffles, hot
):
    df = make_skewed_df(spark, "a", hot)
    lookup_df, size_bytes = joins.materialize_lookup(
        spark.range(500).select(
            col("id").cast("string").alias("key"), col("id").alias("code")
        )
    )
    setting(joins.BROADCAST_SETTING, size_bytes)
    broadcast_df = joins.join_lookup(df, lookup_df, size_bytes, ["key"])
    setting(joins.BROADCAST_SETTING, size_bytes - 1)
    shuffled_df = joins.join_lookup(df, lookup_df, size_bytes, ["key"])
    assert "Broadcast" in get_query_plan(
        broadcast_df
    ) and "Broadcast" not in get_query_plan(shuffled_df)
    assert_rows_equal(shuffled_df, collect_rows(broadcast_df))
    assert max_partition_fraction(shuffled_df) < 0.25


def test_lookup_size_estimate_includes_key_length(frame):
    _, size_bytes = joins.materialize_lookup(
        frame("key string", [("x" * 100_000,), (None,)])
    )
    assert 100_000 < size_bytes < 100_200


def test_positional_join_ignores_ids_and_extra_labels(frame):
    features_df = frame("at long, id string", [(50, "b"), (10, "a"), (70, None)])
    labels = [(1, "z", 100), (2, "a", None), (3, "b", 300), (4, "c", 400)]
    for label_rows, last_label in [(labels, 300), (labels[:2], None)]:
        labels_df = frame("at long, id string, y long", label_rows)
        joined_df = joins.attach_by_position(features_df, labels_df, "y", "at")
        assert_rows_equal(
            joined_df,
            [(10, 0, "a", 100), (50, 1, "b", None), (70, 2, None, last_label)],
        )


@pytest.mark.parametrize("repeated", [[], [63]])
def test_with_positions_skips_sort_unless_line_numbers_are_duplicated(
    frame, monkeypatch, repeated
):
    line_numbers = [2**23 + 5, 2**22, 2**22 - 1, *range(300, 60, -1), 7, 0, *repeated]
    df = frame("at long", zip(line_numbers)).withMetadata(
        "at", {joins.LINE_NUMBERS: True}
    )
    if not repeated:
        monkeypatch.delattr(joins, "number_rows")
    expected = [
        (line_no, position) for position, line_no in enumerate(sorted(line_numbers))
    ]
    assert_rows_equal(joins.with_positions(df, "at"), expected)
    assert joins.with_positions(df.where("at < 0"), "at").isEmpty()
