import math

import pytest
from pyspark.sql.functions import col, lit

from tests.compare import assert_rows_equal
from wagecraft import Layout, Minimum
from wagecraft.functions.numbers import round_half_even
from wagecraft.operators import cleaning

RULES = [Minimum("x", "x", 0), Minimum("y", "y", 1)]


def test_drop_duplicates_removes_only_exact_duplicates(frame):
    rows = [(5, "a", 1), (2, "a", 1), (3, "a", 2), (9, None, None), (7, None, None)]
    deduplicated_df = cleaning.drop_duplicates(
        frame("at long, id string, x long", rows), "at"
    )
    assert_rows_equal(
        deduplicated_df, [(2, "a", 1, 2), (3, "a", 2, 1), (7, None, None, 2)]
    )


@pytest.mark.parametrize(("strict", "kept"), [(False, [0, 1, None]), (True, [1, None])])
def test_minimum_rule_keeps_nulls(frame, strict, kept):
    df = frame("x long", zip([-1, 0, 1, None]))
    assert_rows_equal(
        cleaning.drop_invalid(df, [Minimum("x", "x", 0, strict)]), zip(kept)
    )


def test_drop_nulls_drops_nan_but_keeps_empty_strings(frame):
    df = frame("id string, x double", [("", 1.0), ("a", math.nan), (None, 2.0)])
    assert_rows_equal(cleaning.drop_nulls(df), [("", 1.0)])


def test_fill_mean_imputes_unrounded_mean_and_leaves_all_null_column_null(frame):
    df = frame("x long, y long", [(1, None), (2, None), (None, None)])
    filled_df = cleaning.fill_mean(df, ["x", "y"])
    assert_rows_equal(
        filled_df, [(1.0, None, True), (2.0, None, True), (1.5, None, True)]
    )


def test_counts_duplicates_on_both_sides_without_join_explosion(spark):
    n_rows = 200_000
    features_df = spark.range(n_rows).select(
        "id", lit("a").alias("key"), lit(1).alias("x")
    )
    labels_df = spark.range(n_rows).select(
        "id", lit("a").alias("key"), (col("id") % 2).alias("y")
    )
    expected = [
        (0, "loaded", 0, n_rows**2),
        (1, "duplicates", n_rows**2 - 2, 2),
        (2, "nulls", 0, 2),
        (3, "x", 0, 2),
        (4, "y", 1, 1),
    ]
    joined_df = cleaning.join_distinct(features_df, labels_df, "key", "id")
    assert_rows_equal(cleaning.filter_usable_rows(joined_df, RULES), [(0, "a", 1, 1)])
    assert_rows_equal(cleaning.audit_cleaning(joined_df, RULES), expected)
    assert_rows_equal(
        cleaning.audit_join(features_df, labels_df, "key", "id", RULES), expected
    )


def test_row_violating_multiple_rules_is_counted_once(frame):
    df = frame("x long, y long", [(-1, 0), (0, 0), (None, 0), (0, None)])
    assert_rows_equal(cleaning.count_removals(df, RULES), [(1, 2)])


def test_round_half_even_uses_binary_floating_point(frame):
    prices_df = frame("x double", zip([0.5015, 0.0625, 0.1875, None]))
    rounded_df = prices_df.select(round_half_even(col("x")))
    assert_rows_equal(rounded_df, zip([0.501, 0.062, 0.188, None]))


def test_layout_validates_column_roles():
    with pytest.raises(ValueError, match="only one role"):
        Layout("id", "pay", ("kind",), ("pay",), "kind")
    with pytest.raises(ValueError, match="baseline key"):
        Layout("id", "pay", ("kind",), (), "region")
