import pytest
from pyspark.errors import PySparkException

from tests.compare import assert_rows_equal, collect_rows
from wagecraft import Layout
from wagecraft.operators import encoders
from wagecraft.operators.features import FeatureBuilder, GroupStatistics
from wagecraft.operators.joins import BROADCAST_SETTING

LAYOUT = Layout("id", "pay", ("level", "sector"), ("years",), "sector")
POSTING_SCHEMA = "level string, sector string, years long"


@pytest.fixture(scope="module")
def train(frame):
    pay_by_group = {
        ("CEO", "OIL"): [100, 110, 120, 130, 290],
        ("JUNIOR", "WEB"): [50, 70],
        ("CEO", "WEB"): [150],
    }
    rows = [
        (*key, 10 if pay > 100 else 2, pay)
        for key in pay_by_group
        for pay in pay_by_group[key]
    ]
    return frame(
        f"row_ord long, {POSTING_SCHEMA}, pay long",
        [(i, *row) for i, row in enumerate(rows)],
    )


@pytest.fixture(scope="module")
def batch(frame):
    return frame(
        POSTING_SCHEMA, [("CEO", "OIL", 2), ("JUNIOR", "WEB", 2), ("JUNIOR", "OIL", 10)]
    )


def test_group_statistics(train):
    assert_rows_equal(
        GroupStatistics(LAYOUT.categories, "pay").fit(train).table,
        [
            ("CEO", "OIL", 5, 150.0, 100.0, 110.0, 120.0, 130.0, 160.0, 290.0),
            ("CEO", "WEB", 1, *[150.0] * 7),
            ("JUNIOR", "WEB", 2, 60.0, 50.0, 55.0, 60.0, 65.0, 80.0, 70.0),
        ],
    )


@pytest.mark.parametrize(
    ("fill", "among_known", "alone"),
    [
        ("batch", 105.0, None),
        ("training", 127.5, 127.5),
        ("batch_or_training", 105.0, 127.5),
    ],
)
def test_imputes_statistics_for_unseen_group(train, batch, fill, among_known, alone):
    model = FeatureBuilder(LAYOUT, fill=fill).fit(train)
    filled_df = model.transform(batch).select("group_mean", "filled")
    assert_rows_equal(filled_df, [(150.0, False), (60.0, False), (among_known, True)])
    assert_rows_equal(
        model.transform(batch.where("years = 10")).select("group_mean"), [(alone,)]
    )


@pytest.mark.parametrize(("on_encoded", "groups"), [(False, 2), (True, 1)])
def test_categories_with_equal_means_merge_only_when_grouped_on_encodings(
    frame, on_encoded, groups
):
    df = frame(
        f"{POSTING_SCHEMA}, pay long",
        [("A", "x", 1, 10), ("A", "x", 1, 30), ("B", "x", 1, 20)],
    )
    model = FeatureBuilder(LAYOUT, group_on_encoded=on_encoded).fit(df)
    assert model.statistics[0].table.count() == groups


@pytest.mark.parametrize("on_encoded", [False, True])
def test_features_match_with_and_without_broadcast(train, batch, setting, on_encoded):
    model = FeatureBuilder(LAYOUT, group_on_encoded=on_encoded).fit(train)
    broadcast_rows = collect_rows(model.transform(batch))
    setting(BROADCAST_SETTING, 0)
    assert_rows_equal(model.transform(batch), broadcast_rows)
    assert_rows_equal(
        model.look_up(batch, probe=train), collect_rows(model.look_up(batch))
    )


def test_label_encoder_uses_code_point_and_numeric_order(frame):
    df = frame(
        "name string, size long", [("CO2", 10), ("CO10", 9), ("a", -1), ("Z", None)]
    )
    encoded_df = encoders.LabelEncoder(["name", "size"]).fit(df).transform(df)
    expected = [("CO10", 0, 1), ("CO2", 1, 2), ("Z", 2, None), ("a", 3, 0)]
    assert_rows_equal(encoded_df.select("name", "name_code", "size_code"), expected)


def test_unseen_categories_are_not_encoded(frame, train):
    unseen_df = frame("level string", [("CFO",), (None,)])
    target_mean_model = encoders.TargetMeanEncoder(["level"], "pay").fit(train)
    assert_rows_equal(
        target_mean_model.transform(unseen_df), [("CFO", None), (None, None)]
    )
    label_model = encoders.LabelEncoder(["level"]).fit(train)
    assert_rows_equal(
        label_model.transform(unseen_df), [("CFO", None, True), (None, None, False)]
    )
    one_hot_model = encoders.OneHotEncoder(["level"], "row_ord").fit(train)
    assert_rows_equal(one_hot_model.transform(unseen_df), [(2, []), (2, [])])
    with pytest.raises(PySparkException, match="Unseen value.*CFO"):
        encoders.LabelEncoder(["level"], strict=True).fit(train).transform(
            unseen_df
        ).collect()


def test_one_hot_encoding_as_columns(train, batch, monkeypatch):
    model = encoders.OneHotEncoder(["sector", "level"], "row_ord").fit(train)
    wide_df = model.as_columns(batch)
    assert wide_df.columns == [
        "years",
        "sector_OIL",
        "sector_WEB",
        "level_CEO",
        "level_JUNIOR",
    ]
    assert_rows_equal(wide_df, [(2, 1, 0, 1, 0), (2, 0, 1, 0, 1), (10, 1, 0, 0, 1)])
    monkeypatch.setattr(encoders, "MAX_INDICATOR_COLUMNS", 3)
    with pytest.raises(ValueError, match="too many"):
        model.as_columns(batch)


def test_frequent_groups_are_not_shuffled_when_statistics_exceed_broadcast_limit(
    spark, setting
):
    key_expr = "CASE WHEN id % 10 > 0 THEN id % 7 WHEN id > 0 THEN id END AS key"
    df = spark.range(0, 4_000, 1, 4).selectExpr("id", key_expr, "id % 13 AS pay")
    model = GroupStatistics(["key"], "pay").fit(df.where("id < 3500"))
    expected = collect_rows(model.transform(df))
    setting(BROADCAST_SETTING, model.size // 4)
    joined_df = model.transform(df)
    assert_rows_equal(joined_df, expected)
    row_partitions = collect_rows(joined_df.selectExpr("id", "spark_partition_id()"))
    assert all(
        partition_id == row_id // 1_000
        for row_id, partition_id in row_partitions
        if row_id % 10
    )
