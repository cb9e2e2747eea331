"""Tests for the tree estimators. A small ``branch_rows`` simulates training on a huge table."""

from dataclasses import replace
from functools import partial

import numpy as np
import pytest
from pyspark import SparkContext
from pyspark.ml import Pipeline
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import DecisionTreeRegressor
from pyspark.sql.functions import col, spark_partition_id, when

from tests import by_hand
from tests.by_hand import FEATURES, to_dataframe, mse, collect_predictions
from wagecraft.models import blocks, forest
from wagecraft.models.forest import (
    FETCH_BYTES_CONF,
    DecisionTree,
    ExtraTrees,
    RandomForest,
)
from wagecraft.models.trees import draws, stored, training_data, trunks
from wagecraft.models.trees.branches import attach_subtrees
from wagecraft.models.trees.ensemble import TreeEnsemble
from wagecraft.models.trees.tree import from_table

X, Y = by_hand.sample(600)
NEW_X, NEW_Y = by_hand.sample(300, seed=1)
parametrize_growth_modes = pytest.mark.parametrize(
    "branch_rows", [10**6, 60, 0], ids=["branch", "mixed", "trunk"]
)


@pytest.fixture(scope="module")
def table(spark):
    return to_dataframe(spark, X, Y)


@pytest.fixture(scope="module")
def new_table(spark):
    return to_dataframe(spark, NEW_X, NEW_Y)


def collect_trees(model):
    """Collect a table-backed forest to the driver and reassemble its trees."""
    parts_df = model.table.parts
    is_top_tree = col("node") == stored.TOP_TREE_NODE
    top_trees = list(from_table(parts_df.where(is_top_tree).toArrow().sort_by("tree")))
    return attach_subtrees(top_trees, parts_df.where(~is_top_tree).toArrow())[
        model.trees.start : model.trees.stop
    ]


@parametrize_growth_modes
def test_tree_matches_exhaustive_split_search(table, branch_rows):
    model = DecisionTree(FEATURES, "y", max_depth=5, branch_rows=branch_rows).fit(table)
    assert collect_predictions(model, table) == pytest.approx(by_hand.tree(X, Y, 5))


def test_tree_predictions_and_importances_match_mllib(table):
    assembler = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
    stages = [assembler, DecisionTreeRegressor(labelCol="y", maxDepth=4)]
    mllib_model = Pipeline(stages=stages).fit(table)
    model = DecisionTree(FEATURES, "y", max_depth=4).fit(table)
    assert collect_predictions(model, table) == pytest.approx(
        collect_predictions(mllib_model, table)
    )
    importances = mllib_model.stages[-1].featureImportances.toArray()
    assert list(model.importances().values()) == pytest.approx(importances)


@pytest.mark.parametrize(
    ("millions", "tasks"), [(0, 2), (3, 8), (9, 16), (27, 32), (32, 32)]
)
def test_task_count_aligns_with_default_parallelism(
    spark, monkeypatch, millions, tasks
):
    monkeypatch.setattr(SparkContext, "defaultParallelism", 8)
    assert (
        blocks.choose_num_tasks(spark, millions * 10**6, most_per_task=10**6) == tasks
    )


def test_fully_grown_tree_separates_all_distinct_rows(table):
    _, group_ids = np.unique(X, axis=0, return_inverse=True)
    means = (np.bincount(group_ids, Y) / np.bincount(group_ids))[group_ids]
    assert collect_predictions(
        DecisionTree(FEATURES, "y").fit(table), table
    ) == pytest.approx(means)


@pytest.mark.parametrize("branch_rows", [10**6, 200])
@pytest.mark.parametrize("learner", [RandomForest, ExtraTrees])
def test_forest_has_distinct_trees_and_outperforms_single_tree(
    table, new_table, learner, branch_rows
):
    fits = [
        (learner(FEATURES, "y", n, branch_rows=branch_rows), table) for n in (30, 1)
    ]
    forest_model, single_tree_model = learner.fit_together(fits)
    assert len({tree.threshold.tobytes() for tree in collect_trees(forest_model)}) == 30
    predictions = collect_predictions(forest_model, new_table)
    assert mse(predictions, NEW_Y) < min(
        mse(collect_predictions(single_tree_model, new_table), NEW_Y),
        0.02 * NEW_Y.var(),
    )
    assert Y.min() <= predictions.min() and predictions.max() <= Y.max()
    importances = forest_model.importances()
    assert (
        sum(importances.values()) == pytest.approx(1)
        and importances["a"] > importances["b"] > importances["c"]
    )


def test_extra_trees_sample_thresholds_uniformly(spark):
    x = np.zeros((40, 3))
    x[20:, 0] = 100
    model = ExtraTrees(FEATURES, "y", 400).fit(to_dataframe(spark, x, x[:, 0]))
    counts, _ = np.histogram(
        [tree.threshold[0] for tree in collect_trees(model)], 4, (0, 100)
    )
    assert counts.sum() == 400 and counts.min() > 70


def test_feature_subsampling_covers_all_features_at_root(table):
    model = RandomForest(FEATURES, "y", 60, max_depth=1, max_features=1).fit(table)
    assert np.bincount([tree.feature[0] for tree in model.trees]).min() > 10


@pytest.mark.parametrize("mean", [0.01, 1, 7.5])
def test_bootstrap_counts_are_poisson_distributed(mean):
    keys = draws.hash_rows(np.zeros((100_000, 1), np.uint8), np.arange(100_000.0))
    counts = draws.resample(keys, (1, 2), np.array([mean]))
    assert [counts.mean(), counts.var()] == pytest.approx(
        [mean, mean], rel=0.02, abs=0.001
    )


@pytest.mark.parametrize("mean", [0.0, 0.01, 1.0, 64.0])
def test_poisson_counts_match_for_shared_and_per_row_means(mean):
    keys = draws.hash_rows(np.zeros((100_000, 1), np.uint8), np.arange(100_000.0))
    uniforms = draws._bits_to_uniform(draws._splitmix64(keys + draws.root_key((1, 2))))
    expected = draws.resample(keys, (1, 2), np.full(len(keys), mean))
    assert (
        draws._poisson_counts_shared_mean(uniforms, mean).tolist() == expected.tolist()
    )


def raised_by_one(journal, block):
    with open(journal, "a") as log_file:
        log_file.write(f"{len(block.y)}\n")
    return block._replace(y=block.y + 1)


def test_block_update_is_not_recomputed_by_later_passes(table, tmp_path):
    training_blocks, _ = training_data.prepare_blocks([table], FEATURES, "y")
    with training_blocks:
        for n_updates in range(4):
            for _ in range(3):
                rows = training_blocks.map(blocks.as_row, blocks.BLOCK_SCHEMA).collect()
                total = sum(np.frombuffer(row.y).sum() for row in rows)
                assert total == pytest.approx((Y + n_updates).sum())
            training_blocks.update(partial(raised_by_one, tmp_path / "journal"))
    assert np.loadtxt(tmp_path / "journal").sum() == 3 * len(Y)


def test_blocks_stay_evenly_partitioned_after_checkpoint(table, monkeypatch):
    monkeypatch.setattr(SparkContext, "defaultParallelism", 8)
    monkeypatch.setattr(blocks, "MIN_TASK_ROWS", 1)
    monkeypatch.setattr(blocks, "CHANGES_PER_CHECKPOINT", 1)
    training_blocks, _ = training_data.prepare_blocks([table], FEATURES, "y")
    with training_blocks:
        training_blocks.update(blocks.Block._make)
        rows = (
            training_blocks.map(blocks.as_row, blocks.BLOCK_SCHEMA)
            .select(spark_partition_id())
            .collect()
        )
    assert sorted(partition_id for (partition_id,) in rows) == list(range(8))


def test_truncated_deep_tree_matches_shallow_fit(table):
    shallow = DecisionTree(FEATURES, "y", max_depth=2)
    deep = replace(shallow, max_depth=9)
    truncated_model, _ = DecisionTree.fit_together([(shallow, table), (deep, table)])
    assert collect_predictions(truncated_model, table) == pytest.approx(
        by_hand.tree(X, Y, 2)
    )
    assert truncated_model.importances() == pytest.approx(
        shallow.fit(table).importances()
    )


@pytest.mark.parametrize("learner", [RandomForest, ExtraTrees])
def test_table_backed_forest_matches_in_memory_forest(
    table, new_table, setting, monkeypatch, tmp_path, learner
):
    regressor = learner(FEATURES, "y", 5, max_depth=6, branch_rows=100)
    df_with_null = new_table.withColumn("a", when(col("id") > 0, col("a")))
    regressor.fit(table).save(str(tmp_path / "fetched"))
    setting(FETCH_BYTES_CONF, -1)
    monkeypatch.setattr(stored, "ROWS_PER_BRANCH_COPY", 10)
    regressor.fit(table).save(str(tmp_path / "stored"))

    in_memory_model = TreeEnsemble.load(str(tmp_path / "fetched"))
    stored_model = stored.StoredForest.load(str(tmp_path / "stored"))
    expected = collect_predictions(in_memory_model, df_with_null)
    assert np.isnan(expected[0])
    assert collect_predictions(stored_model, df_with_null) == pytest.approx(
        expected, rel=1e-12, nan_ok=True
    )
    assert stored_model.importances() == pytest.approx(in_memory_model.importances())


def test_training_forest_in_batches_preserves_predictions(
    table, new_table, monkeypatch
):
    regressor = RandomForest(FEATURES, "y", 5, branch_rows=250)
    expected = collect_predictions(regressor.fit(table), new_table)
    monkeypatch.setattr(forest, "MAX_WAVE_NODES", 400)
    model = regressor.fit(table)
    assert model.table.per_wave == 2
    assert collect_predictions(model, new_table) == pytest.approx(expected, rel=1e-12)


def test_large_group_of_duplicate_features_stays_in_top_tree(spark):
    x = np.vstack([X, np.tile(X[0], (400, 1))])
    y = np.append(Y, np.arange(400.0))
    df = to_dataframe(spark, x, y)
    predictions = collect_predictions(
        DecisionTree(FEATURES, "y", branch_rows=300).fit(df), df
    )
    is_duplicate = (x == X[0]).all(axis=1)
    assert predictions[is_duplicate] == pytest.approx(y[is_duplicate].mean())


def test_histogram_subtraction_aggregates_only_smaller_child(spark, table, monkeypatch):
    total_weight = spark.sparkContext.accumulator(0.0)
    original_histograms = trunks._histograms

    def spy_histograms(*args):
        for histogram in original_histograms(*args):
            total_weight.add(float(histogram.weight.sum()))
            yield histogram

    regressor = RandomForest(
        FEATURES, "y", 3, max_depth=4, max_features=2, branch_rows=0
    )
    monkeypatch.setattr(trunks, "_histograms", spy_histograms)
    subtraction_predictions = collect_predictions(regressor.fit(table), table)
    subtraction_weight = total_weight.value
    monkeypatch.setattr(trunks, "MAX_KEPT_CELLS", 0)
    assert collect_predictions(regressor.fit(table), table) == pytest.approx(
        subtraction_predictions, rel=1e-9
    )
    assert (
        0
        < subtraction_weight
        <= (1 + 3 / 2) / 4 * (total_weight.value - subtraction_weight)
    )
