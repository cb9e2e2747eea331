"""Tests for the cost of a training pass, and that its optimizations leave the trees unchanged."""

import numpy as np
import pytest

from tests import by_hand
from tests.by_hand import FEATURES, to_dataframe
from tests.memory import measure_peak_memory
from wagecraft.models import blocks
from wagecraft.models.trees import (
    draws,
    ensemble,
    huber,
    splits,
    tallies,
    training_data,
    trunks,
)
from wagecraft.models.trees.frontier import Frontier, TreeSpec
from wagecraft.models.trees.sprouting import PendingSubtree, fit_subtrees
from wagecraft.models.trees.tallies import SparseHistogram
from wagecraft.models.trees.tree import Tree


def test_deserialized_blocks_are_column_major(spark):
    x, y = by_hand.sample(200)
    training_blocks, _ = training_data.prepare_blocks(
        [to_dataframe(spark, x, y)], FEATURES, "y", binned=False
    )
    with training_blocks:
        rows = training_blocks.map(blocks.as_row, blocks.BLOCK_SCHEMA).toArrow()
    deserialized = list(blocks.from_rows(rows.to_batches(), training_blocks.row_type))
    assert all(block.x.flags.f_contiguous for block in deserialized)
    actual = np.vstack([np.column_stack([block.x, block.y]) for block in deserialized])
    assert sorted(actual.tolist()) == sorted(np.column_stack([x, y]).tolist())


@pytest.mark.parametrize("cell_type", [np.uint8, np.float32])
@pytest.mark.parametrize("rows", [0, 1, 2, 3_000, 40_000])
def test_tree_traversal_is_independent_of_memory_layout(cell_type, rows):
    rng = np.random.default_rng(0)
    x = rng.integers(0, 256, (40_000, 4)).astype(cell_type)
    y = rng.normal(size=40_000)
    spec = TreeSpec(0, (0,), max_depth=12, random_cuts=cell_type is np.float32)
    [(tree, leaf_ids)] = fit_subtrees(
        [PendingSubtree(spec, np.uint64(0), 0.0, 2, x, y)]
    )
    column_major_x = np.asfortranarray(x[:rows])
    np.testing.assert_array_equal(tree.descend(column_major_x), leaf_ids[:rows])
    for depths in ([0, 2, 5], [4, 9], [10, 30]):
        expected = tree.descents(x, depths)[:rows]
        np.testing.assert_array_equal(tree.descents(column_major_x, depths), expected)


@pytest.mark.parametrize(("room", "sums"), [(10_000, 1), (250, 1), (150, 3)])
def test_task_merges_histograms_within_memory_limit(monkeypatch, room, sums):
    monkeypatch.setattr(tallies, "_CELLS_IN_MEMORY", room)
    cells = 1_000 * np.arange(100)
    merged = list(
        tallies._added(
            SparseHistogram(cells, np.ones(100), cells * 1.0) for _ in range(6)
        )
    )
    assert [histogram.cell.tolist() for histogram in merged] == [cells.tolist()] * sums
    assert sum(histogram.weight for histogram in merged).tolist() == [6] * 100
    assert sum(histogram.total for histogram in merged).tolist() == (6 * cells).tolist()


def test_residual_sketch_avoids_sorting_large_inputs(monkeypatch):
    rng = np.random.default_rng(1)
    residuals = np.append(rng.standard_t(2, 50_000), [0.0, -0.0, 1e30, -1e30, 1e-42])
    leaf_ids = rng.integers(0, 16, len(residuals))
    bits = residuals.astype(np.float32).view(np.int32) >> 16
    cell_ids = leaf_ids * huber.BUCKETS + np.where(
        bits < 0, ~bits, bits + huber.BUCKETS // 2
    )
    unique_cells, inverse, counts = np.unique(
        cell_ids, return_inverse=True, return_counts=True
    )
    monkeypatch.setattr(
        np, "argsort", lambda *_, **__: pytest.fail("The residuals were sorted")
    )
    sketch = huber.build_sketch(leaf_ids, residuals)
    assert (sketch.cell.tolist(), sketch.weight.tolist()) == (
        unique_cells.tolist(),
        counts.tolist(),
    )
    np.testing.assert_allclose(
        sketch.total, np.bincount(inverse, residuals), rtol=1e-12
    )


def test_boosted_predictions_are_accumulated_incrementally():
    x = np.random.default_rng(2).uniform(size=(10_000, 2)).astype(np.float32)
    stump = Tree.of_leaves([0.0]).split(
        [0], [1], [0.5], [1.0], np.array([-1.0, 3.0]), 1
    )
    model_args = (None, [stump] * 100, "sum", [0.25] * 100, 7.0, 8)
    predictions, peak_bytes = measure_peak_memory(ensemble._predict, *model_args, x)
    assert predictions.tolist() == np.where(x[:, 1] > 0.5, 82.0, -18.0).tolist()
    assert peak_bytes < 20 * predictions.nbytes


def test_random_threshold_binning_is_column_major(monkeypatch):
    rng = np.random.default_rng(3)
    column_major_flags = []
    original_histogram = splits.histogram
    x, thresholds = (np.float32(rng.uniform(size=(n_rows, 3))) for n_rows in (500, 2))
    stump = Tree.of_leaves([0.0]).split([0], [1], [0.5], [1.0], np.zeros(2), 1)
    frontier = Frontier([TreeSpec(0, (0,), 5, random_cuts=True)], [stump], [[1, 2]])

    def spy_histogram(slot, binned, *args):
        column_major_flags.append(binned.flags.f_contiguous)
        return original_histogram(slot, binned, *args)

    monkeypatch.setattr(splits, "histogram", spy_histogram)
    block = blocks.Block(0, 0, np.asfortranarray(x), np.ones(len(x)))
    [actual] = trunks._histograms(frontier, thresholds, block)
    slot = (x[:, 1] > 0.5).astype(int)
    cell_ids = (slot[:, None] * 3 + np.arange(3)) * 2 + (x > thresholds[slot])
    np.testing.assert_array_equal(actual[:2], np.unique(cell_ids, return_counts=True))
    assert column_major_flags == [True]


@pytest.mark.parametrize("weight", [np.ones(1), np.linspace(0, 3, 500)])
def test_only_rows_in_frontier_nodes_are_resampled(monkeypatch, weight):
    rng = np.random.default_rng(4)
    row_counts = []
    original_resample = draws.resample
    x = rng.integers(0, 100, (500, 3), np.uint8)
    y = rng.normal(size=500)
    stump = Tree.of_leaves([0.0]).split([0], [1], [19], [1.0], np.zeros(2), 1)
    frontier = Frontier([TreeSpec(0, (0,), 5, resample=True)], [stump], [[1]])
    expected = original_resample(draws.hash_rows(x, y), (0,), weight) * (x[:, 1] <= 19)

    def spy_resample(keys, *args):
        row_counts.append(len(keys))
        return original_resample(keys, *args)

    monkeypatch.setattr(draws, "resample", spy_resample)
    [routed] = frontier.route(blocks.Block(0, 0, np.asfortranarray(x), y, weight))
    assert routed.y.tolist() == y[expected > 0].tolist()
    assert routed.weight.tolist() == expected[expected > 0].tolist()
    assert row_counts == [np.sum(x[:, 1] <= 19)]


def test_random_threshold_histograms_use_contiguous_rows_per_node(monkeypatch):
    rng = np.random.default_rng(5)
    run_counts = []
    original_histogram = splits.histogram
    x, thresholds = (
        np.float32(rng.uniform(size=(n_rows, 3))) for n_rows in (40_000, 2)
    )
    stump = Tree.of_leaves([0.0]).split([0], [1], [0.5], [1.0], np.zeros(2), 1)
    spec = TreeSpec(0, (0,), 5, resample=True, random_cuts=True)
    y = rng.normal(size=len(x))

    def spy_histogram(slot, *args):
        run_counts.append(1 + np.count_nonzero(np.diff(slot)))
        return original_histogram(slot, *args)

    monkeypatch.setattr(splits, "histogram", spy_histogram)
    block = blocks.Block(0, 0, np.asfortranarray(x), y)
    [actual] = trunks._histograms(
        Frontier([spec], [stump], [[1, 2]]), thresholds, block
    )
    slot = 1 * (x[:, 1] > 0.5)
    weight = draws.resample(draws.hash_rows(x, y), (0,), np.ones(1))
    cell_ids = ((slot[:, None] * 3 + np.arange(3)) * 2 + (x > thresholds[slot])).ravel()
    np.testing.assert_allclose(
        actual, SparseHistogram.of(cell_ids, weight.repeat(3), (weight * y).repeat(3))
    )
    assert run_counts == [2]


@pytest.mark.parametrize("arrange", [np.sort, np.copy])
def test_feature_ranges_handle_sorted_and_unsorted_rows(arrange):
    rng = np.random.default_rng(6)
    slot = arrange(rng.choice([0, 2], 300))
    x = np.float32(rng.normal(size=(300, 3)))
    low, high = splits.feature_ranges(slot, x, 3)
    for i in range(3):
        assert low[i].tolist() == x[slot == i].min(axis=0, initial=np.inf).tolist()
        assert high[i].tolist() == x[slot == i].max(axis=0, initial=-np.inf).tolist()


@pytest.mark.parametrize("datasets", [set(), {1}, range(2, 4)])
def test_pass_reads_only_blocks_of_requested_datasets(spark, monkeypatch, datasets):
    df = to_dataframe(spark, *by_hand.sample(200))
    original_from_rows = blocks.from_rows
    training_blocks, _ = training_data.prepare_blocks(
        [df] * 2, FEATURES, "y", False, [df] * 2
    )
    rows_read = spark.sparkContext.accumulator(0)

    def spy_from_rows(*args):
        for block in original_from_rows(*args):
            rows_read.add(len(block.y))
            yield block

    monkeypatch.setattr(blocks, "from_rows", spy_from_rows)
    with training_blocks:
        rows = training_blocks.map(
            blocks.as_row, blocks.BLOCK_SCHEMA, datasets
        ).collect()
    assert {row.dataset for row in rows} == set(datasets)
    assert rows_read.value == 200 * len(datasets)
