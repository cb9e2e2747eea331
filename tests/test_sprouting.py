"""Tests that fitted subtrees do not depend on batching or on the split search algorithm."""

from __future__ import annotations

import numpy as np
import pytest

from tests import by_hand
from tests.memory import measure_peak_memory
from wagecraft.models.trees import draws, splits, sprouting
from wagecraft.models.trees.frontier import TreeSpec
from wagecraft.models.trees.sprouting import PendingSubtree, fit_subtrees

SPECS = [
    TreeSpec(0, (0,), max_depth=5),
    TreeSpec(0, (0,), max_depth=30),
    TreeSpec(0, (0,), max_depth=12, huber_cut=1.5),
    TreeSpec(0, (0,), max_depth=15, max_features=2),
    TreeSpec(0, (0,), max_depth=30, random_cuts=True),
]


def features(rng: np.random.Generator, n_rows: int, spec: TreeSpec) -> np.ndarray:
    columns = [rng.integers(0, n_bins, n_rows) for n_bins in (1, 2, 7, 100, 256)]
    return np.stack(columns, axis=1).astype(
        np.float32 if spec.random_cuts else np.uint8
    )


@pytest.fixture(scope="module")
def buds() -> list[PendingSubtree]:
    """Return pending subtrees of 1 to 15,000 rows, including constant, tiny and huge targets."""
    rng = np.random.default_rng(7)
    pending_subtrees = []
    for spec in SPECS:
        for n_rows, scale in [
            (1, 1),
            (2, 1),
            (400, 0),
            (900, 1e9),
            (3000, 1e-9),
            (15_000, 1),
        ]:
            x = features(rng, n_rows, spec)
            y = scale * rng.normal(size=n_rows)
            pending_subtrees.append(
                PendingSubtree(
                    spec,
                    np.uint64(len(pending_subtrees)),
                    y.mean(),
                    1 + len(pending_subtrees) % 3,
                    x,
                    y,
                )
            )
    return pending_subtrees


def predict_with_subtrees(
    pending_subtrees: list[PendingSubtree], fitted_subtrees: list
) -> np.ndarray:
    rng = np.random.default_rng(8)
    pairs = zip(pending_subtrees, fitted_subtrees, strict=True)
    return np.array(
        [
            tree.predict(features(rng, 2000, pending.spec))
            for pending, (tree, _) in pairs
        ]
    )


def test_batched_fit_matches_individual_fits(buds: list[PendingSubtree]) -> None:
    individual_fits = [fit_subtrees([pending])[0] for pending in buds]
    np.testing.assert_array_equal(
        predict_with_subtrees(buds, fit_subtrees(buds)),
        predict_with_subtrees(buds, individual_fits),
    )


@pytest.mark.parametrize("sorted_rows", [16, splits.MAX_SORTED_ROWS])
def test_histogram_and_sort_based_split_searches_agree(
    buds: list[PendingSubtree], sorted_rows: int, monkeypatch: pytest.MonkeyPatch
) -> None:
    expected = predict_with_subtrees(buds, fit_subtrees(buds))
    monkeypatch.setattr(sprouting, "SORTED_ROWS", sorted_rows)
    np.testing.assert_allclose(
        predict_with_subtrees(buds, fit_subtrees(buds)), expected, rtol=1e-9
    )


def test_returned_leaf_ids_match_tree_traversal(buds: list[PendingSubtree]) -> None:
    for pending, (subtree, leaf_ids) in zip(buds, fit_subtrees(buds), strict=True):
        np.testing.assert_array_equal(subtree.descend(pending.x), leaf_ids)
        assert subtree.depth[0] == pending.depth
        assert subtree.depth.max() <= pending.spec.max_depth


def test_large_node_histogram_does_not_copy_targets_per_feature() -> None:
    rng = np.random.default_rng(9)
    thresholds = splits.Thresholds.of([256] * 14)
    x = rng.integers(0, 256, (100_000, 14), np.uint8)
    y = rng.normal(size=100_000)
    left_stats, peak_bytes = measure_peak_memory(
        splits.left_sides, x, y, np.array([1, len(y) - 1]), thresholds
    )
    expected = splits.node_histogram(x[1:], y[1:]).cumsum(axis=2).reshape(2, -1)
    np.testing.assert_allclose(left_stats[:, 1], expected, atol=1e-8)
    assert peak_bytes < 4 * y.nbytes


def test_splits_node_when_only_interior_rows_differ() -> None:
    x = np.uint8([[0], [1], [0]])
    y = np.array([5.0, 8.0, 5.0])
    [(subtree, leaf_ids)] = fit_subtrees(
        [PendingSubtree(SPECS[0], np.uint64(0), y.mean(), 0, x, y)]
    )
    assert subtree.value[leaf_ids].tolist() == y.tolist()


def test_sort_based_search_batches_only_small_nodes_with_little_padding(
    monkeypatch: pytest.MonkeyPatch,
) -> None:
    rng = np.random.default_rng(10)
    batches = []
    original_search = splits.from_sorted_rows

    def spy_search(batch, *args):
        batches.append(batch)
        return original_search(batch, *args)

    monkeypatch.setattr(splits, "from_sorted_rows", spy_search)
    x = features(rng, 40_000, SPECS[1])
    y = rng.normal(size=40_000)
    fit_subtrees([PendingSubtree(SPECS[1], np.uint64(0), 0.0, 0, x, y + x.sum(axis=1))])
    assert max(len(batch.y) for batch in batches) <= sprouting.SORTED_ROWS
    assert sum(batch.weight.sum() for batch in batches) > 0.7 * sum(
        batch.y.size for batch in batches
    )


def test_padding_is_not_counted_in_last_bin() -> None:
    rng = np.random.default_rng(11)
    x = np.uint8(rng.integers(250, 256, (90, 3)))
    y = rng.normal(size=90)
    [(subtree, leaf_ids)] = fit_subtrees(
        [PendingSubtree(SPECS[0], np.uint64(0), y.mean(), 0, x, y)]
    )
    assert subtree.value[leaf_ids] == pytest.approx(by_hand.tree(x.astype(float), y, 5))


@pytest.mark.parametrize("spec", [spec for spec in SPECS if spec.huber_cut is None])
def test_frequency_weights_are_equivalent_to_repeated_rows(spec: TreeSpec) -> None:
    rng = np.random.default_rng(12)
    x = features(rng, 4_000, spec)
    y = rng.integers(0, 50, 4_000).astype(float)
    counts = np.int32(1 + rng.poisson(0.6, 4_000) + 3_000 * (np.arange(4_000) < 2))
    weighted = PendingSubtree(spec, np.uint64(1), 0.0, 1, x, y, counts)
    repeated = PendingSubtree(
        spec, np.uint64(1), 0.0, 1, x.repeat(counts, axis=0), y.repeat(counts)
    )
    (weighted_tree, leaf_ids), (repeated_tree, _) = fit_subtrees([weighted, repeated])
    test_x = features(rng, 2_000, spec)
    depths = [3, 8, 30]
    predictions = [
        tree.value[tree.descents(test_x, depths)]
        for tree in (weighted_tree, repeated_tree)
    ]
    np.testing.assert_array_equal(*predictions)
    np.testing.assert_allclose(
        weighted_tree.gains(5), repeated_tree.gains(5), rtol=1e-6
    )
    assert len(leaf_ids) == len(y)


@pytest.mark.parametrize("n_candidates", [2, 5])
@pytest.mark.parametrize("sizes", [[2] * 9, [7, 5, 3, 2], [160, 130, 4]])
def test_batched_search_selects_best_random_split_per_node(
    sizes: list, n_candidates: int
) -> None:
    rng = np.random.default_rng(13)
    offsets = np.arange(sizes[0])[:, None]
    x = features(rng, sum(sizes), SPECS[-1])
    y = rng.normal(size=sum(sizes))
    starts = np.cumsum(sizes) - sizes
    keys = np.arange(len(sizes), dtype=np.uint64)
    row_indices = starts + np.minimum(offsets, np.subtract(sizes, 1))
    batch = splits.PaddedNodeBatch(
        x[row_indices], y[row_indices], 1.0 * (offsets < sizes)
    )
    best_splits = splits.from_random_cuts(batch, keys, n_candidates)
    gains = np.zeros(len(sizes))
    gains[best_splits.slot] = best_splits.gain
    for slot, node_rows in enumerate(np.split(np.arange(len(y)), starts[1:])):
        [thresholds] = draws.draw_thresholds(
            keys[[slot]], x[node_rows].min(axis=0)[None], x[node_rows].max(axis=0)[None]
        )
        candidates = draws.draw_feature_priorities(keys, 5)[slot].argsort()[
            :n_candidates
        ]
        errors = [
            sum(
                y[child_rows].var() * len(child_rows)
                for child_rows in (node_rows[is_left], node_rows[~is_left])
                if len(child_rows)
            )
            for is_left in (x[node_rows] <= thresholds).T[candidates]
        ]
        assert gains[slot] == pytest.approx(
            y[node_rows].var() * len(node_rows) - min(errors)
        )
