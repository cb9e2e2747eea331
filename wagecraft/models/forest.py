"""Decision trees, random forests (Breiman, 2001) and extra trees (Geurts et al., 2006)."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import ClassVar

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from wagecraft.models.base import Trial, TrialResult, Predictor, Regressor
from wagecraft.models.trees import training_data
from wagecraft.models.trees.branches import grow_subtrees, grow_trees
from wagecraft.models.trees.ensemble import TreeEnsemble, normalize_importances
from wagecraft.models.trees.frontier import TreeSpec
from wagecraft.models.trees.stored import StoredForest, TreeTable, top_trees_to_df
from wagecraft.models.trees.tree import MAX_DEPTH, NODE_BYTES, Tree
from wagecraft.models.trees.trials import Family, try_forests
from wagecraft.models.trees.trunks import (
    MAX_SUBTREE_ROWS,
    grow_top_trees,
    max_top_tree_nodes,
)
from wagecraft.runtime import LARGE_ROW_PARQUET_OPTIONS, ScratchTable, union

# Collect a forest to the driver if its depth bounds it to this size, so prediction needs no shuffle.
FETCH_BYTES_CONF = "spark.wagecraft.forestFetchBytes"
DEFAULT_FETCH_BYTES = 320 * 2**20

# Top trees are sent to every task, so trees grow in batches (waves) with this cap on top-tree nodes.
MAX_WAVE_NODES = 2**24

# Each tree shuffles the rows once. A wave has as many trees as fit this budget, and at least one.
SHUFFLE_BYTES_CONF = "spark.wagecraft.forestShuffleBytes"
SHUFFLE_BYTES_PER_CORE = 2**30
_TARGET_AND_WEIGHT_BYTES = 12


@dataclass(eq=False)
class RandomForest(Regressor):
    """Regressor that averages ``n_trees`` trees, each trained on its own bootstrap sample.

    Each split considers ``max_features`` randomly chosen features, or all features if it is None.
    """

    n_trees: int = 100
    max_depth: int = MAX_DEPTH
    max_features: int | None = None
    bootstrap: bool = True
    seed: int = 0
    branch_rows: int = MAX_SUBTREE_ROWS

    random_cuts: ClassVar[bool] = False

    def __post_init__(self) -> None:
        super().__post_init__()
        if self.n_trees < 1 or not 0 <= self.max_depth <= MAX_DEPTH:
            raise ValueError(
                f"A forest needs a tree or more, of depth 0 to {MAX_DEPTH}"
            )

    @classmethod
    def fit_together(
        cls, fits: Sequence[tuple[RandomForest, DataFrame]]
    ) -> list[Predictor]:
        shared_forest = _SharedForest([Trial(*fit) for fit in fits])
        with shared_forest.blocks:
            all_trees = shared_forest.grow()

        def build_model(forest: RandomForest, dataset: int) -> Predictor:
            profile = shared_forest.profiles[dataset]
            start = shared_forest.first_tree(dataset)
            common_args = (forest.features, profile.edges)
            n_trees = forest.n_trees
            depth = forest.max_depth
            if isinstance(all_trees, TreeTable):
                return StoredForest(
                    *common_args, all_trees, start, n_trees, depth, profile.target_range
                )
            trees = all_trees[start : start + n_trees]
            return TreeEnsemble(
                *common_args, trees, "mean", [1.0] * n_trees, max_depth=depth
            )

        return [
            build_model(fit[0], dataset)
            for fit, dataset in zip(fits, shared_forest.datasets, strict=True)
        ]

    @classmethod
    def try_together(cls, trials: Sequence[Trial]) -> list[TrialResult]:
        """Run the trials, retaining a fitted forest only for those that need a model."""
        needs_model = [
            trial.test is None and not trial.only_explains for trial in trials
        ]
        fits = [
            trial[:2]
            for trial, needed in zip(trials, needs_model, strict=True)
            if needed
        ]
        metric_trials = [
            trial
            for trial, needed in zip(trials, needs_model, strict=True)
            if not needed
        ]
        models = iter(cls.fit_together(fits) if fits else ())
        metric_results = iter(_run_trials(metric_trials) if metric_trials else ())
        return [
            TrialResult(model=next(models)) if needed else next(metric_results)
            for needed in needs_model
        ]


@dataclass(eq=False)
class ExtraTrees(RandomForest):
    """Extremely randomized trees: trained on all rows, trying one uniform threshold per feature."""

    bootstrap: bool = False

    random_cuts: ClassVar[bool] = True


@dataclass(eq=False)
class DecisionTree(RandomForest):
    """A single unpruned tree trained on all rows, with a minimum leaf size of one row."""

    n_trees: int = 1
    bootstrap: bool = False


class _SharedForest:
    """Grows trees for multiple trials. Forests that differ only in size or depth share trees."""

    def __init__(self, trials: Sequence[Trial]) -> None:
        keys = [
            (
                id(train_df),
                id(test_df),
                forest.max_features,
                forest.bootstrap,
                forest.seed,
            )
            for forest, train_df, test_df, _ in trials
        ]
        trials_by_key: dict[tuple, list[Trial]] = {}
        for key, trial in zip(keys, trials, strict=True):
            trials_by_key.setdefault(key, []).append(trial)
        self.datasets = [list(trials_by_key).index(key) for key in keys]
        forests, train_dfs, test_dfs, _ = zip(
            *(group[0] for group in trials_by_key.values()), strict=True
        )
        self.families = [
            Family(
                sorted({trial.estimator.n_trees for trial in group}),
                sorted({trial.estimator.max_depth for trial in group}),
                is_tested=group[0].test is not None,
            )
            for group in trials_by_key.values()
        ]
        first_forest = forests[0]
        max_trees = max(family.sizes[-1] for family in self.families)
        self.blocks, self.profiles = training_data.prepare_blocks(
            train_dfs,
            first_forest.features,
            first_forest.target,
            not first_forest.random_cuts,
            test_dfs,
            max_trees,
        )
        self.branch_rows = min(trial.estimator.branch_rows for trial in trials)
        self._specs = [
            TreeSpec(
                dataset,
                seed=(forest.seed, tree_index),
                max_depth=self.families[dataset].depths[-1],
                fallback=self.profiles[dataset].mean,
                max_features=forest.max_features,
                resample=forest.bootstrap,
                random_cuts=forest.random_cuts,
            )
            for dataset, forest in enumerate(forests)
            for tree_index in range(self.families[dataset].sizes[-1])
        ]
        self._depth = max(spec.max_depth for spec in self._specs)

    def first_tree(self, dataset: int) -> int:
        return sum(family.sizes[-1] for family in self.families[:dataset])

    def waves(self) -> list[list[TreeSpec]]:
        """Split the tree specs into batches that fit the top-tree node limit and shuffle budget."""
        spark = self.blocks.spark
        max_rows = max(profile.rows for profile in self.profiles)
        default_shuffle_bytes = (
            SHUFFLE_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
        )
        bytes_per_tree = max_rows * (
            self.blocks.row_type.itemsize + _TARGET_AND_WEIGHT_BYTES
        )
        limit_by_bytes = (
            int(spark.conf.get(SHUFFLE_BYTES_CONF, str(default_shuffle_bytes)))
            // bytes_per_tree
        )
        limit_by_nodes = MAX_WAVE_NODES // max_top_tree_nodes(
            max_rows, self._depth, self.branch_rows
        )
        wave_size = max(1, min(limit_by_bytes, limit_by_nodes))
        return [
            self._specs[start : start + wave_size]
            for start in range(0, len(self._specs), wave_size)
        ]

    def grow(self) -> list[Tree] | TreeTable:
        """Grow all trees, returning them in memory if they are shallow and as a table otherwise."""
        blocks, waves = self.blocks, self.waves()
        max_fetch_bytes = int(
            blocks.spark.conf.get(FETCH_BYTES_CONF, str(DEFAULT_FETCH_BYTES))
        )
        if len(self._specs) * 2 ** (self._depth + 1) * NODE_BYTES <= max_fetch_bytes:
            return [
                tree
                for wave in waves
                for tree in grow_trees(blocks, wave, self.branch_rows)
            ]
        wave_dfs, wave_size = [], len(waves[0])
        for wave in waves:
            top_trees = grow_top_trees(blocks, wave, self.branch_rows)
            top_trees_df = top_trees_to_df(blocks.spark, top_trees.trees)
            trees_df = grow_subtrees(blocks, wave, top_trees).unionByName(top_trees_df)
            reindexed_df = trees_df.withColumn(
                "tree", col("tree") + len(wave_dfs) * wave_size
            )
            wave_dfs.append(ScratchTable(reindexed_df, LARGE_ROW_PARQUET_OPTIONS).rows)
        return TreeTable(union(wave_dfs), len(self._specs), wave_size)


def _run_trials(trials: Sequence[Trial]) -> list[TrialResult]:
    """Return the MSE for trials that have a test set, and feature importances for the rest."""
    shared_forest = _SharedForest(trials)
    with shared_forest.blocks:
        metrics = try_forests(
            shared_forest.blocks,
            shared_forest.families,
            shared_forest.waves(),
            shared_forest.branch_rows,
        )

    def build_result(forest: RandomForest, dataset: int) -> TrialResult:
        if dataset not in metrics:
            return TrialResult()
        sizes, depths, has_test_set = shared_forest.families[dataset]
        metric = metrics[dataset][
            sizes.index(forest.n_trees), depths.index(forest.max_depth)
        ]
        if has_test_set:
            return TrialResult(float(metric))
        return TrialResult(importances=normalize_importances(forest.features, metric))

    return [
        build_result(trial.estimator, dataset)
        for trial, dataset in zip(trials, shared_forest.datasets, strict=True)
    ]
