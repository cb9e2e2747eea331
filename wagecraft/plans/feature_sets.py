"""Compare feature sets by cross-validation, without target leakage."""

from __future__ import annotations

from dataclasses import replace
from itertools import product
from statistics import fmean

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, avg, col, count, lit, to_json

from wagecraft.layout import POSTINGS
from wagecraft.models.linear import LinearRegressor
from wagecraft.models.selection import fold_sizes
from wagecraft.operators.distribution import Distribution
from wagecraft.operators.features import STATISTICS, FeatureBuilder
from wagecraft.operators.moments import compute_moments_by_group
from wagecraft.operators.splits import FOLD
from wagecraft.plans.postings import TrainingData
from wagecraft.runtime import (
    map_concurrently,
    create_local_dataframe,
    materialize,
    scratch_scope,
)
from wagecraft.sources.output import log_report
from wagecraft.sources.tables import Inputs

SALARY = POSTINGS.target
_PAIR = "major_and_industry"

_BASE_BUILDER = FeatureBuilder(replace(POSTINGS, groups=()), encode_numbers=False)

# Builds the union of all feature sets, so that they can share a single pass over each fold.
_EXTENDED_BUILDER = FeatureBuilder(
    replace(
        POSTINGS, categories=(*POSTINGS.categories, _PAIR), groups=POSTINGS.groupings
    ),
    encode_numbers=False,
)


def _columns_excluding(*excluded: str) -> list[str]:
    return [
        name
        for name in _BASE_BUILDER.columns
        if name.removesuffix("_enc") not in excluded
    ]


_FEATURE_SETS = {
    "encoded": _columns_excluding(),
    "merged": [*_columns_excluding("major", "industry"), f"{_PAIR}_enc"],
    "no_company": _columns_excluding("company_id"),
    "statistics": [*_columns_excluding(), *STATISTICS],
}


def compare_feature_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the per-fold MSE of linear regression for five feature engineering variants.

    ``encoded`` target-encodes the categorical features and leaves the numeric ones unchanged. Each
    other variant changes one thing: ``merged`` combines major and industry, ``no_company`` drops
    the company, ``statistics`` adds group statistics, and ``no_outliers`` drops training rows above
    the upper fence. Everything is fitted on the training folds only, and every row of the
    validation fold is scored.
    """

    def evaluate_fold(task: tuple[int, bool]) -> list[tuple]:
        fold, drop_outliers = task
        train_df = clean_df.where(col(FOLD) != fold)
        validation_df = clean_df.where(col(FOLD) == fold)
        if not drop_outliers:
            return _evaluate_feature_sets(
                TrainingData(train_df, _EXTENDED_BUILDER),
                _FEATURE_SETS,
                validation_df,
                fold,
            )
        upper_fence = Distribution(train_df, SALARY).quartiles().first().upper_fence
        trimmed_data = TrainingData(
            train_df.where(col(SALARY) <= upper_fence), _BASE_BUILDER
        )
        return _evaluate_feature_sets(
            trimmed_data, {"no_outliers": _columns_excluding()}, validation_df, fold
        )

    with scratch_scope(spark):
        split_df = TrainingData.of(Inputs.in_folder(spark, data_dir), split=True).clean
        split_df = split_df.select(*POSTINGS.features, SALARY, FOLD)
        clean_df = materialize(
            split_df.withColumn(_PAIR, to_json(array("major", "industry")))
        )
        tasks = product(fold_sizes(clean_df, POSTINGS.folds), (False, True))
        results = [
            row
            for task_rows in map_concurrently(spark, evaluate_fold, tasks)
            for row in task_rows
        ]

    fold_mses = [(name, mse) for name, *_, mse in results if mse is not None]
    mean_mses = {
        name: fmean(mse for set_name, mse in fold_mses if set_name == name)
        for name, _ in fold_mses
    }
    best = sorted(mean_mses.items(), key=lambda entry: entry[1])[:1]
    log_report(
        "best feature set",
        create_local_dataframe(spark, best, "feature_set string, mean_mse double"),
    )
    schema = "feature_set string, fold int, n_fitted bigint, n bigint, mse double, mean_mse double"
    return create_local_dataframe(
        spark, [(*row, mean_mses.get(row[0])) for row in results], schema
    )


def _evaluate_feature_sets(
    data: TrainingData,
    feature_sets: dict[str, list[str]],
    validation_df: DataFrame,
    fold: int,
) -> list:
    """Fit a linear model per feature set on ``data`` and evaluate it on ``validation_df``.

    Returns one ``(feature_set, fold, n_fitted, n, mse)`` tuple per feature set.
    """
    columns = [*data.columns, SALARY]
    (moments,) = compute_moments_by_group(
        data.features.look_up(data.clean), columns, lit(fold)
    ).values()
    mse_exprs = []
    for features in feature_sets.values():
        subset_moments = moments.of_columns(
            [columns.index(name) for name in (*features, SALARY)]
        )
        model = LinearRegressor(features, SALARY).solve(subset_moments)
        mse_exprs.append(avg((model.formula() - col(SALARY)) ** 2))
    n, *mses = (
        data.features.transform(validation_df).agg(count("*"), *mse_exprs).first()
    )
    return [
        (name, fold, moments.n, n, mse)
        for name, mse in zip(feature_sets, mses, strict=True)
    ]
