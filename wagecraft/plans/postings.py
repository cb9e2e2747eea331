"""Base tables shared by most queries and jobs: clean rows, their splits and their features.

The *training table* target-encodes every feature and adds the salary statistics of the row's
combination of categorical values. The *study table* leaves numeric features unencoded and groups by
the encoded categorical features.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from wagecraft.layout import Layout
from wagecraft.operators import cleaning, splits
from wagecraft.operators.distribution import Distribution
from wagecraft.operators.features import (
    FILLED,
    FeatureBuilder,
    FeatureModel,
    FillStrategy,
)
from wagecraft.operators.ordering import POSITION, number_rows
from wagecraft.runtime import materialize, union
from wagecraft.sources.tables import Inputs


def _distinct_training_rows(inputs: Inputs) -> DataFrame:
    layout = inputs.layout
    return cleaning.join_distinct(inputs.train, inputs.labels, layout.id, layout.order)


def clean_training(inputs: Inputs) -> DataFrame:
    """Join postings to salaries by id and drop duplicate, incomplete and invalid rows."""
    return cleaning.filter_usable_rows(
        _distinct_training_rows(inputs), inputs.layout.training_rules
    )


def clean_postings(postings_df: DataFrame, layout: Layout) -> DataFrame:
    """Drop duplicate, incomplete and invalid rows from unlabelled postings."""
    return cleaning.filter_usable_rows(
        cleaning.drop_duplicates(postings_df, layout.order), layout.feature_rules
    )


def clean_and_audit_training(inputs: Inputs) -> tuple[DataFrame, DataFrame]:
    """Return the materialized clean training rows and the rows removed per cleaning step."""
    return clean_and_audit(
        _distinct_training_rows(inputs), inputs.layout.training_rules
    )


def clean_and_audit_test(inputs: Inputs) -> tuple[DataFrame, DataFrame]:
    """Return the materialized clean test postings and the rows removed per cleaning step."""
    deduplicated_df = cleaning.drop_duplicates(inputs.test, inputs.layout.order)
    return clean_and_audit(deduplicated_df, inputs.layout.feature_rules)


def clean_and_audit(
    deduplicated_df: DataFrame, rules: tuple
) -> tuple[DataFrame, DataFrame]:
    materialized_df = materialize(deduplicated_df)
    clean_df = cleaning.filter_usable_rows(materialized_df, rules)
    data_column_count = lit(len(clean_df.columns) - 1)
    return clean_df, cleaning.audit_cleaning(materialized_df, rules).withColumn(
        "columns", data_column_count
    )


def labelled_union(label: str, /, **parts: DataFrame) -> DataFrame:
    """Union ``parts``, prepending a column named ``label`` that holds each part's name."""
    return union(df.select(lit(name).alias(label), "*") for name, df in parts.items())


def with_splits(clean_df: DataFrame, layout: Layout) -> DataFrame:
    """Materialize the rows and add their position in file order, fold and ``held_out`` flag."""
    numbered_df, row_count = number_rows(clean_df, [layout.order, layout.target])
    return numbered_df.withColumns(
        {
            splits.FOLD: splits.contiguous_fold(col(POSITION), row_count, layout.folds),
            splits.HELD_OUT: splits.is_in_tail(col(POSITION), row_count),
        }
    )


def baseline_errors(clean_df: DataFrame, layout: Layout) -> DataFrame:
    """Return ``(n, mse, mae)`` for predicting each target as the mean of its baseline category."""
    group_keys = [layout.baseline_key] if layout.baseline_key else []
    return Distribution(clean_df, layout.target, group_keys).errors_around_means()


def study_feature_builder(
    layout: Layout, fill: FillStrategy = "batch"
) -> FeatureBuilder:
    """Return a builder that leaves numeric features unencoded and groups by encoded categories."""
    return FeatureBuilder(
        layout, encode_numbers=False, group_on_encoded=True, fill=fill
    )


@dataclass(frozen=True)
class TrainingData:
    """Materialized ``clean`` rows and the features that ``builder`` fits on them."""

    clean: DataFrame
    builder: FeatureBuilder

    @classmethod
    def of(
        cls, inputs: Inputs, study: bool = False, split: bool = False
    ) -> TrainingData:
        """Build training data from the input tables.

        With ``study``, use the study features; with ``split``, add the fold and holdout columns.
        """
        layout = inputs.layout
        clean_df = clean_training(inputs)
        materialized_df = (
            with_splits(clean_df, layout) if split else materialize(clean_df)
        )
        return cls(
            materialized_df,
            study_feature_builder(layout) if study else FeatureBuilder(layout),
        )

    @property
    def layout(self) -> Layout:
        return self.builder.layout

    @property
    def columns(self) -> tuple[str, ...]:
        return self.builder.columns

    @property
    def task(self) -> tuple[tuple[str, ...], str]:
        """The feature and target column names, in the order a regressor expects."""
        return self.columns, self.layout.target

    @cached_property
    def features(self) -> FeatureModel:
        return self.builder.fit(self.clean)

    @cached_property
    def rows(self) -> DataFrame:
        """The order, id, feature and target columns, followed by any split columns."""
        layout = self.layout
        split_columns = [
            name
            for name in (splits.FOLD, splits.HELD_OUT)
            if name in self.clean.columns
        ]
        features_df = self.features.look_up(self.clean)
        return features_df.select(
            layout.order, layout.id, *self.columns, layout.target, *split_columns
        )

    @cached_property
    def table(self) -> DataFrame:
        """The ``rows``, materialized for model training."""
        return materialize(self.rows)

    def scoring_rows(self, postings_df: DataFrame) -> DataFrame:
        """Return the order, id, feature and ``filled`` columns for the postings to be scored."""
        layout = self.layout
        features_df = self.features.transform(postings_df)
        return features_df.select(layout.order, layout.id, *self.columns, FILLED)
