"""Feature engineering: target mean encodings and per-group target statistics."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col

from wagecraft.functions.numbers import any_null, weighted_mean
from wagecraft.layout import Layout
from wagecraft.operators.cleaning import column_means, fill_nulls
from wagecraft.operators.distribution import Distribution
from wagecraft.operators.encoders import Encoding, TargetMeanEncoder
from wagecraft.operators.joins import (
    join_lookup_by_frequency,
    join_lookup,
    materialize_lookup,
)
from wagecraft.runtime import (
    map_concurrently,
    materialize_with_metrics,
    compute_aggregates,
    run_concurrently,
)
from wagecraft.stages import DataclassModel, DataclassEstimator

FILLED = "filled"

_STATISTIC_SOURCES = {
    "mean": "mean",
    "min": "min",
    "q1": "q1",
    "median": "median",
    "q3": "q3",
    "upper": "upper_fence",
    "max": "max",
}


def statistic_names(prefix: str) -> tuple[str, ...]:
    return tuple(f"{prefix}_{name}" for name in _STATISTIC_SOURCES)


STATISTICS = statistic_names("group")

# Source of the mean used to impute a missing feature.
FillStrategy = Literal["batch", "training", "batch_or_training"]


def build_statistics_table(
    distribution: Distribution, keys: Sequence[str]
) -> DataFrame:
    """Return one row per group, with its row count ``n`` and the seven ``STATISTICS``."""
    column_pairs = zip(STATISTICS, _STATISTIC_SOURCES.values(), strict=True)
    statistic_cols = [
        col(source).cast("double").alias(alias) for alias, source in column_pairs
    ]
    return distribution.quartiles().select(*keys, "n", *statistic_cols)


def fill_from_batch(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Impute ``columns`` with their means over ``df``, evaluating ``df`` only once."""
    return fill_nulls(
        *materialize_with_metrics(df, {name: avg(name) for name in columns})
    )


@dataclass(eq=False)
class GroupStatisticsModel(DataclassModel):
    """Adds the statistics of each row's group under ``prefix``, or nulls for an unseen group."""

    keys: Sequence[str]
    table: DataFrame
    size: int
    prefix: str = "group"

    def training_means(self) -> dict[str, float | None]:
        """Return the mean of each statistic over the training rows."""
        mean_exprs = {
            alias: weighted_mean(col(source), col("n"))
            for source, alias in self._names.items()
        }
        return compute_aggregates(self.table, mean_exprs)

    def attach(self, df: DataFrame, probe: DataFrame) -> DataFrame:
        """Join the statistics to ``df``, detecting hot keys in ``probe``."""
        lookup_df = self.table.withColumnsRenamed(self._names)
        if "n" in lookup_df.columns:
            joined_df = join_lookup_by_frequency(
                df, lookup_df, self.size, self.keys, "n", probe
            )
        else:
            joined_df = join_lookup(df, lookup_df, self.size, self.keys, probe=probe)
        return joined_df.select(*df.columns, *self._names.values())

    @property
    def _names(self) -> dict[str, str]:
        return dict(zip(STATISTICS, statistic_names(self.prefix), strict=True))

    def _transform(self, df: DataFrame) -> DataFrame:
        return self.attach(df, df)


@dataclass(eq=False)
class GroupStatistics(DataclassEstimator):
    """Computes the mean, min, max, exact quartiles and upper fence of ``target`` per group."""

    keys: Sequence[str]
    target: str
    prefix: str = "group"

    def _fit(self, df: DataFrame) -> GroupStatisticsModel:
        stats_df = build_statistics_table(
            Distribution(df, self.target, self.keys), self.keys
        )
        return GroupStatisticsModel(
            self.keys, *materialize_lookup(stats_df), self.prefix
        )


@dataclass(eq=False)
class FeatureModel(DataclassModel):
    """Adds the feature ``columns`` and a ``filled`` flag for rows where any needed imputation.

    A lookup too large to broadcast scans the input several times, so pass a materialized DataFrame.
    """

    encoding: Encoding
    statistics: Sequence[GroupStatisticsModel]
    columns: Sequence[str]
    training_means: dict[str, float | None]
    fill: FillStrategy

    def look_up(self, df: DataFrame, probe: DataFrame | None = None) -> DataFrame:
        """Join the features, leaving nulls for unseen values. This suffices for training data.

        Hot keys are detected in ``probe`` if given, otherwise in ``df``.
        """
        probe = df if probe is None else probe
        if any(
            set(stats_model.keys) & set(self.encoding.columns)
            for stats_model in self.statistics
        ):
            encoded_df = self.encoding.attach(df, probe)
            return self._with_statistics(
                encoded_df,
                encoded_df if probe is df else self.encoding.transform(probe),
            )
        # Join the largest lookups first, so that any shuffle happens while the rows are narrow.
        return self.encoding.attach(self._with_statistics(df, probe), probe)

    def _with_statistics(self, df: DataFrame, probe: DataFrame) -> DataFrame:
        for stats_model in self.statistics:
            df = stats_model.attach(df, probe)
        return df

    def transform_stream(
        self, stream_df: DataFrame, received_df: DataFrame
    ) -> DataFrame:
        """Add imputed features to a stream, detecting hot keys in the rows received so far."""
        if self.fill != "training":
            raise ValueError("A stream can only be filled from the training rows")
        features_df = self.look_up(stream_df, received_df).withColumn(
            FILLED, any_null(self.columns)
        )
        return fill_nulls(features_df, self.training_means)

    def _transform(self, df: DataFrame) -> DataFrame:
        features_df = self.look_up(df).withColumn(FILLED, any_null(self.columns))
        if self.fill != "training":
            features_df = fill_from_batch(features_df, self.columns)
        return (
            features_df
            if self.fill == "batch"
            else fill_nulls(features_df, self.training_means)
        )


@dataclass(eq=False)
class FeatureBuilder(DataclassEstimator):
    """Fits a target mean encoding per feature and statistics per combination of categories.

    If ``encode_numbers`` is false, numeric features pass through unchanged. If
    ``group_on_encoded`` is true, category values with equal target means are grouped together.

    Values and groups unseen in training are imputed with the feature's mean. ``fill`` selects its
    source: the ``batch`` being transformed, the ``training`` data, or ``batch_or_training``, which
    falls back to the training mean if the feature is null for the whole batch. Only ``training``
    keeps rows independent of each other, which streaming requires.

    The input is scanned several times, so pass a materialized DataFrame.
    """

    layout: Layout
    encode_numbers: bool = True
    group_on_encoded: bool = False
    fill: FillStrategy = "batch"

    @property
    def columns(self) -> tuple[str, ...]:
        """The feature columns, in model input order."""
        prefixes = (grouping.prefix for grouping in self.layout.groupings)
        statistic_cols = (
            name for prefix in prefixes for name in statistic_names(prefix)
        )
        return (*map(self._column_of, self.layout.features), *statistic_cols)

    @property
    def _encoded(self) -> tuple[str, ...]:
        return self.layout.features if self.encode_numbers else self.layout.categories

    def _column_of(self, feature: str) -> str:
        return f"{feature}_enc" if feature in self._encoded else feature

    def _fit(self, df: DataFrame) -> FeatureModel:
        spark = df.sparkSession
        target = self.layout.target

        def fit_statistics(
            train_df: DataFrame, resolve_column: Callable[[str], str]
        ) -> list:
            estimators = [
                GroupStatistics(list(map(resolve_column, keys)), target, prefix)
                for prefix, keys in self.layout.groupings
            ]
            return map_concurrently(
                spark, lambda estimator: estimator.fit(train_df), estimators
            )

        encoder = TargetMeanEncoder(self._encoded, target)
        if self.group_on_encoded:
            encoding = encoder.fit(df)
            stats_models = fit_statistics(encoding.transform(df), self._column_of)
        else:
            encoding, stats_models = run_concurrently(
                spark, lambda: encoder.fit(df), lambda: fit_statistics(df, str)
            )
        training_means = {}
        if self.fill != "batch":
            training_means = self._means_of_own_features(df)
            for stats_model in stats_models:
                training_means |= stats_model.training_means()
        return FeatureModel(
            encoding, stats_models, self.columns, training_means, self.fill
        )

    def _means_of_own_features(self, df: DataFrame) -> dict[str, float | None]:
        """Return the training means of the encoded and unencoded numeric features.

        Over its training rows, a target mean encoding averages to the overall target mean.
        """
        unencoded_cols = [
            name for name in self.layout.numbers if name not in self._encoded
        ]
        means = column_means(df, [self.layout.target, *unencoded_cols])
        target_mean = means.pop(self.layout.target)
        return {f"{name}_enc": target_mean for name in self._encoded} | means
