"""Categorical encoders: target mean, label and one-hot encoding.

Each encoder fits one lookup table ``(feature, feature_value, code)`` for all its features. The
table stays distributed, so features can have any cardinality.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_position,
    avg,
    col,
    concat,
    concat_ws,
    count,
    lit,
    raise_error,
    sqrt,
    stddev_pop,
    struct,
    to_json,
    try_divide,
    when,
)

from wagecraft.functions.numbers import any_of, quote_identifier
from wagecraft.operators import profiling
from wagecraft.operators.joins import join_lookup, estimate_row_bytes
from wagecraft.operators.ordering import number_rows
from wagecraft.operators.profiling import (
    FEATURE_VALUE_KEYS,
    FEATURE,
    FEATURE_VALUE,
    as_text,
)
from wagecraft.runtime import create_local_dataframe, materialize, union
from wagecraft.stages import DataclassModel, DataclassEstimator

CODE = "code"

# Above this limit, indicators are only available as an array per row, not as separate columns.
MAX_INDICATOR_COLUMNS = 1_000


@dataclass(eq=False)
class Encoding(DataclassModel):
    """Adds ``<feature><suffix>`` with each value's code, or null for an unseen value."""

    features: Sequence[str]
    suffix: str
    table: DataFrame
    sizes: dict[str, int]

    @classmethod
    def from_table(
        cls, features: Sequence[str], suffix: str, table: DataFrame, **kwargs
    ):
        """Materialize ``table`` and estimate its size per feature to choose the join strategy."""
        materialized_df = materialize(table)
        sizes = dict(
            materialized_df.groupBy(FEATURE)
            .agg(F.sum(estimate_row_bytes(materialized_df)))
            .collect()
        )
        return cls(
            features,
            suffix,
            materialized_df,
            dict.fromkeys(features, 0) | sizes,
            **kwargs,
        )

    @property
    def columns(self) -> list[str]:
        return [name + self.suffix for name in self.features]

    def attach(self, df: DataFrame, probe: DataFrame) -> DataFrame:
        """Join the codes to ``df``, detecting hot keys in ``probe``.

        ``probe`` is a cheaper source of the same feature values.
        """
        key_exprs = {
            f"_text_{i}": as_text(name) for i, name in enumerate(self.features)
        }
        encoded_df = df.withColumns(key_exprs)
        probe = probe.withColumns(key_exprs)
        for name, join_key, output_col in zip(
            self.features, key_exprs, self.columns, strict=True
        ):
            feature_codes_df = self.table.where(col(FEATURE) == name)
            lookup_df = feature_codes_df.selectExpr(
                f"{FEATURE_VALUE} AS {join_key}",
                f"{CODE} AS {quote_identifier(output_col)}",
            )
            encoded_df = join_lookup(
                encoded_df, lookup_df, self.sizes[name], [join_key], probe=probe
            )
        return encoded_df.select(*df.columns, *self.columns)

    def _transform(self, df: DataFrame) -> DataFrame:
        return self.attach(df, df)


@dataclass(eq=False)
class TargetMeanEncoder(DataclassEstimator):
    """Encodes each value as the unsmoothed target mean of its rows, in ``<feature>_enc``."""

    features: Sequence[str]
    target: str

    def _fit(self, df: DataFrame) -> Encoding:
        if not self.features:
            empty_df = create_local_dataframe(df.sparkSession, [], f"{FEATURE} string")
            return Encoding((), "_enc", empty_df, {})
        means_df = profiling.value_means(df, self.features, self.target)
        lookup_df = means_df.select(*FEATURE_VALUE_KEYS, "n", col("mean").alias(CODE))
        return Encoding.from_table(self.features, "_enc", lookup_df)


@dataclass(eq=False)
class LabelEncoding(Encoding):
    """Adds the codes and an ``unseen`` flag for values with no code, which raise if ``strict``."""

    strict: bool

    def _transform(self, df: DataFrame) -> DataFrame:
        column_pairs = zip(self.features, self.columns, strict=True)
        is_unseen = any_of(
            col(name).isNotNull() & col(code_col).isNull()
            for name, code_col in column_pairs
        )
        encoded_df = super()._transform(df).withColumn("unseen", is_unseen)
        if not self.strict:
            return encoded_df
        error_message = concat(lit("Unseen value in "), to_json(struct(*self.features)))
        return encoded_df.where(
            when(is_unseen, raise_error(error_message)).otherwise(True)
        )


@dataclass(eq=False)
class LabelEncoder(DataclassEstimator):
    """Encodes each value as its zero-based index in sorted order, in ``<feature>_code``.

    Strings sort by Unicode code point and numbers sort numerically.
    """

    features: Sequence[str]
    strict: bool = False

    def _fit(self, df: DataFrame) -> LabelEncoding:
        numeric_cols = [
            name
            for name, dtype in df.select(*self.features).dtypes
            if dtype != "string"
        ]
        numeric_sort_key = when(
            col(FEATURE).isin(numeric_cols), col(FEATURE_VALUE).try_cast("double")
        )
        distinct_values_df = (
            profiling.unpivot_features(df, self.features).dropna().distinct()
        )
        lookup_df = number_rows(
            distinct_values_df, [numeric_sort_key, FEATURE_VALUE], CODE, per=FEATURE
        ).rows
        return LabelEncoding.from_table(
            self.features, "_code", lookup_df, strict=self.strict
        )


@dataclass(eq=False)
class OneHotEncoding(Encoding):
    """Replaces the features with ``hot`` (sorted active indices) and ``width`` (vector size)."""

    width: int

    def _transform(self, df: DataFrame) -> DataFrame:
        active_indices = array_compact(array(*self.columns))
        encoded_df = (
            super()
            ._transform(df)
            .withColumns({"width": lit(self.width), "hot": active_indices})
        )
        return encoded_df.drop(*self.features, *self.columns)

    def indicators(self) -> DataFrame:
        """Return ``(indicator_no, indicator_name)``, with names like ``<feature>_<value>``."""
        name = concat_ws("_", *FEATURE_VALUE_KEYS)
        return self.table.select(
            col(CODE).alias("indicator_no"), name.alias("indicator_name")
        )

    def as_columns(self, df: DataFrame) -> DataFrame:
        """Replace the features with one 0/1 column per indicator."""
        if self.width > MAX_INDICATOR_COLUMNS:
            raise ValueError(
                f"{self.width} indicators are too many for columns; use transform()"
            )
        indicator_cols = [
            array_contains("hot", index).cast("int").alias(name)
            for index, name in sorted(self.indicators().collect())
        ]
        return self.transform(df).select("*", *indicator_cols).drop("width", "hot")


@dataclass(eq=False)
class OneHotEncoder(DataclassEstimator):
    """Assigns each value an indicator, indexed by feature, then first appearance in ``order``."""

    features: Sequence[str]
    order: str

    def _fit(self, df: DataFrame) -> OneHotEncoding:
        first_seen_df = profiling.first_appearances(
            df, self.features, self.order
        ).dropna()
        feature_position = array_position(lit(list(self.features)), col(FEATURE))
        indexed_df, n_indicators = number_rows(
            first_seen_df, [feature_position, self.order], CODE
        )
        lookup_df = indexed_df.select(*FEATURE_VALUE_KEYS, col(CODE).cast("int"))
        return OneHotEncoding.from_table(
            self.features, "_indicator", lookup_df, width=n_indicators
        )


def compare_encoders(
    df: DataFrame, categories: Sequence[str], numbers: Sequence[str], target: str
) -> DataFrame:
    """Compute the correlation of every encoded column with ``target``.

    Returns ``(encoder, feature, feature_value, correlation)``. An encoded column is constant for
    each feature value, so its correlation can be derived from per-value counts and target means.
    No rows are encoded, regardless of the number of indicators. ``df`` must not contain nulls.
    """
    row_count, overall_mean, target_std = df.agg(
        count("*"), avg(target), when(F.min(target) < F.max(target), stddev_pop(target))
    ).first()
    means_df = materialize(profiling.value_means(df, [*categories, *numbers], target))
    categorical_means_df = means_df.where(col(FEATURE).isin(*categories))
    numeric_means_df = means_df.where(col(FEATURE).isin(*numbers))
    encoded_dfs = {
        "label": number_rows(
            categorical_means_df, [FEATURE_VALUE], "x", per=FEATURE
        ).rows,
        "target_mean": categorical_means_df.withColumn("x", col("mean")),
        "none": numeric_means_df.withColumn("x", col(FEATURE_VALUE).try_cast("double")),
    }
    points_df = union(
        encoded_df.withColumn("encoder", lit(name))
        for name, encoded_df in encoded_dfs.items()
    )
    single_column_corr_df = profiling.fit_weighted_lines(
        points_df, ["encoder", FEATURE]
    ).select(
        "encoder",
        FEATURE,
        lit("").alias(FEATURE_VALUE),
        (col("slope") * col("x_std") / target_std).alias("correlation"),
    )
    odds = try_divide("n", row_count - col("n"))
    one_hot_corr_df = categorical_means_df.select(
        lit("one_hot").alias("encoder"),
        *FEATURE_VALUE_KEYS,
        ((col("mean") - overall_mean) * sqrt(odds) / target_std).alias("correlation"),
    )
    return one_hot_corr_df.unionByName(single_column_corr_df)
