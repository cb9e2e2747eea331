"""Incremental updates to feature lookup tables as labels arrive for existing rows."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, lit

from wagecraft.layout import Layout
from wagecraft.operators.distribution import Distribution
from wagecraft.operators.features import STATISTICS, build_statistics_table
from wagecraft.operators.joins import join_lookup, materialize_lookup
from wagecraft.operators.profiling import FEATURE_VALUE_KEYS, value_means
from wagecraft.runtime import materialize, scratch_scope
from wagecraft.streaming.batch_tables import UpsertTable
from wagecraft.streaming.distinct import foreach_deduplicated_batch


def _foreach_labelled_batch(
    features_df: DataFrame,
    labels_df: DataFrame,
    join_key: str,
    upsert_batch: Callable[[DataFrame, int], None],
    base_dir: str,
) -> None:
    def process_batch(new_labels_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(features_df.sparkSession):
            labelled_df = join_lookup(
                features_df, *materialize_lookup(new_labels_df), [join_key], "inner"
            )
            upsert_batch(labelled_df.distinct(), batch_id)

    foreach_deduplicated_batch(labels_df, process_batch, base_dir)


def update_target_means(
    features_df: DataFrame, labels_df: DataFrame, layout: Layout, base_dir: str
) -> DataFrame:
    """Process new labels from the ``labels_df`` stream and return ``n`` and ``mean`` per feature value.

    Duplicate rows and labels are counted only once.
    """
    schema = "feature string, feature_value string, n bigint, total double"
    totals_table = UpsertTable(
        features_df.sparkSession, f"{base_dir}/table", schema, FEATURE_VALUE_KEYS
    )

    def upsert_batch(labelled_df: DataFrame, batch_id: int) -> None:
        delta_df = materialize(
            value_means(labelled_df, layout.features, layout.target).drop("mean")
        )
        existing_df = totals_table.read_keys(
            delta_df.select(*FEATURE_VALUE_KEYS), before=batch_id
        )
        sum_exprs = [F.sum(name).alias(name) for name in ("n", "total")]
        totals_table.write(
            delta_df.unionByName(existing_df)
            .groupBy(*FEATURE_VALUE_KEYS)
            .agg(*sum_exprs),
            batch_id,
        )

    _foreach_labelled_batch(features_df, labels_df, layout.id, upsert_batch, base_dir)
    return totals_table.read().select(
        *FEATURE_VALUE_KEYS, "n", (col("total") / col("n")).alias("mean")
    )


def update_group_statistics(
    features_df: DataFrame, labels_df: DataFrame, layout: Layout, base_dir: str
) -> DataFrame:
    """Process new labels from the ``labels_df`` stream and return statistics per category combination.

    Quartiles cannot be merged across batches, so a separate table stores counts per group and
    target value. Each batch recomputes exact statistics for the affected groups only.
    """
    spark = features_df.sparkSession
    group_keys = list(layout.categories)
    target = layout.target
    key_schema = features_df.select(*group_keys).schema.toDDL()
    counts_schema = f"{key_schema}, {labels_df.select(target).schema.toDDL()}, n bigint"
    statistics_schema = ", ".join(
        [key_schema, "n bigint", *(f"{name} double" for name in STATISTICS)]
    )
    counts_table = UpsertTable(
        spark, f"{base_dir}/counts", counts_schema, [*group_keys, target]
    )
    statistics_table = UpsertTable(
        spark, f"{base_dir}/table", statistics_schema, group_keys
    )

    def upsert_batch(labelled_df: DataFrame, batch_id: int) -> None:
        new_counts_df = labelled_df.groupBy(*group_keys, target).agg(
            count("*").alias("n")
        )
        delta_df = materialize(new_counts_df.withColumn("changed", lit(True)))
        existing_df = counts_table.read_keys(
            delta_df.select(*group_keys).distinct(), before=batch_id
        )
        merged_counts_df = materialize(
            delta_df.unionByName(existing_df, allowMissingColumns=True)
            .groupBy(*group_keys, target)
            .agg(F.sum("n").alias("n"), bool_or("changed").alias("changed"))
        )
        counts_table.write(merged_counts_df.where("changed").drop("changed"), batch_id)
        distribution = Distribution(merged_counts_df, target, group_keys, copies="n")
        statistics_table.write(
            build_statistics_table(distribution, group_keys), batch_id
        )

    _foreach_labelled_batch(features_df, labels_df, layout.id, upsert_batch, base_dir)
    return statistics_table.read()
