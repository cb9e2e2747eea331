"""Streaming queries that incrementally update tables from postings and salaries.

Each query processes all available input and returns its output table. Rerunning it with the same
``output_dir`` resumes where the previous run stopped, without losing or duplicating rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from wagecraft.layout import POSTINGS
from wagecraft.operators.cleaning import filter_usable_rows
from wagecraft.operators.features import FeatureBuilder
from wagecraft.operators.metrics import PREDICTION
from wagecraft.plans.networks import CHECKPOINT_TABLE, load_network
from wagecraft.plans.postings import clean_training
from wagecraft.plans.quality import LABELLED_COLUMNS, SALARY_ORDER
from wagecraft.runtime import materialize
from wagecraft.sources.output import Output
from wagecraft.sources.tables import Inputs
from wagecraft.streaming import lookups
from wagecraft.streaming.arrivals import append_to_table, read_parquet_stream
from wagecraft.streaming.distinct import update_distinct_table
from wagecraft.streaming.joins import update_joined_table

ORDER = POSTINGS.order
ID = POSTINGS.id
SALARY = POSTINGS.target


def _read_postings_stream(spark: SparkSession, path: str) -> DataFrame:
    return read_parquet_stream(spark, path, POSTINGS.feature_schema, ORDER)


def _read_salaries_stream(inputs: Inputs) -> DataFrame:
    return read_parquet_stream(
        inputs.spark, inputs.labels_path, POSTINGS.label_schema, ORDER
    )


def _read_valid_training_inputs(inputs: Inputs) -> tuple[DataFrame, DataFrame]:
    """Return the complete, valid training postings (static) and salaries (streaming)."""
    postings = filter_usable_rows(inputs.train.drop(ORDER), POSTINGS.feature_rules)
    return postings, filter_usable_rows(
        _read_salaries_stream(inputs).drop(ORDER), [POSTINGS.target_rule]
    )


def stream_clean_postings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Drop incomplete and invalid test postings, and deduplicate the rest across batches."""
    stream_df = _read_postings_stream(
        spark, Inputs.in_folder(spark, data_dir).test_path
    )
    valid_df = filter_usable_rows(stream_df.drop(ORDER), POSTINGS.feature_rules)
    return update_distinct_table(
        valid_df, Output(spark, output_dir).path("clean_postings")
    )


def stream_attach_labels(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Inner join the posting and salary streams on id, regardless of arrival order."""
    inputs = Inputs.in_folder(spark, data_dir)
    table_dir = Output(spark, output_dir).path("labelled")
    postings = _read_postings_stream(spark, inputs.train_path)
    salaries = _read_salaries_stream(inputs).withColumnRenamed(ORDER, SALARY_ORDER)
    return update_joined_table(postings, salaries, ID, table_dir).select(
        *LABELLED_COLUMNS
    )


def stream_target_means(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update the mean salary per feature value from the salary stream."""
    postings, salaries = _read_valid_training_inputs(Inputs.in_folder(spark, data_dir))
    table_dir = Output(spark, output_dir).path("target_means")
    means = lookups.update_target_means(postings, salaries, POSTINGS, table_dir)
    return means.withColumnRenamed("mean", "mean_salary")


def stream_group_stats(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update the salary statistics per job profile from the salary stream."""
    postings, salaries = _read_valid_training_inputs(Inputs.in_folder(spark, data_dir))
    table_dir = Output(spark, output_dir).path("group_stats")
    return lookups.update_group_statistics(postings, salaries, POSTINGS, table_dir)


def stream_score_postings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score the stream of complete, valid test postings with the saved network.

    Features for unseen values are imputed from the training data, so a prediction does not depend
    on its micro-batch.
    """
    inputs = Inputs.in_folder(spark, data_dir)
    network = load_network(spark, f"{data_dir}/{CHECKPOINT_TABLE}")
    feature_model = FeatureBuilder(POSTINGS, fill="training").fit(
        materialize(clean_training(inputs))
    )
    valid_df = filter_usable_rows(
        _read_postings_stream(spark, inputs.test_path), POSTINGS.feature_rules
    )
    scored_df = network.transform(feature_model.transform_stream(valid_df, inputs.test))
    predictions = scored_df.select(ORDER, ID, col(PREDICTION).alias(SALARY))
    return append_to_table(predictions, Output(spark, output_dir).path("prices"))
