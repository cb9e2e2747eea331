"""Queries for categorical encoding, feature engineering and feature-salary correlations."""

from __future__ import annotations

import logging

from pyspark.ml import Estimator
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_if

from wagecraft.layout import POSTINGS
from wagecraft.operators import encoders, moments, profiling
from wagecraft.operators.features import (
    FILLED,
    STATISTICS,
    GroupStatistics,
    fill_from_batch,
)
from wagecraft.operators.scaling import Standardizer
from wagecraft.plans.postings import (
    TrainingData,
    clean_postings,
    clean_training,
    labelled_union,
)
from wagecraft.runtime import map_concurrently, materialize
from wagecraft.sources.output import Output, log_report
from wagecraft.sources.tables import Inputs

log = logging.getLogger(__name__)

ORDER = POSTINGS.order
ID = POSTINGS.id
SALARY = POSTINGS.target

# company_id comes last so that new companies do not shift the indices of the other indicators.
INDICATOR_ORDER = ("job_type", "degree", "major", "industry", "company_id")


def one_hot_encode(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """One-hot encode the categorical columns of all raw postings and write the indicator names."""
    inputs = Inputs.in_folder(spark, data_dir)
    model = encoders.OneHotEncoder(INDICATOR_ORDER, ORDER).fit(inputs.train)
    Output(spark, output_dir).table("indicators", model.indicators())
    return model.transform(
        labelled_union("dataset", train=inputs.train, test=inputs.test)
    )


def label_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label encode all raw postings in sorted value order, logging unseen values as errors."""
    inputs = Inputs.in_folder(spark, data_dir)
    model = encoders.LabelEncoder(POSTINGS.categories).fit(inputs.train)
    test_counts = profiling.value_counts(inputs.test, POSTINGS.categories)
    unseen_df = test_counts.join(
        model.table, list(profiling.FEATURE_VALUE_KEYS), "left_anti"
    )
    aggregates = [F.sum("n"), count("*"), F.min(profiling.FEATURE_VALUE)]
    for row in unseen_df.groupBy(profiling.FEATURE).agg(*aggregates).collect():
        log.error("%s: %d test rows have one of %d unseen values, such as %.60r", *row)
    encoded_df = model.transform(
        labelled_union("dataset", train=inputs.train, test=inputs.test)
    )
    return encoded_df.select("dataset", ORDER, ID, *model.columns, "unseen")


def target_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the target encoding lookup table: the mean salary for each value of each feature."""
    clean_df = clean_training(Inputs.in_folder(spark, data_dir))
    means = profiling.value_means(clean_df, POSTINGS.features, SALARY)
    return means.select(
        *profiling.FEATURE_VALUE_KEYS, "n", col("mean").alias("mean_salary")
    )


def target_mean_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each feature value of the raw test postings as its mean training salary, or null."""
    inputs = Inputs.in_folder(spark, data_dir)
    model = encoders.TargetMeanEncoder(POSTINGS.features, SALARY).fit(
        clean_training(inputs)
    )
    return model.transform(inputs.test).select(ORDER, ID, *model.columns)


def compare_encoders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each categorical feature's correlation with salary across the three encoders."""
    clean_df = materialize(
        clean_training(Inputs.in_folder(spark, data_dir)).drop(ORDER, ID)
    )
    return encoders.compare_encoders(
        clean_df, POSTINGS.categories, POSTINGS.numbers, SALARY
    )


def encoder_correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the correlation matrix of features and salary under label and target mean encoding."""
    clean_df = materialize(clean_training(Inputs.in_folder(spark, data_dir)).drop(ID))
    columns = [*POSTINGS.features, SALARY]

    def compute_correlations(encoder: Estimator) -> DataFrame:
        model = encoder.fit(clean_df)
        encoded_df = model.transform(clean_df).select(
            *model.columns, *POSTINGS.numbers, SALARY
        )
        return moments.correlations(encoded_df.toDF(*columns), columns)

    label_encoder = encoders.LabelEncoder(POSTINGS.categories)
    mean_encoder = encoders.TargetMeanEncoder(POSTINGS.categories, SALARY)
    label_corr, mean_corr = map_concurrently(
        spark, compute_correlations, [label_encoder, mean_encoder]
    )
    return labelled_union("encoder", label=label_corr, target_mean=mean_corr)


def attach_group_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join job profile statistics to raw test postings, imputing batch means where unmatched."""
    inputs = Inputs.in_folder(spark, data_dir)
    model = GroupStatistics(POSTINGS.categories, SALARY).fit(clean_training(inputs))
    is_matched = col("group_mean").isNotNull().alias("matched")
    enriched_df = model.transform(inputs.test).select(
        ORDER, ID, is_matched, *STATISTICS
    )
    imputed_df = fill_from_batch(enriched_df, STATISTICS)
    log_report(
        "group statistics", imputed_df.agg(count_if(~col("matched")).alias(FILLED))
    )
    return imputed_df


def build_study_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned training rows with the study's 14 features."""
    return TrainingData.of(Inputs.in_folder(spark, data_dir), study=True).rows


def build_study_scoring_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the study's 14 features for all raw test postings, imputing nulls with batch means."""
    inputs = Inputs.in_folder(spark, data_dir)
    return TrainingData.of(inputs, study=True).scoring_rows(inputs.test)


def feature_target_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training table as model input: a feature vector and a salary per row."""
    training_data = TrainingData.of(Inputs.in_folder(spark, data_dir))
    return training_data.rows.select(
        ORDER, ID, array(*training_data.columns).alias("features"), SALARY
    )


def standard_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize the features of the cleaned test postings using training set statistics."""
    inputs = Inputs.in_folder(spark, data_dir)
    training_data = TrainingData.of(inputs)
    scoring_df = training_data.scoring_rows(
        materialize(clean_postings(inputs.test, POSTINGS))
    )
    return (
        Standardizer(training_data.columns)
        .fit(training_data.rows)
        .transform(scoring_df)
        .drop(FILLED)
    )


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pairwise correlations of the study's features and salary."""
    training_data = TrainingData.of(Inputs.in_folder(spark, data_dir), study=True)
    return moments.correlations(training_data.rows, [*training_data.columns, SALARY])


def target_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the correlation of each training feature with salary."""
    training_data = TrainingData.of(Inputs.in_folder(spark, data_dir))
    return moments.target_correlations(
        training_data.rows, training_data.columns, SALARY
    )
