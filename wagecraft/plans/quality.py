"""Queries that profile, clean, join and split the raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if

from wagecraft.functions.numbers import any_null, count_where
from wagecraft.layout import POSTINGS
from wagecraft.operators import cleaning, joins, ordering, profiling, splits
from wagecraft.plans import postings
from wagecraft.plans.postings import labelled_union
from wagecraft.runtime import materialize
from wagecraft.sources.output import log_report
from wagecraft.sources.tables import Inputs

ORDER = POSTINGS.order
ID = POSTINGS.id
SALARY = POSTINGS.target

SALARY_ORDER = "salary_row_ord"
LABELLED_COLUMNS = (ORDER, SALARY_ORDER, ID, *POSTINGS.features, SALARY)
PREVIEW_ROWS = 10


def profile_inputs(inputs: Inputs) -> DataFrame:
    """Return each input table's row count and each data column's type and non-null count."""

    def profile_table(df: DataFrame) -> DataFrame:
        return profiling.column_profile(df.drop(inputs.layout.order))

    return labelled_union(
        "table_name",
        train_features=profile_table(inputs.train),
        train_salaries=profile_table(inputs.labels),
        test_features=profile_table(inputs.test),
    )


def build_validity_report(inputs: Inputs) -> DataFrame:
    """Count duplicate, incomplete and invalid rows per table, checking each rule independently."""
    layout = inputs.layout
    feature_rules = {f"negative_{rule.name}": rule for rule in layout.feature_rules}
    label_rules = {f"nonpositive_{layout.target}": layout.positive_target_rule}
    return labelled_union(
        "table_name",
        train_features=cleaning.count_violations(
            inputs.train, layout.order, feature_rules
        ),
        train_salaries=cleaning.count_violations(
            inputs.labels, layout.order, label_rules
        ),
        test_features=cleaning.count_violations(
            inputs.test, layout.order, feature_rules
        ),
    )


def table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row counts, column types and non-null counts of the input tables."""
    return profile_inputs(Inputs.in_folder(spark, data_dir))


def validity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw rows that violate each rule. A row can count towards several rules."""
    return build_validity_report(Inputs.in_folder(spark, data_dir))


def head_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first ten training and test postings in file order."""
    inputs = Inputs.in_folder(spark, data_dir)
    return labelled_union(
        "dataset",
        train=ordering.head(inputs.train, ORDER, PREVIEW_ROWS),
        test=ordering.head(inputs.test, ORDER, PREVIEW_ROWS),
    )


def row_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign consecutive zero-based row numbers to the test postings in file order."""
    test_df = Inputs.in_folder(spark, data_dir).test
    return ordering.number_rows(test_df.select(ORDER, ID), [ORDER]).rows


def group_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw training postings per category value to show any imbalance."""
    return profiling.value_counts(
        Inputs.in_folder(spark, data_dir).train, POSTINGS.categories
    )


def distinct_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each category's distinct raw values, including null, numbered by first occurrence."""
    train_df = Inputs.in_folder(spark, data_dir).train
    values_df = profiling.distinct_values(train_df, POSTINGS.categories, ORDER)
    return values_df.withColumnRenamed(ORDER, "first_row_ord")


def approx_feature_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the cardinality of the lookup keys: id, each feature and the category combination."""
    keys = {name: [name] for name in (ID, *POSTINGS.features)} | {
        "group": POSTINGS.categories
    }
    return profiling.approximate_cardinality(
        Inputs.in_folder(spark, data_dir).train, keys
    )


def unseen_value_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report clean test postings with a value or category combination unseen in clean training rows."""
    inputs = Inputs.in_folder(spark, data_dir)
    keys = {name: [name] for name in POSTINGS.features} | {"group": POSTINGS.categories}
    test_df = postings.clean_postings(inputs.test, POSTINGS)
    return profiling.unseen_values(postings.clean_training(inputs), test_df, keys)


def drop_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the training postings, keeping each first occurrence and its number of copies."""
    deduplicated_df = materialize(
        cleaning.drop_duplicates(Inputs.in_folder(spark, data_dir).train, ORDER)
    )
    copy_count = col(cleaning.COPIES)
    log_report(
        "duplicates",
        deduplicated_df.agg(
            count_where(copy_count > 1, copy_count - 1).alias("removed")
        ),
    )
    return deduplicated_df


def drop_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop training postings that have a null in any column."""
    train_df = Inputs.in_folder(spark, data_dir).train
    log_report(
        "nulls", train_df.agg(count_if(any_null(train_df.columns)).alias("removed"))
    )
    return cleaning.drop_nulls(train_df)


def min_value_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop test postings with negative experience or distance; nulls are kept."""
    test_df = Inputs.in_folder(spark, data_dir).test
    log_report(
        "removed by minimum", cleaning.count_removals(test_df, POSTINGS.feature_rules)
    )
    return cleaning.drop_invalid(test_df, POSTINGS.feature_rules)


def fill_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute null numeric features in the test postings with the column mean."""
    imputed_df = cleaning.fill_mean(
        Inputs.in_folder(spark, data_dir).test, POSTINGS.numbers
    )
    log_report("mean fill", imputed_df.agg(count_if("incomplete").alias("incomplete")))
    return imputed_df


def clean_training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated, complete and valid postings with their salaries, for analysis."""
    clean_df, audit_df = postings.clean_and_audit_training(
        Inputs.in_folder(spark, data_dir)
    )
    log_report("training_cleaning", audit_df)
    return clean_df


def clean_test_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated, complete and valid test postings, for scoring."""
    clean_df, audit_df = postings.clean_and_audit_test(
        Inputs.in_folder(spark, data_dir)
    )
    log_report("test_cleaning", audit_df)
    return clean_df


def cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the training and test rows removed by each successive cleaning step, and those left."""
    inputs = Inputs.in_folder(spark, data_dir)
    return labelled_union(
        "dataset",
        train=cleaning.audit_join(
            inputs.train, inputs.labels, ID, ORDER, POSTINGS.training_rules
        ),
        test=cleaning.audit_cleaning(
            cleaning.drop_duplicates(inputs.test, ORDER), POSTINGS.feature_rules
        ),
    )


def attach_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inner join raw postings to raw salaries on id, keeping every matching pair."""
    inputs = Inputs.in_folder(spark, data_dir)
    salaries_df = inputs.labels.withColumnRenamed(ORDER, SALARY_ORDER)
    return joins.attach_labels(inputs.train, salaries_df, ID).select(*LABELLED_COLUMNS)


def attach_labels_by_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join raw postings to salaries by row position in their files, ignoring ids."""
    inputs = Inputs.in_folder(spark, data_dir)
    return joins.attach_by_position(inputs.train, inputs.labels, SALARY, ORDER)


def label_pairing_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count postings that match the same salary row by position and by id, and mismatches by cause."""
    inputs = Inputs.in_folder(spark, data_dir)
    audit_df = joins.audit_label_pairing(inputs.train, inputs.labels, ID, ORDER)
    return audit_df.replace("orphan", "orphan_salary", "status")


def _split_rows(spark: SparkSession, data_dir: str, split: str) -> DataFrame:
    clean_df = postings.clean_training(Inputs.in_folder(spark, data_dir)).select(
        ORDER, SALARY, ID
    )
    return postings.with_splits(clean_df, POSTINGS).select(
        *clean_df.columns, ordering.POSITION, split
    )


def kfold_assign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign the clean training rows to five contiguous folds in file order."""
    return _split_rows(spark, data_dir, splits.FOLD)


def tail_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the last 10% of clean training rows in file order as the validation holdout."""
    return _split_rows(spark, data_dir, splits.HELD_OUT)
