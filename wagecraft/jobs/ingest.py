"""Jobs that load CSV files and raw deliveries into tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit, when
from pyspark.sql.types import StructType

from wagecraft.layout import Layout
from wagecraft.operators import cleaning
from wagecraft.operators.joins import attach_by_position, with_positions
from wagecraft.plans import deliveries
from wagecraft.plans.postings import clean_and_audit, labelled_union
from wagecraft.runtime import create_local_dataframe, materialize, run_concurrently
from wagecraft.sources.output import Output
from wagecraft.sources.tables import Inputs


def load_files(inputs: Inputs, output: Output) -> DataFrame:
    """Write all records to ``loaded`` with their row position, joining targets by position.

    No cleaning is applied. Also reports the feature names and types.
    """
    layout = inputs.layout
    feature_types = [
        (field.name, field.dataType.simpleString())
        for field in layout.feature_schema[1:]
    ]
    output.report(
        "features",
        create_local_dataframe(
            inputs.spark, feature_types, "feature string, type string"
        ),
    )
    train_df, test_df = run_concurrently(
        inputs.spark,
        lambda: attach_by_position(
            inputs.train, inputs.labels, layout.target, layout.order
        ),
        lambda: with_positions(inputs.test, layout.order),
    )
    combined_df = labelled_union(
        "dataset", train=train_df, test=test_df.withColumn(layout.target, lit(None))
    )
    return output.table("loaded", combined_df.drop(layout.order))


def load_deliveries(lines: DataFrame, layout: Layout, output: Output) -> DataFrame:
    """Write ``clean_training``, ``clean_test`` and ``quarantine``, and return all clean rows.

    Salaries are joined across all deliveries, so late-arriving salaries still match their postings.
    The load is idempotent: duplicate lines and reruns do not change the tables.
    """
    parsed_df = deliveries.parse_deliveries(lines, layout)
    is_malformed = col("malformed")
    parsed_df = materialize(
        parsed_df.withColumn("line_text", when(is_malformed, col("line_text")))
    )
    quarantine_df = output.table(
        "quarantine", parsed_df.where(is_malformed).select(*lines.columns)
    )
    output.report("quarantine", quarantine_df.agg(count("*").alias("malformed_lines")))

    def select_file_rows(file_name: str, schema: StructType) -> DataFrame:
        well_formed_df = parsed_df.where(
            ~is_malformed & (col("file_name") == file_name)
        )
        return well_formed_df.select(col("line_id").alias(layout.order), *schema.names)

    def clean_and_write(
        name: str, deduplicated_df: DataFrame, rules: tuple
    ) -> DataFrame:
        clean_df, audit_df = clean_and_audit(deduplicated_df, rules)
        output.report(f"{name}_cleaning", audit_df)
        return output.table(f"clean_{name}", clean_df.drop(layout.order))

    labelled_df = cleaning.join_distinct(
        select_file_rows(deliveries.TRAIN_FILE, layout.feature_schema),
        select_file_rows(deliveries.LABEL_FILE, layout.label_schema),
        layout.id,
        layout.order,
    )
    unlabelled_df = select_file_rows(deliveries.TEST_FILE, layout.feature_schema)
    train_df = clean_and_write("training", labelled_df, layout.training_rules)
    test_df = clean_and_write(
        "test",
        cleaning.drop_duplicates(unlabelled_df, layout.order),
        layout.feature_rules,
    )
    return labelled_union(
        "dataset", train=train_df, test=test_df.withColumn(layout.target, lit(None))
    )
