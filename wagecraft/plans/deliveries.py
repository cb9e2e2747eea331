"""Queries over raw CSV deliveries of the three input files, stored as lines in ``csv_lines``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wagecraft.layout import POSTINGS, Layout
from wagecraft.sources import csv_lines

# File names within a delivery.
TRAIN_FILE = "train_features.csv"
LABEL_FILE = "train_salaries.csv"
TEST_FILE = "test_features.csv"

LINES_TABLE = "csv_lines.parquet"
LINE_SCHEMA = "line_id bigint, delivery_id bigint, file_name string, line_no bigint, line_text string"


def read_delivered_lines(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(LINE_SCHEMA).parquet(f"{folder}/{LINES_TABLE}")


def parse_deliveries(lines: DataFrame, layout: Layout) -> DataFrame:
    """Parse salary files with the label schema and all other files with the feature schema."""
    return csv_lines.parse_lines(
        lines, layout.feature_schema, {LABEL_FILE: layout.label_schema}
    )


def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every delivered data line into typed columns, flagging malformed lines."""
    parsed_df = parse_deliveries(read_delivered_lines(spark, data_dir), POSTINGS)
    data_cols = [POSTINGS.id, *POSTINGS.features, POSTINGS.target]
    return parsed_df.select("line_id", "file_name", "malformed", *data_cols)


def csv_infer_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the column names and types of each delivered file, to detect schema drift."""
    return csv_lines.infer_file_schemas(
        read_delivered_lines(spark, data_dir), ["delivery_id", "file_name"]
    )
