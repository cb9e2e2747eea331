"""Read the three input tables with their schemas, from Parquet or from CSV with a header."""

from __future__ import annotations

import logging
from dataclasses import dataclass, field, replace
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, when
from pyspark.sql.types import LongType, StringType, StructField, StructType

from wagecraft.functions.csv_fields import is_field_continuation
from wagecraft.functions.numbers import nan_to_null
from wagecraft.layout import POSTINGS, Layout
from wagecraft.operators.joins import LINE_NUMBERS, TORN_RECORDS
from wagecraft.runtime import materialize_with_metrics
from wagecraft.sources import csv_lines, files
from wagecraft.sources.csv_records import read_records

log = logging.getLogger(__name__)

CSV_SUFFIXES = (".csv", ".csv.gz", ".csv.bz2")


def prepend_order_column(schema: StructType, order_col: str) -> StructType:
    """Return ``schema`` with the row order column prepended."""
    return StructType([StructField(order_col, LongType()), *schema])


class TableFile:
    """A table at ``path``, read as CSV if it has a CSV suffix and as Parquet otherwise."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark, self._path = spark, path
        self._is_csv = path.rstrip("/").endswith(CSV_SUFFIXES)

    @cached_property
    def schema(self) -> StructType:
        """The source schema. For CSV, types are inferred from all records."""
        if self._is_csv:
            return csv_lines.infer_common_schema(self._records)
        return self._spark.read.parquet(self._path).schema

    def check(self, schema: StructType, order_col: str) -> None:
        """Raise ``ValueError`` on missing columns, which Parquet would otherwise read as all null."""
        actual_cols = (
            [order_col, *(self._header or schema.names)]
            if self._is_csv
            else self.schema.names
        )
        if missing_cols := [
            name for name in (order_col, *schema.names) if name not in actual_cols
        ]:
            raise ValueError(
                f"{self._path} lacks the columns {missing_cols}; it has {actual_cols}"
            )

    def read(self, schema: StructType, order_col: str) -> DataFrame:
        """Read ``order_col`` and the columns in ``schema``."""
        if self._is_csv:
            return self._read_csv(schema, order_col)
        read_schema = prepend_order_column(schema, order_col)
        if "schema" not in vars(self):
            return nan_to_null(self._spark.read.schema(read_schema).parquet(self._path))
        # Read with the cached source schema and cast: types may be narrower, or an id may be numeric.
        source_df = self._spark.read.schema(self.schema).parquet(self._path)
        return nan_to_null(
            source_df.select(*(source_df[f.name].cast(f.dataType) for f in read_schema))
        )

    def read_whole(self, order_col: str) -> DataFrame:
        """Read all columns with their source types, adding ``order_col`` for CSV."""
        if self._is_csv:
            return self.read(self.schema, order_col)
        return self._spark.read.parquet(self._path)

    @cached_property
    def _records(self) -> DataFrame:
        return read_records(self._spark, self._path)

    @cached_property
    def _header(self) -> list[str] | None:
        return csv_lines.get_common_header(self._records)

    def _read_csv(self, schema: StructType, order_col: str) -> DataFrame:
        """Read CSV columns by header name. A malformed line keeps its position as a row of nulls."""
        self.check(schema, order_col)
        file_fields = [
            (
                schema[name]
                if name in schema.names
                else StructField(f"_unused{i}", StringType())
            )
            for i, name in enumerate(self._header or schema.names)
        ]
        parsed_df = csv_lines.parse_lines(self._records, StructType(file_fields))
        is_continuation = when(
            col("malformed"), is_field_continuation(col("line_text"))
        ).alias("_torn")
        df, metrics = materialize_with_metrics(
            parsed_df.select(
                col("line_id").alias(order_col), *schema.names, is_continuation
            ),
            {"malformed": count("_torn"), TORN_RECORDS: count_if("_torn")},
        )
        if malformed_count := metrics["malformed"]:
            log.warning(
                "%s: %d malformed lines were read as missing",
                self._path,
                malformed_count,
            )
        metadata = {LINE_NUMBERS: True, TORN_RECORDS: metrics[TORN_RECORDS]}
        return df.drop("_torn").withMetadata(order_col, metadata)


def read_table(
    spark: SparkSession, path: str, schema: StructType, order_col: str
) -> DataFrame:
    """Read ``order_col`` and the columns in ``schema`` from a Parquet or CSV table."""
    return TableFile(spark, path).read(schema, order_col)


def resolve_table_path(spark: SparkSession, data_dir: str, name: str) -> str:
    """Return the path of table ``name`` in ``data_dir``, preferring Parquet over CSV."""
    parquet_path = f"{data_dir}/{name}.parquet"
    csv_path = f"{data_dir}/{name}.csv"
    return (
        csv_path
        if not files.exists(spark, parquet_path) and files.exists(spark, csv_path)
        else parquet_path
    )


@dataclass(frozen=True)
class Inputs:
    """The training postings, their salary labels and the test postings, each loaded lazily."""

    spark: SparkSession
    train_path: str | None
    labels_path: str | None
    test_path: str
    layout: Layout = POSTINGS
    _opened: dict[str, TableFile] = field(
        default_factory=dict, compare=False, repr=False
    )

    @classmethod
    def discover(
        cls,
        spark: SparkSession,
        *paths: str | None,
        id_column: str,
        target: str,
        **layout_options,
    ) -> Inputs:
        """Infer the layout of the inputs at ``paths``; all columns but the id and target are features."""
        inputs = cls(spark, *paths)
        input_fields = inputs._file(inputs.train_path or inputs.test_path).schema.fields
        if inputs.labels_path:
            label_fields = inputs._file(inputs.labels_path).schema
        else:
            label_fields = [StructField(target, LongType())]
        schema = StructType(
            [*input_fields, *(f for f in label_fields if f.name == target)]
        )
        return replace(
            inputs,
            layout=Layout.of_columns(schema, id_column, target, **layout_options),
        )

    @classmethod
    def in_folder(cls, spark: SparkSession, data_dir: str) -> Inputs:
        names = ("train_features", "train_salaries", "test_features")
        return cls(
            spark, *(resolve_table_path(spark, data_dir, name) for name in names)
        )

    @cached_property
    def train(self) -> DataFrame:
        return self._read(self.train_path, self.layout.feature_schema)

    @cached_property
    def labels(self) -> DataFrame:
        return self._read(self.labels_path, self.layout.label_schema)

    @cached_property
    def test(self) -> DataFrame:
        return self._read(self.test_path, self.layout.feature_schema)

    def check_columns(self) -> None:
        """Raise ``ValueError`` if any input is missing a required column."""
        feature_schema = self.layout.feature_schema
        label_schema = self.layout.label_schema
        schemas = {
            self.train_path: feature_schema,
            self.labels_path: label_schema,
            self.test_path: feature_schema,
        }
        for path, schema in schemas.items():
            if path:
                self._file(path).check(schema, self.layout.order)

    def _file(self, path: str) -> TableFile:
        return self._opened.setdefault(path, TableFile(self.spark, path))

    def _read(self, path: str, schema: StructType) -> DataFrame:
        return self._file(path).read(schema, self.layout.order)
