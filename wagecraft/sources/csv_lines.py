"""Read CSV files with headers into a DataFrame of lines, and parse the lines into typed rows.

A lines DataFrame has a unique ``line_id``, a 1-based ``line_no`` within each file, and
``line_text``. Any other columns are source metadata and are passed through, so that a malformed
line can be traced to its file. Each row is parsed as one record; ``csv_records`` merges the lines
of multiline records.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    count,
    count_if,
    get,
    lit,
    min_by,
    monotonically_increasing_id,
    posexplode,
    posexplode_outer,
    when,
)
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

from wagecraft.functions import csv_fields
from wagecraft.layout import column_name
from wagecraft.operators.joins import broadcast_if_small
from wagecraft.runtime import materialize


def read_lines(spark: SparkSession, path: str, keep_returns: bool = False) -> DataFrame:
    """Read the text files at ``path`` as ``(line_id, file_path, file_name, line_no, line_text)``.

    ``line_id`` is a 0-based index across all files, ordered by path. Line numbers are derived from
    the row count of each input split, so the text is not shuffled as long as those counts can be
    broadcast. With ``keep_returns``, only a line feed ends a line and carriage returns are kept.
    """
    split_keys = ["file_path", "file_block_start"]
    lines = materialize(
        spark.read.text(path, lineSep="\n" if keep_returns else None).select(
            "_metadata.file_path",
            "_metadata.file_name",
            "_metadata.file_block_start",
            monotonically_increasing_id().alias("serial"),
            col("value").alias("line_text"),
        )
    )
    line_count = count("*")
    min_serial = F.min("serial")
    file_window = Window.partitionBy("file_path").orderBy("file_block_start")
    offsets = lines.groupBy(*split_keys).agg(
        (
            F.sum(line_count).over(Window.orderBy(*split_keys))
            - line_count
            - min_serial
        ).alias("overall"),
        (F.sum(line_count).over(file_window) - line_count - min_serial).alias(
            "in_file"
        ),
    )
    return lines.join(broadcast_if_small(offsets), split_keys).select(
        (col("serial") + col("overall")).alias("line_id"),
        "file_path",
        "file_name",
        (col("serial") + col("in_file") + 1).alias("line_no"),
        "line_text",
    )


def _split_data_lines(lines: DataFrame) -> DataFrame:
    data_lines = lines.where((col("line_no") != 1) & (col("line_text") != ""))
    return data_lines.withColumn("_fields", csv_fields.split_fields(col("line_text")))


def _parse_headers(lines: DataFrame) -> DataFrame:
    text = csv_fields.strip_bom(col("line_text"))
    names = when(text != "", csv_fields.split_fields(text))
    return lines.where(col("line_no") == 1).withColumn("_names", names)


def parse_lines(
    lines: DataFrame,
    schema: StructType,
    schema_by_file: Mapping[str, StructType] | None = None,
) -> DataFrame:
    """Parse non-empty, non-header lines, adding typed columns and a ``malformed`` flag.

    Fields are read by position using ``schema``, unless ``schema_by_file`` overrides it for the
    line's ``file_name``. Columns missing from a file and missing trailing fields are null. A line
    with a stray quote or too many fields is malformed, and all its parsed columns are null.
    """
    overrides = dict(schema_by_file or {})
    types = {
        field.name: field.dataType
        for struct in (schema, *overrides.values())
        for field in struct
    }

    def build_per_file_expr(get_value):
        expr = lit(get_value(schema))
        for file_name, struct in overrides.items():
            expr = when(col("file_name") == file_name, get_value(struct)).otherwise(
                expr
            )
        return expr

    def get_raw_field(name):
        index = build_per_file_expr(
            lambda struct: struct.names.index(name) if name in struct.names else -1
        )
        return when(~col("malformed"), get("_fields", index))

    is_malformed = coalesce(array_size("_fields") > build_per_file_expr(len), lit(True))
    return (
        _split_data_lines(lines)
        .withColumn("malformed", is_malformed)
        .withColumns({name: get_raw_field(name) for name in types})
        .withColumns(
            {name: csv_fields.parse_field(col(name), types[name]) for name in types}
        )
        .drop("_fields")
    )


def get_common_header(lines: DataFrame) -> list[str] | None:
    """Return the column names from the header shared by all files, or None if there are no lines."""
    headers = _parse_headers(lines).select("_names").distinct().take(2)
    if not headers:
        return None
    if len(headers) > 1 or headers[0][0] is None:
        raise ValueError(
            f"The files need one readable header, but have {[r[0] for r in headers]}"
        )
    return [column_name(name) for name in headers[0][0]]


def _type_rank(text: Column) -> Column:
    """Return 0 for an integer, 1 for a decimal, 2 for any other text, and null for a missing value."""
    numeric_rank = when(csv_fields.is_integer(text), 0).when(
        csv_fields.is_decimal(text), 1
    )
    return when(csv_fields.is_present(text), numeric_rank.otherwise(2))


def infer_common_schema(lines: DataFrame) -> StructType:
    """Infer the schema shared by all files, using the narrowest type that fits each column."""
    names = get_common_header(lines) or []
    type_by_rank = {0: LongType(), 1: DoubleType()}
    valid_lines = _split_data_lines(lines).where(array_size("_fields") <= len(names))
    fields = valid_lines.select(posexplode("_fields"))
    rank_by_pos = dict(
        fields.groupBy("pos").agg(F.max(_type_rank(col("col")))).collect()
    )
    return StructType(
        [
            StructField(name, type_by_rank.get(rank_by_pos.get(pos), StringType()))
            for pos, name in enumerate(names)
        ]
    )


def infer_file_schemas(lines: DataFrame, file_keys: Sequence[str]) -> DataFrame:
    """Return the name, narrowest type and missing-value count of each column in each file.

    Inference uses every well-formed line rather than a sample. Fields are pre-aggregated before
    the join with the headers, so shuffle volume does not grow with file size.
    """
    keys = list(file_keys)
    text = col("col")
    field_stats = (
        _split_data_lines(lines)
        .select(
            *keys, array_size("_fields").alias("width"), posexplode_outer("_fields")
        )
        .groupBy(*keys, "width", col("pos").alias("field"))
        .agg(
            count("*").alias("lines"),
            count_if(csv_fields.is_present(text)).alias("present"),
            F.max(_type_rank(text)).alias("generality"),
        )
    )
    headers = (
        _parse_headers(lines)
        .groupBy(*keys)
        .agg(min_by("_names", "line_id").alias("_names"))
    )
    valid_stats = materialize(
        field_stats.join(headers, keys)
        .where(col("width") <= array_size("_names"))
        .drop("_names")
    )
    line_counts = (
        valid_stats.where(col("field") == 0)
        .groupBy(*keys)
        .agg(F.sum("lines").alias("lines"))
    )
    column_stats = valid_stats.groupBy(*keys, "field").agg(
        F.sum("present").alias("present"), F.max("generality").alias("generality")
    )
    inferred_type = get(
        lit(["bigint", "double", "string"]), coalesce("generality", lit(2))
    )
    return (
        headers.select(*keys, posexplode("_names").alias("field", "column_name"))
        .join(column_stats, [*keys, "field"], "left")
        .join(line_counts, keys, "left")
        .fillna(0, ["lines", "present"])
        .select(
            *keys,
            (col("field") + 1).alias("column_no"),
            "column_name",
            inferred_type.alias("inferred_type"),
            col("present").alias("n_present"),
            (col("lines") - col("present")).alias("n_missing"),
        )
    )
