"""Reassemble multiline CSV records, whose quoted fields contain line breaks.

A line continues a record if an odd number of quotes precede it in its file. This is a prefix sum,
so a file of any size can still be read in parallel, unlike with Spark's ``multiLine`` reader.
Only lines that open or close a quoted field enter the sum, and single-line records stay in place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_size,
    bool_and,
    col,
    collect_list,
    concat,
    count,
    explode,
    expr,
    get,
    inline,
    least,
    left,
    length,
    lit,
    octet_length,
    replace,
    row_number,
    sequence,
    shiftright,
    sort_array,
    struct,
    when,
)

from wagecraft.functions import csv_fields
from wagecraft.operators.joins import join_lookup, materialize_lookup
from wagecraft.runtime import materialize
from wagecraft.sources.csv_lines import read_lines

_STRETCH_LINES = 2**16

# Bin size for the range join: each line is compared only with the spans that overlap its chunk.
_LINES_PER_CHUNK = 64


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Read like ``read_lines``, but return one row per record, numbered by its first line.

    A record may span any number of lines. Lines that do not merge into a well-formed record
    remain separate rows.
    """
    lines = read_lines(spark, path, keep_returns=True)
    if not lines.where(_quote_parity() == 1).isEmpty():
        lines = _merge_multiline_records(lines)
    return lines.withColumn("line_text", _strip_carriage_return(col("line_text")))


def _quote_parity() -> Column:
    """Return 1 if a line has an odd number of quotes, else 0."""
    return (
        octet_length("line_text") - octet_length(replace("line_text", lit('"')))
    ) % 2


def _strip_carriage_return(text: Column) -> Column:
    return when(text.endswith("\r"), left(text, length(text) - 1)).otherwise(text)


def _is_well_formed_line(starts_in_quotes: Column, ends_in_quotes: Column) -> Column:
    """Check whether a line is well-formed after balancing the quotes of fields that span lines."""
    text, quote = col("line_text"), lit('"')
    closed_text = when(ends_in_quotes, concat(text, quote)).otherwise(
        _strip_carriage_return(text)
    )
    opening_quote = when(starts_in_quotes, quote).otherwise("")
    return csv_fields.is_well_formed(concat(opening_quote, closed_text))


def _find_multiline_spans(lines: DataFrame) -> DataFrame:
    """Return the ``first`` and ``last`` line ids of each quoted span that covers multiple lines."""
    block_keys = ["file_path", "stretch"]
    line_count = count("*")
    block_id = expr(f"line_no div {_STRETCH_LINES} AS stretch")
    unbalanced_lines = lines.where(_quote_parity() == 1).select(
        "file_path", block_id, "line_id"
    )
    running_count = F.sum(line_count).over(
        Window.partitionBy("file_path").orderBy("stretch")
    )
    offsets = unbalanced_lines.groupBy(*block_keys).agg(
        (running_count - line_count).alias("earlier")
    )
    block_row_number = row_number().over(
        Window.partitionBy(*block_keys).orderBy("line_id")
    )
    return (
        unbalanced_lines.join(offsets, block_keys)
        .withColumn("pair", shiftright(col("earlier") + block_row_number - 1, 1))
        .groupBy("file_path", "pair")
        .agg(F.min("line_id").alias("first"), F.max("line_id").alias("last"))
        .where(col("first") < col("last"))
        .select("first", "last")
    )


def _add_span_bounds(lines: DataFrame) -> DataFrame:
    """Add the ``first`` and ``last`` line ids of each line's enclosing span, or nulls if it has none."""
    first_chunk, last_chunk, line_chunk = (
        expr(f"`{name}` div {_LINES_PER_CHUNK}")
        for name in ("first", "last", "line_id")
    )
    # Explode chunk ids in two steps to cap array size, as stray quotes can be arbitrarily far apart.
    range_starts = sequence(first_chunk, last_chunk, lit(_STRETCH_LINES))
    chunk_ids = sequence("start", least(last_chunk, col("start") + _STRETCH_LINES - 1))
    bounds = ("first", "last")
    spans_by_chunk = (
        _find_multiline_spans(lines)
        .withColumn("start", explode(range_starts))
        .withColumn("run", explode(chunk_ids))
        .groupBy("run")
        .agg(*(sort_array(collect_list(bound)).alias(f"{bound}s") for bound in bounds))
    )
    joined_df = join_lookup(
        lines.withColumn("run", line_chunk),
        *materialize_lookup(spans_by_chunk),
        ["run"],
    )
    span_index = array_size(F.filter("lasts", lambda last: last < col("line_id")))
    is_in_span = get("firsts", "place") <= col("line_id")
    return joined_df.withColumn("place", span_index).select(
        *lines.columns,
        *(when(is_in_span, get(f"{bound}s", "place")).alias(bound) for bound in bounds),
    )


def _merge_multiline_records(lines: DataFrame) -> DataFrame:
    annotated_df = materialize(_add_span_bounds(lines))
    line_id = col("line_id")
    first = col("first")
    last = col("last")

    # Validate line by line, so the lines between two stray quotes are never collected into one row.
    is_record = bool_and(_is_well_formed_line(line_id > first, line_id < last)).alias(
        "is_record"
    )
    span_validity = (
        annotated_df.where(first.isNotNull()).groupBy("first").agg(is_record)
    )
    span_lines = annotated_df.join(span_validity, "first")
    parts = sort_array(collect_list(struct(*lines.columns))).alias("parts")
    merged_record = col("parts")[0].withField(
        "line_text", array_join("parts.line_text", "\n")
    )
    span_records = (
        span_lines.where("is_record")
        .groupBy("first")
        .agg(parts)
        .select(inline(array(merged_record)))
        .unionByName(span_lines.where("NOT is_record").select(*lines.columns))
    )
    return materialize(span_records).unionByName(
        annotated_df.where(first.isNull()).select(*lines.columns)
    )
