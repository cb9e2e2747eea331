"""Strict parsing of the fields in a single CSV line.

``from_csv`` tolerates stray quotes and supports only one null token. These expressions detect
malformed lines and run entirely in the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    transform,
    when,
)
from pyspark.sql.types import DataType, DoubleType, LongType

# Tokens parsed as null. Matching is case-sensitive: NONE is a valid degree and a valid major.
NULL_TOKENS = ("", "NA", "N/A", "n/a", "#N/A", "<NA>", "NULL", "null", "NaN", "nan")

# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_FIELD_PATTERN = r'"(?:[^"]++|"")*+"|[^",]*+'
_LINE_PATTERN = rf"\A(?:{_FIELD_PATTERN})(?:,(?:{_FIELD_PATTERN}))*+\z"
_INTEGER_PATTERN = r"\A *+[+-]?[0-9]{1,18} *+\z"
_WHOLE_NUMBER_PATTERN = r"\A *+([+-]?[0-9]{1,18})(?:\.0)? *+\z"
_DECIMAL_PATTERN = (
    r"\A *+[+-]?(?:[0-9]++(?:\.[0-9]*+)?|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+\z"
)


def strip_bom(line: Column) -> Column:
    return regexp_replace(line, r"\A\uFEFF", "")


def is_well_formed(line: Column) -> Column:
    """Check whether every quote in ``line`` belongs to a fully quoted field."""
    return line.rlike(_LINE_PATTERN)


def split_fields(line: Column) -> Column:
    """Split ``line`` into unquoted fields, or return null if its quoting is malformed."""
    raw_fields = regexp_extract_all(
        concat(line, lit(",")), lit(f"({_FIELD_PATTERN}),"), 1
    )
    unquoted = transform(raw_fields, _unquote)
    return when(~line.contains('"'), split(line, ",")).when(
        line.rlike(_LINE_PATTERN), unquoted
    )


def is_field_continuation(line: Column) -> Column:
    """Check whether ``line`` looks like the end of a quoted field opened on an earlier line."""
    return line.rlike(rf'\A(?:[^"]++|"")*+"(?:,(?:{_FIELD_PATTERN}))*+\z')


def _unquote(field: Column) -> Column:
    inner = field.substr(lit(2), length(field) - 2)
    return when(field.startswith('"'), replace(inner, lit('""'), lit('"'))).otherwise(
        field
    )


def is_present(text: Column) -> Column:
    return text.isNotNull() & ~text.isin(*NULL_TOKENS)


def is_integer(text: Column) -> Column:
    return text.rlike(_INTEGER_PATTERN)


def is_decimal(text: Column) -> Column:
    return text.rlike(_DECIMAL_PATTERN)


def parse_field(text: Column, data_type: DataType) -> Column:
    """Cast an unquoted field to ``data_type``; null tokens and unparsable values become null."""
    if isinstance(data_type, LongType):
        digits = regexp_extract(text, _WHOLE_NUMBER_PATTERN, 1)
        return digits.try_cast("bigint")
    if isinstance(data_type, DoubleType):
        return when(is_decimal(text), text.cast("double"))
    return when(is_present(text), text.try_cast(data_type))
