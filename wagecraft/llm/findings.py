"""Join a job's findings for a subset of rows back onto the full corpus."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, struct, xxhash64

from wagecraft.functions.numbers import quote_identifier
from wagecraft.operators.joins import broadcast_if_small

# Rows are keyed by both id and text, so that null and duplicate ids are safe to join on.
ROW_KEY_COLUMNS = ["id_key", "text_key"]


def row_key(id_col: str, text_col: str) -> list[Column]:
    """Hash the id and text columns into the ``ROW_KEY_COLUMNS``, which are never null."""
    source_cols = (id_col, text_col)
    return [
        xxhash64(quote_identifier(name)).alias(key)
        for name, key in zip(source_cols, ROW_KEY_COLUMNS, strict=True)
    ]


def temp_column_name() -> str:
    """Generate a temporary column name that will not collide with the caller's columns."""
    return f"_{uuid.uuid4().hex}"


def join_findings(
    documents_df: DataFrame,
    findings_df: DataFrame,
    id_col: str,
    text_col: str,
    derive_columns: Callable[[Column], Mapping[str, Column]],
) -> DataFrame:
    """Left-join findings onto the documents and add the columns built by ``derive_columns``.

    ``derive_columns`` receives a row's findings as a struct, which is null if there are none.
    ``findings_df`` must be unique on ``ROW_KEY_COLUMNS``. It is broadcast when small enough, which
    avoids shuffling the texts.
    """
    temp_col = temp_column_name()
    finding = col(temp_col)
    findings_struct_df = broadcast_if_small(findings_df).select(
        struct("*").alias(temp_col)
    )
    id_key, text_key = row_key(id_col, text_col)
    join_condition = (id_key == finding.id_key) & (text_key == finding.text_key)
    return (
        documents_df.join(findings_struct_df, join_condition, "left")
        .withColumns(dict(derive_columns(finding)))
        .drop(temp_col)
    )
