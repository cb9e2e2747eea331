"""Preprocessing pipeline that turns raw documents into token ids for training.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All
stages but the last preserve their input columns. The last returns each document's token ids.

Null or empty texts fail the quality rules. See each stage's operator for how it handles null and
duplicate ids. Every stage accepts an empty table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, struct

from wagecraft.llm.decontamination import Decontaminator
from wagecraft.llm.jaccard import JaccardJoin
from wagecraft.llm.line_dedup import LineDeduplicator
from wagecraft.llm.queries import encode_documents, read_table
from wagecraft.llm.repetition import RepetitionRules
from wagecraft.runtime import materialize_result


def drop_repetitive(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents that are too short or too repetitive."""
    return RepetitionRules().keep_good(docs)


def drop_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove boilerplate lines from each text and recompute ``n_chars``. No rows are dropped."""
    nested_df = docs.select("doc_id", "text", struct("*").alias("row"))
    updated_row = col("row").withField("text", col("text"))
    if "n_chars" in docs.columns:
        updated_row = updated_row.withField(
            "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
        )
    return (
        LineDeduplicator()
        .deduplicate(nested_df)
        .select(updated_row.alias("row"))
        .select("row.*")
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id per near-duplicate cluster (Jaccard >= 0.8 on five-word shingles)."""
    return JaccardJoin(shingle_words=5, threshold=0.8).deduplicate(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Filter out documents that contain an item from the ``benchmark`` table."""
    return Decontaminator(read_table(spark, sf_dir, "benchmark")).keep_clean(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each text as byte-level BPE ids, then decode them as a round-trip check."""
    return encode_documents(docs)


STAGES = [
    ("quality_rules", drop_repetitive),
    ("line_dedup", drop_shared_lines),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("byte_bpe", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply ``STAGES`` to the ``documents`` table.

    Each stage's output is materialized as Parquet in the shared directory and read back by the next
    stage. It is deleted once that next stage's output has been written.
    """

    def run_stages(n_stages: int) -> DataFrame:
        if not n_stages:
            return read_table(spark, sf_dir, "documents")
        _, stage = STAGES[n_stages - 1]
        return materialize_result(
            spark, lambda: stage(spark, run_stages(n_stages - 1), sf_dir)
        )

    return run_stages(len(STAGES))
