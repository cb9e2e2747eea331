"""Corpus-level queries that return one row per document.

Each query takes a Spark session and a directory containing the ``documents`` and ``benchmark``
Parquet tables. Large values are replaced by hashes, so two runs can be compared without
transferring texts or token ids.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    array_sort,
    coalesce,
    col,
    concat_ws,
    crc32,
    lit,
    sha2,
    size,
    transform,
    zeroifnull,
)

from wagecraft.llm.byte_bpe import ByteBpe
from wagecraft.llm.decontamination import Decontaminator
from wagecraft.llm.jaccard import JaccardJoin
from wagecraft.llm.license_scan import EXACT_NOTICES, LicenseScanner
from wagecraft.llm.line_dedup import LineDeduplicator
from wagecraft.llm.repetition import RepetitionRules
from wagecraft.llm.secret_scan import SECRET_PATTERNS, SecretScanner
from wagecraft.llm.token_counts import TokenCounter
from wagecraft.llm.token_store import TokenStore
from wagecraft.llm.vocabulary import Vocabulary
from wagecraft.runtime import new_scratch_path

# The same byte-level vocabulary as a tokenizer definition and a rank file, both in $TOKENIZER_DIR.
TOKENIZER_FILE = "byte_bpe_50k.json"
RANK_FILE = "byte_bpe_50k.tiktoken"

CONTEXT_TOKENS = 1024


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def _texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text")


def repetition_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's repetition metrics and whether it passes the quality filter."""
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    quality_cols = ["base_failed", "kept", "covered_fraction", "longest_repeat"]
    return (
        RepetitionRules()
        .assess(_texts(spark, data_dir))
        .select("doc_id", *count_cols, *quality_cols)
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact token count and whether it exceeds the context length."""
    counts_df = TokenCounter(Vocabulary.read(spark, TOKENIZER_FILE)).count(
        _texts(spark, data_dir)
    )
    over_limit = (col("n_tokens") > CONTEXT_TOKENS).alias("over_limit")
    return counts_df.select(
        "doc_id", "n_bytes", "n_tokens", over_limit, "n_chunks", "n_widenings"
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secrets as ``kind:start:end``, plus pattern match counts and hash."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(formatted, ",")

    pattern_kinds = [pattern.kind for pattern in SECRET_PATTERNS]
    scanned_df = SecretScanner().scan(_texts(spark, data_dir))
    return scanned_df.select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in pattern_kinds
        ),
        sha2(format_spans(filter_by_kind(*pattern_kinds)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's count of dropped boilerplate lines and a hash of the cleaned text."""
    deduplicated_df = LineDeduplicator().deduplicate(_texts(spark, data_dir))
    digest = sha2(coalesce("text", lit("")), 256).alias("kept_sha256")
    return deduplicated_df.select("doc_id", "n_lines", "n_dropped", digest)


def jaccard_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at 85% Jaccard similarity of their four-word shingles."""
    return JaccardJoin(shingle_words=4, threshold=0.85).components(
        _texts(spark, data_dir)
    )


def token_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as compressed token ids and return each document's offset and checksum."""
    store = TokenStore(spark, new_scratch_path(spark))
    store.write(_texts(spark, data_dir), Vocabulary.read(spark, TOKENIZER_FILE))
    checksum = crc32("packed_ids").alias("ids_crc32")
    return store.documents().select("doc_id", "start", "n_tokens", checksum)


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses each document matches by exact name and by any known wording.

    ``score`` is the best match score, or 0 if there is no match.
    """

    def format_labels(matches: Column) -> Column:
        return array_join(array_sort(array_distinct(matches.label)), ",")

    exact_phrases = [notice.phrase for notice in EXACT_NOTICES]
    notices = col("notices")
    exact_matches = col("exact")
    scanned_df = LicenseScanner().scan(_texts(spark, data_dir))
    spans = transform(
        notices, lambda match: concat_ws(":", match.label, match.start, match.end)
    )
    return scanned_df.withColumn(
        "exact",
        F.filter(
            notices,
            lambda match: (match.max_edits == 0) & match.phrase.isin(exact_phrases),
        ),
    ).select(
        "doc_id",
        "n_words",
        size(exact_matches).cast("long").alias("n_base"),
        array_min(exact_matches.word).alias("first_word"),
        array_max(exact_matches.word).alias("last_word"),
        format_labels(exact_matches).alias("base_labels"),
        format_labels(notices).alias("labels"),
        zeroifnull(array_max(notices.score)).alias("score"),
        array_join(array_distinct(spans), ",").alias("spans"),
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item, verbatim or with substituted values."""
    decontaminator = Decontaminator(read_table(spark, data_dir, "benchmark"))
    return decontaminator.assess(_texts(spark, data_dir)).drop("text")


def encode_documents(documents: DataFrame) -> DataFrame:
    """Encode documents to ``packed_ids`` with the rank file, and hash the ids and decoded bytes."""
    codec = ByteBpe(Vocabulary.read(documents.sparkSession, RANK_FILE))
    return codec.round_trip(documents).select(
        "doc_id",
        "n_tokens",
        sha2("packed_ids", 256).alias("ids_sha256"),
        sha2("decoded_bytes", 256).alias("decoded_sha256"),
        "n_split_tokens",
        "packed_ids",
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each document as byte-level BPE ids, decode them, and return a hash of each result."""
    return encode_documents(_texts(spark, data_dir)).drop("packed_ids")
