"""Quality filters that reject short or repetitive documents.

Spam, templated pages and generation loops are highly repetitive. A suffix array over each
document's words finds all maximal repeats of any length at once, whereas n-gram rules would need
a separate pass for each n.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, greatest, lit, struct

from wagecraft.functions.arrays import find_run_starts
from wagecraft.functions.numbers import quote_identifier
from wagecraft.llm.columnar import (
    TextSegments,
    RaggedArray,
    with_kernel_columns,
    split_words,
    build_struct_lists,
    sanitize_text,
)
from wagecraft.llm.suffix_array import maximal_repeats, merge_spans

# Characters that are frequent in markup, tables and spam, and rare in prose.
SYMBOLS = b"#*$%&|<>"

_IS_SYMBOL = bytes(byte in SYMBOLS for byte in range(256))

_METRICS_SCHEMA = """
    n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long,
    repeat_chars long, longest_repeat long, repeat_spans array<struct<start: long, end: long>>
"""


@dataclass(frozen=True)
class RepetitionRules:
    """Thresholds for document length and for repeats of at least ``min_repeat_words`` words.

    Words are split on ASCII whitespace and compared exactly. Rows are evaluated independently, so
    ids may be null or duplicated. A null or empty text has no words and is rejected.
    """

    min_repeat_words: int = 5
    min_words: int = 10
    max_repeat_word_percent: int = 20
    max_covered_fraction: float = 0.3
    max_longest_repeat: int = 50

    def assess(self, documents: DataFrame, text_col: str = "text") -> DataFrame:
        """Add repetition metrics and pass/fail flags to each document.

        * ``n_words`` and ``word_chars``: the number of words and their total code points
        * ``n_symbols``: occurrences of ``SYMBOLS``
        * ``n_dup_lines``: non-blank lines that duplicate an earlier line
        * ``repeat_spans``: the union of all repeat occurrences, as zero-based word positions
        * ``n_repeat_words`` and ``repeat_chars``: the words in these spans and their code points
        * ``covered_fraction``: ``repeat_chars`` / ``word_chars``, or 0 if there are no words
        * ``longest_repeat``: length in words, or 0 if there are no repeats
        * ``base_failed``: the document has too few words, or too high a share of them in repeats
        * ``kept``: not ``base_failed``, with covered fraction and longest repeat within limits
        """
        kernel = partial(_compute_metrics, min_repeat_words=self.min_repeat_words)
        metrics_df = with_kernel_columns(
            documents, sanitize_text(text_col), kernel, _METRICS_SCHEMA
        )
        n_words = col("n_words")
        n_repeat_words = col("n_repeat_words")
        coverage = col("repeat_chars") / greatest("word_chars", lit(1))
        failed = (n_words < self.min_words) | (
            100 * n_repeat_words > self.max_repeat_word_percent * n_words
        )
        within_limits = (coverage <= self.max_covered_fraction) & (
            col("longest_repeat") <= self.max_longest_repeat
        )
        return metrics_df.withColumns(
            {
                "covered_fraction": coverage,
                "base_failed": failed,
                "kept": ~failed & within_limits,
            }
        )

    def keep_good(self, documents: DataFrame, text_col: str = "text") -> DataFrame:
        """Return the rows that pass the quality filters, with their columns unchanged."""
        nested_df = documents.select(
            struct("*").alias("row"), col(quote_identifier(text_col)).alias("text")
        )
        return self.assess(nested_df).where("kept").select("row.*")


def _compute_metrics(texts: pa.Array, min_repeat_words: int) -> dict[str, Any]:
    n_rows, words = len(texts), split_words(texts)
    n_words = np.bincount(words.rows, minlength=n_rows)
    row_offsets = np.append(0, np.cumsum(n_words + 1))

    # Concatenate the batch into one sequence, giving each text its own alphabet and sentinel.
    positions = np.arange(len(words.rows)) + words.rows
    symbols = np.repeat(np.arange(n_rows) * (len(words.distinct) + 1), n_words + 1)
    symbols[positions] += words.codes + 1
    char_offsets = np.zeros(len(symbols) + 1, np.int64)
    char_offsets[positions + 1] = pc.utf8_length(words.distinct).to_numpy()[words.codes]
    np.cumsum(char_offsets, out=char_offsets)

    starts, ends = maximal_repeats(symbols, min_repeat_words)
    longest_repeat = np.zeros(n_rows, np.int64)
    np.maximum.at(
        longest_repeat, np.searchsorted(row_offsets, starts, "right") - 1, ends - starts
    )
    starts, ends = merge_spans(starts, ends)
    span_rows = np.searchsorted(row_offsets, starts, "right") - 1

    def sum_by_row(values: np.ndarray) -> np.ndarray:
        return np.bincount(span_rows, values, n_rows).astype(np.int64)

    text_bytes = RaggedArray.of_bytes(texts)
    is_symbol = np.frombuffer(text_bytes.values.tobytes().translate(_IS_SYMBOL), bool)
    return {
        "n_words": n_words,
        "word_chars": np.diff(char_offsets[row_offsets]),
        "n_symbols": text_bytes.count(is_symbol),
        "n_dup_lines": _count_duplicate_lines(texts),
        "n_repeat_words": sum_by_row(ends - starts),
        "repeat_chars": sum_by_row(char_offsets[ends] - char_offsets[starts]),
        "longest_repeat": longest_repeat,
        "repeat_spans": build_struct_lists(
            span_rows,
            n_rows,
            start=starts - row_offsets[span_rows],
            end=ends - row_offsets[span_rows],
        ),
    }


def _count_duplicate_lines(texts: pa.Array) -> np.ndarray:
    lines = TextSegments.of(pc.split_pattern(texts, "\n")).without_blanks()
    run_starts = find_run_starts(
        np.sort(lines.rows * len(lines.distinct) + lines.codes)
    )
    return np.bincount(np.delete(lines.rows, run_starts), minlength=len(texts))
