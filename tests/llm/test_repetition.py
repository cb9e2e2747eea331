"""Tests for suffix arrays and the quality rules against brute-force reference implementations."""

import re
from collections import Counter

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.compare import assert_rows_equal, get_query_plan, collect_rows
from tests.llm.samples import random_text, split_words
from wagecraft.llm import queries
from wagecraft.llm.repetition import RepetitionRules
from wagecraft.llm.suffix_array import maximal_repeats, suffix_array

sequence_strategy = st.lists(st.integers(1, 3), max_size=40).map(
    lambda symbols: [*symbols, 0]
)


@settings(deadline=None)
@given(sequence_strategy)
def test_suffix_array_matches_naive_sort(symbols):
    expected = sorted(range(len(symbols)), key=lambda start: symbols[start:])
    assert suffix_array(np.array(symbols)).tolist() == expected


@settings(deadline=None)
@given(sequence_strategy, st.integers(1, 5))
def test_maximal_repeats_match_brute_force(symbols, min_length):
    spans = [
        (a, b)
        for a in range(len(symbols))
        for b in range(a + min_length, len(symbols) + 1)
    ]
    counts = Counter(tuple(symbols[a:b]) for a, b in spans)
    repeated_spans = {(a, b) for a, b in spans if counts[tuple(symbols[a:b])] > 1}
    maximal_spans = [
        (a, b)
        for a, b in repeated_spans
        if not {(a - 1, b), (a, b + 1)} & repeated_spans
    ]
    assert list(
        zip(*maximal_repeats(np.array(symbols), min_length), strict=True)
    ) == sorted(maximal_spans)


def reference_metrics(text):
    words = split_words(text)
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    counts = Counter(ngrams)
    repeated_positions = {
        start + i
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for i in range(5)
    }
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall(r"[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 10 or 100 * len(repeated_positions) > 20 * len(words),
    )


def test_report_matches_reference_metrics(spark, corpus_dir, texts):
    report_df = queries.repetition_quality(spark, corpus_dir)
    expected = [(doc_id, *reference_metrics(text)) for doc_id, text in enumerate(texts)]
    assert_rows_equal(report_df.select(report_df.columns[:7]), expected)
    assert report_df.where("kept AND base_failed").isEmpty()
    assert "Exchange" not in get_query_plan(report_df)


def test_each_threshold_rejects_documents_independently(documents):
    passage = random_text(2, 120)
    long_words = " ".join(letter * 60 for letter in "vwxyz")
    rows = [
        (0, random_text(3, 2_000)),
        (1, f"{passage} {random_text(4, 2_000)} {passage}"),
        (2, f"{long_words} {random_text(5, 90)} {long_words}"),
    ]
    assessed_df = RepetitionRules().assess(documents(rows))
    expected_spans = [{"start": 0, "end": 120}, {"start": 2_120, "end": 2_240}]
    assert sorted(
        collect_rows(
            assessed_df.select("doc_id", "base_failed", "kept", "longest_repeat")
        )
    ) == [
        (0, False, True, 0),
        (1, False, False, 120),
        (2, False, False, 5),
    ]
    assert collect_rows(assessed_df.where("doc_id = 1").select("repeat_spans")) == [
        (expected_spans,)
    ]


def test_rejects_repeated_paragraph_regardless_of_document_length(documents):
    rows = [
        (n, f"{random_text(2, n)} {random_text(4, 1_000)} {random_text(2, n)}")
        for n in (20, 50, 51, 90)
    ]
    assessed_df = RepetitionRules().assess(documents(rows))
    assert_rows_equal(
        assessed_df.select("longest_repeat", "base_failed", "kept"),
        [(20, False, True), (50, False, True), (51, False, False), (90, False, False)],
    )


def test_preserves_valid_rows_regardless_of_ids_and_column_names(frame):
    valid_rows = [
        (None, random_text(6, 20), "no", None),
        *[(1, random_text(7, 20), None, 3)] * 2,
    ]
    docs_df = frame(
        "doc_id long, text string, kept string, row int",
        [*valid_rows, (2, None, "yes", 1)],
    )
    assert_rows_equal(RepetitionRules().keep_good(docs_df), valid_rows)
