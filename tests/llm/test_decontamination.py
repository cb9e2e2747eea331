"""Tests for benchmark decontamination. The questions are synthetic."""

import re

import pyarrow.parquet as pq
import pytest

from tests.compare import assert_rows_equal
from tests.llm.samples import random_text
from wagecraft.llm import queries
from wagecraft.llm.decontamination import Decontaminator
from wagecraft.operators.joins import BROADCAST_SETTING

QUESTION_TEMPLATE = (
    "{0} walks {1} {2} to visit {3} and then {4} rests beside the river while {5} walks {6} {7} "
    "more. How far from home is {8} when {9} finally stops?"
)
ORIGINAL_QUESTION = QUESTION_TEMPLATE.format(
    "Mara", 3, "miles", "Tobin", "Mara", "Tobin", 5, "miles", "Mara", "she"
)
SUBSTITUTED_QUESTION = QUESTION_TEMPLATE.format(
    "Ivo", "1,200.5", "km", "Zoë", "Ivo", "Zoë", "nine", "km", "Ivo", "he"
)
INCONSISTENT_QUESTION = QUESTION_TEMPLATE.format(
    "Ivo", 4, "km", "Zoë", "Ana", "Raj", 7, "cups", "Lea", "he"
)
PASSAGE = random_text(1, 80)
NUMERIC_TEXT = " ".join(str(7 * i) for i in range(20))
SHORT_QUESTION = "name the largest moon of Saturn"

BENCHMARK_ITEMS = [
    *enumerate(
        [None, ORIGINAL_QUESTION, PASSAGE, NUMERIC_TEXT, "of", ORIGINAL_QUESTION]
    ),
    (None, SHORT_QUESTION),
]

CLEAN_RESULT = (False, 0, None, False)
CASES = [
    (
        f"{random_text(2, 30)} {ORIGINAL_QUESTION} {random_text(3, 30)}",
        (True, 1, 1, False),
    ),
    (ORIGINAL_QUESTION.lower().replace(".", "\n"), (True, 1, 1, False)),
    (ORIGINAL_QUESTION.upper(), (True, 1, 1, False)),
    (PASSAGE.title(), (True, 1, 2, False)),
    (f"Exercise: {SUBSTITUTED_QUESTION} {INCONSISTENT_QUESTION}", (True, 1, 1, True)),
    (f"{PASSAGE} {ORIGINAL_QUESTION} " * 50, (True, 2, 1, False)),
    (" ".join(PASSAGE.split()[20:33]), (True, 1, 2, False)),
    (f"values: {NUMERIC_TEXT}", (True, 1, 3, False)),
    (f"quiz: {SHORT_QUESTION}!", (True, 1, None, False)),
    (INCONSISTENT_QUESTION, CLEAN_RESULT),
    (" ".join(PASSAGE.split()[20:32]), CLEAN_RESULT),
    (" ".join(str(3 * i) for i in range(60)), CLEAN_RESULT),
    ("of", CLEAN_RESULT),
    ("", CLEAN_RESULT),
    (None, CLEAN_RESULT),
]


@pytest.fixture
def decontaminator(frame):
    return Decontaminator(frame("item_id long, text string", BENCHMARK_ITEMS))


def test_flags_copies_and_consistent_substitutions_but_not_near_misses(
    documents, decontaminator
):
    assessed_df = decontaminator.assess(
        documents([(i, text) for i, (text, _) in enumerate(CASES)])
    )
    columns = ["doc_id", "contaminated", "n_items", "item_id", "reparameterised"]
    assert_rows_equal(
        assessed_df.select(*columns),
        [(i, *expected) for i, (_, expected) in enumerate(CASES)],
    )


def test_preserves_clean_rows_with_broadcast_disabled(frame, setting, decontaminator):
    setting(BROADCAST_SETTING, -1)
    rows = [
        (doc_id, text, expected == CLEAN_RESULT)
        for doc_id in (None, 1, 1)
        for text, expected in CASES
    ]
    clean_df = decontaminator.keep_clean(
        frame("doc_id long, text string, n_items boolean", rows)
    )
    assert_rows_equal(clean_df, [row for row in rows if row[2]])


def test_flags_reparameterised_questions_with_many_slots(frame, documents):
    miles_template = (
        "{0} ran {1} miles on Monday, {2} miles on Tuesday, {3} miles on Wednesday and {4} miles "
        "on Friday. How many miles did {5} run?"
    )
    money_template = "{} has ${}, {} has ${}, {} has ${} and {} has ${}."
    mean_template = "What is the mean of {} and {}?"
    other_numbers = " ".join(map(str, range(500, 520)))
    items = [
        miles_template.format("Mara", 3, 5, 4, 6, "Mara"),
        money_template.format("Tom", 12, "Ana", 15, "Raj", 9, "Lea", 20),
        mean_template.format(" ".join(map(str, range(200, 220))), 1),
        NUMERIC_TEXT,
    ]
    miles_variant = miles_template.format("Ivo", 7, 2, 9, 8, "Ivo")
    no_match = (None, 0.0, False)
    cases = [
        (miles_template.format("Mara", 7, 2, 9, 8, "Mara"), (0, 1.0, True)),
        (miles_template.format("Mara", 7, 2, 9, 8, "Mara").lower(), (0, 1.0, True)),
        (f"{random_text(2, 30)} {miles_variant} {random_text(3, 30)}", (0, 1.0, True)),
        (miles_variant.replace("Tuesday,", "Tuesday, then"), (0, 1.0, True)),
        (miles_variant.removeprefix("Ivo ran "), (0, 23 / 25, True)),
        (miles_variant.partition(" How")[0], (0, 19 / 25, True)),
        (money_template.format("Ivo", 1, "Zoë", 2, "Kim", 3, "Max", 4), (1, 1.0, True)),
        (mean_template.format(other_numbers, 2), (2, 1.0, True)),
        (miles_template.format("Ivo", 7, 2, 9, 8, "Zoë"), no_match),
        (money_template.format("Ivo", 1, "Ivo", 2, "Ivo", 3, "Ivo", 4), no_match),
        (f"see pages {other_numbers} and 2", no_match),
        (f"0 7 14 21 28 35 42 49 {other_numbers}", no_match),
    ]
    decontaminator = Decontaminator(
        frame("item_id long, text string", enumerate(items))
    )
    assessed_df = decontaminator.assess(
        documents([(i, text) for i, (text, _) in enumerate(cases)])
    )
    columns = ["doc_id", "item_id", "coverage", "reparameterised"]
    assert_rows_equal(
        assessed_df.select(*columns),
        [(i, *expected) for i, (_, expected) in enumerate(cases)],
    )


def test_report_matches_13_gram_overlap_reference(spark, corpus_dir, texts):
    def extract_ngrams(text):
        words = re.findall(r"\w+", (text or "").lower())
        return {tuple(words[i : i + 13]) for i in range(len(words) - 12)}

    items = pq.read_table(f"{corpus_dir}/benchmark.parquet")["text"].to_pylist()
    benchmark_ngrams = set().union(*map(extract_ngrams, items))
    expected = [
        (doc_id, bool(extract_ngrams(text) & benchmark_ngrams))
        for doc_id, text in enumerate(texts)
    ]
    assert any(contaminated for _, contaminated in expected)
    report_df = queries.benchmark_leaks(spark, corpus_dir)
    assert_rows_equal(report_df.select("doc_id", "contaminated"), expected)
