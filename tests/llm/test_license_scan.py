"""Tests for the license scanner. The corrupted notices are synthetic."""

import random
import re

import pytest

from tests.compare import assert_rows_equal, collect_rows
from tests.llm.samples import ascii_lower, random_text
from wagecraft.llm import queries
from wagecraft.llm.license_scan import (
    EXACT_NOTICES,
    FUZZY_NOTICES,
    LicenseScanner,
    LicenseNotice,
)

EDGE_CASES = [
    "MIT License",
    "é 🦜 CC-BY cc_by\n\nCc  By",
    "submit license, mit licenses, émit license, Apache --- LICENSE",
    "the GNU General\nPublic License; the Apache License, Version 2.0 " * 2,
]


def reference_exact_matches(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))
    matches = [
        (start, label)
        for label, phrase, _ in EXACT_NOTICES
        for start in range(len(words))
        if words[start : start + len(phrase.split())] == phrase.split()
    ]
    starts = [start for start, _ in matches]
    labels = sorted({label for _, label in matches})
    start_bounds = min(starts, default=None), max(starts, default=None)
    return len(words), len(matches), *start_bounds, ",".join(labels)


def edit_distance(source, target):
    row = list(range(len(target) + 1))
    for i, a in enumerate(source, 1):
        prev_row, row = row, [i]
        for j, b in enumerate(target, 1):
            row.append(min(prev_row[j] + 1, row[-1] + 1, prev_row[j - 1] + (a != b)))
    return row[-1]


def apply_random_edits(phrase, n_edits, rng):
    for _ in range(n_edits):
        pos = rng.randrange(len(phrase) + 1)
        inserted, n_deleted = rng.choice(
            [("q", 0), ("q", 1), ("", 1), ("é", 1), (" ", 0)]
        )
        phrase = phrase[:pos] + inserted + phrase[pos + n_deleted :]
    return " ".join(phrase.split())


def test_report_includes_all_exact_matches(spark, documents, texts, tmp_path):
    rows = list(enumerate(texts + EDGE_CASES))
    documents(rows).write.parquet(f"{tmp_path}/documents.parquet")
    report_df = queries.license_notices(spark, str(tmp_path))
    assert_rows_equal(
        report_df.select(report_df.columns[:6]),
        [(doc_id, *reference_exact_matches(text)) for doc_id, text in rows],
    )
    for exact_labels, labels, score in collect_rows(
        report_df.select("base_labels", "labels", "score")
    ):
        assert not exact_labels or (
            set(exact_labels.split(",")) <= set(labels.split(",")) and score == 1
        )
        assert (score > 0) == bool(labels)


def test_fuzzy_notices_match_iff_within_max_edits(documents):
    rng = random.Random(0)
    cases = [
        (notice, f"xx {apply_random_edits(notice.phrase, n_edits, rng)} yy")
        for notice in FUZZY_NOTICES
        for n_edits in [*range(notice.max_edits + 2)] * 6
    ]
    scanned_df = LicenseScanner().scan(
        documents([(i, text) for i, (_, text) in enumerate(cases)])
    )
    for doc_id, text, _, matches in collect_rows(scanned_df):
        notice, words = cases[doc_id][0], text.split()
        candidates = [
            " ".join(words[start:end]) for start in range(3) for end in (-2, -1, None)
        ]
        min_edits = min(
            edit_distance(notice.phrase, candidate) for candidate in candidates
        )
        notice_matches = [
            match
            for match in matches
            if LicenseNotice(*list(match.values())[:3]) == notice
        ]
        assert [match["edits"] for match in notice_matches] == [min_edits] * (
            min_edits <= notice.max_edits
        ), text
        for match in notice_matches:
            assert (
                edit_distance(notice.phrase, text[match["start"] : match["end"]])
                == min_edits
            )


def test_span_offsets_refer_to_original_text(frame):
    notice = "GNU  Genera1\n * Publc License"
    text = f"🦜 é {random_text(1, 50)} ({notice})."
    docs_df = frame(
        "doc_id long, text string, n_words string", [(None, text, "many")] * 2
    )
    for _, _, n_words, (match,) in collect_rows(LicenseScanner().scan(docs_df)):
        assert (n_words, match["label"], match["edits"], match["word"]) == (
            56,
            "gpl",
            2,
            52,
        )
        assert text[match["start"] : match["end"]] == notice


def test_rejects_notice_too_short_for_its_seeds():
    with pytest.raises(ValueError, match="too short"):
        LicenseScanner((LicenseNotice("gpl", "gpl", 2),))
