"""Tests for the secret scanner. All credentials here are fake and grant no access."""

import math
import random
import re
import string
from collections import Counter

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.compare import assert_rows_equal, collect_rows
from tests.llm.samples import sha256
from wagecraft.llm import queries
from wagecraft.llm.secret_scan import SecretScanner, window_entropies

ASSIGNMENT_PATTERN = r"""(?ai)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([a-z0-9+/_.=-]+)"""
SECRET_PATTERNS = [
    ("assign", ASSIGNMENT_PATTERN, 6),
    ("access", "(AKIA[A-Z0-9]+)", 20),
    ("hex", "([0-9a-f]+)", 24),
]

ALPHABETS = {
    "entropy_hex": "0123456789ABCDEF",
    "entropy_upper": string.ascii_uppercase + string.digits,
    "entropy_base64": string.ascii_letters + string.digits + "+/",
}


def generate_fake_key(seed, alphabet, length=40):
    return "".join(random.Random(seed).choices(alphabet, k=length))


FAKE_SECRET_TEXTS = [
    'é🦜 PassWord\' : "madeup.99" token=short secret=token=notreal api_key='
    + "ab12" * 6,
    "token=token: skipped ſecret=notreal APIKEY:notreal",
    "AKIA" + "X" * 15 + " AKIA" + "X" * 16 + " AKIAAKIA" + "1" * 24 + " " + "f" * 23,
    *(f"key {generate_fake_key(1, alphabet)}." for alphabet in ALPHABETS.values()),
]


def reference_pattern_spans(text):
    matches = [
        (match.start(), rank, f"{kind}:{match.start()}:{match.end()}")
        for rank, (kind, pattern, min_length) in enumerate(SECRET_PATTERNS)
        for match in re.finditer(pattern, text or "")
        if len(match[1]) >= min_length
    ]
    return [span for _, _, span in sorted(matches)]


@given(st.text("abc01", max_size=60), st.integers(1, 12))
def test_sliding_window_entropies_match_reference(text, window):
    window_counts = [
        Counter(text[i : i + window]).values() for i in range(len(text) - window + 1)
    ]
    expected = [
        -sum(n / window * math.log2(n / window) for n in counts)
        for counts in window_counts
    ]
    assert list(window_entropies(text, window)) == pytest.approx(expected, abs=1e-9)


def test_report_includes_all_matches_and_spans(spark, documents, texts, tmp_path):
    rows = list(enumerate(texts + FAKE_SECRET_TEXTS))
    scanner = SecretScanner()
    documents(rows).write.parquet(f"{tmp_path}/documents.parquet")
    expected = []
    for doc_id, text in rows:
        pattern_spans = reference_pattern_spans(text)
        spans = [":".join(map(str, span)) for span in scanner.spans(text or "")]
        assert [
            span for span in spans if not span.startswith("entropy")
        ] == pattern_spans
        counts = [
            sum(span.startswith(kind) for span in pattern_spans)
            for kind, _, _ in SECRET_PATTERNS
        ]
        expected.append(
            (doc_id, *counts, sha256(",".join(pattern_spans)), ",".join(spans))
        )
    assert_rows_equal(queries.secret_spans(spark, str(tmp_path)), expected)


@pytest.mark.parametrize("kind", ALPHABETS)
def test_detects_and_classifies_random_keys_with_high_recall(kind):
    keys = [generate_fake_key(seed, ALPHABETS[kind]) for seed in range(300)]
    detected_kinds = [
        [span.kind for span in SecretScanner().spans(f"use {key} here")] for key in keys
    ]
    assert sum(kind in kinds for kinds in detected_kinds) >= 0.97 * len(keys)


@pytest.mark.parametrize(
    ("alphabet", "length", "share"),
    [
        *(
            (string.ascii_letters + string.digits, length, 0.85)
            for length in range(20, 24)
        ),
        (string.ascii_letters, 20, 0.85),
        (string.ascii_letters, 40, 0.97),
        (string.ascii_lowercase, 40, 0.9),
        (string.ascii_uppercase, 40, 0.9),
    ],
)
def test_detects_short_and_alphabetic_keys(alphabet, length, share):
    keys = [generate_fake_key(seed, alphabet, length) for seed in range(300)]
    assert sum(
        bool(SecretScanner().spans(f"use {key} here")) for key in keys
    ) >= share * len(keys)


def test_scan_flags_short_and_alphabetic_keys_but_not_long_identifiers(documents):
    # Both keys are fake.
    keys = ["q7ZrK2vXm9TbW4yHc8Ln", "QzXkVbJwRmYpFgTnHcLdWsKv"]
    identifiers = [
        "AbstractSingletonProxyFactoryBean",
        "getElementsByTagNameNS",
        "DEFAULT_BROADCAST_TIMEOUT",
        "Donaudampfschifffahrtsgesellschaft",
        "usr/share/doc/packages",
    ]
    scanned_df = SecretScanner().scan(
        documents([(None, text) for text in keys + identifiers])
    )
    key_spans = [
        (key, [{"kind": "entropy_base64", "start": 0, "end": len(key)}]) for key in keys
    ]
    expected = dict(key_spans) | {identifier: [] for identifier in identifiers}
    assert dict(collect_rows(scanned_df.select("text", "secrets"))) == expected


def test_isolates_key_within_low_entropy_text():
    key = generate_fake_key(2, ALPHABETS["entropy_base64"])
    (span,) = SecretScanner().spans("z" * 200 + key + "z" * 200)
    assert 190 <= span.start <= 202 and 238 <= span.end <= 250


@pytest.mark.parametrize(
    "text",
    [
        "sha256-" + generate_fake_key(3, ALPHABETS["entropy_base64"]),
        "data:image/png;base64,"
        + generate_fake_key(4, ALPHABETS["entropy_base64"], 200),
        string.ascii_letters + string.digits,
        "2024/05/quick-brown-fox-jumps-over-my-lazy-dog",
    ],
)
def test_allow_list_suppresses_high_entropy_false_positives(text):
    assert SecretScanner(allow_list=()).spans(text) and not SecretScanner().spans(text)


def test_allow_list_does_not_suppress_pattern_matches(frame):
    df = frame(
        "doc_id long, text string, secrets int", [(None, "password=example", 1)] * 2
    )
    scanned_df = SecretScanner(allow_list=(".+",)).scan(df).select("secrets")
    assert (
        collect_rows(scanned_df) == [([{"kind": "assign", "start": 0, "end": 16}],)] * 2
    )
