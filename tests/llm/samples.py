"""Synthetic texts and simple text-processing helpers for the corpus tests."""

from __future__ import annotations

import hashlib
import random
import re
import struct

from hypothesis import strategies as st


def random_text(seed: int, n_words: int, vocabulary: int = 50_000) -> str:
    """Generate ``n_words`` random lowercase words, separated by spaces."""
    rng = random.Random(seed)
    digits_to_letters = str.maketrans("0123456789", "bacedifogu")
    return " ".join(
        f"w{rng.randrange(vocabulary)}".translate(digits_to_letters)
        for _ in range(n_words)
    )


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "\n\n\n",
    "one",
    "ONE",
    "a\x00b \x1c no\N{NO-BREAK SPACE}break \N{EM SPACE}  É é İ 🦜 漢字かな it's we'll\n\n",
    "before\n\n<|endoftext|>  <|endoftext|>, after",
    "#1 * $2 %3 & | <b> one line\n\none line\n \none line\n \n",
    "again " * 3_000,
    "x" * 70_000,
    random_text(1, 30_000),
]

# Fragments that exercise tokenizer boundary rules, concatenated at random to build texts.
EDGE_CASE_FRAGMENTS = [
    *(
        " ",
        "  ",
        "\n",
        "\n\n",
        "\t",
        "\r",
        "\x1c",
        "\x85",
        "\N{NO-BREAK SPACE}",
        "\N{EM SPACE}",
    ),
    *(
        "a",
        "the",
        "ing",
        "Z",
        "1",
        "007",
        ",",
        ".",
        ";",
        "/",
        "'",
        "'s",
        "'ll",
        "<",
        "|>",
        "“",
    ),
    *(
        "é",
        "漢",
        "か",
        "\N{IDEOGRAPHIC SPACE}",
        "🦜",
        "<|endoftext|>",
        "aaaaaaaaaaaaaaaaaaaaaaaa",
    ),
]
edge_case_text_strategy = st.lists(
    st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=30
).map("".join)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def packed(token_ids: list[int]) -> bytes:
    return struct.pack(f"<{len(token_ids)}I", *token_ids)


def sha256(content: str | bytes) -> str:
    return hashlib.sha256(
        content.encode() if isinstance(content, str) else content
    ).hexdigest()
