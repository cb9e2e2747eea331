"""Detect short license notices, tolerating typos and OCR errors.

If a notice is split into k + 1 segments, any text within k edits of it contains at least one
segment unchanged. All texts are therefore searched for these exact seeds in a single pass, and the
slower fuzzy matching only runs on a small window around each seed.

Notices and texts are normalized to lowercase words separated by single spaces. A word is a run of
ASCII letters, digits and non-ASCII characters.
"""

from __future__ import annotations

import re
import string
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import pairwise
from typing import Any, NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame

from wagecraft.llm.columnar import RaggedArray, with_kernel_columns, sanitize_text


class LicenseNotice(NamedTuple):
    label: str
    phrase: str
    max_edits: int = 0


# Names that identify a license when matched exactly.
EXACT_NOTICES = (
    LicenseNotice("gpl", "gnu general public license"),
    LicenseNotice("apache", "apache license"),
    LicenseNotice("cc-by", "cc by"),
    LicenseNotice("mit", "mit license"),
)

# Common phrasings, allowing about one edit per ten characters.
FUZZY_NOTICES = (
    LicenseNotice("gpl", "gnu general public license", 2),
    LicenseNotice("lgpl", "lesser general public license", 2),
    LicenseNotice("agpl", "affero general public license", 2),
    LicenseNotice("gfdl", "gnu free documentation license", 3),
    LicenseNotice("apache", "the apache license", 2),
    LicenseNotice("apache", "apache license version", 2),
    LicenseNotice("mit", "under the mit license", 1),
    LicenseNotice("mit", "permission is hereby granted free of charge", 4),
    LicenseNotice("bsd", "redistribution and use in source and binary forms", 4),
    LicenseNotice("bsd", "bsd license"),
    LicenseNotice("mpl", "mozilla public license", 2),
    LicenseNotice("cc-by", "creative commons attribution", 2),
    LicenseNotice("cc-by-nc", "attribution noncommercial", 2),
    LicenseNotice("cc-by-nc", "cc by nc"),
    LicenseNotice("cc-by-nd", "attribution noderivatives", 2),
    LicenseNotice("cc-by-nd", "cc by nd"),
    LicenseNotice("cc-by-sa", "attribution sharealike", 2),
    LicenseNotice("cc-by-sa", "cc by sa"),
    LicenseNotice("public-domain", "released into the public domain", 3),
    LicenseNotice("all-rights-reserved", "all rights reserved", 1),
)

_ALPHANUMERIC_BYTES = (string.ascii_lowercase + string.digits).encode()
_NORMALIZATION_TABLE = bytes(
    byte if byte > 0x7F or byte in _ALPHANUMERIC_BYTES else 0x20
    for byte in bytes(range(256)).lower()
)

_RESULT_SCHEMA = """
    n_words long,
    notices array<struct<
        label: string, phrase: string, max_edits: int, edits: int, score: double,
        word: long, start: long, end: long
    >>
"""


@dataclass(frozen=True)
class LicenseScanner:
    """Searches each row's text for ``notices`` independently, so ids may be null or duplicated."""

    notices: tuple[LicenseNotice, ...] = EXACT_NOTICES + FUZZY_NOTICES

    def __post_init__(self) -> None:
        for notice in self.notices:
            if len(_normalize_text(notice.phrase.encode())) < 2 * (
                notice.max_edits + 1
            ):
                raise ValueError(f"{notice} is too short for so many edits")

    def scan(self, documents: DataFrame, text_col: str = "text") -> DataFrame:
        """Add ``n_words`` and ``notices``, an array of all notice matches ordered by position.

        Matches start and end on word boundaries. Each has the notice's ``label``, ``phrase`` and
        ``max_edits``; the edit distance ``edits``; a ``score`` of 1 minus the edits per character;
        the zero-based index of its first ``word``; and its ``start`` and exclusive ``end`` as code
        point offsets into the original text. A null or empty text has no words and no matches.
        """
        return with_kernel_columns(
            documents, sanitize_text(text_col), self._scan, _RESULT_SCHEMA
        )

    def _scan(self, texts: pa.Array) -> dict[str, Any]:
        matcher = _get_matcher(self.notices)
        text_bytes = RaggedArray.of_bytes(texts)
        folded = np.frombuffer(
            text_bytes.values.tobytes().translate(_NORMALIZATION_TABLE), np.uint8
        )
        follows_word_byte = np.append(False, folded != ord(" "))
        follows_word_byte[text_bytes.bounds] = False
        n_words = text_bytes.count((folded != ord(" ")) & ~follows_word_byte[:-1])

        folded_texts = RaggedArray(folded, text_bytes.bounds).as_binary()
        notices = [[] for _ in range(len(texts))]
        for row in pc.indices_nonzero(
            pc.match_substring_regex(folded_texts, matcher.any_seed)
        ).to_pylist():
            notices[row] = matcher.places(folded_texts[row].as_py())
        return {"n_words": n_words, "notices": notices}


def _normalize_text(text: bytes) -> str:
    return b" ".join(text.translate(_NORMALIZATION_TABLE).split()).decode()


class _NoticeMatch(NamedTuple):
    """A match in normalized text, delimited by the spaces at offsets ``before`` and ``after``."""

    before: int
    after: int
    edits: int
    notice: LicenseNotice


class _NoticeMatcher:
    """Locates candidate notices by exact seed matching and verifies them with fuzzy patterns."""

    def __init__(self, notices: tuple[LicenseNotice, ...]) -> None:
        self._phrases = {
            notice: _normalize_text(notice.phrase.encode()) for notice in notices
        }
        self._patterns, seeds = {}, defaultdict(list)
        for notice, phrase in self._phrases.items():
            fuzzy_pattern = f" (?:{regex.escape(phrase)}){{e<={notice.max_edits}}} "
            self._patterns[notice] = regex.compile(fuzzy_pattern, regex.BESTMATCH)
            n_seeds = notice.max_edits + 1
            for start, end in pairwise(
                len(phrase) * i // n_seeds for i in range(n_seeds + 1)
            ):
                seeds[phrase[start:end]].append((notice, end))
        self._automaton = ahocorasick.Automaton()
        for seed, seed_sources in seeds.items():
            self._automaton.add_word(seed, seed_sources)
        self._automaton.make_automaton()
        # This pattern runs on bytes in which repeated separators have not been collapsed yet.
        self.any_seed = "|".join(
            "".join(
                " +" if byte == 0x20 else f"\\x{byte:02x}"
                for byte in seed.strip().encode()
            )
            for seed in seeds
        )

    def places(self, folded_text: bytes) -> list[dict[str, Any]]:
        normalized_text = f" {_normalize_text(folded_text)} "
        matches = sorted(self._matches(normalized_text))
        if not matches:
            return []
        space_offsets = np.fromiter(
            (space.start() for space in re.finditer(" ", normalized_text)), np.int64
        )
        spans = (word.span() for word in re.finditer("[^ ]+", folded_text.decode()))
        word_spans = np.fromiter(spans, np.dtype((np.int64, 2)))
        return [
            {
                **notice._asdict(),
                "edits": edits,
                "score": 1 - edits / len(self._phrases[notice]),
                "word": (first_word := space_offsets.searchsorted(before)),
                "start": word_spans[first_word, 0],
                "end": word_spans[space_offsets.searchsorted(after) - 1, 1],
            }
            for before, after, edits, notice in matches
        ]

    def _matches(self, normalized_text: str) -> Iterator[_NoticeMatch]:
        candidate_starts = defaultdict(set)
        for last_index, seed_sources in self._automaton.iter(normalized_text):
            for notice, seed_end in seed_sources:
                candidate_starts[notice].add(last_index + 1 - seed_end)
        for notice, starts in candidate_starts.items():
            margin = notice.max_edits + 1
            length = len(self._phrases[notice])
            seen_starts = set()
            for start in sorted(starts):
                window = max(0, start - margin), start + length + margin
                match = self._patterns[notice].search(normalized_text, *window)
                # Deduplicate, since several seeds of one occurrence can produce the same match.
                if match and match.start() not in seen_starts:
                    seen_starts.add(match.start())
                    yield _NoticeMatch(
                        match.start(), match.end() - 1, sum(match.fuzzy_counts), notice
                    )


_get_matcher = lru_cache(maxsize=4)(_NoticeMatcher)
