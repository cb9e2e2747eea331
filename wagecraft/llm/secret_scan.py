"""Detect credentials in text so they can be kept out of training data.

Three regexes match known secret formats. Other keys are detected by entropy: a window slides over
each long run of a character class and is flagged when its Shannon entropy is close to that of
random characters from the class. Long identifiers can reach that entropy too, so a run that is
short or has no digits must also pass a log-odds test against English words.
"""

from __future__ import annotations

import math
import re
import string
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache, cached_property
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from wagecraft.llm.columnar import with_kernel_columns, sanitize_text


class SecretPattern(NamedTuple):
    """A regex whose only group captures the secret, which must be at least ``min_chars`` long."""

    kind: str
    pattern: str
    min_chars: int


SECRET_PATTERNS = (
    SecretPattern(
        "assign",
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        min_chars=6,
    ),
    SecretPattern("access", r"(AKIA[A-Z0-9]{16,})", min_chars=20),
    SecretPattern("hex", r"([0-9a-f]{24,})", min_chars=24),
)


class CharacterClass(NamedTuple):
    """A regex character class and the entropy thresholds for flagging runs of its characters.

    Runs without digits use ``min_letter_bits`` as their threshold and are skipped if it is unset.
    """

    kind: str
    characters: str
    window: int
    min_bits: float
    min_letter_bits: float | None = None

    @property
    def run_pattern(self) -> str:
        return f"[{self.characters}]{{{min(self.window, MIN_KEY_CHARS)},}}"


# Ordered from narrowest to widest. 90% of random windows reach each threshold.
CHARACTER_CLASSES = (
    CharacterClass("entropy_hex", "0-9a-fA-F", window=20, min_bits=3.0),
    CharacterClass("entropy_upper", "A-Z0-9", window=20, min_bits=3.6),
    CharacterClass(
        "entropy_base64",
        r"A-Za-z0-9+/_\-",
        window=24,
        min_bits=4.05,
        min_letter_bits=3.6,
    ),
)

# A run at least this long but shorter than its class's window is scored as a single window.
MIN_KEY_CHARS = 20

# English letter frequencies from a to z, per thousand letters.
_LETTERS_PER_THOUSAND = (
    *(82, 15, 28, 43, 127, 22, 20, 61, 70, 2, 8, 40, 24),
    *(67, 75, 19, 1, 60, 63, 91, 28, 10, 24, 2, 20, 1),
)
_LETTER_LOG_ODDS = {
    letter: math.log2(1000 / 26 / count)
    for letter, count in zip(string.ascii_lowercase, _LETTERS_PER_THOUSAND, strict=True)
}

# Probability that a letter is followed by an uppercase letter in a mixed-case identifier.
_UPPERCASE_FRACTION = 0.2

# The ``_random_log_odds`` penalty per separator, and the minimum score for a key without digits.
_SEPARATOR_LOG_ODDS = 3
_MIN_RANDOM_LOG_ODDS = 8

# High-entropy false positives: UUIDs, labeled digests, base64-embedded files, alphabet sequences,
# placeholders and multi-word identifiers.
ALLOW_LIST = (
    r"(?i)[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12}",
    r"(?i)(?:sha-?\d{1,3}|md5|commit|checksum)[-:= ]{1,3}[\w+/=-]+",
    r";base64,[\w+/=-]+",
    r"(?i)[\w+/-]{0,64}(?:abcdefgh|01234567|example|placeholder)[\w+/-]*",
    r"(?:(?:[A-Z]?[a-z]{1,20}\d{0,2}|[A-Z]{1,20}|\d{1,8})[-_/]){3,}[A-Za-z0-9]{1,16}",
)

# Characters of context included on each side of a run when matching the allow list.
_CONTEXT_CHARS = 24


class Span(NamedTuple):
    kind: str
    start: int
    end: int


@cache
def _entropy_increments(window: int) -> list[float]:
    """Return the increase in c * log2(c) from c to c + 1, for each count c below ``window``."""
    return [(c + 1) * math.log2(c + 1) - c * math.log2(c or 1) for c in range(window)]


def window_entropies(text: str, window: int) -> Iterator[float]:
    """Yield each sliding window's entropy in bits per character, in constant time per step."""
    increments = _entropy_increments(window)
    counts = Counter()
    weighted_sum = 0.0
    max_entropy = math.log2(window)
    for i, char_in in enumerate(text):
        if i >= window:
            char_out = text[i - window]
            counts[char_out] -= 1
            weighted_sum -= increments[counts[char_out]]
        weighted_sum += increments[counts[char_in]]
        counts[char_in] += 1
        if i + 1 >= window:
            yield max_entropy - weighted_sum / window


def _random_log_odds(text: str) -> float:
    """Return the log2 odds that ``text`` is random letters rather than concatenated words."""
    normalized = re.sub("[0-9]", "", text.lower())
    log_odds = sum(
        _LETTER_LOG_ODDS.get(char, -_SEPARATOR_LOG_ODDS) for char in normalized
    )
    for letters in re.findall("[A-Za-z]+", text):
        if not (letters.islower() or letters.isupper()):
            n_uppercase = sum(map(str.isupper, letters[1:]))
            log_odds += n_uppercase * math.log2(0.5 / _UPPERCASE_FRACTION)
            log_odds += (len(letters) - 1 - n_uppercase) * math.log2(
                0.5 / (1 - _UPPERCASE_FRACTION)
            )
    return log_odds


@dataclass(frozen=True)
class SecretScanner:
    """Detects ``SECRET_PATTERNS`` matches and high-entropy spans in runs that contain a letter.

    A high-entropy span is suppressed if it is covered by ``allow_list`` or ``SECRET_PATTERNS``
    matches. ``SECRET_PATTERNS`` matches are never suppressed. Rows are scanned independently, so
    ids may be null or duplicated.
    """

    classes: tuple[CharacterClass, ...] = CHARACTER_CLASSES
    allow_list: tuple[str, ...] = ALLOW_LIST

    def scan(self, documents: DataFrame, text_col: str = "text") -> DataFrame:
        """Add ``secrets``, an array of ``(kind, start, end)`` that is empty for null or empty text.

        Offsets are in code points and the end is exclusive. Spans are sorted by start, then by the
        declaration order of their kinds. The span of an assignment includes its keyword.
        """
        schema = "secrets array<struct<kind: string, start: long, end: long>>"
        return with_kernel_columns(
            documents, sanitize_text(text_col), self._scan, schema
        )

    def spans(self, text: str) -> list[Span]:
        """Return the secret spans in a single text."""
        findings = [
            Span(secret_pattern.kind, *match.span())
            for secret_pattern in SECRET_PATTERNS
            for match in re.finditer(secret_pattern.pattern, text, re.ASCII)
            if len(match[1]) >= secret_pattern.min_chars
        ]
        reported_mask = bytearray(len(text))

        def mark_reported(span: Span) -> None:
            reported_mask[span.start : span.end] = b"\1" * (span.end - span.start)

        for span in findings:
            mark_reported(span)
        for character_class in self.classes:
            for span in self._random_stretches(text, character_class):
                if reported_mask.find(0, span.start, span.end) >= 0:
                    findings.append(span)
                    mark_reported(span)
        return sorted(findings, key=lambda span: span.start)

    def _scan(self, texts: pa.Array) -> dict[str, list[list[Span]]]:
        secrets = [[] for _ in range(len(texts))]
        for row in pc.indices_nonzero(
            pc.match_substring_regex(texts, self._suspect)
        ).to_pylist():
            secrets[row] = self.spans(texts[row].as_py())
        return {"secrets": secrets}

    @cached_property
    def _suspect(self) -> str:
        """Prefilter regex that matches every text that could produce a span."""
        run_patterns = [character_class.run_pattern for character_class in self.classes]
        return "|".join(
            [
                *(secret_pattern.pattern for secret_pattern in SECRET_PATTERNS),
                *run_patterns,
            ]
        )

    def _random_stretches(
        self, text: str, character_class: CharacterClass
    ) -> Iterator[Span]:
        kind, _, full_window, min_digit_bits, min_letter_bits = character_class
        for run in re.finditer(character_class.run_pattern, text):
            has_digit = re.search("[0-9]", run[0])
            min_bits = min_digit_bits if has_digit else min_letter_bits
            if min_bits is None or not re.search("[A-Za-z]", run[0]):
                continue
            window = min(full_window, len(run[0]))
            if window < full_window:
                min_bits *= math.log(window, full_window)
            candidates: list[list[int]] = []
            for start, entropy in enumerate(
                window_entropies(run[0], window), run.start()
            ):
                if entropy < min_bits:
                    continue
                if candidates and start <= candidates[-1][1]:
                    candidates[-1][1] = start + window
                else:
                    candidates.append([start, start + window])
            if window < full_window or not has_digit:
                min_log_odds = 0 if has_digit else _MIN_RANDOM_LOG_ODDS
                candidates = [
                    span
                    for span in candidates
                    if _random_log_odds(text[slice(*span)]) >= min_log_odds
                ]
            if candidates:
                allowed_mask = self._allowed(text, *run.span())
                for start, end in candidates:
                    if (
                        allowed_mask.find(0, start - run.start(), end - run.start())
                        >= 0
                    ):
                        yield Span(kind, start, end)

    def _allowed(self, text: str, start: int, end: int) -> bytearray:
        """Return a mask over ``text[start:end]`` that is 1 wherever the allow list matches."""
        prefix_len = min(start, _CONTEXT_CHARS)
        context = text[start - prefix_len : end + _CONTEXT_CHARS]
        mask = bytearray(len(context))
        for pattern in self.allow_list:
            for match in re.finditer(pattern, context, re.ASCII):
                mask[match.start() : match.end()] = b"\1" * len(match[0])
        return mask[prefix_len : prefix_len + end - start]
