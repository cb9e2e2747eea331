"""Column expressions for formatting and parsing the turn markers of a chat template.

Markers that appear in message text are escaped to prevent turn injection. Escaping inserts a
backslash after the marker's first character, even if there are backslashes there already. This is
always reversible and leaves all other backslashes unchanged.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    struct,
    substr,
    when,
    zip_with,
)

SYSTEM, ASSISTANT = "system", "assistant"

# Opening and closing markers for each role. Every turn is followed by a newline.
ROLE_MARKERS = {
    SYSTEM: ("[SYS]", "[/SYS]"),
    "user": ("[INST]", "[/INST]"),
    ASSISTANT: ("<s>", "</s>"),
}

# For other roles, the role name goes between ROLE_START and ROLE_END, and TURN_END closes the turn.
ROLE_START = "[ROLE]"
ROLE_END = "[/ROLE]"
TURN_END = "[/TURN]"

_OPENING_MARKERS = [opening for opening, _ in ROLE_MARKERS.values()]
_CLOSING_MARKERS = [*(closing for _, closing in ROLE_MARKERS.values()), TURN_END]
CONTROL_STRINGS = (*_OPENING_MARKERS, ROLE_START, ROLE_END, *_CLOSING_MARKERS)


def _regex_alternation(strings: list[str]) -> str:
    return "|".join(map(re.escape, strings))


def _control_prefix_pattern(backslash: str) -> str:
    """Build a regex matching a control string's first character followed by ``backslash``.

    Additional backslashes may precede the rest of the control string.
    """
    suffix_patterns = (
        rf"(?<={re.escape(control[0])}){backslash}(?=\\*+{re.escape(control[1:])})"
        for control in CONTROL_STRINGS
    )
    first_char_pattern = _regex_alternation(
        sorted({control[0] for control in CONTROL_STRINGS})
    )
    return f"({first_char_pattern})(?:{'|'.join(suffix_patterns)})"


_TURN_PATTERN = (
    f"(?s)({_regex_alternation(_OPENING_MARKERS)}|{re.escape(ROLE_START)}.*?{re.escape(ROLE_END)})"
    f"(.*?)(?:{_regex_alternation(_CLOSING_MARKERS)})\n"
)


def escape(text: Column) -> Column:
    return regexp_replace(text, _control_prefix_pattern(""), r"$1\\")


def unescape(text: Column) -> Column:
    return regexp_replace(text, _control_prefix_pattern(r"\\"), "$1")


def opening_marker(role: Column) -> Column:
    marker = concat(lit(ROLE_START), escape(role), lit(ROLE_END))
    for known_role, (start, _) in ROLE_MARKERS.items():
        marker = when(role == known_role, start).otherwise(marker)
    return marker


def closing_marker(role: Column) -> Column:
    marker = lit(f"{TURN_END}\n")
    for known_role, (_, end) in ROLE_MARKERS.items():
        marker = when(role == known_role, f"{end}\n").otherwise(marker)
    return marker


def parse(formatted_text: Column) -> Column:
    """Parse a formatted conversation into an array of ``(role, text)`` structs."""

    def parse_turn(marker: Column, body: Column) -> Column:
        role_length = length(marker) - len(ROLE_START) - len(ROLE_END)
        role = unescape(substr(marker, lit(len(ROLE_START) + 1), role_length))
        for known_role, (start, _) in ROLE_MARKERS.items():
            role = when(marker == start, known_role).otherwise(role)
        return struct(role.alias("role"), unescape(body).alias("text"))

    markers, bodies = (
        regexp_extract_all(formatted_text, lit(_TURN_PATTERN), group)
        for group in (1, 2)
    )
    return zip_with(markers, bodies, parse_turn)
