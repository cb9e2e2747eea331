"""Normalize texts into templates by replacing numbers, names and units with typed slots.

Words are classified independently of context, so a passage always produces the same template.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    length,
    lit,
    lower,
    regexp_extract_all,
    shiftrightunsigned,
    substr,
    transform,
    when,
    xxhash64,
    zip_with,
)

# Template slot codes. Every other word is encoded as a negative hash of its lowercase form.
NUMBER, NAME, UNIT = 1, 2, 3

NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen
    sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety
    hundred thousand million billion dozen
""".split()

# Units with a regular "s" plural. UNITS adds irregular forms, abbreviations and symbols.
_COUNTED_UNITS = """
    second minute hour day week month year millimeter centimeter meter kilometer millimetre
    centimetre metre kilometre yard mile acre milligram gram kilogram ton tonne ounce pound
    milliliter liter millilitre litre cup pint quart gallon cent dollar euro rupee degree watt volt
""".split()
UNITS = [
    *(unit + suffix for unit in _COUNTED_UNITS for suffix in ("", "s")),
    *"inch inches foot feet percent yen mm cm km mg kg ml lb lbs oz ft mph kph".split(),
    *"%$€£¥°",
]

# Words that are capitalized at the start of a sentence and should not be treated as names.
SENTENCE_STARTERS = """
    a an the this that these those each every all some there it its we you they their if when while
    how what which who why where and but or so then in on at by for from of to with after before as
    is are was were do does did can find suppose given let compute calculate
""".split()

# Substituting a name can change its pronouns, so each group is normalized to its first word.
PRONOUNS = (("he", "she"), ("his", "her", "him", "hers"), ("himself", "herself"))

# Chinese and Japanese do not use spaces, so each character is treated as a word.
_CJK_RANGES = r"\x{3040}-\x{30FF}\x{4E00}-\x{9FFF}"
_WORD_PATTERN = rf"[\p{{L}}\p{{M}}&&[^{_CJK_RANGES}]]+|[0-9]+(?:[.,][0-9]+){{0,8}}|[%$€£¥°{_CJK_RANGES}]"

_SIGN_BIT = -(2**63)


def with_template(df: DataFrame, text: Column, keep_cols: list[str]) -> DataFrame:
    """Select ``keep_cols``, the lowercase ``words`` of ``text``, and their ``template`` codes."""
    tokenized_df = df.select(
        *keep_cols, regexp_extract_all(text, lit(_WORD_PATTERN), 0).alias("written")
    )
    lowercase_df = tokenized_df.withColumn(
        "words", transform("written", lambda word: lower(word))
    )
    return lowercase_df.select(
        *keep_cols, "words", zip_with("written", "words", _code).alias("template")
    )


def _code(written: Column, word: Column) -> Column:
    def hash_literal(literal: Column) -> Column:
        return xxhash64(literal).bitwiseOR(_SIGN_BIT)

    known_word_code = when(word.isin(NUMBER_WORDS), NUMBER)
    for group in PRONOUNS:
        known_word_code = known_word_code.when(
            word.isin(*group), hash_literal(lit(group[0]))
        )
    is_capitalized = (
        (written != word)
        & (substr(written, lit(2)) == substr(word, lit(2)))
        & (length(word) > 1)
    )
    known_words = [
        *NUMBER_WORDS,
        *UNITS,
        *(pronoun for group in PRONOUNS for pronoun in group),
    ]
    return (
        when(word.isin(known_words), known_word_code.otherwise(UNIT))
        .when((word < ":") & (word >= "0"), NUMBER)
        .when(is_capitalized & ~word.isin(SENTENCE_STARTERS), NAME)
        .otherwise(hash_literal(word))
    )


def window_words(start: Column, width: int | Column) -> Column:
    """Return the space-separated words of the window at zero-based position ``start``."""
    return array_join(F.slice("words", start + 1, width), " ")


def literal_key(start: Column, width: int | Column) -> Column:
    return xxhash64(window_words(start, width))


def window_key(start: Column, width: int) -> Column:
    """Return the hash of a window's template.

    A window containing only slots would match any table of numbers or list of names, so it falls
    back to a hash of its literal words.
    """
    codes = [col("template")[start + offset] for offset in range(width)]
    n_literals = sum(shiftrightunsigned(code, 63) for code in codes)
    return when(n_literals > 0, xxhash64(*codes)).otherwise(literal_key(start, width))
