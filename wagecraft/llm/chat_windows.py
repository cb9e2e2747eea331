"""Split conversations into training examples that fit a token budget.

A long conversation is split into several windows of whole turns. Each window starts with the
system turn and repeats some earlier turns as context. The loss mask covers each assistant message
only in the window where it is new, never where it is repeated as context.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate, islice
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    col,
    collect_list,
    concat,
    explode,
    expr,
    first,
    inline,
    lead,
    left,
    length,
    lit,
    min_by,
    row_number,
    sequence,
    sort_array,
    struct,
    substr,
    transform,
    when,
    xxhash64,
)

from wagecraft.llm import chat_template
from wagecraft.llm.columnar import with_kernel_columns, sanitize_text
from wagecraft.llm.vocabulary import ENCODED_SLICE_BYTES, Vocabulary
from wagecraft.operators.joins import join_lookup, materialize_lookup
from wagecraft.operators.ordering import POSITION, number_rows
from wagecraft.operators.skew import salted_lookup_join
from wagecraft.runtime import union

_WINDOWS_SCHEMA = """
    windows array<struct<
        first_turn: long, n_turns: int, n_repeated: int, n_tokens: long, over_budget: boolean,
        is_last: boolean, text: string, loss_spans: array<struct<start: int, end: int>>
    >>
"""


@dataclass(frozen=True)
class ChatFormatter:
    """Splits conversations into windows of at most ``budget`` tokens.

    A window repeats up to ``history_turns`` earlier turns, totalling at most ``history_tokens``,
    and ends on an assistant turn where possible. A turn that exceeds the budget with only the
    system turn as context gets a window flagged ``over_budget``; nothing is truncated.

    Conversations are first split into chunks ("stretches") of ``stretch_turns`` turns, each of
    which starts a new window. Chunks are formatted independently, so no task has to hold a whole
    conversation in memory. A conversation with more than ``task_turns`` turns is also sorted across
    multiple tasks, which costs extra shuffles but produces the same windows.
    """

    vocabulary: Vocabulary
    budget: int = 2048
    history_turns: int = 2
    history_tokens: int = 512
    stretch_turns: int = 256
    task_turns: int = 16_384

    def __post_init__(self) -> None:
        if not 0 <= self.history_turns < self.stretch_turns:
            raise ValueError("The history must be shorter than a stretch")

    def windows(self, turns_df: DataFrame) -> DataFrame:
        """Return one row per window from ``(conv_id, turn, role, text)``, ignoring other columns.

        Each window has a ``conv_id``, formatted ``text``, ``n_tokens`` and ``over_budget``. Its
        first ``n_repeated`` turns are context. The remaining ``n_turns`` are new and start at the
        zero-based index ``first_turn``; ``is_last`` marks the final window of a conversation.
        ``loss_spans`` are code point offsets, end exclusive.

        Every input row is a turn; duplicates are not removed. Turns are ordered by ``turn``, nulls
        last, with ties broken by role and content. The first row is the system turn if it has that
        role. A null role or text is treated as empty, and rows with a null ``conv_id`` form a
        single conversation.
        """
        chunks_df = union(map(self._stretches, self._numbered(turns_df)))
        windows_df = with_kernel_columns(
            chunks_df, col("turns"), self._cut, _WINDOWS_SCHEMA, ENCODED_SLICE_BYTES
        )
        return windows_df.select("conversation.conv_id", inline("windows"))

    def _numbered(self, turns_df: DataFrame) -> list[DataFrame]:
        """Add ``number``, ``is_last`` and the conversation's ``system`` text to each turn."""
        sanitized_df = turns_df.select(
            # Wrap the id in a struct to make the join key null-safe.
            struct("conv_id").alias("conversation"),
            "turn",
            sanitize_text("role").alias("role"),
            sanitize_text("text").alias("text"),
        )
        lengths_df = turns_df.groupBy("conv_id").agg(F.count("*").alias("length"))
        long_conversations_df = lengths_df.where(col("length") > self.task_turns)
        lookup_df, lookup_size = materialize_lookup(
            long_conversations_df.select(
                struct("conv_id").alias("conversation"), "length"
            )
        )
        if not lookup_size:
            return [_number_turns_by_hash_partition(sanitized_df)]
        joined_df = join_lookup(sanitized_df, lookup_df, lookup_size, ["conversation"])
        return [
            _number_turns_by_hash_partition(joined_df.where(col("length").isNull())),
            _number_turns_by_range_partition(
                joined_df.where(col("length").isNotNull())
            ),
        ]

    def _stretches(self, numbered_df: DataFrame) -> DataFrame:
        """Collect each chunk's ``turns`` in order, preceded by any it may need as context."""
        own_chunk = expr(f"number div {self.stretch_turns}")
        last_chunk = expr(f"(number + {self.history_turns}) div {self.stretch_turns}")
        assigned_df = numbered_df.withColumn(
            "stretch", explode(sequence(own_chunk, last_chunk))
        )
        is_new = col("stretch") == own_chunk
        number = col("number")
        is_system = (number == 0) & (col("role") == chat_template.SYSTEM)
        turn = _format_turn(number, col("role"), col("text"), is_new, col("is_last"))
        # The first turn of every later chunk also emits a copy of the system turn.
        emits_system = is_new & (number > 0) & (number % self.stretch_turns == 0)
        false_lit = lit(False)
        system_turn = _format_turn(
            lit(0), lit(chat_template.SYSTEM), col("system"), false_lit, false_lit
        )
        emitted_turns = array(
            when(is_new | ~is_system, turn),
            when(emits_system & col("system").isNotNull(), system_turn),
        )
        exploded_df = assigned_df.select(
            "conversation", "stretch", explode(emitted_turns).alias("turn")
        )
        return exploded_df.groupBy("conversation", "stretch").agg(
            sort_array(collect_list("turn")).alias("turns")
        )

    def _cut(self, chunks: pa.Array) -> dict[str, list]:
        token_counts = iter(
            self.vocabulary.encoder().encode(chunks.flatten().field("text")).sizes
        )
        return {
            "windows": [
                list(
                    self._windows(
                        turns,
                        [int(count) for count in islice(token_counts, len(turns))],
                    )
                )
                for turns in chunks.to_pylist()
            ]
        }

    def _windows(
        self, turns: list[dict[str, Any]], token_counts: list[int]
    ) -> Iterator[dict[str, Any]]:
        """Yield the windows of one chunk, given the token count of each turn."""
        token_offsets = list(accumulate(token_counts, initial=0))
        n = len(turns)
        n_system = int(
            turns[0]["number"] == 0 and turns[0]["role"] == chat_template.SYSTEM
        )
        capacity = self.budget - token_offsets[n_system]
        first_new = sum(not turn["is_new"] for turn in turns)
        while first_new < n:
            new_start = max(first_new, n_system)
            min_stop = min(new_start + 1, n)
            history_budget = max(
                0,
                min(
                    self.history_tokens,
                    capacity - (token_offsets[min_stop] - token_offsets[new_start]),
                ),
            )
            min_start = bisect_left(
                token_offsets, token_offsets[new_start] - history_budget
            )
            start = max(n_system, new_start - self.history_turns, min_start)
            stop = max(
                min_stop,
                bisect_right(token_offsets, token_offsets[start] + capacity) - 1,
            )
            if stop < n:
                assistant_indices = (
                    i for i in range(new_start, stop) if _is_assistant_turn(turns[i])
                )
                stop = max(assistant_indices, default=stop - 1) + 1
            window_turns = turns[:n_system] + turns[start:stop]
            n_tokens = (
                token_offsets[n_system] + token_offsets[stop] - token_offsets[start]
            )
            yield {
                "first_turn": turns[first_new]["number"],
                "n_turns": stop - first_new,
                "n_tokens": n_tokens,
                "over_budget": n_tokens > self.budget,
                "is_last": turns[stop - 1]["is_last"],
                **_concat_turns(
                    window_turns, n_repeated=len(window_turns) - (stop - first_new)
                ),
            }
            first_new = stop


def extract_new_turns() -> Column:
    """Parse the ``(role, text)`` of a window's new turns from its formatted text."""
    return F.slice(
        chat_template.parse(col("text")), col("n_repeated") + 1, col("n_turns")
    )


def extract_loss_texts() -> Column:
    """Return the unescaped texts covered by a window's loss mask."""

    def extract_span(span: Column) -> Column:
        return chat_template.unescape(
            substr("text", span.start + 1, span.end - span.start)
        )

    return transform("loss_spans", extract_span)


def _turn_order() -> list[Column]:
    tiebreakers = [left("text", lit(32)), xxhash64("text")]
    return [asc_nulls_last("turn"), col("role"), *tiebreakers]


def _number_turns_by_hash_partition(turns_df: DataFrame) -> DataFrame:
    """Number turns with one shuffle by conversation, which the later grouping by chunk reuses."""
    window_spec = Window.partitionBy("conversation").orderBy(*_turn_order())
    running_window = window_spec.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return turns_df.withColumns(
        {
            "number": row_number().over(window_spec).cast("long") - 1,
            "is_last": lead("role").over(window_spec).isNull(),
            "system": when(
                first("role").over(running_window) == chat_template.SYSTEM,
                first("text").over(running_window),
            ),
        }
    )


def _number_turns_by_range_partition(turns_df: DataFrame) -> DataFrame:
    """Number turns with a range sort, which avoids skew for conversations of any ``length``."""
    numbered_df = number_rows(
        turns_df, ["conversation.conv_id", *_turn_order()]
    ).rows.drop("turn")
    system_text = when(col("role") == chat_template.SYSTEM, col("text"))
    first_turns_df = numbered_df.groupBy("conversation").agg(
        F.min(POSITION).alias("origin"), min_by(system_text, POSITION).alias("system")
    )
    number = col(POSITION) - col("origin")
    return salted_lookup_join(
        numbered_df, first_turns_df, ["conversation"]
    ).withColumns({"number": number, "is_last": number == col("length") - 1})


def _format_turn(
    number: Column, role: Column, text: Column, is_new: Column, is_last: Column
) -> Column:
    """Build a turn struct with the text wrapped in its role markers, plus the marker lengths."""
    opening = chat_template.opening_marker(role)
    closing = chat_template.closing_marker(role)
    return struct(
        number.cast("long").alias("number"),
        role.alias("role"),
        is_new.alias("is_new"),
        is_last.alias("is_last"),
        concat(opening, chat_template.escape(text), closing).alias("text"),
        length(opening).alias("opening"),
        length(closing).alias("closing"),
    )


def _is_assistant_turn(turn: dict[str, Any]) -> bool:
    return turn["role"] == chat_template.ASSISTANT


def _concat_turns(turns: list[dict[str, Any]], n_repeated: int) -> dict[str, Any]:
    offsets = list(accumulate((len(turn["text"]) for turn in turns), initial=0))
    loss_spans = [
        (offsets[i] + turn["opening"], offsets[i + 1] - turn["closing"])
        for i, turn in enumerate(turns)
        if i >= n_repeated and _is_assistant_turn(turn)
    ]
    text = "".join(turn["text"] for turn in turns)
    return {"n_repeated": n_repeated, "text": text, "loss_spans": loss_spans}
