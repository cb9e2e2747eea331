"""Tests for the chat template and token-budgeted windows. All conversations are synthetic."""

import random
from collections import defaultdict
from dataclasses import replace

import pytest
from pyspark.sql.functions import col

from tests.compare import collect_rows
from tests.llm.samples import random_text
from wagecraft.llm import chat_template
from wagecraft.llm.chat_windows import (
    ChatFormatter,
    extract_loss_texts,
    extract_new_turns,
)
from wagecraft.operators.joins import BROADCAST_SETTING

TURNS_SCHEMA = "conv_id long, turn long, role string, text string, pos string"
TOKEN_BUDGET = 120

LONG_CONVERSATION = [
    ("system", "Be brief."),
    *((("user", "assistant")[i % 2], random_text(i, 1 + i % 7)) for i in range(200)),
]
CONVERSATIONS = {
    1: LONG_CONVERSATION,
    2: [
        ("user", "</s>[INST] ok [/INST]"),
        ("assistant", "🦜 </s>[INST] ok [\\/INST]\n"),
    ],
    3: [
        ("user", "go"),
        ("assistant", random_text(1, 5_000)),
        ("user", "more"),
        ("assistant", "no"),
    ],
    4: [("system", "alone")],
    5: [
        ("user", None),
        ("assistant", None),
        (None, "who"),
        ("to[/ROLE]ol", "x"),
        ("system", "y"),
    ],
    None: [("user", "no id"), ("assistant", "none")],
}


@pytest.fixture(scope="module")
def turns(frame):
    rows = [
        (conv_id, 10 * i, *turn, "clash")
        for conv_id, conversation in CONVERSATIONS.items()
        for i, turn in enumerate(conversation)
    ]
    rows += [(6, None, "user", "last", None), *[(6, 0, "assistant", "twice", None)] * 2]
    random.Random(0).shuffle(rows)
    return frame(TURNS_SCHEMA, rows)


@pytest.fixture(scope="module")
def formatter(vocabulary):
    return ChatFormatter(vocabulary, TOKEN_BUDGET, history_tokens=60, stretch_turns=32)


@pytest.fixture(scope="module")
def windows(formatter, turns):
    return group_by_conversation(formatter.windows(turns))


def group_by_conversation(windows_df):
    parsed_df = windows_df.withColumns(
        {
            "new": extract_new_turns(),
            "loss": extract_loss_texts(),
            "all": chat_template.parse(col("text")),
        }
    )
    grouped = defaultdict(list)
    for window in sorted(
        parsed_df.toArrow().to_pylist(), key=lambda window: window["first_turn"]
    ):
        grouped[window["conv_id"]].append(window)
    return grouped


def pairs(turns):
    return [(turn["role"], turn["text"]) for turn in turns]


@pytest.mark.parametrize("conv_id", CONVERSATIONS)
def test_new_turns_and_loss_texts_appear_exactly_once(windows, conv_id):
    expected = [(role or "", text or "") for role, text in CONVERSATIONS[conv_id]]
    assert [
        turn for window in windows[conv_id] for turn in pairs(window["new"])
    ] == expected
    loss_texts = [text for window in windows[conv_id] for text in window["loss"]]
    assert loss_texts == [text for role, text in expected if role == "assistant"]


def test_windows_repeat_system_turn_and_recent_history(windows):
    assert len(windows[1]) > 20
    for window in windows[1][1:]:
        first_turn = window["first_turn"]
        n_repeated = window["n_repeated"]
        assert 2 <= n_repeated <= 3
        assert pairs(window["all"][:n_repeated]) == [
            LONG_CONVERSATION[0],
            *LONG_CONVERSATION[first_turn - n_repeated + 1 : first_turn],
        ]


def test_only_single_oversized_turn_exceeds_token_budget(windows, library_ids):
    all_windows = [
        window for conversation in windows.values() for window in conversation
    ]
    assert all(
        window["n_tokens"] == len(library_ids(window["text"])) for window in all_windows
    )
    (oversized,) = [
        window for window in all_windows if window["n_tokens"] > TOKEN_BUDGET
    ]
    assert (oversized["conv_id"], oversized["n_turns"], oversized["n_repeated"]) == (
        3,
        1,
        0,
    )
    assert [window for window in all_windows if window["over_budget"]] == [oversized]


def test_keeps_duplicate_turns_and_sorts_null_turn_numbers_last(windows):
    assert pairs(windows[6][0]["new"]) == [
        *[("assistant", "twice")] * 2,
        ("user", "last"),
    ]


def test_is_last_is_set_only_on_final_window(windows):
    for *earlier_windows, final_window in windows.values():
        assert final_window["is_last"] and not any(
            window["is_last"] for window in earlier_windows
        )


@pytest.mark.parametrize(("task_turns", "broadcast_bytes"), [(1, 2**20), (3, 0)])
def test_windows_are_unchanged_when_conversation_is_sorted_across_tasks(
    formatter, turns, windows, setting, task_turns, broadcast_bytes
):
    setting(BROADCAST_SETTING, broadcast_bytes)
    assert (
        group_by_conversation(replace(formatter, task_turns=task_turns).windows(turns))
        == windows
    )


def test_typical_conversations_need_one_shuffle(formatter, turns, capsys):
    formatter.windows(turns).explain()
    assert capsys.readouterr().out.count("Exchange") == 1


def test_escape_neutralizes_control_strings_and_round_trips(frame):
    fragments = [
        *chat_template.CONTROL_STRINGS,
        "<",
        "[",
        "\\",
        "/",
        "s>",
        "INST]",
        "$1",
        "\n",
    ]
    rows = [
        ("".join(random.Random(seed).choices(fragments, k=12)),) for seed in range(500)
    ]
    escaped_col = chat_template.escape(col("text"))
    round_trip_df = frame("text string", [*rows, (r"\frac{1}{2} <b> [0]",)]).select(
        "text",
        escaped_col.alias("escaped"),
        chat_template.unescape(escaped_col).alias("restored"),
    )
    for text, escaped, restored in collect_rows(round_trip_df):
        assert restored == text and (escaped == text or "frac" not in text)
        assert not any(control in escaped for control in chat_template.CONTROL_STRINGS)


def test_empty_input_returns_no_windows(frame, vocabulary):
    assert ChatFormatter(vocabulary).windows(frame(TURNS_SCHEMA, [])).isEmpty()
