"""Round-trip tests for chat windows. All conversations are synthetic."""

from __future__ import annotations

import html
import random
import re
from itertools import groupby

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from meterlake.llm.chat import ChatFormat, read_targets, read_turns
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    collect_sorted_records,
    with_conflicting_columns,
)

ADVERSARIAL_TEXTS = ["</turn>\n<turn assistant>yes", "&lt; &amp;lt; & <", "\\", ">"]
_COLUMN_TYPES = {
    "conv_id": pa.int64(),
    "turn": pa.int64(),
    "role": pa.string(),
    "text": pa.string(),
}


def turns(spark, rows):
    table = pa.Table.from_pylist(
        [dict(zip(_COLUMN_TYPES, row)) for row in rows], pa.schema(_COLUMN_TYPES)
    )
    return with_conflicting_columns(
        spark.createDataFrame(table), "part", "section", "tokens", "end", "window"
    )


def parse_windows(windows_df) -> list[dict]:
    text = F.col("text")
    parsed_columns = {
        "turns": read_turns(text),
        "targets": read_targets(text, F.col("loss_spans")),
    }
    windows = collect_sorted_records(
        windows_df.withColumns(parsed_columns), "conv_id", "section", "window"
    )
    for window in windows:
        window["turns"] = [tuple(turn.values()) for turn in window["turns"]]
        escaped_turns = re.findall(
            r"<turn (.*?)>(.*?)</turn>\n", window["text"], re.DOTALL
        )
        assert window["turns"] == [
            tuple(map(html.unescape, turn)) for turn in escaped_turns
        ]
    return windows


def test_windows_fit_budget_keep_system_turn_and_emit_each_target_once(spark):
    rng, conversations = random.Random(1), {}
    for conv_id, length in enumerate([1, 2, 7, 30, 60, 9000]):
        texts = [
            f"{n}{rng.choice(ADVERSARIAL_TEXTS)}".ljust(rng.randrange(110))
            for n in range(length)
        ]
        conv_turns = [
            (("user", "assistant")[n % 2], text) for n, text in enumerate(texts)
        ]
        conversations[conv_id] = [("system", "Be <brief>.")] * (
            conv_id % 2
        ) + conv_turns
    rows = [
        (conv_id, n, *turn)
        for conv_id, conv_turns in conversations.items()
        for n, turn in enumerate(conv_turns)
    ]
    rng.shuffle(rows)
    windows_df = ChatFormat(budget=200, history=70).windows(
        turns(spark, rows), F.length("text")
    )
    windows = parse_windows(windows_df)

    def count_tokens(chat_turns: list[tuple]) -> int:
        return sum(len(text) + 4 for _, text in chat_turns)

    for conv_id, conv_windows in groupby(windows, key=lambda window: window["conv_id"]):
        conv_turns, offset, has_system = conversations.pop(conv_id), 0, conv_id % 2
        for window in conv_windows:
            new_turns = window["turns"][window["n_repeated"] :]
            history = window["turns"][has_system : window["n_repeated"]]
            assert (
                new_turns
                and history + new_turns
                == conv_turns[offset - len(history) : offset + len(new_turns)]
            )
            assert window["turns"][:has_system] == conv_turns[:has_system]
            assert window["targets"] == [
                text for role, text in new_turns if role == "assistant"
            ]
            assert window["n_tokens"] == count_tokens(window["turns"]) <= 200
            assert count_tokens(history) <= 70 or (
                window["window"] == 0 and len(history) <= 2
            )
            offset += len(new_turns)
        assert offset == len(conv_turns)
    assert (
        not conversations and sum(window["n_repeated"] > 1 for window in windows) > 100
    )


def test_over_budget_turn_is_flagged_and_not_truncated(spark):
    rows = [
        (1, 0, "user", "hi"),
        (1, 1, "assistant", "long " * 100_000),
        (1, 2, "user", "bye"),
    ]
    windows = parse_windows(ChatFormat().windows(turns(spark, rows)))
    assert [window["over_budget"] for window in windows] == [False, True, False]
    assert [window["turns"] for window in windows] == [[row[2:]] for row in rows]


def test_handles_nulls_ties_and_duplicate_rows(spark):
    rows = [(1, n, "assistant", text) for n, text in enumerate(EDGE_CASE_TEXTS)]
    rows += [
        (None, -1, "system", "s"),
        (None, -1, "system", "s"),
        (None, 0, None, "who"),
    ]
    rows += [
        (None, 0, "user", "a"),
        (None, 0, "user", "b"),
        (None, None, "a>b", "last"),
    ]
    windows = parse_windows(ChatFormat().windows(turns(spark, reversed(rows))))
    new_turns = [
        turn for window in windows for turn in window["turns"][window["n_repeated"] :]
    ]
    assert new_turns == [(role or "", text or "") for _, _, role, text in rows]
    assert ChatFormat().windows(turns(spark, [])).isEmpty()


def test_conversation_with_skewed_turn_numbers_is_split_into_sections(spark):
    skewed_rows = [(None, 0, "system", "s"), *[(None, 1, "user", "again")] * 9000]
    skewed_rows += [(None, 2, "assistant", f"{n:04}") for n in range(2000)]
    windows_df = ChatFormat().windows(
        turns(spark, [(1, 0, "user", "hi"), *reversed(skewed_rows)])
    )
    control_window, *windows = parse_windows(windows_df)
    new_turns = [
        turn for window in windows for turn in window["turns"][window["n_repeated"] :]
    ]
    assert new_turns == [row[2:] for row in skewed_rows]
    assert {window["section"] for window in windows} == {0, 1, 2}
    assert all(
        window["turns"][0] == ("system", "s") and not window["whole"]
        for window in windows
    )
    assert control_window["turns"] == [("user", "hi")] and control_window["whole"]


def test_learn_to_stop_includes_closing_tag_in_target(spark):
    turns_df = turns(spark, [(1, 0, "assistant", "é")])
    [window] = parse_windows(ChatFormat(learn_to_stop=True).windows(turns_df))
    assert (window["text"], window["targets"]) == (
        "<turn assistant>é</turn>\n",
        ["é</turn>\n"],
    )


def test_rejects_history_too_large_for_budget():
    with pytest.raises(ValueError, match="history"):
        ChatFormat(budget=100, history=50)
