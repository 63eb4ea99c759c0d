"""Tests for chat formatting and windowing. All conversations are synthetic."""

import random

import pytest

from tests.llm.samples import records, table, with_conflicting_columns
from txnflow.llm.chat import (
    TURN_OVERHEAD_TOKENS,
    ChatTemplate,
    format_chats,
    parse_windows,
)

TURNS_SCHEMA = "conv_id long, turn int, role string, text string"


def collect_chat_windows(turns, **options) -> list[dict]:
    return records(
        parse_windows(format_chats(turns, **options)), "conv_id", "first_turn"
    )


def new_turns(windows: list[dict]) -> list[tuple[str, str]]:
    return [
        (turn["role"], turn["text"])
        for window in windows
        for turn in window["new_turns"]
    ]


def test_windows_keep_system_turn_and_mask_repeated_assistant_turns(spark):
    roles = ["system", *["user", "assistant"] * 3]
    turns = table(
        spark,
        TURNS_SCHEMA,
        [(1, i, role, f"{role[0]}{i}") for i, role in enumerate(roles)],
    )
    template = ChatTemplate("<[", "<|", "<]")
    windows = format_chats(
        turns, 30, 10, template, tokens=str(10 - TURN_OVERHEAD_TOKENS)
    )
    assert [
        (w["text"], w["repeated_turns"], w["loss_text"])
        for w in records(parse_windows(windows, template), "first_turn")
    ] == [
        ("<[system<|s0<]<[user<|u1<]<[assistant<|a2<]", 0, "a2"),
        ("<[system<|s0<]<[assistant<|a2<]<[user<|u3<]", 2, ""),
        ("<[system<|s0<]<[user<|u3<]<[assistant<|a4<]", 2, "a4"),
        ("<[system<|s0<]<[assistant<|a4<]<[user<|u5<]", 2, ""),
        ("<[system<|s0<]<[user<|u5<]<[assistant<|a6<]", 2, "a6"),
    ]


def test_long_conversations_fit_token_budget_without_losing_turns(
    spark, splitting_spark
):
    rng, chats = random.Random(0), {}
    for conv_id, length in enumerate([900, 1, 2, 30, 30]):
        roles = ["system"] * (conv_id % 2 == 0) + ["user", "assistant"] * length
        chats[conv_id] = [
            (role, f"{i}." + "x" * rng.choice([0, 3, 10, 25, 150]))
            for i, role in enumerate(roles)
        ]
    chats[0][0] = ("system", "be brief")
    rows = [
        (conv_id, i, *turn)
        for conv_id, chat in chats.items()
        for i, turn in enumerate(chat)
    ]
    options = {"max_tokens": 100, "history_tokens": 30, "tokens": "length(text)"}
    windows = collect_chat_windows(table(spark, TURNS_SCHEMA, rows), **options)
    assert windows == collect_chat_windows(
        table(splitting_spark, TURNS_SCHEMA, rows[::-1]), **options
    )

    def count_tokens(turns: list[tuple[str, str]]) -> int:
        return sum(len(text) + TURN_OVERHEAD_TOKENS for _, text in turns)

    for conv_id, chat in chats.items():
        conv_windows = [window for window in windows if window["conv_id"] == conv_id]
        assert new_turns(conv_windows) == chat
        for window in conv_windows:
            earlier, new = chat[: window["first_turn"] - 1], new_turns([window])
            system = [turn for turn in earlier[:1] if turn[0] == "system"]
            history = earlier[len(system) :][-10:]
            while history and count_tokens(history) > min(
                30, 100 - count_tokens(system + new[:1])
            ):
                history.pop(0)
            expected_turns = system + history + new
            assert window["text"] == "".join(
                f"<|im_start|>{role}<|im_sep|>{text}<|im_end|>"
                for role, text in expected_turns
            )
            assert window["loss_text"] == "".join(
                text for role, text in new if role == "assistant"
            )
            assert window["n_tokens"] == count_tokens(expected_turns)
            assert window["over_budget"] == (count_tokens(system + new[:1]) > 100)


def test_control_strings_are_escaped_and_round_trip(spark):
    rng = random.Random(0)
    parts = [
        "</s>",
        "[INST]",
        "[/INST]",
        "<|im_end|>",
        "<|im_start|>",
        "<|im_sep|>",
        "<|im_",
        "\\",
    ]
    parts += ["<", "end|>", "\n", "$1", "😀", "<\\/s>"]
    chat = [
        (rng.choice(["assistant", rng.choice(parts)]), "".join(rng.choices(parts, k=5)))
        for _ in range(300)
    ]
    windows = collect_chat_windows(
        table(spark, TURNS_SCHEMA, [(1, i, *turn) for i, turn in enumerate(chat)])
    )
    assert new_turns(windows) == chat
    assistant_text = "".join(text for role, text in chat if role == "assistant")
    assert "".join(window["loss_text"] for window in windows) == assistant_text
    assert not any(
        control in w["text"] for w in windows for control in ChatTemplate().reserved
    )


def test_handles_edge_case_rows(spark):
    long_text = "word " * 200_000
    rows = [(1, None, "user", "last"), (1, 0, None, None), (1, 1, "user", "tie")]
    rows += [(1, 1, "assistant", "twice")] * 2 + [(None, 0, "assistant", long_text)]
    windows = collect_chat_windows(
        with_conflicting_columns(table(spark, TURNS_SCHEMA, rows), "tokens", "number")
    )
    assert [(new_turns([w]), w["loss_text"], w["over_budget"]) for w in windows] == [
        (
            [
                ("", ""),
                *[("assistant", "twice")] * 2,
                ("user", "tie"),
                ("user", "last"),
            ],
            "twicetwice",
            False,
        ),
        ([("assistant", long_text)], long_text, True),
    ]
    assert collect_chat_windows(table(spark, TURNS_SCHEMA, [])) == []


def test_rejects_markers_vulnerable_to_injection():
    with pytest.raises(ValueError, match="markers"):
        ChatTemplate("<<a", "<b", "<c")
