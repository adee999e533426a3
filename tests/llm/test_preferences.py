"""Tests for preference pair formatting against a Python reference. All chat turns are synthetic."""

import random
from itertools import takewhile

import pyarrow as pa
import pytest

from cohortcast.llm.preferences import ChatTemplate, format_preferences
from tests.llm.corpus import EDGE_CASE_TEXTS, table

TURNS_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "turn": pa.int64(),
        "role": pa.string(),
        "text": pa.string(),
    }
)
CONFLICTING_COLUMNS = ("side", "part", "prompt", "chosen", "position", "count")


def get_conversation_turns(rows, conv_id):
    turns = [row[1:] for row in rows if row[0] == conv_id]
    distinct = {
        (n is None, n or 0, role or "unknown", text or "") for n, role, text in turns
    }
    return [turn[2:] for turn in sorted(distinct)]


def render_chatml(turns):
    return "".join(f"<|im_start|>{role}\n{text}<|im_end|>\n" for role, text in turns)


def test_formats_pair_with_custom_template(spark):
    history = [
        (1, 0, "system", "Be kind."),
        (1, 1, "user", "Hi"),
        (1, 2, "bot", "Hello"),
    ]
    chosen = [
        *history,
        (1, 3, "user", "2+2?"),
        (1, 4, "bot", "😀4"),
        (1, 5, "user", "Thanks"),
    ]
    rejected = [
        *history,
        (1, 30, "user", "2+2?"),
        (1, 40, "bot", "5"),
        (1, 50, "user", "Thanks"),
    ]
    template = ChatTemplate("[", "] ", "$", " ", trained_roles=("bot",))
    input_dfs = table(spark, TURNS_SCHEMA, chosen), table(spark, TURNS_SCHEMA, rejected)
    prompt = "[system] Be kind.$ [user] Hi$ [bot] Hello$ [user] 2+2?$ "
    completions = "[bot] 😀4$ [user] Thanks$ ", "[bot] 5$ [user] Thanks$ "
    assert format_preferences(*input_dfs, template).collect() == [
        (1, 0, 4, prompt, *completions, [(6, 9)], [(6, 8)], True)
    ]


@pytest.mark.parametrize("turns_per_row", [1024, 4])
def test_formats_edge_case_conversations_with_and_without_splitting(
    spark, turns_per_row
):
    rng = random.Random(3)

    def generate_turns(conv_id, turn_numbers):
        roles = ["user", "assistant", "assistant", "tool", None]
        return [
            (conv_id, n, rng.choice(roles), rng.choice(EDGE_CASE_TEXTS))
            for n in turn_numbers
        ]

    sides = {
        "chosen": [(0, 99, "assistant", "long " * 200_000)],
        "rejected": generate_turns(None, [0]),
    }
    for conv_id in range(80):
        prefix = generate_turns(
            conv_id, rng.choices(range(12), k=rng.choice([0, 2, 4, 11]))
        )
        for rows in sides.values():
            rows += prefix + prefix[:1]
            rows += generate_turns(
                conv_id, rng.choices([*range(12, 20), None], k=rng.choice([0, 1, 9]))
            )
    input_dfs = [
        table(spark, TURNS_SCHEMA, rows, CONFLICTING_COLUMNS) for rows in sides.values()
    ]
    actual = sorted(
        format_preferences(*input_dfs, turns_per_row=turns_per_row).collect()
    )

    input_conv_ids = {row[0] for rows in sides.values() for row in rows}
    assert {row.conv_id for row in actual} == input_conv_ids - {None}
    assert any(row.part for row in actual) == (turns_per_row == 4)
    for conv_id in range(80):
        parts = [row for row in actual if row.conv_id == conv_id]
        turns = {
            side: get_conversation_turns(rows, conv_id) for side, rows in sides.items()
        }
        prefix = [
            a
            for a, _ in takewhile(lambda pair: pair[0] == pair[1], zip(*turns.values()))
        ]
        is_pair = all(any(row[f"{side}_mask"] for row in parts) for side in sides)
        assert all(row.is_pair == is_pair for row in parts)
        assert sum(row.n_prompt_turns for row in parts) == len(prefix)
        assert "".join(row.prompt for row in parts) == render_chatml(prefix)
        for side in sides:
            completion = turns[side][len(prefix) :]
            assert "".join(row[side] for row in parts) == render_chatml(completion)
            assert [
                row[side][start:end]
                for row in parts
                for start, end in row[f"{side}_mask"]
            ] == [
                f"{text}<|im_end|>" for role, text in completion if role == "assistant"
            ]


def test_is_pair_is_true_for_every_part_of_long_pair(spark):
    prompt_turns = [(1, n, "user", f"question {n}") for n in range(1030)]
    chosen = prompt_turns + [
        (1, n, "assistant", f"answer {n}") for n in range(1030, 2060)
    ]
    rejected = [*prompt_turns, (1, 1030, "assistant", "no")]
    pairs_df = format_preferences(
        table(spark, TURNS_SCHEMA, chosen), table(spark, TURNS_SCHEMA, rejected)
    )
    assert sorted(pairs_df["part", "is_pair"].collect()) == [
        (0, True),
        (1, True),
        (2, True),
    ]


def test_empty_input_returns_no_pairs(spark):
    assert format_preferences(
        table(spark, TURNS_SCHEMA, []), table(spark, TURNS_SCHEMA, [])
    ).isEmpty()
