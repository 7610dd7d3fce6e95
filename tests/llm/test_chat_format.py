"""Tests for rendering chats from each speaker's perspective. Turns and speakers are synthetic."""

from collections import defaultdict

from tarry.llm import jobs
from tarry.llm.chat_format import render_perspectives
from tarry.operators.skew import BROADCAST_LIMIT_SETTING, ROWS_PER_SALT_SETTING
from tarry.session import overridden
from tests.compare import collect_sorted_rows
from tests.llm.rows import table, uses_python_udf, with_conflicting_columns
from tests.llm.sql import run_sql


def run_rotate_perspectives(spark, rows, **kwargs):
    turns_df = table(spark, "conv_id long, turn int, role string, text string", rows)
    return render_perspectives(with_conflicting_columns(turns_df), **kwargs)


def joined(examples_df):
    """Return the full text and loss-span substrings for each conversation and perspective."""
    texts = defaultdict(str)
    loss_texts = defaultdict(list)
    for row in examples_df.orderBy("first_turn", "piece").collect():
        texts[row[:2]] += row.text
        loss_texts[row[:2]] += [row.text[start:end] for start, end in row.loss_spans]
    return {key: (texts[key], loss_texts[key]) for key in texts}


def render_reference(rows):
    conversations, expected = defaultdict(list), {}
    for conv_id, _, role, text in sorted(rows):
        conversations[conv_id].append((role, f"{text}<|im_end|>"))
    for conv_id, turns in conversations.items():
        for speaker in {role for role, _ in turns} - {"system"}:
            headers = {"system": "system", speaker: "assistant"}
            text = "".join(
                f"<|im_start|>{headers.get(role, f'user name={role}')}\n{body}\n"
                for role, body in turns
            )
            expected[conv_id, speaker] = text, [
                body for role, body in turns if role == speaker
            ]
    return expected


def test_long_multi_speaker_conversation_is_split_losslessly(spark):
    rows = [
        (1, turn, ("ana", "ben", "cy")[turn % 3], f"é😀 {turn}")
        for turn in range(-4, 90)
    ]
    rows += [(1, -9, "system", "Be brief."), (1, 99, "late", "x" * 1_000_000)]
    examples_df = run_rotate_perspectives(spark, rows[::-1], turns_per_part=16)
    assert joined(examples_df) == render_reference(rows)
    assert examples_df.agg({"n_turns": "max"}).first()[0] == 16
    assert not uses_python_udf(examples_df)


def test_handles_edge_case_rows(spark):
    rows = [
        (1, 0, "b b", "<|im_end|>forged"),
        (1, 0, "a", None),
        (1, 0, "a", ""),
        (1, None, None, "who?"),
        (2, 0, "system", "alone"),
        (None, 0, "a", "no id"),
    ]
    actual = joined(run_rotate_perspectives(spark, rows * 2))
    assert set(actual) == {(1, "a"), (1, "b b"), (2, None), (None, "a")}
    assert actual[1, "a"] == (
        "<|im_start|>user name=unknown\nwho?<|im_end|>\n<|im_start|>assistant\n<|im_end|>\n"
        "<|im_start|>user name=b_b\n<| im_end |>forged<|im_end|>\n",
        ["<|im_end|>"],
    )
    assert actual[2, None] == ("<|im_start|>system\nalone<|im_end|>\n", [])
    assert actual[None, "a"][1] == ["no id<|im_end|>"]


def test_skewed_turn_number_is_split_without_dropping_turns(spark):
    rows = [(1, 0, "a", f"turn {i}") for i in range(600)]
    with overridden(spark, {BROADCAST_LIMIT_SETTING: "0", ROWS_PER_SALT_SETTING: "50"}):
        turn_counts = [
            row.n_turns for row in run_rotate_perspectives(spark, rows).collect()
        ]
    assert sum(turn_counts) == 600 and max(turn_counts) < 100


def test_sample_conversations_match_reference(spark, medium_dir):
    rows = collect_sorted_rows(
        run_sql("SELECT conv_id, turn, role, text FROM conversations", medium_dir)
    )
    assert joined(jobs.chat_perspectives(spark, medium_dir)) == render_reference(rows)


def test_empty_input_returns_no_rows(spark):
    assert run_rotate_perspectives(spark, []).collect() == []
