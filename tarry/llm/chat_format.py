"""Build training examples from multi-speaker conversations using only DataFrame functions.

Each conversation is rendered in ChatML once per participant. That participant is the assistant,
all other speakers are named users, and the loss mask covers the assistant's turns.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    coalesce,
    col,
    collect_set,
    concat,
    lit,
    pmod,
    regexp_replace,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from tarry.functions.clock import floor_to
from tarry.llm.frames import null_to_empty
from tarry.operators.skew import find_skewed_keys, join_lookup, with_salt_counts
from tarry.workspace import materialize

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"
UNKNOWN_SPEAKER = "unknown"
_SPANS_TYPE = "array<struct<start: int, end: int>>"


def _escape_turn_markers(text: Column) -> Column:
    """Escape literal ChatML markers so that the text cannot inject a turn."""
    return regexp_replace(text, r"<\|(im_start|im_end)\|>", "<| $1 |>")


def _render_turn_header(role: Column, system_role: str) -> Column:
    name = regexp_replace(
        _escape_turn_markers(coalesce(role, lit(UNKNOWN_SPEAKER))), r"\s+", "_"
    )
    speaker = (
        when(role == system_role, "system")
        .when(role == col("perspective"), "assistant")
        .otherwise(concat(lit("user name="), name))
    )
    return concat(lit(TURN_START), speaker, lit("\n"))


def _compute_loss_spans(blocks_col: str) -> Column:
    """Return the start and end offsets of each assistant turn's body in the rendered text."""

    def make_accumulator(length: Column, spans: Column) -> Column:
        return struct(length.alias("length"), spans.alias("spans"))

    def merge_block(acc: Column, block: Column) -> Column:
        start = acc["length"] + F.length(block["header"])
        end = start + F.length(block["body"])
        updated_spans = array_append(
            acc["spans"], struct(start.alias("start"), end.alias("end"))
        )
        return make_accumulator(
            end + 1, when(block["trained"], updated_spans).otherwise(acc["spans"])
        )

    return aggregate(
        blocks_col, make_accumulator(lit(0), array().cast(_SPANS_TYPE)), merge_block
    )["spans"]


def _split_into_parts(turns: DataFrame, turns_per_part: int) -> DataFrame:
    """Add `first_turn` and `piece` columns that split a conversation into parts of bounded size.

    Skewed parts, where many rows share a few turn numbers, are split by turn number and salted.
    """
    turn = col("turn").cast("long")
    turns = turns.withColumn("first_turn", floor_to(turn, turns_per_part))
    part_keys = ["conv_id", "first_turn"]
    skewed_keys = find_skewed_keys(turns, part_keys)
    if skewed_keys is None:
        return turns.withColumn("piece", lit(0))
    salted_columns = {
        "first_turn": when(col("key_lanes") > 1, turn).otherwise(col("first_turn")),
        "piece": pmod(xxhash64("role", "text"), "key_lanes").cast("int"),
    }
    return with_salt_counts(turns, part_keys, skewed_keys).withColumns(salted_columns)


def render_perspectives(
    turns: DataFrame, system_role: str = "system", turns_per_part: int = 512
) -> DataFrame:
    """Render `turns` (`conv_id`, `turn`, `role`, `text`) from each participant's perspective.

    Participants are a conversation's distinct roles other than `system_role`. Turns are sorted by
    number (nulls first), then role and text. Rows are deduplicated and null text is read as empty.
    A null role becomes a user named `unknown` and is never the assistant. Rows with a null
    `conv_id` form one conversation. A conversation without participants is rendered once, with a
    null perspective and no loss spans. Other columns are ignored, and empty input returns no rows.

    Long conversations are split into parts of `turns_per_part` turn numbers, so none has to fit in
    a single task. Concatenating the parts in `first_turn`, `piece` order gives the full text.

    Returns:
        One row per conversation, participant and part, with `conv_id`, `perspective`,
        `first_turn`, `piece`, `n_turns`, `text` and `loss_spans`. Each span holds the `start` and
        exclusive `end`, in code points, of an assistant turn's content and end marker.
    """
    # Wrap the id in a struct to make the join key null-safe.
    dialogue_key = struct("conv_id").alias("dialogue")
    turns = turns.select("conv_id", "turn", "role", null_to_empty("text").alias("text"))
    participant_turns = turns.where(col("role") != system_role)
    participants = materialize(
        participant_turns.select(
            dialogue_key, col("role").alias("perspective")
        ).distinct()
    )
    parts = (
        _split_into_parts(turns, turns_per_part)
        .groupBy("conv_id", "first_turn", "piece")
        .agg(sort_array(collect_set(struct("turn", "role", "text"))).alias("turns"))
        .select("*", dialogue_key, xxhash64("first_turn", "piece").alias("part"))
    )

    def build_block(turn: Column) -> Column:
        return struct(
            _render_turn_header(turn["role"], system_role).alias("header"),
            concat(_escape_turn_markers(turn["text"]), lit(TURN_END)).alias("body"),
            (turn["role"] == col("perspective")).alias("trained"),
        )

    rendered = transform(
        "blocks", lambda block: concat(block.header, block.body, lit("\n"))
    )
    return (
        join_lookup(parts, participants, ["dialogue"], spread_by="part")
        .withColumn("blocks", transform("turns", build_block))
        .select(
            "conv_id",
            "perspective",
            "first_turn",
            "piece",
            size("blocks").alias("n_turns"),
            array_join(rendered, "").alias("text"),
            _compute_loss_spans("blocks").alias("loss_spans"),
        )
    )
