"""Tests for benchmark contamination detection. All questions and names are synthetic."""

import pytest

from tarry.llm import jobs
from tarry.llm.decontamination import find_leaks, flag_contaminated
from tarry.operators.skew import BROADCAST_LIMIT_SETTING, ROWS_PER_SALT_SETTING
from tarry.session import overridden
from tests.compare import collect_sorted_rows
from tests.event_log import recorded
from tests.llm.rows import (
    documents,
    prose,
    table,
    uses_python_udf,
    with_conflicting_columns,
)
from tests.llm.sql import run_sql

QUESTION = "{} walks {} {} to school while {} rides {} {} by bus. How much further does {} go than {}?"
ORIGINAL = QUESTION.format("Ana", 3, "km", "Ben", 12, "km", "Ben", "Ana")
NUMERIC_TEXT = " ".join(map(str, range(100, 120)))
BENCHMARK_SCHEMA = "item_id long, text string"
BENCHMARK = [
    (7, ORIGINAL),
    (7, ORIGINAL),
    (8, ORIGINAL),
    (1, NUMERIC_TEXT),
    (2, None),
    (3, "to school"),
]
BENCHMARK += [(None, "name the tallest moon of ice")]

# Each case pairs a text with its expected (n_items, first item_id, reparameterised).
CLEAN = (0, None, False)
VERBATIM = (2, 7, False)
CHANGED = (2, 7, True)
CASES = [
    (None, CLEAN),
    ("", CLEAN),
    ("to school", CLEAN),
    (ORIGINAL, VERBATIM),
    (f"{prose(0, 100_000)} {ORIGINAL}", VERBATIM),
    (ORIGINAL.upper(), VERBATIM),
    (ORIGINAL.title().replace(" ", " |\n"), VERBATIM),
    (ORIGINAL.replace("by bus", "by the bus"), VERBATIM),
    (" ".join(ORIGINAL.split()[:12]), CLEAN),
    (" ".join(ORIGINAL.split()[:13]), VERBATIM),
    (
        QUESTION.format("Zoë", "two", "miles", "Kai", "1,500.5", "miles", "Kai", "Zoë"),
        CHANGED,
    ),
    (QUESTION.format("Zoë", 2, "miles", "Kai", 9, "miles", "Lou", "Max"), CLEAN),
    (QUESTION.format("Kai", 2, "miles", "Kai", 9, "miles", "Kai", "Kai"), CLEAN),
    (QUESTION.format("Zoë", 2, "miles", "Kai", 9, "hours", "Kai", "Zoë"), CLEAN),
    (QUESTION.format(1, "Zoë", 2, 3, "Kai", 2, 3, 1), CLEAN),
    (NUMERIC_TEXT, (1, 1, False)),
    (" ".join(map(str, range(500, 540))), CLEAN),
    ("now name the tallest moon of ice please", (1, None, False)),
]


@pytest.mark.parametrize(
    "conf", [{}, {BROADCAST_LIMIT_SETTING: "0"}], ids=["small", "as if huge"]
)
def test_flags_only_copies_and_consistently_reparameterised_variants(spark, conf):
    rows = [(doc_id, text) for doc_id, (text, _) in enumerate(CASES)]
    docs_df = documents(spark, [*rows, rows[3], (None, ORIGINAL)])
    with overridden(spark, conf):
        flags_df = flag_contaminated(
            docs_df, with_conflicting_columns(table(spark, BENCHMARK_SCHEMA, BENCHMARK))
        )
        actual = collect_sorted_rows(
            flags_df.select("doc_id", "n_items", "item_id", "reparameterised")
        )
    assert actual == [
        (None, *VERBATIM),
        *((doc_id, *expected) for doc_id, (_, expected) in enumerate(CASES)),
    ]
    assert not uses_python_udf(flags_df)


def test_skewed_ngram_is_distributed_across_tasks(spark, tmp_path):
    item = "name the tallest moon of ice"
    num_docs = 4_000
    docs_df = documents(spark, [(doc_id, item) for doc_id in range(num_docs)])
    large_input_conf = {
        BROADCAST_LIMIT_SETTING: "0",
        ROWS_PER_SALT_SETTING: "20",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "16",
    }
    with overridden(spark, large_input_conf), recorded(spark, tmp_path) as metrics:
        flags_df = flag_contaminated(
            docs_df, table(spark, BENCHMARK_SCHEMA, [(1, item)])
        )
        assert flags_df.where("contaminated").count() == num_docs
    assert max(metrics.shuffled_rows) < num_docs / 2


def test_flags_sample_documents_containing_benchmark_items(spark, medium_dir):
    expected_sql = """
    SELECT doc_id, EXISTS (FROM benchmark b WHERE contains(d.text, b.text)) FROM documents d
    """
    actual_df = jobs.benchmark_contamination(spark, medium_dir).select(
        "doc_id", "contaminated"
    )
    assert collect_sorted_rows(actual_df) == collect_sorted_rows(
        run_sql(expected_sql, medium_dir)
    )


def test_handles_empty_inputs(spark):
    flags_df = flag_contaminated(
        documents(spark, [(1, ORIGINAL)]), table(spark, BENCHMARK_SCHEMA, [])
    )
    assert flags_df.collect() == [(1, False, 0, None, 0, False)]
    assert (
        flag_contaminated(
            documents(spark, []), table(spark, BENCHMARK_SCHEMA, BENCHMARK)
        ).collect()
        == []
    )


def find_contamination_matches(spark, items, texts):
    """Return (text index, item index, matched_tokens, reparameterised) for each match."""
    matches_df = find_leaks(
        documents(spark, enumerate(texts)),
        table(spark, BENCHMARK_SCHEMA, enumerate(items)),
    )
    return collect_sorted_rows(
        matches_df.select("doc_id", "item_id", "matched_tokens", "reparameterised")
    )


def test_detects_variants_of_heavily_parameterised_questions(spark):
    money_template = (
        "{} has ${}, {} has ${} and {} has ${}. How much do they have together?"
    )
    speed_template = "{} drives {} miles in {} hours. What is his speed?"
    items = [
        money_template.format("Ann", 5, "Bob", 7, "Carl", 9),
        speed_template.format("Tom", 60, 2),
        "name the tallest moon of ice",
    ]
    texts = [
        money_template.format("Ann", 6, "Bob", 8, "Carl", 11),
        speed_template.format("Tom", 90, 3),
        speed_template.format("Kai", 90, 3),
        speed_template.format("Kai", 90, 3).title(),
        money_template.format("Kai", 6, "Kai", 8, "Kai", 11),
        "Meet The Famous King Of Spain",
    ]
    expected = [(0, 0, 19, True), (1, 1, 11, True), (2, 1, 11, True), (3, 1, 11, True)]
    assert find_contamination_matches(spark, items, texts) == expected


def test_matching_is_case_insensitive(spark):
    question = "Who wrote the song that John Lennon sang in Paris for Yoko Ono in 1969"
    texts = [
        question,
        question.replace("song", "Song").replace("Paris", "PARIS"),
        question.replace("69", "71"),
    ]
    expected = [
        (doc_id, item_id, 15, doc_id == 2)
        for doc_id in range(3)
        for item_id in range(2)
    ]
    assert (
        find_contamination_matches(spark, [question.lower(), question], texts)
        == expected
    )


def test_detects_chinese_and_japanese_items(spark):
    chinese = "小明有5个苹果，吃了2个，还剩下几个苹果？"
    japanese = "このまちでいちばん高いビルはどれですか"
    texts = [
        f"请问{chinese}",
        chinese.replace("5", "8"),
        f"さて{japanese}と聞いた",
        "你好，苹果",
    ]
    expected = [(0, 0, 18, False), (1, 0, 18, True), (2, 1, 19, False)]
    assert (
        find_contamination_matches(spark, [chinese, japanese, "你好"], texts)
        == expected
    )
