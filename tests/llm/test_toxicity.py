"""Test segment search against brute force and toxicity on held-out labels. Insults are made up."""

import os
import random
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tarry.llm import jobs
from tarry.llm.segments import GumbelCalibration, maximal_segments
from tarry.llm.toxicity import drop_toxic, fit_toxicity_model, score_toxicity
from tests.compare import collect_sorted_rows
from tests.llm.rows import documents, generate_random_words, table
from tests.llm.sql import run_sql

INSULTS = ["grubwit", "snollop", "wazzock"]
NEUTRAL_WORDS = generate_random_words(0, 150)
LABELS_SCHEMA = "doc_id long, toxic int"


def generate_text(seed, num_neutral_words, insults=0):
    rng = random.Random(seed)
    words = rng.choices(NEUTRAL_WORDS, k=num_neutral_words) + rng.choices(
        INSULTS, k=insults
    )
    return " ".join(rng.sample(words, len(words)))


def find_maximal_segments(scores, start, end):
    spans = combinations(range(start, end + 1), 2)
    best = max(
        spans, key=lambda s: (sum(scores[s[0] : s[1]]), s[0] - s[1]), default=(0, 0)
    )
    if (score := sum(scores[best[0] : best[1]])) <= 0:
        return []
    left = find_maximal_segments(scores, start, best[0])
    right = find_maximal_segments(scores, best[1], end)
    return [*left, (*best, score), *right]


@pytest.fixture(scope="module")
def model(spark):
    texts = [generate_text(seed, 80, insults=4 * (seed < 40)) for seed in range(400)]
    texts += [f"{generate_text(0, 20, 3)} quiet harbour lantern meadow"] * 30
    labels = [(doc_id, int(not 40 <= doc_id < 400)) for doc_id in range(len(texts))]
    edge_case_labels = [(None, 1), (50, None), (0, 0), (1, 1), (998, 0), (999, 1)]
    docs_df = documents(spark, [*enumerate(texts), (998, None), (None, "x")])
    return fit_toxicity_model(
        docs_df, table(spark, LABELS_SCHEMA, labels + edge_case_labels)
    )


@settings(max_examples=500, deadline=None, database=None)
@given(st.lists(st.integers(-5, 5), max_size=14))
def test_maximal_segments_match_recursive_reference(scores):
    assert maximal_segments(scores) == find_maximal_segments(scores, 0, len(scores))


def test_calibration_recovers_true_gumbel_parameters():
    true_calibration = GumbelCalibration(5, 2, 0.1)
    scores = np.array([-np.inf, *range(-10, 30)])
    positives = 10_000 * true_calibration.probability(scores)
    fitted = GumbelCalibration.fit(scores, positives, 10_000 - positives)
    assert (fitted.location, fitted.scale, fitted.floor) == pytest.approx(
        (5, 2, 0.1), abs=1e-3
    )


def test_finds_toxic_passages_anywhere_in_long_text(spark, model):
    first = "Grubwit, “snollop” wazzock grubwits"
    second = "SNOLLOP snollop wazzock grubwit"
    text = (
        f"é😀 {generate_text(1, 100_000)} {first}! {generate_text(2, 100_000)} {second}"
    )
    (result,) = score_toxicity(documents(spark, [(1, text)]), model).collect()
    assert result.predicted == 1
    assert [text[passage.start : passage.end] for passage in result.passages] == [
        first,
        second,
    ]
    assert all(passage.p_value < 0.01 for passage in result.passages)


def test_handles_edge_case_rows_and_neutral_words_from_duplicated_toxic_text(
    spark, model
):
    texts = [
        None,
        "",
        "?!",
        "quiet harbour lantern meadow",
        generate_text(7, 90),
        generate_text(8, 90, 3),
    ]
    docs_df = documents(spark, [*enumerate(texts), (5, texts[5]), (None, texts[5])])
    scored_rows = score_toxicity(docs_df, model).collect()
    assert [row.predicted for row in scored_rows] == [0, 0, 0, 0, 0, 1, 1, 1]
    assert all(0 <= row.score <= 1 for row in scored_rows)
    assert collect_sorted_rows(drop_toxic(docs_df, model)) == collect_sorted_rows(
        docs_df.where("doc_id < 5")
    )


def test_handles_empty_tables(spark, model):
    docs_df = documents(spark, [(1, "grubwit")])
    untrained_model = fit_toxicity_model(docs_df, table(spark, LABELS_SCHEMA, []))
    assert score_toxicity(docs_df, untrained_model).collect() == [(1, 0, 0, [])]
    assert score_toxicity(documents(spark, []), model).collect() == []


def test_held_out_recall_and_precision_meet_thresholds(spark):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    labels = dict(
        collect_sorted_rows(run_sql("SELECT doc_id, toxic FROM labels", data_dir))
    )
    predictions_df = (
        jobs.toxicity_scores(spark, data_dir)
        .where("held_out")
        .select("doc_id", "predicted")
    )
    pairs = [
        (labels[doc_id], prediction)
        for doc_id, prediction in predictions_df.collect()
        if doc_id in labels
    ]
    assert pairs.count((1, 1)) >= 0.9 * sum(label for label, _ in pairs)
    assert pairs.count((1, 1)) >= 0.95 * sum(prediction for _, prediction in pairs)
