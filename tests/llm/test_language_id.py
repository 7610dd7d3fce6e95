"""Tests for language identification on held-out documents and synthetic languages."""

import numpy as np
import pytest

from tarry.llm import jobs
from tarry.llm.language_id import (
    fit_language_model,
    identify_languages,
    filter_by_language,
)
from tarry.llm.linear_svm import SparseRows, fit_svm
from tests.compare import collect_sorted_rows
from tests.llm.rows import (
    documents,
    generate_random_words,
    table,
    with_conflicting_columns,
)
from tests.llm.sql import run_sql

# Three closely related languages that differ by one letter, and two unrelated languages.
ALPHABETS = {"da": "abdeæ", "no": "abdeø", "sv": "abdeä", "ru": "бвгде", "xx": "wxyz"}
LABELLED_SCHEMA = "doc_id long, text string, lang string"


def generate_text(lang, seed, num_words=40):
    return " ".join(generate_random_words(seed, num_words, ALPHABETS[lang]))


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (seed, generate_text(lang, seed), lang)
        for lang in ALPHABETS
        for seed in range(20)
    ]
    edge_case_rows = [
        (None, None, "da"),
        (1, "123", "digits"),
        (2, generate_text("ru", 0), None),
        *[rows[0]] * 300,
    ]
    return fit_language_model(
        with_conflicting_columns(table(spark, LABELLED_SCHEMA, rows + edge_case_rows)),
        max_examples=60,
    )


def test_trains_pairwise_classifiers_only_for_related_languages(model):
    actual = [(family.languages, len(family.duels)) for family in model.families]
    assert actual == [(("da", "no", "sv"), 3), (("ru",), 0), (("xx",), 0)]


def test_handles_edge_case_rows(spark, model):
    mostly_russian = (
        f"{generate_text('xx', 1, 5_000)} {generate_text('ru', 1, 100_000)}"
    )
    texts = [
        *(generate_text(lang, 99).upper() for lang in ALPHABETS),
        mostly_russian,
        None,
        "",
        "4 — 2!",
    ]
    docs_df = documents(spark, [*enumerate(texts), (0, texts[0]), (None, texts[1])])
    predictions = identify_languages(docs_df, model).collect()
    assert [row.lang_pred for row in predictions] == [
        *ALPHABETS,
        "ru",
        *["und"] * 3,
        "da",
        "no",
    ]
    assert all(
        row.score == 0 if row.lang_pred == "und" else 0.5 < row.score <= 1
        for row in predictions
    )

    filtered_df = filter_by_language(docs_df, model, languages=["da", "xx"])
    assert filtered_df.columns == docs_df.columns
    assert collect_sorted_rows(filtered_df.select("doc_id", "score")) == [
        (0, "extra"),
        (0, "extra"),
        (4, "extra"),
    ]


def test_unknown_script_yields_tied_scores_and_is_filtered_out(spark, model):
    docs_df = documents(spark, [(1, "αβ")])
    assert identify_languages(docs_df, model).collect() == [(1, "da", 0.25)]
    assert filter_by_language(docs_df, model).isEmpty()


def test_handles_empty_inputs(spark, model):
    empty_model = fit_language_model(table(spark, LABELLED_SCHEMA, []))
    assert identify_languages(
        documents(spark, [(1, "abc")]), empty_model
    ).collect() == [(1, "und", 0)]
    assert identify_languages(documents(spark, []), model).collect() == []


def test_svm_finds_maximum_margin():
    features = SparseRows(
        np.array([1, 1, 1]), np.array([0, 0, 1]), np.array([1, 3, 1], np.float32)
    )
    assert fit_svm(features, np.array([1, 1, -1]), 2, cost=1e3) == pytest.approx(
        [1, -1], abs=0.06
    )


def test_held_out_accuracy_exceeds_threshold(spark, medium_dir):
    labels = dict(
        collect_sorted_rows(run_sql("SELECT doc_id, lang FROM documents", medium_dir))
    )
    predictions = jobs.document_languages(spark, medium_dir).collect()
    assert sorted(row.doc_id for row in predictions) == sorted(labels)
    assert (
        np.mean(
            [row.lang_pred == labels[row.doc_id] for row in predictions if row.held_out]
        )
        > 0.98
    )
