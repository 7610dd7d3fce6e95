"""Test that each corpus pipeline stage filters the expected rows. Injected rows are synthetic."""

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tarry.llm import bpe
from tarry.workspace import materialize
from tests.compare import collect_sorted_rows
from tests.llm.rows import table, with_conflicting_columns
from tests.llm.sql import run_sql

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string"
CLEAN_TEXTS_SQL = """
SELECT text FROM documents d JOIN labels USING (doc_id)
WHERE toxic = 0 AND quality = 1 AND lang = 'en' AND n_chars > 1000
    AND NOT EXISTS (FROM benchmark b WHERE contains(d.text, b.text))
"""


@pytest.fixture(scope="module")
def planted(medium_dir):
    """Return rows to inject into the sample, keyed by the stage that should remove them."""
    clean_texts = [
        " ".join(text.split()[::-1])
        for (text,) in collect_sorted_rows(run_sql(CLEAN_TEXTS_SQL, medium_dir))
    ]
    clean_texts = list(dict.fromkeys(clean_texts))[::3]
    ((benchmark_text,),) = collect_sorted_rows(
        run_sql("SELECT min(text) FROM benchmark", medium_dir)
    )
    return {
        "language_id": [(-1, None, "en"), (-2, "", None), (-3, "12 34", "en")],
        "toxicity": [(-4, f"{clean_texts[0]} idiot moron loser scum clown", "en")],
        "near_duplicates": [
            (-5, f"{clean_texts[2]} too", "en"),
            (None, clean_texts[3], "en"),
        ],
        "decontamination": [(-6, f"{clean_texts[4]}\n{benchmark_text}", "en")],
        None: [
            *[(-7, clean_texts[2], None)] * 2,
            (-8, " ".join(clean_texts[5:]), "en"),
        ],
    }


def test_each_stage_filters_expected_rows_and_preserves_the_rest(
    spark, medium_dir, planted
):
    rows = collect_sorted_rows(
        run_sql("SELECT doc_id, text, lang FROM documents", medium_dir)
    )
    docs_df = materialize(
        with_conflicting_columns(
            table(spark, DOCUMENTS_SCHEMA, sum(planted.values(), rows))
        )
    )
    before, pending_by_stage = collect_sorted_rows(docs_df), dict(planted)
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = materialize(stage(spark, docs_df, medium_dir))
        after = collect_sorted_rows(docs_df)
        del pending_by_stage[name]
        remaining_injected = {row[:3] for row in after if row[0] is None or row[0] < 0}
        assert remaining_injected == set(sum(pending_by_stage.values(), [])), name
        assert set(after) <= set(before) and len(after) > 0.85 * len(before)
        before = after

    reference_tokenizer = Tokenizer.from_file(bpe.default_tokenizer_path())
    tokens_df = corpus_pipeline.tokenise(spark, docs_df, medium_dir).select(
        "doc_id", "token_ids"
    )
    assert collect_sorted_rows(tokens_df) == [
        (row[0], reference_tokenizer.encode(row[1]).ids) for row in before
    ]
    assert len({row[0] for row in before}) == len(before)


def test_empty_input_returns_no_tokens(spark, small_dir, tmp_path):
    for name in ("documents", "labels", "benchmark"):
        empty_df = spark.read.parquet(f"{small_dir}/{name}.parquet").limit(0)
        empty_df.write.parquet(str(tmp_path / f"{name}.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
