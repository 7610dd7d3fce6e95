"""Corpus pipeline: language ID, toxicity filtering, near-deduplication, decontamination and BPE.

Every stage is a function of `(spark, docs, sf_dir)`, where `sf_dir` contains the `labels` and
`benchmark` tables. Filter stages return retained rows unchanged, with all input columns, and
empty input produces empty output. Each result is materialized as Parquet in the shared directory
before the next stage reads it, so losing an executor never recomputes an earlier stage.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import sha2, size

from tarry.llm import bpe
from tarry.llm.decontamination import drop_contaminated
from tarry.llm.language_id import fit_language_model, filter_by_language
from tarry.llm.near_duplicates import drop_near_duplicates
from tarry.llm.tables import held_out, read_table
from tarry.llm.toxicity import drop_toxic, fit_toxicity_model
from tarry.workspace import materialize


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep documents whose detected language is one of the language labels in `docs`.

    Null texts and texts with no letters are dropped. The filter uses the prediction, not the row's
    own `lang` (which may be null), and duplicate rows are kept or dropped together. If no row is
    labelled, the result is empty.
    """
    return filter_by_language(docs, fit_language_model(docs.where(~held_out())))


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove documents classified as toxic by a model trained on the labelled documents.

    Null and empty texts are scored like any text with no toxic words, and duplicate rows are kept
    or dropped together. If there are no toxic training examples, all documents are kept.
    """
    labels = read_table(spark, sf_dir, "labels").where(~held_out())
    return drop_toxic(docs, fit_toxicity_model(docs, labels))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest `doc_id` in each cluster linked by 80% five-word shingle similarity.

    Null and blank texts are all kept. Rows with a null `doc_id` are dropped, and identical rows
    are deduplicated.
    """
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove documents that contain a benchmark item, verbatim or with substituted values.

    Null and empty texts are kept. Rows with a null `doc_id` are dropped, and rows with the same
    `doc_id` are kept or dropped together.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's `doc_id`, `token_ids`, `n_tokens` and the SHA-256 of the decoded text.

    A null or empty text has no tokens.
    """
    return bpe.round_trip(docs, bpe.default_tokenizer_path()).select(
        "doc_id",
        "token_ids",
        size("token_ids").cast("long").alias("n_tokens"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("bpe", tokenise),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table and return the tokens of the retained documents."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
