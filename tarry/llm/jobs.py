"""Predefined corpus jobs, each applying one operator to the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, length, lit, sha2, size

from tarry.llm import bpe
from tarry.llm.chat_format import render_perspectives
from tarry.llm.decontamination import flag_contaminated
from tarry.llm.fingerprints import fingerprint_documents
from tarry.llm.html_extraction import extract_main_text
from tarry.llm.language_id import fit_language_model, identify_languages
from tarry.llm.licenses import scan_licenses
from tarry.llm.near_duplicates import find_near_duplicates
from tarry.llm.sharding import shard_documents
from tarry.llm.tables import held_out, read_table
from tarry.llm.toxicity import fit_toxicity_model, score_toxicity


def _with_held_out_flag(results: DataFrame) -> DataFrame:
    return results.select("doc_id", held_out().alias("held_out"), *results.columns[1:])


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licenses in each document and report the most restrictive category."""
    return scan_licenses(read_table(spark, data_dir, "documents"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicates at 80% word-bigram Jaccard similarity and flag which to keep."""
    return find_near_duplicates(
        read_table(spark, data_dir, "documents"), shingle_words=2
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer: str | None = None
) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded text."""
    docs = read_table(spark, data_dir, "documents")
    token_ids_csv = array_join(col("token_ids").cast("array<string>"), ",")
    return bpe.round_trip(docs, tokenizer or bpe.default_tokenizer_path()).select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        sha2(token_ids_csv, 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item, verbatim or with substituted values."""
    benchmark = read_table(spark, data_dir, "benchmark")
    return flag_contaminated(read_table(spark, data_dir, "documents"), benchmark)


def shard_manifest(spark: SparkSession, data_dir: str, shards: int = 8) -> DataFrame:
    """Assign each document a shard and slot, balancing by bytes and co-locating identical texts.

    `law` names the balancing metric. `grown_shard` is null because placement depends on document
    links, so it can't predict a document's assignment after adding a shard.
    """
    return shard_documents(read_table(spark, data_dir, "documents"), shards).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an order-sensitive fingerprint for each document."""
    return fingerprint_documents(read_table(spark, data_dir, "documents"))


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page, removing the site template and boilerplate."""
    texts = extract_main_text(read_table(spark, data_dir, "pages"))
    return texts.withColumn("n_chars", length("text").cast("long"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score document toxicity and find toxic spans, excluding held-out labels from training."""
    docs = read_table(spark, data_dir, "documents")
    model = fit_toxicity_model(
        docs, read_table(spark, data_dir, "labels").where(~held_out())
    )
    return _with_held_out_flag(score_toxicity(docs, model))


def chat_perspectives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render each conversation as one masked training example per participant."""
    return render_perspectives(read_table(spark, data_dir, "conversations"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, excluding held-out documents from training."""
    docs = read_table(spark, data_dir, "documents")
    return _with_held_out_flag(
        identify_languages(docs, fit_language_model(docs.where(~held_out())))
    )
