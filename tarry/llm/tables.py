"""Corpus tables, stored at `<data_dir>/<name>.parquet` as a single file or a directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `documents`, `labels`, `benchmark`, `pages` or `conversations`."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def held_out() -> Column:
    """Return whether `doc_id` is in the deterministic 25% holdout set excluded from training."""
    return crc32(col("doc_id").cast("string")) % 4 == 2
