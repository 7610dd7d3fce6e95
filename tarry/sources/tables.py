"""Readers for the input tables at `<data_dir>/<name>.parquet`, each a file or a directory."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

# Timestamps are stored as timezone-naive UTC. Declaring them as `timestamp` yields the correct
# instants regardless of the session time zone.
_MESSAGE_SCHEMA = (
    "topic string, partition_no int, msg_offset bigint, appended_at timestamp,"
    " msg_key string, msg_value string"
)
SCHEMAS = {
    "pings": (
        "ping_id bigint, batch_id bigint, received_at timestamp,"
        " id string, mac string, mmac string, event_ms bigint"
    ),
    "ping_messages": _MESSAGE_SCHEMA,
    "legacy_messages": _MESSAGE_SCHEMA,
    "offset_store": "store_key string, store_value string",
    "offset_commits": (
        "commit_id bigint, committed_at timestamp, topic string, partition_no int,"
        " from_offset bigint, until_offset bigint"
    ),
    "key_states": (
        "id string, mac string, times array<bigint>, stay_ms bigint, max_ms bigint,"
        " insert_count int"
    ),
    "dwell_store": "store_key string, store_value string",
    "dwell_lookups": "request_id bigint, requested_at timestamp, store_key string",
    "events": "event_id bigint, ts timestamp, user_id bigint, event_type string",
}


def read_with_schema(spark: SparkSession, path: str, table_name: str) -> DataFrame:
    """Read Parquet from any path using the predefined schema for `table_name`."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(path)


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an input table by name."""
    return read_with_schema(spark, f"{data_dir}/{table_name}.parquet", table_name)


def filter_valid_pings(pings: DataFrame) -> DataFrame:
    """Keep pings with a non-null page and device and an event time after the epoch."""
    return pings.where(
        col("id").isNotNull() & col("mac").isNotNull() & (col("event_ms") > 0)
    )


def read_pings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the valid pings that every operator expects as its `pings` input."""
    return filter_valid_pings(read_table(spark, data_dir, "pings"))


def read_messages_to_parse(
    spark: SparkSession, data_dir: str, *other_logs: str
) -> DataFrame:
    """Union `ping_messages` with any `other_logs`, repartitioning if the scan has too few splits.

    Parsing a message costs far more than shuffling it. Large logs already have enough splits to
    keep the cores busy and are not repartitioned.
    """
    logs = (
        read_table(spark, data_dir, name) for name in ("ping_messages", *other_logs)
    )
    messages = reduce(DataFrame.unionByName, logs)
    cores = spark.sparkContext.defaultParallelism
    return (
        messages.repartition(cores)
        if 2 * messages.rdd.getNumPartitions() < cores
        else messages
    )
