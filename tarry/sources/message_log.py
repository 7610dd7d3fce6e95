"""Streaming message sources: Kafka, or a table of archived Kafka messages."""

import json
from collections.abc import Mapping
from contextlib import closing
from dataclasses import dataclass, field
from typing import Protocol

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, current_timestamp, least, when

from tarry.settings import ROWS_PER_CORE_AND_TRIGGER
from tarry.sources.replay import replay
from tarry.workspace import SharedPath

_KAFKA_EARLIEST = -2
_KAFKA_LOG_APPEND_TIME = 1
_APPEND_ORDER = ["appended_at", "msg_offset"]


class MessageLog(Protocol):
    """A source of raw messages."""

    def stream(self, topic: str | None, start_offsets: Mapping[int, int]) -> DataFrame:
        """Stream each message of `topic` (all topics if None) once, in the `ping_messages` schema.

        Each partition starts at its entry in `start_offsets`, defaulting to the earliest offset.
        """
        ...


def _filter_from_offsets(
    messages: DataFrame, start_offsets: Mapping[int, int]
) -> DataFrame:
    if not start_offsets:
        return messages
    offsets_df = messages.sparkSession.createDataFrame(
        pa.table(
            {"partition_no": list(start_offsets), "start": list(start_offsets.values())}
        )
    )
    return (
        messages.join(broadcast(offsets_df), "partition_no", "left")
        .where(col("start").isNull() | (col("msg_offset") >= col("start")))
        .select(*messages.columns)
    )


@dataclass(frozen=True)
class ArchivedLog:
    """A table of messages, replayed in append order from a copy staged in `folder`.

    The table may contain duplicate rows and may grow between runs.
    """

    messages: DataFrame
    folder: SharedPath
    rows_per_trigger: int | None = None

    def stream(self, topic: str | None, start_offsets: Mapping[int, int]) -> DataFrame:
        topic_df = (
            self.messages
            if topic is None
            else self.messages.where(col("topic") == topic)
        )
        stream_df = replay(
            _filter_from_offsets(topic_df, start_offsets),
            _APPEND_ORDER,
            self.folder,
            self.rows_per_trigger,
            subject="all topics" if topic is None else f"the topic {topic!r}",
            drop_repeats=True,
        )
        # Filter again, since an earlier run may have staged rows from lower offsets.
        return _filter_from_offsets(stream_df, start_offsets)


@dataclass(frozen=True)
class KafkaLog:
    """A Kafka message source. The session requires the `spark-sql-kafka-0-10` package.

    Attributes:
        rows_per_trigger: The maximum rows per trigger; the default scales with the core count.
        extra_options: Additional source options, such as `kafka.security.protocol`.
    """

    spark: SparkSession
    bootstrap_servers: str
    rows_per_trigger: int | None = None
    extra_options: Mapping[str, str] = field(default_factory=dict)

    def partitions_of(self, topic: str) -> list[int]:
        """Fetch a topic's partition IDs from the brokers using the connector's JVM Kafka client."""
        consumer_config = {
            name.removeprefix("kafka."): value
            for name, value in self.options(topic, {}).items()
            if name.startswith("kafka.")
        }
        kafka = self.spark._jvm.org.apache.kafka
        deserializer = kafka.common.serialization.ByteArrayDeserializer()
        consumer = kafka.clients.consumer.KafkaConsumer(
            consumer_config, deserializer, deserializer
        )
        with closing(consumer):
            return sorted(info.partition() for info in consumer.partitionsFor(topic))

    def options(
        self, topic: str | None, start_offsets: Mapping[int, int]
    ) -> dict[str, str]:
        """Build the Kafka source options. Spark ignores starting offsets once a checkpoint exists.

        Spark requires offsets for exactly the partitions that exist. Partitions without a stored
        offset therefore default to earliest, and offsets of deleted partitions are omitted.
        """
        starting_offsets_option = "earliest"
        if start_offsets:
            partition_ids = self.partitions_of(topic)
            offsets = {p: start_offsets.get(p, _KAFKA_EARLIEST) for p in partition_ids}
            starting_offsets_option = json.dumps({topic: offsets})
        cores = self.spark.sparkContext.defaultParallelism
        return {
            "kafka.bootstrap.servers": self.bootstrap_servers,
            **({"subscribePattern": ".*"} if topic is None else {"subscribe": topic}),
            "startingOffsets": starting_offsets_option,
            "maxOffsetsPerTrigger": str(
                self.rows_per_trigger or cores * ROWS_PER_CORE_AND_TRIGGER
            ),
            **self.extra_options,
        }

    def stream(self, topic: str | None, start_offsets: Mapping[int, int]) -> DataFrame:
        reader = self.spark.readStream.format("kafka").options(
            **self.options(topic, start_offsets)
        )
        return from_kafka_records(reader.load())


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Convert records from Spark's Kafka source to the `ping_messages` schema.

    Timestamps not assigned by the broker come from the producer and may be in the future. That
    would open a batch for the key that never closes, so they are capped at the trigger time.
    """
    is_log_append_time = col("timestampType") == _KAFKA_LOG_APPEND_TIME
    capped_time = least("timestamp", current_timestamp())
    return records.select(
        "topic",
        col("partition").alias("partition_no"),
        col("offset").alias("msg_offset"),
        when(is_log_append_time, col("timestamp"))
        .otherwise(capped_time)
        .alias("appended_at"),
        col("key").cast("string").alias("msg_key"),
        col("value").cast("string").alias("msg_value"),
    )
