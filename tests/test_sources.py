"""Test stream replay, the Kafka source's options and schema, and key-value stores."""

import json

import pytest
from tarry.sinks.key_value import fetch_by_prefix, publish
from tarry.sources.message_log import ArchivedLog, KafkaLog, from_kafka_records
from tarry.sources.replay import replay
from tarry.sources.tables import read_table
from tarry.workspace import SharedPath
from tests.compare import collect_sorted_rows
from tests.doubles import FolderKeyValueStore


def test_replay_delivers_every_row_once_in_order_and_keeps_ties_together(
    spark, tmp_path
):
    source_df = spark.range(600).selectExpr("id * 7919 % 50 AS batch_id", "id")
    stream_df = replay(
        source_df, ["batch_id"], SharedPath(spark, str(tmp_path / "copy")), 50
    )
    micro_batches = []
    writer = stream_df.writeStream.foreachBatch(
        lambda df, _: micro_batches.append(collect_sorted_rows(df))
    )
    writer = writer.option("checkpointLocation", str(tmp_path / "checkpoint"))
    writer.trigger(availableNow=True).start().awaitTermination()
    assert len(micro_batches) == 12
    assert [
        row for micro_batch in micro_batches for row in micro_batch
    ] == collect_sorted_rows(source_df)
    assert (
        sum(
            len({batch_id for batch_id, _ in micro_batch})
            for micro_batch in micro_batches
        )
        == 50
    )


def test_replay_is_incremental_and_rejects_new_rows_from_earlier_batches(
    spark, tmp_path
):
    replay_dir = SharedPath(spark, str(tmp_path / "copy"))
    delivered = []

    def run_replay(*rows, subject=""):
        source_df = spark.sql(f"FROM VALUES {str(list(rows))[1:-1]} AS t(batch_id, id)")
        stream_df = replay(
            source_df,
            ["batch_id", "id"],
            replay_dir,
            subject=subject,
            drop_repeats=True,
        )
        writer = stream_df.writeStream.foreachBatch(
            lambda df, _: delivered.extend(collect_sorted_rows(df))
        )
        writer = writer.option("checkpointLocation", str(tmp_path / "checkpoint"))
        writer.trigger(availableNow=True).start().awaitTermination()

    run_replay((1, 5), (1, 5), (2, 5))
    run_replay((1, 5), (1, 5), (2, 5), (3, 5))
    run_replay((2, 5), (2, 5), (3, 4), (3, 5), (4, 0))
    run_replay((4, 0))
    assert delivered == [(1, 5), (2, 5), (3, 5), (3, 4), (4, 0)]
    with pytest.raises(ValueError, match="1 new rows have a lower batch_id"):
        run_replay((3, 9), (4, 0))
    with pytest.raises(ValueError, match="not another topic"):
        run_replay((4, 0), subject="another topic")


def test_only_pending_messages_are_copied(spark, odd_dir, tmp_path):
    messages_df = read_table(spark, odd_dir, "ping_messages")
    ArchivedLog(messages_df, SharedPath(spark, str(tmp_path))).stream(
        "page-pings-1", {0: 100}
    )
    pending_df = messages_df.where(
        "topic = 'page-pings-1' AND msg_offset >= 100"
    ).distinct()
    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/segment-*")
    ) == collect_sorted_rows(pending_df)


def test_kafka_starts_at_stored_offsets_and_defaults_to_earliest(spark):
    class StubKafkaLog(KafkaLog):
        def partitions_of(self, topic):
            return [0, 1, 2]

    kafka_log = StubKafkaLog(
        spark, "broker:9092", extra_options={"minPartitions": "64"}
    )
    options = kafka_log.options("t", {1: 2**33, 7: 40})
    assert json.loads(options["startingOffsets"]) == {
        "t": {"0": -2, "1": 2**33, "2": -2}
    }
    assert (options["subscribe"], options["minPartitions"]) == ("t", "64")
    assert kafka_log.options("t", {})["startingOffsets"] == "earliest"


def test_converted_kafka_records_match_archive_schema_and_rows(spark, odd_dir):
    archive_df = read_table(spark, odd_dir, "ping_messages")
    kafka_df = archive_df.selectExpr(
        "binary(msg_key) AS key",
        "binary(msg_value) AS value",
        "topic",
        "partition_no AS partition",
        "msg_offset AS offset",
        "appended_at AS timestamp",
        "1 AS timestampType",
    )
    assert from_kafka_records(kafka_df).dtypes == archive_df.dtypes
    assert collect_sorted_rows(from_kafka_records(kafka_df)) == collect_sorted_rows(
        archive_df
    )


def test_producer_timestamp_is_capped_at_processing_time(spark):
    kafka_df = spark.range(2).selectExpr(
        "'' AS key",
        "'' AS value",
        "'t' AS topic",
        "0 AS partition",
        "id AS offset",
        "timestamp'9000-01-01' AS timestamp",
        "id AS timestampType",
    )
    future_flags_df = from_kafka_records(kafka_df).selectExpr(
        "msg_offset", "appended_at > now()"
    )
    assert collect_sorted_rows(future_flags_df) == [(0, False), (1, True)]


def test_published_entries_can_be_fetched_by_prefix(spark, tmp_path):
    client = FolderKeyValueStore(tmp_path / "store")
    entries_df = spark.range(2_500, numPartitions=2).selectExpr(
        "'t-' || id AS store_key", "string(id) AS store_value"
    )
    publish(entries_df, client.connect)
    assert client.content() == dict(collect_sorted_rows(entries_df))
    assert collect_sorted_rows(
        fetch_by_prefix(spark, client.connect, "t-999", at_most=1)
    ) == [("t-999", "999")]
    assert (
        collect_sorted_rows(fetch_by_prefix(spark, client.connect, "u-", at_most=1))
        == []
    )
    with pytest.raises(ValueError, match="more than 5 keys"):
        fetch_by_prefix(spark, client.connect, "t-", at_most=5)
