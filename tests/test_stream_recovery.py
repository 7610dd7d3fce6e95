"""Restarts, crashes and replayed batches must not change the output of streaming jobs."""

import json
import time
from dataclasses import replace

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import lit

from tarry.functions.clock import HOUR_MS, MINUTE_MS
from tarry.plans import streams, streams_sql
from tarry.session import overridden
from tarry.settings import StreamSettings
from tarry.sinks.table_store import TableStore
from tarry.sources.tables import read_table
from tarry.streaming import ping_jobs
from tarry.streaming.progress import build_progress_report
from tarry.streaming.runner import (
    get_checkpoint_path,
    read_state,
    run_with_retries,
    with_state_layout,
)
from tests.compare import assert_matches_sql, collect_sorted_rows, run_sql

SETTINGS = StreamSettings(state_partitions=2)
NOON_MS = 12 * HOUR_MS
# Two visits, then a late ping that merges them, an expired ping and a colliding store key ("a-b-c").
FIRST_BATCH = [
    ("a-b", "c", 0, NOON_MS + minute * MINUTE_MS) for minute in (0, 1, 9, 10)
]
SECOND_BATCH = [
    ("a-b", "c", 1, NOON_MS + 5 * MINUTE_MS),
    ("a-b", "c", 1, 7),
    ("a", "b-c", 1, NOON_MS),
]
THIRD_BATCH = [("a", "b-c", 2, NOON_MS + 3), ("a-b", "c", 2, NOON_MS + 11 * MINUTE_MS)]


class CrashingStore(TableStore):
    """Table store that fails in the second micro-batch, just before or just after the commit."""

    def __init__(self, store, after_commit):
        super().__init__(store.spark, str(store.path))
        self._after_commit = after_commit

    def commit(self, writes, batch=None):
        should_crash = batch is not None and batch[1] == 1
        if self._after_commit or not should_crash:
            super().commit(writes, batch)
        if should_crash:
            raise OSError("the machine is gone")


def assert_query_fails(query, message):
    with pytest.raises(StreamingQueryException, match=message):
        query.awaitTermination()


def start_alerts(pings, store, settings):
    return ping_jobs.start_long_stay_alerts(
        pings, store, settings, threshold_ms=10 * MINUTE_MS
    )


@pytest.mark.parametrize(
    ("start", "tables"),
    [
        (
            ping_jobs.start_totals,
            {
                "totals": [
                    ("a", "b-c", 3, NOON_MS + 3, 2, 0, False, 1),
                    ("a-b", "c", 660_000, NOON_MS + 660_000, 6, 1, False, 1),
                ],
                "expired": [("a-b", "c", 1, 7, 1, NOON_MS + 600_000)],
            },
        ),
        (
            ping_jobs.start_page_totals,
            {"pages": [("a", 1, 1, 3), ("a-b", 1, 1, 660_000)]},
        ),
        (ping_jobs.start_store_sync, {"entries": [("a-b-c", "660003", True)]}),
        (start_alerts, {"alerts": [("a-b", "c", 1, 600_000)]}),
        (
            ping_jobs.start_change_feed,
            {
                "changes": [
                    ("a", "b-c", 2, 3, 0, 3),
                    ("a-b", "c", 0, 120_000, 0, 120_000),
                    ("a-b", "c", 1, 0, 480_000, 600_000),
                    ("a-b", "c", 2, 60_000, 0, 660_000),
                ]
            },
        ),
    ],
    ids=lambda value: getattr(value, "__name__", "tables"),
)
def test_replayed_batch_is_applied_exactly_once(ping_feed, store, start, tables):
    for pings in (FIRST_BATCH, SECOND_BATCH, THIRD_BATCH):
        ping_feed.add(pings)
    crashing_store = CrashingStore(store, after_commit=True)
    assert_query_fails(
        start(ping_feed.stream(), crashing_store, SETTINGS), "the machine is gone"
    )
    restarted_query = start(ping_feed.stream(), store, SETTINGS)
    restarted_query.awaitTermination()
    assert [progress.batchId for progress in restarted_query.recentProgress] == [1, 2]
    assert {
        name: collect_sorted_rows(store.read(name)) for name in store.tables()
    } == tables


def test_cache_loss_during_batch_does_not_double_count(spark, ping_feed, store):
    class CacheEvictingStore(TableStore):
        """Table store that evicts all cached blocks before each commit to simulate executor loss."""

        def commit(self, writes, batch=None):
            jsc = spark.sparkContext._jsc
            for rdd_id in list(jsc.getPersistentRDDs()):
                jsc.env().blockManager().master().removeRdd(rdd_id, True)
            super().commit(writes, batch)

    for pings in (FIRST_BATCH, SECOND_BATCH, THIRD_BATCH):
        ping_feed.add(pings)
    evicting_store = CacheEvictingStore(spark, str(store.path))
    ping_jobs.start_totals(
        ping_feed.stream(), evicting_store, SETTINGS
    ).awaitTermination()
    totals = store.read("totals").select(
        "id", "stay_ms", "accepted_pings", "expired_pings"
    )
    assert collect_sorted_rows(totals) == [("a", 3, 2, 0), ("a-b", 660_000, 6, 1)]
    assert store.read("expired").count() == 1


def test_failed_batch_is_retried_up_to_retry_limit(ping_feed, store):
    def run_change_feed(stores):
        run_with_retries(
            lambda: ping_jobs.start_change_feed(
                ping_feed.stream(), stores.pop(0), SETTINGS
            ),
            pauses_seconds=[0],
        )

    for pings in (FIRST_BATCH, SECOND_BATCH, THIRD_BATCH):
        ping_feed.add(pings)
    crashing_store = CrashingStore(store, after_commit=False)
    with pytest.raises(StreamingQueryException, match="gone"):
        run_change_feed([crashing_store, crashing_store, store])
    run_change_feed([crashing_store, store])
    assert store.read("changes").count() == 4


def test_totals_are_not_overwritten_after_checkpoint_loss(ping_feed, store):
    ping_feed.add(FIRST_BATCH)
    ping_jobs.start_totals(ping_feed.stream(), store, SETTINGS).awaitTermination()
    get_checkpoint_path(store).rename_to(store.path / "mislaid")
    with pytest.raises(RuntimeError, match="checkpoint is gone"):
        ping_jobs.start_totals(ping_feed.stream(), store, SETTINGS)


def test_restart_job_stops_early_and_resumes_without_reprocessing(
    spark, odd_dir, store, monkeypatch
):
    queries, start_totals = [], ping_jobs.start_totals

    def start_and_record_query(*args):
        queries.append(start_totals(*args))
        return queries[-1]

    monkeypatch.setattr(ping_jobs, "start_totals", start_and_record_query)
    for _run in range(2):
        totals = streams.dwell_restart_job(spark, odd_dir, str(store.path))
        assert_matches_sql(totals, streams_sql.DWELL_RESTART_JOB, odd_dir)
    batch_ids = [
        [p.batchId for p in query.recentProgress if p.numInputRows] for query in queries
    ]
    assert batch_ids == [[0], [1, 2], [], []]


def test_saved_state_is_applied_once(spark, ping_feed, store):
    large_stay_ms = 2**60 + 1
    saved_state = spark.createDataFrame(
        [
            ("a-b", "c", [NOON_MS - 2, None, NOON_MS - 1], large_stay_ms),
            ("idle", "c", [], 7),
        ],
        "id string, mac string, times array<bigint>, stay_ms bigint",
    )
    for pings, initial_state in (
        (FIRST_BATCH[:2], saved_state),
        (FIRST_BATCH[2:], saved_state),
        (SECOND_BATCH, None),
    ):
        ping_feed.add(pings)
        ping_jobs.start_totals(
            ping_feed.stream(), store, SETTINGS, initial_state
        ).awaitTermination()
    assert collect_sorted_rows(
        store.read("totals").select("id", "stay_ms", "restored")
    ) == [
        ("a", 0, False),
        ("a-b", large_stay_ms + 1 + 600_000, True),
        ("idle", 7, True),
    ]


def test_state_export_allows_changing_key_group_count(
    spark, ping_feed, store, tmp_path
):
    ping_feed.add(FIRST_BATCH)
    ping_jobs.start_totals(ping_feed.stream(), store, SETTINGS).awaitTermination()
    new_settings = replace(SETTINGS, key_groups=3)
    with pytest.raises(ValueError, match="was started with"):
        ping_jobs.start_totals(ping_feed.stream(), store, new_settings)

    ping_feed.add(SECOND_BATCH + THIRD_BATCH)
    new_store = TableStore(spark, str(tmp_path / "next"))
    remaining_pings = ping_feed.stream().where("batch_id > 0")
    saved_state = ping_jobs.export_state(store)
    ping_jobs.start_totals(
        remaining_pings, new_store, new_settings, saved_state
    ).awaitTermination()
    assert collect_sorted_rows(new_store.read("totals").select("id", "stay_ms")) == [
        ("a", 3),
        ("a-b", 660_000),
    ]
    ping_jobs.start_totals(ping_feed.stream(), store, SETTINGS).awaitTermination()
    expected = store.read("totals").drop("restored")
    assert collect_sorted_rows(
        new_store.read("totals").drop("restored")
    ) == collect_sorted_rows(expected)


def test_state_export_fails_when_tables_are_ahead_of_checkpoint(ping_feed, store):
    for pings in (FIRST_BATCH, SECOND_BATCH):
        ping_feed.add(pings)
    crashing_store = CrashingStore(store, after_commit=True)
    assert_query_fails(
        ping_jobs.start_totals(ping_feed.stream(), crashing_store, SETTINGS), "gone"
    )
    with pytest.raises(RuntimeError, match="broke off"):
        ping_jobs.export_state(store)


def test_state_layout_scales_with_input_and_is_preserved_on_resume(ping_feed, store):
    def get_layout(row_count):
        settings = with_state_layout(StreamSettings(expected_rows=row_count), store)
        return settings.state_partitions, settings.key_groups

    for row_count in (10**7, 10**9, 10**9 + 1, 10**12):
        partitions, key_groups = get_layout(row_count)
        assert row_count / partitions < 5 * 10**7 and row_count / key_groups < 5_000
    ping_feed.add(FIRST_BATCH)
    small_input_settings = replace(SETTINGS, expected_rows=4)
    ping_jobs.start_totals(
        ping_feed.stream(), store, small_input_settings
    ).awaitTermination()
    assert get_layout(10**12) == get_layout(None) == (2, 32)


def test_batch_split_across_triggers_yields_one_change(ping_feed, store):
    ping_feed.add(FIRST_BATCH)
    ping_feed.add([("a-b", "c", 0, NOON_MS + 5 * MINUTE_MS)])
    ping_jobs.start_change_feed(ping_feed.stream(), store, SETTINGS).awaitTermination()
    assert collect_sorted_rows(ping_jobs.read_changes(store)) == [
        ("a-b", "c", 0, 600_000, 0, 600_000)
    ]


def test_idle_keys_are_evicted_from_state_but_keep_published_totals(ping_feed, store):
    ping_feed.add(FIRST_BATCH)
    settings = replace(SETTINGS, trigger_ms=100, idle_ttl_ms=1)
    query = ping_jobs.start_totals(ping_feed.stream(), store, settings)
    deadline = time.time() + 120
    while len(query.recentProgress) < 2 and time.time() < deadline:
        query.awaitTermination(0.1)
    query.stop()
    assert read_state(store).isEmpty()
    assert collect_sorted_rows(store.read("totals").select("id", "stay_ms")) == [
        ("a-b", 120_000)
    ]


def test_progress_report_accounts_for_every_message(spark, odd_dir):
    report = streams.stream_progress_report(spark, odd_dir).toPandas()
    messages = read_table(spark, odd_dir, "ping_messages").where("topic = 'page-pings'")
    triggers = report.groupby("trigger_no").first()
    assert report["messages"].sum() == messages.distinct().count()
    assert report["messages"].sum() == triggers["trigger_messages"].sum()
    assert (report["until_offset"] - report["from_offset"] >= report["messages"]).all()
    assert list(triggers.index) == [0, 1, 2]
    assert triggers["total_keys"].is_monotonic_increasing
    assert (triggers[["duration_ms", "total_keys", "state_bytes"]] > 0).all(axis=None)
    assert triggers["new_keys"].sum() == len(
        run_sql(streams_sql.DWELL_STREAM_JOB, odd_dir)
    )
    assert (triggers["updated_keys"] >= triggers["new_keys"]).all()
    assert triggers["keeps_up"].all()


def test_progress_report_flags_trigger_slower_than_input_rate(spark):
    trigger = spark.range(1).withColumnRenamed("id", "trigger_no")
    metrics = dict(duration_ms=5_001, updated_keys=1, new_keys=1, state_bytes=1)
    offset_range = dict(
        topic="t", partition_no=0, from_offset=0, until_offset=9, messages=9
    )
    progress, ranges = (
        trigger.withColumns({name: lit(value) for name, value in columns.items()})
        for columns in (metrics, offset_range | dict(from_ms=0, until_ms=5_000))
    )
    assert collect_sorted_rows(
        build_progress_report(progress, ranges).select("keeps_up")
    ) == [(False,)]


def test_progress_report_fails_when_progress_history_is_truncated(spark, odd_dir):
    with overridden(spark, {"spark.sql.streaming.numRecentProgressUpdates": "2"}):
        with pytest.raises(RuntimeError, match="are lost"):
            streams.stream_progress_report(spark, odd_dir, settings=SETTINGS)
