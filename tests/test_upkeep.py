"""Tests for incremental processing and maintenance of long-running streams."""

import pytest

from tarry.functions.clock import DAY_MS, MINUTE_MS
from tarry.plans import state, streams, streams_sql
from tarry.settings import StreamSettings
from tarry.streaming import ping_jobs
from tests.compare import assert_matches_sql, collect_sorted_rows
from tests.odd_tables import moment, generate_edge_case_rows, write_tables

SETTINGS = StreamSettings(state_partitions=2)


@pytest.mark.parametrize(
    ("job", "table", "arrival"),
    [
        (streams.dwell_stream_job, "ping_messages", 3),
        (streams.stream_dwell_changes, "pings", 1),
        (streams.stream_page_visits, "pings", 2),
    ],
)
def test_resumed_job_processes_new_input_rows(spark, tmp_path, job, table, arrival):
    rows = sorted(generate_edge_case_rows()[table], key=lambda row: row[arrival])
    for available_rows in (rows[: len(rows) // 2], rows):
        data_dir = write_tables(tmp_path / "tables", {table: available_rows})
        result = job(spark, data_dir, str(tmp_path / "output"), settings=SETTINGS)
    assert_matches_sql(result, getattr(streams_sql, job.__name__.upper()), data_dir)


def test_stream_resumes_from_repaired_frozen_key_state(
    spark, ping_feed, store, tmp_path
):
    event_times = [DAY_MS, 400 * DAY_MS, DAY_MS + MINUTE_MS]
    rows = [
        (n, n, moment(DAY_MS), "home", "c", None, event_ms)
        for n, event_ms in enumerate(event_times)
    ]
    data_dir = write_tables(tmp_path / "tables", {"pings": rows})
    repaired = state.frozen_key_repair(spark, data_dir, str(store.path))
    assert collect_sorted_rows(repaired) == [
        ("home", "c", 1, 1, 0, MINUTE_MS, event_times[2])
    ]
    assert collect_sorted_rows(store.read("ahead").select("ping_id")) == [(1,)]

    ping_feed.add([("home", "c", 3, DAY_MS + 2 * MINUTE_MS)])
    saved_state = store.read("key_states")
    ping_jobs.start_totals(
        ping_feed.stream(), store, SETTINGS, saved_state
    ).awaitTermination()
    assert collect_sorted_rows(
        store.read("totals").select("stay_ms", "accepted_pings")
    ) == [(2 * MINUTE_MS, 3)]
