"""Event-time jobs must evict expired state, resume cleanly and never drop an accepted ping."""

import random
from collections import defaultdict

import pytest

from tarry.functions.clock import DAY_MS, MINUTE_MS
from tarry.plans.shared_sql import VALID_PINGS, to_epoch_millis
from tarry.plans.streams import stream_dedupe_pings
from tarry.settings import GAP_MS, RETENTION_MS, StreamSettings
from tarry.streaming import window_jobs
from tarry.streaming.runner import read_state
from tarry.streaming.window_jobs import MAX_CLOCK_SKEW_MS
from tests.compare import collect_sorted_rows, run_sql
from tests.doubles import InputStream
from tests.odd_tables import moment

SETTINGS = StreamSettings(state_partitions=2)


@pytest.fixture
def feed(spark, tmp_path):
    schema = (
        "id string, mac string, event_ms bigint, received_at timestamp, ping_id bigint"
    )
    return InputStream(spark, tmp_path / "feed", schema)


def ping(ping_id, device, event_ms, delay_ms=0):
    return ("home", device, event_ms, moment(event_ms + delay_ms), ping_id)


@pytest.mark.parametrize("tables", ["small_dir", "odd_dir"])
def test_dedupe_emits_one_row_per_accepted_ping(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    accepted_sql = f"""
    SELECT id, mac, event_ms, ping_id FROM ({VALID_PINGS})
    WHERE {to_epoch_millis("received_at")} - event_ms BETWEEN -300000 AND 14400000
    """
    accepted_rows = set(collect_sorted_rows(run_sql(accepted_sql, data_dir)))
    deduplicated_rows = collect_sorted_rows(stream_dedupe_pings(spark, data_dir))
    assert [row[:3] for row in deduplicated_rows] == sorted(
        {row[:3] for row in accepted_rows}
    )
    assert accepted_rows.issuperset(deduplicated_rows)


def test_dedupe_restores_state_on_restart_and_evicts_expired_keys(feed, store):
    feed.add([ping(1, "c", DAY_MS)])
    window_jobs.start_dedupe(feed.stream(), store, SETTINGS).awaitTermination()
    feed.add([ping(2, "c", DAY_MS, RETENTION_MS), ping(3, "c", 2 * DAY_MS)])
    window_jobs.start_dedupe(feed.stream(), store, SETTINGS).awaitTermination()
    assert collect_sorted_rows(store.read("pings").select("ping_id")) == [(1,), (3,)]
    assert read_state(store).count() == 1


def test_visit_stays_open_while_late_pings_can_extend_it(feed, store):
    arrival_cutoff_ms = DAY_MS + GAP_MS + RETENTION_MS
    feed.add(
        [
            ping(1, "c", DAY_MS),
            ping(2, "ahead", arrival_cutoff_ms + MAX_CLOCK_SKEW_MS, -MAX_CLOCK_SKEW_MS),
        ]
    )
    window_jobs.start_visits(feed.stream(), store, SETTINGS).awaitTermination()
    assert store.read("visits").isEmpty()

    feed.add([ping(3, "c", DAY_MS + GAP_MS, RETENTION_MS), ping(4, "open", 2 * DAY_MS)])
    window_jobs.start_visits(feed.stream(), store, SETTINGS).awaitTermination()
    closed_visits = [("ahead", 0), ("c", GAP_MS)]
    assert (
        collect_sorted_rows(store.read("visits").select("mac", "length_ms"))
        == closed_visits
    )
    assert read_state(store).count() == 1

    for _attempt in range(2):
        flushed_visits = window_jobs.close_open_visits(store, SETTINGS)
    assert collect_sorted_rows(flushed_visits.select("mac", "length_ms")) == [
        ("open", 0)
    ]

    feed.add([ping(5, "open", 2 * DAY_MS + 7), ping(6, "last", 3 * DAY_MS)])
    window_jobs.start_visits(feed.stream(), store, SETTINGS).awaitTermination()
    assert collect_sorted_rows(store.read("visits").select("mac", "length_ms")) == [
        *closed_visits,
        ("open", 7),
    ]
    assert collect_sorted_rows(
        window_jobs.close_open_visits(store, SETTINGS).select("mac")
    ) == [("last",)]


def test_traffic_counts_late_pings_by_event_time_and_evicts_expired_windows(
    feed, store
):
    feed.add([ping(1, "c", DAY_MS), ping(2, "c", DAY_MS + RETENTION_MS)])
    window_jobs.start_page_traffic(feed.stream(), store, SETTINGS).awaitTermination()
    feed.add(
        [ping(3, "d", DAY_MS, RETENTION_MS), ping(4, "c", DAY_MS + 1, RETENTION_MS)]
    )
    feed.add([ping(5, "c", 3 * DAY_MS)])
    window_jobs.start_page_traffic(feed.stream(), store, SETTINGS).awaitTermination()
    windows = collect_sorted_rows(store.read("traffic"))
    assert windows[:5] == [
        ("home", DAY_MS + minute * MINUTE_MS, 2, 3) for minute in range(-4, 1)
    ]
    assert len(windows) == 15
    # The last ping's five windows start in two spans, so two state rows remain.
    assert read_state(store).count() == 2


def test_traffic_avoids_per_ping_state_rows_and_evicts_expired_blocks(feed, store):
    feed.add(
        [ping(n, str(n % 50), DAY_MS + 5 * MINUTE_MS + 100 * n) for n in range(2_000)]
    )
    settings = StreamSettings(state_partitions=2, expected_rows=2_000)
    query = window_jobs.start_page_traffic(feed.stream(), store, settings)
    query.awaitTermination()
    initial_metrics = [
        operator
        for progress in query.recentProgress
        for operator in progress.stateOperators
    ]
    # Four state rows: one block split across two shards, plus two spans.
    assert sum(operator.numRowsUpdated for operator in initial_metrics) == 4

    feed.add([ping(2_000, "c", 3 * DAY_MS)])
    query = window_jobs.start_page_traffic(feed.stream(), store, SETTINGS)
    query.awaitTermination()
    resumed_metrics = [
        operator
        for progress in query.recentProgress
        for operator in progress.stateOperators
    ]
    assert sum(operator.numRowsRemoved for operator in resumed_metrics) == 4


@pytest.mark.parametrize(("slide_ms", "slides"), [(MINUTE_MS, 5), (7_001, 1)])
def test_traffic_is_exact_for_duplicate_late_and_early_pings(
    feed, store, slide_ms, slides
):
    rng = random.Random(0)
    pings_by_window = defaultdict(set)
    sent_pings = [("home", "c", 1)]
    delays = (
        -DAY_MS,
        -MAX_CLOCK_SKEW_MS,
        0,
        0,
        1,
        GAP_MS,
        RETENTION_MS,
        RETENTION_MS + 1,
    )
    for start_minute in range(0, 800, 160):
        rows = []
        for received_ms in range(
            start_minute * MINUTE_MS, (start_minute + 160) * MINUTE_MS, 20_000
        ):
            key = rng.choice(("home", "书店")), rng.choice("cde")
            sent_pings.append((*key, max(1, received_ms - rng.choice(delays))))
            for page, device, event_ms in (sent_pings[-1], rng.choice(sent_pings)):
                rows.append((page, device, event_ms, moment(received_ms), len(rows)))
                if -MAX_CLOCK_SKEW_MS <= received_ms - event_ms <= RETENTION_MS:
                    for slide_offset in range(slides):
                        pings_by_window[
                            page, (event_ms // slide_ms - slide_offset) * slide_ms
                        ].add((device, event_ms))
        feed.add(rows)
    job_args = feed.stream(), store, SETTINGS
    window_jobs.start_page_traffic(*job_args, slide_ms, slides).awaitTermination()
    assert collect_sorted_rows(store.read("traffic")) == sorted(
        (*window, len(dict(pings)), len(pings))
        for window, pings in pings_by_window.items()
    )
