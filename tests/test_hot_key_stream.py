"""Test that streaming hot keys are pre-aggregated before the shuffle without changing results."""

import random
import re
from collections import Counter
from itertools import groupby

import numpy as np
import pyarrow.parquet as pq
import pytest

from tarry.functions.clock import DAY_MS
from tarry.plans.stream_run import ORDER_BY_BATCH_AND_PING, StreamRun
from tarry.settings import GAP_MS, KEY_COLUMNS, RETENTION_MS, StreamSettings
from tarry.streaming import ping_jobs
from tarry.streaming.combine import pack_pings
from tarry.streaming.folding import fold, read_summary, decode_pings
from tests import brute_force
from tests.compare import collect_sorted_rows
from tests.event_log import recorded

SETTINGS = StreamSettings(state_partitions=2)
NOON_MS = DAY_MS // 2


@pytest.fixture(scope="module")
def floods():
    """Return dense batches by key. The second has a ping with zero, small or extreme clock skew."""
    rng = random.Random(0)
    clock_skews = {
        "steady": 0,
        "cut": RETENTION_MS + 5 * GAP_MS + 17,
        "wild": 365 * DAY_MS,
    }
    batches_by_page = {}
    for page, skew_ms in clock_skews.items():
        starts = [DAY_MS + batch_id * 2 * GAP_MS for batch_id in range(6)]
        batches_by_page[page] = [
            rng.choices(range(start, start + GAP_MS - 9, 7), k=600) for start in starts
        ]
        batches_by_page[page][1].append(starts[1] - GAP_MS // 2 + skew_ms)
    return batches_by_page


def send_hot_key_batches(feed, batches_by_page):
    for batch_ids in ((0, 1), (2, 3), (4, 5)):
        feed.add(
            [
                (page, "c", n, ms)
                for page in batches_by_page
                for n in batch_ids
                for ms in batches_by_page[page][n]
            ]
        )


def test_totals_and_expired_pings_match_brute_force(ping_feed, store, floods):
    send_hot_key_batches(ping_feed, floods)
    ping_jobs.start_totals(ping_feed.stream(), store, SETTINGS).awaitTermination()
    expected_totals, expected_expired = [], Counter()
    for page, batches in floods.items():
        accepted = sum(brute_force.drop_expired_times(batches), [])
        expired_count = sum(map(len, batches)) - len(accepted)
        counts = len(accepted), expired_count, False, brute_force.visits(accepted)
        expected_totals.append(
            (page, "c", brute_force.dwell(accepted), max(accepted), *counts)
        )
        for n, batch in enumerate(batches):
            watermark = max(sum(batches[:n], [0]))
            expected_expired.update(
                (page, n, ms, watermark)
                for ms in batch
                if watermark - ms > RETENTION_MS
            )
    assert collect_sorted_rows(store.read("totals")) == sorted(expected_totals)
    expired_df = (
        store.read("expired")
        .groupBy("id", "batch_id", "event_ms", "mark_ms")
        .sum("copies")
    )
    assert {
        row[:4]: row[4] for row in collect_sorted_rows(expired_df)
    } == expected_expired
    assert (
        0
        < sum(
            count for ping, count in expected_expired.items() if ping[:2] == ("cut", 3)
        )
        < 600
    )


def test_change_feed_matches_brute_force(ping_feed, store, floods):
    send_hot_key_batches(ping_feed, floods)
    ping_jobs.start_change_feed(ping_feed.stream(), store, SETTINGS).awaitTermination()
    assert collect_sorted_rows(store.read("changes")) == sorted(
        (page, "c", *change)
        for page in floods
        for change in brute_force.changes(floods[page])
    )


def test_records_all_pings_expired_by_extreme_clock_skew(ping_feed, store):
    late_pings = [("home", "c", 1, event_ms) for event_ms in range(1, 25_001)]
    ping_feed.add([("home", "c", 0, 1_000 * NOON_MS), *late_pings, *late_pings[:7]])
    ping_jobs.start_totals(ping_feed.stream(), store, SETTINGS).awaitTermination()
    expired_counts_df = store.read("expired").selectExpr(
        "count(DISTINCT event_ms)", "sum(copies)"
    )
    assert collect_sorted_rows(expired_counts_df) == [(25_000, 25_007)]
    assert collect_sorted_rows(
        store.read("totals").select("stay_ms", "expired_pings")
    ) == [(0, 25_007)]


def test_fold_round_trips_interior_pings():
    rng = np.random.default_rng(0)
    event_times = 2**62 + rng.choice(3 * GAP_MS, 2_000, replace=False)
    pings = np.array(
        [rng.choice([-(2**63) + 1, 2**63 - 1], 2_000), event_times, event_times % 3 + 1]
    )
    boundary_pings, encoded_interior = fold(pings, GAP_MS, RETENTION_MS)
    assert sorted(
        np.hstack([boundary_pings, decode_pings(encoded_interior)]).T.tolist()
    ) == sorted(pings.T.tolist())
    assert (
        boundary_pings[2].sum() + read_summary(encoded_interior).copies
        == pings[2].sum()
    )


def test_hot_key_is_packed_into_two_boundary_pings_and_small_payload(spark):
    hot_key_df = spark.range(10_000, numPartitions=1).selectExpr(
        "'home' AS id", "'c' AS mac", "0L AS batch_id", "1 + id AS event_ms"
    )
    (packed_row,) = pack_pings(hot_key_df, KEY_COLUMNS, SETTINGS).collect()
    assert packed_row.event_ms == [1, 10_000] and len(packed_row.fold) < 5_000


def test_replay_clusters_pings_by_key_without_string_comparisons(spark, tmp_path):
    pings_df = spark.range(900).selectExpr(
        "id ping_id",
        "id batch_id",
        "'home' id",
        "string(id % 3) mac",
        "1 + id % 101 event_ms",
    )
    with recorded(spark, tmp_path) as metrics:
        StreamRun(spark, "", str(tmp_path / "output"), SETTINGS).pings(
            ORDER_BY_BATCH_AND_PING, pings_df
        )
    sorts = re.findall(r"\) Sort\nInput.*\nArguments: (.*)", "".join(metrics.plans))
    assert [sort.count(" ASC ") for sort in sorts] == [1]
    rows_by_file = [
        pq.read_table(file).to_pylist() for file in tmp_path.rglob("*.parquet")
    ]
    assert sum(map(len, rows_by_file)) == 900
    for rows in rows_by_file:
        runs = [
            [row["event_ms"] for row in run]
            for _, run in groupby(rows, lambda r: r["mac"])
        ]
        assert len(runs) == 3 and all(run == sorted(run) for run in runs)
