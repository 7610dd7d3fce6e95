"""Test the batch, array, SQL and streaming dwell implementations against hand-computed cases."""

from typing import NamedTuple

import pytest

from tarry.functions.gaps import register_sql_function
from tarry.operators import lateness, legacy
from tarry.operators.visits import compute_dwell_per_key, find_visits
from tarry.settings import StreamSettings
from tarry.streaming import ping_jobs
from tests.compare import collect_sorted_rows

BASE_MS = 1_504_850_400_000


class DwellCase(NamedTuple):
    """Event-time batches for one key, with expected full-history, streaming and legacy dwell."""

    batches: list[list[int]]
    whole: int
    streamed: int
    legacy: int


MINUTE_OFFSETS_MS = [minute * 60_000 for minute in range(9)]
CASES = {
    "in order": DwellCase([[0, 60_000, 120_000]], 120_000, 120_000, 120_000),
    "gap across batches": DwellCase(
        [[0, 60_000], [120_000]], 120_000, 120_000, 120_000
    ),
    "gap too long": DwellCase([[0, 300_001]], 0, 0, 0),
    "gap on the limit": DwellCase([[0, 300_000]], 300_000, 300_000, 300_000),
    "late ping joins two visits": DwellCase(
        [[0, 400_000], [200_000]], 400_000, 400_000, 400_000
    ),
    "late ping in a counted gap": DwellCase(
        [[0, 200_000], [100_000]], 200_000, 200_000, 200_000
    ),
    "late ping before all": DwellCase(
        [[200_000], [100_000]], 100_000, 100_000, 100_000
    ),
    "late ping on the limit": DwellCase([[300_000], [0]], 300_000, 300_000, 0),
    "late ping in a full gap": DwellCase(
        [[0, 300_000], [100_000]], 300_000, 300_000, 600_000
    ),
    "repeats": DwellCase([[0, 0, 60_000], [60_000], [0]], 60_000, 60_000, 60_000),
    "one side counts": DwellCase([[0, 400_000], [50_000]], 50_000, 50_000, 50_000),
    "two late pings": DwellCase(
        [[0, 900_000], [299_999, 599_998]], 599_998, 599_998, 599_998
    ),
    "late and in order": DwellCase(
        [[400_000], [200_000, 500_000]], 300_000, 300_000, 300_000
    ),
    "limit before the next": DwellCase(
        [[0, 60_000], [120_000, 600_000], [300_000]], 600_000, 600_000, 300_000
    ),
    "past retention": DwellCase(
        [[0, 60_000], [14_520_000 + ms for ms in MINUTE_OFFSETS_MS], [120_000]],
        600_000,
        540_000,
        540_000,
    ),
    "purged time resent": DwellCase(
        [MINUTE_OFFSETS_MS, [14_490_000], [60_000]], 480_000, 480_000, 540_000
    ),
    "on the edge of retention": DwellCase([[0, 14_400_002], [1, 2]], 2, 2, 2),
    "idle key": DwellCase([[0, 60_000], []], 60_000, 60_000, 60_000),
}
PINGS = [
    (name, "device", batch_id, BASE_MS + time)
    for name, case in CASES.items()
    for batch_id, batch in enumerate(case.batches)
    for time in batch
]


def expected(field):
    return sorted((name, getattr(case, field)) for name, case in CASES.items())


@pytest.fixture(scope="module")
def pings(spark):
    rows = [(*ping, ping_id) for ping_id, ping in enumerate(PINGS)]
    schema = "id string, mac string, batch_id bigint, event_ms bigint, ping_id bigint"
    return spark.createDataFrame(rows, schema).cache()


def test_total_dwell_per_key(pings):
    assert collect_sorted_rows(
        compute_dwell_per_key(pings).select("id", "stay_ms")
    ) == expected("whole")


def test_visit_durations_sum_to_total(pings):
    assert collect_sorted_rows(
        find_visits(pings).groupBy("id").sum("length_ms")
    ) == expected("whole")


def test_per_ping_contributions_sum_to_total(pings):
    contributions_df = lateness.explain_pings(pings)
    assert collect_sorted_rows(
        contributions_df.groupBy("id").sum("added_ms")
    ) == expected("whole")


def test_sql_function(spark, pings):
    register_sql_function(spark)
    event_times_df = (
        pings.groupBy("id").agg({"event_ms": "collect_list"}).toDF("id", "times")
    )
    assert collect_sorted_rows(
        event_times_df.selectExpr("id", "dwell_ms(times)")
    ) == expected("whole")
    assert spark.sql("SELECT dwell_ms(array(9L, NULL, 0L, 3L, 1L), 2)").first()[0] == 2


def test_total_under_retention(pings):
    totals_df = lateness.dwell_under_retention(pings)
    assert collect_sorted_rows(totals_df.select("id", "stay_ms")) == expected(
        "streamed"
    )


def test_legacy_total(pings):
    assert collect_sorted_rows(
        legacy.legacy_totals(pings).select("id", "legacy_ms")
    ) == expected("legacy")


@pytest.mark.parametrize("key_groups", [None, 2])
def test_stream_with_one_batch_per_trigger(ping_feed, store, key_groups):
    for batch_id in range(3):
        ping_feed.add([ping for ping in PINGS if ping[2] == batch_id])
    settings = StreamSettings(key_groups=key_groups, state_partitions=2)
    ping_jobs.start_totals(ping_feed.stream(), store, settings).awaitTermination()
    assert collect_sorted_rows(
        store.read("totals").select("id", "stay_ms")
    ) == expected("streamed")
    assert collect_sorted_rows(store.read("expired").select("id", "event_ms")) == [
        ("on the edge of retention", BASE_MS + 1),
        ("past retention", BASE_MS + 120_000),
        ("purged time resent", BASE_MS + 60_000),
    ]
