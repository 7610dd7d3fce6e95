"""Test the set-based legacy totals against a sequential replay of the pings."""

import random

import pyarrow as pa
import pytest

from tarry.operators import legacy
from tarry.operators.lateness import DELIVERY_KEY
from tarry.operators.skew import ROWS_PER_SALT_SETTING
from tarry.plans.lateness import dwell_legacy_parity
from tarry.session import overridden
from tarry.sources.tables import read_pings
from tests import brute_force
from tests.compare import collect_sorted_rows


@pytest.mark.parametrize("tables", ["small_dir", "odd_dir"])
def test_parity_report_matches_brute_force(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    deliveries = collect_sorted_rows(read_pings(spark, data_dir).select(*DELIVERY_KEY))
    expected = []
    for key, batches in brute_force.group_batches_by_key(deliveries).items():
        legacy_dwell_ms = brute_force.legacy_dwell(batches)
        exact_dwell_ms = brute_force.dwell(
            event_ms for batch in batches for event_ms in batch
        )
        expected.append(
            (*key, legacy_dwell_ms, exact_dwell_ms, legacy_dwell_ms - exact_dwell_ms)
        )
    assert any(row[-1] for row in expected)
    assert collect_sorted_rows(dwell_legacy_parity(spark, data_dir)) == expected


@pytest.mark.parametrize("crowded_from", ["100", "10000"])
def test_legacy_totals_when_purged_timestamps_are_redelivered(spark, crowded_from):
    rng = random.Random(1)
    deliveries = [
        (
            f"page-{key}",
            "device",
            tick // 3,
            max(1, tick * step_ms - rng.choice([0, 0, 2, 9, 31, 70])),
        )
        for key in range(300)
        for step_ms in [rng.randint(1, 7)]
        for tick in rng.choices(range(150), k=rng.randint(1, 200))
    ]
    pings_df = spark.createDataFrame(
        pa.table(list(zip(*deliveries, strict=True)), DELIVERY_KEY)
    )
    with overridden(spark, {ROWS_PER_SALT_SETTING: crowded_from}):
        totals_df = legacy.legacy_totals(pings_df, retention_ms=30, gap_ms=5)
    assert collect_sorted_rows(totals_df) == [
        (*key, brute_force.legacy_dwell(batches, gap_ms=5, retention_ms=30))
        for key, batches in brute_force.group_batches_by_key(deliveries).items()
    ]
