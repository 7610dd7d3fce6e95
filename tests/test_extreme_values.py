"""Test that timestamps at the limits of the 64-bit range do not cause overflow."""

from tarry.operators import audience, saved_state
from tests.compare import collect_sorted_rows
from tests.odd_tables import to_arrow_table

MAX_LONG_MS = 2**63 - 1


def test_peak_occupancy_at_max_timestamp(spark):
    rows = [
        ("a", "c", MAX_LONG_MS - 5),
        ("a", "c", MAX_LONG_MS),
        ("a", "d", MAX_LONG_MS),
    ]
    pings_df = spark.createDataFrame(rows, "id string, mac string, event_ms bigint")
    peaks_df = audience.peak_occupancy(pings_df).select("peak_visitors", "peak_at_ms")
    assert collect_sorted_rows(peaks_df) == [(2, MAX_LONG_MS)]


def test_state_validation_with_timestamps_spanning_int64_range(spark):
    rows = [("a", "c", [MAX_LONG_MS, -MAX_LONG_MS], 0, MAX_LONG_MS, 0)]
    violations_df = saved_state.find_invariant_violations(
        spark.createDataFrame(to_arrow_table("key_states", rows))
    )
    assert collect_sorted_rows(violations_df.select("problem")) == [
        ("bad_entry",),
        ("not_ascending",),
    ]
