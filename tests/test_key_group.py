"""Test that a trigger's cost scales with the keys in its input, not with all keys in state."""

import pytest

from tarry.plans.stream_run import (
    ORDER_BY_BATCH_AND_PING,
    ORDER_BY_RECEIVED_AT,
    StreamRun,
)
from tarry.settings import ROWS_PER_CORE_AND_TRIGGER, StreamSettings
from tarry.streaming import key_group, ping_jobs
from tarry.streaming.key_group import KeyGroup
from tarry.streaming.key_state import KeyState
from tests.compare import collect_sorted_rows

# Synthetic keys that could break line splitting, JSON escaping or store key parsing.
EDGE_CASE_KEYS = [
    ("a-b", "c"),
    ("a", "b-c"),
    ("", ""),
    ('"\\\n ', "\x00\r"),
    ("😀书", "-😀"),
]


def test_idle_keys_are_preserved_without_deserialization(monkeypatch):
    group = KeyGroup()
    for n in range(100):
        group.sharing(f"home-{n}")["home", str(n)] = KeyState(
            [1, 2**62], [n + 1, 2**62], n
        )
    parse_calls = []
    original_parse = key_group._from_record
    monkeypatch.setattr(
        key_group,
        "_from_record",
        lambda *row: parse_calls.append(row) or original_parse(*row),
    )
    group = KeyGroup(*group.as_entry())
    group.sharing("home-7")["home", "7"].restored = True
    group = KeyGroup(*group.as_entry())
    assert len(parse_calls) == 1
    for n in range(100):
        expected_state = KeyState([1, 2**62], [n + 1, 2**62], n, restored=n == 7)
        assert group.sharing(f"home-{n}") == {("home", str(n)): expected_state}


def test_evicts_only_idle_key_when_store_keys_collide():
    group = KeyGroup()
    active_states = {("a", "b-c"): KeyState(heard_ms=6)}
    group.sharing("a-b-c").update({("a-b", "c"): KeyState(heard_ms=5), **active_states})
    group = KeyGroup(*group.as_entry())
    assert group.forget_idle(5) == 6
    assert KeyGroup(*group.as_entry()).sharing("a-b-c") == active_states
    assert group.forget_idle(6) is None


def test_special_character_keys_round_trip_through_triggers_and_export(
    ping_feed, store
):
    for batch_id in (0, 1):
        ping_feed.add(
            [
                (*key, batch_id, 1 + batch_id * n)
                for n, key in enumerate(EDGE_CASE_KEYS, 1)
            ]
        )
    settings = StreamSettings(state_partitions=1, key_groups=1)
    ping_jobs.start_totals(ping_feed.stream(), store, settings).awaitTermination()
    exported_df = ping_jobs.export_state(store).select("id", "mac", "times", "stay_ms")
    expected = [(*key, [1, 1 + n], n) for n, key in enumerate(EDGE_CASE_KEYS, 1)]
    assert collect_sorted_rows(exported_df) == sorted(expected)


@pytest.mark.parametrize(("backlog", "pace"), [(1, 1), (8, 2), (24, 6), (10_000, 8)])
def test_rows_per_trigger_scales_with_backlog_up_to_limit(
    spark, monkeypatch, backlog, pace
):
    base_rows_per_trigger = (
        spark.sparkContext.defaultParallelism * ROWS_PER_CORE_AND_TRIGGER
    )
    monkeypatch.setattr(
        "tarry.plans.stream_run.replay", lambda *args, **_kwargs: args[3]
    )
    run = StreamRun(
        spark, "", None, StreamSettings(expected_rows=backlog * base_rows_per_trigger)
    )
    assert (
        run.replay(spark.range(0), ORDER_BY_BATCH_AND_PING)
        == pace * base_rows_per_trigger
    )
    assert run.replay(spark.range(0), ORDER_BY_RECEIVED_AT) is None
