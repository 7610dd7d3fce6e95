"""Test that approximate results are within their stated error bounds of the exact values."""

import math

import pytest

from tarry.plans.audience import approx_page_visitors, approx_visit_length_quantiles
from tarry.plans.lateness import approx_delay_quantiles
from tarry.plans.shared_sql import VALID_PINGS, to_epoch_millis, build_visits_sql
from tests.compare import collect_sorted_rows, run_sql


@pytest.fixture(params=["medium_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def assert_quantiles(estimates_df, sorted_values_table, probabilities, rank_error):
    for (key, count, *quantiles), (expected_key, values) in zip(
        collect_sorted_rows(estimates_df),
        collect_sorted_rows(sorted_values_table),
        strict=True,
    ):
        assert (key, count) == (expected_key, len(values))
        for probability, estimate in zip(probabilities, quantiles, strict=True):
            min_rank = max(1, math.floor((probability - rank_error) * count))
            max_rank = min(count, math.ceil((probability + rank_error) * count))
            assert values[min_rank - 1] <= estimate <= values[max_rank - 1]


def test_visit_length_quantiles(spark, data_dir):
    sql = f"SELECT id, list_sort(list(length_ms)) FROM ({build_visits_sql(VALID_PINGS)}) GROUP BY id"
    estimates_df = approx_visit_length_quantiles(spark, data_dir)
    assert_quantiles(estimates_df, run_sql(sql, data_dir), (0.5, 0.9, 0.99), 0.01)


def test_delay_quantiles(spark, data_dir):
    sql = f"""
    SELECT received_at::DATE, list_sort(list({to_epoch_millis("received_at")} - event_ms))
    FROM ({VALID_PINGS}) GROUP BY ALL
    """
    estimates_df = approx_delay_quantiles(spark, data_dir)
    assert_quantiles(estimates_df, run_sql(sql, data_dir), (0.5, 0.99, 0.999), 0.0005)


def test_distinct_visitors_per_day_and_overall(spark, data_dir):
    sql = f"""
    SELECT id, period, count(DISTINCT mac)
    FROM (SELECT *, unnest([received_at::DATE::VARCHAR, 'all']) AS period FROM ({VALID_PINGS}))
    GROUP BY ALL
    """
    exact_counts = collect_sorted_rows(run_sql(sql, data_dir))
    expected = [
        (*key, pytest.approx(count, rel=0.03, abs=0.5)) for *key, count in exact_counts
    ]
    assert collect_sorted_rows(approx_page_visitors(spark, data_dir)) == expected
