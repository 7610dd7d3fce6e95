"""Test that every job with an exact result matches its reference SQL query."""

import importlib
from concurrent.futures import ThreadPoolExecutor
from itertools import product

import pytest

from tarry.operators.skew import BROADCAST_LIMIT_SETTING, ROWS_PER_SALT_SETTING
from tarry.plans.catalog import all_jobs
from tarry.session import overridden
from tests.compare import assert_matches_sql

JOBS = all_jobs()
# These jobs are approximate, model-based, nondeterministic or recursive; each is tested separately.
JOBS_WITHOUT_SQL = {
    "approx_delay_quantiles",
    "approx_page_visitors",
    "approx_visit_length_quantiles",
    "dwell_legacy_parity",
    "free_form_backfill_job",
    "gap_mixture_fit",
    "lenient_time_parse",
    "page_dwell_forecast",
    "page_flow_rank",
    "return_visit_model",
    "stream_dedupe_pings",
    "stream_progress_report",
    "unusual_device_scores",
    "visitor_segments",
}
JOBS_WITH_SQL = [name for name in JOBS if name not in JOBS_WITHOUT_SQL]
# These jobs use a different plan when their tables are too large to broadcast or a key is skewed.
SIZE_DEPENDENT_JOBS = [
    "batch_compensation",
    "batch_increment",
    "batch_split",
    "dwell_bulk_lookup",
    "dwell_lookup_as_of",
    "expired_ping_backfill",
    "frozen_key_repair",
    "gateway_delivery_health",
    "key_state_export",
    "late_dropped",
    "late_marginal",
    "offset_commit_audit",
    "offset_resume_scan",
    "offset_rewind",
    "page_audience_overlap",
    "page_transitions",
    "record_lateness",
    "site_components",
    "starting_offsets",
    "state_merge",
    "visitor_journeys",
    "visitor_presence_time",
]
LARGE_INPUT_CONF = {
    BROADCAST_LIMIT_SETTING: "0",
    ROWS_PER_SALT_SETTING: "2",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}
# Maps each scenario to its data directory fixture and Spark config overrides.
SCENARIOS = {
    "sample": ("small_dir", {}),
    "odd": ("odd_dir", {}),
    "empty": ("empty_dir", {}),
    "as_if_huge": ("odd_dir", LARGE_INPUT_CONF),
}
CASES = [
    *product(JOBS_WITH_SQL, ["sample", "odd", "empty"]),
    *product(SIZE_DEPENDENT_JOBS, ["as_if_huge"]),
]


@pytest.fixture(scope="module")
def results(request, spark):
    """Run the selected cases concurrently, since jobs on small tables spend most of their time waiting."""

    def run_job(name, data_dir, conf):
        session = spark.newSession()
        with overridden(session, conf):
            return JOBS[name](session, data_dir).toArrow(), data_dir

    futures = {}
    pool = ThreadPoolExecutor(max_workers=4)
    for item in request.session.items:
        if item.module is request.module:
            name, scenario = (
                item.callspec.params[param] for param in ("name", "situation")
            )
            fixture_name, conf = SCENARIOS[scenario]
            futures[name, scenario] = pool.submit(
                run_job, name, request.getfixturevalue(fixture_name), conf
            )
    yield futures
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("name", "situation"), CASES)
def test_job_matches_reference_sql(results, name, situation):
    sql = getattr(importlib.import_module(f"{JOBS[name].__module__}_sql"), name.upper())
    result, data_dir = results[name, situation].result()
    assert_matches_sql(result, sql, data_dir)


@pytest.mark.parametrize(
    ("name", "situation"), [(name, "empty") for name in sorted(JOBS_WITHOUT_SQL)]
)
def test_jobs_without_sql_return_no_rows_for_empty_input(results, name, situation):
    result, _data_dir = results[name, situation].result()
    assert len(result) == 0
