"""Test that models beat naive baselines on held-out days and do not leak future data."""

import os
import random
from datetime import timedelta

import numpy as np
import pandas as pd
import pytest

from tarry.functions.clock import DAY_MS, epoch_ms, received_before
from tarry.models.forecast import forecast_page_dwell
from tarry.models.return_visits import score_returns
from tarry.models.unusual_devices import score_devices
from tarry.plans import models
from tarry.plans.shared_sql import VALID_PINGS, build_dwell_sql, build_gaps_sql
from tarry.sources.tables import read_pings
from tests.compare import collect_sorted_rows, run_sql
from tests.odd_tables import to_arrow_table, moment


@pytest.fixture(params=["sf0.01", "sf0.1"])
def data_dir(request):
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


def compute_roc_auc(scores: pd.Series, labels: pd.Series) -> float:
    n_positive = labels.sum()
    return (scores.rank()[labels].sum() - n_positive * (n_positive + 1) / 2) / (
        n_positive * (~labels).sum()
    )


def test_segments_have_lower_inertia_than_dwell_quartiles(spark, data_dir):
    visitors_pdf = (
        models.visitor_segments(spark, data_dir)
        .toPandas()
        .sort_values(["stay_ms", "mac"])
    )
    expected_sql = f"""
    SELECT mac, sum(visits)::BIGINT, sum(stay_ms)::BIGINT, count(*)
    FROM ({build_dwell_sql(VALID_PINGS)}) GROUP BY mac
    """
    visitor_metrics = sorted(row[:4] for row in visitors_pdf.itertuples(index=False))
    assert visitor_metrics == collect_sorted_rows(run_sql(expected_sql, data_dir))

    features = np.log1p(
        visitors_pdf[["visits", "stay_ms", "page_count"]] / [1, 60_000, 1]
    )
    centroids = features.groupby(visitors_pdf["segment"]).mean()
    nearest_centroid = np.linalg.norm(
        features.values[:, None] - centroids.values, axis=2
    ).argmin(axis=1)

    def compute_inertia(labels):
        return (
            (features - features.groupby(labels).transform("mean")) ** 2
        ).values.sum()

    assert (
        list(centroids.index) == [0, 1, 2, 3]
        and centroids["stay_ms"].is_monotonic_increasing
    )
    assert (nearest_centroid == visitors_pdf["segment"]).mean() >= 0.95
    assert compute_inertia(visitors_pdf["segment"]) < compute_inertia(
        np.arange(len(features)) * 4 // len(features)
    )


def test_return_scores_beat_recency_baseline_and_are_calibrated(spark, data_dir):
    labels_sql = f"""
    SELECT id, mac,
        max(received_at) FILTER (received_at < '2025-03-14') AS last_heard,
        bool_or(received_at >= '2025-03-14' AND received_at < '2025-03-17') AS returned
    FROM ({VALID_PINGS}) GROUP BY ALL HAVING last_heard IS NOT NULL
    """
    labels_pdf = run_sql(labels_sql, data_dir).to_pandas()
    scored_pdf = (
        models.return_visit_model(spark, data_dir)
        .toPandas()
        .merge(labels_pdf, how="outer")
    )
    returned = scored_pdf["returned"]
    assert (
        len(scored_pdf) == len(labels_pdf) and scored_pdf["score"].between(0, 1).all()
    )
    assert compute_roc_auc(scored_pdf["score"], returned) > compute_roc_auc(
        scored_pdf["last_heard"], returned
    )
    assert scored_pdf["score"].mean() == pytest.approx(returned.mean(), abs=0.08)


def test_forecast_beats_seasonal_naive_baseline(spark, data_dir):
    dated_pings_sql = (
        f"SELECT *, epoch_ms(event_ms)::DATE AS on_day FROM ({VALID_PINGS})"
    )
    daily_dwell_sql = f"""
    SELECT id, on_day, sum(stay_ms)::BIGINT FROM ({build_dwell_sql(dated_pings_sql, "id, mac, on_day")}) GROUP BY ALL
    """
    daily_dwell = {
        (page, day): ms
        for page, day, ms in collect_sorted_rows(run_sql(daily_dwell_sql, data_dir))
    }
    model_error = baseline_error = 0
    for page, day, actual_ms, forecast_ms in collect_sorted_rows(
        models.page_dwell_forecast(spark, data_dir)
    ):
        assert actual_ms == daily_dwell.get((page, day), 0) and forecast_ms >= 0
        model_error += abs(forecast_ms - actual_ms)
        baseline_error += abs(
            daily_dwell.get((page, day - timedelta(weeks=1)), 0) - actual_ms
        )
    assert 0 < model_error <= 0.95 * baseline_error


def test_forecast_uses_oldest_of_sixty_days_with_constant_plan_size(spark):
    def run_forecast(history_days, oldest_stay_ms):
        cutoff_ms = epoch_ms(models.PREDICT_FROM)
        rows = []
        for days_ago in range(1, history_days + 1):
            for event_ms in (0, oldest_stay_ms if days_ago == history_days else 1_000):
                event_ms += cutoff_ms - days_ago * DAY_MS
                rows.append(
                    (len(rows), 0, moment(event_ms), "home", "c", None, event_ms)
                )
        forecast_df = forecast_page_dwell(
            spark.createDataFrame(to_arrow_table("pings", rows)), models.FORECAST_FROM
        )
        plan = forecast_df._jdf.queryExecution().optimizedPlan().toString()
        return sum(row.forecast_ms for row in forecast_df.collect()), plan.count("(")

    (baseline, long_size), (perturbed, _), (_, short_size) = map(
        run_forecast, (60, 60, 3), (1_000, 9_000, 1_000)
    )
    assert baseline == pytest.approx(3_000) and perturbed != pytest.approx(baseline)
    assert long_size == short_size


def test_pings_after_cutoff_do_not_affect_predictions(spark, small_dir):
    def predict(df):
        scores_df = score_returns(df, epoch_ms(models.PREDICT_FROM))
        forecast_df = forecast_page_dwell(df, models.FORECAST_FROM)
        return {
            row[:2]: row[3]
            for row in collect_sorted_rows(scores_df) + collect_sorted_rows(forecast_df)
        }

    pings_df = read_pings(spark, small_dir)
    before_cutoff_df = pings_df.where(received_before(models.PREDICT_FROM))
    assert predict(pings_df) == pytest.approx(predict(before_cutoff_df))


def test_gap_mixture_is_em_fixed_point_and_beats_single_gaussian(spark, data_dir):
    sql = f"SELECT ln(gap_ms / 1000) AS x FROM ({build_gaps_sql(VALID_PINGS)}) WHERE gap_ms >= 1000"
    log_gaps = run_sql(sql, data_dir)["x"].to_numpy()
    fit_pdf = models.gap_mixture_fit(spark, data_dir).toPandas()
    weight, mean, sd = (
        fit_pdf[[name]].values for name in ("weight", "mean_log", "sd_log")
    )
    density = weight / sd * np.exp(-(((log_gaps - mean) / sd) ** 2) / 2)
    assert list(fit_pdf["component"]) == ["short", "long"] and mean[0] < mean[1]
    assert set(fit_pdf["gap_count"]) == {len(log_gaps)}
    assert np.log(density.sum(axis=0)).mean() > -np.log(log_gaps.std()) - 0.5 + 0.1
    for responsibilities, component in zip(
        density / density.sum(axis=0), fit_pdf.values, strict=True
    ):
        weighted_mean = np.average(log_gaps, weights=responsibilities)
        weighted_sd = np.sqrt(
            np.average((log_gaps - weighted_mean) ** 2, weights=responsibilities)
        )
        assert [responsibilities.mean(), weighted_mean, weighted_sd] == pytest.approx(
            component[1:4], abs=0.001
        )


def test_gap_mixture_is_empty_with_too_few_distinct_gaps(spark):
    pings_df = spark.range(1, 1_000).selectExpr(
        "'a' AS id", "'c' AS mac", "id * 5000 AS event_ms"
    )
    assert models.fit_gap_mixture(pings_df).collect() == []


def test_injected_anomalous_devices_score_highest(spark):
    rng, rows = random.Random(0), []

    def add_device_pings(device, step_ms=None, delay_ms=500, page_count=1):
        event_ms = DAY_MS
        for i in range(rng.randint(30, 60)):
            event_ms += step_ms or rng.randint(10_000, 90_000)
            page = f"page-{i % page_count}"
            rows.append(
                (
                    len(rows),
                    0,
                    moment(event_ms + delay_ms),
                    page,
                    device,
                    None,
                    event_ms,
                )
            )

    for i in range(100):
        add_device_pings(f"ordinary-{i}")
    add_device_pings("metronome", step_ms=45_000)
    add_device_pings("slow relay", delay_ms=3_600_000)
    add_device_pings("fast clock", delay_ms=-60_000)
    add_device_pings("everywhere", page_count=8)
    scores_pdf = score_devices(
        spark.createDataFrame(to_arrow_table("pings", rows))
    ).toPandas()
    assert len(scores_pdf) == 104
    assert dict(scores_pdf.nlargest(4, "score")[["mac", "top_trait"]].values) == {
        "metronome": "regularity",
        "slow relay": "delays",
        "fast clock": "clock_ahead",
        "everywhere": "page_reach",
    }
