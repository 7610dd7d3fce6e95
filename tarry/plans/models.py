"""Batch jobs that fit models to the ping history."""

from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from tarry.functions.clock import epoch_ms
from tarry.models.forecast import HALF_LIFE_DAYS, forecast_page_dwell
from tarry.models.gap_mixture import fit_gap_mixture
from tarry.models.return_visits import score_returns
from tarry.models.segments import segment_visitors
from tarry.models.unusual_devices import score_devices
from tarry.settings import GAP_MS
from tarry.sources.tables import read_pings

PREDICT_FROM = datetime(2025, 3, 14, tzinfo=UTC)
FORECAST_FROM = PREDICT_FROM.date()


def visitor_segments(
    spark: SparkSession, data_dir: str, segments: int = 4, gap_ms: int = GAP_MS
) -> DataFrame:
    """Segment visitors by their visits and dwell, from least to most engaged."""
    return segment_visitors(read_pings(spark, data_dir), segments, gap_ms)


def return_visit_model(
    spark: SparkSession,
    data_dir: str,
    cut: datetime = PREDICT_FROM,
    horizon_days: int = 3,
) -> DataFrame:
    """Predict each visitor's probability of returning to a page soon, with the actual outcome."""
    return score_returns(read_pings(spark, data_dir), epoch_ms(cut), horizon_days)


def page_dwell_forecast(
    spark: SparkSession,
    data_dir: str,
    first_day: date = FORECAST_FROM,
    horizon_days: int = 3,
    half_life_days: int = HALF_LIFE_DAYS,
) -> DataFrame:
    """Forecast each page's dwell for the next `horizon_days` days, alongside the actuals."""
    return forecast_page_dwell(
        read_pings(spark, data_dir), first_day, horizon_days, half_life_days
    )


def gap_mixture_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a mixture model of within-visit and between-visit gaps to inform the gap threshold."""
    return fit_gap_mixture(read_pings(spark, data_dir))


def unusual_device_scores(
    spark: SparkSession, data_dir: str, gap_ms: int = GAP_MS
) -> DataFrame:
    """Compute an anomaly score from each device's pings to detect faulty or spoofed senders."""
    return score_devices(read_pings(spark, data_dir), gap_ms)
