"""Short-term forecast of daily dwell per page: a page level times a pooled weekend effect.

Daily dwell for a single page is noisy, so its level is the average of the mean and the median,
which limits the influence of a single long visit. The full history is used, with recent days
weighted more heavily. The weekend effect is estimated across all pages.
"""

from datetime import UTC, date, datetime, time, timedelta
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    inline,
    lit,
    struct,
    try_divide,
    unix_millis,
    weekday,
    when,
    zeroifnull,
)

from tarry.functions.clock import DAY_MS, epoch_ms, received_before, utc_date
from tarry.operators.history import daily_page_dwell
from tarry.settings import GAP_MS
from tarry.workspace import materialize

HALF_LIFE_DAYS = 28
_SATURDAY = 5


class _Seasonality(NamedTuple):
    """Total weight of days with dwell, and workday and weekend factors relative to their mean."""

    weight: float
    workday_factor: float
    weekend_factor: float


def _fit_seasonality(history: DataFrame) -> _Seasonality:
    dwell = col("known_ms")
    is_weekend = col("on_weekend")
    daily = history.groupBy("day", "on_weekend", "weight").agg(
        F.sum(dwell).alias("known_ms")
    )
    factors = (
        coalesce(avg(when(day_filter, dwell)) / avg(dwell), lit(1.0))
        for day_filter in (~is_weekend, is_weekend)
    )
    return _Seasonality(*daily.agg(zeroifnull(F.sum("weight")), *factors).first())


def _estimate_page_levels(history: DataFrame, seasonality: _Seasonality) -> DataFrame:
    """Estimate each page's seasonally adjusted daily dwell. Missing days count as 0."""
    factor = when(col("on_weekend"), seasonality.weekend_factor).otherwise(
        seasonality.workday_factor
    )
    adjusted_dwell = col("known_ms") / factor
    dwell_desc_window = Window.partitionBy("id").orderBy(adjusted_dwell.desc())
    mean = try_divide(F.sum(adjusted_dwell * col("weight")), lit(seasonality.weight))
    median = F.max(
        when(col("weight_from_top") >= seasonality.weight / 2, adjusted_dwell)
    )
    return (
        history.withColumn("weight_from_top", F.sum("weight").over(dwell_desc_window))
        .groupBy("id")
        .agg(((mean + zeroifnull(median)) / 2).alias("level"))
    )


def forecast_page_dwell(
    pings: DataFrame,
    first_day: date,
    horizon_days: int = 3,
    half_life_days: int = HALF_LIFE_DAYS,
    gap_ms: int = GAP_MS,
) -> DataFrame:
    """Return forecast and actual daily dwell from `first_day`, fitted on pings received before it.

    Each historical day's weight decays exponentially with a half-life of `half_life_days`.
    """
    cutoff = datetime.combine(first_day, time(), UTC)
    before_cutoff = received_before(cutoff)
    day_start = col("day_start_ms")
    daily = daily_page_dwell(
        pings, {"known_ms": before_cutoff, "actual_ms": lit(True)}, gap_ms
    )
    before_horizon_end = day_start < epoch_ms(cutoff) + horizon_days * DAY_MS
    daily = materialize(
        daily.where(before_horizon_end).withColumn("day", utc_date(day_start))
    )
    pages = materialize(
        pings.where(before_cutoff)
        .groupBy("id")
        .agg(F.min("received_at").alias("since"))
    )

    # Days before the first receipt contain only late-arriving pings and would bias the level down.
    first_receipt_ms = pages.agg(unix_millis(F.min("since"))).scalar()
    in_history = (day_start > first_receipt_ms - DAY_MS) & (
        day_start < epoch_ms(cutoff)
    )
    history = daily.where(in_history & (col("known_ms") > 0)).withColumns(
        {
            "on_weekend": weekday("day") >= _SATURDAY,
            "weight": F.pow(
                0.5, (epoch_ms(cutoff) - day_start) / (half_life_days * DAY_MS)
            ),
        }
    )
    seasonality = _fit_seasonality(history)

    def get_factor(day: date) -> float:
        return (
            seasonality.weekend_factor
            if day.weekday() >= _SATURDAY
            else seasonality.workday_factor
        )

    days = (first_day + timedelta(days=offset) for offset in range(horizon_days))
    day_factors = [
        struct(lit(day.isoformat()).cast("date"), lit(get_factor(day))) for day in days
    ]
    return (
        pages.join(_estimate_page_levels(history, seasonality), "id", "left")
        .select("id", "level", inline(array(*day_factors)).alias("day", "factor"))
        .join(daily, ["id", "day"], "left")
        .select(
            "id",
            col("day").alias("forecast_day"),
            zeroifnull("actual_ms").alias("actual_ms"),
            (zeroifnull("level") * col("factor")).alias("forecast_ms"),
        )
    )
