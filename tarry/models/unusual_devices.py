"""Anomaly scores for devices, based on ping intervals, delivery delays and dwell.

Each feature is converted to a robust z-score using its median and interquartile range across all
devices, so the outliers being detected don't distort the scale.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count_if,
    exp,
    greatest,
    lit,
    log,
    log1p,
    percentile_approx,
    sqrt,
    stddev_pop,
    struct,
    when,
    zeroifnull,
)

from tarry.functions.clock import MINUTE_MS, delay_ms
from tarry.operators import dwell
from tarry.settings import GAP_MS
from tarry.workspace import materialize

# Minimum number of gaps for meaningful interval statistics. Also added to rate denominators as
# smoothing, so that a single anomalous ping doesn't make a device an outlier.
_MIN_OBSERVATIONS = 20
_IQR_PER_SD = 1.349
# Some features have the same value for most devices (e.g. no late pings), giving an IQR of zero.
_MIN_SD = 0.1


def _build_device_profiles(pings: DataFrame, gap_ms: int) -> DataFrame:
    in_visit_gap = when(col("counted_ms") > 0, col("gap_ms"))
    has_enough_gaps = F.count(in_visit_gap) >= _MIN_OBSERVATIONS
    gap_stats = (
        dwell.gaps(pings, gap_ms)
        .groupBy("mac")
        .agg(
            F.count("*").alias("distinct_pings"),
            count_if(col("gap_ms").isNull()).alias("page_count"),
            F.sum("counted_ms").alias("stay_ms"),
            when(has_enough_gaps, exp(avg(log(in_visit_gap)))).alias("typical_gap_ms"),
            when(has_enough_gaps, stddev_pop(log(in_visit_gap))).alias("gap_spread"),
        )
    )
    delivery_stats = pings.groupBy("mac").agg(
        F.count("*").alias("ping_count"),
        count_if(delay_ms() > gap_ms).alias("delayed_pings"),
        count_if(delay_ms() < 0).alias("ahead_pings"),
    )
    return delivery_stats.join(gap_stats, "mac")


def _feature_columns() -> dict[str, Column]:
    def smoothed_rate(count: Column) -> Column:
        return count / (col("ping_count") + _MIN_OBSERVATIONS)

    return {
        "ping_volume": log("ping_count"),
        "dwell": log1p(col("stay_ms") / MINUTE_MS),
        "page_reach": log("page_count"),
        "ping_interval": log("typical_gap_ms"),
        "regularity": log(col("gap_spread") + 0.01),
        "delays": smoothed_rate(col("delayed_pings")),
        "clock_ahead": smoothed_rate(col("ahead_pings")),
        "resends": smoothed_rate(col("ping_count") - col("distinct_pings")),
    }


def score_devices(pings: DataFrame, gap_ms: int = GAP_MS) -> DataFrame:
    """Return each device's profile, anomaly `score` and most anomalous feature.

    The score is the Euclidean norm of the features' robust z-scores. Null features have a
    z-score of 0.
    """
    profiles = materialize(_build_device_profiles(pings, gap_ms))
    features = _feature_columns()
    quartiles = profiles.agg(
        *(percentile_approx(c, [0.25, 0.5, 0.75]) for c in features.values())
    )
    z_scores = {}
    for (name, feature), feature_quartiles in zip(
        features.items(), quartiles.first(), strict=True
    ):
        lower, median, upper = feature_quartiles or (0.0, 0.0, 0.0)
        sd = max((upper - lower) / _IQR_PER_SD, _MIN_SD)
        z_scores[name] = zeroifnull(F.abs(feature - median) / sd)
    named_scores = [
        struct(col(name).alias("by"), lit(name).alias("trait")) for name in features
    ]
    return profiles.withColumns(z_scores).select(
        "mac",
        sqrt(sum(col(name) ** 2 for name in features)).alias("score"),
        greatest(*named_scores)["trait"].alias("top_trait"),
        *profiles.drop("mac").columns,
    )
