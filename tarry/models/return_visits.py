"""Predict the probability that a visitor returns to a page from recency, frequency and intensity.

The model is a logistic regression trained on features as of one horizon before the cutoff. Its
labels are known by the cutoff, so later pings cannot leak into any score.
"""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count_if,
    exp,
    lit,
    log,
    log1p,
    try_divide,
    unix_millis,
    when,
)

from tarry.functions.clock import DAY_MS, floor_to
from tarry.settings import KEY_COLUMNS
from tarry.workspace import materialize


def _features_before(as_of_ms: int) -> Column:
    """Aggregate a key's daily activity before `as_of_ms` into features; null if there is none."""
    in_history = col("day_ms") < as_of_ms
    active_days = count_if(in_history)
    idle_days = (as_of_ms - F.max(when(in_history, col("last_ms")))) / DAY_MS
    pings_per_day = try_divide(F.sum(when(in_history, col("pings"))), active_days)
    return when(
        active_days > 0, array(log1p(idle_days), log(active_days), log(pings_per_day))
    )


def _seen_between(start_ms: int, end_ms: int) -> Column:
    return bool_or((col("day_ms") >= start_ms) & (col("day_ms") < end_ms))


def _fit(training_data: DataFrame) -> Column:
    """Fit `label` on `features` and return the predicted probability as a column expression."""
    count, positive_count = training_data.agg(F.count("*"), count_if("label")).first()
    if positive_count in (0, count):
        return lit((positive_count + 1) / (count + 2))
    model = LogisticRegression(regParam=0.01, tol=1e-4).fit(
        training_data.select(
            array_to_vector("features").alias("features"), col("label").cast("int")
        )
    )
    weights = model.coefficients.toArray().tolist()
    log_odds = model.intercept + sum(
        col("features")[i] * w for i, w in enumerate(weights)
    )
    return 1 / (1 + exp(-log_odds))


def score_returns(pings: DataFrame, cutoff_ms: int, horizon_days: int = 3) -> DataFrame:
    """Score each key seen before the cutoff and flag whether it `returned` within the horizon."""
    horizon_ms = horizon_days * DAY_MS
    ms_since_cutoff = unix_millis("received_at") - cutoff_ms
    key_features = materialize(
        pings.groupBy(*KEY_COLUMNS, floor_to(ms_since_cutoff, DAY_MS).alias("day_ms"))
        .agg(F.count("*").alias("pings"), F.max(ms_since_cutoff).alias("last_ms"))
        .groupBy(*KEY_COLUMNS)
        .agg(
            _features_before(-horizon_ms).alias("features_then"),
            _seen_between(-horizon_ms, 0).alias("label"),
            _features_before(0).alias("features"),
            _seen_between(0, horizon_ms).alias("returned"),
        )
        .where(col("features").isNotNull())
    )
    training_data = key_features.select(
        col("features_then").alias("features"), "label"
    ).dropna()
    return key_features.select(
        *KEY_COLUMNS, "returned", _fit(training_data).alias("score")
    )
