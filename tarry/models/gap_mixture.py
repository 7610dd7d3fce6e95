"""Two-component Gaussian mixture model of log gaps within and between visits.

Spark aggregates all gaps into a fine-grained histogram in one pass. Expectation-maximisation (EM)
then runs on that histogram, which has under 19,000 bins for any 64-bit gaps, to avoid rescans.
"""

import logging

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count, floor, log

from tarry.functions.clock import SECOND_MS
from tarry.operators import dwell

logger = logging.getLogger(__name__)

MIN_DISTINCT_GAPS = 100
_BIN_WIDTH = 0.002
_MIN_SD = 0.01
_INITIAL_SPLITS = (0.1, 0.3, 0.5, 0.7, 0.9, 0.99)
_MAX_ITERATIONS = 5_000
_RESULT_SCHEMA = pa.schema(
    {
        "component": pa.string(),
        "weight": pa.float64(),
        "mean_log": pa.float64(),
        "sd_log": pa.float64(),
        "gap_count": pa.int64(),
    }
)


def _run_em(
    x: np.ndarray, bin_weights: np.ndarray, is_long: np.ndarray
) -> tuple[float, np.ndarray]:
    """Run EM from an initial bin split; return the log-likelihood and (weight, mean, sd) rows."""
    responsibilities = np.array([~is_long, is_long], dtype=float)
    params = np.zeros((2, 3))
    for _ in range(_MAX_ITERATIONS):
        mass = responsibilities * bin_weights + 1e-300
        weight = mass.sum(axis=1, keepdims=True)
        mean = (mass * x).sum(axis=1, keepdims=True) / weight
        variance = (mass * (x - mean) ** 2).sum(axis=1, keepdims=True) / weight
        sd = np.maximum(np.sqrt(variance), _MIN_SD)
        log_density = np.log(weight / sd) - ((x - mean) / sd) ** 2 / 2
        log_total = np.logaddexp(*log_density)
        responsibilities = np.exp(log_density - log_total)
        params, prev_params = np.hstack([weight, mean, sd]), params
        if np.abs(params - prev_params).max() < 1e-7:
            break
    else:
        logger.warning(
            "one start of the gap mixture had not settled after %d steps",
            _MAX_ITERATIONS,
        )
    return float(log_total @ bin_weights), params


def _find_best_fit(x: np.ndarray, counts: np.ndarray) -> list[list[float]]:
    """Run EM from several splits of ascending bins; return the likeliest fit, lower mean first."""
    bin_weights = counts / counts.sum()
    splits = np.unique(
        np.cumsum(bin_weights).searchsorted(_INITIAL_SPLITS).clip(0, max(len(x) - 2, 0))
    )
    _, params = max(
        (_run_em(x, bin_weights, x > x[i]) for i in splits),
        key=lambda result: result[0],
    )
    return sorted(params.tolist(), key=lambda component: component[1])


def fit_gap_mixture(pings: DataFrame) -> DataFrame:
    """Fit the `short` and `long` components to the log of all gaps of at least one second.

    Returns an empty DataFrame if there are fewer than `MIN_DISTINCT_GAPS` distinct gaps.
    """
    gaps = dwell.gaps(pings).where(col("gap_ms") >= SECOND_MS).select("gap_ms")
    log_seconds = log(col("gap_ms") / SECOND_MS)
    bins = (
        gaps.groupBy(floor(log_seconds / _BIN_WIDTH).alias("bin"))
        .agg(avg(log_seconds).alias("x"), count("*").alias("count"))
        .toArrow()
        .sort_by("bin")
    )
    rows = []
    if (
        bins.num_rows >= MIN_DISTINCT_GAPS
        or len(gaps.distinct().take(MIN_DISTINCT_GAPS)) == MIN_DISTINCT_GAPS
    ):
        counts = bins["count"].to_numpy()
        components = zip(
            ("short", "long"), _find_best_fit(bins["x"].to_numpy(), counts), strict=True
        )
        rows = [(name, *component, int(counts.sum())) for name, component in components]
    records = [dict(zip(_RESULT_SCHEMA.names, row, strict=True)) for row in rows]
    return pings.sparkSession.createDataFrame(
        pa.Table.from_pylist(records, _RESULT_SCHEMA)
    )
