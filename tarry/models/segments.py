"""Visitor segmentation using k-means on visit count, dwell and number of pages visited."""

import logging

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_min, col, count, lit, log1p, struct

from tarry.functions.clock import MINUTE_MS
from tarry.operators.visits import compute_dwell_per_key
from tarry.settings import GAP_MS
from tarry.workspace import materialize

logger = logging.getLogger(__name__)

_MAX_ITERATIONS = 100


def segment_visitors(
    pings: DataFrame, num_segments: int = 4, gap_ms: int = GAP_MS, seed: int = 0
) -> DataFrame:
    """Assign each visitor a `segment`, numbered from 0 in ascending order of centroid dwell."""
    visitors = materialize(
        compute_dwell_per_key(pings, gap_ms=gap_ms)
        .groupBy("mac")
        .agg(
            F.sum("visits").alias("visits"),
            F.sum("stay_ms").alias("stay_ms"),
            count("*").alias("page_count"),
        )
    )
    if visitors.isEmpty():
        return visitors.withColumn("segment", lit(0))
    feature_cols = [
        log1p("visits"),
        log1p(col("stay_ms") / MINUTE_MS),
        log1p("page_count"),
    ]
    features = visitors.select(array_to_vector(array(*feature_cols)).alias("features"))
    model = KMeans(k=num_segments, seed=seed, maxIter=_MAX_ITERATIONS, tol=5e-3).fit(
        features
    )
    if model.summary.numIter == _MAX_ITERATIONS:
        logger.warning(
            "the visitor segments had not settled after %d steps", _MAX_ITERATIONS
        )
    centroids = sorted(
        (centroid.tolist() for centroid in model.clusterCenters()), key=lambda c: c[1]
    )
    distances = [
        struct(
            sum(
                (x - c) ** 2 for x, c in zip(feature_cols, centroid, strict=True)
            ).alias("distance"),
            lit(segment_id).alias("segment"),
        )
        for segment_id, centroid in enumerate(centroids)
    ]
    return visitors.withColumn("segment", array_min(array(*distances))["segment"])
