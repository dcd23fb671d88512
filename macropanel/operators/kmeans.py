"""Outlier-robust K-means clustering on standardised feature columns.

A single run of Lloyd's algorithm often converges to a poor local optimum on heavy-tailed data, so
multiple initialisations are tried and the lowest-cost model is kept. Each is fitted on all rows.
"""

import math
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, avg, col, count, lit, stddev_pop

NUM_STARTS = 16
MAX_ITERATIONS = 500
# A run converges once no centroid moves more than this fraction of the RMS row-centroid distance.
_TOLERANCE = 0.001
_MAX_CONCURRENT_STARTS = 8
# k-means|| picks similar centroids across seeds, so also vary the initialisation settings.
_INIT_CONFIGS = (
    {"initSteps": 2},
    {"initMode": "random"},
    {"initSteps": 1},
    {"initSteps": 3},
)


def with_cluster(
    df: DataFrame,
    feature_cols: Sequence[str],
    k: int,
    starts: int = NUM_STARTS,
    max_passes: int = MAX_ITERATIONS,
) -> DataFrame:
    """Add a `cluster` column (0 to `k` - 1). `df` is read repeatedly and should be materialised.

    Raises `RuntimeError` if the lowest-cost model has not converged within `max_passes` iterations.
    """
    n_rows, means, stddevs = df.agg(
        count("*"),
        array(*map(avg, feature_cols)),
        array(*map(stddev_pop, feature_cols)),
    ).first()
    if not any(stddevs):
        return df.withColumn("cluster", lit(0))
    scaled_cols = (
        (col(name) - mean) / (stddev or 1.0)
        for name, mean, stddev in zip(feature_cols, means, stddevs)
    )
    features_df = df.withColumn("_point", array_to_vector(array(*scaled_cols)))

    def fit(seed: int, passes: int, tolerance: float) -> KMeansModel:
        init_config = _INIT_CONFIGS[seed % len(_INIT_CONFIGS)]
        kmeans = KMeans(k=k, seed=seed, maxIter=passes, tol=tolerance, **init_config)
        return (
            kmeans.setFeaturesCol("_point").setPredictionCol("cluster").fit(features_df)
        )

    # Outliers can inflate the standard deviations, so estimate the RMS distance with a short fit.
    rms_dist = (
        math.sqrt(fit(0, passes=3, tolerance=0).summary.trainingCost / n_rows) + 1e-9
    )
    with ThreadPoolExecutor(_MAX_CONCURRENT_STARTS) as pool:
        models = pool.map(
            lambda seed: fit(seed, max_passes, _TOLERANCE * rms_dist), range(starts)
        )
        best_model = min(models, key=lambda model: model.summary.trainingCost)
    if best_model.summary.numIter >= max_passes:
        raise RuntimeError(f"K-means has not converged after {max_passes} passes")
    return best_model.transform(features_df).drop("_point")
