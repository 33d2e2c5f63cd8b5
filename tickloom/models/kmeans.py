"""K-means on standardized columns, with results that do not depend on how the input is partitioned."""

import math
from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.execution import cached, materialize

_ROWS_PER_TASK = 100_000
# A standard deviation below this is floating-point summation error, not real variation between rows.
_MIN_STDDEV = 1e-12


def fit_kmeans(
    points: DataFrame,
    key: Sequence[str],
    features: Sequence[str],
    k: int,
    starts: int = 1,
    tolerance: float = 1e-9,
) -> tuple[DataFrame, list[tuple[float, ...]]]:
    """Return the points with a ``cluster_id``, and the standardized centroids. ``key`` must identify each point.

    Cluster ids follow the sort order of the centroids. The lowest-cost fit of ``starts`` random initializations is
    kept. Each fit converges when no centroid moves by more than ``tolerance``.
    """
    points = materialize(points)
    count, *moments = points.agg(
        F.count("*"), *(F.struct(F.avg(f), F.stddev_pop(f)) for f in features)
    ).first()
    if count == 0:
        return points.withColumn("cluster_id", F.lit(0)), []
    scaled = [
        (F.col(name) - mean) / stddev if stddev > _MIN_STDDEV else F.lit(0.0)
        for name, (mean, stddev) in zip(features, moments)
    ]
    vectors = points.withColumn("features", array_to_vector(F.array(*scaled)))
    # Initialization samples rows by position, so make the partitioning and row order deterministic first.
    partitioned = vectors.repartition(
        math.ceil(count / _ROWS_PER_TASK), *key
    ).sortWithinPartitions(*key)
    # The block solver, which Spark may select automatically, fails on fewer than k distinct points.
    kmeans = KMeans(k=k, initSteps=4, tol=tolerance, maxIter=300, solver="row")
    with cached(partitioned.select("features")) as train_df:
        models = [kmeans.fit(train_df, {kmeans.seed: seed}) for seed in range(starts)]
    best_model = min(
        models, key=lambda model: round(model.summary.trainingCost / count, 9)
    )
    centroids = [
        tuple(map(float, centroid)) for centroid in best_model.clusterCenters()
    ]
    sorted_centroids = sorted(centroids)
    cluster_id = F.get(
        F.lit([sorted_centroids.index(centroid) for centroid in centroids]),
        "prediction",
    )
    return (
        best_model.transform(vectors).select(
            *points.columns, cluster_id.alias("cluster_id")
        ),
        sorted_centroids,
    )
