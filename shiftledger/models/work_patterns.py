"""Cluster employees by work pattern."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, avg, broadcast, col, get, lit, sqrt, stddev_pop

from shiftledger.concurrency import run_concurrently
from shiftledger.functions.clock import MINUTES_PER_DAY
from shiftledger.functions.values import or_zero
from shiftledger.sources.dataset import Dataset
from shiftledger.sources.workspace import materialize

_MEAN_FEATURES = {
    "mean_working": "working_minutes",
    "mean_absence": "absence_minutes",
    "mean_overtime": "over_time_minutes",
    "mean_midnight": "midnight_working_minutes",
}

# K-means can converge to a poor local optimum or leave a cluster empty, so try several seeds.
_SEEDS = (1, 2, 3)


def work_pattern_clusters(
    spark: SparkSession, data_dir: str, patterns: int = 5
) -> DataFrame:
    """Cluster employees into work patterns, such as short days, nights or heavy overtime.

    Runs K-means on each employee's four standardised daily means. ``distance`` is the Euclidean
    distance to the cluster centroid; the lower it is, the more typical the employee.
    """
    means = materialize(
        Dataset(spark, data_dir)
        .attendances.filter(col("working_minutes").between(1, MINUTES_PER_DAY))
        .groupBy("employee_id")
        .agg(
            *(
                avg(or_zero(column)).alias(name)
                for name, column in _MEAN_FEATURES.items()
            )
        )
    )
    clustered = _with_cluster_no(_with_scaled_features(means), patterns)
    centroid = array(*(avg(get("point", axis)) for axis in range(len(_MEAN_FEATURES))))
    centroids = broadcast(clustered.groupBy("cluster_no").agg(centroid.alias("centre")))
    squared_diffs = (
        (get("point", axis) - get("centre", axis)) ** 2
        for axis in range(len(_MEAN_FEATURES))
    )
    return clustered.join(centroids, "cluster_no").select(
        *means.columns, "cluster_no", sqrt(sum(squared_diffs)).alias("distance")
    )


def _with_scaled_features(means: DataFrame) -> DataFrame:
    """Add ``point``, an array of the features' z-scores. Constant features are set to 0."""
    stats = means.agg(
        *(array(avg(name), stddev_pop(name)) for name in _MEAN_FEATURES)
    ).first()
    scaled = (
        (col(name) - mean) / stddev if stddev else lit(0.0)
        for name, (mean, stddev) in zip(_MEAN_FEATURES, stats)
    )
    return means.withColumn("point", array(*scaled))


def _with_cluster_no(points: DataFrame, patterns: int) -> DataFrame:
    cluster_count = points.select("point").distinct().limit(patterns).count()
    if cluster_count < 2:
        return points.withColumn("cluster_no", lit(0))
    vectors = points.withColumn("features", array_to_vector(col("point")))
    estimators = [
        KMeans(
            k=cluster_count,
            seed=seed,
            initSteps=patterns,
            maxIter=100,
            predictionCol="cluster_no",
        )
        for seed in _SEEDS
    ]
    models = run_concurrently(
        points.sparkSession, (partial(kmeans.fit, vectors) for kmeans in estimators)
    )
    return min(models, key=lambda model: model.summary.trainingCost).transform(vectors)
