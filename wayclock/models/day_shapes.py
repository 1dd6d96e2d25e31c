"""K-means clustering of normalized daily travel time profiles (shapes) across all routes."""

import math

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    count,
    count_distinct,
    lit,
    struct,
    transform,
    when,
    xxhash64,
)

from wayclock.functions.arrays import (
    array_mean,
    with_pushdown_barrier,
    squared_distance,
)
from wayclock.operators.keys import SERIES_DAY_KEY
from wayclock.operators.skew import broadcast_if_small
from wayclock.sources.storage import materialize

N_CLUSTERS = 6
SEED = 31

_MAX_DAYS_PER_TASK = 50_000
_MAX_ITERATIONS = 100


def cluster_days(
    days: DataFrame, n_clusters: int = N_CLUSTERS, seed: int = SEED
) -> tuple[DataFrame, DataFrame]:
    """Cluster days with a positive mean by shape, defined as the day's values divided by that mean.

    Returns the days with ``mean_h``, ``cluster_no`` and ``squared_distance``, and the clusters with
    ``n_days`` and ``mean_shape``. There are fewer than ``n_clusters`` only if there are fewer distinct shapes.
    """
    assignments = _run_kmeans(_normalize_days(days), n_clusters, seed)

    # K-means may leave clusters empty. Fill each one by reassigning the shape farthest from its centroid.
    while True:
        mean_shape = vector_to_array(Summarizer.mean(col("features")))
        clusters = materialize(
            assignments.groupBy("cluster_no").agg(
                count("*").alias("n_days"),
                mean_shape.alias("mean_shape"),
                (F.min("shape_hash") < F.max("shape_hash")).alias("is_mixed"),
            )
        )
        with_distances = assignments.join(
            broadcast_if_small(clusters, n_clusters), "cluster_no"
        ).withColumn(
            "squared_distance", squared_distance(col("shape"), col("mean_shape"))
        )
        is_mixed = dict(clusters.select("cluster_no", "is_mixed").collect())
        if len(is_mixed) == n_clusters or not any(is_mixed.values()):
            break
        farthest = (
            with_distances.filter("is_mixed")
            .agg(F.max(struct("squared_distance", "shape_hash")))
            .first()[0]
        )
        empty_cluster_no = min(set(range(n_clusters)) - set(is_mixed))
        new_cluster_no = when(
            col("shape_hash") == farthest.shape_hash, empty_cluster_no
        ).otherwise(col("cluster_no"))
        assignments = assignments.withColumn("cluster_no", new_cluster_no)

    dense_cluster_no = (
        (array_position(lit(sorted(is_mixed)), col("cluster_no")) - 1)
        .cast("int")
        .alias("cluster_no")
    )
    return (
        with_distances.select(
            *SERIES_DAY_KEY, "holiday", "mean_h", dense_cluster_no, "squared_distance"
        ),
        clusters.select(dense_cluster_no, "n_days", "mean_shape"),
    )


def _normalize_days(days: DataFrame) -> DataFrame:
    return materialize(
        days.withColumn("mean_h", with_pushdown_barrier(array_mean(col("observed_h"))))
        .filter(col("mean_h") > 0)
        .withColumn(
            "shape", transform("observed_h", lambda hours: hours / col("mean_h"))
        )
        .select(
            *SERIES_DAY_KEY,
            "holiday",
            "mean_h",
            "shape",
            xxhash64("shape").alias("shape_hash"),
        )
    )


def _run_kmeans(shapes: DataFrame, n_clusters: int, seed: int) -> DataFrame:
    """Run k-means and add ``features`` and ``cluster_no``.

    Initial centroids are sampled per partition, so the partitioning is derived only from the data for reproducibility.
    """
    n_days, n_distinct = shapes.agg(count("*"), count_distinct("shape_hash")).collect()[
        0
    ]
    n_partitions = max(math.isqrt(n_days) // 16, n_days // _MAX_DAYS_PER_TASK) + 1
    partitioned = shapes.repartition(
        n_partitions, *SERIES_DAY_KEY
    ).sortWithinPartitions(*SERIES_DAY_KEY)
    points = materialize(partitioned).withColumn("features", array_to_vector("shape"))
    if n_distinct < 2:
        return points.withColumn("cluster_no", lit(0))
    # Spark's k-means fails unless initialization finds k distinct points, so run one init step per centroid.
    k = min(n_clusters, n_distinct)
    k_means = KMeans(
        k=k,
        initSteps=k,
        seed=seed,
        maxIter=_MAX_ITERATIONS,
        tol=1e-3,
        predictionCol="cluster_no",
    )
    return k_means.fit(points).transform(points)
