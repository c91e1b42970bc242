"""Extract and cluster shapes: the z-score standardised recent history of each series."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from series_lake.execution import materialize, run_concurrently
from series_lake.functions.numbers import has_variation


def extract_recent_shapes(
    points: DataFrame, first_year: int = 2019, last_year: int = 2024
) -> DataFrame:
    """Return ``series_id, shape`` with the z-scores of each complete, non-constant series in the year range."""
    return (
        points.filter(F.col("year").between(first_year, last_year))
        .groupBy("series_id")
        .agg(
            F.sort_array(F.collect_list(F.struct("tick", "value")))["value"].alias(
                "values"
            ),
            F.avg("value").alias("mean"),
            F.when(has_variation("value"), F.stddev_pop("value")).alias("spread"),
        )
        .filter(F.size("values") == 4 * (last_year - first_year + 1))
        .filter(F.col("spread") > 0)
        .select(
            "series_id",
            F.transform(
                "values", lambda x: (x - F.col("mean")) / F.col("spread")
            ).alias("shape"),
        )
    )


def cluster_shapes(shapes: DataFrame, k: int = 6, n_starts: int = 3) -> DataFrame:
    """Return each shape's k-means ``cluster`` and its ``distance`` from the cluster centroid.

    A single initialisation can waste a centroid on a few spiky series, so several run concurrently
    and the lowest-cost model is kept. With fewer than ``k`` distinct shapes, each gets its own cluster.
    """
    shapes = materialize(shapes)
    distinct_shapes = shapes.select("shape").distinct().take(k)
    if len(distinct_shapes) < 2:
        return shapes.select(
            "series_id", F.lit(0).alias("cluster"), F.lit(0.0).alias("distance")
        )
    clustered_df = _fit_best_kmeans(shapes, len(distinct_shapes), n_starts)

    mean_shape = F.array(
        *(
            F.avg(F.get("shape", index))
            for index in range(len(distinct_shapes[0].shape))
        )
    )
    centroids_df = clustered_df.groupBy("cluster").agg(mean_shape.alias("centre"))
    squared_diffs = F.zip_with(
        "shape", "centre", lambda x, centroid: (x - centroid) * (x - centroid)
    )
    distance = F.sqrt(F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x))
    # Safe to broadcast: there are at most k centroids.
    return clustered_df.join(F.broadcast(centroids_df), "cluster").select(
        "series_id", "cluster", distance.alias("distance")
    )


def _fit_best_kmeans(shapes: DataFrame, k: int, n_starts: int) -> DataFrame:
    features_df = shapes.withColumn("features", array_to_vector(F.col("shape")))
    # Training fails if initialisation finds fewer than k centroids. With many duplicates of one
    # shape, an initialisation step may find only one.
    params = {"k": k, "initSteps": k - 1, "tol": 1e-2, "predictionCol": "cluster"}
    fit_tasks = (
        partial(KMeans(seed=seed, **params).fit, features_df)
        for seed in range(n_starts)
    )
    models = run_concurrently(shapes.sparkSession, *fit_tasks)
    return min(models, key=lambda model: model.summary.trainingCost).transform(
        features_df
    )
