"""Cluster zones by their hourly demand profile."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    expr,
    hour,
    lit,
    map_from_entries,
    struct,
)

from farehouse.session import checkpoint_dataframe, run_in_parallel

_MAX_ITERATIONS = 100


def build_demand_profiles(trips: DataFrame, min_trips: int) -> DataFrame:
    """Build a ``profile`` of 24 hourly pickup shares for each zone with at least ``min_trips``."""
    trips_by_hour = map_from_entries(collect_list(struct("hour", "trips")))
    shares = expr(
        "transform(sequence(0, 23), hour -> coalesce(by_hour[hour], 0) / trips)"
    )
    return (
        trips.filter(
            col("pickup_zone").isNotNull() & col("pickup_datetime").isNotNull()
        )
        .groupBy("pickup_zone", hour("pickup_datetime").alias("hour"))
        .agg(count("*").alias("trips"))
        .groupBy("pickup_zone")
        .agg(F.sum("trips").alias("trips"), trips_by_hour.alias("by_hour"))
        .filter(col("trips") >= min_trips)
        .select("pickup_zone", "trips", array_to_vector(shares).alias("profile"))
    )


def cluster_zones(
    trips: DataFrame, num_clusters: int = 4, min_trips: int = 30, num_runs: int = 8
) -> DataFrame:
    """Assign each zone a k-means ``cluster``, weighting zones equally regardless of trip volume.

    K-means can converge to a poor local optimum, so it runs to convergence from several seeds and
    the model with the lowest training cost is used.
    """
    profiles_df = checkpoint_dataframe(build_demand_profiles(trips, min_trips))
    if profiles_df.isEmpty():
        return profiles_df.select("pickup_zone", "trips", lit(0).alias("cluster"))

    def fit_kmeans(seed: int) -> KMeansModel:
        kmeans = KMeans(k=num_clusters, seed=seed, maxIter=_MAX_ITERATIONS, tol=1e-9)
        return (
            kmeans.setFeaturesCol("profile")
            .setPredictionCol("cluster")
            .fit(profiles_df)
        )

    models = run_in_parallel(trips.sparkSession, fit_kmeans, range(num_runs))
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(profiles_df).drop("profile")
