"""Cluster trucks into four usage profiles by moving speed, stationary share and active days."""

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.functions.readings import (
    exact_mean,
    has_plausible_speed,
    is_moving,
    is_stationary,
)
from fleetlens.operators.tracks import TRUCK_KEY, filter_track_events
from fleetlens.plans.models.training import repartition_deterministically
from fleetlens.session import materialize
from fleetlens.sources.datasets import load

NUM_CLUSTERS = 4
FEATURES = ["moving_speed_kmh", "stopped_share", "active_days"]
# K-means converges to a local optimum, so fit with several seeds and keep the best model.
_SEEDS = (1, 2, 3)


def usage_features(events: DataFrame) -> DataFrame:
    """Compute FEATURES for each truck with at least one moving event."""
    by_truck = (
        filter_track_events(events).where(has_plausible_speed()).groupBy(*TRUCK_KEY)
    )
    return by_truck.agg(
        exact_mean(F.when(is_moving(), F.col("speed_kmh")), 12).alias(
            "moving_speed_kmh"
        ),
        F.avg(is_stationary().cast("int")).alias("stopped_share"),
        F.count_distinct("event_date").cast("int").alias("active_days"),
    ).dropna()


def usage_profiles(events: DataFrame) -> DataFrame:
    """Return each truck's features and `cluster_id`, numbered by ascending centroid speed."""
    trucks = materialize(usage_features(events))
    # K-means fails unless there are at least two distinct points.
    if len(trucks.select(*FEATURES).distinct().take(2)) < 2:
        return trucks.withColumn("cluster_id", F.lit(0))
    scaling_pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=FEATURES, outputCol="raw"),
            StandardScaler(inputCol="raw", outputCol="features", withMean=True),
        ]
    )
    scaled = scaling_pipeline.fit(trucks).transform(trucks)
    training_data = repartition_deterministically(scaled, "truck_id").persist()
    try:
        estimators = [
            KMeans(k=NUM_CLUSTERS, seed=seed, initSteps=5, maxIter=100, tol=0)
            for seed in _SEEDS
        ]
        best_model = min(
            (kmeans.fit(training_data) for kmeans in estimators),
            key=_rounded_training_cost,
        )
    finally:
        training_data.unpersist()

    centroids = [tuple(centroid) for centroid in best_model.clusterCenters()]
    speed_ranks = F.lit([sorted(centroids).index(centroid) for centroid in centroids])
    cluster_id = F.get(speed_ranks, "prediction").alias("cluster_id")
    return best_model.transform(scaled).select(*trucks.columns, cluster_id)


def _rounded_training_cost(model: KMeansModel) -> float:
    """Return the sum of squared distances, rounded to remove floating-point noise between runs."""
    return float(f"{model.summary.trainingCost:.9g}")


def truck_usage_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster a dataset's trucks by usage, for vehicle allocation and maintenance planning."""
    return usage_profiles(load(spark, data_dir, "silver_history"))
