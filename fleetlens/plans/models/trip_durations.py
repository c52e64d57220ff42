"""Predict trip duration from the truck, origin and destination.

Distances are scaled by each truck's median pace. A linear regression then learns how straight-line
and Manhattan distance combine to approximate the distance actually driven.
"""

from dataclasses import dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.functions.geo import KM_PER_DEGREE, haversine_km
from fleetlens.functions.times import utc_date, utc_midnight
from fleetlens.operators.joins import lookup_join
from fleetlens.operators.tracks import TRUCK_KEY
from fleetlens.plans.models.training import latest_model_path, new_version
from fleetlens.plans.tracks.episodes import trip_runs
from fleetlens.session import materialize
from fleetlens.sources.datasets import load
from fleetlens.sources.namespace import Namespace

MODEL_NAME = "trip_duration"
HELD_OUT_DAYS = 2

# A duration this many times above or below the pace-based estimate indicates a bad endpoint.
_OUTLIER_FACTOR = 2
_MIN_DISTANCE_KM = 0.1


@dataclass(frozen=True)
class DurationModel:
    """A fitted regression and per-truck statistics, with fleet-wide ones under a null `truck_id`."""

    habits: DataFrame
    regression: LinearRegressionModel

    def predict(self, trips: DataFrame) -> DataFrame:
        """Add `predicted_minutes` to rows of truck_id, start_lat, start_lon, end_lat, end_lon."""
        scored = self.regression.transform(_with_features(trips, self.habits))
        # A prediction far beyond the fleet's longest trips indicates a bad GPS fix at an endpoint.
        is_outlier = F.col("prediction") > _OUTLIER_FACTOR * F.col("long_minutes")
        minutes = F.when(is_outlier, F.col("usual_minutes")).otherwise(
            F.col("prediction")
        )
        predicted = F.greatest(minutes, F.lit(0.0)).alias("predicted_minutes")
        return scored.select(*trips.columns, predicted)


def train_duration_model(
    namespace: Namespace, trips: DataFrame
) -> DurationModel | None:
    """Train and save a model on trips labelled with `actual_minutes`; return None if empty."""
    if trips.isEmpty():
        return None
    minutes = F.col("actual_minutes")
    pace = F.when(_manhattan_km() >= _MIN_DISTANCE_KM, minutes / _manhattan_km())
    truck_stats = materialize(
        trips.rollup(*TRUCK_KEY).agg(
            F.percentile_approx(pace, 0.5).alias("minutes_per_km"),
            F.percentile_approx(minutes, 0.5).alias("usual_minutes"),
            F.percentile_approx(minutes, 0.999).alias("long_minutes"),
        )
    )
    expected = F.col("minutes_per_km") * _manhattan_km()
    is_inlier = minutes.between(expected / _OUTLIER_FACTOR, expected * _OUTLIER_FACTOR)
    training_data = _with_features(trips, truck_stats).where(
        is_inlier | (_manhattan_km() < _MIN_DISTANCE_KM)
    )
    regression = LinearRegression(labelCol="actual_minutes", regParam=1e-3).fit(
        training_data
    )
    with new_version(namespace, MODEL_NAME) as model_path:
        truck_stats.write.parquet(f"{model_path}/habits")
        regression.save(f"{model_path}/regression")
    return DurationModel(truck_stats, regression)


def load_duration_model(namespace: Namespace) -> DurationModel:
    """Load the latest model version for scoring new trips."""
    model_path = latest_model_path(namespace, MODEL_NAME)
    return DurationModel(
        namespace.spark.read.parquet(f"{model_path}/habits"),
        LinearRegressionModel.load(f"{model_path}/regression"),
    )


def predict_recent_trips(namespace: Namespace, events: DataFrame) -> DataFrame:
    """Predict durations for trips in the last days of ingestion, training on earlier trips."""
    last_ingest_date = events.agg(utc_date(F.max("_ingest_ts"))).first()[0]
    cutoff = utc_midnight(F.date_sub(F.lit(last_ingest_date), HELD_OUT_DAYS))
    trips = materialize(
        trip_runs(events).withColumnRenamed("minutes", "actual_minutes")
    )
    model = train_duration_model(namespace, trips.where(F.col("end_ts") < cutoff))

    recent_trips = trips.where(F.col("start_ts") >= cutoff)
    unscored = recent_trips.withColumn("predicted_minutes", F.lit(None).cast("double"))
    return (model.predict(recent_trips) if model else unscored).select(
        F.col("first.event_id").alias("first_event_id"),
        "truck_id",
        "start_ts",
        "actual_minutes",
        "predicted_minutes",
    )


def _with_features(trips: DataFrame, truck_stats: DataFrame) -> DataFrame:
    """Add truck statistics and regression features, using fleet-wide values for unseen trucks."""
    fleet_stats = truck_stats.where(F.col("truck_id").isNull()).first()
    enriched = lookup_join(trips, truck_stats, TRUCK_KEY).fillna(
        {
            "minutes_per_km": fleet_stats["minutes_per_km"] or 0.0,
            "usual_minutes": fleet_stats["usual_minutes"],
        }
    )
    straight_km = haversine_km("start_lat", "start_lon", "end_lat", "end_lon")
    features = F.array(
        *(F.col("minutes_per_km") * km for km in (straight_km, _manhattan_km()))
    )
    return enriched.withColumns(
        {
            "long_minutes": F.lit(fleet_stats["long_minutes"]),
            "features": array_to_vector(features),
        }
    )


def _manhattan_km() -> Column:
    """Return the Manhattan distance between a trip's origin and destination."""
    mid_lat = (F.col("start_lat") + F.col("end_lat")) / 2
    north_south_km = KM_PER_DEGREE * F.abs(F.col("end_lat") - F.col("start_lat"))
    return north_south_km + haversine_km(mid_lat, "start_lon", mid_lat, "end_lon")


def trip_duration_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the model on a dataset's earlier trips and predict durations for its last days."""
    return predict_recent_trips(
        Namespace.temporary(spark), load(spark, data_dir, "silver_history")
    )
