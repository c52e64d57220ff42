"""Report to dispatchers when a truck enters or exits its home depot's geofence."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.jobs.register import seed_register
from fleetlens.operators.joins import lookup_join
from fleetlens.operators.tracks import TRUCK_KEY, track_events
from fleetlens.plans.places.depots import is_in_yard, yards_of
from fleetlens.session import materialize
from fleetlens.sources.datasets import load
from fleetlens.sources.namespace import Namespace
from fleetlens.sources.replay import replay_silver
from fleetlens.streaming.track_days import refresh_track_days

JOB = "home_crossings"


def detect_home_crossings(
    steps: DataFrame, trucks: DataFrame, depots: DataFrame
) -> DataFrame:
    """Return events where a truck crossed its home depot's geofence since its previous position."""
    home_depots = trucks.select("truck_id", F.col("home_depot").alias("depot"))
    home_yards = materialize(
        lookup_join(home_depots, yards_of(depots), ["depot"], "inner")
    )
    is_inside = is_in_yard("lat", "lon")
    return (
        lookup_join(steps, home_yards, TRUCK_KEY, "inner")
        .where(is_inside != is_in_yard("previous_lat", "previous_lon"))
        .select(
            "event_id",
            "truck_id",
            "event_ts",
            F.col("depot").alias("home_depot"),
            F.when(is_inside, "enter").otherwise("exit").alias("direction"),
            "event_date",
        )
    )


def track_home_crossings(namespace: Namespace) -> None:
    """Update the `home_crossings` table. Late events may add or retract crossings."""

    def compute_crossings(steps: DataFrame) -> DataFrame:
        return detect_home_crossings(
            steps, namespace.register.read(), namespace.depots.read()
        )

    refresh_track_days(
        namespace, JOB, namespace.table(JOB), compute_crossings, usable=track_events
    )


def stream_home_crossings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay a dataset's history through the job and return the crossings."""
    namespace = Namespace.temporary(spark)
    seed_register(namespace, load(spark, data_dir, "truck_details"))
    namespace.depots.replace(load(spark, data_dir, "depots"))
    for _ in replay_silver(namespace, load(spark, data_dir, "silver_history")):
        track_home_crossings(namespace)
    return namespace.table(JOB).read().drop("event_date")
