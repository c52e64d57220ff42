"""Update each truck's cumulative distance from its last position, without rescanning history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.functions.geo import haversine_km
from fleetlens.operators.ordered import with_running_aggregates
from fleetlens.operators.tracks import TRUCK_KEY, track_events
from fleetlens.sources import datasets
from fleetlens.sources.namespace import Namespace
from fleetlens.sources.replay import replay_silver
from fleetlens.sources.tables import Load
from fleetlens.streaming.runner import consume_silver

JOB = "odometers"
ODOMETER_SCHEMA = (
    "truck_id string, odometer_km double, accepted_events bigint, ignored_events bigint, "
    "last_event_ts timestamp, lat double, lon double"
)


def advance_odometers(odometers: DataFrame, events: DataFrame) -> DataFrame:
    """Return updated odometers. `events` must have arrived after all previously counted events.

    Events are processed in arrival order and accepted only if their timestamp is later than all
    previous ones for the truck. Late events and duplicate timestamps are ignored.
    """
    order_cols = ["_ingest_ts", "event_ts", "event_id"]
    # The stored odometer row has a null `_ingest_ts`, so it sorts before the truck's new events.
    combined = odometers.withColumnRenamed("last_event_ts", "event_ts").unionByName(
        track_events(events).select("truck_id", *order_cols, "lat", "lon"),
        allowMissingColumns=True,
    )
    # The last accepted row has the latest timestamp, with ties broken by earliest arrival.
    recency_key = F.struct(
        (-F.unix_micros("event_ts")).alias("age"), *order_cols, "lat", "lon"
    )
    steps = with_running_aggregates(
        combined, TRUCK_KEY, order_cols, before={"last": (F.min, recency_key)}
    )

    is_new = F.col("_ingest_ts").isNotNull()
    is_accepted = F.coalesce(F.col("event_ts") > F.col("last.event_ts"), F.lit(True))
    hop_km = F.when(is_accepted, haversine_km("last.lat", "last.lon", "lat", "lon"))
    accepted_ts = F.when(is_accepted, F.col("event_ts"))
    return steps.groupBy(*TRUCK_KEY).agg(
        F.sum(F.coalesce("odometer_km", hop_km, F.lit(0.0))).alias("odometer_km"),
        *(
            F.sum(F.when(is_new, flag.cast("bigint")).otherwise(F.col(name))).alias(
                name
            )
            for name, flag in (
                ("accepted_events", is_accepted),
                ("ignored_events", ~is_accepted),
            )
        ),
        F.max("event_ts").alias("last_event_ts"),
        F.max_by("lat", accepted_ts).alias("lat"),
        F.max_by("lon", accepted_ts).alias("lon"),
    )


def track_odometers(namespace: Namespace) -> None:
    """Update the `odometers` table (one row per truck) with new Silver events."""
    target = namespace.table(JOB)

    def process_batch(batch_df: DataFrame, load: Load) -> None:
        odometers = target.read_or_empty(ODOMETER_SCHEMA)
        target.replace(advance_odometers(odometers, batch_df), load=load)

    consume_silver(namespace, JOB, process_batch)


def stream_odometer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay a dataset's history through the job and return the odometers."""
    namespace = Namespace.temporary(spark)
    for _ in replay_silver(namespace, datasets.load(spark, data_dir, "silver_history")):
        track_odometers(namespace)
    return namespace.table(JOB).read().drop("lat", "lon")
