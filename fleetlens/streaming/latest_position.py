"""Track each truck's last known position directly from the raw stream."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.functions.readings import has_valid_position
from fleetlens.jobs.register import seed_register, read_truck_attributes
from fleetlens.jobs.silver import with_parsed_time
from fleetlens.operators.tracks import TRUCK_KEY, filter_track_events
from fleetlens.sources import datasets
from fleetlens.sources.namespace import Namespace
from fleetlens.sources.replay import replay_bronze
from fleetlens.sources.tables import Load
from fleetlens.streaming.runner import process_available_batches

JOB = "latest_positions"
RECENCY_ORDER = ["event_ts", "event_id", "lat", "lon", "speed_kmh"]


def get_latest_per_truck(events: DataFrame) -> DataFrame:
    """Return each truck's latest event by RECENCY_ORDER. Accepts batch or streaming input."""
    latest = events.groupBy(*TRUCK_KEY).agg(
        F.max(F.struct(*RECENCY_ORDER)).alias("latest")
    )
    return latest.select("truck_id", "latest.*").select(
        "truck_id", "event_id", "event_ts", "lat", "lon", "speed_kmh"
    )


def track_latest_positions(namespace: Namespace) -> None:
    """Update the `latest_positions` table. Late or duplicate events never overwrite newer ones."""
    target = namespace.table(JOB)
    valid_events = filter_track_events(
        with_parsed_time(namespace.bronze.stream().where(has_valid_position()))
    )

    def upsert_batch(batch_df: DataFrame, load: Load) -> None:
        existing = target.read_or_empty(batch_df.schema).select(*batch_df.columns)
        trucks = read_truck_attributes(namespace).select("truck_id", "driver", "region")
        target.replace(
            get_latest_per_truck(existing.union(batch_df)).join(
                trucks, TRUCK_KEY, "left"
            )
        )

    process_available_batches(
        namespace, JOB, get_latest_per_truck(valid_events), upsert_batch, mode="update"
    )


def stream_latest_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay a dataset's raw events through the job and return the positions."""
    namespace = Namespace.temporary(spark)
    seed_register(namespace, datasets.load(spark, data_dir, "truck_details"))
    for _ in replay_bronze(namespace, datasets.load(spark, data_dir, "bronze_events")):
        track_latest_positions(namespace)
    return namespace.table(JOB).read()
