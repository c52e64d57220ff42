"""Per-region traffic metrics over 1-hour windows sliding every 15 minutes, for a live dashboard."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.functions.readings import is_moving
from fleetlens.functions.times import bucket_start, utc_date
from fleetlens.jobs.register import seed_register, read_truck_attributes
from fleetlens.session import materialize
from fleetlens.sources import datasets
from fleetlens.sources.namespace import Namespace
from fleetlens.sources.replay import replay_silver
from fleetlens.sources.tables import Load, distinct_dates, date_partition_filter
from fleetlens.streaming.runner import consume_silver

JOB = "region_windows"
WINDOW_SECONDS = 60 * 60
SLIDE_SECONDS = 15 * 60


def aggregate_traffic_windows(
    events: DataFrame, truck_attributes: DataFrame
) -> DataFrame:
    """Aggregate traffic metrics by region and sliding window.

    Events are pre-aggregated by truck and slide interval, so neither the join nor the expansion
    into overlapping windows runs on individual events.
    """
    moving_speed = F.when(is_moving(), F.col("speed_kmh"))
    slide_aggregates = (
        events.where(F.col("event_ts").isNotNull())
        .groupBy("truck_id", bucket_start("event_ts", SLIDE_SECONDS).alias("slide"))
        .agg(
            F.count("*").alias("events"),
            F.count(moving_speed).alias("moving_events"),
            F.avg(moving_speed).alias("avg_speed_kmh"),
            F.max(moving_speed).alias("max_speed_kmh"),
        )
    )
    window = F.window("slide", f"{WINDOW_SECONDS} seconds", f"{SLIDE_SECONDS} seconds")
    return _merge_partial_aggregates(
        slide_aggregates.join(
            truck_attributes.select("truck_id", "region"), "truck_id", "left"
        )
        .withColumn("window", window)
        .withColumns(
            {"window_start": F.col("window.start"), "window_end": F.col("window.end")}
        )
    )


def track_region_windows(namespace: Namespace) -> None:
    """Merge new Silver events into the `region_windows` table.

    State lives in the target table, so no watermark is needed and late events are never dropped.
    """
    windows_table = namespace.table(JOB)

    def process_batch(batch: DataFrame, load: Load) -> None:
        updates = materialize(
            aggregate_traffic_windows(batch, read_truck_attributes(namespace))
        )
        dates = distinct_dates(updates, "window_date")
        existing = windows_table.read_or_empty(updates.schema).where(
            date_partition_filter("window_date", dates)
        )
        totals = _merge_partial_aggregates(existing.unionByName(updates))
        windows_table.replace_partitions(totals, "window_date", load=load)

    consume_silver(namespace, JOB, process_batch)


def _merge_partial_aggregates(partial_aggregates: DataFrame) -> DataFrame:
    speed_sum = F.sum(F.col("avg_speed_kmh") * F.col("moving_events"))
    totals = partial_aggregates.groupBy("region", "window_start", "window_end").agg(
        F.sum("events").alias("events"),
        F.sum("moving_events").alias("moving_events"),
        F.try_divide(speed_sum, F.sum("moving_events")).alias("avg_speed_kmh"),
        F.max("max_speed_kmh").alias("max_speed_kmh"),
    )
    return totals.withColumn("window_date", utc_date("window_start"))


def stream_region_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay a dataset's history through the job and return the windows."""
    namespace = Namespace.temporary(spark)
    seed_register(namespace, datasets.load(spark, data_dir, "truck_details"))
    for _ in replay_silver(namespace, datasets.load(spark, data_dir, "silver_history")):
        track_region_windows(namespace)
    return namespace.table(JOB).read().drop("window_date")
