"""Hourly health metrics for the raw feed: event volume, invalid records and ingestion delay."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.functions.readings import (
    INVALID_LATITUDE,
    INVALID_LONGITUDE,
    rejection_reason,
)
from fleetlens.functions.times import seconds_between, utc_date
from fleetlens.jobs.silver import with_parsed_time
from fleetlens.sources import datasets
from fleetlens.sources.namespace import Namespace
from fleetlens.sources.replay import replay_bronze
from fleetlens.sources.tables import Load
from fleetlens.streaming.runner import process_available_batches
from fleetlens.streaming.upsert import upsert_rows

JOB = "feed_hours"


def aggregate_hourly_feed(raw_events: DataFrame) -> DataFrame:
    """Aggregate counts and delays per ingestion hour. Accepts batch or streaming input."""
    delay = seconds_between("event_ts", "_ingest_ts")
    metrics = (
        with_parsed_time(raw_events)
        .groupBy(F.window("_ingest_ts", "1 hour"))
        .agg(
            F.count("*").alias("events"),
            F.count_if(rejection_reason() == INVALID_LATITUDE).alias("bad_latitude"),
            F.count_if(rejection_reason() == INVALID_LONGITUDE).alias("bad_longitude"),
            F.count_if(F.col("event_ts").isNull()).alias("bad_time"),
            F.avg(delay).alias("avg_delay_seconds"),
            F.max(delay).alias("max_delay_seconds"),
        )
    )
    return metrics.select(
        F.col("window.start").alias("hour_start"), *metrics.columns[1:]
    )


def monitor_feed(namespace: Namespace) -> None:
    """Update the `feed_hours` table, including the current partial hour.

    The Bronze load assigns `_ingest_ts`, so no row is late by ingestion time. The watermark
    therefore drops nothing; it only lets Spark evict state for closed windows.
    """
    metrics = aggregate_hourly_feed(
        namespace.bronze.stream().withWatermark("_ingest_ts", "1 day")
    )

    def upsert_batch(batch_df: DataFrame, load: Load) -> None:
        updates = batch_df.withColumn("hour_date", utc_date("hour_start"))
        upsert_rows(namespace.table(JOB), updates, ["hour_start"], "hour_date", load)

    process_available_batches(namespace, JOB, metrics, upsert_batch, mode="update")


def stream_feed_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay a dataset's raw events through the job and return the hourly metrics."""
    namespace = Namespace.temporary(spark)
    for _ in replay_bronze(namespace, datasets.load(spark, data_dir, "bronze_events")):
        monitor_feed(namespace)
    return namespace.table(JOB).read().drop("hour_date")
