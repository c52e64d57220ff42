"""Issues that pass validation and reach Silver: resent, late, mislocated or unregistered events."""

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.functions.readings import is_moving
from fleetlens.functions.times import seconds_between, utc_date
from fleetlens.operators.dedup import COPY_COUNT_COL, deduplicate
from fleetlens.operators.joins import lookup_join
from fleetlens.operators.medians import median_by_key
from fleetlens.operators.ordered import with_running_aggregates
from fleetlens.operators.tracks import (
    TRUCK_KEY,
    is_possible_hop,
    filter_track_events,
    track_events,
    with_hops,
)
from fleetlens.session import materialize
from fleetlens.sources.datasets import load, load_all

READING_COLUMNS = ["truck_id", "event_ts", "lat", "lon", "speed_kmh"]
FROZEN_SECONDS = 30


def resent_events(events: DataFrame) -> DataFrame:
    """Return events that duplicate an earlier reading under a new id, with the original id."""
    arrival_order = ["_ingest_ts", "event_id"]
    readings = track_events(events).select(*READING_COLUMNS, *arrival_order)
    originals = materialize(
        deduplicate(readings, READING_COLUMNS, arrival_order)
        .where(F.col(COPY_COUNT_COL) > 1)
        .withColumnsRenamed(
            {"event_id": "original_event_id", "_ingest_ts": "original_ingest_ts"}
        )
    )
    duplicates = lookup_join(
        readings, originals, READING_COLUMNS, "inner", null_safe=True
    )
    return duplicates.where(F.col("event_id") != F.col("original_event_id")).select(
        "event_id",
        "truck_id",
        "event_ts",
        "original_event_id",
        seconds_between("original_ingest_ts", "_ingest_ts").alias("delay_seconds"),
    )


def lateness_per_truck(events: DataFrame) -> DataFrame:
    """Compute ingestion delay statistics and out-of-order event counts per truck."""
    delays = filter_track_events(events).withColumn(
        "delay", seconds_between("event_ts", "_ingest_ts")
    )
    # Rows within a load are ordered by event time, so a later `latest_ts` is from an earlier load.
    with_latest_ts = with_running_aggregates(
        delays,
        TRUCK_KEY,
        ["_ingest_ts", "event_ts", "event_id"],
        before={"latest_ts": (F.max, "event_ts")},
    )
    truck_stats = with_latest_ts.groupBy(*TRUCK_KEY).agg(
        F.count("*").alias("events"),
        F.max("delay").alias("max_delay_seconds"),
        F.count_if(F.col("delay") < 0).alias("future_events"),
        F.count_if(utc_date("_ingest_ts") > F.col("event_date")).alias(
            "next_day_events"
        ),
        F.count_if(F.col("latest_ts") > F.col("event_ts")).alias("out_of_order_events"),
    )
    median_delays = median_by_key(delays, TRUCK_KEY, "delay", "median_delay_seconds")
    return truck_stats.join(median_delays, TRUCK_KEY).select(
        "truck_id", "events", "median_delay_seconds", *truck_stats.columns[2:]
    )


def anomalous_positions(events: DataFrame) -> DataFrame:
    """Return events at (0, 0), between two impossible hops, or frozen in place while driving."""
    event_columns = ["event_id", "event_ts", "lat", "lon"]
    is_impossible = ~is_possible_hop()
    is_same_position = (F.col("lat") == F.col("previous_lat")) & (
        F.col("lon") == F.col("previous_lon")
    )

    def build_flag(label: str, condition: Column, prefix: str = "") -> Column:
        fields = (F.col(prefix + name).alias(name) for name in event_columns)
        return F.when(condition, F.struct(*fields, F.lit(label).alias("sign")))

    # An impossible hop flags both of its endpoints; an event flagged twice is a spike.
    flags = F.array(
        build_flag("zero", (F.col("lat") == 0) & (F.col("lon") == 0)),
        build_flag("jump", is_impossible),
        build_flag("jump", is_impossible, prefix="previous_"),
        build_flag(
            "frozen",
            is_same_position & (F.col("hop_seconds") >= FROZEN_SECONDS) & is_moving(),
        ),
    )
    anomaly = (
        F.when(F.count_if(F.col("sign") == "zero") > 0, "ZERO_FIX")
        .when(F.count_if(F.col("sign") == "jump") == 2, "SPIKE")
        .when(F.count_if(F.col("sign") == "frozen") > 0, "FROZEN")
    )
    return (
        with_hops(track_events(events), "event_id")
        .select("truck_id", F.inline(flags))
        .dropna(subset=["sign"])
        .groupBy("event_id", "truck_id", "event_ts", "lat", "lon")
        .agg(anomaly.alias("anomaly"))
        .dropna(subset=["anomaly"])
    )


def registration_status(events: DataFrame, register: DataFrame) -> DataFrame:
    """Classify trucks as reporting, silent or unregistered, suggesting matches for mistyped ids."""
    reporting = (
        events.dropna(subset=TRUCK_KEY)
        .groupBy(*TRUCK_KEY)
        .agg(
            F.count("*").alias("events"),
            F.min("event_ts").alias("first_event_ts"),
            F.max("event_ts").alias("last_event_ts"),
        )
    )
    normalized_id = F.translate(
        F.trim("truck_id"), string.ascii_lowercase, string.ascii_uppercase
    )
    id_lookup = register.groupBy(normalized_id.alias("spelling")).agg(
        F.min("truck_id").alias("likely")
    )
    is_unregistered = F.col("is_registered").isNull()
    status = (
        F.when(is_unregistered, "unregistered")
        .when(F.col("events").isNull(), "silent")
        .otherwise("reporting")
    )
    registered = register.select("truck_id", F.lit(True).alias("is_registered"))
    trucks = reporting.join(registered, TRUCK_KEY, "full").withColumn(
        "spelling", normalized_id
    )
    return trucks.join(id_lookup, "spelling", "left").select(
        "truck_id",
        status.alias("status"),
        F.coalesce("events", F.lit(0)).alias("events"),
        "first_event_ts",
        "last_event_ts",
        F.when(is_unregistered, F.col("likely")).alias("likely_truck_id"),
    )


def resent_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate readings in a dataset's history that deduplication by event id missed."""
    return resent_events(load(spark, data_dir, "silver_history"))


def arrival_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure ingestion delays in a dataset's history to set the allowed lateness for a day."""
    return lateness_per_truck(load(spark, data_dir, "silver_history"))


def position_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find anomalous positions in a dataset's history that passed the coordinate range checks."""
    return anomalous_positions(load(spark, data_dir, "silver_history"))


def register_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile a dataset's truck register with its history to find stale or missing entries."""
    return registration_status(
        *load_all(spark, data_dir, "silver_history", "truck_details")
    )
