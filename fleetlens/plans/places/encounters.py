"""Detect truck encounters and convoys."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.functions.readings import is_moving
from fleetlens.functions.times import time_bucket, utc_date
from fleetlens.operators.graphs import connected_components
from fleetlens.operators.joins import lookup_join
from fleetlens.operators.proximity import close_pairs
from fleetlens.operators.tracks import filter_track_events
from fleetlens.sources.datasets import load

CONTACT_KM = 0.2
CONTACT_SECONDS = 60
CONVOY_SECONDS = 15
CONVOY_MINUTES = 5


def encounters_of(events: DataFrame) -> DataFrame:
    """Return, per day, the truck pairs that were within 200 metres and one minute of each other."""
    contacts = close_pairs(filter_track_events(events), CONTACT_KM, CONTACT_SECONDS)
    return contacts.groupBy(
        "truck_a", "truck_b", utc_date("earlier_ts").alias("contact_date")
    ).agg(
        F.sum("row_pairs").alias("contacts"),
        F.min("earlier_ts").alias("first_ts"),
        F.max("earlier_ts").alias("last_ts"),
        (F.min("km") * 1000).alias("closest_m"),
    )


def convoys_of(events: DataFrame) -> DataFrame:
    """Group trucks into daily convoys using connected components.

    Two trucks share an edge if they were in contact while moving in at least five distinct minutes.
    """
    contacts = close_pairs(
        filter_track_events(events).where(is_moving()), CONTACT_KM, CONVOY_SECONDS
    )
    edges = (
        contacts.where(utc_date("earlier_ts") == utc_date("later_ts"))
        .groupBy(utc_date("earlier_ts").alias("event_date"), "truck_a", "truck_b")
        .agg(F.count_distinct(time_bucket("earlier_ts", 60)).alias("minutes"))
        .where(F.col("minutes") >= CONVOY_MINUTES)
    )
    truck_day_keys = (
        F.concat_ws(" ", F.unix_date("event_date"), truck_col).alias(truck_col)
        for truck_col in ("truck_a", "truck_b")
    )
    members = connected_components(edges.select(*truck_day_keys))
    sizes = members.groupBy("component").agg(
        F.count("*").cast("int").alias("convoy_size")
    )
    node_parts, component_parts = (
        F.split(key_col, " ", 2) for key_col in ("node", "component")
    )
    return lookup_join(members, sizes, ["component"], "inner").select(
        F.date_from_unix_date(node_parts[0].cast("int")).alias("event_date"),
        node_parts[1].alias("truck_id"),
        component_parts[1].alias("convoy_id"),
        "convoy_size",
    )


def truck_encounters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find truck encounters in a dataset, for handovers and incident investigations."""
    return encounters_of(load(spark, data_dir, "silver_history"))


def convoy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find convoys in a dataset, to identify trucks that might have shared a load."""
    return convoys_of(load(spark, data_dir, "silver_history"))
