"""Distance and speed aggregates by depot, region and local day."""

from functools import cache
from zoneinfo import available_timezones

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlens.functions.times import active_hours, utc_date
from fleetlens.operators.joins import lookup_join
from fleetlens.operators.tracks import TRUCK_KEY, TRUCK_DAY_KEY, track_events, with_hops
from fleetlens.session import materialize
from fleetlens.sources.datasets import load, load_all

TOP_TRUCKS = 5


def depot_rollup(events: DataFrame) -> DataFrame:
    """Aggregate by depot and day, with depot and region subtotals and a fleet grand total."""
    dimensions = ["region", "home_depot", "event_date"]
    # Pre-aggregate events to truck-days, since rollup replicates each input row once per level.
    truck_days = (
        with_hops(track_events(events))
        .groupBy(*dimensions, "truck_id")
        .agg(
            F.count("*").alias("events"),
            F.sum("hop_km").alias("km"),
            F.sum("speed_kmh").alias("speed_sum"),
            F.count("speed_kmh").alias("speeds"),
        )
    )
    level = (
        F.when(F.grouping("region") == 1, "fleet")
        .when(F.grouping("home_depot") == 1, "region")
        .when(F.grouping("event_date") == 1, "depot")
        .otherwise("depot_day")
    )
    totals = truck_days.rollup(*dimensions).agg(
        F.sum("events").alias("total_events"),
        F.count_distinct("truck_id").alias("trucks"),
        F.sum("km").alias("distance_km"),
        F.try_divide(F.sum("speed_sum"), F.sum("speeds")).alias("avg_speed_kmh"),
        level.alias("level"),
    )
    return totals.select("level", *totals.columns[:-1])


def farthest_trucks(
    events: DataFrame, register: DataFrame, top: int = TOP_TRUCKS
) -> DataFrame:
    """Return the top trucks by distance driven for each region and day."""
    truck_days = (
        with_hops(track_events(events))
        .groupBy(*TRUCK_DAY_KEY)
        .agg(F.round(F.sum("hop_km"), 2).alias("distance_km"))
        .join(register.select("truck_id", "region"), TRUCK_KEY, "left")
    )
    # Spark also applies the rank limit before the shuffle, so large regions stay cheap to rank.
    rank_window = Window.partitionBy("region", "event_date").orderBy(
        F.desc("distance_km"), "truck_id"
    )
    ranked = truck_days.withColumn("place", F.row_number().over(rank_window))
    return ranked.where(F.col("place") <= top).select(
        "region", "event_date", "place", "truck_id", "distance_km"
    )


def local_days(events: DataFrame, register: DataFrame, depots: DataFrame) -> DataFrame:
    """Compute each truck's daily totals in its home depot's time zone, falling back to UTC."""
    depot_zones = depots.where(
        F.col("time_zone").isin(_supported_time_zones(events.sparkSession))
    )
    truck_zones = lookup_join(register, depot_zones, ["home_depot"], "inner").select(
        "truck_id", "time_zone"
    )
    hops_with_zone = lookup_join(
        with_hops(track_events(events)), materialize(truck_zones), TRUCK_KEY
    )
    local_date = utc_date(F.from_utc_timestamp("event_ts", F.col("time_zone")))
    return (
        hops_with_zone.fillna("UTC", "time_zone")
        .groupBy("truck_id", local_date.alias("local_date"), "time_zone")
        .agg(
            F.count("*").alias("total_events"),
            F.sum("hop_km").alias("distance_km"),
            active_hours("event_ts").alias("active_hours"),
        )
    )


@cache
def _supported_time_zones(spark: SparkSession) -> list[str]:
    """Return the IANA time zone names Spark supports. Conversion fails on unsupported names."""
    java_zones = (
        getattr(spark._jvm, "java.time.ZoneId").getAvailableZoneIds().toString()
    )
    return sorted(
        available_timezones().intersection(java_zones.strip("[]").split(", "))
    )


def fleet_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up a dataset's activity at depot-day, depot, region and fleet level."""
    return depot_rollup(load(spark, data_dir, "silver_history"))


def top_trucks_by_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the top five trucks by distance for each region and day in a dataset."""
    return farthest_trucks(
        *load_all(spark, data_dir, "silver_history", "truck_details")
    )


def local_day_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise a dataset's trucks by local day to avoid splitting shifts at UTC midnight."""
    return local_days(
        *load_all(spark, data_dir, "silver_history", "truck_details", "depots")
    )
