"""Restatements of published truck-day totals caused by late-arriving events."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlens.functions.geo import haversine_km
from fleetlens.functions.times import utc_date
from fleetlens.operators.ordered import with_running_aggregates
from fleetlens.operators.tracks import (
    TRACK_ORDER,
    TRUCK_KEY,
    TRUCK_DAY_KEY,
    track_events,
)
from fleetlens.sources.datasets import load


def restated_days(events: DataFrame) -> DataFrame:
    """Return truck-days whose event count or distance differs from its end-of-day value."""
    point = F.struct(*TRACK_ORDER, "lat", "lon")
    # An event is included in published results from the end of this date onwards.
    publish_date = F.greatest("event_date", utc_date("_ingest_ts"))
    is_on_time = publish_date == F.col("event_date")

    hops = with_running_aggregates(
        track_events(events),
        TRUCK_KEY,
        TRACK_ORDER,
        before={
            "previous": (F.max, point),
            "previous_on_time": (F.max, F.when(is_on_time, point)),
        },
    )
    is_same_day = utc_date("previous_on_time.event_ts") == F.col("event_date")
    partial_aggs = hops.groupBy(*TRUCK_DAY_KEY, publish_date.alias("known_from")).agg(
        F.count("*").alias("events"),
        F.sum(_distance_km_or_zero("previous", point)).alias("km"),
        F.sum(
            F.when(
                is_same_day, _distance_km_or_zero("previous_on_time", point)
            ).otherwise(0.0)
        ).alias("inner_km"),
        F.min(point).alias("first"),
        F.max(point).alias("last"),
    )

    # A day's published distance starts at the latest earlier-day event known at publication. In
    # this order, exactly the partial aggregates with such events precede the day's on-time one.
    publish_window = Window.partitionBy(*TRUCK_KEY).orderBy("known_from", "event_date")
    start_point = F.max("last").over(
        publish_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_published = F.col("known_from") == F.col("event_date")
    published_km = F.col("inner_km") + _distance_km_or_zero("start", F.col("first"))
    truck_days = (
        partial_aggs.withColumn("start", start_point)
        .groupBy(*TRUCK_DAY_KEY)
        .agg(
            F.sum(F.when(is_published, F.col("events"))).alias("old_events"),
            F.sum("events").alias("new_events"),
            F.round(F.sum(F.when(is_published, published_km)), 2).alias(
                "old_distance_km"
            ),
            F.round(F.sum("km"), 2).alias("new_distance_km"),
        )
    )
    return truck_days.where(
        "NOT (old_events <=> new_events AND old_distance_km <=> new_distance_km)"
    )


def _distance_km_or_zero(origin: str, target: Column) -> Column:
    distance = haversine_km(
        f"{origin}.lat", f"{origin}.lon", target["lat"], target["lon"]
    )
    return F.coalesce(distance, F.lit(0.0))


def gold_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """List a dataset's truck-days that consumers must reload because of late-arriving events."""
    return restated_days(load(spark, data_dir, "silver_history"))
