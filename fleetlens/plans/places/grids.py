"""Aggregate traffic, stop sites and tracker outages on a spatial grid."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlens.functions.geo import (
    cell_key_from_coords,
    cell_column,
    cell_index,
    cell_key,
    cell_row,
)
from fleetlens.functions.readings import is_moving, is_stationary
from fleetlens.functions.times import HOUR_SECONDS, utc_hour
from fleetlens.operators.graphs import connected_components
from fleetlens.operators.joins import lookup_join
from fleetlens.operators.tracks import MAX_GAP_SECONDS, track_events, with_hops
from fleetlens.session import materialize
from fleetlens.sources.datasets import load

TRAFFIC_CELLS_PER_DEGREE = 64
SITE_CELLS_PER_DEGREE = 4096
BUSY_CELL_MIN_EVENTS = 3
# A longer reporting gap could also mean that the tracker was switched off.
LONG_OUTAGE_SECONDS = 2 * HOUR_SECONDS

# (row, column) offsets to half of a cell's neighbours; symmetry covers the other half.
_NEIGHBOUR_OFFSETS = [(0, 1), (1, -1), (1, 0), (1, 1)]


def hourly_traffic(events: DataFrame) -> DataFrame:
    """Aggregate moving events by cell and hour of day; `speed_ratio` below 1 means congestion."""
    hourly_stats = (
        events.where(F.col("event_ts").isNotNull() & is_moving())
        .groupBy(
            cell_index("lat", TRAFFIC_CELLS_PER_DEGREE).alias("cell_y"),
            cell_index("lon", TRAFFIC_CELLS_PER_DEGREE).alias("cell_x"),
            utc_hour("event_ts").alias("hour_of_day"),
        )
        .agg(
            F.count("*").alias("events"),
            F.count_distinct("truck_id").alias("trucks"),
            F.avg("speed_kmh").alias("avg_speed_kmh"),
        )
    )
    cell_window = Window.partitionBy("cell_y", "cell_x")
    speed = F.col("avg_speed_kmh")
    baseline_speed = F.sum(speed * F.col("events")).over(cell_window) / F.sum(
        "events"
    ).over(cell_window)
    return hourly_stats.withColumn("speed_ratio", speed / baseline_speed)


def standing_sites(events: DataFrame) -> DataFrame:
    """Find frequent stop sites by clustering adjacent cells with enough stationary events."""
    stops = materialize(
        events.where(F.col("truck_id").isNotNull() & is_stationary())
        .groupBy(
            cell_key_from_coords("lat", "lon", SITE_CELLS_PER_DEGREE).alias("node"),
            "truck_id",
        )
        .agg(
            F.count("*").alias("events"),
            F.sum("lat").alias("lat"),
            F.sum("lon").alias("lon"),
        )
    )
    cells = stops.groupBy("node").agg(F.sum("events").alias("events"))
    busy_cells = materialize(
        cells.where(F.col("events") >= BUSY_CELL_MIN_EVENTS).select("node")
    )

    neighbours = (
        cell_key(cell_row("node") + dy, cell_column("node") + dx)
        for dy, dx in _NEIGHBOUR_OFFSETS
    )
    edges = busy_cells.select(
        F.col("node").alias("cell"), F.explode(F.array(*neighbours)).alias("node")
    )
    components = connected_components(edges.join(busy_cells, "node", "left_semi"))
    site = F.coalesce("component", "node").alias("site")
    sites = materialize(
        busy_cells.join(components, "node", "left").select("node", site)
    )

    return (
        lookup_join(stops, sites, ["node"], "inner")
        .groupBy(cell_row("site").alias("site_y"), cell_column("site").alias("site_x"))
        .agg(
            F.count_distinct("node").alias("cells"),
            F.sum("events").alias("events"),
            F.count_distinct("truck_id").alias("trucks"),
            (F.sum("lat") / F.sum("events")).alias("lat"),
            (F.sum("lon") / F.sum("events")).alias("lon"),
        )
    )


def outages_per_cell(events: DataFrame) -> DataFrame:
    """Return the grid cells where moving trucks stop reporting for over ten minutes.

    Repeated outages for one truck suggest a faulty tracker; outages across many `trucks` suggest
    poor coverage. Totals include outages over two hours, which are also counted in `long_outages`.
    """
    seconds = F.col("hop_seconds")
    is_outage = seconds > MAX_GAP_SECONDS
    is_long = seconds > LONG_OUTAGE_SECONDS
    return (
        with_hops(track_events(events), "speed_kmh")
        .where(is_moving("previous_speed_kmh"))
        .groupBy(
            cell_index("previous_lat", TRAFFIC_CELLS_PER_DEGREE).alias("cell_y"),
            cell_index("previous_lon", TRAFFIC_CELLS_PER_DEGREE).alias("cell_x"),
        )
        .agg(
            F.count("*").alias("hops"),
            F.count_if(is_outage).alias("outages"),
            F.count_distinct(F.when(is_outage, F.col("truck_id"))).alias("trucks"),
            (F.sum(F.when(is_outage, seconds)) / 60).alias("silent_minutes"),
            F.count_if(is_long).alias("long_outages"),
            (F.sum(F.when(is_long, seconds).otherwise(0)) / 60).alias(
                "long_silent_minutes"
            ),
        )
        .where(F.col("outages") > 0)
        .withColumn("outage_share", F.col("outages") / F.col("hops"))
    )


def traffic_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate a dataset's speeds by grid cell and hour, to plan routes around congestion."""
    return hourly_traffic(load(spark, data_dir, "silver_history"))


def stop_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the customer sites, yards and rest areas where a dataset's trucks stop."""
    return standing_sites(load(spark, data_dir, "silver_history"))


def signal_dead_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Locate a dataset's signal outages, to distinguish poor coverage from faulty trackers."""
    return outages_per_cell(load(spark, data_dir, "silver_history"))
