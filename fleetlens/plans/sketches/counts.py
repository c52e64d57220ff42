"""Approximate distinct truck counts per area and speed percentiles, using mergeable sketches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.functions.geo import cell_index
from fleetlens.functions.readings import is_moving
from fleetlens.operators.tracks import filter_track_events
from fleetlens.sources.datasets import load
from fleetlens.sources.namespace import Namespace

AREA_SKETCH_TABLE = "area_truck_sketches"
AREA_KEY = ["area_y", "area_x"]
# 2^14 registers: at most 16 KB per sketch, for a standard error of 0.8%.
SKETCH_LOG_REGISTERS = 14

PERCENTILES = {"p50_kmh": 0.5, "p85_kmh": 0.85, "p99_kmh": 0.99}
# The maximum relative rank error is 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 2_000


def store_area_sketches(namespace: Namespace, events: DataFrame) -> None:
    """Write a HyperLogLog sketch of truck ids per one-degree grid cell and date.

    Only the date partitions in `events` are overwritten, so the table can be loaded incrementally.
    """
    # Sketch updates are expensive, so pre-aggregate to one row per truck, area and date.
    visits = filter_track_events(events).groupBy(
        cell_index("lat", 1).alias("area_y"),
        cell_index("lon", 1).alias("area_x"),
        "event_date",
        F.xxhash64("truck_id").alias("truck"),
    )
    sketch = F.hll_sketch_agg("truck", SKETCH_LOG_REGISTERS).alias("sketch")
    daily_sketches = (
        visits.count()
        .groupBy(*AREA_KEY, "event_date")
        .agg(F.sum("count").alias("events"), sketch)
    )
    namespace.table(AREA_SKETCH_TABLE).replace_partitions(daily_sketches, "event_date")


def trucks_per_area(sketches: DataFrame) -> DataFrame:
    """Estimate distinct trucks per area and date, plus a total per area with a null date."""
    grouped = sketches.groupingSets(
        [[*AREA_KEY, "event_date"], AREA_KEY], *AREA_KEY, "event_date"
    )
    return grouped.agg(
        F.sum("events").alias("events"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("trucks"),
    )


def speed_percentiles(events: DataFrame) -> DataFrame:
    """Estimate the median and upper percentiles of driving speed per make and model."""
    estimates = F.percentile_approx(
        "speed_kmh", list(PERCENTILES.values()), PERCENTILE_ACCURACY
    )
    return (
        events.where(is_moving())
        .groupBy("make", "model")
        .agg(
            F.count("*").alias("events"),
            *(estimates[index].alias(name) for index, name in enumerate(PERCENTILES)),
        )
    )


def approx_active_trucks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a dataset's area sketches and estimate distinct trucks per area and day."""
    namespace = Namespace.temporary(spark)
    store_area_sketches(namespace, load(spark, data_dir, "silver_history"))
    return trucks_per_area(namespace.table(AREA_SKETCH_TABLE).read())


def approx_speed_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate a dataset's speed percentiles per make and model without a full sort."""
    return speed_percentiles(load(spark, data_dir, "silver_history"))
