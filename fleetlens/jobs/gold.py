"""Gold layer: daily event counts, speed statistics, distance and active hours per truck."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.functions.readings import exact_mean
from fleetlens.functions.times import active_hours, utc_date
from fleetlens.operators.ordered import with_previous
from fleetlens.operators.tracks import TRUCK_KEY, hop_km
from fleetlens.sources.datasets import load
from fleetlens.sources.history import all_events
from fleetlens.sources.namespace import Namespace

log = logging.getLogger(__name__)

# Truck attributes are snapshotted on each event, so a change during a day produces two rows.
SUMMARY_KEYS = [
    "truck_id",
    "event_date",
    "make",
    "model",
    "region",
    "home_depot",
    "driver",
]
# Gold includes events with a null timestamp or ID, so position is the final tie-breaker.
SUMMARY_ORDER = ["event_ts", "event_id", "lat", "lon"]


def compute_daily_summary(events: DataFrame) -> DataFrame:
    """Aggregate Silver events per truck and day. Distance across midnight goes to the later day."""
    steps = with_previous(events, TRUCK_KEY, SUMMARY_ORDER, ["lat", "lon"])
    return summarise_steps(steps.withColumn("event_date", utc_date("event_ts")))


def summarise_steps(steps: DataFrame) -> DataFrame:
    """Aggregate events that already have `event_date` and previous position columns."""
    speed = F.col("speed_kmh")
    return steps.groupBy(*SUMMARY_KEYS).agg(
        F.count("*").alias("total_events"),
        exact_mean(speed, 2).alias("avg_speed_kmh"),
        F.round(F.max(speed), 2).alias("max_speed_kmh"),
        F.round(F.min(speed), 2).alias("min_speed_kmh"),
        F.round(F.sum(hop_km()), 2).alias("distance_km"),
        active_hours("event_ts").alias("active_hours"),
    )


def build_gold(namespace: Namespace, events: DataFrame | None = None) -> int:
    """Rebuild Gold from `events` (default: Silver and its archive) and return its row count."""
    summary = compute_daily_summary(all_events(namespace) if events is None else events)
    namespace.gold.replace(summary.hint("rebalance", "event_date"), "event_date")
    row_count = namespace.gold.read().count()
    log.info("Rebuilt %s with %d rows", namespace.gold.name, row_count)
    return row_count


def read_gold(namespace: Namespace) -> DataFrame:
    """Read Gold with its key columns first, since the catalog lists the partition column last."""
    gold = namespace.gold.read()
    return gold.select(
        *SUMMARY_KEYS, *(name for name in gold.columns if name not in SUMMARY_KEYS)
    )


def gold_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build Gold from a dataset's history in a temporary namespace and return it."""
    namespace = Namespace.temporary(spark)
    build_gold(namespace, load(spark, data_dir, "silver_history"))
    return read_gold(namespace)
