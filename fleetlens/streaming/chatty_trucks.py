"""Detect heavy-hitter trackers in the raw stream using a fixed-size frequency summary.

Uses a Misra-Gries summary, merged per batch as in Agarwal et al., "Mergeable Summaries" (2012).
Counters never overestimate, and underestimate by at most 1 / (MAX_COUNTERS + 1) of the total
event count. The summary row with a null `truck_id` holds the exact total.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.session import materialize
from fleetlens.sources import datasets
from fleetlens.sources.namespace import Namespace
from fleetlens.sources.replay import replay_bronze
from fleetlens.sources.tables import Load
from fleetlens.streaming.runner import consume_bronze

JOB = "event_counters"
MAX_COUNTERS = 400
HEAVY_HITTER_SHARE = 0.005


def update_frequency_summary(
    summary: DataFrame, events: DataFrame, counters: int = MAX_COUNTERS
) -> DataFrame:
    """Merge events into the summary, then decrement all counters until at most `counters` remain."""
    is_total = F.col("truck_id").isNull()
    counts = (
        events.where(~is_total).rollup("truck_id").agg(F.count("*").alias("events"))
    )
    merged = (
        summary.union(counts).groupBy("truck_id").agg(F.sum("events").alias("events"))
    )
    # Include the total row, the counters to keep, and the largest counter to evict.
    limit = counters + 2
    top_counts = materialize(merged.orderBy(F.desc("events"), "truck_id").limit(limit))
    decrement = top_counts.agg(
        F.when(F.count("*") == limit, F.min("events")).otherwise(0)
    ).first()[0]
    adjusted_count = F.col("events") - F.when(is_total, 0).otherwise(decrement)
    return top_counts.withColumn("events", adjusted_count).where(F.col("events") > 0)


def count_events_per_truck(namespace: Namespace) -> None:
    """Merge the new raw events into the summary in the `event_counters` table."""
    target = namespace.table(JOB)

    def process_batch(batch_df: DataFrame, load: Load) -> None:
        summary = target.read_or_empty("truck_id string, events bigint")
        target.replace(update_frequency_summary(summary, batch_df), load=load)

    consume_bronze(namespace, JOB, process_batch)


def chatty_trucks(summary: DataFrame, share: float = HEAVY_HITTER_SHARE) -> DataFrame:
    """Return the trucks guaranteed to account for at least `share` of all events."""
    total = summary.agg(F.max("events")).first()[0] or 0
    heavy_hitters = summary.where(
        F.col("truck_id").isNotNull() & (F.col("events") >= share * total)
    )
    return heavy_hitters.select(
        "truck_id",
        F.col("events").alias("estimated_events"),
        F.lit(total).cast("bigint").alias("total_events"),
    )


def approx_chatty_trucks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay a dataset's raw events through the job and return the heavy-hitter trucks."""
    namespace = Namespace.temporary(spark)
    for _ in replay_bronze(namespace, datasets.load(spark, data_dir, "bronze_events")):
        count_events_per_truck(namespace)
    return chatty_trucks(namespace.table(JOB).read())
