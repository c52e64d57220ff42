"""Refresh Gold incrementally after each load instead of rebuilding the full history."""

from pyspark.sql import DataFrame, SparkSession

from fleetlens.jobs.gold import read_gold, summarise_steps
from fleetlens.sources.datasets import load
from fleetlens.sources.namespace import Namespace
from fleetlens.sources.replay import replay_silver
from fleetlens.streaming.track_days import refresh_track_days

JOB = "gold_refresh"


def refresh_gold(namespace: Namespace) -> None:
    """Update Gold to match a full rebuild, rewriting only the affected date partitions.

    Only new events are picked up. Rebuild Gold once after a backfill modifies existing events.
    """
    refresh_track_days(namespace, JOB, namespace.gold, summarise_steps)


def gold_incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay a dataset's history, refreshing Gold after each batch, and return Gold."""
    namespace = Namespace.temporary(spark)
    for _ in replay_silver(namespace, load(spark, data_dir, "silver_history")):
        refresh_gold(namespace)
    return read_gold(namespace)
