"""Nightly pipeline for a namespace: load, redrive, retention, compaction and Gold refresh."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.functions.times import utc_date
from fleetlens.jobs.gold import build_gold
from fleetlens.jobs.maintenance import apply_retention, compact_silver
from fleetlens.jobs.redrive import redrive_quarantine
from fleetlens.jobs.silver import load_silver, create_namespace_with_history
from fleetlens.operators.tracks import TRUCK_DAY_KEY
from fleetlens.sources.datasets import load
from fleetlens.sources.namespace import Namespace
from fleetlens.sources.replay import replay_bronze_by_date
from fleetlens.sources.tables import distinct_dates
from fleetlens.streaming.gold_refresh import refresh_gold

DOWNSAMPLE_AFTER_DAYS = 3


def run_nightly_pipeline(
    namespace: Namespace,
    run_date: date,
    downsample_after_days: int = DOWNSAMPLE_AFTER_DAYS,
) -> None:
    """Run the stages in order, stopping at the first failure.

    Events dated at least `downsample_after_days` before `run_date` are downsampled but still count
    in Gold. Each stage can be rerun, even after an interruption, without losing or duplicating rows.
    """
    load_silver(namespace)
    redrive_quarantine(namespace, by_parsed_time=True)
    apply_retention(
        namespace, cutoff=run_date - timedelta(days=downsample_after_days - 1)
    )
    compact_silver(namespace)
    refresh_gold(namespace)
    if not namespace.gold.exists():
        build_gold(namespace)


def nightly_cycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pipeline for each ingest date; count Silver, archive and Gold events per truck-day."""
    namespace = create_namespace_with_history(spark, data_dir)
    raw = load(spark, data_dir, "bronze_events")
    run_dates = distinct_dates(raw, utc_date("_ingest_ts"))
    for run_date, _ in zip(run_dates, replay_bronze_by_date(namespace, raw)):
        run_nightly_pipeline(namespace, run_date)
    if not run_dates:
        build_gold(namespace)

    silver = namespace.silver.read()
    archive = namespace.archive.read_or_empty(silver.schema)
    one, zero = F.lit(1), F.lit(0)
    count_cols = ["silver_events", "archived_events", "gold_events"]
    event_counts = (
        silver.select(*TRUCK_DAY_KEY, one, zero, zero)
        .toDF(*TRUCK_DAY_KEY, *count_cols)
        .union(archive.select(*TRUCK_DAY_KEY, zero, one, zero))
        .union(namespace.gold.read().select(*TRUCK_DAY_KEY, zero, zero, "total_events"))
    )
    return event_counts.groupBy(*TRUCK_DAY_KEY).agg(
        *(F.sum(name).alias(name) for name in count_cols)
    )
