"""Jobs that rewrite Silver: backfill, compaction and retention.

Each job rewrites only the affected date partitions and removes their old files. Run them between
loads, never concurrently with one.
"""

import logging
from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.functions.times import time_bucket, utc_date
from fleetlens.jobs.register import seed_register, read_truck_attributes
from fleetlens.jobs.silver import import_history, create_namespace_with_history
from fleetlens.operators.dedup import bloom_anti_join, prefilter_existing_keys
from fleetlens.operators.joins import lookup_join
from fleetlens.operators.tracks import TRACK_ORDER
from fleetlens.schemas import (
    EVENT_COLUMNS,
    REPRESENTED_COUNT,
    IS_REWRITTEN,
    TRUCK_ATTRIBUTES,
)
from fleetlens.session import materialize
from fleetlens.sources.datasets import load
from fleetlens.sources.namespace import Namespace
from fleetlens.sources.replay import replay_silver_by_date
from fleetlens.sources.tables import distinct_dates, date_partition_filter
from fleetlens.streaming.followers import run_silver_consumers

log = logging.getLogger(__name__)

FULL_RESOLUTION_DAYS = 7
DOWNSAMPLE_INTERVAL_SECONDS = 15 * 60


def compact_silver(namespace: Namespace) -> list[date | None]:
    """Compact the partitions appended to since their last rewrite and return their dates."""
    prepare_rewrite(namespace)
    silver = _read_silver_with_column(namespace, IS_REWRITTEN, "boolean")
    dates = distinct_dates(silver.where(F.col(IS_REWRITTEN).isNull()), "event_date")
    if dates:
        rows = silver.where(date_partition_filter("event_date", dates))
        rewrite_silver(namespace, rows, expected_rows=rows.count())
    log.info("Compacted %d dates of %s", len(dates), namespace.silver.name)
    return dates


def backfill_attributes(namespace: Namespace) -> DataFrame:
    """Backfill truck attributes on events that were loaded before their truck was registered.

    Events with any non-null attribute are left unchanged. Returns the backfilled events.
    """
    prepare_rewrite(namespace)
    silver = namespace.silver.read()
    register = read_truck_attributes(namespace)
    attribute_cols = [name for name in register.columns[1:] if name in silver.columns]
    truck_lookup = register.where(~_all_null(TRUCK_ATTRIBUTES)).select(
        "truck_id", *attribute_cols
    )
    is_unenriched = _all_null(attribute_cols)

    unenriched = silver.where(is_unenriched).drop(*attribute_cols)
    backfilled = materialize(
        lookup_join(unenriched, truck_lookup, ["truck_id"], "inner")
    )
    dates = distinct_dates(backfilled, "event_date")
    if dates:
        rows = silver.where(date_partition_filter("event_date", dates))
        unmatched = lookup_join(
            rows.where(is_unenriched), truck_lookup, ["truck_id"], "left_anti"
        )
        updated = (
            rows.where(~is_unenriched).unionByName(unmatched).unionByName(backfilled)
        )
        rewrite_silver(namespace, updated, expected_rows=rows.count())
    log.info("Backfilled events on %d dates of %s", len(dates), namespace.silver.name)
    return backfilled


def apply_retention(namespace: Namespace, cutoff: date | None = None) -> int:
    """Downsample events before `cutoff` to one per truck per 15 minutes; return the archived count.

    The cutoff defaults to a week before the latest load. `represents` holds the number of original
    events per retained row, where null means one. Archived events remain visible to loads and Gold.
    """
    prepare_rewrite(namespace)
    silver = _read_silver_with_column(namespace, REPRESENTED_COUNT, "bigint")
    if cutoff is None:
        last_load_date = silver.agg(utc_date(F.max("_ingest_ts"))).first()[0]
        cutoff = last_load_date and last_load_date - timedelta(
            days=FULL_RESOLUTION_DAYS
        )
    has_keys = F.col("event_id").isNotNull() & F.col("truck_id").isNotNull()
    is_eligible = (
        has_keys
        & (F.col("event_date") < F.lit(cutoff))
        & F.col(REPRESENTED_COUNT).isNull()
    )
    dates = distinct_dates(silver.where(is_eligible), "event_date")
    if not dates:
        return 0

    rows = silver.where(date_partition_filter("event_date", dates))
    keyed_rows = rows.where(has_keys)
    archive = namespace.archive
    downsampled = materialize(_downsample_events(keyed_rows))
    excluded_ids = downsampled.select("event_id")
    if archive.exists():
        # An interrupted run may have archived these rows without removing them from Silver.
        archived = archive.read().where(date_partition_filter("event_date", dates))
        excluded_ids = excluded_ids.union(
            materialize(prefilter_existing_keys(archived, keyed_rows, "event_id"))
        )
    to_archive = bloom_anti_join(
        keyed_rows.drop(REPRESENTED_COUNT, IS_REWRITTEN), excluded_ids, "event_id"
    )
    archive.append(to_archive.hint("rebalance", "event_date"), "event_date")

    retained = downsampled.unionByName(rows.where(~has_keys))
    old_count = rows.count()
    new_count = retained.count()
    rewrite_silver(namespace, retained, expected_rows=new_count)
    log.info(
        "Moved %d rows from %s to %s",
        old_count - new_count,
        namespace.silver.name,
        archive.name,
    )
    return old_count - new_count


def _downsample_events(events: DataFrame) -> DataFrame:
    value_cols = [name for name in events.columns if name != REPRESENTED_COUNT]
    buckets = events.groupBy(
        "truck_id", time_bucket("event_ts", DOWNSAMPLE_INTERVAL_SECONDS)
    ).agg(
        F.min_by(F.struct(*value_cols), F.struct(*TRACK_ORDER)).alias("first"),
        F.sum(F.coalesce(REPRESENTED_COUNT, F.lit(1))).alias(REPRESENTED_COUNT),
    )
    return buckets.select("first.*", REPRESENTED_COUNT)


def prepare_rewrite(namespace: Namespace) -> None:
    """Finish interrupted writes and run Silver's consumers. Call before reading rows to rewrite."""
    for table in (namespace.silver, namespace.archive):
        if table.exists():
            table.finish_interrupted_write()
    # Streaming consumers treat rewritten rows as already processed, so they must catch up first.
    run_silver_consumers(namespace)


def rewrite_silver(namespace: Namespace, df: DataFrame, expected_rows: int) -> None:
    """Overwrite the date partitions in `df` with compacted files sorted by truck and time."""
    # Unlike hash partitioning by date, range partitioning splits a large date or truck across tasks.
    sort_cols = ["truck_id", *TRACK_ORDER]
    flagged = df.withColumn(IS_REWRITTEN, F.lit(True)).repartitionByRange(
        "event_date", *sort_cols
    )
    namespace.silver.replace_partitions(
        flagged, "event_date", expected_rows=expected_rows, sort_by=sort_cols
    )


def _read_silver_with_column(
    namespace: Namespace, column: str, sql_type: str
) -> DataFrame:
    """Read Silver, adding `column` as null if no maintenance job has created it yet."""
    silver = namespace.silver.read()
    if column in silver.columns:
        return silver
    return silver.withColumn(column, F.lit(None).cast(sql_type))


def _all_null(columns: Sequence[str]) -> Column:
    return F.coalesce(*(F.col(name).cast("string") for name in columns)).isNull()


def silver_backfill_trucks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register a dataset's roster, backfill its history and return the backfilled events."""
    namespace = create_namespace_with_history(spark, data_dir)
    seed_register(namespace, load(spark, data_dir, "truck_roster"))
    backfilled = backfill_attributes(namespace)
    return backfilled.select("event_id", "truck_id", "event_ts", *TRUCK_ATTRIBUTES)


def silver_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay a dataset's history as daily loads, compact it and return per-partition statistics."""
    namespace = Namespace.temporary(spark)
    load_count = max(
        replay_silver_by_date(namespace, load(spark, data_dir, "silver_history"))
    )
    log.info("Stored %d daily loads in %s", load_count, namespace.silver.name)
    compact_silver(namespace)
    with_file_path = namespace.silver.read().withColumn(
        "file", F.col("_metadata.file_path")
    )
    return with_file_path.groupBy("event_date").agg(
        F.count("*").alias("row_count"),
        F.count_distinct("truck_id").alias("trucks"),
        F.min("event_ts").alias("first_event_ts"),
        F.max("event_ts").alias("last_event_ts"),
        F.count_distinct("file").alias("file_count"),
    )


def silver_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply retention to a dataset's history and return the rows left in Silver."""
    namespace = Namespace.temporary(spark)
    import_history(namespace, load(spark, data_dir, "silver_history"))
    apply_retention(namespace)
    represented_count = F.coalesce(REPRESENTED_COUNT, F.lit(1)).alias(REPRESENTED_COUNT)
    return _read_silver_with_column(namespace, REPRESENTED_COUNT, "bigint").select(
        *EVENT_COLUMNS, represented_count
    )
