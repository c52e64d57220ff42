"""Replay an exported table into a namespace in batches, in its original arrival order.

Each replay function yields after every batch, so that a streaming job can be run in between:

    for _ in replay_bronze(namespace, exported_events):
        load_silver(namespace)

The exported table is read once, regardless of the number of batches. Populate a Bronze table
either by replay or from landing files, not both: once a streaming sink writes to a table, Spark
reads only the files committed by that sink.
"""

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.times import DAY_SECONDS, time_bucket, utc_date
from fleetlens.session import create_scratch_dir
from fleetlens.sources.catalog import NULL_PARTITION
from fleetlens.sources.files import HadoopFileSystem
from fleetlens.sources.namespace import Namespace
from fleetlens.sources.tables import Table

NUM_REPLAY_BATCHES = 3


def import_bronze(namespace: Namespace, events: DataFrame) -> None:
    """Append raw events to Bronze in a single batch."""
    dated_events = events.withColumn("_ingest_date", utc_date("_ingest_ts"))
    namespace.bronze.append(dated_events, "_ingest_date")


def replay_bronze_by_date(namespace: Namespace, events: DataFrame) -> Iterator[int]:
    """Replay raw events into Bronze, one batch per UTC date of `_ingest_ts`."""
    dated_events = events.withColumn("_ingest_date", utc_date("_ingest_ts"))
    return replay(
        namespace.bronze,
        dated_events,
        time_bucket("_ingest_ts", DAY_SECONDS),
        "_ingest_date",
    )


def replay_bronze(
    namespace: Namespace, events: DataFrame, deliveries: int = NUM_REPLAY_BATCHES
) -> Iterator[int]:
    """Replay raw events into Bronze, batched by equal-width intervals of `_ingest_ts`."""
    dated_events = events.withColumn("_ingest_date", utc_date("_ingest_ts"))
    batch_id = _equal_width_bucket(events, F.unix_micros("_ingest_ts"), deliveries)
    return replay(namespace.bronze, dated_events, batch_id, "_ingest_date")


def replay_silver_by_date(namespace: Namespace, events: DataFrame) -> Iterator[int]:
    """Replay loaded events into Silver, one batch per UTC date of `_ingest_ts`."""
    dated_events = events.withColumn("event_date", utc_date("event_ts"))
    return replay(
        namespace.silver,
        dated_events,
        time_bucket("_ingest_ts", DAY_SECONDS),
        "event_date",
    )


def replay_silver(
    namespace: Namespace, events: DataFrame, deliveries: int = NUM_REPLAY_BATCHES
) -> Iterator[int]:
    """Replay loaded events into Silver, batched by equal-width intervals of `_ingest_ts`."""
    dated_events = events.withColumn("event_date", utc_date("event_ts"))
    batch_id = _equal_width_bucket(events, F.unix_micros("_ingest_ts"), deliveries)
    return replay(namespace.silver, dated_events, batch_id, "event_date")


def replay_truck_changes(
    namespace: Namespace, changes: DataFrame, deliveries: int = NUM_REPLAY_BATCHES
) -> Iterator[int]:
    """Replay truck register changes in batches ordered by `change_id`."""
    batch_id = _equal_width_bucket(changes, F.col("change_id"), deliveries)
    return replay(namespace.truck_changes, changes, batch_id)


def replay(
    table: Table, df: DataFrame, batch_id: Column, partition_by: str | None = None
) -> Iterator[int]:
    """Append batches in ascending order of the integer `batch_id`, yielding the batch count so far.

    Empty input writes one empty file, so that the caller's job still creates its tables.
    """
    table.create(df.schema, partition_by)
    spark = df.sparkSession
    staging_dir = f"{create_scratch_dir(df.sparkSession)}/deliveries"
    # Unlike a plain repartition, the rebalance hint splits a skewed date or batch across tasks.
    rebalance_keys = ["delivery", partition_by] if partition_by else ["delivery"]
    batched = df.withColumn("delivery", batch_id).hint("rebalance", *rebalance_keys)
    batched.write.partitionBy("delivery").parquet(staging_dir)
    batch_dirs = HadoopFileSystem(spark, staging_dir).names(staging_dir)
    for batch_count, batch_dir in enumerate(
        sorted(batch_dirs, key=lambda name: int(name.split("=")[1])), 1
    ):
        table.append(
            spark.read.schema(df.schema).parquet(f"{staging_dir}/{batch_dir}"),
            partition_by,
        )
        yield batch_count
    if not batch_dirs:
        partition = f"{partition_by}={NULL_PARTITION}" if partition_by else ""
        df.drop(partition_by or "").write.mode("append").parquet(
            f"{table.folder}/{partition}"
        )
        yield 1


def _equal_width_bucket(df: DataFrame, value: Column, num_buckets: int) -> Column:
    """Return the zero-based bucket index of `value`, using equal-width buckets over its range."""
    min_value, max_value = df.agg(F.min(value), F.max(value)).first()
    if min_value is None:
        return F.lit(0)
    upper_bounds = (
        min_value + (max_value - min_value) * i // num_buckets
        for i in range(1, num_buckets)
    )
    return sum(((value > bound).cast("int") for bound in upper_bounds), F.lit(0))
