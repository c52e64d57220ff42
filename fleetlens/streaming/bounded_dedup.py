"""Deduplicate the raw stream by event ID with a 24-hour TTL."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.functions.readings import has_valid_position
from fleetlens.functions.times import DAY_SECONDS, add_seconds
from fleetlens.jobs.silver import ARRIVAL_ORDER
from fleetlens.operators.dedup import COPY_COUNT_COL, deduplicate
from fleetlens.operators.joins import lookup_join
from fleetlens.schemas import BRONZE_COLUMNS
from fleetlens.sources import datasets
from fleetlens.sources.namespace import Namespace
from fleetlens.sources.replay import replay_bronze
from fleetlens.sources.tables import Load, distinct_dates, date_partition_filter
from fleetlens.streaming.runner import consume_bronze

JOB = "deduplicated_events"


def deduplicate_against_emitted(events: DataFrame, emitted: DataFrame) -> DataFrame:
    """Return the first event per new or expired ID. `events` must be ingested within one day."""
    expiries = emitted.groupBy("event_id").agg(
        add_seconds(F.max("_ingest_ts"), DAY_SECONDS).alias("_remembered_until")
    )
    is_duplicate = F.coalesce(
        F.col("_ingest_ts") <= F.col("_remembered_until"), F.lit(False)
    )
    unseen = (
        lookup_join(events, expiries, ["event_id"])
        .where(~is_duplicate)
        .select(*events.columns)
    )
    return deduplicate(unseen, ["event_id"], ARRIVAL_ORDER).drop(COPY_COUNT_COL)


def deduplicate_within_a_day(namespace: Namespace) -> None:
    """Append valid raw events to `deduplicated_events`, skipping IDs emitted in the last 24 hours.

    The only state is that table's two latest date partitions. Older partitions are never read
    again, so the cost of a batch does not grow with history.
    """
    target = namespace.table(JOB)

    def process_batch(batch_df: DataFrame, load: Load) -> None:
        valid_events = batch_df.where(
            has_valid_position() & F.col("event_id").isNotNull()
        )
        target.create(valid_events.schema, "_ingest_date")
        # Deduplicate against the output of failed attempts too, so replays are idempotent.
        target.finish_interrupted_write()
        # An ID is emitted at most once per date, so process a backlog one date at a time.
        for day in distinct_dates(valid_events, "_ingest_date"):
            recent = target.read().where(
                date_partition_filter("_ingest_date", [day - timedelta(days=1), day])
            )
            new_events = deduplicate_against_emitted(
                valid_events.where(date_partition_filter("_ingest_date", [day])), recent
            )
            target.append(new_events, "_ingest_date")

    consume_bronze(namespace, JOB, process_batch)


def stream_bounded_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay a dataset's raw events through the job and return the deduplicated events."""
    namespace = Namespace.temporary(spark)
    for _ in replay_bronze(namespace, datasets.load(spark, data_dir, "bronze_events")):
        deduplicate_within_a_day(namespace)
    return namespace.table(JOB).read().select(*BRONZE_COLUMNS)
