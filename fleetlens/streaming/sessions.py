"""Sessionize truck events into on-duty periods separated by long inactivity gaps."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlens.functions.readings import has_plausible_speed
from fleetlens.functions.times import (
    add_seconds,
    seconds_between,
    time_bucket,
    utc_date,
)
from fleetlens.operators.tracks import TRUCK_KEY, filter_track_events
from fleetlens.session import materialize
from fleetlens.sources import datasets
from fleetlens.sources.namespace import Namespace
from fleetlens.sources.replay import replay_silver
from fleetlens.sources.tables import Load, distinct_dates
from fleetlens.streaming.runner import consume_silver
from fleetlens.streaming.upsert import replace_rows

JOB = "sessions"
GAP_SECONDS = 30 * 60


def track_sessions(namespace: Namespace) -> None:
    """Update the `sessions` table. A late event may extend a session or merge two sessions.

    Spark's session windows need a watermark to evict state, which drops late events. This job
    keeps state in the target table instead, and each batch reads only the sessions it could affect.
    """
    sessions_table = namespace.table(JOB)

    def process_batch(batch: DataFrame, load: Load) -> None:
        partial_sessions = materialize(
            _build_partial_sessions(filter_track_events(batch))
        )
        candidates = _select_merge_candidates(
            sessions_table.read_or_empty(partial_sessions.schema), partial_sessions
        )
        changed = materialize(_group_changed_sessions(candidates, partial_sessions))
        delete_keys = changed.where(~F.col("is_new")).select("truck_id", "start_ts")
        merged = _merge_partial_sessions(changed, "session")
        dates = distinct_dates(changed, "end_date")
        replace_rows(sessions_table, delete_keys, merged, "end_date", dates, load)

    consume_silver(namespace, JOB, process_batch)


def _build_partial_sessions(events: DataFrame) -> DataFrame:
    """Pre-aggregate events into one partial session per truck and fixed 30-minute bucket."""
    single_event_sessions = events.select(
        "truck_id",
        time_bucket("event_ts", GAP_SECONDS).alias("period"),
        F.col("event_ts").alias("start_ts"),
        F.col("event_ts").alias("end_ts"),
        F.lit(1).alias("events"),
        F.when(has_plausible_speed(), F.col("speed_kmh")).alias("max_speed_kmh"),
    )
    return _merge_partial_sessions(single_event_sessions, "period")


def _merge_partial_sessions(
    partial_sessions: DataFrame, group_column: str
) -> DataFrame:
    merged = partial_sessions.groupBy("truck_id", group_column).agg(
        F.min("start_ts").alias("start_ts"),
        F.max("end_ts").alias("end_ts"),
        F.sum("events").alias("events"),
        F.max("max_speed_kmh").alias("max_speed_kmh"),
    )
    return merged.drop(group_column).withColumn("end_date", utc_date("end_ts"))


def _select_merge_candidates(
    sessions: DataFrame, partial_sessions: DataFrame
) -> DataFrame:
    cutoff_ts = add_seconds(F.min("start_ts"), -GAP_SECONDS)
    cutoff_date = partial_sessions.agg(utc_date(cutoff_ts)).first()[0]
    return (
        sessions.where(F.col("end_date") >= F.lit(cutoff_date))
        .join(
            partial_sessions.groupBy(*TRUCK_KEY).agg(cutoff_ts.alias("reach")),
            TRUCK_KEY,
        )
        .where(F.col("end_ts") >= F.col("reach"))
        .drop("reach")
    )


def _group_changed_sessions(
    existing: DataFrame, partial_sessions: DataFrame
) -> DataFrame:
    """Assign session numbers to existing and partial sessions, keeping groups with new data."""
    combined = existing.withColumn("is_new", F.lit(False)).unionByName(
        partial_sessions.withColumn("is_new", F.lit(True))
    )
    truck_window = Window.partitionBy(*TRUCK_KEY).orderBy("start_ts", "is_new")
    previous_max_end = F.max("end_ts").over(
        truck_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        combined.withColumn(
            "after_break", seconds_between(previous_max_end, "start_ts") > GAP_SECONDS
        )
        .withColumn("session", F.count_if("after_break").over(truck_window))
        .withColumn(
            "is_changed",
            F.max("is_new").over(Window.partitionBy(*TRUCK_KEY, "session")),
        )
        .where("is_changed")
    )


def stream_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay a dataset's history through the job and return the sessions."""
    namespace = Namespace.temporary(spark)
    for _ in replay_silver(namespace, datasets.load(spark, data_dir, "silver_history")):
        track_sessions(namespace)
    return namespace.table(JOB).read().drop("end_date")
