"""Open an alert when a truck sends no events for a day, and close it when reporting resumes."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlens.functions.times import DAY_SECONDS, add_seconds, time_bucket, utc_date
from fleetlens.operators.tracks import TRUCK_KEY
from fleetlens.session import materialize
from fleetlens.sources import datasets
from fleetlens.sources.namespace import Namespace
from fleetlens.sources.replay import replay_bronze
from fleetlens.sources.tables import Load
from fleetlens.streaming.runner import consume_bronze
from fleetlens.streaming.upsert import upsert_rows

JOB = "silence_alerts"
LAST_HEARD_TABLE = "last_heard"
LAST_HEARD_SCHEMA = "truck_id string, last_heard_ts timestamp, is_silent boolean"
SILENCE_SECONDS = DAY_SECONDS


def watch_for_silence(namespace: Namespace) -> None:
    """Open and close alerts in the `silence_alerts` table.

    The current time is the latest `_ingest_ts` of any row rather than wall-clock time, so an
    ingestion outage itself raises no alerts and replays are deterministic.
    """
    alerts_table = namespace.table(JOB)
    state_table = namespace.table(LAST_HEARD_TABLE)

    def process_batch(batch: DataFrame, load: Load) -> None:
        max_ingest_micros = batch.agg(F.max(F.unix_micros("_ingest_ts"))).first()[0]
        as_of_ts = F.timestamp_micros(F.lit(max_ingest_micros).cast("bigint"))
        gaps = materialize(
            _compute_activity_gaps(
                state_table.read_or_empty(LAST_HEARD_SCHEMA), batch, as_of_ts
            )
        )
        is_open = F.col("resumed_ts").isNull()

        alert_updates = gaps.where(
            F.col("is_silent") & ~(is_open & F.col("was_silent"))
        ).select("truck_id", "last_heard_ts", "alert_ts", "resumed_ts")
        updates_with_date = alert_updates.withColumn("alert_date", utc_date("alert_ts"))
        upsert_rows(
            alerts_table,
            updates_with_date,
            ["truck_id", "last_heard_ts"],
            "alert_date",
            load,
        )
        state = gaps.where(is_open).select("truck_id", "last_heard_ts", "is_silent")
        state_table.replace(state, load=load)

    consume_bronze(namespace, JOB, process_batch)


def _compute_activity_gaps(
    state: DataFrame, batch: DataFrame, as_of_ts: Column
) -> DataFrame:
    """Compute the gap after each period of truck activity and flag gaps over the threshold."""
    # A gap within one bucket cannot exceed the threshold, so its min and max timestamps suffice.
    activity_periods = (
        batch.where(F.col("truck_id").isNotNull())
        .groupBy("truck_id", time_bucket("_ingest_ts", SILENCE_SECONDS).alias("period"))
        .agg(
            F.min("_ingest_ts").alias("heard_ts"),
            F.max("_ingest_ts").alias("last_heard_ts"),
        )
    )
    truck_window = Window.partitionBy(*TRUCK_KEY).orderBy("period")
    gaps = state.unionByName(activity_periods, allowMissingColumns=True).withColumns(
        {
            "alert_ts": add_seconds("last_heard_ts", SILENCE_SECONDS),
            "resumed_ts": F.lead("heard_ts").over(truck_window),
            "was_silent": F.coalesce("is_silent", F.lit(False)),
        }
    )
    is_overdue = F.coalesce("resumed_ts", as_of_ts) > F.col("alert_ts")
    return gaps.withColumn("is_silent", F.col("was_silent") | is_overdue)


def stream_silence_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay a dataset's raw events through the job and return the alerts."""
    namespace = Namespace.temporary(spark)
    for _ in replay_bronze(namespace, datasets.load(spark, data_dir, "bronze_events")):
        watch_for_silence(namespace)
    return namespace.table(JOB).read().drop("alert_date")
