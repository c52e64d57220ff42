"""Route events that arrive behind the watermark to a side table instead of dropping them.

Spark's built-in watermark silently drops late events, so this job maintains its own.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.functions.readings import has_valid_position
from fleetlens.functions.times import HOUR_SECONDS, add_seconds, seconds_between
from fleetlens.jobs.silver import with_parsed_time
from fleetlens.sources import datasets
from fleetlens.sources.namespace import Namespace
from fleetlens.sources.replay import replay_bronze_by_date
from fleetlens.sources.tables import Load
from fleetlens.streaming.runner import consume_bronze

JOB = "late_routing"
LATE_TABLE = "late_events"
ON_TIME_TABLE = "on_time_events"
WATERMARK_TABLE = "routing_watermark"


def route_late_events(namespace: Namespace, delay_seconds: int = HOUR_SECONDS) -> None:
    """Append each valid, timestamped raw event to `late_events` or `on_time_events`.

    A batch's watermark is the maximum event time of all previous batches minus `delay_seconds`.
    The new watermark is committed last, so a replayed batch sees the same value as before.
    """
    watermark_table = namespace.table(WATERMARK_TABLE)

    def process_batch(batch_df: DataFrame, load: Load) -> None:
        if watermark_table.was_replaced_by(load):
            return
        state = watermark_table.read_or_empty("watermark_ts timestamp")
        watermark_micros = state.agg(F.max(F.unix_micros("watermark_ts"))).first()[0]
        watermark = F.timestamp_micros(F.lit(watermark_micros).cast("bigint"))
        events = with_parsed_time(batch_df.where(has_valid_position())).dropna(
            subset=["event_ts"]
        )

        is_late = F.coalesce(F.col("event_ts") < watermark, F.lit(False))
        lateness_cols = {
            "batch_date": F.col("_ingest_date"),
            "watermark_ts": watermark,
            "late_seconds": seconds_between("event_ts", watermark),
        }
        late_events = events.where(is_late).withColumns(lateness_cols)
        namespace.table(LATE_TABLE).append(late_events, "_ingest_date", load)
        namespace.table(ON_TIME_TABLE).append(
            events.where(~is_late), "_ingest_date", load
        )

        candidates = state.union(events.select(add_seconds("event_ts", -delay_seconds)))
        next_watermark = candidates.agg(F.max("watermark_ts").alias("watermark_ts"))
        watermark_table.replace(next_watermark, load=load)

    consume_bronze(namespace, JOB, process_batch)


def stream_late_routing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay a dataset's raw events day by day through the job and return the late events."""
    namespace = Namespace.temporary(spark)
    for _ in replay_bronze_by_date(
        namespace, datasets.load(spark, data_dir, "bronze_events")
    ):
        route_late_events(namespace)
    late_events = namespace.table(LATE_TABLE).read()
    return late_events.select(
        "event_id", "truck_id", "event_ts", "batch_date", "watermark_ts", "late_seconds"
    )
