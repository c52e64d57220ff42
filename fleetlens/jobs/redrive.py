"""Redrive quarantined events whose coordinates can be repaired."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField

from fleetlens.functions.readings import MAX_LATITUDE, MAX_LONGITUDE, is_within_bound
from fleetlens.jobs.silver import (
    ARRIVAL_ORDER,
    append_to_silver,
    load_silver,
    create_namespace_with_history,
    with_parsed_time,
)
from fleetlens.operators.dedup import COPY_COUNT_COL, deduplicate
from fleetlens.schemas import EVENT_COLUMNS
from fleetlens.sources.datasets import load
from fleetlens.sources.namespace import Namespace
from fleetlens.sources.replay import import_bronze
from fleetlens.sources.tables import Load
from fleetlens.streaming.runner import process_available_batches

log = logging.getLogger(__name__)


def repair_events(rejected: DataFrame) -> DataFrame:
    """Return the first repairable row per event id, with corrected coordinates and a `repair` type.

    WRAPPED means the longitude used the 0 to 360 range; SWAPPED means lat and lon were transposed.
    """
    lat, lon = F.col("lat"), F.col("lon")
    is_wrapped = (
        is_within_bound("lat", MAX_LATITUDE) & (lon > MAX_LONGITUDE) & (lon <= 360)
    )
    is_swapped = (
        ~is_within_bound("lat", MAX_LATITUDE)
        & is_within_bound("lat", MAX_LONGITUDE)
        & is_within_bound("lon", MAX_LATITUDE)
    )
    repairable = rejected.where(
        F.col("event_id").isNotNull() & (is_wrapped | is_swapped)
    )
    deduplicated = deduplicate(repairable, ["event_id"], ARRIVAL_ORDER).drop(
        COPY_COUNT_COL
    )
    return deduplicated.withColumns(
        {
            "lat": F.when(is_wrapped, lat).otherwise(lon),
            "lon": F.when(is_wrapped, lon - 360).otherwise(lat),
            "repair": F.when(is_wrapped, "WRAPPED").otherwise("SWAPPED"),
        }
    )


def redrive_quarantine(namespace: Namespace, by_parsed_time: bool = False) -> int:
    """Load newly quarantined events that can be repaired into Silver and return their count.

    Previously loaded ids are skipped, even if since archived. Duplicates that arrived together are
    ordered by the raw timestamp string, or by its parsed value if `by_parsed_time` is set. Silver
    records the repair type. The quarantine is left unchanged as an audit trail of what trackers sent.
    """
    recovered_counts = []

    def redrive_batch(batch: DataFrame, load: Load) -> None:
        if not by_parsed_time:
            batch = batch.withColumn("event_ts", F.col("_event_ts_text"))
        repaired = repair_events(batch.drop("rejection_reason", "_quarantine_ts"))
        with_raw_ts = repaired.withColumn("event_ts", F.col("_event_ts_text")).drop(
            "_event_ts_text"
        )
        recovered_counts.append(
            append_to_silver(namespace, with_parsed_time(with_raw_ts), batch, load)
        )

    namespace.silver.add_columns([StructField("repair", StringType())])
    process_available_batches(
        namespace, "redrive", namespace.quarantine.stream(), redrive_batch
    )
    log.info(
        "Recovered %d events from %s", sum(recovered_counts), namespace.quarantine.name
    )
    return sum(recovered_counts)


def quarantine_redrive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load a dataset's raw events, redrive the quarantine and return the recovered events."""
    namespace = create_namespace_with_history(spark, data_dir)
    import_bronze(namespace, load(spark, data_dir, "bronze_events"))
    load_silver(namespace)
    redrive_quarantine(namespace)
    recovered = namespace.silver.read().where(F.col("repair").isNotNull())
    return recovered.select(*EVENT_COLUMNS, "repair", "region")
