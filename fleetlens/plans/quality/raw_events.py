"""Data quality checks and load reconciliation for raw Bronze events."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlens.functions.readings import (
    INVALID_LATITUDE,
    INVALID_LONGITUDE,
    has_valid_position,
    rejection_reason,
)
from fleetlens.functions.times import (
    HOUR_SECONDS,
    parse_event_time,
    time_bucket,
    utc_date,
)
from fleetlens.operators.joins import lookup_join
from fleetlens.schemas import BRONZE_COLUMNS, EVENT_COLUMNS, LOAD_ID
from fleetlens.session import materialize
from fleetlens.sources.datasets import load, load_all

BASELINE_HOURS = 24
ALERT_MIN_REJECTED = 10
ALERT_FACTOR = 3


def repeated_events(bronze: DataFrame) -> DataFrame:
    """Return valid rows with a duplicate event id, with counts of copies and distinct readings."""
    valid_events = bronze.where(has_valid_position() & F.col("event_id").isNotNull())
    duplicate_ids = materialize(
        valid_events.groupBy(*EVENT_COLUMNS)
        .count()
        .groupBy("event_id")
        .agg(F.sum("count").alias("copies"), F.count("*").alias("variants"))
        .where(F.col("copies") > 1)
    )
    return lookup_join(
        valid_events.select(*BRONZE_COLUMNS), duplicate_ids, ["event_id"], "inner"
    )


def count_load_outcomes_per_file(bronze: DataFrame, history: DataFrame) -> DataFrame:
    """Count each file's rows by outcome, simulating daily batch loads on top of `history`."""
    file_counts = bronze.groupBy("_source_file").agg(
        F.count("*").alias("bronze_rows"),
        F.count_if(~has_valid_position()).alias("quarantined"),
    )
    # Deduplicate to one row per event id and batch date.
    deduplicated = (
        bronze.where(has_valid_position())
        .groupBy("event_id", utc_date("_ingest_ts").alias("batch_date"))
        .agg(
            F.min(F.struct("_ingest_ts", "_source_file"))["_source_file"].alias(
                "_source_file"
            )
        )
    )
    loaded_ids = history.dropna(subset=["event_id"]).select(
        "event_id", F.lit(True).alias("in_history")
    )
    first_batch_date = F.min("batch_date").over(Window.partitionBy("event_id"))
    is_already_loaded = F.col("in_history").isNotNull() | (
        F.col("batch_date") > first_batch_date
    )
    outcomes = (
        deduplicated.join(loaded_ids, "event_id", "left")
        .withColumn("is_known", F.col("event_id").isNotNull() & is_already_loaded)
        .groupBy("_source_file")
        .agg(
            F.count_if("is_known").alias("already_loaded"),
            F.count_if(~F.col("is_known")).alias("inserted"),
        )
    )
    file_outcomes = file_counts.join(outcomes, "_source_file", "left").fillna(0)
    duplicate_count = F.expr(
        "bronze_rows - quarantined - already_loaded - inserted"
    ).alias("batch_copies")
    return file_outcomes.select(
        "_source_file",
        "bronze_rows",
        "quarantined",
        duplicate_count,
        "already_loaded",
        "inserted",
    )


def fates_of_loaded_files(bronze: DataFrame, silver: DataFrame) -> DataFrame:
    """Count each file's rows by outcome, simulating daily loads onto Silver's imported history."""
    return count_load_outcomes_per_file(bronze, silver.where(F.col(LOAD_ID).isNull()))


def tracker_faults(bronze: DataFrame) -> DataFrame:
    """Count faults by type for each truck to find the devices that need service."""
    fault_counts = bronze.groupBy("truck_id").agg(
        F.count("*").alias("events"),
        F.count_if(rejection_reason() == INVALID_LATITUDE).alias("bad_latitude"),
        F.count_if(rejection_reason() == INVALID_LONGITUDE).alias("bad_longitude"),
        F.count_if(parse_event_time("event_ts").isNull()).alias("bad_time"),
        F.count_if(F.col("speed_kmh").isNull()).alias("missing_speed"),
        F.count_if(F.col("event_id").isNull()).alias("missing_id"),
        (F.count("event_id") - F.count_distinct("event_id")).alias("extra_copies"),
    )
    return fault_counts.withColumn(
        "rejected_share", F.expr("(bad_latitude + bad_longitude) / events")
    )


def hourly_rejection_rates(bronze: DataFrame) -> DataFrame:
    """Compute hourly rejection rates and flag spikes above the trailing 24-hour baseline."""
    hourly_counts = bronze.groupBy(
        time_bucket("_ingest_ts", HOUR_SECONDS).alias("hour")
    ).agg(
        F.count("*").alias("events"),
        F.count_if(~has_valid_position()).alias("rejected"),
    )
    # Explode each hour into the baseline windows it belongs to, which avoids a global sort.
    exploded = hourly_counts.withColumn(
        "ahead", F.explode(F.sequence(F.lit(0), F.lit(BASELINE_HOURS)))
    )
    is_current_hour = F.col("ahead") == 0
    totals = exploded.groupBy((F.col("hour") + F.col("ahead")).alias("hour")).agg(
        *(
            F.sum(F.when(is_current_hour, F.col(name))).alias(name)
            for name in ("events", "rejected")
        ),
        F.sum(F.when(~is_current_hour, F.col("events"))).alias("earlier_events"),
        F.sum(F.when(~is_current_hour, F.col("rejected"))).alias("earlier_rejected"),
    )
    # Cross-multiply as decimals to compare the two rates exactly.
    rejected, events = (
        F.col(name).cast("decimal(20, 0)") for name in ("rejected", "events")
    )
    is_spike = rejected * F.col("earlier_events") > ALERT_FACTOR * events * F.col(
        "earlier_rejected"
    )
    return totals.where(F.col("events").isNotNull()).select(
        F.timestamp_seconds(F.col("hour") * HOUR_SECONDS).alias("hour_start"),
        "events",
        "rejected",
        F.try_divide("rejected", "events").alias("rate"),
        F.try_divide("earlier_rejected", "earlier_events").alias("baseline_rate"),
        F.coalesce((rejected >= ALERT_MIN_REJECTED) & is_spike, F.lit(False)).alias(
            "alert"
        ),
    )


def duplicate_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """List a dataset's duplicate Bronze events to check whether rows with the same id conflict."""
    return repeated_events(load(spark, data_dir, "bronze_events"))


def load_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile a dataset's Bronze row counts with load outcomes to verify no rows are lost."""
    return count_load_outcomes_per_file(
        *load_all(spark, data_dir, "bronze_events", "silver_history")
    )


def tracker_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count faults per truck in a dataset's Bronze events to plan tracker repairs."""
    return tracker_faults(load(spark, data_dir, "bronze_events"))


def rejection_rate_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag hours in which a dataset's rejection rate spikes, e.g. after a bad firmware update."""
    return hourly_rejection_rates(load(spark, data_dir, "bronze_events"))
