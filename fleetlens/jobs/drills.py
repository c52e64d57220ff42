"""Operational drills for restarts, crash recovery, reprocessing and schema migrations.

Each drill runs the production jobs on an exported dataset in a temporary namespace and reports the
resulting table state. Run them to validate a new cluster or file system before relying on it.
"""

from functools import reduce

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.functions.times import utc_date
from fleetlens.jobs.bronze import load_bronze
from fleetlens.jobs.register import backfill_vehicle_types, seed_register
from fleetlens.jobs.silver import (
    WRITE_STAGES,
    SilverOptions,
    load_silver,
    create_namespace_with_history,
)
from fleetlens.sources.datasets import load
from fleetlens.sources.landing import file_name, land_files
from fleetlens.sources.namespace import Namespace
from fleetlens.sources.replay import import_bronze, replay_bronze_by_date
from fleetlens.sources.tables import distinct_dates

_INJECTED_CRASH_MESSAGE = "Crash planned by a recovery drill"


def load_silver_with_injected_crashes(
    namespace: Namespace, crash_stages: list[str]
) -> None:
    """Run the Silver load, injecting a crash and restarting after each write in `crash_stages`.

    Each stage is removed from the list once its crash has been triggered.
    """

    def inject_crash(stage: str) -> None:
        if stage in crash_stages:
            crash_stages.remove(stage)
            raise RuntimeError(f"{_INJECTED_CRASH_MESSAGE}, after the {stage} write")

    while True:
        try:
            return load_silver(namespace, SilverOptions(after_write=inject_crash))
        except StreamingQueryException as exc:
            if _INJECTED_CRASH_MESSAGE not in str(exc):
                raise


def bronze_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load earlier files, then the last day's, then rerun; report which run loaded each file."""
    namespace = Namespace.temporary(spark)
    files = load(spark, data_dir, "landing_files")
    last_day = files.agg(F.max(utc_date("arrived_ts"))).first()[0]
    is_before_last_day = utc_date("arrived_ts") < F.lit(last_day)

    land_files(namespace, files.where(is_before_last_day))
    load_bronze(namespace)
    loaded_at = F.unix_micros("_ingest_ts")
    first_run_end = namespace.bronze.read().agg(F.max(loaded_at)).first()[0]
    land_files(namespace, files.where(~is_before_last_day))
    load_bronze(namespace)
    load_bronze(namespace)

    run_number = F.when(loaded_at <= F.lit(first_run_end), 1).otherwise(2)
    return (
        namespace.bronze.read()
        .groupBy(
            file_name("_source_file").alias("file_name"), run_number.alias("load_run")
        )
        .agg(F.count("*").alias("row_count"))
    )


def silver_crash_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load Silver day by day, crashing once after each write stage; return daily row counts."""
    namespace = Namespace.temporary(spark)
    seed_register(namespace, load(spark, data_dir, "truck_details"))
    crash_stages = list(WRITE_STAGES)
    for _ in replay_bronze_by_date(namespace, load(spark, data_dir, "bronze_events")):
        load_silver_with_injected_crashes(namespace, crash_stages)

    batch_dates = F.lit(distinct_dates(namespace.bronze.read(), "_ingest_date")).cast(
        "array<date>"
    )
    ingest_date = utc_date("_ingest_ts").alias("batch_date")
    outputs = [
        namespace.quarantine.read().select(
            ingest_date, F.lit(True).alias("quarantined")
        ),
        namespace.silver.read().select(ingest_date, F.lit(True).alias("loaded")),
        namespace.metrics.read().select(
            F.get(batch_dates, F.col("batch_id").cast("int")).alias("batch_date"),
            "silver_inserted_count",
        ),
    ]
    combined = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), outputs
    )
    return combined.groupBy("batch_date").agg(
        F.count("quarantined").alias("quarantine_rows"),
        F.count("loaded").alias("silver_rows"),
        F.count("silver_inserted_count").alias("metrics_rows"),
        F.sum("silver_inserted_count").alias("silver_inserted_count"),
    )


def silver_reprocess(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process all of Bronze twice with separate checkpoints; report row counts after each pass."""
    namespace = create_namespace_with_history(spark, data_dir)
    import_bronze(namespace, load(spark, data_dir, "bronze_events"))

    def count_rows_with_id() -> int:
        return namespace.silver.read().where(F.col("event_id").isNotNull()).count()

    results = []
    prev_processed = 0
    prev_id_count = count_rows_with_id()
    for pass_number in (1, 2):
        load_silver(namespace, SilverOptions(checkpoint=f"silver_pass_{pass_number}"))
        processed = (
            namespace.metrics.read().agg(F.sum("processed_count")).first()[0] or 0
        )
        id_count = count_rows_with_id()
        quarantined = namespace.quarantine.read().count()
        results.append(
            (
                pass_number,
                processed - prev_processed,
                id_count - prev_id_count,
                id_count,
                quarantined,
            )
        )
        prev_processed = processed
        prev_id_count = id_count
    return spark.createDataFrame(
        results,
        "pass_number int, processed_count bigint, inserted_ids bigint, silver_id_rows bigint, "
        "quarantine_rows bigint",
    )


def silver_load_across_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add `vehicle_type` to the register, load Silver, and count its rows per truck and type."""
    namespace = create_namespace_with_history(spark, data_dir)
    backfill_vehicle_types(namespace, load(spark, data_dir, "truck_changes"))
    import_bronze(namespace, load(spark, data_dir, "bronze_events"))
    load_silver(namespace)
    by_truck_and_type = namespace.silver.read().groupBy("truck_id", "vehicle_type")
    return by_truck_and_type.agg(F.count("*").alias("events"))
