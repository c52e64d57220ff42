"""Truck register jobs: seeding, schema migration and upserts from the change feed."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StringType, StructField

from fleetlens.schemas import REGISTER_SCHEMA, TRUCK_ATTRIBUTES
from fleetlens.sources import datasets
from fleetlens.sources.namespace import Namespace
from fleetlens.sources.replay import replay_truck_changes
from fleetlens.sources.tables import Load
from fleetlens.streaming.runner import process_available_batches

log = logging.getLogger(__name__)

# The last change in this sort order determines a truck's current state.
CHANGE_ORDER = ["changed_ts", "change_id"]
CHANGED_ATTRIBUTES = [*TRUCK_ATTRIBUTES, "vehicle_type"]


def read_truck_attributes(namespace: Namespace) -> DataFrame:
    """Return the current register with `truck_id` first, or an empty DataFrame if not seeded."""
    return namespace.register.read_or_empty(REGISTER_SCHEMA).drop(*CHANGE_ORDER)


def seed_register(namespace: Namespace, trucks: DataFrame) -> int:
    """Create the register if needed, insert new trucks and return the inserted count.

    Existing trucks are never updated. A null or duplicate `truck_id` rejects the entire input:
    Parquet has no key constraints, and a duplicate truck would duplicate its events in Silver.
    """
    register = namespace.register
    register.create(REGISTER_SCHEMA)
    existing = register.read().select("truck_id", F.lit(True).alias("known"))
    key_counts = trucks.groupBy("truck_id").count().join(existing, "truck_id", "left")
    invalid_key_count, new_truck_count = key_counts.agg(
        F.count_if(F.col("truck_id").isNull() | (F.col("count") > 1)),
        F.count_if(F.col("known").isNull()),
    ).first()
    if invalid_key_count:
        raise ValueError(
            "Every truck needs a truck_id of its own; nothing was inserted"
        )
    if new_truck_count:
        register.append(trucks.join(existing, "truck_id", "left_anti"))
    log.info("Inserted %d trucks into %s", new_truck_count, register.name)
    return new_truck_count


def add_register_column(
    namespace: Namespace, name: str = "vehicle_type", data_type: DataType = StringType()
) -> bool:
    """Add a nullable column unless it already exists (case-insensitive); return True if added."""
    added = bool(namespace.register.add_columns([StructField(name, data_type)]))
    outcome = "was added" if added else "exists and was skipped"
    log.info("Column %s of %s %s", name, namespace.register.name, outcome)
    return added


def get_latest_vehicle_types(changes: DataFrame) -> DataFrame:
    """Return each truck's latest non-null `vehicle_type` as `known_type`."""
    latest = F.max_by("vehicle_type", F.struct(*CHANGE_ORDER)).alias("known_type")
    return (
        changes.where(F.col("vehicle_type").isNotNull()).groupBy("truck_id").agg(latest)
    )


def backfill_vehicle_types(namespace: Namespace, changes: DataFrame) -> None:
    """Add `vehicle_type` to the register if needed and backfill it from the change feed."""
    add_register_column(namespace)
    joined = namespace.register.read().join(
        get_latest_vehicle_types(changes), "truck_id", "left"
    )
    backfilled = joined.withColumn(
        "vehicle_type", F.coalesce("known_type", "vehicle_type")
    )
    namespace.register.replace(backfilled.drop("known_type"))


def merge_changes(register: DataFrame, changes: DataFrame) -> DataFrame:
    """Merge changes into the register. Backdated or duplicate changes never overwrite newer ones."""
    update_cols = [*CHANGED_ATTRIBUTES, "change_id", "changed_ts"]
    passthrough_cols = [
        name
        for name in register.columns
        if name.lower() not in ("truck_id", *update_cols)
    ]
    versions = register.unionByName(
        changes.select("truck_id", *update_cols), allowMissingColumns=True
    )
    latest = versions.groupBy("truck_id").agg(
        F.max_by(F.struct(*update_cols), F.struct(*CHANGE_ORDER)).alias("_latest"),
        *(F.max(name).alias(name) for name in passthrough_cols),
    )
    return latest.select("truck_id", "_latest.*", *passthrough_cols)


def apply_truck_changes(namespace: Namespace) -> None:
    """Upsert unprocessed changes from `truck_changes` into the register, then stop."""
    register = namespace.register
    register.create(REGISTER_SCHEMA)
    changes = namespace.truck_changes.stream()
    register.add_columns(
        changes.select(*CHANGED_ATTRIBUTES, "change_id", "changed_ts").schema
    )

    def upsert(batch: DataFrame, load: Load) -> None:
        register.replace(merge_changes(register.read(), batch), load=load)

    process_available_batches(namespace, "truck_changes", changes, upsert)


def seed_truck_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge a dataset's roster into its register and return the register."""
    namespace = _create_namespace_with_register(spark, data_dir)
    seed_register(namespace, datasets.load(spark, data_dir, "truck_roster"))
    return namespace.register.read()


def migrate_vehicle_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate a dataset's register three times to simulate repeated deployments, and return it."""
    namespace = _create_namespace_with_register(spark, data_dir)
    for name in ("vehicle_type", "vehicle_type", "VEHICLE_TYPE"):
        add_register_column(namespace, name)
    return namespace.register.read()


def truck_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream a dataset's change feed into its register and return the register."""
    namespace = _create_namespace_with_register(spark, data_dir)
    for _ in replay_truck_changes(
        namespace, datasets.load(spark, data_dir, "truck_changes")
    ):
        apply_truck_changes(namespace)
    return namespace.register.read()


def _create_namespace_with_register(spark: SparkSession, data_dir: str) -> Namespace:
    namespace = Namespace.temporary(spark)
    seed_register(namespace, datasets.load(spark, data_dir, "truck_details"))
    return namespace
