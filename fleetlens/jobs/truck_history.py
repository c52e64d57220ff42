"""Build the SCD Type 2 history of each truck from the register's change feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.jobs.register import CHANGE_ORDER, CHANGED_ATTRIBUTES
from fleetlens.operators.ordered import with_previous, with_running_aggregates
from fleetlens.operators.tracks import TRUCK_KEY, track_events
from fleetlens.session import materialize
from fleetlens.sources.datasets import load, load_all
from fleetlens.sources.namespace import Namespace

VERSIONS_TABLE = "truck_versions"


def compute_scd2_versions(changes: DataFrame) -> DataFrame:
    """Return one row per truck and period of unchanged attributes; `valid_to` is exclusive."""
    effective_changes = materialize(
        changes.groupBy("truck_id", F.col("changed_ts").alias("valid_from")).agg(
            F.max_by(F.struct(*CHANGED_ATTRIBUTES), "change_id").alias("attributes")
        )
    )
    lagged = with_previous(effective_changes, TRUCK_KEY, ["valid_from"], ["attributes"])
    version_starts = lagged.where(
        ~F.col("attributes").eqNullSafe(F.col("previous_attributes"))
    )
    periods = with_running_aggregates(
        materialize(version_starts.select(*effective_changes.columns)),
        TRUCK_KEY,
        ["valid_from"],
        before={"earlier_versions": (F.sum, F.lit(1))},
        after={"valid_to": (F.min, "valid_from")},
    )
    version = (F.col("earlier_versions") + 1).cast("int").alias("version")
    return periods.select("truck_id", version, "valid_from", "valid_to", "attributes.*")


def build_versions(namespace: Namespace, changes: DataFrame | None = None) -> None:
    """Rebuild the history table from `changes`, which defaults to the namespace's change feed."""
    changes = namespace.truck_changes.read() if changes is None else changes
    namespace.table(VERSIONS_TABLE).replace(compute_scd2_versions(changes))


def assignments_at_event_time(
    events: DataFrame, changes: DataFrame, register: DataFrame
) -> DataFrame:
    """Return the driver and depot in effect at each event's time, and the assignment's source.

    This as-of join unions a truck's register row, changes and events into one sorted timeline and
    forward-fills the latest assignment, so cost scales with the inputs' sum, not their product.
    """

    def select_assignments(df: DataFrame, source: str) -> DataFrame:
        values = F.struct(
            *CHANGE_ORDER, F.lit(source).alias("source"), "driver", "home_depot"
        )
        return df.select(
            "truck_id", F.col("changed_ts").alias("event_ts"), values.alias("set")
        )

    null_cols = {
        "changed_ts": F.lit(None).cast("timestamp"),
        "change_id": F.lit(None).cast("bigint"),
    }
    initial_assignments = select_assignments(
        register.withColumns(null_cols), "register"
    )
    # Nulls sort first: the register precedes all changes; on timestamp ties, changes precede events.
    timeline = (
        track_events(events)
        .select("event_id", "truck_id", "event_ts")
        .unionByName(select_assignments(changes, "change"), allowMissingColumns=True)
        .unionByName(initial_assignments, allowMissingColumns=True)
        .withColumn("change_id", F.col("set.change_id"))
    )
    order_by = ["event_ts", "event_id", "change_id"]
    aggs = {"in_force": (F.max, "set")}
    filled = with_running_aggregates(
        timeline, TRUCK_KEY, order_by, before=aggs, has_free_text=True
    )
    return filled.where(F.col("event_id").isNotNull()).select(
        "event_id",
        "truck_id",
        "event_ts",
        F.coalesce("in_force.source", F.lit("unknown")).alias("source"),
        "in_force.change_id",
        "in_force.driver",
        "in_force.home_depot",
    )


def truck_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the history table from a dataset's change feed and return it."""
    namespace = Namespace.temporary(spark)
    build_versions(namespace, load(spark, data_dir, "truck_changes"))
    return namespace.table(VERSIONS_TABLE).read()


def driver_at_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute a dataset's events to the driver at event time, as changes often arrive late."""
    tables = load_all(
        spark, data_dir, "silver_history", "truck_changes", "truck_details"
    )
    return assignments_at_event_time(*tables)
