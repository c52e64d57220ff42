"""Erase former drivers' names while preserving their trucks' events and aggregates."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.jobs.gold import build_gold
from fleetlens.jobs.maintenance import prepare_rewrite, rewrite_silver
from fleetlens.jobs.silver import create_namespace_with_history
from fleetlens.operators.joins import lookup_join
from fleetlens.session import materialize
from fleetlens.sources.history import all_events
from fleetlens.sources.namespace import Namespace
from fleetlens.sources.tables import Table, distinct_dates, date_partition_filter

log = logging.getLogger(__name__)


def erase_former_drivers(namespace: Namespace) -> DataFrame:
    """Set `driver` to null in Silver, its archive and Gold for drivers not in the register.

    Names are trimmed and upper-cased for comparison. Erased names are removed from every file of
    the three tables, and rerunning completes an interrupted run. Reports and live tables keep the
    names until their next refresh. Returns the `erased_events` count per truck and date.
    """
    register = namespace.register.read()
    prepare_rewrite(namespace)
    events = all_events(namespace)
    former_drivers = _find_former_drivers(events, register)
    erased_counts = lookup_join(
        events, former_drivers, ["driver"], "left_semi"
    ).groupBy("truck_id", "event_date")
    erased_counts = materialize(erased_counts.agg(F.count("*").alias("erased_events")))

    if redacted := _redact_affected_partitions(namespace.archive, former_drivers):
        rebalanced = redacted.hint("rebalance", "event_date")
        namespace.archive.replace_partitions(
            rebalanced, "event_date", expected_rows=redacted.count()
        )
    if redacted := _redact_affected_partitions(namespace.silver, former_drivers):
        rewrite_silver(namespace, redacted, expected_rows=redacted.count())
    if namespace.gold.exists():
        namespace.gold.finish_interrupted_write()
        if not _find_former_drivers(namespace.gold.read(), register).isEmpty():
            build_gold(namespace)
        # Gold retains its previous version for running queries. Rewrite it to purge that version.
        namespace.gold.replace(namespace.gold.read(), "event_date")
    log.info("Erased the former drivers of %s", namespace.name)
    return erased_counts


def _find_former_drivers(df: DataFrame, register: DataFrame) -> DataFrame:
    """Return the distinct `driver` values whose normalised name is not in the register."""
    normalised_name = F.upper(F.trim("driver")).alias("name")
    drivers = df.select("driver").dropna().distinct().select("driver", normalised_name)
    return materialize(
        drivers.join(register.select(normalised_name).distinct(), "name", "left_anti")
    )


def _redact_affected_partitions(
    table: Table, former_drivers: DataFrame
) -> DataFrame | None:
    """Return the affected date partitions with former drivers nulled, or None if there are none."""
    if not table.exists():
        return None
    df = table.read()
    flagged_drivers = former_drivers.select("driver", F.lit(True).alias("_has_left"))
    if not (
        dates := distinct_dates(
            lookup_join(df, flagged_drivers, ["driver"], "left_semi"), "event_date"
        )
    ):
        return None
    joined = lookup_join(
        df.where(date_partition_filter("event_date", dates)),
        flagged_drivers,
        ["driver"],
    )
    redacted_driver = F.when(F.col("_has_left").isNull(), F.col("driver"))
    return joined.withColumn("driver", redacted_driver).select(*df.columns)


def former_driver_erasure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Erase former drivers from a dataset's Silver and Gold and return each one's event counts."""
    namespace = create_namespace_with_history(spark, data_dir)
    build_gold(namespace)
    erased_counts = erase_former_drivers(namespace)

    keys = ["truck_id", "event_date", "driver"]
    gold_counts = namespace.gold.read().select(
        *keys, F.col("total_events").alias("gold_events")
    )
    combined = namespace.silver.read().select(*keys, F.lit(1).alias("silver_events"))
    for df in (erased_counts, gold_counts):
        combined = combined.unionByName(df, allowMissingColumns=True)
    totals = (
        F.coalesce(F.sum(name), F.lit(0)).alias(name)
        for name in combined.columns[len(keys) :]
    )
    return combined.groupBy(*keys).agg(*totals)
