"""Populate a test environment with a stratified sample of trucks and their full event history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.jobs.register import seed_register
from fleetlens.jobs.silver import import_history
from fleetlens.operators.joins import lookup_join
from fleetlens.operators.ordered import with_row_number
from fleetlens.session import materialize
from fleetlens.sources.datasets import load_all
from fleetlens.sources.namespace import Namespace

TRUCK_SAMPLING_INTERVAL = 10


def sample_trucks_by_region(
    register: DataFrame, seed: int, interval: int = TRUCK_SAMPLING_INTERVAL
) -> DataFrame:
    """Flag one in every `interval` trucks per region, rounded up, as `sampled`.

    Trucks are ranked within each region by a seeded hash of their id, so the sample does not depend
    on row order or partitioning.
    """
    hashed = register.withColumn(
        "_draw", F.xxhash64(F.lit(seed).cast("bigint"), "truck_id")
    )
    ranked = with_row_number(hashed, ["region"], ["_draw", "truck_id"], "_rank")
    sample_sizes = register.groupBy("region").agg(
        F.ceil(F.count("*") / interval).alias("_quota")
    )
    return lookup_join(ranked, sample_sizes, ["region"], null_safe=True).select(
        *register.columns, (F.col("_rank") <= F.col("_quota")).alias("sampled")
    )


def copy_sample(
    register: DataFrame, events: DataFrame, target: Namespace, seed: int
) -> DataFrame:
    """Initialize the register and Silver in `target` from a sample; return row counts per truck."""
    flagged = materialize(sample_trucks_by_region(register, seed))
    sample = flagged.where("sampled").drop("sampled")
    import_history(
        target,
        lookup_join(events, sample.select("truck_id"), ["truck_id"], "left_semi"),
    )
    seed_register(target, sample)

    report = flagged.select("truck_id", "region", "sampled")
    for count_col, df in (("events", events), ("copied_events", target.silver.read())):
        counts = df.groupBy("truck_id").agg(F.count("*").alias(count_col))
        report = report.join(counts, "truck_id", "left").fillna(0, count_col)
    return report.select("truck_id", "region", "events", "sampled", "copied_events")


def sample_fleet_for_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy a sample of a dataset's fleet into a temporary namespace; return a per-truck report."""
    register, events = load_all(spark, data_dir, "truck_details", "silver_history")
    return copy_sample(register, events, Namespace.temporary(spark), seed=0)
