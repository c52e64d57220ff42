"""End-to-end load of one namespace, from landed files to the daily summary."""

from pyspark.sql import DataFrame, SparkSession

from fleetlens.jobs.bronze import load_bronze
from fleetlens.jobs.gold import build_gold, read_gold
from fleetlens.jobs.register import seed_register
from fleetlens.jobs.silver import load_silver
from fleetlens.sources.datasets import load
from fleetlens.sources.landing import land_files
from fleetlens.sources.namespace import Namespace


def run_full_load(namespace: Namespace, evolve: bool = False) -> int:
    """Run Bronze, Silver and Gold in order, stopping at the first failure; return Gold's row count.

    Seed the register first, or the events are loaded without truck attributes. With `evolve`, new
    fields in the landed files are added as columns to Bronze and Silver.
    """
    load_bronze(namespace, evolve=evolve)
    load_silver(namespace)
    return build_gold(namespace)


def landing_to_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land a dataset's files in a temporary namespace, run the full load and return Gold."""
    namespace = Namespace.temporary(spark)
    seed_register(namespace, load(spark, data_dir, "truck_details"))
    land_files(namespace, load(spark, data_dir, "landing_files"))
    run_full_load(namespace)
    return read_gold(namespace)
