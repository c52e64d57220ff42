"""A namespace groups the database, tables and files of one environment, such as dev or prod."""

import re
from uuid import uuid4

from pyspark.sql import SparkSession

from fleetlens.session import create_scratch_dir
from fleetlens.sources.catalog import sql_string_literal
from fleetlens.sources.files import HadoopFileSystem
from fleetlens.sources.tables import Table

SESSION_CATALOG = "spark_catalog"


class Namespace:
    """The database `catalog.name` and its storage directory `root/name`.

    root/name/landing       raw JSON files from trackers
    root/name/tables        one directory per table
    root/name/checkpoints   one directory per streaming job
    root/name/models        trained models
    root/name/exports       files for downstream tools
    """

    def __init__(
        self, spark: SparkSession, root: str, name: str, catalog: str = SESSION_CATALOG
    ):
        if not re.fullmatch(r"[a-z][a-z0-9_]*", name):
            raise ValueError(
                f"A namespace is named with a-z, 0-9 and underscores, not {name!r}"
            )
        if not re.fullmatch(r"\w+", catalog):
            raise ValueError(
                f"A catalog is named with letters, digits and _, not {catalog!r}"
            )
        self.spark = spark
        self.root = root
        self.name = name
        self.catalog = catalog
        self._database = f"`{catalog}`.`{name}`"
        self.files = HadoopFileSystem(spark, root)
        self.folder = self.files.qualified(f"{root}/{name}")
        self.landing = f"{self.folder}/landing"
        self._tables: dict[str, Table] = {}
        self._create_database()

        self.bronze = self.table("bronze_gps_events")
        self.silver = self.table("silver_gps_events")
        self.archive = self.table("silver_archive")
        self.quarantine = self.table("quarantine_gps_events")
        self.metrics = self.table("gps_quality_metrics")
        self.gold = self.table("truck_daily_summary")
        self.register = self.table("truck_details")
        self.truck_changes = self.table("truck_changes")
        self.depots = self.table("depots")

    @classmethod
    def temporary(cls, spark: SparkSession) -> "Namespace":
        """Create a namespace in shared scratch storage, with files deleted on application exit."""
        return cls(spark, create_scratch_dir(spark), f"temporary_{uuid4().hex}")

    def table(self, name: str) -> Table:
        if name not in self._tables:
            table_dir = f"{self.folder}/tables/{name}"
            self._tables[name] = Table(
                self.spark, f"{self._database}.`{name}`", table_dir
            )
        return self._tables[name]

    def table_names(self) -> list[str]:
        """Return the names of the existing tables."""
        dir_names = self.files.names(f"{self.folder}/tables")
        return [name for name in dir_names if self.table(name).exists()]

    def checkpoint(self, job_name: str) -> str:
        return f"{self.folder}/checkpoints/{job_name}"

    def _create_database(self) -> None:
        """Create the database if needed; raise if an unrelated database has the same name."""
        comment = f"fleetlens namespace in {self.folder}"
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {self._database} COMMENT {sql_string_literal(comment)} "
            f"LOCATION {sql_string_literal(self.folder + '/tables')}"
        )
        if self.spark.catalog.getDatabase(self._database).description != comment:
            raise ValueError(f"Database {self.name} exists and is not the {comment}")
