"""External Parquet tables, written with DataFrameWriter and swapped through the Spark catalog.

These are regular tables: `spark.table` and SQL return all rows even if a write is interrupted at
any step. Each table supports a single writer, and its root directory has up to three folders:

    blue, green   one is active; `replace` overwrites the inactive one and then switches to it
    staging       serves partitions while `replace_partitions` overwrites them in the active folder

Each data folder also stores its schema, so a session without a metastore can re-register the table.
"""

import json
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, replace
from datetime import date
from uuid import uuid4

from pyspark.sql import Column, DataFrame, DataFrameWriter, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from fleetlens.schemas import LOAD_ID
from fleetlens.sources.catalog import NULL_PARTITION, CatalogEntry
from fleetlens.sources.files import HadoopFileSystem

ROWS_PER_FILE = 10_000_000
# By default, the file stream source skips files more than a week older than the newest one seen.
# That would drop a copied-in backlog, which keeps its original modification times.
UNLIMITED_FILE_AGE = "36500d"

_SCHEMAS = "_schema"
_LOAD_FILE = "_last_load"
_PENDING_FILE = "_pending.json"


def date_partition_filter(column: str, dates: Iterable[date | None]) -> Column:
    """Build a partition-pruning filter for the given dates. None matches the null partition."""
    dates = set(dates)
    # Cast from strings because PySpark cannot create date literals before the year 1000.
    date_literals = [
        F.lit(day.isoformat()).cast("date") for day in sorted(dates - {None})
    ]
    condition = F.col(column).isin(date_literals)
    return condition | F.col(column).isNull() if None in dates else condition


def distinct_dates(df: DataFrame, column: Column | str) -> list[date | None]:
    """Return the distinct dates, oldest first. Date cardinality is low enough to collect."""
    dates = [row[0] for row in df.select(column).distinct().collect()]
    return sorted(dates, key=lambda day: day or date.min)


@dataclass(frozen=True)
class Load:
    """A micro-batch whose `id` is stable across replays and unique across checkpoints."""

    stream_id: str
    batch_id: int
    is_replay: bool = False

    @property
    def id(self) -> str:
        return f"{self.stream_id}-{self.batch_id:09d}"


@dataclass(frozen=True)
class _TableVersion:
    """A data folder and its schema. The version with the highest `number` is active."""

    folder: str
    schema: StructType
    partition_by: str | None
    number: int = 0


class Table:
    """A table in a namespace, partitioned by at most one column. It may not exist yet."""

    def __init__(self, spark: SparkSession, name: str, home: str):
        self.spark = spark
        self.name = name
        self.home = home
        self._files = HadoopFileSystem(spark, home)
        self._entry = CatalogEntry(spark, name)
        self._staging = f"{home}/staging"
        self._is_registered = False
        self._served: _TableVersion | None = None
        self._partitions: set[str] = set()

    def exists(self) -> bool:
        """Return whether the table exists, registering it in the catalog if needed."""
        if not self._is_registered and (version := self._stored_layout()):
            if not self._entry.exists():
                self._serve(version)
                if pending := self._files.read_text(
                    f"{self._staging}/{_PENDING_FILE}", ""
                ):
                    self._serve_partitions(
                        json.loads(pending)["partitions"], self._staging
                    )
            self._is_registered = True
        return self._is_registered

    @property
    def schema(self) -> StructType:
        return self.read().schema

    @property
    def folder(self) -> str:
        return self._settled().folder

    def read(self) -> DataFrame:
        """Refresh cached metadata and return the table's current contents."""
        self._require()
        self.spark.catalog.refreshTable(self.name)
        return self.spark.table(self.name)

    def read_or_empty(self, schema: StructType | str) -> DataFrame:
        if self.exists():
            return self.read()
        return self.spark.createDataFrame([], schema).where(F.lit(False))

    def stream(self, bytes_per_batch: int | None = None) -> DataFrame:
        """Read the table as a stream, in file arrival order."""
        self._require()
        reader = self.spark.readStream.option("maxFileAge", UNLIMITED_FILE_AGE)
        if bytes_per_batch:
            reader = reader.option("maxBytesPerTrigger", bytes_per_batch)
        return reader.table(self.name)

    def appended_by(self, load: Load) -> DataFrame:
        """Return the rows appended by previous attempts of this load."""
        self.finish_interrupted_write()
        df = self.read()
        return df.where(
            F.col(LOAD_ID) == load.id if LOAD_ID in df.columns else F.lit(False)
        )

    def was_replaced_by(self, load: Load | None) -> bool:
        """Return whether a previous attempt of this load overwrote the table or any partitions."""
        if not (load and load.is_replay and self.exists()):
            return False
        return self._files.read_text(f"{self.folder}/{_LOAD_FILE}", "") == load.id

    def create(self, schema: StructType, partition_by: str | None = None) -> None:
        """Create an empty table if it does not exist."""
        if not self.exists():
            self._publish(
                _TableVersion(
                    self._free_folder(), _to_nullable_schema(schema), partition_by
                )
            )

    def add_columns(self, fields: Iterable[StructField]) -> list[str]:
        """Add any missing fields, matched case-insensitively, and return their names.

        No data files are rewritten: existing rows read as null in the new columns.
        """
        version = self._settled()
        existing = {name.lower() for name in version.schema.names}
        added = _to_nullable_schema(
            field for field in fields if field.name.lower() not in existing
        )
        if added.names:
            self._publish(
                replace(version, schema=StructType([*version.schema, *added]))
            )
        return added.names

    def append(
        self,
        df: DataFrame,
        partition_by: str | None = None,
        load: Load | None = None,
        stamp: str | None = None,
    ) -> int:
        """Append rows by column name, creating the table or evolving its schema as needed.

        Rows are tagged with their load ID, so a replay appends only the missing ones.
        `stamp` names a write timestamp column. Returns the number of rows written by this call.
        """
        timestamp_cols = {stamp: F.current_timestamp()} if stamp else {}
        df = df.withColumns(
            timestamp_cols | ({LOAD_ID: F.lit(load.id)} if load else {})
        )
        version = self._fitted_to(df, partition_by)
        if load and load.is_replay:
            incoming_df = df.drop(*timestamp_cols)
            df = incoming_df.exceptAll(
                self.appended_by(load).to(incoming_df.schema.toNullable())
            )
            df = df.withColumns(timestamp_cols)
        observation = Observation()
        observed_df = df.to(version.schema).observe(
            observation, F.count("*").alias("rows")
        )
        _build_writer(observed_df, partition_by).mode("append").save(version.folder)
        self._serve(version)
        self.spark.catalog.refreshTable(self.name)
        return observation.get["rows"]

    def replace(
        self, df: DataFrame, partition_by: str | None = None, load: Load | None = None
    ) -> None:
        """Overwrite the table's data and schema without affecting in-flight queries."""
        if self.was_replaced_by(load):
            return
        folder = self._free_folder()
        _build_writer(df, partition_by, overwrite="static").save(folder)
        if load:
            self._files.write_text(f"{folder}/{_LOAD_FILE}", load.id)
        self._publish(
            _TableVersion(folder, _to_nullable_schema(df.schema), partition_by)
        )

    def replace_partitions(
        self,
        df: DataFrame,
        partition_by: str,
        dates: Iterable[date | None] = (),
        load: Load | None = None,
        expected_rows: int | None = None,
        sort_by: Sequence[str] = (),
    ) -> None:
        """Overwrite the partitions present in `df`, which may be derived from this table.

        Partitions in `dates` are overwritten even if `df` has no rows for them. If `expected_rows`
        is set, the staged row count is validated first and a mismatch leaves the data unchanged.
        All old files in the overwritten partitions are deleted.
        """
        if self.was_replaced_by(load):
            return
        version = self._fitted_to(df, partition_by)
        _build_writer(df.to(version.schema), partition_by, overwrite="static").save(
            self._staging
        )
        if (
            expected_rows is not None
            and (count := self._staged(version).count()) != expected_rows
        ):
            raise RuntimeError(
                f"Wrote {count} rows, not {expected_rows}; kept {self.name}"
            )
        populated = self._files.names(self._staging)
        requested = {f"{partition_by}={day or NULL_PARTITION}" for day in dates}
        emptied = sorted(requested.intersection(self._partitions).difference(populated))
        for partition in emptied:
            self._files.make_folder(f"{self._staging}/{partition}")
        pending = {
            "partitions": populated + emptied,
            "emptied": emptied,
            "sort_by": list(sort_by),
            "load_id": load and load.id,
        }
        self._files.write_text(f"{self._staging}/{_PENDING_FILE}", json.dumps(pending))
        self._take_in_staged(version, **pending)
        self._files.remove_own_folder(self._staging)

    def finish_interrupted_write(self) -> None:
        """Recover an interrupted write, as all writes do first. Call before a read-modify-write."""
        self._settled()

    def _settled(self) -> _TableVersion:
        self._require()
        version = self._stored_layout()
        self._serve(version)
        if pending := self._files.read_text(f"{self._staging}/{_PENDING_FILE}", ""):
            self._take_in_staged(version, **json.loads(pending))
        return version

    def _take_in_staged(
        self,
        version: _TableVersion,
        partitions: list,
        emptied: list,
        sort_by: list,
        load_id: str | None,
    ) -> None:
        """Commit staged partitions idempotently, serving reads from staging in the meantime."""
        self._serve_partitions(partitions, self._staging)
        staged_df = self._staged(version).sortWithinPartitions(
            version.partition_by, *sort_by
        )
        _build_writer(staged_df, version.partition_by, overwrite="dynamic").save(
            version.folder
        )
        for partition in emptied:
            empty_df = staged_df.drop(version.partition_by).where(F.lit(False))
            _build_writer(empty_df, overwrite="static").save(
                f"{version.folder}/{partition}"
            )
        self._serve_partitions(partitions, version.folder)
        if load_id:
            self._files.overwrite_text(f"{version.folder}/{_LOAD_FILE}", load_id)
        self._files.overwrite_text(f"{self._staging}/{_PENDING_FILE}", "")

    def _staged(self, version: _TableVersion) -> DataFrame:
        return self.spark.read.schema(version.schema).parquet(self._staging)

    def _require(self) -> None:
        if not self.exists():
            raise LookupError(
                f"Table {self.name} does not exist; run the job that creates it"
            )

    def _fitted_to(self, df: DataFrame, partition_by: str | None) -> _TableVersion:
        self.create(df.schema, partition_by)
        if (version := self._settled()).partition_by != partition_by:
            raise ValueError(f"{self.name} is partitioned by {version.partition_by}")
        if not set(df.columns) <= set(version.schema.names):
            self.add_columns(df.schema)
        return self._served

    def _free_folder(self) -> str:
        """Return the inactive data folder. Raise if the table was not created by fleetlens."""
        if not self.exists() and self._entry.exists():
            raise ValueError(f"{self.name} exists and was not created by fleetlens")
        is_blue = self.exists() and self.folder.endswith("/blue")
        return f"{self.home}/{'green' if is_blue else 'blue'}"

    def _stored_layout(self) -> _TableVersion | None:
        """Return the latest committed version. The schema file, written last, marks the commit."""
        folders = (f"{self.home}/{colour}" for colour in ("blue", "green"))
        files = [
            (name, path)
            for path in folders
            for name in self._files.names(f"{path}/{_SCHEMAS}")
        ]
        if not files:
            return None
        name, folder = max(files)
        if self._served and self._served.number == int(name):
            return self._served
        metadata = json.loads(self._files.read_text(f"{folder}/{_SCHEMAS}/{name}"))
        return _TableVersion(
            folder, StructType.fromJson(metadata), metadata["partition_by"], int(name)
        )

    def _publish(self, version: _TableVersion) -> None:
        version = replace(
            version, number=self._served.number + 1 if self._served else 0
        )
        metadata = json.dumps(
            version.schema.jsonValue() | {"partition_by": version.partition_by}
        )
        self._files.write_text(
            f"{version.folder}/{_SCHEMAS}/{version.number:09d}", metadata
        )
        self._serve(version)
        self._is_registered = True

    def _serve(self, version: _TableVersion) -> None:
        """Sync the catalog entry and its partitions with a table version."""
        partitions = (
            set(self._files.names(version.folder)) if version.partition_by else set()
        )
        if version != self._served:
            self._served = None
            self._switch(version, partitions)
            self._served = version
        self._entry.add_partitions(partitions - self._partitions, version.folder)
        self._partitions |= partitions

    def _switch(self, version: _TableVersion, partitions: set[str]) -> None:
        """Point the catalog at a table version, updating the table location last.

        The entry is recreated only if a column is dropped, or a type or the partitioning changes.
        """
        entry, folder = self._entry, None
        if entry.exists():
            folder, partition_by = entry.placement()
            if partition_by != version.partition_by or not entry.widen_to(
                version.schema
            ):
                entry.drop()
                folder = None
        self._partitions = (
            entry.partitions() if folder and version.partition_by else set()
        )
        if folder is None:
            folder = self.home if version.partition_by else version.folder
            entry.create(version.schema, version.partition_by, folder)
        if folder.rpartition("/")[2] != version.folder.rpartition("/")[2]:
            self._serve_partitions(partitions, version.folder)
            entry.drop_partitions(self._partitions - partitions)
            self._partitions = partitions
            entry.move(version.folder)

    def _serve_partitions(self, partitions: Iterable[str], folder: str) -> None:
        self._entry.add_partitions(set(partitions) - self._partitions, folder)
        self._entry.move_partitions(self._partitions.intersection(partitions), folder)
        self._partitions |= set(partitions)


def _to_nullable_schema(fields: Iterable[StructField]) -> StructType:
    return StructType(
        [StructField(field.name, field.dataType) for field in fields]
    ).toNullable()


def _build_writer(
    df: DataFrame, partition_by: str | None = None, overwrite: str | None = None
) -> DataFrameWriter:
    """Build a writer. `overwrite` is "static" (whole folder) or "dynamic" (partitions in `df`)."""
    options = {
        "maxRecordsPerFile": ROWS_PER_FILE,
        # Random IDs account for most of an event's size, and Snappy cannot compress them.
        "compression": "zstd",
        # A unique attempt ID avoids committing task output left over from a killed write.
        "mapreduce.job.application.attempt.id": uuid4().int % 2**31,
        "mapreduce.fileoutputcommitter.marksuccessfuljobs": False,
    }
    writer = df.write.format("parquet").options(**options)
    if overwrite:
        writer = writer.mode("overwrite").option("partitionOverwriteMode", overwrite)
    return writer.partitionBy(partition_by) if partition_by else writer
