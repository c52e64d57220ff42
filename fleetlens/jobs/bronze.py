"""Bronze layer: raw events with their ingestion timestamp and source file."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructField, StructType

from fleetlens.functions.json_lines import infer_common_type, infer_token_type
from fleetlens.functions.times import utc_date
from fleetlens.operators.joins import lookup_join
from fleetlens.schemas import BRONZE_COLUMNS, EVENT_SCHEMA, RESCUED_DATA
from fleetlens.session import session_settings
from fleetlens.sources.datasets import load
from fleetlens.sources.landing import (
    file_name,
    land_files,
    parse_landed_fields,
    listing_settings,
    parse_lines,
    parse_lines_with_rescue,
    read_landing,
)
from fleetlens.sources.namespace import Namespace
from fleetlens.sources.tables import Load, distinct_dates
from fleetlens.streaming.runner import process_available_batches, run_until_drained

log = logging.getLogger(__name__)

# A faulty producer can emit unlimited field names. Fields beyond this limit go to rescued data.
MAX_COLUMNS = 1000

_INGEST_METADATA_SCHEMA = "_source_file string, _ingest_ts timestamp, _ingest_date date"
_RESERVED_COLUMNS = (
    "_source_file",
    "_ingest_ts",
    "_ingest_date",
    "_metadata",
    RESCUED_DATA,
)


def load_bronze(
    namespace: Namespace,
    schema: StructType | None = None,
    files_per_batch: int | None = None,
    evolve: bool = False,
) -> None:
    """Incrementally append newly landed files to Bronze, then stop.

    Rows are not validated or deduplicated. The checkpoint and the file sink log together ensure
    that each file is loaded atomically and exactly once. The loaded fields are those of the event
    schema, those in `schema`, and any added by earlier runs.

    With `evolve`, other fields in the new files are first added as columns. Column types never
    change, and values that do not fit the schema are kept as text in the RESCUED_DATA column.
    """
    initial_schema = StructType(
        [*EVENT_SCHEMA, *StructType.fromDDL(_INGEST_METADATA_SCHEMA)]
    )
    namespace.bronze.create(initial_schema, "_ingest_date")
    namespace.bronze.add_columns(schema or [])
    if evolve:
        _evolve_bronze_schema(namespace)
    parse = parse_lines_with_rescue if evolve else parse_lines
    events = (
        parse(read_landing(namespace, files_per_batch), _get_payload_schema(namespace))
        .withColumn("_ingest_ts", F.current_timestamp())
        .withColumn("_ingest_date", utc_date("_ingest_ts"))
    )
    namespace.bronze.add_columns(events.schema)
    writer = (
        events.writeStream.format("parquet")
        .outputMode("append")
        .partitionBy("_ingest_date")
        .option("checkpointLocation", namespace.checkpoint("bronze"))
        .trigger(availableNow=True)
    )
    with session_settings(namespace.spark, listing_settings(namespace)):
        run_until_drained(
            namespace.spark, lambda: writer.toTable(namespace.bronze.name)
        )


def infer_new_fields(lines: DataFrame, existing_names: list[str]) -> list[StructField]:
    """Infer the fields that have non-null values and are not in `existing_names`, ignoring case.

    Each field gets the narrowest type that fits all its values. If names differ only in case, the
    one that sorts first is used.
    """
    normalised_key = F.lower(F.upper("key"))
    candidates = (
        parse_landed_fields(lines)
        .select(F.inline("fields"))
        .where(F.col("value").isNotNull() & ~F.col("key").isin("", *existing_names))
        .groupBy("key")
        .agg(infer_common_type(infer_token_type(F.col("value"))).alias("type"))
        .where(~normalised_key.isin([name.upper().lower() for name in existing_names]))
        .groupBy(normalised_key)
        .agg(F.min("key").alias("name"), F.min_by("type", "key").alias("type"))
    )
    new_fields = candidates.orderBy("name").take(
        max(MAX_COLUMNS - len(existing_names), 0)
    )
    return [
        StructField(row["name"], DataType.fromDDL(row["type"])) for row in new_fields
    ]


def _evolve_bronze_schema(namespace: Namespace) -> None:
    """Scan the files landed since the last run and add their new fields to the Bronze schema."""

    def add_new_columns(lines: DataFrame, _: Load) -> None:
        existing_names = [*_get_payload_schema(namespace).names, *_RESERVED_COLUMNS]
        if added_columns := namespace.bronze.add_columns(
            infer_new_fields(lines, existing_names)
        ):
            log.info("Added the columns %s to %s", added_columns, namespace.bronze.name)

    with session_settings(namespace.spark, listing_settings(namespace)):
        process_available_batches(
            namespace, "bronze_schema", read_landing(namespace), add_new_columns
        )


def _get_payload_schema(namespace: Namespace) -> StructType:
    return StructType(
        [
            field
            for field in namespace.bronze.schema
            if field.name not in _RESERVED_COLUMNS
        ]
    )


def bronze_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land a dataset's files in a temporary namespace, load them and return Bronze."""
    namespace = Namespace.temporary(spark)
    land_files(namespace, load(spark, data_dir, "landing_files"))
    load_bronze(namespace)
    bronze = namespace.bronze.read().select(*BRONZE_COLUMNS)
    return bronze.withColumn("_source_file", file_name("_source_file"))


def bronze_schema_evolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load files day by day with schema evolution and count stored and rescued values per field."""
    namespace = Namespace.temporary(spark)
    files = load(spark, data_dir, "landing_files").withColumn(
        "load_date", utc_date("arrived_ts")
    )
    for load_date in distinct_dates(files, "load_date") or [None]:
        land_files(namespace, files.where(F.col("load_date") == F.lit(load_date)))
        load_bronze(namespace, evolve=True)

    types = {
        field.name: field.dataType.simpleString()
        for field in _get_payload_schema(namespace)
    }
    non_null_fields = (
        F.when(F.col(f"`{name.replace('`', '``')}`").isNotNull(), name)
        for name in types
    )
    fields_by_status = F.create_map(
        F.lit("stored"),
        F.array_compact(F.array(*non_null_fields)),
        F.lit("rescued"),
        F.col(RESCUED_DATA)["name"],
    )
    field_statuses = (
        namespace.bronze.read()
        .select(
            file_name("_source_file").alias("file_name"), F.explode(fields_by_status)
        )
        .withColumn("field_name", F.explode("value"))
    )
    type_map = F.map_from_arrays(F.lit(list(types)), F.lit(list(types.values())))
    return (
        lookup_join(
            field_statuses, files.select("file_name", "load_date"), ["file_name"]
        )
        .groupBy(
            "load_date",
            "field_name",
            type_map[F.col("field_name")].alias("column_type"),
        )
        .agg(
            F.count_if(F.col("key") == "stored").alias("stored_values"),
            F.count_if(F.col("key") == "rescued").alias("rescued_values"),
        )
    )
