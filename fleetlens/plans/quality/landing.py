"""Schema inference, file audits, rescued data and sequence gap checks for landing files.

The functions take rows of (file_name, arrived_ts, content); `landed_files` reads a namespace's
landing folder with that schema.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StringType, StructField, StructType

from fleetlens.functions.json_lines import (
    JSON_OBJECT_TYPE,
    infer_common_type,
    split_non_blank_lines,
    infer_token_type,
    cast_json_token,
    parse_json_objects,
    deduplicate_fields,
)
from fleetlens.operators.joins import lookup_join
from fleetlens.operators.ordered import with_previous
from fleetlens.operators.sizing import repartition_if_few_splits
from fleetlens.schemas import EVENT_COLUMNS, EVENT_SCHEMA
from fleetlens.session import materialize
from fleetlens.sources.datasets import load, load_all
from fleetlens.sources.landing import file_name
from fleetlens.sources.namespace import Namespace

SCHEMA_TABLE = "landing_schema"
RESCUED_TABLE = "rescued_values"

NUMERIC_FIELDS = ["lat", "lon", "speed_kmh"]
# Captures the upload run's timestamp and the file's sequence number within that run.
NUMBERED_FILE_PATTERN = r"^gps_(\d{8}_\d{6})_(\d{6})\.json\z"


def profile_fields(files: DataFrame) -> DataFrame:
    """Return the inferred type, occurrence counts and first-seen time of each top-level field."""
    objects = _parse_file_objects(JSON_OBJECT_TYPE)
    return (
        repartition_if_few_splits(files, "file_name")
        .select("arrived_ts", F.explode(objects).alias("object"))
        .select("arrived_ts", F.inline(deduplicate_fields(F.col("object"))))
        .withColumn("kind", infer_token_type(F.col("value")))
        .groupBy(F.col("key").alias("field_name"))
        .agg(
            infer_common_type(F.col("kind")).alias("inferred_type"),
            F.count("*").alias("present_count"),
            F.count_if(F.col("kind") == "null").alias("null_count"),
            F.min("arrived_ts").alias("first_seen_ts"),
        )
        .withColumn("expected", F.col("field_name").isin(EVENT_COLUMNS))
    )


def infer_schema(namespace: Namespace, files: DataFrame) -> DataFrame:
    """Profile the files, merge their fields into the stored schema and return the profile.

    Schema evolution is additive: fields are never dropped and types are only widened.
    """
    profile = materialize(profile_fields(files))
    has_values = F.col("null_count") < F.col("present_count")
    observed_type = (
        F.when(has_values, F.col("inferred_type")).otherwise("null").alias("kind")
    )
    observed_fields = profile.select("field_name", observed_type, "first_seen_ts")

    table = namespace.table(SCHEMA_TABLE)
    fields = (
        table.read_or_empty(observed_fields.schema)
        .union(observed_fields)
        .groupBy("field_name")
    )
    type_col = F.col("kind")
    merged_type = F.when(F.every(type_col == "null"), "null").otherwise(
        infer_common_type(type_col)
    )
    table.replace(
        fields.agg(
            merged_type.alias("kind"), F.min("first_seen_ts").alias("first_seen_ts")
        )
    )
    return profile


def schema_with_fields(namespace: Namespace, field_names: list[str]) -> StructType:
    """Extend the event schema with the given fields and their stored types, for Bronze loads."""
    stored_fields = (
        namespace.table(SCHEMA_TABLE)
        .read()
        .where(F.col("field_name").isin(field_names))
    )
    field_types = dict(
        stored_fields.select("field_name", "kind")
        .replace("null", "string", "kind")
        .collect()
    )
    if unknown_names := sorted(set(field_names) - set(field_types)):
        raise LookupError(f"No landed file has had the fields {unknown_names}")
    extra_names = (name for name in field_names if name not in EVENT_COLUMNS)
    extra_fields = (
        StructField(name, DataType.fromDDL(field_types[name])) for name in extra_names
    )
    return StructType([*EVENT_SCHEMA, *extra_fields])


def audit_files(files: DataFrame) -> DataFrame:
    """Classify each file as ok, empty or damaged, and link duplicate ok files to the original."""
    minimal_schema = StructType([StructField("event_id", StringType())])
    parsed_lines = F.transform(
        split_non_blank_lines("content"),
        lambda line: parse_json_objects(line, minimal_schema),
    )
    valid_lines = F.array_compact("lines")
    status = (
        F.when(F.col("bad_lines") > 0, "damaged")
        .when(F.col("object_count") == 0, "empty")
        .otherwise("ok")
    )
    # Compare files by hash to avoid grouping or joining on their full content.
    audited = materialize(
        repartition_if_few_splits(files, "file_name")
        .withColumn("lines", parsed_lines)
        .select(
            "file_name",
            "arrived_ts",
            F.sha2("content", 256).alias("digest"),
            F.octet_length("content").cast("bigint").alias("size_bytes"),
            F.size(F.flatten(valid_lines)).cast("bigint").alias("object_count"),
            (F.size("lines") - F.size(valid_lines)).cast("bigint").alias("bad_lines"),
        )
        .withColumn("status", status)
    )
    original_file = F.min_by("file_name", F.struct("arrived_ts", "file_name")).alias(
        "original"
    )
    originals = (
        audited.where(F.col("status") == "ok")
        .groupBy("digest")
        .agg(original_file, F.count("*").alias("uploads"))
        .where(F.col("uploads") > 1)
    )
    return lookup_join(audited, originals, ["digest"]).select(
        "file_name",
        "size_bytes",
        "object_count",
        "bad_lines",
        "status",
        F.nullif("original", "file_name").alias("copy_of"),
    )


def find_dropped_values(files: DataFrame) -> DataFrame:
    """Return values the event schema drops: unknown fields and non-numbers in numeric fields."""

    def is_dropped(field: Column) -> Column:
        is_type_mismatch = (
            field.key.isin(NUMERIC_FIELDS)
            & cast_json_token(field.value, "double").isNull()
        )
        return field.value.isNotNull() & (
            is_type_mismatch | ~field.key.isin(EVENT_COLUMNS)
        )

    objects = F.posexplode(_parse_file_objects(JSON_OBJECT_TYPE)).alias(
        "object_index", "object"
    )
    reason = F.when(F.col("lost.key").isin(NUMERIC_FIELDS), "WRONG_TYPE").otherwise(
        "UNKNOWN_FIELD"
    )
    return (
        repartition_if_few_splits(files, "file_name")
        .select("file_name", objects)
        .withColumn("fields", deduplicate_fields(F.col("object")))
        .withColumn("lost", F.explode(F.filter("fields", is_dropped)))
        .select(
            "file_name",
            "object_index",
            F.col("lost.key").alias("field_name"),
            cast_json_token(F.map_from_entries("fields")["event_id"]).alias("event_id"),
            reason.alias("reason"),
            cast_json_token(F.col("lost.value")).alias("raw_value"),
        )
    )


def rescue_values(namespace: Namespace, files: DataFrame) -> None:
    """Append the files' dropped values to the rescued values table, skipping existing rows."""
    table = namespace.table(RESCUED_TABLE)
    dropped_values = find_dropped_values(files)
    join_keys = ["file_name", "object_index", "field_name"]
    table.append(
        dropped_values.join(
            table.read_or_empty(dropped_values.schema), join_keys, "left_anti"
        )
    )


def missing_file_ranges(files: DataFrame, bronze: DataFrame) -> DataFrame:
    """Return the gaps in each upload run's file sequence, up to its highest known number."""
    file_names = (
        files.select("file_name")
        .union(bronze.select(file_name("_source_file")))
        .distinct()
    )
    numbered_files = file_names.where(
        F.col("file_name").rlike(NUMBERED_FILE_PATTERN)
    ).select(
        F.regexp_extract("file_name", NUMBERED_FILE_PATTERN, 1).alias("run_id"),
        F.regexp_extract("file_name", NUMBERED_FILE_PATTERN, 2)
        .try_cast("int")
        .alias("number"),
    )
    gaps = with_previous(
        materialize(numbered_files), ["run_id"], ["number"], ["number"]
    ).select(
        "run_id",
        F.coalesce(F.col("previous_number") + 1, F.lit(0)).alias("first_missing"),
        (F.col("number") - 1).alias("last_missing"),
    )
    gap_size = F.col("last_missing") - F.col("first_missing") + 1
    return gaps.withColumn("missing_files", gap_size).where(F.col("missing_files") > 0)


def _parse_file_objects(object_type: DataType) -> Column:
    """Parse `content` into an array of JSON objects in file order, skipping malformed lines."""
    parsed_lines = F.transform(
        split_non_blank_lines("content"),
        lambda line: parse_json_objects(line, object_type),
    )
    return F.flatten(F.array_compact(parsed_lines))


def landing_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile and store the fields of a dataset's landing files to detect schema drift."""
    return infer_schema(
        Namespace.temporary(spark), load(spark, data_dir, "landing_files")
    )


def landing_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit a dataset's landing files to find duplicate uploads and files that must be resent."""
    return audit_files(load(spark, data_dir, "landing_files"))


def landing_rescued_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and return the values in a dataset's files that a Bronze load would silently drop."""
    namespace = Namespace.temporary(spark)
    rescue_values(namespace, load(spark, data_dir, "landing_files"))
    return namespace.table(RESCUED_TABLE).read()


def landing_sequence_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect a dataset's missing files from gaps in the file sequence numbers."""
    return missing_file_ranges(
        *load_all(spark, data_dir, "landing_files", "bronze_events")
    )
