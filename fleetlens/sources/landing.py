"""Read, parse and write the raw JSON files that tracker relays deliver to the landing directory."""

import re
from collections.abc import Iterator
from uuid import uuid4

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StringType, StructField, StructType

from fleetlens.functions.json_lines import (
    JSON_OBJECT_TYPE,
    is_blank,
    cast_json_token,
    parse_json_objects,
    deduplicate_fields,
)
from fleetlens.schemas import EVENT_SCHEMA, RESCUED_DATA
from fleetlens.sources.namespace import Namespace
from fleetlens.sources.tables import UNLIMITED_FILE_AGE

_PARALLEL_LISTING_THRESHOLD_SETTING = (
    "spark.sql.sources.parallelPartitionDiscovery.threshold"
)
_FAST_LISTING_SCHEMES = ("file:", "hdfs:", "viewfs:")


def read_landing(namespace: Namespace, files_per_batch: int | None = None) -> DataFrame:
    """Stream the lines of the landing files as `value`, with their `_source_file`.

    Files whose names start with `_` or `.` are ignored.
    """
    namespace.files.make_folder(namespace.landing)
    reader = namespace.spark.readStream.option("maxFileAge", UNLIMITED_FILE_AGE)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    path = F.url_decode(
        F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B"))
    )
    return reader.text(namespace.landing).select("value", path.alias("_source_file"))


def listing_settings(namespace: Namespace) -> dict[str, str]:
    """Return the session settings for running a `read_landing` stream.

    A file stream lists the directory on the driver, then launches tasks that look up each new file
    again and return about 1 KB of metadata per file. This parallel listing is only worthwhile on
    object stores, where lookups are slow.
    """
    has_fast_listing = namespace.files.uri(namespace.landing).startswith(
        _FAST_LISTING_SCHEMES
    )
    return (
        {_PARALLEL_LISTING_THRESHOLD_SETTING: str(2**31 - 1)}
        if has_fast_listing
        else {}
    )


def parse_lines(lines: DataFrame, schema: StructType = EVENT_SCHEMA) -> DataFrame:
    """Parse (value, _source_file) rows into events. Values of the wrong type become null.

    A line that is not a JSON object or an array of objects produces one row of nulls, so that
    corrupt files show up in the quarantine table.
    """
    token_schema = StructType(
        [StructField(name, StringType()) for name in schema.names]
    )
    return _parse_json_objects(lines, token_schema).select(
        *map(_extract_typed_field, schema), "_source_file"
    )


def parse_lines_with_rescue(lines: DataFrame, schema: StructType) -> DataFrame:
    """Parse like `parse_lines`, keeping unknown or mistyped fields as text in RESCUED_DATA."""

    def needs_rescue(field: Column) -> Column:
        matches_schema = F.lit(False)
        for sql_type in {column.dataType.simpleString() for column in schema}:
            names = [
                column.name
                for column in schema
                if column.dataType.simpleString() == sql_type
            ]
            matches_schema |= (
                field.key.isin(names)
                & cast_json_token(field.value, sql_type).isNotNull()
            )
        return field.value.isNotNull() & ~matches_schema

    rescued = F.transform(
        F.filter("fields", needs_rescue),
        lambda field: F.struct(
            field.key.alias("name"), cast_json_token(field.value).alias("text")
        ),
    )
    events = parse_landed_fields(lines).withColumn(
        "event", F.map_from_entries("fields")
    )
    return events.select(
        *map(_extract_typed_field, schema), "_source_file", rescued.alias(RESCUED_DATA)
    )


def parse_landed_fields(lines: DataFrame) -> DataFrame:
    """Return one row per JSON object, with its `fields` as (key, raw token) pairs."""
    fields = deduplicate_fields(F.col("event")).alias("fields")
    return _parse_json_objects(lines, JSON_OBJECT_TYPE).select(fields, "_source_file")


def landed_files(namespace: Namespace) -> DataFrame:
    """Read the landing directory as (file_name, arrived_ts, content) rows."""
    files = namespace.spark.read.format("binaryFile").load(namespace.landing)
    return files.select(
        file_name("path").alias("file_name"),
        F.col("modificationTime").alias("arrived_ts"),
        F.col("content").cast("string"),
    )


def file_name(path: Column | str) -> Column:
    return F.substring_index(path, "/", -1)


def land_files(namespace: Namespace, files: DataFrame) -> None:
    """Write (file_name, content) rows to the landing directory, unchanged and in parallel.

    Each file is written to a hidden temporary path and then renamed, so that concurrent ingestion
    and retried tasks never see a partial file.
    """
    namespace.files.make_folder(namespace.landing)
    uri = re.sub(r"^s3[an]:", "s3:", namespace.files.uri(namespace.landing))

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, landing_dir = FileSystem.from_uri(uri)
        for batch in batches:
            for name, content in zip(batch["file_name"].to_pylist(), batch["content"]):
                if "/" in name:
                    raise ValueError(f"Not a file name: {name!r}")
                temp_path = f"{landing_dir}/.{uuid4().hex}"
                with fs.open_output_stream(temp_path, compression=None) as stream:
                    stream.write(content.as_buffer())
                fs.move(temp_path, f"{landing_dir}/{name}")
            yield batch.select(["file_name"])

    files.select("file_name", "content").mapInArrow(
        write_files, "file_name string"
    ).count()


def _parse_json_objects(lines: DataFrame, object_type: DataType) -> DataFrame:
    objects = F.coalesce(
        parse_json_objects(F.col("value"), object_type), F.array(F.lit(None))
    )
    non_blank_lines = lines.where(~is_blank(F.col("value")))
    return non_blank_lines.select(F.explode(objects).alias("event"), "_source_file")


def _extract_typed_field(field: StructField) -> Column:
    return cast_json_token(
        F.col("event")[field.name], field.dataType.simpleString()
    ).alias(field.name)
