"""Builders for small test tables. All trucks, people and positions in the tests are synthetic."""

import json
from collections.abc import Iterable
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from fleetlens.functions.times import utc_date
from fleetlens.sources.namespace import Namespace
from fleetlens.sources.replay import import_bronze

START = datetime(2025, 3, 1, 12, tzinfo=timezone.utc)
HOUR = 3_600
DAY = 86_400

_TEXT = pa.string()
_NUMBER = pa.float64()
_TIME = pa.timestamp("us", "UTC")
_EVENT_FIELDS = {
    "event_id": _TEXT,
    "truck_id": _TEXT,
    "event_ts": _TIME,
    "lat": _NUMBER,
    "lon": _NUMBER,
    "speed_kmh": _NUMBER,
    "_ingest_ts": _TIME,
    "_source_file": _TEXT,
}
_ATTRIBUTE_FIELDS = {
    "make": _TEXT,
    "model": _TEXT,
    "capacity_lbs": pa.int64(),
    "home_depot": _TEXT,
    "region": _TEXT,
    "driver": _TEXT,
}
_CHANGE_FIELDS = {"change_id": pa.int64(), "truck_id": _TEXT, "changed_ts": _TIME}
_GEOFENCE_FIELDS = {"lat": _NUMBER, "lon": _NUMBER, "radius_m": _NUMBER}
_TABLE_FIELDS = {
    "landing_files": {"file_name": _TEXT, "arrived_ts": _TIME, "content": _TEXT},
    "bronze_events": _EVENT_FIELDS | {"event_ts": _TEXT},
    "silver_history": _EVENT_FIELDS | _ATTRIBUTE_FIELDS,
    "truck_details": {"truck_id": _TEXT} | _ATTRIBUTE_FIELDS,
    "truck_roster": {"truck_id": _TEXT} | _ATTRIBUTE_FIELDS,
    "truck_changes": _CHANGE_FIELDS | _ATTRIBUTE_FIELDS | {"vehicle_type": _TEXT},
    "depots": {"home_depot": _TEXT} | _GEOFENCE_FIELDS | {"time_zone": _TEXT},
}


def timestamp_at(seconds: float) -> datetime:
    return START + timedelta(seconds=seconds)


def make_event(event_id: str | None, seconds: float = 0, **values) -> dict:
    """Build a Silver row for truck "A" with no ingestion delay; `values` override the defaults."""
    timestamps = {
        "event_ts": timestamp_at(seconds),
        "_ingest_ts": timestamp_at(seconds),
    }
    reading = {"truck_id": "A", "lat": 40.0, "lon": -90.0, "speed_kmh": 50.0}
    return {
        "event_id": event_id,
        "_source_file": "file.json",
        **timestamps,
        **reading,
        **values,
    }


def raw_event(event_id: str | None, seconds: float = 0, **values) -> dict:
    """Build a Bronze row like `make_event`, but with `event_ts` as an unparsed string."""
    return make_event(
        event_id, seconds, **{"event_ts": timestamp_at(seconds).isoformat(), **values}
    )


def as_json(raw_events: Iterable[dict]) -> str:
    """Serialize raw events in the tracker relay's JSON format, without metadata columns."""
    payload = [
        {key: value for key, value in row.items() if key[0] != "_"}
        for row in raw_events
    ]
    return json.dumps(payload)


def make_df(spark: SparkSession, table_name: str, rows: Iterable[dict]) -> DataFrame:
    """Create a DataFrame with the named table's schema, filling missing fields with null."""
    return spark.createDataFrame(_to_arrow_table(table_name, rows))


def make_history_df(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    return make_df(spark, "silver_history", rows)


def columns(spark: SparkSession, **values: Iterable) -> DataFrame:
    """Create a DataFrame with one column per keyword argument, inferring the schema."""
    return spark.createDataFrame(
        pa.table({name: list(data) for name, data in values.items()})
    )


def write_dataset(output_dir: Path, **tables: list[dict]) -> str:
    """Write every dataset table as Parquet. Tables that are not provided are written empty."""
    for name in _TABLE_FIELDS:
        pq.write_table(
            _to_arrow_table(name, tables.get(name, [])), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def local_path(uri: str) -> Path:
    return Path(uri.removeprefix("file:"))


def reopen_with_empty_catalog(namespace: Namespace) -> Namespace:
    """Drop the namespace's tables from the catalog and reopen it at the same root."""
    for name in namespace.table_names():
        namespace.spark.sql(f"DROP TABLE {namespace.table(name).name}")
    return Namespace(namespace.spark, namespace.root, namespace.name)


def write_landing_file(namespace: Namespace, file_name: str, content: str) -> Path:
    path = local_path(namespace.landing) / file_name
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text(content)
    return path


def add_to_bronze(namespace: Namespace, *raw_events: dict) -> None:
    import_bronze(namespace, make_df(namespace.spark, "bronze_events", raw_events))


def add_to_silver(namespace: Namespace, *events: dict) -> None:
    events_df = make_history_df(namespace.spark, events).withColumn(
        "event_date", utc_date("event_ts")
    )
    namespace.silver.append(events_df, "event_date")


def _to_arrow_table(table_name: str, rows: Iterable[dict]) -> pa.Table:
    return pa.Table.from_pylist(list(rows), pa.schema(_TABLE_FIELDS[table_name]))
