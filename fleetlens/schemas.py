"""Schemas and column names shared across jobs."""

from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

# Raw tracker event. The timestamp remains a string until it is parsed in Silver.
EVENT_SCHEMA = StructType(
    [
        StructField("event_id", StringType()),
        StructField("truck_id", StringType()),
        StructField("event_ts", StringType()),
        StructField("lat", DoubleType()),
        StructField("lon", DoubleType()),
        StructField("speed_kmh", DoubleType()),
    ]
)
EVENT_COLUMNS = EVENT_SCHEMA.fieldNames()
BRONZE_COLUMNS = [*EVENT_COLUMNS, "_ingest_ts", "_source_file"]

# Truck register schema before any migrations.
REGISTER_SCHEMA = StructType(
    [
        StructField("truck_id", StringType(), nullable=False),
        StructField("make", StringType()),
        StructField("model", StringType()),
        StructField("capacity_lbs", LongType()),
        StructField("home_depot", StringType()),
        StructField("region", StringType()),
        StructField("driver", StringType()),
    ]
)
TRUCK_ATTRIBUTES = REGISTER_SCHEMA.fieldNames()[1:]

SILVER_COLUMNS = [*BRONZE_COLUMNS, *TRUCK_ATTRIBUTES]
# ID of the load that appended the row; null for imported history.
LOAD_ID = "_load_id"
# Flags Silver rows that a maintenance job has rewritten to new files.
IS_REWRITTEN = "_rewritten"
# Number of events a Silver row represents after retention downsamples its 15-minute window.
REPRESENTED_COUNT = "represents"
# Raw values of a Bronze row that do not match the schema, each with its field name.
RESCUED_DATA = "_rescued"
