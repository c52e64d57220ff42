"""Load tables from a dataset, a directory of exported tables each stored as `NAME.parquet`.

landing_files    file_name, arrived_ts and content of JSON files pending ingestion
bronze_events    raw events pending validation
silver_history   previously loaded events, enriched with truck attributes
truck_details    the truck register
truck_roster     trucks to merge into the register
truck_changes    change records for the register
depots           home_depot, lat, lon, radius_m and time_zone of each depot
"""

from pyspark.sql import DataFrame, SparkSession


def load(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def load_all(spark: SparkSession, data_dir: str, *tables: str) -> list[DataFrame]:
    return [load(spark, data_dir, table) for table in tables]
