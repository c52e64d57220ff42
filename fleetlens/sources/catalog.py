"""DDL helpers for registering Parquet directories as external tables in the Spark catalog."""

import json
from collections.abc import Collection

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def sql_string_literal(value: str) -> str:
    """Quote and escape a string as a SQL literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


class CatalogEntry:
    """Metadata-only operations on an external table. Partitions are named `column=value`."""

    def __init__(self, spark: SparkSession, name: str):
        self._spark = spark
        self._name = name

    def exists(self) -> bool:
        return self._spark.catalog.tableExists(self._name)

    def placement(self) -> tuple[str, str | None]:
        """Return the table's location and its partition column, if any."""
        describe_rows = self._spark.sql(
            f"DESCRIBE TABLE EXTENDED {self._name} AS JSON"
        ).collect()
        metadata = json.loads(describe_rows[0][0])
        return metadata["location"], next(
            iter(metadata.get("partition_columns", [])), None
        )

    def partitions(self) -> set[str]:
        return {
            row[0] for row in self._spark.sql(f"SHOW PARTITIONS {self._name}").collect()
        }

    def create(
        self, schema: StructType, partition_by: str | None, location: str
    ) -> None:
        self._spark.sql(
            f"""CREATE TABLE IF NOT EXISTS {self._name} ({schema.toDDL()}) USING parquet
            {f"PARTITIONED BY ({partition_by})" if partition_by else ""}
            LOCATION {sql_string_literal(location)}"""
        )

    def drop(self) -> None:
        self._spark.sql(f"DROP TABLE {self._name}")

    def widen_to(self, schema: StructType) -> bool:
        """Add missing columns, or return False if `schema` drops or retypes an existing column."""
        existing_fields = {
            (field.name, field.dataType)
            for field in self._spark.table(self._name).schema
        }
        new_fields = [
            field
            for field in schema
            if (field.name, field.dataType) not in existing_fields
        ]
        is_compatible = len(existing_fields) + len(new_fields) == len(schema)
        if is_compatible and new_fields:
            self._alter(f"ADD COLUMNS ({StructType(new_fields).toDDL()})")
        return is_compatible

    def move(self, location: str) -> None:
        self._alter(f"SET LOCATION {sql_string_literal(location)}")

    def add_partitions(self, names: Collection[str], base_dir: str) -> None:
        if names:
            clauses = (
                f"{_partition_spec(name)} LOCATION {sql_string_literal(f'{base_dir}/{name}')}"
                for name in names
            )
            self._alter(f"ADD IF NOT EXISTS {' '.join(clauses)}")

    def move_partitions(self, names: Collection[str], base_dir: str) -> None:
        for name in names:
            self._alter(
                f"{_partition_spec(name)} SET LOCATION {sql_string_literal(f'{base_dir}/{name}')}"
            )

    def drop_partitions(self, names: Collection[str]) -> None:
        if names:
            self._alter(f"DROP IF EXISTS {', '.join(map(_partition_spec, names))}")

    def _alter(self, clause: str) -> None:
        self._spark.sql(f"ALTER TABLE {self._name} {clause}")


def _partition_spec(name: str) -> str:
    column, value = name.split("=")
    return f"PARTITION ({column} = {'NULL' if value == NULL_PARTITION else sql_string_literal(value)})"
