"""Helpers for comparing results regardless of row order."""

import math
from collections.abc import Iterable
from contextlib import redirect_stdout
from datetime import datetime
from io import StringIO
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame


def collect_dicts(df: DataFrame) -> list[dict]:
    """Collect rows as dictionaries, with timestamps in UTC."""
    return df.toArrow().to_pylist()


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as a sorted list of tuples."""
    selected = df.select(*columns) if columns else df
    return sorted(
        (tuple(row.values()) for row in collect_dicts(selected)), key=_sort_key
    )


def read_stored_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def get_query_plan(df: DataFrame) -> str:
    with redirect_stdout(StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def distance_km(origin: dict, destination: dict) -> float:
    """Return the great-circle distance between two rows, using chord length instead of haversine."""

    def to_unit_vector(row: dict) -> tuple:
        lat = math.radians(row["lat"])
        lon = math.radians(row["lon"])
        return (
            math.cos(lat) * math.cos(lon),
            math.cos(lat) * math.sin(lon),
            math.sin(lat),
        )

    a = to_unit_vector(origin)
    b = to_unit_vector(destination)
    return (
        2
        * 6371
        * math.atan2(math.dist(a, b), math.dist(a, [-component for component in b]))
    )


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run a statement in DuckDB over a dataset's tables."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{path}')"
            )
        return pa.table(connection.sql(sql))


def assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    """Assert that rows match in any order, including duplicates, within floating-point tolerance."""
    actual, expected = sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    mismatches = [pair for pair in zip(actual, expected) if not _is_close(*pair)]
    assert (
        not mismatches
    ), f"{len(mismatches)} rows differ; the first (got, wanted): {mismatches[0]}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, wanted {len(expected)}"


def _column_types(table: pa.Table) -> list[tuple[str, str]]:
    def get_base_type(data_type: pa.DataType) -> str:
        return str(data_type).split("<")[0].split("[")[0].removeprefix("large_")

    return [(field.name, get_base_type(field.type)) for field in table.schema]


def _sort_key(row: tuple) -> tuple:
    """Sort by non-float values first, so rounding error cannot reorder rows that differ in them."""
    exact_values = [
        repr(value.timestamp() if isinstance(value, datetime) else value)
        for value in row
        if not isinstance(value, float)
    ]
    return exact_values, [
        f"{value + 0.0:.6g}" for value in row if isinstance(value, float)
    ]


def _is_close(actual, expected) -> bool:
    if isinstance(actual, (tuple, list)) and isinstance(expected, (tuple, list)):
        return len(actual) == len(expected) and all(map(_is_close, actual, expected))
    if isinstance(actual, float) and isinstance(expected, (float, int)):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-8)
    return actual == expected
