"""Upsert helpers for date-partitioned tables that rewrite only the affected partitions."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame

from fleetlens.operators.joins import join_on
from fleetlens.session import materialize
from fleetlens.sources.tables import Load, Table, distinct_dates, date_partition_filter


def replace_rows(
    table: Table,
    delete_keys: DataFrame,
    updates: DataFrame,
    date_column: str,
    dates: Sequence[date | None],
    load: Load,
) -> None:
    """Delete existing rows that match `delete_keys` on all of its columns, and insert `updates`.

    `dates` must include the partitions of both the deleted and the inserted rows.
    """
    table.create(updates.schema, date_column)
    if dates:
        existing = table.read().where(date_partition_filter(date_column, dates))
        unchanged = join_on(
            existing, delete_keys, delete_keys.columns, "left_anti", null_safe=True
        )
        merged = unchanged.unionByName(updates).hint("rebalance", date_column)
        table.replace_partitions(merged, date_column, dates, load)


def upsert_rows(
    table: Table,
    updates: DataFrame,
    key_columns: Sequence[str],
    date_column: str,
    load: Load,
) -> None:
    """Upsert `updates` on `key_columns`. The key must determine the partition date."""
    updates = materialize(updates)
    dates = distinct_dates(updates, date_column)
    replace_rows(table, updates.select(*key_columns), updates, date_column, dates, load)
