"""Tests for idempotent table loads, recovery from failed writes and persistence across sessions."""

from contextlib import suppress
from dataclasses import replace
from datetime import date, timedelta
from itertools import count
from types import SimpleNamespace

import pytest
from pyspark.sql import DataFrameWriter

from fleetlens.operators.sizing import rough_row_count
from fleetlens.session import (
    release_materialized,
    materialize,
    session_settings,
    get_shared_dir,
    working_tables,
)
from fleetlens.sources.catalog import CatalogEntry
from fleetlens.sources.files import HadoopFileSystem
from fleetlens.sources.namespace import Namespace
from fleetlens.sources.tables import Load, date_partition_filter
from tests.building import reopen_with_empty_catalog, columns, local_path
from tests.comparing import collect_sorted_tuples

MONDAY = date(2025, 3, 3)
TUESDAY = date(2025, 3, 4)
INITIAL_ROWS = [("a", MONDAY), ("b", TUESDAY), ("c", None)]
FIRST = Load("stream", 0)
SECOND = Load("stream", 1)
WRITE_STEPS = [
    (DataFrameWriter, "save"),
    (CatalogEntry, "_alter"),
    (HadoopFileSystem, "_put"),
]


def mark_as_replay(load: Load) -> Load:
    return replace(load, is_replay=True)


@pytest.fixture
def table(spark, namespace):
    ids, days = zip(*INITIAL_ROWS)
    namespace.table("things").append(columns(spark, id=ids, day=days), "day")
    return namespace.table("things")


def test_replay_appends_only_missing_rows(spark, namespace):
    table = namespace.table("things")
    all_rows = [*INITIAL_ROWS, ("a", MONDAY), ("d", None)]
    ids, days = zip(*all_rows)
    table.append(columns(spark, id=ids[:3], day=days[:3]), "day", FIRST, "written_ts")
    df = columns(spark, id=ids, day=days)
    assert [
        table.append(df, "day", mark_as_replay(FIRST), "written_ts") for _ in range(2)
    ] == [2, 0]
    assert collect_sorted_tuples(table.read(), "id", "day") == sorted(all_rows)


def test_append_matches_columns_by_name_and_evolves_schema(spark, table):
    original_files = set(table.read().inputFiles())
    table.append(columns(spark, size=[7], day=[MONDAY], id="d"), "day")
    assert collect_sorted_tuples(table.read(), "id", "size") == [
        ("a", None),
        ("b", None),
        ("c", None),
        ("d", 7),
    ]
    assert original_files < set(table.read().inputFiles())


def test_replace_changes_schema_without_affecting_existing_reader(spark, namespace):
    table = namespace.table("things")
    table.replace(columns(spark, id="ab"))
    snapshot_df = table.read()
    table.replace(columns(spark, size=[1]), load=SECOND)
    table.replace(columns(spark, size=[2]), load=mark_as_replay(SECOND))
    assert collect_sorted_tuples(snapshot_df) == [("a",), ("b",)]
    assert collect_sorted_tuples(table.read()) == [(1,)]
    table.replace(columns(spark, size=[3]))
    assert sorted(path.name for path in local_path(table.home).iterdir()) == [
        "blue",
        "green",
    ]


def test_replace_partitions_preserves_other_partitions(spark, table):
    table.replace_partitions(columns(spark, id="z", day=[MONDAY]), "day", dates=[None])
    assert collect_sorted_tuples(table.read()) == [("b", TUESDAY), ("z", MONDAY)]
    all_files_df = spark.read.option("recursiveFileLookup", True).parquet(table.home)
    assert collect_sorted_tuples(all_files_df) == [("b",), ("z",)]


def test_row_count_mismatch_leaves_table_unchanged(spark, table):
    with pytest.raises(RuntimeError, match="Wrote 1 rows, not 2"):
        table.replace_partitions(
            columns(spark, id="z", day=[MONDAY]), "day", expected_rows=2
        )
    assert collect_sorted_tuples(table.read()) == INITIAL_ROWS


@pytest.mark.parametrize("has_metastore", [True, False])
@pytest.mark.parametrize("write", ["replace", "replace_partitions"])
def test_failure_at_any_write_step_leaves_all_rows_readable(
    spark, namespace, write, has_metastore
):
    """A failed write may have cleared its target, since an overwrite deletes before it commits."""
    ids, days = zip(*INITIAL_ROWS)

    def inject_failure(method):
        def wrapper(target, *args):
            if next(step_counter) == failing_step:
                if isinstance(target, DataFrameWriter):
                    for file in local_path(args[0]).rglob("*.parquet"):
                        file.unlink()
                raise OSError("Planned outage")
            return method(target, *args)

        return wrapper

    def rewrite(load: Load) -> None:
        df = table.read().selectExpr("repeat(id, 2) AS id", "day")
        getattr(table, write)(df, "day", load=load)

    for failing_step in count():
        name, step_counter = f"things_{failing_step}", count()
        table = namespace.table(name)
        table.append(columns(spark, id=ids, day=days), "day")
        with pytest.MonkeyPatch.context() as patch, suppress(OSError):
            patch.delattr(CatalogEntry, "drop")
            for cls, method in WRITE_STEPS:
                patch.setattr(cls, method, inject_failure(getattr(cls, method)))
            rewrite(SECOND)
            break
        if not has_metastore:
            spark.sql(f"DROP TABLE {table.name}")
        table = Namespace(spark, namespace.root, namespace.name).table(name)
        assert has_metastore or table.exists()
        assert (
            collect_sorted_tuples(
                spark.table(table.name).selectExpr("left(id, 1)", "day")
            )
            == INITIAL_ROWS
        )
        rewrite(mark_as_replay(SECOND))
        assert collect_sorted_tuples(spark.table(table.name)) == [
            (2 * letter, day) for letter, day in INITIAL_ROWS
        ]
    assert failing_step >= 7


def test_replace_drops_partitions_missing_from_input(spark, table):
    table.replace(columns(spark, id="z", day=[MONDAY]), "day")
    assert collect_sorted_tuples(spark.table(table.name)) == [("z", MONDAY)]


def test_estimates_partitioned_table_size_without_count(table, monkeypatch):
    df = table.read()
    monkeypatch.setattr(type(df), "count", None)
    assert 0 < rough_row_count(df) < 1_000


def test_multi_file_append_writes_all_rows(spark, table):
    days = [MONDAY + timedelta(days=offset) for offset in range(40)]
    assert table.append(columns(spark, id="x" * 40, day=days), "day") == 40
    assert table.read().count() == 43


def test_reregisters_table_missing_from_catalog(spark, namespace, table):
    assert reopen_with_empty_catalog(namespace).table_names() == ["things"]
    assert (
        collect_sorted_tuples(spark.sql(f"SELECT * FROM {namespace.name}.things"))
        == INITIAL_ROWS
    )


def test_rejects_writes_to_table_not_created_by_fleetlens(spark, namespace):
    unowned_table = namespace.table("theirs")
    spark.range(3).write.saveAsTable(unowned_table.name)
    for write in (unowned_table.replace, unowned_table.append):
        with pytest.raises(ValueError, match="not created by fleetlens"):
            write(spark.range(1))
    assert spark.table(unowned_table.name).count() == 3
    assert namespace.table_names() == []


def test_date_partition_filter_supports_null_date(table):
    assert collect_sorted_tuples(
        table.read().where(date_partition_filter("day", [None, MONDAY])), "id"
    ) == [("a",), ("c",)]


def test_reading_missing_table_raises_actionable_error(namespace):
    with pytest.raises(LookupError, match="run the job that creates it"):
        namespace.silver.read()


def test_namespace_rejects_invalid_names_and_conflicting_databases(
    spark, namespace, tmp_path
):
    with pytest.raises(ValueError, match="named with"):
        Namespace(spark, str(tmp_path), "../prod")
    with pytest.raises(ValueError, match="exists and is not"):
        Namespace(spark, str(tmp_path), namespace.name)


def test_materialize_writes_to_session_checkpoint_dir(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in path for path in files
    )


def test_cleanup_deletes_working_tables_but_preserves_results_and_other_files(
    spark, table
):
    with working_tables(spark) as keep:
        intermediate_df = materialize(spark.range(3))
        result_df = keep(intermediate_df.where("id > 0"))
    release_materialized(table.read())
    assert not any(local_path(path).exists() for path in intermediate_df.inputFiles())
    assert (result_df.count(), collect_sorted_tuples(table.read())) == (2, INITIAL_ROWS)


def test_shared_dir_does_not_fall_back_to_local_path_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    cluster_session = SimpleNamespace(
        sparkContext=context, conf={"spark.sql.warehouse.dir": "file:/wh"}
    )
    with pytest.raises(RuntimeError, match="Set spark.checkpoint.dir"):
        get_shared_dir(cluster_session)


def test_session_settings_are_restored_after_error(spark):
    overrides = {"spark.sql.shuffle.partitions": "3", "spark.fleetlens.example": "on"}
    with pytest.raises(KeyError), session_settings(spark, overrides):
        raise KeyError
    assert [spark.conf.get(key, None) for key in overrides] == ["8", None]
