"""End-to-end tests that manage a namespace through the CLI."""

from pathlib import Path

import pytest

from fleetlens.cli import main
from fleetlens.jobs.gold import compute_daily_summary, read_gold
from fleetlens.operators import ordered
from fleetlens.plans.catalogue import REPORTS
from fleetlens.sources.namespace import Namespace
from fleetlens.streaming.followers import CONSUMERS
from tests.building import write_landing_file, local_path
from tests.comparing import get_query_plan, read_stored_rows, collect_sorted_tuples
from tests.running import run_jobs_concurrently


def run(namespace: Namespace, *command: str) -> None:
    main(["--root", namespace.root, "--namespace", namespace.name, *command])


@pytest.fixture(scope="module")
def loaded(spark, awkward_dataset, tmp_path_factory) -> Namespace:
    namespace = Namespace(spark, str(tmp_path_factory.mktemp("fleet")), "prod")
    for file in read_stored_rows(awkward_dataset, "landing_files"):
        write_landing_file(namespace, file["file_name"], file["content"])
    for command, table in [
        ("seed", "truck_details"),
        ("import-depots", "depots"),
        ("import-history", "silver_history"),
        ("apply-changes", "truck_changes"),
    ]:
        run(namespace, command, f"{awkward_dataset}/{table}.parquet")
    for command in ("load", "sketch", "follow event_counters"):
        run(namespace, *command.split())
    return namespace


def test_all_reports_run_without_cross_joins(spark, loaded, monkeypatch):
    """Plan for a trillion rows, where the search that assigns rows to slices is deepest."""
    monkeypatch.setattr(ordered, "rough_row_count", lambda df: 10**12)

    def make_report_job(name: str):
        def job(session, root):
            report_df = REPORTS[name].over(Namespace(session, root, loaded.name))
            plan = get_query_plan(report_df)
            assert "CartesianProduct" not in plan and "NestedLoopJoin" not in plan, name
            return report_df

        return job

    futures = run_jobs_concurrently(spark, map(make_report_job, REPORTS), loaded.root)
    for name, future in zip(REPORTS, futures.values()):
        assert future.result().num_rows > 0, name


def test_report_is_saved_as_table(loaded, capsys):
    run(loaded, "report", "tracker_health")
    assert "report_tracker_health" in capsys.readouterr().out
    run(loaded, "show")
    assert "report_tracker_health" in capsys.readouterr().out.splitlines()
    run(loaded, "show", "report_tracker_health")
    assert " hot|" in capsys.readouterr().out


def test_streaming_and_maintenance_keep_tables_consistent(loaded):
    run(loaded, "follow", *CONSUMERS)
    for command in ("redrive", "compact"):
        run(loaded, command)
    run(loaded, "follow", "gold_refresh")
    compared_columns = [
        "truck_id",
        "event_date",
        "driver",
        "total_events",
        "distance_km",
    ]
    summary_df = compute_daily_summary(loaded.silver.read())
    assert collect_sorted_tuples(
        read_gold(loaded), *compared_columns
    ) == collect_sorted_tuples(summary_df, *compared_columns)

    event_count = loaded.silver.read().count()
    for command in ("backfill", "retain", "gold", "erase-drivers", "nightly"):
        run(loaded, command)
    assert loaded.silver.read().count() + loaded.archive.read().count() == event_count
    assert loaded.gold.read().groupBy().sum("total_events").first()[0] == event_count


def test_auxiliary_commands_write_expected_outputs(
    spark, loaded, awkward_dataset, capsys
):
    run(loaded, "inspect-landing")
    assert {"landing_schema", "rescued_values"} <= set(loaded.table_names())

    run(loaded, "screen-ids", f"{awkward_dataset}/silver_history.parquet")
    assert set(
        collect_sorted_tuples(loaded.table("screened_ids").read(), "maybe_loaded")
    ) == {(True,)}

    run(loaded, "export-routes", "--since", "2025-03-10")
    partition_dirs = local_path(capsys.readouterr().out.strip()).glob("event_date=*")
    assert min(path.name for path in partition_dirs) >= "event_date=2025-03-10"

    run(loaded, "sample", "staging", "--seed", "3")
    assert not Namespace(spark, loaded.root, "staging").register.read().isEmpty()


def test_seed_from_csv_and_migrate_schema(namespace, tmp_path: Path):
    csv_path = tmp_path / "trucks.csv"
    csv_path.write_text(
        "truck_id,make,model,capacity_lbs,home_depot,region,driver\nA,M,007,9,H,R,\n"
    )
    run(namespace, "seed", str(csv_path))
    run(namespace, "migrate", "--column", "axles", "--type", "int")
    assert collect_sorted_tuples(namespace.register.read()) == [
        ("A", "M", "007", 9, "H", "R", None, None)
    ]
    assert namespace.register.read().dtypes[-1] == ("axles", "int")


def test_unknown_report_fails_fast(namespace):
    with pytest.raises(SystemExit):
        run(namespace, "report", "horoscope")
