"""Tests that jobs that rewrite or copy Silver preserve all rows and are idempotent."""

from collections import Counter
from datetime import date

import pyarrow.parquet as pq
import pytest

from fleetlens.jobs import maintenance
from fleetlens.jobs.erasure import erase_former_drivers
from fleetlens.jobs.gold import build_gold
from fleetlens.jobs.nightly import run_nightly_pipeline
from fleetlens.jobs.redrive import redrive_quarantine
from fleetlens.jobs.register import seed_register
from fleetlens.jobs.sampling import copy_sample, sample_trucks_by_region
from fleetlens.jobs.silver import load_silver
from fleetlens.schemas import SILVER_COLUMNS
from fleetlens.sources.history import all_events
from fleetlens.sources.tables import Table
from fleetlens.streaming.sessions import track_sessions
from tests.building import (
    DAY,
    add_to_bronze,
    add_to_silver,
    make_event,
    make_df,
    make_history_df,
    local_path,
    raw_event,
)
from tests.comparing import collect_dicts, collect_sorted_tuples

CUTOFF = date(2025, 3, 2)


def test_compaction_sorts_each_file_and_rewrites_only_dates_with_new_loads(namespace):
    for load in range(3):
        events = (
            make_event(f"{load}-{n}", n % 2 * DAY - n, truck_id="CAB"[n % 3])
            for n in range(20)
        )
        add_to_silver(namespace, *events, make_event(None, event_ts=None))
    before_df = namespace.silver.read()
    rows_before = collect_sorted_tuples(before_df, *SILVER_COLUMNS)
    files_before = before_df.inputFiles()

    assert maintenance.compact_silver(namespace) == [None, date(2025, 3, 1), CUTOFF]
    assert (
        collect_sorted_tuples(namespace.silver.read(), *SILVER_COLUMNS) == rows_before
    )
    files_after = namespace.silver.read().inputFiles()
    assert len(files_after) == 3 < len(files_before)
    for uri in files_after:
        file_rows = pq.ParquetFile(local_path(uri)).read(["truck_id", "event_ts"])
        assert file_rows == file_rows.sort_by(
            [("truck_id", "ascending"), ("event_ts", "ascending")]
        )

    assert maintenance.compact_silver(namespace) == []
    add_to_silver(namespace, make_event("late", DAY))
    assert maintenance.compact_silver(namespace) == [CUTOFF]


def test_stream_counts_events_exactly_once_across_compaction(namespace):
    add_to_silver(namespace, make_event("compacted before the stream began"))
    maintenance.compact_silver(namespace)
    track_sessions(namespace)
    add_to_silver(namespace, make_event("not yet seen at the compaction", 60))
    maintenance.compact_silver(namespace)
    add_to_silver(namespace, make_event("loaded afterwards", 120))
    track_sessions(namespace)
    assert collect_sorted_tuples(namespace.table("sessions").read(), "events") == [(3,)]


def test_backfill_updates_only_events_missing_all_attributes(spark, namespace):
    add_to_silver(
        namespace,
        make_event("bare"),
        make_event("set", make="Old"),
        make_event("x", truck_id="X"),
    )
    seed_register(
        namespace, make_df(spark, "truck_details", [{"truck_id": "A", "make": "New"}])
    )
    assert collect_sorted_tuples(
        maintenance.backfill_attributes(namespace), "event_id"
    ) == [("bare",)]
    assert maintenance.backfill_attributes(namespace).isEmpty()
    makes = collect_sorted_tuples(namespace.silver.read(), "event_id", "make")
    assert makes == [("bare", "New"), ("set", "Old"), ("x", None)]


def test_retention_archives_before_deleting_and_is_idempotent_after_failure(
    namespace, monkeypatch
):
    add_to_silver(
        namespace,
        make_event("a"),
        make_event("b", 899),
        make_event("c", 900),
        make_event("new", DAY),
    )

    def fail_write(*args, **kwargs):
        raise OSError("Planned outage")

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Table, "replace_partitions", fail_write)
        maintenance.apply_retention(namespace, CUTOFF)
    archive = namespace.archive
    assert (archive.read().count(), namespace.silver.read().count()) == (1, 4)
    assert all_events(namespace).count() == 4

    assert [maintenance.apply_retention(namespace, CUTOFF) for _ in range(2)] == [1, 0]
    add_to_silver(namespace, make_event("late", 5))
    assert maintenance.apply_retention(namespace, CUTOFF) == 1
    retained_rows = collect_sorted_tuples(
        namespace.silver.read(), "event_id", "represents"
    )
    assert retained_rows == [("a", 3), ("c", 1), ("new", None)]
    assert collect_sorted_tuples(archive.read(), "event_id") == [("b",), ("late",)]
    assert set(SILVER_COLUMNS) <= set(archive.read().columns)


def test_redrive_loads_each_repairable_event_once(namespace):
    add_to_bronze(
        namespace,
        raw_event("wrapped", lon=270.0),
        raw_event("swapped", lat=-95.0, lon=40.0),
        raw_event("hopeless", lat=None),
        raw_event("valid", lon=200.0),
        raw_event("valid"),
    )
    load_silver(namespace)
    assert [redrive_quarantine(namespace) for _ in range(2)] == [2, 0]
    assert collect_sorted_tuples(
        namespace.silver.read(), "event_id", "lat", "lon", "repair"
    ) == [
        ("swapped", 40, -95, "SWAPPED"),
        ("valid", 40, -90, None),
        ("wrapped", 40, -90, "WRAPPED"),
    ]
    assert ("hopeless",) in collect_sorted_tuples(
        namespace.quarantine.read(), "event_id"
    )


def read_column_from_all_files(table: Table, column: str) -> list:
    files = local_path(table.home).rglob("*.parquet")
    return [
        value
        for file in files
        for value in pq.ParquetFile(file).read()[column].to_pylist()
    ]


def test_nightly_runs_keep_archived_events_in_gold_without_reloading_them(namespace):
    events = [raw_event("a", lat=0.0), raw_event("b", 60, lat=1.0, lon=270.0)]
    events.append(raw_event("c", 120, lat=3.0))
    for run_day in (4, 5, 6):
        add_to_bronze(namespace, *events)
        run_nightly_pipeline(namespace, date(2025, 3, run_day))
        assert collect_sorted_tuples(
            namespace.silver.read(), "event_id", "represents"
        ) == [("a", 3)]
        assert collect_sorted_tuples(
            namespace.gold.read(), "total_events", "distance_km"
        ) == [(3, 333.58)]
    assert read_column_from_all_files(namespace.silver, "event_id") == ["a"]

    add_to_bronze(namespace, raw_event("late", 90, lat=0.0))
    for refresh in (
        lambda: run_nightly_pipeline(namespace, date(2025, 3, 7)),
        lambda: build_gold(namespace),
    ):
        refresh()
        assert collect_sorted_tuples(
            namespace.gold.read(), "total_events", "distance_km"
        ) == [(4, 555.97)]


def test_stream_started_after_retention_reads_archived_events(namespace):
    add_to_silver(namespace, make_event("a"), make_event("b", 60))
    maintenance.apply_retention(namespace, CUTOFF)
    track_sessions(namespace)
    assert collect_sorted_tuples(namespace.table("sessions").read(), "events") == [(2,)]


def test_erasure_purges_former_drivers_from_all_files_after_retry(
    spark, namespace, monkeypatch
):
    seed_register(
        namespace,
        make_df(spark, "truck_details", [{"truck_id": "B", "driver": "Zoë "}]),
    )
    drivers = ["Zoe", "Zoe", " ZOË", None]
    add_to_silver(
        namespace,
        *(make_event(f"{n}", n, driver=name) for n, name in enumerate(drivers)),
    )
    add_to_silver(namespace, make_event(None, event_ts=None, driver="Zoe"))
    maintenance.apply_retention(namespace, CUTOFF)
    for _ in range(2):
        build_gold(namespace)

    with monkeypatch.context() as patch, pytest.raises(AttributeError):
        patch.delattr(Table, "replace")
        erase_former_drivers(namespace)
    assert erase_former_drivers(namespace).isEmpty()
    for table in (namespace.silver, namespace.archive, namespace.gold):
        assert set(read_column_from_all_files(table, "driver")) <= {" ZOË", None}
    gold_rows = collect_sorted_tuples(namespace.gold.read(), "driver", "total_events")
    assert gold_rows == [(" ZOË", 1), (None, 1), (None, 3)]


@pytest.fixture(scope="module")
def register(spark):
    regions = ["East"] * 21 + [None] * 10 + ["West"]
    rows = ({"truck_id": f"T{n}", "region": region} for n, region in enumerate(regions))
    return make_df(spark, "truck_details", rows)


def test_sample_copies_ten_percent_of_trucks_per_region_with_full_history(
    spark, namespace, register
):
    events = make_history_df(
        spark, (make_event(None, truck_id=f"T{n}") for n in range(40) for _ in range(n))
    )
    report = collect_dicts(copy_sample(register, events, namespace, seed=5))
    sample = [row for row in report if row["sampled"]]
    assert Counter(row["region"] for row in sample) == {"East": 3, None: 1, "West": 1}
    assert sorted(row["events"] for row in report) == list(range(32))
    assert all(row["copied_events"] == row["events"] * row["sampled"] for row in report)
    assert namespace.silver.read().count() == sum(row["events"] for row in sample)
    assert namespace.register.read().count() == 5


def test_sample_depends_on_seed_but_not_partitioning(register):
    sample = collect_sorted_tuples(sample_trucks_by_region(register, seed=1))
    assert (
        collect_sorted_tuples(sample_trucks_by_region(register.repartition(5), seed=1))
        == sample
    )
    assert collect_sorted_tuples(sample_trucks_by_region(register, seed=2)) != sample
