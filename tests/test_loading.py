"""Tests for the landing-to-Gold pipeline and the truck register used to enrich events."""

import math
import os

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fleetlens.jobs.bronze import load_bronze
from fleetlens.jobs.drills import load_silver_with_injected_crashes
from fleetlens.jobs.full_load import run_full_load
from fleetlens.jobs.gold import build_gold, compute_daily_summary
from fleetlens.jobs.register import add_register_column, seed_register
from fleetlens.jobs.silver import (
    METRIC_COLUMNS,
    WRITE_STAGES,
    SilverOptions,
    import_history,
    load_silver,
)
from fleetlens.plans.quality.landing import (
    infer_schema,
    find_dropped_values,
    rescue_values,
    schema_with_fields,
)
from fleetlens.sources.landing import landed_files
from fleetlens.sources.namespace import Namespace
from fleetlens.streaming.gold_refresh import refresh_gold
from tests.building import (
    DAY,
    HOUR,
    add_to_bronze,
    reopen_with_empty_catalog,
    as_json,
    make_event,
    make_df,
    make_history_df,
    write_landing_file,
    raw_event,
)
from tests.comparing import get_query_plan, collect_dicts, collect_sorted_tuples


def make_trucks_df(spark, *rows: tuple):
    trucks = ({"truck_id": truck_id, "driver": driver} for truck_id, driver in rows)
    return make_df(spark, "truck_details", trucks)


def make_events_for_second(second: int) -> list[dict]:
    """Build an event for each of 20 trucks; the first four each have one recurring fault."""
    rows = [raw_event(f"{n}-{second}", second, truck_id=f"T{n:02d}") for n in range(20)]
    faults = [
        (15, {"lat": 125.0}),
        (20, {"lon": -250.0}),
        (12, {"event_ts": raw_event(None, max(second - 10, 0))["event_ts"]}),
    ]
    for row, (period, fault) in zip(rows, faults):
        row.update(fault if second % period == 0 else {})
    return rows + rows[3:4] if second % 10 == 0 else rows


def test_faulty_feed_loads_incrementally_and_rerun_is_idempotent(spark, namespace):
    seed_register(
        namespace, make_trucks_df(spark, *((f"T{n:02d}", f"D{n}") for n in range(20)))
    )
    for seconds in (range(100), range(100, 180)):
        for second in seconds:
            write_landing_file(
                namespace, f"gps_{second}.json", as_json(make_events_for_second(second))
            )
        assert run_full_load(namespace) == 20

    assert namespace.bronze.read().count() == 3_618
    reason_counts_df = namespace.quarantine.read().groupBy("rejection_reason").count()
    assert collect_sorted_tuples(reason_counts_df) == [
        ("INVALID_LATITUDE", 12),
        ("INVALID_LONGITUDE", 9),
    ]
    assert namespace.metrics.read().groupBy().sum(*METRIC_COLUMNS).first() == (
        1,
        3_618,
        21,
        36,
        3_579,
    )
    gold_rows = collect_sorted_tuples(
        namespace.gold.read(), "truck_id", "driver", "total_events", "active_hours"
    )
    assert gold_rows[:2] == [
        ("T00", "D0", 168, 178 / HOUR),
        ("T01", "D1", 171, 178 / HOUR),
    ]
    assert {row[2:] for row in gold_rows[2:]} == {(180, 179 / HOUR)}

    def snapshot_tables() -> dict:
        return {
            name: collect_sorted_tuples(namespace.table(name).read())
            for name in namespace.table_names()
        }

    before = snapshot_tables()
    run_full_load(namespace)
    assert snapshot_tables() == before


def test_loads_can_run_in_separate_processes(spark, namespace):
    seed_register(namespace, make_trucks_df(spark, ("A", "Ada")))
    for day, schema in enumerate([None, StructType.fromDDL("fuel bigint"), None]):
        namespace = reopen_with_empty_catalog(namespace)
        events = [raw_event("0"), raw_event(f"{day}", day * DAY, fuel=day)]
        write_landing_file(namespace, f"{day}.json", as_json(events))
        load_bronze(namespace, schema)
        namespace = reopen_with_empty_catalog(namespace)
        load_silver(namespace)
        refresh_gold(namespace)
    silver_rows = collect_sorted_tuples(
        namespace.silver.read(), "event_id", "driver", "fuel"
    )
    assert silver_rows == [("0", "Ada", None), ("1", "Ada", 1), ("2", "Ada", 2)]
    assert namespace.bronze.read().dropna(subset=["_ingest_date"]).count() == 6
    assert namespace.gold.read().count() == 3


def test_full_load_stops_at_first_failure(spark, namespace):
    namespace.silver.replace(spark.range(1))
    write_landing_file(namespace, "gps.json", as_json([raw_event("a")]))
    with pytest.raises(StreamingQueryException):
        run_full_load(namespace)
    assert namespace.bronze.read().count() == 1
    assert not namespace.gold.exists()


def test_bronze_skips_hidden_files_and_loads_old_files(namespace):
    for name in ("new.json", "_schema/fields.json", "_notes.json", ".partial"):
        write_landing_file(namespace, name, as_json([raw_event(name)]))
    load_bronze(namespace)
    for name in ("old_1.json", "old_2.json"):
        os.utime(
            write_landing_file(namespace, name, as_json([raw_event(name)])), (DAY, DAY)
        )
    load_bronze(namespace, files_per_batch=1)
    expected_files = ["new.json", "old_1.json", "old_2.json"]
    bronze_rows = collect_sorted_tuples(
        namespace.bronze.read(), "event_id", "_source_file"
    )
    assert bronze_rows == [
        (name, f"{namespace.landing}/{name}") for name in expected_files
    ]


def test_new_field_is_inferred_rescued_and_loaded_to_silver(namespace):
    write_landing_file(
        namespace, "1.json", as_json([raw_event("a", fuel=3, door="open")])
    )
    run_full_load(namespace)
    infer_schema(namespace, landed_files(namespace))
    for _ in range(2):
        rescue_values(namespace, landed_files(namespace))
    rescued_df = namespace.table("rescued_values").read()
    assert collect_sorted_tuples(rescued_df, "field_name", "raw_value") == [
        ("door", "open"),
        ("fuel", "3"),
    ]

    write_landing_file(namespace, "2.json", as_json([raw_event("b", fuel=2.5)]))
    infer_schema(namespace, landed_files(namespace).where("file_name = '2.json'"))
    load_bronze(namespace, schema_with_fields(namespace, ["fuel", "door"]))
    write_landing_file(namespace, "3.json", as_json([raw_event("c", fuel=2)]))
    run_full_load(namespace)
    fuel_rows = collect_sorted_tuples(namespace.silver.read(), "event_id", "fuel")
    assert fuel_rows == [("a", None), ("b", 2.5), ("c", 2)]


def test_each_batch_joins_current_register_snapshot(spark, namespace):
    add_to_bronze(namespace, raw_event("before"))
    load_silver(namespace)
    seed_register(namespace, make_trucks_df(spark, ("A", "Ada")))
    add_to_bronze(namespace, raw_event("after"), raw_event("before"))
    load_silver(namespace)
    silver_rows = collect_sorted_tuples(namespace.silver.read(), "event_id", "driver")
    assert silver_rows == [("after", "Ada"), ("before", None)]


def test_crash_recovery_writes_rows_exactly_once(namespace):
    ids = ["a", "a", "b", None, None]
    for batch in range(2):
        add_to_bronze(namespace, *map(raw_event, ids), raw_event("a", lat=None))
        pending_crashes = list(WRITE_STAGES)
        load_silver_with_injected_crashes(namespace, pending_crashes)
        assert not pending_crashes, f"batch {batch}"
    assert collect_sorted_tuples(namespace.metrics.read(), *METRIC_COLUMNS) == [
        (0, 6, 1, 2, 3),
        (1, 6, 1, 2, 1),
    ]
    assert collect_sorted_tuples(namespace.silver.read(), "event_id") == [
        ("a",),
        ("b",),
        (None,),
        (None,),
    ]
    assert namespace.quarantine.read().count() == 2


def test_empty_batch_outputs_are_not_written(namespace):
    write_landing_file(namespace, "empty.json", "[]")
    assert run_full_load(namespace) == 0
    assert namespace.metrics.read().isEmpty()
    write_landing_file(namespace, "clean.json", as_json([raw_event("a")]))
    assert run_full_load(namespace) == 1
    assert namespace.metrics.read().count() == 1
    assert namespace.quarantine.read().inputFiles() == []


def test_nan_is_quarantined_despite_in_range_file_statistics(namespace):
    events = [
        raw_event(f"{n}", lat=math.nan if n == 20 else 40.0) for n in range(1_000)
    ]
    add_to_bronze(namespace, *events)
    load_silver(namespace)
    rejected_rows = collect_sorted_tuples(
        namespace.quarantine.read(), "event_id", "rejection_reason"
    )
    assert rejected_rows == [("20", "INVALID_LATITUDE")]


def test_strict_load_fails_on_invalid_timestamp_and_lenient_load_resumes(namespace):
    add_to_bronze(namespace, raw_event("a", event_ts="soon"), raw_event("b", lon=181.0))
    with pytest.raises(StreamingQueryException, match="Unreadable event time"):
        load_silver(namespace, SilverOptions(strict=True))
    load_silver(namespace)
    assert collect_sorted_tuples(namespace.silver.read(), "event_id", "event_ts") == [
        ("a", None)
    ]
    assert namespace.quarantine.read().count() == 1


def test_deduplicates_event_ids_across_dates(spark, namespace):
    import_history(
        namespace,
        make_history_df(spark, [make_event("same"), make_event("moved", -DAY)]),
    )
    add_to_bronze(namespace, raw_event("same"), raw_event("moved"))
    load_silver(namespace)
    assert collect_sorted_tuples(namespace.silver.read(), "event_id") == [
        ("moved",),
        ("same",),
    ]


def test_backlog_loads_with_bounded_batch_size_and_job_count(spark, namespace):
    seed_register(namespace, make_trucks_df(spark, ("A", "Ada")))
    for event_id in "aba":
        add_to_bronze(namespace, raw_event(event_id))
    sc, job_group_ids = spark.sparkContext, set()

    def record_job_group(write_stage: str) -> None:
        job_group_ids.add(sc.getLocalProperty("spark.jobGroup.id"))

    load_silver(
        namespace, SilverOptions(bytes_per_batch=1, after_write=record_job_group)
    )
    counts = collect_sorted_tuples(
        namespace.metrics.read(), "batch_id", "silver_inserted_count"
    )
    assert counts == [(0, 1), (1, 1), (2, 0)]
    assert 0 < len(sc.statusTracker().getJobIdsForGroup(*job_group_ids)) <= 3 * 12


def test_bronze_load_runs_no_extra_file_listing_job(spark, namespace):
    def load_and_count_jobs(file_count: int) -> int:
        for index in range(file_count):
            write_landing_file(
                namespace,
                f"{file_count}-{index}",
                as_json([raw_event(f"{file_count}-{index}")]),
            )
        scheduler = spark.sparkContext._jsc.sc().dagScheduler()
        jobs_before = scheduler.numTotalJobs()
        load_bronze(namespace, evolve=True)
        return scheduler.numTotalJobs() - jobs_before

    assert load_and_count_jobs(20) >= load_and_count_jobs(40)
    assert namespace.bronze.read().count() == 60


def test_schema_evolution_adds_columns_and_rescues_mismatched_values(spark, namespace):
    def write_and_load(name: str, *json_fragments: str) -> None:
        lines = (
            f'{{"event_id": "{name}{n}", "lat": 1, {fragment}}}'
            for n, fragment in enumerate(json_fragments)
        )
        path = write_landing_file(namespace, name, "\n".join(lines))
        run_full_load(namespace, evolve=True)
        path.write_text('{"read_again": true}')

    seed_register(namespace, make_trucks_df(spark, ("A", "Ada")))
    write_and_load(
        "a", '"lon": 2, "fuel": 3, "Fuel": 4, "door": null', '"lon": "2", "LAT": 1e400'
    )
    write_and_load(
        "b",
        '"lon": 2, "Fuel": 2.50, "door": true, "a.b": [1.0], "driver": 7, "_ingest_ts": 1',
    )
    bronze_df = namespace.bronze.read()
    added_columns = {
        name: dtype for name, dtype in bronze_df.dtypes[6:] if not name.startswith("_")
    }
    assert added_columns == {
        "Fuel": "bigint",
        "a.b": "string",
        "door": "boolean",
        "driver": "bigint",
    }
    assert collect_sorted_tuples(
        bronze_df, "event_id", "Fuel", "`a.b`", "_rescued.name", "_rescued.text"
    ) == [
        ("a0", 4, None, ["fuel"], ["3"]),
        ("a1", None, None, ["lon", "LAT"], ["2", "1e400"]),
        ("b0", None, "[1.0]", ["Fuel", "_ingest_ts"], ["2.50", "1"]),
    ]
    silver_rows = collect_sorted_tuples(
        namespace.silver.read(), "event_id", "Fuel", "door", "driver"
    )
    assert silver_rows == [("a0", 4, None, None), ("b0", None, True, None)]


def test_rescued_numbers_preserve_precision(spark):
    content = '{"event_id": 1e3, "a": 12345678901234567.891, "b": 1e400, "c": {"d": [1.10, "2"]}}'
    dropped_df = find_dropped_values(
        make_df(spark, "landing_files", [{"file_name": "f", "content": content}])
    )
    raw_values = ["12345678901234567.891", "1e400", '{"d":[1.10,"2"]}']
    assert collect_sorted_tuples(dropped_df, "event_id", "raw_value") == [
        ("1e3", value) for value in raw_values
    ]


def test_distance_across_midnight_is_attributed_to_later_day(spark):
    events = [
        make_event("a", lat=0.0),
        make_event("b", DAY, lat=1.0),
        make_event("c", DAY, lat=3.0, driver="Bo"),
    ]
    summary_df = compute_daily_summary(make_history_df(spark, events))
    distances_df = summary_df.select(F.day("event_date"), "driver", "distance_km")
    assert collect_sorted_tuples(distances_df) == [
        (1, None, 0.0),
        (2, "Bo", 222.39),
        (2, None, 111.19),
    ]


def test_gold_prunes_unused_columns(spark, namespace):
    import_history(namespace, make_history_df(spark, [make_event("a")]))
    plan = get_query_plan(compute_daily_summary(namespace.silver.read()))
    assert (
        "speed_kmh" in plan
        and "_source_file" not in plan
        and "capacity_lbs" not in plan
    )


def test_build_gold_overwrites_data_and_schema(spark, namespace):
    namespace.gold.replace(spark.range(5))
    assert build_gold(namespace, make_history_df(spark, [make_event("a")])) == 1
    assert "id" not in namespace.gold.read().columns


def test_seeding_is_insert_only(spark, namespace):
    assert seed_register(namespace, make_trucks_df(spark, ("A", None))) == 1
    trucks_df = make_trucks_df(spark, ("A", "Ada"), ("a", "Bo"))
    assert [seed_register(namespace, trucks_df) for _ in range(2)] == [1, 0]
    assert collect_sorted_tuples(namespace.register.read(), "truck_id", "driver") == [
        ("A", None),
        ("a", "Bo"),
    ]


@pytest.mark.parametrize("second_id", [None, "A"])
def test_seeding_rejects_null_or_duplicate_truck_id(spark, namespace, second_id):
    with pytest.raises(ValueError, match="truck_id"):
        seed_register(namespace, make_trucks_df(spark, ("A", "Ada"), (second_id, "Bo")))
    assert namespace.register.read().isEmpty()


def test_migration_is_idempotent_and_scoped_to_namespace(spark, namespace):
    other_namespace = Namespace(spark, namespace.root, f"{namespace.name}_other")
    for ns in (namespace, other_namespace):
        seed_register(ns, make_trucks_df(spark, ("A", "Ada")))
    column_names = ("vehicle_type", "vehicle_type", "VEHICLE_TYPE")
    assert [add_register_column(namespace, name) for name in column_names] == [
        True,
        False,
        False,
    ]
    assert "vehicle_type" not in other_namespace.register.read().columns

    seed_register(namespace, make_trucks_df(spark, ("B", "Bo")))
    assert [
        row["vehicle_type"] for row in collect_dicts(namespace.register.read())
    ] == [None, None]
