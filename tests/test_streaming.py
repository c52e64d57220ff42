"""Tests that streaming jobs produce correct results after each micro-batch and after crash recovery."""

from collections import Counter
from datetime import date

import pytest
from pyspark.errors import StreamingQueryException

from fleetlens.jobs.gold import compute_daily_summary, read_gold
from fleetlens.jobs.register import seed_register, truck_upsert
from fleetlens.sources.tables import Table
from fleetlens.streaming import runner
from fleetlens.streaming.bounded_dedup import deduplicate_within_a_day
from fleetlens.streaming.fix_recovery import track_fix_recoveries
from fleetlens.streaming.gold_refresh import refresh_gold
from fleetlens.streaming.home_crossings import track_home_crossings
from fleetlens.streaming.sessions import track_sessions
from fleetlens.streaming.silence_alerts import watch_for_silence
from tests.building import (
    DAY,
    HOUR,
    add_to_bronze,
    add_to_silver,
    timestamp_at,
    make_event,
    make_df,
    raw_event,
)
from tests.comparing import collect_sorted_tuples
from tests.running import run_jobs_concurrently, selected_jobs

CRASH_MESSAGE = "Crash planned by a test"


@pytest.fixture(scope="module")
def results_after_crashes(request, spark, awkward_dataset):
    """Run the jobs, injecting a crash after the first write to each table in the third micro-batch."""
    attempts = Counter()
    original_run = runner.run_until_drained

    def inject_crash(write):
        def write_and_crash(table, *args, **kwargs):
            result = write(table, *args, **kwargs)
            if spark.sparkContext.getLocalProperty("streaming.sql.batchId") == "2":
                attempts[table.name] += 1
                if attempts[table.name] == 1:
                    raise RuntimeError(CRASH_MESSAGE)
            return result

        return write_and_crash

    def run_with_restarts(*args):
        try:
            original_run(*args)
        except StreamingQueryException as exc:
            assert CRASH_MESSAGE in str(exc)
            run_with_restarts(*args)

    with pytest.MonkeyPatch.context() as patch:
        for method_name in ("append", "replace", "replace_partitions"):
            patch.setattr(Table, method_name, inject_crash(getattr(Table, method_name)))
        patch.setattr(runner, "run_until_drained", run_with_restarts)
        results = run_jobs_concurrently(spark, selected_jobs(request), awkward_dataset)
    crashed_namespaces = {table_name.split(".")[1] for table_name in attempts}
    assert len(crashed_namespaces) == len(results)
    return results


def test_late_event_rewrites_only_its_partition_and_next_active_date(namespace):
    add_to_silver(
        namespace,
        *(make_event(f"{day}", day * DAY, lat=float(day)) for day in (0, 1, 4, 5)),
    )
    refresh_gold(namespace)
    files_before = set(namespace.gold.read().inputFiles())

    add_to_silver(namespace, make_event("late", DAY + HOUR, lat=-1.0))
    refresh_gold(namespace)
    rewritten_files = set(namespace.gold.read().inputFiles()) - files_before
    partitions = sorted(path.split("/")[-2] for path in rewritten_files)
    assert partitions == ["event_date=2025-03-02", "event_date=2025-03-05"]
    assert collect_sorted_tuples(read_gold(namespace)) == collect_sorted_tuples(
        compute_daily_summary(namespace.silver.read())
    )


def test_late_event_merges_two_sessions(namespace):
    def ingest_and_get_sessions(*offsets: int) -> list[tuple]:
        add_to_silver(namespace, *(make_event(None, seconds) for seconds in offsets))
        track_sessions(namespace)
        return collect_sorted_tuples(
            namespace.table("sessions").read(), "start_ts", "end_ts", "events"
        )

    assert ingest_and_get_sessions(0, HOUR) == [
        (timestamp_at(0), timestamp_at(0), 1),
        (timestamp_at(HOUR), timestamp_at(HOUR), 1),
    ]
    assert ingest_and_get_sessions(HOUR // 2) == [
        (timestamp_at(0), timestamp_at(HOUR), 3)
    ]


def test_silence_alert_opens_after_timeout_and_closes_on_next_event(namespace):
    def ingest_and_get_alerts(truck_id: str, seconds: int) -> list[tuple]:
        add_to_bronze(namespace, raw_event(None, seconds, truck_id=truck_id))
        watch_for_silence(namespace)
        return collect_sorted_tuples(
            namespace.table("silence_alerts").read(), "truck_id", "resumed_ts"
        )

    assert ingest_and_get_alerts("A", 0) == []
    assert ingest_and_get_alerts("B", DAY) == []
    assert ingest_and_get_alerts("B", DAY + 1) == [("A", None)]
    assert ingest_and_get_alerts("A", DAY + 2) == [("A", timestamp_at(DAY + 2))]


def test_late_event_retracts_crossing(spark, namespace):
    depot = {"home_depot": "Home", "lat": 40.0, "lon": -90.0, "radius_m": 100.0}
    namespace.depots.replace(make_df(spark, "depots", [depot]))
    seed_register(
        namespace, make_df(spark, "truck_details", [depot | {"truck_id": "A"}])
    )

    def ingest_and_get_crossings(*events: dict) -> list[tuple]:
        add_to_silver(namespace, *events)
        track_home_crossings(namespace)
        return collect_sorted_tuples(
            namespace.table("home_crossings").read(), "event_id", "direction"
        )

    assert ingest_and_get_crossings(
        make_event("in"), make_event("out", DAY, lat=41.0)
    ) == [("out", "exit")]
    assert ingest_and_get_crossings(make_event("late", HOUR, lat=41.0)) == [
        ("late", "exit")
    ]


def test_dropped_duplicates_do_not_extend_deduplication_window(namespace):
    for batch_offsets in ([0, 23 * HOUR], [DAY, DAY + 1, 2 * DAY, 3 * DAY]):
        add_to_bronze(
            namespace, *(raw_event("a", seconds) for seconds in batch_offsets)
        )
        deduplicate_within_a_day(namespace)
    emitted = collect_sorted_tuples(
        namespace.table("deduplicated_events").read(), "_ingest_ts"
    )
    assert emitted == [
        (timestamp_at(0),),
        (timestamp_at(DAY + 1),),
        (timestamp_at(3 * DAY),),
    ]


def test_stream_handles_min_and_max_timestamps(namespace):
    timestamps = ("0001-01-01T00:00:00", "9999-12-31T23:59:59Z")
    add_to_bronze(
        namespace, *(raw_event(None, event_ts=ts, lat=None) for ts in timestamps)
    )
    track_fix_recoveries(namespace)
    dates = collect_sorted_tuples(
        namespace.table("fix_recoveries").read(), "event_date"
    )
    assert dates == [(date.min,), (date.max,)]
