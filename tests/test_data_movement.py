"""Test that jobs keep shuffle volume and storage size within bounds."""

from collections.abc import Callable
from datetime import date
from uuid import uuid4

import pyarrow.parquet as pq
from pyspark.sql import SparkSession

from fleetlens.jobs.gold import build_gold
from fleetlens.jobs.maintenance import apply_retention
from fleetlens.operators import dedup
from fleetlens.session import session_settings
from fleetlens.streaming.gold_refresh import refresh_gold
from tests.building import add_to_silver, columns, make_event, local_path
from tests.comparing import collect_sorted_tuples

NO_BROADCASTS = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def count_shuffled_rows(spark: SparkSession, job: Callable[[], object]) -> int:
    """Run a job with auto-broadcast joins disabled and return its shuffle write record count."""
    jvm_context = spark.sparkContext._jsc.sc()
    status_store = jvm_context.statusStore()

    def get_shuffle_counts_by_stage() -> dict[int, int]:
        jvm_context.listenerBus().waitUntilEmpty()
        no_quantiles = spark.sparkContext._gateway.new_array(spark._jvm.double, 0)
        stage_vector = status_store.stageList(
            None, False, False, no_quantiles, []
        ).toVector()
        stages = map(stage_vector.apply, range(stage_vector.size()))
        return {stage.stageId(): stage.shuffleWriteRecords() for stage in stages}

    last_stage_id = max(get_shuffle_counts_by_stage(), default=-1)
    with session_settings(spark, NO_BROADCASTS):
        job()
    return sum(
        count
        for stage_id, count in get_shuffle_counts_by_stage().items()
        if stage_id > last_stage_id
    )


def test_late_event_does_not_shuffle_other_trucks_on_same_date(spark, namespace):
    other_truck_events = (make_event(f"{n}", n, truck_id="B") for n in range(1_000))
    add_to_silver(namespace, make_event("first", lat=41.0), *other_truck_events)
    refresh_gold(namespace)
    add_to_silver(namespace, make_event("late", 60))
    assert count_shuffled_rows(spark, lambda: refresh_gold(namespace)) < 200
    refreshed_rows = collect_sorted_tuples(namespace.gold.read())
    build_gold(namespace)
    assert refreshed_rows == collect_sorted_tuples(namespace.gold.read())


def test_retention_shuffles_archived_events_only_once(spark, namespace):
    def run_retention() -> int:
        return apply_retention(namespace, date(2025, 3, 2))

    add_to_silver(namespace, *(make_event(f"{n}", n) for n in range(1_000)))
    assert count_shuffled_rows(spark, run_retention) < 1_200
    add_to_silver(namespace, make_event("late", 60))
    assert count_shuffled_rows(spark, run_retention) < 200
    assert namespace.archive.read().count() == 999


def test_bloom_anti_join_is_exact_with_saturated_filter(spark, monkeypatch):
    monkeypatch.setattr(dedup, "_SCREEN_WORDS", 2)
    df = columns(spark, id=[None, 1, *range(300)])
    excluded_df = columns(spark, id=range(0, 300, 3))
    remaining_ids = [
        row["id"]
        for row in dedup.bloom_anti_join(df, excluded_df, "id").orderBy("id").collect()
    ]
    assert remaining_ids == [None, 1, *(n for n in range(300) if n % 3)]


def test_random_uuids_are_compressed_on_disk(spark, namespace):
    ids_df = columns(spark, event_id=(str(uuid4()) for _ in range(2_000)))
    namespace.table("ids").append(ids_df.coalesce(1))
    (uri,) = namespace.table("ids").read().inputFiles()
    column_metadata = pq.read_metadata(local_path(uri)).row_group(0).column(0)
    assert column_metadata.total_compressed_size < 2_000 * 26
