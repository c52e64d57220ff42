"""Tests that sketch estimates stay within their documented error bounds."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from fleetlens.plans.sketches import loaded_ids
from fleetlens.plans.sketches.counts import (
    PERCENTILES,
    approx_active_trucks,
    approx_speed_percentiles,
)
from fleetlens.plans.sketches.similar_routes import (
    approx_similar_routes,
    similar_routes,
)
from fleetlens.streaming.chatty_trucks import (
    approx_chatty_trucks,
    update_frequency_summary,
)
from tests.building import DAY, columns, make_event, make_history_df, local_path
from tests.comparing import run_sql, read_stored_rows, collect_sorted_tuples
from tests.running import STRESS_SETTINGS, run_jobs_concurrently

JOBS = [
    approx_active_trucks,
    approx_speed_percentiles,
    approx_chatty_trucks,
    loaded_ids.approx_loaded_ids,
    approx_similar_routes,
]


@pytest.fixture(scope="module", params=["large_dataset", "awkward_dataset"])
def estimated(request, spark):
    """Return a dataset directory and a function that gets a job's result rows for it."""
    data_dir = request.getfixturevalue(request.param)
    settings = STRESS_SETTINGS if request.param == "awkward_dataset" else {}
    results = run_jobs_concurrently(spark, JOBS, data_dir, settings)
    return data_dir, lambda job: [
        tuple(row.values()) for row in results[job].result().to_pylist()
    ]


def query_exact_rows(data_dir: str, sql: str) -> list[tuple]:
    return [tuple(row.values()) for row in run_sql(data_dir, sql).to_pylist()]


def test_active_truck_counts_are_within_error_bounds(estimated):
    data_dir, get_rows = estimated
    exact_rows = query_exact_rows(
        data_dir,
        """SELECT floor(lat) AS y, floor(lon) AS x, event_ts::DATE AS day, count(*),
            count(DISTINCT truck_id)
        FROM silver_history WHERE truck_id IS NOT NULL AND event_ts IS NOT NULL
        GROUP BY y, x, ROLLUP (day)""",
    )
    rows = get_rows(approx_active_trucks)
    assert len(rows) == len(exact_rows)
    expected = {row[:4]: pytest.approx(row[4], rel=0.05, abs=1) for row in exact_rows}
    assert {row[:4]: row[4] for row in rows} == expected


def test_speed_percentiles_are_within_rank_error_bounds(estimated):
    data_dir, get_rows = estimated
    speeds_by_model = defaultdict(list)
    for row in read_stored_rows(data_dir, "silver_history"):
        if 5 <= (row["speed_kmh"] or 0) <= 200:
            speeds_by_model[row["make"], row["model"]].append(row["speed_kmh"])
    for make, model, event_count, *estimates in get_rows(approx_speed_percentiles):
        speeds = sorted(speeds_by_model.pop((make, model)))
        assert event_count == len(speeds)
        for quantile, estimate in zip(PERCENTILES.values(), estimates):
            assert estimate in speeds
            assert bisect_left(speeds, estimate) <= (quantile + 0.005) * event_count
            assert bisect_right(speeds, estimate) >= (quantile - 0.005) * event_count
    assert not speeds_by_model


def test_heavy_hitter_counts_are_within_error_bounds(estimated):
    data_dir, get_rows = estimated
    counts = Counter(
        row["truck_id"] for row in read_stored_rows(data_dir, "bronze_events")
    )
    del counts[None]
    rows = get_rows(approx_chatty_trucks)
    total = counts.total()
    assert {row[0] for row in rows} >= {
        truck for truck, n in counts.items() if n >= total / 100
    }
    for truck_id, estimate, total_events in rows:
        assert total_events == total
        assert 0 <= counts[truck_id] - estimate <= total / 200 <= counts[truck_id]


def test_frequency_summary_stays_bounded_and_retains_late_heavy_hitter(spark):
    summary = spark.createDataFrame([], "truck_id string, events bigint")
    for truck_ids in (list("abcdefgh") * 5, list("ijklmnop") + ["flood"] * 52):
        summary = update_frequency_summary(
            summary, columns(spark, truck_id=truck_ids), counters=4
        )
        assert summary.count() <= 5
    counters = dict(collect_sorted_tuples(summary))
    assert counters[None] == 100
    assert 52 - 100 / 5 <= counters["flood"] <= 52


def test_loaded_ids_have_no_false_negatives_and_bounded_false_positives(estimated):
    data_dir, get_rows = estimated
    silver_ids = {
        row["event_id"] for row in read_stored_rows(data_dir, "silver_history")
    }
    bronze_counts = Counter(
        row["event_id"] for row in read_stored_rows(data_dir, "bronze_events")
    )
    del bronze_counts[None]
    rows = get_rows(loaded_ids.approx_loaded_ids)
    assert sorted(row[:2] for row in rows) == sorted(bronze_counts.items())
    flagged_ids = {event_id for event_id, _, maybe_loaded in rows if maybe_loaded}
    assert flagged_ids >= silver_ids & bronze_counts.keys()
    assert len(flagged_ids - silver_ids) <= 0.01 * len(
        bronze_counts.keys() - silver_ids
    )


def test_loaded_id_summary_scales_without_false_negatives(spark, namespace):
    def make_ids_df(start: int, end: int):
        return spark.range(start, end).select(
            F.col("id").cast("string").alias("event_id")
        )

    for start, end in [(0, 1_000), (1_000, 1_500), (1_500, 9_000), (9_000, 50_000)]:
        loaded_ids.add_loaded_ids(namespace, make_ids_df(start, end))
    flagged_df = loaded_ids.probe_loaded_ids(namespace, make_ids_df(0, 100_000)).where(
        "maybe_loaded"
    )
    counts = dict(
        collect_sorted_tuples(
            flagged_df.groupBy(F.col("event_id").cast("int") < 50_000).count()
        )
    )
    assert counts[True] == 50_000
    assert counts.get(False, 0) <= 500
    files = namespace.table(loaded_ids.SUMMARY_TABLE).read().inputFiles()
    assert sum(local_path(uri).stat().st_size for uri in files) <= 4 * 50_000 + 20_000


def test_similar_routes_have_high_recall_and_no_false_positives(estimated):
    data_dir, get_rows = estimated
    exact_rows = query_exact_rows(
        data_dir,
        """WITH cells AS (
            SELECT truck_id, event_ts::DATE AS day, floor(lat * 64) AS y, floor(lon * 64) AS x,
                count(*) OVER (PARTITION BY truck_id, day) AS size
            FROM silver_history WHERE event_ts IS NOT NULL GROUP BY 1, 2, 3, 4 QUALIFY size >= 5)
        SELECT a.truck_id AS truck_a, a.day AS date_a, b.truck_id AS truck_b, b.day AS date_b,
            count(*) / (max(a.size + b.size) - count(*)) AS similarity
        FROM cells a JOIN cells b USING (y, x) WHERE a.truck_id < b.truck_id
        GROUP BY 1, 2, 3, 4 HAVING similarity >= 0.75""",
    )
    rows = get_rows(approx_similar_routes)
    assert {pair for pair in exact_rows if pair[4] == 1} <= set(rows) <= set(exact_rows)
    assert len(set(rows)) == len(rows) >= 0.97 * len(exact_rows)


def test_only_long_routes_of_different_trucks_are_paired(spark):
    routes = [
        ("A", 0, 8),
        ("A", 1, 8),
        ("B", 0, 6),
        ("C", 0, 5),
        ("D", 0, 4),
        ("E", 0, 4),
    ]
    events = [
        make_event(None, day * DAY, truck_id=truck_id, lon=-cell / 64)
        for truck_id, day, num_cells in routes
        for cell in range(num_cells)
    ]
    pairs = collect_sorted_tuples(
        similar_routes(make_history_df(spark, events)),
        "truck_a",
        "truck_b",
        "similarity",
    )
    assert pairs == [("A", "B", 0.75), ("A", "B", 0.75), ("B", "C", 5 / 6)]
