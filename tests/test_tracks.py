"""Test track cleaning, simplification, export and roads against reference code and known shapes."""

import json
import math
from collections import defaultdict
from itertools import accumulate, pairwise
from random import Random
from unittest.mock import patch

import pytest

from fleetlens.operators import scan
from fleetlens.plans.places import roads
from fleetlens.plans.places.roads import RoadNetwork, _assign_tile_shards
from fleetlens.plans.tracks import simplify
from fleetlens.plans.tracks.cleaning import (
    distance_without_glitches,
    glitch_free_distance,
    smoothed_tracks,
    track_smoothing,
)
from fleetlens.plans.tracks.export import export_routes, read_routes
from fleetlens.plans.tracks.simplify import track_simplify
from fleetlens.session import session_settings
from tests.building import DAY, make_event, make_history_df, local_path
from tests.comparing import (
    distance_km,
    collect_dicts,
    read_stored_rows,
    collect_sorted_tuples,
)
from tests.running import STRESS_SETTINGS, run_jobs_concurrently


@pytest.fixture(scope="module", params=["sample_dataset", "awkward_dataset"])
def cleaned(request, spark):
    """Return a dataset's events and a function that returns a given job's output rows."""
    data_dir = request.getfixturevalue(request.param)
    settings = STRESS_SETTINGS if request.param == "awkward_dataset" else {}
    jobs = [glitch_free_distance, track_smoothing, track_simplify]
    results = run_jobs_concurrently(spark, jobs, data_dir, settings)
    return (
        read_stored_rows(data_dir, "silver_history"),
        lambda job: results[job].result().to_pylist(),
    )


@pytest.fixture
def passes():
    with patch.object(
        scan, "_with_revised_starts", wraps=scan._with_revised_starts
    ) as spy:
        yield spy


def group_into_tracks(events: list[dict], daily: bool) -> dict[tuple, list[dict]]:
    valid_events = (
        e for e in events if None not in (e["event_id"], e["truck_id"], e["event_ts"])
    )
    tracks = defaultdict(list)
    for row in sorted(valid_events, key=lambda row: (row["event_ts"], row["event_id"])):
        tracks[row["truck_id"], daily and row["event_ts"].date()].append(row)
    return tracks


def seconds_between(earlier: dict, later: dict) -> float:
    return (later["event_ts"] - earlier["event_ts"]).total_seconds()


def wrap_degrees(degrees: float) -> float:
    return math.remainder(degrees, 360)


def assert_is_glitch_free(rows: list[dict], events: list[dict]) -> None:
    expected = {}
    for key, track in group_into_tracks(events, daily=True).items():
        accepted = track[:1]
        for row in track[1:]:
            if (
                distance_km(accepted[-1], row)
                <= 1 + 200 * seconds_between(accepted[-1], row) / 3600
            ):
                accepted.append(row)
        totals_km = (
            sum(distance_km(*hop) for hop in pairwise(fixes))
            for fixes in (accepted, track)
        )
        expected[key] = pytest.approx(
            (len(accepted), len(track) - len(accepted), *totals_km), rel=1e-7
        )
    actual = [tuple(row.values()) for row in rows]
    assert len(actual) == len(expected)
    assert {record[:2]: record[2:] for record in actual} == expected


def test_glitch_free_distance_matches_reference(cleaned):
    events, get_job_rows = cleaned
    assert_is_glitch_free(get_job_rows(glitch_free_distance), events)


@pytest.mark.usefixtures("strained")
def test_outlier_first_fix_does_not_require_one_pass_per_slice(spark, passes):
    events = [
        make_event(f"{n:04d}", n, lat=40 + n / 1e5 if n else 39.5) for n in range(1_500)
    ]
    assert_is_glitch_free(
        collect_dicts(distance_without_glitches(make_history_df(spark, events))), events
    )
    assert passes.call_count <= 4


def assert_matches_kalman_filter(rows: list[dict], events: list[dict]) -> None:
    expected = {}
    for track in group_into_tracks(events, daily=False).values():
        lat = track[0]["lat"]
        lon = track[0]["lon"]
        variance = 100
        expected[track[0]["event_id"]] = lat, lon, variance
        for previous, row in pairwise(track):
            variance += 100 * seconds_between(previous, row)
            gain = variance / (variance + 100)
            lat += gain * (row["lat"] - lat)
            lon = wrap_degrees(lon + gain * wrap_degrees(row["lon"] - lon))
            variance = 100 * gain
            expected[row["event_id"]] = pytest.approx(
                (lat, lon, variance), rel=0, abs=1e-9
            )
    assert len(rows) == len(expected)
    assert {row["event_id"]: tuple(row.values())[3:] for row in rows} == expected


def test_smoothing_matches_reference(cleaned):
    events, get_job_rows = cleaned
    assert_matches_kalman_filter(get_job_rows(track_smoothing), events)


@pytest.mark.usefixtures("strained")
def test_repeated_timestamps_do_not_require_one_pass_per_slice(spark, passes):
    rng = Random(1)
    events = [
        make_event(
            f"{n:04d}",
            min(n, 50),
            lat=rng.gauss(40, 0.1),
            lon=wrap_degrees(rng.gauss(180, 0.1)),
        )
        for n in range(1_500)
    ]
    assert_matches_kalman_filter(
        collect_dicts(smoothed_tracks(make_history_df(spark, events))), events
    )
    assert passes.call_count <= 5


def offset(point: complex, start: complex, end: complex) -> float:
    projection = ((point - start) / (end - start)).real if end != start else 0
    return abs(point - start - min(max(projection, 0), 1) * (end - start))


def douglas_peucker_size(points: list[complex]) -> int:
    retained = {0, len(points) - 1}
    segments = [(0, len(points) - 1)]
    for first, last in segments:
        interior = range(first + 1, last)
        offsets = {n: offset(points[n], points[first], points[last]) for n in interior}
        if max(offsets.values(), default=0) > 50:
            farthest = max(offsets, key=offsets.get)
            retained.add(farthest)
            segments += [(first, farthest), (farthest, last)]
    return len(retained)


def assert_valid_simplification(rows: list[dict], events: list[dict]) -> None:
    rows_by_id = {row["event_id"]: row for row in rows}
    expected_count = 0
    for track in group_into_tracks(events, daily=True).values():
        lon_scale, origin_lon = math.cos(math.radians(track[0]["lat"])), track[0]["lon"]
        x_coords = [lon_scale * wrap_degrees(row["lon"] - origin_lon) for row in track]
        points = [111_195 * complex(x, row["lat"]) for x, row in zip(x_coords, track)]
        indices = [n for n, row in enumerate(track) if row["event_id"] in rows_by_id]
        assert (indices[0], indices[-1]) == (0, len(track) - 1)
        assert all(
            rows_by_id[track[n]["event_id"]].items() <= track[n].items()
            for n in indices
        )
        for a, b in pairwise(indices):
            assert all(
                offset(point, points[a], points[b]) <= 50 for point in points[a:b]
            )
        expected_count += douglas_peucker_size(points)
    assert len(rows_by_id) == len(rows) == expected_count


def test_simplification_preserves_shape_with_few_points(cleaned):
    events, get_job_rows = cleaned
    assert_valid_simplification(get_job_rows(track_simplify), events)


@pytest.mark.usefixtures("strained")
@pytest.mark.parametrize("points_per_task", [700, 10_000])
def test_simplification_is_independent_of_points_per_task(spark, points_per_task):
    rng = Random(1)
    longitudes = accumulate(rng.gauss(0, 0.0005) for _ in range(4_000))
    events = [
        make_event(f"{n}", n, lat=n / 1_000, lon=lon)
        for n, lon in enumerate(longitudes)
    ]
    events.append(make_event("short track", DAY))
    simplified_df = simplify.simplified_tracks(
        make_history_df(spark, events), points_per_task=points_per_task
    )
    assert_valid_simplification(collect_dicts(simplified_df), events)


@pytest.mark.usefixtures("strained")
def test_oversized_straight_track_simplifies_to_endpoints(spark):
    events_df = make_history_df(
        spark, (make_event(f"{n}", n, lat=n / 1e4) for n in range(4_000))
    )
    simplified_df = simplify.simplified_tracks(events_df, points_per_task=100)
    assert collect_sorted_tuples(simplified_df, "event_id") == [("0",), ("3999",)]


def test_export_writes_chunked_geojson_and_overwrites_only_input_dates(
    spark, namespace
):
    two_day_events = [
        *(make_event(f"{n}", n) for n in range(1_001)),
        make_event("next", DAY),
        make_event("too", DAY),
    ]
    export_routes(namespace, make_history_df(spark, two_day_events))
    export_dir = export_routes(
        namespace, make_history_df(spark, [make_event("next", DAY, lat=1.5)])
    )
    chunks = collect_sorted_tuples(
        read_routes(spark, export_dir), "event_date", "piece", "point_count"
    )
    assert [chunk[1:] for chunk in chunks] == [(0, 1_000), (1, 1), (0, 1)]

    (file,) = local_path(export_dir).glob("event_date=2025-03-02/part-*")
    assert json.loads(file.read_text()) == {
        "type": "Feature",
        "geometry": {"type": "Point", "coordinates": [-90.0, 1.5]},
        "properties": {"truck_id": "A", "event_date": "2025-03-02", "piece": 0},
    }


def test_map_matching_recovers_full_distance_on_winding_road(spark):
    """The road alternates 2 km east and north across the antimeridian, with a fix every 2.5 km."""
    rng = Random(1)
    degrees_per_km = 1 / 111.195
    events = []
    for truck in range(80):
        start_km = rng.uniform(0, 2.5)
        for fix_index in range(7):
            steps, remainder_km = divmod(start_km + 2.5 * fix_index, 4)
            east_km, north_km = 2 * steps + min(remainder_km, 2), 2 * steps + max(
                remainder_km - 2, 0
            )
            lat, lon = (
                (km + rng.gauss(0, 0.005)) * degrees_per_km
                for km in (north_km, east_km)
            )
            position = {"lat": lat, "lon": wrap_degrees(179.97 + lon)}
            events.append(
                make_event(
                    f"{truck}-{fix_index}",
                    150 * fix_index,
                    truck_id=f"T{truck}",
                    **position,
                )
            )

    network = RoadNetwork(make_history_df(spark, events), hops_per_task=30)
    trips = collect_dicts(network.trips())
    assert len(trips) == 80
    assert all(trip["straight_km"] < 12.5 for trip in trips)
    assert [trip["road_km"] for trip in trips] == pytest.approx([15] * 80, rel=0.05)
    road_km = sum(segment["length_km"] for segment in collect_dicts(network.segments()))
    assert road_km == pytest.approx(17.5, rel=0.1)


def test_long_hop_at_high_latitude_follows_sparsely_sampled_road(spark):
    """The road runs 12 km east at 60 degrees north with a 4.5 km bend, making it 15 km long."""

    def make_fix(truck_id: str, seconds: int, east_km: float) -> dict:
        position = {
            "lat": 60 + (4.5 - 0.75 * abs(east_km - 6)) / 111.195,
            "lon": east_km / 55.597,
        }
        return make_event(
            f"{truck_id}-{seconds}", seconds, truck_id=truck_id, **position
        )

    events = [
        *(make_fix("often", 150 * n, 3 * n) for n in range(5)),
        make_fix("rarely", 0, 0),
    ]
    network = RoadNetwork(
        make_history_df(spark, [*events, make_fix("rarely", 600, 12)])
    )
    trips = collect_sorted_tuples(
        network.trips(), "truck_id", "matched_hops", "straight_km", "road_km"
    )
    assert trips[1][0] == "rarely" and trips[1][1:] == pytest.approx(
        (1, 12, 15), rel=0.01
    )
    segments = collect_sorted_tuples(network.segments(), "passes", "length_km")
    assert segments == [pytest.approx((2, 3.75), rel=0.01)] * 4


def test_trip_aggregation_does_not_shuffle_positions_or_speeds(spark):
    fixes = (make_event(f"{n}", 60 * n, lat=40 + n / 200) for n in range(3))
    network = RoadNetwork(make_history_df(spark, fixes))
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        trips_df = network.trips()
        plan = spark._jvm.PythonSQLUtils.explainString(
            trips_df._jdf.queryExecution(), "formatted"
        )
    shuffle_inputs = " ".join(
        part.splitlines()[0] for part in plan.split(") Exchange\n")[1:]
    )
    assert "hop_km#" in shuffle_inputs
    assert not any(
        f"{name}#" in shuffle_inputs for name in ("lat", "lon", "speed_kmh", "driver")
    )
    assert collect_sorted_tuples(
        trips_df, "first_event_id", "hops", "matched_hops"
    ) == [("0", 2, 2)]


def test_hops_in_one_tile_are_sharded_across_tasks(spark):
    geo_exprs = ["40.0d AS previous_lat", "10.0d AS previous_lon", "1.0d AS hop_km"]
    hops_df = spark.range(5_000).selectExpr(
        "id div 5 AS from_node", "-1 - id AS to_node", *geo_exprs
    )
    shard_counts_df = (
        _assign_tile_shards(hops_df, hops_per_task=100)
        .groupBy("ring", "_cube", "share")
        .count()
    )
    shard_sizes = [row["count"] for row in collect_dicts(shard_counts_df)]
    assert len(shard_sizes) == 50 and max(shard_sizes) < 200


def make_grid_nodes(spark):
    geo_exprs = ["40 + id div 30 * 1e-3 AS lat", "10 + id % 30 * 1e-3 AS lon"]
    return spark.range(900).selectExpr("id AS node", *geo_exprs)


def test_nearest_neighbour_search_shuffles_only_nodes(spark):
    edges_df = roads._build_edges_within_radius(make_grid_nodes(spark), 0.2, tasks=3)
    with session_settings(spark, roads._SPARK_CONF):
        assert (
            edges_df._jdf.queryExecution().executedPlan().toString().count("Exchange")
            == 2
        )
    assert {1, 30} <= {
        row["target"] for row in collect_dicts(edges_df.where("source = 0"))
    }


def test_dense_tile_is_replicated_to_fewer_shards_without_losing_hops(spark):
    geo_exprs = ["40.0d AS previous_lat", "10.0d AS previous_lon", "1.0d AS hop_km"]
    hops_df = spark.range(5_000).selectExpr(
        "id AS from_node", "-1 - id AS to_node", *geo_exprs
    )
    nodes_df = spark.range(5_000).selectExpr(
        "id AS node", "40.0d AS lat", "10.0d AS lon"
    )
    shard_counts_df = (
        _assign_tile_shards(hops_df, hops_per_task=100, nodes=nodes_df)
        .groupBy("share")
        .count()
    )
    shard_sizes = [row["count"] for row in collect_dicts(shard_counts_df)]
    assert len(shard_sizes) == 2 and sum(shard_sizes) == 5_000


def test_candidate_edges_are_deduplicated_per_shard_across_rings_and_directions(spark):
    geo_exprs = ["40.0d AS previous_lat", "10.0d AS previous_lon", "1.0d AS hop_km"]
    hops_df = spark.range(2).selectExpr(
        "id AS from_node", "1 - id AS to_node", *geo_exprs
    )
    tiles_df = (
        _assign_tile_shards(hops_df, hops_per_task=1)
        .select("ring", "_cube", "shares")
        .distinct()
    )
    edge_exprs = ["0 AS area", "id % 2 AS source", "1 - id % 2 AS target"]
    edges_df = spark.range(8).selectExpr(
        *edge_exprs, "40.0d AS lat", "10.0d AS lon", "0.5d AS km"
    )
    candidates_df = roads._collect_candidate_edges(edges_df, tiles_df).select(
        "share", "source", "target", "cost"
    )
    assert sorted(map(tuple, candidates_df.collect())) == [
        (0, [0], [1], [0.25]),
        (1, [0], [1], [0.25]),
    ]
