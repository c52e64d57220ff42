"""Tests that jobs with no SQL equivalent handle empty and minimal input."""

import pytest

from fleetlens.jobs.sampling import sample_fleet_for_test
from fleetlens.plans.models.depot_forecast import depot_activity_forecast
from fleetlens.plans.models.missing_speeds import speed_imputation
from fleetlens.plans.models.trip_durations import trip_duration_model
from fleetlens.plans.models.unusual_days import unusual_truck_days
from fleetlens.plans.models.usage_clusters import truck_usage_clusters
from fleetlens.plans.models.vehicle_types import vehicle_type_classifier
from fleetlens.plans.places.roads import road_network_inference, road_segments
from fleetlens.plans.sketches.counts import (
    approx_active_trucks,
    approx_speed_percentiles,
)
from fleetlens.plans.sketches.loaded_ids import approx_loaded_ids
from fleetlens.plans.sketches.similar_routes import approx_similar_routes
from fleetlens.plans.tracks.cleaning import glitch_free_distance, track_smoothing
from fleetlens.plans.tracks.simplify import track_simplify
from fleetlens.streaming.chatty_trucks import approx_chatty_trucks
from tests.building import DAY, timestamp_at, make_event, raw_event, write_dataset
from tests.running import parametrize_jobs, run_jobs_concurrently, selected_jobs

# Maps each job to an output column and its expected values for the single-truck dataset below.
SINGLE_TRUCK_EXPECTATIONS = {
    glitch_free_distance: ("kept_events", [10, 10]),
    track_smoothing: ("smooth_lat", [40] * 20),
    track_simplify: ("lat", [40] * 4),
    approx_active_trucks: ("trucks", [1, 1, 1]),
    approx_speed_percentiles: ("p99_kmh", [50]),
    approx_chatty_trucks: ("estimated_events", [1]),
    approx_loaded_ids: ("maybe_loaded", [True]),
    approx_similar_routes: ("similarity", []),
    sample_fleet_for_test: ("copied_events", [20]),
    truck_usage_clusters: ("cluster_id", [0]),
    vehicle_type_classifier: ("predicted_type", ["van"]),
    trip_duration_model: ("predicted_minutes", [9]),
    speed_imputation: ("estimated_speed_kmh", [50, 50]),
    depot_activity_forecast: ("home_depot", ["Home"] * 3),
    unusual_truck_days: ("score", [None, None]),
    road_network_inference: ("road_km", [0, 0]),
    road_segments: ("passes", []),
}


@pytest.fixture(scope="module")
def results_without_rows(request, spark, empty_dataset):
    return run_jobs_concurrently(spark, selected_jobs(request), empty_dataset)


@pytest.fixture(scope="module")
def results_of_one_truck(request, spark, tmp_path_factory):
    """Run the jobs on two trips by one truck with identical GPS readings, so all metrics are constant."""
    data_dir = write_dataset(
        tmp_path_factory.mktemp("one_truck"),
        silver_history=[
            make_event(f"{d}-{n}", d * DAY + 60 * n) for d in (0, 5) for n in range(10)
        ],
        bronze_events=[raw_event("0-0")],
        truck_details=[{"truck_id": "A", "home_depot": "Home"}],
        truck_changes=[
            dict(
                change_id=1,
                truck_id="A",
                changed_ts=timestamp_at(0),
                vehicle_type="van",
            )
        ],
    )
    return run_jobs_concurrently(spark, selected_jobs(request), data_dir)


@parametrize_jobs(SINGLE_TRUCK_EXPECTATIONS)
def test_empty_input_returns_no_rows(job, results_without_rows):
    assert results_without_rows[job].result().num_rows == 0


@parametrize_jobs(SINGLE_TRUCK_EXPECTATIONS)
def test_single_truck_input_returns_expected_values(job, results_of_one_truck):
    column, expected = SINGLE_TRUCK_EXPECTATIONS[job]
    assert results_of_one_truck[job].result()[column].to_pylist() == pytest.approx(
        expected
    )
