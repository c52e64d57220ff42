"""Tests that models outperform simple baselines on held-out data without data leakage."""

from collections import Counter
from datetime import timedelta
from statistics import fmean

import numpy as np
import pytest
from pyspark.sql import functions as F

from fleetlens.functions.readings import has_plausible_speed
from fleetlens.plans.models import trip_durations, vehicle_types
from fleetlens.plans.models.depot_forecast import (
    depot_activity_forecast,
    depot_forecasts,
)
from fleetlens.plans.models.missing_speeds import estimated_speeds, speed_imputation
from fleetlens.plans.models.trip_durations import trip_duration_model
from fleetlens.plans.models.unusual_days import scored_truck_days
from fleetlens.plans.models.usage_clusters import (
    FEATURES,
    truck_usage_clusters,
    usage_profiles,
)
from fleetlens.plans.models.vehicle_types import vehicle_type_classifier
from fleetlens.plans.tracks.sql import TRIPS_SQL
from fleetlens.sources.datasets import load, load_all
from fleetlens.sql_parts import TIMESTAMPED_EVENTS, TRACK_EVENTS
from tests.building import DAY, HOUR, START, columns, make_event, make_history_df
from tests.comparing import (
    assert_same_rows,
    collect_dicts,
    run_sql,
    collect_sorted_tuples,
)
from tests.running import run_jobs_concurrently


@pytest.fixture(scope="module")
def rows_of(spark, large_dataset):
    jobs = [
        truck_usage_clusters,
        vehicle_type_classifier,
        trip_duration_model,
        speed_imputation,
        depot_activity_forecast,
    ]
    results = run_jobs_concurrently(spark, jobs, large_dataset)
    return lambda job: results[job].result().to_pylist()


def mean_absolute_error(rows: list[dict], label_col: str, predict) -> float:
    return fmean(abs(row[label_col] - predict(row)) for row in rows)


def test_usage_clusters_are_compact_and_converged(rows_of, large_dataset):
    rows = rows_of(truck_usage_clusters)
    expected_features = run_sql(
        large_dataset,
        f"""SELECT truck_id, avg(speed_kmh) FILTER (speed_kmh >= 5) AS moving,
            avg((speed_kmh < 5)::INT), count(DISTINCT event_date)
        FROM {TIMESTAMPED_EVENTS} WHERE speed_kmh BETWEEN 0 AND 200 GROUP BY 1 HAVING moving IS NOT NULL""",
    )
    assert_same_rows(
        (tuple(row.values())[:4] for row in rows),
        zip(*expected_features.to_pydict().values()),
    )

    points = np.array([[row[name] for name in FEATURES] for row in rows])
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    clusters = np.array([row["cluster_id"] for row in rows])
    assert set(clusters) == {0, 1, 2, 3}
    centroids = np.array(
        [points[clusters == cluster].mean(axis=0) for cluster in range(4)]
    )
    nearest_clusters = np.linalg.norm(points[:, None] - centroids, axis=2).argmin(
        axis=1
    )
    assert (nearest_clusters == clusters).mean() >= 0.98
    assert ((points - centroids[clusters]) ** 2).sum() <= (points**2).sum() / 2


def test_usage_clusters_are_independent_of_input_partitioning(spark, sample_dataset):
    events = load(spark, sample_dataset, "silver_history")
    expected_df, actual_df = (
        usage_profiles(df) for df in (events, events.repartition(7))
    )
    assert collect_sorted_tuples(
        expected_df, "truck_id", "cluster_id"
    ) == collect_sorted_tuples(actual_df, "truck_id", "cluster_id")


def test_vehicle_type_classifier_beats_majority_class_baseline(rows_of):
    rows = rows_of(vehicle_type_classifier)
    label_counts = Counter(row["known_type"] for row in rows if row["split"] == "train")
    held_out = [row for row in rows if row["split"] == "test"]
    assert len(held_out) >= 100
    assert {row["predicted_type"] for row in rows} <= label_counts.keys()
    accuracy = fmean(row["known_type"] == row["predicted_type"] for row in held_out)
    baseline_accuracy = fmean(
        row["known_type"] == max(label_counts, key=label_counts.get) for row in held_out
    )
    assert accuracy >= baseline_accuracy + 0.25


def test_saved_type_model_ignores_held_out_labels(spark, namespace, sample_dataset):
    events, changes = load_all(spark, sample_dataset, "silver_history", "truck_changes")
    is_held_out = F.substring("truck_id", -1, 1).isin(vehicle_types.TEST_ID_SUFFIXES)
    relabelled = F.when(is_held_out, "bicycle").otherwise(F.col("vehicle_type"))
    predictions = [
        vehicle_types.classify_trucks(
            namespace, events.repartition(num_partitions), labels
        )
        for num_partitions, labels in (
            (1, changes),
            (5, changes.withColumn("vehicle_type", relabelled)),
        )
    ]
    saved_model = vehicle_types.load_type_model(namespace)
    scored_df = vehicle_types.with_predicted_type(
        vehicle_types.extract_driving_features(events), saved_model
    )
    for predicted_df in predictions:
        assert collect_sorted_tuples(
            predicted_df, "truck_id", "predicted_type"
        ) == collect_sorted_tuples(scored_df, "truck_id", "predicted_type")


def test_trip_duration_model_beats_median_baseline(rows_of, large_dataset):
    trip_stats = run_sql(
        large_dataset,
        f"""SELECT count(*) FILTER (start_ts >= cutoff) AS recent,
            median(epoch(end_ts - start_ts) / 60) FILTER (end_ts < cutoff) AS median
        FROM ({TRIPS_SQL}), (SELECT max(_ingest_ts)::DATE - 2 AS cutoff FROM silver_history)""",
    ).to_pylist()[0]
    rows = rows_of(trip_duration_model)
    assert len(rows) == trip_stats["recent"]
    assert all(0 <= row["predicted_minutes"] < np.inf for row in rows)
    error = mean_absolute_error(
        rows, "actual_minutes", lambda row: row["predicted_minutes"]
    )
    assert error <= 0.5 * mean_absolute_error(
        rows, "actual_minutes", lambda row: trip_stats["median"]
    )


def test_saved_duration_model_scores_known_and_unseen_trucks(spark, namespace):
    def make_northbound_trips(truck_ids: str, end_lats: list[float]):
        trips_df = columns(spark, truck_id=truck_ids, end_lat=end_lats)
        return trips_df.withColumns(
            dict.fromkeys(["start_lat", "start_lon", "end_lon"], F.lit(0.0))
        )

    minutes = F.col("end_lat") * F.when(F.col("truck_id") == "A", 200).otherwise(100)
    train_df = make_northbound_trips("AABBCC", [0.1, 0.3] * 3).withColumn(
        "actual_minutes", minutes
    )
    with pytest.raises(LookupError, match="No trip_duration model"):
        trip_durations.load_duration_model(namespace)
    trip_durations.train_duration_model(namespace, train_df)
    scored_df = trip_durations.load_duration_model(namespace).predict(
        make_northbound_trips("AZ", [0.2, 0.2])
    )
    predictions = dict(
        collect_sorted_tuples(scored_df, "truck_id", "predicted_minutes")
    )
    assert predictions == pytest.approx({"A": 40, "Z": 20}, rel=0.01)


def test_speed_imputation_beats_median_baseline(rows_of, large_dataset):
    splits = run_sql(
        large_dataset,
        f"""SELECT if(speed_kmh BETWEEN 0 AND 200, if(event_id LIKE '%0', 'test', 'train'),
            'missing') AS split, count(*) AS events, median(speed_kmh) AS median
        FROM {TRACK_EVENTS} GROUP BY 1 ORDER BY 1""",
    ).to_pylist()
    missing, test, train = splits
    rows = rows_of(speed_imputation)
    counts = Counter(row["split"] for row in rows)
    assert counts == {"missing": missing["events"], "test": test["events"]}
    assert all(0 <= row["estimated_speed_kmh"] <= 200 for row in rows)
    held_out = [row for row in rows if row["split"] == "test"]
    error = mean_absolute_error(
        held_out, "reported_speed_kmh", lambda row: row["estimated_speed_kmh"]
    )
    assert error <= 0.3 * mean_absolute_error(
        held_out, "reported_speed_kmh", lambda row: train["median"]
    )


def test_estimated_speeds_ignore_held_out_speeds(spark, sample_dataset):
    events = load(spark, sample_dataset, "silver_history")
    is_held_out = F.col("event_id").endswith("0") & has_plausible_speed()
    perturbed_df = events.withColumn(
        "speed_kmh", F.when(is_held_out, 7.0).otherwise(events.speed_kmh)
    )
    expected, actual = (
        collect_sorted_tuples(estimated_speeds(df), "event_id", "estimated_speed_kmh")
        for df in (events, perturbed_df.repartition(3))
    )
    assert expected == actual


def test_depot_forecasts_beat_previous_week_mean_baseline(rows_of, large_dataset):
    daily_counts = run_sql(
        large_dataset,
        f"""SELECT t.home_depot, event_date, count(DISTINCT truck_id)
        FROM {TIMESTAMPED_EVENTS} JOIN truck_details t USING (truck_id) GROUP BY ALL""",
    )
    activity = Counter(
        {(depot, day): n for depot, day, n in zip(*daily_counts.to_pydict().values())}
    )
    rows = rows_of(depot_activity_forecast)
    first_date = min(row["forecast_date"] for row in rows)

    def weekly_mean(row: dict) -> float:
        return fmean(
            activity[row["home_depot"], first_date - timedelta(n)] for n in range(1, 8)
        )

    for row in rows:
        assert row["actual_trucks"] == activity[row["home_depot"], row["forecast_date"]]
    error = mean_absolute_error(
        rows, "actual_trucks", lambda row: row["forecast_trucks"]
    )
    assert error <= 0.8 * mean_absolute_error(rows, "actual_trucks", weekly_mean)


def test_depot_forecasts_ignore_data_in_forecast_horizon(spark, sample_dataset):
    events, register = load_all(
        spark, sample_dataset, "silver_history", "truck_details"
    )
    full_data_forecasts = collect_sorted_tuples(
        depot_forecasts(events, register).drop("actual_trucks")
    )
    first_date = min(day for _, day, _ in full_data_forecasts)
    train_df = events.where(F.to_date("event_ts") < first_date)
    assert (
        collect_sorted_tuples(
            depot_forecasts(train_df, register, first_date).drop("actual_trucks")
        )
        == full_data_forecasts
    )


def test_forecast_gives_older_days_lower_nonzero_weight(spark):
    ages = {"old": 105, "recent": 7}
    events = make_history_df(
        spark,
        (make_event(name, -age * DAY, truck_id=name) for name, age in ages.items()),
    )
    register = columns(spark, truck_id=ages, home_depot=ages)
    forecasts = depot_forecasts(events, register, START.date())
    same_weekday = forecasts.where(F.col("forecast_date") == START.date())
    (_, old), (_, recent) = collect_sorted_tuples(
        same_weekday, "home_depot", "forecast_trucks"
    )
    assert 0 < old < recent and old + recent == pytest.approx(1)


def test_detects_each_anomaly_type_with_its_reason(spark):
    def make_day_events(
        truck_id: str, day: int, hour=0, lat=40.0, speed_kmh=50.0, lon_step=0.005
    ) -> list:
        start = day * DAY + hour * HOUR
        reading = {"truck_id": truck_id, "lat": lat, "speed_kmh": speed_kmh}
        return [
            make_event(f"{n}", start + 60 * n, lon=n * lon_step, **reading)
            for n in range(10)
        ]

    anomalies = {
        "route": {"lat": 45.0},
        "hours": {"hour": -9},
        "speed": {"speed_kmh": 120.0},
    }
    events = make_day_events("newcomer", 0)
    for reason, overrides in anomalies.items():
        events += [row for day in range(6) for row in make_day_events(reason, day)]
        events += make_day_events(reason, 6, **overrides)

    scored_days = collect_dicts(scored_truck_days(make_history_df(spark, events)))
    unusual_days = [row for row in scored_days if row["is_unusual"]]
    actual = sorted(
        (row["truck_id"], row["event_date"].day, row["reason"]) for row in unusual_days
    )
    assert actual == [(reason, 7, reason) for reason in sorted(anomalies)]
    assert [row["truck_id"] for row in scored_days if row["score"] is None] == [
        "newcomer"
    ]
