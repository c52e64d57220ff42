"""Boundary tests with hand-computed results on both sides of each threshold."""

from datetime import date

from fleetlens.jobs.truck_history import compute_scd2_versions
from fleetlens.plans.places.grids import outages_per_cell
from fleetlens.plans.quality.restatements import restated_days
from fleetlens.plans.reports.distances import local_days
from fleetlens.plans.reports.drivers import (
    driving_hours,
    safety_records,
    spells_between_breaks,
)
from fleetlens.plans.tracks.hops import resampled_tracks
from fleetlens.streaming.feed_monitor import monitor_feed
from fleetlens.streaming.late_routing import route_late_events
from fleetlens.streaming.odometer import track_odometers
from tests.building import (
    DAY,
    HOUR,
    add_to_bronze,
    add_to_silver,
    timestamp_at,
    make_event,
    make_df,
    make_history_df,
    raw_event,
)
from tests.comparing import assert_same_rows, collect_sorted_tuples

# Event times are offsets in seconds from noon on 1 March.
MIDNIGHT = 12 * HOUR
KM_PER_DEGREE = 111.19492664455873


def march_date(day: int) -> date:
    return date(2025, 3, day)


def make_track(*readings: tuple, **overrides) -> list[dict]:
    """Build events from (seconds, speed) pairs, each 0.001 degrees north of the previous one."""
    return [
        make_event(
            f"{overrides}{n:03d}",
            seconds,
            speed_kmh=float(speed),
            lat=n / 1000,
            **overrides,
        )
        for n, (seconds, speed) in enumerate(readings)
    ]


def test_resampling_crosses_antimeridian_and_skips_gaps_over_ten_minutes(spark):
    events = [
        make_event("a", 0, lon=179.0),
        make_event("b", 0, lon=0.0),
        make_event("c", 600, lon=-177.0),
    ]
    resampled_df = resampled_tracks(
        make_history_df(spark, [*events, make_event("d", 1201)])
    )
    expected = [
        (timestamp_at(0), 179, False),
        (timestamp_at(300), -179, True),
        (timestamp_at(600), -177, False),
    ]
    assert (
        collect_sorted_tuples(resampled_df, "tick_ts", "lon", "interpolated")
        == expected
    )


def test_driving_hours_split_at_midnight_and_count_overlaps_once(spark):
    track_a = make_track(
        (MIDNIGHT - 240, 5), (MIDNIGHT + 360, 50), (MIDNIGHT + 961, 0), driver="Ada"
    )
    track_b = make_track(
        (MIDNIGHT + 180, 50), (MIDNIGHT + 540, 4.99), (MIDNIGHT + 600, 50), driver="Ada"
    )
    events_df = make_history_df(
        spark, track_a + [row | {"truck_id": "B"} for row in track_b]
    )
    expected = [
        ("Ada", march_date(1), 240 / HOUR, 240 / HOUR, 1),
        ("Ada", march_date(2), 0.2, 0.15, 2),
    ]
    assert_same_rows(collect_sorted_tuples(driving_hours(events_df)), expected)


def test_event_ingested_at_midnight_restates_only_its_own_day(spark):
    events = [
        make_event("early", 0, lat=0.0, _ingest_ts=timestamp_at(MIDNIGHT - 1)),
        make_event("at midnight", 60, lat=1.0, _ingest_ts=timestamp_at(MIDNIGHT)),
        make_event("next day", DAY, lat=1.0),
        make_event(
            "two days late", DAY + 60, lat=3.0, _ingest_ts=timestamp_at(3 * DAY)
        ),
        make_event("third day", 2 * DAY, lat=1.0),
    ]
    assert collect_sorted_tuples(restated_days(make_history_df(spark, events))) == [
        ("A", march_date(1), 1, 2, 0, 111.19),
        ("A", march_date(2), 1, 2, 0, 222.39),
        ("A", march_date(3), 1, 1, 0, 222.39),
    ]


def test_scd2_skips_noop_changes_and_keeps_last_change_on_ties(spark):
    edits = [(1, 0, "Ada"), (1, 0, "Ada"), (2, 10, "Bo"), (3, 10, "Ada"), (5, 20, None)]
    changes = (
        {
            "change_id": change_id,
            "truck_id": "A",
            "changed_ts": timestamp_at(seconds),
            "driver": driver,
        }
        for change_id, seconds, driver in [*edits, (4, 30, None)]
    )
    versions_df = compute_scd2_versions(make_df(spark, "truck_changes", changes))
    expected = [
        (1, timestamp_at(0), timestamp_at(20), "Ada"),
        (2, timestamp_at(20), None, None),
    ]
    assert (
        collect_sorted_tuples(
            versions_df, "version", "valid_from", "valid_to", "driver"
        )
        == expected
    )


def test_local_day_has_23_hours_at_dst_start(spark):
    day_start = 7 * DAY + MIDNIGHT + 6 * HOUR
    offsets = [
        day_start - 1,
        day_start,
        day_start + 23 * HOUR - 1,
        day_start + 23 * HOUR,
    ]
    trucks_df = make_df(
        spark, "truck_details", [{"truck_id": "A", "home_depot": "Home"}]
    )
    depots_df = make_df(
        spark, "depots", [{"home_depot": "Home", "time_zone": "America/Chicago"}]
    )
    daily_df = local_days(
        make_history_df(spark, (make_event(f"{offset}", offset) for offset in offsets)),
        trucks_df,
        depots_df,
    )
    expected = [
        (march_date(8), 1, 0.0),
        (march_date(9), 2, 23 - 1 / HOUR),
        (march_date(10), 1, 0.0),
    ]
    assert_same_rows(
        collect_sorted_tuples(daily_df, "local_date", "total_events", "active_hours"),
        expected,
    )


def test_odometer_ignores_late_events_and_duplicate_timestamps(namespace):
    add_to_silver(namespace, make_event("a", 0, lat=0.0), make_event("b", 12, lat=1.0))
    track_odometers(namespace)
    late_overrides = {"_ingest_ts": timestamp_at(60), "lat": 50.0}
    add_to_silver(
        namespace,
        make_event("late", 2, **late_overrides),
        make_event("tied", 12, **late_overrides),
    )
    add_to_silver(namespace, make_event("c", 90, lat=3.0))
    track_odometers(namespace)
    odometers_df = namespace.table("odometers").read().drop("lat", "lon")
    assert_same_rows(
        collect_sorted_tuples(odometers_df),
        [("A", 3 * KM_PER_DEGREE, 3, 2, timestamp_at(90))],
    )


def test_event_is_late_only_if_strictly_before_watermark(namespace):
    for batch in (
        {"first": HOUR, "old": -DAY},
        {"on it": 0, "behind": -0.5, "ahead": DAY},
    ):
        add_to_bronze(
            namespace,
            *(raw_event(event_id, seconds) for event_id, seconds in batch.items()),
        )
        route_late_events(namespace)
    late_df = namespace.table("late_events").read()
    assert collect_sorted_tuples(
        late_df, "event_id", "watermark_ts", "late_seconds"
    ) == [("behind", timestamp_at(0), 0.5)]
    assert namespace.table("on_time_events").read().count() == 4


def test_feed_monitor_accumulates_hourly_metrics_across_batches(namespace):
    add_to_bronze(
        namespace, raw_event("a", lat=91.0, lon=181.0), raw_event("b", event_ts="soon")
    )
    monitor_feed(namespace)
    end_of_hour_event = raw_event(
        "c", HOUR - 61, lon=None, _ingest_ts=timestamp_at(HOUR - 1)
    )
    add_to_bronze(namespace, end_of_hour_event, raw_event("d", HOUR, lat=90.0))
    monitor_feed(namespace)
    hourly_df = namespace.table("feed_hours").read().drop("hour_date")
    assert collect_sorted_tuples(hourly_df) == [
        (timestamp_at(0), 3, 1, 1, 1, 30, 60),
        (timestamp_at(HOUR), 1, 0, 0, 0, 0, 0),
    ]


def test_driving_spell_ends_at_45_minute_break_and_is_flagged_over_270_minutes(spark):
    def make_driving_readings(start: int, duration: int) -> list[tuple]:
        return [
            *((offset, 50) for offset in range(start, start + duration, 600)),
            (start + duration, 0),
        ]

    readings = (
        make_driving_readings(0, 9_000)
        + make_driving_readings(11_699, 7_200)
        + make_driving_readings(21_599, 16_201)
    )
    spells_df = spells_between_breaks(
        make_history_df(spark, make_track(*readings, driver="Ada"))
    )
    expected = [
        (timestamp_at(0), 4.5, False),
        (timestamp_at(21_599), 16_201 / HOUR, True),
    ]
    assert_same_rows(
        collect_sorted_tuples(spells_df, "start_ts", "driving_hours", "is_too_long"),
        expected,
    )


def test_harsh_event_rate_is_smoothed_for_low_mileage_drivers(spark):
    short_track = [
        make_event("a", 0, driver="Once"),
        make_event("b", 1, speed_kmh=0.0, lat=40.00002),
    ]
    gps_jump_track = [
        make_event("c", 0, truck_id="B", driver="Jumped"),
        *make_track((1, 0), truck_id="B"),
    ]
    harsh_track = make_track(
        *((5 * n, 10 + 80 * (n % 10 < 9)) for n in range(101)), truck_id="C", driver="R"
    )
    calm_track = make_track(
        *((5 * n, 90) for n in range(901)), truck_id="D", driver="Calm"
    )
    safety_df = safety_records(
        make_history_df(spark, short_track + gps_jump_track + harsh_track + calm_track)
    )
    short_km = 0.00002 * KM_PER_DEGREE
    harsh_km = 0.1 * KM_PER_DEGREE
    calm_km = 0.9 * KM_PER_DEGREE
    prior = 50 * 21 / (short_km + harsh_km + calm_km)
    compared_columns = [
        "driver",
        "harsh_brakings",
        "harsh_accelerations",
        "watched_km",
        "harsh_per_100_km",
    ]
    expected = [
        ("Calm", 0, 0, calm_km, 100 * prior / (calm_km + 50)),
        ("Jumped", 0, 0, 0.0, None),
        ("Once", 1, 0, short_km, 100 * (1 + prior) / (short_km + 50)),
        ("R", 10, 10, harsh_km, 100 * (20 + prior) / (harsh_km + 50)),
    ]
    assert_same_rows(collect_sorted_tuples(safety_df, *compared_columns), expected)
    assert safety_df.sort("harsh_per_100_km").tail(1)[0]["driver"] == "R"


def make_depots_df(spark, **latitudes: float):
    geofence = {"lon": -90.0, "radius_m": 100.0}
    rows = (
        {"home_depot": name, "lat": lat} | geofence for name, lat in latitudes.items()
    )
    return make_df(spark, "depots", rows)


def test_reporting_gaps_while_moving_are_outages_with_no_max_duration(spark):
    readings = [
        (0, 50),
        (600, 5),
        (1260, 50),
        (8460, 50),
        (8460 + 5 * HOUR, 4.99),
        (DAY, 50),
    ]
    outages_df = outages_per_cell(make_history_df(spark, make_track(*readings)))
    assert collect_sorted_tuples(outages_df) == [
        (0, -90 * 64, 4, 3, 1, 11 + 120 + 300, 1, 300, 0.75)
    ]
