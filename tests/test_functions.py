"""Edge-case tests for column expressions."""

import math
from datetime import date

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from fleetlens.functions.geo import (
    cell_key_from_coords,
    cell_column,
    cell_row,
    haversine_km,
)
from fleetlens.functions.readings import (
    exact_mean,
    has_valid_position,
    rejection_reason,
)
from fleetlens.functions.times import active_hours, parse_event_time, utc_date
from fleetlens.sources.landing import parse_lines
from tests.building import HOUR, timestamp_at, columns, make_history_df
from tests.comparing import collect_sorted_tuples

KM_PER_DEGREE = 111.194926644559


@pytest.mark.parametrize(
    ("start", "end", "km"),
    [
        ((0, 0), (0, 1), KM_PER_DEGREE),
        ((0, 0), (1, 0), KM_PER_DEGREE),
        ((0, 179.5), (0, -179.5), KM_PER_DEGREE),
        ((89.5, 0), (89.5, 180), KM_PER_DEGREE),
        ((90, 0), (-90, 0), 180 * KM_PER_DEGREE),
        ((12.5, 30), (12.5, 30), 0),
        ((None, 0), (0, 0), None),
    ],
)
def test_haversine(spark, start, end, km):
    distance = haversine_km(
        *(F.lit(degrees).cast("double") for degrees in (*start, *end))
    )
    assert make_history_df(spark, [{}]).select(distance).first()[0] == pytest.approx(km)


def test_haversine_is_finite_for_antipodal_points(spark):
    lat = F.col("id") / 1000
    km = haversine_km(lat, F.lit(0), -lat, F.lit(180))
    assert spark.range(90_000).agg(F.max(km)).first()[0] == pytest.approx(
        180 * KM_PER_DEGREE
    )


def test_cell_keys_round_down_and_sort_by_row_then_column(spark):
    coords_df = columns(
        spark, lat=[-90.0, -0.1, -0.1, 90.0], lon=[180.0, -180.0, 0.3, -0.1]
    )
    cells_df = coords_df.select(
        cell_key_from_coords("lat", "lon", 4).alias("cell")
    ).orderBy("cell")
    decoded = cells_df.select(cell_row("cell"), cell_column("cell")).collect()
    assert decoded == [(-360, 720), (-1, -720), (-1, 1), (360, -1)]


@pytest.mark.parametrize(
    ("lat", "lon", "reason"),
    [
        (90, 180, None),
        (-90, -180, None),
        (90.0001, 0, "INVALID_LATITUDE"),
        (None, 0, "INVALID_LATITUDE"),
        (math.nan, 0, "INVALID_LATITUDE"),
        (95, 200, "INVALID_LATITUDE"),
        (10, -180.0001, "INVALID_LONGITUDE"),
        (10, None, "INVALID_LONGITUDE"),
        (10, math.nan, "INVALID_LONGITUDE"),
    ],
)
def test_position_validation_is_null_safe_and_checks_latitude_first(
    spark, lat, lon, reason
):
    position_df = make_history_df(spark, [{"lat": lat, "lon": lon}])
    validated_df = position_df.select(has_valid_position(), rejection_reason())
    assert validated_df.first() == (reason is None, reason)


@pytest.mark.usefixtures("strained")
@pytest.mark.parametrize(
    ("text", "time"),
    [
        ("2025-03-01T12:00:00Z", timestamp_at(0)),
        ("2025-03-01T12:00:00.25Z", timestamp_at(0.25)),
        ("2025-03-01T14:00:00+02:00", timestamp_at(0)),
        ("2025-03-01T06:00:00-0600", timestamp_at(0)),
        ("2025-03-01T13:00+01", timestamp_at(0)),
        ("2025-03-01T12:00:00", timestamp_at(0)),
        ("2025-03-01 12:00", timestamp_at(0)),
        ("2025-03-01", timestamp_at(-12 * HOUR)),
        ("2025-02-30T12:00:00Z", None),
        ("0000-01-01T00:00:00Z", None),
        ("01/03/2025 12:00", None),
        ("12:00:00", None),
        ("now", None),
        ("", None),
    ],
)
def test_parse_event_time_defaults_to_utc(spark, text, time):
    assert collect_sorted_tuples(
        columns(spark, text=[text]).select(parse_event_time("text"))
    ) == [(time,)]


def test_strict_parsing_error_includes_invalid_value(spark):
    with pytest.raises(SparkRuntimeException, match="Unreadable event time: soon"):
        columns(spark, text=[None, "soon"]).select(
            parse_event_time("text", strict=True)
        ).collect()


@pytest.mark.usefixtures("strained")
def test_dates_change_at_midnight_utc(spark):
    timestamps_df = columns(
        spark, time=[timestamp_at(12 * HOUR - 0.001), timestamp_at(12 * HOUR)]
    )
    assert collect_sorted_tuples(timestamps_df.select(utc_date("time"))) == [
        (date(2025, 3, 1),),
        (date(2025, 3, 2),),
    ]


def test_active_hours_truncates_endpoints_to_seconds(spark):
    timestamps_df = columns(spark, time=[timestamp_at(0.9), timestamp_at(2.1)])
    assert timestamps_df.agg(active_hours("time")).first()[0] == 2 / HOUR


@pytest.mark.parametrize(
    ("speeds", "mean"),
    [
        ([0.01, 0.06], 0.04),
        ([-0.01, -0.06, None], -0.04),
        ([0.0049999], 0.0),
        ([1e30, 1e30], 1e30),
        ([1.0, math.nan], math.nan),
    ],
)
def test_exact_mean_rounds_ties_away_from_zero(spark, speeds, mean):
    result = columns(spark, speed=speeds).agg(exact_mean(F.col("speed"), 2)).first()[0]
    assert result == pytest.approx(mean, rel=0, abs=0, nan_ok=True)


# These lines are synthetic, and most are deliberately malformed.
@pytest.mark.parametrize(
    ("line", "events"),
    [
        ('[{"event_id": "a", "lat": 1}, {"event_id": "b"}]', [("a", 1.0), ("b", None)]),
        ('{"event_id": 7, "lat": "1.5", "other": 1}', [("7", None)]),
        ('{"event_id": "a", "LAT": 1.5}', [("a", None)]),
        (
            '[{"event_id": 1.50}, {"event_id": 1e3, "lat": -1E1}]',
            [("1.50", None), ("1e3", -10.0)],
        ),
        (r'{"event_id": "say \"1\", 2]", "lat": true}', [('say "1", 2]', None)]),
        ('{"event_id": "a", "lat": 01}', [(None, None)]),
        ('{"event_id": "a", 1: 2}', [(None, None)]),
        ("[]", []),
        ("  ", []),
        ('[{"event_id": "a"}, {"event_id": ', [(None, None)]),
        ('[{"event_id": "a"}, null]', [(None, None)]),
        ('{"event_id": "a"} {"event_id": "b"}', [(None, None)]),
        ("{'event_id': 'a'}", [(None, None)]),
    ],
)
def test_parse_lines_returns_all_objects_or_one_null_row(spark, line, events):
    lines_df = columns(spark, value=[line], _source_file=["file.json"])
    assert collect_sorted_tuples(parse_lines(lines_df), "event_id", "lat") == events
