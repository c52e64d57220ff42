"""DuckDB reference queries for the track analyses."""

from fleetlens.sql_parts import (
    HOPS,
    SPEED_HOPS,
    TRACK_EVENTS,
    hops_subquery,
    seconds_between,
)


def _runs_subquery(speed_predicate: str, max_gap_seconds: int) -> str:
    """Build a subquery that sessionizes events matching the speed predicate into numbered runs."""
    return f"""(
    SELECT *, count(*) FILTER (NOT goes_on) OVER (PARTITION BY truck_id ORDER BY position) AS run
    FROM (
        SELECT *, coalesce(previous_speed {speed_predicate} AND hop_seconds <= {max_gap_seconds}, false)
            AS goes_on
        FROM {SPEED_HOPS} WHERE speed_kmh {speed_predicate}))"""


HOP_DISTANCES_SQL = f"""
SELECT event_id, truck_id, event_ts, previous_lat, previous_lon, hop_km AS distance_km,
    hop_seconds AS elapsed_seconds, hop_km / (nullif(hop_seconds, 0) / 3600) AS implied_speed_kmh
FROM {HOPS}"""

HARSH_CHANGES_SQL = f"""
SELECT event_id, truck_id, event_ts, lat, lon, speed_kmh, driver,
    previous_speed AS previous_speed_kmh,
    (speed_kmh - previous_speed) / nullif(hop_seconds, 0) AS rate_kmh_per_s,
    if(rate_kmh_per_s < 0, 'braking', 'acceleration') AS kind
FROM {SPEED_HOPS} WHERE hop_seconds BETWEEN 1 AND 5 AND abs(rate_kmh_per_s) > 10.591"""

_DEDUPLICATED_TRACK = f"""(FROM {TRACK_EVENTS}
    QUALIFY event_id = min(event_id) OVER (PARTITION BY truck_id, event_ts))"""

RESAMPLED_TRACKS_SQL = f"""
WITH ticks AS (
    SELECT *, to_timestamp(300 * (floor(epoch(event_ts) / 300) - unnest([0, 1, 2]))) AS tick_ts
    FROM {hops_subquery(_DEDUPLICATED_TRACK)}),
moved AS (
    SELECT *, {seconds_between("previous_ts", "tick_ts")} / hop_seconds AS part,
        lon - previous_lon AS turn,
        previous_lon + part * if(abs(turn) > 180, turn - 360 * sign(turn), turn) AS east
    FROM ticks WHERE tick_ts = event_ts OR tick_ts > previous_ts AND hop_seconds <= 600)
SELECT truck_id, tick_ts,
    if(tick_ts = event_ts, lat, previous_lat + part * (lat - previous_lat)) AS lat,
    if(tick_ts = event_ts, lon, if(abs(east) > 180, east - 360 * sign(east), east)) AS lon,
    tick_ts != event_ts AS interpolated
FROM moved"""

TRIPS_SQL = f"""
SELECT truck_id, (row_number() OVER (PARTITION BY truck_id ORDER BY run))::INT AS trip_number,
    min(event_ts) AS start_ts, max(event_ts) AS end_ts,
    arg_min(lat, position) AS start_lat, arg_min(lon, position) AS start_lon,
    arg_max(lat, position) AS end_lat, arg_max(lon, position) AS end_lon, count(*) AS events,
    sum(hop_km) FILTER (goes_on) AS distance_km, max(speed_kmh) AS max_speed_kmh
FROM {_runs_subquery(">= 5", 600)} GROUP BY truck_id, run HAVING count(*) > 1"""

IDLE_STOPS_SQL = f"""
SELECT truck_id, min(event_ts) AS start_ts, max(event_ts) AS end_ts,
    {seconds_between("start_ts", "end_ts")} / 60 AS idle_minutes, count(*) AS events,
    arg_min(lat, position) AS lat, arg_min(lon, position) AS lon,
    first(driver ORDER BY position) AS driver
FROM {_runs_subquery("< 5", 600)} GROUP BY truck_id, run HAVING idle_minutes >= 5"""

SPEEDING_SQL = f"""
SELECT arg_min(event_id, position) AS first_event_id, truck_id,
    first(driver ORDER BY position) AS driver, min(event_ts) AS start_ts, max(event_ts) AS end_ts,
    count(*) AS events, max(speed_kmh) AS peak_speed_kmh,
    first(lat ORDER BY speed_kmh DESC, position) AS peak_lat,
    first(lon ORDER BY speed_kmh DESC, position) AS peak_lon
FROM {_runs_subquery("> 100", 300)} GROUP BY truck_id, run HAVING count(*) > 1"""

TRIP_FLOWS_SQL = f"""
SELECT floor(start_lat * 32)::INT AS origin_y, floor(start_lon * 32)::INT AS origin_x,
    floor(end_lat * 32)::INT AS destination_y, floor(end_lon * 32)::INT AS destination_x,
    count(*) AS trips, count(DISTINCT truck_id) AS trucks,
    median({seconds_between("start_ts", "end_ts")} / 60) AS median_minutes
FROM ({TRIPS_SQL}) GROUP BY ALL"""

ROUTE_PIECES_SQL = f"""
WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY truck_id, event_date ORDER BY event_ts, event_id) AS n
    FROM {TRACK_EVENTS})
SELECT truck_id, event_date, ((n - 1) // 1000)::INT AS piece,
    if(count(*) = 1, 'Point', 'LineString') AS geometry_type, count(*)::INT AS point_count,
    list([lon, lat] ORDER BY n) AS coordinates
FROM numbered GROUP BY 1, 2, 3"""
