"""DuckDB reference queries for the streaming jobs' output after all input is processed."""

from fleetlens.sql_parts import (
    ARRIVAL_ORDER,
    HOPS,
    PARSED_BRONZE,
    TIMESTAMPED_EVENTS,
    TRACK_EVENTS,
    VALID_POSITION,
    VALID_LATITUDE,
    hops_subquery,
    km,
    seconds_between,
)

LATEST_POSITIONS_SQL = f"""
SELECT truck_id, event_id, event_ts, lat, lon, speed_kmh, driver, region
FROM {PARSED_BRONZE} LEFT JOIN truck_details USING (truck_id)
WHERE {VALID_POSITION} AND truck_id IS NOT NULL AND event_ts IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY truck_id ORDER BY event_ts DESC, event_id DESC NULLS LAST,
    lat DESC, lon DESC, speed_kmh DESC NULLS LAST) = 1"""

REGION_WINDOWS_SQL = """
WITH windowed AS (
    SELECT t.region, CASE WHEN speed_kmh BETWEEN 5 AND 200 THEN speed_kmh END AS speed,
        to_timestamp(900 * (floor(epoch(event_ts) / 900) - unnest([0, 1, 2, 3]))) AS window_start
    FROM silver_history LEFT JOIN truck_details t USING (truck_id) WHERE event_ts IS NOT NULL)
SELECT region, window_start, window_start + INTERVAL 1 HOUR AS window_end, count(*) AS events,
    count(speed) AS moving_events, avg(speed) AS avg_speed_kmh, max(speed) AS max_speed_kmh
FROM windowed GROUP BY region, window_start"""

EMITTED_EVENTS_SQL = f"""
WITH RECURSIVE numbered AS (
    SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY {ARRIVAL_ORDER}) AS number
    FROM bronze_events WHERE {VALID_POSITION} AND event_id IS NOT NULL),
emitted AS (
    FROM numbered WHERE number = 1
    UNION ALL
    SELECT later.* FROM emitted JOIN numbered later USING (event_id)
    WHERE later._ingest_ts > emitted._ingest_ts + INTERVAL 24 HOURS
    QUALIFY row_number() OVER (PARTITION BY later.event_id ORDER BY later.number) = 1)
SELECT * EXCLUDE (number) FROM emitted"""

LATE_EVENTS_SQL = f"""
WITH timed AS (
    SELECT *, _ingest_ts::DATE AS batch_date FROM {PARSED_BRONZE}
    WHERE {VALID_POSITION} AND event_ts IS NOT NULL)
SELECT event_id, truck_id, event_ts, batch_date,
    max(event_ts) OVER earlier_batches - INTERVAL 1 HOUR AS watermark_ts,
    {seconds_between("event_ts", "watermark_ts")} AS late_seconds
FROM timed
WINDOW earlier_batches AS (ORDER BY batch_date GROUPS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
QUALIFY event_ts < watermark_ts"""

SESSIONS_SQL = f"""
WITH numbered AS (
    SELECT *, count(*) FILTER (hop_seconds > 1800)
        OVER (PARTITION BY truck_id ORDER BY position) AS breaks
    FROM {hops_subquery(TIMESTAMPED_EVENTS)})
SELECT truck_id, min(event_ts) AS start_ts, max(event_ts) AS end_ts, count(*) AS events,
    max(speed_kmh) FILTER (speed_kmh BETWEEN 0 AND 200) AS max_speed_kmh
FROM numbered GROUP BY truck_id, breaks"""

ODOMETERS_SQL = f"""
WITH accepted AS (
    SELECT *, count(*) OVER (PARTITION BY truck_id) AS all_events FROM {TRACK_EVENTS}
    QUALIFY coalesce(event_ts > max(event_ts) OVER (
        PARTITION BY truck_id ORDER BY _ingest_ts, event_ts, event_id
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), true))
SELECT truck_id, sum(hop_km) AS odometer_km, count(*) AS accepted_events,
    max(all_events) - count(*) AS ignored_events, max(event_ts) AS last_event_ts
FROM {hops_subquery("accepted")} GROUP BY truck_id"""

SILENCE_ALERTS_SQL = """
SELECT truck_id, _ingest_ts AS last_heard_ts, _ingest_ts + INTERVAL 24 HOURS AS alert_ts,
    lead(_ingest_ts) OVER (PARTITION BY truck_id ORDER BY _ingest_ts) AS resumed_ts
FROM (SELECT DISTINCT truck_id, _ingest_ts FROM bronze_events WHERE truck_id IS NOT NULL)
QUALIFY coalesce(resumed_ts, (SELECT max(_ingest_ts) FROM bronze_events)) > alert_ts"""

HOME_CROSSINGS_SQL = f"""
WITH sides AS (
    SELECT event_id, truck_id, event_ts, d.home_depot,
        1000 * {km("e.lat", "e.lon", "d.lat", "d.lon")} <= radius_m AS is_inside,
        1000 * {km("previous_lat", "previous_lon", "d.lat", "d.lon")} <= radius_m AS was_inside
    FROM {HOPS} e JOIN truck_details t USING (truck_id) JOIN depots d ON d.home_depot = t.home_depot
    WHERE d.lat IS NOT NULL AND d.lon IS NOT NULL)
SELECT event_id, truck_id, event_ts, home_depot, if(is_inside, 'enter', 'exit') AS direction
FROM sides WHERE is_inside != was_inside"""

FIX_RECOVERIES_SQL = f"""
WITH fixes AS (
    SELECT DISTINCT truck_id, event_ts, {VALID_POSITION} AS is_valid FROM {PARSED_BRONZE}
    WHERE truck_id IS NOT NULL AND event_ts IS NOT NULL)
SELECT bad.truck_id, bad.event_ts AS rejected_ts, min(good.event_ts) AS recovered_ts,
    {seconds_between("bad.event_ts", "min(good.event_ts)")} AS recovery_seconds
FROM fixes bad LEFT JOIN fixes good ON good.truck_id = bad.truck_id AND good.is_valid
    AND good.event_ts > bad.event_ts AND good.event_ts <= bad.event_ts + INTERVAL 300 SECONDS
WHERE NOT bad.is_valid GROUP BY bad.truck_id, bad.event_ts"""

FEED_HOURS_SQL = f"""
SELECT date_trunc('hour', _ingest_ts) AS hour_start, count(*) AS events,
    count(*) FILTER (NOT {VALID_LATITUDE}) AS bad_latitude,
    count(*) FILTER (NOT {VALID_POSITION}) - bad_latitude AS bad_longitude,
    count(*) - count(event_ts) AS bad_time,
    avg({seconds_between("event_ts", "_ingest_ts")}) AS avg_delay_seconds,
    max({seconds_between("event_ts", "_ingest_ts")}) AS max_delay_seconds
FROM {PARSED_BRONZE} GROUP BY 1"""
