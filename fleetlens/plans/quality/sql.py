"""DuckDB reference queries for the data quality checks."""

from fleetlens.sql_parts import (
    HOPS,
    JSON_NUMBERS,
    LANDED_FIELDS,
    LANDED_LINES,
    PARSED_BRONZE,
    TIMESTAMPED_EVENTS,
    TRACK_EVENTS,
    VALID_POSITION,
    km,
    seconds_between,
)

_EVENT_FIELDS = "('event_id', 'truck_id', 'event_ts', 'lat', 'lon', 'speed_kmh')"

FIELD_PROFILE_SQL = f"""
SELECT field_name, CASE WHEN bool_and(kind = 'NULL') THEN 'string'
        WHEN bool_and(kind = 'NULL'
            OR kind IN ('BIGINT', 'UBIGINT') AND try_cast(text AS BIGINT) NOTNULL) THEN 'bigint'
        WHEN bool_and(kind = 'NULL' OR kind IN {JSON_NUMBERS}) THEN 'double'
        WHEN bool_and(kind IN ('NULL', 'BOOLEAN')) THEN 'boolean'
        ELSE 'string' END AS inferred_type,
    count(*) AS present_count, count(*) FILTER (kind = 'NULL') AS null_count,
    min(arrived_ts) AS first_seen_ts, field_name IN {_EVENT_FIELDS} AS expected
FROM {LANDED_FIELDS} GROUP BY field_name"""

FILE_AUDIT_SQL = f"""
WITH counted AS (
    SELECT file_name, f.arrived_ts, content, coalesce(sum(len(objects)), 0)::BIGINT AS object_count,
        count(number) - count(objects) AS bad_lines,
        CASE WHEN bad_lines > 0 THEN 'damaged' WHEN object_count = 0 THEN 'empty' ELSE 'ok' END
            AS status
    FROM landing_files f LEFT JOIN {LANDED_LINES} USING (file_name) GROUP BY 1, 2, 3)
SELECT file_name, strlen(content) AS size_bytes, object_count, bad_lines, status,
    CASE WHEN status = 'ok' THEN nullif(
        first(file_name) OVER (PARTITION BY content ORDER BY arrived_ts, file_name), file_name)
    END AS copy_of
FROM counted"""

DROPPED_VALUES_SQL = f"""
SELECT file_name, object_index, field_name, object ->> 'event_id' AS event_id,
    CASE WHEN field_name NOT IN {_EVENT_FIELDS} THEN 'UNKNOWN_FIELD'
        WHEN field_name IN ('lat', 'lon', 'speed_kmh') AND kind NOT IN {JSON_NUMBERS}
        THEN 'WRONG_TYPE' END AS reason,
    text AS raw_value
FROM {LANDED_FIELDS} WHERE reason IS NOT NULL AND kind != 'NULL'"""

MISSING_FILES_SQL = r"""
WITH names AS (
    SELECT file_name FROM landing_files
    UNION SELECT string_split(_source_file, '/')[-1] FROM bronze_events),
numbered AS (
    SELECT file_name[5:19] AS run_id, file_name[21:26]::INT AS number
    FROM names WHERE regexp_full_match(file_name, 'gps_\d{8}_\d{6}_\d{6}\.json'))
SELECT run_id, lag(number, 1, -1) OVER (PARTITION BY run_id ORDER BY number) + 1 AS first_missing,
    number - 1 AS last_missing, number - first_missing AS missing_files
FROM numbered QUALIFY missing_files > 0"""

DUPLICATE_EVENTS_SQL = f"""
SELECT *, count(*) OVER same_id AS copies,
    count(DISTINCT (truck_id, event_ts, lat, lon, speed_kmh)) OVER same_id AS variants
FROM bronze_events WHERE {VALID_POSITION} AND event_id IS NOT NULL
WINDOW same_id AS (PARTITION BY event_id) QUALIFY copies > 1"""

LOAD_OUTCOMES_PER_FILE_SQL = f"""
WITH fates AS (
    SELECT _source_file, CASE WHEN NOT {VALID_POSITION} THEN 'quarantined'
        WHEN row_number() OVER (PARTITION BY {VALID_POSITION}, event_id, _ingest_ts::DATE
            ORDER BY _ingest_ts, _source_file) > 1 THEN 'copy'
        WHEN event_id IN (SELECT event_id FROM silver_history) OR event_id IS NOT NULL
            AND _ingest_ts::DATE > min(_ingest_ts::DATE) OVER (PARTITION BY {VALID_POSITION}, event_id)
        THEN 'known' ELSE 'inserted' END AS fate
    FROM bronze_events)
SELECT _source_file, count(*) AS bronze_rows, count(*) FILTER (fate = 'quarantined') AS quarantined,
    count(*) FILTER (fate = 'copy') AS batch_copies,
    count(*) FILTER (fate = 'known') AS already_loaded,
    count(*) FILTER (fate = 'inserted') AS inserted
FROM fates GROUP BY 1"""

TRACKER_FAULTS_SQL = f"""
SELECT truck_id, count(*) AS events, count(*) FILTER (lat IS NULL OR abs(lat) > 90) AS bad_latitude,
    count(*) FILTER (abs(lat) <= 90 AND NOT {VALID_POSITION}) AS bad_longitude,
    count(*) - count(event_ts) AS bad_time, count(*) - count(speed_kmh) AS missing_speed,
    count(*) - count(event_id) AS missing_id,
    count(event_id) - count(DISTINCT event_id) AS extra_copies,
    (bad_latitude + bad_longitude) / events AS rejected_share
FROM {PARSED_BRONZE} GROUP BY truck_id"""

REJECTION_RATES_SQL = f"""
WITH hourly AS (
    SELECT date_trunc('hour', _ingest_ts) AS hour_start, count(*) AS events,
        count(*) FILTER (NOT {VALID_POSITION}) AS rejected
    FROM bronze_events GROUP BY 1)
SELECT *, rejected / events AS rate,
    sum(rejected) OVER day_before / sum(events) OVER day_before AS baseline_rate,
    coalesce(rejected >= 10 AND rejected * sum(events) OVER day_before
        > 3 * events * sum(rejected) OVER day_before, false) AS alert
FROM hourly WINDOW day_before AS (
    ORDER BY hour_start RANGE BETWEEN INTERVAL 24 HOURS PRECEDING AND INTERVAL 1 HOUR PRECEDING)"""

RESENT_EVENTS_SQL = f"""
SELECT event_id, truck_id, event_ts, first(event_id) OVER reading AS original_event_id,
    {seconds_between("first(_ingest_ts) OVER reading", "_ingest_ts")} AS delay_seconds
FROM {TRACK_EVENTS}
WINDOW reading AS (
    PARTITION BY truck_id, event_ts, lat, lon, speed_kmh ORDER BY _ingest_ts, event_id)
QUALIFY event_id != original_event_id"""

LATENESS_SQL = f"""
WITH delays AS (
    SELECT *, {seconds_between("event_ts", "_ingest_ts")} AS delay, max(event_ts) OVER (
        PARTITION BY truck_id ORDER BY _ingest_ts
        GROUPS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS latest_ts
    FROM {TIMESTAMPED_EVENTS})
SELECT truck_id, count(*) AS events, median(delay) AS median_delay_seconds,
    max(delay) AS max_delay_seconds, count(*) FILTER (delay < 0) AS future_events,
    count(*) FILTER (_ingest_ts::DATE > event_date) AS next_day_events,
    count(*) FILTER (latest_ts > event_ts) AS out_of_order_events
FROM delays GROUP BY truck_id"""

ANOMALOUS_POSITIONS_SQL = f"""
WITH judged AS (SELECT *, hop_km > 1 + 200 * hop_seconds / 3600 AS is_impossible FROM {HOPS})
SELECT event_id, truck_id, event_ts, lat, lon, CASE WHEN lat = 0 AND lon = 0 THEN 'ZERO_FIX'
    WHEN is_impossible AND lead(is_impossible) OVER (PARTITION BY truck_id ORDER BY position)
    THEN 'SPIKE'
    WHEN lat = previous_lat AND lon = previous_lon AND hop_seconds >= 30
        AND speed_kmh BETWEEN 5 AND 200 THEN 'FROZEN' END AS anomaly
FROM judged QUALIFY anomaly IS NOT NULL"""

_NORMALIZE_TEMPLATE = "translate(trim({}, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')"

REGISTRATION_STATUS_SQL = f"""
WITH reporting AS (
    SELECT truck_id, count(*) AS n, min(event_ts) AS first_event_ts, max(event_ts) AS last_event_ts
    FROM silver_history WHERE truck_id IS NOT NULL GROUP BY 1)
SELECT truck_id, CASE WHEN t.truck_id IS NULL THEN 'unregistered' WHEN n IS NULL THEN 'silent'
        ELSE 'reporting' END AS status,
    coalesce(n, 0) AS events, first_event_ts, last_event_ts,
    CASE WHEN t.truck_id IS NULL THEN (
        SELECT min(other.truck_id) FROM truck_details other
        WHERE {_NORMALIZE_TEMPLATE.format("other.truck_id")} = {_NORMALIZE_TEMPLATE.format("r.truck_id")})
    END AS likely_truck_id
FROM reporting r FULL JOIN truck_details t USING (truck_id)"""

RESTATED_DAYS_SQL = f"""
WITH latest AS (
    SELECT truck_id, event_date, count(*) AS new_events, round(sum(hop_km), 2) AS new_distance_km
    FROM {HOPS} GROUP BY ALL),
as_known AS (
    SELECT e.*, lag(lat) OVER track AS previous_lat, lag(lon) OVER track AS previous_lon
    FROM latest d JOIN {TRACK_EVENTS} e ON e.truck_id = d.truck_id AND e._ingest_ts::DATE <= d.event_date
    WINDOW track AS (PARTITION BY d.truck_id, d.event_date ORDER BY event_ts, event_id)
    QUALIFY e.event_date = d.event_date),
published AS (
    SELECT truck_id, event_date, count(*) AS old_events,
        round(coalesce(sum({km("previous_lat", "previous_lon", "lat", "lon")}), 0), 2)
            AS old_distance_km
    FROM as_known GROUP BY ALL)
SELECT truck_id, event_date, old_events, new_events, old_distance_km, new_distance_km
FROM latest LEFT JOIN published USING (truck_id, event_date)
WHERE old_events IS DISTINCT FROM new_events OR old_distance_km != new_distance_km"""
