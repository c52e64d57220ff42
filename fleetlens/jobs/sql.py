"""DuckDB reference queries for the output of the load and maintenance jobs.

Non-deterministic columns, such as load timestamps, are omitted.
"""

from fleetlens.sql_parts import (
    ACTIVE_HOURS,
    ARRIVAL_ORDER,
    TRUCK_ATTRIBUTES,
    JSON_NUMBERS,
    LANDED_FIELDS,
    LANDED_LINES,
    PARSED_BRONZE,
    PARSED_TIME,
    TRACK_EVENTS,
    VALID_POSITION,
    VALID_LATITUDE,
    hops_subquery,
)


def _round_half_up_sql(value: str) -> str:
    return f"coalesce(round(try_cast({value}::VARCHAR AS DECIMAL(38, 18)), 2)::DOUBLE, {value})"


def _daily_summary_sql(events: str) -> str:
    scaled_sum = (
        "sum((try_cast(speed_kmh::VARCHAR AS DECIMAL(24, 10)) * 10000000000)::HUGEINT)"
    )
    divisor = "(100000000 * nullif(count(speed_kmh), 0))"
    mean = f"sign({scaled_sum}) * ((2 * abs({scaled_sum}) + {divisor}) // (2 * {divisor})) / 100"
    return f"""
SELECT truck_id, event_ts::DATE AS event_date, make, model, region, home_depot, driver,
    count(*) AS total_events, if(isnan(max(speed_kmh)), max(speed_kmh), {mean}) AS avg_speed_kmh,
    {_round_half_up_sql("max(speed_kmh)")} AS max_speed_kmh, {_round_half_up_sql("min(speed_kmh)")} AS min_speed_kmh,
    round(sum(hop_km), 2) AS distance_km, {ACTIVE_HOURS} AS active_hours
FROM {hops_subquery(events)} GROUP BY ALL"""


def _json_number_sql(field: str) -> str:
    return f"""CASE WHEN json_type(object, '$.{field}') IN {JSON_NUMBERS}
        THEN (object ->> '{field}')::DOUBLE END AS {field}"""


_IS_NEW_EVENT = (
    "NOT EXISTS (FROM silver_history old WHERE old.event_id = incoming.event_id)"
)
_FULL_REGISTER = """(
    FROM truck_details UNION ALL FROM truck_roster ANTI JOIN truck_details USING (truck_id))"""

LANDED_EVENTS_SQL = f"""
SELECT object ->> 'event_id' AS event_id, object ->> 'truck_id' AS truck_id,
    object ->> 'event_ts' AS event_ts, {_json_number_sql("lat")}, {_json_number_sql("lon")}, {_json_number_sql("speed_kmh")},
    file_name AS _source_file
FROM (SELECT file_name, unnest(coalesce(objects, [NULL])) AS object FROM {LANDED_LINES})"""

ROWS_PER_LOAD_RUN_SQL = f"""
SELECT file_name,
    if(arrived_ts::DATE < (SELECT max(arrived_ts::DATE) FROM landing_files), 1, 2) AS load_run,
    sum(coalesce(len(objects), 1))::BIGINT AS row_count
FROM {LANDED_LINES} GROUP BY file_name, arrived_ts HAVING row_count > 0"""

APPENDED_EVENTS_SQL = f"""
WITH incoming AS (
    FROM {PARSED_BRONZE} WHERE {VALID_POSITION}
    QUALIFY row_number() OVER (
        PARTITION BY _ingest_ts::DATE, event_id ORDER BY {ARRIVAL_ORDER}) = 1)
SELECT incoming.*, {TRUCK_ATTRIBUTES}
FROM incoming LEFT JOIN truck_details USING (truck_id)
WHERE {_IS_NEW_EVENT}
QUALIFY event_id IS NULL OR _ingest_ts = min(_ingest_ts) OVER (PARTITION BY event_id)"""

QUARANTINED_EVENTS_SQL = f"""
SELECT *, if({VALID_LATITUDE}, 'INVALID_LONGITUDE', 'INVALID_LATITUDE') AS rejection_reason
FROM {PARSED_BRONZE} WHERE NOT {VALID_POSITION}"""

BATCH_METRICS_SQL = f"""
WITH counted AS (
    SELECT _ingest_ts::DATE AS day, event_id, {VALID_POSITION} AS is_valid,
        count(*) OVER (PARTITION BY day, event_id, is_valid) AS copies
    FROM bronze_events),
inserted AS (SELECT _ingest_ts::DATE AS day, count(*) AS n FROM ({APPENDED_EVENTS_SQL}) GROUP BY 1)
SELECT row_number() OVER (ORDER BY day) - 1 AS batch_id, count(*) AS processed_count,
    count(*) FILTER (NOT is_valid) AS invalid_coordinate_count,
    count(event_id) FILTER (is_valid AND copies > 1) AS duplicate_count,
    coalesce(max(n), 0) AS silver_inserted_count
FROM counted LEFT JOIN inserted USING (day) GROUP BY day"""

ROWS_PER_BATCH_SQL = f"""
WITH marked AS (
    SELECT _ingest_ts::DATE AS batch_date, event_id, {VALID_POSITION} AS is_valid,
        batch_date = min(batch_date) OVER (PARTITION BY event_id, is_valid) AS is_first
    FROM bronze_events)
SELECT batch_date, count(*) FILTER (NOT is_valid) AS quarantine_rows,
    count(DISTINCT event_id) FILTER (is_valid AND is_first)
        + bool_or(is_valid AND event_id IS NULL)::INT AS silver_rows,
    1::BIGINT AS metrics_rows, silver_rows AS silver_inserted_count
FROM marked GROUP BY batch_date"""

ROWS_PER_PASS_SQL = f"""
WITH totals AS (
    SELECT count(*) AS processed, count(*) FILTER (NOT {VALID_POSITION}) AS invalid,
        count(DISTINCT event_id) FILTER ({VALID_POSITION} AND {_IS_NEW_EVENT}) AS new_ids
    FROM bronze_events incoming)
SELECT pass_number, processed AS processed_count, if(pass_number = 1, new_ids, 0) AS inserted_ids,
    new_ids + (SELECT count(event_id) FROM silver_history) AS silver_id_rows,
    pass_number * invalid AS quarantine_rows
FROM (SELECT *, unnest([1, 2]) AS pass_number FROM totals)"""

EVENTS_PER_VEHICLE_TYPE_SQL = f"""
WITH types AS (
    SELECT truck_id, arg_max(vehicle_type, (changed_ts, change_id)) AS vehicle_type
    FROM truck_changes SEMI JOIN truck_details USING (truck_id)
    WHERE vehicle_type IS NOT NULL GROUP BY 1),
appended AS (
    FROM bronze_events incoming WHERE {VALID_POSITION} AND {_IS_NEW_EVENT}
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY {ARRIVAL_ORDER}) = 1)
SELECT truck_id, vehicle_type, count(*) AS events
FROM (
    SELECT truck_id, vehicle_type FROM appended LEFT JOIN types USING (truck_id)
    UNION ALL SELECT truck_id, NULL FROM silver_history)
GROUP BY ALL"""

DAILY_SUMMARY_SQL = _daily_summary_sql("silver_history")

LANDED_DAILY_SUMMARY_SQL = _daily_summary_sql(f"""(
    FROM (SELECT * REPLACE ({PARSED_TIME} AS event_ts), 0 AS _ingest_ts FROM ({LANDED_EVENTS_SQL}))
    LEFT JOIN truck_details USING (truck_id)
    WHERE {VALID_POSITION}
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY {ARRIVAL_ORDER}) = 1)""")

SEEDED_REGISTER_SQL = f"SELECT * FROM {_FULL_REGISTER}"

MIGRATED_REGISTER_SQL = "SELECT *, NULL::VARCHAR AS vehicle_type FROM truck_details"

UPSERTED_REGISTER_SQL = f"""
SELECT truck_id, {TRUCK_ATTRIBUTES}, vehicle_type, change_id, changed_ts
FROM (FROM truck_details UNION ALL BY NAME FROM truck_changes)
QUALIFY row_number() OVER (
    PARTITION BY truck_id ORDER BY changed_ts DESC NULLS LAST, change_id DESC) = 1"""

_EFFECTIVE_CHANGES = """(FROM truck_changes
    QUALIFY row_number() OVER (PARTITION BY truck_id, changed_ts ORDER BY change_id DESC) = 1)"""

TRUCK_VERSIONS_SQL = f"""
WITH openings AS (
    FROM {_EFFECTIVE_CHANGES}
    QUALIFY ({TRUCK_ATTRIBUTES}, vehicle_type) IS DISTINCT FROM
        lag(({TRUCK_ATTRIBUTES}, vehicle_type)) OVER (PARTITION BY truck_id ORDER BY changed_ts))
SELECT truck_id, (row_number() OVER history)::INT AS version, changed_ts AS valid_from,
    lead(changed_ts) OVER history AS valid_to, {TRUCK_ATTRIBUTES}, vehicle_type
FROM openings WINDOW history AS (PARTITION BY truck_id ORDER BY changed_ts)"""

ASSIGNMENTS_SQL = f"""
SELECT e.event_id, e.truck_id, e.event_ts,
    CASE WHEN c.change_id IS NOT NULL THEN 'change' WHEN r.truck_id IS NOT NULL THEN 'register'
        ELSE 'unknown' END AS source,
    c.change_id, if(c.change_id IS NULL, r.driver, c.driver) AS driver,
    if(c.change_id IS NULL, r.home_depot, c.home_depot) AS home_depot
FROM {TRACK_EVENTS} e
ASOF LEFT JOIN {_EFFECTIVE_CHANGES} c ON e.truck_id = c.truck_id AND e.event_ts >= c.changed_ts
LEFT JOIN truck_details r ON e.truck_id = r.truck_id"""

_HAS_ATTRIBUTES = (
    "coalesce(make, model, capacity_lbs::VARCHAR, home_depot, region, driver) NOTNULL"
)

BACKFILLED_EVENTS_SQL = f"""
SELECT *
FROM (SELECT event_id, truck_id, event_ts FROM silver_history WHERE NOT ({_HAS_ATTRIBUTES}))
JOIN {_FULL_REGISTER} USING (truck_id) WHERE {_HAS_ATTRIBUTES}"""

REDRIVEN_EVENTS_SQL = f"""
WITH repairable AS (
    SELECT *, CASE WHEN abs(lat) <= 90 AND lon > 180 AND lon <= 360 THEN 'WRAPPED'
        WHEN abs(lat) > 90 AND abs(lat) <= 180 AND abs(lon) <= 90 THEN 'SWAPPED' END AS repair
    FROM bronze_events incoming
    ANTI JOIN (SELECT event_id FROM bronze_events WHERE {VALID_POSITION}) USING (event_id)
    WHERE repair IS NOT NULL AND NOT isnan(lat + lon) AND event_id IS NOT NULL AND {_IS_NEW_EVENT}
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY {ARRIVAL_ORDER}) = 1)
SELECT event_id, truck_id, {PARSED_TIME} AS event_ts, if(repair = 'WRAPPED', r.lat, r.lon) AS lat,
    if(repair = 'WRAPPED', r.lon - 360, r.lat) AS lon, speed_kmh, repair, region
FROM repairable r LEFT JOIN truck_details USING (truck_id)"""

ROWS_PER_EVENT_DATE_SQL = """
SELECT event_ts::DATE AS event_date, count(*) AS row_count, count(DISTINCT truck_id) AS trucks,
    min(event_ts) AS first_event_ts, max(event_ts) AS last_event_ts
FROM silver_history GROUP BY 1"""

RETAINED_EVENTS_SQL = """
WITH marked AS (
    SELECT *, coalesce(event_id IS NOT NULL AND truck_id IS NOT NULL
        AND event_ts::DATE < (SELECT max(_ingest_ts)::DATE - 7 FROM silver_history), false)
        AS is_old
    FROM silver_history)
SELECT event_id, truck_id, event_ts, lat, lon, speed_kmh,
    if(is_old, count(*) OVER quarter_hour, 1) AS represents
FROM marked
WINDOW quarter_hour AS (PARTITION BY is_old, truck_id, floor(epoch(event_ts) / 900))
QUALIFY NOT is_old OR row_number() OVER (quarter_hour ORDER BY event_ts, event_id) = 1"""

VALUES_PER_RUN_AND_FIELD_SQL = f"""
WITH present AS (
    SELECT arrived_ts::DATE AS load_date, field_name, kind IN {JSON_NUMBERS} AS is_number,
        kind IN ('BIGINT', 'UBIGINT') AND try_cast(text AS BIGINT) NOTNULL AS is_integer,
        kind = 'BOOLEAN' AS is_boolean
    FROM {LANDED_FIELDS} WHERE kind != 'NULL'),
types AS (
    SELECT unnest(['event_id', 'truck_id', 'event_ts']) AS field_name, 'string' AS column_type,
        NULL::DATE AS since
    UNION ALL SELECT unnest(['lat', 'lon', 'speed_kmh']), 'double', NULL
    UNION ALL SELECT field_name, CASE WHEN bool_and(is_integer) THEN 'bigint'
        WHEN bool_and(is_number) THEN 'double' WHEN bool_and(is_boolean) THEN 'boolean'
        ELSE 'string' END, load_date
    FROM present GROUP BY field_name, load_date),
chosen AS (
    FROM types QUALIFY row_number() OVER (
        PARTITION BY lower(field_name) ORDER BY since NULLS FIRST, field_name) = 1)
SELECT load_date, field_name, column_type,
    count(*) FILTER (CASE column_type WHEN 'bigint' THEN is_integer WHEN 'double' THEN is_number
        WHEN 'boolean' THEN is_boolean WHEN 'string' THEN true END) AS stored_values,
    count(*) - stored_values AS rescued_values
FROM present LEFT JOIN chosen USING (field_name) GROUP BY 1, 2, 3"""

EVENTS_AFTER_ERASURE_SQL = """
WITH judged AS (
    SELECT *, driver IS NOT NULL AND NOT EXISTS (FROM truck_details t
        WHERE upper(trim(t.driver, ' ')) = upper(trim(s.driver, ' '))) AS has_left
    FROM silver_history s)
SELECT truck_id, event_ts::DATE AS event_date, if(has_left, NULL, driver) AS driver,
    count(*) AS silver_events, count(*) FILTER (has_left) AS erased_events, count(*) AS gold_events
FROM judged GROUP BY 1, 2, 3"""

EVENTS_AFTER_ALL_NIGHTS_SQL = f"""
WITH offered AS (
    SELECT *, _ingest_ts::DATE AS night, {VALID_POSITION} AS is_valid FROM {PARSED_BRONZE} incoming
    WHERE {_IS_NEW_EVENT}),
admitted AS (
    SELECT event_id, truck_id, event_ts FROM silver_history
    UNION ALL SELECT event_id, truck_id, event_ts FROM offered
    WHERE is_valid OR event_id IS NOT NULL AND NOT isnan(lat + lon)
        AND (abs(lat) <= 90 AND lon > 180 AND lon <= 360 OR abs(lat) <= 180 AND abs(lon) <= 90)
    QUALIFY row_number() OVER (PARTITION BY event_id, if(event_id IS NULL, night, NULL)
        ORDER BY night, is_valid DESC, {ARRIVAL_ORDER}) = 1),
placed AS (
    SELECT *, is_old AND row_number() OVER (
        PARTITION BY is_old, truck_id, floor(epoch(event_ts) / 900)) > 1 AS is_archived
    FROM (
        SELECT *, coalesce(event_id IS NOT NULL AND truck_id IS NOT NULL
            AND event_ts::DATE <= (SELECT max(_ingest_ts)::DATE - 3 FROM bronze_events), false)
            AS is_old
        FROM admitted))
SELECT truck_id, event_ts::DATE AS event_date, count(*) FILTER (NOT is_archived) AS silver_events,
    count(*) FILTER (is_archived) AS archived_events, count(*) AS gold_events
FROM placed GROUP BY 1, 2"""
