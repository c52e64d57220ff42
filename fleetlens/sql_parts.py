"""DuckDB SQL fragments shared by each package's `sql` module.

Those modules define a reference query for each job, run over a dataset's tables in a UTC session.
They favour simplicity over scalability. The tests compare the Spark jobs against their results.
"""

# Check for NaN explicitly: DuckDB may evaluate a range from Parquet statistics, which exclude NaN.
VALID_LATITUDE = "coalesce(abs(lat) <= 90 AND NOT isnan(lat), false)"
VALID_POSITION = (
    "coalesce(abs(lat) <= 90 AND abs(lon) <= 180 AND NOT isnan(lat + lon), false)"
)
TRUCK_ATTRIBUTES = "make, model, capacity_lbs, home_depot, region, driver"
ARRIVAL_ORDER = """_ingest_ts, _source_file, truck_id NULLS FIRST, event_ts NULLS FIRST,
    lat NULLS FIRST, lon NULLS FIRST, speed_kmh NULLS FIRST"""
PARSED_TIME = r"""CASE WHEN regexp_matches(event_ts, '^\d{4}-\d\d-\d\d')
    THEN try_cast(event_ts AS TIMESTAMPTZ) END"""


def km(lat1: str, lon1: str, lat2: str, lon2: str) -> str:
    """Return SQL for the haversine distance in km, which is null if `lat1` is null."""
    return f"""CASE WHEN {lat1} IS NOT NULL THEN 2 * 6371.0::DOUBLE * asin(least(1, sqrt(
        pow(sin((radians({lat2}) - radians({lat1})) / 2), 2) + cos(radians({lat1}))
        * cos(radians({lat2})) * pow(sin((radians({lon2}) - radians({lon1})) / 2), 2)))) END"""


def seconds_between(start: str, end: str) -> str:
    return f"((epoch_us({end}) - epoch_us({start})) / 1e6)"


def whole_seconds_between(start: str, end: str) -> str:
    return seconds_between(
        f"date_trunc('second', {start})", f"date_trunc('second', {end})"
    )


def hops_subquery(events: str) -> str:
    """Build a subquery that adds the previous event's values, `hop_km` and `hop_seconds`."""
    return f"""(
    SELECT *, coalesce({km("previous_lat", "previous_lon", "lat", "lon")}, 0) AS hop_km,
        {seconds_between("previous_ts", "event_ts")} AS hop_seconds
    FROM (
        SELECT *, row_number() OVER track AS position, lag(event_ts) OVER track AS previous_ts,
            lag(lat) OVER track AS previous_lat, lag(lon) OVER track AS previous_lon,
            lag(speed_kmh) OVER track AS previous_speed, lag(driver) OVER track AS previous_driver
        FROM {events}
        WINDOW track AS (PARTITION BY truck_id
            ORDER BY event_ts NULLS FIRST, event_id NULLS FIRST, lat, lon)))"""


ACTIVE_HOURS = f"{whole_seconds_between('min(event_ts)', 'max(event_ts)')} / 3600"
PARSED_BRONZE = f"(SELECT * REPLACE ({PARSED_TIME} AS event_ts) FROM bronze_events)"
TIMESTAMPED_EVENTS = """(SELECT *, event_ts::DATE AS event_date FROM silver_history
    WHERE truck_id IS NOT NULL AND event_ts IS NOT NULL)"""
TRACK_EVENTS = f"(SELECT * FROM {TIMESTAMPED_EVENTS} WHERE event_id IS NOT NULL)"
HOPS = hops_subquery(TRACK_EVENTS)
SPEED_HOPS = hops_subquery(
    f"(SELECT * FROM {TRACK_EVENTS} WHERE speed_kmh BETWEEN 0 AND 200)"
)

# Non-blank lines of the landing files; `objects` is null for malformed lines.
LANDED_LINES = r"""(
    SELECT file_name, arrived_ts, number, CASE
        WHEN json_type(parsed) = 'OBJECT' THEN [parsed]
        WHEN json_type(parsed) = 'ARRAY'
            AND len(list_filter(json_type(parsed, '$[*]'), lambda kind: kind != 'OBJECT')) = 0
        THEN json_extract(parsed, '$[*]') END AS objects
    FROM (
        SELECT *, try_cast(line AS JSON) AS parsed
        FROM (
            SELECT file_name, arrived_ts, unnest(lines) AS line,
                generate_subscripts(lines, 1) AS number
            FROM (SELECT *, regexp_split_to_array(content, '[\r\n]+') AS lines FROM landing_files))
        WHERE regexp_matches(line, '\S')))"""
JSON_NUMBERS = "('BIGINT', 'UBIGINT', 'DOUBLE')"
# One row per field of each landed JSON object, with its type (`kind`) and string value (`text`).
LANDED_FIELDS = f"""(
    SELECT *, json_type(object, '/' || field_name) AS kind, object ->> ('/' || field_name) AS text
    FROM (
        SELECT *, unnest(json_keys(object)) AS field_name
        FROM (
            SELECT *, (row_number() OVER (PARTITION BY file_name ORDER BY number, place) - 1)::INT
                AS object_index
            FROM (
                SELECT file_name, arrived_ts, number, unnest(objects) AS object,
                    generate_subscripts(objects, 1) AS place
                FROM {LANDED_LINES}))))"""
