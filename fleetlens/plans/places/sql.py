"""DuckDB reference queries for the location analyses."""

from fleetlens.sql_parts import (
    HOPS,
    TIMESTAMPED_EVENTS,
    TRACK_EVENTS,
    km,
    seconds_between,
    whole_seconds_between,
)

_LOCATED_DEPOTS = "(FROM depots WHERE lat IS NOT NULL AND lon IS NOT NULL)"


def _contacts_subquery(events: str, max_seconds: int) -> str:
    """Build a subquery pairing events from different trucks within `max_seconds` and 200 metres."""
    return f"""(
    SELECT a.truck_id AS truck_a, b.truck_id AS truck_b,
        least(a.event_ts, b.event_ts) AS earlier_ts, greatest(a.event_ts, b.event_ts) AS later_ts,
        1000 * {km("a.lat", "a.lon", "b.lat", "b.lon")} AS metres
    FROM {events} a JOIN {events} b ON epoch_us(b.event_ts) BETWEEN
        epoch_us(a.event_ts) - {max_seconds}000000 AND epoch_us(a.event_ts) + {max_seconds}000000
    WHERE a.truck_id < b.truck_id AND metres <= 200)"""


YARD_VISITS_SQL = f"""
WITH inside AS (
    SELECT d.home_depot AS depot, event_id, truck_id, event_ts, position,
        position - row_number() OVER (PARTITION BY depot, truck_id ORDER BY position) AS visit
    FROM {HOPS} e
    JOIN {_LOCATED_DEPOTS} d ON 1000 * {km("e.lat", "e.lon", "d.lat", "d.lon")} <= radius_m)
SELECT depot, arg_min(event_id, position) AS first_event_id, truck_id, min(event_ts) AS arrived_ts,
    max(event_ts) AS last_seen_ts, {seconds_between("arrived_ts", "last_seen_ts")} / 60 AS dwell_minutes,
    count(*) AS events, depot IS NOT DISTINCT FROM home_depot AS is_home
FROM inside LEFT JOIN truck_details USING (truck_id) GROUP BY depot, truck_id, home_depot, visit"""

YARD_OCCUPANCY_SQL = f"""
WITH stays AS ({YARD_VISITS_SQL}),
crowded AS (
    SELECT *, (SELECT count(DISTINCT truck_id) FROM stays other WHERE other.depot = stay.depot
        AND stay.arrived_ts BETWEEN other.arrived_ts AND other.last_seen_ts) AS present
    FROM stays stay)
SELECT depot, count(*) AS visits, count(*) FILTER (NOT is_home) AS guest_visits,
    count(DISTINCT truck_id) AS trucks, sum(dwell_minutes) / 60 AS dwell_hours,
    max(present) AS peak_trucks, first(arrived_ts ORDER BY present DESC, arrived_ts) AS peak_ts
FROM crowded GROUP BY depot"""

_DAY_ENDS = f"""(FROM {TRACK_EVENTS} QUALIFY row_number() OVER (
    PARTITION BY truck_id, event_date ORDER BY event_ts DESC, event_id DESC) = 1)"""

OBSERVED_HOMES_SQL = f"""
WITH ends AS {_DAY_ENDS},
parked AS (
    SELECT truck_id, d.home_depot AS depot, count(*) AS n FROM ends e
    JOIN {_LOCATED_DEPOTS} d ON 1000 * {km("e.lat", "e.lon", "d.lat", "d.lon")} <= radius_m
    GROUP BY ALL)
SELECT t.truck_id, home_depot,
    (SELECT count(*) FROM ends WHERE ends.truck_id = t.truck_id) AS active_days,
    first(depot ORDER BY n DESC, depot IS DISTINCT FROM home_depot, depot) AS observed_depot,
    coalesce(max(n), 0) AS days_at_observed,
    coalesce(max(n) FILTER (depot = home_depot), 0) AS days_at_home,
    days_at_observed > days_at_home AND days_at_observed >= 3 AS has_moved
FROM truck_details t LEFT JOIN parked USING (truck_id) GROUP BY t.truck_id, home_depot"""

DAY_END_DEPOTS_SQL = f"""
WITH ends AS {_DAY_ENDS}
SELECT e.truck_id, event_date, e.lat, e.lon, d.home_depot AS nearest_depot,
    {km("d.lat", "d.lon", "e.lat", "e.lon")} AS nearest_km,
    {km("home.lat", "home.lon", "e.lat", "e.lon")} AS home_km
FROM ends e LEFT JOIN {_LOCATED_DEPOTS} d ON true
LEFT JOIN truck_details t ON t.truck_id = e.truck_id
LEFT JOIN {_LOCATED_DEPOTS} home ON home.home_depot = t.home_depot
QUALIFY row_number() OVER (
    PARTITION BY e.truck_id, event_date ORDER BY nearest_km, nearest_depot) = 1"""

SERVICE_AREAS_SQL = f"""
WITH RECURSIVE moves AS (
    SELECT *, {whole_seconds_between("previous_ts", "event_ts")}::BIGINT AS duration FROM {HOPS}),
links AS (
    SELECT floor(previous_lat * 32)::INT AS from_y, floor(previous_lon * 32)::INT AS from_x,
        floor(lat * 32)::INT AS to_y, floor(lon * 32)::INT AS to_x,
        (sum(duration) // count(*))::INT AS link_seconds
    FROM moves WHERE duration BETWEEN 1 AND 600 AND hop_km * 3600 <= 200 * duration
    GROUP BY 1, 2, 3, 4 HAVING (from_y, from_x) != (to_y, to_x)),
reached (cell_y, cell_x, elapsed) AS (
    SELECT floor(lat * 32)::INT, floor(lon * 32)::INT, 0 FROM {_LOCATED_DEPOTS}
    UNION
    SELECT to_y, to_x, elapsed + link_seconds
    FROM reached JOIN links ON from_y = cell_y AND from_x = cell_x
    WHERE elapsed + link_seconds <= 3600)
SELECT cell_y, cell_x, min(elapsed) AS travel_seconds FROM reached GROUP BY ALL"""

HOURLY_TRAFFIC_SQL = """
WITH moving AS (
    SELECT *, floor(lat * 64)::INT AS cell_y, floor(lon * 64)::INT AS cell_x,
        avg(speed_kmh) OVER (PARTITION BY cell_y, cell_x) AS usual_kmh
    FROM silver_history WHERE event_ts IS NOT NULL AND speed_kmh BETWEEN 5 AND 200)
SELECT cell_y, cell_x, hour(event_ts)::INT AS hour_of_day, count(*) AS events,
    count(DISTINCT truck_id) AS trucks, avg(speed_kmh) AS avg_speed_kmh,
    avg_speed_kmh / max(usual_kmh) AS speed_ratio
FROM moving GROUP BY 1, 2, 3"""

OUTAGES_PER_CELL_SQL = f"""
WITH moving AS (
    SELECT *, hop_seconds > 600 AS is_outage, hop_seconds > 7200 AS is_long
    FROM {HOPS} WHERE previous_speed BETWEEN 5 AND 200)
SELECT floor(previous_lat * 64)::INT AS cell_y, floor(previous_lon * 64)::INT AS cell_x,
    count(*) AS hops, count(*) FILTER (is_outage) AS outages,
    count(DISTINCT truck_id) FILTER (is_outage) AS trucks,
    sum(hop_seconds) FILTER (is_outage) / 60 AS silent_minutes,
    count(*) FILTER (is_long) AS long_outages,
    sum(if(is_long, hop_seconds, 0)) / 60 AS long_silent_minutes, outages / hops AS outage_share
FROM moving GROUP BY 1, 2 HAVING outages > 0"""

STANDING_SITES_SQL = """
WITH RECURSIVE busy AS (
    SELECT *, floor(lat * 4096)::INT AS y, floor(lon * 4096)::INT AS x FROM silver_history
    WHERE truck_id IS NOT NULL AND speed_kmh >= 0 AND speed_kmh < 5
    QUALIFY count(*) OVER (PARTITION BY y, x) >= 3),
cells AS (SELECT DISTINCT y, x FROM busy),
connected (y, x, other_y, other_x) AS (
    SELECT y, x, y, x FROM cells
    UNION
    SELECT c.y, c.x, beside.y, beside.x FROM connected c JOIN cells beside
    ON beside.y BETWEEN other_y - 1 AND other_y + 1
        AND beside.x BETWEEN other_x - 1 AND other_x + 1),
sites AS (SELECT y, x, min([other_y, other_x]) AS site FROM connected GROUP BY ALL)
SELECT site[1] AS site_y, site[2] AS site_x, count(DISTINCT (y, x)) AS cells, count(*) AS events,
    count(DISTINCT truck_id) AS trucks, avg(lat) AS lat, avg(lon) AS lon
FROM busy JOIN sites USING (y, x) GROUP BY site"""

ENCOUNTERS_SQL = f"""
SELECT truck_a, truck_b, earlier_ts::DATE AS contact_date, count(*) AS contacts,
    min(earlier_ts) AS first_ts, max(earlier_ts) AS last_ts, min(metres) AS closest_m
FROM {_contacts_subquery(TIMESTAMPED_EVENTS, 60)} GROUP BY ALL"""

_MOVING = f"(FROM {TIMESTAMPED_EVENTS} WHERE speed_kmh BETWEEN 5 AND 200)"

CONVOYS_SQL = f"""
WITH RECURSIVE links AS (
    SELECT earlier_ts::DATE AS event_date, truck_a, truck_b
    FROM {_contacts_subquery(_MOVING, 15)} WHERE earlier_ts::DATE = later_ts::DATE
    GROUP BY ALL HAVING count(DISTINCT date_trunc('minute', earlier_ts)) >= 5),
both_ways AS (FROM links UNION SELECT event_date, truck_b, truck_a FROM links),
connected (event_date, truck_id, other_id) AS (
    FROM both_ways
    UNION
    SELECT c.event_date, truck_id, truck_b
    FROM connected c JOIN both_ways l ON l.event_date = c.event_date AND truck_a = other_id)
SELECT event_date, truck_id, min(other_id) AS convoy_id, count(*)::INT AS convoy_size
FROM connected GROUP BY ALL"""
