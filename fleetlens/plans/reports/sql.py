"""DuckDB SQL reference queries for the reports."""

from fleetlens.sql_parts import (
    ACTIVE_HOURS,
    HOPS,
    SPEED_HOPS,
    TIMESTAMPED_EVENTS,
    seconds_between,
)

DEPOT_ROLLUP_SQL = f"""
SELECT CASE grouping(region, home_depot, event_date) WHEN 0 THEN 'depot_day' WHEN 1 THEN 'depot'
        WHEN 3 THEN 'region' ELSE 'fleet' END AS level,
    region, home_depot, event_date, count(*) AS total_events, count(DISTINCT truck_id) AS trucks,
    sum(hop_km) AS distance_km, avg(speed_kmh) AS avg_speed_kmh
FROM {HOPS} GROUP BY ROLLUP (region, home_depot, event_date) HAVING count(*) > 0"""

TOP_TRUCKS_BY_DISTANCE_SQL = f"""
WITH days AS (
    SELECT truck_id, event_date, round(sum(hop_km), 2) AS distance_km FROM {HOPS} GROUP BY ALL)
SELECT region, event_date, (row_number() OVER ranking)::INT AS place, truck_id, distance_km
FROM days LEFT JOIN truck_details USING (truck_id)
WINDOW ranking AS (PARTITION BY region, event_date ORDER BY distance_km DESC, truck_id)
QUALIFY place <= 5"""

LOCAL_DAYS_SQL = f"""
WITH zones AS (
    SELECT truck_id, time_zone AS home_zone FROM truck_details JOIN depots USING (home_depot)
    WHERE time_zone IN (SELECT name FROM pg_timezone_names()))
SELECT truck_id, timezone(coalesce(home_zone, 'UTC'), event_ts)::DATE AS local_date,
    coalesce(home_zone, 'UTC') AS time_zone, count(*) AS total_events, sum(hop_km) AS distance_km,
    {ACTIVE_HOURS} AS active_hours
FROM {HOPS} LEFT JOIN zones USING (truck_id) GROUP BY ALL"""

DRIVER_WEEKS_SQL = f"""
WITH weekly AS (
    SELECT driver, date_trunc('week', event_date)::DATE AS week_start,
        count(DISTINCT truck_id) AS trucks, count(DISTINCT event_date)::INT AS active_days,
        sum(hop_km) AS distance_km, max(speed_kmh) AS max_speed_kmh
    FROM {HOPS} WHERE driver IS NOT NULL GROUP BY ALL)
SELECT w.*, earlier.distance_km AS previous_distance_km
FROM weekly w
LEFT JOIN weekly earlier ON earlier.driver = w.driver AND earlier.week_start = w.week_start - 7"""

DRIVING_HOURS_SQL = f"""
WITH pieces AS (
    SELECT previous_driver AS driver, work_date, truck_id,
        greatest(previous_ts, work_date::TIMESTAMPTZ) AS start_ts,
        least(event_ts, (work_date + 1)::TIMESTAMPTZ) AS end_ts
    FROM (SELECT *, unnest([event_date - 1, event_date]) AS work_date FROM {SPEED_HOPS})
    WHERE previous_speed >= 5 AND hop_seconds <= 600 AND previous_driver IS NOT NULL
        AND end_ts > start_ts),
covered AS (
    SELECT *, greatest(start_ts, max(end_ts) OVER (PARTITION BY driver, work_date ORDER BY start_ts
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)) AS new_from
    FROM pieces)
SELECT driver, work_date, sum({seconds_between("start_ts", "end_ts")}) / 3600 AS logged_hours,
    sum(greatest({seconds_between("new_from", "end_ts")}, 0)) / 3600 AS driving_hours,
    count(DISTINCT truck_id) AS trucks
FROM covered GROUP BY ALL"""

DRIVING_SPELLS_SQL = f"""
WITH driven AS (
    SELECT previous_driver AS driver, previous_ts, event_ts, row_number() OVER in_order AS number,
        max(event_ts) OVER (in_order ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS busy_ts
    FROM {SPEED_HOPS}
    WHERE previous_speed >= 5 AND hop_seconds > 0 AND hop_seconds <= 600
        AND previous_driver IS NOT NULL
    WINDOW in_order AS (PARTITION BY previous_driver ORDER BY previous_ts, truck_id)),
numbered AS (
    SELECT *, {seconds_between("busy_ts", "previous_ts")} AS pause,
        count(*) FILTER (pause >= 2700) OVER (PARTITION BY driver ORDER BY number) AS spell
    FROM driven)
SELECT driver, min(previous_ts) AS start_ts, max(event_ts) AS end_ts,
    max(pause) FILTER (pause >= 2700) / 60 AS break_minutes,
    sum(greatest({seconds_between("greatest(previous_ts, busy_ts)", "event_ts")}, 0)) / 3600
        AS driving_hours,
    driving_hours > 4.5 AS is_too_long
FROM numbered GROUP BY driver, spell"""

SAFETY_RECORDS_SQL = f"""
WITH judged AS (
    SELECT previous_driver, hop_km, previous_speed >= 5 AND hop_seconds <= 600 AS is_driving,
        if(is_driving, hop_seconds / 3600, 0) AS driven_hours,
        if(is_driving AND hop_km <= 1 + 200 * hop_seconds / 3600, hop_km, 0) AS km,
        least(previous_speed, speed_kmh) > 100 AND hop_seconds <= 300 AS is_speeding,
        if(hop_seconds BETWEEN 1 AND 5 AND greatest(previous_speed, speed_kmh) >= 5
            AND hop_km <= 1 + 200 * hop_seconds / 3600,
            (speed_kmh - previous_speed) / hop_seconds, NULL) AS rate
    FROM {SPEED_HOPS} WHERE previous_driver IS NOT NULL),
records AS (SELECT previous_driver AS driver, sum(km) AS distance_km,
    sum(if(rate IS NULL, 0, hop_km)) AS watched_km, sum(driven_hours) AS logged_hours,
    sum(if(is_speeding, driven_hours, 0)) AS speeding_hours,
    count(*) FILTER (rate < -10.591) AS harsh_brakings,
    count(*) FILTER (rate > 10.591) AS harsh_accelerations,
    speeding_hours / nullif(logged_hours, 0) AS speeding_share
    FROM judged GROUP BY 1)
SELECT *, CASE WHEN watched_km > 0 THEN 100 * (harsh_brakings + harsh_accelerations
    + 50 * sum(harsh_brakings + harsh_accelerations) OVER () / sum(watched_km) OVER ())
    / (watched_km + 50) END AS harsh_per_100_km
FROM records"""

DAILY_UTILIZATION_SQL = f"""
WITH calendar AS (SELECT DISTINCT event_ts::DATE AS event_date FROM silver_history),
used AS (
    SELECT truck_id, event_date, count(*) AS n, {ACTIVE_HOURS} AS span FROM {TIMESTAMPED_EVENTS} GROUP BY ALL)
SELECT truck_id, event_date, coalesce(n, 0) AS events, coalesce(span, 0) AS active_hours,
    (count(n) OVER seven_days)::INT AS active_days_7d,
    coalesce(sum(span) OVER seven_days, 0) AS active_hours_7d
FROM truck_details JOIN calendar ON event_date IS NOT NULL
LEFT JOIN used USING (truck_id, event_date)
WINDOW seven_days AS (PARTITION BY truck_id ORDER BY event_date RANGE INTERVAL 6 DAYS PRECEDING)"""

PEAK_CONCURRENCY_SQL = f"""
WITH shifts AS (
    SELECT t.region, event_date, truck_id, min(event_ts) AS start_ts, max(event_ts) AS end_ts
    FROM {TIMESTAMPED_EVENTS} LEFT JOIN truck_details t USING (truck_id) GROUP BY ALL),
at_starts AS (
    SELECT a.region, a.event_date, a.truck_id, a.start_ts, count(*) AS in_use
    FROM shifts a JOIN shifts b ON a.region IS NOT DISTINCT FROM b.region
        AND a.event_date = b.event_date AND a.start_ts BETWEEN b.start_ts AND b.end_ts
    GROUP BY ALL)
SELECT region, event_date, count(*) AS trucks, max(in_use) AS peak_trucks,
    first(start_ts ORDER BY in_use DESC, start_ts) AS peak_ts
FROM at_starts GROUP BY ALL"""
