"""A synthetic dataset that consists mostly of edge cases.

Values are sampled from short lists to make ties and boundary values common. One truck is a hot key
with about a third of the events. Tracks lie on the antimeridian, at a pole and around (0, 0).
"""

import math
from datetime import datetime, timedelta, timezone
from random import Random

from tests.building import DAY, HOUR, as_json, timestamp_at, make_event, raw_event

# The last two IDs sort in opposite orders by code point and by UTF-16 code unit.
TRUCK_IDS = [
    "T0",
    "t0",
    " T0",
    "T1",
    "T2",
    "T3",
    "T7",
    "",
    "Tü",
    "T" * 500,
    "～",
    "\U0001f69a",
]
POSITIONS = [
    (40.0, -90.0),
    (-17.0, 179.999),
    (89.999, 10.0),
    (0.0, 0.0),
    (40.002, -90.001),
]
SPEEDS = [0.0, 1.005, 4.99, 5.0, 50.25, 100.0, 100.01, 130.5, 200.0]
BAD_SPEEDS = [None, -1.0, 255.0, math.nan]
GAP_SECONDS = [0, 0.5, 1, 5, 15, 30, 60, 60, 120, 120, 300, 300, 600, 601, 1800, 1801]
DEPOTS = [
    ("North", 89.999, -170.0, 400.0, "Arctic/Longyearbyen"),
    ("Plain", 40.0, -90.0, 300.0, "America/Chicago"),
    ("Plain twin", 40.0, -90.0, 900.0, "Not/A_Zone"),
    ("Line", -17.0, -179.999, 500.0, "Pacific/Fiji"),
    ("Vast", 1.0, 1.0, 400_000.0, None),
    ("No yard", 41.0, -90.0, None, "+02:00"),
    ("Nowhere", None, 5.0, 100.0, "Asia/Kolkata"),
]
# Deliberately malformed or unusual file contents.
EDGE_CASE_FILES = [
    "",
    "[]",
    " \n\n",
    "relay restarted",
    '[{"event_id": "cut", "lat": 1',
    '[{"event_id": "mixed"}, 7]',
    '{"event_id": "trailing"} x',
    '{"event_id": "x"}, {"event_id": "y"}',
    "{}\nnull\n17",
    '{"event_id": 12, "truck_id": 4711, "lat": "40.5", "lon": -90, "note": "a \\"b\\" é"}\r\n'
    '{"event_id": "case", "LAT": 1.5, "lat": 2, "lon": 3e1, "speed_kmh": true, "fuel": null}\n',
    '[{"event_id": "nested", "lat": 1, "lon": [2], "extra": {"a":[1,2]}, "on": false, "n": 3}]',
]


def make_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    rng = Random(seed)
    silver_events = _make_events(rng, "old", first_day=0, days=12)
    raw_events = _make_raw_events(
        rng, _make_events(rng, "new", first_day=12, days=3), silver_events
    )
    depot_columns = ("home_depot", "lat", "lon", "radius_m", "time_zone")
    return {
        "silver_history": silver_events,
        "bronze_events": raw_events,
        "landing_files": _files(rng, raw_events),
        "truck_details": [
            _make_truck(rng, truck_id)
            for truck_id in ["hot", "silent", *TRUCK_IDS[3:], "T0"]
        ],
        "truck_roster": [
            _make_truck(rng, truck_id) for truck_id in ["new", *TRUCK_IDS[1:6]]
        ],
        "truck_changes": _make_truck_changes(rng),
        "depots": [dict(zip(depot_columns, depot)) for depot in DEPOTS],
    }


def _make_truck(rng: Random, truck_id: str | None) -> dict:
    if rng.random() < 0.2:
        return {"truck_id": truck_id}
    return {
        "truck_id": truck_id,
        "make": rng.choice(["Make", "MAKE", None]),
        "model": "579",
        "capacity_lbs": rng.choice([20_000, None]),
        "home_depot": rng.choice(
            [*(depot[0] for depot in DEPOTS), "Plain", "Closed", None]
        ),
        "region": rng.choice(["East", "East", "East ", None]),
        "driver": rng.choice(["Driver 1", "Driver 1", "driver 1", "Drivér 2", None]),
    }


def _make_track(
    rng: Random, truck_id: str | None, seconds: float, gaps: list, num_events: int
) -> list[dict]:
    truck, (lat, lon), speed = _make_truck(rng, truck_id), rng.choice(POSITIONS), 0.0
    rows = []
    for _ in range(num_events):
        seconds += rng.choice(gaps)
        speed = rng.choice(SPEEDS) if rng.random() < 0.3 else speed
        if speed >= 5 and rng.random() < 0.8:
            lat = min(lat + rng.uniform(-0.003, 0.003), 90.0)
            lon = (lon + rng.uniform(-0.003, 0.003) + 180) % 360 - 180
        row = make_event(None, seconds, **truck, lat=lat, lon=lon, speed_kmh=speed)
        anomalies = [
            {"speed_kmh": rng.choice(BAD_SPEEDS)},
            {"lat": -lat, "lon": lon - math.copysign(180, lon)},
            {"lat": 0.0, "lon": 0.0},
            {"event_ts": None},
            {"driver": "Relief"},
        ]
        delay = rng.choice([0] * 9 + [-HOUR, HOUR, DAY])
        row["_ingest_ts"] = timestamp_at((seconds + delay) // 900 * 900 + 900)
        rows.append(row | (rng.choice(anomalies) if rng.random() < 0.1 else {}))
    return rows


def _make_convoy(start_seconds: int) -> list[dict]:
    """Generate a three-truck convoy crossing the antimeridian; only adjacent trucks are close."""
    return [
        make_event(
            None,
            start_seconds + 60 * minute + 15 * index,
            truck_id=truck_id,
            lat=-16.0,
            lon=lon,
        )
        for index, truck_id in enumerate(TRUCK_IDS[-3:])
        for minute in range(30)
        for lon in [(359.97 + 0.005 * minute + 0.0015 * index) % 360 - 180]
    ]


def _make_events(rng: Random, id_prefix: str, first_day: int, days: int) -> list[dict]:
    def random_offset_before_midnight() -> int:
        return (first_day + rng.randrange(days)) * DAY + 12 * HOUR - 420

    rows = _make_convoy(random_offset_before_midnight())
    for truck_id in [*TRUCK_IDS, None] * 3:
        rows += _make_track(
            rng, truck_id, random_offset_before_midnight() - HOUR, GAP_SECONDS, 25
        )
    for _ in range(2):
        rows += _make_track(
            rng, "hot", random_offset_before_midnight(), [0, 0.25, 1, 2, 5], 250
        )
    rows += [
        row | {"_ingest_ts": row["_ingest_ts"] + timedelta(hours=1)}
        for row in rows[::40]
    ]
    rng.shuffle(rows)
    return [
        row
        | {
            "event_id": f"{id_prefix}-{n}" if n % 50 else None,
            "_source_file": _path(n % 23),
        }
        for n, row in enumerate(rows)
    ]


def _path(file_index: int) -> str:
    return f"/landing/gps_20250301_00000{file_index % 2}_{file_index:06d}.json"


def _random_timestamp_string(rng: Random, timestamp: datetime | None) -> str | None:
    if timestamp is None:
        return rng.choice(
            [None, "", "2025-02-30T10:00:00Z", "01/03/2025 10:00", "now", "2025"]
        )
    naive_iso = timestamp.replace(tzinfo=None).isoformat()
    offset_iso = timestamp.astimezone(timezone(timedelta(hours=-6))).isoformat()
    return rng.choice([f"{naive_iso}Z", f"{naive_iso}Z", naive_iso, offset_iso])


def _make_raw_events(
    rng: Random, events: list[dict], silver_events: list[dict]
) -> list[dict]:
    rows = []
    for row in events:
        raw_row = {name: row[name] for name in raw_event(None)}
        anomalies = [
            {"lat": rng.choice([None, math.nan, 90.0001, -90.0, math.inf])},
            {"lon": rng.choice([None, math.nan, -180.0001, 180.0, 360.0])},
            {"lat": 120.5, "lon": row["lat"]},
            {"lon": row["lon"] % 360},
            {
                "event_id": rng.choice(
                    ["", "000", "000", rng.choice(silver_events)["event_id"]]
                )
            },
        ]
        raw_row["event_ts"] = _random_timestamp_string(rng, row["event_ts"])
        rows.append(raw_row | (rng.choice(anomalies) if rng.random() < 0.3 else {}))
        if rng.random() < 0.2:
            redelivery = {
                "_ingest_ts": raw_row["_ingest_ts"]
                + timedelta(hours=rng.choice([0, 1, 24, 25]))
            }
            rows.append(
                rng.choice(
                    [
                        rows[-1],
                        raw_row | redelivery,
                        raw_row | redelivery | {"speed_kmh": None},
                    ]
                )
            )
    return rows


def _files(rng: Random, raw_events: list[dict]) -> list[dict]:
    def is_json_compliant(row: dict) -> bool:
        return all(
            math.isfinite(value) for value in row.values() if isinstance(value, float)
        )

    serializable_events = list(filter(is_json_compliant, raw_events))
    contents = [
        as_json(serializable_events[start : start + 40])
        for start in (0, 0, 30, 100, 200, 300)
    ]
    return [
        {
            "file_name": (
                _path(3 * index + 30).rpartition("/")[2] if index else "a b+c%20.json"
            ),
            "arrived_ts": timestamp_at(rng.choice([20, 21]) * DAY),
            "content": content,
        }
        for index, content in enumerate(contents + EDGE_CASE_FILES)
    ]


def _make_truck_changes(rng: Random) -> list[dict]:
    changes = []
    for change_id in range(150):
        truck = _make_truck(
            Random(rng.randrange(4)), rng.choice(["hot"] * 9 + TRUCK_IDS[:7])
        )
        change = {
            "change_id": change_id,
            "changed_ts": timestamp_at(rng.randrange(100) * 3 * HOUR),
            "vehicle_type": rng.choice(["van", "van", "tractor", None]),
        }
        changes += [truck | change] * rng.choice([1, 1, 2])
    return changes
