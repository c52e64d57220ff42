"""Operations on tracks (a truck's events in time order) and hops (pairs of consecutive events)."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.geo import haversine_km
from fleetlens.functions.readings import has_plausible_speed, max_reachable_km
from fleetlens.functions.times import seconds_between, utc_date
from fleetlens.operators.ordered import with_previous

TRUCK_KEY = ["truck_id"]
TRUCK_DAY_KEY = ["truck_id", "event_date"]
TRACK_ORDER = ["event_ts", "event_id"]
# Truck activity is treated as unknown during any longer gap between two events.
MAX_GAP_SECONDS = 600


def filter_track_events(events: DataFrame) -> DataFrame:
    """Keep events with a non-null truck ID and timestamp, and add their UTC `event_date`."""
    has_required_fields = F.col("truck_id").isNotNull() & F.col("event_ts").isNotNull()
    return events.where(has_required_fields).withColumn(
        "event_date", utc_date("event_ts")
    )


def track_events(events: DataFrame) -> DataFrame:
    """Apply `filter_track_events` and require an event ID, so track order is deterministic."""
    return filter_track_events(events).where(F.col("event_id").isNotNull())


def filter_valid_speed_events(events: DataFrame) -> DataFrame:
    """Keep track events with a plausible speed."""
    return track_events(events).where(has_plausible_speed())


def hop_km() -> Column:
    """Return the distance in km from the previous position, or 0 if there is none."""
    return F.coalesce(
        haversine_km("previous_lat", "previous_lon", "lat", "lon"), F.lit(0.0)
    )


def with_hops(
    track: DataFrame, *extra_lag_cols: str, keys: Sequence[str] = TRUCK_KEY
) -> DataFrame:
    """Add the previous event's timestamp and position, `hop_km` and `hop_seconds`.

    The first event of a track has a hop of 0 km and null seconds.
    """
    lagged = with_previous(
        track, keys, TRACK_ORDER, ["event_ts", "lat", "lon", *extra_lag_cols]
    )
    return lagged.withColumns(
        {
            "hop_km": hop_km(),
            "hop_seconds": seconds_between("previous_event_ts", "event_ts"),
        }
    )


def is_possible_hop() -> Column:
    """Return whether a `with_hops` hop is physically possible; null for a track's first event."""
    return F.col("hop_km") <= max_reachable_km(F.col("hop_seconds"))
