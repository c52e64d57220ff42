"""Distance, acceleration and resampling over hops (pairs of consecutive events)."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.functions.geo import wrap_longitude
from fleetlens.functions.times import HOUR_SECONDS, seconds_between, time_bucket
from fleetlens.operators.ordered import with_running_aggregates
from fleetlens.operators.tracks import (
    MAX_GAP_SECONDS,
    TRACK_ORDER,
    TRUCK_KEY,
    filter_valid_speed_events,
    track_events,
    with_hops,
)
from fleetlens.schemas import EVENT_COLUMNS
from fleetlens.sources.datasets import load

# Harsh acceleration threshold (0.3 g) and the sampling intervals for which it is meaningful.
HARSH_KMH_PER_SECOND = 10.591
HARSH_INTERVAL_RANGE_SECONDS = (1, 5)
RESAMPLE_INTERVAL_SECONDS = 300


def hops_of(events: DataFrame) -> DataFrame:
    """Return each event's previous position, hop distance, elapsed time and implied speed."""
    return with_hops(track_events(events)).select(
        "event_id",
        "truck_id",
        "event_ts",
        "previous_lat",
        "previous_lon",
        F.col("hop_km").alias("distance_km"),
        F.col("hop_seconds").alias("elapsed_seconds"),
        F.try_divide("hop_km", F.col("hop_seconds") / HOUR_SECONDS).alias(
            "implied_speed_kmh"
        ),
    )


def speed_change_rate() -> Column:
    """Return a hop's acceleration in km/h per second.

    The result is null if the hop's duration is outside `HARSH_INTERVAL_RANGE_SECONDS`.
    """
    speed_delta = F.col("speed_kmh") - F.col("previous_speed_kmh")
    is_valid_interval = F.col("hop_seconds").between(*HARSH_INTERVAL_RANGE_SECONDS)
    return F.when(is_valid_interval, F.try_divide(speed_delta, "hop_seconds"))


def harsh_changes(events: DataFrame) -> DataFrame:
    """Return events where braking or acceleration exceeds `HARSH_KMH_PER_SECOND`."""
    accel = speed_change_rate()
    return (
        with_hops(filter_valid_speed_events(events), "speed_kmh")
        .where(F.abs(accel) > HARSH_KMH_PER_SECOND)
        .select(
            *EVENT_COLUMNS,
            "driver",
            "previous_speed_kmh",
            accel.alias("rate_kmh_per_s"),
            F.when(accel < 0, "braking").otherwise("acceleration").alias("kind"),
        )
    )


def resampled_tracks(
    events: DataFrame, tick_seconds: int = RESAMPLE_INTERVAL_SECONDS
) -> DataFrame:
    """Resample each truck's position at a fixed interval, interpolating only across short gaps.

    Timestamp ties are resolved in favour of the smallest event id.
    """
    # The minimum of this struct is the latest event, with ties broken by the smallest id.
    sort_key = F.struct(
        (-F.unix_micros("event_ts")).alias("age"), *TRACK_ORDER, "lat", "lon"
    )
    track = track_events(events)
    hops = with_running_aggregates(
        track, TRUCK_KEY, TRACK_ORDER, before={"last": (F.min, sort_key)}
    )

    # Each event emits the ticks in the interval (previous event_ts, event_ts].
    gap_seconds = seconds_between("last.event_ts", "event_ts")
    last_tick = time_bucket("event_ts", tick_seconds)
    next_tick = time_bucket("last.event_ts", tick_seconds) + 1
    is_on_tick = F.timestamp_seconds(last_tick * tick_seconds) == F.col("event_ts")
    first_tick = F.when(gap_seconds <= MAX_GAP_SECONDS, next_tick).when(
        is_on_tick, last_tick
    )
    ticks = F.explode(
        F.when(first_tick <= last_tick, F.sequence(first_tick, last_tick))
    )

    tick_ts = F.timestamp_seconds(F.col("tick") * tick_seconds)
    fraction = seconds_between("last.event_ts", tick_ts) / gap_seconds
    lat = F.col("last.lat") + fraction * (F.col("lat") - F.col("last.lat"))
    lon = F.col("last.lon") + fraction * wrap_longitude(
        F.col("lon") - F.col("last.lon")
    )
    is_interpolated = tick_ts != F.col("event_ts")
    return hops.withColumn("tick", ticks).select(
        "truck_id",
        tick_ts.alias("tick_ts"),
        F.when(is_interpolated, lat).otherwise(F.col("lat")).alias("lat"),
        F.when(is_interpolated, wrap_longitude(lon))
        .otherwise(F.col("lon"))
        .alias("lon"),
        is_interpolated.alias("interpolated"),
    )


def hop_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the hop distances in a dataset's history; all reported distances sum these."""
    return hops_of(load(spark, data_dir, "silver_history"))


def harsh_speed_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect harsh braking and acceleration events in a dataset's history."""
    return harsh_changes(load(spark, data_dir, "silver_history"))


def track_resample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample a dataset's tracks to a common five-minute grid for replay and comparison."""
    return resampled_tracks(load(spark, data_dir, "silver_history"))
