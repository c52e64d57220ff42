"""GPS track cleaning: outlier removal and Kalman smoothing."""

from math import asin, cos, radians, sin, sqrt

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.functions.geo import EARTH_RADIUS_KM
from fleetlens.functions.readings import max_reachable_km
from fleetlens.functions.times import MICROS_PER_SECOND
from fleetlens.operators.joins import lookup_join
from fleetlens.operators.scan import row_by_row, stateful_scan
from fleetlens.operators.tracks import (
    TRACK_ORDER,
    TRUCK_KEY,
    TRUCK_DAY_KEY,
    is_possible_hop,
    track_events,
    with_hops,
)
from fleetlens.session import materialize
from fleetlens.sources.datasets import load

# Kalman filter measurement noise (variance per GPS fix) and process noise (variance per second).
FIX_VARIANCE_M2 = 100.0
DRIFT_M2_PER_SECOND = 100.0

_FIX_COLUMNS = ["micros", "lat", "lon"]


def distance_without_glitches(events: DataFrame) -> DataFrame:
    """Compute distance per truck-day, dropping fixes unreachable from the last accepted fix.

    Only days with an impossible hop need the stateful scan; the others keep all their events.
    """
    daily_stats = materialize(
        with_hops(track_events(events), keys=TRUCK_DAY_KEY)
        .groupBy(*TRUCK_DAY_KEY)
        .agg(
            F.count("*").alias("events"),
            F.sum("hop_km").alias("raw_km"),
            F.some(~is_possible_hop()).alias("has_glitch"),
        )
    )
    outlier_days = daily_stats.where("has_glitch").select(*TRUCK_DAY_KEY)
    fixes = lookup_join(
        _select_fixes(events, TRUCK_DAY_KEY), outlier_days, TRUCK_DAY_KEY, "left_semi"
    )
    state_schema = (
        "kept_micros bigint, kept_lat double, kept_lon double, dropped int, km double"
    )
    cleaned_stats = (
        stateful_scan(
            fixes,
            TRUCK_DAY_KEY,
            TRACK_ORDER,
            _FIX_COLUMNS,
            state_schema,
            row_by_row(_outlier_filter_step),
            _estimate_outlier_end_state,
        )
        .groupBy(*TRUCK_DAY_KEY)
        .agg(F.sum("dropped").alias("dropped"), F.sum("km").alias("km"))
    )
    dropped_count = F.coalesce("dropped", F.lit(0))
    return daily_stats.join(cleaned_stats, TRUCK_DAY_KEY, "left").select(
        *TRUCK_DAY_KEY,
        (F.col("events") - dropped_count).alias("kept_events"),
        dropped_count.alias("dropped_events"),
        F.coalesce("km", "raw_km").alias("clean_km"),
        "raw_km",
    )


def smoothed_tracks(events: DataFrame) -> DataFrame:
    """Run a Kalman filter over each truck's history and return the position estimate per event."""
    state_schema = "estimate_micros bigint, smooth_lat double, smooth_lon double, variance_m2 double"
    fixes = _select_fixes(events, TRUCK_KEY)
    estimates = stateful_scan(
        fixes,
        TRUCK_KEY,
        TRACK_ORDER,
        _FIX_COLUMNS,
        state_schema,
        _kalman_filter_batch,
        _estimate_kalman_end_state,
    )
    return estimates.select(
        "event_id", "truck_id", "event_ts", "smooth_lat", "smooth_lon", "variance_m2"
    )


def _select_fixes(events: DataFrame, keys: list[str]) -> DataFrame:
    fixes = track_events(events).withColumn("micros", F.unix_micros("event_ts"))
    return fixes.select(*keys, *TRACK_ORDER, *_FIX_COLUMNS)


def _outlier_filter_step(
    state: tuple | None, micros: int, lat: float, lon: float
) -> tuple:
    if state is None:
        return micros, lat, lon, 0, 0.0
    accepted_micros, accepted_lat, accepted_lon, _, _ = state
    km = _distance_km(accepted_lat, accepted_lon, lat, lon)
    if km <= max_reachable_km((micros - accepted_micros) / MICROS_PER_SECOND):
        return micros, lat, lon, 0, km
    return accepted_micros, accepted_lat, accepted_lon, 1, 0.0


def _estimate_outlier_end_state(
    start: tuple | None, end: tuple, new_start: tuple
) -> tuple:
    """Estimate a slice's end state given a new start state.

    If `end` is unreachable from `new_start` (e.g. after a bad first fix), assume the entire slice
    is dropped.
    """
    next_state = _outlier_filter_step(new_start, *end[:3])
    _, _, _, is_dropped, _ = next_state
    return next_state if is_dropped else end


def _kalman_filter_batch(
    is_first: np.ndarray,
    starts: list,
    micros: np.ndarray,
    lat: np.ndarray,
    lon: np.ndarray,
) -> list[np.ndarray]:
    """Apply the Kalman filter to all tracks in a batch using a vectorised prefix scan.

    The estimate is represented as an offset from the latest fix, scaled by (1 - gain) at each step.
    A track with no prior estimate is initialised from its first fix with infinite variance.
    """
    first_fixes = zip(micros[is_first], lat[is_first], lon[is_first])
    *priors, variances = zip(
        *(start or (*fix, np.inf) for start, fix in zip(starts, first_fixes))
    )
    deltas = [np.diff(column, prepend=0) for column in (micros, lat, lon)]
    for delta, column, prior in zip(deltas, (micros, lat, lon), priors):
        delta[is_first] = column[is_first] - prior
    elapsed_micros, delta_lat, delta_lon = deltas

    process_noise = DRIFT_M2_PER_SECOND * elapsed_micros / MICROS_PER_SECOND
    process_noise[is_first] += variances
    gains = _kalman_gains(is_first, process_noise / FIX_VARIANCE_M2)

    # Longitude deltas must wrap relative to the previous estimate. Wrapping relative to the
    # previous fix is almost always equivalent, so start there and iterate until stable.
    wraps = _wrap_counts(delta_lon)
    while True:
        lon_offsets = _kalman_offsets(is_first, gains, delta_lon - 360 * wraps)
        new_wraps = _wrap_counts(
            delta_lon - np.where(is_first, 0, np.roll(lon_offsets, 1))
        )
        if np.array_equal(new_wraps, wraps):
            break
        wraps = new_wraps
    smooth_lon = lon + lon_offsets - 360 * _wrap_counts(lon + lon_offsets)
    return [
        micros,
        lat + _kalman_offsets(is_first, gains, delta_lat),
        smooth_lon,
        FIX_VARIANCE_M2 * gains,
    ]


def _kalman_gains(is_first: np.ndarray, noise_ratio: np.ndarray) -> np.ndarray:
    """Compute gains as (g + noise_ratio) / (g + noise_ratio + 1), where g is the previous gain.

    g is 0 at the start of a track. Maps of the form (a g + b) / (c g + 1) are closed under
    composition, so the recurrence can be evaluated as a prefix scan.
    """
    a = np.where(is_first, 0, 1 / (noise_ratio + 1))
    b = np.divide(
        noise_ratio,
        noise_ratio + 1,
        out=np.ones_like(noise_ratio),
        where=np.isfinite(noise_ratio),
    )
    c = a.copy()
    for lag in (2**power for power in range(len(a).bit_length())):
        (a1, b1, c1), (a2, b2, c2) = (a[:-lag], b[:-lag], c[:-lag]), (
            a[lag:],
            b[lag:],
            c[lag:],
        )
        composed = np.array([a2 * a1 + b2 * c1, a2 * b1 + b2, c2 * a1 + c1]) / (
            c2 * b1 + 1
        )
        a[lag:], b[lag:], c[lag:] = composed
    return b


def _kalman_offsets(
    is_first: np.ndarray, gains: np.ndarray, deltas: np.ndarray
) -> np.ndarray:
    """Compute offsets as (1 - gain) * (previous offset - delta), starting each track from 0."""
    factors = np.where(is_first, 0, 1 - gains)
    offsets = (gains - 1) * deltas
    for lag in (2**power for power in range(len(deltas).bit_length())):
        offsets[lag:] += factors[lag:] * offsets[:-lag]
        factors[lag:] = factors[lag:] * factors[:-lag]
    return offsets


def _wrap_counts(degrees: np.ndarray) -> np.ndarray:
    """Return how many multiples of 360 to subtract to wrap each angle into [-180, 180]."""
    return np.sign(degrees) * np.ceil((np.abs(degrees) - 180) / 360)


def _estimate_kalman_end_state(
    start: tuple | None, end: tuple, new_start: tuple
) -> tuple:
    """Estimate a slice's final Kalman state given a new start state.

    The start state's influence decays quickly, so `end` is reused if any time has elapsed. With
    identical timestamps the estimate is a precision-weighted mean, so the contribution of `start`
    can be replaced with that of `new_start`.
    """
    micros, lat, lon, variance = end
    if new_start[0] != micros:
        return end
    precision = 1 / variance
    weighted_dlat = 0.0
    weighted_dlon = 0.0
    for sign, estimate in ((1, new_start), (-1, start)):
        if estimate:
            _, start_lat, start_lon, start_variance = estimate
            precision += sign / start_variance
            weighted_dlat += sign * (start_lat - lat) / start_variance
            weighted_dlon += sign * _wrap_degrees(start_lon - lon) / start_variance
    return (
        micros,
        lat + weighted_dlat / precision,
        _wrap_degrees(lon + weighted_dlon / precision),
        1 / precision,
    )


def _distance_km(lat1: float, lon1: float, lat2: float, lon2: float) -> float:
    phi1, phi2 = radians(lat1), radians(lat2)
    sin_half_dlat = sin((phi2 - phi1) / 2)
    sin_half_dlon = sin((radians(lon2) - radians(lon1)) / 2)
    half_chord = sqrt(sin_half_dlat**2 + cos(phi1) * cos(phi2) * sin_half_dlon**2)
    return 2 * EARTH_RADIUS_KM * asin(min(half_chord, 1.0))


def _wrap_degrees(degrees: float) -> float:
    if abs(degrees) <= 180:
        return degrees
    return degrees - 360 if degrees > 0 else degrees + 360


def glitch_free_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a dataset's daily distances, excluding GPS outliers that inflate the raw totals."""
    return distance_without_glitches(load(spark, data_dir, "silver_history"))


def track_smoothing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smooth a dataset's tracks to reduce GPS noise."""
    return smoothed_tracks(load(spark, data_dir, "silver_history"))
