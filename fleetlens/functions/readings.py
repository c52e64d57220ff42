"""Rules for validating positions and speeds and for detecting truck movement."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Inclusive coordinate bounds in degrees, and the corresponding rejection reasons.
MAX_LATITUDE = 90
MAX_LONGITUDE = 180
INVALID_LATITUDE = "INVALID_LATITUDE"
INVALID_LONGITUDE = "INVALID_LONGITUDE"

MIN_MOVING_SPEED_KMH = 5
MAX_SPEED_KMH = 200
POSITION_TOLERANCE_KM = 1.0

_DECIMAL_SCALE_FACTOR = 10_000


def is_within_bound(column: str, bound: float) -> Column:
    """Check that a value is in [-bound, bound]. Null and NaN return false, never null."""
    return F.col(column).isNotNull() & F.col(column).between(-bound, bound)


def has_valid_position() -> Column:
    """Check coordinate bounds. Never null, so every row matches this predicate or its negation."""
    return is_within_bound("lat", MAX_LATITUDE) & is_within_bound("lon", MAX_LONGITUDE)


def rejection_reason() -> Column:
    """Return a position's rejection reason, checking latitude first, or null if it is valid."""
    return F.when(~is_within_bound("lat", MAX_LATITUDE), INVALID_LATITUDE).when(
        ~is_within_bound("lon", MAX_LONGITUDE), INVALID_LONGITUDE
    )


def has_plausible_speed(speed: str = "speed_kmh") -> Column:
    """Check the speed range, excluding tracker sentinels for unknown speed such as -1 and 255."""
    return F.col(speed).between(0, MAX_SPEED_KMH)


def is_moving(speed: str = "speed_kmh") -> Column:
    return F.col(speed).between(MIN_MOVING_SPEED_KMH, MAX_SPEED_KMH)


def is_stationary(speed: str = "speed_kmh") -> Column:
    return (F.col(speed) >= 0) & (F.col(speed) < MIN_MOVING_SPEED_KMH)


def max_reachable_km(seconds: Column | float) -> Column | float:
    """Return the maximum plausible distance travelled in `seconds`, allowing for GPS noise."""
    return POSITION_TOLERANCE_KM + MAX_SPEED_KMH * seconds / 3600


def exact_mean(value: Column, decimals: int) -> Column:
    """Compute a group's mean in decimal arithmetic, rounded half up.

    With doubles, a tie can round either way depending on summation order. Summing decimals is
    slow, so each value is split into an integer number of ten-thousandths, which doubles sum
    exactly, and a residual that is normally 0. Only the two sums are cast to decimal. Falls back
    to the floating-point mean if a sum, such as NaN, cannot be represented as a decimal.
    """
    scaled = F.rint(value * _DECIMAL_SCALE_FACTOR)
    total = (F.sum(scaled).try_cast("decimal(18, 0)") / _DECIMAL_SCALE_FACTOR).cast(
        "decimal(18, 4)"
    )
    residual = F.sum(value - scaled / _DECIMAL_SCALE_FACTOR).try_cast("decimal(20, 12)")
    decimal_mean = F.round(
        F.try_divide(total + residual, F.count(value)), decimals
    ).cast("double")
    return F.coalesce(decimal_mean, F.round(F.avg(value), decimals))
