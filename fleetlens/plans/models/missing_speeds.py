"""Impute missing and implausible speeds from neighbouring track events.

The baseline estimate is the speed implied by the next hop. Events are assigned to fixed bins by how
the previous hop and the nearest reported speeds differ from that baseline. Each bin's correction is
the mean residual of all its training events, with sparse bins smoothed towards a coarser bin.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.functions.geo import haversine_km
from fleetlens.functions.readings import MAX_SPEED_KMH, has_plausible_speed
from fleetlens.functions.times import HOUR_SECONDS, seconds_between
from fleetlens.operators.joins import lookup_join
from fleetlens.operators.ordered import with_running_aggregates
from fleetlens.operators.tracks import TRACK_ORDER, TRUCK_KEY, track_events
from fleetlens.session import materialize
from fleetlens.sources.datasets import load

# Events whose ID ends with this suffix are held out to evaluate the estimates.
TEST_ID_SUFFIX = "0"

# Residuals are rounded to whole hundredths of a km/h, so their sums are exact and reproducible.
_UNITS_PER_KMH = 100
# Smoothing weight of the coarse bin's mean residual, as a pseudo-count of events.
_PRIOR_WEIGHT_EVENTS = 2


def estimated_speeds(events: DataFrame) -> DataFrame:
    """Estimate the speed of each event in the 'missing' and 'test' splits."""
    target_event = F.struct("event_id", "truck_id", "split", "speed_kmh", "first_guess")
    residual = F.rint((F.col("speed_kmh") - F.col("first_guess")) * _UNITS_PER_KMH)
    # Aggregate training events by bin and keep the other events as separate rows, in one pass.
    aggregated = materialize(
        _with_neighbour_features(track_events(events))
        .groupBy(
            "coarse_bin",
            "bin",
            F.when(F.col("split") != "train", target_event).alias("asked"),
        )
        .agg(F.count("*").alias("events"), F.sum(residual).alias("errors"))
    )
    bins = materialize(aggregated.where("asked IS NULL").drop("asked"))
    priors = bins.groupBy("coarse_bin").agg(
        (F.sum("errors") / F.sum("events")).alias("prior")
    )
    targets = aggregated.where("asked IS NOT NULL").select(
        "coarse_bin", "bin", "asked.*"
    )
    enriched = lookup_join(
        lookup_join(targets, bins, ["coarse_bin", "bin"]), priors, ["coarse_bin"]
    )

    residual_sum = F.col("errors") + _PRIOR_WEIGHT_EVENTS * F.col("prior")
    corrected = (
        F.col("first_guess")
        + residual_sum / (F.col("events") + _PRIOR_WEIGHT_EVENTS) / _UNITS_PER_KMH
    )
    estimate = F.least(F.greatest(corrected, F.lit(0)), F.lit(MAX_SPEED_KMH))
    return enriched.fillna(0, ["errors", "events", "prior"]).select(
        "event_id",
        "truck_id",
        "split",
        F.col("speed_kmh").alias("reported_speed_kmh"),
        F.when(F.lit(not bins.isEmpty()), estimate).alias("estimated_speed_kmh"),
    )


def _with_neighbour_features(track: DataFrame) -> DataFrame:
    """Compute each event's `split`, `first_guess` and bins, using only training-set readings."""
    split = (
        F.when(
            has_plausible_speed() & F.col("event_id").endswith(TEST_ID_SUFFIX), "test"
        )
        .when(has_plausible_speed(), "train")
        .otherwise("missing")
    )
    fix = F.struct(*TRACK_ORDER, "lat", "lon")
    reading = F.when(F.col("split") == "train", F.struct(*TRACK_ORDER, "speed_kmh"))
    with_neighbours = with_running_aggregates(
        track.withColumn("split", split),
        TRUCK_KEY,
        TRACK_ORDER,
        before={"fix_before": (F.max, fix), "reading_before": (F.max, reading)},
        after={"fix_after": (F.min, fix), "reading_after": (F.min, reading)},
    ).withColumns(
        {"arriving": _implied_kmh("fix_before"), "leaving": _implied_kmh("fix_after")}
    )

    speed_cols = (
        "leaving",
        "reading_after.speed_kmh",
        "arriving",
        "reading_before.speed_kmh",
    )
    speeds = [F.col(name) for name in speed_cols]
    baseline = F.coalesce(*speeds, F.lit(0.0))
    reported = F.coalesce("reading_after.speed_kmh", "reading_before.speed_kmh")
    binned_features = [
        _signed_log_bin(baseline, 6),
        *(_signed_log_bin(speed - baseline, 4) for speed in speeds[1:]),
        _signed_log_bin(_seconds_to("fix_after"), 20),
    ]
    return with_neighbours.select(
        "event_id",
        "truck_id",
        "split",
        "speed_kmh",
        baseline.alias("first_guess"),
        F.array(_signed_log_bin(reported - baseline, 2)).alias("coarse_bin"),
        F.array(*binned_features).alias("bin"),
    )


def _signed_log_bin(value: Column, base: int) -> Column:
    """Return the value's signed bin index on a logarithmic scale with the given `base`."""
    return (F.signum(value) * F.floor(F.log(float(base), 1 + F.abs(value)))).cast("int")


def _seconds_to(neighbour_col: str) -> Column:
    return F.abs(seconds_between("event_ts", f"{neighbour_col}.event_ts"))


def _implied_kmh(fix_col: str) -> Column:
    """Return the speed between an event and a neighbouring GPS fix, or null if it is impossible."""
    km = haversine_km("lat", "lon", f"{fix_col}.lat", f"{fix_col}.lon")
    speed = F.try_divide(km * HOUR_SECONDS, _seconds_to(fix_col))
    return F.when(speed <= MAX_SPEED_KMH, speed)


def speed_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute the unusable speeds in a dataset's history, plus a holdout set for evaluation."""
    return estimated_speeds(load(spark, data_dir, "silver_history"))
