"""Per-driver activity and safety reports, aggregated across trucks."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlens.functions.readings import is_moving
from fleetlens.functions.times import (
    HOUR_SECONDS,
    MICROS_PER_SECOND,
    seconds_between,
    time_bucket,
    utc_date,
    utc_midnight,
)
from fleetlens.operators.intervals import with_coverage
from fleetlens.operators.ordered import SLICE_COL
from fleetlens.operators.tracks import (
    MAX_GAP_SECONDS,
    TRACK_ORDER,
    TRUCK_KEY,
    is_possible_hop,
    filter_valid_speed_events,
    track_events,
    with_hops,
)
from fleetlens.plans.tracks.episodes import (
    SPEEDING_GAP_SECONDS,
    SPEEDING_KMH,
    continues_run,
)
from fleetlens.plans.tracks.hops import HARSH_KMH_PER_SECOND, speed_change_rate
from fleetlens.session import materialize
from fleetlens.sources.datasets import load

# A common drivers' hours rule: a 45-minute break after at most 4.5 hours of driving.
BREAK_SECONDS = 45 * 60
MAX_SPELL_HOURS = 4.5
# Prior weight, in km, for shrinking a driver's harsh manoeuvre rate towards the fleet rate.
PRIOR_EXPOSURE_KM = 50

_HOUR_MICROS = HOUR_SECONDS * MICROS_PER_SECOND


def driver_weeks(events: DataFrame) -> DataFrame:
    """Aggregate activity per driver and week (starting Monday), with the prior week's distance."""
    week_start = F.date_sub("event_date", F.weekday("event_date"))
    weekly_stats = (
        with_hops(track_events(events))
        .where(F.col("driver").isNotNull())
        .groupBy("driver", "event_date", "truck_id")
        .agg(F.sum("hop_km").alias("km"), F.max("speed_kmh").alias("speed_kmh"))
        .groupBy("driver", week_start.alias("week_start"))
        .agg(
            F.count_distinct("truck_id").alias("trucks"),
            # Count active days with a weekday bitmask to avoid a second distinct aggregate.
            F.expr("bit_count(bit_or(shiftleft(1, weekday(event_date))))").alias(
                "active_days"
            ),
            F.sum("km").alias("distance_km"),
            F.max("speed_kmh").alias("max_speed_kmh"),
        )
    )
    driver_window = Window.partitionBy("driver").orderBy(F.unix_date("week_start"))
    previous_week = driver_window.rangeBetween(-7, -7)
    return weekly_stats.withColumn(
        "previous_distance_km", F.max("distance_km").over(previous_week)
    )


def driving_hours(events: DataFrame) -> DataFrame:
    """Compute daily driving hours per driver.

    `logged_hours` exceeds `driving_hours` when a driver is logged on several trucks at once.
    """
    dates = F.explode(F.sequence(utc_date("start_ts"), utc_date("end_ts")))
    clipped_bounds = {
        "start_ts": F.greatest("start_ts", utc_midnight("work_date")),
        "end_ts": F.least("end_ts", utc_midnight(F.date_add("work_date", 1))),
    }
    intervals = (
        _driving_intervals(events)
        .withColumn("work_date", dates)
        .withColumns(clipped_bounds)
    )
    driver_day_key = ["driver", "work_date"]
    duration_micros = F.unix_micros("end_ts") - F.unix_micros("start_ts")
    return (
        with_coverage(intervals.where(duration_micros > 0), driver_day_key, "truck_id")
        .groupBy(*driver_day_key)
        .agg(
            (F.sum(duration_micros) / _HOUR_MICROS).alias("logged_hours"),
            (F.sum("new_micros") / _HOUR_MICROS).alias("driving_hours"),
            F.count_distinct("truck_id").alias("trucks"),
        )
    )


def spells_between_breaks(
    events: DataFrame,
    break_seconds: int = BREAK_SECONDS,
    longest_hours: float = MAX_SPELL_HOURS,
) -> DataFrame:
    """Sessionize driving into spells per driver and flag those exceeding `longest_hours`.

    A gap of at least `break_seconds` ends a spell; shorter stops and truck changes do not.
    `break_minutes` is the length of the preceding break, or null for a driver's first spell.
    """
    # A full break cannot fit inside a time bucket, so only a bucket's first interval can start a
    # spell. Pre-aggregating leaves a few rows per driver-day to sort, regardless of truck count.
    buckets = (
        with_coverage(_driving_intervals(events), ["driver"], "truck_id")
        .groupBy("driver", time_bucket("start_ts", break_seconds))
        .agg(
            F.min("start_ts").alias("start_ts"),
            F.max("end_ts").alias("end_ts"),
            F.sum("new_micros").alias("micros"),
            F.max(seconds_between("covered_until", "start_ts")).alias("pause"),
        )
    )
    is_break = F.col("pause") >= break_seconds
    spell_id = F.count_if(is_break).over(
        Window.partitionBy("driver").orderBy("start_ts")
    )
    return (
        buckets.withColumn("spell", spell_id)
        .groupBy("driver", "spell")
        .agg(
            F.min("start_ts").alias("start_ts"),
            F.max("end_ts").alias("end_ts"),
            (F.max(F.when(is_break, F.col("pause"))) / 60).alias("break_minutes"),
            (F.sum("micros") / _HOUR_MICROS).alias("driving_hours"),
        )
        .withColumn("is_too_long", F.col("driving_hours") > longest_hours)
        .drop("spell")
    )


def safety_records(events: DataFrame) -> DataFrame:
    """Compute speeding and harsh manoeuvre metrics per driver, normalised by exposure.

    Harsh manoeuvres are only detectable when a tracker reports every few seconds, so their rate is
    per 100 km sampled that often (`watched_km`), and null if there is no such distance. The rate
    is shrunk towards the fleet rate so that very low exposure cannot produce an extreme score.
    """
    in_motion = is_moving("previous_speed_kmh") | is_moving()
    accel = F.when(in_motion & is_possible_hop(), speed_change_rate())
    is_speeding = continues_run(
        lambda name: F.col(name) > SPEEDING_KMH, SPEEDING_GAP_SECONDS
    )

    def sum_driving(column: str, condition: Column) -> Column:
        return F.sum(F.when(_is_driving() & condition, F.col(column)).otherwise(0.0))

    driver_stats = materialize(
        with_hops(filter_valid_speed_events(events), "speed_kmh", "driver")
        .where(F.col("previous_driver").isNotNull())
        .groupBy(F.col("previous_driver").alias("driver"))
        .agg(
            sum_driving("hop_km", is_possible_hop()).alias("distance_km"),
            F.sum(F.when(accel.isNotNull(), F.col("hop_km")).otherwise(0.0)).alias(
                "watched_km"
            ),
            (sum_driving("hop_seconds", F.lit(True)) / HOUR_SECONDS).alias(
                "logged_hours"
            ),
            (sum_driving("hop_seconds", is_speeding) / HOUR_SECONDS).alias(
                "speeding_hours"
            ),
            F.count_if(accel < -HARSH_KMH_PER_SECOND).alias("harsh_brakings"),
            F.count_if(accel > HARSH_KMH_PER_SECOND).alias("harsh_accelerations"),
        )
    )
    harsh_count = F.col("harsh_brakings") + F.col("harsh_accelerations")
    exposure = F.col("watched_km")
    fleet_rate = (
        driver_stats.agg(F.try_divide(F.sum(harsh_count), F.sum(exposure))).first()[0]
        or 0.0
    )
    smoothed_rate = (harsh_count + PRIOR_EXPOSURE_KM * fleet_rate) / (
        exposure + PRIOR_EXPOSURE_KM
    )
    return driver_stats.withColumns(
        {
            "speeding_share": F.try_divide("speeding_hours", "logged_hours"),
            "harsh_per_100_km": F.when(exposure > 0, 100 * smoothed_rate),
        }
    )


def _is_driving() -> Column:
    """Return whether a hop counts as driving time for the driver of its earlier event."""
    return is_moving("previous_speed_kmh") & (F.col("hop_seconds") <= MAX_GAP_SECONDS)


def _driving_intervals(events: DataFrame) -> DataFrame:
    """Return continuous driving intervals (`start_ts`, `end_ts`) per driver and truck."""
    hops = with_hops(filter_valid_speed_events(events), "speed_kmh", "driver")
    driver_hops = hops.withColumn(
        "driver", F.when(_is_driving(), F.col("previous_driver"))
    )
    # Merge a driver's consecutive hops first so there are far fewer intervals to sort.
    slice_window = Window.partitionBy(*TRUCK_KEY, SLICE_COL).orderBy(*TRACK_ORDER)
    driver_changed = ~F.col("driver").eqNullSafe(F.lag("driver").over(slice_window))
    return (
        driver_hops.withColumn("changes_hands", driver_changed)
        .withColumn("stretch", F.count_if("changes_hands").over(slice_window))
        .where(F.col("driver").isNotNull())
        .groupBy(*TRUCK_KEY, SLICE_COL, "stretch", "driver")
        .agg(
            F.min("previous_event_ts").alias("start_ts"),
            F.max("event_ts").alias("end_ts"),
        )
        .where(F.col("end_ts") > F.col("start_ts"))
        .drop(SLICE_COL, "stretch")
    )


def driver_weekly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise a dataset's weekly activity per driver to track workload changes."""
    return driver_weeks(load(spark, data_dir, "silver_history"))


def driver_daily_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a dataset's daily hours per driver, exposing time logged on two trucks at once."""
    return driving_hours(load(spark, data_dir, "silver_history"))


def driving_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """List a dataset's driving spells to identify drivers who skip breaks."""
    return spells_between_breaks(load(spark, data_dir, "silver_history"))


def driver_safety_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise a dataset's speeding and harsh manoeuvres per driver to prioritise coaching."""
    return safety_records(load(spark, data_dir, "silver_history"))
