"""Score each truck-day for anomalies against the truck's own baseline, to detect misuse.

Four daily metrics are converted to leave-one-out z-scores. Each day is excluded from its own
baseline, so that an outlier cannot mask itself by inflating the standard deviation.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlens.functions.geo import cell_key_from_coords
from fleetlens.functions.readings import is_moving
from fleetlens.functions.times import utc_hour
from fleetlens.operators.tracks import (
    TRUCK_KEY,
    TRUCK_DAY_KEY,
    is_possible_hop,
    track_events,
    with_hops,
)
from fleetlens.session import materialize
from fleetlens.sources.datasets import load

AREA_CELLS_PER_DEGREE = 16
MIN_BASELINE_DAYS = 3
ANOMALY_SCORE_THRESHOLD = 4.0


def scored_truck_days(events: DataFrame) -> DataFrame:
    """Return each truck-day's metrics and z-scores, with the highest `score` and its `reason`.

    Route, hours and distance scores are one-sided (only high values are anomalous); speed is
    two-sided. Trucks with too few baseline days get null scores.
    """
    scores = {
        "route": _leave_one_out_z_score("new_area_share", least_spread=0.1),
        "hours": _leave_one_out_z_score("odd_hour_share", least_spread=0.1),
        "speed": F.abs(_leave_one_out_z_score("moving_speed_kmh", least_spread=3.0)),
        "distance": _leave_one_out_z_score("log_distance", least_spread=0.25),
    }
    scored = (
        _compute_daily_metrics(events)
        .withColumn("log_distance", F.log1p("distance_km"))
        .withColumns({f"{reason}_score": score for reason, score in scores.items()})
    )
    highest = F.greatest(
        *(
            F.struct(
                F.col(f"{reason}_score").alias("score"), F.lit(reason).alias("reason")
            )
            for reason in scores
        )
    )
    return scored.drop("log_distance").withColumns(
        {
            "score": highest["score"],
            "reason": F.when(highest["score"].isNotNull(), highest["reason"]),
            "is_unusual": F.coalesce(
                highest["score"] >= ANOMALY_SCORE_THRESHOLD, F.lit(False)
            ),
        }
    )


def _compute_daily_metrics(events: DataFrame) -> DataFrame:
    """Compute distance, speed and the share of events in areas and hours unique to each day."""
    speed = F.when(is_moving(), F.col("speed_kmh"))
    visits = materialize(
        with_hops(track_events(events), keys=TRUCK_DAY_KEY)
        .groupBy(
            *TRUCK_DAY_KEY,
            cell_key_from_coords("lat", "lon", AREA_CELLS_PER_DEGREE).alias("area"),
            utc_hour("event_ts").alias("hour"),
        )
        .agg(
            F.count("*").alias("events"),
            F.sum(F.when(is_possible_hop(), F.col("hop_km")).otherwise(0.0)).alias(
                "km"
            ),
            F.sum(speed).alias("speed_sum"),
            F.count(speed).alias("speeds"),
        )
    )
    daily_metrics = visits.groupBy(*TRUCK_DAY_KEY).agg(
        F.sum("events").alias("events"),
        F.sum("km").alias("distance_km"),
        F.try_divide(F.sum("speed_sum"), F.sum("speeds")).alias("moving_speed_kmh"),
    )
    with_areas = daily_metrics.join(
        _share_unique_to_day(visits, "area", "new_area_share"), TRUCK_DAY_KEY
    )
    return with_areas.join(
        _share_unique_to_day(visits, "hour", "odd_hour_share"), TRUCK_DAY_KEY
    )


def _share_unique_to_day(
    visits: DataFrame, dimension_col: str, output_col: str
) -> DataFrame:
    per_day = visits.groupBy(*TRUCK_DAY_KEY, dimension_col).agg(
        F.sum("events").alias("events")
    )
    counts = per_day.withColumn(
        "days", F.count("*").over(Window.partitionBy(*TRUCK_KEY, dimension_col))
    )
    unique_to_day = F.sum(F.when(F.col("days") == 1, F.col("events")).otherwise(0))
    return counts.groupBy(*TRUCK_DAY_KEY).agg(
        (unique_to_day / F.sum("events")).alias(output_col)
    )


def _leave_one_out_z_score(metric_col: str, least_spread: float) -> Column:
    """Return a day's z-score relative to the same truck's other days."""
    value = F.col(metric_col)
    window = Window.partitionBy(*TRUCK_KEY)
    baseline_days = F.count(value).over(window) - 1
    mean = F.try_divide(F.sum(value).over(window) - value, baseline_days)
    variance = (
        F.try_divide(F.sum(value**2).over(window) - value**2, baseline_days) - mean**2
    )
    return F.when(
        baseline_days >= MIN_BASELINE_DAYS,
        (value - mean) / F.sqrt(variance + least_spread**2),
    )


def unusual_truck_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every truck-day in a dataset, to prioritise anomalies for review."""
    return scored_truck_days(load(spark, data_dir, "silver_history"))
