"""Forecast the number of active trucks per depot.

Per-depot history is short and noisy, while fleet-wide weekly seasonality is well measured. The
forecast is therefore the fleet's baseline activity for the weekday times the depot's share of it.
The weekday share is shrunk towards the depot's overall share.

All history is used, with weights that decay with age. Each day is also weighted by its fleet-wide
activity, so outlier dates from trackers with incorrect clocks have negligible effect.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.functions.times import utc_date
from fleetlens.operators.tracks import TRUCK_KEY, TRUCK_DAY_KEY, filter_track_events
from fleetlens.session import materialize
from fleetlens.sources.datasets import load_all
from fleetlens.sources.tables import date_partition_filter

FORECAST_DAYS = 3

# Weight of the prior (the depot's overall share), in equivalent observations of a weekday.
_PRIOR_WEIGHT_WEEKS = 5
# Age at which a day's weight decays to about a quarter of yesterday's.
_DECAY_DAYS = 60


def depot_forecasts(
    events: DataFrame, register: DataFrame, first_date: date | None = None
) -> DataFrame:
    """Forecast each depot's active trucks from `first_date` on, using earlier events only.

    By default this backtests the three days ending on the latest ingestion date, so the forecast
    can be compared with `actual_trucks`.
    """
    if first_date is None:
        last_ingest_date = events.agg(utc_date(F.max("_ingest_ts"))).first()[0]
        if last_ingest_date is None:
            return depot_forecasts(
                events, register.where(F.lit(False)), date.max - timedelta(7)
            )
        first_date = last_ingest_date - timedelta(days=FORECAST_DAYS - 1)

    truck_depots = register.select("truck_id", "home_depot").dropna()
    truck_days = (
        filter_track_events(events)
        .select(*TRUCK_DAY_KEY)
        .distinct()
        .join(truck_depots, TRUCK_KEY)
    )
    age_days = F.date_diff(F.lit(first_date), "event_date")
    weight = F.when(age_days > 0, (1 + age_days / _DECAY_DAYS) ** -2).otherwise(0.0)
    activity = materialize(truck_days.groupBy("home_depot", "event_date").count())
    activity = activity.withColumns(
        {"weight": weight, "weekday": F.weekday("event_date")}
    )
    fleet_stats = _fleet_weekday_stats(activity.where(age_days > 0), first_date)

    forecast_dates = (
        first_date + timedelta(days=offset) for offset in range(FORECAST_DAYS)
    )
    forecasts = (
        F.struct(
            F.lit(day).alias("forecast_date"),
            _weighted_activity(date_partition_filter("event_date", [day])).alias(
                "actual_trucks"
            ),
            F.least(_expected_activity(day, fleet_stats), "registered").alias(
                "forecast_trucks"
            ),
        )
        for day in forecast_dates
    )
    return (
        truck_depots.groupBy("home_depot")
        .agg(F.count("*").alias("registered"))
        .join(activity, "home_depot", "left")
        .groupBy("home_depot", "registered")
        .agg(F.array(*forecasts).alias("forecasts"))
        .select("home_depot", F.inline("forecasts"))
    )


def _fleet_weekday_stats(
    history: DataFrame, first_date: date
) -> dict[int, tuple[float, float]]:
    """Return the weighted sum and sum of squares of fleet activity per weekday `history` spans."""
    daily_totals = history.groupBy("event_date", "weekday", "weight").agg(
        F.sum("count").alias("trucks")
    )
    weighted = F.col("weight") * F.col("trucks")
    # Decimal sums are order-independent, which keeps reruns deterministic.
    sums = (
        F.sum(term.cast("decimal(38, 18)"))
        for term in (weighted, weighted * F.col("trucks"))
    )
    max_age_days = F.max(F.date_diff(F.lit(first_date), "event_date"))
    rows = daily_totals.groupBy("weekday").agg(*sums, max_age_days).collect()
    lookback_days = range(1, 1 + min(7, max((row[-1] for row in rows), default=0)))
    zero_stats = {
        (first_date.weekday() - offset) % 7: (0.0, 0.0) for offset in lookback_days
    }
    return zero_stats | {
        weekday: (float(total), float(sum_squares))
        for weekday, total, sum_squares, _ in rows
    }


def _expected_activity(
    day: date, fleet_stats: dict[int, tuple[float, float]]
) -> Column:
    """Build an aggregate expression for a depot's expected activity on a future day."""
    weekdays = [day.weekday()] if day.weekday() in fleet_stats else list(fleet_stats)
    if not (fleet_total := sum(fleet_stats[weekday][0] for weekday in weekdays)):
        return F.lit(0.0)
    baseline = sum(fleet_stats[weekday][1] for weekday in weekdays) / fleet_total
    weight = F.col("weight").cast("decimal(17, 15)")
    overall_share = _weighted_activity(F.lit(True), weight) / sum(
        sorted(total for total, _ in fleet_stats.values())
    )
    prior_weight = _PRIOR_WEIGHT_WEEKS * baseline
    depot_total = _weighted_activity(F.col("weekday").isin(weekdays), weight)
    return (
        baseline
        * (depot_total + prior_weight * overall_share)
        / (fleet_total + prior_weight)
    )


def _weighted_activity(day_filter: Column, weight: Column | int = 1) -> Column:
    return F.sum(
        F.when(day_filter, F.coalesce(F.col("count") * weight, F.lit(0))).otherwise(0)
    )


def depot_activity_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecast and actual active trucks per depot for the last three days of a dataset."""
    return depot_forecasts(
        *load_all(spark, data_dir, "silver_history", "truck_details")
    )
