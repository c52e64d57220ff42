"""Fleet utilization reports for capacity planning."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlens.functions.times import active_hours, utc_date
from fleetlens.operators.intervals import peak_overlap
from fleetlens.operators.tracks import TRUCK_KEY, TRUCK_DAY_KEY, filter_track_events
from fleetlens.sources.datasets import load_all

TRAILING_DAYS = 7


def daily_utilization(events: DataFrame, register: DataFrame) -> DataFrame:
    """Compute daily and trailing 7-day utilization per registered truck, including idle days.

    The calendar contains every date with at least one event from any truck.
    """
    calendar = events.agg(F.collect_set(utc_date("event_ts"))).scalar()
    daily_usage = (
        filter_track_events(events)
        .groupBy(*TRUCK_DAY_KEY)
        .agg(
            F.count("*").alias("events"), active_hours("event_ts").alias("active_hours")
        )
    )
    trucks = (
        register.select(*TRUCK_KEY)
        .repartition(*TRUCK_KEY)
        .withColumn("calendar", calendar)
    )
    date_spine = trucks.select(*TRUCK_KEY, F.explode("calendar").alias("event_date"))
    truck_window = Window.partitionBy(*TRUCK_KEY).orderBy(F.unix_date("event_date"))
    rolling_window = truck_window.rangeBetween(1 - TRAILING_DAYS, 0)
    rolling_stats = {
        "active_days_7d": F.count_if(F.col("events") > 0)
        .over(rolling_window)
        .cast("int"),
        "active_hours_7d": F.sum("active_hours").over(rolling_window),
    }
    return (
        date_spine.join(daily_usage, TRUCK_DAY_KEY, "left")
        .fillna(0)
        .withColumns(rolling_stats)
    )


def peak_concurrency(events: DataFrame, register: DataFrame) -> DataFrame:
    """Compute the peak number of concurrently active trucks per region and day.

    A truck is active from its first to its last event of the day, inclusive.
    """
    shifts = (
        filter_track_events(events)
        .groupBy(*TRUCK_DAY_KEY)
        .agg(F.min("event_ts").alias("start_ts"), F.max("event_ts").alias("end_ts"))
        .join(register.select("truck_id", "region"), TRUCK_KEY, "left")
    )
    peaks = peak_overlap(shifts, ["region", "event_date"])
    return peaks.withColumnsRenamed({"intervals": "trucks", "peak": "peak_trucks"})


def rolling_utilization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a dataset's rolling utilization to identify underused trucks."""
    return daily_utilization(
        *load_all(spark, data_dir, "silver_history", "truck_details")
    )


def peak_active_trucks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a dataset's peak truck demand per region and day."""
    return peak_concurrency(
        *load_all(spark, data_dir, "silver_history", "truck_details")
    )
