"""Incrementally refresh a table derived from each truck-day's events and the preceding position.

A batch affects the truck-days it has events for. It may also affect each truck's next active day,
whose first hop starts at the previous active day's last position. A state table stores the last
position of every truck-day to identify those days without scanning events from other dates.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.jobs.gold import SUMMARY_ORDER
from fleetlens.operators.joins import join_on, bloom_filter, unique_column_name
from fleetlens.operators.ordered import with_previous
from fleetlens.operators.tracks import TRUCK_KEY, TRUCK_DAY_KEY
from fleetlens.session import materialize
from fleetlens.sources.history import all_events
from fleetlens.sources.namespace import Namespace
from fleetlens.sources.tables import Load, Table, distinct_dates
from fleetlens.streaming.runner import consume_silver
from fleetlens.streaming.upsert import replace_rows

Transform = Callable[[DataFrame], DataFrame]


def refresh_track_days(
    namespace: Namespace,
    job: str,
    target_table: Table,
    transform: Transform,
    usable: Transform = lambda events: events,
) -> None:
    """Recompute the truck-days in `target_table` affected by new Silver events, then stop.

    `usable` selects the events that form tracks. `transform` receives them as complete truck-days,
    with `previous_lat` and `previous_lon`, and must return rows with `truck_id` and `event_date`.
    """
    state_table = namespace.table(f"{job}_day_ends")

    def process_batch(batch: DataFrame, load: Load) -> None:
        if state_table.was_replaced_by(load) or (
            target_table.exists() and batch.isEmpty()
        ):
            return
        affected_days = materialize(_find_affected_days(usable(batch), state_table))
        dates = distinct_dates(affected_days, "event_date")
        events = usable(all_events(namespace, dates))
        affected_keys = affected_days.select(*TRUCK_DAY_KEY)
        transformed = transform(_steps(events, affected_days))
        updates = join_on(
            materialize(transformed),
            affected_keys,
            TRUCK_DAY_KEY,
            "left_semi",
            null_safe=True,
        )
        replace_rows(target_table, affected_keys, updates, "event_date", dates, load)
        replace_rows(
            state_table,
            affected_keys,
            affected_days.drop("start"),
            "event_date",
            dates,
            load,
        )

    consume_silver(namespace, job, process_batch)


def _find_affected_days(events: DataFrame, state_table: Table) -> DataFrame:
    """Return truck-days to recompute, with their last event (`end`) and the prior day's (`start`)."""
    batch_day_ends = events.groupBy(*TRUCK_DAY_KEY).agg(
        F.max(F.struct(*SUMMARY_ORDER)).alias("end")
    )
    state = state_table.read_or_empty(batch_day_ends.schema)
    matched_state = join_on(
        state, batch_day_ends.select(*TRUCK_KEY), TRUCK_KEY, "left_semi", null_safe=True
    )
    day_ends = (
        matched_state.unionByName(
            batch_day_ends.withColumn("touched", F.lit(True)), allowMissingColumns=True
        )
        .groupBy(*TRUCK_DAY_KEY)
        .agg(F.max("end").alias("end"), F.max("touched").alias("touched"))
    )
    # Window partitions stay small: one row per truck and date, regardless of event volume.
    truck_window = Window.partitionBy(*TRUCK_KEY).orderBy("event_date")
    lag_columns = {
        "start": F.lag("end").over(truck_window),
        "follows": F.lag("touched").over(truck_window),
    }
    return (
        day_ends.withColumns(lag_columns)
        .where("touched OR follows")
        .drop("touched", "follows")
    )


def _steps(events: DataFrame, affected_days: DataFrame) -> DataFrame:
    """Return affected truck-days' events, plus Bloom filter false positives, with previous positions.

    Prepending a start-position row to each day avoids a join, so events are shuffled only once.
    """
    hash_column = unique_column_name(events, "_day")
    is_event_column = unique_column_name(events, "_is_event")
    hashed_dfs = (
        df.withColumn(hash_column, F.xxhash64(*TRUCK_DAY_KEY))
        for df in (events, affected_days)
    )
    candidates = (
        bloom_filter(*hashed_dfs, hash_column)
        .drop(hash_column)
        .withColumn(is_event_column, F.lit(True))
    )
    start_positions = affected_days.select(
        *TRUCK_DAY_KEY, "start.lat", "start.lon", F.lit(False).alias(is_event_column)
    )
    combined = candidates.unionByName(start_positions, allowMissingColumns=True)
    lagged = with_previous(
        combined, TRUCK_DAY_KEY, [is_event_column, *SUMMARY_ORDER], ["lat", "lon"]
    )
    return lagged.where(is_event_column).drop(is_event_column)
