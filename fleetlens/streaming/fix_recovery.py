"""Match each rejected GPS fix to the truck's next valid fix to distinguish glitches from outages."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.functions.readings import has_valid_position
from fleetlens.functions.times import seconds_between, time_bucket
from fleetlens.jobs.silver import with_parsed_time
from fleetlens.operators.joins import lookup_join
from fleetlens.operators.ordered import with_running_aggregates
from fleetlens.operators.tracks import TRUCK_KEY, filter_track_events
from fleetlens.session import materialize
from fleetlens.sources import datasets
from fleetlens.sources.namespace import Namespace
from fleetlens.sources.replay import replay_bronze
from fleetlens.sources.tables import Load, distinct_dates, date_partition_filter
from fleetlens.streaming.runner import consume_bronze
from fleetlens.streaming.upsert import upsert_rows

JOB = "fix_recoveries"
FIX_TIMES_TABLE = "fix_times"
RECOVERY_SECONDS = 300


def match_recoveries(fixes: DataFrame) -> DataFrame:
    """Return rejected fixes with their recovery, if any, from (truck_id, event_ts, is_rejected)."""
    valid_ts = F.when(~F.col("is_rejected"), F.col("event_ts"))
    # A valid fix sorts before a rejected one with the same timestamp, so it is not a recovery.
    matched = with_running_aggregates(
        fixes,
        TRUCK_KEY,
        ["event_ts", "is_rejected"],
        after={"next_good_ts": (F.min, valid_ts)},
    )
    gap_seconds = seconds_between("event_ts", "next_good_ts")
    is_recovered = gap_seconds <= RECOVERY_SECONDS
    return matched.where("is_rejected").withColumns(
        {
            "rejected_ts": F.col("event_ts"),
            "recovered_ts": F.when(is_recovered, F.col("next_good_ts")),
            "recovery_seconds": F.when(is_recovered, gap_seconds),
        }
    )


def track_fix_recoveries(namespace: Namespace) -> None:
    """Update the `fix_recoveries` table.

    Either fix in a pair can arrive arbitrarily late, so a stream-stream join would need unbounded
    state. Fix timestamps are stored in a table instead, and each batch reads only nearby dates.
    """
    target = namespace.table(JOB)
    fix_times = namespace.table(FIX_TIMES_TABLE)

    def process_batch(batch_df: DataFrame, load: Load) -> None:
        fixes = filter_track_events(with_parsed_time(batch_df)).select(
            "truck_id",
            "event_ts",
            (~has_valid_position()).alias("is_rejected"),
            "event_date",
        )
        new_fixes = materialize(fixes.distinct())
        fix_times.append(new_fixes, "event_date", load)
        candidates = materialize(
            _select_fixes_to_rematch(
                fix_times.read().select(*new_fixes.columns), new_fixes
            )
        )
        rematched = match_recoveries(candidates).where("may_change")
        keys = ["truck_id", "rejected_ts"]
        updates = rematched.select(
            *keys, "recovered_ts", "recovery_seconds", "event_date"
        )
        upsert_rows(target, updates, keys, "event_date", load)

    consume_bronze(namespace, JOB, process_batch)


def _select_fixes_to_rematch(fixes: DataFrame, new_fixes: DataFrame) -> DataFrame:
    """Return the fixes that `new_fixes` may affect (`may_change`) and their recovery candidates."""
    bucket = time_bucket("event_ts", RECOVERY_SECONDS)
    buckets = (
        new_fixes.select(
            "truck_id", "event_ts", F.explode(F.lit([-1, 0, 1])).alias("shift")
        )
        .groupBy("truck_id", (bucket + F.col("shift")).alias("period"))
        .agg((F.min("shift") <= 0).alias("may_change"))
    )
    ordinals = (day.toordinal() for day in distinct_dates(new_fixes, "event_date"))
    nearby_ordinals = (day + offset for day in ordinals for offset in (-1, 0, 1))
    # Check bounds because an unset device clock often reports the minimum or maximum date.
    dates = [
        date.fromordinal(day)
        for day in nearby_ordinals
        if 1 <= day <= date.max.toordinal()
    ]
    candidates = fixes.where(date_partition_filter("event_date", dates)).withColumn(
        "period", bucket
    )
    return lookup_join(candidates, buckets, ["truck_id", "period"], "inner").distinct()


def stream_fix_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay a dataset's raw events through the job and return the matches."""
    namespace = Namespace.temporary(spark)
    for _ in replay_bronze(namespace, datasets.load(spark, data_dir, "bronze_events")):
        track_fix_recoveries(namespace)
    return namespace.table(JOB).read().drop("event_date")
