"""Sweep-line operations on per-key time intervals, given as rows with `start_ts` and `end_ts`."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.operators.ordered import with_running_aggregates
from fleetlens.session import materialize


def peak_overlap(
    intervals: DataFrame, keys: Sequence[str], owner_col: str | None = None
) -> DataFrame:
    """Return each key's number of `intervals`, `peak` concurrency and earliest `peak_ts`.

    Intervals are closed, so one that ends when another starts overlaps with it. Intervals with the
    same `owner_col` value may overlap only at an endpoint, in which case they count as one.
    """
    flagged = intervals.withColumn("lasts", F.col("start_ts") < F.col("end_ts"))
    group_cols = [*keys, owner_col] if owner_col else list(keys)
    endpoints = flagged.unpivot(
        [*group_cols, "lasts"], ["start_ts", "end_ts"], "edge", "instant"
    )
    is_start = F.col("edge") == "start_ts"
    has_duration = F.col("lasts")
    if owner_col:
        endpoints = endpoints.groupBy(*group_cols, "instant").agg(
            F.every(is_start | ~has_duration).alias("starts"),
            F.every(~is_start | ~has_duration).alias("ends"),
        )
    else:
        endpoints = endpoints.withColumns({"starts": is_start, "ends": ~is_start})
    count_exprs = (F.count_if(name).alias(name) for name in ("starts", "ends"))
    endpoint_counts = materialize(endpoints.groupBy(*keys, "instant").agg(*count_exprs))
    net_change = F.col("starts") - F.col("ends")
    running = with_running_aggregates(
        endpoint_counts, keys, ["instant"], before={"still_open": (F.sum, net_change)}
    )
    concurrency = F.col("still_open") + F.col("starts")
    return running.groupBy(*keys).agg(
        F.sum("starts").alias("intervals"),
        F.max(concurrency).alias("peak"),
        F.min_by("instant", F.struct(-concurrency, "instant")).alias("peak_ts"),
    )


def with_coverage(
    intervals: DataFrame, keys: Sequence[str], tiebreaker_col: str
) -> DataFrame:
    """Add `covered_until`, the latest end of the key's earlier intervals, and `new_micros`.

    `new_micros` is the duration not covered by any earlier interval, so its sum over a key is
    the length of the union of the key's intervals.
    """
    coverage = with_running_aggregates(
        materialize(intervals),
        keys,
        ["start_ts", tiebreaker_col],
        before={"covered_until": (F.max, "end_ts")},
    )
    uncovered_micros = F.unix_micros("end_ts") - F.unix_micros(
        F.greatest("start_ts", "covered_until")
    )
    return coverage.withColumn("new_micros", F.greatest(uncovered_micros, F.lit(0)))
