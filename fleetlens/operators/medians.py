"""Exact medians for arbitrarily large groups."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.operators.ordered import with_running_aggregates
from fleetlens.session import materialize


def median_by_key(
    df: DataFrame, keys: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Return the exact median of each key's non-null values.

    Spark's built-in `median` holds all of a group's distinct values in the memory of one task. This
    instead averages the one or two values with at most half the rows on either side of them.
    """
    counts = materialize(
        df.dropna(subset=[value_col]).groupBy(*keys, value_col).count()
    )
    count_sum = (F.sum, "count")
    running = with_running_aggregates(
        counts,
        keys,
        [value_col],
        before={"below": count_sum},
        after={"above": count_sum},
    )
    middle_values = running.where(
        F.abs(F.col("below") - F.col("above")) <= F.col("count")
    )
    return middle_values.groupBy(*keys).agg(F.avg(value_col).alias(output_col))
