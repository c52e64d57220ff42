"""Size estimates for slicing hot keys, repartitioning and choosing broadcast joins."""

import math

from pyspark.sql import DataFrame, SparkSession

SLICE_ROWS_SETTING = "spark.fleetlens.sliceRows"

MIN_SLICE_ROWS = 500
MAX_PREFERRED_SLICE_ROWS = 200_000
SLICES_PER_CORE = 16
MAX_SLICES = 2**18

# Approximate size of one event in Parquet.
_BYTES_PER_ROW = 40
# Typical size of a Parquet row group, which is read by a single task.
_SPLIT_BYTES = 128 * 2**20
# The planner reports at least this size for an input without statistics.
_UNKNOWN_BYTES = 2**60


def rough_row_count(df: DataFrame) -> int:
    """Estimate the row count from the input size, falling back to `count()` if that is unknown.

    This avoids a scan when the count is only used to size tasks and does not affect the result.
    """
    size_bytes = _input_bytes(df)
    return size_bytes // _BYTES_PER_ROW if size_bytes < _UNKNOWN_BYTES else df.count()


def rows_per_slice(
    spark: SparkSession, total_rows: int, max_slice_rows: int = MAX_PREFERRED_SLICE_ROWS
) -> int:
    """Return the target number of rows per slice of a hot key.

    Slices are small enough to spread a hot key over all cores, unless overridden by
    `spark.fleetlens.sliceRows`, and always large enough for all rows to fit in MAX_SLICES slices.
    """
    balanced_rows = total_rows / (
        SLICES_PER_CORE * spark.sparkContext.defaultParallelism
    )
    default_rows = max(MIN_SLICE_ROWS, min(balanced_rows, max_slice_rows))
    target_rows = float(spark.conf.get(SLICE_ROWS_SETTING, None) or default_rows)
    return math.ceil(max(target_rows, total_rows / MAX_SLICES))


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the planner's size estimate is within the session's broadcast threshold."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return _planned_bytes(df._jdf.queryExecution().optimizedPlan()) <= threshold


def repartition_if_few_splits(df: DataFrame, key: str) -> DataFrame:
    """Repartition by `key` to parallelize expensive processing when the input has few splits.

    An input that is already large enough to use all cores is not shuffled.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(num_cores, key)
        if _input_bytes(df) < num_cores * _SPLIT_BYTES
        else df
    )


def _input_bytes(df: DataFrame) -> int:
    leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    return sum(_source_bytes(leaves.apply(index)) for index in range(leaves.size()))


def _source_bytes(source) -> int:
    """Return a source's size. Partitioned tables have no catalog size, so use the file listing."""
    size_bytes = _planned_bytes(source)
    if size_bytes >= _UNKNOWN_BYTES and source.nodeName() == "LogicalRelation":
        relation = source.relation()
        if relation.getClass().getSimpleName() == "HadoopFsRelation":
            empty_filters = source.children()
            return relation.location().filterPartitions(empty_filters).sizeInBytes()
    return size_bytes


def _planned_bytes(plan) -> int:
    return int(str(plan.stats().sizeInBytes()))
