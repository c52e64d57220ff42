"""Skew-resistant window functions that split each hot key across multiple tasks.

`Window.partitionBy("truck_id")` sorts a truck's entire history in a single task, and one faulty
tracker can send a third of all events. This module samples split points by hash and uses them to
range-partition each hot key into slices of roughly equal size, whether the skew comes from a high
event rate, a long history or a stuck clock. Windows run per slice, with the required values carried
over from other slices, so the results match those of a standard window.

Sort order is always ascending with nulls first, and null keys form their own group. The input is
scanned more than once but shuffled once; `materialize` it first if it is expensive to compute.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.operators.joins import join_on
from fleetlens.operators.sizing import (
    MAX_PREFERRED_SLICE_ROWS,
    MAX_SLICES,
    fits_broadcast,
    rough_row_count,
    rows_per_slice,
)
from fleetlens.session import materialize

SLICE_COL = "_slice"
IS_SLICE_END_COL = "_ends_slice"
IS_SLICED_COL = "_is_sliced"
IS_OVERLAP_COL = "_is_overlap"

# F.sum, F.min or F.max, and its input column. Partial results of these can be re-aggregated.
AggregateSpec = tuple[Callable[[Column | str], Column], Column | str]

# Keys with fewer sampled split points than this are small and are not split.
_MIN_SPLIT_POINTS = 3
# The actual row count can exceed the estimate by this factor before slices grow.
_SPLIT_POINT_HEADROOM = 2


def assign_slices(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    total_rows: int | None = None,
    max_slice_rows: int = MAX_PREFERRED_SLICE_ROWS,
) -> DataFrame:
    """Split each key's rows into consecutive slices, numbered from 0 in SLICE_COL.

    IS_SLICE_END_COL flags the last row of a slice that may be followed by another; IS_SLICED_COL
    flags all rows of keys that were split. Rows that tie in `order` share a slice. For rows much
    wider than events, pass `total_rows` and cap the average slice size with `max_slice_rows`.
    """
    row_count = rough_row_count(rows) if total_rows is None else total_rows
    slice_rows = rows_per_slice(rows.sparkSession, row_count, max_slice_rows)
    if row_count < _MIN_SPLIT_POINTS * slice_rows:
        unsliced_cols = {
            SLICE_COL: F.lit(0),
            IS_SLICE_END_COL: F.lit(False),
            IS_SLICED_COL: F.lit(False),
        }
        return rows.withColumns(unsliced_cols)

    # Sample one in `slice_rows` rows as a split point. The limit bounds the broadcast size; fewer
    # split points only make the slices larger.
    max_split_points = min(_SPLIT_POINT_HEADROOM * row_count // slice_rows, MAX_SLICES)
    with_position = rows.withColumn("_position", F.struct(*order))
    sample_hash = F.xxhash64(*keys, "_position")
    split_points = (
        with_position.select(*keys, "_position")
        .where(sample_hash <= 2**64 // slice_rows - 2**63 - 1)
        .distinct()
        .orderBy(sample_hash, *keys, "_position")
        .limit(max_split_points)
        .groupBy(*keys)
        .agg(F.sort_array(F.collect_list("_position")).alias("_cuts"))
        .where(F.size("_cuts") >= _MIN_SPLIT_POINTS)
    )
    joined = join_on(
        with_position, F.broadcast(split_points), keys, "left", null_safe=True
    )

    # Count the split points before each row by binary search. It is unrolled because a lambda would
    # disable whole-stage codegen here, and the split point array would be copied into every row.
    joined = joined.withColumn(SLICE_COL, F.lit(0))
    for bit in reversed(range(max_split_points.bit_length())):
        is_after_split = f"get(_cuts, {SLICE_COL} + {2**bit - 1}) < _position"
        joined = joined.withColumn(
            SLICE_COL, F.expr(f"{SLICE_COL} + IF({is_after_split}, {2**bit}, 0)")
        )
    slice_info = F.struct(
        SLICE_COL,
        F.expr(f"get(_cuts, {SLICE_COL}) <=> _position").alias(IS_SLICE_END_COL),
    )
    # The generator acts as an optimiser barrier. Without it, a later join or filter on the slice
    # would inline the search into a single expression that doubles in size with each step.
    return joined.select(
        *rows.columns,
        F.inline(F.array(slice_info)),
        F.col("_cuts").isNotNull().alias(IS_SLICED_COL),
    )


def _assign_overlapping_slices(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Assign slices and copy each one's last row into the next, flagged with IS_OVERLAP_COL."""
    overlap_flags = F.expr(
        f"explode(IF({IS_SLICE_END_COL}, array(false, true), array(false)))"
    )
    overlapping = assign_slices(rows, keys, order).withColumn(
        IS_OVERLAP_COL, overlap_flags
    )
    return overlapping.withColumns(
        {
            SLICE_COL: F.col(SLICE_COL) + F.col(IS_OVERLAP_COL).cast("int"),
            IS_SLICE_END_COL: F.col(IS_SLICE_END_COL) & ~F.col(IS_OVERLAP_COL),
        }
    )


def with_previous(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Add `previous_<column>` from the key's preceding row, keeping the `assign_slices` columns."""
    window = Window.partitionBy(*keys, SLICE_COL).orderBy(*order)
    lag_cols = {f"previous_{name}": F.lag(name).over(window) for name in columns}
    lagged = _assign_overlapping_slices(rows, keys, order).withColumns(lag_cols)
    return lagged.where(~F.col(IS_OVERLAP_COL)).drop(IS_OVERLAP_COL)


def with_running_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    before: Mapping[str, AggregateSpec] | None = None,
    after: Mapping[str, AggregateSpec] | None = None,
    has_free_text: bool = False,
) -> DataFrame:
    """Add running aggregates over the key's rows strictly before or strictly after each row.

    A sum over no rows is 0; a minimum or maximum over no rows is null. Per-slice aggregates are
    broadcast. If `has_free_text` is set, they are broadcast only if they pass a size check.
    """
    agg_specs = {**(before or {}), **(after or {})}

    def running_agg(
        name: str,
        value: Column | str,
        partition_by: Sequence[str],
        order_by: Sequence[str],
    ) -> Column:
        direction = F.asc if name in (before or {}) else F.desc
        window = Window.partitionBy(*partition_by).orderBy(*map(direction, order_by))
        agg_fn, _ = agg_specs[name]
        return agg_fn(value).over(window.rowsBetween(Window.unboundedPreceding, -1))

    sliced = assign_slices(rows, keys, order)
    # One row per slice of each split key, so the limit on split points also bounds its size.
    carryover = (
        sliced.where(IS_SLICED_COL)
        .groupBy(*keys, SLICE_COL)
        .agg(
            *(agg_fn(value).alias(name) for name, (agg_fn, value) in agg_specs.items())
        )
        .select(
            *keys,
            SLICE_COL,
            *(
                running_agg(name, name, keys, [SLICE_COL]).alias(f"_carried_{name}")
                for name in agg_specs
            ),
        )
    )
    running_cols = {
        name: _merge_aggregates(
            agg_fn,
            f"_carried_{name}",
            running_agg(name, value, [*keys, SLICE_COL], order),
        )
        for name, (agg_fn, value) in agg_specs.items()
    }
    if not has_free_text or fits_broadcast(carryover := materialize(carryover)):
        carryover = F.broadcast(carryover)
    joined = join_on(sliced, carryover, [*keys, SLICE_COL], "left", null_safe=True)
    return joined.withColumns(running_cols).select(*rows.columns, *agg_specs)


def with_row_number(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], output_col: str
) -> DataFrame:
    """Add a 1-based row number within each key."""
    counted = with_running_aggregates(
        rows, keys, order, before={output_col: (F.sum, F.lit(1))}
    )
    return counted.withColumn(output_col, F.col(output_col) + 1)


def _merge_aggregates(
    agg_fn: Callable, carryover_col: str, local_agg: Column
) -> Column:
    if agg_fn is F.sum:
        return F.coalesce(carryover_col, F.lit(0)) + F.coalesce(local_agg, F.lit(0))
    return {F.min: F.least, F.max: F.greatest}[agg_fn](carryover_col, local_agg)
