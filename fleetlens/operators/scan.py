"""Stateful scans, such as recursive filters, where each row depends on the previous row's result.

Window functions cannot express these, so a Python function scans the sorted rows of each task.
Hot keys are still split into slices that run in parallel, as in the parareal method of Lions, Maday
and Turinici (2001). Each slice first runs with no initial state. Its end state is used to estimate
the next slice's start state, and slices are rerun until every start state matches the preceding end
state. The result equals a sequential scan; good estimates converge in two or three iterations.
"""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fleetlens.operators.joins import join_on
from fleetlens.operators.ordered import (
    IS_SLICE_END_COL,
    IS_SLICED_COL,
    SLICE_COL,
    assign_slices,
)
from fleetlens.session import release_materialized, materialize, materialize_iteration

IS_GROUP_START_COL = "_starts_group"
# Convergence tolerance per state field; smaller differences are floating-point noise.
_STATE_TOLERANCE = 1e-12

# Takes the previous state (None on a key's first row) and the row's inputs; returns the new state.
StepFn = Callable[..., tuple]
# Takes a mask of the first row of each group in a batch, the start state of each group, and the
# input columns; returns one column per state field.
BatchScanFn = Callable[..., Sequence]
# Takes a slice's previous start and end states and a new start state; estimates the new end state.
EndStateEstimator = Callable[[tuple | None, tuple, tuple], tuple]


def partition_and_sort_groups(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Sort each group within a single partition and flag its first row with IS_GROUP_START_COL."""
    is_first = F.row_number().over(Window.partitionBy(*keys).orderBy(*order)) == 1
    return rows.withColumn(IS_GROUP_START_COL, is_first).sortWithinPartitions(
        *keys, *order
    )


def row_by_row(step: StepFn) -> BatchScanFn:
    """Build a batch scan function from a per-row step that cannot be vectorized."""

    def scan_batch(
        is_first: np.ndarray, start_states: list, *columns: np.ndarray
    ) -> Sequence:
        states, start_iter = [], iter(start_states)
        for is_group_start, *values in zip(
            is_first.tolist(), *(column.tolist() for column in columns)
        ):
            states.append(
                step(next(start_iter) if is_group_start else states[-1], *values)
            )
        return list(zip(*states))

    return scan_batch


def stateful_scan(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    input_cols: Sequence[str],
    state_ddl: str,
    scan_fn: BatchScanFn,
    shortcut: EndStateEstimator = lambda start, end, new_start: end,
) -> DataFrame:
    """Add the state after each row, as the numeric columns declared in `state_ddl`.

    `order` must have no ties, and `input_cols` must be numeric and non-null. `shortcut` estimates a
    slice's end state; a poor estimate adds iterations but never changes the result. The default
    suits scans in which the effect of the start state decays.
    """
    state_schema = StructType.fromDDL(state_ddl)
    slice_keys = [*keys, SLICE_COL]

    def scan_slices(initialized: DataFrame) -> DataFrame:
        return _apply_batch_scan(
            partition_and_sort_groups(initialized, slice_keys, order),
            input_cols,
            scan_fn,
        )

    def join_start_states(
        start_states: DataFrame, sliced: DataFrame, how: str
    ) -> DataFrame:
        broadcast_states = F.broadcast(start_states.select(*slice_keys, "_start"))
        return join_on(sliced, broadcast_states, slice_keys, how, null_safe=True)

    def compute_end_states(initialized: DataFrame) -> DataFrame:
        end_state = F.struct(*state_schema.names).alias("_end")
        return (
            scan_slices(initialized)
            .where(IS_SLICE_END_COL)
            .select(*slice_keys, "_start", end_state)
        )

    sliced = assign_slices(rows, keys, order)
    required_cols = dict.fromkeys([*slice_keys, IS_SLICE_END_COL, *order, *input_cols])
    hot_key_rows = materialize(sliced.where(IS_SLICED_COL).select(*required_cols))
    slice_states = results = compute_end_states(
        hot_key_rows.withColumn("_start", F.lit(None).cast(state_schema))
    )
    while True:
        slice_states = materialize_iteration(
            slice_states, _with_revised_starts(results, keys, shortcut)
        )
        if (changed := slice_states.where("_changed")).isEmpty():
            break
        unchanged = slice_states.where(~F.col("_changed")).drop("_changed")
        results = unchanged.unionByName(
            compute_end_states(join_start_states(changed, hot_key_rows, "inner"))
        )
    release_materialized(hot_key_rows)

    final_starts = slice_states.withColumns(
        {SLICE_COL: F.col(SLICE_COL) + 1, "_start": F.col("_end")}
    )
    return scan_slices(join_start_states(final_starts, sliced, "left")).select(
        *rows.columns, *state_schema.names
    )


def _with_revised_starts(
    tried: DataFrame, keys: Sequence[str], shortcut: EndStateEstimator
) -> DataFrame:
    """Re-estimate each slice's `_start` state and flag updated slices as `_changed`.

    Grouping by key is safe here: there is one small row per slice, and the slice count is bounded.
    """
    state_fields = tried.schema["_end"].dataType.names

    def update_start_states(table: pa.Table) -> pa.Table:
        slices = table.sort_by(SLICE_COL).to_pylist()
        state = _struct_to_state(slices[0]["_end"])
        for row in slices[1:]:
            start, end = _struct_to_state(row["_start"]), _struct_to_state(row["_end"])
            if start and all(
                abs(old - new) <= _STATE_TOLERANCE for old, new in zip(start, state)
            ):
                state = end
            else:
                row.update(_start=dict(zip(state_fields, state)), _changed=True)
                state = shortcut(start, end, state)
        return pa.Table.from_pylist(slices, table.schema)

    unchanged = tried.withColumn("_changed", F.lit(False))
    return unchanged.groupBy(*keys).applyInArrow(update_start_states, unchanged.schema)


def _apply_batch_scan(
    rows: DataFrame, input_cols: Sequence[str], scan_fn: BatchScanFn
) -> DataFrame:
    """Scan each sorted group from its `_start` state and append the state fields as columns."""

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        state = None
        for batch in batches:
            start_states = list(
                map(
                    _struct_to_state,
                    batch["_start"].filter(batch[IS_GROUP_START_COL]).to_pylist(),
                )
            )
            is_first = batch[IS_GROUP_START_COL].to_numpy(False, writable=True)
            if not is_first[0]:
                is_first[0], start_states = True, [state, *start_states]
            states = scan_fn(
                is_first,
                start_states,
                *(batch[name].to_numpy(False) for name in input_cols),
            )
            state = tuple(column[-1] for column in states)
            for field, column in zip(batch["_start"].type, states):
                batch = batch.append_column(field, pa.array(column, field.type))
            yield batch

    return rows.mapInArrow(
        scan_partition, StructType([*rows.schema, *rows.schema["_start"].dataType])
    )


def _struct_to_state(struct: dict | None) -> tuple | None:
    return struct and tuple(struct.values())
