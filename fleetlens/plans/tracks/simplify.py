"""Simplify daily tracks with the Douglas-Peucker algorithm.

The algorithm repeatedly splits a track at the point farthest from its chord until all points are
within the tolerance. Each task runs it in NumPy, vectorized over all tracks in a batch. Tracks too
large for one task are first split the same way using Spark aggregations. Distances are measured in
a local tangent plane centred on the track's first position.
"""

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlens.functions.geo import wrap_longitude
from fleetlens.operators.joins import lookup_join
from fleetlens.operators.ordered import with_row_number
from fleetlens.operators.scan import IS_GROUP_START_COL, partition_and_sort_groups
from fleetlens.operators.tracks import TRACK_ORDER, TRUCK_DAY_KEY, track_events
from fleetlens.session import release_materialized, materialize, materialize_iteration
from fleetlens.sources.datasets import load

TOLERANCE_M = 50.0
METRES_PER_DEGREE = 111_195

POINTS_PER_TASK = 500_000
# On a zigzag track, each split may remove only one point from a piece. Pieces that are still too
# large after this many iterations are split at the farthest point in their middle half instead.
_FREE_PASSES = 32


def simplified_tracks(
    events: DataFrame,
    tolerance_m: float = TOLERANCE_M,
    points_per_task: int = POINTS_PER_TASK,
) -> DataFrame:
    """Return the events that preserve each truck-day's track shape within the tolerance."""

    def simplify_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _rebatch_by_group(batches):
            x, y, is_start = (
                table[name].to_numpy() for name in ("x", "y", IS_GROUP_START_COL)
            )
            yield from table.filter(
                _douglas_peucker_mask(x + 1j * y, is_start, tolerance_m)
            ).to_batches()

    def simplify_groups(points: DataFrame, keys: list[str]) -> DataFrame:
        sorted_points = partition_and_sort_groups(points, keys, TRACK_ORDER)
        return sorted_points.mapInArrow(simplify_batches, sorted_points.schema)

    output_columns = ["event_id", "truck_id", "event_ts", "lat", "lon"]
    tracks = track_events(events).select(*TRUCK_DAY_KEY, *TRACK_ORDER, "lat", "lon")
    point_counts = tracks.groupBy(*TRUCK_DAY_KEY).count()
    oversized_keys = materialize(
        point_counts.where(F.col("count") > points_per_task).drop("count")
    )

    origin = F.first(F.struct("lat", "lon")).over(
        Window.partitionBy(TRUCK_DAY_KEY).orderBy(TRACK_ORDER)
    )
    small_tracks = lookup_join(
        tracks, oversized_keys, TRUCK_DAY_KEY, "left_anti"
    ).withColumn("origin", origin)
    simplified_small = simplify_groups(
        _project_to_plane(small_tracks), TRUCK_DAY_KEY
    ).select(*output_columns)
    if oversized_keys.isEmpty():
        return simplified_small
    pieces = _split_tracks(
        lookup_join(tracks, oversized_keys, TRUCK_DAY_KEY, "left_semi"),
        tolerance_m,
        points_per_task,
    )
    # Deduplicate boundary points: each piece starts with the last point of the previous piece.
    simplified_pieces = simplify_groups(pieces, [*TRUCK_DAY_KEY, "piece"]).where(
        "number > piece OR number = 1"
    )
    return simplified_small.union(simplified_pieces.select(*output_columns))


def _project_to_plane(points: DataFrame) -> DataFrame:
    """Replace the track's `origin` with each point's `x` and `y` offsets from it, in metres."""
    east = wrap_longitude(F.col("lon") - F.col("origin.lon")) * F.cos(
        F.radians("origin.lat")
    )
    north = F.col("lat") - F.col("origin.lat")
    coordinates = {"x": METRES_PER_DEGREE * east, "y": METRES_PER_DEGREE * north}
    return points.withColumns(coordinates).drop("origin")


def _split_tracks(tracks: DataFrame, tolerance_m: float, max_points: int) -> DataFrame:
    """Split tracks at their farthest points until each `piece` fits in a task or is straight.

    `number` is a point's row number within its track, and `piece` is the `number` of the piece's
    first point. Pieces that are straight within the tolerance are reduced to their endpoints.
    """
    origin = F.min_by(F.struct("lat", "lon"), F.struct(*TRACK_ORDER)).alias("origin")
    origins = materialize(tracks.groupBy(*TRUCK_DAY_KEY).agg(origin))
    numbered = with_row_number(tracks, TRUCK_DAY_KEY, TRACK_ORDER, "number")
    materialized = materialize(
        _project_to_plane(lookup_join(numbered, origins, TRUCK_DAY_KEY))
    )
    point = F.struct("number", "x", "y")
    endpoints = materialized.groupBy(*TRUCK_DAY_KEY).agg(
        F.min(point).alias("first"), F.max(point).alias("last")
    )
    pending = lookup_join(materialized, materialize(endpoints), TRUCK_DAY_KEY)
    finished = []

    number = F.col("number")
    first = F.col("first.number")
    last = F.col("last.number")
    is_straight = F.col("worst") <= tolerance_m
    left_segment = F.struct("first", F.col("split").alias("last"))
    right_segment = F.struct(F.col("split").alias("first"), "last")
    segments = F.array(
        F.when(is_straight & number.isin(first, last), F.struct("first", "last")),
        F.when(~is_straight & (number <= F.col("split.number")), left_segment),
        F.when(~is_straight & (number >= F.col("split.number")), right_segment),
    )
    while not pending.isEmpty():
        in_middle_half = 4 * F.least(number - first, last - number) >= last - first
        split_priority = F.struct(
            in_middle_half | F.lit(len(finished) < _FREE_PASSES),
            _distance_to_segment(),
            -number,
        )
        splits = pending.groupBy(*TRUCK_DAY_KEY, "first")
        splits = splits.agg(
            F.max(_distance_to_segment()).alias("worst"),
            F.max_by(point, split_priority).alias("split"),
        )
        segmented = lookup_join(pending, materialize(splits), [*TRUCK_DAY_KEY, "first"])
        columns = [*tracks.columns, "number", "x", "y"]
        segmented = segmented.select(
            *columns, "worst", F.inline(F.array_compact(segments))
        )
        materialized = materialize_iteration(materialized, segmented)
        is_finished = is_straight | (last - first < max_points)
        finished.append(
            materialize(
                materialized.where(is_finished).select(*columns, first.alias("piece"))
            )
        )
        pending = materialized.where(~is_finished).drop("worst")
    release_materialized(materialized)
    return reduce(DataFrame.union, finished)


def _distance_to_segment() -> Column:
    """Return a point's distance to the segment between its piece's `first` and `last` points."""
    chord_x, chord_y = (F.col(f"last.{axis}") - F.col(f"first.{axis}") for axis in "xy")
    x, y = (F.col(axis) - F.col(f"first.{axis}") for axis in "xy")
    projection = F.try_divide(
        x * chord_x + y * chord_y, chord_x * chord_x + chord_y * chord_y
    )
    projection = F.least(F.greatest(projection, F.lit(0)), F.lit(1))
    return F.hypot(x - projection * chord_x, y - projection * chord_y)


def _rebatch_by_group(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rebatch a task's sorted record batches into tables that contain only complete groups."""
    buffer = []
    for batch in batches:
        group_starts = np.flatnonzero(batch[IS_GROUP_START_COL].to_numpy(False))
        if len(group_starts) and (buffer or group_starts[-1]):
            yield pa.Table.from_batches([*buffer, batch.slice(0, group_starts[-1])])
            buffer, batch = [], batch.slice(group_starts[-1])
        buffer.append(batch)
    if buffer:
        yield pa.Table.from_batches(buffer)


def _douglas_peucker_mask(
    points: np.ndarray, is_start: np.ndarray, tolerance_m: float
) -> np.ndarray:
    """Return a mask of the points (x + iy) to keep; `is_start` marks each track's first point."""
    keep_mask = is_start | np.roll(is_start, -1)
    keep_mask[[0, -1]] = True
    pending_idx = np.flatnonzero(~keep_mask)
    while len(pending_idx):
        endpoint_idx = np.flatnonzero(keep_mask)
        segment_ids = np.searchsorted(endpoint_idx, pending_idx)
        origin = points[endpoint_idx[segment_ids - 1]]
        chord = points[endpoint_idx[segment_ids]] - origin
        offset = points[pending_idx] - origin
        projection = np.divide(
            offset, chord, out=np.zeros_like(chord), where=chord != 0
        ).real
        distance = np.abs(offset - np.clip(projection, 0, 1) * chord)

        _, group_starts, group_ids = np.unique(
            segment_ids, return_index=True, return_inverse=True
        )
        max_distance = np.maximum.reduceat(distance, group_starts)[group_ids]
        farthest_idx = np.flatnonzero(
            (distance == max_distance) & (max_distance > tolerance_m)
        )
        keep_mask[
            pending_idx[
                farthest_idx[np.unique(group_ids[farthest_idx], return_index=True)[1]]
            ]
        ] = True
        pending_idx = pending_idx[
            (max_distance > tolerance_m) & ~keep_mask[pending_idx]
        ]
    return keep_mask


def track_simplify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simplify a dataset's daily tracks for storage and display, with a 50-metre tolerance."""
    return simplified_tracks(load(spark, data_dir, "silver_history"))
