"""Near-duplicate route detection across trucks, using MinHash locality-sensitive hashing (LSH).

A route is the set of grid cells visited in a truck-day. Identical routes are deduplicated into one
shape, so they are compared once and always match each other. LSH banding generates candidate shape
pairs, which are verified by exact Jaccard similarity. Cells are stored as one bitmask per 8x8
block, so a route is never collected into a list.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.functions.geo import cell_key_from_coords, cell_index
from fleetlens.operators.joins import lookup_join, salted_join
from fleetlens.operators.tracks import TRUCK_DAY_KEY, filter_track_events
from fleetlens.session import materialize
from fleetlens.sources.datasets import load

CELLS_PER_DEGREE = 64
MIN_CELLS = 5
MIN_SIMILARITY = 0.75

# A pair at MIN_SIMILARITY becomes a candidate with probability 1 - (1 - 0.75^5)^18 = 0.992.
_BANDS = 18
_HASHES_PER_BAND = 5
# Join output is quadratic in the rows per key, so salt hot keys at a low threshold.
_PAIRED_ROWS_PER_TASK = 1_000


def similar_routes(events: DataFrame) -> DataFrame:
    """Return similar route pairs from different trucks, with their exact Jaccard similarity."""
    blocks = materialize(_route_blocks(events))
    routes = materialize(_with_shape_digests(blocks))
    unique_routes = routes.groupBy("shape", "cells").agg(
        F.min(F.struct(*TRUCK_DAY_KEY)).alias("route")
    )
    shapes = materialize(
        blocks.join(
            unique_routes.select("shape", "cells", "route.*"), TRUCK_DAY_KEY
        ).drop(*TRUCK_DAY_KEY)
    )
    self_pairs = unique_routes.select("shape", "shape", F.lit(1.0))
    return _expand_to_route_pairs(
        routes,
        materialize(
            _compute_jaccard_similarity(_find_candidate_pairs(shapes), shapes).union(
                self_pairs
            )
        ),
    )


def _route_blocks(events: DataFrame) -> DataFrame:
    y, x = (
        F.pmod(cell_index(axis, CELLS_PER_DEGREE), F.lit(8)) for axis in ("lat", "lon")
    )
    return (
        filter_track_events(events)
        .withColumn("bit", 8 * y + x)
        .groupBy(
            *TRUCK_DAY_KEY,
            cell_key_from_coords("lat", "lon", CELLS_PER_DEGREE / 8).alias("block"),
        )
        .agg(F.expr("bit_or(shiftleft(1L, bit))").alias("mask"))
    )


def _with_shape_digests(blocks: DataFrame) -> DataFrame:
    """Return each route's cell count and 128-bit `shape` digest, if it has at least `MIN_CELLS`."""
    hashes = (
        F.bit_xor(F.xxhash64(F.lit(seed), "block", "mask")).alias(seed) for seed in "ab"
    )
    routes = blocks.groupBy(*TRUCK_DAY_KEY).agg(
        F.struct(*hashes).alias("shape"), F.sum(F.bit_count("mask")).alias("cells")
    )
    return routes.where(F.col("cells") >= MIN_CELLS)


def _find_candidate_pairs(shapes: DataFrame) -> DataFrame:
    """Return shape pairs that share an LSH bucket and whose sizes allow `MIN_SIMILARITY`."""
    bits = shapes.withColumn("bit", F.explode(F.sequence(F.lit(0), F.lit(63))))
    minhashes = [
        f"min(xxhash64({seed}, block, bit))"
        for seed in range(_BANDS * _HASHES_PER_BAND)
    ]
    bands = (
        F.expr(f"xxhash64({', '.join(minhashes[band::_BANDS])})")
        for band in range(_BANDS)
    )
    buckets = materialize(
        bits.where(F.bit_get("mask", "bit") == 1)
        .groupBy("shape", "cells")
        .agg(F.array(*bands).alias("bands"))
        .select("shape", "cells", F.explode("bands").alias("band"))
    )
    other_buckets = buckets.toDF("other_shape", "other_cells", "band")
    size_filter = F.least("cells", "other_cells") >= MIN_SIMILARITY * F.greatest(
        "cells", "other_cells"
    )
    pairs = salted_join(
        buckets, other_buckets, ["band"], rows_per_salt=_PAIRED_ROWS_PER_TASK
    )
    return (
        pairs.where((F.col("shape") < F.col("other_shape")) & size_filter)
        .drop("band")
        .distinct()
    )


def _compute_jaccard_similarity(pairs: DataFrame, shapes: DataFrame) -> DataFrame:
    masks = shapes.select("shape", "block", "mask")
    overlap = F.sum(F.bit_count(F.col("mask").bitwiseAND(F.col("other_mask"))))
    pairs_with_masks = lookup_join(materialize(pairs), masks, ["shape"], "inner")
    other_masks = masks.toDF("other_shape", "block", "other_mask")
    return (
        lookup_join(pairs_with_masks, other_masks, ["other_shape", "block"], "inner")
        .groupBy("shape", "other_shape", "cells", "other_cells")
        .agg(
            (overlap / (F.col("cells") + F.col("other_cells") - overlap)).alias(
                "similarity"
            )
        )
        .where(F.col("similarity") >= MIN_SIMILARITY)
        .drop("cells", "other_cells")
    )


def _expand_to_route_pairs(routes: DataFrame, shape_pairs: DataFrame) -> DataFrame:
    """Expand shape pairs into route pairs, excluding pairs from the same truck."""
    routes_by_shape = routes.select("shape", F.struct(*TRUCK_DAY_KEY).alias("route"))
    left = lookup_join(routes_by_shape, shape_pairs, ["shape"], "inner")
    right = routes_by_shape.toDF("other_shape", "other_route")
    pairs = salted_join(
        left, right, ["other_shape"], rows_per_salt=_PAIRED_ROWS_PER_TASK
    ).where(
        "route.truck_id != other_route.truck_id AND (shape != other_shape OR route < other_route)"
    )
    route_a = F.least("route", "other_route")
    route_b = F.greatest("route", "other_route")
    return pairs.select(
        route_a["truck_id"].alias("truck_a"),
        route_a["event_date"].alias("date_a"),
        route_b["truck_id"].alias("truck_b"),
        route_b["event_date"].alias("date_b"),
        "similarity",
    )


def approx_similar_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find a dataset's near-duplicate routes as candidates for consolidation."""
    return similar_routes(load(spark, data_dir, "silver_history"))
