"""Infer the road network from the fleet's GPS fixes and map-match trips to measure their length.

A tracker reports roughly every kilometre, so the straight hop between two fixes underestimates road
distance. Across many trips, however, the fixes sample the roads densely. The algorithm:

1. Merge the fixes in each cell of about 100 metres into one node at their centroid.
2. Connect each node to its nearest neighbour in each of eight directions, unless the path via
   another neighbour costs less. Repeat with increasing search radii (rings) on progressively
   downsampled nodes, so that long edges span the gaps in sparsely sampled roads.
3. Match each hop to the path between its endpoints that minimises the sum of squared edge lengths.
   This cost favours many short edges over one long edge, so the path follows the fixes.
4. Take the edges on the matched paths as the road network.

A hop with no such path within the detour limit stays unmatched and uses its straight-line distance.
"""

import math
from collections import defaultdict
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.functions.geo import cell_key_from_coords, haversine_km, wrap_longitude
from fleetlens.functions.readings import is_moving, max_reachable_km
from fleetlens.operators.graphs import build_adjacency_list, dijkstra
from fleetlens.operators.joins import lookup_join
from fleetlens.operators.ordered import IS_SLICE_END_COL, SLICE_COL
from fleetlens.operators.proximity import cube_at, in_cubes_around
from fleetlens.operators.runs import summarise_runs
from fleetlens.operators.tracks import (
    MAX_GAP_SECONDS,
    TRACK_ORDER,
    TRUCK_KEY,
    is_possible_hop,
)
from fleetlens.plans.tracks.episodes import continues_run, speed_steps
from fleetlens.schemas import EVENT_COLUMNS
from fleetlens.session import materialize, session_settings
from fleetlens.sources.datasets import load

NODES_PER_DEGREE = 1024
MAX_DETOUR_FACTOR = 1.5
HOPS_PER_TASK = 2_000

# Snapping a hop's fixes to nodes can add up to this much distance.
_NODE_SLACK_KM = 0.3
# Paths within the detour limit stay within this multiple of the hop's length from its start.
_SEARCH_RADIUS_FACTOR = (1 + MAX_DETOUR_FACTOR) / 2
# The largest radius covers the paths of the longest hop possible within a trip.
_MAX_RING_RADIUS_KM = _SEARCH_RADIUS_FACTOR * (
    max_reachable_km(MAX_GAP_SECONDS) + _NODE_SLACK_KM
)
_RING_RADII_KM = [_MAX_RING_RADIUS_KM / 4**exponent for exponent in (3, 2, 1, 0)]
# Path searches run within cubic tiles. The node grid bounds the number of nodes per tile.
_MIN_TILE_WIDTH_KM = 24.0
_NODES_PER_TASK = 40_000
# A tile's edges are replicated to each shard, so a shard needs enough hops to justify the copy.
_MAX_NODES_PER_HOP = 2
# Performance only: avoid reshuffling rows partitioned by area for a join on area and cube.
_SPARK_CONF = {
    "spark.sql.requireAllClusterKeysForCoPartition": "false",
    "spark.sql.parquet.compression.codec": "zstd",
}

_HOP_KEY = ["from_node", "to_node"]
_TILE_KEY = ["ring", "_cube"]
_EDGE_COLUMNS = ["source", "target", "cost"]
_LEG_SCHEMA = "from_node bigint, to_node bigint, hops bigint, source bigint, target bigint, km double"


class RoadNetwork:
    """A road network inferred from Silver events, and the trips map-matched to it."""

    def __init__(self, events: DataFrame, hops_per_task: int = HOPS_PER_TASK):
        hop_cols = {
            "from_node": cell_key_from_coords(
                "previous_lat", "previous_lon", NODES_PER_DEGREE
            ),
            "to_node": cell_key_from_coords("lat", "lon", NODES_PER_DEGREE),
            "is_driven": continues_run(is_moving) & is_possible_hop(),
        }
        readings = events.select(*EVENT_COLUMNS)
        steps = speed_steps(readings).where(is_moving()).drop("previous_event_ts")
        with session_settings(events.sparkSession, _SPARK_CONF):
            self._steps = materialize(steps).withColumns(hop_cols)
            driven_hops = self._steps.where("is_driven")
            self._nodes = materialize(_nodes(driven_hops))
            self._legs = materialize(
                _match_hops_to_paths(driven_hops, self._nodes, hops_per_task)
            )

    def segments(self) -> DataFrame:
        """Return distinct road segments with their traversal counts across both directions."""
        endpoints = [
            F.least("source", "target").alias("a"),
            F.greatest("source", "target").alias("b"),
        ]
        segments = self._legs.groupBy(*endpoints).agg(
            F.max("km").alias("length_km"), F.sum("hops").alias("passes")
        )
        for end in ("a", "b"):
            segments = segments.join(
                self._nodes.toDF(end, f"lat_{end}", f"lon_{end}"), end
            )
        return segments.select(
            "lat_a", "lon_a", "lat_b", "lon_b", "length_km", "passes"
        )

    def trips(self) -> DataFrame:
        """Return each trip with its road distance and total straight-line hop distance."""
        path_lengths = materialize(
            self._legs.groupBy(*_HOP_KEY).agg(F.sum("km").alias("path_km"))
        )
        # Drop positions and speeds before the steps are shuffled by hop and then by truck.
        steps = self._steps.withColumn("in_trip", continues_run(is_moving)).select(
            *TRUCK_KEY,
            *TRACK_ORDER,
            SLICE_COL,
            IS_SLICE_END_COL,
            *_HOP_KEY,
            "hop_km",
            "is_driven",
            "in_trip",
        )
        in_trip = F.col("in_trip")
        path_km = F.when(F.col("is_driven"), F.col("path_km"))
        metric_aggs = {
            "matched_hops": (F.sum, path_km.isNotNull().cast("int")),
            "straight_km": (F.sum, F.when(in_trip, F.col("hop_km"))),
            "road_km": (F.sum, F.when(in_trip, F.coalesce(path_km, "hop_km"))),
        }
        base_aggs = {
            "first": (F.min, F.struct(*TRACK_ORDER)),
            "end_ts": (F.max, "event_ts"),
            "events": (F.sum, F.lit(1)),
        }
        enriched = lookup_join(steps, path_lengths, _HOP_KEY)
        runs = summarise_runs(
            enriched, TRUCK_KEY, TRACK_ORDER, in_trip, base_aggs | metric_aggs
        )
        return runs.where(F.col("events") >= 2).select(
            F.col("first.event_id").alias("first_event_id"),
            "truck_id",
            F.col("first.event_ts").alias("start_ts"),
            "end_ts",
            (F.col("events") - 1).alias("hops"),
            *metric_aggs,
        )


def _nodes(hops: DataFrame) -> DataFrame:
    starts = hops.select("from_node", "previous_lat", "previous_lon").toDF(
        "node", "lat", "lon"
    )
    fixes = starts.union(hops.select("to_node", "lat", "lon"))
    return fixes.groupBy("node").agg(
        F.avg("lat").alias("lat"), F.avg("lon").alias("lon")
    )


def _build_edges(nodes: DataFrame) -> DataFrame:
    """Build edges (source, target, km, source position) for all radii, partitioned by `area`.

    After the first radius, nodes are downsampled to one per cube as wide as the previous radius,
    which bounds the number of comparisons per node.
    """
    parallelism = nodes.sparkSession.sparkContext.defaultParallelism
    ring_edges = []
    tasks = max(parallelism, math.ceil(nodes.count() / _NODES_PER_TASK))
    for radius_km in _RING_RADII_KM:
        ring_edges.append(_build_edges_within_radius(nodes, radius_km, tasks))
        by_cube = nodes.groupBy(cube_at("lat", "lon", F.lit(radius_km)))
        nodes = by_cube.agg(
            *(F.min_by(name, "node").alias(name) for name in nodes.columns)
        )
        nodes = nodes.select("node", "lat", "lon")
    area = cube_at("lat", "lon", F.lit(4 * _MIN_TILE_WIDTH_KM))
    edges = reduce(DataFrame.union, ring_edges).drop("angle").withColumn("area", area)
    return edges.repartition(tasks, "area")


def _build_edges_within_radius(
    nodes: DataFrame, radius_km: float, tasks: int
) -> DataFrame:
    """Connect each node to its nearest neighbour in each direction within `radius_km`.

    Nodes are partitioned by area before being replicated to the small cubes around them. All of a
    node's neighbours are then co-located in its area, so selecting them needs no further shuffle.
    """
    cube_width = F.lit(2.01 * radius_km)
    area_width = F.lit(max(2.01 * radius_km, _MIN_TILE_WIDTH_KM))
    sources = nodes.withColumn("area", cube_at("lat", "lon", area_width)).repartition(
        tasks, "area"
    )
    sources = sources.withColumn("_cube", cube_at("lat", "lon", cube_width))
    targets = in_cubes_around(nodes, "lat", "lon", F.lit(radius_km), area_width)
    targets = targets.toDF("target", "target_lat", "target_lon", "area").repartition(
        tasks, "area"
    )
    targets = in_cubes_around(
        targets, "target_lat", "target_lon", F.lit(radius_km), cube_width
    )
    mid_lat_rad = F.radians((F.col("lat") + F.col("target_lat")) / 2)
    east_offset = wrap_longitude(F.col("target_lon") - F.col("lon")) * F.cos(
        mid_lat_rad
    )
    edge_metrics = {
        "km": haversine_km("lat", "lon", "target_lat", "target_lon"),
        "angle": F.atan2(F.col("target_lat") - F.col("lat"), east_offset),
    }
    direction = F.pmod(F.rint(F.col("angle") * 4 / math.pi), F.lit(8))
    return (
        sources.join(targets.hint("merge"), ["area", "_cube"])
        .withColumns(edge_metrics)
        .where((F.col("node") != F.col("target")) & (F.col("km") <= radius_km))
        .groupBy("area", F.col("node").alias("source"), "lat", "lon", direction)
        .agg(F.min(F.struct("km", "target", "angle")).alias("nearest"))
        .groupBy("area", "source", "lat", "lon")
        .agg(F.collect_list("nearest").alias("links"))
        .select(
            "source", "lat", "lon", F.inline(_prune_redundant_edges(F.col("links")))
        )
    )


def _prune_redundant_edges(edges: Column) -> Column:
    """Drop a node's edges whose target is cheaper to reach via another of its neighbours."""

    def is_needed(edge: Column) -> Column:
        return F.forall(
            edges, lambda via: via.km >= edge.km * F.cos(via.angle - edge.angle)
        )

    return F.filter(edges, is_needed)


def _match_hops_to_paths(
    hops: DataFrame, nodes: DataFrame, hops_per_task: int
) -> DataFrame:
    """Map-match each distinct hop between two nodes, returning one row per edge on its path."""
    sharded = _assign_tile_shards(hops, hops_per_task, nodes)
    shard_key = [*_TILE_KEY, "share"]
    tiles = materialize(sharded.select(*_TILE_KEY, "shares").distinct())
    candidate_edges = _collect_candidate_edges(_build_edges(nodes), tiles)
    hops_to_match = sharded.select(*shard_key, *_HOP_KEY, "hops", "straight_km")
    cogrouped = hops_to_match.groupBy(*shard_key).cogroup(
        candidate_edges.groupBy(*shard_key)
    )
    return cogrouped.applyInPandas(_match_shard, _LEG_SCHEMA)


def _collect_candidate_edges(edges: DataFrame, tiles: DataFrame) -> DataFrame:
    """Collect the edges in range of each tile shard, as source, target and cost arrays per area.

    Within an area, edges are deduplicated across search radii and directions.
    """
    edges = edges.withColumn("ring", F.explode(F.lit(_RING_RADII_KM[1:])))
    nearby_edges = in_cubes_around(edges, "lat", "lon", F.col("ring"), _tile_width())
    edge = F.struct(
        F.least("source", "target").alias("source"),
        F.greatest("source", "target").alias("target"),
        (F.col("km") ** 2).alias("cost"),
    )
    # Safe to broadcast: the size of the Earth bounds the number of tiles.
    return (
        nearby_edges.join(F.broadcast(tiles), _TILE_KEY)
        .groupBy("area", *_TILE_KEY, "shares")
        .agg(F.sort_array(F.collect_set(edge)).alias("links"))
        .withColumn("share", F.explode(F.sequence(F.lit(0), F.col("shares") - 1)))
        .select(
            *_TILE_KEY,
            "share",
            *(F.col("links")[name].alias(name) for name in _EDGE_COLUMNS),
        )
    )


def _assign_tile_shards(
    hops: DataFrame, hops_per_task: int, nodes: DataFrame | None = None
) -> DataFrame:
    """Assign each distinct hop a search radius (`ring`), a tile and a shard index (`share`).

    Skewed tiles are split into `shares` shards, or fewer shards if they contain many `nodes`. Hops
    from the same node go to the same shard so that they can reuse one search.
    """
    search_radius = _SEARCH_RADIUS_FACTOR * F.col("straight_km")
    ring = F.coalesce(
        *(F.when(search_radius <= km, km) for km in _RING_RADII_KM[1:-1]),
        F.lit(_RING_RADII_KM[-1]),
    )
    distinct_hops = materialize(
        hops.where("from_node != to_node")
        .groupBy(*_HOP_KEY)
        .agg(
            F.count("*").alias("hops"),
            (F.max("hop_km") + _NODE_SLACK_KM).alias("straight_km"),
            *(F.min(f"previous_{axis}").alias(axis) for axis in ("lat", "lon")),
        )
        .withColumn("ring", ring)
        .withColumn("_cube", cube_at("lat", "lon", _tile_width()))
    )
    tiles = (
        distinct_hops.groupBy(*_TILE_KEY).count().where(F.col("count") > hops_per_task)
    )
    shard_size = F.lit(hops_per_task)
    if nodes is not None:
        tile_nodes = nodes.withColumn("ring", F.explode(F.lit(_RING_RADII_KM[1:])))
        tile_nodes = tile_nodes.groupBy(
            "ring", cube_at("lat", "lon", _tile_width()).alias("_cube")
        )
        tiles = tiles.join(
            tile_nodes.agg(F.count("*").alias("nodes")), _TILE_KEY, "left"
        )
        shard_size = F.greatest(shard_size, F.col("nodes") / _MAX_NODES_PER_HOP)
    shard_counts = materialize(
        tiles.select(*_TILE_KEY, F.ceil(F.col("count") / shard_size).alias("shares"))
    )
    with_shard_counts = lookup_join(distinct_hops, shard_counts, _TILE_KEY).fillna(
        1, "shares"
    )
    return with_shard_counts.withColumn(
        "share", F.pmod(F.xxhash64("from_node"), "shares")
    )


def _tile_width() -> Column:
    return F.greatest(2.01 * F.col("ring"), F.lit(_MIN_TILE_WIDTH_KM))


def _match_shard(hops: pd.DataFrame, areas: pd.DataFrame) -> pd.DataFrame:
    edges = pd.DataFrame(
        {name: np.concatenate(list(areas[name]) or [[]]) for name in _EDGE_COLUMNS}
    )
    reverse_edges = edges.rename(columns={"source": "target", "target": "source"})
    graph = build_adjacency_list(
        pd.concat([edges, reverse_edges]).drop_duplicates(["source", "target"])
    )
    targets_by_source, legs = defaultdict(dict), []
    for source, target, *hop_stats in hops[
        [*_HOP_KEY, "hops", "straight_km"]
    ].itertuples(index=False):
        targets_by_source[source][target] = hop_stats

    for source, targets in targets_by_source.items():
        visited = {}
        max_cost = max(straight_km for _, straight_km in targets.values()) ** 2
        for node, cost, predecessor in dijkstra(graph, [(source, 0.0)], max_cost):
            visited[node] = cost, predecessor
            if node in targets:
                hop_count, straight_km = targets.pop(node)
                path = _reconstruct_path(node, visited)
                within_detour_limit = (
                    sum(km for _, _, km in path) <= MAX_DETOUR_FACTOR * straight_km
                )
                if within_detour_limit and cost <= straight_km**2:
                    legs += [(source, node, hop_count, *leg) for leg in path]
                if not targets:
                    break
    return pd.DataFrame(legs, columns=[*_HOP_KEY, "hops", "source", "target", "km"])


def _reconstruct_path(
    node: int, visited: dict[int, tuple[float, int]]
) -> list[tuple[int, int, float]]:
    """Return the (source, target, km) legs of the path to a node, in reverse order."""
    legs = []
    while (predecessor := visited[node][1]) != node:
        legs.append(
            (predecessor, node, math.sqrt(visited[node][0] - visited[predecessor][0]))
        )
        node = predecessor
    return legs


def matched_trips(events: DataFrame) -> DataFrame:
    """Return each trip with its inferred road distance and total straight-line hop distance."""
    return RoadNetwork(events).trips()


def used_segments(events: DataFrame) -> DataFrame:
    """Return the inferred road segments with their traversal counts."""
    return RoadNetwork(events).segments()


def road_network_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure a dataset's trips along inferred roads, as straight hops underestimate distance."""
    return matched_trips(load(spark, data_dir, "silver_history"))


def road_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the road segments inferred from a dataset, for mapping and traffic analysis."""
    return used_segments(load(spark, data_dir, "silver_history"))
