"""Connected components and shortest paths on graphs stored as edge lists."""

import heapq
import math
from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.operators.joins import lookup_join
from fleetlens.session import materialize, materialize_iteration

AdjacencyList = Mapping[int, list[tuple[int, float]]]

EDGES_PER_TASK = 500_000


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Label each `node` in a two-column edge list with its smallest reachable node as `component`.

    In each iteration, tasks first contract bounded chunks of edges locally. The large-star and
    small-star steps of Kiveris et al., "Connected Components in MapReduce and Beyond" (2014), then
    connect the chunks, so long chains converge quickly. Both steps use aggregations and salted
    joins, so a node's neighbours are never collected in a single task. Self-loops are ignored.
    """

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in batches:
            buffer.append(batch)
            if sum(map(len, buffer)) >= edges_per_task:
                yield _contract_to_stars(pa.Table.from_batches(buffer))
                buffer = []
        if buffer:
            yield _contract_to_stars(pa.Table.from_batches(buffer))

    src_col, dst_col = edges.columns
    edges = edges.select(
        F.greatest(src_col, dst_col).alias("high"),
        F.least(src_col, dst_col).alias("low"),
    )
    edges = materialize(edges.where("high != low"))
    while num_tasks := math.ceil(edges.count() / edges_per_task):
        edges = materialize_iteration(
            edges,
            edges.coalesce(num_tasks).mapInArrow(contract_partition, edges.schema),
        )
        if num_tasks == 1 or _is_star_forest(edges):
            break
        edges = materialize_iteration(edges, _large_star(edges))
        edges = materialize_iteration(edges, _small_star(edges))
    roots = edges.select("low", "low").distinct()
    return edges.union(roots).toDF("node", "component")


def local_connected_components(
    num_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the smallest node reachable from each node, computed in memory within one task."""
    labels = np.arange(num_nodes)
    while len(left):
        np.minimum.at(labels, np.maximum(left, right), np.minimum(left, right))
        while ((parent_labels := labels[labels]) != labels).any():
            labels = parent_labels
        is_unmerged = labels[left] != labels[right]
        left = labels[left[is_unmerged]]
        right = labels[right[is_unmerged]]
    return labels


def _contract_to_stars(edges: pa.Table) -> pa.RecordBatch:
    """Replace the edges with one edge from each non-root node to its component's smallest node."""
    nodes = pa.chunked_array(edges["high"].chunks + edges["low"].chunks).unique().sort()
    high, low = (
        pc.index_in(endpoints, nodes).to_numpy() for endpoints in edges.columns
    )
    labels = local_connected_components(len(nodes), high, low)
    non_roots = np.flatnonzero(labels != np.arange(len(nodes)))
    return pa.record_batch(
        {"high": nodes.take(non_roots), "low": nodes.take(labels[non_roots])}
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Link the larger neighbours of each node to its smallest neighbour."""
    min_neighbours = edges.groupBy("high").agg(F.min("low")).toDF("low", "lowest")
    joined = lookup_join(edges, min_neighbours, ["low"])
    return joined.select("high", F.coalesce("lowest", "low").alias("low")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    joined = lookup_join(
        edges, edges.groupBy("high").agg(F.min("low").alias("lowest")), ["high"]
    )
    new_high = F.when(F.col("low") == F.col("lowest"), F.col("high")).otherwise(
        F.col("low")
    )
    return joined.select(
        new_high.alias("high"), F.col("lowest").alias("low")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    by_node = edges.unpivot([], ["high", "low"], "end", "node").groupBy("node")
    violation_flags = by_node.agg(
        (F.some(F.col("end") == "high") & (F.count("*") > 1)).alias("tangled")
    )
    return violation_flags.where("tangled").isEmpty()


def shortest_path_costs(
    edges: DataFrame, sources: DataFrame, max_cost: int
) -> DataFrame:
    """Return the shortest-path `cost` from any source to each `node` reachable within `max_cost`.

    `edges` has source, target, cost, `tile` (of the source) and `target_tile`; `sources` has node
    and tile. All columns are integers, and tile size must be bounded. Each iteration searches
    whole tiles in parallel, so the number of iterations depends on how many tile boundaries a
    path crosses rather than on its number of edges.
    """

    def search_tile(frontier: pd.DataFrame, tile_edges: pd.DataFrame) -> pd.DataFrame:
        tile = frontier["tile"].iloc[0]
        tile_by_node = dict(zip(tile_edges["target"], tile_edges["target_tile"]))
        visited = dijkstra(
            build_adjacency_list(tile_edges),
            zip(frontier["node"], frontier["cost"]),
            max_cost,
        )
        rows = [(node, tile_by_node.get(node, tile), cost) for node, cost, _ in visited]
        reached = pd.DataFrame(rows, columns=["node", "tile", "cost"])
        return reached.assign(is_open=reached["tile"] != tile)

    edges = materialize(edges)
    initial_cols = {"cost": F.lit(0).cast("bigint"), "is_open": F.lit(True)}
    best_costs = materialize(
        sources.select("node", "tile").distinct().withColumns(initial_cols)
    )
    while not (frontier := best_costs.where("is_open")).isEmpty():
        active_edges = edges.join(frontier.select("tile"), "tile", "left_semi")
        by_tile = (
            frontier.alias("frontier")
            .groupBy("tile")
            .cogroup(active_edges.groupBy("tile"))
        )
        candidates = by_tile.applyInPandas(search_tile, best_costs.schema)
        # A node stays open only if its new cost is lower than any cost it was already expanded at.
        best_costs = materialize_iteration(
            best_costs,
            candidates.union(best_costs.withColumn("is_open", F.lit(False)))
            .groupBy("node", "tile")
            .agg(F.min(F.struct("cost", "is_open")).alias("best"))
            .select("node", "tile", "best.*"),
        )
    return best_costs.select("node", "cost")


def build_adjacency_list(edges: pd.DataFrame) -> AdjacencyList:
    """Group one tile's (source, target, cost) edges by source."""
    adjacency = defaultdict(list)
    for source, target, cost in zip(edges["source"], edges["target"], edges["cost"]):
        adjacency[source].append((target, cost))
    return adjacency


def dijkstra(
    adjacency: AdjacencyList, sources: Iterable[tuple[int, float]], max_cost: float
) -> Iterator[tuple[int, float, int]]:
    """Run Dijkstra's algorithm on one tile, yielding (node, cost, predecessor) in cost order."""
    best_costs = dict(sources)
    queue = sorted((cost, node, node) for node, cost in best_costs.items())
    while queue:
        cost, node, predecessor = heapq.heappop(queue)
        if cost == best_costs[node]:
            yield node, cost, predecessor
            for target, edge_cost in adjacency.get(node, ()):
                new_cost = cost + edge_cost
                if new_cost <= max_cost and new_cost < best_costs.get(target, math.inf):
                    best_costs[target] = new_cost
                    heapq.heappush(queue, (new_cost, target, node))
