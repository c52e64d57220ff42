"""Cluster near-duplicate embeddings by cosine similarity.

Distinct vectors are hash-partitioned into shards of bounded size, each with its own HNSW index.
Every vector then queries every shard: one task takes two shards and searches each with the other's
vectors, after widening the beam until a recall audit against brute force passes. Similarities are
verified in double precision. A task returns link counts and a spanning forest, never the pairs.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil, inf

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.arrays import Ragged, lists_to_matrix
from fleetlens.llm.columns import row_key
from fleetlens.llm.hnsw import Graph
from fleetlens.llm.linking import find_representatives
from fleetlens.operators.graphs import connected_components, local_connected_components
from fleetlens.operators.joins import lookup_join
from fleetlens.session import materialize, working_tables

# Exceeds the worst-case float32 rounding error in a cosine similarity.
_ROUNDING_MARGIN = 1e-3
_MAX_MATRIX_CELLS = 2**21


@dataclass(frozen=True)
class IndexSettings:
    """Settings for building the HNSW index and auditing its recall.

    shard_values    vector components per shard, such as 32,768 vectors of 64 dimensions
    fewest_shards   minimum shard count, so that a small table still runs as several tasks
    degree          edges created for a new node in each graph layer
    audit_queries   number of real queries, and of synthetic ones at the threshold, per audit
    """

    shard_values: int = 2**21
    fewest_shards: int = 4
    degree: int = 16
    build_beam: int = 48
    first_beam: int = 24
    target_recall: float = 0.97
    audit_queries: int = 256


@dataclass(frozen=True)
class _Shard:
    nodes: pa.Array
    copies: np.ndarray
    vectors: np.ndarray
    norms: np.ndarray
    graph: Graph

    @classmethod
    def read(cls, table: pa.Table, degree: int) -> "_Shard":
        table = table.sort_by("node")
        neighbours = table["neighbours"].combine_chunks()
        depths = neighbours.value_lengths().to_numpy() // (2 * degree)
        adjacency = neighbours.flatten().to_numpy().reshape(-1, 2 * degree)
        base_offsets = np.cumsum(depths) - depths
        layers = [
            adjacency[base_offsets[depths > level] + level]
            for level in range(depths[0])
        ]
        vectors, norms, unit_vectors = _normalize_vectors(table)
        nodes = table["node"].combine_chunks()
        copies = table["copies"].to_numpy()
        return cls(nodes, copies, vectors, norms, Graph(unit_vectors, layers))


def cluster_embeddings(
    df: DataFrame,
    threshold: float = 0.9,
    settings: IndexSettings = IndexSettings(),
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Return the id, `n_links`, `component_id`, `kept` and `audited_recall` of each input row.

    Two rows are linked if the search finds the pair and its cosine similarity is at least
    `threshold`. `n_links` is a row's uncapped count of direct neighbours, `component_id` is the
    smallest id in its connected component and `kept` flags the row with that id. `audited_recall`
    is the minimum recall measured over the row's searches, each backed up by a reverse search.

    Null, empty and zero vectors, and those with null or non-finite components, are never linked,
    nor are vectors of different dimensions. Identical rows link to each other and get the same
    result, and null ids sort last. Other columns are not read.
    """
    vector = F.col("vector")
    is_valid = F.forall(vector, lambda x: F.abs(x) < inf) & F.exists(
        vector, lambda x: x != 0
    )
    keyed = df.select(row_key(id_col, vector_col), F.col(vector_col)).toDF(
        "key", "vector"
    )
    keyed = keyed.withColumn(
        "node", F.when(is_valid, F.unhex(F.md5(vector.cast("string"))))
    )
    with working_tables(df.sparkSession) as persist_result:
        keyed = materialize(keyed)
        distinct = keyed.where("node IS NOT NULL").groupBy("node")
        distinct = distinct.agg(F.first("vector"), F.min("key"), F.count("*"))
        distinct = materialize(distinct.toDF("node", "vector", "key", "copies"))
        edges = materialize(
            _search_all_shards(
                _build_sharded_index(distinct, settings), threshold, settings
            )
        )
        representatives = find_representatives(
            distinct, connected_components(edges.select("node", "root"))
        )
        node_stats = edges.groupBy("node").agg(
            F.sum("links").alias("links"), F.min("recall").alias("recall")
        )
        results = materialize(node_stats.join(representatives, "node", "left"))
        representative = F.coalesce("leader", "key")
        return persist_result(
            lookup_join(keyed.select("key", "node"), results, ["node"]).select(
                F.col("key.id").alias(id_col),
                F.coalesce("links", F.lit(0)).alias("n_links"),
                representative["id"].alias("component_id"),
                representative["id"].eqNullSafe(F.col("key.id")).alias("kept"),
                F.col("recall").alias("audited_recall"),
            )
        )


def _build_sharded_index(
    distinct_vectors: DataFrame, settings: IndexSettings
) -> DataFrame:
    """Build an HNSW graph per dimension and shard, adding `length`, `shards`, `shard`, `neighbours`."""

    def build_shard_index(table: pa.Table) -> pa.Table:
        table = table.sort_by("node")
        graph = Graph.build(
            _normalize_vectors(table)[2], settings.degree, settings.build_beam
        )
        node_ids = np.concatenate([np.arange(len(layer)) for layer in graph.layers])
        adjacency = np.concatenate(graph.layers)[np.argsort(node_ids, kind="stable")]
        neighbours = Ragged.of_lengths(
            adjacency.ravel(), np.bincount(node_ids) * adjacency.shape[1]
        )
        return table.append_column("neighbours", neighbours.to_lists(np.int32))

    vectors = distinct_vectors.select(
        "node", "vector", "copies", F.size("vector").alias("length")
    )
    num_shards = F.ceil(
        F.count("*") * F.greatest("length", F.lit(64)) / settings.shard_values
    )
    counts = vectors.groupBy("length").agg(
        F.greatest(num_shards, F.lit(settings.fewest_shards))
    )
    sharded = lookup_join(
        vectors, materialize(counts.toDF("length", "shards")), ["length"]
    )
    sharded = sharded.withColumn("shard", F.pmod(F.xxhash64("node"), "shards"))
    schema = sharded.withColumn("neighbours", F.lit(None).cast("array<int>")).schema
    return materialize(
        _group_without_coalescing(sharded, "length", "shard").applyInArrow(
            build_shard_index, schema
        )
    )


def _search_all_shards(
    indexed: DataFrame, threshold: float, settings: IndexSettings
) -> DataFrame:
    """Return the `links` count, local component `root` and `recall` per `node` and searched shard."""

    def search_shard_pair(key: tuple, table: pa.Table) -> pa.Table:
        shard_ids = sorted({shard_id.as_py() for shard_id in key[1:]})
        shard_tables = [
            table.filter(pc.field("shard") == shard_id) for shard_id in shard_ids
        ]
        if not all(map(len, shard_tables)):
            return pa.table({})
        shards = [
            _Shard.read(shard_table, settings.degree) for shard_table in shard_tables
        ]
        nodes = pa.concat_arrays([shard.nodes for shard in shards])
        copies = np.concatenate([shard.copies for shard in shards])
        link_counts = copies - 1 if len(shards) == 1 else np.zeros_like(copies)
        roots = np.arange(len(nodes))
        batches, recall = _find_similar_pairs(
            shards[0], shards[-1], threshold, settings
        )
        for left, right in batches:
            right = right + len(nodes) - len(shards[-1].nodes)
            left, right = left[left < right], right[left < right]
            np.add.at(link_counts, left, copies[right])
            np.add.at(link_counts, right, copies[left])
            roots = local_connected_components(len(nodes), roots[left], roots[right])[
                roots
            ]
        columns = [nodes, link_counts, nodes.take(roots), np.full(len(nodes), recall)]
        return pa.table(columns, names=["node", "links", "root", "recall"])

    replicated = indexed.withColumn(
        "host", F.explode(F.sequence(F.lit(0), F.col("shards") - 1))
    )
    pair_key = {"low": F.least("shard", "host"), "high": F.greatest("shard", "host")}
    pairs = _group_without_coalescing(
        replicated.withColumns(pair_key), "length", "low", "high"
    )
    return pairs.applyInArrow(
        search_shard_pair, "node binary, links bigint, root binary, recall double"
    )


def _group_without_coalescing(df: DataFrame, *keys: str):
    """Group rows without letting AQE coalesce partitions, which are small but costly to process."""
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(max(num_partitions, 64), *keys).groupBy(*keys)


def _normalize_vectors(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return vectors losslessly rescaled so squaring cannot overflow, their norms and unit vectors."""
    vectors = lists_to_matrix(table["vector"].combine_chunks()).astype(np.float64)
    vectors = np.ldexp(
        vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1]
    )
    norms = np.linalg.norm(vectors, axis=1)
    return vectors, norms, (vectors / norms[:, None]).astype(np.float32)


def _find_similar_pairs(
    left_shard: _Shard, right_shard: _Shard, threshold: float, settings: IndexSettings
) -> tuple[Iterator[tuple[np.ndarray, np.ndarray]], float]:
    """Return batches of distinct, verified (left row, right row) pairs and the audited recall.

    Pairs involving a `crowded` row come from a brute-force search for that row, the rest from HNSW.
    """
    forward = _query_index(
        right_shard.graph, left_shard.graph.vectors, threshold, settings
    )
    reverse = (
        forward
        if left_shard is right_shard
        else _query_index(
            left_shard.graph, right_shard.graph.vectors, threshold, settings
        )
    )

    def iter_pair_batches() -> Iterator[tuple[np.ndarray, np.ndarray]]:
        pairs = np.unique(np.hstack([forward.pairs, reverse.pairs[::-1]]), axis=1)
        pairs = pairs[:, ~forward.crowded[pairs[0]] & ~reverse.crowded[pairs[1]]]
        num_batches = 1 + pairs.size * left_shard.vectors.shape[1] // _MAX_MATRIX_CELLS
        for left, right in np.array_split(pairs, num_batches, axis=1):
            dot_products = np.einsum(
                "ij,ij->i", left_shard.vectors[left], right_shard.vectors[right]
            )
            is_match = (
                dot_products / (left_shard.norms[left] * right_shard.norms[right])
                >= threshold
            )
            yield left[is_match], right[is_match]
        yield from _brute_force_search(
            left_shard, np.flatnonzero(forward.crowded), right_shard, threshold
        )
        for right, left in _brute_force_search(
            right_shard, np.flatnonzero(reverse.crowded), left_shard, threshold
        ):
            yield left[~forward.crowded[left]], right[~forward.crowded[left]]

    return iter_pair_batches(), min(forward.recall, reverse.recall)


@dataclass(frozen=True)
class _SearchResult:
    """Candidate (query, node) `pairs`; `crowded` flags queries with too many matches for the beam."""

    pairs: np.ndarray
    crowded: np.ndarray
    recall: float


def _query_index(
    graph: Graph, queries: np.ndarray, threshold: float, settings: IndexSettings
) -> _SearchResult:
    """Search with the narrowest beam that meets the target recall, or flag all queries `crowded`."""

    def search(
        vectors: np.ndarray, beam_width: int, recall: float = 1.0
    ) -> _SearchResult:
        pairs, is_saturated = [], []
        for batch in np.array_split(
            np.arange(len(vectors)), ceil(len(vectors) * beam_width / 2**20)
        ):
            nodes, similarities = graph.search(vectors[batch], beam_width)
            is_candidate = similarities >= threshold - _ROUNDING_MARGIN
            is_saturated.append(4 * is_candidate.sum(axis=1) > beam_width)
            row, col = np.nonzero(is_candidate & ~is_saturated[-1][:, None])
            pairs.append(np.array([batch[row], nodes[row, col]]))
        return _SearchResult(np.hstack(pairs), np.concatenate(is_saturated), recall)

    def measure_recall(
        audit_queries: np.ndarray, ground_truth: np.ndarray, beam_width: int
    ) -> float:
        result = search(audit_queries, beam_width)
        num_expected = ground_truth.sum(axis=1)
        hits = np.bincount(
            result.pairs[0], ground_truth[tuple(result.pairs)], len(audit_queries)
        )
        recalls = np.where(result.crowded, 1, hits / np.maximum(num_expected, 1))[
            num_expected > 0
        ]
        return float(recalls.mean()) if len(recalls) else 1.0

    audits = [
        (
            audit_queries,
            audit_queries @ graph.vectors.T >= threshold - _ROUNDING_MARGIN / 2,
        )
        for audit_queries in _build_audit_queries(
            graph.vectors, queries, threshold, settings.audit_queries
        )
    ]
    beam_width = settings.first_beam
    while (
        recall := min(measure_recall(*audit, beam_width) for audit in audits)
    ) < settings.target_recall:
        if beam_width >= len(graph.vectors):
            return _SearchResult(
                np.empty((2, 0), np.int64), np.ones(len(queries), bool), 1.0
            )
        beam_width += ceil(beam_width / 2)
    return search(queries, beam_width, recall)


def _build_audit_queries(
    indexed_vectors: np.ndarray, queries: np.ndarray, threshold: float, sample_size: int
) -> list[np.ndarray]:
    """Sample real queries, and synthesize more by rotating indexed vectors to cosine `threshold`."""
    rng = np.random.default_rng(0)
    targets = rng.choice(indexed_vectors, sample_size)
    orthogonal = rng.standard_normal(targets.shape, np.float32)
    orthogonal -= targets * np.sum(orthogonal * targets, axis=1, keepdims=True)
    orthogonal /= np.maximum(np.linalg.norm(orthogonal, axis=1, keepdims=True), 1e-9)
    rotated = threshold * targets + max(1 - threshold**2, 0) ** 0.5 * orthogonal
    return [rng.choice(queries, min(sample_size, len(queries)), replace=False), rotated]


def _brute_force_search(
    source: _Shard, rows: np.ndarray, target: _Shard, threshold: float
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield every similar pair between the given `source` rows and `target`, in bounded batches."""
    batch_size = max(1, _MAX_MATRIX_CELLS // len(target.norms))
    for batch in (
        rows[start : start + batch_size] for start in range(0, len(rows), batch_size)
    ):
        similarities = (
            source.vectors[batch]
            @ target.vectors.T
            / np.outer(source.norms[batch], target.norms)
        )
        row, neighbour = np.nonzero(similarities >= threshold)
        yield batch[row], neighbour
