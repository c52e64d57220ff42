"""Tests that HNSW search finds the same links as brute-force vector comparison."""

from math import inf, nan

import numpy as np
import pyarrow as pa
import pytest

from fleetlens.llm.embeddings import IndexSettings, _query_index, cluster_embeddings
from fleetlens.llm.hnsw import Graph
from fleetlens.llm.queries import embedding_dedup
from tests.comparing import assert_same_rows, read_stored_rows, collect_sorted_tuples
from tests.llm.corpora import find_connected_components, with_conflicting_columns

RESULT_COLUMNS = ["vec_id", "n_links", "component_id", "kept"]


def normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def brute_force_components(vectors: np.ndarray) -> list[tuple]:
    adjacency = normalize_vectors(vectors) @ normalize_vectors(vectors).T >= 0.9
    components = find_connected_components(
        range(len(vectors)), np.argwhere(adjacency).tolist()
    )
    return [
        (n, int(adjacency[n].sum()) - 1, root, root == n)
        for n, root in components.items()
    ]


@pytest.fixture(scope="module")
def scattered() -> np.ndarray:
    return normalize_vectors(
        np.random.default_rng(1).standard_normal((4_200, 32), np.float32)
    )


def test_hnsw_recall_at_10_is_at_least_90_percent(scattered):
    indexed = scattered[:4_000]
    queries = scattered[4_000:]
    graph = Graph.build(indexed, degree=16, beam=48)
    assert [len(layer) for layer in graph.layers] == [4_000, 250, 15]
    actual = graph.search(queries, beam=64)[0][:, :10]
    expected = np.argsort(-queries @ indexed.T, axis=1)[:, :10]
    assert np.mean([np.isin(*rows) for rows in zip(expected, actual)]) >= 0.9


def test_recall_audit_widens_beam_to_reach_target(scattered):
    graph = Graph.build(scattered, degree=4, beam=16)
    queries = normalize_vectors(scattered + 0.3 * np.roll(scattered, 1, axis=0))

    def measure_recall(target: float) -> float:
        result = _query_index(
            graph, queries, 0.9, IndexSettings(first_beam=4, target_recall=target)
        )
        assert not result.crowded.any() and result.recall >= target
        return np.sum(result.pairs[0] == result.pairs[1]) / len(queries)

    assert measure_recall(target=0) < 0.7 and measure_recall(target=0.97) > 0.95


def test_links_and_components_match_brute_force(spark):
    """Cover near-threshold pairs, exact duplicates, a cluster larger than any beam, and a chain."""
    rng = np.random.default_rng(2)
    base = rng.standard_normal((1_500, 24))
    perturbed = base[:400] + rng.uniform(0.3, 0.6, (400, 1)) * rng.standard_normal(
        (400, 24)
    )
    cluster = base[500] + 0.3 * rng.standard_normal((500, 24))
    angles = np.arange(0, 3, 0.3)[:, None]
    chain = np.cos(angles) * base[600] + np.sin(angles) * base[601]
    vectors = rng.permutation(
        np.vstack([base, perturbed, base[380:420], cluster, chain])
    )
    df = spark.createDataFrame(
        pa.table({"vec_id": range(2_450), "embedding": list(vectors)})
    )
    result_df = cluster_embeddings(df, settings=IndexSettings(shard_values=64 * 500))
    assert_same_rows(
        collect_sorted_tuples(result_df, *RESULT_COLUMNS),
        brute_force_components(vectors),
    )
    assert min(collect_sorted_tuples(result_df, "audited_recall")) >= (0.97,)


def test_handles_edge_case_rows(spark):
    invalid_vectors = [None, [], [0.0, 0.0], [1.0, None], [1.0, nan], [inf, 0.0]] * 2
    rows = [(-n, vector, 0, -n, True) for n, vector in enumerate(invalid_vectors)]
    rows += [
        (1, [1.0, 0.0], 4, 1, True),
        (2, [1e300, 1e299], 4, 1, False),
        (3, [1e-300, 0.0], 4, 1, False),
        (3, [1e-300, 0.0], 4, 1, False),
        (None, [1.0, 0.0], 4, 1, False),
        (4, [1.0, 0.0, 0.0], 1, 4, True),
        (5, [0.9 + 1e-12, 0.19**0.5, 0.0], 1, 4, False),
        (6, [0.9 - 1e-12, 0.0, 0.19**0.5], 0, 6, True),
        (7, [-1.0], 0, 7, True),
    ]
    df = spark.createDataFrame(
        [row[:2] for row in rows], "vec_id long, embedding array<double>"
    )
    result_df = cluster_embeddings(with_conflicting_columns(df))
    assert_same_rows(
        collect_sorted_tuples(result_df, *RESULT_COLUMNS),
        [(row[0], *row[2:]) for row in rows],
    )
    assert cluster_embeddings(df.limit(0)).count() == 0


def test_sample_dataset_matches_brute_force(spark, sample_dataset):
    stored_rows = sorted(
        read_stored_rows(sample_dataset, "embeddings"), key=lambda row: row["vec_id"]
    )
    expected = brute_force_components(
        np.array([row["embedding"] for row in stored_rows])
    )
    assert_same_rows(
        collect_sorted_tuples(embedding_dedup(spark, sample_dataset), *RESULT_COLUMNS),
        expected,
    )
