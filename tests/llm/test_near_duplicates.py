"""Tests that the Jaccard join and MinHash produce the same clusters as brute-force comparison."""

from fractions import Fraction
from itertools import combinations
from random import Random
from unittest.mock import patch

import pytest

from fleetlens.llm import linking
from fleetlens.llm.jaccard import (
    drop_near_duplicates,
    jaccard_classes,
    find_similar_pairs,
)
from fleetlens.llm.minhash import (
    fingerprint_similarity,
    minhash_classes,
    with_fingerprint,
)
from fleetlens.llm.queries import jaccard_join
from fleetlens.llm.sql import JACCARD_CLASSES_SQL
from tests.comparing import (
    assert_same_rows,
    collect_dicts,
    run_sql,
    collect_sorted_tuples,
)
from tests.llm.corpora import (
    assert_preserves_conflicting_columns,
    make_documents,
    replace_random_words,
    shingles,
    find_connected_components,
    with_conflicting_columns,
    random_words,
)

PARAMETRIZE_DEDUP_METHODS = pytest.mark.parametrize(
    "classes", [jaccard_classes, minhash_classes]
)


def brute_force_classes(
    texts: list[str], threshold: str = "0.8", width: int = 5
) -> list[tuple]:
    shingle_sets = [shingles(text, width) for text in texts]
    min_similarity = Fraction(threshold)
    links = (
        (m, n)
        for (m, left), (n, right) in combinations(enumerate(shingle_sets), 2)
        if left and len(left & right) >= min_similarity * len(left | right)
    )
    components = find_connected_components(range(len(texts)), links)
    return [
        (n, len(shingle_sets[n]), root, n == root) for n, root in components.items()
    ]


def make_near_duplicate_corpus() -> list[str]:
    """Generate near-duplicates around the threshold, a chain, nested texts and a shared passage."""
    rng = Random(1)
    template = random_words(rng, 120)
    long_text = random_words(rng, 400)
    shared_passage = random_words(rng, 60)
    texts = [
        replace_random_words(rng, template, rng.choice([0, 1, 1, 2, 3, 4]))
        for _ in range(120)
    ]
    texts += [long_text[start : start + 100] for start in range(0, 300, 9)]
    texts += [long_text[:length] for length in range(1, 60)]
    texts += [shared_passage + random_words(rng, rng.randint(3, 14)) for _ in range(60)]
    for length in range(20, 200, 6):
        original = random_words(rng, length)
        texts += [original, replace_random_words(rng, original, 1 + length // 60)]
    return [" ".join(text) for text in rng.sample(texts, len(texts))]


@PARAMETRIZE_DEDUP_METHODS
@pytest.mark.usefixtures("tiny_cells")
def test_clusters_match_brute_force(spark, classes):
    texts = make_near_duplicate_corpus()
    assert_same_rows(
        collect_sorted_tuples(classes(make_documents(spark, texts))),
        brute_force_classes(texts),
    )


@pytest.mark.usefixtures("tiny_cells", "strained")
def test_custom_threshold_and_width_with_small_vocabulary_and_broadcast_disabled(spark):
    rng = Random(2)
    vocabulary = random_words(rng, 70)
    texts = [" ".join(rng.sample(vocabulary, rng.randint(1, 32))) for _ in range(250)]
    result_df = jaccard_classes(make_documents(spark, texts), threshold=0.4, width=1)
    assert_same_rows(
        collect_sorted_tuples(result_df), brute_force_classes(texts, "0.4", width=1)
    )


@pytest.mark.usefixtures("tiny_cells")
def test_finds_all_similar_pairs_of_distinct_texts(spark):
    texts = make_near_duplicate_corpus()
    shingle_sets = [shingles(text) for text in texts]
    duplicate_pairs = [
        (shingle_sets.index(s), n, 1.0)
        for n, s in enumerate(shingle_sets)
        if shingle_sets.index(s) < n
    ]
    similar_pairs = [
        (
            m,
            n,
            len(shingle_sets[m] & shingle_sets[n])
            / len(shingle_sets[m] | shingle_sets[n]),
        )
        for m, n in combinations(sorted(set(map(shingle_sets.index, shingle_sets))), 2)
        if 5 * len(shingle_sets[m] & shingle_sets[n])
        >= 4 * len(shingle_sets[m] | shingle_sets[n])
    ]
    assert_same_rows(
        collect_sorted_tuples(
            find_similar_pairs(make_documents(spark, [*texts, None, ""]))
        ),
        duplicate_pairs + similar_pairs,
    )


def test_sample_dataset_matches_reference_sql(spark, sample_dataset):
    expected = run_sql(sample_dataset, JACCARD_CLASSES_SQL).to_pydict()
    result_df = jaccard_join(spark, sample_dataset)
    assert result_df.columns == list(expected)
    assert_same_rows(collect_sorted_tuples(result_df), zip(*expected.values()))


@PARAMETRIZE_DEDUP_METHODS
def test_handles_edge_case_rows(spark, classes):
    long_doc = random_words(Random(3), 150_000)
    short_doc = random_words(Random(4), 14)
    rows = [
        (1, None, 0, 1, True),
        (2, "", 0, 2, True),
        (3, " \t\n", 0, 3, True),
        (4, "Two\x0bWORDS", 1, 4, True),
        (5, "two words ", 1, 4, False),
        (5, "two words ", 1, 4, False),
        (None, "two  words", 1, 4, False),
        (5, "TWO\xa0words", 1, 5, True),
        (6, "É", 1, 6, True),
        (7, "é", 1, 7, True),
        (None, "alone", 1, None, True),
        (8, " ".join(short_doc), 10, 8, True),
        (9, " ".join(short_doc[:12]), 8, 8, False),
        (10, " ".join(short_doc[3:]), 7, 10, True),
        (12, " ".join(long_doc), 149_996, 11, False),
        (11, " ".join(long_doc[20_000:]), 129_996, 11, True),
    ]
    ids, texts, *_ = zip(*rows)
    result_df = classes(with_conflicting_columns(make_documents(spark, texts, ids)))
    assert_same_rows(
        collect_sorted_tuples(result_df), [(row[0], *row[2:]) for row in rows]
    )
    assert classes(make_documents(spark, [])).count() == 0


def test_keeps_one_row_per_cluster_and_preserves_columns(spark):
    docs = make_documents(
        spark, ["a b", "A b", "c", "c", None, None], ids=[2, 1, 3, 3, 4, 5]
    )
    rows = collect_dicts(drop_near_duplicates(with_conflicting_columns(docs)))
    assert sorted(row["doc_id"] for row in rows) == [1, 3, 4, 5]
    assert_preserves_conflicting_columns(rows)


@pytest.mark.usefixtures("tiny_cells")
def test_verification_cost_is_linear_in_cluster_size(spark):
    rng, cell_sizes = Random(5), []
    original = random_words(rng, 150)
    docs = make_documents(
        spark, (" ".join(replace_random_words(rng, original, 1)) for _ in range(2_000))
    )

    def spy_verify(candidates_df, cell_key, find_links, original_fn=linking._verified):
        cell_sizes.extend(
            size for _, size in candidates_df.groupBy(cell_key).count().collect()
        )
        return original_fn(candidates_df, cell_key, find_links)

    with patch.object(linking, "_verified", spy_verify):
        assert set(collect_sorted_tuples(jaccard_classes(docs), "component_id")) == {
            (0,)
        }
    assert sum(cell_sizes) <= 2 * 2_000 and max(cell_sizes) <= 40


def test_large_cluster_is_compared_with_all_near_misses_in_one_pass(spark):
    rng, probe_counts = Random(8), []
    original = random_words(rng, 150)
    texts = [
        " ".join(replace_random_words(rng, original, n_edits))
        for n_edits in [1] * 300 + [3] * 40
    ]

    def spy_compare(probes_df, members_df, find_links, original_fn=linking._meet):
        probe_counts.extend(
            count for _, count in probes_df.groupBy("node").count().collect()
        )
        return original_fn(probes_df, members_df, find_links)

    with patch.object(linking, "_meet", spy_compare):
        assert_same_rows(
            collect_sorted_tuples(minhash_classes(make_documents(spark, texts))),
            brute_force_classes(texts),
        )
    assert probe_counts.count(1) >= 300


def test_fingerprints_estimate_full_text_jaccard_similarity(spark):
    words = random_words(Random(6), 5_000)
    variants = [
        " ".join(words[:n_shared] + random_words(Random(7), 5_000 - n_shared))
        for n_shared in (0, 2_500, 4_500)
    ]
    pairs_df = make_documents(spark, [" ".join(words)] * 3, other=variants)
    pairs_df = with_fingerprint(
        with_fingerprint(pairs_df), text_col="other", fingerprint_col="second"
    )
    shadowing_col = pairs_df.doc_id.alias("fingerprint")
    estimates = collect_sorted_tuples(
        pairs_df.select(shadowing_col, fingerprint_similarity("fingerprint", "second"))
    )
    assert [similarity for _, similarity in estimates] == pytest.approx(
        [0, 1 / 3, 9 / 11], abs=0.1
    )


def test_fingerprint_depends_only_on_text(spark):
    texts = [None, "", " ", "one two", "ONE  two", "two one"]
    rows = collect_dicts(
        with_fingerprint(with_conflicting_columns(make_documents(spark, texts))).sort(
            "doc_id"
        )
    )
    fingerprints = [row["fingerprint"] for row in rows]
    assert [fingerprints.index(fingerprint) for fingerprint in fingerprints] == [
        0,
        0,
        0,
        3,
        3,
        5,
    ]
    assert (
        with_fingerprint(make_documents(spark, ["two one"])).first()["fingerprint"]
        == fingerprints[5]
    )
    assert_preserves_conflicting_columns(rows)
    assert with_fingerprint(make_documents(spark, [])).count() == 0
