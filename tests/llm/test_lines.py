"""Tests for fuzzy line deduplication, checked against brute-force pairwise comparison."""

from fractions import Fraction
from itertools import combinations
from random import Random
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fleetlens.llm import gram_blocks
from fleetlens.llm.arrays import Ragged
from fleetlens.llm.edit_distance import (
    edit_distance,
    edit_distances,
    is_within,
    may_be_similar,
)
from fleetlens.llm.lines import _connect, drop_duplicate_lines, normalize_lines
from fleetlens.llm.outlines import compute_line_signatures, passes_signature_filter
from fleetlens.llm.queries import line_dedup
from fleetlens.llm.simhash import majority_bits, simhash_blocks
from tests.comparing import (
    assert_same_rows,
    collect_dicts,
    read_stored_rows,
    collect_sorted_tuples,
)
from tests.llm.corpora import (
    assert_preserves_conflicting_columns,
    make_documents,
    replace_random_words,
    find_connected_components,
    with_conflicting_columns,
    random_words,
)


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(st.text("aé ", max_size=90), st.text("aé ", max_size=90))
def test_edit_distance_matches_dynamic_programming_reference(left, right):
    row = list(range(len(right) + 1))
    for left_char in left:
        prev_row, row = row, [row[0] + 1]
        for j, right_char in enumerate(right):
            row.append(
                min(
                    prev_row[j] + (left_char != right_char),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    assert edit_distance(left, right) == row[-1]
    assert is_within(left, right, row[-1]) and not is_within(left, right, row[-1] - 1)


def test_vectorized_edit_distances_match_scalar_results():
    rng = Random(5)
    lengths = [0, 1, 2, 63, 64, 65, 127, 128, 129, 200] * 7
    texts = ["".join(rng.choices("aé𠀋 ", k=length)) for length in lengths]
    texts += [text[3:] + "a" for text in texts[:10]]
    left_indices, right_indices = np.divmod(np.arange(len(texts) ** 2), len(texts))
    expected = [
        edit_distance(texts[m], texts[n]) for m, n in zip(left_indices, right_indices)
    ]
    assert (
        edit_distances(pa.array(texts), left_indices, right_indices).tolist()
        == expected
    )


def test_templated_lines_avoid_quadratic_scalar_comparisons():
    # The lines are synthetic.
    rng = Random(6)
    codes = [
        "".join(rng.choices("abcdefgh", k=rng.randint(12, 14))) for _ in range(200)
    ]
    lines = [f"your order has been sent under the number {code}" for code in codes]
    texts = pa.array(lines)
    headers = np.hstack(
        [
            simhash_blocks(texts).view(np.uint8),
            gram_blocks.compute_ngram_fingerprints(texts),
        ]
    )
    payloads = [
        header.tobytes() + line.encode() for header, line in zip(headers, lines)
    ]
    with patch("fleetlens.llm.lines.is_within", wraps=is_within) as spy_is_within:
        roots = _connect(payloads, Fraction(17, 20)).tolist()
    links = [
        (m, n)
        for m, n in combinations(range(200), 2)
        if is_within(codes[m], codes[n], 8)
    ]
    components = find_connected_components(range(200), links)
    assert roots == [components[n] for n in range(200)]
    assert spy_is_within.call_count < 3 * len(lines)


def test_block_search_links_exactly_the_matches_within_each_window():
    rng = np.random.default_rng(7)
    threshold = Fraction(17, 20)
    fingerprints = rng.integers(
        256, size=(3_000, gram_blocks.FINGERPRINT_BYTES), dtype=np.uint8
    )
    indices = np.arange(len(fingerprints))
    window_ends = np.minimum(indices + 1 + indices**2 // 40_000, len(indices))
    expected, used = indices.copy(), set()
    for left in range(0, 2_700, 3):
        right = int(
            rng.choice(
                [
                    window_ends[left],
                    window_ends[left] - 1,
                    rng.integers(left, window_ends[left]),
                ]
            )
        )
        if not used & {left, right}:
            used |= {left, right}
            fingerprints[right] = fingerprints[left]
            expected[right] = left if right < window_ends[left] else right
    components = gram_blocks._LineComponents(fingerprints, None, threshold)
    components.search(indices, window_ends)
    assert components.roots.tolist() == expected.tolist()


def test_line_compression_round_trips_and_reduces_size():
    lines = [
        " ".join(random_words(Random(8), 200)),
        "",
        "é 𠀋",
        " ".join(random_words(Random(9), 20_000)),
    ]
    compressed = gram_blocks.compress_lines(pa.array(lines))
    assert gram_blocks._decompress_lines(compressed).to_pylist() == lines
    assert len(compressed[0].as_py()) < 0.7 * len(lines[0])


def test_majority_bits_matches_per_bit_counts():
    lengths = np.array([0, 1, 2, 255, 256, 0, 1_000, 7])
    values = (
        np.random.default_rng(1).integers(2**64, size=lengths.sum(), dtype=np.uint64)
        | 1
    )
    hashes = Ragged.of_lengths(values, lengths)
    expected = [
        sum(1 << bit for bit in range(64) if 2 * (row >> bit & 1).sum() > len(row))
        for row in hashes
    ]
    assert majority_bits(hashes).tolist() == expected


def test_normalization_lowercases_and_strips_punctuation_but_keeps_digits_and_symbols():
    lines = pa.array(["  Hello,\tWORLD!\r", "", "---", "É 1 + 2", "𠀋。"])
    assert normalize_lines(lines).to_pylist() == [
        "hello world",
        "",
        "",
        "é 1 + 2",
        "𠀋",
    ]


@pytest.mark.parametrize("length", [12, 30, 200])
def test_simhash_blocks_collide_for_most_near_duplicates_and_no_unrelated_lines(length):
    rng = Random(length)
    lines = [random_words(rng, length) for _ in range(500)]
    original_blocks = simhash_blocks(pa.array(map(" ".join, lines)))
    edited_blocks = simhash_blocks(
        pa.array(" ".join(replace_random_words(rng, line, 1)) for line in lines)
    )
    assert (original_blocks == edited_blocks).any(axis=1).mean() >= 0.94
    assert len(np.unique(original_blocks)) == original_blocks.size


@pytest.mark.usefixtures("tiny_cells")
def test_line_dedup_matches_brute_force(spark):
    rng = Random(1)
    base_lines = [random_words(rng, length) for length in (3, 10, 16, 16, 30)] * 6
    base_lines += [random_words(rng, rng.randint(1, 25)) for _ in range(40)]
    lines = [
        " ".join(replace_random_words(rng, words, rng.randint(0, min(3, len(words)))))
        for words in base_lines * 5
    ]
    rng.shuffle(lines)

    links = (
        (m, n)
        for (m, left), (n, right) in combinations(enumerate(lines), 2)
        if 100 * edit_distance(left, right) <= 15 * max(len(left), len(right))
    )
    components = find_connected_components(range(len(lines)), links)
    doc_line_indices = [range(start, start + 7) for start in range(0, len(lines), 7)]
    retained_by_doc = [
        [lines[n] for n in indices if components[n] == n]
        for indices in doc_line_indices
    ]
    assert sum(map(len, retained_by_doc)) < len(set(lines)) - 50

    docs = make_documents(
        spark, ("\n".join(lines[n] for n in indices) for indices in doc_line_indices)
    )
    expected = [
        (n, "\n".join(doc_lines), 7 - len(doc_lines))
        for n, doc_lines in enumerate(retained_by_doc)
    ]
    assert_same_rows(collect_sorted_tuples(drop_duplicate_lines(docs)), expected)


def test_removes_short_and_long_near_duplicates_at_threshold(spark):
    # All lines and their typos are synthetic.
    pairs = [
        ("Copyright 2023 Acme Corporation", "Copyright 2024 Acme Corporation"),
        ("Newsletter", "Newsleter"),
        ("本网站的所有内容均受版权保护", "本网页的所有内容均受版权保护"),
    ]
    rng = Random(3)
    for length in (3, 5, 20, 80, 400):
        line = " ".join(random_words(rng, length))
        pairs.append(
            (line, "".join("z" if pos % 7 == 6 else c for pos, c in enumerate(line)))
        )
        line = " ".join(random_words(rng, length))
        pairs.append((line, "z" * (len(line) * 15 // 85) + line))
    originals, near_duplicates = map("\n".join, zip(*pairs))
    result_df = drop_duplicate_lines(
        make_documents(spark, [originals, near_duplicates])
    )
    assert_same_rows(
        collect_sorted_tuples(result_df), [(0, originals, 0), (1, "", len(pairs))]
    )


def test_block_exceeding_buffer_limit_preserves_all_lines(monkeypatch):
    monkeypatch.setattr(gram_blocks, "_HELD_ROWS", 5)
    nodes = [bytes([n]) * 16 for n in range(20)]
    blocks = [1] * 2 + [2] * 15 + [3] * 3
    columns = {
        "size": [9] * 20,
        "fingerprint": [bytes(gram_blocks.FINGERPRINT_BYTES)] * 20,
    }
    table = pa.table({"node": nodes, "block": blocks, **columns})
    result = pa.Table.from_batches(
        gram_blocks._split_blocks_into_buckets(table.to_batches(4), Fraction(17, 20))
    )
    assert sorted(result["node"].to_pylist()) == nodes
    assert sorted(np.unique(result["bucket"], return_counts=True)[1]) == [2, 3, 15]


def test_last_block_in_partition_is_searched_across_batches():
    fingerprints = [
        np.random.default_rng(n % 4).bytes(gram_blocks.FINGERPRINT_BYTES)
        for n in range(12)
    ]
    nodes = [bytes([n]) * 16 for n in range(12)]
    table = pa.table(
        {
            "node": nodes,
            "block": [1] * 12,
            "size": [9] * 12,
            "fingerprint": fingerprints,
        }
    )
    result = pa.Table.from_batches(
        gram_blocks._split_blocks_into_buckets(table.to_batches(4), Fraction(17, 20))
    )
    buckets = result.sort_by("node")["bucket"].to_pylist()
    assert len(set(buckets)) == 4 and buckets == buckets[:4] * 3


@settings(max_examples=500, deadline=None, database=None, derandomize=True)
@given(st.integers(), st.integers(1, 400), st.integers(0, 30))
def test_ngram_filter_has_no_false_negatives_at_threshold(seed, length, n_edits):
    rng = Random(seed)
    original = edited = "".join(rng.choices("abcdé𠀋 ", k=length))
    for _ in range(n_edits):
        pos = rng.choice([0, len(edited), rng.randint(0, len(edited))])
        edited = (
            edited[:pos] + rng.choice(["", "z"]) + edited[pos + rng.randint(0, 1) :]
        )
    texts = sorted([original, edited], key=len)
    similarity = 1 - Fraction(edit_distance(original, edited), len(texts[1]))
    assert may_be_similar(
        pa.array(texts), np.array([1]), np.array([0]), similarity
    ).all()


@pytest.mark.parametrize("rows_per_cell", [48_000, 20])
def test_long_lines_from_small_vocabulary_share_buckets_only_with_near_duplicates(
    spark, monkeypatch, rows_per_cell
):
    # The lines and the typos in their near-duplicates are synthetic.
    monkeypatch.setattr(gram_blocks, "_ROWS_PER_CELL", rows_per_cell, raising=False)
    rng = Random(4)
    vocabulary = ["".join(rng.choices("abcdefghijklmnop", k=3)) for _ in range(70)]
    lines = [" ".join(rng.choices(vocabulary, k=200)) for _ in range(200)]
    lines += [
        "".join("z" if pos % 8 == 7 else c for pos, c in enumerate(line))
        for line in lines[:20]
    ]
    columns = {
        "node": [bytes([n]) * 16 for n in range(220)],
        "size": list(map(len, lines)),
        "fingerprint": [
            row.tobytes()
            for row in gram_blocks.compute_ngram_fingerprints(pa.array(lines))
        ],
        "line": lines,
    }
    result_df = gram_blocks.find_candidate_buckets(
        spark.createDataFrame(pa.table(columns)), Fraction(17, 20)
    )
    buckets = {row["node"][0]: set(row["near"]) for row in collect_dicts(result_df)}
    assert all(buckets[n] & buckets[200 + n] for n in range(20))
    assert len(buckets) < 50


@pytest.mark.parametrize("pass_bytes", [2**28, 2**18])
def test_shuffles_text_only_for_ambiguous_candidates(spark, monkeypatch, pass_bytes):
    # The lines and the typos in their near-duplicates are synthetic.
    monkeypatch.setattr(gram_blocks, "_SMALLEST_PASS_BYTES", pass_bytes, raising=False)
    rng = Random(10)
    lines = [
        "".join(rng.choices("abcdefghijklmnop ", k=k))
        for k in [9_000] * 5 + [200] * 245
    ]
    lines += [
        "".join("z" if pos % 7 == 6 else c for pos, c in enumerate(line))
        for line in lines[:5]
    ]
    columns = {
        "node": [bytes([n]) * 16 for n in range(255)],
        "size": list(map(len, lines)),
        "fingerprint": [
            row.tobytes()
            for row in gram_blocks.compute_ngram_fingerprints(pa.array(lines))
        ],
        "line": lines,
    }
    lines_df = spark.createDataFrame(pa.table(columns))
    original_repartition = type(lines_df).repartition
    shuffled_text_counts = []

    def spy_repartition(df, *keys):
        shuffled_text_counts.append(df.count() if "line" in df.columns else 0)
        return original_repartition(df, *keys)

    monkeypatch.setattr(type(lines_df), "repartition", spy_repartition)
    result_df = gram_blocks.find_candidate_buckets(lines_df, Fraction(17, 20))
    buckets = {row["node"][0]: row["near"] for row in collect_dicts(result_df)}
    assert sorted(buckets) == [*range(5), *range(250, 255)]
    assert all(buckets[n] == buckets[250 + n] for n in range(5))
    assert 0 < sum(shuffled_text_counts) < len(lines)


def test_second_search_pass_skips_false_positive_candidates(spark, monkeypatch):
    # The lines and the typos in their near-duplicates are synthetic.
    rng = Random(11)
    vocabulary = ["".join(rng.choices("abcdefghijklmnop", k=3)) for _ in range(70)]
    lines = [" ".join(rng.choices(vocabulary, k=200)) for _ in range(600)]
    near_duplicates = [
        "".join("z" if pos % 7 == 6 else c for pos, c in enumerate(line))
        for line in lines[:5]
    ]
    original_search = gram_blocks._searched
    second_pass_rows = []

    def spy_search(df, threshold, *text_cols):
        if text_cols:
            second_pass_rows.extend(collect_sorted_tuples(df.select("line")))
        return original_search(df, threshold, *text_cols)

    monkeypatch.setattr(gram_blocks, "_searched", spy_search)
    texts = [
        "\n".join(lines),
        "\n".join(near_duplicates),
        "!\n".join(near_duplicates).upper(),
    ]
    result_df = drop_duplicate_lines(make_documents(spark, texts))
    assert_same_rows(
        collect_sorted_tuples(result_df), [(0, texts[0], 0), (1, "", 5), (2, "", 5)]
    )
    assert 0 < len(second_pass_rows) <= len(texts) * len(near_duplicates)
    second_pass_lines = gram_blocks._decompress_lines(
        pa.array([line for (line,) in second_pass_rows])
    )
    assert set(second_pass_lines.to_pylist()) <= {*lines[:5], *near_duplicates}


@settings(max_examples=500, deadline=None, database=None, derandomize=True)
@given(st.integers(), st.integers(1, 400), st.integers(0, 60))
def test_signature_filter_has_no_false_negatives_at_threshold(seed, length, n_edits):
    rng = Random(seed)
    original = edited = "".join(rng.choices("abcdé𠀋 ", k=length))
    for _ in range(n_edits):
        pos = rng.choice([0, len(edited), rng.randint(0, len(edited))])
        edited = (
            edited[:pos] + rng.choice(["", "z"]) + edited[pos + rng.randint(0, 1) :]
        )
    texts = sorted([original, edited], key=len)
    similarity = 1 - Fraction(edit_distance(original, edited), len(texts[1]))
    signatures = compute_line_signatures(pa.array(texts))
    sizes = np.array([len(text) for text in texts])
    assert passes_signature_filter(
        signatures, sizes, np.array([1]), np.array([0]), similarity
    ).all()


@pytest.mark.parametrize("length", [40, 64, 65, 300, 3_000])
def test_signature_filter_rejects_unrelated_lines_and_accepts_shifted_lines(length):
    rng, shift = Random(length), length * 15 // 200
    texts = [" ".join(random_words(rng, length)) for _ in range(30)]
    lines = [text[start : start + length] for start in (0, shift) for text in texts]
    left_indices, right_indices = np.divmod(np.arange(60**2), 60)
    signatures = compute_line_signatures(pa.array(lines))
    sizes = np.full(60, length)
    is_candidate = passes_signature_filter(
        signatures, sizes, left_indices, right_indices, Fraction(17, 20)
    )
    assert is_candidate.tolist() == (left_indices % 30 == right_indices % 30).tolist()


def test_handles_edge_case_rows(spark):
    long_line = " ".join(random_words(Random(2), 60_000))
    rows = [
        (1, None, None, 0),
        (2, "", "", 0),
        (3, "Sign up!\n\n---\nsign  UP\r\n---\n", "Sign up!\n\n---\n---\n", 1),
        (None, "SIGN UP\nmine", "mine", 1),
        (4, "sign up", "", 1),
        (5, "twice\nsign up", "twice", 1),
        (5, "twice\nsign up", "twice", 1),
        (6, "red green blue\nblue green red", "red green blue\nblue green red", 0),
        (7, long_line, long_line, 0),
        (8, f"{long_line} more\nend", "end", 1),
        (9, "again\n" * 30_000, "again\n", 29_999),
    ]
    ids, texts, *_ = zip(*rows)
    result_rows = collect_dicts(
        drop_duplicate_lines(
            with_conflicting_columns(make_documents(spark, texts, ids))
        )
    )
    actual = [(row["doc_id"], row["text"], row["lines_removed"]) for row in result_rows]
    assert_same_rows(actual, [(row[0], *row[2:]) for row in rows])
    assert_preserves_conflicting_columns(result_rows)
    assert drop_duplicate_lines(make_documents(spark, [])).count() == 0


def test_deduplicates_sample_dataset_and_retains_most_distinct_lines(
    spark, sample_dataset
):
    def get_normalized_lines(rows: list[dict]) -> list[str]:
        lines = pa.array(line for row in rows for line in row["text"].split("\n"))
        return [line for line in normalize_lines(lines).to_pylist() if line]

    input_lines = set(
        get_normalized_lines(read_stored_rows(sample_dataset, "documents"))
    )
    output_lines = get_normalized_lines(
        collect_dicts(line_dedup(spark, sample_dataset))
    )
    assert len(output_lines) == len(set(output_lines)) > 0.95 * len(input_lines)
    assert set(output_lines) < input_lines
