"""MinHash document fingerprints and near-duplicate detection with LSH banding.

A text's shingles are permuted by many universal hash functions, and its signature holds the minimum
under each. The fraction of positions at which two signatures agree estimates the Jaccard
similarity of the texts (Broder, "On the Resemblance and Containment of Documents", 1997).
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.arrays import (
    Ragged,
    hash_rows,
    matrix_to_lists,
    mix64,
    generate_odd_multipliers,
)
from fleetlens.llm.columns import text_or_empty, with_computed_columns
from fleetlens.llm.jaccard import assign_clusters, to_keyed_texts
from fleetlens.llm.linking import Matcher, make_size_bound
from fleetlens.llm.words import as_fraction, first_similar, build_shingle_sets
from fleetlens.operators.joins import bloom_filter

NUM_PERMUTATIONS = 128


def compute_signatures(shingle_sets: Ragged, permutations: int) -> np.ndarray:
    """Return a row of 32-bit multiply-add-shift MinHash values per set; all bits set if empty."""
    multipliers = generate_odd_multipliers(permutations, seed=3)
    increments = generate_odd_multipliers(permutations, seed=4)
    starts = shingle_sets.starts
    permuted = np.empty_like(shingle_sets.values)
    min_hashes = np.empty((permutations, len(starts)), np.uint64)
    for multiplier, increment, row in zip(multipliers, increments, min_hashes):
        np.multiply(shingle_sets.values, multiplier, out=permuted)
        permuted += increment
        np.minimum.reduceat(permuted, starts, out=row)
    signatures = np.full((len(shingle_sets), permutations), 2**32 - 1, np.uint32)
    signatures[shingle_sets.lengths > 0] = min_hashes.T >> 32
    return signatures


def hash_bands(signatures: np.ndarray, band_rows: int) -> np.ndarray:
    """Split each signature into LSH bands of `band_rows` values and hash each band."""
    banded_length = signatures.shape[1] // band_rows * band_rows
    weighted = signatures[:, :banded_length] * generate_odd_multipliers(
        banded_length, seed=5
    )
    return mix64(weighted.reshape(len(signatures), -1, band_rows).sum(axis=2)).view(
        np.int64
    )


def with_fingerprint(
    docs: DataFrame,
    width: int = 5,
    permutations: int = NUM_PERMUTATIONS,
    text_col: str = "text",
    fingerprint_col: str = "fingerprint",
) -> DataFrame:
    """Add or replace a column with each full text's MinHash signature, four bytes per permutation.

    Uses the same shingles as `jaccard_classes`. A fingerprint depends only on its text and is
    deterministic across runs. Null texts and texts without words share one fingerprint.
    """

    def compute_fingerprints(texts: pa.Array) -> list:
        signatures = compute_signatures(
            build_shingle_sets(texts, width), permutations
        ).astype(">u4")
        return [[signature.tobytes() for signature in signatures]]

    return with_computed_columns(
        docs,
        text_or_empty(text_col),
        compute_fingerprints,
        f"`{fingerprint_col}` binary",
    )


def fingerprint_similarity(left_col: str, right_col: str) -> Column:
    """Return the fraction of positions at which two fingerprints agree, or null if either is null."""
    signatures = (
        F.regexp_extract_all(F.hex(col_name), F.lit(".{8}"), 0)
        for col_name in (left_col, right_col)
    )
    matches = F.array_remove(
        F.zip_with(*signatures, lambda left, right: left == right), False
    )
    return 4 * F.array_size(matches) / F.length(left_col)


def minhash_classes(
    docs: DataFrame,
    threshold: float = 0.8,
    width: int = 5,
    permutations: int = NUM_PERMUTATIONS,
    band_rows: int = 5,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Approximate `jaccard_classes`, edge cases included, using only pairs that share an LSH band.

    Every match is verified on the full shingle sets. With the default 25 bands of 5 rows, the
    false negative rate is 1 in 20,000 at a similarity of 0.8, and 1 in 5 billion at 0.9.
    """
    if not 0 < band_rows <= permutations:
        raise ValueError(
            "A band needs at least one row, and no more than there are permutations"
        )
    threshold_fraction = as_fraction(threshold)
    texts = to_keyed_texts(docs, id_col, text_col)

    def compute_lsh_columns(batch: pa.Array) -> list:
        shingle_sets = build_shingle_sets(batch, width)
        band_hashes = hash_bands(
            compute_signatures(shingle_sets, permutations), band_rows
        )
        return [
            hash_rows(shingle_sets),
            shingle_sets.lengths,
            matrix_to_lists(band_hashes),
        ]

    verify = partial(first_similar, width=width, threshold=threshold_fraction)
    schema = "node binary, size bigint, buckets array<bigint>"
    items = with_computed_columns(texts, F.col("payload"), compute_lsh_columns, schema)
    matcher = Matcher(
        make_size_bound(threshold_fraction),
        lambda keys: bloom_filter(texts, keys, "key"),
        verify,
    )
    return assign_clusters(items, matcher, id_col)
