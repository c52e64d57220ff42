"""Remove exact and near-duplicate lines across a corpus.

Lines are normalized (lowercased, punctuation removed) and fingerprinted twice: by word SimHash and
by character n-grams. Two lines match if either fingerprint makes them a candidate pair and their
edit similarity, 1 - edit distance / longer length, meets the threshold. Only the first occurrence
in each connected component is kept. Fingerprinting is probabilistic: about 1% of pairs exactly at
the threshold are missed when their edits are evenly spread, and fewer otherwise.
"""

from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.arrays import (
    UNICODE_TABLE_LIMIT,
    Ragged,
    to_code_points,
    hash_rows,
    matrix_to_lists,
    unicode_categories,
    utf8,
)
from fleetlens.llm.columns import row_key, text_or_empty, with_computed_columns
from fleetlens.llm.edit_distance import edit_distances, is_within, may_be_similar
from fleetlens.llm.gram_blocks import (
    FINGERPRINT_BYTES,
    within_hamming_bound,
    compress_lines,
    compute_ngram_fingerprints,
    find_candidate_buckets,
)
from fleetlens.llm.linking import (
    Matcher,
    find_duplicates,
    make_size_bound,
    materialize_items,
)
from fleetlens.llm.outlines import compute_line_signatures
from fleetlens.llm.simhash import NUM_BLOCKS, simhash_blocks
from fleetlens.llm.words import as_fraction
from fleetlens.operators.graphs import local_connected_components
from fleetlens.operators.joins import lookup_join, bloom_filter, unique_column_name
from fleetlens.session import release_materialized, materialize, working_tables


def _build_normalization_table() -> np.ndarray:
    table = np.array(
        [
            ord(chr(code_point).lower()[0])
            for code_point in range(UNICODE_TABLE_LIMIT + 1)
        ],
        "<u4",
    )
    categories = unicode_categories()
    table[np.isin(categories.astype("U1"), ["P", "Z"]) | (categories == "Cc")] = ord(
        " "
    )
    return table


_NORMALIZATION_TABLE = _build_normalization_table()
_HEADER_BYTES = 8 * NUM_BLOCKS + FINGERPRINT_BYTES
# Upper bounds of the line length bins. A bin is compared as one batch if it has >= bound / 4 pairs.
_BATCH_LENGTHS = (64, 128, 256, 512, 1024, 2048, 4096)


def drop_duplicate_lines(
    docs: DataFrame,
    threshold: float = 0.85,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return every row with duplicate lines removed from its text and counted in `lines_removed`.

    Keeps the earliest occurrence in the document with the smallest id; null ids sort last. Lines
    are split on line feeds, may be of any length, and keep their order and content. Lines with only
    punctuation and whitespace are always kept, as are null and empty texts. A text that loses all
    its lines becomes empty. Rows with the same id and text count as one document and get the same
    result. An existing `lines_removed` column is replaced and all other columns are preserved.
    """
    key_col = unique_column_name(docs, "key")
    removed_col = unique_column_name(docs, "gone")
    with working_tables(docs.sparkSession) as keep:
        duplicates = _find_duplicate_lines(
            docs, as_fraction(threshold), id_col, text_col
        )
        duplicates = duplicates.groupBy(F.col("key.document").alias(key_col))
        duplicates = keep(
            duplicates.agg(F.sort_array(F.collect_set("key.number")).alias(removed_col))
        )

    def join_remaining_lines(lines: Column) -> Column:
        """Concatenate the slices of lines between the removed line numbers."""
        starts = F.array_prepend(
            F.transform(removed_col, lambda line_number: line_number + 1), 0
        )
        ends = F.array_append(removed_col, F.size(lines))
        slices = F.zip_with(
            starts, ends, lambda start, end: F.slice(lines, start + 1, end - start)
        )
        return F.array_join(F.flatten(slices), "\n")

    deduplicated_text = F.transform(
        F.array(_split_lines(text_col)), join_remaining_lines
    )[0]
    joined = lookup_join(
        docs.withColumn(key_col, row_key(id_col, text_col)), duplicates, [key_col]
    )
    return joined.withColumns(
        {
            text_col: F.when(F.col(removed_col).isNull(), F.col(text_col)).otherwise(
                deduplicated_text
            ),
            "lines_removed": F.coalesce(F.array_size(removed_col), F.lit(0)).cast(
                "bigint"
            ),
        }
    ).drop(key_col, removed_col)


def normalize_lines(lines: pa.Array) -> pa.Array:
    """Lowercase lines, collapse each run of punctuation and whitespace to one space, and trim."""
    chars = to_code_points(lines)
    normalized = _NORMALIZATION_TABLE.take(chars.values, mode="clip")
    np.copyto(normalized, chars.values, where=chars.values > UNICODE_TABLE_LIMIT)
    normalized = Ragged(normalized, chars.offsets)
    normalized = normalized.where(
        (normalized.values != ord(" ")) | normalized.changes()
    )
    joined = str(
        np.insert(normalized.values, normalized.offsets[1:-1], ord("\n")), "utf-32-le"
    )
    return pc.ascii_trim(pc.split_pattern(pa.array([joined]), "\n").flatten(), " ")


def _split_lines(text_col: str) -> Column:
    return F.split(text_or_empty(text_col), "\n")


def _find_duplicate_lines(
    docs: DataFrame, threshold: Fraction, id_col: str, text_col: str
) -> DataFrame:
    """Return the `key` (document, line number) of each line that is not first in its component."""
    texts = docs.select(row_key(id_col, text_col), F.col(text_col)).toDF(
        "document", "text"
    )

    def explode_lines(df: DataFrame) -> DataFrame:
        df = df.select(
            "document", F.posexplode(_split_lines("text")).alias("number", "line")
        )
        return df.select(F.struct("document", "number").alias("key"), "line")

    def compute_simhash_columns(batch: pa.Array) -> list:
        batch = normalize_lines(batch)
        return [
            hash_rows(utf8(batch)),
            pc.utf8_length(batch),
            matrix_to_lists(simhash_blocks(batch)),
        ]

    def compute_fingerprint_columns(batch: pa.Array) -> list:
        batch = normalize_lines(batch)
        fingerprints = [row.tobytes() for row in compute_ngram_fingerprints(batch)]
        return [
            hash_rows(utf8(batch)),
            pc.utf8_length(batch),
            pa.array(fingerprints),
            compute_line_signatures(batch),
        ]

    def hash_and_compress(batch: pa.Array) -> list:
        batch = normalize_lines(batch)
        return [hash_rows(utf8(batch)), compress_lines(batch)]

    def with_line_hash(df: DataFrame) -> DataFrame:
        return df.select(F.col("line").alias("raw"), F.xxhash64("line").alias("line"))

    def load_compressed_lines(line_hashes: DataFrame) -> DataFrame:
        candidate_lines = bloom_filter(
            with_line_hash(explode_lines(texts)), line_hashes, "line"
        ).distinct()
        compressed = with_computed_columns(
            candidate_lines, F.col("raw"), hash_and_compress, "node binary, line binary"
        )
        return compressed.select("node", "line").dropDuplicates(["node"])

    def serialize_payloads(batch: pa.Array) -> list:
        batch = normalize_lines(batch)
        fingerprints = np.hstack(
            [simhash_blocks(batch).view(np.uint8), compute_ngram_fingerprints(batch)]
        )
        headers = [row.tobytes() for row in fingerprints]
        return [
            pc.binary_join_element_wise(pa.array(headers), batch.cast(pa.binary()), b"")
        ]

    def load_payloads(keys: DataFrame) -> DataFrame:
        doc_lines = explode_lines(
            bloom_filter(texts, keys.select("key.document"), "document")
        )
        candidate_lines = bloom_filter(doc_lines, keys, "key")
        return with_computed_columns(
            candidate_lines, F.col("line"), serialize_payloads, "payload binary"
        ).drop("line")

    def verify(payloads: pa.Array) -> np.ndarray:
        return _connect(payloads.to_pylist(), threshold)

    schema = "node binary, size bigint, fingerprint binary, outline binary"
    distinct_lines = with_line_hash(explode_lines(texts).select("line").distinct())
    fingerprinted = with_computed_columns(
        distinct_lines, F.col("raw"), compute_fingerprint_columns, schema
    )
    ngram_buckets = find_candidate_buckets(
        fingerprinted, threshold, load_compressed_lines
    )

    schema = "node binary, size bigint, buckets array<bigint>"
    matcher = Matcher(make_size_bound(threshold), load_payloads, verify)
    hashed_lines = with_computed_columns(
        explode_lines(texts), F.col("line"), compute_simhash_columns, schema
    )
    hashed_lines = materialize(hashed_lines.drop("line"))
    buckets = F.coalesce(F.concat("buckets", "near"), "buckets")
    items = materialize_items(
        lookup_join(hashed_lines, ngram_buckets, ["node"]).withColumn(
            "buckets", buckets
        )
    )
    release_materialized(hashed_lines)
    return find_duplicates(items, matcher)


def _connect(payloads: list[bytes], threshold: Fraction) -> np.ndarray:
    """Return the smallest index in each line's component, skipping already connected pairs."""
    headers = b"".join(payload[:_HEADER_BYTES] for payload in payloads)
    blocks = np.frombuffer(headers, np.int64).reshape(len(payloads), -1)[:, :NUM_BLOCKS]
    fingerprints = np.frombuffer(headers, np.uint8).reshape(len(payloads), -1)[
        :, -FINGERPRINT_BYTES:
    ]
    lines = [payload[_HEADER_BYTES:].decode() for payload in payloads]
    roots = np.arange(len(lines))
    lengths = np.array([len(line) for line in lines])
    deferred_pairs = []
    max_edits = (
        lengths * (threshold.denominator - threshold.numerator) // threshold.denominator
    )

    def union_if_similar(i: int, j: int) -> bool:
        edit_limit = int(max(max_edits[i], max_edits[j]))
        if is_similar := is_within(lines[i], lines[j], edit_limit):
            low, high = sorted(roots[[i, j]])
            roots[roots == high] = low
        return is_similar

    # Near duplicates match on the first try. Templated lines rarely do, so many pairs are deferred.
    for i in range(1, len(lines)):
        shares_block = (blocks[:i] == blocks[i]).any(axis=1)
        candidates = np.flatnonzero(
            shares_block
            | within_hamming_bound(fingerprints[:i], fingerprints[i], threshold)
        )
        while len(candidates) and union_if_similar(i, candidates[0]):
            candidates = candidates[roots[candidates] != roots[i]]
        if len(candidates) > 1:
            deferred_pairs.append(i * len(lines) + candidates[1:])
    if not deferred_pairs:
        return roots

    texts = pa.array(lines)
    pairs = np.array(np.divmod(np.concatenate(deferred_pairs), len(lines)))
    longer, shorter = pairs = np.where(
        lengths[pairs[0]] < lengths[pairs[1]], pairs[::-1], pairs
    )
    within_length_bound = lengths[longer] - lengths[shorter] <= max_edits[longer]
    pairs = pairs[:, within_length_bound & (roots[longer] != roots[shorter])]
    if pairs.shape[1] > len(lines):
        pairs = pairs[:, may_be_similar(texts, *pairs, threshold)]
    length_bins = np.searchsorted(_BATCH_LENGTHS, lengths[pairs[0]])
    for bin_index, max_length in enumerate(_BATCH_LENGTHS):
        if 4 * (in_bin := length_bins == bin_index).sum() >= max_length:
            batch = pairs[:, in_bin]
            pairs = pairs[:, ~in_bin]
            length_bins = length_bins[~in_bin]
            is_similar = edit_distances(texts, *batch) <= max_edits[batch[0]]
            roots[:] = local_connected_components(
                len(roots), *roots[batch[:, is_similar]]
            )[roots]
    for i, j in pairs.T.tolist():
        if roots[i] != roots[j]:
            union_if_similar(i, j)
    return roots
