"""Exact Jaccard similarity join on word shingles, implemented as a grouped prefix join.

Shingles are globally ordered by ascending frequency. Two sets can meet the threshold only if their
short prefixes share a shingle early enough for the remaining shingles to provide the required
overlap. Documents with the same prefix and size are grouped, pairs of groups are pruned by these
prefix and positional filters, and the remaining candidates are verified on their full shingle
sets (Bouros, Ge and Mamoulis, "Spatio-Textual Similarity Joins", 2012).

In a large corpus most prefixes share some shingle by chance, so each prefix is extended by a tenth
of its set size and the required prefix overlap increases accordingly (Wang, Li and Feng, "Can
We Beat the Prefix Filtering?", 2012). Shingles are compared by 64-bit hashes.
"""

from collections.abc import Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.arrays import Ragged, hash_rows
from fleetlens.llm.columns import (
    limit_arrow_batch_bytes,
    iter_batches,
    release_memory,
    row_key,
    text_or_empty,
    with_computed_columns,
)
from fleetlens.llm.linking import (
    Matcher,
    find_all_links,
    find_duplicates,
    materialize_items,
)
from fleetlens.llm.words import (
    as_fraction,
    first_similar,
    build_shingle_sets,
    similar_sets,
)
from fleetlens.operators.joins import lookup_join, bloom_filter, unique_column_name
from fleetlens.session import materialize, working_tables

_NUM_COUNTERS = 2**22
_NUM_STRIPES = 256
_SHINGLES_PER_EXTRA = 10


def jaccard_classes(
    docs: DataFrame,
    threshold: float = 0.8,
    width: int = 5,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Cluster near-duplicates, returning each row's id, `n_shingles`, `component_id` and `kept`.

    Two documents match if the Jaccard similarity of their sets of `width`-word shingles is at least
    the threshold. `component_id` is the smallest id in a document's connected component, and `kept`
    flags the document with that id. No match is missed, regardless of text length or cluster size.

    Text is split on ASCII whitespace, and A to Z are lowercased. A text with fewer than `width`
    words forms one shingle. Null texts and texts without words match nothing. Rows that share an id
    are evaluated separately by text, identical rows get identical results, and null ids sort last.
    Other columns are not read.
    """
    texts = to_keyed_texts(docs, id_col, text_col)
    return assign_clusters(
        *_build_prefix_search(texts, as_fraction(threshold), width), id_col
    )


def drop_near_duplicates(
    docs: DataFrame,
    threshold: float = 0.8,
    width: int = 5,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep the row with the smallest id in each `jaccard_classes` cluster, with all its columns.

    Ties between rows that have the same id and text but differ elsewhere are broken arbitrarily.
    """
    key_col = unique_column_name(docs, "key")
    texts = to_keyed_texts(docs, id_col, text_col)
    items, matcher = _build_prefix_search(texts, as_fraction(threshold), width)
    with working_tables(docs.sparkSession) as persist:
        duplicate_keys = persist(
            find_duplicates(materialize_items(items), matcher)
            .select("key")
            .distinct()
            .toDF(key_col)
        )
    distinct_docs = docs.withColumn(key_col, row_key(id_col, text_col)).dropDuplicates(
        [key_col]
    )
    return distinct_docs.join(duplicate_keys, key_col, "left_anti").drop(key_col)


def find_similar_pairs(
    docs: DataFrame,
    threshold: float = 0.8,
    width: int = 5,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each pair matched by `jaccard_classes` once: `left_id`, `right_id` and `similarity`.

    Among documents with identical shingle sets, the one with the smallest id is the representative,
    and the others are paired only with it. `left_id` is the smaller id of each pair.
    """
    threshold_fraction = as_fraction(threshold)

    def find_pairs(batch: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        return similar_sets(build_shingle_sets(batch, width), threshold_fraction)

    items, matcher = _build_prefix_search(
        to_keyed_texts(docs, id_col, text_col), threshold_fraction, width
    )
    with working_tables(docs.sparkSession) as persist:
        pairs = find_all_links(materialize_items(items), matcher, find_pairs).select(
            "key.id", "other.id", "value"
        )
        return persist(pairs.toDF("left_id", "right_id", "similarity"))


def to_keyed_texts(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Select each document's row key as `key` and its text as `payload`."""
    key = row_key(id_col, text_col)
    return docs.select(key.alias("key"), text_or_empty(text_col).alias("payload"))


def assign_clusters(items: DataFrame, matcher: Matcher, id_col: str) -> DataFrame:
    """Match document items and assign each to its connected component."""
    representative = F.coalesce("leader", "key")
    with working_tables(items.sparkSession) as persist:
        items = materialize_items(items)
        duplicates = materialize(find_duplicates(items, matcher).distinct())
        return persist(
            lookup_join(items.select("key", "size"), duplicates, ["key"]).select(
                F.col("key.id").alias(id_col),
                F.col("size").alias("n_shingles"),
                representative["id"].alias("component_id"),
                (F.col("key") == representative).alias("kept"),
            )
        )


def _build_prefix_search(
    texts: DataFrame, threshold: Fraction, width: int
) -> tuple[DataFrame, Matcher]:
    """Build items bucketed by prefix shingles and a matcher to filter and verify candidates."""
    ranks = _compute_frequency_ranks(texts.select("payload"), width)
    numerator = threshold.numerator
    denominator = threshold.denominator

    def compute_item_columns(batch: pa.Array) -> list:
        sets = build_shingle_sets(batch, width)
        return [
            hash_rows(sets),
            sets.lengths,
            _select_prefixes(sets, ranks, threshold).to_lists(np.int64),
        ]

    def max_candidate_size(size: Column, position: Column) -> Column:
        # The overlap must reach t / (1 + t) of the combined size using only the remaining shingles.
        return (
            F.call_function(
                "div", (size - position) * (numerator + denominator), F.lit(numerator)
            )
            - size
        )

    def min_prefix_overlap(size: Column) -> Column:
        return 1 + F.call_function(
            "div", size * numerator, F.lit(denominator * _SHINGLES_PER_EXTRA)
        )

    verify = partial(first_similar, width=width, threshold=threshold)
    schema = "node binary, size bigint, buckets array<bigint>"
    items = with_computed_columns(texts, F.col("payload"), compute_item_columns, schema)
    return items, Matcher(
        max_candidate_size,
        lambda keys: bloom_filter(texts, keys, "key"),
        verify,
        min_prefix_overlap,
    )


def _select_prefixes(sets: Ragged, ranks: np.ndarray, threshold: Fraction) -> Ragged:
    """Select each set's rarest shingles: one more than a match may lack, plus the extension."""
    max_missing = (
        sets.lengths
        * (threshold.denominator - threshold.numerator)
        // threshold.denominator
    )
    lengths = np.minimum(
        max_missing + 1 + sets.lengths // _SHINGLES_PER_EXTRA, sets.lengths
    )
    frequencies = Ragged(ranks[_counter_index(sets.values)], sets.offsets)
    prefixes = [
        shingles[np.argsort(frequency, kind="stable")[:length]]
        for shingles, frequency, length in zip(sets, frequencies, lengths)
    ]
    return Ragged.of_lengths(np.concatenate(prefixes), lengths)


def _compute_frequency_ranks(texts: DataFrame, width: int) -> np.ndarray:
    """Rank a fixed number of hashed counters by the document frequency of their shingles.

    All shingles of all documents are counted. Counter collisions make the order approximate, which
    can add candidates but never misses a match, because every document uses the same order.
    """

    def count_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counters = np.zeros(_NUM_COUNTERS, np.uint32)
        for batch in batches:
            for chunk in iter_batches(batch["payload"]):
                np.add.at(
                    counters,
                    _counter_index(build_shingle_sets(chunk, width).values),
                    np.uint32(1),
                )
        for stripe, counts in enumerate(counters.reshape(_NUM_STRIPES, -1)):
            if counts.any():
                yield pa.record_batch(
                    {"stripe": [stripe], "counts": [counts.tobytes()]}
                )
        del counters, counts
        release_memory()

    def merge_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = {}
        for batch in batches:
            for stripe, counts in zip(batch["stripe"].to_pylist(), batch["counts"]):
                counts = np.frombuffer(counts.as_buffer(), np.uint32)
                sums[stripe] = sums.get(stripe, np.int64(0)) + counts
        for stripe, counts in sums.items():
            clipped = np.minimum(counts, 2**32 - 1).astype(np.uint32)
            yield pa.record_batch({"stripe": [stripe], "counts": [clipped.tobytes()]})

    limit_arrow_batch_bytes(texts.sparkSession)
    schema = "stripe bigint, counts binary"
    stripe_counts = (
        texts.mapInArrow(count_shingles, schema)
        .repartition("stripe")
        .mapInArrow(merge_counts, schema)
    )
    totals = np.zeros((_NUM_STRIPES, _NUM_COUNTERS // _NUM_STRIPES), np.uint32)
    for stripe, counts in stripe_counts.collect():
        totals[stripe] = np.frombuffer(counts, np.uint32)
    distinct_counts = np.unique(totals)[: 2**16 - 1]
    return np.concatenate(
        [np.searchsorted(distinct_counts, row).astype(np.uint16) for row in totals]
    )


def _counter_index(shingles: np.ndarray) -> np.ndarray:
    return shingles.view(np.int64) & (_NUM_COUNTERS - 1)
