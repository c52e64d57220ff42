"""Deduplicate rows within a batch and against previously stored data."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.operators.joins import bloom_filter, bloom_filter_complement
from fleetlens.operators.sizing import fits_broadcast

COPY_COUNT_COL = "_copies"

# Caps the Bloom filter at 32 MB, a 1% false positive rate for a batch of 20 million rows.
_SCREEN_WORDS = 2**22


def deduplicate(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Keep the first row per key by `order` (nulls first), with the group size in COPY_COUNT_COL.

    The remaining columns break ties, so the result is deterministic. Uses an aggregation instead of
    a window so that duplicates of a hot key are combined before the shuffle.
    """
    other_cols = [name for name in rows.columns if name not in (*keys, *order)]
    first_row = F.min(F.struct(*order, *other_cols)).alias("_first")
    grouped = rows.groupBy(*keys).agg(first_row, F.count("*").alias(COPY_COUNT_COL))
    return grouped.select(*keys, "_first.*", COPY_COUNT_COL).select(
        *rows.columns, COPY_COUNT_COL
    )


def drop_existing_keys(
    rows: DataFrame, existing: DataFrame, key: str, source: DataFrame | None = None
) -> DataFrame:
    """Return the rows whose key is null or absent from `existing`. Keys in `rows` must be unique.

    To avoid shuffling a large history, `existing` is prefiltered by broadcasting the incoming key
    hashes if they fit, or else by a bounded Bloom filter. Only candidate matches are shuffled for
    the exact anti join. If `rows` derives from a DataFrame that is cheaper to read, pass that as
    `source` to take the incoming keys from it.
    """
    candidates = prefilter_existing_keys(existing, source or rows, key)
    return rows.join(candidates.hint("merge"), key, "left_anti").select(*rows.columns)


def prefilter_existing_keys(
    existing: DataFrame, incoming: DataFrame, key: str
) -> DataFrame:
    """Return existing keys found in `incoming`, plus false positives, without shuffling them."""
    existing = existing.select(key).dropna()
    incoming = incoming.select(key)
    if fits_broadcast(hashes := incoming.select(F.xxhash64(key).alias("_hash"))):
        return existing.join(
            F.broadcast(hashes), F.xxhash64(key) == F.col("_hash"), "left_semi"
        )
    return bloom_filter(existing, incoming, key, _SCREEN_WORDS)


def bloom_anti_join(rows: DataFrame, excluded: DataFrame, key: str) -> DataFrame:
    """Anti join on `key`, shuffling only Bloom filter matches. Best when few rows are excluded."""
    excluded = excluded.select(key)
    unmatched = bloom_filter(rows, excluded, key, _SCREEN_WORDS).join(
        excluded, key, "left_anti"
    )
    return bloom_filter_complement(rows, excluded, key, _SCREEN_WORDS).unionByName(
        unmatched
    )
