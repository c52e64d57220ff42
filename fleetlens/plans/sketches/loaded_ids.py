"""Bloom filter for approximate membership tests on loaded event ids.

The split-block Bloom filter (Putze, Sanders and Singler, 2007) is stored as a table with one row
per block, so it is built by an aggregation, probed by a join, and never collected on one node.
When the latest layer is full, a larger one is appended (Almeida et al., "Scalable Bloom Filters",
2007). A full layer has a false positive rate of about 0.1%.
"""

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.sources.datasets import load
from fleetlens.sources.namespace import Namespace

SUMMARY_TABLE = "loaded_id_summary"

_WORD_COLUMNS = [f"word_{index}" for index in range(8)]
_SCHEMA = ", ".join(
    f"{name} bigint" for name in ("layer", "blocks", "ids", "block", *_WORD_COLUMNS)
)
# A block takes 72 bytes, so the whole filter uses at most 3.6 bytes per id.
_MIN_IDS_PER_BLOCK = 20
_MAX_IDS_PER_BLOCK = 32


def add_loaded_ids(namespace: Namespace, events: DataFrame) -> None:
    """Insert the ids in `events` into the stored Bloom filter without rereading earlier events."""
    table = namespace.table(SUMMARY_TABLE)
    bloom_filter = table.read_or_empty(_SCHEMA)
    ids = events.select("event_id").dropna()
    layer, num_blocks, num_ids = _choose_layer(
        _collect_layer_stats(bloom_filter), ids.count()
    )

    new_masks = ids.select(
        _block_index(F.lit(num_blocks)).alias("block"), *_bit_masks()
    )
    stored_masks = bloom_filter.where(F.col("layer") == layer).select(
        *new_masks.columns
    )
    merged = (
        new_masks.union(stored_masks)
        .groupBy("block")
        .agg(*(F.bit_or(w).alias(w) for w in _WORD_COLUMNS))
    )
    metadata = {"layer": layer, "blocks": num_blocks, "ids": num_ids}
    layer_rows = merged.withColumns(
        {name: F.lit(n).cast("bigint") for name, n in metadata.items()}
    )
    table.replace_partitions(layer_rows, "layer")


def probe_loaded_ids(namespace: Namespace, events: DataFrame) -> DataFrame:
    """Return each distinct event id with its row count (`copies`) and a `maybe_loaded` flag.

    The flag can have false positives but no false negatives.
    """
    bloom_filter = namespace.table(SUMMARY_TABLE).read()
    layer_sizes = F.lit([n for _, n, _ in _collect_layer_stats(bloom_filter)]).cast(
        "array<bigint>"
    )
    probes = (
        events.where(F.col("event_id").isNotNull())
        .groupBy("event_id")
        .agg(F.count("*").alias("copies"))
        .select("*", F.posexplode_outer(layer_sizes).alias("layer", "blocks"))
        .withColumn("block", _block_index(F.col("blocks")))
    )
    bit_checks = (
        F.col(word).bitwiseAND(mask) != 0
        for word, mask in zip(_WORD_COLUMNS, _bit_masks())
    )
    in_layer = F.coalesce(
        reduce(lambda acc, check: acc & check, bit_checks), F.lit(False)
    )
    return (
        probes.join(
            bloom_filter.select("layer", "block", *_WORD_COLUMNS),
            ["layer", "block"],
            "left",
        )
        .groupBy("event_id", "copies")
        .agg(F.some(in_layer).alias("maybe_loaded"))
    )


def _collect_layer_stats(bloom_filter: DataFrame) -> list[tuple[int, int, int]]:
    """Collect (layer index, block count, id count) for each layer, in order.

    Layers grow by more than 50% each, so the result stays small.
    """
    return sorted(
        map(tuple, bloom_filter.select("layer", "blocks", "ids").distinct().collect())
    )


def _choose_layer(
    layers: list[tuple[int, int, int]], num_new_ids: int
) -> tuple[int, int, int]:
    """Return the target layer's index, block count and id count after inserting the new ids."""
    if layers:
        layer, num_blocks, num_ids = layers[-1]
        if num_ids + num_new_ids <= _MAX_IDS_PER_BLOCK * num_blocks:
            return layer, num_blocks, num_ids + num_new_ids
    total_ids = num_new_ids + sum(num_ids for _, _, num_ids in layers)
    block_budget = total_ids // _MIN_IDS_PER_BLOCK - sum(
        num_blocks for _, num_blocks, _ in layers
    )
    return (
        len(layers),
        max(block_budget, math.ceil(num_new_ids / _MAX_IDS_PER_BLOCK), 1),
        num_new_ids,
    )


def _block_index(num_blocks: Column) -> Column:
    return F.pmod(F.xxhash64("event_id"), num_blocks)


def _bit_masks() -> list[Column]:
    """Return a single-bit mask per word, each selected by six bits of a second hash of the id."""
    return [
        F.expr(
            f"shiftleft(1L, int(shiftright(xxhash64(1, event_id), {6 * index}) & 63)) AS {word}"
        )
        for index, word in enumerate(_WORD_COLUMNS)
    ]


def approx_loaded_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a Bloom filter from a dataset's history and probe it with the bronze event ids."""
    namespace = Namespace.temporary(spark)
    add_loaded_ids(namespace, load(spark, data_dir, "silver_history"))
    return probe_loaded_ids(namespace, load(spark, data_dir, "bronze_events"))
