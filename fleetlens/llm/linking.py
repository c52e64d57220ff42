"""Find connected components of similar items from shared buckets, without enumerating pairs.

Prefix tokens, signature bands and fingerprint blocks all act as buckets (blocking keys): two items
can match only if they share one. A bucket may hold a third of a corpus, so its pairs are never
materialized. Instead, items are partitioned into *cells* of bounded size, and a task verifies each
cell and returns a spanning forest.

1. Exact duplicates collapse into one *node*; nodes with the same size and buckets form a *group*.
2. Each node is verified within its largest bucket, its *home*. Oversized buckets are split into
   cells, and their nodes are also assigned to one extra cell each, which connects a cluster of
   near duplicates with work linear in its size.
3. Groups that still share a bucket with another component, and pass the size filter against it,
   are expanded to their nodes and verified against it, cell by cell. This makes the result exact.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlens.llm.columns import release_memory
from fleetlens.operators.graphs import connected_components
from fleetlens.operators.joins import lookup_join, bloom_filter
from fleetlens.session import materialize, materialize_iteration

MAX_CELL_NODES_SETTING = "spark.fleetlens.cellNodes"
MAX_CELL_NODES = 512
MAX_CELL_BYTES = 2 * 2**20
_LINKS_PER_BATCH = 100_000
# Sentinel `family` id for the pool of all small comparison groups.
_POOL_ID = 0

# Maps one cell's payloads to edges, as arrays of left indices, right indices and values.
PairFinder = Callable[[pa.Array], tuple[np.ndarray, np.ndarray, np.ndarray]]


@dataclass(frozen=True)
class Matcher:
    """Callbacks that adapt the search to a similarity measure.

    reach     Given an item's size and a bucket's position in its list, returns the maximum size of
              a matching item for which this is the first shared bucket.
    payloads  Given a DataFrame of `key`s, returns `key` and `payload` rows for at least those keys.
    verify    Given one cell's payloads, returns the smallest index in each payload's component.
    quorum    Given an item's size, returns the minimum number of buckets shared with any match.
    """

    reach: Callable[[Column, Column], Column]
    payloads: Callable[[DataFrame], DataFrame]
    verify: Callable[[pa.Array], np.ndarray]
    quorum: Callable[[Column], Column] | None = None


def make_size_bound(threshold: Fraction) -> Callable[[Column, Column], Column]:
    """Build a `Matcher.reach` for any similarity bounded above by smaller size / larger size."""
    numerator = threshold.numerator
    denominator = threshold.denominator
    return lambda size, position: F.call_function(
        "div", size * denominator, F.lit(numerator)
    )


def materialize_items(items: DataFrame) -> DataFrame:
    """Materialize each item's `key`, `node` (content hash), `size`, `buckets` and derived `group`."""
    group = F.xxhash64("size", "buckets").alias("group")
    return materialize(items.select("key", "node", "size", "buckets", group))


def find_duplicates(items: DataFrame, matcher: Matcher) -> DataFrame:
    """Return each `key` connected to a smaller one, with its component's smallest key as `leader`.

    Expects materialized items; those of size 0 never match anything. Call within `working_tables`.
    """
    candidates, nodes, postings = _find_candidates(items, matcher)
    representatives = find_representatives(
        nodes,
        _find_components(
            _get_nodes_with_postings(nodes, postings, matcher), postings, matcher
        ),
    )
    labeled = lookup_join(candidates, representatives, ["node"], "inner")
    return labeled.where("key != leader").select("key", "leader")


def find_all_links(items: DataFrame, matcher: Matcher, find: PairFinder) -> DataFrame:
    """Return every edge as `key` (the smaller key), `other` and `value`.

    Use this when the components from `find_duplicates` are not enough. Only the first of a node's
    exact duplicates is compared; the rest link to it with a value of 1. Both the work and the
    output are quadratic in cluster size. Call within `working_tables`.
    """
    candidates, nodes, postings = _find_candidates(items, matcher)
    members = _get_nodes_with_postings(nodes, postings, matcher)
    singleton_cols = {
        "component": F.xxhash64("node"),
        "family": F.col("home"),
        "settled": F.lit(False),
    }
    assigned_nodes = members.drop("payload").withColumns(
        singleton_cols | {"is_large": F.lit(False)}
    )
    pending = _find_pending_comparisons(assigned_nodes, postings)
    endpoints = F.least("node", "other").alias("node"), F.greatest(
        "node", "other"
    ).alias("other_node")
    edges = materialize(
        _meet(pending, members, find).select(*endpoints, "value").distinct()
    )

    node_keys = nodes.select("node", "key")
    edges = lookup_join(edges, node_keys, ["node"], "inner")
    edges = lookup_join(
        edges, node_keys.toDF("other_node", "other"), ["other_node"], "inner"
    )
    exact_duplicates = lookup_join(
        candidates.withColumnRenamed("key", "other"), node_keys, ["node"], "inner"
    )
    exact_duplicates = exact_duplicates.where("key != other").select(
        "key", "other", F.lit(1.0).alias("value")
    )
    ordered_keys = F.least("key", "other"), F.greatest("key", "other")
    return exact_duplicates.distinct().union(edges.select(*ordered_keys, "value"))


def find_representatives(nodes: DataFrame, components: DataFrame) -> DataFrame:
    """Map each node with edges or exact duplicates to its component's smallest `key`, as `leader`."""
    linked = nodes.join(components, "node", "left").where(
        "component IS NOT NULL OR copies > 1"
    )
    component = F.coalesce("component", "node").alias("component")
    linked = materialize(linked.select("node", "key", component))
    representatives = linked.groupBy("component").agg(F.min("key").alias("leader"))
    return materialize(
        lookup_join(linked, representatives, ["component"]).select("node", "leader")
    )


def _find_candidates(
    items: DataFrame, matcher: Matcher
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return the items that may have duplicates, their nodes, and their groups' postings."""
    non_empty = items.where("size > 0")
    is_single_node = F.min(F.xxhash64("node")) == F.max(F.xxhash64("node"))
    member_count = F.when(is_single_node, 1).otherwise(F.count("*")).alias("members")
    groups = non_empty.groupBy("group", "size", "buckets").agg(
        member_count, F.count("*").alias("items")
    )
    groups = materialize(groups)
    postings = _build_shared_postings(groups, matcher)

    candidate_groups = (
        groups.where("items > 1").select("group").union(postings.select("group"))
    )
    candidates = materialize_iteration(
        groups,
        bloom_filter(non_empty.drop("size", "buckets"), candidate_groups, "group"),
    )
    min_key = F.min("key").alias("key")
    copy_count = F.count("*").alias("copies")
    return (
        candidates,
        materialize(candidates.groupBy("node", "group").agg(min_key, copy_count)),
        postings,
    )


def _build_shared_postings(groups: DataFrame, matcher: Matcher) -> DataFrame:
    """Return one row per group and bucket that may hold a match, with the bucket size as `crowd`."""
    postings = groups.select("*", F.posexplode("buckets").alias("position", "bucket"))
    bucket_stats = postings.groupBy("bucket").agg(
        F.sum("members").alias("crowd"), F.min("size").alias("smallest")
    )
    bucket_stats = materialize(bucket_stats.where("crowd > 1"))
    size_bound = matcher.reach(F.col("size"), F.col("position")).alias("reach")
    postings = bloom_filter(
        postings.select("bucket", "group", "size", size_bound), bucket_stats, "bucket"
    )
    shared = lookup_join(postings, bucket_stats, ["bucket"], "inner")
    if matcher.quorum:
        counted = shared.withColumn(
            "shared", F.count("*").over(Window.partitionBy("group"))
        )
        shared = counted.where(F.col("shared") >= matcher.quorum(F.col("size"))).drop(
            "shared"
        )
    return materialize(shared.where("reach >= smallest").drop("smallest"))


def _get_nodes_with_postings(
    nodes: DataFrame, postings: DataFrame, matcher: Matcher
) -> DataFrame:
    """Return the nodes that have postings, with their `payload`, `load` and assigned buckets.

    `home` is a node's largest bucket and `away` is an optional bucket chosen by hash.
    """
    max_cell_nodes, small_size_limit = _get_cell_limits(nodes.sparkSession)
    hash_rank = F.when(F.col("crowd") > small_size_limit, F.xxhash64("bucket", "group"))
    group_buckets = postings.groupBy("group").agg(
        F.max(F.struct("crowd", "bucket"))["bucket"].alias("home"),
        F.min_by("bucket", hash_rank).alias("away"),
    )
    candidate_nodes = materialize(lookup_join(nodes, group_buckets, ["group"], "inner"))
    # A node's load is the fraction of a cell's capacity that it uses.
    load = F.greatest(
        F.octet_length("payload") / MAX_CELL_BYTES, F.lit(1 / max_cell_nodes)
    )
    members = candidate_nodes.join(
        matcher.payloads(candidate_nodes.select("key")).dropDuplicates(["key"]), "key"
    )
    return materialize(
        members.withColumn("load", F.least(load, F.lit(0.5))).drop("key")
    )


def _get_cell_limits(spark: SparkSession) -> tuple[int, int]:
    """Return the maximum node counts for a cell and for a small bucket or component."""
    max_cell_nodes = int(spark.conf.get(MAX_CELL_NODES_SETTING, None) or MAX_CELL_NODES)
    return max_cell_nodes, max(2, max_cell_nodes // 16)


def _find_components(
    members: DataFrame, postings: DataFrame, matcher: Matcher
) -> DataFrame:
    verify = matcher.verify

    def find_spanning_edges(
        payloads: pa.Array,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        roots = verify(payloads)
        non_roots = np.flatnonzero(roots != np.arange(len(roots)))
        return non_roots, roots[non_roots], np.ones(len(non_roots))

    exploded_buckets = F.posexplode(F.array_compact(F.array("home", "away"))).alias(
        "visit", "bucket"
    )
    assignments = members.select("node", "payload", "load", exploded_buckets)
    split_buckets = _compute_slice_counts(assignments, "bucket")
    cell_key = F.struct("bucket", _slice_index(F.xxhash64("node", "visit")))
    edges = _verified(
        lookup_join(assignments, split_buckets, ["bucket"]),
        cell_key,
        find_spanning_edges,
    ).drop("value")
    components = materialize(connected_components(edges))

    pending = _find_pending_comparisons(
        _assign_comparison_groups(members, components, split_buckets), postings
    )
    if pending.isEmpty():
        return components
    extra_edges = _meet(pending, members, find_spanning_edges).drop("value")
    return connected_components(components.union(extra_edges))


def _assign_comparison_groups(
    members: DataFrame, components: DataFrame, split_buckets: DataFrame
) -> DataFrame:
    """Assign each node a comparison group (`family`): its component if `is_large`, else its `home`.

    A family is marked `settled` if all its nodes have already been compared in a single cell.
    """
    _, small_size_limit = _get_cell_limits(members.sparkSession)
    large_components = materialize(
        components.groupBy("component").count().where(F.col("count") > small_size_limit)
    )
    nodes = members.select("node", "group", "home", "load")
    nodes = lookup_join(
        nodes, split_buckets.withColumnRenamed("bucket", "home"), ["home"]
    )
    nodes = nodes.join(
        lookup_join(components, large_components, ["component"]), "node", "left"
    )
    component = F.xxhash64(F.coalesce("component", "node"))
    is_small = F.col("count").isNull()
    return materialize(
        nodes.select(
            "node",
            "group",
            "load",
            component.alias("component"),
            F.when(is_small, F.col("home")).otherwise(component).alias("family"),
            (is_small & F.col("slices").isNull()).alias("settled"),
            (~is_small).alias("is_large"),
        )
    )


def _find_pending_comparisons(
    assigned_nodes: DataFrame, postings: DataFrame
) -> DataFrame:
    """Pair each node with every `other` family that may hold a match in a different component.

    A large family is compared with all small ones as one pool, to avoid replicating it for each.
    """
    groups = assigned_nodes.groupBy("group", "family", "settled", "is_large").agg(
        F.min("component").alias("first"), F.max("component").alias("last")
    )
    family_postings = postings.join(groups, "group")
    # A small family uses the pool id when compared with a large one (`meets_large`).
    family_id = F.when(F.col("meets_large") & ~F.col("is_large"), _POOL_ID).otherwise(
        F.col("family")
    )
    family_bounds = (
        family_postings.withColumn("meets_large", F.explode(F.lit([False, True])))
        .groupBy("bucket", "meets_large", "is_large", family_id)
        .agg(F.min("size"), F.max("reach"), F.min("first"), F.max("last"))
        # Swap `is_large` and `meets_large` so that they line up with the other side of the join.
        .toDF(
            "bucket",
            "is_large",
            "meets_large",
            "other",
            "smallest",
            "farthest",
            "low",
            "high",
        )
    )
    bucket_window = Window.partitionBy("bucket")
    has_multiple_components = F.min("low").over(bucket_window) != F.max("high").over(
        bucket_window
    )
    family_bounds = materialize(
        family_bounds.withColumn("is_mixed", has_multiple_components).where("is_mixed")
    )
    comparisons = (
        lookup_join(family_postings, family_bounds, ["bucket", "is_large"], "inner")
        .where("size <= farthest AND smallest <= reach")
        .where(F.least("first", "low") != F.greatest("last", "high"))
        .where("family != other OR NOT settled")
        .select("group", "family", family_id.alias("name"), "other")
        .distinct()
    )
    pending = lookup_join(assigned_nodes, comparisons, ["group", "family"], "inner")
    return materialize(
        pending.select("node", "load", F.col("name").alias("family"), "other")
    )


def _meet(guests: DataFrame, members: DataFrame, find: PairFinder) -> DataFrame:
    """Run the pending comparisons in `guests` over every pair of slices from the two families."""
    slice_counts = _compute_slice_counts(guests, "family", "other")
    other_slice_counts = slice_counts.toDF("other", "family", "other_slices")
    assignments = lookup_join(
        lookup_join(guests, slice_counts, ["family", "other"]),
        other_slice_counts,
        ["family", "other"],
    )
    assignments = assignments.join(
        members.select("node", "payload"), "node"
    ).withColumn(
        "other_slice",
        F.explode(F.sequence(F.lit(0), F.coalesce("other_slices", F.lit(1)) - 1)),
    )
    slice_keys = F.array("family", _slice_index(F.xxhash64("node"))), F.array(
        "other", "other_slice"
    )
    return _verified(
        assignments, F.concat(F.least(*slice_keys), F.greatest(*slice_keys)), find
    )


def _compute_slice_counts(seats: DataFrame, *keys: str) -> DataFrame:
    """Return the number of `slices` needed for each key whose nodes exceed one cell's capacity."""
    counts = seats.groupBy(*keys).agg(F.ceil(F.sum("load")).alias("slices"))
    return materialize(counts.where("slices > 1"))


def _slice_index(hash_value: Column) -> Column:
    return F.pmod(hash_value, F.coalesce("slices", F.lit(1)))


def _verified(seats: DataFrame, cell: Column, find: PairFinder) -> DataFrame:
    """Group nodes by `cell` and return the edges found in each as `node`, `other` and `value`."""

    def find_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            buffer, num_buffered = [], 0
            for cell_members in batch["seated"]:
                nodes, payloads = cell_members.values.flatten()
                left, right, values = find(payloads)
                endpoints = {"node": nodes.take(left), "other": nodes.take(right)}
                buffer.append(pa.record_batch(endpoints | {"value": values}))
                if (num_buffered := num_buffered + len(values)) >= _LINKS_PER_BATCH:
                    yield pa.concat_batches(buffer)
                    buffer, num_buffered = [], 0
            if num_buffered:
                yield pa.concat_batches(buffer)
        release_memory()

    cells = seats.groupBy(cell).agg(
        F.collect_list(F.struct("node", "payload")).alias("seated")
    )
    cells = cells.where(F.size("seated") > 1).select("seated")
    return cells.mapInArrow(find_edges, "node binary, other binary, value double")
