"""Tests that operators match reference implementations and distribute hot keys across tasks."""

import re
from itertools import accumulate, pairwise
from random import Random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from fleetlens.operators.dedup import drop_existing_keys, deduplicate
from fleetlens.operators.graphs import shortest_path_costs, connected_components
from fleetlens.operators.intervals import peak_overlap, with_coverage
from fleetlens.operators.joins import join_on, lookup_join, salted_join, bloom_filter
from fleetlens.operators.medians import median_by_key
from fleetlens.operators.ordered import (
    SLICE_COL,
    assign_slices,
    with_previous,
    with_running_aggregates,
)
from fleetlens.operators.scan import row_by_row, stateful_scan
from fleetlens.session import session_settings
from tests.building import timestamp_at, columns
from tests.comparing import (
    assert_same_rows,
    get_query_plan,
    collect_dicts,
    collect_sorted_tuples,
)

NUM_ROWS = 1_500


@pytest.fixture(scope="module")
def skewed(spark):
    """Return a DataFrame where about half the rows share a hot key and a quarter have a null key."""
    rng = Random(1)
    return columns(
        spark,
        key=(
            rng.choice(["hot", "hot", None, f"k{rng.randrange(40)}"])
            for _ in range(NUM_ROWS)
        ),
        time=(rng.choice([None, rng.randrange(30)]) for _ in range(NUM_ROWS)),
        id=range(NUM_ROWS),
        value=(rng.choice([None, *range(9)]) for _ in range(NUM_ROWS)),
    )


@pytest.mark.usefixtures("strained")
class TestWithAHotKey:
    def test_slices_stay_small_with_identical_timestamps(self, skewed):
        sliced_df = assign_slices(
            skewed.withColumn("time", F.lit(0)), ["key"], ["time", "id"]
        )
        assert (
            sliced_df.groupBy("key", SLICE_COL).count().agg(F.max("count")).first()[0]
            < NUM_ROWS / 10
        )

    def test_with_previous_matches_lag(self, skewed):
        expected_lag = F.lag("id").over(Window.partitionBy("key").orderBy("time", "id"))
        actual_df = with_previous(skewed, ["key"], ["time", "id"], ["id"])
        assert collect_sorted_tuples(
            actual_df, "id", "previous_id"
        ) == collect_sorted_tuples(skewed.select("id", expected_lag))

    def test_running_aggregates_match_window_functions(self, skewed):
        window = Window.partitionBy("key").orderBy("time", "id")
        preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
        expected_df = skewed.select(
            "id",
            F.coalesce(F.sum("value").over(preceding_window), F.lit(0)),
            F.max("id").over(preceding_window),
            F.min("id").over(window.rowsBetween(1, Window.unboundedFollowing)),
        )
        preceding_aggs = {"sum": (F.sum, "value"), "max": (F.max, "id")}
        following_aggs = {"min": (F.min, "id")}
        actual_df = with_running_aggregates(
            skewed, ["key"], ["time", "id"], preceding_aggs, following_aggs
        )
        assert collect_sorted_tuples(
            actual_df, "id", *preceding_aggs, *following_aggs
        ) == collect_sorted_tuples(expected_df)

    def test_medians_are_exact(self, skewed):
        expected_df = skewed.groupBy("key").agg(F.median("id"))
        assert collect_sorted_tuples(
            median_by_key(skewed, ["key"], "id", "median")
        ) == collect_sorted_tuples(expected_df)

    @pytest.mark.parametrize(
        ("how", "null_safe"),
        [("inner", True), ("left", False), ("left_semi", False), ("left_anti", True)],
    )
    def test_salted_join_matches_unsalted_join(self, spark, skewed, how, null_safe):
        lookup_df = columns(spark, key=["hot", "hot", "k1", None], label="abcd")
        salted_df = salted_join(skewed, lookup_df, ["key"], how, null_safe)
        assert collect_sorted_tuples(salted_df) == collect_sorted_tuples(
            join_on(skewed, lookup_df, ["key"], how, null_safe)
        )

    def test_lookup_join_distributes_hot_key_across_tasks(self, spark, skewed):
        hot_key_df = skewed.where("key = 'hot'")
        with session_settings(
            spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
        ):
            joined_df = lookup_join(
                hot_key_df, columns(spark, key=["hot"], label="a"), ["key"]
            )
            partition_sizes = dict(
                joined_df.groupBy(F.spark_partition_id())
                .agg(F.count("label"))
                .collect()
            )
        assert max(partition_sizes.values()) < hot_key_df.count() / 3

    @pytest.mark.parametrize("guessed_total", [0, 10**9])
    def test_stateful_scan_is_exact_despite_incorrect_speculative_state(
        self, spark, guessed_total
    ):
        @row_by_row
        def update_total(state, value):
            return (value + (state[0] if state else 0),)

        df = columns(spark, key=["hot"] * 120, n=range(120))
        totals = stateful_scan(
            df,
            ["key"],
            ["n"],
            ["n"],
            "total bigint",
            update_total,
            lambda *_: (guessed_total,),
        )
        assert sorted(row["total"] for row in collect_dicts(totals)) == list(
            accumulate(range(120))
        )


def test_lookup_join_broadcasts_only_within_threshold(spark, skewed):
    lookup_df = columns(spark, key=["hot"], label="a")
    assert "BroadcastHashJoin" in get_query_plan(
        lookup_join(skewed, lookup_df, ["key"])
    )
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "10"}):
        assert "SortMergeJoin" in get_query_plan(
            lookup_join(skewed, lookup_df, ["key"])
        )


def test_deduplicate_counts_duplicates_and_groups_null_keys(spark):
    df = columns(
        spark, id=["a", "a", "b", None, None], time=[2, None, 1, 5, 5], note="vwxzy"
    )
    expected = [("a", None, "w", 2), ("b", 1, "x", 1), (None, 5, "y", 2)]
    assert collect_sorted_tuples(deduplicate(df, ["id"], ["time"])) == expected


@pytest.mark.parametrize("threshold", ["-1", "10MB"])
def test_drop_existing_keys_compares_exactly_and_never_matches_null(spark, threshold):
    batch_df = columns(spark, id=["a", "A", "", None])
    existing_df = columns(spark, id=["a", "", None])
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}):
        assert collect_sorted_tuples(
            drop_existing_keys(batch_df, existing_df, "id")
        ) == [("A",), (None,)]


@pytest.mark.usefixtures("strained")
def test_bloom_filter_prunes_history_before_shuffle_when_batch_cannot_be_broadcast(
    spark,
):
    batch_df = spark.range(990_000, 1_040_000)
    existing_df = spark.range(1_000_000)
    assert 10_000 <= bloom_filter(existing_df, batch_df, "id").count() < 10_100
    plan = get_query_plan(drop_existing_keys(batch_df, existing_df, "id"))
    assert re.search(
        r"SortMergeJoin LeftAnti[\s\S]*Exchange.*\n.*BroadcastHashJoin LeftSemi", plan
    )


def test_touching_intervals_overlap_without_double_counting_coverage(spark):
    bounds = [(0, 10), (2, 4), (10, 12), (10, 10), (20, 21)]
    starts, ends = (
        [timestamp_at(seconds) for seconds in offsets] for offsets in zip(*bounds)
    )
    intervals = columns(spark, key="kkkkk", id=range(5), start_ts=starts, end_ts=ends)
    assert collect_sorted_tuples(peak_overlap(intervals, ["key"])) == [
        ("k", 5, 3, timestamp_at(10))
    ]
    assert (
        with_coverage(intervals, ["key"], "id").agg(F.sum("new_micros")).first()[0]
        == 13e6
    )


@pytest.mark.parametrize("edges_per_task", [20, 1_000])
def test_connected_components_of_long_chain_and_star(spark, edges_per_task):
    chain = Random(1).sample(range(200), 200)
    sources, targets = zip(
        *pairwise(chain), *((900, leaf) for leaf in range(500, 600)), (999, 999)
    )
    components = connected_components(
        columns(spark, one=sources, other=targets), edges_per_task
    )
    expected = dict.fromkeys(chain, 0) | dict.fromkeys([900, *range(500, 600)], 500)
    assert_same_rows(collect_sorted_tuples(components), expected.items())


def test_shortest_path_costs_match_bellman_ford(spark):
    rng, max_cost = Random(2), 14
    edges = [
        (rng.randrange(60), rng.randrange(60), rng.randint(1, 9)) for _ in range(200)
    ]
    expected_costs = {0: 0, 99: 0}
    for source, target, cost in edges * 60:
        if expected_costs.get(source, max_cost) + cost <= expected_costs.get(
            target, max_cost
        ):
            expected_costs[target] = expected_costs[source] + cost

    sources, targets, edge_costs = zip(*edges)
    tiled_edges = columns(
        spark, source=sources, target=targets, cost=edge_costs
    ).selectExpr("*", "source div 20 AS tile", "target div 20 AS target_tile")
    actual_df = shortest_path_costs(
        tiled_edges, columns(spark, node=[0, 99], tile=[0, 4]), max_cost
    )
    assert len(expected_costs) > 10
    assert_same_rows(collect_sorted_tuples(actual_df), expected_costs.items())
