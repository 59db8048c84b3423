"""Test the operators that distribute large groups across tasks against plain Python reference results."""

from itertools import accumulate
from random import Random

import pytest
from pyspark.sql.functions import array, col, desc, explode, when, xxhash64

from loanreach.functions.dates import MICROS_PER_MINUTE
from loanreach.operators import graph
from loanreach.operators.numbering import (
    add_row_number,
    add_group_row_number,
    add_running_total,
)
from loanreach.operators.skew import (
    MAX_GROUP_ROWS_KEY,
    collect_bounded,
    find_hot_keys,
    join_lookup,
    split_by_hot_keys,
)
from loanreach.operators.timeline import Timeline, running_max, running_min, running_sum
from loanreach.sources.scratch import literal_table
from tests.support import assert_same_rows, executed_plan, collect_sorted_rows, settings

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": False}


def test_hot_key_detection_counts_normalized_ruts_across_tables(spark):
    string_df = literal_table(
        spark, zip(["1", "01", "1-9", "2", "2", "x", "x", "x", "x"]), "text string"
    )
    numeric_df = literal_table(spark, zip([1, 2]), "number bigint")
    with settings(spark, {MAX_GROUP_ROWS_KEY: 3}):
        assert collect_sorted_rows(
            find_hot_keys((string_df, "text"), (numeric_df, "number"))
        ) == [(1,)]


def test_default_threshold_detects_skewed_placeholder_key(spark):
    df = spark.range(600_000).select(
        when(col("id") % 3 == 0, 999999999).otherwise(col("id") % 50).alias("n")
    )
    assert collect_sorted_rows(find_hot_keys((df, "n"))) == [(999999999,)]


def test_hot_key_count_is_not_capped(spark):
    df = spark.range(30_000).select((col("id") % 18_000 + 1).alias("rut"))
    with settings(spark, {MAX_GROUP_ROWS_KEY: 1}):
        regular_df, hot_df = split_by_hot_keys(df, find_hot_keys((df, "rut")))
    assert (regular_df.count(), hot_df.count()) == (6_000, 24_000)


@pytest.mark.parametrize(
    "setting", ["shuffle.partitions", "adaptive.coalescePartitions.initialPartitionNum"]
)
def test_timeline_gather_uses_configured_partition_count(spark, setting):
    events_df = spark.range(100).select(col("id").alias("rut"), col("id").alias("at"))
    with settings(spark, {f"spark.sql.{setting}": 13}):
        result_df = (
            Timeline.of(events_df, None)
            .gather()
            .before(earlier=running_sum("at"))
            .events
        )
        assert result_df.rdd.getNumPartitions() == 13


@pytest.mark.parametrize("how", ["left", "inner", "left_anti"])
def test_join_with_aggregated_lookup_splits_skewed_partition(spark, how):
    join_key = when(col("id") % 3 == 0, -1).otherwise(col("id")).alias("key")
    df = spark.range(0, 120_000, 1, 8).select(join_key, xxhash64("id").alias("payload"))
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.shuffle.partitions": 32,
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "50k",
    }
    with settings(spark, skew_join_conf):
        joined_df = join_lookup(df, df.groupBy("key").count(), "key", how)
        assert joined_df.toArrow().num_rows == (0 if how == "left_anti" else 120_000)
    assert "skew=true" in executed_plan(joined_df)


def test_collect_bounded_raises_when_limit_is_exceeded(spark):
    with pytest.raises(ValueError, match="more than 2 rules"):
        collect_bounded(spark.range(3), "rules", limit=2)


@pytest.mark.parametrize("hot", [[], [1, 3]])
@pytest.mark.parametrize("tie", [None, "id"])
def test_running_aggregates(spark, hot, tie):
    rng = Random(2)
    timestamps = [
        minute * MICROS_PER_MINUTE + offset
        for minute in (-3, 0, 1, 9)
        for offset in (-1, 0, 1, 5)
    ]
    events = [
        (
            i,
            rng.choice([1] * 9 + [2, 3]),
            rng.choice(timestamps),
            rng.choice([None, None, *range(-9, 9)]),
        )
        for i in range(150)
    ]

    def compute_expected_row(event: tuple) -> tuple:
        def sort_key(row: tuple) -> tuple:
            return row[2], row[0] if tie else 0

        group_rows = [
            row for row in events if row[1] == event[1] and row[3] is not None
        ]
        preceding = [row[3] for row in group_rows if sort_key(row) < sort_key(event)]
        following = [row[3] for row in group_rows if sort_key(row) > sort_key(event)]
        return (
            event[0],
            sum(preceding) if preceding else None,
            max(preceding, default=None),
            min(following, default=None),
        )

    hot_keys_df = literal_table(spark, zip(hot), "rut bigint") if hot else None
    timeline = Timeline.of(
        literal_table(spark, events, "id int, rut bigint, at bigint, value int"),
        hot_keys_df,
        tie,
    )
    with settings(spark, NO_COALESCE_CONF):
        result = timeline.before(
            total=running_sum("value"), top=running_max("value")
        ).after(bottom=running_min("value"))
    assert_same_rows(
        result.events.select("id", "total", "top", "bottom"),
        map(compute_expected_row, events),
    )


def test_numbering_across_partitions(spark):
    ids = Random(3).sample(range(1000), 300)
    df = literal_table(
        spark,
        [(i, [None, "big", "big", "small"][i % 4]) for i in ids],
        "id int, team string",
    )
    with settings(spark, NO_COALESCE_CONF):
        numbered_df = add_row_number(df.repartition(5), [desc("id")], "n")
        totals_df = add_running_total(df, ["id"], col("id"), "total")
        group_numbered_df = add_group_row_number(df, "team", ["id"], "n")
    assert len(numbered_df.inputFiles()) == 8
    assert_same_rows(
        numbered_df.select("n", "id"), enumerate(sorted(ids, reverse=True), start=1)
    )
    assert_same_rows(
        totals_df.select("id", "total"), zip(sorted(ids), accumulate(sorted(ids)))
    )
    teams = [
        sorted(i for i in ids if i % 4 in remainders)
        for remainders in ((0,), (1, 2), (3,))
    ]
    expected = [
        (i, n, len(team)) for team in teams for n, i in enumerate(team, start=1)
    ]
    assert_same_rows(group_numbered_df.select("id", "n", "group_size"), expected)


def _build_edges_with_long_chain_and_hub() -> list[tuple[int, str]]:
    rng = Random(4)
    chain = rng.sample(range(1, 1000), 150)
    edges = {
        (node, f"chain{i + step}") for i, node in enumerate(chain) for step in (0, 1)
    }
    edges |= {(node, "crowd") for node in [chain[0], *range(1000, 1400)]}
    edges |= {
        (rng.randrange(2000, 2150), f"small{rng.randrange(150)}") for _ in range(170)
    }
    for start in (3000, 4000):
        edges |= {
            (start + i, f"ring{start + (i + step) % 6}")
            for i in range(6)
            for step in (0, 1)
        }
    return sorted(edges)


def _shortest_path_lengths(edges: list[tuple[int, str]], source: int) -> dict[int, int]:
    distances, frontier, hops = {}, {source}, 0
    while frontier:
        distances |= dict.fromkeys(frontier, hops)
        hubs = {hub for node, hub in edges if node in frontier}
        frontier, hops = {
            node for node, hub in edges if hub in hubs and node not in distances
        }, hops + 1
    return distances


def test_connected_components(spark):
    edges = _build_edges_with_long_chain_and_hub()
    expected = {}
    for node, _ in edges:
        if node not in expected:
            expected |= dict.fromkeys(_shortest_path_lengths(edges, node), node)
    edges_df = literal_table(spark, edges, "node bigint, hub string")
    components_df = graph.with_component(
        edges_df.select("node").distinct(), graph.find_connected_components(edges_df)
    )
    assert_same_rows(components_df, expected.items())


def test_nearest_seeds(spark):
    edges = _build_edges_with_long_chain_and_hub()
    seeds = [1200, 1100, 3002, 5000, *range(2000, 2150, 9)]
    nearest_by_node = {}
    for seed in seeds:
        for node, hops in _shortest_path_lengths(edges, seed).items():
            nearest_by_node[node] = min(
                nearest_by_node.get(node, (hops, seed)), (hops, seed)
            )
    edges_df = literal_table(spark, edges, "node bigint, hub string")
    result_df = graph.find_nearest_seeds(
        edges_df, literal_table(spark, zip(seeds), "node bigint")
    )
    assert_same_rows(
        result_df, [(node, *nearest) for node, nearest in nearest_by_node.items()]
    )


def test_nearest_seeds_on_long_chain(spark):
    edges_df = spark.range(3001).select(
        col("id").alias("node"), explode(array("id", col("id") + 1)).alias("hub")
    )
    result_df = graph.find_nearest_seeds(
        edges_df, literal_table(spark, [(0,), (2000,)], "node bigint")
    )
    assert_same_rows(
        result_df,
        [(node, *min((node, 0), (abs(node - 2000), 2000))) for node in range(3001)],
    )
