"""Tests that compare the generic operators with brute-force results on skewed data."""

from collections import defaultdict
from random import Random

import pytest
from pyspark.sql import functions as F

from pixledger.operators.graphs import (
    connected_components,
    follow_to_root,
    walk_to_root,
)
from pixledger.operators.joins import prefilter_by_keys, salted_join
from pixledger.operators.ordering import (
    as_of_join,
    nearest,
    with_position,
    with_preceding_aggregate,
)
from tests.support import make_df, rows, settings

MANY_PARTITIONS_CONF = {
    "spark.sql.shuffle.partitions": "16",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


@pytest.fixture(autouse=True)
def many_partitions(spark):
    with settings(spark, MANY_PARTITIONS_CONF):
        yield


def make_skewed_rows() -> list[tuple]:
    """Build skewed rows with long runs of nulls, so some partitions have no value to carry forward."""
    rng = Random(3)
    groups = ["hot"] * 8 + ["a", "b", None]
    return [
        (n, rng.choice(groups), None if n % 200 > 60 else rng.randint(-50, 50))
        for n in range(600)
    ]


def get_max_partition_fraction(df) -> float:
    sizes = [size for _, size in rows(df.groupBy(F.spark_partition_id()).count())]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize("fixed_groups", [False, True])
def test_positions_and_group_sizes(spark, fixed_groups):
    ids_by_group = defaultdict(list)
    for n, group, _ in reversed(make_skewed_rows()):
        ids_by_group[group].append(n)
    expected = sorted(
        (n, position, len(ids))
        for ids in ids_by_group.values()
        for position, n in enumerate(ids, 1)
    )
    df = make_df(spark, make_skewed_rows(), "n INT, g STRING, v INT")
    ranked_df = with_position(
        df, ["g"], [F.desc("n")], size_as="size", fixed_groups=fixed_groups
    )
    assert rows(ranked_df, "n", "position", "size") == expected
    assert get_max_partition_fraction(ranked_df) < 0.35


@pytest.mark.parametrize(
    ("aggregate", "brute_force"),
    [(F.sum, sum), (F.max, max), (F.min, min), (nearest, lambda values: values[-1])],
)
def test_aggregates_over_preceding_rows(spark, aggregate, brute_force):
    preceding_values, expected = defaultdict(list), []
    for n, group, value in make_skewed_rows():
        expected.append(
            (
                n,
                (
                    brute_force(preceding_values[group])
                    if preceding_values[group]
                    else None
                ),
            )
        )
        preceding_values[group] += [] if value is None else [value]
    df = make_df(spark, make_skewed_rows(), "n INT, g STRING, v INT")
    result_df = with_preceding_aggregate(
        df, ["g"], ["n"], aggregate, F.col("v"), "before"
    )
    assert rows(result_df, "n", "before") == expected
    assert get_max_partition_fraction(result_df.filter("before IS NOT NULL")) < 0.35


@pytest.mark.parametrize("forward", [False, True])
def test_as_of_join(spark, forward):
    rng = Random(5)
    timestamps = [None, *range(40)]
    probes = [(n, rng.choice("aaab"), rng.choice(timestamps)) for n in range(150)]
    facts = [
        (rng.choice("aac"), rng.choice(timestamps), rng.randint(0, 999))
        for _ in range(60)
    ]

    def find_matches(group, probe_time):
        candidates = (
            (t, value)
            for g, t, value in facts
            if g == group and None not in (t, probe_time)
        )
        return [
            value
            for t, value in candidates
            if (t >= probe_time if forward else t <= probe_time)
        ]

    input_dfs = make_df(spark, probes, "n INT, g STRING, t INT"), make_df(
        spark, facts, "g STRING, t INT, v INT"
    )
    joined_df = as_of_join(
        *input_dfs,
        time="t",
        value="v",
        aggregate=F.sum,
        probe_id="n",
        group=["g"],
        forward=forward,
    )
    assert rows(joined_df, "n", "v") == [
        (n, sum(find_matches(g, t)) if find_matches(g, t) else None)
        for n, g, t in probes
    ]


def test_salted_join_distributes_hot_and_null_keys_and_matches_plain_join(spark):
    join_key = F.expr("CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id END").alias("k")
    df = spark.range(6000, numPartitions=16).select("id", join_key)
    key_counts_df = df.filter("k % 2 = 1").groupBy("k").count()
    joined_df = salted_join(df, key_counts_df, ["k"], "left")
    assert rows(joined_df) == rows(df.join(key_counts_df, "k", "left"))
    assert get_max_partition_fraction(joined_df.filter("count > 0 OR k IS NULL")) < 0.25


def test_prefilter_by_keys_keeps_all_matches_with_few_false_positives(spark):
    keys_df = spark.range(0, 100_000, 50)
    candidate_ids = {
        n for (n,) in rows(prefilter_by_keys(spark.range(100_000), keys_df, ["id"]))
    }
    assert candidate_ids >= set(range(0, 100_000, 50))
    assert len(candidate_ids) < 2020


def test_follow_to_root_handles_long_chain_and_star_with_unlisted_root(spark):
    edges = [
        (0, None),
        *((n, n - 1) for n in range(1, 70)),
        *((n, 999) for n in range(100, 130)),
    ]
    expected = [
        *((n, 0, n) for n in range(70)),
        *((n, 999, 1) for n in range(100, 130)),
    ]
    with settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        assert (
            rows(follow_to_root(make_df(spark, edges, "node INT, parent INT")))
            == expected
        )


def test_walk_to_root_returns_only_start_nodes(spark):
    edges_df = make_df(
        spark,
        [(0, None), *((n, n - 1) for n in range(1, 9)), (20, 999)],
        "node INT, parent INT",
    )
    with settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        assert rows(walk_to_root(edges_df, F.col("node").isin(0, 8, 20))) == [
            (0, 0, 0),
            (8, 0, 8),
            (20, 999, 1),
        ]
        assert rows(walk_to_root(edges_df, F.col("node") < 0)) == []


def test_connected_components_of_shuffled_chains(spark):
    nodes = Random(7).sample(range(120), 120)
    chains = [nodes[:90], nodes[90:118], nodes[118:]]
    edges = [pair for chain in chains for pair in zip(chain, chain[1:])] + [
        (nodes[0], nodes[0]),
        (nodes[1], nodes[0]),
    ]
    expected = sorted(
        (node, min(chain)) for chain in chains for node in chain if node != min(chain)
    )
    with settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        assert (
            rows(connected_components(make_df(spark, edges, "node INT, neighbour INT")))
            == expected
        )
