"""Tests that sharded KD-tree search matches brute-force top-k search."""

import numpy as np
import pytest

from pixledger.llm.kd_tree import METRICS, KDTree
from pixledger.llm.search import quantize, top_k
from tests.support import make_df, rows

VECTOR_SCHEMA = "vec_id BIGINT, embedding ARRAY<BIGINT>"


def top_k_by_brute_force(
    vectors: list[tuple], queries: list[tuple], k: int, metric: str
) -> list[tuple]:
    def drop_nulls_and_pad(records: list[tuple]) -> list[tuple]:
        valid_records = (
            (n, vector)
            for n, vector in records
            if None not in (n, vector) and None not in vector
        )
        return [(n, (*vector, *[0] * (8 - len(vector)))) for n, vector in valid_records]

    def distance(a: tuple, b: tuple) -> int:
        return sum(
            -x * y if metric == "inner_product" else (x - y) ** 2 for x, y in zip(a, b)
        )

    results = []
    for query_id, query in set(drop_nulls_and_pad(queries)):
        ranked = sorted(
            (distance(query, vector), n)
            for n, vector in drop_nulls_and_pad(vectors)
            if n != query_id
        )
        results += [
            (query_id, rank, n, -dist) for rank, (dist, n) in enumerate(ranked[:k], 1)
        ]
    return sorted(results)


@pytest.mark.parametrize("metric", METRICS)
def test_top_k_handles_ties_duplicates_and_malformed_rows_across_shards_and_blocks(
    spark, metric
):
    vectors = list(
        enumerate(np.random.default_rng(1).integers(-3, 4, (600, 3)).tolist())
    )
    vectors += [(n, [3, 3, 3]) for n in range(600, 900)] + [(950, [4, 4, -4])] * 12
    vectors += [
        (None, [9, 9, 9]),
        (1000, None),
        (1010, [9, None, 9]),
        (1020, []),
        (1030, [5]),
        (1030, [1, 0, 0, 0, 7]),
    ]
    queries = [row for row in vectors if (row[0] or 0) % 10 == 0]
    input_dfs = make_df(spark, vectors, VECTOR_SCHEMA), make_df(
        spark, queries, VECTOR_SCHEMA
    )
    result_df = top_k(
        *input_dfs, 5, metric=metric, shard_rows=150, block_rows=40, leaf_size=4
    )
    assert rows(result_df) == top_k_by_brute_force(vectors, queries, 5, metric)


def test_handles_scores_beyond_double_precision_fewer_than_k_candidates_and_column_collisions(
    spark,
):
    vectors = [(0, [2**30, 1]), (1, [2**30, 1]), (2, [2**30, 2]), (3, [-(2**30), 3])]
    df = make_df(
        spark,
        [(*row, 1, 2, 3) for row in vectors],
        f"{VECTOR_SCHEMA}, score INT, id INT, shard INT",
    )
    assert rows(top_k(df, df, shard_rows=2)) == top_k_by_brute_force(
        vectors, vectors, 10, "inner_product"
    )


def test_empty_vector_or_query_input_returns_no_rows(spark):
    non_empty_df = make_df(spark, [(1, [1])], VECTOR_SCHEMA)
    empty_df = make_df(spark, [], VECTOR_SCHEMA)
    assert (
        rows(top_k(non_empty_df, empty_df)) == rows(top_k(empty_df, non_empty_df)) == []
    )


def test_quantize_rounds_down_and_maps_non_finite_values_to_null(spark):
    df = make_df(
        spark,
        [([0.5, -0.0001, float("nan"), float("-inf"), None],), (None,)],
        "v ARRAY<FLOAT>",
    )
    assert rows(df.select(quantize("v"))) == [(None,), ([512, -1, None, None, None],)]
    with pytest.raises(TypeError):
        top_k(*[df.selectExpr("1 AS vec_id", "v AS embedding")] * 2)


@pytest.mark.parametrize("metric", METRICS)
def test_bounding_boxes_and_distance_bound_prune_most_points(metric):
    points, queries = (
        np.random.default_rng(n).integers(-1000, 1000, (n, 3)).astype(float)
        for n in (20_000, 50)
    )
    tree = KDTree(points, np.arange(len(points)), METRICS[metric], leaf_size=32)
    unbounded = tree.search(queries, None, 5, np.full(50, np.inf))
    bounded = tree.search(queries, None, 5, unbounded.distances[:, -1])
    assert np.array_equal(
        unbounded.distances, np.sort(METRICS[metric].to_points(queries, points))[:, :5]
    )
    assert np.array_equal(bounded.ids, unbounded.ids)
    assert bounded.points_compared < unbounded.points_compared < 0.05 * 50 * 20_000
