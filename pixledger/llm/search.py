"""Exact top-k nearest neighbor search using one KD-tree per shard.

Vectors are hash-partitioned into shards and queries into blocks, both of bounded size, and a task searches one
(shard, block) pair at a time. Nothing is broadcast. Each query first searches a single shard. The kth distance found
there is used as a bound in all other shards, which prune bounding boxes beyond it and return only hits within it.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from pixledger.llm.batches import expand_groups
from pixledger.llm.kd_tree import METRICS, KDTree
from pixledger.session import checkpoint_as_table

_RESULT_COLUMNS = ("query_id", "query_hash", "id", "score")
_RESULT_SCHEMA = ", ".join(f"{name} BIGINT" for name in _RESULT_COLUMNS)
_MAX_SCORE = np.iinfo(np.int64).max


def quantize(vector: Column | str, scale: int = 1024) -> Column:
    """Quantize each component x to the integer ``floor(scale * x)``, or to null if it is not finite."""

    def quantize_component(x: Column) -> Column:
        return F.when(
            F.abs(x.cast("double")) < float("inf"), F.floor(x.cast("double") * scale)
        )

    return F.transform(vector, quantize_component)


def _select_valid_vectors(df: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    vectors = df.select(
        F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector")
    )
    if not isinstance(vectors.schema["vector"].dataType.elementType, IntegralType):
        raise TypeError(f"{vector_col} must hold arrays of integers; see quantize")
    valid_vectors = vectors.filter(F.isnotnull("id") & ~F.exists("vector", F.isnull))
    return valid_vectors.withColumn("hash", F.xxhash64("id", "vector"))


def _to_matrices(*columns: pa.ChunkedArray) -> list[np.ndarray]:
    """Convert integer list columns to matrices of equal width, using the fastest dtype that keeps products exact."""
    lengths = [pc.list_value_length(column).to_numpy() for column in columns]
    values = [pc.list_flatten(column).to_numpy() for column in columns]
    width = max(int(col_lengths.max(initial=1)) for col_lengths in lengths)
    max_abs = max(
        max(int(col_values.max(initial=0)), -int(col_values.min(initial=0)))
        for col_values in values
    )
    dtype = np.float64 if 4 * width * max_abs**2 < 2**53 else np.longdouble
    matrices = [np.zeros((len(col_lengths), width), dtype) for col_lengths in lengths]
    for matrix, col_lengths, col_values in zip(matrices, lengths, values):
        matrix[expand_groups(col_lengths)] = col_values
    return matrices


def top_k(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 10,
    *,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    metric: str = "inner_product",
    skip_own_id: bool = True,
    shard_rows: int = 2**14,
    block_rows: int = 2**14,
    leaf_size: int = 128,
) -> DataFrame:
    """Return ``query_id``, 1-based ``rank``, id and ``score`` for each query's ``k`` highest-scoring vectors.

    Both inputs need an integer id and an integer vector; see ``quantize``. The score is the inner product or, for
    the ``euclidean`` metric, the negated squared distance. Scores are exact within the 64-bit range and clipped
    beyond it. Ties are broken by smallest id, and a query with fewer than ``k`` candidates returns all of them.

    Rows with a null id, vector or component are ignored. Short and empty vectors are zero-padded. Duplicate
    candidates are ranked separately, while queries are deduplicated. ``skip_own_id`` excludes every candidate with
    the same id as the query. If either input is empty, no rows are returned.
    """
    if k < 1 or metric not in METRICS:
        raise ValueError(
            f"k must be at least 1, and the metric one of {sorted(METRICS)}"
        )
    points = _select_valid_vectors(vectors, id_col, vector_col)
    queries = _select_valid_vectors(queries, id_col, vector_col)
    num_shards = vectors.count() // shard_rows + 1
    total_blocks = queries.count() // block_rows + 1

    def search_shard(shard: pa.Table, block: pa.Table) -> pa.Table:
        if not len(shard) or not len(block):
            return pa.table(dict.fromkeys(_RESULT_COLUMNS, np.empty(0, np.int64)))
        shard = shard.take(expand_groups(shard["repeats"].to_numpy())[0])
        points, query_matrix = _to_matrices(shard["vector"], block["vector"])
        min_scores = block["floor"].fill_null(0).to_numpy().astype(query_matrix.dtype)
        query_ids = block["id"].to_numpy()
        # The lowest possible score may have been clipped, so it cannot be used as a pruning bound.
        max_distances = np.where(
            block["floor"].is_valid().to_numpy() & (min_scores > -_MAX_SCORE),
            -min_scores,
            np.inf,
        )
        tree = KDTree(
            points, shard["id"].to_numpy(), METRICS[metric], max(leaf_size, 2 * k + 2)
        )
        nearest = tree.search(
            query_matrix, query_ids if skip_own_id else None, k, max_distances
        )
        hit_indices = np.nonzero(np.isfinite(nearest.distances))
        scores = np.clip(
            -nearest.distances[hit_indices], -_MAX_SCORE, _MAX_SCORE
        ).astype(np.int64)
        hits = (
            query_ids[hit_indices[0]],
            block["hash"].to_numpy()[hit_indices[0]],
            nearest.ids[hit_indices],
            scores,
        )
        return pa.table(dict(zip(_RESULT_COLUMNS, hits)))

    def explode_range(count: int) -> Column:
        return F.explode(
            F.sequence(F.lit(0).cast("long"), F.lit(count - 1).cast("long"))
        )

    # Collapse exact duplicates, which would all hash to one shard and skew it. At most k of them can be ranked.
    point_counts = points.groupBy("id", "vector", "hash").agg(
        F.least(F.count("*"), F.lit(k)).alias("repeats")
    )
    shard_key = F.pmod("hash", F.lit(num_shards))
    sharded = checkpoint_as_table(point_counts.withColumn("shard", shard_key))
    queries = queries.distinct()

    def search(routed_queries: DataFrame, num_blocks: int) -> DataFrame:
        routed_queries = routed_queries.withColumn(
            "block", F.pmod(F.xxhash64("hash"), F.lit(num_blocks))
        )
        shard_groups = sharded.withColumn("block", explode_range(num_blocks)).groupBy(
            "shard", "block"
        )
        return shard_groups.cogroup(
            routed_queries.groupBy("shard", "block")
        ).applyInArrow(search_shard, _RESULT_SCHEMA)

    initial_queries = queries.withColumns(
        {"shard": shard_key, "floor": F.lit(None).cast("long")}
    )
    initial_hits = checkpoint_as_table(
        search(initial_queries, -(-total_blocks // num_shards))
    )
    min_scores = initial_hits.groupBy("query_id", "query_hash").agg(
        F.when(F.count("*") == k, F.min("score"))
    )
    bounded_queries = queries.join(
        min_scores.toDF("id", "hash", "floor"), ["id", "hash"], "left"
    )
    other_hits = search(
        bounded_queries.withColumn("shard", explode_range(num_shards)).filter(
            F.col("shard") != shard_key
        ),
        total_blocks,
    )

    rank_window = Window.partitionBy("query_id", "query_hash").orderBy(
        F.desc("score"), "id"
    )
    ranked = initial_hits.union(other_hits).withColumn(
        "rank", F.row_number().over(rank_window)
    )
    return ranked.filter(F.col("rank") <= k).select(
        "query_id", "rank", F.col("id").alias(id_col), "score"
    )
