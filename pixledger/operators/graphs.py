"""Traverse graphs of any depth in a logarithmic number of passes.

Each pass is checkpointed to the shared folder, so both sides of every join are read directly from a table.
This plan shape lets adaptive query execution (AQE) split the skewed partitions of high-degree nodes.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pixledger.session import checkpoint_as_table, checkpoint_with_metrics

# Each pointer spans the distance covered so far, so three jumps quadruple that distance per pass.
_JUMPS_PER_PASS = 3


def _checkpoint_and_count(df: DataFrame, condition: Column) -> tuple[DataFrame, int]:
    checkpointed, (count,) = checkpoint_with_metrics(
        df, F.count_if(condition), store=checkpoint_as_table
    )
    return checkpointed, count


def _init_walks(edges: DataFrame) -> DataFrame:
    has_parent = F.col("parent").isNotNull()
    first_step = F.coalesce("parent", "node").alias("root"), has_parent.cast(
        "long"
    ).alias("depth")
    return edges.select("node", *first_step, has_parent.alias("open"))


def _advance_walks(state: DataFrame, pointers: DataFrame) -> tuple[DataFrame, int]:
    """Advance active walks along ``pointers`` for one pass. Return the new state and the number still active."""
    next_hops = pointers.select(
        F.col("node").alias("root"), F.struct("root", "depth", "open").alias("next")
    )
    active_walks = state.filter("open")
    for _ in range(_JUMPS_PER_PASS):
        active_walks = active_walks.join(next_hops, "root", "left").select(
            "node",
            F.coalesce("next.root", "root").alias("root"),
            (F.col("depth") + F.zeroifnull("next.depth")).alias("depth"),
            F.coalesce("next.open", F.lit(False)).alias("open"),
        )
    return _checkpoint_and_count(
        active_walks.unionByName(state.filter(~F.col("open"))), F.col("open")
    )


def follow_to_root(edges: DataFrame) -> DataFrame:
    """Resolve a forest of ``(node, parent)`` edges to ``(node, root, depth)`` by pointer jumping.

    A root is a node whose parent is null or that has no row of its own.
    """
    state, active_count = _checkpoint_and_count(_init_walks(edges), F.col("open"))
    while active_count:
        state, active_count = _advance_walks(state, state)
    return state.drop("open")


def walk_to_root(edges: DataFrame, start_condition: Column) -> DataFrame:
    """Resolve roots like ``follow_to_root``, but only for the ``edges`` matching ``start_condition``.

    Other nodes are not advanced or rewritten. Traversal follows one edge at a time, so it only suits shallow forests.
    """
    edges, active_count = _checkpoint_and_count(edges, start_condition)
    state = _init_walks(edges.filter(start_condition))
    pointers = _init_walks(edges)
    while active_count:
        state, active_count = _advance_walks(state, pointers)
    return state.drop("open")


def _relabel(df: DataFrame, column: str, roots: DataFrame) -> DataFrame:
    root_lookup = roots.select(F.col("node").alias(column), "root")
    return (
        df.join(root_lookup, column, "left")
        .withColumn(column, F.coalesce("root", column))
        .drop("root")
    )


def _canonicalize_edges(edges: DataFrame) -> tuple[DataFrame, int]:
    """Return the distinct edges, directed from larger to smaller node and without self-loops, and their count."""
    endpoints = ("node", "neighbour")
    directed = edges.select(
        F.greatest(*endpoints).alias("node"), F.least(*endpoints).alias("neighbour")
    )
    return _checkpoint_and_count(
        directed.filter(F.col("node") != F.col("neighbour")).distinct(), F.lit(True)
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Compute the connected components of undirected ``(node, neighbour)`` edges as ``(node, component)``.

    A component's ID is its smallest node, which has no output row. Each pass links every node to its
    smallest neighbour and contracts the resulting trees; two passes at least halve the graph.
    """
    edges, edge_count = _canonicalize_edges(edges)
    members = edges.withColumnRenamed("neighbour", "component").limit(0)
    while edge_count:
        roots = follow_to_root(
            edges.groupBy("node").agg(F.min("neighbour").alias("parent"))
        )
        new_members = roots.select("node", F.col("root").alias("component"))
        members = _relabel(members, "component", roots).unionByName(new_members)
        edges, edge_count = _canonicalize_edges(
            _relabel(_relabel(edges, "node", roots), "neighbour", roots)
        )
    return members.select("node", "component")
