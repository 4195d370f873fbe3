"""Skew-tolerant ranking, running aggregates and as-of joins.

A plain window sends each group to one task, so two image classes would use only two tasks. Here the rows
are range-partitioned by group and sort order, which splits a large group into consecutive *chunks*, at most one
per partition. Group-wide windows see only one summary row per chunk; all other rows are processed per chunk.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from pixledger.session import checkpoint

Aggregate = Callable[[Column], Column]

_CHUNK_COL = "_piece"
ROW_ID_COL = "_row"


def sort_into_chunks(
    df: DataFrame, group: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Sort the rows, then add a chunk ID and an increasing ``ROW_ID_COL`` that is consecutive within a chunk.

    Range bounds are sampled, so the checkpoint is needed for all consumers to see the same chunks.
    """
    sort_keys = [*group, *order]
    numbered = (
        df.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .withColumns(
            {
                _CHUNK_COL: F.spark_partition_id(),
                ROW_ID_COL: F.monotonically_increasing_id(),
            }
        )
    )
    return checkpoint(numbered).withColumn(_CHUNK_COL, F.struct(_CHUNK_COL, *group))


def _group_chunks_window(group: Sequence[str]) -> WindowSpec:
    return Window.partitionBy(*(F.col(_CHUNK_COL)[name] for name in group))


def assign_positions(
    chunks: DataFrame,
    group: Sequence[str],
    *,
    size_as: str | None = None,
    fixed_groups: bool = False,
) -> DataFrame:
    """Add positions as in ``with_position``, for callers that also reuse the output of ``sort_into_chunks``."""
    group_window = _group_chunks_window(group)
    summaries = chunks.groupBy(_CHUNK_COL).agg(
        F.min(ROW_ID_COL).alias("first"), F.count("*").alias("size")
    )
    rows_before = F.sum("size").over(group_window.orderBy("first")) - F.col("size")
    offsets = summaries.select(
        _CHUNK_COL,
        (rows_before - F.col("first") + 1).alias("position"),
        *([F.sum("size").over(group_window).alias(size_as)] if size_as else []),
    )
    return (
        chunks.join(F.broadcast(offsets) if fixed_groups else offsets, _CHUNK_COL)
        .withColumn("position", F.col("position") + F.col(ROW_ID_COL))
        .drop(_CHUNK_COL, ROW_ID_COL)
    )


def with_position(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[Column | str],
    *,
    size_as: str | None = None,
    fixed_groups: bool = False,
) -> DataFrame:
    """Add ``position``, the 1-based row number within each group, and the group size if ``size_as`` is given.

    Set ``fixed_groups`` only if the number of groups cannot grow with the data. The chunk offsets,
    at most one per group plus one per partition, are then broadcast to avoid a shuffle.
    """
    return assign_positions(
        sort_into_chunks(df, group, order),
        group,
        size_as=size_as,
        fixed_groups=fixed_groups,
    )


def nearest(value: Column) -> Column:
    """Return the last preceding non-null value, as an aggregate for ``with_preceding_aggregate``."""
    return F.max_by(value, F.when(value.isNotNull(), F.col(ROW_ID_COL)))


def with_preceding_aggregate(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[Column | str],
    aggregate: Aggregate,
    value: Column,
    output_col: str,
) -> DataFrame:
    """Add ``output_col``, the aggregate of ``value`` over all preceding rows in the group (null for the first row).

    The aggregate must accept its own results as input, as ``F.sum``, ``F.min``, ``F.max`` and ``nearest`` do.
    A seed row holding the aggregate of all preceding chunks is prepended to each chunk.
    """
    chunks = sort_into_chunks(df.withColumn(output_col, value), group, order)
    agg_expr = aggregate(F.col(output_col))

    def aggregate_preceding(window: WindowSpec) -> Column:
        return agg_expr.over(
            window.orderBy(ROW_ID_COL).rowsBetween(Window.unboundedPreceding, -1)
        ).alias(output_col)

    summaries = chunks.groupBy(_CHUNK_COL).agg(
        agg_expr.alias(output_col), F.min(ROW_ID_COL).alias(ROW_ID_COL)
    )
    seeds = summaries.select(
        _CHUNK_COL, aggregate_preceding(_group_chunks_window(group))
    ).filter(F.isnotnull(output_col))
    return (
        chunks.unionByName(
            seeds.withColumn(ROW_ID_COL, F.lit(-1)), allowMissingColumns=True
        )
        .withColumn(output_col, aggregate_preceding(Window.partitionBy(_CHUNK_COL)))
        .filter(F.col(ROW_ID_COL) >= 0)
        .drop(_CHUNK_COL, ROW_ID_COL)
    )


def as_of_join(
    probes: DataFrame,
    facts: DataFrame,
    *,
    time: str,
    value: str,
    aggregate: Aggregate,
    probe_id: str,
    group: Sequence[str] = (),
    forward: bool = False,
) -> DataFrame:
    """For each probe row, aggregate ``value`` over the facts in its group at or before its ``time``.

    With ``forward``, use the facts at or after that time. A probe with a null time matches no facts. Both sides
    are unioned into one sorted timeline, which avoids a pairwise range join.
    """
    facts_by_time = facts.filter(F.col(time).isNotNull()).groupBy(*group, time)
    timeline = probes.withColumn("_is_probe", F.lit(True)).unionByName(
        facts_by_time.agg(
            aggregate(F.col(value)).alias(value), F.lit(False).alias("_is_probe")
        ),
        allowMissingColumns=True,
    )
    order = [
        F.desc_nulls_first(time) if forward else F.asc_nulls_first(time),
        "_is_probe",
        probe_id,
    ]
    aggregated = with_preceding_aggregate(
        timeline, group, order, aggregate, F.col(value), value
    )
    return aggregated.filter("_is_probe").drop("_is_probe")
