"""Reliability reports for the CDC topic: lost, duplicate and delayed events."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pixledger.functions.quantiles import quantile_columns
from pixledger.functions.times import MICROS_PER_SECOND, utc_day
from pixledger.operators.changes import (
    DELETE,
    SNAPSHOT,
    event_order,
    last_event_per_row,
    parse_change_events,
)
from pixledger.operators.ordering import as_of_join, with_preceding_aggregate
from pixledger.session import checkpoint


def reconcile_log_with_topic(log: DataFrame, events: DataFrame) -> DataFrame:
    """Return the ids whose log row differs from the latest event on the topic, with the first ``problem`` found."""
    state = F.struct("path", "created_at")
    log_state = log.select("id", state.alias("log"))
    topic_state = last_event_per_row(events).select(
        "id", "lsn", F.when(F.col("op") != DELETE, state).alias("topic")
    )
    problem = (
        F.when(F.col("topic").isNull(), "log_only")
        .when(F.col("log").isNull(), "topic_only")
        .when(~F.col("log.path").eqNullSafe(F.col("topic.path")), "path")
        .otherwise("created_at")
    )
    return (
        log_state.join(topic_state, "id", "full")
        .filter(~F.col("log").eqNullSafe(F.col("topic")))
        .select(
            "id",
            problem.alias("problem"),
            F.col("log.path").alias("log_path"),
            F.col("topic.path").alias("topic_path"),
            F.col("lsn").alias("last_lsn"),
        )
    )


def topic_partition_health(records: DataFrame) -> DataFrame:
    """Count each partition's records by kind, and how many were lost, redelivered or out of commit order."""
    # Checkpointed so that sampling for the sort does not parse the JSON a second time.
    parsed = checkpoint(
        parse_change_events(records).select(
            "partition_no", "record_offset", "kind", "id", "lsn", "op"
        )
    )
    ordered = with_preceding_aggregate(
        parsed, ["partition_no"], ["record_offset"], F.max, F.col("lsn"), "highest_lsn"
    )
    first_offset = F.min("record_offset")
    last_offset = F.max("record_offset")
    kind = F.col("kind")
    return ordered.groupBy("partition_no").agg(
        F.count("*").alias("records"),
        first_offset.alias("first_offset"),
        last_offset.alias("last_offset"),
        (last_offset - first_offset + 1 - F.count("*")).alias("missing_offsets"),
        F.count_if(kind == "event").alias("events"),
        F.count_if(kind == "tombstone").alias("tombstones"),
        F.count_if(kind == "malformed").alias("malformed"),
        (F.count_if(kind == "event") - F.count_distinct("id", "lsn", "op")).alias(
            "redelivered"
        ),
        F.count_if(F.col("lsn") < F.col("highest_lsn")).alias("out_of_order"),
    )


def announced_path_as_of(
    log: DataFrame, events: DataFrame, delay_seconds: int = 5
) -> DataFrame:
    """For each log row, return the latest announcement on the topic as of ``delay_seconds`` after the row was written.

    Where ``matches`` is false, an annotator relying on the topic would have processed the wrong version.
    """
    as_of_time = F.unix_micros("created_at") + delay_seconds * MICROS_PER_SECOND
    announcements = events.filter(F.col("op") != DELETE).select(
        F.unix_micros("record_time").alias("at"),
        F.struct(*event_order(), "id", "path").alias("seen"),
    )
    probes = log.select("id", "path", as_of_time.alias("at"))
    return as_of_join(
        probes, announcements, time="at", value="seen", aggregate=F.max, probe_id="id"
    ).select(
        "id",
        "path",
        F.col("seen.id").alias("seen_id"),
        F.col("seen.lsn").alias("seen_lsn"),
        F.col("seen.path").alias("seen_path"),
        F.coalesce(F.col("path") == F.col("seen.path"), F.lit(False)).alias("matches"),
    )


def capture_lag(events: DataFrame) -> DataFrame:
    """Return the exact maximum and approximate quantiles of commit-to-first-delivery lag (ms) per UTC day."""
    committed = events.filter(
        (F.col("op") != SNAPSHOT) & F.col("committed_at").isNotNull()
    )
    delivery = F.struct("record_time", "partition_no", "record_offset", "committed_at")
    first_deliveries = (
        committed.groupBy("id", "lsn", "op")
        .agg(F.min(delivery).alias("first"))
        .select("first.*")
    )
    lag_ms = F.unix_millis("record_time") - F.unix_millis("committed_at")
    return first_deliveries.groupBy(utc_day(F.col("committed_at")).alias("day")).agg(
        F.count("*").alias("changes"),
        F.max(lag_ms).alias("max_ms"),
        *quantile_columns(lag_ms, "ms")
    )
