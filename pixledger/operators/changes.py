"""Parse and encode version log CDC events in Debezium JSON format, without a schema wrapper.

The topic provides at-least-once delivery and no ordering across partitions. Events are therefore ordered
by log sequence number (``lsn``), with partition and offset as tiebreakers.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pixledger.conventions import CHANGE_TOPIC, LOG_SCHEMA, LOG_SERVER, LOG_TABLE
from pixledger.functions.json_text import to_json_with_nulls, parse_strict_json_object
from pixledger.operators.ordering import nearest, with_preceding_aggregate
from pixledger.schemas import CHANGE_EVENT_SCHEMA
from pixledger.session import checkpoint

# Debezium operation codes.
INSERT = "c"
SNAPSHOT = "r"
UPDATE = "u"
DELETE = "d"


def parse_change_events(records: DataFrame) -> DataFrame:
    """Add each record's ``kind`` (``event``, ``tombstone`` or ``malformed``) and, for events, the typed fields.

    The fields are ``op, id, lsn, path, before_path, created_at, committed_at``. Supports batch and streaming input.
    """
    json_text = F.try_validate_utf8(F.col("record_value").cast("string"))
    parsed = records.withColumn(
        "_value", parse_strict_json_object(json_text, CHANGE_EVENT_SCHEMA)
    )
    before, after, source, op = (
        F.col(f"_value.{name}") for name in ("before", "after", "source", "op")
    )
    row_id = F.when(op == DELETE, before["id"]).otherwise(after["id"])
    is_event = (
        op.isin(INSERT, SNAPSHOT, UPDATE, DELETE)
        & source["lsn"].isNotNull()
        & row_id.isNotNull()
    )
    kind = (
        F.when(is_event, "event")
        .when(F.col("record_value").isNull(), "tombstone")
        .otherwise("malformed")
    )
    fields = {
        "op": op,
        "id": row_id,
        "lsn": source["lsn"],
        "path": after["path"],
        "before_path": before["path"],
        "created_at": F.timestamp_micros(after["created_at"]),
        "committed_at": F.timestamp_millis(source["ts_ms"]),
    }
    event_cols = (F.when(is_event, value).alias(name) for name, value in fields.items())
    return parsed.select(*records.columns, kind.alias("kind"), *event_cols)


def change_events(records: DataFrame) -> DataFrame:
    """Return valid change events with their typed fields, dropping the raw key and value."""
    events = parse_change_events(records).filter(F.col("kind") == "event")
    return events.drop("kind", "topic", "record_key", "record_value", "timestamp_type")


def malformed_records(records: DataFrame) -> DataFrame:
    """Return the records that are neither events nor tombstones, unchanged."""
    return (
        parse_change_events(records)
        .filter(F.col("kind") == "malformed")
        .select(*records.columns)
    )


def event_order() -> list[Column]:
    """Return the sort columns that define event order."""
    return [F.col("lsn"), F.col("partition_no"), F.col("record_offset")]


def last_event_per_row(events: DataFrame) -> DataFrame:
    """Return the latest event for each log row, including deletes. Supports batch and streaming input.

    Uses an aggregate rather than a window, so hot keys are partially aggregated before the shuffle.
    """
    latest_event = F.max(F.struct(*event_order(), "op", "path", "created_at"))
    return events.groupBy("id").agg(latest_event.alias("last")).select("id", "last.*")


def latest_change_event(events: DataFrame) -> DataFrame:
    """Return the latest event across all non-deleted log rows (at most one row)."""
    active_rows = last_event_per_row(events).filter(F.col("op") != DELETE)
    latest = active_rows.orderBy(*(column.desc() for column in event_order())).limit(1)
    return latest.select("id", "path", "op", "lsn", "partition_no", "record_offset")


def version_log_history(events: DataFrame) -> DataFrame:
    """Build the log's SCD Type 2 history, where each state is valid from its event until the row's next event."""
    event = F.struct(
        "partition_no", "record_offset", "op", "path", "created_at", "committed_at"
    )
    deduplicated = (
        events.groupBy("id", "lsn")
        .agg(F.max(event).alias("last"))
        .select("id", "lsn", "last.*")
    )
    end_fields = F.struct("lsn", "committed_at", "op")
    history = with_preceding_aggregate(
        checkpoint(deduplicated), ["id"], [F.desc("lsn")], nearest, end_fields, "next"
    )
    return history.filter(F.col("op") != DELETE).select(
        "id",
        F.col("lsn").alias("from_lsn"),
        "op",
        "path",
        "created_at",
        F.col("committed_at").alias("valid_from"),
        F.col("next.lsn").alias("to_lsn"),
        F.col("next.committed_at").alias("valid_to"),
        F.col("next.op").alias("ended_by"),
    )


def encode_changes(changes: DataFrame) -> DataFrame:
    """Serialize batch or streaming log rows with an ``op``, ``lsn`` and ``record_offset`` as topic records."""
    now = F.current_timestamp()
    is_delete = F.col("op") == DELETE
    row = F.struct("id", "path", F.unix_micros("created_at").alias("created_at"))
    source = F.struct(
        F.lit(LOG_SERVER).alias("name"),
        F.unix_millis(now).alias("ts_ms"),
        (F.col("op") == SNAPSHOT).cast("string").alias("snapshot"),
        F.lit(LOG_SCHEMA).alias("schema"),
        F.lit(LOG_TABLE).alias("table"),
        "lsn",
    )
    event = F.struct(
        F.when(is_delete, row).alias("before"),
        F.when(~is_delete, row).alias("after"),
        source.alias("source"),
        "op",
        F.unix_millis(now).alias("ts_ms"),
        F.lit(None).cast("string").alias("transaction"),
    )
    return changes.select(
        "record_offset",
        F.lit(0).alias("partition_no"),
        F.lit(CHANGE_TOPIC).alias("topic"),
        to_json_with_nulls(F.struct("id")).cast("binary").alias("record_key"),
        to_json_with_nulls(event).cast("binary").alias("record_value"),
        now.alias("record_time"),
        F.lit(0).alias("timestamp_type"),
    )
