"""Batch queries over the change data capture (CDC) topic."""

from pyspark.sql import DataFrame, SparkSession

from pixledger.operators import changes
from pixledger.plans import announce
from pixledger.queries.common_sql import EVENT_ORDER, EVENTS, LAST_EVENTS
from pixledger.queries.workspace import Workspace
from pixledger.reports import topic
from pixledger.session import checkpoint
from pixledger.sources.dataset import read_table


def _read_change_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return changes.change_events(read_table(spark, data_dir, "change_records"))


def parse_change_events(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse every CDC record into typed columns, and quarantine malformed records."""
    records_df = read_table(spark, data_dir, "change_records")
    parsed_df = checkpoint(changes.parse_change_events(records_df))
    malformed_df = parsed_df.filter("kind = 'malformed'").select(records_df.columns)
    Workspace(spark, data_dir, output_dir).save("malformed_records", malformed_df)
    event_columns = (
        "kind",
        "op",
        "id",
        "lsn",
        "path",
        "before_path",
        "created_at",
        "committed_at",
    )
    return parsed_df.select("partition_no", "record_offset", *event_columns)


PARSE_CHANGE_EVENTS_SQL = f"""
    SELECT partition_no, record_offset,
           CASE WHEN op NOT NULL THEN 'event' WHEN record_value IS NULL THEN 'tombstone' ELSE 'malformed' END AS kind,
           op, id, lsn, path, before_path, created_at, committed_at
    FROM change_records LEFT JOIN {EVENTS} USING (partition_no, record_offset)"""


def latest_change_event(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest announced version across all topic partitions, accounting for replays and deletes."""
    return changes.latest_change_event(_read_change_events(spark, data_dir))


LATEST_CHANGE_EVENT_SQL = f"""
    SELECT id, path, op, lsn, partition_no, record_offset
    FROM {LAST_EVENTS} WHERE op <> 'd' ORDER BY {EVENT_ORDER} LIMIT 1"""


def version_log_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild and save the version log's SCD Type 2 history from CDC events, with a validity interval per row."""
    history_df = changes.version_log_history(_read_change_events(spark, data_dir))
    return Workspace(spark, data_dir, output_dir).save(
        "version_log_history", history_df
    )


VERSION_LOG_HISTORY_SQL = f"""
    SELECT id, lsn AS from_lsn, op, path, created_at, committed_at AS valid_from, lead(lsn) OVER life AS to_lsn,
           lead(committed_at) OVER life AS valid_to, lead(op) OVER life AS ended_by
    FROM (FROM {EVENTS} QUALIFY row_number() OVER (PARTITION BY id, lsn ORDER BY {EVENT_ORDER}) = 1)
    WINDOW life AS (PARTITION BY id ORDER BY lsn) QUALIFY op <> 'd'"""


def reconcile_log_with_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find version log rows that are missing or stale in the CDC topic."""
    return topic.reconcile_log_with_topic(
        read_table(spark, data_dir, "folder_log"), _read_change_events(spark, data_dir)
    )


RECONCILE_LOG_WITH_TOPIC_SQL = f"""
    SELECT id, CASE WHEN coalesce(op, 'd') = 'd' THEN if(l.id IS NULL, NULL, 'log_only')
                    WHEN l.id IS NULL THEN 'topic_only' WHEN l.path IS DISTINCT FROM e.path THEN 'path'
                    WHEN l.created_at IS DISTINCT FROM e.created_at THEN 'created_at' END AS problem,
           l.path AS log_path, if(op = 'd', NULL, e.path) AS topic_path, lsn AS last_lsn
    FROM folder_log l FULL JOIN {LAST_EVENTS} e USING (id) WHERE problem NOT NULL"""


def resend_missed_changes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish corrective events so that replaying the CDC topic reproduces the version log."""
    topic_table = Workspace(spark, data_dir, output_dir, "change_records").table(
        "change_records"
    )
    sent_df = announce.resend_missed_changes(
        read_table(spark, data_dir, "folder_log"), topic_table
    )
    return changes.change_events(sent_df).select(
        "id", "op", "path", "created_at", "lsn"
    )


RESEND_MISSED_CHANGES_SQL = f"""
    SELECT id, CASE problem WHEN 'log_only' THEN 'r' WHEN 'topic_only' THEN 'd' ELSE 'u' END AS op, path, created_at,
           (SELECT coalesce(max(lsn), 0) FROM {EVENTS}) + row_number() OVER (ORDER BY id) AS lsn
    FROM ({RECONCILE_LOG_WITH_TOPIC_SQL}) LEFT JOIN folder_log USING (id)"""


def topic_partition_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing, duplicate, malformed and out-of-order records per topic partition."""
    return topic.topic_partition_health(read_table(spark, data_dir, "change_records"))


TOPIC_PARTITION_HEALTH_SQL = f"""
    WITH records AS (
        SELECT *, max(lsn) OVER (PARTITION BY partition_no ORDER BY record_offset) AS highest
        FROM ({PARSE_CHANGE_EVENTS_SQL}))
    SELECT partition_no, count(*) AS records, min(record_offset) AS first_offset, max(record_offset) AS last_offset,
           last_offset - first_offset + 1 - count(*) AS missing_offsets, count(op) AS events,
           count(*) FILTER (kind = 'tombstone') AS tombstones, count(*) FILTER (kind = 'malformed') AS malformed,
           count(op) - count(DISTINCT (id, lsn, op)) FILTER (op NOT NULL) AS redelivered,
           count(*) FILTER (lsn < highest) AS out_of_order
    FROM records GROUP BY partition_no"""


def announced_path_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag promotions where an annotation job started just after the log write would have read a different version."""
    return topic.announced_path_as_of(
        read_table(spark, data_dir, "folder_log"), _read_change_events(spark, data_dir)
    )


ANNOUNCED_PATH_AS_OF_SQL = f"""
    SELECT l.id, l.path, e.id AS seen_id, lsn AS seen_lsn, e.path AS seen_path,
           coalesce(l.path = e.path, false) AS matches
    FROM folder_log l LEFT JOIN (FROM {EVENTS} WHERE op <> 'd') e ON record_time <= l.created_at + INTERVAL 5 SECOND
    QUALIFY row_number() OVER (PARTITION BY l.id ORDER BY {EVENT_ORDER}) = 1"""


def approx_capture_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily CDC lag from the version log to the topic, which determines how long consumers must wait."""
    return topic.capture_lag(_read_change_events(spark, data_dir))
