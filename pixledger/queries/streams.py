"""Queries that process a dataset's tables as streams and return the resulting sink tables.

When rerun with the same ``output_dir``, each query resumes from its checkpoint and processes only new files.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pixledger.conventions import SERVING
from pixledger.operators.changes import parse_change_events
from pixledger.queries.common_sql import (
    ANNOUNCEMENTS,
    EVENTS,
    LABEL,
    LAST_EVENTS,
    RAW_IMAGES,
    STAGED_WITH_FOLDER,
    join_folder_entries,
    path_to_prefix,
    with_headers,
)
from pixledger.queries.workspace import Workspace
from pixledger.sources.dataset import stream_table
from pixledger.sources.tables import Table
from pixledger.streaming import announcements, arrivals, changes, uploads
from pixledger.streaming.runner import run_available_now

_TALLIES = """count(*) AS attempts, count(*) FILTER (NOT ok) AS failed,
              coalesce(sum(size_bytes) FILTER (ok), 0)::BIGINT AS uploaded_bytes"""


def emit_change_events(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish each version log row as a CDC insert event, and return the parsed topic records."""
    workspace = Workspace(spark, data_dir, output_dir)
    topic = workspace.table("change_records")
    log_df = stream_table(spark, data_dir, "folder_log")
    run_available_now(
        changes.capture_log(log_df, topic, workspace.path("checkpoints/capture"))
    )
    return parse_change_events(topic.read()).select(
        "id",
        "topic",
        F.col("record_key").cast("string"),
        F.col("record_value").cast("string"),
        "op",
        F.col("path").alias("after_path"),
        F.unix_micros("created_at").alias("after_created_at"),
        "lsn",
    )


def stream_new_releases(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Consume the CDC topic and annotate each version as it is announced."""
    workspace = Workspace(spark, data_dir, output_dir, "served_objects")
    entries = changes.entries_table(spark, workspace.path("annotation_entries"))
    records_df = stream_table(spark, data_dir, "change_records")
    serving = workspace.bucket(SERVING)
    run_available_now(
        changes.annotate_announced_folders(
            records_df, serving, entries, workspace.path("checkpoints/annotate")
        )
    )
    return entries.read()


_ANNOUNCED_FOLDERS = f"(SELECT DISTINCT {path_to_prefix('path')} AS folder FROM {EVENTS} WHERE op <> 'd')"

STREAM_NEW_RELEASES_SQL = f"FROM {join_folder_entries(_ANNOUNCED_FOLDERS)}"


def stream_log_mirror(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply CDC events to a mirror of the version log, and quarantine malformed records."""
    workspace = Workspace(spark, data_dir, output_dir)
    mirror = changes.mirror_table(spark, workspace.path("log_mirror"))
    records_df = stream_table(spark, data_dir, "change_records")
    quarantine_path = workspace.path("rejected_records")
    run_available_now(
        changes.mirror_log(records_df, mirror, workspace.path("checkpoints/mirror")),
        changes.quarantine_malformed(
            records_df, quarantine_path, workspace.path("checkpoints/rejected")
        ),
    )
    return mirror.read()


STREAM_LOG_MIRROR_SQL = (
    f"SELECT id, path, created_at, lsn FROM {LAST_EVENTS} WHERE op <> 'd'"
)


def stream_distinct_changes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate the at-least-once CDC topic into a table with exactly one row per change."""
    workspace = Workspace(spark, data_dir, output_dir)
    records_df = stream_table(spark, data_dir, "change_records")
    output_path = workspace.path("distinct_changes")
    run_available_now(
        changes.deduplicate_changes(
            records_df, output_path, workspace.path("checkpoints/distinct")
        )
    )
    return spark.read.schema(changes.DISTINCT_CHANGES_SCHEMA).parquet(output_path)


STREAM_DISTINCT_CHANGES_SQL = (
    f"SELECT DISTINCT id, lsn, op, path, created_at FROM {EVENTS}"
)


def stream_staged_folders(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Track each release's progress as objects arrive in staging, without listing the bucket."""
    workspace = Workspace(spark, data_dir, output_dir)
    folders = arrivals.folders_table(spark, workspace.path("staged_folders"))
    objects_df = stream_table(spark, data_dir, "staged_objects")
    run_available_now(
        arrivals.track_staged_folders(
            objects_df, folders, workspace.path("checkpoints/folders")
        )
    )
    return arrivals.with_newest_flag(folders.read())


STREAM_STAGED_FOLDERS_SQL = rf"""
    WITH objects AS (
        SELECT *, regexp_extract(object_key, '(?s)^[^/]*/([^/]*/[^/]*)/.*\.jpg$', 1) AS place
        FROM {STAGED_WITH_FOLDER} WHERE starts_with(folder, 'split_ver_'))
    SELECT folder, count(*) AS objects, count(*) FILTER (place = 'train/good') AS train_good,
           count(*) FILTER (place = 'train/defective') AS train_defective,
           count(*) FILTER (place = 'test/good') AS test_good,
           count(*) FILTER (place = 'test/defective') AS test_defective,
           arg_min(modified_at, object_key) AS folder_time, max(modified_at) AS last_write,
           row_number() OVER (ORDER BY folder_time DESC, folder) = 1 AS is_newest
    FROM objects GROUP BY folder"""


def stream_raw_intake(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate incoming raw files, and quarantine those that would break a downstream build or annotation job."""
    workspace = Workspace(spark, data_dir, output_dir)
    accepted, quarantine = (
        Table(spark, workspace.path(name), arrivals.INTAKE_VERDICTS_SCHEMA)
        for name in ("accepted_files", "rejected_files")
    )
    raw_files_df = stream_table(spark, data_dir, "raw_files")
    run_available_now(
        arrivals.check_raw_files(
            raw_files_df, accepted, quarantine, workspace.path("checkpoints/intake")
        )
    )
    return accepted.read().unionByName(quarantine.read())


STREAM_RAW_INTAKE_SQL = f"""
    WITH checked AS (
        SELECT *, CASE WHEN file_number IS NULL THEN 'bad_name' WHEN body IS NULL THEN 'no_body'
                       WHEN width IS NULL THEN 'unreadable' ELSE 'accepted' END AS verdict
        FROM {with_headers(RAW_IMAGES)})
    SELECT file_path, verdict, {LABEL} AS label_value, file_number, width, height
    FROM checked WHERE verdict = 'accepted'
    UNION ALL BY NAME SELECT file_path, verdict FROM checked WHERE verdict <> 'accepted'
    UNION ALL BY NAME SELECT file_path, 'ignored' AS verdict FROM raw_files ANTI JOIN checked USING (file_path)"""


def stream_upload_throughput(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Track upload volume and failure rate in sliding ten-minute windows while builds run."""
    workspace = Workspace(spark, data_dir, output_dir)
    windows = uploads.windows_table(spark, workspace.path("upload_windows"))
    attempts_df = stream_table(spark, data_dir, "upload_attempts")
    run_available_now(
        uploads.track_throughput(
            attempts_df, windows, workspace.path("checkpoints/throughput")
        )
    )
    return windows.read()


STREAM_UPLOAD_THROUGHPUT_SQL = f"""
    WITH windows AS (
        SELECT *, to_timestamp((floor(epoch_us(started_at) / 3e8) - unnest([0, 1])) * 300) AS window_start
        FROM (SELECT DISTINCT * FROM upload_attempts))
    SELECT window_start, window_start + INTERVAL 10 MINUTE AS window_end, {_TALLIES},
           failed / attempts AS failure_rate, uploaded_bytes / 600 AS bytes_per_second
    FROM windows GROUP BY window_start"""


def stream_upload_sessions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Sessionize incoming upload attempts per run to show where each run stalled."""
    workspace = Workspace(spark, data_dir, output_dir)
    slots = uploads.slots_table(spark, workspace.path("upload_slots"))
    sessions = uploads.sessions_table(spark, workspace.path("upload_sessions"))
    attempts_df = stream_table(spark, data_dir, "upload_attempts")
    run_available_now(
        uploads.track_sessions(
            attempts_df, slots, sessions, workspace.path("checkpoints/sessions")
        )
    )
    return sessions.read()


STREAM_UPLOAD_SESSIONS_SQL = f"""
    WITH paused AS (
        SELECT *, epoch_us(started_at) AS t, t - lag(t) OVER (PARTITION BY run_id ORDER BY started_at) AS pause
        FROM (SELECT DISTINCT * FROM upload_attempts)),
    numbered AS (
        SELECT *, count(*) FILTER (pause > 3e8) OVER (PARTITION BY run_id ORDER BY started_at) AS session FROM paused)
    SELECT run_id, min(started_at) AS session_start, max(started_at) AS session_end, {_TALLIES}
    FROM numbered GROUP BY run_id, session"""


def stream_announcement_check(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Join the version log and ready event streams, and flag versions not announced within an hour."""
    workspace = Workspace(spark, data_dir, output_dir)
    state = announcements.arrivals_table(spark, workspace.path("announcement_arrivals"))
    matches = announcements.matches_table(spark, workspace.path("announcement_matches"))
    log_df, outbox_df = (
        stream_table(spark, data_dir, name) for name in ("folder_log", "ready_outbox")
    )
    run_available_now(
        announcements.check_announcements(
            log_df, outbox_df, state, matches, workspace.path("checkpoints/matches")
        )
    )
    return matches.read()


STREAM_ANNOUNCEMENT_CHECK_SQL = f"""
    SELECT id, path, min(sent_at) AS announced_at, announced_at IS NULL AS overdue
    FROM folder_log LEFT JOIN {ANNOUNCEMENTS} ON folder_path = rtrim(path, '/')
         AND sent_at BETWEEN created_at - INTERVAL 1 SECOND AND created_at + INTERVAL 1 HOUR
    GROUP BY id, path"""
