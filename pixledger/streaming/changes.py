"""Publish version log changes to the CDC topic, and consume the topic to update tables and documents."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from pixledger.functions.keys import storage_folder
from pixledger.operators.changes import (
    DELETE,
    change_events,
    event_order,
    last_event_per_row,
    malformed_records,
)
from pixledger.plans.annotate import FOLDER_ENTRIES, annotate_folders
from pixledger.plans.announce import emit_inserts
from pixledger.schemas import VERSION_LOG_SCHEMA
from pixledger.session import checkpoint
from pixledger.sources.buckets import Bucket
from pixledger.sources.tables import BatchId, Table
from pixledger.sources.topic import Topic
from pixledger.streaming.runner import foreach_batch, to_parquet

DISTINCT_CHANGES_SCHEMA = (
    "id BIGINT, lsn BIGINT, op STRING, path STRING, created_at TIMESTAMP"
)


def capture_log(
    log_rows: DataFrame, topic: Topic, checkpoint_path: str
) -> DataStreamWriter:
    """Publish an insert event for each row in a stream of new log rows.

    Numbering continues from the topic's existing events, and LSNs increase with id regardless of batch boundaries.
    ``capture_new_rows`` does the same for a log that cannot be streamed.
    """
    return foreach_batch(log_rows, partial(emit_inserts, topic), checkpoint_path)


def mirror_table(spark: SparkSession, path: str) -> Table:
    """Return the replica of the version log, which includes the ``lsn`` of each row's latest change."""
    return Table(spark, path, f"{VERSION_LOG_SCHEMA}, lsn BIGINT", key=["id"])


def mirror_log(
    records: DataFrame, mirror: Table, checkpoint_path: str
) -> DataStreamWriter:
    """Apply the topic's inserts, updates and deletes to the mirror table.

    The streaming state retains the latest event per id, including deletes, so an older event that arrives late
    cannot overwrite a row or restore a deleted one.
    """
    latest_events = last_event_per_row(change_events(records))
    return foreach_batch(
        latest_events,
        lambda batch_df, _: mirror.merge(batch_df, F.col("op") == DELETE),
        checkpoint_path,
    )


def quarantine_malformed(
    records: DataFrame, path: str, checkpoint_path: str
) -> DataStreamWriter:
    """Write records that are neither events nor tombstones to the quarantine path, unchanged."""
    return to_parquet(malformed_records(records), path, checkpoint_path)


def deduplicate_changes(
    records: DataFrame, path: str, checkpoint_path: str
) -> DataStreamWriter:
    """Append each change exactly once, regardless of redelivery, lateness or source partition."""
    changes = change_events(records).select("id", "lsn", "op", "path", "created_at")
    return to_parquet(changes.dropDuplicates(), path, checkpoint_path)


def entries_table(spark: SparkSession, path: str) -> Table:
    """Return the table of document entries last written by ``annotate_announced_folders`` for each folder."""
    return Table(spark, path, FOLDER_ENTRIES, key=["folder", "FilePath"])


def annotate_announced_folders(
    records: DataFrame, serving_bucket: Bucket, entries: Table, checkpoint_path: str
) -> DataStreamWriter:
    """Annotate each folder referenced by a change event, in a single pass per micro-batch.

    Reprocessing a folder overwrites its documents and entries, so replays are idempotent. Delete events are ignored.
    Documents use the path exactly as it appears in the batch's latest event for the folder.
    """

    def annotate_batch(events: DataFrame, _: BatchId) -> None:
        latest_path = F.max_by("path", F.struct(*event_order())).alias("ver_Info")
        folders = checkpoint(events.groupBy("folder").agg(latest_path))
        if not folders.isEmpty():
            entries.replace_groups(
                folders.select("folder"),
                annotate_folders(serving_bucket, folders).filter("position > 0"),
            )

    upsert_events = (
        change_events(records)
        .filter(F.col("op") != DELETE)
        .withColumn("folder", storage_folder(F.col("path")))
    )
    return foreach_batch(
        upsert_events.dropna(subset="folder"), annotate_batch, checkpoint_path
    )
