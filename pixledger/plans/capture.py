"""Polling-based CDC: publish new rows from the live version log, file- or database-backed, to the change topic."""

import json
import uuid

from pyspark.sql import functions as F

from pixledger.operators.changes import INSERT, SNAPSHOT
from pixledger.plans.announce import publish_changes
from pixledger.sources.files import FileTree
from pixledger.sources.tables import BatchId
from pixledger.sources.topic import Topic
from pixledger.sources.version_log import VersionLog

_PROGRESS = "capture.json"


def capture_new_rows(log: VersionLog, topic: Topic, state_path: str) -> None:
    """Publish the log rows above the last captured ID, as a snapshot on the first run and as inserts afterwards.

    Each run saves its ID range under ``state_path`` before publishing, so an interrupted batch is retried as is.
    A table sink detects and skips a duplicate batch; Kafka receives duplicates, which all consumers here tolerate.
    IDs must become visible in increasing order, which holds as long as promotions are the log's only writer.
    """
    state_store = FileTree(state_path)
    log_rows = log.read()

    def save_progress(progress: dict) -> None:
        state_store.write(_PROGRESS, [json.dumps(progress).encode()])

    def publish_batch(progress: dict) -> None:
        if progress["first_id"] is not None:
            batch = log_rows.filter(
                F.col("id").between(progress["first_id"], progress["last_id"])
            )
            op = F.lit(INSERT if progress["number"] else SNAPSHOT)
            publish_changes(
                topic,
                batch.withColumn("op", op),
                "id",
                BatchId(progress["stream"], progress["number"]),
            )
        save_progress(progress | {"sent": True})

    previous = state_store.read_json(_PROGRESS) or {
        "stream": uuid.uuid4().hex,
        "number": -1,
        "last_id": None,
        "sent": True,
    }
    if not previous["sent"]:
        publish_batch(previous)
    new_rows = (
        log_rows
        if previous["last_id"] is None
        else log_rows.filter(F.col("id") > previous["last_id"])
    )
    first_id, last_id = new_rows.agg(
        F.min("id"), F.coalesce(F.max("id"), F.lit(previous["last_id"]))
    ).first()
    pending = previous | {
        "number": previous["number"] + 1,
        "first_id": first_id,
        "last_id": last_id,
        "sent": False,
    }
    save_progress(pending)
    publish_batch(pending)
