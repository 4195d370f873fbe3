"""Promote staged releases to the serving bucket.

A promotion copies the objects, writes the annotations, appends to the version log, emits the log's change event and
announces the release, in that order. Any failure aborts it. Every step is safe to retry, and a release is never
referenced before it is fully readable.
"""

from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from pixledger.conventions import SERVING, STAGED_PREFIX, STAGING
from pixledger.errors import checkpoint_and_validate
from pixledger.functions.keys import served_folder_name
from pixledger.operators.annotations import due_documents
from pixledger.operators.copies import (
    as_served,
    copy_actions,
    is_document,
    verify_release_copies,
)
from pixledger.operators.joins import prefilter_by_keys, prune_to_folders, salted_join
from pixledger.operators.versions import (
    detect_new_release,
    get_logged_folders,
    ready_events,
    find_skipped_releases,
    find_unannounced_folders,
    with_top_folder,
)
from pixledger.plans.annotate import annotate_version
from pixledger.plans.announce import emit_inserts, log_folders, without_event
from pixledger.schemas import CHANGE_RECORDS_SCHEMA, READY_OUTBOX_SCHEMA
from pixledger.session import checkpoint, checkpoint_as_table, single_row_df
from pixledger.sinks.objects import with_source_content, write_objects
from pixledger.sources.buckets import Bucket, with_location
from pixledger.sources.contents import content_hashes
from pixledger.sources.tables import Table
from pixledger.sources.topic import Topic
from pixledger.sources.version_log import FileLog, VersionLog


@dataclass(frozen=True)
class Stores:
    """The storage backends used by a promotion. Omit ``topic`` if the log's database provides its own CDC."""

    staging: Bucket
    serving: Bucket
    log: VersionLog
    outbox: Table
    topic: Topic | None = None

    @classmethod
    def create_under(cls, spark: SparkSession, root: str) -> "Stores":
        """Create all five stores as subdirectories of ``root``, initializing an empty log if none exists."""
        return cls(
            staging=Bucket(spark, STAGING, f"{root}/{STAGING}"),
            serving=Bucket(spark, SERVING, f"{root}/{SERVING}"),
            log=FileLog(spark, f"{root}/folder_log").create(),
            outbox=Table(spark, f"{root}/ready_outbox", READY_OUTBOX_SCHEMA),
            topic=Table(spark, f"{root}/change_records", CHANGE_RECORDS_SCHEMA),
        )


@dataclass(frozen=True)
class PromotionResult:
    """The result of a completed promotion: the served folder, one row per object, and the inserted log row."""

    folder: str
    objects: DataFrame
    log_rows: DataFrame


def _write_all(objects: DataFrame, serving: Bucket, link: bool = False) -> DataFrame:
    write_fn = partial(write_objects, link="sources") if link else write_objects
    report, failures = write_fn(objects, serving.writable_root)
    failures.refuse()
    return report


def _copy_objects(copy_plan: DataFrame, staged: DataFrame, serving: Bucket) -> None:
    sources = staged.withColumnRenamed("object_key", "source_key")
    _write_all(
        with_source_content(
            copy_plan.select("source_key", "object_key"), sources, "source_key"
        ),
        serving,
    )


def _announce(stores: Stores, log_rows: DataFrame, run_time: datetime | None) -> None:
    stores.outbox.append(ready_events(get_logged_folders(log_rows), run_time))


def _publish(
    stores: Stores, folder: str, run_time: datetime | None, strict: bool
) -> DataFrame:
    """Annotate and log a fully copied release, emit its change event, and announce it."""
    annotate_version(stores.serving, folder, strict)
    log_rows = log_folders(
        stores.log,
        single_row_df(stores.serving.spark, folder=folder, position=1),
        run_time,
    )
    if stores.topic is not None:
        emit_inserts(stores.topic, log_rows)
    _announce(stores, log_rows, run_time)
    return log_rows


def finish_logged_promotion(
    stores: Stores, log_rows: DataFrame, run_time: datetime | None = None
) -> None:
    """Announce an already logged release, first emitting its change event if that is also missing."""
    if stores.topic is not None:
        emit_inserts(stores.topic, without_event(log_rows, stores.topic))
    _announce(stores, log_rows, run_time)


def _announce_if_interrupted(
    stores: Stores, latest: Row, run_time: datetime | None
) -> None:
    """Complete a promotion that was interrupted after logging, when its release is no longer detected as new.

    Promotions only log releases that are copied and annotated, so log rows for any other folder are ignored.
    """
    if (
        latest.log_version is None
        or latest.log_path != latest.log_path.strip("/") + "/"
    ):
        return
    log_rows = stores.log.read().filter(F.col("id") == latest.log_id)
    if find_unannounced_folders(log_rows, stores.outbox.read()).isEmpty():
        return
    served = stores.serving.objects(latest.log_path)
    folder_df = single_row_df(stores.serving.spark, folder=latest.log_path)
    if not served.isEmpty() and due_documents(served, folder_df).isEmpty():
        finish_logged_promotion(stores, log_rows, run_time)


def _find_new_release(
    stores: Stores, run_time: datetime | None
) -> tuple[DataFrame, str] | None:
    """Return the staged objects and served folder of the latest release, or None if it is not ahead of the log.

    Detection uses one object per folder, and only the selected release is listed in full. The last logged promotion
    is completed first, because a new log row would permanently mask that it was interrupted.
    """
    detection = detect_new_release(
        stores.staging.first_objects(STAGED_PREFIX), stores.log.read()
    ).drop("folder_time")
    latest = detection.withColumn(
        "served_folder", served_folder_name(F.col("staged_folder"))
    ).first()
    _announce_if_interrupted(stores, latest, run_time)
    return (
        (stores.staging.objects(latest.staged_folder), latest.served_folder)
        if latest.is_new
        else None
    )


def _write_and_verify(objects: DataFrame, serving: Bucket, link: bool) -> DataFrame:
    """Write the objects, verify each copy's checksum against its source, and return the report with ``body_md5``."""
    written = _write_all(
        objects.withColumn("source_md5", content_hashes(objects, "md5")["md5"]),
        serving,
        link,
    )
    copies = with_location(written, serving.writable_root)
    hashed = copies.withColumn("body_md5", content_hashes(copies, "md5")["md5"])
    checksum_mismatch = ~F.col("body_md5").eqNullSafe(F.col("source_md5"))
    report, failures = checkpoint_and_validate(
        hashed, "damaged copies", checksum_mismatch, F.col("object_key")
    )
    failures.refuse()
    return report.drop("source_md5")


def promote_objects(
    stores: Stores,
    staged: DataFrame,
    folder: str,
    run_time: datetime | None = None,
    strict: bool = False,
    verify: bool = False,
    link: bool = False,
) -> PromotionResult:
    """Promote one staged release's objects, of any type, to ``folder``, even if it is not the latest release.

    With ``link``, served files are hard links to the staged files if both buckets are on the same file system.
    """
    write_fn = _write_and_verify if verify else _write_all
    copied = write_fn(as_served(staged), stores.serving, link)
    return PromotionResult(folder, copied, _publish(stores, folder, run_time, strict))


def promote_release(
    stores: Stores,
    run_time: datetime | None = None,
    strict: bool = False,
    verify: bool = False,
) -> PromotionResult | None:
    """Run the daily job: promote the latest staged release if it is ahead of the log, otherwise return None.

    ``strict`` rejects a release with unreadable images before it is logged. ``verify`` checks every copy's MD5.
    """
    release = _find_new_release(stores, run_time)
    if release is None:
        return None
    staged, folder = release
    return promote_objects(stores, staged, folder, run_time, strict, verify)


def resume_promotion(
    stores: Stores, run_time: datetime | None = None, strict: bool = False
) -> PromotionResult | None:
    """Like ``promote_release``, but copy only the objects that are missing or differ in the serving bucket."""
    release = _find_new_release(stores, run_time)
    if release is None:
        return None
    staged, folder = release
    actions = checkpoint(copy_actions(staged, stores.serving.objects(folder)))
    _copy_objects(
        actions.filter(F.col("action").isin("copied", "replaced")),
        staged,
        stores.serving,
    )
    return PromotionResult(folder, actions, _publish(stores, folder, run_time, strict))


def promote_skipped_releases(
    stores: Stores, run_time: datetime | None = None
) -> DataFrame:
    """Copy all staged releases whose version was never logged in one batch, then log them in version order.

    Returns one row per release with its ``position`` and the number of objects copied and ``overwritten``.
    Run ``backfill_annotations`` and ``announce_logged_versions`` afterwards. The last log entry may now be an older
    version than the latest staged release, in which case the next daily job promotes that release again.
    """
    staged = stores.staging.objects()
    # Materialize as a table so Spark has accurate size statistics when deciding whether to use a broadcast join.
    releases = checkpoint_as_table(find_skipped_releases(staged, stores.log.read()))
    served_folder = served_folder_name(F.col("folder"))
    targets = releases.select(served_folder.alias("folder"), "position")
    existing = stores.serving.objects_covering(targets).select(
        "object_key", F.lit(True).alias("is_held")
    )

    candidates = prefilter_by_keys(
        with_top_folder(prune_to_folders(staged, releases)), releases, ["folder"]
    )
    copied = _write_all(
        as_served(salted_join(candidates, releases, ["folder"])), stores.serving
    )
    if not releases.isEmpty():
        log_rows = log_folders(stores.log, targets, run_time)
        if stores.topic is not None:
            emit_inserts(stores.topic, log_rows)

    folder_cols = F.col("folder").alias("staged_folder"), served_folder.alias(
        "served_folder"
    )
    by_release = copied.join(existing, "object_key", "left").groupBy(
        *folder_cols, "version", "position"
    )
    return by_release.agg(
        F.count("*").alias("objects"),
        F.sum("size_bytes").alias("total_bytes"),
        F.count("is_held").alias("overwritten"),
    )


def repair_release_copies(staging: Bucket, serving: Bucket) -> DataFrame:
    """Recopy and return the staged objects whose served copy is missing or has different content.

    Extra served objects are left untouched, as are annotation documents, even if staging has objects with the same
    names. ``backfill_annotations`` detects any documents that the repair makes stale.
    """
    staged = staging.objects()
    differences = verify_release_copies(staged, serving.objects())
    to_copy = checkpoint(
        differences.filter("problem != 'extra' AND NOT same_bytes").filter(
            ~is_document(F.col("name"))
        )
    )
    _copy_objects(to_copy, staged, serving)
    return to_copy
