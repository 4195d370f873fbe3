"""End-to-end pipeline from raw files to announced releases."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pixledger.conventions import SERVED_PREFIX, SPLITS
from pixledger.errors import find
from pixledger.functions.keys import storage_folder, top_folder
from pixledger.operators.raw import filter_raw_images
from pixledger.operators.splits import DEFAULT_SPLIT, SPLIT_CUTS, SplitSpec, split_cuts
from pixledger.operators.versions import parse_announcements, get_latest_log_entry
from pixledger.plans.build import cut_images, stage_releases
from pixledger.plans.promote import Stores, finish_logged_promotion, promote_objects
from pixledger.session import get_fan_out_tasks, passing_work
from pixledger.sinks.objects import failed_despite_source
from pixledger.sources.buckets import Bucket, with_location
from pixledger.sources.documents import read_document_entries
from pixledger.sources.tables import Table


def _count_folder_references(stores: Stores) -> DataFrame:
    """Count the ``log_rows`` and ``ready_events`` that reference each ``folder``."""
    logged = stores.log.read().select("path", F.lit(True).alias("in_log"))
    announced = parse_announcements(stores.outbox.read()).select(
        "folder_path", F.lit(False)
    )
    by_folder = logged.union(announced).groupBy(
        storage_folder(F.col("path")).alias("folder")
    )
    return by_folder.agg(
        F.count_if("in_log").alias("log_rows"),
        F.count_if(~F.col("in_log")).alias("ready_events"),
    )


def _get_uploaded_objects(
    report: DataFrame, release: int, staging: Bucket
) -> DataFrame:
    """Return a release's staged objects from the build report, raising if a readable image failed to upload."""
    uploads = report.filter(F.col("release") == release)
    error_detail = F.concat_ws(": ", "object_key", "error_text")
    find(
        uploads.filter(failed_despite_source()),
        f"failed uploads of release {release}",
        error_detail,
    ).refuse()
    written = uploads.filter("ok").select("object_key", "size_bytes")
    return with_location(
        written.repartition(get_fan_out_tasks(staging.spark), "object_key"),
        staging.writable_root,
    )


def publish_all_releases(
    raw_files: DataFrame,
    stores: Stores,
    cuts_path: str,
    spec: SplitSpec = DEFAULT_SPLIT,
    run_time: datetime | None = None,
    link: bool = True,
) -> None:
    """Build, promote, annotate and announce all releases, resuming from the first incomplete one.

    Slice and split boundaries are persisted at ``cuts_path``, so split assignments are stable across restarts.
    Pending releases are staged in a single pass over the raw files and then promoted sequentially.
    If a readable image fails to upload, the job aborts before promoting its release; a rerun retries the upload.

    Releases are cumulative and stored in two buckets, so each image has many keys. Where the file system supports it,
    these are hard links to one file. Disable ``link`` if other programs modify released images in place.
    """
    table = Table(raw_files.sparkSession, cuts_path, SPLIT_CUTS)
    boundaries = (
        table.replace(split_cuts(filter_raw_images(raw_files), spec))
        if table.is_new()
        else table.read()
    )
    folders = {release: f"{SERVED_PREFIX}{release}/" for release in spec.releases}
    logged = _count_folder_references(stores).filter(
        F.col("folder").isin(*folders.values()) & (F.col("log_rows") > 0)
    )
    is_announced = {row.folder: row.ready_events > 0 for row in logged.collect()}

    if unlogged := [
        release for release, folder in folders.items() if folder not in is_announced
    ]:
        report = stage_releases(
            cut_images(raw_files, boundaries, spec),
            stores.staging,
            unlogged,
            spec,
            link=link,
        )
    for release, folder in folders.items():
        if release in unlogged:
            with passing_work(raw_files.sparkSession):
                promote_objects(
                    stores,
                    _get_uploaded_objects(report, release, stores.staging),
                    folder,
                    run_time,
                    link=link,
                )
        elif not is_announced[folder]:
            log_rows = stores.log.read().filter(storage_folder(F.col("path")) == folder)
            finish_logged_promotion(stores, get_latest_log_entry(log_rows), run_time)


def summarize_published_releases(stores: Stores) -> DataFrame:
    """Summarize the published annotation entries per release and label, with log row and ready event counts."""
    serving, key = stores.serving, F.col("FilePath")
    document_globs = (
        f"{serving.writable_root}/{SERVED_PREFIX}*/{split}/{split}.json"
        for split in SPLITS
    )
    sizes = serving.objects().select(
        F.col("object_key").alias("FilePath"), "size_bytes"
    )
    entries = read_document_entries(serving.spark, *document_globs).join(
        sizes, "FilePath", "left"
    )
    summary = entries.groupBy(top_folder(key).alias("folder"), "label_value").agg(
        F.count("*").alias("entries"),
        F.sum("size_bytes").alias("total_bytes"),
        F.count_if(F.isnull("Dimensions")).alias("unreadable"),
    )
    return (
        summary.join(_count_folder_references(stores), "folder", "left")
        .fillna(0)
        .withColumnRenamed("folder", "ver_Info")
    )
