"""Reports on each version's status and latency from staging to announcement.

Each source is aggregated to one row per version first, so the joins are small and free of skew.
"""

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from pixledger.conventions import SERVED_PREFIX, SPLITS, STAGED_PREFIX
from pixledger.functions.keys import (
    strip_top_folder,
    release_number,
    served_version_number,
)
from pixledger.functions.times import seconds_between
from pixledger.operators.versions import parse_announcements


def _group_by_version(df: DataFrame, version: Column) -> GroupedData:
    return df.groupBy(version.alias("version"))


def _group_objects_by_version(objects: DataFrame, prefix: str) -> GroupedData:
    return _group_by_version(objects, release_number(F.col("object_key"), prefix))


def _group_log_by_version(log: DataFrame) -> GroupedData:
    return _group_by_version(log, served_version_number(F.col("path")))


def _group_announcements_by_version(outbox: DataFrame) -> GroupedData:
    return _group_by_version(
        parse_announcements(outbox), served_version_number(F.col("folder_path"))
    )


def release_status(
    staged: DataFrame, served: DataFrame, log: DataFrame, outbox: DataFrame
) -> DataFrame:
    """Return the per-source counts and first incomplete step of every version found in any source."""
    is_document = strip_top_folder(F.col("object_key")).isin(
        *(f"{s}/{s}.json" for s in SPLITS)
    )
    staged_counts = _group_objects_by_version(staged, STAGED_PREFIX).agg(
        F.count("*").alias("staged")
    )
    served_counts = _group_objects_by_version(served, SERVED_PREFIX).agg(
        F.count_if(~is_document).alias("served"),
        F.count_if(is_document).alias("documents"),
    )
    log_counts = _group_log_by_version(log).agg(F.count("*").alias("log_rows"))
    outbox_counts = _group_announcements_by_version(outbox).agg(
        F.count("*").alias("announcements")
    )
    state = (
        F.when((F.col("staged") == 0) & (F.col("served") == 0), "retired")
        .when(F.col("served") == 0, "not_served")
        .when(F.col("log_rows") == 0, "not_logged")
        .when(F.col("documents") < len(SPLITS), "not_annotated")
        .when(F.col("announcements") == 0, "not_announced")
        .otherwise("published")
    )
    return (
        staged_counts.join(served_counts, "version", "full")
        .join(log_counts.join(outbox_counts, "version", "full"), "version", "full")
        .dropna(subset="version")
        .fillna(0)
        .withColumn("state", state)
    )


def promotion_lag(staged: DataFrame, log: DataFrame, outbox: DataFrame) -> DataFrame:
    """Return when each logged version was first staged, logged and announced, and the lag between those steps."""
    staged_at = F.col("staged_at")
    logged_at = F.col("logged_at")
    announced_at = F.col("announced_at")
    first_logged = (
        _group_log_by_version(log)
        .agg(F.min("created_at").alias("logged_at"))
        .dropna(subset="version")
    )
    first_staged = _group_objects_by_version(staged, STAGED_PREFIX).agg(
        F.min("modified_at").alias("staged_at")
    )
    first_announced = _group_announcements_by_version(outbox).agg(
        F.min("sent_at").alias("announced_at")
    )
    return (
        first_logged.join(first_staged, "version", "left")
        .join(first_announced, "version", "left")
        .select(
            "version",
            staged_at,
            logged_at,
            announced_at,
            seconds_between(staged_at, logged_at).alias("wait_seconds"),
            seconds_between(logged_at, announced_at).alias("announce_seconds"),
        )
    )
