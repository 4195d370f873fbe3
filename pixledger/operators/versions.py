"""Compare release folders with the version log to find the latest, new, unlogged and unannounced releases."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pixledger.conventions import (
    READY_EVENT_TYPE,
    READY_MESSAGE,
    SERVED_PREFIX,
    STAGED_PREFIX,
)
from pixledger.functions.keys import (
    release_number,
    served_folder_name,
    served_version_number,
    staged_version_number,
    storage_folder,
    top_folder,
    trim_folder_slash,
)
from pixledger.functions.times import (
    format_local_second,
    run_timestamp,
    sent_time,
    utc_day,
)
from pixledger.operators.ordering import (
    nearest,
    with_position,
    with_preceding_aggregate,
)


def with_top_folder(objects: DataFrame, prefix: str = "") -> DataFrame:
    """Filter to objects whose top-level folder starts with ``prefix``, and add it as ``folder``."""
    key = F.col("object_key")
    return objects.filter(key.startswith(prefix) & key.contains("/")).withColumn(
        "folder", top_folder(key)
    )


def first_object_by_key() -> Column:
    """Aggregate to the smallest key and its timestamp. That object, not the newest, sets the folder's timestamp."""
    return F.min(F.struct("object_key", "modified_at"))


def summarize_folders(objects: DataFrame) -> DataFrame:
    """Return one row per top-level staging folder, with its timestamp, version, served name and size."""
    folder = F.col("folder")
    by_folder = with_top_folder(objects).groupBy(folder)
    return by_folder.agg(
        folder.startswith(STAGED_PREFIX).alias("is_release"),
        staged_version_number(folder).alias("version"),
        served_folder_name(folder).alias("served_folder"),
        first_object_by_key()["object_key"].alias("first_key"),
        first_object_by_key()["modified_at"].alias("folder_time"),
        F.max("modified_at").alias("newest_time"),
        F.count("*").alias("objects"),
        F.sum("size_bytes").alias("total_bytes"),
    )


def get_latest_folder(folders: DataFrame) -> DataFrame:
    """Return the row with the latest ``folder_time``, breaking ties by the smallest ``folder``."""
    return folders.orderBy(F.desc("folder_time"), "folder").limit(1)


def get_latest_log_entry(log: DataFrame) -> DataFrame:
    """Return the log row with the highest ID, regardless of its timestamp or path."""
    return log.orderBy(F.desc("id")).limit(1)


def _is_newer_version(version: Column, logged_version: Column) -> Column:
    return version.isNotNull() & (logged_version.isNull() | (logged_version < version))


def detect_new_release(staged: DataFrame, log: DataFrame) -> DataFrame:
    """Return exactly one row with the latest staged release, the latest log entry and an ``is_new`` flag."""
    latest_staged = get_latest_folder(
        summarize_folders(with_top_folder(staged, STAGED_PREFIX))
    ).select(
        F.col("folder").alias("staged_folder"),
        "folder_time",
        F.col("version").alias("staged_version"),
    )
    latest_logged = get_latest_log_entry(log).select(
        F.col("id").alias("log_id"),
        F.col("path").alias("log_path"),
        served_version_number(F.col("path")).alias("log_version"),
    )
    combined = latest_staged.unionByName(latest_logged, allowMissingColumns=True)
    summary = combined.agg(*(F.max(name).alias(name) for name in combined.columns))
    return summary.withColumn(
        "is_new", _is_newer_version(F.col("staged_version"), F.col("log_version"))
    )


def replay_daily_release_checks(staged: DataFrame) -> DataFrame:
    """Replay the check for each UTC day with uploads, returning the latest folder and whether it was promoted.

    A folder's timestamp changes only when a smaller key arrives, and can only increase. The latest folder
    per day is therefore a running maximum, so folders need no forward fill across days without uploads.
    Every window partition has at most one row per day.
    """
    grouped = with_top_folder(staged, STAGED_PREFIX).groupBy(
        "folder", utc_day(F.col("modified_at")).alias("day")
    )
    running_min = F.min("first").over(Window.partitionBy("folder").orderBy("day"))
    daily = grouped.agg(first_object_by_key().alias("first")).withColumn(
        "folder_time", running_min["modified_at"]
    )

    newest_first = F.struct(
        (-F.unix_micros("folder_time")).alias("age"), "folder", "folder_time"
    )
    day_window = Window.orderBy("day")
    preceding_window = day_window.rowsBetween(Window.unboundedPreceding, -1)
    return (
        daily.groupBy("day")
        .agg(F.min(newest_first).alias("newest"))
        .withColumn("newest", F.min("newest").over(day_window))
        .select("day", "newest.folder", "newest.folder_time")
        .withColumn("version", staged_version_number(F.col("folder")))
        .withColumn("logged_before", F.max("version").over(preceding_window))
        .withColumn(
            "promoted", _is_newer_version(F.col("version"), F.col("logged_before"))
        )
    )


def classify_version_transitions(log: DataFrame) -> DataFrame:
    """Parse each log row's version and classify the transition from the previous valid version as ``step``."""
    path = F.col("path")
    version = F.col("version")
    previous = F.col("previous_version")
    parsed = log.withColumn("version", served_version_number(path))
    transition = (
        F.when(version.isNull(), "unparsed")
        .when(previous.isNull(), "first")
        .when(version < previous, "back")
        .when(version == previous, "repeat")
        .when(version == previous + 1, "next")
        .otherwise("skip")
    )
    return with_preceding_aggregate(
        parsed, [], ["id"], nearest, version, "previous_version"
    ).select(
        "id",
        path,
        version,
        trim_folder_slash(path).alias("folder_path"),
        format_local_second(F.col("created_at")).alias("created_local"),
        previous,
        transition.alias("step"),
    )


def get_release_folders(objects: DataFrame, prefix: str) -> DataFrame:
    """Return the ``folder`` and ``version`` of every top-level folder named exactly ``<prefix><digits>/``."""
    folders = with_top_folder(objects, prefix).select("folder").distinct()
    return folders.withColumn(
        "version", release_number(F.col("folder"), prefix)
    ).dropna(subset="version")


def find_unlogged_releases(served: DataFrame, log: DataFrame) -> DataFrame:
    """Return served releases whose folder is missing from the log, with their ``position`` in version order."""
    logged = log.select(storage_folder(F.col("path")).alias("folder")).distinct()
    missing = get_release_folders(served, SERVED_PREFIX).join(
        logged, "folder", "left_anti"
    )
    return with_position(missing, [], ["version", "folder"], fixed_groups=True)


def find_skipped_releases(staged: DataFrame, log: DataFrame) -> DataFrame:
    """Return staged releases whose version was never logged, with their ``position`` in version order."""
    logged = log.select(
        served_version_number(F.col("path")).alias("version")
    ).distinct()
    missing = get_release_folders(staged, STAGED_PREFIX).join(
        logged, "version", "left_anti"
    )
    return with_position(missing, [], ["version", "folder"], fixed_groups=True)


def parse_announcements(outbox: DataFrame) -> DataFrame:
    """Extract ``folder_path`` and ``sent_at`` from every ready event in the outbox."""
    return outbox.filter(F.col("event_type") == READY_EVENT_TYPE).select(
        "client_payload.folder_path",
        sent_time(F.col("client_payload.message")).alias("sent_at"),
    )


def get_logged_folders(log: DataFrame) -> DataFrame:
    """Return the ``folder_path`` used to announce each log row, skipping rows with a blank path."""
    return log.select(trim_folder_slash(F.col("path")).alias("folder_path")).dropna()


def find_rows_without_folder(log: DataFrame) -> DataFrame:
    """Return the log rows that cannot be announced because their path is null, empty or all slashes."""
    return log.filter(trim_folder_slash(F.col("path")).isNull())


def find_unannounced_folders(log: DataFrame, outbox: DataFrame) -> DataFrame:
    """Return each distinct logged ``folder_path`` that has no ready event in the outbox."""
    announced = parse_announcements(outbox).select("folder_path").distinct()
    return (
        get_logged_folders(log).distinct().join(announced, "folder_path", "left_anti")
    )


def ready_events(folders: DataFrame, run_time: datetime | None = None) -> DataFrame:
    """Build the outbox record that announces each ``folder_path``."""
    message = F.concat(
        F.lit(READY_MESSAGE), format_local_second(run_timestamp(run_time))
    )
    return folders.select(
        F.lit(READY_EVENT_TYPE).alias("event_type"),
        F.struct(message.alias("message"), "folder_path").alias("client_payload"),
    )
