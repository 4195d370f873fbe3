"""Monitor incoming files in the raw directories and the staging bucket."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from pixledger.conventions import STAGED_PREFIX
from pixledger.functions.keys import has_image_suffix
from pixledger.operators.manifests import with_key_parts
from pixledger.operators.raw import validate_raw_files
from pixledger.operators.versions import (
    first_object_by_key,
    get_latest_folder,
    with_top_folder,
)
from pixledger.reports.releases import split_class_counts
from pixledger.sources.tables import BatchId, Table
from pixledger.streaming.runner import foreach_batch

INTAKE_VERDICTS_SCHEMA = "file_path STRING, verdict STRING, label_value BIGINT, file_number BIGINT, width INT, height INT"

STAGED_FOLDERS_SCHEMA = (
    "folder STRING, objects BIGINT, train_good BIGINT, train_defective BIGINT, test_good BIGINT, "
    "test_defective BIGINT, folder_time TIMESTAMP, last_write TIMESTAMP"
)


def check_raw_files(
    raw_files: DataFrame, accepted: Table, quarantine: Table, checkpoint_path: str
) -> DataStreamWriter:
    """Validate each new raw file in one read and append the result to one of two ``INTAKE_VERDICTS_SCHEMA`` tables."""

    def route_batch(validated_df: DataFrame, batch_id: BatchId) -> None:
        validated_df.persist()
        try:
            accepted.append(validated_df.filter("verdict = 'accepted'"), batch_id)
            quarantine.append(validated_df.filter("verdict != 'accepted'"), batch_id)
        finally:
            validated_df.unpersist()

    return foreach_batch(validate_raw_files(raw_files), route_batch, checkpoint_path)


def folders_table(spark: SparkSession, path: str) -> Table:
    """Return the table that tracks the progress of each staged release."""
    return Table(spark, path, STAGED_FOLDERS_SCHEMA, key=["folder"])


def track_staged_folders(
    objects: DataFrame, folders: Table, checkpoint_path: str
) -> DataStreamWriter:
    """Upsert each staged release's counts and timestamps. The streaming state is one small row per release."""
    parsed_objects = with_key_parts(
        with_top_folder(objects, STAGED_PREFIX), F.col("folder")
    )
    progress = parsed_objects.groupBy("folder").agg(
        F.count("*").alias("objects"),
        *split_class_counts(has_image_suffix(F.col("object_key"))),
        first_object_by_key()["modified_at"].alias("folder_time"),
        F.max("modified_at").alias("last_write"),
    )
    return foreach_batch(
        progress, lambda batch_df, _: folders.merge(batch_df), checkpoint_path
    )


def with_newest_flag(folders: DataFrame) -> DataFrame:
    """Add ``is_newest``. It is computed at read time, so a new release does not rewrite the previous release's row."""
    return folders.withColumn(
        "is_newest",
        F.col("folder") == get_latest_folder(folders).select("folder").scalar(),
    )
