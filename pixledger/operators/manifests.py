"""Identify release images by object key, and build and transform manifests (lists of labelled keys)."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pixledger.conventions import SERVED_PREFIX, SPLITS
from pixledger.functions.keys import (
    strip_prefix,
    strip_top_folder,
    enclosing_directories,
    has_image_suffix,
    class_to_label,
    release_number,
    key_segment,
    starts_with_split_and_class,
    top_folder,
)
from pixledger.operators.joins import salted_join
from pixledger.operators.splits import DEFAULT_SPLIT, SplitSpec, train_test_split
from pixledger.session import checkpoint


def with_key_parts(objects: DataFrame, folder: Column) -> DataFrame:
    """Parse keys as ``<folder><split>/<class>/<name>`` and add a column per part. The name may contain slashes."""
    relative_key = F.col("_rest")
    split = F.col("split")
    image_class = F.col("class")
    return (
        objects.withColumn("folder", folder)
        .withColumn("_rest", strip_prefix(F.col("object_key"), F.col("folder")))
        .withColumns(
            {
                "split": key_segment(relative_key, 1),
                "class": key_segment(relative_key, 2),
            }
        )
        .withColumn(
            "name", F.substr(relative_key, F.length(split) + F.length(image_class) + 3)
        )
        .drop("_rest")
    )


def get_release_images(objects: DataFrame) -> DataFrame:
    """Return the images in every top-level folder, with their ``folder``, ``split``, ``class`` and ``name``."""
    key = F.col("object_key")
    images = objects.filter(
        has_image_suffix(key) & starts_with_split_and_class(strip_top_folder(key))
    )
    return with_key_parts(images, top_folder(key))


def get_versioned_images(objects: DataFrame) -> DataFrame:
    """Return the images in folders named exactly ``version_<digits>/``, with the parsed ``version``."""
    key = F.col("object_key")
    images = get_release_images(objects.filter(key.startswith(SERVED_PREFIX)))
    return images.withColumn("version", release_number(key, SERVED_PREFIX)).dropna(
        subset="version"
    )


def get_folder_images(objects: DataFrame, folder: str) -> DataFrame:
    """Return the images of one release, whose folder may be at any depth. The prefix is pushed down to the scan."""
    key = F.col("object_key")
    matches_layout = key.startswith(folder) & starts_with_split_and_class(
        strip_prefix(key, F.lit(folder))
    )
    return with_key_parts(
        objects.filter(has_image_suffix(key) & matches_layout), F.lit(folder)
    )


def explode_candidate_folders(objects: DataFrame) -> DataFrame:
    """Return one row per image and candidate release folder, so prefix matches can run as equi-joins."""
    key = F.col("object_key")
    folders = F.filter(
        enclosing_directories(key),
        lambda d: starts_with_split_and_class(strip_prefix(key, d)),
    )
    return with_key_parts(objects.filter(has_image_suffix(key)), F.explode(folders))


def manifest_columns(bucket_name: str) -> list[Column]:
    """Return ``folder, type, FilePath, label_value, Bucket``, deriving the label from the class directory."""
    return [
        F.col("folder"),
        F.col("split").alias("type"),
        F.col("object_key").alias("FilePath"),
        class_to_label(F.col("class")).alias("label_value"),
        F.lit(bucket_name).alias("Bucket"),
    ]


def build_release_manifest(objects: DataFrame, bucket_name: str) -> DataFrame:
    """Build the labelled manifest for every release in a bucket, using only object keys."""
    return get_release_images(objects).select(*manifest_columns(bucket_name))


def normalize_supplied_manifest(manifest: DataFrame) -> DataFrame:
    """Rename the columns of a user-supplied manifest to match the annotation schema."""
    return manifest.select(
        F.col("file_path").alias("FilePath"),
        "label_value",
        F.col("bucket_name").alias("Bucket"),
    )


def route_by_split(manifest: DataFrame) -> DataFrame:
    """Emit each row once per split directory in its path, with the split as ``type`` (``unrouted`` if none)."""
    splits = F.array_compact(
        F.array(*(F.when(F.col("FilePath").contains(f"/{s}/"), s) for s in SPLITS))
    )
    return manifest.select(F.explode_outer(splits).alias("type"), "*").fillna(
        {"type": "unrouted"}
    )


def split_manifest(manifest: DataFrame, spec: SplitSpec = DEFAULT_SPLIT) -> DataFrame:
    """Split distinct paths into train and test, stratified by label. A path with several labels uses the smallest."""
    by_path = manifest.dropna(subset="file_path").groupBy("file_path")
    labelled = by_path.agg(F.min("label_value").alias("label_value"))
    return train_test_split(labelled, ["label_value"], "file_path", spec)


def union_manifests(supplied: DataFrame, listed: DataFrame) -> DataFrame:
    """Count how often each entry was ``supplied`` and ``listed``, and flag files with labels in ``conflict``."""
    file_cols = ["Bucket", "FilePath"]
    entry_cols = ["Bucket", "FilePath", "label_value"]
    entries = (
        supplied.dropna(subset=entry_cols)
        .select(*entry_cols, F.lit(True).alias("is_supplied"))
        .unionByName(listed.select(*entry_cols, F.lit(False).alias("is_supplied")))
    )
    count_cols = F.count_if("is_supplied").alias("supplied"), F.count_if(
        ~F.col("is_supplied")
    ).alias("listed")
    entry_counts = checkpoint(entries.groupBy(*entry_cols).agg(*count_cols))
    conflicts = (
        entry_counts.groupBy(*file_cols)
        .agg((F.count("*") > 1).alias("conflict"))
        .filter("conflict")
    )
    flagged = salted_join(entry_counts, conflicts, file_cols, "left").fillna(
        {"conflict": False}
    )
    return flagged.select(*entry_cols, "supplied", "listed", "conflict")
