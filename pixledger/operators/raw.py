"""Classify and validate the files in the raw class directories, and derive their release file names."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pixledger.conventions import CLASSES, RAW_ROOT
from pixledger.functions.keys import (
    base_name,
    key_depth,
    file_number,
    has_image_suffix,
    class_to_label,
    release_file_name,
)
from pixledger.operators.joins import salted_join
from pixledger.operators.ordering import with_preceding_aggregate
from pixledger.sources.contents import with_header


def _extract_class(path: Column) -> Column:
    return F.coalesce(
        *(F.when(path.startswith(f"{RAW_ROOT}{name}/"), name) for name in CLASSES)
    )


def classify_raw_files(raw_files: DataFrame) -> DataFrame:
    """Add ``class``, ``name`` and ``verdict``, which is ``image`` or the reason the file is excluded from builds.

    The reasons are ``outside`` (not in a class directory), ``nested`` (in a subdirectory of one) and ``suffix``.
    """
    path = F.col("file_path")
    verdict = (
        F.when(_extract_class(path).isNull(), "outside")
        .when(key_depth(path) > RAW_ROOT.count("/") + 1, "nested")
        .when(~has_image_suffix(path), "suffix")
        .otherwise("image")
    )
    return raw_files.withColumns(
        {"class": _extract_class(path), "name": base_name(path), "verdict": verdict}
    )


def filter_raw_images(raw_files: DataFrame) -> DataFrame:
    """Filter to the images included in a build and add their ``class``."""
    under_root = raw_files.filter(F.col("file_path").startswith(RAW_ROOT))
    return (
        classify_raw_files(under_root)
        .filter(F.col("verdict") == "image")
        .drop("name", "verdict")
    )


def with_file_name(images: DataFrame) -> DataFrame:
    """Add each image's ``file_number`` and release ``file_name``. Both are null if its name has no number."""
    numbered = images.withColumn(
        "file_number", file_number(base_name(F.col("file_path")))
    )
    return numbered.withColumn(
        "file_name", release_file_name(F.col("class"), F.col("file_number"))
    )


def normalize_file_names(images: DataFrame) -> DataFrame:
    """Derive release file names, count the images ``sharing`` each, and flag ``bad_name`` and ``collision``."""
    named = with_file_name(images.select("file_path", "class"))
    duplicates = (
        named.groupBy("file_name")
        .agg(F.count("file_name").alias("sharing"))
        .filter("sharing > 1")
    )
    name_count = F.coalesce("sharing", F.col("file_name").isNotNull().cast("long"))
    return salted_join(named, duplicates, ["file_name"], "left").select(
        "file_path",
        "class",
        "file_number",
        "file_name",
        name_count.alias("sharing"),
        F.when(name_count == 0, "bad_name")
        .when(name_count == 1, "ok")
        .otherwise("collision")
        .alias("status"),
    )


def find_file_number_gaps(images: DataFrame) -> DataFrame:
    """Return one row per range of missing file numbers between each class's minimum and maximum."""
    number = F.col("file_number")
    numbers = (
        with_file_name(images)
        .select("class", number)
        .filter(number.isNotNull())
        .distinct()
    )
    with_previous = with_preceding_aggregate(
        numbers, ["class"], ["file_number"], F.max, number, "previous"
    )
    return with_previous.filter(number - F.col("previous") > 1).select(
        "class",
        (F.col("previous") + 1).alias("gap_start"),
        (number - 1).alias("gap_end"),
        (number - F.col("previous") - 1).alias("missing"),
    )


def validate_raw_files(raw_files: DataFrame) -> DataFrame:
    """Validate each file in a batch or stream independently, and add metadata for ``accepted`` files.

    The rest are ``ignored`` (not an image) or would fail a downstream job: ``bad_name``, ``no_body``, ``unreadable``.
    """
    files = with_header(with_file_name(classify_raw_files(raw_files)))
    verdict = (
        F.when(F.col("verdict") != "image", "ignored")
        .when(F.col("file_number").isNull(), "bad_name")
        .when(~F.col("has_body"), "no_body")
        .when(F.col("width").isNull(), "unreadable")
        .otherwise("accepted")
    )
    validated = files.withColumns(
        {"verdict": verdict, "label_value": class_to_label(F.col("class"))}
    )
    is_accepted = F.col("verdict") == "accepted"
    metadata_cols = ("label_value", "file_number", "width", "height")
    return validated.select(
        "file_path",
        "verdict",
        *(F.when(is_accepted, F.col(c)).alias(c) for c in metadata_cols),
    )
