"""Data quality reports on releases: class balance, layout, cumulative growth and consistency with the raw files."""

from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pixledger.conventions import (
    CLASSES,
    FILE_NUMBER_DIGITS,
    IMAGE_SUFFIX,
    SPLITS,
    STAGED_PREFIX,
)
from pixledger.functions.keys import (
    strip_prefix,
    strip_top_folder,
    has_image_suffix,
    starts_with_split_and_class,
)
from pixledger.functions.quantiles import quantile_columns
from pixledger.functions.times import utc_day
from pixledger.operators.joins import prefilter_by_keys, salted_join
from pixledger.operators.manifests import (
    get_release_images,
    get_versioned_images,
    with_key_parts,
)
from pixledger.operators.ordering import nearest, with_preceding_aggregate
from pixledger.operators.raw import with_file_name
from pixledger.operators.versions import with_top_folder
from pixledger.session import checkpoint
from pixledger.sources.contents import content_digest, content_length, with_header

# 2**14 registers give a standard error of about 0.8 % from at most 16 KiB per sketch.
_SKETCH_REGISTER_BITS = 14


def _to_bitmask(column: str, values: tuple[str, ...]) -> Column:
    """Encode each value as one bit, so that ``bit_or`` can collect a set of values in a fixed-size aggregate."""
    return F.coalesce(
        *(
            F.when(F.col(column) == value, 1 << index)
            for index, value in enumerate(values)
        )
    )


def _has_multiple_values(bitmask: Column) -> Column:
    return F.bit_count(F.bit_or(bitmask)) > 1


def split_class_counts(is_image: Column) -> list[Column]:
    """Return the count aggregates ``train_good``, ``train_defective``, ``test_good`` and ``test_defective``."""
    return [
        F.count_if(
            is_image & (F.col("split") == split) & (F.col("class") == name)
        ).alias(f"{split}_{name}")
        for split, name in product(SPLITS, CLASSES)
    ]


def release_composition(objects: DataFrame) -> DataFrame:
    """Return each release's image counts by split and class, its test share and the class balance of both splits."""
    by_folder = get_release_images(objects).groupBy("folder")
    counts = by_folder.agg(
        *split_class_counts(F.lit(True)), F.sum("size_bytes").alias("total_bytes")
    )
    train_count, test_count = (
        sum(F.col(f"{split}_{name}") for name in CLASSES) for split in SPLITS
    )
    return counts.withColumns(
        {
            "test_share": test_count / (train_count + test_count),
            "train_good_share": F.try_divide("train_good", train_count),
            "test_good_share": F.try_divide("test_good", test_count),
            "complete": F.least(
                *(f"{split}_{name}" for split, name in product(SPLITS, CLASSES))
            )
            > 0,
        }
    )


def resolution_profile(objects: DataFrame) -> DataFrame:
    """Return the distribution of image resolutions per release and class. Unreadable images count as 0 by 0."""
    group_cols = ["folder", "class"]
    images = with_header(get_release_images(objects)).fillna(
        0, subset=["width", "height"]
    )
    resolutions = checkpoint(
        images.groupBy(*group_cols, "width", "height").agg(
            F.count("*").alias("images"), F.avg("size_bytes").alias("mean_bytes")
        )
    )
    sort_key = F.struct((-F.col("images")).alias("rarity"), "width", "height")
    totals = resolutions.groupBy(*group_cols).agg(
        F.sum("images").alias("total"), F.min(sort_key).alias("top")
    )
    return salted_join(resolutions, totals, group_cols).select(
        *resolutions.columns,
        (F.col("images") / F.col("total")).alias("share"),
        (sort_key == F.col("top")).alias("most_common"),
    )


def size_quantiles(objects: DataFrame) -> DataFrame:
    """Return the min, max and quantiles of image size per release and class, and per class over ``all`` releases."""
    size = F.col("size_bytes")
    groups = get_release_images(objects).groupingSets(
        [["folder", "class"], ["class"]], "folder", "class"
    )
    return groups.agg(
        F.count("*").alias("images"),
        F.min(size).alias("min_bytes"),
        F.max(size).alias("max_bytes"),
        *quantile_columns(size, "bytes"),
    ).fillna({"folder": "all"})


def distinct_names_by_day(objects: DataFrame) -> DataFrame:
    """Estimate daily (UTC) and cumulative distinct image names per class by merging daily HyperLogLog sketches."""
    by_day = get_release_images(objects).groupBy(
        "class", utc_day(F.col("modified_at")).alias("day")
    )
    sketches = by_day.agg(
        F.count("*").alias("images"),
        F.hll_sketch_agg("name", _SKETCH_REGISTER_BITS).alias("names"),
    )
    cumulative_sketch = F.hll_union_agg("names").over(
        Window.partitionBy("class").orderBy("day")
    )
    return sketches.select(
        "class",
        "day",
        "images",
        F.hll_sketch_estimate("names").alias("day_names"),
        F.hll_sketch_estimate(cumulative_sketch).alias("names_so_far"),
    )


def layout_violations(staged: DataFrame) -> DataFrame:
    """Return the objects in staged releases that annotation would skip, fail on or find misnamed, with the reason."""
    key = F.col("object_key")
    relative_key = strip_top_folder(F.col("object_key"))
    release_objects = with_top_folder(staged, STAGED_PREFIX).withColumn(
        "is_empty", content_length(staged) == 0
    )
    objects = with_key_parts(with_header(release_objects), F.col("folder"))
    name_prefix = F.concat("class", F.lit("_"))
    suffix_pattern = rf"^[0-9]{{{FILE_NUMBER_DIGITS},}}\Q{IMAGE_SUFFIX}\E\z"
    is_valid_name = F.col("name").startswith(name_prefix) & strip_prefix(
        F.col("name"), name_prefix
    ).rlike(suffix_pattern)
    problem = (
        F.when(key.endswith("/"), "marker")
        .when(~(F.col("split").isin(*SPLITS) & relative_key.contains("/")), "split")
        .when(~starts_with_split_and_class(relative_key), "class")
        .when(~has_image_suffix(key), "suffix")
        .when(F.col("is_empty"), "empty")
        .when(F.col("width").isNull(), "unreadable")
        .when(F.col("format") != "jpeg", "not_jpeg")
        .when(~is_valid_name, "name")
    )
    # Use explode rather than a filter, which would be pushed down and read every header again.
    return objects.select(
        key, "folder", F.explode(F.array_compact(F.array(problem))).alias("problem")
    )


def split_overlap(objects: DataFrame) -> DataFrame:
    """Return the names that appear in more than one split or class of a release. Requires a ``bucket`` column.

    Duplicates are detected from object keys alone, so very few other images are read.
    """
    key_cols = ["bucket", "folder", "name"]
    images = get_release_images(objects)
    candidates = prefilter_by_keys(
        images, images.groupBy(*key_cols).count().filter("count > 1"), key_cols
    )
    name_stats = (
        candidates.withColumn("digest", content_digest(objects))
        .groupBy(*key_cols)
        .agg(
            F.count("*").cast("int").alias("copies"),
            _has_multiple_values(_to_bitmask("split", SPLITS)).alias("both_splits"),
            _has_multiple_values(_to_bitmask("class", CLASSES)).alias("both_classes"),
            (F.min("digest") == F.max("digest")).alias("same_bytes"),
        )
    )
    return name_stats.filter("copies > 1")


def release_diff(served: DataFrame) -> DataFrame:
    """Count the names that each served release adds, removes, moves and changes relative to the previous release.

    Every image is emitted twice, as new in its own release and as old in the next, so that a single aggregation
    by release and name does the comparison. A name has at most one image per split and class on either side.
    """
    images = get_versioned_images(served)
    folders = images.select("version", "folder").distinct()
    ordered = with_preceding_aggregate(
        folders, [], ["version", "folder"], nearest, F.col("folder"), "previous_folder"
    )
    releases = checkpoint(ordered.drop("version"))
    successors = releases.select(
        F.col("previous_folder").alias("folder"), F.col("folder").alias("next")
    )

    image_state = F.struct(
        F.concat_ws("/", "split", "class").alias("place"),
        content_digest(served).alias("digest"),
    )
    by_folder_and_name = (
        salted_join(
            images.select("folder", "name", image_state.alias("copy")),
            successors,
            ["folder"],
            "left",
        )
        .select(
            "name",
            "copy",
            F.posexplode(F.array_compact(F.array("folder", "next"))).alias(
                "age", "folder"
            ),
        )
        .groupBy("folder", "name")
    )
    new, old = (
        F.sort_array(F.collect_list(F.when(F.col("age") == age, F.col("copy"))))
        for age in (0, 1)
    )
    change_type = (
        F.when(F.size(old) == 0, "added")
        .when(F.size(new) == 0, "removed")
        .when(old["place"] != new["place"], "moved")
        .when(old != new, "changed")
        .otherwise("unchanged")
    )
    change_types = ("added", "removed", "moved", "changed", "unchanged")
    counts = (
        by_folder_and_name.agg(change_type.alias("outcome"))
        .groupBy("folder")
        .agg(
            *(F.count_if(F.col("outcome") == name).alias(name) for name in change_types)
        )
    )
    return releases.join(counts, "folder").withColumn(
        "cumulative", F.expr("removed + moved + changed = 0")
    )


def image_release_history(served: DataFrame) -> DataFrame:
    """Summarize each name's history: how many versions contain it and whether its split or label ever changed."""
    split_mask = F.col("splits")
    by_name_and_version = get_versioned_images(served).groupBy("name", "version")
    per_version = by_name_and_version.agg(
        F.bit_or(_to_bitmask("split", SPLITS)).alias("splits"),
        F.bit_or(_to_bitmask("class", CLASSES)).alias("classes"),
    )
    history = with_preceding_aggregate(
        per_version, ["name"], ["version"], nearest, split_mask, "splits_before"
    )
    split_counts = (
        F.count_if(split_mask.bitwiseAND(1 << index) != 0).alias(f"{split}_versions")
        for index, split in enumerate(SPLITS)
    )
    return history.groupBy("name").agg(
        F.min("version").alias("first_version"),
        F.max("version").alias("last_version"),
        F.count("*").alias("versions"),
        *split_counts,
        F.count_if(split_mask != F.col("splits_before")).alias("split_changes"),
        _has_multiple_values(F.col("classes")).alias("relabelled"),
    )


def unreleased_raw_files(images: DataFrame, served: DataFrame) -> DataFrame:
    """Return the raw images that have no identical copy in any served release, with the ``reason``."""
    file_keys = ["class", "file_name"]
    content_keys = ["class", "file_name", "digest"]
    raw = checkpoint(
        with_file_name(images).select(
            "file_path", *file_keys, content_digest(images).alias("digest")
        )
    )
    copies = get_release_images(served).withColumnRenamed("name", "file_name")
    served_digests = copies.select(
        *file_keys,
        content_digest(served).alias("digest"),
        F.lit(True).alias("is_served"),
    )
    joined = salted_join(raw, served_digests.distinct(), content_keys, "left")
    unmatched = checkpoint(joined.filter(F.col("is_served").isNull()))
    counts = salted_join(
        unmatched,
        copies.groupBy(*file_keys).agg(F.count("*").alias("copies")),
        file_keys,
        "left",
    )
    reason = (
        F.when(F.col("file_name").isNull(), "bad_name")
        .when(F.col("copies").isNull(), "never_served")
        .when(F.col("digest").isNull(), "no_body")
        .otherwise("changed")
    )
    return counts.select(
        "file_path",
        *file_keys,
        F.zeroifnull("copies").alias("copies"),
        reason.alias("reason"),
    )
