"""Queries that plan and build releases from the raw files."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pixledger.conventions import SERVING, STAGING
from pixledger.operators import manifests, permutation, raw, splits
from pixledger.plans import build, next_release, publish
from pixledger.queries.common_sql import (
    IMAGE_KEY_PATTERN,
    LABEL,
    RAW_IMAGES,
    path_to_prefix,
    with_headers,
)
from pixledger.queries.workspace import Workspace
from pixledger.sources.buckets import with_location
from pixledger.sources.contents import content_hashes
from pixledger.sources.dataset import read_table

# Timestamp of the initial raw file listing, used as the default cutoff.
FIRST_LISTING_TIME = datetime(2025, 1, 1, tzinfo=UTC)


def _read_raw_images(spark: SparkSession, data_dir: str) -> DataFrame:
    return raw.filter_raw_images(read_table(spark, data_dir, "raw_files"))


_RATIOS = "[0.15, 0.35, 0.20, 0.30]::DOUBLE[]"
_FIRST_IMAGES = f"(FROM {RAW_IMAGES} WHERE modified_at < '{FIRST_LISTING_TIME}')"
_LATER_IMAGES = f"(FROM {RAW_IMAGES} WHERE modified_at >= '{FIRST_LISTING_TIME}')"


def _plan_sql(images: str = RAW_IMAGES) -> str:
    return f"""(
        WITH ranked AS (
            SELECT *, row_number() OVER (PARTITION BY class ORDER BY file_path) AS position,
                   count(*) OVER (PARTITION BY class) AS n
            FROM {images}),
        sliced AS (
            SELECT *, [floor(n * r) FOR r IN {_RATIOS}] AS sizes,
                   [s FOR s IN [1, 2, 3, 4] IF position <= list_sum(sizes[:s])][1] AS slice
            FROM ranked)
        SELECT *, CASE WHEN slice IS NULL THEN NULL
                       WHEN row_number() OVER (stratum ORDER BY md5('42:' || file_path))
                            <= ceil(count(*) OVER stratum / 5) THEN 'test'
                       ELSE 'train' END AS split
        FROM sliced WINDOW stratum AS (PARTITION BY class, slice))"""


def scan_raw_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the raw files, marking each as a build input or giving the reason it is excluded."""
    classified_df = raw.classify_raw_files(read_table(spark, data_dir, "raw_files"))
    return classified_df.select(
        "file_path", "class", "name", "size_bytes", "modified_at", "verdict"
    )


SCAN_RAW_FILES_SQL = """
    SELECT file_path, nullif(regexp_extract(file_path, '^raw_data/(good|defective)/', 1), '') AS class,
           split_part(file_path, '/', -1) AS name, size_bytes, modified_at,
           CASE WHEN class IS NULL THEN 'outside' WHEN len(split(file_path, '/')) > 3 THEN 'nested'
                WHEN NOT ends_with(file_path, '.jpg') THEN 'suffix' ELSE 'image' END AS verdict
    FROM raw_files"""


def normalize_file_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each raw image's release file name, and flag invalid names and collisions."""
    return raw.normalize_file_names(_read_raw_images(spark, data_dir))


NORMALIZE_FILE_NAMES_SQL = f"""
    SELECT file_path, class, file_number, file_name, count(file_name) OVER (PARTITION BY file_name) AS sharing,
           CASE sharing WHEN 0 THEN 'bad_name' WHEN 1 THEN 'ok' ELSE 'collision' END AS status
    FROM {RAW_IMAGES}"""


def file_number_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in each class's file number sequence, which indicate missing raw files."""
    return raw.find_file_number_gaps(_read_raw_images(spark, data_dir))


FILE_NUMBER_GAPS_SQL = f"""
    SELECT class, lag(file_number) OVER (PARTITION BY class ORDER BY file_number) + 1 AS gap_start,
           file_number - 1 AS gap_end, file_number - gap_start AS missing
    FROM {RAW_IMAGES} QUALIFY missing > 0"""


def slice_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the planned slice sizes and their train/test counts for each class."""
    return splits.slice_sizes(_read_raw_images(spark, data_dir))


SLICE_SIZES_SQL = f"""
    WITH sized AS (
        SELECT class, slice, count(file_path) AS class_files, floor(class_files * ({_RATIOS})[slice])::BIGINT AS files
        FROM unnest(['good', 'defective']) c(class) CROSS JOIN unnest([1, 2, 3, 4]) s(slice)
             LEFT JOIN {RAW_IMAGES} USING (class)
        GROUP BY class, slice)
    SELECT *, (sum(files) OVER (PARTITION BY class ORDER BY slice) - files)::BIGINT AS files_before,
           (files + 4) // 5 AS test_files, files - test_files AS train_files,
           (class_files - sum(files) OVER (PARTITION BY class))::BIGINT AS left_over
    FROM sized"""


def release_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the train and test images of each class in each planned release."""
    return splits.release_counts(_read_raw_images(spark, data_dir))


RELEASE_COUNTS_SQL = f"""
    SELECT release, s.split, c.class, count(file_path) AS files
    FROM unnest([1, 2, 3, 4]) r(release) CROSS JOIN unnest(['train', 'test']) s(split)
         CROSS JOIN unnest(['good', 'defective']) c(class)
         LEFT JOIN {_plan_sql()} p ON p.slice <= release AND p.split = s.split AND p.class = c.class
    GROUP BY ALL"""


def stratified_split(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Assign raw images to slices and splits with exact counts per class, and save the plan."""
    plan_df = splits.stratified_split(_read_raw_images(spark, data_dir))
    return Workspace(spark, data_dir, output_dir).save("stratified_split", plan_df)


STRATIFIED_SPLIT_SQL = (
    f"SELECT file_path, class, position, slice, split FROM {_plan_sql()}"
)


def cumulative_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the images in every cumulative release."""
    return splits.cumulative_releases(
        splits.stratified_split(_read_raw_images(spark, data_dir)).drop("position")
    )


CUMULATIVE_RELEASE_SQL = f"""
    SELECT release, file_path, class, slice, split
    FROM {_plan_sql()} JOIN unnest([1, 2, 3, 4]) r(release) ON slice <= release"""


def reproduce_original_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reproduce the releases of a single-machine scikit-learn build, to keep historical scores comparable.

    The split depends on directory listing order, so it uses the saved listing. Files no longer in the raw
    directories keep their assignment and have ``present`` set to false.
    """
    listing_df = raw.filter_raw_images(read_table(spark, data_dir, "raw_listing"))
    present_df = _read_raw_images(spark, data_dir).select(
        "file_path", F.lit(True).alias("present")
    )
    plan_df = permutation.permutation_split(listing_df, order="list_position").join(
        present_df, "file_path", "left"
    )
    return splits.cumulative_releases(plan_df.fillna({"present": False}))


def approx_release_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign slices and splits by hash. Ratios are approximate, but assignments stay stable as files are added."""
    return splits.hashed_split(_read_raw_images(spark, data_dir))


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the files in the supplied manifests 80/20, stratified by label, with exact counts and no slices."""
    return manifests.split_manifest(read_table(spark, data_dir, "manifest_rows"))


TRAIN_TEST_SPLIT_SQL = """
    SELECT *, count(*) OVER stratum AS stratum_files,
           if(row_number() OVER (stratum ORDER BY md5('42:' || file_path)) <= ceil(stratum_files / 5),
              'test', 'train') AS split
    FROM (SELECT file_path, min(label_value) AS label_value FROM manifest_rows WHERE file_path NOT NULL GROUP BY 1)
    WINDOW stratum AS (PARTITION BY label_value)"""


def extend_split_plan(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: datetime = FIRST_LISTING_TIME,
) -> DataFrame:
    """Save a split plan for images before the cutoff, then merge in later ones, preserving existing assignments."""
    images_df = _read_raw_images(spark, data_dir)
    plan_table = build.plan_table(
        spark, Workspace(spark, data_dir, output_dir).path("split_plan")
    )
    build.extend_split_plan(
        plan_table, images_df.filter(F.col("modified_at") < F.lit(cutoff)), batch=1
    )
    return build.extend_split_plan(plan_table, images_df, batch=2)


EXTEND_SPLIT_PLAN_SQL = f"""
    SELECT file_path, class, 1 AS batch, slice, split FROM {_plan_sql(_FIRST_IMAGES)}
    UNION ALL
    SELECT file_path, class, 2, slice, split FROM {_plan_sql(_LATER_IMAGES)}"""


def slice_churn(
    spark: SparkSession, data_dir: str, cutoff: datetime = FIRST_LISTING_TIME
) -> DataFrame:
    """Count the files that would change slice if the releases built at the cutoff were rebuilt from scratch."""
    return splits.slice_churn(_read_raw_images(spark, data_dir), cutoff)


SLICE_CHURN_SQL = f"""
    SELECT n.class, if(o.class IS NULL, -1, coalesce(o.slice, 0)) AS old_slice, coalesce(n.slice, 0) AS new_slice,
           count(*) AS files
    FROM {_plan_sql()} n LEFT JOIN {_plan_sql(_FIRST_IMAGES)} o USING (file_path)
    GROUP BY ALL"""


def build_release(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    release: int = 4,
    strict: bool = False,
) -> DataFrame:
    """Build a release in staging (the largest by default): slice, split, rename and upload its images.

    Upload durations are saved to the ``upload_summary`` table next to the staging bucket.
    """
    workspace = Workspace(spark, data_dir, output_dir)
    raw_files_df = read_table(spark, data_dir, "raw_files")
    files_df = build.build_release(
        raw_files_df, workspace.bucket(STAGING), release, strict=strict
    )
    workspace.save("upload_summary", build.upload_summary(files_df))
    return files_df.select(
        "file_path", "class", "slice", "split", "file_name", "object_key", "status"
    )


BUILD_RELEASE_SQL = f"""
    SELECT file_path, class, slice, split, file_name,
           'split_ver_4/' || split || '/' || class || '/' || file_name AS object_key,
           CASE WHEN file_name IS NULL THEN 'bad_name' WHEN body IS NULL THEN 'failed'
                WHEN file_path < max(file_path) FILTER (body NOT NULL) OVER (PARTITION BY file_name) THEN 'collision'
                ELSE 'written' END AS status
    FROM {_plan_sql()} WHERE slice <= 4"""


def build_next_release(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    base_path: str | None = None,
    version: int | None = None,
) -> DataFrame:
    """Stage the next release: the latest logged release with its splits unchanged, plus new raw images split 80/20.

    Each row includes the MD5 of the written object. Excluded raw images are saved to the ``left_out`` table.
    """
    workspace = Workspace(
        spark, data_dir, output_dir, "staged_objects", "served_objects"
    )
    raw_files_df, log_df = (
        read_table(spark, data_dir, name) for name in ("raw_files", "folder_log")
    )
    serving = workspace.bucket(SERVING)
    staging = workspace.bucket(STAGING)
    release = next_release.build_next_release(
        raw_files_df, serving, staging, log_df, base_path=base_path, version=version
    )
    workspace.save("left_out", release.left_out)
    written_df = with_location(release.images, staging.writable_root)
    body_md5 = content_hashes(written_df, "md5")["md5"].alias("body_md5")
    return written_df.select(
        "class",
        "name",
        "origin",
        "split",
        "source_key",
        "version",
        "object_key",
        body_md5,
    )


BUILD_NEXT_RELEASE_SQL = f"""
    WITH base AS (
        SELECT *, object_key[length(folder) + 1:] AS rest, split_part(rest, '/', 1) AS split,
               split_part(rest, '/', 2) AS class, rest[length(split || class) + 3:] AS name
        FROM served_objects, (SELECT {path_to_prefix('path')} AS folder FROM folder_log ORDER BY id DESC LIMIT 1)
        WHERE starts_with(object_key, folder) AND ends_with(object_key, '.jpg')
              AND regexp_matches(rest, '^(train|test)/(good|defective)/')),
    added AS (
        FROM {RAW_IMAGES} WHERE file_name NOT NULL AND body NOT NULL AND file_name NOT IN (SELECT name FROM base)
        QUALIFY file_path = max(file_path) OVER (PARTITION BY file_name)),
    members AS (
        SELECT class, name, 'carried' AS origin, split, object_key AS source_key, body FROM base
        QUALIFY split = max(split) OVER (PARTITION BY class, name)
        UNION ALL
        SELECT class, file_name, 'added',
               if(row_number() OVER (stratum ORDER BY md5('42:' || file_path)) <= ceil(count(*) OVER stratum / 5),
                  'test', 'train'),
               file_path, body
        FROM added WINDOW stratum AS (PARTITION BY class)),
    numbers AS (
        SELECT regexp_extract(object_key, '^split_ver_([0-9]{{1,18}})/', 1) AS digits FROM staged_objects
        UNION ALL SELECT regexp_extract(path, 'version_([0-9]{{1,18}})/?$', 1) FROM folder_log)
    SELECT class, name, origin, split, source_key, version,
           concat_ws('/', 'split_ver_' || version, split, class, name) AS object_key, md5(body) AS body_md5
    FROM members, (SELECT coalesce(max(try_cast(digits AS BIGINT)), 0) + 1 AS version FROM numbers)
    WHERE EXISTS (FROM added)"""


def publish_all_releases(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the full pipeline for each release, starting from empty stores, and summarise the published releases."""
    workspace = Workspace(spark, data_dir, output_dir)
    stores = workspace.stores()
    publish.publish_all_releases(
        read_table(spark, data_dir, "raw_files"), stores, workspace.path("split_cuts")
    )
    return publish.summarize_published_releases(stores)


PUBLISH_ALL_RELEASES_SQL = f"""
    WITH published AS (
        SELECT * FROM {with_headers(_plan_sql())} JOIN unnest([1, 2, 3, 4]) r(release) ON slice <= release
        WHERE body NOT NULL AND file_name NOT NULL
        QUALIFY file_path = max(file_path) OVER (PARTITION BY release, file_name))
    SELECT 'version_' || release || '/' AS ver_Info, {LABEL} AS label_value, count(*) AS entries,
           sum(octet_length(body))::BIGINT AS total_bytes, count(*) - count(width) AS unreadable,
           1::BIGINT AS log_rows, 1::BIGINT AS ready_events
    FROM published GROUP BY ALL"""


def retry_failed_uploads(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Complete earlier builds by re-uploading the raw file for each object key whose latest attempt failed."""
    workspace = Workspace(
        spark, data_dir, output_dir, "upload_attempts", "staged_objects"
    )
    raw_files_df = read_table(spark, data_dir, "raw_files")
    return build.retry_failed_uploads(
        workspace.table("upload_attempts"), raw_files_df, workspace.bucket(STAGING)
    )


RETRY_FAILED_UPLOADS_SQL = f"""
    WITH due AS (
        SELECT object_key, count(*) FILTER (NOT ok) AS failures, max(started_at) FILTER (NOT ok) AS last_failed_at
        FROM (SELECT DISTINCT * FROM upload_attempts) GROUP BY 1
        HAVING last_failed_at > coalesce(max(started_at) FILTER (ok), '-infinity')),
    sourced AS (
        SELECT due.*, max(file_path) AS source_path
        FROM due LEFT JOIN (FROM {RAW_IMAGES} WHERE body NOT NULL)
             ON class = regexp_extract(object_key, '^{IMAGE_KEY_PATTERN}$', 3)
             AND file_name = regexp_extract(object_key, '^{IMAGE_KEY_PATTERN}$', 4)
        GROUP BY ALL)
    SELECT *, CASE WHEN object_key IN (SELECT object_key FROM staged_objects) THEN 'present'
                   WHEN source_path IS NULL THEN 'no_source' ELSE 'uploaded' END AS status
    FROM sourced"""
