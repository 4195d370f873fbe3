"""Queries that audit the buckets and the releases in them."""

from pyspark.sql import DataFrame, SparkSession

from pixledger.models import label_baseline
from pixledger.operators.raw import filter_raw_images
from pixledger.queries.common_sql import (
    BOTH_BUCKETS,
    RAW_IMAGES,
    SERVED_IMAGES,
    STAGED_WITH_FOLDER,
    format_size,
    select_images,
    extract_number,
    format_seoul_time,
    utc_day,
    with_headers,
    with_prefixes,
)
from pixledger.queries.workspace import Workspace, read_both_buckets
from pixledger.reports import ancestry, releases, storage
from pixledger.session import checkpoint
from pixledger.sources.dataset import read_table

_VERSIONED_IMAGES = rf"""(
    SELECT *, {extract_number("folder", r"^version_(\d{1,18})/$")} AS version FROM {SERVED_IMAGES} WHERE version NOT NULL)"""


def _read_served_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "served_objects")


def stat_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every object in both buckets with its human-readable size and local modification time."""
    return storage.stat_objects(read_both_buckets(spark, data_dir))


STAT_OBJECTS_SQL = f"""
    SELECT bucket AS Bucket, object_key AS FilePath, size_bytes, {format_size("size_bytes")} AS Size,
           {format_seoul_time("modified_at")} AS LastModified
    FROM {BOTH_BUCKETS}"""


def list_logged_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the served objects under each logged path, treating the path as a literal key prefix."""
    prefixes = read_table(spark, data_dir, "folder_log").withColumnRenamed(
        "path", "prefix"
    )
    return storage.list_prefixes(_read_served_objects(spark, data_dir), prefixes)


LIST_LOGGED_OBJECTS_SQL = """
    SELECT prefix, count(object_key) AS objects, count(*) FILTER (ends_with(object_key, '.jpg')) AS jpg_objects,
           coalesce(sum(size_bytes), 0)::BIGINT AS total_bytes, min(object_key) AS first_key,
           max(object_key) AS last_key, max(modified_at) AS newest_time
    FROM (SELECT DISTINCT path AS prefix FROM folder_log WHERE path NOT NULL)
         LEFT JOIN served_objects ON starts_with(object_key, prefix)
    GROUP BY prefix"""


def prefix_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the object count and total bytes under every directory prefix in both buckets."""
    return storage.prefix_usage(read_both_buckets(spark, data_dir))


PREFIX_USAGE_SQL = f"""
    SELECT bucket, prefix, (len(split(prefix, '/')) - 1)::INT AS depth, count(*) AS objects,
           sum(size_bytes)::BIGINT AS total_bytes, {format_size("total_bytes")} AS total_size,
           max(modified_at) AS newest_time
    FROM {with_prefixes(BOTH_BUCKETS)} GROUP BY bucket, prefix"""


def storage_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily storage growth and the share of stored bytes that is duplicate content."""
    return storage.storage_growth(read_both_buckets(spark, data_dir))


STORAGE_GROWTH_SQL = f"""
    WITH objects AS (
        SELECT {utc_day("modified_at")} AS day, octet_length(body) AS length,
               row_number() OVER (PARTITION BY body ORDER BY modified_at) = 1 AS is_first
        FROM {BOTH_BUCKETS}),
    days AS (
        SELECT day, count(*) AS objects, sum(length)::BIGINT AS added_bytes,
               sum(if(is_first, length, 0))::BIGINT AS new_bytes
        FROM objects GROUP BY day)
    SELECT *, (sum(added_bytes) OVER (ORDER BY day))::BIGINT AS stored_bytes,
           (sum(new_bytes) OVER (ORDER BY day))::BIGINT AS distinct_bytes,
           (stored_bytes - distinct_bytes) / nullif(stored_bytes, 0) AS repeated_share
    FROM days"""


def release_composition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each served release's size, test share and class balance against the intended stratified split."""
    return releases.release_composition(_read_served_objects(spark, data_dir))


RELEASE_COMPOSITION_SQL = f"""
    SELECT folder, count(*) FILTER (split = 'train' AND class = 'good') AS train_good,
           count(*) FILTER (split = 'train' AND class = 'defective') AS train_defective,
           count(*) FILTER (split = 'test' AND class = 'good') AS test_good,
           count(*) FILTER (split = 'test' AND class = 'defective') AS test_defective,
           sum(size_bytes)::BIGINT AS total_bytes, avg((split = 'test')::INT) AS test_share,
           avg((class = 'good')::INT) FILTER (split = 'train') AS train_good_share,
           avg((class = 'good')::INT) FILTER (split = 'test') AS test_good_share,
           count(DISTINCT split || class) = 4 AS complete
    FROM {SERVED_IMAGES} GROUP BY folder"""


def resolution_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the distribution of image dimensions per served release and class."""
    return releases.resolution_profile(_read_served_objects(spark, data_dir))


RESOLUTION_PROFILE_SQL = f"""
    WITH resolutions AS (
        SELECT folder, class, coalesce(width, 0) AS width, coalesce(height, 0) AS height, count(*) AS images,
               avg(size_bytes) AS mean_bytes
        FROM {with_headers(SERVED_IMAGES)} GROUP BY ALL)
    SELECT *, images / sum(images) OVER peers AS share,
           row_number() OVER (peers ORDER BY images DESC, width, height) = 1 AS most_common
    FROM resolutions WINDOW peers AS (PARTITION BY folder, class)"""


def layout_violations(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report staged objects that are misnamed or that annotation would skip or fail on, as a pre-promotion check."""
    violations = releases.layout_violations(
        read_table(spark, data_dir, "staged_objects")
    )
    return Workspace(spark, data_dir, output_dir).save("layout_violations", violations)


LAYOUT_VIOLATIONS_SQL = rf"""
    SELECT object_key, folder,
           CASE WHEN ends_with(object_key, '/') THEN 'marker'
                WHEN NOT regexp_matches(object_key, '^[^/]*/(train|test)/') THEN 'split'
                WHEN NOT regexp_matches(object_key, '^[^/]*/[^/]*/(good|defective)/') THEN 'class'
                WHEN NOT ends_with(object_key, '.jpg') THEN 'suffix' WHEN octet_length(body) = 0 THEN 'empty'
                WHEN width IS NULL THEN 'unreadable' WHEN format <> 'jpeg' THEN 'not_jpeg'
                WHEN NOT regexp_full_match(object_key, '[^/]*/[^/]*/(good/good|defective/defective)_\d{{8,}}\.jpg')
                    THEN 'name' END AS problem
    FROM {with_headers(STAGED_WITH_FOLDER)} WHERE starts_with(folder, 'split_ver_') AND problem NOT NULL"""


def split_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find files that appear in both splits or both classes of a release, which can happen if it is uploaded twice."""
    return releases.split_overlap(read_both_buckets(spark, data_dir))


SPLIT_OVERLAP_SQL = f"""
    SELECT bucket, folder, name, count(*)::INT AS copies, count(DISTINCT split) = 2 AS both_splits,
           count(DISTINCT class) = 2 AS both_classes, count(DISTINCT body) = 1 AS same_bytes
    FROM {select_images(BOTH_BUCKETS)} GROUP BY ALL HAVING copies > 1"""


def release_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the files added, removed, moved and changed in each served release relative to the previous one."""
    return releases.release_diff(_read_served_objects(spark, data_dir))


RELEASE_DIFF_SQL = f"""
    WITH names AS (
        SELECT version, folder, name, list(split || class ORDER BY split, class) AS places,
               list(body ORDER BY split, class) AS bodies
        FROM {_VERSIONED_IMAGES} GROUP BY ALL),
    releases AS (
        SELECT folder, lag(folder) OVER (ORDER BY version, folder) AS previous_folder
        FROM names GROUP BY version, folder),
    earlier AS (SELECT r.folder, name, places, bodies FROM releases r JOIN names ON names.folder = previous_folder),
    outcomes AS (
        SELECT folder, CASE WHEN e.places IS NULL THEN 'added' WHEN n.places IS NULL THEN 'removed'
                            WHEN n.places <> e.places THEN 'moved' WHEN n.bodies <> e.bodies THEN 'changed'
                            ELSE 'unchanged' END AS outcome
        FROM names n FULL JOIN earlier e USING (folder, name))
    SELECT folder, previous_folder, count(*) FILTER (outcome = 'added') AS added,
           count(*) FILTER (outcome = 'removed') AS removed, count(*) FILTER (outcome = 'moved') AS moved,
           count(*) FILTER (outcome = 'changed') AS changed, count(*) FILTER (outcome = 'unchanged') AS unchanged,
           bool_and(outcome IN ('added', 'unchanged')) AS cumulative
    FROM releases JOIN outcomes USING (folder) GROUP BY ALL"""


def image_release_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each file across served versions to check that its split and label are stable."""
    return releases.image_release_history(_read_served_objects(spark, data_dir))


IMAGE_RELEASE_HISTORY_SQL = f"""
    WITH appearances AS (
        SELECT name, version, list_sort(list(DISTINCT split)) AS splits, min(class) AS low, max(class) AS high,
               splits <> lag(splits) OVER (PARTITION BY name ORDER BY version) AS moved
        FROM {_VERSIONED_IMAGES} GROUP BY name, version)
    SELECT name, min(version) AS first_version, max(version) AS last_version, count(*) AS versions,
           count(*) FILTER ('train' IN splits) AS train_versions, count(*) FILTER ('test' IN splits) AS test_versions,
           count(*) FILTER (moved) AS split_changes, min(low) <> max(high) AS relabelled
    FROM appearances GROUP BY name"""


def unreleased_raw_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the raw images whose current content is not in any served release, to show when a new build is needed."""
    images = filter_raw_images(read_table(spark, data_dir, "raw_files"))
    return releases.unreleased_raw_files(images, _read_served_objects(spark, data_dir))


UNRELEASED_RAW_FILES_SQL = f"""
    SELECT file_path, r.class, file_name, count(object_key) AS copies,
           CASE WHEN file_name IS NULL THEN 'bad_name' WHEN copies = 0 THEN 'never_served'
                WHEN count(r.body) = 0 THEN 'no_body' ELSE 'changed' END AS reason
    FROM {RAW_IMAGES} r LEFT JOIN {SERVED_IMAGES} s ON r.class = s.class AND file_name = name
    GROUP BY file_path, r.class, file_name HAVING count(*) FILTER (r.body = s.body) = 0"""


def release_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each served release's parent release and trace its lineage back to the root."""
    return ancestry.release_lineage(_read_served_objects(spark, data_dir))


RELEASE_LINEAGE_SQL = f"""
    WITH RECURSIVE
    held AS (SELECT DISTINCT dense_rank() OVER (ORDER BY version, folder) AS n, folder, name FROM {_VERSIONED_IMAGES}),
    parents AS (
        SELECT a.folder, b.folder AS parent, count(*) AS shared
        FROM held a JOIN held b ON a.name = b.name AND b.n < a.n GROUP BY a.folder, b.folder, b.n
        QUALIFY row_number() OVER (PARTITION BY a.folder ORDER BY shared DESC, b.n DESC) = 1),
    releases AS (FROM (SELECT folder, count(*) AS names FROM held GROUP BY 1) LEFT JOIN parents USING (folder)),
    lines(folder, root, depth) AS (
        SELECT folder, folder, 0::BIGINT FROM releases WHERE parent IS NULL
        UNION ALL SELECT r.folder, root, depth + 1 FROM releases r JOIN lines ON parent = lines.folder)
    SELECT folder, names, parent, coalesce(shared, 0) AS shared_names, root, depth
    FROM releases JOIN lines USING (folder)"""


def release_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group served folders into connected components by shared image content, to identify independent releases."""
    return ancestry.release_families(_read_served_objects(spark, data_dir))


RELEASE_FAMILIES_SQL = f"""
    WITH RECURSIVE
    held AS (SELECT DISTINCT folder, if(width NOT NULL, body, NULL) AS body FROM {with_headers(SERVED_IMAGES)}),
    spokes AS (SELECT DISTINCT folder, min(folder) OVER (PARTITION BY body) AS other FROM held WHERE body NOT NULL),
    links AS (FROM spokes UNION SELECT other, folder FROM spokes),
    reach(folder, start) AS (
        SELECT DISTINCT folder, folder FROM held ANTI JOIN (FROM links WHERE other < folder) USING (folder)
        UNION SELECT other, start FROM reach JOIN links USING (folder)),
    members AS (SELECT folder, min(start) AS family FROM reach GROUP BY folder),
    families AS (
        SELECT family, count(DISTINCT folder) AS family_folders, count(DISTINCT body) AS family_images
        FROM members JOIN held USING (folder) GROUP BY family)
    FROM members JOIN families USING (family)"""


def approx_size_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate image size quantiles per served release and class."""
    return releases.size_quantiles(_read_served_objects(spark, data_dir))


def approx_distinct_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the daily and cumulative distinct counts of served file names."""
    return releases.distinct_names_by_day(_read_served_objects(spark, data_dir))


def label_baseline_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit a good/defective baseline on the train split's sizes and dimensions, save it, and score the test split."""
    features = checkpoint(
        label_baseline.image_features(_read_served_objects(spark, data_dir))
    )
    model = label_baseline.train_baseline(features.filter("split = 'train'"))
    label_baseline.save_model(
        model, Workspace(spark, data_dir, output_dir).path("label_baseline")
    )
    predictions = model.transform(features.filter("split = 'test'"))
    return predictions.select("FilePath", "label_value", "width", "height", "p_good")
