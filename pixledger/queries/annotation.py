"""Queries that build, write, read and validate manifests and annotations."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pixledger.conventions import SERVING
from pixledger.functions.images import format_dimensions
from pixledger.functions.keys import has_image_suffix
from pixledger.operators import documents, manifests
from pixledger.plans import annotate
from pixledger.queries.changes import LATEST_CHANGE_EVENT_SQL
from pixledger.queries.common_sql import (
    BOTH_BUCKETS,
    LABEL,
    METADATA_COLUMNS,
    SERVED_IMAGES,
    join_folder_entries,
    path_to_prefix,
    parse_seoul_time,
    with_headers,
    with_prefixes,
)
from pixledger.queries.workspace import Workspace, read_both_buckets
from pixledger.session import checkpoint
from pixledger.sources.buckets import Bucket
from pixledger.sources.contents import with_header
from pixledger.sources.dataset import read_table


def _get_serving_bucket(
    spark: SparkSession, data_dir: str, output_dir: str | None
) -> Bucket:
    return Workspace(spark, data_dir, output_dir, "served_objects").bucket(SERVING)


def _read_supplied_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    return manifests.normalize_supplied_manifest(
        read_table(spark, data_dir, "manifest_rows")
    )


def image_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the actual format, width and height of every served ``.jpg`` file from its header."""
    files = read_table(spark, data_dir, "served_objects").filter(
        has_image_suffix(F.col("object_key"))
    )
    dimensions = format_dimensions(F.col("width"), F.col("height")).alias("Dimensions")
    return with_header(files).select(
        "object_key", "format", "width", "height", dimensions
    )


IMAGE_DIMENSIONS_SQL = f"""
    SELECT object_key, format, width, height, width || ' * ' || height AS Dimensions
    FROM {with_headers("served_objects")} WHERE ends_with(object_key, '.jpg')"""


def release_manifest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build and save the labelled manifest of every served release, using only its object keys.

    The table is partitioned by split and sorted by folder within each partition. Readers of one release can skip
    the others using Parquet statistics, which avoids the small files problem of partitioning by release.
    """
    manifest = manifests.build_release_manifest(
        read_table(spark, data_dir, "served_objects"), SERVING
    )
    clustered = manifest.repartitionByRange("type", "FilePath").sortWithinPartitions(
        "type", "FilePath"
    )
    return Workspace(spark, data_dir, output_dir).save(
        "release_manifest", clustered, "type"
    )


RELEASE_MANIFEST_SQL = f"""
    SELECT folder, split AS type, object_key AS FilePath, {LABEL} AS label_value, 'serving' AS Bucket
    FROM {SERVED_IMAGES}"""


def route_by_split(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Route the supplied manifest rows by path and write them to train, test and unrouted partitions."""
    routed = manifests.route_by_split(_read_supplied_manifest(spark, data_dir))
    return Workspace(spark, data_dir, output_dir).save(
        "routed_manifest", routed, "type"
    )


ROUTE_BY_SPLIT_SQL = """
    SELECT coalesce(split, 'unrouted') AS type, file_path AS FilePath, label_value, bucket_name AS Bucket
    FROM manifest_rows LEFT JOIN (VALUES ('train'), ('test')) s(split) ON contains(file_path, '/' || split || '/')"""


def union_manifests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the supplied manifests with the serving bucket's manifest, reporting duplicates and label conflicts."""
    bucket_manifest = manifests.build_release_manifest(
        read_table(spark, data_dir, "served_objects"), SERVING
    )
    return manifests.union_manifests(
        _read_supplied_manifest(spark, data_dir), bucket_manifest
    )


UNION_MANIFESTS_SQL = f"""
    WITH entries(Bucket, FilePath, label_value, is_listed) AS (
        SELECT bucket_name, file_path, label_value, false FROM manifest_rows WHERE COLUMNS(*) IS NOT NULL
        UNION ALL SELECT Bucket, FilePath, label_value, true FROM ({RELEASE_MANIFEST_SQL}))
    SELECT Bucket, FilePath, label_value, count(*) FILTER (NOT is_listed) AS supplied,
           count(*) FILTER (is_listed) AS listed, count(*) OVER (PARTITION BY Bucket, FilePath) > 1 AS conflict
    FROM entries GROUP BY Bucket, FilePath, label_value"""


def lookup_object_metadata(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Enrich the supplied manifests with object size, modification time and dimensions; quarantine unmatched rows."""
    quarantine_path = Workspace(spark, data_dir, output_dir).path("missing_objects")
    return annotate.annotate_manifest(
        _read_supplied_manifest(spark, data_dir),
        read_both_buckets(spark, data_dir),
        quarantine_path,
        strict,
    )


LOOKUP_OBJECT_METADATA_SQL = f"""
    SELECT file_path AS FilePath, label_value, bucket_name AS Bucket, {METADATA_COLUMNS}, object_key NOT NULL AS found
    FROM manifest_rows LEFT JOIN {with_headers(BOTH_BUCKETS)} o ON bucket_name = o.bucket AND file_path = object_key"""


def annotate_release(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Write the train and test documents for the version most recently announced on the change topic."""
    records = read_table(spark, data_dir, "change_records")
    serving = _get_serving_bucket(spark, data_dir, output_dir)
    return annotate.annotate_announced_version(records, serving, strict).drop("folder")


_ANNOUNCED_FOLDER = f"(SELECT path AS ver_Info, {path_to_prefix('path')} AS folder FROM ({LATEST_CHANGE_EVENT_SQL}))"

ANNOTATE_RELEASE_SQL = (
    f"SELECT * EXCLUDE (folder) FROM {join_folder_entries(_ANNOUNCED_FOLDER)}"
)


def annotation_documents(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rewrite the documents of all served releases in one run, and return their entries in published order."""
    entries = annotate.annotate_all_releases(
        _get_serving_bucket(spark, data_dir, output_dir)
    )
    return entries.withColumnRenamed("folder", "ver_Info")


ANNOTATION_DOCUMENTS_SQL = f"""
    WITH entries AS (
        SELECT folder, split AS type,
               row_number() OVER (PARTITION BY folder, split ORDER BY class DESC, object_key) AS position,
               object_key AS FilePath, {LABEL} AS label_value, 'serving' AS Bucket, {METADATA_COLUMNS}
        FROM {with_headers(SERVED_IMAGES)}),
    documents AS (SELECT DISTINCT folder, unnest(['train', 'test']) AS type FROM entries)
    SELECT folder || type || '/' || type || '.json' AS document_key, folder AS ver_Info, type,
           coalesce(position, 0) AS position, FilePath, label_value, Bucket, Size, LastModified, Dimensions
    FROM documents LEFT JOIN entries USING (folder, type)"""


def backfill_annotations(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Backfill the annotation documents of logged versions where they are missing or older than their images."""
    log = read_table(spark, data_dir, "folder_log")
    return annotate.backfill_annotations(
        _get_serving_bucket(spark, data_dir, output_dir), log
    )


BACKFILL_ANNOTATIONS_SQL = f"""
    WITH folders AS (
        SELECT {path_to_prefix("path")} AS folder FROM folder_log
        INTERSECT SELECT prefix FROM {with_prefixes("served_objects")}),
    documents AS (
        SELECT folder, type, folder || type || '/' || type || '.json' AS document_key
        FROM folders, unnest(['train', 'test']) t(type)),
    images AS (SELECT e.*, modified_at FROM {join_folder_entries("folders")} e JOIN served_objects ON FilePath = object_key)
    SELECT document_key,
           CASE WHEN max(stored.modified_at) IS NULL THEN 'missing'
                WHEN max(images.modified_at) > max(stored.modified_at) THEN 'stale' END AS reason,
           count(FilePath) AS entries, count(*) FILTER (label_value = 1) AS good_entries,
           count(FilePath) - count(Dimensions) AS unreadable
    FROM documents LEFT JOIN images USING (folder, type) LEFT JOIN served_objects stored ON document_key = object_key
    GROUP BY document_key HAVING reason NOT NULL"""


def read_annotations(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse the archived annotation documents into typed rows, and quarantine those that fail to parse."""
    parsed = checkpoint(
        documents.parse_documents(read_table(spark, data_dir, "annotation_archive"))
    )
    Workspace(spark, data_dir, output_dir).save(
        "unparsable_documents", documents.unparsable_documents(parsed)
    )
    return documents.read_annotations(parsed)


_ARCHIVED_DOCUMENTS = """(
    WITH valid AS MATERIALIZED (
        SELECT object_key, json_text::JSON AS j FROM annotation_archive WHERE json_valid(json_text))
    SELECT object_key, j->>'ver_Info' AS ver_Info, j->>'type' AS type, j->'$.annotation.data[*]' AS data
    FROM valid WHERE json_type(j->'$.annotation.data') = 'ARRAY')"""

READ_ANNOTATIONS_SQL = rf"""
    WITH entries AS (SELECT *, generate_subscripts(data, 1) AS position, unnest(data) AS e FROM {_ARCHIVED_DOCUMENTS})
    SELECT object_key, position, ver_Info, type, e->>'FilePath' AS FilePath,
           (e->>'label_value')::BIGINT AS label_value, e->>'Bucket' AS Bucket, e->>'Size' AS Size,
           e->>'LastModified' AS LastModified, e->>'Dimensions' AS Dimensions,
           TRY_CAST(regexp_extract(Dimensions, '^(\d{{1,9}}) \* (\d{{1,9}})$', 1) AS INT) AS width,
           TRY_CAST(regexp_extract(Dimensions, '^(\d{{1,9}}) \* (\d{{1,9}})$', 2) AS INT) AS height,
           {parse_seoul_time("LastModified", "%Y-%m-%d-%H:%M")} AS modified_minute
    FROM entries"""


def validate_annotations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the archived annotation documents against the format rules before they are used for training."""
    return documents.validate_annotations(
        read_table(spark, data_dir, "annotation_archive")
    )


VALIDATE_ANNOTATIONS_SQL = f"""
    WITH complete AS (
        SELECT *, regexp_replace(object_key, '[^/]*$', '') || CASE label_value WHEN 1 THEN 'good/'
                                                                              WHEN 0 THEN 'defective/' END AS home,
               row_number() OVER (document ORDER BY position)
                   = row_number() OVER (document ORDER BY label_value DESC, FilePath, position) AS in_place
        FROM ({READ_ANNOTATIONS_SQL})
        WHERE COLUMNS(['FilePath', 'label_value', 'Bucket', 'Size', 'LastModified', 'Dimensions']) IS NOT NULL
        WINDOW document AS (PARTITION BY object_key)),
    checks AS (
        SELECT object_key, coalesce(object_key = d.ver_Info || d.type || '/' || d.type || '.json', false) AS header_ok,
               len(data) AS entries, entries - count(FilePath) AS incomplete,
               count(FilePath) - count(DISTINCT FilePath) AS repeated,
               count(FilePath) - count(*) FILTER (starts_with(FilePath, home)) AS misfiled,
               coalesce(bool_and(in_place), true) AS ordered
        FROM {_ARCHIVED_DOCUMENTS} d LEFT JOIN complete USING (object_key) GROUP BY 1, 2, 3)
    SELECT object_key, entries NOT NULL AS parsed, checks.* EXCLUDE (object_key)
    FROM annotation_archive LEFT JOIN checks USING (object_key)"""
