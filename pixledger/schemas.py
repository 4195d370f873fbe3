"""Explicit schemas for every table, record and document. Schema inference is never used."""

RAW_FILES_SCHEMA = (
    "file_path STRING, size_bytes BIGINT, modified_at TIMESTAMP, body BINARY"
)

RAW_LISTING_SCHEMA = "file_path STRING, list_position BIGINT"

LISTING_SCHEMA = "object_key STRING, size_bytes BIGINT, modified_at TIMESTAMP"

OBJECTS_SCHEMA = f"{LISTING_SCHEMA}, body BINARY"

UPLOAD_ATTEMPTS_SCHEMA = (
    "run_id BIGINT, object_key STRING, size_bytes BIGINT, started_at TIMESTAMP, finished_at TIMESTAMP, "
    "ok BOOLEAN, error_text STRING"
)

VERSION_LOG_SCHEMA = "id BIGINT, path STRING, created_at TIMESTAMP"

CHANGE_RECORDS_SCHEMA = (
    "record_offset BIGINT, partition_no INT, topic STRING, record_key BINARY, record_value BINARY, "
    "record_time TIMESTAMP, timestamp_type INT"
)

_LOG_ROW_IMAGE_SCHEMA = "STRUCT<id: BIGINT, path: STRING, created_at: BIGINT>"

_CHANGE_SOURCE_SCHEMA = (
    "STRUCT<version: STRING, connector: STRING, name: STRING, ts_ms: BIGINT, snapshot: STRING, db: STRING, "
    "sequence: STRING, schema: STRING, table: STRING, txId: BIGINT, lsn: BIGINT, xmin: BIGINT>"
)

CHANGE_EVENT_SCHEMA = (
    f"STRUCT<before: {_LOG_ROW_IMAGE_SCHEMA}, after: {_LOG_ROW_IMAGE_SCHEMA}, source: {_CHANGE_SOURCE_SCHEMA}, "
    "op: STRING, ts_ms: BIGINT, transaction: STRING>"
)

MANIFEST_ROWS_SCHEMA = "file_path STRING, label_value BIGINT, bucket_name STRING"

READY_OUTBOX_SCHEMA = (
    "event_type STRING, client_payload STRUCT<message: STRING, folder_path: STRING>"
)

ANNOTATION_ARCHIVE_SCHEMA = "object_key STRING, modified_at TIMESTAMP, json_text STRING"

# The fields of an annotation entry, in document order.
ENTRY_FIELDS = (
    "FilePath",
    "label_value",
    "Bucket",
    "Size",
    "LastModified",
    "Dimensions",
)

ANNOTATION_ENTRY_SCHEMA = "FilePath STRING, label_value BIGINT, Bucket STRING, Size STRING, LastModified STRING, Dimensions STRING"

ANNOTATION_DOCUMENT_SCHEMA = f"STRUCT<ver_Info: STRING, type: STRING, annotation: STRUCT<data: ARRAY<STRUCT<{ANNOTATION_ENTRY_SCHEMA}>>>>"

# The Parquet tables that make up a dataset folder.
DATASET_TABLES = {
    "raw_files": RAW_FILES_SCHEMA,
    "raw_listing": RAW_LISTING_SCHEMA,
    "staged_objects": OBJECTS_SCHEMA,
    "served_objects": OBJECTS_SCHEMA,
    "upload_attempts": UPLOAD_ATTEMPTS_SCHEMA,
    "folder_log": VERSION_LOG_SCHEMA,
    "change_records": CHANGE_RECORDS_SCHEMA,
    "manifest_rows": MANIFEST_ROWS_SCHEMA,
    "annotation_archive": ANNOTATION_ARCHIVE_SCHEMA,
    "ready_outbox": READY_OUTBOX_SCHEMA,
}
