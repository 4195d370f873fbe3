"""Queries over upload attempt records."""

from pyspark.sql import DataFrame, SparkSession

from pixledger.models import upload_time
from pixledger.queries.common_sql import format_size
from pixledger.reports import uploads
from pixledger.sources.dataset import read_table

_ATTEMPTS = "(SELECT DISTINCT * FROM upload_attempts)"


def _read_upload_attempts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "upload_attempts")


def transfer_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report files, bytes, failures and elapsed seconds for each upload run, by split and class and in total."""
    return uploads.transfer_summary(_read_upload_attempts(spark, data_dir).distinct())


TRANSFER_SUMMARY_SQL = f"""
    WITH placed AS (
        SELECT *, regexp_extract(object_key, '^[^/]*/(train|test)/(good|defective)/', ['s', 'c']) AS place
        FROM {_ATTEMPTS}),
    groups AS (
        SELECT run_id, coalesce(nullif(place.s, ''), 'other') AS split, coalesce(nullif(place.c, ''), 'other') AS class,
               count(*) FILTER (ok) AS uploaded, count(*) FILTER (NOT ok) AS failed,
               coalesce(sum(size_bytes) FILTER (ok), 0)::BIGINT AS total_bytes,
               (epoch_us(max(finished_at)) - epoch_us(min(started_at))) / 1e6 AS seconds
        FROM placed GROUP BY ALL)
    FROM groups
    UNION ALL
    SELECT run_id, 'all', 'all', sum(uploaded)::BIGINT, sum(failed)::BIGINT, sum(total_bytes)::BIGINT, sum(seconds)
    FROM groups GROUP BY run_id"""


def upload_error_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group failed uploads by error type, and count the files that later uploaded successfully."""
    return uploads.upload_error_summary(_read_upload_attempts(spark, data_dir))


UPLOAD_ERROR_SUMMARY_SQL = f"""
    WITH failures AS (
        SELECT *, coalesce(nullif(translate(trim(split_part(error_text, ':', 1), ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                                            'abcdefghijklmnopqrstuvwxyz'), ''), 'unknown') AS kind,
               max(started_at) OVER (PARTITION BY kind, object_key) AS last_failure
        FROM {_ATTEMPTS} WHERE NOT ok),
    successes AS (SELECT object_key, max(started_at) AS last_success FROM upload_attempts WHERE ok GROUP BY 1)
    SELECT kind, count(*) AS attempts, count(DISTINCT run_id) AS runs, count(DISTINCT object_key) AS files,
           count(DISTINCT object_key) FILTER (last_success > last_failure) AS recovered_files,
           sum(greatest(size_bytes, 0))::BIGINT AS failed_bytes, {format_size("failed_bytes")} AS failed_size
    FROM failures LEFT JOIN successes USING (object_key) GROUP BY kind"""


def upload_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sequences of consecutive failed uploads in each run."""
    return uploads.upload_outages(_read_upload_attempts(spark, data_dir))


UPLOAD_OUTAGES_SQL = f"""
    WITH numbered AS (
        SELECT *, row_number() OVER run AS n, lead(started_at) OVER run AS next_start
        FROM {_ATTEMPTS} WINDOW run AS (PARTITION BY run_id ORDER BY started_at, object_key, ok)),
    failures AS (SELECT *, n - row_number() OVER (PARTITION BY run_id ORDER BY n) AS stretch FROM numbered WHERE NOT ok)
    SELECT run_id, row_number() OVER (PARTITION BY run_id ORDER BY stretch) AS outage_no, count(*) AS attempts,
           arg_min(object_key, n) AS first_key, min(started_at) AS first_started_at,
           max(started_at) AS last_started_at, last(next_start ORDER BY n) AS recovered_at
    FROM failures GROUP BY run_id, stretch"""


def reconcile_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile upload records against the objects in the staging bucket."""
    return uploads.reconcile_uploads(
        _read_upload_attempts(spark, data_dir),
        read_table(spark, data_dir, "staged_objects"),
    )


RECONCILE_UPLOADS_SQL = """
    WITH recorded AS (
        FROM upload_attempts WHERE ok
        QUALIFY row_number() OVER (PARTITION BY object_key
                                   ORDER BY started_at DESC, run_id DESC, size_bytes DESC NULLS LAST) = 1)
    SELECT object_key, CASE WHEN s.size_bytes IS NULL THEN 'gone' WHEN run_id IS NULL THEN 'unrecorded'
                            WHEN r.size_bytes <> s.size_bytes THEN 'size' END AS problem,
           run_id, r.size_bytes AS recorded_bytes, s.size_bytes AS staged_bytes
    FROM recorded r FULL JOIN staged_objects s USING (object_key) WHERE problem NOT NULL"""


def upload_time_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear regression of upload time on file size, and compare actual and predicted durations per run."""
    return upload_time.fit_upload_time_model(_read_upload_attempts(spark, data_dir))


UPLOAD_TIME_MODEL_SQL = f"""
    WITH timed AS (
        SELECT run_id, size_bytes::DOUBLE AS size, (epoch_us(finished_at) - epoch_us(started_at)) / 1e6 AS seconds
        FROM {_ATTEMPTS} WHERE ok AND size_bytes NOT NULL AND finished_at >= started_at),
    line AS (
        SELECT if(min(size) = max(size), 0, regr_slope(seconds, size)) AS seconds_per_byte,
               avg(seconds) - seconds_per_byte * avg(size) AS base_seconds
        FROM timed)
    SELECT run_id, count(*) AS uploads, sum(seconds) AS actual_seconds,
           sum(base_seconds + seconds_per_byte * size) AS predicted_seconds, base_seconds, seconds_per_byte
    FROM timed, line GROUP BY ALL"""
