"""Compute streaming metrics from the uploader's status rows while builds run. Redelivered rows are deduplicated."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from pixledger.functions.times import MICROS_PER_SECOND, micros_between
from pixledger.reports.uploads import uploaded_bytes
from pixledger.session import checkpoint
from pixledger.sources.tables import BatchId, Table
from pixledger.streaming.runner import foreach_batch

_METRICS_SCHEMA = "attempts BIGINT, failed BIGINT, uploaded_bytes BIGINT"
_SESSION_SCHEMA = f"session_start TIMESTAMP, session_end TIMESTAMP, {_METRICS_SCHEMA}"


def _deduplicate_attempts(attempts: DataFrame) -> DataFrame:
    """Deduplicate rows by SHA-256 digest, which keeps long error messages out of the streaming state."""
    hash_columns = (
        F.unix_micros(name).alias(name) if dtype == "timestamp" else name
        for name, dtype in attempts.dtypes
    )
    digest = F.unhex(F.sha2(F.to_json(F.struct(*hash_columns)), 256))
    return (
        attempts.withColumn("_digest", digest)
        .dropDuplicates(["_digest"])
        .drop("_digest")
    )


def _upload_metrics() -> list[Column]:
    return [
        F.count("*").alias("attempts"),
        F.count_if(~F.col("ok")).alias("failed"),
        uploaded_bytes().alias("uploaded_bytes"),
    ]


def windows_table(spark: SparkSession, path: str) -> Table:
    """Return the table of upload volume and failure rate per sliding window."""
    rates_schema = "failure_rate DOUBLE, bytes_per_second DOUBLE"
    schema = f"window_start TIMESTAMP, window_end TIMESTAMP, {_METRICS_SCHEMA}, {rates_schema}"
    return Table(spark, path, schema, key=["window_start"])


def track_throughput(
    attempts: DataFrame,
    windows: Table,
    checkpoint_path: str,
    window_seconds: int = 600,
    slide_seconds: int = 300,
) -> DataStreamWriter:
    """Upsert sliding-window metrics aggregated across all runs. Late rows update the windows they belong to."""
    window = F.window(
        "started_at", f"{window_seconds} seconds", f"{slide_seconds} seconds"
    )
    window_metrics = (
        _deduplicate_attempts(attempts).groupBy(window).agg(*_upload_metrics())
    )
    rates = window_metrics.withColumns(
        {
            "window_start": F.col("window.start"),
            "window_end": F.col("window.end"),
            "failure_rate": F.col("failed") / F.col("attempts"),
            "bytes_per_second": F.col("uploaded_bytes") / window_seconds,
        }
    )
    return foreach_batch(
        rates, lambda batch_df, _: windows.merge(batch_df), checkpoint_path
    )


def slots_table(spark: SparkSession, path: str) -> Table:
    """Return the table of activity per run and time slot, used to build sessions."""
    return Table(
        spark,
        path,
        f"run_id BIGINT, slot BIGINT, {_SESSION_SCHEMA}",
        key=["run_id", "slot"],
    )


def sessions_table(spark: SparkSession, path: str) -> Table:
    """Return the table of activity sessions for each run."""
    return Table(
        spark,
        path,
        f"run_id BIGINT, {_SESSION_SCHEMA}",
        key=["run_id", "session_start"],
    )


def _merge_slots_into_sessions(slots: DataFrame, gap_micros: int) -> DataFrame:
    """Merge adjacent slots into sessions. A run's window partition has one row per slot, regardless of volume."""
    run_window = Window.partitionBy("run_id").orderBy("slot")
    idle_micros = micros_between(
        F.lag("session_end").over(run_window), F.col("session_start")
    )
    sessionized = slots.withColumn("pause", idle_micros).withColumn(
        "session", F.count_if(F.col("pause") > gap_micros).over(run_window)
    )
    return (
        sessionized.groupBy("run_id", "session")
        .agg(
            F.min("session_start").alias("session_start"),
            F.max("session_end").alias("session_end"),
            *(
                F.sum(name).alias(name)
                for name in ("attempts", "failed", "uploaded_bytes")
            ),
        )
        .drop("session")
    )


def track_sessions(
    attempts: DataFrame,
    slots: Table,
    sessions: Table,
    checkpoint_path: str,
    gap_seconds: int = 300,
) -> DataStreamWriter:
    """Sessionize each run, starting a new session after more than ``gap_seconds`` of inactivity.

    A session window would send all rows of a run to one task and cannot emit open sessions. Instead, rows are
    pre-aggregated into slots of ``gap_seconds``, so a slot never spans two sessions. Sessions are then rebuilt
    from the slots of the runs affected by each batch, which allows a late row to merge two sessions.
    """
    gap_micros = gap_seconds * MICROS_PER_SECOND

    def update_sessions(batch_df: DataFrame, _: BatchId) -> None:
        updated_slots = checkpoint(batch_df)
        slots.merge(updated_slots)
        affected_runs = updated_slots.select("run_id").distinct()
        sessions.replace_groups(
            affected_runs,
            _merge_slots_into_sessions(
                slots.read().join(affected_runs, "run_id", "left_semi"), gap_micros
            ),
        )

    started_micros = F.unix_micros("started_at")
    slot = (started_micros - F.pmod(started_micros, F.lit(gap_micros))).alias("slot")
    slot_metrics = (
        _deduplicate_attempts(attempts)
        .groupBy("run_id", slot)
        .agg(
            F.min("started_at").alias("session_start"),
            F.max("started_at").alias("session_end"),
            *_upload_metrics(),
        )
    )
    return foreach_batch(slot_metrics, update_sessions, checkpoint_path)
