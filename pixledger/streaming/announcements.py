"""Match streaming log rows with ready events to flag versions that were not announced before the deadline."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from pixledger.functions.times import MICROS_PER_SECOND
from pixledger.operators.joins import prefilter_by_keys, build_range_filter
from pixledger.operators.ordering import as_of_join
from pixledger.operators.versions import parse_announcements
from pixledger.sources.tables import BatchId, Table
from pixledger.streaming.runner import foreach_batch

# Sent timestamps are truncated to seconds, so an announcement can appear up to a second older than its log row.
_EARLY_TOLERANCE_MICROS = MICROS_PER_SECOND


def arrivals_table(spark: SparkSession, path: str) -> Table:
    """Return the table that stores both join inputs: log rows (non-null ``id``) and announcements (null ``id``)."""
    schema = "folder_path STRING, at_micros BIGINT, id BIGINT, path STRING"
    return Table(spark, path, schema, cluster_by=["folder_path"])


def matches_table(spark: SparkSession, path: str) -> Table:
    """Return the table of log rows with their first announcement time and an ``overdue`` flag."""
    return Table(
        spark,
        path,
        "id BIGINT, path STRING, announced_at TIMESTAMP, overdue BOOLEAN",
        key=["id"],
    )


def _match_announcements(arrivals: DataFrame, deadline_seconds: int) -> DataFrame:
    event_time = F.col("at_micros")
    log_rows = arrivals.dropna(subset="id").withColumn(
        "from", event_time - _EARLY_TOLERANCE_MICROS
    )
    announcements = arrivals.filter(F.col("id").isNull()).select(
        "folder_path", event_time.alias("from"), event_time.alias("sent")
    )
    joined = as_of_join(
        log_rows,
        announcements,
        time="from",
        value="sent",
        aggregate=F.min,
        probe_id="id",
        group=["folder_path"],
        forward=True,
    )
    within_deadline = F.col("sent") <= event_time + deadline_seconds * MICROS_PER_SECOND
    announced_at = F.when(within_deadline, F.timestamp_micros("sent"))
    return joined.select(
        "id",
        "path",
        announced_at.alias("announced_at"),
        announced_at.isNull().alias("overdue"),
    )


def check_announcements(
    log_rows: DataFrame,
    outbox: DataFrame,
    arrivals: Table,
    matches: Table,
    checkpoint_path: str,
    deadline_seconds: int = 3600,
) -> DataStreamWriter:
    """Upsert into ``matches`` from streams of log rows and outbox records; either side may arrive first.

    A stream-stream join would pair every log row of a hot path with every announcement of that path in a single
    task. Instead, both sides are stored and an as-of join recomputes matches for the folders affected by each batch.
    """

    def upsert_matches(batch_df: DataFrame, batch_id: BatchId) -> None:
        new_arrivals = arrivals.append(batch_df, batch_id)
        folder_filter = build_range_filter(
            "folder_path",
            new_arrivals.selectExpr("folder_path AS low", "folder_path AS high"),
        )
        candidates = prefilter_by_keys(
            arrivals.read().filter(folder_filter), new_arrivals, ["folder_path"]
        )
        matches.merge(
            _match_announcements(
                candidates.union(new_arrivals.filter(F.isnull("folder_path"))),
                deadline_seconds,
            )
        )

    log_events = log_rows.select(
        F.rtrim("path", F.lit("/")).alias("folder_path"),
        F.unix_micros("created_at").alias("at_micros"),
        "id",
        "path",
    )
    announcements = (
        parse_announcements(outbox)
        .dropna()
        .select("folder_path", F.unix_micros("sent_at").alias("at_micros"))
    )
    return foreach_batch(
        log_events.unionByName(announcements, allowMissingColumns=True),
        upsert_matches,
        checkpoint_path,
    )
