"""Upload run reports built from the uploader's status rows. Rows can be redelivered; duplicates count once."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pixledger.functions.keys import (
    strip_top_folder,
    key_segment,
    starts_with_split_and_class,
)
from pixledger.functions.sizes import human_size
from pixledger.functions.times import MICROS_PER_SECOND, micros_between
from pixledger.operators.joins import prefilter_by_keys, salted_join
from pixledger.operators.ordering import with_position, with_preceding_aggregate
from pixledger.session import checkpoint


def uploaded_bytes() -> Column:
    """Return an aggregate that sums the bytes of successful attempts, or zero if there are none."""
    return F.zeroifnull(F.sum(F.when(F.col("ok"), F.col("size_bytes"))))


def transfer_summary(attempts: DataFrame) -> DataFrame:
    """Summarize files, failures, bytes and elapsed seconds per run, split and class, with run totals (``all``).

    The attempts must be deduplicated. A run's seconds are summed over its groups, excluding pauses between them.
    """
    key = F.col("object_key")
    matches_layout = starts_with_split_and_class(strip_top_folder(key))
    split, image_class = (
        F.when(matches_layout, key_segment(key, index)).otherwise("other")
        for index in (2, 3)
    )
    group_stats = attempts.groupBy(
        "run_id", split.alias("split"), image_class.alias("class")
    ).agg(
        F.count_if("ok").alias("uploaded"),
        F.count_if(~F.col("ok")).alias("failed"),
        uploaded_bytes().alias("total_bytes"),
        micros_between(F.min("started_at"), F.max("finished_at")).alias("micros"),
    )
    group_cols = ["run_id", "split", "class"]
    sums = (F.sum(name).alias(name) for name in ("uploaded", "failed", "total_bytes"))
    return (
        group_stats.groupingSets([group_cols, ["run_id"]], *group_cols)
        .agg(*sums, (F.sum("micros") / MICROS_PER_SECOND).alias("seconds"))
        .fillna("all", subset=["split", "class"])
    )


def failures_with_outcome(attempts: DataFrame) -> DataFrame:
    """Return the distinct failed attempts with ``last_success``, the start time of their key's latest success."""
    failures = checkpoint(attempts.filter(~F.col("ok")).distinct())
    successes = prefilter_by_keys(attempts.filter("ok"), failures, ["object_key"])
    latest_successes = successes.groupBy("object_key").agg(
        F.max("started_at").alias("last_success")
    )
    return salted_join(failures, latest_successes, ["object_key"], "left")


def unfinished_uploads(attempts: DataFrame) -> DataFrame:
    """Return the keys whose last attempt failed, with their number of ``failures`` and ``last_failed_at``."""
    by_key = failures_with_outcome(attempts).groupBy("object_key", "last_success")
    return (
        by_key.agg(
            F.count("*").alias("failures"), F.max("started_at").alias("last_failed_at")
        )
        .filter("last_success IS NULL OR last_failed_at > last_success")
        .drop("last_success")
    )


def upload_error_summary(attempts: DataFrame) -> DataFrame:
    """Summarize failed attempts by error ``kind``, including how many of the files later uploaded successfully."""
    error_prefix = F.translate(
        F.trim(F.substring_index("error_text", ":", 1)),
        ascii_uppercase,
        ascii_lowercase,
    )
    kind = F.coalesce(F.nullif(error_prefix, F.lit("")), F.lit("unknown"))
    is_recovered = F.coalesce(F.col("last_success") > F.col("started_at"), F.lit(False))
    file_count = F.count_distinct("object_key")
    by_kind = failures_with_outcome(attempts).groupBy(kind.alias("kind"))
    return by_kind.agg(
        F.count("*").alias("attempts"),
        F.count_distinct("run_id").alias("runs"),
        file_count.alias("files"),
        (
            file_count - F.count_distinct(F.when(~is_recovered, F.col("object_key")))
        ).alias("recovered_files"),
        F.sum(F.greatest("size_bytes", F.lit(0))).alias("failed_bytes"),
    ).withColumn("failed_size", human_size(F.col("failed_bytes")))


def upload_outages(attempts: DataFrame) -> DataFrame:
    """Return each run's outages (streaks of consecutive failures) and their recovery times.

    Uses gaps-and-islands grouping: an outage's failures and the success that ends it share a prior success count.
    """
    ok, started_at = F.col("ok"), F.col("started_at")
    order_cols = ["started_at", "object_key", "ok"]
    deduplicated = attempts.distinct().select("run_id", *order_cols)
    with_counts = with_preceding_aggregate(
        deduplicated, ["run_id"], order_cols, F.sum, ok.cast("long"), "successes"
    )
    outages = (
        with_counts.groupBy("run_id", F.zeroifnull("successes").alias("successes"))
        .agg(
            F.count_if(~ok).alias("attempts"),
            F.min(F.when(~ok, F.struct(started_at, "object_key"))).alias("first"),
            F.max(F.when(~ok, started_at)).alias("last_started_at"),
            F.max(F.when(ok, started_at)).alias("recovered_at"),
        )
        .filter("attempts > 0")
    )
    return with_position(outages, ["run_id"], ["successes"]).select(
        "run_id",
        F.col("position").alias("outage_no"),
        "attempts",
        F.col("first.object_key").alias("first_key"),
        F.col("first.started_at").alias("first_started_at"),
        "last_started_at",
        "recovered_at",
    )


def reconcile_uploads(attempts: DataFrame, staged: DataFrame) -> DataFrame:
    """Return keys that are uploaded but missing (``gone``), staged but ``unrecorded``, or mismatched in ``size``."""
    latest_upload = F.max(F.struct("started_at", "run_id", "size_bytes"))
    recorded_uploads = (
        attempts.filter("ok").groupBy("object_key").agg(latest_upload.alias("upload"))
    )
    staged_sizes = staged.select(
        "object_key", F.col("size_bytes").alias("staged_bytes")
    )
    problem = (
        F.when(F.col("staged_bytes").isNull(), "gone")
        .when(F.col("upload").isNull(), "unrecorded")
        .when(F.col("upload.size_bytes") != F.col("staged_bytes"), "size")
    )
    comparison = recorded_uploads.join(staged_sizes, "object_key", "full").select(
        "object_key",
        problem.alias("problem"),
        "upload.run_id",
        F.col("upload.size_bytes").alias("recorded_bytes"),
        "staged_bytes",
    )
    return comparison.dropna(subset="problem")
