"""Model upload time as a function of file size to identify runs that were slower than predicted."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pixledger.functions.times import seconds_between
from pixledger.session import checkpoint


def fit_upload_time_model(attempts_df: DataFrame) -> DataFrame:
    """Fit ``seconds = base_seconds + seconds_per_byte * size_bytes`` and return actual and predicted time per run.

    The model is linear, so a run's predicted total depends only on its upload count and total size.
    A single rollup therefore yields both the per-run totals and, in its grand total row, the least-squares fit.
    """
    size = F.col("size_bytes").cast("double")
    seconds = F.col("seconds")
    valid_df = attempts_df.filter(
        "ok AND size_bytes IS NOT NULL AND finished_at >= started_at"
    ).distinct()
    totals_df = checkpoint(
        valid_df.withColumn(
            "seconds", seconds_between(F.col("started_at"), F.col("finished_at"))
        )
        .rollup("run_id")
        .agg(
            F.count("*").alias("uploads"),
            F.sum(seconds).alias("actual_seconds"),
            F.sum(size).alias("bytes"),
            F.when(F.min(size) < F.max(size), F.regr_slope(seconds, size))
            .otherwise(0.0)
            .alias("slope"),
        )
    )
    intercept = (F.col("actual_seconds") - F.col("slope") * F.col("bytes")) / F.col(
        "uploads"
    )
    coefficients = F.struct(
        intercept.alias("base_seconds"), F.col("slope").alias("seconds_per_byte")
    )
    runs_df = totals_df.dropna(subset="run_id").withColumn(
        "line", totals_df.filter("run_id IS NULL").select(coefficients).scalar()
    )
    predicted = F.col("line.base_seconds") * F.col("uploads") + F.col(
        "line.seconds_per_byte"
    ) * F.col("bytes")
    return runs_df.select(
        "run_id",
        "uploads",
        "actual_seconds",
        predicted.alias("predicted_seconds"),
        "line.*",
    )
