"""Read a dataset folder: one ``<name>.parquet`` file or directory for each table in ``DATASET_TABLES``."""

from pyspark.sql import DataFrame, SparkSession

from pixledger.schemas import DATASET_TABLES


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a dataset table with its declared schema."""
    return spark.read.schema(DATASET_TABLES[name]).parquet(f"{data_dir}/{name}.parquet")


def stream_table(
    spark: SparkSession, data_dir: str, name: str, max_batch_bytes: int = 2**38
) -> DataFrame:
    """Read a dataset table as a stream that picks up newly added files.

    A backlog is processed in micro-batches of at most ``max_batch_bytes`` to limit the work lost on interruption.
    """
    # The braces make the path a glob, the only form in which the file source also accepts a single file.
    pattern = f"{data_dir}/{{{name}.parquet}}"
    return (
        spark.readStream.schema(DATASET_TABLES[name])
        .option("maxBytesPerTrigger", max_batch_bytes)
        .parquet(pattern)
    )
