"""Spark session setup and checkpointing to a shared folder, so intermediate results survive executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from urllib.parse import urlsplit

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

_FAN_OUT_PER_CORE = 3

_WORK_SCOPE: ContextVar[str] = ContextVar("work_scope", default="")

_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"

# The settings below only tune performance; results never depend on them.
_STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
}
_SQL_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # A default batch of 4,096 images would not fit in a task's memory.
    "spark.sql.parquet.columnarReaderBatchSize": "256",
    # Streams have no watermark, so their state must not be limited by the heap.
    "spark.sql.streaming.stateStore.providerClass": _ROCKSDB,
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def start_session(settings: dict[str, str] | None = None) -> SparkSession:
    """Return a session tuned for these jobs. SQL settings from ``settings`` or ``spark-submit`` take precedence."""
    spark = (
        SparkSession.builder.appName("pixledger")
        .config(map=_STARTUP_SETTINGS | (settings or {}))
        .getOrCreate()
    )
    for name, value in _SQL_DEFAULTS.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)
    return spark


def get_shared_folder(spark: SparkSession) -> str:
    """Return this application's folder under ``spark.checkpoint.dir``, which every executor can reach.

    Only on a single machine does a temporary folder stand in for a missing setting.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    current_dir = sc.getCheckpointDir()
    if (
        current_dir is not None
        and urlsplit(configured_dir or "").path.strip("./") in current_dir
    ):
        return current_dir
    if configured_dir is None and not sc.master.startswith("local"):
        raise ValueError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="pixledger-"))
    return sc.getCheckpointDir()


def new_work_folder(spark: SparkSession, prefix: str) -> str:
    """Return an unused path in the shared folder."""
    return (
        f"{_WORK_SCOPE.get() or get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"
    )


@contextmanager
def passing_work(spark: SparkSession) -> Iterator[None]:
    """Place the work folders created in this context under a temporary folder, and delete it on exit.

    Data stored with ``checkpoint_as_table`` inside the context cannot be read afterwards.
    """
    sc = spark.sparkContext
    folder = new_work_folder(spark, "passing")
    token = _WORK_SCOPE.set(folder)
    try:
        yield
    finally:
        _WORK_SCOPE.reset(token)
        path = sc._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(sc._jsc.hadoopConfiguration()).delete(path, True)


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared folder."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def checkpoint_as_table(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` as Parquet, so that downstream plans get accurate size statistics and column pruning.

    Iterative algorithms need this: a plain checkpoint inherits the size estimate of its upstream plan, and the
    estimates of repeated self-joins grow without bound.
    """
    path = new_work_folder(rows.sparkSession, "step")
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def checkpoint_with_metrics(
    rows: DataFrame,
    *aggregates: Column,
    store: Callable[[DataFrame], DataFrame] = checkpoint,
) -> tuple[DataFrame, list]:
    """Checkpoint ``rows`` and compute the aggregates in the same pass, avoiding a second scan."""
    observation = Observation()
    checkpointed = store(
        rows.observe(
            observation, *(agg.alias(str(i)) for i, agg in enumerate(aggregates))
        )
    )
    metrics = observation.get
    return checkpointed, [metrics[str(i)] for i in range(len(aggregates))]


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_fan_out_tasks(spark: SparkSession) -> int:
    """Return the number of tasks to use for small rows that are expensive to process, such as directories to list."""
    if spark.conf.get("spark.dynamicAllocation.enabled", "false").lower() == "true":
        return get_shuffle_partitions(spark)
    return min(
        get_shuffle_partitions(spark),
        _FAN_OUT_PER_CORE * spark.sparkContext.defaultParallelism,
    )


def single_row_df(spark: SparkSession, **values: Column | str | int) -> DataFrame:
    """Return a single-row DataFrame without starting a Python worker."""
    return spark.range(1, numPartitions=1).select(
        *(F.lit(v).alias(name) for name, v in values.items())
    )


def empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Return a DataFrame that the optimizer recognizes as an empty relation."""
    return spark.sql(f"SELECT inline(CAST(array() AS ARRAY<STRUCT<{schema}>>)) LIMIT 0")
