"""The version log (``id, path, created_at``), stored in files or in a database table.

An unreadable log raises an error. It is never treated as empty, which would promote old releases again.
"""

from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pixledger.schemas import VERSION_LOG_SCHEMA
from pixledger.session import checkpoint, empty_df, get_shuffle_partitions
from pixledger.sources.tables import Table

_MAX_CONNECTIONS = 16


class VersionLog(Protocol):
    """The version log interface used by jobs."""

    def read(self) -> DataFrame:
        """Read all log entries."""

    def append(self, entries_df: DataFrame) -> DataFrame:
        """Append ``path, created_at`` rows ordered by their 1-based ``position`` and return them with ids."""


class FileLog:
    """A Parquet-backed version log, optionally seeded with the read-only rows of ``base``."""

    def __init__(self, spark: SparkSession, path: str, base: DataFrame | None = None):
        self._table = Table(spark, path, VERSION_LOG_SCHEMA, base=base)

    def create(self) -> "FileLog":
        """Create an empty log if none exists."""
        if self._table.is_new():
            self._table.replace(empty_df(self._table.spark, VERSION_LOG_SCHEMA))
        return self

    def read(self) -> DataFrame:
        """Read all log entries. Raise if the log was never created, since its path may be mistyped."""
        if self._table.is_new():
            raise FileNotFoundError(f"there is no version log at {self._table.path}")
        return self._table.read()

    def append(self, entries_df: DataFrame) -> DataFrame:
        """Append the entries, assigning sequential ids after the current maximum."""
        max_id = self.read().agg(F.zeroifnull(F.max("id"))).scalar()
        return self._table.append(
            entries_df.withColumn("id", max_id + F.col("position"))
        )


@dataclass(frozen=True)
class JdbcLog:
    """A version log in a database table with an auto-generated ``id`` column."""

    spark: SparkSession
    url: str
    table: str
    properties: dict[str, str] = field(default_factory=dict, repr=False)

    def read(self) -> DataFrame:
        """Read all log entries in parallel, partitioned by id range."""
        min_id, max_id = self._id_range()
        log_df = self.spark.read.jdbc(
            self.url,
            self.table,
            column="id",
            lowerBound=min_id,
            upperBound=max_id + 1,
            numPartitions=min(get_shuffle_partitions(self.spark), _MAX_CONNECTIONS),
            properties=self.properties,
        )
        fields = StructType.fromDDL(VERSION_LOG_SCHEMA).fields
        return log_df.select(
            *(F.col(f.name).cast(f.dataType).alias(f.name) for f in fields)
        )

    def append(self, entries_df: DataFrame) -> DataFrame:
        """Insert the entries over one connection, so they commit in a single transaction with ordered ids."""
        _, max_id = self._id_range()
        sorted_df = (
            entries_df.repartition(1)
            .sortWithinPartitions("position")
            .select("path", "created_at")
        )
        sorted_df.write.jdbc(
            self.url, self.table, mode="append", properties=self.properties
        )
        return checkpoint(self.read().filter(F.col("id") > max_id))

    def _id_range(self) -> tuple[int, int]:
        query = (
            f"(SELECT MIN(id) AS lowest, MAX(id) AS highest FROM {self.table}) id_range"
        )
        min_id, max_id = self.spark.read.jdbc(
            self.url, query, properties=self.properties
        ).first()
        return min_id or 0, max_id or 0
