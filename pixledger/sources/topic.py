"""Read and write the version log's change topic as ``CHANGE_RECORDS_SCHEMA`` records."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pixledger.conventions import CHANGE_TOPIC
from pixledger.sources.tables import BatchId

# Maps change record column names to those of Spark's Kafka source.
_KAFKA_COLUMNS = {
    "record_offset": "offset",
    "partition_no": "partition",
    "topic": "topic",
    "record_key": "key",
    "record_value": "value",
    "record_time": "timestamp",
    "timestamp_type": "timestampType",
}


class Topic(Protocol):
    """The topic interface used by jobs. A ``Table`` with ``CHANGE_RECORDS_SCHEMA`` also satisfies it."""

    def read(self) -> DataFrame:
        """Read all retained records from the earliest offset."""

    def append(
        self,
        df: DataFrame,
        batch_id: BatchId | None = None,
        notes: Mapping | None = None,
    ) -> DataFrame:
        """Publish records. Implementations may skip a replayed ``batch_id`` and may persist the writer's ``notes``."""

    def notes(self) -> Mapping | None:
        """Return the writer metadata from the last append, if it was persisted."""


def from_kafka_columns(records_df: DataFrame) -> DataFrame:
    """Rename Kafka source columns to change record columns in a batch or streaming DataFrame."""
    return records_df.select(
        *(F.col(kafka_name).alias(name) for name, kafka_name in _KAFKA_COLUMNS.items())
    )


def to_kafka_columns(records_df: DataFrame) -> DataFrame:
    """Select and rename columns for Spark's Kafka sink. Kafka assigns partitions, offsets and timestamps."""
    sink_columns = ("topic", "record_key", "record_value")
    return records_df.select(
        *(F.col(name).alias(_KAFKA_COLUMNS[name]) for name in sink_columns)
    )


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka-backed topic. Requires the ``spark-sql-kafka-0-10`` package on Spark's classpath."""

    spark: SparkSession
    servers: str
    name: str = CHANGE_TOPIC
    options: dict[str, str] = field(default_factory=dict, repr=False)

    def read(self) -> DataFrame:
        """Read all retained records."""
        return from_kafka_columns(
            self.spark.read.format("kafka").options(**self._reading()).load()
        )

    def stream(self) -> DataFrame:
        """Stream all retained records, followed by new ones as they arrive."""
        return from_kafka_columns(
            self.spark.readStream.format("kafka").options(**self._reading()).load()
        )

    def append(
        self,
        df: DataFrame,
        batch_id: BatchId | None = None,
        notes: Mapping | None = None,
    ) -> DataFrame:
        """Publish records with at-least-once delivery; every consumer in this package tolerates duplicates."""
        to_kafka_columns(df).write.format("kafka").options(
            **self._connection(), topic=self.name
        ).save()
        return df

    def notes(self) -> None:
        """Return None, since Kafka does not store writer metadata."""

    def _connection(self) -> dict[str, str]:
        return {"kafka.bootstrap.servers": self.servers, **self.options}

    def _reading(self) -> dict[str, str]:
        return {
            "subscribe": self.name,
            "startingOffsets": "earliest",
            **self._connection(),
        }
