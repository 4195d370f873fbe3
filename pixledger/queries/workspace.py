"""Writable workspaces for jobs that run against a read-only dataset directory."""

from pyspark.sql import DataFrame, SparkSession

from pixledger.conventions import SERVING, STAGING
from pixledger.plans.promote import Stores
from pixledger.schemas import DATASET_TABLES
from pixledger.session import new_work_folder
from pixledger.sources.buckets import Bucket, union_buckets
from pixledger.sources.dataset import read_table
from pixledger.sources.files import as_uri
from pixledger.sources.tables import Table
from pixledger.sources.version_log import FileLog

_BUCKET_TABLES = {STAGING: "staged_objects", SERVING: "served_objects"}


def read_both_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union a dataset's staged and served objects, adding a ``bucket`` column with the bucket name."""
    return union_buckets(
        {
            name: read_table(spark, data_dir, table)
            for name, table in _BUCKET_TABLES.items()
        }
    )


class Workspace:
    """Writable stores under ``output_dir``. Those in ``base_tables`` are seeded from the dataset; others start empty.

    If ``output_dir`` is not set, a new directory under the session's shared directory is used. Reusing an
    ``output_dir`` exposes a job's previous output, so a rerun resumes or is a no-op.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        output_dir: str | None,
        *base_tables: str,
    ):
        self.spark = spark
        self._root = (
            as_uri(output_dir) if output_dir else new_work_folder(spark, "output")
        )
        self._bases = {name: read_table(spark, data_dir, name) for name in base_tables}

    def path(self, name: str) -> str:
        """Return the path of the named output."""
        return f"{self._root}/{name}"

    def bucket(self, name: str) -> Bucket:
        """Return the staging or serving bucket."""
        return Bucket(
            self.spark, name, self.path(name), self._bases.get(_BUCKET_TABLES[name])
        )

    def table(self, name: str) -> Table:
        """Return the named append-only dataset table."""
        return Table(
            self.spark,
            self.path(name),
            DATASET_TABLES[name],
            base=self._bases.get(name),
        )

    def log(self) -> FileLog:
        """Return the version log, creating it if needed."""
        return FileLog(
            self.spark, self.path("folder_log"), self._bases.get("folder_log")
        ).create()

    def stores(self) -> Stores:
        """Return all stores used to promote a release."""
        tables = self.table("ready_outbox"), self.table("change_records")
        return Stores(self.bucket(STAGING), self.bucket(SERVING), self.log(), *tables)

    def save(self, name: str, df: DataFrame, *partition_by: str) -> DataFrame:
        """Overwrite the named output table with ``df`` and return the saved rows."""
        return Table.like(df, self.path(name)).replace(df, partition_by)
