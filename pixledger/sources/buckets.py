"""Object stores exposed as DataFrames of ``object_key, size_bytes, modified_at`` and object content."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pixledger.conventions import RAW_ROOT
from pixledger.schemas import LISTING_SCHEMA
from pixledger.session import empty_df, single_row_df
from pixledger.sources.contents import CONTENT_COLUMNS, file_location
from pixledger.sources.files import FileTree, as_uri
from pixledger.sources.listing import list_first_objects, list_objects

# Listings fan out over release folders, then over the split and class directories that contain the files.
_FROM_ROOT = (1, 2)
_FROM_RELEASE = (2,)
_FROM_RAW_ROOT = (1,)


def with_location(listing: DataFrame, root: str) -> DataFrame:
    """Add a ``location`` column to a listing or inventory of the files under ``root``, so their content can be read."""
    return listing.withColumn("location", file_location(root, F.col("object_key")))


def union_buckets(buckets: Mapping[str, DataFrame]) -> DataFrame:
    """Union the objects of several buckets, tagging each row with its ``bucket`` name."""
    tagged_dfs = (
        objects.withColumn("bucket", F.lit(name)) for name, objects in buckets.items()
    )
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), tagged_dfs)


def read_raw_files(
    spark: SparkSession, root: str, inventory: DataFrame | None = None
) -> DataFrame:
    """Return the files under ``<root>/raw_data/`` with the columns of the ``raw_files`` table.

    Rows have a ``location`` instead of a ``body``; every operator accepts either. Files come from the root's
    ``inventory`` if one is given. Otherwise they are listed, and include a ``listing_position`` column.
    """
    if inventory is None:
        listing = list_objects(
            root, single_row_df(spark, folder=RAW_ROOT), _FROM_RAW_ROOT
        )
    else:
        listing = inventory.filter(F.col("object_key").startswith(RAW_ROOT))
    return with_location(listing, root).withColumnRenamed("object_key", "file_path")


def _identity(objects: DataFrame) -> DataFrame:
    return objects


@dataclass(frozen=True)
class Bucket:
    """A bucket backed by the files under ``root``, a read-only ``snapshot`` table, or both.

    Writes always go under ``root``. Files override snapshot rows with the same key, so a job can run against a bucket
    export and read its own writes without modifying the export. ``name`` is the bucket name used in annotations.

    With an ``inventory`` of ``object_key, size_bytes, modified_at``, the root is never listed. The files then come
    from the inventory, including folder markers, and later writes are not visible.
    """

    spark: SparkSession
    name: str
    root: str | None = None
    snapshot: DataFrame | None = None
    inventory: DataFrame | None = None

    @property
    def writable_root(self) -> str:
        """The root URI for writes."""
        if self.root is None:
            raise ValueError(f"bucket {self.name!r} is read-only: it has no root")
        return as_uri(self.root)

    def objects(
        self, folder: str = "", transform: Callable[[DataFrame], DataFrame] = _identity
    ) -> DataFrame:
        """Return the objects currently under a folder (recursively), or in the whole bucket.

        ``transform`` should keep ``object_key`` and drop the binary content. It is applied before the
        snapshot is joined with the files, which keeps the content out of that join.
        """
        if folder and not folder.endswith("/"):
            raise ValueError(f"a folder ends in a slash: {folder!r}")
        files = None
        if self._has_files(folder):
            files = self._list(
                single_row_df(self.spark, folder=folder),
                _FROM_RELEASE if folder else _FROM_ROOT,
            )
        return self._combine(
            files,
            lambda df: transform(df.filter(F.col("object_key").startswith(folder))),
        )

    def objects_covering(self, folders: DataFrame) -> DataFrame:
        """Return a superset of the objects under each ``folder`` in ``folders``. Other directories are not listed."""
        return self._combine(
            self._list(folders, _FROM_RELEASE) if self._has_files("") else None,
            _identity,
        )

    def first_objects(self, prefix: str = "") -> DataFrame:
        """Return metadata for at least the first object by key in each top-level folder starting with ``prefix``."""
        files = self.inventory
        if files is None and self._has_files(""):
            files = list_first_objects(self.spark, self.root, prefix)
        has_prefix = F.col("object_key").startswith(prefix)
        return self._combine(
            files, lambda df: df.filter(has_prefix).drop(*CONTENT_COLUMNS)
        )

    def _list(self, folders: DataFrame, fan_out: tuple[int, ...]) -> DataFrame:
        if self.inventory is not None:
            return self.inventory
        return list_objects(self.root, folders, fan_out).drop("listing_position")

    def _has_files(self, folder: str) -> bool:
        if self.root is None or self.inventory is not None:
            return self.root is not None
        tree = FileTree(self.root)
        return tree.exists(folder[:-1]) if folder else tree.has_root()

    def _combine(
        self, files: DataFrame | None, transform: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        if self.snapshot is None:
            return transform(
                with_location(
                    empty_df(self.spark, LISTING_SCHEMA) if files is None else files,
                    self.writable_root,
                )
            )
        if files is None:
            return transform(self.snapshot)
        # Avoid an anti join: the optimizer would push it below the transform, where rows still carry binary content.
        written_keys = files.select("object_key", F.lit(True).alias("_written"))
        snapshot_only = (
            transform(self.snapshot)
            .join(written_keys, "object_key", "left")
            .filter("_written IS NULL")
        )
        return snapshot_only.drop("_written").unionByName(
            transform(with_location(files, self.root)), allowMissingColumns=True
        )
