"""Parquet tables with atomic writes.

Each write is a regular Parquet write to a new folder and becomes visible only once a small numbered commit file
references it. An interrupted job leaves the table unchanged. The latest commit lists all of the table's folders,
so a read takes the same few requests regardless of the number of earlier writes. Files are never deleted. A table
supports only one writer at a time.
"""

import json
import uuid
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property, partial, reduce
from typing import NamedTuple

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from pixledger.session import get_fan_out_tasks, empty_df
from pixledger.sources.files import FileTree, as_uri

_COMMITS, _LATEST = "commits", "latest.json"
_DELETED = "_deleted"
_MERGES_PER_REWRITE = 16
_FOLDERS_PER_COMPACTION = 8


class BatchId(NamedTuple):
    """Idempotency key used to detect a replayed append. Batch numbers increase within a stream."""

    stream: str
    number: int


class _Commit(NamedTuple):
    """Table state as of commit ``number``, with that commit's new files in ``added``.

    ``full`` is the commit number and folder of the last full write. ``more`` lists the incremental folders since,
    each with its write count. ``batches`` maps each stream to the number and folder of its last batch.
    """

    number: int = 0
    added: Sequence[str] = ()
    full: tuple[int, str] | None = None
    more: Sequence[tuple[str, int]] = ()
    batches: Mapping[str, tuple[int, str]] = {}
    notes: Mapping | None = None


def _commit_key(version: int) -> str:
    return f"{_COMMITS}/{version:010}.json"


def _read_files(
    root: str, schema: pa.Schema, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    tree = FileTree(root)
    for key in (key for batch in batches for key in batch["key"].to_pylist()):
        with tree.open(key) as file:
            for record_batch in pq.ParquetFile(
                file, coerce_int96_timestamp_unit="us"
            ).iter_batches():
                yield record_batch.select(schema.names).cast(schema)


@dataclass(frozen=True)
class Table:
    """A table at ``path`` that supports merges if it has a ``key``, and appends otherwise.

    ``base`` is a read-only DataFrame of initial rows, such as an export. Compaction sorts appended rows by
    ``cluster_by``, which enables data skipping for filters on those columns.
    """

    spark: SparkSession
    path: str
    schema: str
    key: Sequence[str] = ()
    base: DataFrame | None = None
    cluster_by: Sequence[str] = ()

    @classmethod
    def like(cls, df: DataFrame, path: str) -> "Table":
        """Return a table at ``path`` with a nullable version of the DataFrame's schema."""
        return cls(df.sparkSession, path, df.schema.toNullable().toDDL())

    @cached_property
    def columns(self) -> list[str]:
        """The column names, in order."""
        return StructType.fromDDL(self.schema).names

    def is_new(self) -> bool:
        """Return whether the table has neither a base nor a committed write."""
        return self.base is None and not self._latest().number

    def notes(self) -> Mapping | None:
        """Return the writer metadata stored with the latest commit, if any."""
        return self._latest().notes

    def read(self) -> DataFrame:
        """Return a snapshot of the table. Later writes do not affect the returned DataFrame."""
        latest = self._latest()
        if latest.full:
            df = self._scan(self.schema, latest.full[1]).select(*self.columns)
        else:
            df = empty_df(self.spark, self.schema) if self.base is None else self.base
        folders = [folder for folder, _ in latest.more]
        if not folders:
            return df
        return (
            self._apply_merges(df, folders)
            if self.key
            else df.unionByName(self._scan(self.schema, *folders))
        )

    def stream(self) -> DataFrame:
        """Stream the current snapshot and all later appends by following the commit log, emitting each row once."""
        if self.key:
            raise ValueError(
                "a table with a key changes its rows, so it cannot be streamed"
            )
        root, (start_version, _) = as_uri(self.path), self._latest().full or (0, None)
        if not start_version and not self._tree.exists(_commit_key(0)):
            # Commit 0 holds a copy of the base. Only streams read it, so writing it cannot conflict with the writer.
            added_files = (
                () if self.base is None else self._files_of(self._write(self.base))
            )
            self._tree.write(
                _commit_key(0),
                [json.dumps(_Commit(added=added_files)._asdict()).encode()],
            )
        commits_df = self.spark.readStream.schema(
            "number BIGINT, added ARRAY<STRING>"
        ).json(f"{root}/{_COMMITS}")
        files_df = commits_df.where(F.col("number") >= start_version).select(
            F.explode("added").alias("key")
        )
        read_fn = partial(
            _read_files, root, to_arrow_schema(StructType.fromDDL(self.schema))
        )
        return files_df.repartition(get_fan_out_tasks(self.spark), "key").mapInArrow(
            read_fn, self.schema
        )

    def replace(self, df: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
        """Overwrite the table with ``df`` and return the stored rows."""
        latest = self._latest()
        folder = self._write(df.select(*self.columns), partition_by)
        self._commit(latest._replace(full=(latest.number + 1, folder), more=()), folder)
        return self.read()

    def append(
        self,
        df: DataFrame,
        batch_id: BatchId | None = None,
        notes: Mapping | None = None,
    ) -> DataFrame:
        """Append rows and return them as stored. Replaying a stream's last ``batch_id`` writes nothing.

        Whenever the last few folders hold the same number of appends, they are compacted into one. The folder count
        and write amplification therefore grow only logarithmically with the number of appends.
        """
        if self.key:
            raise ValueError("a table with a key takes merges, not appends")
        latest = self._latest()
        fan_in = _FOLDERS_PER_COMPACTION
        if (
            batch_id
            and (last_batch := latest.batches.get(batch_id.stream))
            and last_batch[0] == batch_id.number
        ):
            return self._scan(self.schema, last_batch[1])
        folder = self._write(df.select(*self.columns))
        deltas = [*latest.more, (folder, 1)]
        while len(deltas) >= fan_in and deltas[-fan_in][1] == deltas[-1][1]:
            combined_df = self._scan(
                self.schema, *(name for name, _ in deltas[-fan_in:])
            )
            compacted_df = (
                combined_df.orderBy(*self.cluster_by)
                if self.cluster_by
                else combined_df.hint("rebalance")
            )
            deltas[-fan_in:] = [(self._write(compacted_df), fan_in * deltas[-1][1])]
        batches = (
            {**latest.batches, batch_id.stream: (batch_id.number, folder)}
            if batch_id
            else latest.batches
        )
        self._commit(latest._replace(more=deltas, batches=batches), folder, notes)
        return self._scan(self.schema, folder)

    def merge(self, changes_df: DataFrame, delete: Column | None = None) -> None:
        """Upsert one row per key, or delete the key where ``delete`` is true.

        Only the changes are written, so the cost scales with their size rather than the table's. The table is
        periodically rewritten in full to keep reads fast.
        """
        if not self.key:
            raise ValueError("a table without a key takes appends, not merges")
        flagged_df = changes_df.select(
            *self.columns, (F.lit(False) if delete is None else delete).alias(_DELETED)
        )
        if self.is_new():
            self.replace(flagged_df.where(~F.col(_DELETED)))
            return
        latest = self._latest()
        folder = self._write(flagged_df)
        self._commit(latest._replace(more=[*latest.more, (folder, 1)]), folder)
        if len(latest.more) + 1 >= _MERGES_PER_REWRITE:
            self.replace(self.read())

    def replace_groups(self, groups_df: DataFrame, df: DataFrame) -> None:
        """Replace all rows in the given groups with ``df``. Groups are identified by a subset of the key columns."""
        existing_df = self.read().join(groups_df, groups_df.columns, "left_semi")
        deletes_df = existing_df.join(df, list(self.key), "left_anti").withColumn(
            _DELETED, F.lit(True)
        )
        upserts_df = df.select(*self.columns, F.lit(False).alias(_DELETED))
        self.merge(upserts_df.unionByName(deletes_df), F.col(_DELETED))

    def _apply_merges(self, base_df: DataFrame, folders: list[str]) -> DataFrame:
        schema = f"{self.schema}, {_DELETED} BOOLEAN"
        delta_dfs = (
            self._scan(schema, folder).withColumn("_write", F.lit(n))
            for n, folder in enumerate(folders)
        )
        latest_changes_df = (
            reduce(DataFrame.unionByName, delta_dfs)
            .groupBy(*self.key)
            .agg(F.max_by(F.struct(*self.columns, _DELETED), "_write").alias("row"))
            .select("row.*")
        )
        upserts_df = latest_changes_df.where(~F.col(_DELETED)).drop(_DELETED)
        return upserts_df.unionByName(
            base_df.join(latest_changes_df, list(self.key), "left_anti")
        )

    def _scan(self, schema: str, *folders: str) -> DataFrame:
        root = as_uri(self.path)
        return self.spark.read.schema(schema).parquet(
            *(f"{root}/{folder}" for folder in folders)
        )

    @cached_property
    def _tree(self) -> FileTree:
        return FileTree(self.path)

    def _write(self, df: DataFrame, partition_by: Sequence[str] = ()) -> str:
        folder = f"rows-{uuid.uuid4().hex}"
        df.write.partitionBy(*partition_by).parquet(f"{as_uri(self.path)}/{folder}")
        return folder

    def _files_of(self, folder: str) -> list[str]:
        paths = (entry.path for entry in self._tree.children(folder))
        return [
            path
            for path in paths
            if not path.startswith((f"{folder}/_", f"{folder}/."))
        ]

    def _latest(self) -> _Commit:
        """Read ``latest.json`` to avoid a listing, then probe for newer commits in case a writer left it stale."""
        latest = _Commit(**self._tree.read_json(_LATEST) or {})
        while next_commit := self._tree.read_json(_commit_key(latest.number + 1)):
            latest = _Commit(**next_commit)
        return latest

    def _commit(
        self, new_state: _Commit, folder: str, notes: Mapping | None = None
    ) -> None:
        commit = new_state._replace(
            number=new_state.number + 1, added=self._files_of(folder), notes=notes
        )
        for key in (_commit_key(commit.number), _LATEST):
            self._tree.write(key, [json.dumps(commit._asdict()).encode()])
