"""List directory trees in parallel, distributing directories across Spark tasks level by level."""

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import batched

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pixledger.session import checkpoint_as_table, get_fan_out_tasks, single_row_df
from pixledger.sources.files import DirectoryEntry, FileTree, as_uri

# Rows with a listing position are files, named by object key. Rows without one are directories still to be listed.
_FILE_METADATA_COLUMNS = ("size_bytes", "modified_micros", "listing_position")
_ROW_SCHEMA = pa.schema(
    [("name", pa.string()), *((name, pa.int64()) for name in _FILE_METADATA_COLUMNS)]
)
_ROWS_PER_BATCH = 10_000


def _to_record_batches(rows: Iterable[tuple]) -> Iterator[pa.RecordBatch]:
    return (
        pa.record_batch(list(zip(*chunk)), schema=_ROW_SCHEMA)
        for chunk in batched(rows, _ROWS_PER_BATCH)
    )


def _walk(tree: FileTree, directory: str, levels: float) -> Iterator[tuple]:
    for position, entry in enumerate(tree.children(directory), 1):
        if not entry.is_directory:
            yield tree.key_of(entry.path), entry.size, entry.modified, position
        elif levels > 1:
            yield from _walk(tree, entry.path, levels - 1)
        else:
            yield entry.path, None, None, None


def _expand_directories(
    root: str, levels: float, from_keys: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Pass file rows through and replace each directory row with its contents, up to ``levels`` deep."""
    tree = FileTree(root)
    for batch in batches:
        is_file = batch["listing_position"].is_valid()
        yield batch.filter(is_file).cast(_ROW_SCHEMA)
        names = batch["name"].filter(pc.invert(is_file)).to_pylist()
        directories = (
            [tree.path_of(name).rpartition("/")[0] for name in names]
            if from_keys
            else names
        )
        yield from _to_record_batches(
            row for directory in directories for row in _walk(tree, directory, levels)
        )


def _stat_files(
    root: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Fetch sizes and modification times missing from the listing, dropping files found to have been deleted."""
    tree = FileTree(root)
    for batch in batches:
        yield batch.filter(batch["size_bytes"].is_valid()).cast(_ROW_SCHEMA)
        rows_to_stat = batch.filter(batch["size_bytes"].is_null())
        files = zip(
            rows_to_stat["name"].to_pylist(),
            rows_to_stat["listing_position"].to_pylist(),
        )
        yield from _to_record_batches(
            (key, *stats, position)
            for key, position in files
            if (stats := tree.stat(key))
        )


def _find_first_file(
    tree: FileTree, directory: str
) -> tuple[str, DirectoryEntry] | None:
    """Find the file with the smallest key under a directory, pruning subdirectories that cannot contain it."""
    first_file, subdirectories = None, []
    for entry in tree.children(directory):
        key = tree.key_of(entry.path)
        if entry.is_directory:
            subdirectories.append((f"{key}/" if key == entry.path else "", entry.path))
        elif first_file is None or key < first_file[0]:
            first_file = key, entry
    for lower_bound, path in sorted(subdirectories):
        if first_file is None or lower_bound < first_file[0]:
            first_file = min(
                filter(None, (first_file, _find_first_file(tree, path))), default=None
            )
    return first_file


def _list_first_files(
    root: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    tree = FileTree(root)
    first_files = (
        _find_first_file(tree, directory)
        for batch in batches
        for directory in batch["name"].to_pylist()
    )
    return _stat_files(
        root,
        _to_record_batches(
            (key, entry.size, entry.modified, 1)
            for key, entry in filter(None, first_files)
        ),
    )


def _to_directory_rows(folders_df: DataFrame) -> DataFrame:
    return folders_df.select(
        F.col("folder").alias("name"),
        *(F.lit(None).cast("long").alias(n) for n in _FILE_METADATA_COLUMNS),
    )


def _to_object_rows(files_df: DataFrame) -> DataFrame:
    modified_at = F.timestamp_micros("modified_micros").alias("modified_at")
    return files_df.select(
        F.col("name").alias("object_key"), "size_bytes", modified_at, "listing_position"
    )


def list_objects(
    root: str, folders_df: DataFrame, fan_out: tuple[int, ...]
) -> DataFrame:
    """List ``object_key, size_bytes, modified_at`` for every file under the given ``folder`` prefixes.

    ``listing_position`` is a file's position in the store's listing of its directory.

    Each value in ``fan_out`` defines a stage that descends that many levels and then repartitions the directories
    it found; a final stage lists the rest. On a mounted store a listing returns only names, so the stat calls are
    distributed across all tasks. The result is checkpointed so that it stays stable while the job writes to the
    tree, and so that Spark knows its size when deciding whether to broadcast it.
    """
    root = as_uri(root)
    num_partitions = get_fan_out_tasks(folders_df.sparkSession)
    entries_df = _to_directory_rows(folders_df)
    for stage, levels in enumerate((*fan_out, float("inf"))):
        entries_df = entries_df.mapInArrow(
            partial(_expand_directories, root, levels, stage == 0), entries_df.schema
        ).repartition(num_partitions, "name")
    files_df = entries_df.dropDuplicates(["name"]).mapInArrow(
        partial(_stat_files, root), entries_df.schema
    )
    return checkpoint_as_table(_to_object_rows(files_df))


def list_first_objects(spark: SparkSession, root: str, prefix: str = "") -> DataFrame:
    """List the file with the smallest key in each top-level folder starting with ``prefix``, without checkpointing."""
    root = as_uri(root)
    root_df = _to_directory_rows(single_row_df(spark, folder=""))
    entries_df = root_df.mapInArrow(
        partial(_expand_directories, root, 1, False), root_df.schema
    )
    is_candidate = F.col("name").startswith(prefix) | F.col("name").startswith(
        FileTree.ESCAPED
    )
    folders_df = entries_df.filter(
        F.isnull("listing_position") & is_candidate
    ).repartition(get_fan_out_tasks(spark), "name")
    first_objects_df = _to_object_rows(
        folders_df.mapInArrow(partial(_list_first_files, root), root_df.schema)
    )
    return first_objects_df.filter(F.col("object_key").startswith(prefix)).drop(
        "listing_position"
    )
