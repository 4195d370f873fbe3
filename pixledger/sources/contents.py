"""Read object contents from inline bodies or external files.

An *objects* DataFrame stores bytes inline in ``body``, references files through ``location``, or mixes rows
of both kinds. These functions reduce the content columns to compact metadata. Operators call them before their
first shuffle, so image bytes are not sent over the network just to be inspected.
"""

import hashlib
from collections.abc import Callable, Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from pixledger.functions.images import image_header
from pixledger.sources.files import FileTree, FileTreeCache, as_uri, for_each_file
from pixledger.sources.headers import file_header

CONTENT_COLUMNS = ("body", "location")

_BODIES_PER_BATCH = 32


def file_location(root: Column | str, key: Column) -> Column:
    """Build a ``location`` struct that references the file at ``key`` under ``root``."""
    return F.struct(
        F.lit(as_uri(root) if isinstance(root, str) else root).alias("root"),
        key.alias("key"),
    )


def content_columns(objects_df: DataFrame) -> list[str]:
    """Return the names of the content columns present in the DataFrame."""
    return [name for name in CONTENT_COLUMNS if name in objects_df.columns]


def content_length(objects_df: DataFrame) -> Column:
    """Return the size in bytes, preferring the length of an inline body because its listed size may be wrong."""
    inline_lengths = [F.octet_length("body")] if "body" in objects_df.columns else []
    return F.coalesce(*inline_lengths, "size_bytes")


def _read_locations(
    read_fn: Callable, locations: pa.Array, tree_cache: FileTreeCache
) -> list:
    file_refs = locations.to_pylist()
    roots = (ref["root"] for ref in file_refs if ref)
    return for_each_file(
        lambda ref: ref and read_fn(tree_cache[ref["root"]], ref["key"]),
        file_refs,
        roots,
    )


def _make_file_udf(
    read_fn: Callable, result_type: pa.DataType
) -> Callable[[Column | str], Column]:
    """Build a UDF that applies ``read_fn(tree, key)`` to the file at each ``location``."""

    def read_files(locations: pa.Array) -> pa.Array:
        return pa.array(
            _read_locations(read_fn, locations, FileTreeCache()), result_type
        )

    # Nondeterministic because files can change. This also stops a filter on the result from reading them twice.
    return F.arrow_udf(read_files, from_arrow_type(result_type)).asNondeterministic()


def _apply_content_reader(
    objects_df: DataFrame,
    body_reader: Callable[[str], Column],
    file_reader: Callable[[str], Column],
) -> Column:
    """Call the matching reader with the name of each content column present, and coalesce the results."""
    readers = {"body": body_reader, "location": file_reader}
    return F.coalesce(*(readers[name](name) for name in content_columns(objects_df)))


def with_header(objects_df: DataFrame) -> DataFrame:
    """Replace the content columns with ``has_body``, ``format``, ``width`` and ``height``."""
    header_type = pa.struct(
        [("format", pa.string()), ("width", pa.int32()), ("height", pa.int32())]
    )
    header = _apply_content_reader(
        objects_df, image_header, _make_file_udf(file_header, header_type)
    )
    return (
        objects_df.withColumn("_header", header)
        .select("*", F.col("_header").isNotNull().alias("has_body"), "_header.*")
        .drop("_header", *CONTENT_COLUMNS)
    )


def _hash_file(algorithms: tuple[str, ...], tree: FileTree, key: str) -> tuple | None:
    data = tree.read(key)
    if data is None:
        return None
    return tuple(
        hashlib.new(name, data, usedforsecurity=False).hexdigest()
        for name in algorithms
    )


def content_hashes(objects_df: DataFrame, *algorithms: str) -> Column:
    """Return a struct of ``md5`` and/or ``sha256`` hex digests from one read, or null if there is no content."""

    def hash_body(body: str) -> Column:
        native_hashes = {"md5": F.md5(body), "sha256": F.sha2(body, 256)}
        return F.when(
            F.isnotnull(body),
            F.struct(*(native_hashes[name].alias(name) for name in algorithms)),
        )

    hashes_type = pa.struct([(name, pa.string()) for name in algorithms])
    return _apply_content_reader(
        objects_df,
        hash_body,
        _make_file_udf(partial(_hash_file, algorithms), hashes_type),
    )


def content_digest(objects_df: DataFrame) -> Column:
    """Return the 32-byte SHA-256 digest that operators use to compare contents for equality."""
    return F.unhex(content_hashes(objects_df, "sha256")["sha256"])


def _is_file_readable(tree: FileTree, key: str) -> bool:
    return tree.read(key, 0) is not None


def has_content(objects_df: DataFrame, condition: Column | None = None) -> Column:
    """Return whether the content is readable. Rows that fail ``condition`` return false without opening a file."""
    should_check = F.lit(True) if condition is None else condition
    is_readable_udf = _make_file_udf(_is_file_readable, pa.bool_())
    is_readable = _apply_content_reader(
        objects_df,
        lambda body: F.when(should_check & F.isnotnull(body), True),
        lambda location: is_readable_udf(F.when(should_check, F.col(location))),
    )
    return F.coalesce(is_readable, F.lit(False))


def _load_bodies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    tree_cache = FileTreeCache()
    for batch in batches:
        for start in range(0, batch.num_rows, _BODIES_PER_BATCH):
            chunk = batch.slice(start, _BODIES_PER_BATCH)
            bodies = pa.array(
                _read_locations(FileTree.read, chunk["location"], tree_cache),
                pa.binary(),
            )
            yield chunk.drop_columns("location").append_column("location", bodies)


def read_objects(objects_df: DataFrame) -> DataFrame:
    """Return the objects with all content loaded inline into ``body``."""
    if "location" not in objects_df.columns:
        return objects_df
    schema = (
        objects_df.drop("location")
        .withColumn("location", F.lit(None).cast("binary"))
        .schema
    )
    loaded_df = objects_df.mapInArrow(_load_bodies, schema)
    return loaded_df.withColumn("body", F.coalesce(*content_columns(loaded_df))).drop(
        "location"
    )
