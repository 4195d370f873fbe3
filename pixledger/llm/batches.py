"""Shared helpers for processing Arrow columns as NumPy arrays in bounded-size slices inside Spark tasks."""

import uuid
from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    IntegerType,
    MapType,
    StructField,
    StructType,
    YearMonthIntervalType,
)

# Intermediate arrays are tens of times larger than the input text. This slice size keeps them in the CPU cache.
SLICE_BYTES = 2**20

# Estimated per-row overhead, so that empty rows also count towards the slice size.
ROW_BYTES = 256

_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 2**22


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to a few megabytes, unless the session already sets a limit.

    The JVM and the Python worker each hold several off-heap copies of a batch, and retain that memory afterwards.
    """
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, _BATCH_BYTES)


def value_bytes(values: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the data buffer and value offsets of a string or binary column. Nulls are treated as empty."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    if isinstance(values, pa.ChunkedArray):
        values = values.combine_chunks()
    if not len(values):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_column(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from the bytes of ``values``, split at the given element ``offsets``."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * values.itemsize),
        pa.py_buffer(values.view(np.uint8)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def list_column(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array from ``values``, split at ``offsets``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def matrix_column(matrix: np.ndarray) -> pa.Array:
    """Build an Arrow list array with one list per matrix row."""
    return list_column(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])


def struct_column(**fields: np.ndarray | pa.Array) -> pa.Array:
    """Build an Arrow struct array from equal-length columns."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert group sizes to start offsets, followed by the end offset of the last group."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def offsets_to_group_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the group id of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def expand_groups(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand group sizes into each element's group id and its index within the group."""
    offsets = sizes_to_offsets(sizes)
    group_ids = offsets_to_group_ids(offsets)
    return group_ids, np.arange(offsets[-1]) - offsets[group_ids]


def group_sums(
    values: np.ndarray, offsets: np.ndarray, dtype: type = np.int64
) -> np.ndarray:
    """Sum each group delimited by ``offsets``, which must span all values. Empty groups sum to 0."""
    sums = np.zeros(len(offsets) - 1, dtype)
    non_empty = np.diff(offsets) > 0
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty], dtype=dtype)
    return sums


def iter_row_slices(
    *columns: pa.Array, max_bytes: int = SLICE_BYTES, row_bytes: int = ROW_BYTES
) -> Iterator[slice]:
    """Yield row slices of about ``max_bytes`` over string or binary columns. Individual values are never split."""
    sizes = (
        sum(
            pc.binary_length(column).fill_null(0).to_numpy().astype(np.int64)
            for column in columns
        )
        + row_bytes
    )
    boundaries = np.flatnonzero(np.diff(np.cumsum(sizes) // max_bytes)) + 1
    return (
        slice(*bounds) for bounds in pairwise([0, *boundaries.tolist(), len(sizes)])
    )


def sliced_udf(
    func: Callable[..., pa.Array], return_type: str, **limits: int
) -> Callable[..., Column]:
    """Create an Arrow UDF that applies ``func`` to string or binary columns in slices from ``iter_row_slices``."""

    def apply(*columns: pa.Array) -> pa.Array:
        results = [
            func(*(column[row_slice] for column in columns))
            for row_slice in iter_row_slices(*columns, **limits)
        ]
        return pa.concat_arrays(results)

    apply.__name__ = func.__name__
    configure_arrow_batch_size(SparkSession.active())
    # The UDF is deterministic, but marking it nondeterministic stops a filter on its output from evaluating it twice.
    return F.arrow_udf(apply, return_type).asNondeterministic()


def sanitize_text(text: Column | str) -> Column:
    """Coerce text to valid UTF-8, as Python requires, and replace nulls with empty strings."""
    return F.coalesce(F.make_valid_utf8(text), F.lit(""))


def temp_column_name() -> str:
    """Generate a unique column name that will not collide with an input column."""
    return f"_{uuid.uuid4().int}"


def find_column_index(df: DataFrame, name: str) -> int:
    """Return the index of the named column, falling back to a case-insensitive match."""
    if name in df.columns:
        return df.columns.index(name)
    return [column.lower() for column in df.columns].index(name.lower())


def to_arrow_safe_type(data_type: DataType) -> DataType:
    """Return an Arrow-compatible type that casts losslessly to and from ``data_type``."""
    match data_type:
        case StructType(fields=fields):
            return StructType(
                [
                    StructField(str(i), to_arrow_safe_type(field.dataType))
                    for i, field in enumerate(fields)
                ]
            )
        case ArrayType(elementType=element):
            return ArrayType(to_arrow_safe_type(element))
        case MapType(keyType=key, valueType=value):
            return MapType(to_arrow_safe_type(key), to_arrow_safe_type(value))
        case YearMonthIntervalType():
            return IntegerType()
    return data_type


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add each field of ``struct`` as a top-level column, replacing any column of the same name."""
    temp_col = temp_column_name()
    df = df.withColumn(temp_col, struct)
    return df.withColumns(
        {field: F.col(temp_col)[field] for field in df.schema[temp_col].dataType.names}
    ).drop(temp_col)


def cache_per_worker[T](
    spark: SparkSession, factory: Callable[..., T], *args: object
) -> Callable[[], T]:
    """Broadcast ``args`` and return a function that tasks call to get ``factory(*args)``.

    The value is built lazily, once per Python worker, and cached for subsequent tasks.
    """
    broadcast = spark.sparkContext.broadcast({"arguments": args})

    def get_or_create() -> T:
        cache = broadcast.value
        if "built" not in cache:
            cache["built"] = factory(*cache["arguments"])
        return cache["built"]

    return get_or_create
