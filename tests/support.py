"""Test data builders and helpers for comparing results."""

import json
import math
import struct
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from pixledger.schemas import DATASET_TABLES, OBJECTS_SCHEMA, RAW_FILES_SCHEMA

RATIOS = (0.15, 0.35, 0.20, 0.30)
START = datetime(2024, 12, 1, tzinfo=UTC)


def timestamp_at(seconds: float = 0, days: float = 0) -> datetime:
    """Return the timestamp at the given offset from ``START``."""
    return START + timedelta(days=days, seconds=seconds)


def make_jpeg_segment(marker: int, payload: bytes) -> bytes:
    return bytes([0xFF, marker]) + struct.pack(">H", len(payload) + 2) + payload


def make_jpeg(
    width: int = 64,
    height: int = 48,
    *,
    before: bytes = b"",
    marker: int = 0xC0,
    pixels: bytes = b"",
) -> bytes:
    """Build JPEG headers, with optional segments inserted ``before`` the frame header."""
    frame = make_jpeg_segment(
        marker, struct.pack(">BHHB", 8, height, width, 1) + b"\x01\x11\x00"
    )
    return (
        b"\xff\xd8"
        + make_jpeg_segment(0xE0, b"JFIF\0")
        + before
        + frame
        + make_jpeg_segment(0xDA, b"\0")
        + pixels
    )


def make_png(width: int, height: int) -> bytes:
    return b"\x89PNG\r\n\x1a\n\0\0\0\rIHDR" + struct.pack(">ii", width, height)


def make_gif(width: int, height: int) -> bytes:
    return b"GIF89a" + struct.pack("<HH", width, height)


def make_bmp(width: int, height: int) -> bytes:
    return b"BM" + bytes(16) + struct.pack("<ii", width, height)


def make_change_event(
    op: str, row_id: int, lsn: int, path: str | None = None, **overrides: int | None
) -> bytes:
    """Build the JSON payload of a CDC event committed ``lsn`` seconds after ``START``."""
    row = {"id": row_id, "path": path, "created_at": None, **overrides}
    row_images = (
        {"before": row, "after": None} if op == "d" else {"before": None, "after": row}
    )
    source = {"lsn": lsn, "ts_ms": int(timestamp_at(lsn).timestamp() * 1000)}
    return json.dumps(
        {**row_images, "source": source, "op": op}, ensure_ascii=False
    ).encode()


def make_change_record(
    offset: int, value: bytes | None, partition: int = 0, record_time: datetime = START
) -> tuple:
    """Build a row for the ``change_records`` table."""
    return offset, partition, "dbserver1.public.folder_log", None, value, record_time, 0


def make_arrow_table(rows: Iterable[tuple], schema: str) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def make_df(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    return spark.createDataFrame(
        make_arrow_table(rows, schema), StructType.fromDDL(schema)
    )


def make_object_rows(
    bodies: dict[str, bytes | None], modified_at: datetime = START
) -> list[tuple]:
    return [(key, len(body or b""), modified_at, body) for key, body in bodies.items()]


def objects(
    spark: SparkSession, bodies: dict[str, bytes], modified_at: datetime = START
) -> DataFrame:
    return make_df(spark, make_object_rows(bodies, modified_at), OBJECTS_SCHEMA)


def raw_files(spark: SparkSession, bodies: dict[str, bytes | None]) -> DataFrame:
    return make_df(spark, make_object_rows(bodies), RAW_FILES_SCHEMA)


def make_numbered_images(**class_counts: int) -> dict[str, bytes]:
    """Build the given number of distinct raw images per class, keyed by path."""
    return {
        f"raw_data/{class_name}/{class_name} ({number}).jpg": make_jpeg(
            number, len(class_name)
        )
        for class_name, count in class_counts.items()
        for number in range(1, count + 1)
    }


def split_in_memory(paths: list[str], seed: int = 42) -> dict[str, tuple]:
    """Map each path to a slice number and a train/test split.

    Slices are sized by ``RATIOS``. The first 20% of a seeded permutation of each slice is held out for testing.
    """
    plan = dict.fromkeys(paths, (None, None))
    remaining_paths = paths
    for slice_number, ratio in enumerate(RATIOS, 1):
        slice_size = math.floor(len(paths) * ratio)
        for rank, index in enumerate(
            np.random.RandomState(seed).permutation(slice_size)
        ):
            plan[remaining_paths[index]] = slice_number, (
                "test" if rank < slice_size / 5 else "train"
            )
        remaining_paths = remaining_paths[slice_size:]
    return plan


def append_to_table(data_dir: Path, table_name: str, rows: Iterable[tuple]) -> None:
    """Append rows to a dataset table as a new Parquet part file."""
    table_dir = data_dir / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    part_number = len(list(table_dir.iterdir()))
    pq.write_table(
        make_arrow_table(rows, DATASET_TABLES[table_name]),
        table_dir / f"part-{part_number}.parquet",
    )


def write_files(root: Path, bodies: dict[str, bytes]) -> None:
    for key, body in bodies.items():
        (root / key).parent.mkdir(parents=True, exist_ok=True)
        (root / key).write_bytes(body)


def read_files(root: Path) -> dict[str, bytes]:
    return {
        str(path.relative_to(root)): path.read_bytes()
        for path in root.rglob("*")
        if path.is_file()
    }


def get_mtimes(root: Path) -> dict[Path, int]:
    """Return the mtime of each file under ``root``, to detect writes even when the content is unchanged."""
    return {path: path.stat().st_mtime_ns for path in root.rglob("*") if path.is_file()}


def _sort_key(value: object) -> tuple:
    if isinstance(value, float):
        value = float(f"{value:.6g}")
    return value is not None, repr(value) if isinstance(value, dict) else value


def _sorted_rows(table: pa.Table) -> list[tuple]:
    values = zip(*(column.to_pylist() for column in table.columns))
    return sorted(values, key=lambda row: [_sort_key(value) for value in row])


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect all rows as sorted tuples, nulls first."""
    return _sorted_rows((df.select(*columns) if columns else df).toArrow())


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table_name in DATASET_TABLES:
            path = Path(data_dir) / f"{table_name}.parquet"
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(table_name)
        return connection.sql(sql).to_arrow_table()


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    actual = df.toArrow()
    expected = run_sql(sql, data_dir)
    assert actual.column_names == expected.column_names
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        normalized_values = (
            (
                expected_value
                if isinstance(value, float)
                and expected_value is not None
                and math.isclose(value, expected_value, abs_tol=1e-9)
                else value
            )
            for value, expected_value in zip(actual_row, expected_row)
        )
        assert tuple(normalized_values) == expected_row
    assert actual.num_rows == expected.num_rows


@contextmanager
def settings(spark: SparkSession, changed: dict[str, str]) -> Iterator[None]:
    """Temporarily override Spark session config, restoring the original values on exit."""
    original_conf = {key: spark.conf.get(key) for key in changed}
    try:
        for key, value in changed.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)
