"""Tests for the storage layer: files, buckets, tables, the version log and the Kafka topic."""

import errno
import hashlib
import json
import os
import sys
from functools import partial

import pytest
from hypothesis import given
from hypothesis import strategies as st
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from pixledger.operators.changes import change_events
from pixledger.plans import capture
from pixledger.schemas import CHANGE_RECORDS_SCHEMA, LISTING_SCHEMA
from pixledger.sources.buckets import Bucket, with_location, read_raw_files
from pixledger.sources.contents import (
    content_hashes,
    has_content,
    read_objects,
    with_header,
)
from pixledger.sources.documents import read_document_entries
from pixledger.sources.files import (
    FileTree,
    as_uri,
    for_each_file,
    path_to_key,
    key_to_path,
)
from pixledger.sources.tables import BatchId, Table
from pixledger.sources.topic import from_kafka_columns, to_kafka_columns
from pixledger.sources.version_log import FileLog, JdbcLog
from pixledger.streaming.runner import run_available_now, to_parquet
from tests.support import (
    timestamp_at,
    make_change_event,
    read_files,
    make_df,
    make_jpeg,
    make_jpeg_segment,
    objects,
    make_change_record,
    rows,
    write_files,
)

KEY_VALUE_SCHEMA = "k INT, v STRING"
ENTRIES_SCHEMA = "path STRING, created_at TIMESTAMP, position BIGINT"


@given(
    st.lists(
        st.sampled_from(["", ".", "..", "_$", "_$+", "_$=x", "%2F", "é" * 200])
        | st.text(),
        min_size=1,
    )
)
def test_key_to_path_is_safe_and_reversible(segments):
    key = "/".join(segments)
    path = key_to_path(key)
    assert path_to_key(path) == key
    assert all(
        name not in ("", ".", "..") and "\0" not in name for name in path.split("/")
    )
    assert all(len(name.encode()) <= 255 for name in path.split("/"))


def test_key_to_path_leaves_regular_keys_unchanged():
    key = 'version_1/train/good/._검수 "50%" [b]+.jpg'
    assert key_to_path(key) == key


def test_link_is_idempotent_and_overwrite_does_not_affect_linked_keys(tmp_path):
    write_files(tmp_path, {"a": b"new", "v/taken": b"old"})
    tree = FileTree(str(tmp_path))
    assert all(tree.link(key, tree, "a") for key in ("v/taken", "w/free") * 2)
    assert (tmp_path / "a").stat().st_nlink == 3
    tree.write("a", [b"later"])
    assert read_files(tmp_path) == {"a": b"later", "v/taken": b"new", "w/free": b"new"}


def test_failed_link_leaves_files_unchanged(tmp_path, monkeypatch):
    def raise_cross_device_error(*_):
        raise OSError(errno.EXDEV, os.strerror(errno.EXDEV))

    write_files(tmp_path, {"a": b"1"})
    tree = FileTree(str(tmp_path))
    assert not FileTree("mock:///").link("b", tree, "a") and not tree.link(
        "b", tree, "absent"
    )
    monkeypatch.setattr(os, "link", raise_cross_device_error)
    assert not tree.link("b", tree, "a")
    assert read_files(tmp_path) == {"a": b"1"}


def test_modifying_pooled_key_does_not_affect_other_keys(tmp_path):
    tree = FileTree(f"{tmp_path}/bucket")
    pool = FileTree(f"{tmp_path}/pool")
    assert all(
        tree.write_pooled(key, b"same", pool, micros)
        for micros, key in enumerate(["a", "v/b", "v/c", "v/w/d"])
    )
    tree.set_modified("v/b", 7)
    assert [tree.stat(key) for key in ("a", "v/b", "v/c")] == [(4, 0), (4, 7), (4, 2)]
    tree.write("a", [b"first"])
    tree.write("v/c", [b"later"])
    assert not tree.link("e", tree, "v/w/d")
    tree.copy("e", tree, "v/w/d")
    expected = {
        "a": b"first",
        "v/b": b"same",
        "v/c": b"later",
        "v/w/d": b"same",
        "e": b"same",
    }
    assert read_files(tmp_path / "bucket") == expected


@pytest.mark.parametrize("refused", ["link", "symlink"])
def test_pooled_write_falls_back_to_regular_files_when_linking_fails(
    tmp_path, monkeypatch, refused
):
    def raise_permission_error(*_):
        raise OSError(errno.EPERM, os.strerror(errno.EPERM))

    tree = FileTree(f"{tmp_path}/bucket")
    pool = FileTree(f"{tmp_path}/pool")
    assert not FileTree("mock:///").write_pooled("a", b"1", pool)
    monkeypatch.setattr(os, refused, raise_permission_error)
    assert tree.write_pooled("a", b"1", pool, 5) and tree.write_pooled(
        "b", b"1", pool, 6
    )
    assert [(tree.read(key), tree.stat(key)) for key in "ab"] == [
        (b"1", (1, 5)),
        (b"1", (1, 6)),
    ]
    assert not (tmp_path / "bucket/a").samefile(tmp_path / "bucket/b")


def test_non_pooled_symlinks_use_target_mtime(tmp_path):
    write_files(tmp_path, {"a": b"1"})
    (tmp_path / "b").symlink_to("a")
    (tmp_path / "c").symlink_to("absent")
    tree = FileTree(str(tmp_path))
    tree.set_modified("b", 5)
    assert {entry.path: tree.stat(entry.path) for entry in tree.children("")} == {
        "a": (1, 5),
        "b": (1, 5),
    }


def test_remote_store_supports_copy_write_list_and_read(tmp_path):
    write_files(tmp_path, {"source": b"abc"})
    remote = FileTree("mock:///")
    remote.copy("uploaded", FileTree(str(tmp_path)), "source")
    remote.copy("copied", remote, "uploaded")
    remote.write("streamed", iter([b"a", b"b"]))
    assert sorted(entry[:2] for entry in remote.children("")) == [
        ("copied", 3),
        ("streamed", 2),
        ("uploaded", 3),
    ]
    assert for_each_file(remote.read, ["copied", "absent"], ["mock:///"]) == [
        b"abc",
        None,
    ]


def test_object_store_does_not_escape_keys():
    remote = FileTree("mock:///")
    keys = ["_$~notes", "_$=x", "é" * 200, "version_1/"]
    for key in keys:
        remote.write(key, [b""])
    remote.copy("version_2/", remote, "version_1/")
    entries = (
        entry
        for directory in ("", "version_1", "version_2")
        for entry in remote.children(directory)
    )
    assert {entry.path for entry in entries if not entry.is_directory} == {
        *keys,
        "version_2/",
    }
    assert [remote.read(key) for key in (*keys, "absent/")] == [
        b"",
        b"",
        b"",
        b"",
        None,
    ]
    with pytest.raises(OSError, match="marker with content"):
        remote.write("version_3/", [b"content"])


@pytest.mark.parametrize("root", ["mock:///", None])
def test_interrupted_write_preserves_existing_content(tmp_path, root):
    def yield_chunk_then_fail():
        yield b"{cut"
        raise RuntimeError("a part is gone")

    tree = FileTree(root or str(tmp_path))
    tree.write("train.json", [b"{}"])
    with pytest.raises(RuntimeError):
        tree.write("train.json", yield_chunk_then_fail())
    assert [(entry.path, tree.read(entry.path)) for entry in tree.children("")] == [
        ("train.json", b"{}")
    ]


def test_path_without_scheme_resolves_to_default_filesystem(spark, tmp_path):
    hadoop_conf = spark.sparkContext._jsc.hadoopConfiguration()
    hadoop_conf.set("fs.viewfs.mounttable.cluster.link./stores", tmp_path.as_uri())
    hadoop_conf.set("fs.defaultFS", "viewfs://cluster/")
    try:
        assert as_uri("/stores/staging") == "viewfs://cluster/stores/staging"
    finally:
        hadoop_conf.set("fs.defaultFS", "file:///")
    assert as_uri("/stores/staging") == "file:/stores/staging"


def test_flat_directory_listing_distributes_stat_calls_across_tasks(spark, tmp_path):
    write_files(tmp_path, {f"raw_data/good/{n}": bytes(n) for n in range(60)})
    assert {
        entry.size for entry in FileTree(str(tmp_path)).children("raw_data/good")
    } == {None}
    listing_df = read_raw_files(spark, str(tmp_path))
    assert (
        rows(listing_df, "size_bytes") == [(n,) for n in range(60)]
        and len(listing_df.inputFiles()) == 3
    )


def test_document_reader_accepts_any_indentation_and_rejects_malformed_input(
    spark, tmp_path
):
    document = {
        "ver_Info": "v/",
        "annotation": {"data": [{"FilePath": "a"}, {"FilePath": "b"}]},
    }
    write_files(
        tmp_path / "whole",
        {f"{n}.json": json.dumps(document, indent=n).encode() for n in (None, 2, 4)},
    )
    assert (
        rows(read_document_entries(spark, f"{tmp_path}/whole/*"), "FilePath")
        == [("a",)] * 3 + [("b",)] * 3
    )
    for malformed in (b"{}", json.dumps(document).encode()[:-9]):
        write_files(tmp_path, {"broken.json": malformed})
        with pytest.raises((PySparkException, Py4JJavaError)):
            read_document_entries(spark, f"{tmp_path}/broken.json").collect()


def test_listing_is_recursive_and_deduplicates_nested_folders(spark, tmp_path):
    write_files(
        tmp_path, dict.fromkeys(["v1/a", "v1/x/y/z/deep", "v10/a", "v2/a", "top"], b"")
    )
    bucket = Bucket(spark, "b", f"file://{tmp_path}")
    assert rows(bucket.objects("v1/"), "object_key") == [("v1/a",), ("v1/x/y/z/deep",)]
    assert bucket.objects("absent/").isEmpty()
    folders_df = make_df(
        spark, [("v1/",), ("v1/x/",), ("absent/",), ("top/",)], "folder STRING"
    )
    assert rows(bucket.objects_covering(folders_df), "object_key") == [
        ("v1/a",),
        ("v1/x/y/z/deep",),
    ]


def test_files_override_snapshot_rows_with_same_key(spark, tmp_path):
    write_files(tmp_path, {"v/both": b"file", "v/new": b"file"})
    bucket = Bucket(
        spark, "b", str(tmp_path), objects(spark, {"v/both": b"row", "v/old": b"row"})
    )
    expected = {"v/both": b"file", "v/new": b"file", "v/old": b"row"}
    assert dict(rows(read_objects(bucket.objects()), "object_key", "body")) == expected
    objects_df = bucket.objects("v/")
    hashes_df = objects_df.select(
        "object_key", content_hashes(objects_df, "sha256", "md5")["sha256"]
    )
    assert dict(rows(hashes_df)) == {
        key: hashlib.sha256(body).hexdigest() for key, body in expected.items()
    }


def test_reads_inventory_file_headers_at_large_offsets(spark, tmp_path):
    write_files(
        tmp_path,
        {
            "far": make_jpeg(9, 7, before=make_jpeg_segment(0xE2, bytes(60_000)) * 4),
            "empty": b"",
        },
    )
    inventory_df = with_location(
        make_df(
            spark,
            [(key, 0, timestamp_at()) for key in ("far", "empty", "gone")],
            LISTING_SCHEMA,
        ),
        str(tmp_path),
    )
    headers = rows(with_header(inventory_df), "object_key", "has_body", "width")
    assert headers == [("empty", True, None), ("far", True, 9), ("gone", False, None)]
    assert rows(inventory_df.select("object_key", has_content(inventory_df))) == [
        row[:2] for row in headers
    ]


def test_raw_listing_includes_hidden_and_empty_files(spark, tmp_path):
    bodies = {
        "raw_data/good/_a (1).jpg": b"",
        "raw_data/good/old/.b.jpg": b"12",
        "raw_data/c": b"1",
    }
    write_files(tmp_path, {**bodies, "elsewhere": b""})
    file_sizes = rows(read_raw_files(spark, str(tmp_path)), "file_path", "size_bytes")
    assert dict(file_sizes) == {path: len(body) for path, body in bodies.items()}


def test_append_extends_base_and_is_idempotent_per_stream_and_batch(spark, tmp_path):
    table = Table(
        spark,
        str(tmp_path),
        KEY_VALUE_SCHEMA,
        base=make_df(spark, [(1, "base")], KEY_VALUE_SCHEMA),
    )
    initial_df = table.read()
    for stream_id, k in [("a", 2), ("a", 2), ("b", 2), ("a", 2), ("b", 3)]:
        assert rows(
            table.append(
                make_df(spark, [(k, stream_id)], KEY_VALUE_SCHEMA),
                BatchId(stream_id, k),
            )
        ) == [(k, stream_id)]
    assert rows(table.read()) == [(1, "base"), (2, "a"), (2, "b"), (3, "b")]
    assert rows(initial_df) == [(1, "base")]


def test_repeated_appends_keep_request_and_directory_counts_bounded(
    spark, tmp_path, monkeypatch
):
    table = Table(spark, str(tmp_path), KEY_VALUE_SCHEMA, cluster_by=["k"])
    request_counts = [0] * 50

    def count_calls(method):
        def wrapper(*args):
            request_counts[step] += 1
            return method(*args)

        return wrapper

    for name in ("children", "exists", "open", "write"):
        monkeypatch.setattr(FileTree, name, count_calls(getattr(FileTree, name)))
    for step in range(50):
        table.append(
            spark.sql(f"SELECT {step} AS k, 'v' AS v"), BatchId("stream", step)
        )
        table_df = table.read()
    assert max(request_counts) == request_counts[0]
    assert rows(table_df, "k") == [(k,) for k in range(50)]
    assert len({path.rpartition("/")[0] for path in table_df.inputFiles()}) == 8


@pytest.mark.parametrize("replaced", [False, True])
def test_table_stream_matches_batch_read(spark, tmp_path, replaced):
    schema = "k INT, at TIMESTAMP"
    table = Table(
        spark,
        str(tmp_path / "table"),
        schema,
        base=make_df(spark, [(0, timestamp_at(0.5))], schema),
    )
    table.append(make_df(spark, [(1, None)], schema))
    if replaced:
        table.replace(make_df(spark, [(2, timestamp_at(2))], schema))
    make_df(spark, [(3, timestamp_at())], schema).write.parquet(
        str(tmp_path / "table/rows-uncommitted")
    )
    for k in (4, 5):
        table.append(make_df(spark, [(k, timestamp_at(k))], schema))
        run_available_now(
            to_parquet(
                table.stream(), str(tmp_path / "copy"), str(tmp_path / "checkpoint")
            )
        )
        assert rows(spark.read.parquet(str(tmp_path / "copy"))) == rows(table.read())


def test_commit_is_visible_when_latest_pointer_is_stale(spark, tmp_path):
    table = Table(spark, str(tmp_path), KEY_VALUE_SCHEMA)
    table.append(make_df(spark, [(1, "a")], KEY_VALUE_SCHEMA))
    stale_pointer = (tmp_path / "latest.json").read_bytes()
    table.append(make_df(spark, [(2, "b")], KEY_VALUE_SCHEMA))
    write_files(tmp_path, {"latest.json": stale_pointer})
    assert rows(table.read()) == [(1, "a"), (2, "b")]


def test_merge_applies_upserts_and_deletes_across_compaction(spark, tmp_path):
    table, expected = Table(spark, str(tmp_path), KEY_VALUE_SCHEMA, key=["k"]), {}
    for step in range(19):
        changes = {step % 5: f"step {step}", (step + 2) % 5: None}
        table.merge(
            make_df(spark, changes.items(), KEY_VALUE_SCHEMA).coalesce(1),
            delete=F.col("v").isNull(),
        )
        expected = {k: v for k, v in (expected | changes).items() if v}
        if step in (3, 18):
            assert dict(rows(table.read())) == expected
    assert len({path.rpartition("/")[0] for path in table.read().inputFiles()}) == 3


def test_failed_write_leaves_table_unchanged(spark, tmp_path):
    table = Table(spark, str(tmp_path), KEY_VALUE_SCHEMA, key=["k"])
    table.replace(make_df(spark, [(1, "old")], KEY_VALUE_SCHEMA))
    make_df(spark, [(1, "unmarked")], KEY_VALUE_SCHEMA).write.parquet(
        str(tmp_path / "rows-uncommitted")
    )
    with pytest.raises(PySparkException):
        table.merge(
            spark.range(4).selectExpr(
                "int(id) AS k", "if(id < 3, 'new', raise_error('stop')) AS v"
            )
        )
    assert rows(table.read()) == [(1, "old")]
    table.merge(make_df(spark, [(2, "new")], KEY_VALUE_SCHEMA))
    assert rows(table.read()) == [(1, "old"), (2, "new")]


def test_reading_missing_log_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        FileLog(spark, str(tmp_path / "mistyped")).read()


@pytest.fixture(params=["files", "database"])
def empty_log(request, spark, tmp_path):
    if request.param == "files":
        return FileLog(spark, str(tmp_path)).create()
    # Derby ships with Spark and runs embedded in its JVM, so no database server is needed.
    url = f"jdbc:derby:memory:{tmp_path.name}"
    java = spark.sparkContext._jvm.java
    java.lang.System.setProperty("derby.stream.error.file", str(tmp_path / "derby.log"))
    connection = java.sql.DriverManager.getConnection(f"{url};create=true")
    columns = "id BIGINT GENERATED ALWAYS AS IDENTITY, path CLOB, created_at TIMESTAMP"
    connection.createStatement().execute(f"CREATE TABLE folder_log ({columns})")
    connection.close()
    return JdbcLog(spark, url, "folder_log")


def test_log_assigns_sequential_ids_in_position_order(spark, empty_log):
    assert rows(empty_log.read()) == []
    empty_log.append(
        make_df(
            spark,
            [("b/", timestamp_at(2), 2), ("버전/", timestamp_at(1), 1)],
            ENTRIES_SCHEMA,
        )
    )
    assert rows(
        empty_log.append(make_df(spark, [("c/", None, 1)], ENTRIES_SCHEMA))
    ) == [(3, "c/", None)]
    assert rows(empty_log.read()) == [
        (1, "버전/", timestamp_at(1)),
        (2, "b/", timestamp_at(2)),
        (3, "c/", None),
    ]


def test_log_rows_are_captured_exactly_once_after_crash(
    spark, empty_log, tmp_path, monkeypatch
):
    existing_df = make_df(
        spark,
        [make_change_record(70, make_change_event("c", 1, 5000, "old/"))],
        CHANGE_RECORDS_SCHEMA,
    )
    topic = Table(
        spark, str(tmp_path / "topic"), CHANGE_RECORDS_SCHEMA, base=existing_df
    )
    run_capture = partial(
        capture.capture_new_rows, empty_log, topic, str(tmp_path / "state")
    )
    original_publish = capture.publish_changes
    empty_log.append(make_df(spark, [("a/", timestamp_at(), 1)], ENTRIES_SCHEMA))
    with monkeypatch.context() as patch, pytest.raises(SystemExit):
        patch.setattr(
            capture,
            "publish_changes",
            lambda *args: (original_publish(*args), sys.exit()),
        )
        run_capture()
    empty_log.append(make_df(spark, [("b/", None, 1)], ENTRIES_SCHEMA))
    run_capture()
    run_capture()
    events = rows(change_events(topic.read()), "lsn", "record_offset", "op", "path")
    assert events == [
        (5000, 70, "c", "old/"),
        (5001, 71, "r", "a/"),
        (5002, 72, "c", "b/"),
    ]


def test_records_map_to_and_from_kafka_columns(spark):
    position_fields = "topic STRING, partition INT, offset BIGINT"
    kafka_schema = f"key BINARY, value BINARY, {position_fields}, timestamp TIMESTAMP, timestampType INT"
    records_df = from_kafka_columns(
        make_df(
            spark,
            [(None, b"v", "dbserver1.public.folder_log", 2, 9, timestamp_at(), 0)],
            kafka_schema,
        )
    )
    assert records_df.dtypes == make_df(spark, [], CHANGE_RECORDS_SCHEMA).dtypes
    assert rows(records_df) == [make_change_record(9, b"v", partition=2)]
    assert to_kafka_columns(records_df).columns == ["topic", "key", "value"]
