"""Tests that streaming results are independent of micro-batch boundaries, arrival order and restarts."""

import json
from pathlib import Path
from shutil import copy

import pytest
from pyspark.errors import StreamingQueryException

from pixledger.operators.changes import change_events, latest_change_event
from pixledger.queries import streams
from pixledger.schemas import CHANGE_RECORDS_SCHEMA, DATASET_TABLES, VERSION_LOG_SCHEMA
from pixledger.session import checkpoint_as_table
from pixledger.sources.buckets import Bucket
from pixledger.sources.dataset import stream_table
from pixledger.sources.tables import Table
from pixledger.streaming.changes import (
    annotate_announced_folders,
    capture_log,
    entries_table,
)
from pixledger.streaming.runner import run_available_now, foreach_batch
from tests.support import (
    append_to_table,
    assert_matches_sql,
    timestamp_at,
    make_change_event,
    read_files,
    make_df,
    make_jpeg,
    make_change_record,
    rows,
    write_files,
)

TABLE_BACKED_STREAMS = [
    "stream_new_releases",
    "stream_log_mirror",
    "stream_staged_folders",
    "stream_raw_intake",
    "stream_upload_throughput",
    "stream_upload_sessions",
    "stream_announcement_check",
]


def add_source_files(source_dir: str, data_dir: Path, part: int) -> None:
    for name in DATASET_TABLES:
        (data_dir / f"{name}.parquet").mkdir(parents=True, exist_ok=True)
        part_pattern = "*" if name == "served_objects" else part
        for path in Path(source_dir, f"{name}.parquet").glob(
            f"part-{part_pattern}.parquet"
        ):
            copy(path, data_dir / f"{name}.parquet")


def crash_after_first_write(monkeypatch, query, *query_args) -> None:
    """Simulate a crash after a table commits a micro-batch but before the stream checkpoints it."""
    original_commit = Table._commit

    def commit_then_fail(*args, **kwargs):
        original_commit(*args, **kwargs)
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped"
    ):
        patch.setattr(Table, "_commit", commit_then_fail)
        query(*query_args)


@pytest.mark.parametrize("name", [*TABLE_BACKED_STREAMS, "stream_distinct_changes"])
def test_stream_resumes_without_data_loss_or_duplicates(
    spark, odd_dir, tmp_path, monkeypatch, name
):
    query = getattr(streams, name)
    query_args = (spark, str(tmp_path / "data"), str(tmp_path / "output"))
    add_source_files(odd_dir, tmp_path / "data", 1)
    query(*query_args)
    add_source_files(odd_dir, tmp_path / "data", 0)
    if name in TABLE_BACKED_STREAMS:
        crash_after_first_write(monkeypatch, query, *query_args)
    assert_matches_sql(
        query(*query_args), getattr(streams, f"{name.upper()}_SQL"), odd_dir
    )


def test_emits_exactly_one_change_event_per_log_row(spark, tmp_path, monkeypatch):
    log_rows = [
        (9, 'a "b" \\ 버전\n', timestamp_at(0.000001)),
        (-1, None, None),
        (3, "", timestamp_at()),
    ]
    query_args = spark, str(tmp_path), str(tmp_path / "output")
    append_to_table(tmp_path, "folder_log", log_rows[:1])
    crash_after_first_write(monkeypatch, streams.emit_change_events, *query_args)
    append_to_table(tmp_path, "folder_log", log_rows[1:])
    emitted = rows(streams.emit_change_events(*query_args))

    for (row_id, path, created_at), (_, topic, key, value, *decoded) in zip(
        sorted(log_rows), emitted, strict=True
    ):
        payload = json.loads(value)
        micros = created_at and round(created_at.timestamp() * 1e6)
        assert (topic, key) == ("dbserver1.public.folder_log", f'{{"id":{row_id}}}')
        assert payload["after"] == {"id": row_id, "path": path, "created_at": micros}
        assert (payload["before"], payload["transaction"], type(payload["ts_ms"])) == (
            None,
            None,
            int,
        )
        assert (payload["source"]["schema"], payload["source"]["table"]) == (
            "public",
            "folder_log",
        )
        assert (
            decoded == [payload["op"], path, micros, payload["source"]["lsn"]]
            and payload["op"] == "c"
        )
    lsns = [lsn for *_, lsn in emitted]
    assert lsns == sorted(set(lsns))


def test_late_events_do_not_revert_updates_or_deletes(spark, tmp_path):
    for batch in (
        [make_change_event("u", 1, 20, "new/"), make_change_event("d", 2, 30)],
        [make_change_event("c", 1, 10, "old/"), make_change_event("c", 2, 11, "x/")],
    ):
        append_to_table(
            tmp_path,
            "change_records",
            [
                make_change_record(json.loads(event)["source"]["lsn"], event)
                for event in batch
            ],
        )
        mirror_df = streams.stream_log_mirror(
            spark, str(tmp_path), str(tmp_path / "output")
        )
        assert rows(mirror_df, "id", "path") == [(1, "new/")]


def test_late_row_merges_adjacent_sessions(spark, tmp_path):
    batches = {(0, 600, 900.000001): [(0, 0), (600, 600)], (300, 300): [(0, 600)]}
    for start_times, sessions in batches.items():
        append_to_table(
            tmp_path,
            "upload_attempts",
            [
                (1, "k", 5, timestamp_at(start), None, True, None)
                for start in start_times
            ],
        )
        sessions_df = streams.stream_upload_sessions(
            spark, str(tmp_path), str(tmp_path / "output")
        )
        expected = [
            (timestamp_at(start), timestamp_at(end))
            for start, end in [*sessions, (900.000001, 900.000001)]
        ]
        assert rows(sessions_df, "session_start", "session_end") == expected


def test_reannounced_folder_refreshes_entries_from_current_files(spark, tmp_path):
    topic = Table(spark, str(tmp_path / "topic"), CHANGE_RECORDS_SCHEMA)
    entries = entries_table(spark, str(tmp_path / "e"))
    serving_bucket = Bucket(spark, "serving", str(tmp_path / "serving"))
    for offset, key in enumerate(["v/train/good/a.jpg", "v/test/good/b.jpg"]):
        write_files(tmp_path / "serving", {key: make_jpeg()})
        events = [
            make_change_event("u", 1, offset, "v/"),
            make_change_event("c", 2, offset, "retired/"),
        ]
        topic.append(
            make_df(
                spark,
                [
                    make_change_record(offset, event, n)
                    for n, event in enumerate(events)
                ],
                CHANGE_RECORDS_SCHEMA,
            )
        )
        run_available_now(
            annotate_announced_folders(
                topic.stream(), serving_bucket, entries, str(tmp_path / "checkpoint")
            )
        )
        assert rows(entries.read(), "FilePath") == [(key,)]
        (tmp_path / "serving" / key).unlink()
    documents = {
        key: json.loads(text)["annotation"]["data"]
        for key, text in read_files(tmp_path / "serving").items()
    }
    assert {key: len(data) for key, data in documents.items()} == {
        "v/train/train.json": 0,
        "v/test/test.json": 1,
    }


def test_two_streams_append_to_same_table_and_clean_up_temp_dirs(spark, tmp_path):
    table = Table(spark, str(tmp_path / "table"), VERSION_LOG_SCHEMA)
    temp_files = []

    def append_batch(batch_df, batch_id):
        checkpointed_df = checkpoint_as_table(batch_df)
        temp_files.extend(checkpointed_df.inputFiles())
        table.append(checkpointed_df, batch_id)

    for name in ("first", "second"):
        append_to_table(tmp_path / name, "folder_log", [(1, name, None)])
        run_available_now(
            foreach_batch(
                stream_table(spark, f"{tmp_path}/{name}", "folder_log"),
                append_batch,
                f"{tmp_path}/{name}/state",
            )
        )
    assert rows(table.read(), "path") == [("first",), ("second",)]
    assert temp_files and not any(
        Path(path.removeprefix("file:")).parent.exists() for path in temp_files
    )


def test_capture_continues_from_existing_topic_lsn_and_offset(spark, tmp_path):
    existing_df = make_df(
        spark,
        [make_change_record(1, make_change_event("c", 9, 5000, "old/"))],
        CHANGE_RECORDS_SCHEMA,
    )
    topic = Table(
        spark, str(tmp_path / "topic"), CHANGE_RECORDS_SCHEMA, base=existing_df
    )
    append_to_table(tmp_path, "folder_log", [(1, "new/", None)])
    run_available_now(
        capture_log(
            stream_table(spark, str(tmp_path), "folder_log"),
            topic,
            str(tmp_path / "checkpoint"),
        )
    )
    assert rows(latest_change_event(change_events(topic.read()))) == [
        (1, "new/", "c", 5001, 0, 2)
    ]


def test_log_mirror_quarantines_only_malformed_records(spark, tmp_path):
    valid_event = make_change_event("c", 1, 1, "v/")
    # These suffixes deliberately close or reopen any JSON wrapper a parser may add around the payload.
    suffixes = [b',null],"closed":true} junk', b',null],"x":[1', b"]}", b",{}", b" x"]
    malformed = [
        b"",
        b"\xff",
        valid_event[:-1],
        b'null],"items":[' + valid_event,
        *(valid_event + suffix for suffix in suffixes),
    ]
    records = [
        make_change_record(offset, value)
        for offset, value in enumerate([*malformed, None, b" " + valid_event + b"\n"])
    ]
    append_to_table(tmp_path, "change_records", records)
    assert rows(
        streams.stream_log_mirror(spark, str(tmp_path), f"{tmp_path}/output")
    ) == [(1, "v/", None, 1)]
    assert (
        rows(spark.read.parquet(f"{tmp_path}/output/rejected_records"))
        == records[: len(malformed)]
    )
