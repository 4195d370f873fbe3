"""Tests for release promotion: trigger conditions, step ordering and crash recovery."""

import json
from pathlib import Path

import pytest

from pixledger.errors import ReleaseError
from pixledger.operators.changes import change_events, latest_change_event
from pixledger.operators.versions import detect_new_release
from pixledger.plans import promote
from pixledger.plans.publish import publish_all_releases, summarize_published_releases
from pixledger.queries import changes
from pixledger.schemas import OBJECTS_SCHEMA, VERSION_LOG_SCHEMA
from pixledger.sources.tables import Table
from tests.support import (
    timestamp_at,
    read_files,
    make_df,
    make_jpeg,
    objects,
    rows,
    write_files,
    get_mtimes,
)

RELEASE = {
    "train/good/a.jpg": make_jpeg(),
    "test/defective/_b.jpg": make_jpeg(3, 2),
    "notes.txt": b"",
}


class SimulatedCrash(Exception):
    """Raised to simulate a job being killed."""


def stop(*_):
    raise SimulatedCrash


@pytest.fixture
def stores(spark, tmp_path):
    write_files(tmp_path / "staging" / "split_ver_02", RELEASE)
    return promote.Stores.create_under(spark, str(tmp_path))


def assert_published_once(stores, tmp_path):
    served_files = read_files(tmp_path / "serving" / "version_02")
    assert (
        json.loads(served_files["test/test.json"])["annotation"]["data"][0][
            "Dimensions"
        ]
        == "3 * 2"
    )
    assert json.loads(served_files["train/train.json"])["ver_Info"] == "version_02/"
    assert RELEASE.items() <= served_files.items()
    assert rows(stores.log.read()) == [(1, "version_02/", timestamp_at())]
    assert rows(
        change_events(stores.topic.read()), "op", "id", "path", "created_at"
    ) == [("c", 1, "version_02/", timestamp_at())]
    ((event_type, payload),) = rows(stores.outbox.read())
    assert (event_type, payload["folder_path"]) == ("trigger_action", "version_02")
    assert payload["message"].endswith(". 2024-12-01 09:00:00")


@pytest.mark.parametrize(
    ("folder", "logged", "is_new"),
    [
        (None, "version_1/", False),
        ("split_ver_1/", None, True),
        ("split_ver_2/", "version_2/", False),
        ("split_ver_1/", "version_2/", False),
        ("split_ver_10/", "version_9/", True),
        ("split_ver_2_old/", "version_1/", False),
        ("split_ver_1/", "/version3", True),
    ],
)
def test_release_is_new_when_version_exceeds_last_logged_version(
    spark, folder, logged, is_new
):
    log_df = make_df(
        spark,
        (
            [(1, "version_99/", timestamp_at(9)), (2, logged, timestamp_at())]
            if logged
            else []
        ),
        VERSION_LOG_SCHEMA,
    )
    assert rows(
        detect_new_release(objects(spark, {folder: b""} if folder else {}), log_df),
        "is_new",
    ) == [(is_new,)]


def test_latest_folder_uses_first_key_mtime_and_breaks_ties_by_smallest_name(spark):
    mtimes = {
        "split_ver_1/a": timestamp_at(),
        "split_ver_1/z": timestamp_at(9),
        "split_ver_10/a": timestamp_at(5),
        "split_ver_9/a": timestamp_at(5),
    }
    staged_df = make_df(
        spark, [(key, 0, mtime, b"") for key, mtime in mtimes.items()], OBJECTS_SCHEMA
    )
    assert rows(
        detect_new_release(staged_df, make_df(spark, [], VERSION_LOG_SCHEMA)),
        "staged_folder",
    ) == [("split_ver_10/",)]


def test_promotion_publishes_exactly_once_after_crash_at_each_step(
    stores, tmp_path, monkeypatch
):
    for step in (
        "write_objects",
        "annotate_version",
        "log_folders",
        "emit_inserts",
        "_announce",
    ):
        with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
            patch.setattr(promote, step, stop)
            promote.promote_release(stores, timestamp_at())
        assert stores.outbox.is_new()
    promote.promote_release(stores, timestamp_at())
    assert_published_once(stores, tmp_path)

    mtimes_before = get_mtimes(tmp_path)
    assert promote.promote_release(stores) is None
    assert promote.resume_promotion(stores) is None
    assert get_mtimes(tmp_path) == mtimes_before


@pytest.mark.parametrize("step", ["emit_inserts", "_announce"])
def test_resume_completes_interrupted_release_before_newer_release(
    stores, tmp_path, monkeypatch, step
):
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(promote, step, stop)
        promote.promote_release(stores)
    write_files(tmp_path / "staging" / "split_ver_3", RELEASE)
    promote.resume_promotion(stores)
    assert rows(change_events(stores.topic.read()), "lsn", "path") == [
        (1, "version_02/"),
        (2, "version_3/"),
    ]
    assert rows(stores.outbox.read(), "client_payload.folder_path") == [
        ("version_02",),
        ("version_3",),
    ]


def test_repair_skips_annotation_documents(stores, tmp_path):
    write_files(
        tmp_path / "staging/split_ver_02",
        {"train/train.json": b"{}", "test/test.json": b"{}"},
    )
    write_files(tmp_path / "serving/version_02", {"train/train.json": b"the real one"})
    promote.repair_release_copies(stores.staging, stores.serving)
    assert read_files(tmp_path / "serving/version_02") == RELEASE | {
        "train/train.json": b"the real one"
    }


def test_failed_copy_aborts_job_before_version_log_is_written(stores, tmp_path):
    write_files(
        tmp_path, {"serving/version_02/train": b"a file where a directory is needed"}
    )
    for job in (promote.promote_release, promote.promote_skipped_releases):
        with pytest.raises(ReleaseError, match="failed writes: 1"):
            job(stores)
    assert (
        stores.log.read().isEmpty() and stores.topic.is_new() and stores.outbox.is_new()
    )


def test_logged_release_without_documents_is_not_announced(spark, stores, tmp_path):
    write_files(tmp_path / "serving" / "version_02", RELEASE)
    stores.log.append(
        make_df(
            spark,
            [("version_02/", timestamp_at(), 1)],
            "path STRING, created_at TIMESTAMP, position BIGINT",
        )
    )
    assert promote.promote_release(stores) is None
    assert stores.outbox.is_new()


def test_resume_writes_only_missing_or_changed_objects_and_deletes_nothing(
    stores, tmp_path
):
    served_dir = tmp_path / "serving" / "version_02"
    write_files(
        served_dir,
        {
            "train/good/a.jpg": make_jpeg(),
            "test/defective/_b.jpg": make_jpeg(2, 3),
            "extra": b"x",
        },
    )
    mtimes_before = get_mtimes(served_dir)
    actions = rows(
        promote.resume_promotion(stores, timestamp_at()).objects, "object_key", "action"
    )
    assert [action for _, action in actions] == ["extra", "copied", "replaced", "kept"]
    unmodified_files = {
        path.name
        for path, mtime in get_mtimes(served_dir).items()
        if mtimes_before.get(path) == mtime
    }
    assert unmodified_files == {"a.jpg", "extra"}
    assert_published_once(stores, tmp_path)


def test_skipped_releases_are_copied_and_logged_in_version_order(stores, tmp_path):
    write_files(
        tmp_path / "staging",
        {"split_ver_10/a": b"10", "split_ver_2/a": b"2", "split_ver_3_old/a": b""},
    )
    promote.promote_skipped_releases(stores)
    assert rows(stores.log.read(), "id", "path") == [
        (1, "version_02/"),
        (2, "version_2/"),
        (3, "version_10/"),
    ]
    expected = {f"version_02/{name}": body for name, body in RELEASE.items()}
    assert read_files(tmp_path / "serving") == expected | {
        "version_10/a": b"10",
        "version_2/a": b"2",
    }


@pytest.mark.parametrize(
    "job",
    [
        changes.resend_missed_changes,
    ],
)
def test_catch_up_job_is_idempotent(spark, odd_dir, tmp_path, job):
    job(spark, odd_dir, str(tmp_path))
    mtimes_before = get_mtimes(tmp_path)
    job(spark, odd_dir, str(tmp_path))
    assert mtimes_before and get_mtimes(tmp_path) == mtimes_before
