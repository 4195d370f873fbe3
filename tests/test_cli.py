"""End-to-end CLI tests, from raw directories to release announcements."""

import json
import os

import pytest

from pixledger.cli import main
from tests.support import (
    read_files,
    make_numbered_images,
    rows,
    split_in_memory,
    write_files,
)

STORE_ARGS = (
    "--staging staging --serving serving --log log --outbox outbox --topic topic"
)


def run(command: str) -> int:
    return main(command.split())


@pytest.fixture(autouse=True)
def in_own_folder(spark, tmp_path, monkeypatch):
    monkeypatch.chdir(tmp_path)


@pytest.mark.parametrize("release", ["", "0", "5", "x"])
def test_build_rejects_invalid_release_number(release):
    with pytest.raises(SystemExit):
        run(f"build {release} --raw raw --staging staging")


def test_validation_failure_returns_nonzero_exit_code(tmp_path):
    write_files(
        tmp_path / "raw", {**make_numbered_images(good=20), "raw_data/good/a.jpg": b""}
    )
    assert run("build 1 --raw raw --staging staging --strict") == 1


def test_permutation_split_matches_in_memory_split_of_directory_listing(tmp_path):
    write_files(tmp_path / "raw", make_numbered_images(good=80))
    assert (
        run("build 4 --raw raw --staging staging --split permutation --plan plan") == 0
    )
    directory = tmp_path / "raw/raw_data/good"
    plan = split_in_memory(os.listdir(directory))
    held_out = {
        (directory / name).read_bytes()
        for name, (_, split) in plan.items()
        if split == "test"
    }
    assert set(read_files(tmp_path / "staging/split_ver_4/test").values()) == held_out


def test_release_pipeline_end_to_end(spark, tmp_path):
    write_files(tmp_path / "raw", make_numbered_images(good=40, defective=20))
    commands = [
        "build 1 --raw raw --staging staging --plan plan --attempts attempts",
        "build 2 --raw raw --staging staging --plan plan",
        "retry --raw raw --staging staging --attempts attempts",
        "init-log --log log",
        f"promote {STORE_ARGS} --verify",
        f"catch-up {STORE_ARGS}",
        "follow --topic topic --serving serving --state state --bucket-name followed",
        "annotate --serving serving --version version_2/ --bucket-name shop",
        "scan-raw --raw raw",
        "scan-log --log log",
        "scan-documents --serving serving",
    ]
    assert [run(command) for command in commands] == [0] * len(commands)

    served_files = read_files(tmp_path / "serving")
    v1_entries, v2_entries = (
        json.loads(served_files[f"version_{n}/train/train.json"])["annotation"]["data"]
        for n in (1, 2)
    )
    assert (
        len(v1_entries),
        v1_entries[0]["Bucket"],
        len(v2_entries),
        v2_entries[0]["Bucket"],
    ) == (6, "followed", 22, "shop")
    announced = rows(
        spark.read.parquet(f"{tmp_path}/outbox/rows-*"), "client_payload.folder_path"
    )
    assert announced == [("version_1",), ("version_2",)]


def test_pipeline_runs_with_inventory_and_change_data_capture(spark, tmp_path):
    write_files(tmp_path / "raw", make_numbered_images(good=20))
    assert run("inventory --inventory inventory --raw raw") == 0
    write_files(tmp_path / "raw", make_numbered_images(good=25))
    commands = [
        "build 4 --raw raw --staging staging --inventory inventory",
        "init-log --log log",
        "inventory --inventory inventory --staging staging",
        "promote --staging staging --serving serving --log log --outbox outbox --inventory inventory",
        "capture --log log --topic topic --state state",
        "inventory --inventory inventory --serving serving",
        "annotate --serving serving --topic topic --inventory inventory --bucket-name shop",
        "build-next --raw raw --staging staging --serving serving --log log",
    ]
    assert [run(command) for command in commands] == [0] * len(commands)
    assert [len(read_files(tmp_path / f"staging/split_ver_{n}")) for n in (4, 5)] == [
        20,
        25,
    ]
    assert b'"shop"' in (tmp_path / "serving/version_4/test/test.json").read_bytes()


def test_query_prints_and_writes_result(spark, sample_dir, tmp_path, capsys):
    assert (
        main(["query", "release_counts", "--data", sample_dir, "--output", "out"]) == 0
    )
    assert "defective" in capsys.readouterr().out
    assert (
        spark.read.parquet(f"{tmp_path}/out/results/release_counts/rows-*").count()
        == 16
    )
