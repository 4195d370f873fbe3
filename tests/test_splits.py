"""Tests for slice and split assignment: exact counts, stability, and parity with an in-memory shuffle."""

import math
import re

import pytest

from pixledger.operators.permutation import permutation_split
from pixledger.queries.building import (
    STRATIFIED_SPLIT_SQL,
    approx_release_plan,
    reproduce_original_split,
)
from tests.support import make_df, rows, run_sql, split_in_memory


def images(spark, **class_counts):
    paths = [
        (f"raw_data/{class_name}/{n:05}.jpg", class_name)
        for class_name, count in class_counts.items()
        for n in range(count)
    ]
    return make_df(spark, paths, "file_path STRING, class STRING")


def test_hash_split_assigns_every_image_in_edge_case_data(spark, odd_dir):
    plan = rows(approx_release_plan(spark, odd_dir))
    assert [path for path, *_ in plan] == sorted(
        run_sql(STRATIFIED_SPLIT_SQL, odd_dir)["file_path"].to_pylist()
    )
    assert all(
        slice_number in (1, 2, 3, 4) and split in ("train", "test")
        for *_, slice_number, split in plan
    )


def test_original_split_follows_saved_listing_order(spark, odd_dir):
    listed_paths = run_sql(
        "SELECT file_path FROM raw_listing ORDER BY list_position", odd_dir
    )[0].to_pylist()
    existing_paths, plan = (
        set(run_sql("SELECT file_path FROM raw_files", odd_dir)[0].to_pylist()),
        {},
    )
    for class_name in ("good", "defective"):
        plan |= split_in_memory(
            [
                path
                for path in listed_paths
                if re.fullmatch(rf"raw_data/{class_name}/[^/]*\.jpg", path)
            ]
        )
    assignments = [
        (path, first_release, split, path in existing_paths)
        for path, (first_release, split) in plan.items()
        if first_release
    ]
    expected = sorted(
        (release, *assignment)
        for assignment in assignments
        for release in range(assignment[1], 5)
    )
    releases_df = reproduce_original_split(spark, odd_dir)
    assert (
        rows(releases_df, "release", "file_path", "slice", "split", "present")
        == expected
    )
