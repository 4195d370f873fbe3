"""Tests that queries match their reference SQL on sample, edge-case and empty data, and have scalable plans."""

import re
import sys

import pytest
from pyspark.sql import DataFrameWriter

from pixledger.models.label_baseline import image_features
from pixledger.operators.joins import prune_to_folders
from pixledger.queries import all_queries
from pixledger.reports.releases import split_overlap
from pixledger.sources.buckets import with_location
from pixledger.sources.dataset import read_table
from tests.support import (
    append_to_table,
    assert_matches_sql,
    make_numbered_images,
    make_object_rows,
    objects,
    rows,
    settings,
    write_files,
)

QUERIES = all_queries()
SQL_STATEMENTS = {
    name: getattr(sys.modules[query.__module__], f"{name.upper()}_SQL", None)
    for name, query in QUERIES.items()
}

# Only these jobs may shuffle the body column, and only for the objects they are about to write.
COPY_JOBS = {
    "build_release",
    "build_next_release",
    "publish_all_releases",
    "retry_failed_uploads",
}
# Only these queries need image bytes. All others must prune the body column.
BODY_READING_QUERIES = COPY_JOBS | {
    "image_dimensions",
    "lookup_object_metadata",
    "annotate_release",
    "annotation_documents",
    "backfill_annotations",
    "storage_growth",
    "resolution_profile",
    "layout_violations",
    "split_overlap",
    "release_diff",
    "unreleased_raw_files",
    "release_families",
    "label_baseline_model",
    "stream_new_releases",
    "stream_raw_intake",
}


@pytest.fixture
def explain_stored_steps(spark, monkeypatch):
    """Print the physical plan of each intermediate DataFrame that a query checkpoints or writes to Parquet."""
    df_class = type(spark.range(0))
    checkpoint = df_class.checkpoint
    parquet = DataFrameWriter.parquet
    monkeypatch.setattr(
        df_class, "checkpoint", lambda df: df.explain("formatted") or checkpoint(df)
    )
    monkeypatch.setattr(
        DataFrameWriter,
        "parquet",
        lambda writer, path: writer._df.explain("formatted") or parquet(writer, path),
    )


def find_plan_operators(plans: str, operator_name: str) -> list[str]:
    return re.findall(
        rf"^\(\d+\) {operator_name}.*?\n\n", plans, re.DOTALL | re.MULTILINE
    )


def find_body_shuffles(plans: str) -> list[str]:
    return [
        shuffle
        for shuffle in find_plan_operators(plans, "Exchange")
        if re.search(r"\bbody#", shuffle)
    ]


@pytest.mark.parametrize("name", [name for name, sql in SQL_STATEMENTS.items() if sql])
def test_query_matches_sql_on_edge_case_data(spark, odd_dir, name):
    assert_matches_sql(QUERIES[name](spark, odd_dir), SQL_STATEMENTS[name], odd_dir)


@pytest.mark.parametrize("name", QUERIES)
def test_query_handles_empty_input(spark, empty_dir, name):
    result_df = QUERIES[name](spark, empty_dir)
    if SQL_STATEMENTS[name]:
        assert_matches_sql(result_df, SQL_STATEMENTS[name], empty_dir)
    else:
        assert result_df.collect() == []


def test_headers_are_parsed_once_when_filtering_on_header_columns(
    spark, sample_dir, explain_stored_steps, capsys
):
    QUERIES["layout_violations"](spark, sample_dir)
    assert capsys.readouterr().out.count("array(body#") == 1
    image_features(read_table(spark, sample_dir, "served_objects")).explain("formatted")
    assert capsys.readouterr().out.count("array(body#") == 1


@pytest.mark.parametrize("count", [1, 100])
def test_folder_filter_is_pushed_down_for_any_folder_count(
    spark, tmp_path, capsys, count
):
    keys = [
        f"{prefix}_{n}/{name}"
        for prefix in ("staged", "version")
        for n in range(100)
        for name in ("", "\U0010ffff")
    ]
    append_to_table(
        tmp_path, "served_objects", make_object_rows(dict.fromkeys(keys, b""))
    )
    folders_df = spark.range(count).selectExpr("'version_' || id || '/' AS folder")
    pruned_df = prune_to_folders(
        read_table(spark, str(tmp_path), "served_objects"), folders_df
    )
    pruned_df.explain("formatted")
    assert (
        "GreaterThanOrEqual(object_key,"
        in find_plan_operators(capsys.readouterr().out, "Scan parquet")[0]
    )
    assert {row.object_key for row in pruned_df.collect()} == set(
        keys[200:][: 2 * count]
    )


def test_split_overlap_opens_only_files_with_duplicate_names(spark, tmp_path):
    bodies = {"v/train/good/a.jpg": b"1", "v/test/good/a.jpg": b"1"}
    write_files(tmp_path, bodies)
    # Opening a directory as a file would fail the job.
    (tmp_path / "v/test/good/alone.jpg").mkdir()
    listing_df = (
        objects(spark, bodies | {"v/test/good/alone.jpg": b""})
        .drop("body")
        .selectExpr("*", "'b' AS bucket")
    )
    assert rows(
        split_overlap(with_location(listing_df, str(tmp_path))), "name", "same_bytes"
    ) == [("a.jpg", True)]


def test_annotating_table_with_file_overlay_does_not_shuffle_body(
    spark, odd_dir, tmp_path, explain_stored_steps, capsys
):
    write_files(tmp_path, {"serving/version_2/test/good/later.jpg": b""})
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert (
            QUERIES["annotate_release"](spark, odd_dir, str(tmp_path))
            .filter("FilePath LIKE '%later%'")
            .count()
            == 1
        )
    assert not find_body_shuffles(capsys.readouterr().out)


def test_folder_filter_is_pushed_down_for_single_release(
    spark, sample_dir, explain_stored_steps, capsys
):
    QUERIES["annotate_release"](spark, sample_dir)
    (scan,) = [
        scan
        for scan in find_plan_operators(capsys.readouterr().out, "Scan parquet")
        if "body:binary" in scan
    ]
    assert "StringStartsWith(object_key," in scan


def test_build_from_table_does_not_shuffle_body(
    spark, tmp_path, explain_stored_steps, capsys
):
    append_to_table(
        tmp_path, "raw_files", make_object_rows(make_numbered_images(good=40))
    )
    assert (
        QUERIES["build_release"](spark, str(tmp_path))
        .filter("status = 'written'")
        .count()
        == 40
    )
    assert not find_body_shuffles(capsys.readouterr().out)
