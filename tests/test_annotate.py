"""Tests for writing, reading and updating annotation documents."""

import json

import pytest

from pixledger.errors import ReleaseError
from pixledger.operators.documents import (
    document_texts,
    parse_documents,
    read_annotations,
    validate_annotations,
)
from pixledger.queries import annotation, audits, changes
from pixledger.schemas import ENTRY_FIELDS
from pixledger.sources.buckets import Bucket
from pixledger.sources.documents import read_document_entries
from tests.odd_dataset import NON_EVENTS
from tests.support import (
    timestamp_at,
    objects,
    rows,
    settings,
    write_files,
)


def build_annotation_document(version: str, split: str, entries: list[tuple]) -> bytes:
    data = [dict(zip(ENTRY_FIELDS, entry)) for entry in entries]
    document = {"ver_Info": version, "type": split, "annotation": {"data": data}}
    return json.dumps(document, indent=4, ensure_ascii=False).encode()


def test_large_document_is_read_across_multiple_partitions(spark, tmp_path):
    entries = [
        (f'검수 {n}\n            {{"}}.jpg', n % 2, "b", "0B", "t", None)
        for n in range(120)
    ]
    write_files(
        tmp_path,
        {
            "long.json": build_annotation_document("v/", "train", entries),
            "empty.json": build_annotation_document("v/", "test", []),
        },
    )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "997"}):
        entries_df = read_document_entries(spark, f"{tmp_path}/*.json")
        assert entries_df.rdd.getNumPartitions() > 20
        assert rows(entries_df) == sorted(entries)


def test_documents_round_trip_on_edge_case_data(spark, odd_dir, tmp_path):
    written_df = annotation.annotation_documents(spark, odd_dir, str(tmp_path))
    texts_df = document_texts(
        Bucket(spark, "serving", str(tmp_path / "serving")).objects()
    )
    columns = ("position", "ver_Info", "type", *ENTRY_FIELDS)
    expected = rows(written_df.filter("position > 0"), "document_key", *columns)
    assert (
        rows(read_annotations(parse_documents(texts_df)), "object_key", *columns)
        == expected
    )
    validation_results = rows(
        validate_annotations(texts_df),
        "parsed",
        "header_ok",
        "repeated",
        "misfiled",
        "ordered",
    )
    assert (
        validation_results
        == [(True, True, 0, 0, True)]
        * written_df.select("document_key").distinct().count()
    )


def test_unmatched_manifest_rows_are_quarantined_or_raise_in_strict_mode(
    spark, odd_dir, tmp_path
):
    annotated_df = annotation.lookup_object_metadata(spark, odd_dir, str(tmp_path))
    missing = rows(
        annotated_df.filter("NOT found"), "FilePath", "label_value", "Bucket"
    )
    assert (
        missing
        and rows(spark.read.parquet(f"{tmp_path}/missing_objects/rows-*")) == missing
    )
    with pytest.raises(ReleaseError, match=f"without an object: {len(missing)}"):
        annotation.lookup_object_metadata(spark, odd_dir, strict=True)


def test_malformed_records_and_documents_are_quarantined_unchanged(
    spark, odd_dir, tmp_path
):
    changes.parse_change_events(spark, odd_dir, str(tmp_path))
    malformed = rows(
        spark.read.parquet(f"{tmp_path}/malformed_records/rows-*"), "record_value"
    )
    assert malformed == sorted((value,) for value in NON_EVENTS if value is not None)
    annotation.read_annotations(spark, odd_dir, str(tmp_path))
    unparsable = rows(
        spark.read.parquet(f"{tmp_path}/unparsable_documents/rows-*"), "object_key"
    )
    assert unparsable == [(f"broken{number}.json",) for number in (0, 2, 4, 5, 6)]


def test_routed_rows_manifests_and_violations_are_written(spark, odd_dir, tmp_path):
    annotation.route_by_split(spark, odd_dir, str(tmp_path))
    partitions = {path.name for path in tmp_path.glob("routed_manifest/*/type=*")}
    assert partitions == {"type=train", "type=test", "type=unrouted"}
    annotation.release_manifest(spark, odd_dir, str(tmp_path))
    assert {path.name for path in tmp_path.glob("release_manifest/*/type=*")} == {
        "type=train",
        "type=test",
    }
    violations_df = audits.layout_violations(spark, odd_dir, str(tmp_path))
    assert rows(spark.read.parquet(f"{tmp_path}/layout_violations/rows-*")) == rows(
        violations_df
    )
