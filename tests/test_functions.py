"""Tests for column functions, covering formatting and pattern-matching edge cases."""

import json
from datetime import UTC, datetime
from random import Random

import pytest
from pyspark.sql import functions as F

from pixledger.functions import keys, times
from pixledger.functions.images import parse_dimensions
from pixledger.functions.json_text import json_value, parse_strict_json_object
from tests.support import make_df, rows


def apply_to_values(spark, function, values, value_type="STRING"):
    """Apply a column function to each value and return a mapping from input to result."""
    input_df = make_df(spark, enumerate(values), f"n INT, value {value_type}")
    return dict(
        zip(
            values,
            (
                result
                for _, result in rows(input_df.select("n", function(F.col("value"))))
            ),
        )
    )


def utc_datetime(*parts: int) -> datetime:
    return datetime(*parts, tzinfo=UTC)


TEXT_CASES = {
    keys.top_folder: {"a/b/c": "a/", "a/": "a/", "/a": "/", "a": None, None: None},
    keys.directory_of: {"a/b/c": "a/b/", "a/": "a/", "a": "", "🔍/é": "🔍/"},
    keys.enclosing_directories: {
        "a": [""],
        "a/b/": ["", "a/", "a/b/"],
        "/a//b": ["", "/", "/a/", "/a//"],
    },
    keys.staged_version_number: {
        "split_ver_3/": 3,
        "split_ver_10": 10,
        "old_split_ver_007/": 7,
        "split_ver_2_old/": None,
        "split_ver_2/\n": None,
        f"split_ver_{'1' * 19}/": None,
        "version_4/": None,
    },
    keys.served_version_number: {
        "version_4/": 4,
        "a/version_4": 4,
        "version_4//": None,
        "/version3": None,
    },
    keys.served_folder_name: {
        "split_ver_007/": "version_007/",
        "split_ver_10": "version_10/",
        "split_ver_2_old/": "version_2/",
        "other/": "other/",
    },
    keys.trim_folder_slash: {"/v//": "/v", "v/ ": "v/ ", "//": None, "": None},
    keys.storage_folder: {
        "/version3": "version3/",
        "a//b//": "a//b/",
        "/": None,
        None: None,
    },
    keys.file_number: {
        "good (1).jpg": 1,
        "a (2) (30).jpg": 30,
        "007.jpg": 7,
        "x ( 5 ).jpg": 5,
        "x (5) .jpg": None,
        "good (1) copy.jpg": None,
        "x (٣).jpg": None,
        ".jpg": None,
    },
    times.parse_local_minute: {
        "2025-01-01-00:00": utc_datetime(2024, 12, 31, 15),
        "2024-03-10-02:30": utc_datetime(2024, 3, 9, 17, 30),
        "2023-02-29-10:00": None,
        "2024-01-01-24:00": None,
        "soon": None,
    },
    times.sent_time: {
        "준비 2025-02-01 09:00:01": utc_datetime(2025, 2, 1, 0, 0, 1),
        "2025-02-01 09:00:60": None,
        "2025-02-01 09:00:00 ": None,
        "": None,
    },
}


@pytest.mark.parametrize("function", TEXT_CASES, ids=lambda function: function.__name__)
def test_string_function_returns_expected_values(spark, function):
    assert (
        apply_to_values(spark, function, list(TEXT_CASES[function]))
        == TEXT_CASES[function]
    )


def test_release_file_name_zero_pads_without_truncating(spark):
    expected = {1: "good_00000001.jpg", 123456789: "good_123456789.jpg", None: None}
    assert (
        apply_to_values(
            spark,
            lambda n: keys.release_file_name(F.lit("good"), n),
            list(expected),
            "BIGINT",
        )
        == expected
    )


def test_rewrite_key_prefix_replaces_only_leading_folder(spark):
    rewritten_keys = apply_to_values(
        spark,
        lambda key: keys.rewrite_key_prefix(key, F.lit("a/"), F.lit("b/")),
        ["a/x/a/y"],
    )
    assert rewritten_keys == {"a/x/a/y": "b/x/a/y"}


def test_format_local_minute_ignores_session_time_zone_and_dst_gaps(spark):
    expected = {
        utc_datetime(2024, 9, 12, 12, 34, 56, 999_999): "2024-09-12-21:34",
        utc_datetime(2024, 12, 31, 15, 0, 59): "2025-01-01-00:00",
        utc_datetime(2024, 3, 9, 17, 30): "2024-03-10-02:30",
        None: None,
    }
    assert (
        apply_to_values(spark, times.format_local_minute, list(expected), "TIMESTAMP")
        == expected
    )


def test_parse_dimensions(spark):
    expected = {
        "64 * 48": [64, 48],
        "64*48": [None, None],
        "1234567890 * 1": [None, None],
    }
    assert (
        apply_to_values(
            spark, lambda text: F.array(*parse_dimensions(text)), list(expected)
        )
        == expected
    )


def test_strict_json_parser_accepts_only_a_single_valid_object(spark):
    # These invalid inputs are synthetic.
    invalid = [
        '{"a":1} x',
        '{"a":1}{"a":2}',
        '{"a":1},{"a":2}',
        '{"a":1}]}',
        '[{"a":1}]',
        "{'a':1}",
        '{"a":1,"b":[',
    ]
    invalid += ['{"a":"1"}', '{"a":1,"b":NaN}', "null", "", None]
    expected = {' {"a":1,"b":[]}\n': {"a": 1}, '{"A":1}': {"a": None}} | dict.fromkeys(
        invalid
    )
    assert (
        apply_to_values(
            spark,
            lambda text: parse_strict_json_object(text, "STRUCT<a: BIGINT>"),
            list(expected),
        )
        == expected
    )


def test_json_value_escapes_only_required_characters(spark):
    texts = ['[a "b" \\ c]', "검수 🔍", "tab\tline\n", "", None]
    assert apply_to_values(spark, json_value, texts) == {
        text: json.dumps(text, ensure_ascii=False) for text in texts
    }
