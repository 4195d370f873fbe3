"""Test that operators pass unused columns through unchanged, regardless of name or type."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from pixledger.llm.bpe import BytePairTokenizer
from pixledger.llm.fingerprints import compare_versions
from pixledger.llm.html_text import extract_text
from pixledger.llm.language_id import fit_language_identifier
from pixledger.llm.near_dedup import drop_near_duplicates
from pixledger.llm.quality import fit_quality_classifier
from pixledger.llm.secret_scan import redact_secrets
from pixledger.llm.substring_dedup import remove_repeated_passages
from tests.llm.support import make_documents_df, random_text

INTERNAL_COLUMN_NAMES = "id ID block Report source hash node contested goes column_0 _word _bits spared label offset".split()
EXTRA_COLUMNS = [
    *((name, f"'{name}'") for name in INTERNAL_COLUMN_NAMES),
    ("meta.url", "'dotted'"),
    ("back`tick and space", "1"),
    ("twice", "1"),
    ("twice", "2"),
    ("headers", "map('a', array(doc_id))"),
    ("nothing", "NULL"),
    ("far", "timestamp_micros(253402300799000000)"),
    ("price", "CAST(1.5 AS DECIMAL(38, 9))"),
    ("json", "parse_json('{\"a\": 1}')"),
    ("pair", "named_struct('a', 1, 'a', 2)"),
    ("months", "INTERVAL 14 MONTH"),
    ("not_utf8", "CAST(X'61FF' AS STRING)"),
]

OPERATORS = {
    "substring_dedup": remove_repeated_passages,
    "near_dedup": drop_near_duplicates,
    "html": lambda docs: extract_text(docs, html_col="text"),
    "secrets": redact_secrets,
    "bpe": lambda docs: BytePairTokenizer().round_trip(docs),
    "fingerprints": lambda docs: docs.withColumn(
        "compared", compare_versions("text", "text")
    ),
    "language": lambda docs: fit_language_identifier(docs, lang_col="label").predict(
        docs
    ),
    "quality": lambda docs: fit_quality_classifier(
        docs, docs.select("doc_id", F.lit(1).alias("quality"))
    ).score(docs),
}


@pytest.fixture(scope="module")
def docs(spark):
    base_df = make_documents_df(spark, [random_text(0, 60), random_text(1, 60), None])
    return base_df.select(
        "*", *(F.expr(sql_expr).alias(name) for name, sql_expr in EXTRA_COLUMNS)
    )


def leading_columns(df, num_columns: int) -> tuple[list, list]:
    """Return the dtypes and hex-encoded string values of the first ``num_columns`` columns, omitting text values."""
    positional_df = df.toDF(*map(str, range(len(df.columns))))
    hex_df = positional_df.select(
        *(F.hex(F.col(str(i)).cast("string")) for i in range(num_columns) if i != 1)
    )
    return df.dtypes[:num_columns], sorted(
        map(tuple, hex_df.collect()), key=lambda row: row[0]
    )


@pytest.mark.parametrize("name", OPERATORS)
def test_operators_preserve_extra_columns(docs, name):
    num_columns = len(docs.columns)
    assert leading_columns(OPERATORS[name](docs), num_columns) == leading_columns(
        docs, num_columns
    )


@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_stages_preserve_extra_columns(spark, docs, name, tmp_path):
    docs.select("doc_id", F.lit(1).alias("quality")).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    result = dict(corpus_pipeline.STAGES)[name](spark, docs, str(tmp_path))
    num_columns = len(docs.columns)
    if name == "packing":
        assert result.count() == docs.count()
    else:
        assert result.dtypes == docs.dtypes and leading_columns(
            result, num_columns
        ) == leading_columns(docs, num_columns)


@pytest.mark.parametrize("name", ["substring_dedup", "near_dedup", "secrets"])
def test_column_resolution_is_case_insensitive(spark, name):
    mixed_case_df = make_documents_df(
        spark, [random_text(0, 60), random_text(1, 60)]
    ).toDF("DOC_ID", "Text")
    assert OPERATORS[name](mixed_case_df).count() == 2
