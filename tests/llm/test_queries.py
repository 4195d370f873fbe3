"""Tests for the built-in queries on a sample corpus."""

import hashlib
import re
import zlib

import duckdb
import pytest
from pyspark.sql import functions as F

from pixledger.llm import queries
from tests.llm.support import cluster_by_brute_force
from tests.support import rows


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def texts(spark, sample_dir) -> dict[int, str]:
    return dict(
        rows(
            queries.read_corpus_table(spark, sample_dir, "documents"), "doc_id", "text"
        )
    )


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.repeated_passages, queries.REPEATED_PASSAGES_SQL),
        (queries.nearest_embeddings, queries.NEAREST_EMBEDDINGS_SQL),
    ],
    ids=["repeated_passages", "nearest_embeddings"],
)
def test_query_matches_reference_sql(spark, sample_dir, query, sql):
    with duckdb.connect() as conn:
        for name in ("documents", "embeddings"):
            conn.read_parquet(f"{sample_dir}/{name}.parquet").create_view(name)
        expected = conn.sql(sql)
        result_df = query(spark, sample_dir)
        assert (result_df.columns, rows(result_df)) == (
            expected.columns,
            sorted(expected.fetchall()),
        )


def test_near_duplicates_match_brute_force(spark, sample_dir, texts):
    ids = list(texts)
    expected = [
        (doc_id, ids[root_index])
        for doc_id, root_index in zip(ids, cluster_by_brute_force(list(texts.values())))
    ]
    assert rows(queries.near_duplicates(spark, sample_dir)) == expected


def test_secret_spans_match_reference_regexes(spark, sample_dir, texts):
    rules_by_kind = {
        "assign": (
            r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
            2,
            12,
        ),
        "access": (r"AKIA[A-Z0-9]+", 0, 18),
        "hex": (r"[0-9a-f]+", 0, 16),
    }
    for doc_id, *counts, digest, reported_spans in rows(
        queries.secret_spans(spark, sample_dir)
    ):
        matches = sorted(
            (match.start(), kind, f"{kind}:{match.start()}:{match.end()}")
            for kind, (pattern, group, min_length) in rules_by_kind.items()
            for match in re.finditer(pattern, texts[doc_id])
            if len(match[group]) >= min_length
        )
        spans = [span for *_, span in matches]
        assert counts == [
            sum(match_kind == kind for _, match_kind, _ in matches)
            for kind in rules_by_kind
        ]
        assert digest == sha256(",".join(spans)) and set(spans) <= set(
            reported_spans.split(",")
        )


def test_token_round_trip_preserves_text(spark, sample_dir, texts):
    decoded = rows(
        queries.token_round_trip(spark, sample_dir), "doc_id", "decoded_sha256"
    )
    assert decoded == [(doc_id, sha256(text)) for doc_id, text in texts.items()]


def test_sequence_padding_is_under_one_percent(spark, medium_dir):
    pieces_df = queries.packed_pieces(spark, medium_dir)
    num_tokens, num_sequences = pieces_df.agg(
        F.sum("length"), F.countDistinct("sequence_id")
    ).first()
    assert 0.99 < num_tokens / num_sequences / 1024 <= 1


def test_page_texts_strips_markup_and_scripts(spark, sample_dir):
    assert (
        queries.page_texts(spark, sample_dir)
        .filter("text = '' OR text RLIKE '</p>|track\\\\(|&copy;'")
        .isEmpty()
    )


def test_language_accuracy_on_held_out_documents(spark, medium_dir):
    docs_df = queries.read_corpus_table(spark, medium_dir, "documents").select(
        "doc_id", "lang"
    )
    predictions = (
        queries.document_languages(spark, medium_dir).join(docs_df, "doc_id").collect()
    )
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2)
        for row in predictions
    )
    held_out = [row for row in predictions if row.held_out]
    assert sum(
        row.lang_pred == row.lang and not row.rejected for row in held_out
    ) > 0.95 * len(held_out)


def test_quality_accuracy_on_held_out_documents(spark, medium_dir):
    labels_df = queries.read_corpus_table(spark, medium_dir, "labels")
    predictions = (
        queries.document_quality(spark, medium_dir).join(labels_df, "doc_id").collect()
    )
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0)
        for row in predictions
    )
    held_out = [row for row in predictions if row.held_out]
    assert sum(row.predicted == row.quality for row in held_out) > 0.95 * len(held_out)
