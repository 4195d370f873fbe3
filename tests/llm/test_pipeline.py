"""Tests that each corpus pipeline stage applies its transformation and leaves clean documents unchanged."""

from pathlib import Path

import pyarrow.parquet as pq

import corpus_pipeline
from tests.llm.support import replace_random_words, random_text
from tests.support import make_arrow_table, rows

DOCUMENTS_SCHEMA = "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT, n_words STRING, n_secrets STRING"


def write_corpus(data_dir: Path, texts: list[tuple], labels: list[tuple]) -> str:
    docs = [
        (doc_id, text, None, "web", text and len(text) or None, "mine", "mine")
        for doc_id, text in texts
    ]
    pq.write_table(
        make_arrow_table(docs, DOCUMENTS_SCHEMA), data_dir / "documents.parquet"
    )
    pq.write_table(
        make_arrow_table(labels, "doc_id BIGINT, quality INT"),
        data_dir / "labels.parquet",
    )
    return str(data_dir)


def test_each_stage_transforms_output_of_previous_stage(spark, tmp_path):
    clean = {n: random_text(n, 70 + n) for n in range(80)} | {
        None: random_text("no id", 100),
        90: random_text("long", 20_000),
    }
    # The low-quality texts and the password are synthetic test data.
    low_quality = {
        n: random_text(n, 70).upper().replace(" ", "$$$ ") for n in range(100, 140)
    }
    injected = {
        200: clean[1],
        201: replace_random_words(clean[70], 0, 1),
        202: f"{random_text('own', 60)} {clean[3]}",
        203: f"{random_text('leak', 99)} password=made-up-for-a-test",
        204: " ".join(clean[79].split()[:60]),
    }
    labels = [(n, 1) for n in range(60)] + [
        (n, 0) for n in (*range(100, 130), *range(300, 330))
    ]
    blank = [(n, [None, ""][n % 2]) for n in range(300, 330)]
    texts = [
        *clean.items(),
        (5, clean[5]),
        *low_quality.items(),
        *injected.items(),
        *blank,
    ]
    data_dir = write_corpus(tmp_path, texts, labels)

    results = [spark.read.parquet(f"{data_dir}/documents.parquet")]
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, results[-1], data_dir).write.parquet(f"{data_dir}/{name}")
        results.append(spark.read.parquet(f"{data_dir}/{name}"))
    *doc_dfs, pieces_df = results
    assert all(df.dtypes == doc_dfs[0].dtypes for df in doc_dfs)
    _, filtered, near_deduped, substring_deduped, redacted = (
        dict(rows(df, "doc_id", "text")) for df in doc_dfs
    )
    assert filtered == clean | injected
    assert near_deduped == clean | {
        n: injected[n] for n in (202, 203, 204)
    } and doc_dfs[2].count() == len(near_deduped)
    assert substring_deduped == clean | {
        202: f"{random_text('own', 60)} ",
        203: injected[203],
    }
    assert redacted == substring_deduped | {
        203: f"{random_text('leak', 99)} password=[REDACTED]"
    }
    assert (
        doc_dfs[-1]
        .filter("n_chars != length(text) OR n_words != 'mine' OR n_secrets != 'mine'")
        .isEmpty()
    )
    assert {doc_id for (doc_id,) in rows(pieces_df, "doc_id")} == set(redacted)


def test_empty_corpus_returns_no_pieces(spark, tmp_path):
    assert rows(corpus_pipeline.run(spark, write_corpus(tmp_path, [], []))) == []


def test_unlabeled_null_and_empty_texts_deduplicate_to_one_document(spark, tmp_path):
    pieces_df = corpus_pipeline.run(
        spark, write_corpus(tmp_path, [(1, None), (2, ""), (1, None)], [])
    )
    assert rows(pieces_df, "doc_id", "doc_tokens") == [(1, 1)]
