"""Tests that substring deduplication is exact regardless of false positives from the sketch."""

import random

import pyarrow as pa
import pytest
from pyspark import TaskContext

from pixledger.llm import substring_dedup
from pixledger.llm.substring_dedup import remove_repeated_passages
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    make_documents_df,
    get_executed_plan,
    random_text,
    word_ngrams,
    words_of,
)
from tests.support import make_df, rows


def dedup_by_brute_force(docs: list[tuple], window: int) -> list[tuple]:
    min_id_by_ngram = {}
    for doc_id, text in sorted(
        (doc for doc in docs if doc[0] is not None), key=lambda doc: doc[0]
    ):
        for ngram in word_ngrams(text, window):
            min_id_by_ngram.setdefault(ngram, doc_id)
    results = []
    for doc_id, text in docs:
        duplicate_starts = [
            n
            for n, ngram in enumerate(word_ngrams(text, window))
            if doc_id is not None and min_id_by_ngram[ngram] < doc_id
        ]
        removed_indices, words = {
            start + offset for start in duplicate_starts for offset in range(window)
        }, words_of(text)
        results.append(
            (
                doc_id,
                len(words),
                len(removed_indices),
                [word for n, word in enumerate(words) if n not in removed_indices],
            )
        )
    return sorted(results, key=repr)


def run_dedup(spark, docs: list[tuple], **options) -> list[tuple]:
    deduped_rows = remove_repeated_passages(
        make_df(spark, docs, DOCUMENT_SCHEMA), **options
    ).collect()
    return sorted(
        (
            (row.doc_id, row.n_words, row.n_removed, words_of(row.text))
            for row in deduped_rows
        ),
        key=repr,
    )


@pytest.mark.parametrize(("window", "depth"), [(1, 1), (4, 3), (7, 2)])
def test_matches_brute_force_on_random_texts_with_null_and_duplicate_ids(
    spark, window, depth
):
    rng = random.Random(window)
    texts = [
        "".join(rng.choices(["a ", "b\n", "é\t ", "c"], k=rng.randrange(40)))
        for _ in range(150)
    ]
    docs = [
        (rng.choice([None, -(2**63), 2**63 - 1, *range(60)]), text)
        for text in texts + EDGE_CASE_TEXTS
    ]
    docs += docs[:20]
    assert run_dedup(
        spark, docs, window=window, sketch_depth=depth, block_bytes=8000
    ) == dedup_by_brute_force(docs, window)


def test_removes_repeated_passages_of_50_words_but_not_49(spark):
    text_50 = random_text("fifty", 50)
    text_49 = random_text("fewer", 49)
    long_text = random_text("long", 60_000)
    texts = [
        f"{text_50} x {text_49}",
        f"{long_text} {text_50}",
        f"y {text_49} z",
        f"{random_text(1, 60)} {random_text(1, 60)}",
        "spam " * 500,
    ]
    docs = list(
        enumerate(
            [
                *texts,
                *texts,
                *(
                    f"{random_text(n, 9)} {text_50} {random_text(-n, 9)}"
                    for n in range(2, 200)
                ),
            ]
        )
    )
    assert run_dedup(spark, docs, block_bytes=2**17) == dedup_by_brute_force(docs, 50)


def test_preserves_remaining_whitespace_and_passes_through_other_columns(spark):
    schema = f"{DOCUMENT_SCHEMA}, id STRING, block INT, report STRING, `a.b` INT, n_words STRING"
    texts = ["p q r", " one\n\ntwo p  q\tr three ", None]
    docs_df = make_df(
        spark,
        [(n, text, "i", 1, "r", 2, "old") for n, text in enumerate(texts)],
        schema,
    )
    assert rows(remove_repeated_passages(docs_df, window=3)) == [
        (0, "p q r", "i", 1, "r", 2, 3, 0, []),
        (1, " one\n\ntwo three ", "i", 1, "r", 2, 6, 3, [{"start": 2, "end": 5}]),
        (2, None, "i", 1, "r", 2, 0, 0, []),
    ]


def test_task_retries_do_not_change_results(spark):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("lost")

    docs_df = make_documents_df(
        spark, [f"{random_text(n, 20)} {random_text(n % 5, 60)}" for n in range(40)]
    ).repartition(3, "doc_id")
    retried_df = remove_repeated_passages(
        docs_df.mapInArrow(fail_first_attempt, docs_df.schema)
    )
    assert rows(retried_df, "doc_id", "n_removed") == [
        (n, 60 * (n >= 5)) for n in range(40)
    ]


def test_empty_input_returns_no_rows(spark):
    assert run_dedup(spark, []) == []


def test_text_shuffle_is_reused_across_all_three_passes(spark, tmp_path, capsys):
    make_documents_df(spark, [random_text(1, 80)] * 4).write.parquet(
        str(tmp_path / "docs")
    )
    plan = get_executed_plan(
        remove_repeated_passages(spark.read.parquet(str(tmp_path / "docs"))), capsys
    )
    assert (
        plan.count("FileScan"),
        plan.count("ReusedExchange"),
        plan.count("Broadcast"),
    ) == (1, 2, 0)


def test_sketch_has_low_false_positive_rate():
    texts = [random_text(n, 500) for n in range(200)] + [random_text(0, 500)]
    block = pa.table({"id": range(len(texts)), "text": texts})
    key = (pa.scalar(0),)
    passes = substring_dedup._DedupPasses(
        window=50, depth=2, shards=1, shard_width=2**18
    )
    candidates = passes.nominate(
        key, block, passes.merge(key, passes.sketch(key, block))
    )
    assert (
        451
        <= len(
            substring_dedup._unpack_messages(candidates, substring_dedup._WINDOW_DTYPE)[
                1
            ]
        )
        < 451 + 0.01 * 200 * 451
    )
