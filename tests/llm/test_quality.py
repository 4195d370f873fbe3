"""Tests for text statistics, gradient-boosted trees and the quality classifier built on them."""

import numpy as np
import pyarrow as pa
import pytest

from pixledger.llm import quality
from pixledger.llm.boosting import BoostingParams, fit_forest
from pixledger.llm.quality import fit_quality_classifier
from pixledger.llm.text_statistics import statistics_matrix, text_statistics
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    make_documents_df,
    get_executed_plan,
    random_text,
)
from tests.support import make_df, rows

LABELS_SCHEMA = "doc_id BIGINT, quality INT"


def sample_text(number: int) -> str:
    """Return synthetic text, which is low quality when `number` is a multiple of three."""
    text = random_text(number, 30 + number % 50)
    return (
        text
        if number % 3
        else [text.upper().replace(" ", "!! "), text[:6] * 40][number % 2]
    )


def test_computes_statistics_for_short_text():
    stats = text_statistics(pa.array(["x", "Go on.\n\nGo on.\né #1", "y"]))
    expected = {
        "characters": 19,
        "words": 6,
        "lines": 3,
        "upper_share": 2 / 19,
        "symbol_share": 1 / 19,
    }
    expected |= {
        "repeated_word_share": 2 / 6,
        "repeated_line_share": 1 / 3,
        "finished_line_share": 2 / 3,
    }
    assert {name: stats[name][1] for name in expected} == pytest.approx(expected)


def test_statistics_are_finite_and_independent_of_other_texts_in_batch():
    batched = statistics_matrix(pa.array(EDGE_CASE_TEXTS))
    assert np.isfinite(batched).all()
    assert np.array_equal(
        batched,
        [
            statistics_matrix(pa.array([text], pa.string()))[0]
            for text in EDGE_CASE_TEXTS
        ],
    )


def test_forest_learns_feature_interaction_and_matches_per_tree_traversal():
    points = np.random.default_rng(0).uniform(-1, 1, (6000, 4)).astype(np.float32)
    labels = ((points[:, 0] > 0.2) ^ (points[:, 2] > -0.3)).astype(float)
    forest = fit_forest(points[:5000], labels[:5000], BoostingParams())
    assert ((forest.probabilities(points[5000:]) > 0.5) == labels[5000:]).mean() > 0.97

    margin = forest.prior
    for features, thresholds, leaves in zip(*forest[1:]):
        node = 0
        while node < len(features):
            node = 2 * node + (2 if points[0, features[node]] > thresholds[node] else 1)
        margin += leaves[node - len(features)]
    assert forest.probabilities(points[:1]).item() == pytest.approx(
        1 / (1 + np.exp(-margin))
    )


def test_classifies_held_out_documents_with_edge_case_rows_and_labels(spark, capsys):
    texts = [
        *((n, sample_text(n)) for n in range(400)),
        (1, sample_text(1)),
        *((None, text) for text in EDGE_CASE_TEXTS),
    ]
    docs_df = make_df(
        spark,
        [(*row, "old", 1, 2) for row in texts],
        f"{DOCUMENT_SCHEMA}, quality_score STRING, id INT, label INT",
    )
    labels = [
        *((n, int(n % 3 > 0)) for n in range(300)),
        (1, 1),
        (2, None),
        (None, 0),
        (9999, 0),
    ]
    scored_df = fit_quality_classifier(
        docs_df, make_df(spark, labels, LABELS_SCHEMA)
    ).score(docs_df)
    scores = rows(scored_df, "doc_id", "quality_score")
    assert len(scores) == len(texts) and all(0 <= score <= 1 for _, score in scores)
    assert all((score > 0.5) == (n % 3 > 0) for n, score in scores if n is not None)
    assert (
        get_executed_plan(scored_df.filter("quality_score > 0.3"), capsys).count(
            "ArrowEvalPython"
        )
        == 1
    )


def test_training_sample_respects_row_limit_and_is_independent_of_partitioning(
    spark, monkeypatch
):
    samples = []
    monkeypatch.setattr(
        quality, "fit_forest", lambda features, *_: samples.append(features)
    )
    docs_df = make_documents_df(spark, map(sample_text, range(300)))
    labels_df = make_df(spark, [(n, 1) for n in range(300)], LABELS_SCHEMA)
    for num_partitions in (1, 3):
        fit_quality_classifier(
            docs_df.repartition(num_partitions), labels_df, max_training_rows=40
        )
    assert len(samples[0]) == 40 and np.array_equal(*samples)


def test_scores_default_to_one_half_without_training_data(spark):
    classifier = fit_quality_classifier(
        make_documents_df(spark, []), make_df(spark, [], LABELS_SCHEMA)
    )
    assert rows(
        classifier.score(make_documents_df(spark, ["text", None])), "quality_score"
    ) == [(0.5,), (0.5,)]
    assert rows(classifier.score(make_documents_df(spark, []))) == []
