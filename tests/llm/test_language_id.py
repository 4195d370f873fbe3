"""Test that the fitted models implement Kneser-Ney smoothing, identify known languages and reject unknown ones."""

import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from pixledger.llm.kneser_ney import cross_entropies, extract_ngrams
from pixledger.llm.language_id import fit_language_identifier
from tests.llm.support import EDGE_CASE_TEXTS, make_documents_df, random_text
from tests.support import make_df, rows

# Synthetic languages: two that differ in letter frequencies, and one in a different script.
LETTERS = {"one": "aaaabbbccde", "two": "abccdddeeee", "far": "한국어말글"}
LABELLED_SCHEMA = "text STRING, lang STRING"
TRAINING_ROWS = [
    (random_text((lang, n), 5 + n % 60, letters), lang)
    for lang, letters in LETTERS.items()
    for n in range(200)
]


@pytest.fixture(scope="module")
def identifier(spark):
    edge_case_rows = [(None, "one"), ("123", "digits"), ("unlabelled", None)]
    docs = make_df(
        spark,
        [(*row, 1, 2) for row in TRAINING_ROWS + edge_case_rows],
        f"{LABELLED_SCHEMA}, key INT, spared INT",
    )
    return fit_language_identifier(docs)


def reference_entropy(training_texts: list[str], text: str) -> float:
    def get_char_ngrams(document: str) -> list[str]:
        return [
            f"   {document} "[start : start + 4] for start in range(len(document) + 1)
        ]

    counts = {
        4: Counter(
            ngram
            for training_text in training_texts
            for ngram in get_char_ngrams(training_text)
        )
    }
    for order in (3, 2, 1):
        counts[order] = Counter(ngram[1:] for ngram in counts[order + 1])

    def estimate_probability(ngram: str) -> float:
        if not ngram:
            return 1 / (2**16 - 1)
        ngram_counts = counts[len(ngram)]
        count_of_counts = Counter(counts[len(ngram)].values())
        discount = (count_of_counts[1] + 1) / (
            count_of_counts[1] + 2 * count_of_counts[2] + 2
        )
        context_counts = [
            count for other, count in ngram_counts.items() if other[:-1] == ngram[:-1]
        ]
        lower_order_prob = estimate_probability(ngram[1:])
        return (
            (
                max(ngram_counts[ngram] - discount, 0)
                + discount * len(context_counts) * lower_order_prob
            )
            / sum(context_counts)
            if context_counts
            else lower_order_prob
        )

    return -sum(
        math.log2(estimate_probability(ngram)) for ngram in get_char_ngrams(text)
    ) / len(get_char_ngrams(text))


@pytest.mark.parametrize("lang", LETTERS)
def test_cross_entropy_matches_recursive_definition(identifier, lang):
    text, training_texts = "abba cede xyz 한국 어말", [
        text for text, label in TRAINING_ROWS if label == lang
    ]
    actual = cross_entropies(
        extract_ngrams(pa.array([f"\n{text.upper()}, 42!"])), [identifier.models[lang]]
    )
    assert actual.item() == pytest.approx(
        reference_entropy(training_texts, text), rel=1e-5
    )


def test_pruned_models_respect_max_ngrams_and_stay_normalized(spark):
    models = fit_language_identifier(
        make_df(spark, TRAINING_ROWS, LABELLED_SCHEMA), max_ngrams=600
    ).models
    assert 100 < sum(len(model.own.keys) for model in models.values()) <= 600
    for key in extract_ngrams(pa.array(["abca 한국 zz"])).keys:
        continuations = key % 2**48 | np.arange(1, 2**16, dtype=np.uint64) << 48
        assert [
            np.exp2(-model.bits(continuations)).sum() for model in models.values()
        ] == pytest.approx([1] * 3)


def test_classifies_unseen_texts_and_rejects_unknown_languages(spark, identifier):
    alphabets = LETTERS | {"und": "abcdexyzw"}
    texts = [
        (random_text(n, n, letters), lang)
        for lang, letters in alphabets.items()
        for n in (*range(20, 60), 50_000)
    ]
    predictions = (
        identifier.predict(make_df(spark, texts, LABELLED_SCHEMA))
        .drop("text")
        .collect()
    )
    assert all(
        row.language == row.lang and row.best_language in LETTERS for row in predictions
    )
    assert all(
        0 <= row.confidence < 0.5 if row.lang == "und" else 0.5 < row.confidence <= 1
        for row in predictions
    )


def test_handles_edge_case_and_duplicate_rows_and_overwrites_language_column(
    spark, identifier
):
    texts = [*EDGE_CASE_TEXTS, "12 + 3", "\u0301"] * 2
    docs = make_df(
        spark, [(text, "old") for text in texts], "text STRING, language STRING"
    )
    predictions = identifier.predict(docs).collect()
    assert len(predictions) == 2 * len(set(predictions)) == docs.count()
    for row in predictions:
        if any(map(str.isalpha, row.text or "")):
            assert row.best_language in LETTERS and 0 <= row.confidence <= 1
        else:
            assert row[1:] == ("und", "und", 0, None, 0)
    assert rows(identifier.predict(make_documents_df(spark, [None])), "language") == [
        ("und",)
    ]
    assert rows(identifier.predict(docs.limit(0))) == []


@pytest.mark.parametrize(
    ("training", "best"), [([], "und"), ([("same", "b"), ("same", "a")], "a")]
)
def test_handles_empty_training_set_and_tied_languages(spark, training, best):
    fitted_identifier = fit_language_identifier(
        make_df(spark, training, LABELLED_SCHEMA)
    )
    assert rows(
        fitted_identifier.predict(make_documents_df(spark, ["same"])), "best_language"
    ) == [(best,)]
