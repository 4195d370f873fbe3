"""Tests that MinHash estimates weighted Jaccard similarity and that clusters match a brute-force comparison."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from pixledger.llm import near_dedup
from pixledger.llm.dart_minhash import (
    WeightedSets,
    dart_minhash,
    shingle_sets,
    to_unweighted_sets,
)
from pixledger.llm.near_dedup import (
    SimilarityConfig,
    drop_near_duplicates,
    near_duplicate_clusters,
)
from pixledger.llm.pair_screen import TileMember, parity_bitmap, propose_pairs
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    cluster_by_brute_force,
    make_documents_df,
    replace_random_words,
    jaccard,
    random_text,
    shingles_of,
)
from tests.support import make_df, rows


@pytest.mark.parametrize(
    ("first", "second"),
    [
        ([1] * 9 + [0], [0] + [1] * 9),
        ([5, 1, 0], [1, 2, 2]),
        ([0.2, 1.5], [0.6, 0.5]),
        ([1] * 5000, [3] * 5000),
    ],
)
def test_signature_match_rate_approximates_weighted_jaccard(first, second):
    elements = np.tile(np.arange(len(first), dtype=np.uint64) * 7919, 2)
    sets = WeightedSets(
        elements, np.array(first + second), np.array([0, len(first), len(elements)])
    )
    signatures = dart_minhash(sets, 4096)
    expected = np.minimum(first, second).sum() / np.maximum(first, second).sum()
    assert (signatures[0] == signatures[1]).mean() == pytest.approx(expected, abs=0.03)


def test_signature_is_independent_of_other_texts_in_batch():
    texts = [random_text(1, 300), *EDGE_CASE_TEXTS]
    batched = dart_minhash(shingle_sets(pa.array(texts), 5), 64)
    unbatched = [
        dart_minhash(shingle_sets(pa.array([text], pa.string()), 5), 64)[0]
        for text in texts
    ]
    assert np.array_equal(batched, unbatched)


def make_members(texts: list[str]) -> list[TileMember]:
    sets = to_unweighted_sets(shingle_sets(pa.array(texts), 5))
    return [
        TileMember(n, n, len(shingles), parity_bitmap(shingles), True, True)
        for n, shingles in enumerate(sets)
    ]


def test_pair_screen_proposes_all_similar_pairs_and_prunes_dissimilar_pairs():
    texts = [
        replace_random_words(random_text("base", 110 + n), n, n % 4) for n in range(60)
    ]
    candidates, trusted = propose_pairs(make_members(texts), 0.8, tries=10**6)
    scores = {
        (b, a): jaccard(shingles_of(texts[a]), shingles_of(texts[b]))
        for a, b in combinations(range(60), 2)
    }
    assert (
        not trusted
        and {pair for pair, score in scores.items() if score >= 0.8} <= candidates
    )
    assert all(scores[pair] > 0.72 for pair in candidates)


def test_pair_screen_proposes_linear_number_of_pairs_for_near_duplicate_group():
    candidates, trusted = propose_pairs(
        make_members(
            [replace_random_words(random_text("base", 200), n, 1) for n in range(100)]
        ),
        0.8,
        tries=1,
    )
    assert trusted and len(candidates) == 99


def test_clusters_match_brute_force_near_threshold_and_across_tiles(spark):
    threshold_text = random_text("edge", 104)
    texts = [
        *EDGE_CASE_TEXTS * 2,
        *(
            replace_random_words(random_text("group", 150), n, 1 + n % 5)
            for n in range(120)
        ),
        *(
            f"{random_text('boilerplate', 80)} {random_text(n, 6 + n % 30)}"
            for n in range(80)
        ),
        *(
            " ".join(random_text("chain", 400).split()[8 * n :][:120])
            for n in range(25)
        ),
        *(random_text(n, 40) for n in range(30)),
        *("spam " * n for n in (20, 100, 110, 300)),
        *(
            threshold_text,
            threshold_text.rsplit(" ", 20)[0],
            threshold_text.split(" ", 21)[-1],
        ),
        *(
            random_text("long", 30_000),
            replace_random_words(random_text("long", 30_000), 0, 300),
        ),
    ]
    random.Random(0).shuffle(texts)
    clusters_df = near_duplicate_clusters(make_documents_df(spark, texts), tile_nodes=8)
    assert rows(clusters_df, "doc_id", "class_id") == list(
        enumerate(cluster_by_brute_force(texts))
    )


def test_shared_boilerplate_does_not_trigger_all_pairs_screening(spark, monkeypatch):
    screened_counts = []
    original_tiles = near_dedup._tiles

    def tiles_spy(members_df, *args):
        screened_counts.append(members_df.select("node").distinct().count())
        return original_tiles(members_df, *args)

    monkeypatch.setattr(near_dedup, "_tiles", tiles_spy)
    texts = [
        f"{random_text('boilerplate', 150)} {random_text(n, 50)}" for n in range(400)
    ]
    texts += [replace_random_words(text, 0, 1) for text in texts[:5]]
    clusters_df = near_duplicate_clusters(
        make_documents_df(spark, texts), tile_nodes=16
    )
    assert rows(clusters_df, "doc_id", "class_id") == [(n, n % 400) for n in range(405)]
    assert screened_counts[0] > 350 and sum(screened_counts[1:]) <= 10


def test_keeps_one_row_per_cluster_with_null_and_duplicate_ids(spark):
    first, second, third = (random_text(n, 100) for n in range(3))
    docs = [
        (None, first),
        (7, first),
        (7, first),
        (9, replace_random_words(first, 0, 1)),
        (9, second),
        (None, third),
        (None, third),
    ]
    schema = f"{DOCUMENT_SCHEMA}, source STRING, _word INT, `a.b` INT, goes INT"
    docs_df = make_df(
        spark, [(*doc, "s", 1, 2, 3) for doc in [*docs, (4, None), (3, " ")]], schema
    )
    expected_docs = [(None, third), (3, " "), (7, first), (9, second)]
    assert rows(drop_near_duplicates(docs_df)) == [
        (*doc, "s", 1, 2, 3) for doc in expected_docs
    ]


def test_empty_input_returns_no_rows(spark):
    assert rows(drop_near_duplicates(make_documents_df(spark, []))) == []


def test_column_similarity_matches_exact_jaccard(spark):
    texts = [
        *(text or "" for text in EDGE_CASE_TEXTS),
        "a " * 9,
        "a " * 20,
        random_text(1, 30),
        random_text(1, 40),
    ]
    pairs_df = make_df(spark, combinations(texts, 2), "a STRING, b STRING")
    for a, b, score in rows(
        pairs_df.select(
            "a", "b", SimilarityConfig().between(pairs_df["a"], pairs_df["b"])
        )
    ):
        assert score == jaccard(shingles_of(a), shingles_of(b))
