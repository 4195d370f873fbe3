"""Test that peeling invertible Bloom lookup tables recovers the exact paragraph diff between two versions."""

import random

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from pixledger.llm import bloom_tables
from pixledger.llm.fingerprints import (
    compare_versions,
    fingerprint,
    fingerprint_similarity,
    paragraph_digests,
)
from tests.llm.support import EDGE_CASE_TEXTS
from tests.support import make_df, rows

KEYS_STRATEGY = st.sets(st.integers(0, 2**64 - 1), max_size=30)
VERSIONS_SCHEMA = "old STRING, new STRING"


def lines(*numbers: int) -> str:
    return "\n".join(f"paragraph {number}" for number in numbers)


@settings(deadline=None)
@given(KEYS_STRATEGY, KEYS_STRATEGY, KEYS_STRATEGY, st.sampled_from([3, 24, 300]))
def test_peeling_has_no_false_positives_and_reports_completeness(
    shared_keys, left_keys, right_keys, num_cells
):
    key_sets = left_keys | shared_keys, right_keys | shared_keys
    tables = (
        bloom_tables.build_tables(
            np.zeros(len(keys), int), np.array(list(keys), np.uint64), 1, num_cells
        )
        for keys in key_sets
    )
    peeled = bloom_tables.peel_difference(*tables)
    actual = set(zip(peeled.keys.tolist(), peeled.signs.tolist()))
    expected = {(key, 1) for key in key_sets[0] - key_sets[1]} | {
        (key, -1) for key in key_sets[1] - key_sets[0]
    }
    assert actual <= expected and peeled.emptied[0] == (actual == expected)


def test_compare_versions_matches_set_difference(spark):
    rng = random.Random(8)
    random_texts = [
        lines(*rng.choices(range(60), k=rng.randrange(80))) for _ in range(200)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *random_texts,
        lines(*range(20_000)),
        lines(*range(5000, 30_000)),
    ]
    pairs = [*zip(texts, texts[1:]), *zip(texts, texts), *zip(texts[:9], texts)]
    comparisons = (
        make_df(spark, pairs, VERSIONS_SCHEMA)
        .withColumn("result", compare_versions("old", "new"))
        .collect()
    )
    assert len(comparisons) == len(pairs)
    for old, new, result in comparisons:
        before, after = (
            {
                (digest + 2**63) % 2**64 - 2**63
                for digest in paragraph_digests(text or "")
            }
            for text in (old, new)
        )
        assert (result.removed, result.added) == (
            sorted(before - after),
            sorted(after - before),
        )
        assert result.likeness == (
            len(before & after) / len(before | after) if before | after else 1
        )
        assert (result.old_fingerprint == result.new_fingerprint) == (before == after)
        assert len(result.old_fingerprint) == 512 and result.cells >= len(
            before ^ after
        )


def test_digests_count_duplicates_but_ignore_order_and_blank_lines():
    assert sorted(paragraph_digests("a\n\n b \r\n")) == sorted(
        paragraph_digests("b\na")
    )
    assert len(set(paragraph_digests("a\na\na"))) == 3


def test_stored_fingerprints_give_similarity_for_small_edits_to_long_documents(spark):
    long_text = lines(*range(999))
    versions = make_df(
        spark,
        [(long_text, lines(*range(1000))), (long_text, lines(*range(500))), (None, "")],
        VERSIONS_SCHEMA,
    )
    fingerprints = versions.select(
        fingerprint("old").alias("old"), fingerprint("new").alias("new")
    )
    assert rows(fingerprints.select(fingerprint_similarity("old", "new"))) == [
        (None,),
        (0.999,),
        (1.0,),
    ]
    assert rows(
        fingerprints.select(
            fingerprint_similarity("old", F.lit(None).cast("string"))
        ).distinct()
    ) == [(None,)]
    assert rows(versions.limit(0).select(compare_versions("old", "new"))) == []
