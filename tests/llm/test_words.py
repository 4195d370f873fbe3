"""Tests for vectorized word splitting and hashing, and for batch slicing."""

from itertools import pairwise

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from pixledger.llm.batches import iter_row_slices
from pixledger.llm.words import rolling_hashes, split_words
from tests.llm.support import words_of

FRAGMENT_STRATEGY = st.sampled_from(
    ["a", "b", "\x00", "é", " ", "\n", "\x0b", "\xa0", "abcdefgh", "x" * 31]
)
TEXTS_STRATEGY = st.lists(st.none() | st.lists(FRAGMENT_STRATEGY).map("".join))


@settings(deadline=None)
@given(TEXTS_STRATEGY)
def test_splits_words_and_hashes_match_only_for_equal_words(texts):
    words = split_words(pa.array(["skipped", *texts], pa.string())[1:])
    decoded = [
        words.data[start:end].tobytes().decode()
        for start, end in zip(words.starts, words.ends)
    ]
    assert [decoded[start:end] for start, end in pairwise(words.offsets)] == list(
        map(words_of, texts)
    )
    assert (
        len(set(zip(decoded, words.hashes)))
        == len(set(decoded))
        == len(set(words.hashes))
    )


@settings(deadline=None)
@given(st.lists(st.sampled_from("ab"), max_size=200), st.integers(1, 51))
def test_rolling_hashes_match_only_for_equal_ngrams(letters, length):
    hashes = rolling_hashes(split_words(pa.array([" ".join(letters)])).hashes, length)
    ngrams = [tuple(letters[start : start + length]) for start in range(len(letters))]
    assert len(set(zip(ngrams, hashes))) == len(set(ngrams)) == len(set(hashes))


def test_slices_cover_all_rows_with_at_most_one_oversized_value_each():
    texts = pa.array(["x" * 500, None, "", "y" * 500, "z" * 40] * 3)
    batches = [
        texts[row_slice].to_pylist()
        for row_slice in iter_row_slices(texts, max_bytes=100, row_bytes=1)
    ]
    assert [text for batch in batches for text in batch] == texts.to_pylist()
    assert all(sum(len(text or "") for text in batch[1:]) < 100 for batch in batches)
