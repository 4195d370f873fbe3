"""Test that the SentencePiece model matches tiktoken's encoding and round-trips text."""

import base64
import os
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from pixledger.llm import token_cache
from pixledger.llm.bpe import (
    DEFAULT_RANKS,
    SPLIT_PATTERN,
    BytePairTokenizer,
    Codec,
    parse_ranks,
    build_sentencepiece_model,
)
from pixledger.llm.token_cache import CachingEncoder
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    make_documents_df,
    get_executed_plan,
    random_text,
)
from tests.support import make_df, rows

SINGLE_BYTES = {bytes([byte]): byte for byte in range(256)}
EDGE_CASE_TEXT_STRATEGY = st.lists(
    st.sampled_from([*" \n\t\xa0\u2003\x85\x1f'sta12²٣é.漢", "  ", "ll", "\u0301"])
).map("".join)


def make_encoders(ranks: dict[bytes, int]) -> tuple[Codec, tiktoken.Encoding]:
    reference = tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return Codec(build_sentencepiece_model(ranks)), reference


@pytest.fixture(scope="module")
def multilingual() -> tuple[Codec, tiktoken.Encoding]:
    return make_encoders(
        parse_ranks(Path(os.environ["TOKENIZER_DIR"], DEFAULT_RANKS).read_bytes())
    )


def packed(token_ids: list[int]) -> bytes:
    return np.array(token_ids, "<u4").tobytes()


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        EDGE_CASE_TEXT_STRATEGY | st.text(st.characters(exclude_categories=["Cs"])),
        min_size=1,
    )
)
def test_encoding_matches_tiktoken_and_round_trips(multilingual, texts):
    codec, reference = multilingual
    encoded = codec.encode(pa.array(texts))
    assert encoded.to_pylist() == [
        packed(reference.encode_ordinary(text)) for text in texts
    ]
    assert codec.decode(encoded).to_pylist() == [text.encode() for text in texts]


def test_pretokenization_matches_tiktoken_for_recent_unicode_letters_and_digits():
    # These tokens form only when a character is in the same pre-token as the following letter, digit or punctuation.
    boundary_tokens = [
        bytes([last_byte]) + suffix
        for last_byte in range(0x80, 0xC0)
        for suffix in (b"a", b"1", b"!")
    ]
    codec, reference = make_encoders(
        SINGLE_BYTES | {token: 256 + i for i, token in enumerate(boundary_tokens)}
    )
    characters = [
        chr(code_point)
        for code_point in range(0x80, 0x40000, 3)
        if not 0xD800 <= code_point < 0xE000
    ]
    texts = [f"{character}a {character}1 {character}!" for character in characters]
    encoded = codec.encode(pa.array(texts)).to_pylist()
    assert [
        text
        for text, ids in zip(texts, encoded)
        if ids != packed(reference.encode_ordinary(text))
    ] == []


def test_handles_rank_gaps_ties_and_tokens_unreachable_by_merges():
    codec, reference = make_encoders(
        SINGLE_BYTES | {b"aa": 300, b"xyz": 400, b"aaa": 777}
    )
    for text in ("aaaaa", "xyz", "xyzz xyz"):
        assert codec.encode(pa.array([text])).to_pylist() == [
            packed(reference.encode_ordinary(text))
        ]
    for invalid_ids in (packed([299]), packed([10**6]), b"abc"):
        with pytest.raises(ValueError):
            codec.decode(pa.array([invalid_ids]))


def test_rejects_vocabulary_with_missing_bytes():
    with pytest.raises(ValueError, match="every byte"):
        parse_ranks(base64.b64encode(b"a") + b" 0\n")


@pytest.mark.parametrize(("max_bytes", "times_asked"), [(10**6, 1), (0, 2)])
def test_cache_avoids_reencoding_until_full(max_bytes, times_asked):
    cache_misses = []
    encoder = CachingEncoder(
        lambda chunks: cache_misses.extend(chunks)
        or [[len(chunk)] for chunk in chunks],
        max_bytes,
    )
    assert [
        encoder.encode(pa.array([text]))[0].tolist() for text in ("a b b", "cc", "a")
    ] == [[1, 2, 2], [2], [1]]
    assert (cache_misses.count("a"), cache_misses.count(" b")) == (times_asked, 1)


def test_cache_handles_hash_collisions(monkeypatch):
    monkeypatch.setattr(
        token_cache,
        "hash_spans",
        lambda data, starts, ends: np.zeros(len(starts), np.uint64),
    )
    encoder = CachingEncoder(lambda chunks: [[len(chunk)] for chunk in chunks])
    encoded = [
        encoder.encode(pa.array([text]))[0].tolist()
        for text in ("a bb", "cccc bb", "a")
    ]
    assert encoded == [[1, 3], [4, 3], [1]]


def test_long_numeric_line_is_tokenized_in_small_chunks():
    cache_misses = []
    encoder = CachingEncoder(
        lambda chunks: cache_misses.extend(chunks) or [[0] for _ in chunks]
    )
    encoder.encode(pa.array(["[" + "12,3.5," * 100_000 + "]"]))
    assert cache_misses == ["[12", ",3", ".5", ",12", ",]"]


def test_round_trips_edge_case_long_and_duplicate_rows(spark, multilingual, capsys):
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, random_text("long", 100_000)]
    docs = make_df(
        spark,
        [(None, text, "old", "kept") for text in texts],
        f"{DOCUMENT_SCHEMA}, token_ids STRING, codec STRING",
    )
    tokenizer = BytePairTokenizer()
    result = tokenizer.decode(tokenizer.encode(docs))
    assert "Exchange" not in get_executed_plan(
        result, capsys
    ) and result.count() == len(texts)
    for row in result.collect():
        expected_ids = multilingual[1].encode_ordinary(row.text or "")
        assert row[2:] == (
            packed(expected_ids),
            "kept",
            len(expected_ids),
            (row.text or "").encode(),
        )
    assert rows(tokenizer.round_trip(docs), *result.columns) == rows(result)
    assert rows(tokenizer.decode(tokenizer.encode(make_documents_df(spark, [])))) == []


def test_invalid_utf8_is_encoded_as_replacement_character(spark):
    tokenizer = BytePairTokenizer()
    encoded = tokenizer.encode(spark.sql("SELECT CAST(X'61FF62' AS STRING) AS text"))
    assert rows(tokenizer.decode(encoded), "decoded") == [("a\ufffdb".encode(),)]
