"""Tests that sequence packing assigns each token to exactly one piece and needs little padding."""

import json
import os
from itertools import accumulate, groupby
from pathlib import Path

import numpy as np
import pytest
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from pixledger.llm.differencing import partition_by_differencing, pack_windows
from pixledger.llm.packing import DEFAULT_TOKENIZER, assemble_sequences, pack_documents
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    make_documents_df,
    get_executed_plan,
    random_text,
)
from tests.support import make_df, rows
from tests.support import settings as session_settings


def unpack_ids(packed: bytes) -> list[int]:
    return np.frombuffer(packed, "<u4").tolist()


@pytest.mark.parametrize(("count", "loads"), [(2, [14, 16]), (3, [8, 11, 11])])
def test_differencing_matches_textbook_partitions(count, loads):
    lengths = np.array([8, 7, 6, 5, 4])
    assert (
        sorted(np.bincount(partition_by_differencing(lengths, count), lengths)) == loads
    )


def test_window_count_increases_until_all_items_fit():
    pieces = pack_windows(np.array([6, 6, 6]), capacity=10, max_padding=1)
    assert sorted(pieces.windows) == [0, 1, 2]


@settings(deadline=None)
@given(st.lists(st.integers(1, 16), max_size=60), st.sampled_from([0, 0.1, 1]))
def test_pieces_cover_all_items_within_window_capacity(lengths, max_padding):
    pieces = pack_windows(np.array(lengths, int), 16, max_padding)
    covered = [
        (item, start + offset)
        for item, start, length, _ in zip(*pieces)
        for offset in range(length)
    ]
    assert sorted(covered) == [
        (item, offset)
        for item, length in enumerate(lengths)
        for offset in range(length)
    ]
    assert (pieces.lengths > 0).all() and (
        np.bincount(pieces.windows, pieces.lengths) <= 16
    ).all()
    assert max_padding < 1 or len(pieces.items) == len(lengths)


def test_pieces_match_reference_tokenizer_and_fill_sequences(spark, capsys):
    tokenizer = tokenizers.Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    )
    tokenizer.encode_special_tokens = True
    texts = [
        *EDGE_CASE_TEXTS,
        random_text("long", 20_000),
        *(random_text(n, n * 7 % 600, "eté,ñ'S.") for n in range(400)),
    ]
    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "37"}
    ):
        packed_df = pack_documents(
            make_documents_df(spark, texts).coalesce(2), group_bytes=200_000
        )
        pieces = packed_df.collect()
    assert "Exchange" not in get_executed_plan(packed_df, capsys)

    pieces_by_doc = [
        list(group) for _, group in groupby(sorted(pieces), lambda piece: piece.doc_id)
    ]
    for text, group in zip(texts, pieces_by_doc, strict=True):
        expected = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        assert unpack_ids(b"".join(piece.token_ids for piece in group)) == expected
        assert all(
            unpack_ids(piece.token_ids) == expected[piece.start :][: piece.length]
            for piece in group
        )
        assert {piece.doc_tokens for piece in group} == {len(expected)}

    sorted_pieces = sorted(pieces, key=lambda piece: (piece.sequence_id, piece.offset))
    sequences = [
        list(group)
        for _, group in groupby(sorted_pieces, lambda piece: piece.sequence_id)
    ]
    for group in sequences:
        *offsets, total = accumulate((piece.length for piece in group), initial=0)
        assert [piece.offset for piece in group] == offsets and total <= 1024
    assert sum(piece.length for piece in pieces) > 0.985 * 1024 * len(sequences)


def test_packs_every_row_with_null_and_duplicate_ids(spark):
    docs_df = make_df(
        spark,
        [(n, "a", 5, 6) for n in (None, 1, 1)],
        f"{DOCUMENT_SCHEMA}, id INT, length INT",
    )
    assert rows(pack_documents(docs_df), "doc_id", "start", "length") == [
        (None, 0, 2),
        (1, 0, 2),
        (1, 0, 2),
    ]


@pytest.mark.parametrize(("text", "padding"), [("a a a", []), ("a a a a", [9, 9, 9])])
def test_sequences_are_padded_unless_length_is_power_of_two(spark, text, padding):
    pieces_df = pack_documents(make_documents_df(spark, [text]), capacity=8)
    (sequence,) = assemble_sequences(pieces_df, capacity=8, pad_id=9).collect()
    assert (
        unpack_ids(sequence.token_ids)
        == unpack_ids(pieces_df.first().token_ids) + padding
    )


def test_empty_input_returns_no_rows(spark):
    assert rows(assemble_sequences(pack_documents(make_documents_df(spark, [])))) == []


def test_rejects_tokenizer_that_normalizes_text(spark, tmp_path):
    tokenizer_config = json.loads(
        Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER).read_bytes()
    )
    (tmp_path / "lower.json").write_text(
        json.dumps(tokenizer_config | {"normalizer": {"type": "Lowercase"}})
    )
    with pytest.raises(ValueError, match="byte-level"):
        pack_documents(make_documents_df(spark, []), str(tmp_path / "lower.json"))
