"""Byte-level BPE from a tiktoken rank file, backed by SentencePiece.

SentencePiece merges the adjacent pair whose combined piece has the highest score, breaking ties leftmost first. This
is equivalent to byte-level BPE when each byte maps to a distinct character, each token is scored by its negative rank
and normalisation is disabled. The model is built directly from the ranks, without training. Encoding and decoding
need no shuffle.
"""

import base64
import codecs
import struct
from collections.abc import Callable, Iterator
from itertools import chain, islice

import numpy as np
import pyarrow as pa
import sentencepiece
import tokenizers
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pixledger.llm.batches import (
    binary_column,
    cache_per_worker,
    sliced_udf,
    struct_column,
    sanitize_text,
    value_bytes,
    with_struct_fields,
)
from pixledger.llm.token_cache import TOKEN, CachingEncoder, read_vocabulary

DEFAULT_RANKS = "byte_bpe_multi_50k.tiktoken"

# The pre-tokenization regex used with the rank files.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Byte b maps to U+0100 + b. These are all letters, so SentencePiece sees neither spaces nor control characters.
_ALPHABET = "".join(chr(0x100 + byte) for byte in range(256))
_CHAR_TO_BYTE = {ord(character): byte for byte, character in enumerate(_ALPHABET)}

# Field numbers and enum values of sentencepiece_model.proto.
_MODEL_PIECES = 1
_MODEL_TRAINER = 2
_MODEL_NORMALIZER = 3
_PIECE_TEXT = 1
_PIECE_SCORE = 2
_PIECE_TYPE = 3
_TYPE_UNKNOWN = 2
_TRAINER_MODEL_TYPE, _MODEL_TYPE_BPE = 3, 2
_NORMALIZER_NAME = 1
_ADD_DUMMY_PREFIX = 3
_REMOVE_EXTRA_WHITESPACES = 4
_ESCAPE_WHITESPACES = 5


def parse_ranks(rank_file: bytes) -> dict[bytes, int]:
    """Parse and validate a rank file with one base64-encoded token and its rank per line."""
    lines = (line.split() for line in rank_file.splitlines() if line.strip())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise ValueError("a byte-level vocabulary needs a token for every byte")
    if len(set(ranks.values())) < len(ranks) or not all(
        0 <= rank < 2**24 for rank in ranks.values()
    ):
        raise ValueError(
            "ranks must differ and lie below 2**24, up to which a 32-bit score is exact"
        )
    return ranks


def _token_to_piece(token: bytes) -> str:
    return codecs.charmap_decode(token, "strict", _ALPHABET)[0]


def _encode_varint(value: int) -> bytes:
    return (
        bytes([value])
        if value < 0x80
        else bytes([value & 0x7F | 0x80]) + _encode_varint(value >> 7)
    )


def _encode_protobuf_field(field_number: int, value: bytes | float | int) -> bytes:
    """Encode one field in the protobuf wire format."""
    if isinstance(value, bytes):
        return (
            _encode_varint(field_number << 3 | 2) + _encode_varint(len(value)) + value
        )
    if isinstance(value, float):
        return _encode_varint(field_number << 3 | 5) + struct.pack("<f", value)
    return _encode_varint(field_number << 3) + _encode_varint(value)


def build_sentencepiece_model(ranks: dict[bytes, int]) -> bytes:
    """Serialise the ranks as a SentencePiece BPE model. The last piece is ``<unk>``, which is never emitted."""
    pieces = [
        _encode_protobuf_field(_PIECE_TEXT, _token_to_piece(token).encode())
        + _encode_protobuf_field(_PIECE_SCORE, -float(ranks[token]))
        for token in sorted(filter(None, ranks), key=ranks.get)
    ]
    pieces.append(
        _encode_protobuf_field(_PIECE_TEXT, b"<unk>")
        + _encode_protobuf_field(_PIECE_TYPE, _TYPE_UNKNOWN)
    )
    disabled_options = (
        _ADD_DUMMY_PREFIX,
        _REMOVE_EXTRA_WHITESPACES,
        _ESCAPE_WHITESPACES,
    )
    normalizer = _encode_protobuf_field(_NORMALIZER_NAME, b"identity") + b"".join(
        _encode_protobuf_field(field_number, 0) for field_number in disabled_options
    )
    return (
        b"".join(_encode_protobuf_field(_MODEL_PIECES, piece) for piece in pieces)
        + _encode_protobuf_field(
            _MODEL_TRAINER, _encode_protobuf_field(_TRAINER_MODEL_TYPE, _MODEL_TYPE_BPE)
        )
        + _encode_protobuf_field(_MODEL_NORMALIZER, normalizer)
    )


def _make_pre_tokenizer() -> Callable[[str], list[str]]:
    """Return a function that splits text into pre-tokens.

    Regex engines use different Unicode versions, so they disagree on which characters are letters. The engine in
    ``tokenizers`` uses the same version as tiktoken.
    """
    pre_tokenize = tokenizers.pre_tokenizers.Split(
        tokenizers.Regex(SPLIT_PATTERN), "isolated"
    ).pre_tokenize_str

    def split(text: str) -> list[str]:
        if text.isascii() and text.removeprefix(" ").isalpha():
            return [text]
        return [pre_token for pre_token, _ in pre_tokenize(text)]

    return split


def _make_chunk_encoder(
    processor: sentencepiece.SentencePieceProcessor, piece_to_rank: dict[str, int]
) -> Callable[[list[str]], Iterator[list[int]]]:
    split = _make_pre_tokenizer()
    ranks = list(piece_to_rank.values())

    def encode_chunks(chunks: list[str]) -> Iterator[list[int]]:
        pre_tokens = list(map(split, chunks))
        pieces = [
            _token_to_piece(pre_token.encode())
            for pre_token in chain.from_iterable(pre_tokens)
        ]
        # A pre-token found in the vocabulary encodes as one token, even if no merge sequence produces it.
        exact_match_ranks = list(map(piece_to_rank.get, pieces))
        merged_ids = iter(
            processor.encode(
                [
                    piece
                    for piece, rank in zip(pieces, exact_match_ranks)
                    if rank is None
                ],
                num_threads=1,
            )
        )
        encoded = (
            (
                [ranks[piece_id] for piece_id in next(merged_ids)]
                if rank is None
                else [rank]
            )
            for rank in exact_match_ranks
        )
        return (
            list(chain.from_iterable(islice(encoded, len(chunk_pre_tokens))))
            for chunk_pre_tokens in pre_tokens
        )

    return encode_chunks


class Codec:
    """Encodes and decodes Arrow columns with a model from ``build_sentencepiece_model``. A token's id is its rank."""

    def __init__(self, model: bytes):
        processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        piece_ids = list(range(len(processor) - 1))
        ranks = [-int(score) for score in processor.get_score(piece_ids)]
        piece_to_rank = dict(zip(processor.id_to_piece(piece_ids), ranks))
        tokens = [None] * (ranks[-1] + 2)
        for piece, rank in piece_to_rank.items():
            tokens[rank] = piece.translate(_CHAR_TO_BYTE).encode("latin-1")
        self._tokens = pa.array(tokens, pa.large_binary())
        self._encoder = CachingEncoder(_make_chunk_encoder(processor, piece_to_rank))

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as packed token ids."""
        return binary_column(*self._encoder.encode(texts))

    def decode(self, packed_ids: pa.Array) -> pa.Array:
        """Decode each sequence of packed token ids to bytes."""
        data, offsets = value_bytes(packed_ids)
        if (offsets % TOKEN.itemsize).any():
            raise ValueError("packed ids must be whole 32-bit integers")
        tokens = self._tokens.take(np.minimum(data.view(TOKEN), len(self._tokens) - 1))
        if tokens.null_count:
            raise ValueError("an id is not in the vocabulary")
        decoded, token_offsets = value_bytes(tokens)
        return binary_column(decoded, token_offsets[offsets // TOKEN.itemsize])


def _with_token_count(encoded_df: DataFrame, ids_col: str) -> DataFrame:
    return encoded_df.withColumn(
        "n_tokens", (F.octet_length(ids_col) / TOKEN.itemsize).cast("long")
    )


class BytePairTokenizer:
    """A BPE tokenizer built from a tiktoken rank file, by default the multilingual one in ``TOKENIZER_DIR``.

    The file is read on the driver. The model, which is roughly the same size, is broadcast to the executors.
    """

    def __init__(self, ranks_path: str | None = None):
        self.model = build_sentencepiece_model(
            parse_ranks(read_vocabulary(ranks_path, DEFAULT_RANKS))
        )

    def encode(
        self, df: DataFrame, *, text_col: str = "text", ids_col: str = "token_ids"
    ) -> DataFrame:
        """Add each text's untruncated token ids, packed as little-endian uint32 values, and ``n_tokens``.

        There are no special tokens; their names are encoded as ordinary text. Null and empty texts produce no ids,
        and invalid UTF-8 is treated as U+FFFD. Rows are encoded independently, so duplicates are preserved and empty
        input produces empty output.
        """
        get_codec = cache_per_worker(df.sparkSession, Codec, self.model)

        def encode(texts: pa.Array) -> pa.Array:
            return get_codec().encode(texts)

        return _with_token_count(
            df.withColumn(
                ids_col, sliced_udf(encode, "BINARY")(sanitize_text(text_col))
            ),
            ids_col,
        )

    def decode(
        self, df: DataFrame, *, ids_col: str = "token_ids", bytes_col: str = "decoded"
    ) -> DataFrame:
        """Add the bytes decoded from the packed token ids. A truncated sequence may not decode to valid UTF-8.

        Null and empty ids decode to empty bytes. An out-of-vocabulary id fails the job.
        """
        get_codec = cache_per_worker(df.sparkSession, Codec, self.model)

        def decode(packed_ids: pa.Array) -> pa.Array:
            return get_codec().decode(packed_ids)

        return df.withColumn(bytes_col, sliced_udf(decode, "BINARY")(ids_col))

    def round_trip(self, df: DataFrame, *, text_col: str = "text") -> DataFrame:
        """Encode and decode in a single UDF, using one Python worker per task where separate calls would use two."""
        get_codec = cache_per_worker(df.sparkSession, Codec, self.model)

        def encode_and_decode(texts: pa.Array) -> pa.Array:
            packed_ids = get_codec().encode(texts)
            return struct_column(
                token_ids=packed_ids, decoded=get_codec().decode(packed_ids)
            )

        result_struct = sliced_udf(
            encode_and_decode, "token_ids BINARY, decoded BINARY"
        )(sanitize_text(text_col))
        return _with_token_count(with_struct_fields(df, result_struct), "token_ids")
