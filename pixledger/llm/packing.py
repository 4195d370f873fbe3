"""Pack tokenized documents into fixed-capacity training sequences.

Each task tokenizes its own documents and packs them a few thousand at a time, which is enough to fill nearly every
sequence. Tokens are never shuffled, so losing an executor only requires recomputing its own partitions.
"""

import codecs
import json
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
import tokenizers
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pixledger.llm.batches import (
    binary_column,
    expand_groups,
    sizes_to_offsets,
    cache_per_worker,
    iter_row_slices,
    sanitize_text,
    configure_arrow_batch_size,
)
from pixledger.llm.differencing import Pieces, pack_windows
from pixledger.llm.token_cache import TOKEN, CachingEncoder, read_vocabulary

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

_PIECE_SCHEMA = "start BIGINT, length BIGINT, doc_tokens BIGINT, sequence_id BIGINT, offset BIGINT, token_ids BINARY"
_SEQUENCES_PER_PARTITION = 2**32


def _byte_level_alphabet() -> str:
    """Return the byte-to-Unicode mapping: visible bytes map to themselves, the rest to code points from U+0100."""
    substitutes = map(chr, count(0x100))
    return "".join(
        c if c.isprintable() and c != " " else next(substitutes)
        for c in map(chr, range(256))
    )


def _check_byte_level(definition: dict) -> None:
    """Raise ``ValueError`` unless the tokenizer is byte-level and gives the same ids when encoding word by word."""
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    splits_words = pre_tokenizer.get("type") == "ByteLevel" and pre_tokenizer.get(
        "use_regex", True
    )
    alters_text = definition.get("normalizer") or pre_tokenizer.get("add_prefix_space")
    if (
        not splits_words
        or alters_text
        or not all(token["special"] for token in definition.get("added_tokens", []))
    ):
        raise ValueError(
            "packing needs a byte-level tokenizer without normalizer, prefix space or added words"
        )


def _load_encoder(definition: bytes) -> CachingEncoder:
    tokenizer = tokenizers.Tokenizer.from_buffer(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    tokenizer.encode_special_tokens = True
    apply_bpe = tokenizer.model.tokenize
    alphabet = _byte_level_alphabet()

    def encode_chunk(chunk: str) -> list[int]:
        # A plain word needs no pre-tokenization, and applying BPE directly takes a third of the time.
        if chunk.removeprefix(" ").isalpha():
            return [
                token.id
                for token in apply_bpe(
                    codecs.charmap_decode(chunk.encode(), "strict", alphabet)[0]
                )
            ]
        return tokenizer.encode(chunk, add_special_tokens=False).ids

    return CachingEncoder(lambda chunks: map(encode_chunk, chunks))


def plan_layout(
    doc_tokens: np.ndarray, capacity: int, max_padding: float
) -> tuple[Pieces, np.ndarray]:
    """Given each document's token count, return the pieces in document order and each piece's offset in its window.

    Full windows are split off the start of each document, and the remainders are bin-packed together.
    """
    full_counts, remainders = np.divmod(doc_tokens, capacity)
    doc_indices, piece_indices = expand_groups(full_counts)
    full = Pieces(
        doc_indices,
        piece_indices * capacity,
        np.full(len(doc_indices), capacity),
        np.arange(len(doc_indices)),
    )
    doc_indices = np.flatnonzero(remainders)
    packed = pack_windows(remainders[doc_indices], capacity, max_padding)
    doc_indices = doc_indices[packed.items]
    packed = Pieces(
        doc_indices,
        full_counts[doc_indices] * capacity + packed.starts,
        packed.lengths,
        len(full.windows) + packed.windows,
    )

    pieces = Pieces(*map(np.concatenate, zip(full, packed)))
    doc_order = np.lexsort((pieces.starts, pieces.items))
    pieces = Pieces(*(column[doc_order] for column in pieces))
    window_order = np.argsort(pieces.windows, kind="stable")
    windows = pieces.windows[window_order]
    global_offsets = sizes_to_offsets(pieces.lengths[window_order])[:-1]
    offsets = np.empty(len(windows), np.int64)
    offsets[window_order] = (
        global_offsets - global_offsets[np.searchsorted(windows, windows)]
    )
    return pieces, offsets


def _rebatch_by_bytes(
    batches: Iterator[pa.RecordBatch], group_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows by text size in bytes. Leftover rows carry over, so only the last batch can be undersized."""
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        batch = pa.concat_batches([*pending, batch])
        *full_slices, last_slice = iter_row_slices(batch["text"], max_bytes=group_bytes)
        yield from (batch[row_slice] for row_slice in full_slices)
        pending = [batch[last_slice]]
    yield from pending


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str | None = None,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    capacity: int = 1024,
    end_id: int = 0,
    max_padding: float = 0.01,
    group_bytes: int = 2**22,
) -> DataFrame:
    """Tokenize each text in full, append ``end_id``, and pack the ids into sequences of at most ``capacity`` tokens.

    Returns one row per piece: the document id, ``start`` and ``length`` within the document's ``doc_tokens`` tokens,
    ``sequence_id`` (unique but not consecutive), ``offset`` in that sequence, and the binary ``token_ids``. A document
    that fits in one sequence is split only if the padding ratio of the shared sequences would otherwise exceed
    ``max_padding``; a value of 1 disables such splits. The tokenizer is a byte-level ``tokenizers`` file, read from
    ``TOKENIZER_DIR`` by default. Special token strings in the input are encoded as ordinary text.

    A null or empty text produces only ``end_id``. Document ids are passed through, so rows with null or duplicate ids
    are all packed. Documents of equal length are placed in input order. Empty input returns no rows.
    """
    if capacity < 1 or not 0 <= max_padding <= 1:
        raise ValueError(
            "the capacity must be at least 1, and max_padding a share from 0 to 1"
        )
    definition = read_vocabulary(tokenizer_path, DEFAULT_TOKENIZER)
    _check_byte_level(json.loads(definition))
    get_encoder = cache_per_worker(docs.sparkSession, _load_encoder, definition)
    configure_arrow_batch_size(docs.sparkSession)

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        next_sequence_id = TaskContext.get().partitionId() * _SEQUENCES_PER_PARTITION
        for batch in _rebatch_by_bytes(batches, group_bytes):
            ids, id_offsets = get_encoder().encode(batch["text"])
            doc_tokens = np.diff(id_offsets) + 1
            pieces, offsets = plan_layout(doc_tokens, capacity, max_padding)
            yield pa.record_batch(
                {
                    "id": batch["id"].take(pieces.items),
                    "start": pieces.starts,
                    "length": pieces.lengths,
                    "doc_tokens": doc_tokens[pieces.items],
                    "sequence_id": next_sequence_id + pieces.windows,
                    "offset": offsets,
                    "token_ids": binary_column(
                        np.insert(ids, id_offsets[1:], end_id),
                        sizes_to_offsets(pieces.lengths),
                    ),
                }
            )
            next_sequence_id += pieces.windows.max() + 1

    texts = docs.select(
        F.col(id_col).alias("id"), sanitize_text(text_col).alias("text")
    )
    schema = StructType(
        [texts.schema.toNullable()["id"], *StructType.fromDDL(_PIECE_SCHEMA)]
    )
    return texts.mapInArrow(pack_partition, schema).withColumnRenamed("id", id_col)


def assemble_sequences(
    pieces: DataFrame, *, capacity: int = 1024, pad_id: int = 0
) -> DataFrame:
    """Aggregate ``pack_documents`` pieces into ``sequence_id``, ``n_tokens``, ``piece_offsets`` and ``token_ids``.

    A sequence is padded to ``capacity`` unless its length is already a power of two. Materialize the pieces first:
    sequence assignment depends on input order, which can change when a task is retried.
    """
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "token_ids")))
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), sorted_pieces.alias("pieces")
    )
    concatenated = F.aggregate(
        "pieces.token_ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    padded_length = (
        F.when(F.bit_count("n_tokens") == 1, F.col("n_tokens")).otherwise(capacity)
        * TOKEN.itemsize
    )
    padded = F.rpad(
        concatenated,
        padded_length.cast("int"),
        F.lit(np.array(pad_id, TOKEN).tobytes()),
    )
    offsets = F.col("pieces.offset").alias("piece_offsets")
    return sequences.select(
        "sequence_id", "n_tokens", offsets, padded.alias("token_ids")
    )
