"""Batch tokenization with a cache, so the tokenizer is only called for unseen words.

A byte-level BPE pre-tokenizes text with a regex whose matches never cross from non-whitespace into whitespace, or
past the end of a run of letters or digits. Text can be split at those boundaries into *chunks* whose token ids
concatenate to those of the text. Most chunks in a corpus repeat, and a lookup is much cheaper than rerunning BPE.
"""

import os
import struct
from collections.abc import Callable, Iterable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from pixledger.llm.batches import (
    binary_column,
    sizes_to_offsets,
    iter_row_slices,
    value_bytes,
)
from pixledger.llm.words import hash_spans, is_whitespace

# Token ids are packed into binary values as little-endian uint32, which a trainer can memory-map directly.
TOKEN = np.dtype("<u4")

# The second-to-last UTF-8 byte of every non-ASCII Unicode whitespace character.
_ENDS_WIDE_SPACE = np.isin(np.arange(256), [0x80, 0x81, 0x9A, 0xC2])


def read_vocabulary(path: str | None, default_name: str) -> bytes:
    """Read the vocabulary at ``path``, or ``default_name`` under ``TOKENIZER_DIR`` if no path is given."""
    if path is None and "TOKENIZER_DIR" not in os.environ:
        raise ValueError(
            f"give the path of a vocabulary, or set TOKENIZER_DIR to the folder of {default_name}"
        )
    return Path(
        path or os.path.join(os.environ["TOKENIZER_DIR"], default_name)
    ).read_bytes()


def _chunk_offsets(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Split at text boundaries, before whitespace after definite non-whitespace, and after ASCII words and numbers."""
    is_space = is_whitespace(data)
    word_ends = np.flatnonzero(is_space[1:] & ~is_space[:-1]) + 1
    maybe_unicode_space = (data[word_ends - 1] >= 0x80) & _ENDS_WIDE_SPACE[
        data[word_ends - 2]
    ]
    is_boundary = np.zeros(len(data) + 1, bool)
    is_letter = (data | 0x20) - np.uint8(ord("a")) < 26
    is_digit = data - np.uint8(ord("0")) < 10
    is_boundary[1:-1] = (
        is_letter[:-1] & ~is_letter[1:] | is_digit[:-1] & ~is_digit[1:]
    ) & (data[1:] < 0x80)
    is_boundary[word_ends[~maybe_unicode_space]] = is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)


class _ChunkCache:
    """Maps chunks to packed token ids via a sorted hash array. A dict would use five times the memory."""

    def __init__(self) -> None:
        self.chunks = self.packed = pa.array([], pa.binary())
        self._hashes = np.empty(0, np.uint64)
        self._places = np.empty(0, np.int32)

    @property
    def nbytes(self) -> int:
        return (
            self.chunks.nbytes
            + self.packed.nbytes
            + self._hashes.nbytes
            + self._places.nbytes
        )

    def find(self, chunks: pa.Array, hashes: np.ndarray) -> np.ndarray:
        """Return each chunk's cache index, or -1 on a miss. Bytes are compared to rule out hash collisions."""
        if not len(self.chunks):
            return np.full(len(chunks), -1)
        indices = self._places.take(np.searchsorted(self._hashes, hashes), mode="clip")
        return np.where(pc.equal(self.chunks.take(indices), chunks), indices, -1)

    def add(self, chunks: pa.Array, hashes: np.ndarray, packed: pa.Array) -> np.ndarray:
        """Add the chunks to the cache and return their indices."""
        indices = len(self.chunks) + np.arange(len(chunks))
        order = np.argsort(hashes)
        insertion_points = np.searchsorted(self._hashes, hashes[order])
        self._hashes = np.insert(self._hashes, insertion_points, hashes[order])
        self._places = np.insert(self._places, insertion_points, indices[order])
        self.chunks, self.packed = pa.concat_arrays(
            [self.chunks, chunks]
        ), pa.concat_arrays([self.packed, packed])
        return indices


class CachingEncoder:
    """Caches a function that encodes chunks as token ids. The cache is reset when it exceeds ``max_bytes``."""

    def __init__(
        self,
        encode_chunks: Callable[[list[str]], Iterable[list[int]]],
        max_bytes: int = 2**24,
    ):
        self._encode_chunks = encode_chunks
        self._max_bytes = max_bytes
        self._known = _ChunkCache()

    def _packed_ids(self, chunks: pa.Array) -> pa.Array:
        if self._known.nbytes > self._max_bytes:
            self._known = _ChunkCache()
        data, offsets = value_bytes(chunks)
        hashes = hash_spans(data, offsets[:-1], offsets[1:])
        indices = self._known.find(chunks, hashes)
        if (is_miss := indices < 0).any():
            new_chunks = chunks.filter(is_miss)
            encoded = self._encode_chunks(
                new_chunks.view(pa.string()).to_numpy(zero_copy_only=False).tolist()
            )
            packed = pa.array(
                [struct.pack(f"<{len(ids)}I", *ids) for ids in encoded], pa.binary()
            )
            indices[is_miss] = self._known.add(new_chunks, hashes[is_miss], packed)
        return self._known.packed.take(indices)

    def _encode_slice(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, text_offsets = value_bytes(texts)
        offsets = _chunk_offsets(data, text_offsets)
        chunks = binary_column(data, offsets).dictionary_encode()
        ids, id_offsets = value_bytes(
            self._packed_ids(chunks.dictionary).take(chunks.indices)
        )
        return (
            ids.view(TOKEN),
            np.diff(id_offsets[np.searchsorted(offsets, text_offsets)])
            // TOKEN.itemsize,
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets that delimit each text."""
        ids, counts = map(
            np.concatenate,
            zip(*(self._encode_slice(texts[rows]) for rows in iter_row_slices(texts))),
        )
        # Each cache insert discards the old arrays, and Arrow's pool would otherwise retain their memory.
        pa.default_memory_pool().release_unused()
        return ids, sizes_to_offsets(counts)
