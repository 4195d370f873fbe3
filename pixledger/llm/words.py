"""Vectorized hashing of words and word n-grams over batches of texts, without per-word Python objects."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash

from pixledger.llm.batches import value_bytes

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_LOW_BYTES = np.array([256**size - 1 for size in range(9)], np.uint64)
_SHORT_SPAN = 32


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on unsigned 64-bit values."""
    mixed = values ^ (values >> 30)
    mixed *= _MULTIPLIERS[0]
    mixed ^= mixed >> 27
    mixed *= _MULTIPLIERS[1]
    mixed ^= mixed >> 31
    return mixed


def derive_hashes(hashes: np.ndarray, salts: np.ndarray | int) -> np.ndarray:
    """Derive an independent hash from each pair of a hash and a small integer salt."""
    return mix64(hashes + (np.atleast_1d(salts).astype(np.uint64) + 1) * GOLDEN_GAMMA)


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of each byte span. Hashing of short spans is vectorized, eight bytes at a time."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    uint64_view = np.ndarray(len(data) + 1, "<u8", padded, strides=1)
    sizes = ends - starts
    hashes = derive_hashes(
        uint64_view[starts] & _LOW_BYTES[np.minimum(sizes, 8)], sizes
    )
    pending = np.flatnonzero(sizes > 8)
    for offset in range(8, _SHORT_SPAN, 8):
        remaining = sizes[pending] - offset
        hashes[pending] = mix64(
            hashes[pending]
            ^ (
                uint64_view[starts[pending] + offset]
                & _LOW_BYTES[np.minimum(remaining, 8)]
            )
        )
        pending = pending[remaining > 8]
    spans = zip(starts[pending].tolist(), ends[pending].tolist())
    hashes[pending] = np.fromiter(
        (xxhash.xxh3_64_intdigest(data[start:end]) for start, end in spans), np.uint64
    )
    return hashes


def is_whitespace(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that are a space, tab, line feed, vertical tab, form feed or carriage return."""
    return (data == 32) | (data - np.uint8(9) <= 4)


class Words(NamedTuple):
    """The words in a batch of texts. Text ``t`` contains words ``offsets[t]`` to ``offsets[t + 1]``, end exclusive.

    ``starts`` and ``ends`` index into ``data``, the concatenated bytes of all texts, delimited by ``text_offsets``.
    """

    data: np.ndarray
    text_offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray
    hashes: np.ndarray


def split_words(texts: pa.Array | pa.ChunkedArray) -> Words:
    """Split texts into words on ``is_whitespace`` bytes, preserving case and punctuation."""
    data, text_offsets = value_bytes(texts)
    is_space = is_whitespace(data)
    is_boundary = np.empty(len(data) + 1, bool)
    np.not_equal(is_space[1:], is_space[:-1], out=is_boundary[1:-1])
    is_boundary[text_offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    word_segments = np.flatnonzero(~is_space[boundaries[:-1]])
    starts = boundaries[word_segments]
    ends = boundaries[word_segments + 1]
    offsets = np.searchsorted(starts, text_offsets)
    return Words(
        data, text_offsets, starts, ends, offsets, hash_spans(data, starts, ends)
    )


def rolling_hashes(hashes: np.ndarray, length: int, seed: int = 0) -> np.ndarray:
    """Return a polynomial hash of the ``length`` words starting at each word. ``seed`` selects the hash function.

    Windows ignore text boundaries, and the trailing ones are zero-padded.
    """
    base = int(derive_hashes(np.zeros(1, np.uint64), seed)[0]) & ~7 | 3
    window_hashes = np.zeros(len(hashes), np.uint64)
    partial_hashes = np.concatenate([hashes, np.zeros(length, np.uint64)])
    for bit in range(length.bit_length()):
        size = 1 << bit
        if length & size:
            offset = length % size
            window_hashes += partial_hashes[
                offset : offset + len(window_hashes)
            ] * np.uint64(pow(base, offset, 2**64))
        if 2 * size <= length:
            partial_hashes = partial_hashes[:-size] + partial_hashes[size:] * np.uint64(
                pow(base, size, 2**64)
            )
    return window_hashes


def run_starts(*keys: np.ndarray) -> np.ndarray:
    """Return the start index of each run in which all keys are constant."""
    changed = np.zeros(len(keys[0]), bool)
    changed[:1] = True
    for key in keys:
        changed[1:] |= key[1:] != key[:-1]
    return np.flatnonzero(changed)
