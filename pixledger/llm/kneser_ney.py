"""Character n-gram extraction and interpolated Kneser-Ney models backed by sorted arrays.

An n-gram *key* is a 64-bit hash that packs up to four 16-bit symbols, with the last symbol in the highest bits. Keys
are collision-free within the Basic Multilingual Plane. In both NumPy and Spark, a bit shift gives the key of the
n-gram's suffix and a bit mask gives the key of its context. Symbols are never 0, so keys of different orders cannot
collide and all orders share one array.
"""

import unicodedata
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from pixledger.llm.batches import group_sums, sizes_to_offsets

ORDER = 4
SYMBOL_BITS = 16

_SPACE = ord(" ")

# Letters that do not fit in 16 bits are hashed into the surrogate range, which never occurs in valid text.
_SURROGATES = range(0xD800, 0xE000)


def _normalize_code_point(code_point: int) -> int:
    """Map letters and combining marks to lowercase 16-bit symbols, and everything else to a space."""
    character = chr(code_point)
    if unicodedata.category(character)[0] not in "LM":
        return _SPACE
    lower = ord(character.lower()[0])
    return lower if lower < 2 ** SYMBOL_BITS else _SURROGATES[lower % len(_SURROGATES)]


class NGrams(NamedTuple):
    """Keys of the highest-order n-gram ending at each symbol in a batch of texts. ``offsets`` marks text boundaries."""

    keys: np.ndarray
    offsets: np.ndarray


def extract_ngrams(texts: pa.Array) -> NGrams:
    """Extract all n-grams, normalizing each word to end in a single space. Texts with no letters produce none."""
    prefix = " " * (ORDER - 1)
    padded = [
        f"{prefix}{text} " if any(map(str.isalpha, text)) else prefix
        for text in texts.to_pylist()
    ]
    offsets = sizes_to_offsets(list(map(len, padded)))
    code_points = np.frombuffer("".join(padded).encode("utf-32-le"), "<i4").astype(
        np.intp
    )
    unique_code_points = np.flatnonzero(np.bincount(code_points))
    symbol_lookup = np.zeros(unique_code_points[-1] + 1, "<u2")
    symbol_lookup[unique_code_points] = list(
        map(_normalize_code_point, unique_code_points.tolist())
    )
    symbols = symbol_lookup[code_points]

    is_target = symbols != _SPACE
    is_target[1:] |= is_target[:-1].copy()
    keep_mask = is_target.copy()
    keep_mask[offsets[:-1, None] + np.arange(ORDER - 1)] = True
    symbols = symbols[keep_mask]
    keys = np.ndarray(
        len(symbols) - ORDER + 1, "<u8", symbols, strides=symbols.itemsize
    )
    return NGrams(
        keys[is_target[keep_mask][ORDER - 1 :]],
        sizes_to_offsets(group_sums(is_target, offsets)),
    )


class SortedTable(NamedTuple):
    """Lookup table from sorted keys to numeric values, using binary search."""

    keys: np.ndarray
    values: np.ndarray

    def get(self, keys: np.ndarray, default: float) -> np.ndarray:
        if not len(self.keys):
            return np.full(len(keys), default)
        indices = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[indices] == keys, self.values[indices], default)


def _context_keys(keys: np.ndarray, orders: np.ndarray | int) -> np.ndarray:
    return keys & np.asarray((1 << SYMBOL_BITS * (orders - 1)) - 1).astype(np.uint64)


class CharacterModel(NamedTuple):
    """``P(symbol | context) = own[context + symbol] + backoff[context] * P(symbol | context[1:])``."""

    own: SortedTable
    backoff: SortedTable

    @classmethod
    def estimate(
        cls,
        keys: np.ndarray,
        orders: np.ndarray,
        counts: np.ndarray,
        totals: np.ndarray,
        discounts: np.ndarray,
    ) -> "CharacterModel":
        """Estimate a model from n-grams and their Kneser-Ney counts, context totals and discounts.

        A context's backoff weight is the probability mass not assigned to the given n-grams, so probabilities sum to
        one even when rare n-grams included in the totals have been pruned.
        """
        probs = (counts - discounts) / totals
        sort_idx = np.argsort(keys)
        contexts, context_idx = np.unique(
            _context_keys(keys[sort_idx], orders[sort_idx]), return_inverse=True
        )
        backoff = 1 - np.bincount(context_idx, probs[sort_idx])
        return cls(
            SortedTable(keys[sort_idx], probs[sort_idx].astype(np.float32)),
            SortedTable(contexts, backoff),
        )

    def bits(self, keys: np.ndarray) -> np.ndarray:
        """Return the negative log2 probability of the last symbol of each highest-order n-gram."""
        probabilities = np.full(len(keys), 1 / (2**SYMBOL_BITS - 1))
        for order in range(1, ORDER + 1):
            suffixes = keys >> SYMBOL_BITS * (ORDER - order)
            probabilities = (
                self.own.get(suffixes, 0)
                + self.backoff.get(_context_keys(suffixes, order), 1) * probabilities
            )
        return -np.log2(probabilities)


def cross_entropies(ngrams: NGrams, models: list[CharacterModel]) -> np.ndarray:
    """Return bits per symbol for each text (rows) and model (columns), scoring each distinct n-gram once per model."""
    encoded = pa.array(ngrams.keys).dictionary_encode()
    unique_keys = encoded.dictionary.to_numpy()
    indices = encoded.indices.to_numpy().astype(np.intp)
    sort_idx = np.argsort(unique_keys)
    ngram_bits = np.empty(len(unique_keys))
    total_bits = np.empty((len(ngrams.offsets) - 1, len(models)))
    for column, model in enumerate(models):
        ngram_bits[sort_idx] = model.bits(unique_keys[sort_idx])
        total_bits[:, column] = group_sums(
            ngram_bits[indices], ngrams.offsets, np.float64
        )
    return total_bits / np.maximum(np.diff(ngrams.offsets), 1)[:, None]
