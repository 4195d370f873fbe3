"""Weighted shingle sets and their weighted MinHash signatures, computed with DartMinHash (Christiani, 2020).

Each possible element has its own weight-by-rank plane, tiled into unit *regions*. A region's hash seeds a
Poisson-distributed number of points (*darts*), so all sets share the same darts. A dart *hits* a set if it lies below
the set's weight for that element. Each dart maps to one signature coordinate, which stores the minimum rank of its
hits. The probability that two sets match in a coordinate equals their weighted Jaccard similarity: the sum of the
element-wise minimum weights divided by the sum of the maximum weights.

For a signature of size ``k``, only the first ``k log k`` hits matter. The cost per set is therefore ``k log k`` plus
its total weight, compared with ``k`` times its total weight for standard MinHash.
"""

import math
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from pixledger.llm.batches import expand_groups, sizes_to_offsets, offsets_to_group_ids
from pixledger.llm.words import (
    derive_hashes,
    mix64,
    rolling_hashes,
    run_starts,
    split_words,
)

_NO_DART = np.iinfo(np.uint64).max
_STRIP_BATCH_SIZE = 2**15

# Number of fractional bits in a fixed-point rank, enough for a rank to identify its dart.
_RANK_BITS = 44

# Poisson(1) inverse CDF lookup table, mapping a 16-bit random value to the number of darts in a region.
_DARTS_PER_REGION = np.searchsorted(
    np.cumsum([math.exp(-1) / math.factorial(n) for n in range(12)]),
    (np.arange(2**16) + 0.5) / 2**16,
).astype(np.uint8)


class WeightedSets(NamedTuple):
    """Weighted sets in CSR layout: set ``s`` spans ``offsets[s]:offsets[s + 1]`` of ``elements`` and ``weights``."""

    elements: np.ndarray
    weights: np.ndarray
    offsets: np.ndarray


def shingle_sets(texts: pa.Array, shingle_size: int) -> WeightedSets:
    """Return each text's shingles of ``shingle_size`` words, sorted by hash and weighted by frequency.

    A shorter or empty text produces a single shingle containing all its words.
    """
    words = split_words(texts)
    word_counts = np.diff(words.offsets)
    padded_hashes = np.insert(
        words.hashes, np.repeat(words.offsets[1:], shingle_size), 0
    )
    shingle_counts = np.maximum(word_counts - shingle_size + 1, 1)
    text_ids, positions = expand_groups(shingle_counts)
    shingles = rolling_hashes(padded_hashes, shingle_size)[
        sizes_to_offsets(word_counts + shingle_size)[text_ids] + positions
    ]
    offsets = sizes_to_offsets(shingle_counts)
    for start, end in pairwise(offsets.tolist()):
        shingles[start:end].sort()
    unique_indices = run_starts(shingles, text_ids)
    return WeightedSets(
        shingles[unique_indices],
        np.diff(unique_indices, append=len(shingles)),
        np.searchsorted(unique_indices, offsets),
    )


def to_unweighted_sets(sets: WeightedSets) -> list[np.ndarray]:
    """Expand each element of integer weight w into w distinct unweighted elements, preserving Jaccard similarity."""
    element_indices, levels = expand_groups(sets.weights)
    expanded_elements = derive_hashes(sets.elements[element_indices], levels)
    return [
        expanded_elements[start:end]
        for start, end in pairwise(
            sizes_to_offsets(sets.weights)[sets.offsets].tolist()
        )
    ]


def _generate_darts(
    strip_hashes: np.ndarray, strip_weights: np.ndarray, rank_limits: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the strip index, rank and 32 unused random bits of each dart below its strip's weight and rank limit."""
    region_to_strip, rank_offsets = expand_groups(np.ceil(rank_limits).astype(np.int64))
    region_hashes = derive_hashes(strip_hashes[region_to_strip], rank_offsets)
    dart_to_region, dart_indices = expand_groups(
        _DARTS_PER_REGION[(region_hashes >> 48).view(np.int64)]
    )
    dart_hashes = derive_hashes(region_hashes[dart_to_region], dart_indices)
    strip_ids = region_to_strip[dart_to_region]
    ranks = (rank_offsets[dart_to_region].view(np.uint64) << _RANK_BITS) | (
        dart_hashes >> (64 - _RANK_BITS)
    )
    candidate_indices = np.flatnonzero(
        ranks < (rank_limits * 2**_RANK_BITS).astype(np.uint64)[strip_ids]
    )
    strip_ids = strip_ids[candidate_indices]
    ranks = ranks[candidate_indices]
    random_bits = mix64(dart_hashes[candidate_indices])
    is_hit = (random_bits & 0xFFFFFFFF) < (strip_weights * 2**32).astype(np.uint64)[
        strip_ids
    ]
    return strip_ids[is_hit], ranks[is_hit], random_bits[is_hit] >> 32


def dart_minhash(sets: WeightedSets, num_hashes: int) -> np.ndarray:
    """Compute ``num_hashes`` MinHash values per set. Weights may be fractional; zero-weight sets share a signature."""
    num_sets = len(sets.offsets) - 1
    set_ids = offsets_to_group_ids(sets.offsets)
    total_weights = np.bincount(set_ids, sets.weights, num_sets)

    # A strip covers one unit of an element's weight and consists of consecutive regions along the rank axis.
    element_indices, levels = expand_groups(np.ceil(sets.weights).astype(np.int64))
    strip_hashes = derive_hashes(sets.elements[element_indices], levels)
    set_ids = set_ids[element_indices]
    strip_weights = np.minimum(sets.weights[element_indices] - levels, 1)

    signatures = np.full((num_sets, num_hashes), _NO_DART, np.uint64)
    is_pending = total_weights > 0
    expected_hits = num_hashes * (math.log(num_hashes) + 2)
    while is_pending.any():
        pending_strips = np.flatnonzero(is_pending[set_ids])
        for batch in np.array_split(
            pending_strips, len(pending_strips) // _STRIP_BATCH_SIZE + 1
        ):
            strip_ids, ranks, random_bits = _generate_darts(
                strip_hashes[batch],
                strip_weights[batch],
                expected_hits / total_weights[set_ids[batch]],
            )
            coordinates = ((random_bits * num_hashes) >> 32).view(np.int64)
            np.minimum.at(
                signatures.ravel(),
                set_ids[batch][strip_ids] * num_hashes + coordinates,
                ranks,
            )
        is_pending &= (signatures == _NO_DART).any(axis=1)
        expected_hits *= 2
    return signatures


def band_hashes(signatures: np.ndarray, num_bands: int) -> np.ndarray:
    """Split each signature into LSH bands and hash each band together with its index."""
    bands = signatures.reshape(
        len(signatures), num_bands, signatures.shape[1] // num_bands
    )
    hashes = np.arange(num_bands, dtype=np.uint64)
    for row in range(bands.shape[2]):
        hashes = mix64(hashes) + bands[:, :, row]
    return mix64(hashes).view(np.int64)
