"""Select a small set of candidate pairs for exact comparison within one tile of a large LSH bucket.

Each set is summarized as a *parity bitmap* in which every element flips one bit. Shared elements cancel out, so the
Hamming distance between two bitmaps never exceeds the size of the sets' symmetric difference, and the filter has no
false negatives (Sandes, Teodoro and Melo, 2020). With a few bits per element, false positives are rare.
"""

from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

_BITS_PER_ELEMENT = 4
_MIN_BITS = 512


class TileMember(NamedTuple):
    """A text in a tile. Each *probe* is compared with every *target* that has a different ``root``."""

    node: int
    root: int
    weight: int
    parity: bytes
    is_probe: bool
    is_target: bool


def parity_bitmap(elements: np.ndarray) -> bytes:
    """Build the parity bitmap of a set of hashes. Its size is a power of two, so it XOR-folds to any smaller size."""
    num_bits = max(1 << (_BITS_PER_ELEMENT * len(elements) - 1).bit_length(), _MIN_BITS)
    flip_counts = np.zeros(num_bits, np.uint8)
    np.add.at(flip_counts, (elements % num_bits).view(np.int64), np.uint8(1))
    return np.packbits(flip_counts & 1).tobytes()


def _xor_fold(bitmaps: np.ndarray, num_words: int) -> np.ndarray:
    if bitmaps.shape[1] == num_words:
        return bitmaps
    return np.bitwise_xor.reduce(bitmaps.reshape(len(bitmaps), -1, num_words), axis=1)


def _find_candidate_pairs(
    members: list[TileMember], threshold: float
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield candidate probes and targets as indices into ``members``, with an upper bound on their similarity."""
    targets_by_size: dict[int, list[int]] = {}
    for i, member in enumerate(members):
        if member.is_target:
            targets_by_size.setdefault(len(member.parity), []).append(i)
    for target_indices in map(np.array, targets_by_size.values()):
        roots, weights = np.array(
            [(members[i].root, members[i].weight) for i in target_indices]
        ).T
        bitmaps = np.stack(
            [np.frombuffer(members[i].parity, np.uint64) for i in target_indices]
        )
        for i, probe in enumerate(members):
            if not probe.is_probe:
                continue
            passes_length_filter = (
                np.minimum(weights, probe.weight) / np.maximum(weights, probe.weight)
                >= threshold
            )
            candidates = np.flatnonzero(passes_length_filter & (roots != probe.root))
            if len(candidates):
                probe_bitmap = np.frombuffer(probe.parity, np.uint64)[None]
                num_words = min(probe_bitmap.shape[1], bitmaps.shape[1])
                popcounts = np.bitwise_count(
                    _xor_fold(bitmaps[candidates], num_words)
                    ^ _xor_fold(probe_bitmap, num_words)
                )
                hamming = popcounts.sum(axis=1, dtype=np.int64)
                total_weights = weights[candidates] + probe.weight
                upper_bounds = (total_weights - hamming) / (total_weights + hamming)
                may_match = upper_bounds >= threshold
                yield np.full(may_match.sum(), i), target_indices[
                    candidates[may_match]
                ], upper_bounds[may_match]


def propose_pairs(
    members: list[TileMember], threshold: float, tries: int
) -> tuple[set[tuple[int, int]], bool]:
    """Return the node pairs to verify, and whether other candidates were pruned on the assumption that these match.

    Candidates are visited in descending order of similarity bound. Once a root has ``tries`` pairs, it is
    optimistically merged with its last partner (union-find), and pairs within the merged set are pruned. This gives
    at most ``tries`` pairs per root. If they all match, they connect everything the full candidate set could.
    """
    candidates = list(_find_candidate_pairs(members, threshold))
    if not candidates:
        return set(), False
    probes, targets, upper_bounds = map(np.concatenate, zip(*candidates))
    order = np.argsort(-upper_bounds, kind="stable")
    parents = {member.root: member.root for member in members}
    pair_counts = Counter()

    def find_root(root: int) -> int:
        while parents[root] != root:
            parents[root] = root = parents[parents[root]]
        return root

    pairs, pruned = set(), False
    for probe, target in zip(probes[order].tolist(), targets[order].tolist()):
        probe, target = members[probe], members[target]
        probe_root = find_root(probe.root)
        target_root = find_root(target.root)
        if pruned and probe_root == target_root:
            continue
        pair = max(probe.node, target.node), min(probe.node, target.node)
        if probe_root == target_root:
            pruned = pair not in pairs
        elif pair not in pairs:
            pairs.add(pair)
            pair_counts[probe_root] += 1
            if pair_counts[probe_root] == tries:
                parents[probe_root] = target_root
    return pairs, pruned
