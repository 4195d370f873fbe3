"""Pack items into balanced windows using the multiway differencing method of Karmarkar and Karp (1982)."""

import heapq
import math
from bisect import insort
from typing import NamedTuple

import numpy as np


class Pieces(NamedTuple):
    """Parallel arrays holding each piece's source item, start offset within that item, length and assigned window."""

    items: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    windows: np.ndarray


def partition_by_differencing(lengths: np.ndarray, num_windows: int) -> np.ndarray:
    """Assign each item to one of ``num_windows`` windows so that their loads are nearly equal.

    Each item starts as its own partial partition. The two most imbalanced partitions are repeatedly merged, pairing
    their windows in opposite load order, until one remains. A partition stores only its non-empty windows, as
    ``(load, representative item)`` tuples in ascending load order.
    """
    parents = np.arange(len(lengths))
    heap = [
        (-length, item, [(length, item)])
        for item, length in enumerate(lengths.tolist())
    ]
    heapq.heapify(heap)
    while len(heap) > 1:
        (_, partition_id, merged), (_, _, other) = heapq.heappop(heap), heapq.heappop(
            heap
        )
        if len(merged) < len(other):
            merged, other = other, merged
        # Each partition's fullest windows pair with the other's empty ones, so only the least loaded are combined.
        num_overlapping = max(len(merged) + len(other) - num_windows, 0)
        for index, (load, item) in enumerate(reversed(merged[:num_overlapping])):
            parents[other[index][1]] = item
            other[index] = load + other[index][0], item
        del merged[:num_overlapping]
        for window in other:
            insort(merged, window)
        min_load = merged[0][0] if len(merged) == num_windows else 0
        heapq.heappush(heap, (min_load - merged[-1][0], partition_id, merged))
    while not np.array_equal(parents, grandparents := parents[parents]):
        parents = grandparents
    return np.unique(parents, return_inverse=True)[1]


def pack_windows(lengths: np.ndarray, capacity: int, max_padding: float) -> Pieces:
    """Bin-pack items of length 1 to ``capacity`` into a small number of windows.

    The window count starts at its lower bound and increases while any window overflows, until a further increase
    would push the padding fraction above ``max_padding``. After that, items are split instead to reduce overflowing
    windows, and a growing number of the fullest ones, towards the mean load. The resulting small pieces help
    differencing balance the loads.
    """
    items = np.arange(len(lengths))
    starts = np.zeros(len(lengths), np.int64)
    lengths = lengths.astype(np.int64)
    total_length, min_splits = int(lengths.sum()), 2
    num_windows = math.ceil(total_length / capacity)
    max_windows = (
        max(num_windows, math.floor(total_length / (capacity * (1 - max_padding))))
        if max_padding < 1
        else len(lengths)
    )
    while True:
        window_ids = partition_by_differencing(lengths, num_windows)
        loads = np.bincount(window_ids, lengths).astype(np.int64)
        overflows = loads[loads > capacity] - capacity
        if not len(overflows):
            return Pieces(items, starts, lengths, window_ids)
        if num_windows < max_windows:
            num_windows = min(
                num_windows + math.ceil(overflows.sum() / capacity), max_windows
            )
            continue
        fullest_windows = np.argsort(-loads, kind="stable")[
            : max(len(overflows), min_splits)
        ]
        sort_order = np.lexsort((-lengths, window_ids))
        longest_pieces = sort_order[
            np.searchsorted(window_ids[sort_order], fullest_windows)
        ]
        split_lengths = np.minimum(
            loads[fullest_windows] - total_length // num_windows,
            lengths[longest_pieces] // 2,
        )
        longest_pieces = longest_pieces[split_lengths > 0]
        split_lengths = split_lengths[split_lengths > 0]
        lengths[longest_pieces] -= split_lengths
        items = np.append(items, items[longest_pieces])
        starts = np.append(starts, starts[longest_pieces] + lengths[longest_pieces])
        lengths = np.append(lengths, split_lengths)
        min_splits = 2 * min_splits
        if not len(split_lengths):
            num_windows += 1
