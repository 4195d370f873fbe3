"""Batched invertible Bloom lookup tables (IBLTs; Goodrich and Mitzenmacher, 2011).

Each table has three equally sized subtables, and a key is inserted into one cell of each. Subtracting two tables
cancels their shared keys, however many there are. A cell left with a single key is *pure*: its key can be recovered
and removed from its other cells, which may become pure in turn. This *peeling* usually succeeds with 1.5 cells per
key in the difference.
"""

from typing import NamedTuple

import numpy as np

from pixledger.llm.words import derive_hashes

NUM_SUBTABLES = 3

# Each cell stores its key count, the sum of its key checksums and the sum of its keys. Sums wrap on overflow.
CELL_DTYPE = np.dtype([("count", "<i4"), ("checks", "<u4"), ("keys", "<u8")])


class PeelResult(NamedTuple):
    """Recovered keys with their table indices and signs. ``emptied`` flags the tables that were fully decoded."""

    tables: np.ndarray
    keys: np.ndarray
    signs: np.ndarray
    emptied: np.ndarray


def _key_checksums(keys: np.ndarray) -> np.ndarray:
    return derive_hashes(keys, NUM_SUBTABLES).astype(np.uint32)


def _add(
    cells: np.ndarray, table_ids: np.ndarray, keys: np.ndarray, signs: np.ndarray
) -> None:
    subtable_size = cells.shape[1] // NUM_SUBTABLES
    flat_cells = cells.ravel()
    deltas = {
        "count": signs,
        "checks": _key_checksums(keys) * signs.astype(np.uint32),
        "keys": keys * signs.astype(np.uint64),
    }
    for subtable_id in range(NUM_SUBTABLES):
        cell_indices = (table_ids * NUM_SUBTABLES + subtable_id) * subtable_size + (
            derive_hashes(keys, subtable_id) % subtable_size
        ).astype(np.int64)
        for field, values in deltas.items():
            np.add.at(flat_cells[field], cell_indices, values)


def build_tables(
    table_ids: np.ndarray, keys: np.ndarray, num_tables: int, num_cells: int
) -> np.ndarray:
    """Build ``num_tables`` tables of ``num_cells`` cells, inserting ``keys[i]`` into table ``table_ids[i]``."""
    if num_cells < NUM_SUBTABLES or num_cells % NUM_SUBTABLES:
        raise ValueError(
            f"the number of cells must be a positive multiple of {NUM_SUBTABLES}"
        )
    cells = np.zeros((num_tables, num_cells), CELL_DTYPE)
    _add(cells, table_ids, keys, np.ones(len(keys), np.int32))
    return cells


def key_counts(cells: np.ndarray) -> np.ndarray:
    """Return the number of keys inserted into each table."""
    return cells["count"].sum(axis=1) // NUM_SUBTABLES


def peel_difference(left: np.ndarray, right: np.ndarray) -> PeelResult:
    """Decode each table pair's symmetric difference. Keys only in ``left`` get sign 1, those only in ``right`` -1."""
    cells = np.empty(left.shape, CELL_DTYPE)
    for field in CELL_DTYPE.names:
        cells[field] = left[field] - right[field]
    recovered = []
    stalled_steps = 0
    subtable_size = cells.shape[1] // NUM_SUBTABLES
    # A key occurs only once per subtable, so all pure cells of a subtable can be peeled together. Each peeled key
    # permanently empties a cell, which gives an iteration limit that also guards against tampered input.
    for step in range(NUM_SUBTABLES * (cells.shape[1] + 1)):
        subtable = cells[:, step % NUM_SUBTABLES * subtable_size :][:, :subtable_size]
        table_ids, cell_indices = np.nonzero(np.abs(subtable["count"]) == 1)
        candidates = subtable[table_ids, cell_indices]
        signs = candidates["count"]
        keys = candidates["keys"] * signs.astype(np.uint64)
        is_pure = _key_checksums(keys) == candidates["checks"] * signs.astype(np.uint32)
        recovered.append((table_ids[is_pure], keys[is_pure], signs[is_pure]))
        _add(cells, table_ids[is_pure], keys[is_pure], -signs[is_pure])
        stalled_steps = 0 if is_pure.any() else stalled_steps + 1
        if stalled_steps == NUM_SUBTABLES:
            break
    return PeelResult(
        *map(np.concatenate, zip(*recovered)),
        emptied=~cells.view(np.uint64).any(axis=1),
    )
