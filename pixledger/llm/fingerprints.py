"""Document fingerprints for paragraph-level diffs between two versions.

A fingerprint is a base64-encoded invertible Bloom lookup table of a text's paragraph digests. Its size is fixed, and
successful decoding depends on the size of the difference, not of the documents. Similarity (the ``likeness`` field)
is the Jaccard similarity of the two documents' paragraphs. None of these operations requires a shuffle.

A paragraph is a non-blank line with surrounding whitespace stripped. Duplicate paragraphs count separately, and
paragraph order is ignored. Null and empty texts have no paragraphs and a similarity of 1 to each other. Rows are
processed independently, so duplicates are preserved and empty input produces empty output.
"""

import base64
from collections import Counter

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column

from pixledger.llm import bloom_tables
from pixledger.llm.batches import list_column, sliced_udf, struct_column, sanitize_text

DEFAULT_CELLS = 24

_COMPARISON_SCHEMA = """old_fingerprint STRING, new_fingerprint STRING, likeness DOUBLE,
    removed ARRAY<BIGINT>, added ARRAY<BIGINT>, cells BIGINT"""


def paragraph_digests(text: str) -> list[int]:
    """Return a 64-bit digest per paragraph. Each occurrence of a duplicate paragraph gets a distinct digest."""
    counts = Counter(filter(None, map(str.strip, text.split("\n"))))
    return [
        xxhash.xxh3_64_intdigest(line.encode(), seed)
        for line, count in counts.items()
        for seed in range(count)
    ]


def _hash_paragraphs(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and digest of every paragraph in ``texts``."""
    digests = list(map(paragraph_digests, texts.to_pylist()))
    row_ids = np.repeat(np.arange(len(digests)), list(map(len, digests)))
    return row_ids, np.array(
        [digest for row_digests in digests for digest in row_digests], np.uint64
    )


def _encode_fingerprints(tables: np.ndarray) -> pa.Array:
    return pa.array(
        [base64.b64encode(table.tobytes()) for table in tables], pa.string()
    )


def _compute_similarity(
    old_tables: np.ndarray, new_tables: np.ndarray, diff_row_ids: np.ndarray
) -> np.ndarray:
    total_counts = bloom_tables.key_counts(old_tables) + bloom_tables.key_counts(
        new_tables
    )
    diff_counts = np.bincount(diff_row_ids, minlength=len(total_counts))
    return np.divide(
        total_counts - diff_counts,
        total_counts + diff_counts,
        out=np.ones(len(total_counts)),
        where=total_counts > 0,
    )


def fingerprint(text: Column | str, num_cells: int = DEFAULT_CELLS) -> Column:
    """Compute a fingerprint of the full text, using 16 bytes per cell. Equal texts have equal fingerprints."""

    def fingerprint_batch(texts: pa.Array) -> pa.Array:
        return _encode_fingerprints(
            bloom_tables.build_tables(*_hash_paragraphs(texts), len(texts), num_cells)
        )

    return sliced_udf(
        fingerprint_batch,
        "STRING",
        row_bytes=num_cells * bloom_tables.CELL_DTYPE.itemsize,
    )(sanitize_text(text))


def fingerprint_similarity(
    old_fingerprint: Column | str,
    new_fingerprint: Column | str,
    num_cells: int = DEFAULT_CELLS,
) -> Column:
    """Compute the Jaccard similarity from two stored fingerprints, without the original texts.

    The result is null if either fingerprint is null or does not have ``num_cells`` cells, or if the difference is too
    large to decode at that size. Use ``compare_versions`` for those cases.
    """
    table_bytes = num_cells * bloom_tables.CELL_DTYPE.itemsize

    def compute_batch_similarity(
        old_fingerprints: pa.Array, new_fingerprints: pa.Array
    ) -> pa.Array:
        decoded_columns = [
            [base64.b64decode(encoded or "") for encoded in column.to_pylist()]
            for column in (old_fingerprints, new_fingerprints)
        ]
        is_valid = np.array(
            [len(a) == len(b) == table_bytes for a, b in zip(*decoded_columns)]
        )
        buffers = (
            b"".join(
                table if len(table) == table_bytes else bytes(table_bytes)
                for table in column
            )
            for column in decoded_columns
        )
        tables = [
            np.frombuffer(buffer, bloom_tables.CELL_DTYPE).reshape(-1, num_cells)
            for buffer in buffers
        ]
        peeled = bloom_tables.peel_difference(*tables)
        return pa.array(
            _compute_similarity(*tables, peeled.tables),
            mask=~(is_valid & peeled.emptied),
        )

    return sliced_udf(compute_batch_similarity, "DOUBLE", row_bytes=table_bytes)(
        old_fingerprint, new_fingerprint
    )


def compare_versions(
    old_text: Column | str, new_text: Column | str, num_cells: int = DEFAULT_CELLS
) -> Column:
    """Fingerprint two texts and decode their difference, doubling the table size until decoding succeeds.

    The result is a struct of ``old_fingerprint``, ``new_fingerprint``, their Jaccard similarity (``likeness``), the
    sorted digests of the ``removed`` and ``added`` paragraphs, and the number of ``cells`` needed to recover them all.
    """

    def compare_batch(old_texts: pa.Array, new_texts: pa.Array) -> pa.Array:
        num_rows, hashed_versions = len(old_texts), [
            _hash_paragraphs(old_texts),
            _hash_paragraphs(new_texts),
        ]
        fingerprints = tables = [
            bloom_tables.build_tables(row_ids, keys, num_rows, num_cells)
            for row_ids, keys in hashed_versions
        ]
        table_sizes, pending_rows, recovered = (
            np.full(num_rows, num_cells),
            np.arange(num_rows),
            [],
        )
        while len(pending_rows):
            peeled = bloom_tables.peel_difference(*tables)
            fully_decoded = peeled.emptied[peeled.tables]
            recovered.append(
                (
                    pending_rows[peeled.tables[fully_decoded]],
                    peeled.keys[fully_decoded].view(np.int64),
                    peeled.signs[fully_decoded],
                )
            )
            failed = ~peeled.emptied
            pending_rows, retry_row_ids = pending_rows[failed], np.cumsum(failed) - 1
            table_sizes[pending_rows] = next_size = 2 * tables[0].shape[1]
            hashed_versions = [
                (retry_row_ids[row_ids[failed[row_ids]]], keys[failed[row_ids]])
                for row_ids, keys in hashed_versions
            ]
            tables = [
                bloom_tables.build_tables(row_ids, keys, len(pending_rows), next_size)
                for row_ids, keys in hashed_versions
            ]
        row_ids, keys, signs = map(np.concatenate, zip(*recovered))
        sort_order = np.lexsort((keys, row_ids))

        def collect_digests(sign: int) -> pa.Array:
            indices = sort_order[signs[sort_order] == sign]
            return list_column(
                keys[indices],
                np.searchsorted(row_ids[indices], np.arange(num_rows + 1)),
            )

        return struct_column(
            old_fingerprint=_encode_fingerprints(fingerprints[0]),
            new_fingerprint=_encode_fingerprints(fingerprints[1]),
            likeness=_compute_similarity(*fingerprints, row_ids),
            removed=collect_digests(1),
            added=collect_digests(-1),
            cells=table_sizes,
        )

    compare_udf = sliced_udf(
        compare_batch,
        _COMPARISON_SCHEMA,
        row_bytes=num_cells * bloom_tables.CELL_DTYPE.itemsize,
        max_bytes=2**22,
    )
    return compare_udf(sanitize_text(old_text), sanitize_text(new_text))
