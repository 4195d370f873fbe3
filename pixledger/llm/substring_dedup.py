"""Remove passages that also occur in an earlier document, using a count-min sketch as a prefilter.

The corpus is shuffled once into *blocks* of a few megabytes, and the shuffle output is read three times:

1. Each block counts its windows in a count-min sketch. The sketches are merged by summing their counters.
2. Each block fingerprints the windows whose counters are all at least two, and only these candidates are grouped.
   A counter never underestimates the number of documents containing a window, so there are no false negatives.
3. Each block removes the windows that the grouping found in a document with a smaller id.

A fixed-width sketch would saturate. This one grows with the corpus, so it is never materialized whole: it is split
into *shards* that are merged independently, and each shard reports to a block only on counters that block updated.
A block emits one record per counter or fingerprint, regardless of how many of its documents share the passage.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from pixledger.llm.batches import (
    ROW_BYTES,
    to_arrow_safe_type,
    binary_column,
    find_column_index,
    expand_groups,
    group_sums,
    list_column,
    sizes_to_offsets,
    struct_column,
    value_bytes,
    with_struct_fields,
)
from pixledger.llm.words import mix64, rolling_hashes, run_starts, split_words
from pixledger.session import get_shuffle_partitions

# All records from one block to one shard, or from one shard to one block, are packed into a single row.
_MESSAGE_SCHEMA = "receiver BIGINT, sender BIGINT, records BINARY"
_COUNTER_DTYPE = np.dtype([("column", "<u4"), ("count", "u1")])
_COLUMN_DTYPE = np.dtype("<u4")
_WINDOW_DTYPE = np.dtype(
    [("fingerprint", "V16"), ("first_id", "<i8"), ("place", "<u4"), ("shared", "?")]
)
_MATCH_DTYPE = np.dtype([("first_id", "<i8"), ("place", "<u4")])

_REPORT_SCHEMA = "STRUCT<n_words BIGINT, n_removed BIGINT, removed_spans ARRAY<STRUCT<start BIGINT, end BIGINT>>>"


def _pack_messages(
    sender: pa.Scalar, receivers: np.ndarray, records: np.ndarray
) -> pa.Table:
    order = np.argsort(receivers, kind="stable")
    receivers = receivers[order].astype(np.int64)
    starts = run_starts(receivers)
    packed = binary_column(records.take(order), np.append(starts, len(order)))
    return pa.table(
        {
            "receiver": receivers[starts],
            "sender": pa.repeat(sender, len(starts)),
            "records": packed,
        }
    )


def _unpack_messages(
    messages: pa.Table, dtype: np.dtype
) -> tuple[np.ndarray, np.ndarray]:
    """Return ``(senders, records)``, with one sender per record."""
    data, offsets = value_bytes(messages["records"])
    return np.repeat(
        messages["sender"].to_numpy(), np.diff(offsets) // dtype.itemsize
    ), data.view(dtype)


def _make_records(dtype: np.dtype, *fields: np.ndarray) -> np.ndarray:
    return np.asarray(np.rec.fromarrays(fields, dtype))


def _as_arrow(fingerprints: np.ndarray) -> pa.Array:
    return pa.Array.from_buffers(
        pa.binary(16), len(fingerprints), [None, pa.py_buffer(fingerprints.tobytes())]
    )


def _min_id_per_fingerprint(
    fingerprints: np.ndarray, ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Group by fingerprint and return each element's group index and each group's minimum id."""
    encoded = _as_arrow(fingerprints).dictionary_encode()
    groups = encoded.indices.to_numpy()
    min_ids = np.full(len(encoded.dictionary), np.iinfo(np.int64).max)
    np.minimum.at(min_ids, groups, ids)
    return groups, min_ids


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered = covered + step
    return values


class _Block:
    """One block's documents and their windows, indexed deterministically regardless of shuffle order."""

    def __init__(self, rows: pa.Table, window: int):
        self.rows = rows.sort_by([("id", "ascending"), ("text", "ascending")])
        self.window = window
        self.words = split_words(self.rows["text"])
        window_counts = (
            np.maximum(np.diff(self.words.offsets) - window + 1, 0)
            * self.rows["id"].is_valid().to_numpy()
        )
        self.owners, positions = expand_groups(window_counts)
        self.first_words = self.words.offsets[self.owners] + positions

    def ids(self, window_indices: np.ndarray) -> np.ndarray:
        """Return the document id of each given window."""
        return self.rows["id"].fill_null(0).to_numpy()[self.owners[window_indices]]

    def fingerprints(self, window_indices: np.ndarray | slice) -> np.ndarray:
        """Return a 128-bit fingerprint of the word sequence in each given window."""
        hashes = self.words.hashes
        first_words = self.first_words[window_indices]
        halves = [
            rolling_hashes(values, self.window, seed)[first_words]
            for seed, values in enumerate((hashes, mix64(hashes)))
        ]
        return np.column_stack(halves).view("V16").ravel()

    def without(self, window_indices: np.ndarray) -> pa.Table:
        """Return the rows with the given windows and their trailing whitespace removed, plus a ``report`` column."""
        words = self.words
        first_words = self.first_words[window_indices]
        row_indices = self.owners[window_indices]
        first_windows = run_starts(
            row_indices, np.cumsum(np.diff(first_words, prepend=0) > self.window)
        )
        last_windows = np.append(first_windows, len(window_indices))[1:] - 1
        row_indices = row_indices[first_windows]
        starts = first_words[first_windows]
        ends = first_words[last_windows] + self.window
        span_offsets = np.searchsorted(row_indices, np.arange(len(self.rows) + 1))

        byte_starts = words.starts[starts]
        byte_ends = np.minimum(
            np.append(words.starts, len(words.data))[ends],
            words.text_offsets[row_indices + 1],
        )
        segment_sizes = np.diff(
            np.column_stack([byte_starts, byte_ends]).ravel(),
            prepend=0,
            append=len(words.data),
        )
        retained_bytes = words.data[
            np.repeat(np.arange(len(segment_sizes)) % 2 == 0, segment_sizes)
        ]
        texts = binary_column(
            retained_bytes,
            words.text_offsets
            - sizes_to_offsets(byte_ends - byte_starts)[span_offsets],
        ).view(pa.string())

        spans = struct_column(
            start=starts - words.offsets[row_indices],
            end=ends - words.offsets[row_indices],
        )
        report = struct_column(
            n_words=np.diff(words.offsets),
            n_removed=group_sums(ends - starts, span_offsets),
            removed_spans=list_column(spans, span_offsets),
        )
        texts = pc.if_else(self.rows["text"].is_valid(), texts, self.rows["text"])
        rows = self.rows.set_column(
            self.rows.schema.get_field_index("text"), "text", texts
        )
        return rows.append_column("report", report)


@dataclass(frozen=True)
class _DedupPasses:
    """Per-block and per-shard deduplication steps. The sketch has ``shards * shard_width`` counters in total."""

    window: int
    depth: int
    shards: int
    shard_width: int

    def _counters(self, block: _Block) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield, per sketch row, the counter index and length of each run of windows that share a hash.

        A window's hash is its minimizer: the minimum hash over its half-length subwindows. Identical windows thus
        map to the same counter, as do about a dozen adjacent windows, which are counted once.
        """
        half_window = (self.window + 1) // 2
        width = self.shards * self.shard_width // self.depth
        for row in range(self.depth):
            subwindow_hashes = rolling_hashes(block.words.hashes, half_window, seed=row)
            hashes = _sliding_minimum(subwindow_hashes, self.window - half_window + 1)[
                block.first_words
            ]
            starts = run_starts(hashes, block.owners)
            counters = (mix64(hashes[starts]) % width).astype(np.int64) + row * width
            yield counters, np.diff(starts, append=len(hashes))

    def sketch(self, key: tuple, rows: pa.Table) -> pa.Table:
        """Build the block's local sketch and emit its non-zero counters, capped at two."""
        counter_hits = np.concatenate(
            [counters for counters, _ in self._counters(_Block(rows, self.window))]
        )
        counters, counts = np.unique(counter_hits, return_counts=True)
        shards, columns = np.divmod(counters, self.shard_width)
        return _pack_messages(
            key[0],
            shards,
            _make_records(_COUNTER_DTYPE, columns, np.minimum(counts, 2)),
        )

    def merge(self, key: tuple, messages: pa.Table) -> pa.Table:
        """Sum one shard across all sketches and send each block its counters that total at least two."""
        blocks, counters = _unpack_messages(messages, _COUNTER_DTYPE)
        is_repeated = (
            np.bincount(counters["column"], counters["count"])[counters["column"]] >= 2
        )
        return _pack_messages(
            key[0], blocks[is_repeated], counters["column"][is_repeated]
        )

    def nominate(self, key: tuple, rows: pa.Table, messages: pa.Table) -> pa.Table:
        """Emit one record per distinct window in the block that the sketch flags as a candidate duplicate."""
        block = _Block(rows, self.window)
        shards, columns = _unpack_messages(messages, _COLUMN_DTYPE)
        repeated_counters = pa.array(shards * self.shard_width + columns)
        is_candidate = np.ones(len(block.owners), bool)
        for counters, lengths in self._counters(block):
            is_candidate &= np.repeat(
                pc.is_in(counters, repeated_counters).to_numpy(zero_copy_only=False),
                lengths,
            )
        window_indices = np.flatnonzero(is_candidate)
        fingerprints = block.fingerprints(window_indices)
        ids = block.ids(window_indices)
        groups, min_ids = _min_id_per_fingerprint(fingerprints, ids)
        first_indices = run_starts(np.maximum.accumulate(groups))
        is_shared = np.bincount(groups, ids > min_ids[groups]) > 0
        candidates = _make_records(
            _WINDOW_DTYPE,
            fingerprints[first_indices],
            min_ids,
            window_indices[first_indices],
            is_shared,
        )
        return _pack_messages(
            key[0],
            mix64(fingerprints[first_indices].view(np.uint64)[::2]) % self.shards,
            candidates,
        )

    def group(self, key: tuple, messages: pa.Table) -> pa.Table:
        """Group candidates by fingerprint and send the minimum document id to each block with a later duplicate."""
        blocks, candidates = _unpack_messages(messages, _WINDOW_DTYPE)
        groups, min_ids = _min_id_per_fingerprint(
            candidates["fingerprint"], candidates["first_id"].copy()
        )
        is_duplicate = candidates["shared"] | (candidates["first_id"] > min_ids[groups])
        return _pack_messages(
            key[0],
            blocks[is_duplicate],
            _make_records(
                _MATCH_DTYPE,
                min_ids[groups[is_duplicate]],
                candidates["place"][is_duplicate],
            ),
        )

    def cut(self, _: tuple, rows: pa.Table, messages: pa.Table) -> pa.Table:
        """Remove the block's windows that also occur in a document with a smaller id."""
        block = _Block(rows, self.window)
        _, matches = _unpack_messages(messages, _MATCH_DTYPE)
        fingerprints = block.fingerprints(slice(None))
        matched_fingerprints = _as_arrow(fingerprints[matches["place"]])
        match_indices = (
            pc.index_in(_as_arrow(fingerprints), matched_fingerprints)
            .fill_null(-1)
            .to_numpy()
        )
        window_indices = np.flatnonzero(match_indices >= 0)
        return block.without(
            window_indices[
                block.ids(window_indices)
                > matches["first_id"][match_indices[window_indices]]
            ]
        )


def remove_repeated_passages(
    docs: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    window: int = 50,
    sketch_depth: int = 2,
    block_bytes: int = 2**22,
) -> DataFrame:
    """Remove every sequence of ``window`` consecutive words that also occurs in a document with a smaller id.

    Every row is returned with its deduplicated text, ``n_words`` (before removal), ``n_removed`` and
    ``removed_spans`` (zero-based word indices, end exclusive). Words are split on ASCII whitespace and compared
    without normalization, using a 128-bit fingerprint per window. The remaining text keeps its original spacing.

    Null texts stay null and have no words. Texts shorter than the window are unchanged, and long texts are processed
    in full. Repeats within a document or between rows with the same id are ignored, so duplicate rows get identical
    results. Rows with a null id are unchanged and do not affect other rows. Empty input yields empty output.
    """
    if window < 1 or sketch_depth < 1:
        raise ValueError("the window and the sketch's depth must be at least 1")
    temp_names = [f"column_{index}" for index in range(len(docs.columns))]
    temp_names[find_column_index(docs, text_col)] = "text"
    renamed_df = docs.toDF(*temp_names).withColumn("text", F.col("text").cast("string"))
    fields = renamed_df.schema.toNullable()
    arrow_safe_cols = (
        F.col(field.name).cast(to_arrow_safe_type(field.dataType)) for field in fields
    )
    input_df = renamed_df.select(
        *arrow_safe_cols,
        F.col(temp_names[find_column_index(docs, id_col)]).cast("long").alias("id"),
    )
    (total_bytes,) = input_df.agg(
        F.zeroifnull(
            F.sum(F.zeroifnull(F.octet_length("text")).cast("long") + ROW_BYTES)
        )
    ).first()
    num_blocks = max(
        total_bytes // block_bytes + 1, get_shuffle_partitions(docs.sparkSession)
    )
    passes = _DedupPasses(
        window,
        sketch_depth,
        shards=num_blocks,
        shard_width=sketch_depth * (total_bytes // num_blocks // 4 + 1),
    )

    # Salt the hash with the partition id so that heavily duplicated rows do not skew a single block.
    input_df = input_df.withColumn(
        "block",
        F.pmod(F.xxhash64("id", "text", F.spark_partition_id()), F.lit(num_blocks)),
    )
    blocks = input_df.groupBy("block")
    sketches = blocks.applyInArrow(
        lambda key, block: passes.sketch(key, block), _MESSAGE_SCHEMA
    ).groupBy("receiver")
    repeated_counters = sketches.applyInArrow(
        lambda key, shard: passes.merge(key, shard), _MESSAGE_SCHEMA
    ).groupBy("receiver")
    candidates_df = blocks.cogroup(repeated_counters).applyInArrow(
        lambda key, rows, messages: passes.nominate(key, rows, messages),
        _MESSAGE_SCHEMA,
    )
    matches_df = candidates_df.groupBy("receiver").applyInArrow(
        lambda key, shard: passes.group(key, shard), _MESSAGE_SCHEMA
    )
    schema = StructType(
        [*input_df.schema.toNullable(), *StructType.fromDDL(f"report {_REPORT_SCHEMA}")]
    )
    # Tasks receive timestamps in the session time zone but must return them in UTC.
    arrow_schema = to_arrow_schema(schema)
    blocks_with_matches = blocks.cogroup(matches_df.groupBy("receiver"))
    deduped_df = blocks_with_matches.applyInArrow(
        lambda key, rows, messages: passes.cut(key, rows, messages).cast(arrow_schema),
        schema,
    )
    restored_cols = (
        F.col(field.name).cast(field.dataType).alias(name)
        for field, name in zip(fields, docs.columns)
    )
    return with_struct_fields(
        deduped_df.select(*restored_cols, deduped_df["report"]), deduped_df["report"]
    ).drop(deduped_df["report"])
