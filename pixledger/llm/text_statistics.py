"""Text statistics used as quality classifier features. All are language-agnostic and need no word list."""

import string

import numpy as np
import pyarrow as pa

from pixledger.llm.batches import group_sums, offsets_to_group_ids
from pixledger.llm.words import mix64, rolling_hashes, run_starts, split_words

# Classes of UTF-8 bytes. A non-ASCII character is counted by its leading byte.
_BYTE_CLASSES = {
    "lower": string.ascii_lowercase.encode(),
    "upper": string.ascii_uppercase.encode(),
    "digit": string.digits.encode(),
    "space": b" \t\r",
    "newline": b"\n",
    "stop": b".,;:",
    "exclamation": b"!?",
    "quote": b"\"'()-",
    "symbol": b"#$%&*+/<=>@[\\]^_`{|}~",
    "non_ascii": bytes(range(0xC0, 0x100)),
}
_BYTE_CLASS_MATRIX = np.array(
    [[byte in members for members in _BYTE_CLASSES.values()] for byte in range(256)],
    float,
)
_ENDS_SENTENCE = np.isin(np.arange(256), list(b".!?\"'"))

_SHORT_WORD, _LONG_WORD, _SHORT_LINE = 3, 20, 4


def _repetition_ratios(
    hashes: np.ndarray, text_ids: np.ndarray, num_texts: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return, per text, the fraction of items that repeat an earlier one and the share of the most frequent item."""
    keys = np.sort(text_ids.astype(np.uint64) << 40 | mix64(hashes) >> 24)
    starts = run_starts(keys)
    run_text_ids = (keys[starts] >> 40).view(np.int64)
    item_counts = np.bincount(text_ids, minlength=num_texts)
    top_counts = np.zeros(num_texts, np.int64)
    np.maximum.at(top_counts, run_text_ids, np.diff(starts, append=len(keys)))
    return (item_counts - np.bincount(run_text_ids, minlength=num_texts)) / np.maximum(
        item_counts, 1
    ), top_counts / np.maximum(item_counts, 1)


def text_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    """Compute statistics over each full text, keyed by name. Ratios with a zero denominator are 0."""
    words, num_texts = split_words(texts), len(texts)
    word_text_ids = offsets_to_group_ids(words.offsets)
    lengths = words.ends - words.starts
    byte_bins = (
        np.repeat(np.arange(num_texts) * 256, np.diff(words.text_offsets)) + words.data
    )
    class_counts = (
        np.bincount(byte_bins, minlength=256 * num_texts).reshape(num_texts, 256)
        @ _BYTE_CLASS_MATRIX
    )
    char_counts = class_counts.sum(axis=1)
    word_counts = np.diff(words.offsets)

    words_after_newlines = np.searchsorted(
        words.starts, np.flatnonzero(words.data == ord("\n"))
    )
    line_offsets = np.union1d(words_after_newlines, words.offsets)
    line_text_ids = word_text_ids[line_offsets[:-1]]
    last_bytes = words.data[words.ends[line_offsets[1:] - 1] - 1]
    line_counts = np.bincount(line_text_ids, minlength=num_texts)

    def average_over_words(values: np.ndarray) -> np.ndarray:
        return group_sums(values, words.offsets) / np.maximum(word_counts, 1)

    def average_over_lines(values: np.ndarray) -> np.ndarray:
        return np.bincount(line_text_ids, values, num_texts) / np.maximum(
            line_counts, 1
        )

    statistics = {
        "characters": char_counts,
        "words": word_counts,
        "lines": line_counts,
        **{
            f"{name}_share": column / np.maximum(char_counts, 1)
            for name, column in zip(_BYTE_CLASSES, class_counts.T)
        },
        "word_length": average_over_words(lengths),
        "word_length_variance": average_over_words(lengths**2)
        - average_over_words(lengths) ** 2,
        "short_word_share": average_over_words(lengths <= _SHORT_WORD),
        "long_word_share": average_over_words(lengths >= _LONG_WORD),
        "words_per_line": average_over_lines(np.diff(line_offsets)),
        "short_line_share": average_over_lines(np.diff(line_offsets) <= _SHORT_LINE),
        "finished_line_share": average_over_lines(_ENDS_SENTENCE[last_bytes]),
    }
    trigram_starts = np.flatnonzero(word_text_ids[2:] == word_text_ids[:-2])
    for name, hashes, text_ids in (
        ("word", words.hashes, word_text_ids),
        (
            "triple",
            rolling_hashes(words.hashes, 3)[trigram_starts],
            word_text_ids[trigram_starts],
        ),
        ("line", group_sums(words.hashes, line_offsets, np.uint64), line_text_ids),
    ):
        statistics[f"repeated_{name}_share"], statistics[f"top_{name}_share"] = (
            _repetition_ratios(hashes, text_ids, num_texts)
        )
    return statistics


def statistics_matrix(texts: pa.Array) -> np.ndarray:
    """Return ``text_statistics`` as a feature matrix with one row per text."""
    return np.column_stack(list(text_statistics(texts).values())).astype(np.float32)
