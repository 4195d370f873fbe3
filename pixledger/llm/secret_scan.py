"""Find and redact credentials in texts, without a shuffle.

A single Aho-Corasick automaton scans each text once for the keywords of all rules. A rule's regex runs only at
its keyword hits, anchored at the start of the keyword, and each match must then pass the rule's length or
checksum validation. The automaton's input is lowercased and has all hex digits mapped to one symbol, so even a
bare hex string can be found by keyword.
"""

import string
from collections.abc import Sequence
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pixledger.llm.batches import (
    sliced_udf,
    temp_column_name,
    struct_column,
    sanitize_text,
)
from pixledger.llm.secret_rules import DEFAULT_RULES, Rule

_NORMALIZATION_TABLE = (
    bytes(range(256))
    .lower()
    .translate(bytes.maketrans(string.hexdigits.encode(), b"0" * len(string.hexdigits)))
)

_SECRETS_SCHEMA = (
    "ARRAY<STRUCT<kind STRING, start BIGINT, end BIGINT, secret_start BIGINT>>"
)
_SECRET_ARROW_TYPE = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int64(),
        "end": pa.int64(),
        "secret_start": pa.int64(),
    }
)


class Secret(NamedTuple):
    """A match as code point offsets, end exclusive. Any part before ``secret_start`` only names the secret."""

    kind: str
    start: int
    end: int
    secret_start: int


def _normalize_for_keywords(text: str) -> str:
    """Normalize case and hex digits, emitting one character per code point to preserve offsets."""
    return (
        text.encode("latin-1", "replace")
        .translate(_NORMALIZATION_TABLE)
        .decode("latin-1")
    )


class Scanner:
    """Applies secret detection rules to one text at a time."""

    def __init__(self, rules: Sequence[Rule]):
        self._rules = rules
        self._automaton = ahocorasick.Automaton()
        for rule_index, rule in enumerate(rules):
            for keyword in set(map(_normalize_for_keywords, rule.keywords)):
                _, rule_indices = self._automaton.get(keyword, (0, ()))
                self._automaton.add_word(
                    keyword, (len(keyword) - 1, (*rule_indices, rule_index))
                )
        self._automaton.make_automaton()

    def find(self, text: str) -> list[Secret]:
        """Find each rule's leftmost non-overlapping matches and return the valid ones, sorted by start, then rule."""
        matches = []
        last_match_ends = [0] * len(self._rules)
        for last_index, (last_char_offset, rule_indices) in self._automaton.iter(
            _normalize_for_keywords(text)
        ):
            start = last_index - last_char_offset
            for rule_index in rule_indices:
                rule = self._rules[rule_index]
                if start >= last_match_ends[rule_index] and (
                    match := rule.pattern.match(text, start)
                ):
                    last_match_ends[rule_index] = match.end()
                    group = rule.pattern.groupindex.get("secret", 0)
                    if rule.valid(match[group]):
                        matches.append(
                            (
                                start,
                                rule_index,
                                Secret(
                                    rule.kind, start, match.end(), match.start(group)
                                ),
                            )
                        )
        return [secret for _, _, secret in sorted(matches)]


def _redact_text(text: str, secrets: list[Secret], placeholder: str) -> str:
    segments, position = [], 0
    for start, end in sorted((secret.secret_start, secret.end) for secret in secrets):
        if start > position or not segments:
            segments.append(text[position:start])
        position = max(position, end)
    return placeholder.join([*segments, text[position:]])


def scan_secrets(
    docs: DataFrame, rules: Sequence[Rule] = DEFAULT_RULES, *, text_col: str = "text"
) -> DataFrame:
    """Add a ``secrets`` column with the ``kind``, ``start``, ``end`` and ``secret_start`` of each secret found.

    Offsets are zero-based and in code points. Secrets are sorted by start, then by rule order, and different kinds
    may overlap. Null and empty texts yield an empty array. Each text is scanned in full and independently, so
    duplicate rows are preserved and empty input yields empty output.
    """

    def scan_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            map(Scanner(rules).find, texts.to_pylist()), pa.list_(_SECRET_ARROW_TYPE)
        )

    return docs.withColumn(
        "secrets", sliced_udf(scan_batch, _SECRETS_SCHEMA)(sanitize_text(text_col))
    )


def redact_secrets(
    docs: DataFrame,
    rules: Sequence[Rule] = DEFAULT_RULES,
    *,
    text_col: str = "text",
    placeholder: str = "[REDACTED]",
) -> DataFrame:
    """Replace the secrets that ``scan_secrets`` detects with ``placeholder`` and add an ``n_secrets`` column.

    In an assignment only the value is redacted, and overlapping secrets share one placeholder. Texts without
    secrets, including nulls, are left unchanged.
    """

    def redact_batch(column: pa.Array) -> pa.Array:
        texts = column.to_pylist()
        matches = list(map(Scanner(rules).find, texts))
        redacted = [
            _redact_text(text, secrets, placeholder) if secrets else None
            for text, secrets in zip(texts, matches)
        ]
        return struct_column(
            text=pa.array(redacted, pa.string()),
            count=pa.array(map(len, matches), pa.int64()),
        )

    result_col = temp_column_name()
    scanned_df = docs.withColumn(
        result_col,
        sliced_udf(redact_batch, "text STRING, count BIGINT")(sanitize_text(text_col)),
    )
    updates = {
        text_col: F.coalesce(F.col(result_col)["text"], text_col),
        "n_secrets": F.col(result_col)["count"],
    }
    return scanned_df.withColumns(updates).drop(result_col)
