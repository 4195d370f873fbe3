"""Strict JSON parsing and exact serialization, built on Spark's JSON functions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}


def parse_strict_json_object(text: Column, schema: str) -> Column:
    """Parse text containing exactly one JSON object that matches ``schema``; return null for anything else.

    ``from_json`` alone ignores trailing content and returns partial results on error. To detect both, the text is
    wrapped in an array between two sentinels, which parse as the adjacent elements only if it is one complete value.
    Each sentinel holds the SHA-256 of the text, so the input cannot forge one.

    The result is a single-row generator for use in ``select`` or ``withColumn``. This blocks predicate
    pushdown, which would otherwise parse the text again for each downstream filter.
    """
    envelope_schema = (
        f"items ARRAY<{schema.replace('<', '<_seal: STRING, ', 1)}>, corrupt STRING"
    )

    def parse(digest: Column) -> Column:
        sentinel = F.concat(F.lit('{"_seal":"'), digest, F.lit('"}'))
        envelope = F.concat(
            F.lit('{"items":['),
            sentinel,
            F.lit(","),
            text,
            F.lit(","),
            sentinel,
            F.lit("]}"),
        )

        def extract_payload(parsed: Column) -> Column:
            first, value, last = (F.get(parsed["items"], index) for index in range(3))
            sentinels_match = (first["_seal"] == digest) & (last["_seal"] == digest)
            return F.when(
                parsed["corrupt"].isNull() & sentinels_match, value.dropFields("_seal")
            )

        return F.transform(
            F.array(F.from_json(envelope, envelope_schema, _STRICT_JSON_OPTIONS)),
            extract_payload,
        )[0]

    return F.explode(F.transform(F.array(F.sha2(text, 256)), parse))


def json_value(value: Column) -> Column:
    """Serialize a single value as JSON. Strings are quoted and escaped, and nulls become ``null``."""
    return F.btrim(F.to_json(F.array(value)), F.lit("[]"))


def to_json_with_nulls(struct: Column) -> Column:
    """Serialize a struct as compact JSON, including null fields."""
    return F.to_json(struct, {"ignoreNullFields": "false"})
