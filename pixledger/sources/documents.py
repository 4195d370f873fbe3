"""Read annotation documents that are too large to load as a single value."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pixledger.schemas import ANNOTATION_DOCUMENT_SCHEMA, ANNOTATION_ENTRY_SCHEMA
from pixledger.sources.files import as_uri

# Start of an entry with four-space indentation. Safe as a delimiter because JSON strings cannot contain raw newlines.
_ENTRY_START = "\n            {"
_OPENING_END = '\n        "data": ['


def read_document_entries(spark: SparkSession, *paths: str) -> DataFrame:
    """Read the entries of annotation documents. Paths may be glob patterns. Malformed input fails the job.

    Spark's multi-line JSON reader cannot split a file. This reader splits the text where ``write_annotations``
    starts each entry, so a large document is read by multiple tasks in parallel. A document with different
    formatting has no such delimiter and is parsed as a whole.
    """
    chunks_df = spark.read.text([as_uri(path) for path in paths], lineSep=_ENTRY_START)
    chunk = F.col("value")
    json_options = {"mode": "FAILFAST"}
    document_entries = F.from_json(chunk, ANNOTATION_DOCUMENT_SCHEMA, json_options)[
        "annotation"
    ]["data"]
    single_entry = F.array(
        F.from_json(F.concat(F.lit("{"), chunk), ANNOTATION_ENTRY_SCHEMA, json_options)
    )
    validated_entries = F.coalesce(
        document_entries, F.raise_error("an annotation document has no list of entries")
    )
    entries = F.when(chunk.rlike(r"^\s*\{"), validated_entries).otherwise(single_entry)
    return chunks_df.filter(~chunk.endswith(_OPENING_END)).select(F.inline(entries))
