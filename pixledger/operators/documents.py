"""Read published annotation documents and validate them against the format rules."""

from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pixledger.conventions import SPLITS
from pixledger.functions.images import parse_dimensions
from pixledger.functions.json_text import parse_strict_json_object
from pixledger.functions.keys import label_to_class, directory_of, document_key
from pixledger.functions.times import parse_local_minute
from pixledger.schemas import ANNOTATION_DOCUMENT_SCHEMA, ENTRY_FIELDS
from pixledger.sources.contents import read_objects


def document_texts(objects: DataFrame) -> DataFrame:
    """Read a bucket's annotation documents as ``object_key, modified_at, json_text``."""
    key = F.col("object_key")
    is_document = reduce(
        or_, (key.endswith(f"/{split}/{split}.json") for split in SPLITS)
    )
    documents = read_objects(objects.filter(is_document))
    return documents.select(
        key, "modified_at", F.col("body").cast("string").alias("json_text")
    )


def _with_document(texts: DataFrame) -> DataFrame:
    return texts.withColumn(
        "document",
        parse_strict_json_object(F.col("json_text"), ANNOTATION_DOCUMENT_SCHEMA),
    )


def parse_documents(texts: DataFrame) -> DataFrame:
    """Parse ``json_text`` into ``document``, keeping the raw text only where strict parsing fails."""
    return _with_document(texts).withColumn(
        "json_text", F.when(F.isnull("document"), F.col("json_text"))
    )


def unparsable_documents(parsed: DataFrame) -> DataFrame:
    """Return the original rows that ``parse_documents`` could not parse."""
    return parsed.filter(F.isnull("document")).drop("document")


def read_annotations(parsed: DataFrame) -> DataFrame:
    """Explode documents into one typed row per entry, with its ``position`` and parsed dimensions and timestamp."""
    entries = parsed.select(
        "object_key",
        "document.ver_Info",
        "document.type",
        F.posexplode("document.annotation.data").alias("index", "entry"),
    )
    width, height = parse_dimensions(F.col("entry.Dimensions"))
    return entries.select(
        "object_key",
        (F.col("index") + 1).cast("long").alias("position"),
        "ver_Info",
        "type",
        "entry.*",
        width.alias("width"),
        height.alias("height"),
        parse_local_minute(F.col("entry.LastModified")).alias("modified_minute"),
    )


def _has_required_fields(entry: Column) -> Column:
    return reduce(and_, (entry[name].isNotNull() for name in ENTRY_FIELDS))


def _has_path_mismatch(entry: Column) -> Column:
    expected_prefix = F.concat(
        "directory", label_to_class(entry["label_value"]), F.lit("/")
    )
    return ~F.coalesce(entry["FilePath"].startswith(expected_prefix), F.lit(False))


def _sort_key(entry: Column) -> Column:
    return F.struct(
        F.bitwise_not(entry["label_value"]).alias("label_descending"), entry["FilePath"]
    )


def validate_annotations(texts: DataFrame) -> DataFrame:
    """Report whether each document parses, matches its object key and is sorted, and count its invalid entries.

    Each document is a single value, so it is validated in place without an explode or shuffle.
    """
    key = F.col("object_key")
    entries = F.col("document.annotation.data")
    complete = F.col("complete")
    documents = (
        _with_document(texts)
        .withColumns(
            {
                "directory": directory_of(key),
                "complete": F.filter(entries, _has_required_fields),
            }
        )
        .withColumn("order", F.transform(complete, _sort_key))
    )
    checks = {
        "header_ok": key.eqNullSafe(
            document_key(F.col("document.ver_Info"), F.col("document.type"))
        ),
        "entries": F.size(entries).cast("long"),
        "incomplete": (F.size(entries) - F.size(complete)).cast("long"),
        "repeated": (
            F.size(complete) - F.size(F.array_distinct(complete["FilePath"]))
        ).cast("long"),
        "misfiled": F.size(F.filter(complete, _has_path_mismatch)).cast("long"),
        "ordered": F.col("order") == F.sort_array("order"),
    }
    result_cols = (
        F.when(entries.isNotNull(), check).alias(name) for name, check in checks.items()
    )
    return documents.select(key, entries.isNotNull().alias("parsed"), *result_cols)
