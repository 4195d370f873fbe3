"""Turn raw documents into packed training sequences.

Quality filtering runs first to reduce the input to the more expensive stages. Document-level deduplication runs before
substring deduplication, which would otherwise leave fragments of duplicate documents behind. Secrets are redacted once
the text is final, and the result is packed.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pixledger.llm.batches import temp_column_name
from pixledger.llm.near_dedup import drop_near_duplicates
from pixledger.llm.packing import pack_documents
from pixledger.llm.quality import fit_quality_classifier
from pixledger.llm.queries import QUALITY_THRESHOLD, read_corpus_table
from pixledger.llm.secret_scan import redact_secrets
from pixledger.llm.substring_dedup import remove_repeated_passages
from pixledger.session import checkpoint_as_table, start_session


def _alias_passthrough_columns(docs: DataFrame) -> DataFrame:
    """Give passthrough columns temporary names so that an operator's output columns cannot overwrite them."""
    return docs.toDF(
        *(
            name if name in ("doc_id", "text", "n_chars") else temp_column_name()
            for name in docs.columns
        )
    )


def _restore_input_columns(docs: DataFrame, transformed_df: DataFrame) -> DataFrame:
    """Undo ``_alias_passthrough_columns``, drop the columns the operator added, and recompute ``n_chars``."""
    with_length_df = transformed_df.withColumn(
        "n_chars", F.char_length("text").cast("long")
    )
    return with_length_df.select(transformed_df.columns[: len(docs.columns)]).toDF(
        *docs.columns
    )


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a quality classifier on the ``labels`` table and drop documents that score below the threshold.

    Null text is scored as empty text, and duplicate rows get the same score. Without labels, all documents are kept.
    """
    classifier = fit_quality_classifier(
        docs, read_corpus_table(spark, sf_dir, "labels")
    )
    score_col = temp_column_name()
    return (
        classifier.score(docs, score_col=score_col)
        .filter(F.col(score_col) >= QUALITY_THRESHOLD)
        .drop(score_col)
    )


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the smallest id in each group.

    Identical rows count as duplicates, as do all documents with null, empty or blank text.
    """
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages of 50 or more words found in an earlier document, and drop documents left with no words.

    Rows with null, empty or short text, and rows without an id, pass through unchanged.
    """
    deduped_df = remove_repeated_passages(_alias_passthrough_columns(docs))
    return _restore_input_columns(
        docs, deduped_df.filter("n_removed = 0 OR n_removed < n_words")
    )


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace every secret with a placeholder. All rows are kept, and text without secrets is unchanged."""
    return _restore_input_columns(
        docs, redact_secrets(_alias_passthrough_columns(docs))
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack all documents, returning one row per chunk with its token ids.

    Null or empty text yields only the end-of-document token.
    """
    return pack_documents(docs).withColumn("ids_crc32", F.crc32("token_ids"))


STAGES = [
    ("quality_classifier", filter_quality),
    ("near_dedup", drop_copies),
    ("substring_dedup", cut_repeated_passages),
    ("secret_scan", redact),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``. An empty table yields no rows.

    Each stage's output is checkpointed to shared storage as Parquet, so that losing an executor never
    causes an earlier stage to be recomputed.
    """
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = checkpoint_as_table(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate, redact and pack a corpus."
    )
    parser.add_argument(
        "corpus", help="folder that holds documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="new folder for the packed pieces")
    args = parser.parse_args()
    run(start_session(), args.corpus).write.parquet(args.output)
