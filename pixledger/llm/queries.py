"""Queries that run the operators on a *corpus directory*, each a function of ``(spark, data_dir)``.

The directory contains ``documents``, ``labels``, ``pages`` and ``embeddings``, each as ``<name>.parquet``. Results
are meant for auditing a run: where an operator outputs text or token ids, they contain a digest of that output.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pixledger.llm.bpe import BytePairTokenizer
from pixledger.llm.html_text import extract_text
from pixledger.llm.language_id import fit_language_identifier
from pixledger.llm.near_dedup import near_duplicate_clusters
from pixledger.llm.packing import pack_documents
from pixledger.llm.quality import fit_quality_classifier
from pixledger.llm.search import quantize, top_k
from pixledger.llm.secret_rules import PATTERN_RULES
from pixledger.llm.secret_scan import scan_secrets
from pixledger.llm.substring_dedup import remove_repeated_passages

# Minimum quality score to keep a document. Below 0.5 because dropping a good document is worse than keeping a bad one.
QUALITY_THRESHOLD = 0.3


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from the corpus directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _in_fold(fold: int, num_folds: int) -> Column:
    """Check whether the CRC-32 of the id string, modulo ``num_folds``, equals ``fold``. Null ids are in no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words removed from each document as repeats of earlier documents, and hash the remaining words."""
    deduplicated = remove_repeated_passages(
        read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    normalized_text = F.trim(
        F.regexp_replace(F.coalesce("text", F.lit("")), r"[\t-\r ]{2,}|[\t-\r]", " ")
    )
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )


REPEATED_PASSAGES_SQL = r"""
WITH texts AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words FROM documents
), words AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place, len(words) AS n_words FROM texts
), windows AS (
    SELECT *, string_agg(word, ' ') OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING)
        AS passage
    FROM words
), judged AS (
    SELECT doc_id, word, place, place + 49 <= n_words AND doc_id > min(doc_id) OVER (PARTITION BY passage) AS late
    FROM windows
), covered AS (
    SELECT *, bool_or(late) OVER (PARTITION BY doc_id ORDER BY place ROWS 49 PRECEDING) AS removed FROM judged
)
SELECT doc_id, count(word) AS n_words, count(word) FILTER (removed) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
FROM documents LEFT JOIN covered USING (doc_id) GROUP BY doc_id
"""


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the smallest id in its cluster of exact and near duplicates."""
    return near_duplicate_clusters(
        read_corpus_table(spark, data_dir, "documents")
    ).select("doc_id", "class_id")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 10 nearest neighbors of every 100th embedding by quantized inner product, excluding itself."""
    vectors = read_corpus_table(spark, data_dir, "embeddings").withColumn(
        "embedding", quantize("embedding")
    )
    return top_k(vectors, vectors.filter(F.col("vec_id") % 100 == 0))


NEAREST_EMBEDDINGS_SQL = """
WITH vectors AS (
    SELECT vec_id, [floor(1024 * x::DOUBLE) FOR x IN embedding] AS vector FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scored AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_inner_product(q.vector, c.vector)::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.vec_id <> c.vec_id WHERE q.vec_id % 100 = 0
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INTEGER AS rank, vec_id, score
FROM scored QUALIFY rank <= 10
"""


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into 1,024-token sequences and return the pieces with a checksum of their token ids."""
    pieces = pack_documents(read_corpus_table(spark, data_dir, "documents"))
    checksum = F.crc32("token_ids").alias("ids_crc32")
    return pieces.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the visible text from each HTML page."""
    return extract_text(read_corpus_table(spark, data_dir, "pages")).select(
        "page_id", "url", "text"
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the secret spans in each document, with counts and a digest of those matched by pattern rules."""
    scanned = scan_secrets(
        read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    kinds = [rule.kind for rule in PATTERN_RULES]

    def filter_by_kind(*selected_kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret["kind"].isin(*selected_kinds))

    def format_spans(secrets: Column) -> Column:
        return F.array_join(
            F.transform(
                secrets, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    return scanned.select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in kinds
        ),
        F.sha2(format_spans(filter_by_kind(*kinds)), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, returning digests of the token ids and the decoded bytes."""
    tokenized = BytePairTokenizer().round_trip(
        read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    digests = F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2(
        "decoded", 256
    ).alias("decoded_sha256")
    return tokenized.select("doc_id", "n_tokens", *digests)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a language identifier on 75% of the documents and predict the language of every document.

    ``lang_pred`` is the best-matching trained language, even if the prediction is ``rejected`` as a poor fit.
    """
    docs = read_corpus_table(spark, data_dir, "documents").withColumn(
        "held_out", _in_fold(2, 4)
    )
    identifier = fit_language_identifier(docs.filter(~F.col("held_out")))
    return identifier.predict(docs.select("doc_id", "held_out", "text")).select(
        "doc_id",
        "held_out",
        F.col("best_language").alias("lang_pred"),
        F.col("confidence").alias("score"),
        (F.col("language") != F.col("best_language")).alias("rejected"),
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a quality classifier on 80% of the labels and score all documents."""
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    classifier = fit_quality_classifier(
        docs, read_corpus_table(spark, data_dir, "labels").filter(~_in_fold(0, 5))
    )
    predicted = (F.col("score") >= QUALITY_THRESHOLD).cast("int").alias("predicted")
    scored = classifier.score(docs, score_col="score")
    return scored.select("doc_id", _in_fold(0, 5).alias("held_out"), "score", predicted)
