"""Score document quality with boosted trees trained on text statistics.

Spark takes a bounded sample of the labelled documents and computes a few features per row. The model fitted to
those features is only a few kilobytes and is serialized with each task. Text is never shuffled.
"""

from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pixledger.llm.batches import matrix_column, sliced_udf, sanitize_text
from pixledger.llm.boosting import BoostingParams, TreeEnsemble, fit_forest
from pixledger.llm.text_statistics import statistics_matrix


@dataclass(frozen=True)
class QualityClassifier:
    """A fitted quality classifier that uses only text features."""

    forest: TreeEnsemble

    def score(
        self,
        docs: DataFrame,
        *,
        text_col: str = "text",
        score_col: str = "quality_score",
    ) -> DataFrame:
        """Add ``score_col``, the predicted probability (0 to 1) that the full text has label 1.

        Null text is scored as empty text, whose features are all 0. Identical texts get identical scores, duplicate
        rows are preserved, and empty input returns no rows.
        """
        forest = self.forest

        def score_texts(texts: pa.Array) -> pa.Array:
            return pa.array(forest.probabilities(statistics_matrix(texts)))

        return docs.withColumn(
            score_col, sliced_udf(score_texts, "DOUBLE")(sanitize_text(text_col))
        )


def _sample_by_hash(df: DataFrame, max_rows: int) -> DataFrame:
    """Deterministically sample at most ``max_rows`` rows. Prefiltering on the hash keeps the final top-k small."""
    sample_key = F.pmod(F.xxhash64("id"), F.lit(2**53)) / 2**53
    return (
        df.filter(sample_key * df.count() < 2 * max_rows)
        .orderBy(sample_key, "id")
        .limit(max_rows)
    )


def _statistics(texts: pa.Array) -> pa.Array:
    return matrix_column(statistics_matrix(texts))


def fit_quality_classifier(
    docs: DataFrame,
    labels: DataFrame,
    params: BoostingParams = BoostingParams(),
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
    max_training_rows: int = 100_000,
) -> QualityClassifier:
    """Fit a classifier for ``label_col`` (0 or 1) in ``labels``, using at most ``max_training_rows`` documents.

    Null ids, null labels and labels without a matching document are ignored. Multiple labels for one id are averaged,
    and the mean is applied to each distinct text with that id. With no training data, every score is 0.5.
    """
    texts = docs.select(
        F.col(id_col).alias("id"), sanitize_text(text_col).alias("text")
    )
    valid_labels = labels.select(
        F.col(id_col).alias("id"), F.col(label_col).cast("double").alias("label")
    ).dropna()
    matched_labels = (
        valid_labels.groupBy("id")
        .agg(F.avg("label").alias("label"))
        .join(texts.select("id").distinct(), "id")
    )
    examples = texts.join(
        F.broadcast(_sample_by_hash(matched_labels, max_training_rows)), "id"
    )
    features = examples.select(
        "id", "label", sliced_udf(_statistics, "ARRAY<FLOAT>")("text").alias("row")
    )
    sample = features.distinct().orderBy("id", "row").limit(max_training_rows).toArrow()
    feature_matrix = (
        pc.list_flatten(sample["row"])
        .to_numpy()
        .reshape(len(sample), -1 if len(sample) else 0)
    )
    return QualityClassifier(
        fit_forest(feature_matrix, sample["label"].to_numpy(), params)
    )
