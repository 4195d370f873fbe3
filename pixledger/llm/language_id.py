"""Identify a text's language by selecting the character n-gram model with the lowest cross-entropy.

N-gram counting and Kneser-Ney count derivation run in Spark over all labelled texts. Only the pruned, size-bounded
models are collected and broadcast; prediction needs no shuffle.

Text in an unknown language has high cross-entropy even under the best model. To calibrate the rejection threshold, a
second set of models is trained with one eighth of the texts held out, and each language's baseline cross-entropy is
measured on that holdout set.
"""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pixledger.llm.batches import (
    cache_per_worker,
    sliced_udf,
    iter_row_slices,
    struct_column,
    sanitize_text,
    configure_arrow_batch_size,
    with_struct_fields,
)
from pixledger.llm.kneser_ney import (
    ORDER,
    SYMBOL_BITS,
    CharacterModel,
    SortedTable,
    cross_entropies,
    extract_ngrams,
)
from pixledger.session import checkpoint_as_table

UNDETERMINED = "und"
MAX_LANGUAGES = 1000

_CALIBRATION_FOLDS = 8
_MAX_BUFFERED_COUNTS = 2**21

# Each language has a final model trained on all its texts, and a trial model trained without the holdout fold.
_MODEL_KEY_COLUMNS = ("lang", "trial")

# Cross-entropy variance over n symbols scales as 1 / n (sampling noise) + 1 / _SATURATION_SYMBOLS (topic variation).
_SATURATION_SYMBOLS = 200

# A pseudo-observation this many bits from the mean prevents over-rejection for languages with few texts.
_PRIOR_DEVIATION = 1.0

_PREDICTION_SCHEMA = "language STRING, best_language STRING, confidence DOUBLE, cross_entropy DOUBLE, n_symbols BIGINT"


def _inverse_variance_weight(n_symbols: np.ndarray | Column) -> np.ndarray | Column:
    """Return the inverse variance of a cross-entropy measured over ``n_symbols``, up to a constant factor."""
    return n_symbols * _SATURATION_SYMBOLS / (n_symbols + _SATURATION_SYMBOLS)


@dataclass(frozen=True)
class LanguageIdentifier:
    """Per-language models, with the cross-entropy mean and standard deviation of each calibrated language."""

    models: dict[str, CharacterModel]
    usual: dict[str, tuple[float, float]]

    def _prediction(
        self, spark: SparkSession, text: Column, max_deviations: float
    ) -> Column:
        labels = pa.array([*self.models, UNDETERMINED], pa.string())
        means, stddevs = np.array(
            [self.usual.get(label, (0, np.inf)) for label in labels.to_pylist()]
        ).T
        arrays = [[tuple(table) for table in model] for model in self.models.values()]
        get_models = cache_per_worker(
            spark,
            lambda data: [
                CharacterModel(*map(SortedTable._make, tables)) for tables in data
            ],
            arrays,
        )

        def predict_batch(texts: pa.Array) -> pa.Array:
            ngrams = extract_ngrams(texts)
            n_symbols = np.diff(ngrams.offsets)
            entropies = cross_entropies(ngrams, get_models())
            is_scorable = (n_symbols > 0) & bool(get_models())
            entropies = entropies if get_models() else np.zeros((len(texts), 1))
            best_idx = np.where(is_scorable, entropies.argmin(axis=1), len(labels) - 1)
            min_entropy = entropies.min(axis=1)
            z_scores = (
                (min_entropy - means[best_idx])
                * np.sqrt(_inverse_variance_weight(n_symbols))
                / stddevs[best_idx]
            )
            p_best = 1 / np.exp2(
                (min_entropy[:, None] - entropies)
                * _inverse_variance_weight(n_symbols)[:, None]
            ).sum(axis=1)
            p_known = (1 + np.tanh((max_deviations - z_scores) / 2)) / 2
            return struct_column(
                language=labels.take(
                    np.where(z_scores > max_deviations, len(labels) - 1, best_idx)
                ),
                best_language=labels.take(best_idx),
                confidence=is_scorable * p_best * p_known,
                cross_entropy=pa.array(min_entropy, mask=~is_scorable),
                n_symbols=n_symbols,
            )

        return sliced_udf(predict_batch, _PREDICTION_SCHEMA)(text)

    def predict(
        self, docs: DataFrame, *, text_col: str = "text", max_deviations: float = 4.0
    ) -> DataFrame:
        """Add ``language``, ``best_language``, ``confidence``, ``cross_entropy`` and ``n_symbols`` columns.

        ``language`` equals ``best_language``, or ``und`` if the cross-entropy is more than ``max_deviations`` standard
        deviations above the baseline for that language and text length. ``confidence`` ranges from 0 to 1, decreases
        as other languages score closer to the best, and is below 0.5 for rejected texts. Texts are scored as a whole.

        Null texts and texts with no letters get ``und`` in both language columns and confidence 0, as do all texts if
        the identifier has no models. Ties are broken by language name, ascending. Duplicate rows are preserved, and
        empty input produces empty output.
        """
        return with_struct_fields(
            docs,
            self._prediction(
                docs.sparkSession, sanitize_text(text_col), max_deviations
            ),
        )


def _flush_counts(
    buffer: dict[tuple[str, bool], list[tuple]],
) -> Iterator[pa.RecordBatch]:
    while buffer:
        (lang, is_holdout), chunks = buffer.popitem()
        keys, counts = map(np.concatenate, zip(*chunks))
        grouped = pa.table({"key": keys.view(np.int64), "seen": counts}).group_by(
            "key", use_threads=False
        )
        for batch in grouped.aggregate([("seen", "sum")]).to_batches():
            group_columns = pa.repeat(lang, len(batch)), pa.repeat(
                is_holdout, len(batch)
            )
            yield pa.record_batch(
                [*group_columns, *batch.columns], ["lang", "spared", "key", "seen"]
            )


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate a partition's n-gram counts by language and holdout flag, flushing as needed to bound memory."""
    buffer, n_buffered = defaultdict(list), 0
    for batch in batches:
        indexed = pa.table(
            {
                "lang": batch["lang"],
                "spared": batch["spared"],
                "row": np.arange(len(batch)),
            }
        )
        for group in (
            indexed.group_by(["lang", "spared"], use_threads=False)
            .aggregate([("row", "list")])
            .to_pylist()
        ):
            texts = batch["text"].take(group["row_list"])
            chunks = [
                np.unique(extract_ngrams(texts[rows]).keys, return_counts=True)
                for rows in iter_row_slices(texts)
            ]
            buffer[group["lang"], group["spared"]] += chunks
            n_buffered += sum(len(keys) for keys, _ in chunks)
        if n_buffered > _MAX_BUFFERED_COUNTS:
            yield from _flush_counts(buffer)
            n_buffered = 0
    yield from _flush_counts(buffer)


def _kneser_ney_counts(ngrams: DataFrame) -> DataFrame:
    """Expand each model's highest-order n-grams to all orders, with their ``count`` and context ``total``.

    Lower orders use continuation counts: the number of distinct symbols that precede the n-gram.
    ``level`` is the log2 bucket (bit length) of the n-gram's raw frequency.
    """
    order, key = F.col("order"), F.col("key")

    def suffix_key(length: Column) -> Column:
        return F.call_function(
            "shiftrightunsigned",
            key,
            SYMBOL_BITS * (ORDER - F.least(length, F.lit(ORDER))),
        )

    context_key = key.bitwiseAND(
        F.call_function("shiftleft", F.lit(1).cast("long"), SYMBOL_BITS * (order - 1))
        - 1
    )
    return (
        ngrams.withColumn("order", F.explode(F.sequence(F.lit(1), F.lit(ORDER))))
        .groupBy(
            *_MODEL_KEY_COLUMNS,
            "order",
            suffix_key(order).alias("key"),
            suffix_key(order + 1),
        )
        .agg(F.sum("seen").alias("seen"))
        .groupBy(*_MODEL_KEY_COLUMNS, "order", "key")
        .agg(
            F.when(order == ORDER, F.sum("seen"))
            .otherwise(F.count("*"))
            .alias("count"),
            F.length(F.bin(F.sum("seen"))).alias("level"),
        )
        .withColumn(
            "total",
            F.sum("count").over(
                Window.partitionBy(*_MODEL_KEY_COLUMNS, "order", context_key)
            ),
        )
    )


def _estimate_models(
    counts: DataFrame, max_ngrams: int
) -> Iterator[dict[str, CharacterModel]]:
    """Yield the trial models, then the final ones, each pruned by frequency level to its share of ``max_ngrams``."""
    languages = sorted(
        lang for (lang,) in counts.select("lang").distinct().take(MAX_LANGUAGES + 1)
    )
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(f"the labels name more than {MAX_LANGUAGES} languages")
    count = F.col("count")
    n1, n2 = (
        F.sum(name).over(Window.partitionBy(*_MODEL_KEY_COLUMNS, "order"))
        for name in ("once", "twice")
    )
    levels = (
        counts.groupBy(*_MODEL_KEY_COLUMNS, "order", "level")
        .agg(
            F.count("*").alias("size"),
            F.count_if(count == 1).alias("once"),
            F.count_if(count == 2).alias("twice"),
        )
        .withColumn("discount", (n1 + 1) / (n1 + 2 * n2 + 2))
        .withColumn(
            "size",
            F.sum("size").over(
                Window.partitionBy(*_MODEL_KEY_COLUMNS).orderBy(F.desc("level"))
            ),
        )
        .filter(F.col("size") * len(languages) <= max_ngrams)
    )
    pruned = counts.join(F.broadcast(levels), [*_MODEL_KEY_COLUMNS, "order", "level"])
    entries = pruned.select(
        *_MODEL_KEY_COLUMNS,
        "key",
        F.col("order").cast("long"),
        "count",
        "total",
        "discount",
    ).toArrow()

    def build_model(lang: str, is_trial: bool) -> CharacterModel:
        model_entries = entries.filter(
            (pc.field("lang") == lang) & (pc.field("trial") == is_trial)
        ).drop_columns(list(_MODEL_KEY_COLUMNS))
        keys, *rest = (column.to_numpy() for column in model_entries.columns)
        return CharacterModel.estimate(keys.view(np.uint64), *rest)

    return (
        {lang: build_model(lang, is_trial) for lang in languages}
        for is_trial in (True, False)
    )


def _calibrate(
    identifier: LanguageIdentifier, holdout: DataFrame
) -> dict[str, tuple[float, float]]:
    """Estimate each language's cross-entropy mean and standard deviation from correctly classified holdout texts."""
    entropy = F.col("cross_entropy")
    weight = _inverse_variance_weight(F.col("n_symbols"))
    mean = F.sum(weight * entropy) / F.sum(weight)
    sum_of_squares = (
        F.sum(weight * entropy**2)
        - F.sum(weight) * mean**2
        + _SATURATION_SYMBOLS * _PRIOR_DEVIATION**2
    )
    correct = identifier.predict(holdout).filter(
        (F.col("best_language") == F.col("lang")) & entropy.isNotNull()
    )
    # Round away floating-point differences caused by nondeterministic summation order across tasks.
    stats = correct.groupBy("lang").agg(
        F.round(mean, 6), F.round(F.sqrt(sum_of_squares / F.count("*")), 6)
    )
    return {lang: (mean, stddev) for lang, mean, stddev in stats.collect()}


def fit_language_identifier(
    docs: DataFrame,
    *,
    text_col: str = "text",
    lang_col: str = "lang",
    max_ngrams: int = 2**20,
) -> LanguageIdentifier:
    """Train a language identifier on the full text of every row labelled in ``lang_col``.

    ``max_ngrams`` caps the total number of n-grams stored across all models. Every n-gram is counted, then the rarest
    are pruned to fit the cap. Pruned n-grams back off to shorter contexts, which receive their probability mass.

    Rows with a null label or no letters contribute no n-grams. Input rows are not deduplicated. Empty input produces
    an identifier with no languages.
    """
    configure_arrow_batch_size(docs.sparkSession)
    # Assign folds by text hash so duplicates cannot leak between the training and holdout sets.
    is_holdout = F.pmod(F.xxhash64("text"), F.lit(_CALIBRATION_FOLDS)) == 0
    labelled = docs.select(
        F.col(lang_col).cast("string").alias("lang"),
        sanitize_text(text_col).alias("text"),
    )
    labelled = labelled.filter(F.isnotnull("lang")).withColumn("spared", is_holdout)
    ngrams = labelled.mapInArrow(
        _count_ngrams, "lang STRING, spared BOOLEAN, key BIGINT, seen BIGINT"
    )
    ngrams = ngrams.groupBy("lang", "spared", "key").agg(F.sum("seen").alias("seen"))
    trial_flags = F.when(F.col("spared"), F.lit([False])).otherwise(
        F.lit([False, True])
    )
    counts = checkpoint_as_table(
        _kneser_ney_counts(ngrams.withColumn("trial", F.explode(trial_flags)))
    )
    trial_models, final_models = _estimate_models(counts, max_ngrams)
    return LanguageIdentifier(
        final_models,
        _calibrate(LanguageIdentifier(trial_models, {}), labelled.filter("spared")),
    )
