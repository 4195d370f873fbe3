"""A baseline good/defective classifier that uses only an image's file size and dimensions.

It sets the score that a pixel-based model has to beat. A high baseline score indicates label leakage from the
way the images were captured or stored.
"""

import math

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pixledger.functions.keys import class_to_label
from pixledger.operators.manifests import get_release_images
from pixledger.session import checkpoint
from pixledger.sources.contents import with_header
from pixledger.sources.files import FileTree, as_uri

_LOG_SIZE = "log1p(size_bytes)"
_FEATURES = {
    "log_size": _LOG_SIZE,
    "log_width": "ln(width)",
    "log_height": "ln(height)",
    "is_portrait": "CAST(height > width AS DOUBLE)",
}
_REG_PARAM = 1e-4

# Log-size coefficient of the size-only fallback. It is small, so predictions stay near the base rate of good images.
_FALLBACK_SLOPE = 0.1

# Round weights to this many significant digits to hide nondeterminism from the gradient summation order.
_WEIGHT_DIGITS = 6

# ROC AUC is computed from a histogram of the probabilities, which bounds each window partition to this many rows.
_ROC_BINS = 100_000


def image_features(objects_df: DataFrame) -> DataFrame:
    """Return ``FilePath, split, label_value, size_bytes, width, height`` for every readable image."""
    # Use explode rather than a filter, which would be pushed down and read every header again.
    return (
        with_header(get_release_images(objects_df))
        .withColumn("width", F.explode(F.array_compact(F.array("width"))))
        .withColumns(
            {
                "FilePath": F.col("object_key"),
                "label_value": class_to_label(F.col("class")),
            }
        )
        .select("FilePath", "split", "label_value", "size_bytes", "width", "height")
    )


def _logistic_sql(intercept: float, weights: dict[str, float]) -> str:
    """Build the SQL for a logistic probability. ``weights`` is keyed by SQL expressions over size, width and height."""
    terms = (
        f"{weight:.{_WEIGHT_DIGITS - 1}e} * {sql}"
        for sql, weight in {"1": intercept, **weights}.items()
    )
    return f"1 / (1 + exp(-({' + '.join(terms)})))"


def _fit_logistic(examples_df: DataFrame) -> str:
    features_df = examples_df.withColumns(
        {name: F.expr(sql) for name, sql in _FEATURES.items()}
    )
    vectors_df = VectorAssembler(
        inputCols=list(_FEATURES), outputCol="features"
    ).transform(features_df)
    model = LogisticRegression(
        labelCol="label_value", weightCol="count", regParam=_REG_PARAM
    ).fit(vectors_df)
    return _logistic_sql(
        model.intercept, dict(zip(_FEATURES.values(), model.coefficients))
    )


def compute_roc_aucs(
    examples_df: DataFrame, probability_sqls: list[str]
) -> list[float]:
    """Compute the ROC AUC of each SQL expression over rows with a ``label_value`` and a ``count`` weight."""
    good, bad = F.col("good"), F.col("bad")
    bins = F.array(*(F.floor(F.expr(sql) * _ROC_BINS) for sql in probability_sqls))
    histogram_df = (
        examples_df.select(
            "label_value", "count", F.posexplode(bins).alias("candidate", "bin")
        )
        .groupBy("candidate", "bin")
        .agg(
            F.expr("sum(count * label_value) AS good"),
            F.expr("sum(count * (1 - label_value)) AS bad"),
        )
    )
    negatives_below = (
        F.sum(bad).over(Window.partitionBy("candidate").orderBy("bin")) - bad / 2
    )
    auc = F.sum(good * F.col("outranked")) / F.sum(good) / F.sum(bad)
    aucs_df = (
        histogram_df.withColumn("outranked", negatives_below)
        .groupBy("candidate")
        .agg(auc)
    )
    return [value for _, value in sorted(aucs_df.collect())]


def _select_probability_sql(
    examples_df: DataFrame, num_good: int, num_bad: int, mean_log_size: float
) -> str:
    """Return the regression's SQL if its AUC is significantly higher, otherwise that of the size-only fallback."""
    fallback_sqls = [
        _logistic_sql(
            math.log(num_good / num_bad) - slope * mean_log_size, {_LOG_SIZE: slope}
        )
        for slope in (_FALLBACK_SLOPE, -_FALLBACK_SLOPE)
    ]
    regression_sql = _fit_logistic(examples_df)
    *fallback_aucs, regression_auc = compute_roc_aucs(
        examples_df, [*fallback_sqls, regression_sql]
    )
    fallback_auc, fallback_sql = max(zip(fallback_aucs, fallback_sqls))
    # About three standard errors of the ROC AUC.
    auc_margin = 1 / math.sqrt(min(num_good, num_bad))
    return (
        regression_sql if regression_auc > fallback_auc + auc_margin else fallback_sql
    )


def train_baseline(train_df: DataFrame) -> PipelineModel:
    """Fit a model that adds ``p_good`` to rows with ``size_bytes``, ``width`` and ``height``.

    Unless ``train_df`` contains both labels, ``p_good`` is its fraction of good images, or 0.5 if it is empty.
    """
    # Cumulative releases repeat most images, so aggregate identical examples into one weighted row.
    examples_df = checkpoint(
        train_df.groupBy("size_bytes", "width", "height", "label_value").count()
    )
    totals_df = examples_df.selectExpr(
        "sum(count * label_value)", "sum(count)", f"sum(count * {_LOG_SIZE})"
    )
    num_good, total, log_size_sum = totals_df.first()
    if not total or num_good in (0, total):
        probability_sql = f"CAST({num_good / total if total else 0.5} AS DOUBLE)"
    else:
        probability_sql = _select_probability_sql(
            examples_df, num_good, total - num_good, log_size_sum / total
        )
    scorer = SQLTransformer(
        statement=f"SELECT *, {probability_sql} AS p_good FROM __THIS__"
    )
    return Pipeline(stages=[scorer]).fit(train_df)


def _list_model_versions(path: str) -> list[int]:
    return sorted(
        int(entry.path)
        for entry in FileTree(path).children("")
        if entry.path.isdecimal()
    )


def save_model(model: PipelineModel, path: str) -> None:
    """Save a model as the next numbered version under ``path``, retaining earlier versions."""
    model.save(f"{as_uri(path)}/{max(_list_model_versions(path), default=0) + 1}")


def load_model(path: str) -> PipelineModel:
    """Load the latest model under ``path``. Its ``transform`` scores the ``image_features`` of later releases."""
    versions = _list_model_versions(path)
    if not versions:
        raise FileNotFoundError(f"there is no model at {path}")
    return PipelineModel.load(f"{as_uri(path)}/{versions[-1]}")
