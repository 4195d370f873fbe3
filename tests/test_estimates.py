"""Tests that compare approximate aggregates with exact results and evaluate models on held-out data."""

import math
from random import Random

import pytest

from pixledger.models import label_baseline
from pixledger.models.upload_time import fit_upload_time_model
from pixledger.queries import audits, changes
from pixledger.queries.common_sql import EVENTS, SERVED_IMAGES, utc_day
from pixledger.reports.releases import distinct_names_by_day, size_quantiles
from pixledger.schemas import UPLOAD_ATTEMPTS_SCHEMA
from pixledger.sources.dataset import read_table
from tests.support import timestamp_at, make_df, rows, run_sql

FEATURES_SCHEMA = "label_value BIGINT, size_bytes BIGINT, width INT, height INT"


@pytest.fixture(params=["medium_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def assert_quantiles(estimates, values):
    sorted_values = sorted(values)
    for quantile, estimate in zip((0.5, 0.9, 0.99), estimates, strict=True):
        min_rank = math.floor((quantile - 0.01) * len(sorted_values))
        max_rank = math.ceil((quantile + 0.01) * len(sorted_values))
        assert estimate in sorted_values[max(min_rank - 1, 0) : max_rank]


def pair_with_exact_rows(df, sql, data_dir):
    """Pair each row of ``df`` with the exact SQL result for the same group."""
    exact_rows = sorted(
        tuple(row.values()) for row in run_sql(sql, data_dir).to_pylist()
    )
    return zip(rows(df), exact_rows, strict=True)


def test_size_quantiles(spark, data_dir):
    sql = f"""SELECT coalesce(folder, 'all'), class, list(size_bytes) FROM {SERVED_IMAGES}
              GROUP BY GROUPING SETS ((folder, class), (class))"""
    for result, (*group, sizes) in pair_with_exact_rows(
        audits.approx_size_quantiles(spark, data_dir), sql, data_dir
    ):
        assert result[:5] == (*group, len(sizes), min(sizes), max(sizes))
        assert_quantiles(result[5:], sizes)


def test_capture_lag_quantiles(spark, data_dir):
    sql = f"""SELECT {utc_day("committed_at")}, list(epoch_us(record_time) // 1000 - epoch_ms(committed_at))
              FROM (FROM {EVENTS} WHERE op <> 'r' AND committed_at NOT NULL QUALIFY 1 = row_number()
                    OVER (PARTITION BY id, lsn, op ORDER BY record_time, partition_no, record_offset)) GROUP BY 1"""
    for result, (day, lags) in pair_with_exact_rows(
        changes.approx_capture_lag(spark, data_dir), sql, data_dir
    ):
        assert result[:3] == (day, len(lags), max(lags))
        assert_quantiles(result[3:], lags)


def test_distinct_names(spark, data_dir):
    sql = f"SELECT class, {utc_day('modified_at')}, list(name) FROM {SERVED_IMAGES} GROUP BY ALL"
    estimates_df = audits.approx_distinct_images(spark, data_dir)
    seen_names = {"good": set(), "defective": set()}
    for result, (image_class, day, names) in pair_with_exact_rows(
        estimates_df, sql, data_dir
    ):
        seen_names[image_class] |= set(names)
        assert result[:3] == (image_class, day, len(names))
        assert result[3:] == pytest.approx(
            (len(set(names)), len(seen_names[image_class])), rel=0.05, abs=2
        )


def test_sketches_stay_accurate_when_groups_exceed_sketch_size(spark):
    served_df = spark.range(300_000, numPartitions=4).selectExpr(
        "concat('v', id div 150000, '/train/good/', id % 200000, '.jpg') AS object_key",
        "id * id % 999983 AS size_bytes",
        "timestamp_seconds(id div 150000 * 86400) AS modified_at",
    )
    cumulative_counts = [
        count for (count,) in rows(distinct_names_by_day(served_df), "names_so_far")
    ]
    assert cumulative_counts == pytest.approx([150_000, 200_000], rel=0.03)
    (overall,) = rows(size_quantiles(served_df).filter("folder = 'all'"))
    assert_quantiles(overall[5:], [n * n % 999983 for n in range(300_000)])


@pytest.mark.parametrize(
    ("sizes", "line"), [((1000, 3000), (1.0, 0.001)), ((7, 7), (3.0, 0.0))]
)
def test_upload_time_model_fits_intercept_and_slope(spark, sizes, line):
    attempts = [
        (run, "k", size, timestamp_at(), timestamp_at(2 * run), True, None)
        for run, size in enumerate(sizes, 1)
    ]
    fitted_df = fit_upload_time_model(
        make_df(spark, attempts * 2, UPLOAD_ATTEMPTS_SCHEMA)
    )
    assert (
        rows(fitted_df, "base_seconds", "seconds_per_byte") == [pytest.approx(line)] * 2
    )


def compute_roc_auc(labeled_scores: list[tuple]) -> float:
    positives, negatives = (
        [score for label, score in labeled_scores if label == target]
        for target in (1, 0)
    )
    return (
        sum((pos > neg) + (pos == neg) / 2 for pos in positives for neg in negatives)
        / len(positives)
        / len(negatives)
    )


def test_baseline_outperforms_size_only_ranking_on_test_set_and_reloads(
    spark, medium_dir, tmp_path
):
    scored_df = audits.label_baseline_model(spark, medium_dir, str(tmp_path))
    test_df = label_baseline.image_features(
        read_table(spark, medium_dir, "served_objects")
    ).filter("split = 'test'")
    size_auc = compute_roc_auc(rows(test_df, "label_value", "size_bytes"))
    assert (
        compute_roc_auc(rows(scored_df, "label_value", "p_good"))
        > max(size_auc, 1 - size_auc) + 0.03
    )

    audits.label_baseline_model(spark, medium_dir, str(tmp_path))
    retrained_model = label_baseline.load_model(str(tmp_path / "label_baseline"))
    assert rows(retrained_model.transform(test_df), "FilePath", "p_good") == rows(
        scored_df, "FilePath", "p_good"
    )


def test_baseline_size_ranking_is_robust_to_outliers(spark):
    def generate_samples(rng: Random) -> list[tuple]:
        positives = [(1, rng.randint(1100, 1300), 64, 48) for _ in range(150)]
        return positives + [
            (0, 10**15 if n < 20 else rng.randint(1000, 1150), 64, 48)
            for n in range(150)
        ]

    model = label_baseline.train_baseline(
        make_df(spark, generate_samples(Random(1)), FEATURES_SCHEMA)
    )
    test_rows = generate_samples(Random(2))
    labeled_scores = rows(
        model.transform(make_df(spark, test_rows, FEATURES_SCHEMA)),
        "label_value",
        "p_good",
    )
    assert compute_roc_auc(labeled_scores) == pytest.approx(
        compute_roc_auc([row[:2] for row in test_rows])
    )


@pytest.mark.parametrize(("labels", "share"), [([], 0.5), ([1, 1], 1.0), ([0], 0.0)])
def test_baseline_predicts_class_prior_when_a_class_is_missing(spark, labels, share):
    model = label_baseline.train_baseline(
        make_df(spark, [(label, 9, 1, 1) for label in labels], FEATURES_SCHEMA)
    )
    assert rows(
        model.transform(make_df(spark, [(1, 0, 5, 5)], FEATURES_SCHEMA)), "p_good"
    ) == [(share,)]


def test_baseline_returns_valid_probabilities_on_edge_case_data(spark, odd_dir):
    scores = rows(audits.label_baseline_model(spark, odd_dir), "p_good")
    assert scores and all(0 <= score <= 1 for (score,) in scores)
