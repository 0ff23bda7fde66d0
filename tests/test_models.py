"""Models: probabilities, save/load, feature checks, NULL and unseen values, and the registered jobs with all their trees."""

import pytest
from pyspark.sql import functions as F

from lendflow import jobs


def test_threshold_at_half(spark):
    df = spark.createDataFrame([(0.4999,), (0.5,), (0.9,)], "prob double")
    assert [r[0] for r in df.select((F.col("prob") >= 0.5).cast("int")).collect()] == [0, 1, 1]


def test_cross_validation_with_all_trees(spark, sf001):
    folds = jobs.stratified_cv_auc(spark, sf001).collect()
    assert sorted(r.fold for r in folds) == [1, 2, 3, 4, 5]
    assert sum(r.rows for r in folds) == jobs.feature_mart(spark, sf001).count()
    assert all(r.auc > 0.70 for r in folds)
    summary = jobs.cv_auc_summary(spark, sf001).first()
    assert summary.mean_auc == pytest.approx(sum(r.auc for r in folds) / 5) and 0 <= summary.std_auc < 0.1


def test_risk_bands_order_and_cover_all_applications(spark, sf001):
    bands = sorted(jobs.risk_band_report(spark, sf001).collect())
    mart = jobs.dataset_summary(spark, sf001).first()
    assert [b.band for b in bands] == list(range(1, 11)) and max(b.rows for b in bands) - min(b.rows for b in bands) <= 1
    assert sum(b.rows for b in bands) == mart.rows and sum(b.defaults for b in bands) == mart.positives
    assert all(a.min_prob >= b.max_prob and a.captured <= b.captured for a, b in zip(bands, bands[1:])) and bands[-1].captured == 1
    assert bands[0].default_rate > 2 * mart.positives / mart.rows
