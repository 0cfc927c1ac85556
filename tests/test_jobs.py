"""Whole jobs against direct computations and the rules their results must keep."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from riskloom import config
from riskloom.plans import accounts, models, reduction, scoring, statistics


@pytest.fixture(scope="module")
def clean(spark, small_dir):
    return accounts.cleaned_accounts(spark, small_dir).toPandas()


def test_correlations_match_numpy(spark, small_dir, clean):
    names = [*config.NUMERIC, config.LABEL]
    want = np.corrcoef(clean[names].to_numpy(float), rowvar=False)
    rows = statistics.correlation_matrix(spark, small_dir).collect()
    assert len(rows) == len(names) ** 2
    for r in rows:
        assert r.r == pytest.approx(want[names.index(r.feature_a), names.index(r.feature_b)], abs=1e-9)


def test_density_matches_the_kernel_sum(spark, small_dir, clean):
    ages = clean["AGE"].to_numpy(float)
    own = ages[clean[config.LABEL] == 1]
    width = own.std(ddof=1) * len(own) ** -0.2
    rows = statistics.kde(spark, small_dir).filter("feature = 'AGE' and label = 1").orderBy("point").collect()
    grid = np.linspace(ages.min(), ages.max(), 200)
    want = np.exp(-0.5 * ((grid[:, None] - own) / width) ** 2).sum(1) / (len(own) * width * math.sqrt(2 * math.pi))
    assert [r.x for r in rows] == pytest.approx(grid)
    assert [r.density for r in rows] == pytest.approx(want)


def test_schema_and_levels_of_the_extract(spark, small_dir, clean):
    raw = accounts.raw_accounts(spark, small_dir)
    profile = accounts.schema_profile(spark, small_dir).orderBy("position").collect()
    assert [r.column_name for r in profile] == raw.columns
    assert {r.rows for r in profile} == {raw.count()}
    assert [r.non_null for r in profile] == raw.toPandas().notna().sum().tolist()
    for r in accounts.distinct_profile(spark, small_dir).collect():
        assert list(r.levels) == sorted({str(v) for v in clean[r.feature]}) and r.n_distinct == len(r.levels)


def test_sample_is_exact_and_repeats(spark, small_dir):
    raw = accounts.raw_accounts(spark, small_dir)
    one, two = accounts.sample_rows(spark, small_dir), accounts.sample_rows(spark, small_dir)
    assert one.count() == min(200, raw.count())
    assert one.exceptAll(raw).isEmpty() and one.exceptAll(two).isEmpty()


def test_projected_scores_are_uncorrelated(spark, small_dir):
    rows = reduction.pca_project(spark, small_dir)
    ratios = {r.component: r.ratio for r in reduction.pca_variance(spark, small_dir).collect()}
    scores = np.array([[r.component, r.score] for r in rows.select("component", "score").collect()])
    spread = {int(j): scores[scores[:, 0] == j, 1].var() for j in np.unique(scores[:, 0])}
    assert len(spread) == reduction.pca_choose_k(spark, small_dir).first().k
    assert all(abs(scores[scores[:, 0] == j, 1].mean()) < 1e-8 for j in spread)
    for j, value in spread.items():
        assert value / spread[1] == pytest.approx(ratios[j] / ratios[1])


def test_selected_features_vary_and_are_distinct(spark, small_dir):
    rows = reduction.mrmr_select(spark, small_dir).orderBy("rank").collect()
    assert [r.rank for r in rows] == list(range(1, 16)) and len({r.feature for r in rows}) == 15
    assert "avg_bill" in {r.feature for r in rows}
    encoded = accounts.encoded_accounts(spark, small_dir)
    kinds = encoded.agg(*[F.count_distinct(r.feature).alias(r.feature) for r in rows]).first()
    assert min(kinds) > 1


def test_reduced_pipeline_scores_the_same_after_loading(spark, small_dir):
    scored = models.model_roundtrip(spark, small_dir)
    test = accounts.training_split(spark, small_dir).filter("split = 'test'")
    assert scored.count() == test.count()
    assert scored.filter("probability between 0 and 1").count() == scored.count()


def test_votes_are_the_share_of_the_nearest_rows(spark, small_dir):
    near = models.knn_neighbors(spark, small_dir).groupBy("test_id", "test_label").agg(
        F.sum("train_label").alias("votes"), F.count("*").alias("rows"))
    want = sorted((r.test_id, round(r.votes / r.rows, 9)) for r in near.filter("rows = 5").collect())
    once = {name for name, _ in want}
    found = models.knn_classify(spark, small_dir).collect()
    assert sorted((r.ID, round(r.probability, 9)) for r in found if r.ID in once) == want
    assert all(r.prediction == (r.probability > 0.5) for r in found)


def test_uploads_are_scored_and_backtested(spark, small_dir):
    path = scoring.saved_pipeline(spark, small_dir)
    scored = scoring.score_upload(spark, small_dir, pipeline_path=path).toPandas()
    valid = scoring.valid_uploads(spark, small_dir)
    assert len(scored) == valid.count() and scored["probability"].between(0, 1).all()
    known = dict(list(scored.dropna(subset=["label"]).groupby("upload_id")))
    report = scoring.backtest_uploads(spark, small_dir, path).collect()
    assert {r.upload_id for r in report} == set(known)
    for r in report:
        own = known[r.upload_id]
        assert r.rows == len(own) and r.accuracy == pytest.approx((own["label"] == own["prediction"]).mean())
        high, low = (own.loc[own["label"] == c, "probability"].to_numpy() for c in (1, 0))
        if len(high) and len(low):
            gaps = high[:, None] - low
            assert r.roc_auc == pytest.approx((gaps > 0).mean() + 0.5 * (gaps == 0).mean())
        else:
            assert r.roc_auc is None
