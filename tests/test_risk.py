"""Scorecards, calibrated probabilities, later outcomes and moves between repayment states."""

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from riskloom import config
from riskloom.operators import calibration, outcomes, scorecard
from riskloom.plans import accounts, models, risk, uploads


def test_scorecard_is_the_optimum_of_its_loss(spark, small_dir):
    rows = accounts.encoded_accounts(spark, small_dir).toPandas()
    card = risk.build_scorecard(spark, small_dir).toPandas()
    points = card[card.feature != "intercept"]
    assert set(points.groupby("feature")["rows"].sum()) == {len(rows)}
    evidence, slopes = [], []
    for name in config.FEATURES:
        own = points[points.feature == name].sort_values("bin")
        place = np.searchsorted(own.upper, rows[name].astype(float))
        evidence.append(own.woe.to_numpy()[place])
        top = own.woe.abs().to_numpy().argmax()
        slopes.append(own.points.iloc[top] / own.woe.iloc[top] if abs(own.woe.iloc[top]) > 1e-9 else 0)
    x, w = np.column_stack([np.ones(len(rows)), *evidence]), np.r_[card[card.feature == "intercept"].points, slopes]
    y, penalty = rows.label.to_numpy(), np.r_[0, np.full(len(slopes), 0.01)]
    best = np.zeros(len(w))
    for _ in range(30):
        p = 1 / (1 + np.exp(-x @ best))
        best -= np.linalg.solve((x.T * (p * (1 - p))) @ x / len(y) + np.diag(penalty), x.T @ (p - y) / len(y) + penalty * best)
    assert w == pytest.approx(best, abs=1e-3)


def test_scorecard_needs_both_labels(spark, small_dir):
    rows = accounts.encoded_accounts(spark, small_dir)
    for kept in ("label = 1", "false"):
        card = scorecard.scorecard(rows.where(kept))
        assert card.isEmpty() and scorecard.explained_scores(rows, card, [config.ID]).isEmpty()


def test_explained_scores_add_up_to_points_of_the_card(spark, small_dir):
    card = risk.build_scorecard(spark, small_dir)
    found = risk.explain_scores(spark, small_dir).toPandas().set_index(["upload_id", "row_num"])
    rows = uploads.encode_uploads(spark, small_dir).toPandas().set_index(["upload_id", "row_num"]).loc[found.index]
    want = np.zeros(len(rows))
    for name, own in card.toPandas().sort_values("bin").groupby("feature"):
        if name == "intercept":
            want += own.points.iloc[0]
        else:
            place = np.searchsorted(own.upper, rows[name].astype(float))
            want += own.points.to_numpy()[np.minimum(place, len(own) - 1)]
    parts = found[sorted(scorecard.PARTS)]
    assert found.score.to_numpy() == pytest.approx(want) and found.base.nunique() == 1
    assert (found.base + parts.sum(axis=1)).to_numpy() == pytest.approx(want)
    assert list(found.main_reason) == list(parts.idxmax(axis=1))
    assert found.probability.to_numpy() == pytest.approx(1 / (1 + np.exp(-want)))


def test_calibration_curve_pools_falling_neighbours(spark):
    draw = np.random.default_rng(7)
    scores = draw.integers(0, 60, 500) / 60
    labels = (draw.random(500) < scores ** 2).astype(int)
    blocks = []
    for s in np.unique(scores):
        blocks.append([labels[scores == s].sum(), (scores == s).sum(), 1])
        while len(blocks) > 1 and blocks[-2][0] * blocks[-1][1] >= blocks[-1][0] * blocks[-2][1]:
            last = blocks.pop()
            blocks[-1] = [a + b for a, b in zip(blocks[-1], last)]
    want = np.repeat([d / n for d, n, _ in blocks], [k for *_, k in blocks])
    scored = spark.createDataFrame([*zip(labels.tolist(), scores.tolist())], "label int, probability double")
    curve = calibration.calibration_curve(scored)
    found = curve.transform(scored.select("probability").distinct()).orderBy("probability").toPandas()
    assert found.calibrated.to_numpy() == pytest.approx(want)


def test_calibrated_scores_rise_with_those_of_naive_bayes(spark, small_dir):
    found = risk.calibrate_scores(spark, small_dir).toPandas().sort_values("raw_probability")
    own = np.sort(models.naive_bayes(spark, small_dir).toPandas().probability)
    assert found.raw_probability.to_numpy() == pytest.approx(own, abs=1e-9)
    assert (np.diff(found.probability) >= -1e-12).all() and found.probability.between(0, 1).all()


def test_next_outcome_of_the_same_client(spark):
    draw = np.random.default_rng(8)
    rows = [(str(draw.integers(0, 5)), int(draw.integers(0, 12)), f"u{draw.integers(0, 9)}", n,
             [None, 0, 1][draw.integers(0, 3)]) for n in range(200)]
    table = spark.createDataFrame(rows, "ID string, day int, upload_id string, row_num long, label int")
    found = {r.row_num: r.label for r in outcomes.with_next_outcome(table, time="day").collect()}
    want = {}
    for client, day, _, n, label in rows:
        if label is None:
            later = [(d, u, k, y) for c, d, u, k, y in rows if c == client and d > day and y is not None]
            want[n] = min(later)[3] if later else None
    assert found == want and None in want.values()


def test_monitored_months_cover_all_scorings(spark, small_dir):
    found = risk.monitor_scores(spark, small_dir).toPandas()
    assert found.scorings.sum() == uploads.encode_uploads(spark, small_dir).where("label is null").count()
    assert (found.matched <= found.scorings).all() and found.matched.sum() > 0
    assert found.loc[found.matched == 0, "default_rate"].isna().all()
    assert found.loc[found.matched > 0, "mean_probability"].between(0, 1).all()


def test_saved_calibrated_pipeline_scores_raw_rows(spark, small_dir, tmp_path):
    rows = accounts.encoded_accounts(spark, small_dir)
    folded = rows.withColumn("fold", F.pmod(F.xxhash64(config.ID), F.lit(2)))
    curve = calibration.calibration_curve(calibration.held_out_scores(folded, 2, config.FEATURES))
    stages = risk._bayes_pipeline(risk.class_moments(rows, config.FEATURES)).stages
    model = PipelineModel([*stages, curve])
    model.write().save(str(tmp_path / "model"))
    raw = accounts.raw_accounts(spark, small_dir).na.drop().limit(50)
    again = PipelineModel.load(str(tmp_path / "model")).transform(raw).select(config.ID, "calibrated")
    assert sorted(again.collect()) == sorted(model.transform(raw).select(config.ID, "calibrated").collect())


def test_monitoring_joins_stored_rows(spark, small_dir, monkeypatch):
    joined = []
    monkeypatch.setattr(risk, "with_next_outcome", lambda rows: joined.append(rows) or outcomes.with_next_outcome(rows))
    risk.monitor_scores(spark, small_dir)
    plan = joined[0]._jdf.queryExecution().optimizedPlan().toString()
    assert plan.startswith("Relation") and "regexp" not in plan


def test_scorecard_regression_takes_few_passes(spark):
    draw = np.random.default_rng(9)
    codes, woe = draw.integers(0, 10, (3000, 4), np.uint8), draw.normal(0, 1.5, (4, 10))
    x = np.column_stack([np.ones(3000), woe[np.arange(4), codes]])
    label = (draw.random(3000) < 1 / (1 + np.exp(-x @ [-1, 1, 0.5, 2, 0]))).astype(int)
    table = spark.createDataFrame([*zip(label.tolist(), map(bytes, codes))], "label int, codes binary")
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(scorecard, "MOST_STEPS", 12)
        found = scorecard.fitted_weights(table, woe, 3000, float(label.mean()))
    slope = x.T @ (1 / (1 + np.exp(-x @ found)) - label) / 3000 + np.r_[0, np.full(4, 0.01)] * found
    assert np.abs(slope).max() < 1e-9
