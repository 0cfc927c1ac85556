"""Information from neighbours, drift, mergeable moments, segments, client files and the latest scores."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from riskloom import config
from riskloom.operators import bayes, drift, evaluation
from riskloom.operators.features import align_features
from riskloom.operators.neighborinfo import neighbour_information
from riskloom.plans import accounts, models, scoring, uploads
from riskloom.sources.uploads import read_uploads


def harmonic(n):
    """Digamma of a whole number."""
    return sum(1 / k for k in range(1, n)) - 0.5772156649015329


def test_neighbour_information_equals_a_direct_count(spark):
    draw = np.random.default_rng(4)
    labels = draw.integers(0, 2, 1000)
    columns = {"ties": draw.integers(-3, 9, 1000), "wide": draw.integers(-10**6, 10**6, 1000) + 800_000 * labels,
               "still": np.full(1000, 7), "few": np.where(draw.random(1000) < 0.99, 5, draw.integers(0, 10**5, 1000))}
    rows = [(int(y), *map(int, v)) for y, *v in zip(labels, *columns.values())] + [(2, 1, 1, 1, 1)]
    found = dict(neighbour_information(spark.createDataFrame(rows, ["label", *columns]), [*columns]).collect())
    for name, x in columns.items():
        terms = []
        for i in range(1000):
            away = np.abs(x - x[i])
            d = np.sort(np.delete(away, i)[np.delete(labels, i) == labels[i]])[2]
            near = away < d if d else away == 0
            terms.append(harmonic((near & (labels == labels[i])).sum()) - harmonic((labels == labels[i]).sum()) - harmonic(near.sum()))
        assert found[name] == pytest.approx(max(0, harmonic(1000) + np.mean(terms)), abs=1e-9)
    assert found["wide"] > 0.1 and found["still"] == pytest.approx(0, abs=1e-9)


def test_drift_equals_a_direct_sum_and_is_zero_for_the_same_rows(spark):
    draw = np.random.default_rng(5)
    base, new = draw.integers(-50, 50, 400), draw.integers(-20, 90, 300)
    frame = lambda x: spark.createDataFrame([("m", float(v), bool(v > 0)) for v in x], "month string, x double, up boolean")
    same = drift.stability_index(frame(base), frame(base), "month", ["x"], ["up"]).collect()
    assert [r.psi for r in same] == [0, 0] and [r.lines for r in same] == [400, 400]
    cuts = [np.sort(base)[math.ceil(40 * j) - 1] for j in range(1, 10)]
    found = {r.feature: r.psi for r in drift.stability_index(frame(base), frame(new), "month", ["x"], ["up"]).collect()}
    for name, code, bins in (("x", lambda v: np.searchsorted(cuts, v), 10), ("up", lambda v: (v > 0).astype(int), 2)):
        p, q = (np.maximum(np.bincount(code(v), minlength=bins) / len(v), 1e-4) for v in (base, new))
        assert found[name] == pytest.approx(((q - p) * np.log(q / p)).sum())


def test_merged_moments_equal_those_of_all_rows(spark, small_dir):
    rows = accounts.encoded_accounts(spark, small_dir).persist()
    part = F.xxhash64(config.ID) % 3 == 0
    both = bayes.merged(*(bayes.class_moments(rows.where(p), config.FEATURES) for p in (part, ~part)))
    whole = bayes.class_moments(rows, config.FEATURES)
    for c, own in whole.items():
        assert both[c].rows == own.rows
        assert both[c].means == pytest.approx(own.means) and both[c].variances == pytest.approx(own.variances)


def test_retraining_starts_from_the_current_model(spark, small_dir):
    reports = {r.model: r for r in scoring.retrain_with_outcomes(spark, small_dir).collect()}
    current = evaluation.binary_metrics(models.naive_bayes(spark, small_dir)).first()
    for name in ("accuracy", "precision", "recall", "f1", "roc_auc"):
        assert reports["current"][name] == pytest.approx(current[name], abs=1e-9)
    assert reports["current"].training_rows < reports["retrained"].training_rows
    assert reports["current"].test_rows == reports["retrained"].test_rows == current["rows"]


def test_segments_equal_metrics_of_their_rows(spark):
    draw = np.random.default_rng(6)
    rows = [(int(draw.random() < p), int(p > 0.5), float(p), "b" if p > 0.95 else "a") for p in draw.integers(0, 21, 300) / 20]
    scored = spark.createDataFrame([*rows, (1, 1, 0.9, "one")], "label int, prediction int, probability double, kind string")
    found = {r.level: r for r in evaluation.segment_metrics(scored, {"kind": F.col("kind")}).collect()}
    own = evaluation.binary_metrics(scored.where("kind = 'a'")).first()
    for name in ("precision", "recall", "roc_auc"):
        assert found["a"][name] == pytest.approx(own[name])
    assert found["one"].roc_auc is None and sum(r.rows for r in found.values()) == 301


def test_training_sets_return_from_files_with_all_types(spark, small_dir):
    reloaded = accounts.reload_training_sets(spark, small_dir)
    stored = accounts.training_split(spark, small_dir)
    assert dict(reloaded.dtypes) == dict(stored.dtypes)
    assert reloaded.exceptAll(stored.select(reloaded.columns)).isEmpty() and reloaded.count() == stored.count()


def test_missing_columns_are_named(spark, small_dir, tmp_path):
    uploads.raw_uploads(spark, small_dir).drop("PAY_4").write.parquet(str(tmp_path / "uploads"))
    with pytest.raises(ValueError, match="PAY_4"):
        read_uploads(spark, str(tmp_path / "uploads"))
    encoded = accounts.encoded_accounts(spark, small_dir)
    with pytest.raises(ValueError, match="LIMIT_BAL"):
        align_features(encoded.drop("LIMIT_BAL"), config.FEATURES)
    assert align_features(encoded.drop("SEX_male"), config.FEATURES).agg(F.max("SEX_male")).first()[0] == 0


def test_latest_line_of_each_account_is_scored(spark, small_dir):
    valid = uploads.valid_uploads(spark, small_dir).toPandas().sort_values(["uploaded_at", "upload_id", "row_num"])
    found = {r.ID: r for r in scoring.latest_account_scores(spark, small_dir).collect()}
    want = valid.groupby("ID").last()
    assert len(found) == len(want) and sum(r.lines for r in found.values()) == len(valid)
    assert all((found[i].upload_id, found[i].row_num) == (w.upload_id, w.row_num) for i, w in want.iterrows())
    assert all(0 <= r.probability <= 1 for r in found.values())


def test_reported_neighbours_are_mostly_exact(spark, small_dir):
    row = models.knn_neighbors_recall(spark, small_dir).first()
    assert row.neighbours == 5 * row.test_rows and 0.9 <= row.recall <= 1


def test_drift_is_not_planned_over_the_encoding_of_its_rows(spark):
    rows = spark.createDataFrame([("m", 1.0, True), ("m", 2.0, False)], "month string, x double, up boolean")
    found = drift.stability_index(rows, rows.withColumn("x", F.col("x") + 12345), "month", ["x"], ["up"])
    assert "12345" not in found._jdf.queryExecution().optimizedPlan().toString()
    assert {r.feature: r.lines for r in found.collect()} == {"x": 2, "up": 2}
