"""Evaluation tables on hand-worked score sets (made up for the test)."""

import pytest

from riskloom.operators import evaluation as E


def _scored(spark, labels, scores, threshold=0.5):
    rows = [(str(i), y, 1 if s > threshold else 0, s) for i, (y, s) in enumerate(zip(labels, scores))]
    return spark.createDataFrame(rows, "ID string, label int, prediction int, probability double")


def test_hand_worked_curve_metrics(spark):
    s = _scored(spark, [0, 0, 1, 1], [0.1, 0.4, 0.35, 0.8])
    assert E.roc_auc(s).first().roc_auc == pytest.approx(0.75)
    assert E.average_precision(s).first()[0] == pytest.approx(0.833333, abs=1e-6)
    assert E.mean_precision(s).first()[0] == pytest.approx(0.733333, abs=1e-6)
    roc = E.roc_curve(s).orderBy("point").collect()
    assert (roc[0].fpr, roc[0].tpr) == (0.0, 0.0) and (roc[-1].fpr, roc[-1].tpr) == (1.0, 1.0)
    pr = E.pr_curve(s).orderBy("point").collect()
    assert pr[-1].threshold is None and pr[-1].precision == 1.0 and pr[-1].recall == 0.0


def test_no_predicted_positives(spark):
    s = _scored(spark, [0, 1, 1, 0], [0.1, 0.2, 0.3, 0.05])
    m = E.binary_metrics(s).first()
    assert m.precision == 0.0 and m.f1 == 0.0
    assert E.confusion_matrix(s).count() == 4


def test_auc_matches_pair_count_with_ties(spark):
    import random

    rng = random.Random(7)
    labels = [rng.randint(0, 1) for _ in range(300)]
    scores = [rng.randint(0, 20) / 20 for _ in range(300)]
    pos = [s for y, s in zip(labels, scores) if y == 1]
    neg = [s for y, s in zip(labels, scores) if y == 0]
    want = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg) / (len(pos) * len(neg))
    s = _scored(spark, labels, scores)
    assert E.roc_auc(s).first().roc_auc == pytest.approx(want, abs=1e-12)
    assert E.roc_auc_approx(s).first().roc_auc == pytest.approx(want, abs=0.005)


def test_histogram_density_integrates_to_one(spark):
    s = _scored(spark, [0, 1, 0, 1, 1], [0.0, 0.25, 0.5, 0.75, 1.0])
    rows = E.probability_histogram(s).collect()
    assert len(rows) == 20
    assert sum(r.density * (r.bin_end - r.bin_start) for r in rows) == pytest.approx(1.0)
    assert rows[-1].rows == 1
