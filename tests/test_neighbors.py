"""Neighbour search and SMOTE against brute force on small made-up rows."""

import numpy as np
import pytest

from riskloom.operators.neighbors import Regions, nearest_lists, nearest_neighbors
from riskloom.operators.ranking import unique_keys
from riskloom.operators.smote import smote

FEATS = ["a", "b", "c"]


def _frame(spark, n, seed, ids_from=0):
    rng = np.random.default_rng(seed)
    # Integer grid values give many exact distance ties; some rows repeat.
    x = rng.integers(0, 6, size=(n, 3)).astype(float)
    x[: n // 10] = x[n // 10: 2 * (n // 10)]
    rows = [(str(ids_from + i), int(rng.integers(0, 2)), *map(float, x[i])) for i in range(n)]
    return spark.createDataFrame(rows, "ID string, label int, a double, b double, c double"), rows


def _brute(qrows, trows, k):
    out = {}
    for q in qrows:
        cand = sorted(((float(np.sqrt(sum((q[2 + j] - t[2 + j]) ** 2 for j in range(3)))), t[0], t[1])
                       for t in trows))
        out.setdefault(q[0], []).append([(round(d, 9), i, lab) for d, i, lab in cand[:k]])
    return out


@pytest.mark.parametrize("exact", [True])
def test_exact_neighbours_match_brute_force(spark, exact):
    train, trows = _frame(spark, 300, 1)
    test, qrows = _frame(spark, 60, 2, ids_from=1000)
    nb = nearest_neighbors(unique_keys(test), unique_keys(train), FEATS, 5, exact=exact,
                           slab_rows=40, block_rows=25)
    got = {}
    for r in nb.orderBy("test_id", "rank").collect():
        got.setdefault(r.test_id, []).append((round(r.distance, 9), r.train_id, r.train_label))
    want = {q: v[0] for q, v in _brute(qrows, trows, 5).items()}
    assert got == want


def test_smote_balances_and_interpolates(spark):
    train, rows = _frame(spark, 200, 3)
    out = smote(train, FEATS, seed=42).persist()
    counts = {r.label: r["count"] for r in out.groupBy("label").count().collect()}
    assert counts[0] == counts[1]
    synth = out.where("synthetic").collect()
    ids = {r[0] for r in rows}
    assert all(r.ID not in ids and r.label == 1 for r in synth)
    minority = np.array([r[2:] for r in rows if r[1] == 1])
    lo, hi = minority.min(axis=0), minority.max(axis=0)
    assert all(lo[j] <= r[f] <= hi[j] for r in synth for j, f in enumerate(FEATS))
    again = smote(train.repartition(5), FEATS, seed=42).where("synthetic")
    assert out.where("synthetic").exceptAll(again).count() == 0


def test_query_rows_visit_only_regions_within_reach(spark):
    # Made-up rows on a ring: one axis alone can't tell its upper side from its lower one.
    turn = np.linspace(0, 2 * np.pi, 800, endpoint=False)
    rows = [(f"{k}", 0, k, 0, [float(np.cos(t)), float(np.sin(t))]) for k, t in enumerate(turn)]
    train = spark.createDataFrame(rows, "train_id string, train_label int, train_key long, apart long, x array<double>")
    regions = Regions.fit(train, len(rows), 50)
    x = np.array([r[4] for r in rows])
    homes = regions.home(x, np.arange(len(x)))
    visits = [len(regions.others(x[k:k + 1], homes[k], np.array([0.02 ** 2]), None)[0]) for k in range(0, 800, 20)]
    assert len(set(homes)) == 16 and max(visits) <= 3


def test_approximate_neighbours_are_complete_and_mostly_exact(spark):
    train, trows = _frame(spark, 400, 5)
    test, qrows = _frame(spark, 60, 6, ids_from=1000)
    found = nearest_neighbors(unique_keys(test), unique_keys(train), FEATS, 5, exact=False, slab_rows=50).collect()
    last = {q: v[0][-1][0] for q, v in _brute(qrows, trows, 5).items()}
    assert len(found) == 300
    assert sum(r.distance <= last[r.test_id] + 1e-9 for r in found) >= 270


def test_copies_and_left_out_folds_match_brute_force(spark):
    rows = [(str(k), k % 2, 1.0, 2.0, float(k >= 150), k % 3) for k in range(200)]
    data = unique_keys(spark.createDataFrame(rows, "ID string, label int, a double, b double, c double, fold int"))
    found = nearest_neighbors(data, data, FEATS, 4, exclude_col="fold", slab_rows=20, block_rows=30).collect()
    assert len(found) == 800
    for r in found:
        own = rows[int(r.test_id)]
        want = sorted((abs(o[4] - own[4]), o[0], o[1]) for o in rows if o[5] != own[5])[r["rank"] - 1]
        assert (r.distance, r.train_id, r.train_label) == want


def test_lists_that_are_complete_at_home_are_not_merged(spark):
    # Two far groups of made-up rows: no row needs the other group's region.
    rows = [(str(k), k % 2, float(1000 * (k >= 40)) + k, 0.0, 0.0, k % 3) for k in range(80)]
    data = unique_keys(spark.createDataFrame(rows, "ID string, label int, a double, b double, c double, fold int"))
    lists = nearest_lists(data, data, FEATS, 3, exclude_col="fold", slab_rows=40)
    plan = lists._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Union") < plan.index("Aggregate")
    found = lists.collect()
    assert len(found) == 80
    for r in found:
        own = rows[int(r.test_id)]
        want = sorted((abs(o[2] - own[2]), o[0]) for o in rows if o[5] != own[5])[:3]
        assert r.apart == own[5] and [(n.distance, n.train_id) for n in r.near] == want
