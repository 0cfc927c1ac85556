"""Exact stratified splits and folds: quotas, disjointness, reproducibility."""

import math

from pyspark.sql import functions as F

from riskloom.operators.splitting import stratified_folds, stratified_split
from riskloom.operators.splitting import test_quotas as quotas_for


def test_quotas_largest_remainder():
    q = quotas_for({0: 77, 1: 23}, 0.2)
    assert sum(q.values()) == 20 and q == {0: 15, 1: 5}
    q = quotas_for({0: 5, 1: 2}, 0.2)
    assert sum(q.values()) == math.ceil(0.2 * 7)


def test_split_is_exact_disjoint_and_stable(spark, small_dir):
    from riskloom.plans.accounts import encoded_accounts

    enc = encoded_accounts(spark, small_dir).persist()
    split = stratified_split(enc).persist()
    counts = {(r.split, r.label): r["count"] for r in split.groupBy("split", "label").count().collect()}
    n = enc.count()
    by_class = {r.label: r["count"] for r in enc.groupBy("label").count().collect()}
    quotas = quotas_for(by_class, 0.2)
    for c, q in quotas.items():
        assert counts.get(("test", c), 0) == q
        assert counts.get(("train", c), 0) == by_class[c] - q
    assert split.count() == n
    assert split.drop("split").exceptAll(enc).count() == 0
    again = stratified_split(enc.repartition(3))
    assert split.exceptAll(again).count() == 0


def test_balance_follows_from_class_counts(spark):
    from riskloom.operators.splitting import class_balance, expected_balance

    for labels in ([0] * 7 + [1] * 4, [1] * 3, []):
        rows = spark.createDataFrame([(i, y) for i, y in enumerate(labels)], "ID int, label int")
        want = sorted(map(tuple, class_balance(stratified_split(rows)).collect()))
        assert sorted(map(tuple, expected_balance(rows).collect())) == want


def test_folds_round_robin_sizes(spark, small_dir):
    from riskloom.plans.accounts import encoded_accounts

    enc = encoded_accounts(spark, small_dir)
    folds = stratified_folds(enc, 5).groupBy("fold").count().collect()
    sizes = sorted(r["count"] for r in folds)
    assert len(sizes) == 5 and sizes[-1] - sizes[0] <= 1
