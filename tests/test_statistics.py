"""Association statistics and distributions on hand-worked inputs."""

import pytest

from riskloom.operators import statistics as S


def test_chi_square_with_yates(spark):
    t = spark.createDataFrame([("f", "a", 10, 20), ("f", "b", 30, 40)],
                              "feature string, level string, label_0 long, label_1 long")
    chi = S.chi_square(t).first()
    assert chi.chi2 == pytest.approx(0.446429, abs=1e-6)
    assert chi.p_value == pytest.approx(0.504036, abs=1e-6)
    assert chi.min_expected == pytest.approx(12.0)
    assert S.cramers_v(S.chi_square(t)).first().cramers_v == pytest.approx(0.066815, abs=1e-6)


def test_quartiles_and_describe(spark):
    df = spark.createDataFrame([(v, 0) for v in (1.0, 2.0, 3.0, 6.0)], "LIMIT_BAL double, label int")
    box = S.box_stats(df, ["LIMIT_BAL"]).first()
    assert (box.q1, box.median, box.q3) == pytest.approx((1.75, 2.5, 3.75))
    d = S.describe(df, ["LIMIT_BAL"]).first()
    assert d.std == pytest.approx(2.160247, abs=1e-6)
    assert (d.q25, d.q50, d.q75) == pytest.approx((1.75, 2.5, 3.75))


def test_histogram_maximum_in_last_bin(spark):
    df = spark.createDataFrame([(float(v), v % 2) for v in range(11)], "AGE double, label int")
    h = S.histogram(df, {"AGE": 5}).collect()
    assert len(h) == 10
    last = [r for r in h if r.bin == 4]
    assert sum(r["count"] for r in last) == 3
    assert sum(r["count"] for r in h) == 11
