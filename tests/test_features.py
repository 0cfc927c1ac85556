"""Cleaning and feature engineering on hand-made rows (made up for the test)."""

import pytest
from pyspark.sql import functions as F

from riskloom import config
from riskloom.operators import cleaning, features
from riskloom.sources import ACCOUNT_SCHEMA


def _row(**over):
    base = {c: 1 for c in config.RAW_COLUMNS}
    base.update(ID=1, LIMIT_BAL=50000, SEX=2, EDUCATION=2, MARRIAGE=1, AGE=30, label=0)
    for b in config.BILLS:
        base[b] = 100
    base.update(over)
    return tuple(base[c] for c in config.RAW_COLUMNS)


def test_cleaning_drops_undocumented_codes_and_nulls(spark):
    rows = [_row(ID=1), _row(ID=2, EDUCATION=5), _row(ID=3, MARRIAGE=0), _row(ID=4, SEX=3),
            _row(ID=5, LIMIT_BAL=None), _row(ID=1)]
    df = spark.createDataFrame(rows, ACCOUNT_SCHEMA)
    clean = cleaning.clean_accounts(df)
    assert sorted(r.ID for r in clean.collect()) == ["1", "1"]
    assert "PAY_1" in clean.columns and "PAY_0" not in clean.columns
    assert clean.first().SEX == "female"


def test_status_flags_and_delay(spark):
    rows = [_row(ID=i, PAY_0=s) for i, s in enumerate((-2, -1, 0, 3))]
    enc = features.engineer_features(cleaning.clean_accounts(
        spark.createDataFrame(rows, ACCOUNT_SCHEMA))).orderBy(F.col("ID").cast("int"))
    got = [(r.PAY_1_no_consumption, r.PAY_1_paid_duly, r.PAY_1_delay) for r in enc.collect()]
    assert got == [(True, False, 0), (False, True, 0), (False, False, 0), (False, False, 3)]


def test_one_hot_groups_sum_to_one(spark, small_dir):
    from riskloom.plans.accounts import encoded_accounts

    enc = encoded_accounts(spark, small_dir)
    for prefix in ("SEX_", "EDUCATION_", "MARRIAGE_"):
        cols = [c for c in enc.columns if c.startswith(prefix)]
        total = sum(F.col(c).cast("int") for c in cols)
        assert enc.where(total != 1).count() == 0


def test_missing_status_column_is_named(spark):
    df = spark.createDataFrame([_row()], ACCOUNT_SCHEMA).drop("PAY_4")
    with pytest.raises(ValueError, match="PAY_4"):
        features.transform_features(cleaning.normalize_names(df))


def test_no_avg_bill_without_all_bills(spark):
    df = cleaning.clean_accounts(spark.createDataFrame([_row()], ACCOUNT_SCHEMA)).drop("BILL_AMT6")
    assert "avg_bill" not in features.transform_features(df).columns


def test_standardize_population_deviation(spark):
    from riskloom.operators.scaling import ZScoreScaler

    df = spark.createDataFrame([(1.0, 5.0), (2.0, 5.0), (3.0, 5.0), (6.0, 5.0)], "x double, c double")
    model = ZScoreScaler(inputCols=["x", "c"]).fit(df)
    stats = {c: (m, s) for c, m, s in model.statistics()}
    assert stats["x"][1] == pytest.approx(1.870829, abs=1e-6)
    assert stats["c"][1] == 1.0
    assert {r.c for r in model.transform(df).collect()} == {0.0}
