"""Inputs that once ended a job or were lost: missing columns, large codes and counts, ties."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from riskloom import config
from riskloom.functions.codes import decode_code
from riskloom.operators.knn import KNNClassifier, KNNModel
from riskloom.sources.accounts import read_accounts, read_accounts_csv


def test_missing_status_column_is_named(spark, small_dir, tmp_path):
    spark.read.parquet(f"{small_dir}/card_accounts.parquet").drop("PAY_4").write.parquet(str(tmp_path / "a"))
    with pytest.raises(ValueError, match="PAY_4"):
        read_accounts(spark, str(tmp_path / "a"))


def test_code_beyond_int_is_undocumented(spark):
    found = spark.range(1).select(decode_code(F.lit(3_000_000_000), "SEX").alias("x")).first()
    assert found.x is None


def test_whole_decimals_in_csv_are_numbers(spark, tmp_path):
    values = {c: "1" for c in config.RAW_COLUMNS} | {"LIMIT_BAL": "50000.0", "AGE": "old"}
    (tmp_path / "a.csv").write_text(",".join(values) + "\n" + ",".join(values.values()) + "\n")
    row = read_accounts_csv(spark, str(tmp_path / "a.csv")).first()
    assert row.LIMIT_BAL == 50_000 and row.AGE is None and row.SEX == 1


def test_saved_neighbour_model_scores_the_same(spark, tmp_path):
    rows = [(str(k), float(k % 10), float(k // 10), int(k % 10 > 4)) for k in range(60)]
    frame = spark.createDataFrame(rows, "ID string, x double, y double, label int")
    model = KNNClassifier(inputCols=["x", "y"]).fit(frame)
    model.save(str(tmp_path / "knn"))
    again = KNNModel.load(str(tmp_path / "knn"))
    scores = [{r.ID: r.probability for r in m.transform(frame).collect()} for m in (model, again)]
    assert scores[0] == scores[1]
