"""Plans of jobs over uploaded text: each value is parsed once, whatever is made of it."""

import pytest

from riskloom.operators import scorecard
from riskloom.plans import uploads


def _plan(df) -> str:
    spark = df.sparkSession
    before = spark.conf.get("spark.sql.debug.maxToStringFields")
    spark.conf.set("spark.sql.debug.maxToStringFields", "10000")
    try:
        return df._jdf.queryExecution().optimizedPlan().toString()
    finally:
        spark.conf.set("spark.sql.debug.maxToStringFields", before)


def test_values_of_valid_lines_are_parsed_once(spark, small_dir):
    # 24 values, and the label, which its plan names twice.
    assert _plan(uploads.encode_uploads(spark, small_dir)).count("regexp_extract") <= 26


def test_points_are_looked_up_outside_the_plan(spark):
    rows = spark.createDataFrame([("a", 1.0), ("b", 2.5), ("c", 9.0), ("d", None)], "ID string, AGE double")
    card = spark.createDataFrame([("AGE", k, float(k + 1), 1, 0, 0.0, float(10 * k)) for k in range(8)]
                                 + [(scorecard.INTERCEPT, 0, None, 8, 0, 0.0, 0.5)], scorecard.CARD_SCHEMA)
    found = scorecard.explained_scores(rows, card, ["ID"])
    assert {r.ID: (r.Demographics_Basic, r.score) for r in found.collect()} == {
        "a": (0.0, 0.5), "b": (20.0, 20.5), "c": (70.0, 70.5), "d": (70.0, 70.5)}
    assert _plan(found).count("CASE WHEN") <= len(scorecard.PARTS)
