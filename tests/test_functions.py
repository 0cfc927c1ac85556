"""Column expressions: strict number parsing, codes, groups, chi-square tail."""

import math

from pyspark.sql import functions as F

from riskloom.functions.groups import feature_group
from riskloom.functions.stats import chi2_sf


def test_feature_group_first_rule_wins(spark):
    names = {"PAY_1_delay": "Payment_Delays", "PAY_3_paid_duly": "On_Time_Payments",
             "PAY_6_no_consumption": "No_Consumption", "SEX_male": "Gender",
             "EDUCATION_others": "Education", "MARRIAGE_single": "Marital_Status",
             "AGE": "Demographics_Basic", "BILL_AMT3": "Bill_Amounts",
             "PAY_AMT2": "Payment_Amounts", "avg_bill": "Derived_Features", "other": "Other"}
    df = spark.createDataFrame([(n,) for n in names], "f string")
    got = {r[0]: r[1] for r in df.select("f", feature_group(F.col("f"))).collect()}
    assert got == names


def test_chi2_tail_matches_tables():
    assert math.isclose(chi2_sf(0.446429, 1), 0.504036, abs_tol=1e-6)
    assert math.isclose(chi2_sf(3.841459, 1), 0.05, abs_tol=1e-6)
    assert math.isclose(chi2_sf(5.991465, 2), 0.05, abs_tol=1e-6)
    assert math.isclose(chi2_sf(11.070498, 5), 0.05, abs_tol=1e-6)
    assert math.isclose(chi2_sf(18.307038, 10), 0.05, abs_tol=1e-6)
    assert chi2_sf(0.0, 3) == 1.0
