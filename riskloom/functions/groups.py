"""Reporting group of an encoded feature name."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from riskloom import config


def feature_group(col: Column | str) -> Column:
    """Group of a feature name; the first matching rule wins (case-sensitive).

    Names that mention a monthly status column are split by what they say
    about that month; then demographics, bills, payments and the derived
    average bill; anything else is 'Other'.
    """
    c = F.col(col) if isinstance(col, str) else col
    mentions_status = None
    for status in config.STATUS:
        cond = c.contains(status)
        mentions_status = cond if mentions_status is None else (mentions_status | cond)
    status_group = (
        F.when(c.contains("delay"), "Payment_Delays")
        .when(c.contains("paid_duly"), "On_Time_Payments")
        .when(c.contains("no_consumption"), "No_Consumption")
        .otherwise("Payment_Status")
    )
    return (
        F.when(mentions_status, status_group)
        .when(c.startswith("SEX_"), "Gender")
        .when(c.startswith("EDUCATION_"), "Education")
        .when(c.startswith("MARRIAGE_"), "Marital_Status")
        .when(c.isin("LIMIT_BAL", "AGE"), "Demographics_Basic")
        .when(c.startswith("BILL_AMT"), "Bill_Amounts")
        .when(c.startswith("PAY_AMT"), "Payment_Amounts")
        .when(c == "avg_bill", "Derived_Features")
        .otherwise("Other")
    )
