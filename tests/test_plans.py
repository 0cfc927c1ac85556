"""Physical plans: filters reach the Parquet scan and no row-at-a-time Python runs."""

import pytest


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_cleaning_pushes_filters_to_the_scan(spark, small_dir):
    from riskloom.plans.accounts import cleaned_accounts

    plan = _plan(cleaned_accounts(spark, small_dir))
    assert "PushedFilters: [IsNotNull(ID), IsNotNull(LIMIT_BAL)" in plan


def test_projection_prunes_columns(spark, small_dir):
    from riskloom.plans.accounts import raw_accounts

    plan = _plan(raw_accounts(spark, small_dir).where("AGE > 30").select("ID", "AGE"))
    assert "ReadSchema: struct<ID:bigint,AGE:bigint>" in plan


@pytest.mark.parametrize("name", ["encoded_accounts", "default_rate_by_delay", "value_counts",
                                  "crosstab"])
def test_no_row_at_a_time_python(spark, small_dir, name):
    from riskloom.plans import accounts

    plan = _plan(getattr(accounts, name)(spark, small_dir))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_statistics_stay_in_the_jvm(spark, small_dir):
    from riskloom.plans import statistics

    for fn in (statistics.histogram, statistics.box_stats, statistics.describe, statistics.kde):
        plan = _plan(fn(spark, small_dir))
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
