"""Queries against the SQL statements of the same results kept beside them, run by DuckDB."""

import math
import os

import duckdb
import pytest

from riskloom.plans import accounts, risk, statistics, uploads

CASES = {
    "default_rate_by_delay": (accounts.default_rate_by_delay, accounts.DEFAULT_RATE_BY_DELAY_SQL),
    "clean_accounts": (accounts.cleaned_accounts, accounts.CLEAN_ACCOUNTS_SQL),
    "value_counts": (accounts.value_counts, accounts.VALUE_COUNTS_SQL),
    "lump_rare": (accounts.lump_rare, accounts.LUMP_RARE_SQL),
    "crosstab": (accounts.crosstab, accounts.CROSSTAB_SQL),
    "null_profile": (accounts.null_profile, accounts.NULL_PROFILE_SQL),
    "class_balance": (accounts.class_balance, accounts.CLASS_BALANCE_SQL),
    "ordinal_levels": (accounts.ordinal_levels, accounts.ORDINAL_LEVELS_SQL),
    "histogram": (statistics.histogram, statistics.HISTOGRAM_SQL),
    "box_stats": (statistics.box_stats, statistics.BOX_STATS_SQL),
    "describe": (statistics.describe, statistics.DESCRIBE_SQL),
    "cramers_v": (statistics.cramers_v, statistics.CRAMERS_V_SQL),
    "target_rate_by_level": (accounts.target_rate_by_level, accounts.TARGET_RATE_BY_LEVEL_SQL),
    "dropped_rows": (accounts.dropped_rows, accounts.DROPPED_ROWS_SQL),
    "preview": (accounts.preview, accounts.PREVIEW_SQL),
    "roll_rates": (risk.roll_rates, risk.ROLL_RATES_SQL),
    "upload_quality": (uploads.upload_quality, uploads.UPLOAD_QUALITY_SQL),
    "clean_uploads": (uploads.valid_uploads, uploads.CLEAN_UPLOADS_SQL),
}


def _norm(v):
    if v is None or (isinstance(v, float) and math.isnan(v)):
        return None
    if hasattr(v, "item"):
        v = v.item()
    if hasattr(v, "to_pydatetime"):
        v = v.to_pydatetime()
    if getattr(v, "tzinfo", None) is not None:
        v = v.replace(tzinfo=None)
    if isinstance(v, float):
        return round(v, 6) + 0.0
    return v


def _rows(pdf):
    pdf = pdf.astype(object).where(pdf.notna(), None)
    return sorted((tuple(_norm(v) for v in r) for r in pdf.itertuples(index=False)), key=repr)


@pytest.mark.parametrize("data", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_sql(spark, data_root, name, data):
    folder = os.path.join(data_root, data)
    fn, sql = CASES[name]
    con = duckdb.connect()
    for t in ("card_accounts", "scoring_uploads", "code_book"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    want = con.execute(sql).fetchdf()
    got = fn(spark, folder).toPandas()
    assert list(got.columns) == list(want.columns)
    assert _rows(got) == _rows(want)
