"""Cleaning of raw client rows: names, decoding, completeness.

All of it is one projection and one filter, so Catalyst fuses it with the
scan and pushes nothing but the columns read down to Parquet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom import config
from riskloom.functions.codes import decode_code


def normalize_names(df: DataFrame) -> DataFrame:
    """Rename the newest status column ``PAY_0`` to ``PAY_1`` if ``PAY_1`` is absent."""
    if "PAY_0" in df.columns and "PAY_1" not in df.columns:
        return df.withColumnsRenamed({"PAY_0": "PAY_1"})
    return df


def require_columns(df: DataFrame, columns=config.STATUS) -> None:
    """Raise ``ValueError`` naming every required column that is missing."""
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"missing required columns: {', '.join(missing)}")


def decode_accounts(df: DataFrame, levels=None, label: bool = True) -> DataFrame:
    """Typed, decoded client rows, before incomplete rows are dropped.

    ``ID`` becomes its decimal text; SEX, EDUCATION and MARRIAGE become level
    names, any undocumented code becoming NULL; every other column keeps its
    value.  Output columns follow the cleaned layout (``PAY_1`` first status).
    """
    levels = config.CODE_LEVELS if levels is None else levels
    df = normalize_names(df)
    out = []
    for name in config.CLEAN_COLUMNS:
        if name == config.LABEL and (not label or name not in df.columns):
            continue
        if name == config.ID:
            out.append(F.col(name).cast("string").alias(name))
        elif name in config.CATEGORIES:
            out.append(decode_code(name, name, levels).alias(name))
        else:
            out.append(F.col(name))
    return df.select(out)


def drop_incomplete(df: DataFrame) -> DataFrame:
    """Drop rows with a NULL (or NaN) in any column."""
    return df.na.drop("any")


def clean_accounts(df: DataFrame, levels=None) -> DataFrame:
    """Cleaned client rows: decoded and complete; repeats are kept as they are.

    Completeness is tested on the raw columns (not NULL, category codes in
    the documented lists) before decoding, which keeps the same rows as
    dropping incomplete decoded rows but lets the scan apply the filters.
    """
    levels = config.CODE_LEVELS if levels is None else levels
    df = normalize_names(df)
    cond = complete_condition([c for c in config.CLEAN_COLUMNS if c in df.columns])
    for column in config.CATEGORIES:
        cond = cond & F.col(column).isin(*sorted(levels[column]))
    return decode_accounts(df.where(cond), levels)


def complete_condition(columns) -> F.Column:
    """Column that is true when none of ``columns`` is NULL."""
    cond = F.lit(True)
    for c in columns:
        cond = cond & F.col(c).isNotNull()
    return cond
