"""Feature engineering: status flags, delays, average bill, one-hot levels,
type enforcement, z-scoring and alignment to a fitted feature list.

Every step is a single ``select`` of built-in expressions, so the whole chain
from scan to encoded row stays inside one whole-stage-codegen span.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom import config
from riskloom.operators.cleaning import normalize_names, require_columns


def status_columns(month: int) -> list[F.Column]:
    """Flags and delay of one month's repayment status."""
    s = F.col(f"PAY_{month}")
    return [
        (s == config.NO_CONSUMPTION).alias(f"PAY_{month}_no_consumption"),
        (s == config.PAID_DULY).alias(f"PAY_{month}_paid_duly"),
        F.when(s < 0, F.lit(0)).otherwise(s).cast("int").alias(f"PAY_{month}_delay"),
    ]


def avg_bill_column(bills=config.BILLS) -> F.Column:
    """Mean of the available monthly bills, skipping missing ones."""
    total = None
    count = None
    for b in bills:
        v = F.coalesce(F.col(b).cast("double"), F.lit(0.0))
        n = F.when(F.col(b).isNotNull(), F.lit(1)).otherwise(F.lit(0))
        total = v if total is None else total + v
        count = n if count is None else count + n
    return F.try_divide(total, count).alias("avg_bill")


def transform_features(df: DataFrame) -> DataFrame:
    """Cleaned rows to the transformed stage (38 columns).

    The six status columns are replaced by per-month flags and delays, and
    ``avg_bill`` is added when all six bill columns exist.
    """
    df = normalize_names(df)
    require_columns(df, config.STATUS)
    keep = [F.col(c) for c in df.columns if c not in config.STATUS]
    new = [c for m in config.MONTHS for c in status_columns(m)]
    if all(b in df.columns for b in config.BILLS):
        new.append(avg_bill_column())
    return df.select(keep + new)


def one_hot_columns(levels=None) -> list[F.Column]:
    """One flag per documented level of each category, levels sorted by name."""
    levels = config.CODE_LEVELS if levels is None else levels
    out = []
    for column in config.CATEGORIES:
        for level in sorted(levels[column].values()):
            out.append((F.col(column) == F.lit(level)).alias(config.one_hot_name(column, level)))
    return out


def encode_features(df: DataFrame, levels=None, keep=(config.ID, config.LABEL)) -> DataFrame:
    """Transformed rows to the encoded modelling table.

    Amounts become double, delays stay int, flags are boolean; the category
    columns are replaced by one-hot flags.  Columns in ``keep`` lead.
    """
    lead = [F.col(config.ID).cast("string").alias(config.ID) if c == config.ID else F.col(c)
            for c in keep if c in df.columns]
    numeric = [F.col(c).cast("double").alias(c) for c in config.NUMERIC + ("avg_bill",)
               if c in df.columns]
    status = [F.col(c) for c in config.STATUS_FEATURES if c in df.columns]
    return df.select(lead + numeric + status + one_hot_columns(levels))


def engineer_features(cleaned: DataFrame, levels=None, keep=(config.ID, config.LABEL)) -> DataFrame:
    """Cleaned rows straight to the encoded table (one projection)."""
    return encode_features(transform_features(cleaned), levels, keep)


def enforce_types(df: DataFrame) -> DataFrame:
    """Restore encoded types by column name after a text round trip.

    Amounts, limits, ages, the average bill and principal-component scores
    become double; delays and the label int; status flags and one-hot
    columns boolean; ``ID`` string.  Columns not named here are kept.
    """
    out = []
    for name in df.columns:
        c = F.col(name)
        if name == config.ID:
            out.append(c.cast("string").alias(name))
        elif name == "row_num":
            out.append(c.cast("bigint").alias(name))
        elif name == config.LABEL or name.endswith("_delay"):
            out.append(c.cast("int").alias(name))
        elif name.endswith(("_no_consumption", "_paid_duly")) or name.startswith(
                ("SEX_", "EDUCATION_", "MARRIAGE_")):
            out.append(c.cast("boolean").alias(name))
        elif name in config.NUMERIC or name == "avg_bill" or name.startswith("PC"):
            out.append(c.cast("double").alias(name))
        else:
            out.append(c)
    return df.select(out)


def align_features(df: DataFrame, features, keep=()) -> DataFrame:
    """Conform rows to a fitted feature list.

    A flag of a category level that no row has may be absent and becomes 0; any other absent
    feature raises ``ValueError``.  Extra columns are dropped, order is fixed and every
    feature is a double with missing values as 0.
    """
    present = set(df.columns)
    require_columns(df, [f for f in features if not f.startswith(tuple(f"{c}_" for c in config.CATEGORIES))])
    cols = [F.col(c) for c in keep if c in present]
    for f in features:
        if f in present:
            cols.append(F.coalesce(F.col(f).cast("double"), F.lit(0.0)).alias(f))
        else:
            cols.append(F.lit(0.0).alias(f))
    return df.select(cols)


def constant_columns(df: DataFrame, columns) -> list[str]:
    """Columns with at most one distinct non-null value (one aggregation)."""
    aggs = []
    for c in columns:
        v = F.col(c).cast("double")
        aggs += [F.min(v).alias(f"min_{c}"), F.max(v).alias(f"max_{c}")]
    row = df.agg(*aggs).first()
    return [c for c in columns
            if row[f"min_{c}"] is None or row[f"min_{c}"] == row[f"max_{c}"]]
