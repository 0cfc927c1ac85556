"""Exact stratified train/test splits and stratified cross-validation folds.

``randomSplit`` and ``sampleBy`` only hit their fractions on average.  Here
each class gets an exact quota and the rows that fill it are the class's
lowest keys in a seeded hash order (see ``ranking``), so the split is
reproducible, independent of partitioning and blind to feature values.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskloom import config
from riskloom.operators.ranking import number_copies, rank_by_key, seeded_key

DEFAULT_SPLIT_SEED = 12345


def class_counts(df: DataFrame, label_col: str = config.LABEL) -> dict[int, int]:
    """Rows per class (a result sized by the number of classes)."""
    return {r[0]: r[1] for r in df.groupBy(label_col).count().collect()}


def test_quotas(counts: dict[int, int], test_size: float) -> dict[int, int]:
    """Test rows per class: ceil(test_size * n) shared in proportion.

    Each class gets floor(t * n_c / n); the rows left over go to the classes
    with the largest fractional remainders (smaller label first on a tie).
    """
    n = sum(counts.values())
    if n == 0:
        return {c: 0 for c in counts}
    t = math.ceil(test_size * n)
    quotas = {c: (t * n_c) // n for c, n_c in counts.items()}
    left = t - sum(quotas.values())
    order = sorted(counts, key=lambda c: (-((t * counts[c]) % n), c))
    for c in order[:left]:
        quotas[c] += 1
    return quotas


def with_row_keys(df: DataFrame, seed: int, columns: Sequence[str] | None = None,
                  key_col: str = "_key") -> DataFrame:
    """Add a seeded uniform key per row; identical rows get independent keys."""
    columns = list(df.columns if columns is None else columns)
    numbered = number_copies(df, columns)
    return numbered.withColumn(key_col, seeded_key(seed, columns + ["copy_no"]))


def stratified_split(df: DataFrame, test_size: float = 0.2, seed: int = DEFAULT_SPLIT_SEED,
                     label_col: str = config.LABEL, split_col: str = "split") -> DataFrame:
    """Every row once, with ``split`` = 'train' or 'test' and exact class quotas."""
    columns = list(df.columns)
    counts = class_counts(df, label_col)
    quotas = test_quotas(counts, test_size)
    keyed = with_row_keys(df, seed, columns)
    ranked = rank_by_key(keyed, [label_col], "_key", sum(counts.values()), "_rank",
                         tie_cols=columns)
    quota = F.create_map(*[x for c, q in sorted(quotas.items()) for x in (F.lit(c), F.lit(q))])
    is_test = F.col("_rank") < F.coalesce(F.try_element_at(quota, F.col(label_col)), F.lit(0))
    return ranked.select(
        *columns, F.when(is_test, F.lit("test")).otherwise(F.lit("train")).alias(split_col)
    )


def stratified_folds(df: DataFrame, k: int, seed: int = DEFAULT_SPLIT_SEED,
                     label_col: str = config.LABEL, fold_col: str = "fold") -> DataFrame:
    """Assign rows to ``k`` stratified folds, dealt round-robin by class.

    All labels sorted ascending are dealt to folds 0, 1, ..., k-1 in turn;
    within a class the rows take those positions in seeded hash order.
    """
    columns = list(df.columns)
    counts = class_counts(df, label_col)
    offsets, run = {}, 0
    for c in sorted(counts):
        offsets[c] = run
        run += counts[c]
    keyed = with_row_keys(df, seed, columns)
    ranked = rank_by_key(keyed, [label_col], "_key", run, "_rank", tie_cols=columns)
    offset = F.create_map(*[x for c, o in sorted(offsets.items()) for x in (F.lit(c), F.lit(o))])
    fold = F.pmod(F.try_element_at(offset, F.col(label_col)) + F.col("_rank"), F.lit(k))
    return ranked.select(*columns, fold.cast("int").alias(fold_col))


def expected_balance(df: DataFrame, test_size: float = 0.2,
                     label_col: str = config.LABEL) -> DataFrame:
    """The ``class_balance`` of a stratified split of ``df``, from its class counts alone."""
    counts = class_counts(df, label_col)
    test = test_quotas(counts, test_size)
    train = {c: n - test[c] for c, n in counts.items()}
    rows = []
    for side, found in (("train", train), ("test", test)):
        total = found.get(0, 0) + found.get(1, 0)
        rows += [(side, c, found.get(c, 0), found.get(c, 0) / total if total else None)
                 for c in (0, 1)]
    return df.sparkSession.createDataFrame(
        rows, f"split string, {label_col} int, rows bigint, share double")


def class_balance(split: DataFrame, label_col: str = config.LABEL,
                  split_col: str = "split") -> DataFrame:
    """Rows and class share on each side of a split, zero cells included.

    One aggregation with conditional counts per class; the result has one
    row per side and label (0 and 1).
    """
    per_side = split.groupBy(split_col).agg(
        F.count_if(F.col(label_col) == 0).alias("n0"),
        F.count_if(F.col(label_col) == 1).alias("n1"),
    )
    sides = split.sparkSession.createDataFrame([("train",), ("test",)], [split_col])
    per_side = sides.join(per_side, split_col, "left").fillna(0, ["n0", "n1"])
    long = per_side.select(
        split_col, "n0", "n1",
        F.explode(F.array(F.lit(0), F.lit(1))).alias(label_col),
    )
    rows = F.when(F.col(label_col) == 0, F.col("n0")).otherwise(F.col("n1"))
    return long.select(
        split_col, F.col(label_col).cast("int").alias(label_col),
        rows.cast("bigint").alias("rows"),
        F.try_divide(rows, F.col("n0") + F.col("n1")).cast("double").alias("share"),
    )
