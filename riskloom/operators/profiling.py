"""Table profiles: schema, missing values, levels and their label mix.

Every report is one scan: columns are unpivoted into (feature, level) rows
and aggregated once with map-side combining, so the shuffle carries one row
per level and partition, never the rows themselves.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskloom import config
from riskloom.operators.cleaning import complete_condition


def _long_rows(values: Sequence[tuple]) -> F.Column:
    """``inline`` generator over literal structs (one output row each)."""
    return F.inline(F.array(*[F.struct(*v) for v in values]))


def schema_profile(df: DataFrame) -> DataFrame:
    """Position, SQL type, non-null count and row count of every column."""
    aggs = [F.count(F.lit(1)).alias("_rows")] + [
        F.count(F.col(f"`{c}`")).alias(f"_nn{i}") for i, c in enumerate(df.columns)
    ]
    one = df.agg(*aggs)
    rows = [
        (F.lit(f.name).alias("column_name"), F.lit(i + 1).alias("position"),
         F.lit(f.dataType.simpleString().lower()).alias("data_type"),
         F.col(f"_nn{i}").cast("bigint").alias("non_null"))
        for i, f in enumerate(df.schema.fields)
    ]
    return one.select(_long_rows(rows), F.col("_rows").cast("bigint").alias("rows")).select(
        "column_name", "position", "data_type", "non_null", "rows")


def null_profile(df: DataFrame) -> DataFrame:
    """Missing values per column (one aggregation)."""
    one = df.agg(*[F.count_if(F.col(c).isNull()).alias(f"_m{i}")
                   for i, c in enumerate(df.columns)])
    rows = [(F.lit(c).alias("column_name"), F.col(f"_m{i}").cast("bigint").alias("missing"))
            for i, c in enumerate(df.columns)]
    return one.select(_long_rows(rows))


def dropped_rows(decoded: DataFrame) -> DataFrame:
    """Rows before cleaning, rows kept, rows removed and the removed share."""
    one = decoded.agg(
        F.count(F.lit(1)).alias("rows_before"),
        F.count_if(complete_condition(decoded.columns)).alias("rows_after"),
    )
    return one.select(
        F.col("rows_before").cast("bigint").alias("rows_before"),
        F.col("rows_after").cast("bigint").alias("rows_after"),
        (F.col("rows_before") - F.col("rows_after")).cast("bigint").alias("rows_removed"),
        F.coalesce(F.try_divide(F.col("rows_before") - F.col("rows_after"), F.col("rows_before")),
                   F.lit(0.0)).cast("double").alias("removed_share"),
    )


def as_levels(df: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()) -> DataFrame:
    """Unpivot category columns to (feature, level) text rows."""
    cast = df.select(*keep, *[F.col(c).cast("string").alias(c) for c in columns])
    return cast.unpivot(list(keep), list(columns), "feature", "level")


def level_counts(clean: DataFrame, columns=config.PROFILE_CATEGORIES) -> DataFrame:
    """(feature, level, count) for every level that occurs."""
    return (as_levels(clean, columns).groupBy("feature", "level")
            .agg(F.count(F.lit(1)).alias("count")))


def distinct_profile(clean: DataFrame, columns=config.PROFILE_CATEGORIES) -> DataFrame:
    """Number and sorted list of distinct levels per category column."""
    counts = level_counts(clean, columns)
    return counts.groupBy("feature").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_distinct"),
        F.array_sort(F.collect_list("level")).alias("levels"),
    )


def value_counts(clean: DataFrame, columns=config.PROFILE_CATEGORIES) -> DataFrame:
    """Count and share of each level of each category column."""
    counts = level_counts(clean, columns)
    total = Window.partitionBy("feature")
    return counts.select(
        "feature", "level", F.col("count").cast("bigint").alias("count"),
        (F.col("count") / F.sum("count").over(total)).cast("double").alias("share"),
    )


def lump_rare(counts: DataFrame, threshold: float = 0.01, other: str = "others") -> DataFrame:
    """Merge levels with a share strictly below ``threshold`` into ``other``.

    Counts of rare levels are added to an existing ``other`` level.
    """
    lumped = counts.select(
        "feature",
        F.when(F.col("share") < threshold, F.lit(other)).otherwise(F.col("level")).alias("level"),
        "count",
    ).groupBy("feature", "level").agg(F.sum("count").alias("count"))
    total = Window.partitionBy("feature")
    return lumped.select(
        "feature", "level", F.col("count").cast("bigint").alias("count"),
        (F.col("count") / F.sum("count").over(total)).cast("double").alias("share"),
    )


def label_counts(clean: DataFrame, columns=config.ASSOCIATION_CATEGORIES,
                 label_col: str = config.LABEL) -> DataFrame:
    """(feature, level, label_0, label_1) for every level that occurs."""
    long = as_levels(clean, columns, keep=[label_col])
    return long.groupBy("feature", "level").agg(
        F.count_if(F.col(label_col) == 0).cast("bigint").alias("label_0"),
        F.count_if(F.col(label_col) == 1).cast("bigint").alias("label_1"),
    )


def crosstab(clean: DataFrame, columns=config.ASSOCIATION_CATEGORIES) -> DataFrame:
    """Level by label contingency counts, zero cells included."""
    return label_counts(clean, columns)


def target_rate_by_level(clean: DataFrame, columns=config.ASSOCIATION_CATEGORIES) -> DataFrame:
    """Share of each label within each level; both labels listed."""
    table = label_counts(clean, columns)
    long = table.select("feature", "level", "label_0", "label_1",
                        F.explode(F.array(F.lit(0), F.lit(1))).alias("label"))
    count = F.when(F.col("label") == 0, F.col("label_0")).otherwise(F.col("label_1"))
    return long.select(
        "feature", "level", F.col("label").cast("int").alias("label"),
        count.cast("bigint").alias("count"),
        F.try_divide(count, F.col("label_0") + F.col("label_1")).cast("double").alias("share"),
    )


def preview(df: DataFrame, n: int = 5, order_cols: Sequence[str] | None = None) -> DataFrame:
    """First ``n`` rows by the given columns (all columns in order by default)."""
    order_cols = list(df.columns if order_cols is None else order_cols)
    return df.orderBy(*[F.col(c).asc_nulls_first() for c in order_cols]).limit(n)


def sample_rows(df: DataFrame, n: int = 200, seed: int = 42) -> DataFrame:
    """Exactly min(n, rows) stored rows, without replacement, from a seed.

    Each row gets a seeded hash of its content and copy number (so each
    stored copy is drawn independently), and the ``n`` lowest keys are taken
    with a top-k that keeps only ``n`` rows per task before merging.
    """
    from riskloom.operators.splitting import with_row_keys

    columns = list(df.columns)
    keyed = with_row_keys(df, seed, columns)
    return (keyed.orderBy("_key", *columns).limit(n).select(*columns))
