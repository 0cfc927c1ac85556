"""Bounded samples of labelled rows to fit a classifier on."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def rows_a_group(rows: DataFrame, group: str, count: int) -> DataFrame:
    """``count`` rows of each value of the column ``group``, or all if it has fewer; null is no value.

    The rows with the smallest hashes are taken, so reruns agree.  Equal rows count as often as
    they occur.  The search for the largest hash taken sorts hashes alone; only the rows up to
    it are then read whole.  ``group`` has few values: one number for each comes to the driver.
    """
    placed = rows.filter(F.col(group).isNotNull()).withColumn("_place", F.xxhash64(*rows.columns))
    rank = F.row_number().over(Window.partitionBy(group).orderBy("_place"))
    first = lambda part: part.withColumn("_rank", rank).filter(F.col("_rank") <= count).drop("_rank")
    last = first(placed.select(group, "_place")).groupBy(group).agg(F.max("_place")).collect()
    if not last:
        return rows.limit(0)
    kind = rows.schema[group].dataType
    ends = F.create_map(*(c for value, end in last for c in (F.lit(value).cast(kind), F.lit(end))))
    return first(placed.filter(F.col("_place") <= ends[F.col(group)])).drop("_place")
