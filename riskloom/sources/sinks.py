"""Writers for cleaned, encoded, split and variant tables.

Each writer writes to the path it is given and returns the table read back
from there, so later stages start from the written files instead of
recomputing the lineage (and survive the loss of executors).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame


def write_table(df: DataFrame, path: str, partition_by: Sequence[str] = (),
                fmt: str = "parquet") -> DataFrame:
    """Write ``df`` to a new folder and return it read back."""
    writer = df.write.mode("errorifexists").format(fmt)
    if fmt == "csv":
        writer = writer.option("header", True)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
    reader = df.sparkSession.read.format(fmt)
    if fmt == "csv":
        reader = reader.option("header", True).schema(df.schema)
    else:
        reader = reader.schema(df.schema)
    return reader.load(path)


def write_split(df: DataFrame, path: str, split_col: str = "split") -> DataFrame:
    """Write train and test rows partitioned by side, one folder per side."""
    return write_table(df, path, partition_by=(split_col,))
