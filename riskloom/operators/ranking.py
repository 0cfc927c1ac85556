"""Reproducible random keys and skew-safe ranking.

Exact splits, folds and resampling quotas need "the r-th row of a class in a
random but reproducible order".  A window partitioned by class would put a
whole class (most of the table) into one task, so ranks are computed in two
levels instead:

1. every row gets a uniform 64-bit key from a seeded hash of its content and
   its copy number among identical rows (so repeated rows get independent
   keys, and nothing depends on partitioning or row order);
2. the key's high bits give a bucket that is monotone in the key; bucket
   sizes are counted (a table sized by the bucket count, not the data),
   turned into offsets and broadcast, and rows are numbered inside their
   (group, bucket) window only.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Rows of one copy group generated by a single task before the group is
# spread over several tasks.
COPY_CHUNK = 1 << 16
# Target rows per ranking bucket and the largest number of buckets.
BUCKET_ROWS = 1 << 17
MAX_BUCKET_BITS = 16


def number_copies(df: DataFrame, columns: Sequence[str] | None = None,
                  copy_col: str = "copy_no") -> DataFrame:
    """Give each of m identical rows a distinct number 0..m-1.

    Identical rows are counted with a map-side combined aggregation, so a
    group of copies holding a large share of the table costs one row in the
    shuffle.  Groups larger than ``COPY_CHUNK`` are spread over tasks in
    chunks before they are expanded back to rows.
    """
    columns = list(df.columns if columns is None else columns)
    counted = df.groupBy(*columns).agg(F.count(F.lit(1)).alias("_m"))
    light = counted.where(F.col("_m") <= COPY_CHUNK).select(
        *columns, F.explode(F.sequence(F.lit(0), (F.col("_m") - 1).cast("int"))).alias(copy_col)
    )
    heavy = counted.where(F.col("_m") > COPY_CHUNK).select(
        *columns, "_m",
        F.explode(F.sequence(F.lit(0), ((F.col("_m") - 1) / COPY_CHUNK).cast("int"))).alias("_chunk"),
    )
    heavy = heavy.repartition(F.col("_chunk")).select(
        *columns,
        F.explode(F.sequence(
            (F.col("_chunk") * COPY_CHUNK).cast("int"),
            F.least(F.col("_m"), (F.col("_chunk") + 1) * COPY_CHUNK).cast("int") - 1,
        )).alias(copy_col),
    )
    return light.unionByName(heavy)


def seeded_key(seed: int, columns: Sequence[str]) -> F.Column:
    """Uniform 64-bit key from a seed and the given columns."""
    return F.xxhash64(F.lit(int(seed)), *[F.col(c) for c in columns])


def bucket_bits(rows: int) -> int:
    """Number of key bits used for ranking buckets for ``rows`` rows."""
    if rows <= BUCKET_ROWS:
        return 0
    return min(MAX_BUCKET_BITS, math.ceil(math.log2(rows / BUCKET_ROWS)))


def rank_by_key(df: DataFrame, group_cols: Sequence[str], key_col: str, rows: int,
                rank_col: str = "rank", tie_cols: Sequence[str] = ()) -> DataFrame:
    """0-based rank of each row within its group by ascending ``key_col``.

    ``key_col`` must be a uniformly distributed BIGINT (a hash); ties are
    broken by ``tie_cols``.  ``rows`` is the table size, used to size the
    buckets.  The only global step is over the bucket-count table.
    """
    bits = bucket_bits(rows)
    bucket = F.shiftright(F.col(key_col), 64 - bits) if bits else F.lit(0).cast("bigint")
    keyed = df.withColumn("_bucket", bucket)
    group_cols = list(group_cols)
    counts = keyed.groupBy(*group_cols, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    w_offset = (Window.partitionBy(*group_cols).orderBy("_bucket")
                .rowsBetween(Window.unboundedPreceding, -1))
    offsets = counts.select(
        *group_cols, "_bucket",
        F.coalesce(F.sum("_n").over(w_offset), F.lit(0)).alias("_offset"),
    )
    # The offsets table has one row per (group, bucket): at most a few
    # thousand rows per group, whatever the data size.
    joined = keyed.join(F.broadcast(offsets), on=[*group_cols, "_bucket"], how="inner")
    w_local = Window.partitionBy(*group_cols, "_bucket").orderBy(
        F.col(key_col), *[F.col(c) for c in tie_cols])
    return joined.withColumn(
        rank_col, F.col("_offset") + F.row_number().over(w_local) - 1
    ).drop("_bucket", "_offset")


def unique_keys(df: DataFrame, seed: int = 20250101, columns: Sequence[str] | None = None
                ) -> DataFrame:
    """Add ``_key`` and ``_key2``: two seeded 64-bit hashes identifying each row.

    Identical rows are told apart by their copy number, so the pair is
    unique per stored row and does not depend on partitioning.
    """
    columns = list(df.columns if columns is None else columns)
    numbered = number_copies(df, columns)
    ident = columns + ["copy_no"]
    return numbered.withColumn("_key", seeded_key(seed, ident)).withColumn(
        "_key2", seeded_key(seed + 1, ident)).drop("copy_no")


def uniform01(seed: int, columns: Sequence[str]) -> F.Column:
    """A reproducible uniform number in [0, 1) from a seed and columns."""
    return F.pmod(seeded_key(seed, columns), F.lit(1 << 53)).cast("double") / float(1 << 53)
