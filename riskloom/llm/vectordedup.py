"""Near-duplicate embeddings by binary codes and cosine similarity.

A rotation learned by iterative quantisation turns vectors into balanced bits.  The bits are
cut into the keys of several hash tables, so that vectors with few different bits share a
bucket in at least one.  Within buckets the original vectors are compared in full.
"""

from __future__ import annotations

from math import acos, ceil, log2, pi

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm.components import connected_components, stored
from riskloom.llm.topk import finite
from riskloom.session import table_path

#: Vectors to learn the rotation from; all vectors are indexed.
SAMPLE_ROWS = 10_000
BUCKET_ROWS, BLOCK_ROWS = 256, 2_000


def learn_rotation(sample: np.ndarray, rounds: int = 30, seed: int = 1) -> np.ndarray:
    """Rotation that brings the vectors of ``sample`` near the corners of a cube.

    Alternates between the nearest corners and the best rotation onto them.
    """
    rotation = np.linalg.qr(np.random.default_rng(seed).normal(size=(sample.shape[1],) * 2))[0]
    for _ in range(rounds):
        left, _, right = np.linalg.svd(sample.T @ np.where(sample @ rotation > 0, 1.0, -1.0))
        rotation = left @ right
    return rotation


def table_count(key_bits: int, least: float) -> int:
    """Hash tables that find 98.9% of the pairs at a cosine of ``least``, whatever the length of the keys.

    A bit of two vectors agrees with a probability of 1 - angle / pi.
    """
    return ceil(4.5 / (1 - acos(least) / pi) ** key_bits)


def compare(part: pd.DataFrame, least: float) -> pd.DataFrame:
    """Links among the rows of a bucket, or between two blocks of one.

    Gives each linked row the copies it links with here and the smallest row it reaches.  A
    pair that shares several buckets counts in the first of them only.
    """
    part = part.sort_values("first")
    ids, weight, block = (part[c].to_numpy(np.int64) for c in ("first", "copies", "own"))
    rows, keys = np.stack(part["vector"]).astype(np.float64), np.stack(part["keys"])
    table, a, b = (int(part[c].iloc[0]) for c in ("table", "low", "high"))
    rows /= np.sqrt((rows ** 2).sum(1))[:, None]
    near = rows @ rows.T >= least
    np.fill_diagonal(near, False)
    if a != b:
        near &= block[:, None] != block
    i, j = np.nonzero(near)
    new = (keys[i] == keys[j]).argmax(1) == table
    links = np.bincount(i[new], weight[j[new]], len(ids)).astype(np.int64)
    root, before = np.arange(len(ids)), None
    while before is None or (root != before).any():
        before = root.copy()
        np.minimum.at(root, i, before[j])
        root = root[root]
    linked = near.any(1)
    return pd.DataFrame({"first": ids[linked], "links": links[linked], "root": ids[root][linked]})


def near_duplicate_vectors(vectors: DataFrame, least: float = 0.95) -> DataFrame:
    """Links and components of vectors with a cosine of ``least`` or more.

    ``vectors`` has vec_id and ``embedding``.  Returns vec_id, n_links, component_id (the
    smallest vec_id reachable over links) and kept, a row for each row.  Vectors that are
    null, zero or not finite, or of another length than most, link with nothing.  Equal
    vectors are compared once, whatever their number.
    """
    spark = vectors.sparkSession
    held = stored(vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("vector")), "vectors")
    real = held.filter(finite(F.col("vector")) & F.exists("vector", lambda x: x != 0) & F.col("vec_id").isNotNull())
    size = real.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").first()
    alone = held.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"),
                        F.lit(True).alias("kept"))
    if size is None:
        return alone
    distinct = stored(real.filter(F.size("vector") == size["size"]).groupBy("vector").agg(
        F.min("vec_id").alias("first"), F.count("*").alias("copies")), "distinct-vectors")
    rows = distinct.count()

    # Longer keys for more vectors keep buckets small; more tables make up for them.
    key_bits = min(32, max(4, round(log2(max(2, rows / BUCKET_ROWS)))))
    tables = table_count(key_bits, least)
    chosen = distinct.filter(F.pmod(F.xxhash64("vector"), F.lit(1 << 20)) < (1 << 20) * SAMPLE_ROWS / rows)
    sample = np.array([r["vector"] for r in chosen.select("vector").collect()]).reshape(-1, size["size"])
    sample /= np.maximum(np.sqrt((sample ** 2).sum(1)), 1e-300)[:, None]
    turns = np.hstack([learn_rotation(sample, seed=k) for k in range(ceil(tables * key_bits / size["size"]))])

    @F.arrow_udf("array<long>")
    def keys_of(column: pa.Array) -> pa.Array:
        matrix = column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)
        bits = (matrix @ turns > 0)[:, :tables * key_bits].reshape(len(column), tables, key_bits)
        keys = bits @ (1 << np.arange(key_bits, dtype=np.int64))
        return pa.ListArray.from_arrays(pa.array(np.arange(len(column) + 1) * tables, pa.int32()), pa.array(keys.ravel()))

    coded = stored(distinct.withColumn("keys", keys_of("vector")), "codes")
    places = coded.select("*", F.posexplode("keys").alias("table", "key"))
    # A bucket that is too large for one task is compared block by block.
    blocks = places.groupBy("table", "key").agg(F.ceil(F.count("*") / BLOCK_ROWS).cast("int").alias("blocks"), F.count("*").alias("n")).filter("n > 1")
    own = F.pmod(F.xxhash64("first"), F.col("blocks")).cast("int")
    dealt = (places.join(blocks, ["table", "key"]).withColumn("own", own)
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .withColumn("low", F.least("own", "other")).withColumn("high", F.greatest("own", "other")))
    found = stored(dealt.select("table", "key", "low", "high", "own", "first", "copies", "vector", "keys")
                   .groupBy("table", "key", "low", "high")
                   .applyInPandas(lambda part: compare(part, least), "first long, links long, root long"), "links")
    groups = connected_components(found.select(F.col("first").alias("a"), F.col("root").alias("b")))
    links = found.groupBy("first").agg(F.sum("links").alias("links"))
    placed = (distinct.join(links, "first", "left").join(groups.withColumnRenamed("node", "first"), "first", "left")
              .select("vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"),
                      F.coalesce("component", "first").alias("component")))
    component = F.coalesce("component", "vec_id")
    return held.join(placed, "vector", "left").select(
        "vec_id", F.coalesce("links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"),
        (F.col("vec_id") == component).alias("kept"))


def embedding_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near-duplicate links and group of every embedding."""
    return near_duplicate_vectors(spark.read.parquet(table_path(sf_dir, "embeddings")))
