"""Exact search for the vectors with the largest inner products, over whole tables.

Vectors are dealt into shards.  A task builds a ball tree over one shard and takes a block of
queries through it, best bound first: no vector of a ball with centre c and radius r scores
more than q.c + r|q|.  Each query first searches one shard; the k-th best score found there
goes with it to all others, where balls that can't reach it are skipped.
"""

from __future__ import annotations

from heapq import heappop, heappush

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskloom.llm.components import stored
from riskloom.session import table_path

SHARD_ROWS, BLOCK_QUERIES, LEAF_ROWS = 8_192, 1_024, 512
FOUND = "query_id long, vec_id long, score long"


class BallTree:
    """Balls over the rows of a matrix, each split in two until it is small."""

    def __init__(self, rows: np.ndarray):
        self.leaves: dict[int, np.ndarray] = {}
        self.children: dict[int, tuple[int, int]] = {}
        centres, radii, todo = [], [], [(np.arange(len(rows)), None)]
        while todo:
            own, parent = todo.pop()
            node = len(centres)
            if parent is not None:
                self.children[parent] = (*self.children.get(parent, ()), node)
            points = rows[own]
            centres.append(points.mean(0))
            away = ((points - centres[-1]) ** 2).sum(1)
            radii.append(np.sqrt(away.max()))
            far = points[away.argmax()]
            other = points[((points - far) ** 2).sum(1).argmax()]
            near = ((points - far) ** 2).sum(1) < ((points - other) ** 2).sum(1)
            if len(own) <= LEAF_ROWS or not near.any():
                self.leaves[node] = own
            else:
                todo += [(own[near], node), (own[~near], node)]
        self.centres, self.radii = np.array(centres), np.array(radii)


def search(vectors: pd.DataFrame, queries: pd.DataFrame, k: int) -> pd.DataFrame:
    """The k best rows of ``vectors`` for each query that reach its ``least`` score."""
    ids = vectors["vec_id"].to_numpy(np.int64)
    rows = np.stack(vectors["vector"])
    asked = np.stack(queries["vector"])
    tree = BallTree(rows.astype(np.float64))
    # Products that float64 holds exactly are much faster to compute in it.
    largest = np.sqrt((rows.astype(np.float64) ** 2).sum(1).max() * (asked.astype(np.float64) ** 2).sum(1).max())
    kind = np.float64 if largest < 2**52 else np.int64
    rows, asked = rows.astype(kind), asked.astype(kind)
    length = np.sqrt((asked.astype(np.float64) ** 2).sum(1))[:, None]
    bounds = asked @ tree.centres.T + tree.radii * length
    bounds += 1e-9 * (np.abs(bounds) + tree.radii * length) + 1e-6
    out = []
    for query, q, bound, least in zip(queries["vec_id"], asked, bounds, queries["least"]):
        best_ids, best, heap = np.zeros(0, np.int64), np.zeros(0, kind), [(-bound[0], 0)]
        while heap and -heap[0][0] >= least:
            node = heappop(heap)[1]
            if node not in tree.leaves:
                for child in tree.children[node]:
                    heappush(heap, (-bound[child], child))
                continue
            own = tree.leaves[node]
            scores = rows[own] @ q
            good = (scores >= least) & (ids[own] != query)
            best_ids, best = np.r_[best_ids, ids[own][good]], np.r_[best, scores[good]]
            order = np.lexsort([best_ids, -best])[:k]
            best_ids, best = best_ids[order], best[order]
            if len(best) == k:
                least = max(least, best[-1])
        out.append(pd.DataFrame({"query_id": query, "vec_id": best_ids, "score": best.astype(np.int64)}))
    return pd.concat(out)


def top_inner_products(vectors: DataFrame, is_query: Column, k: int = 20) -> DataFrame:
    """The k largest inner products of each query with all other rows.

    ``vectors`` has vec_id and an array<bigint> ``vector``; a row that is null in either
    takes no part, repeated rows count once, and vectors of different lengths don't meet.
    Returns query_id, rank from 1, vec_id and score, ties by smaller vec_id; fewer rows if
    there are fewer candidates, none for an empty table.
    """
    held = stored(vectors.select("vec_id", "vector").dropna().distinct().withColumn("size", F.size("vector")), "vectors")
    asked = held.filter(is_query)
    shards = max(1, -(-held.count() // SHARD_ROWS))
    blocks = max(1, -(-asked.count() // BLOCK_QUERIES))
    place = lambda n, seed: F.pmod(F.xxhash64(F.lit(seed), "vec_id"), F.lit(n)).cast("int")
    data = held.withColumn("shard", place(shards, 1)).withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    asked = asked.withColumn("home", place(shards, 2)).withColumn("block", place(blocks, 3))

    def run(queries: DataFrame) -> DataFrame:
        keys = "size", "shard", "block"
        one = lambda a, b: search(a, b, k) if len(a) and len(b) else pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")
        queries = queries.select(*(F.col(c).alias(c) for c in ("vec_id", "vector", "least", *keys)))
        return data.groupBy(*keys).cogroup(queries.groupBy(*keys)).applyInPandas(one, FOUND)

    first = stored(run(asked.withColumn("shard", F.col("home")).withColumn("least", F.lit(float("-inf")))), "first-shard")
    reached = first.groupBy("query_id").agg(F.min("score").alias("kth"), F.count("*").alias("found"))
    least = F.when(F.col("found") >= k, F.col("kth").cast("double")).otherwise(F.lit(float("-inf")))
    others = (asked.join(reached, asked["vec_id"] == reached["query_id"], "left").withColumn("least", least)
              .withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1)))).filter("shard <> home")
              .select("vec_id", "vector", "size", "shard", "block", "least"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (first.unionByName(run(others)).distinct().withColumn("rank", F.row_number().over(order))
            .filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score"))


def finite(vector: Column) -> Column:
    """Whether an array is there and all its components are numbers."""
    odd = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    return vector.isNotNull() & ~F.exists(vector, odd)


def similar_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 20 embeddings most like every twentieth one, in steps of 1/64 per component."""
    table = spark.read.parquet(table_path(sf_dir, "embeddings")).filter(finite(F.col("embedding")))
    steps = F.transform("embedding", lambda x: F.floor(F.lit(64.0) * x.cast("double")))
    return top_inner_products(table.select("vec_id", steps.alias("vector")), F.col("vec_id") % 20 == 0)
