"""SMOTE oversampling (Chawla et al., 2002) as distributed joins.

The class deficit d = majority rows - minority rows is spread over the
minority rows by their rank in a seeded hash order (each row makes
floor(d / n) or one more synthetic rows).  Each synthetic row interpolates
between a minority row x and one of its five nearest minority neighbours y
(never x itself): x + u (y - x).  The neighbour and u come from seeded
hashes of (row key, copy number), so the same seed gives the same rows on
any partitioning.  Interpolated values stay doubles.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskloom import config
from riskloom.operators.neighbors import nearest_neighbors
from riskloom.operators.ranking import rank_by_key, seeded_key, uniform01, unique_keys

NEIGHBOURS = 5


def smote(train: DataFrame, features: Sequence[str] = config.FEATURES, seed: int = 42,
          label_col: str = config.LABEL, id_col: str = config.ID, minority: int = 1,
          k: int = NEIGHBOURS) -> DataFrame:
    """Training rows as doubles with ``synthetic`` false, plus synthetic minority rows."""
    features = list(features)
    base = train.select(F.col(id_col).cast("string").alias(id_col),
                        F.col(label_col).cast("int").alias(label_col),
                        *[F.col(f).cast("double").alias(f) for f in features])
    original = base.withColumn("synthetic", F.lit(False))
    counts = {r[0]: r[1] for r in base.groupBy(label_col).count().collect()}
    n_min = counts.get(minority, 0)
    n_maj = sum(v for c, v in counts.items() if c != minority)
    deficit = n_maj - n_min
    if deficit <= 0 or n_min < 2:
        return original
    minor = unique_keys(base.where(F.col(label_col) == minority), seed).persist()
    # With one neighbour more, k are left without the row itself, however many copies it has.
    nb = nearest_neighbors(minor, minor, features, k + 1, id_col, label_col).where("q1 <> train_key")
    nb = nb.withColumn("rank", F.row_number().over(Window.partitionBy("q1", "q2").orderBy("rank"))).where(F.col("rank") <= k)
    available = nb.groupBy("q1", "q2").agg(F.count(F.lit(1)).alias("_avail"))
    ranked = rank_by_key(minor, [], "_key", n_min, "_rank", tie_cols=["_key2"])
    per, extra = divmod(deficit, n_min)
    copies = F.lit(per) + F.when(F.col("_rank") < extra, 1).otherwise(0)
    requests = ranked.where(copies > 0).select(
        F.col("_key").alias("q1"), F.col("_key2").alias("q2"),
        F.explode(F.sequence(F.lit(0), (copies - 1).cast("int"))).alias("_copy"))
    requests = requests.join(available, ["q1", "q2"])
    requests = requests.withColumn(
        "rank", (F.pmod(seeded_key(seed, ["q1", "q2", "_copy"]), F.col("_avail")) + 1).cast("int")
    ).withColumn("_u", uniform01(seed + 1, ["q1", "q2", "_copy"]))
    pick = requests.join(nb.select("q1", "q2", "rank", "train_key"), ["q1", "q2", "rank"])
    x = minor.select(F.col("_key").alias("q1"), F.col("_key2").alias("q2"),
                     *[F.col(f).alias(f"_x_{f}") for f in features])
    y = minor.select(F.col("_key").alias("train_key"), *[F.col(f).alias(f"_y_{f}") for f in features])
    joined = pick.join(x, ["q1", "q2"]).join(y, "train_key")
    new_id = F.concat(F.lit("S"), F.lower(F.hex(F.col("q1"))), F.lit("-"), F.col("_copy").cast("string"))
    synthetic = joined.select(
        new_id.alias(id_col), F.lit(minority).cast("int").alias(label_col),
        *[(F.col(f"_x_{f}") + F.col("_u") * (F.col(f"_y_{f}") - F.col(f"_x_{f}"))).alias(f)
          for f in features],
        F.lit(True).alias("synthetic"))
    return original.unionByName(synthetic)
