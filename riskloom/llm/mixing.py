"""Mixing sources to target weights by weighted sampling without replacement.

Each source gets a budget of words.  Whole epochs over the source come first; what is left
of the budget is filled with documents in the order of exponential keys, scaled by the
documents' quality weights, so that better documents come earlier in the order.

A source is never sorted as a whole: its keys fall into equal ranges whose word counts are
summed first, and only the range in which the budget ends is put in order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskloom.session import table_path, work_path

WORDS = r"[^\x20\x09-\x0D]+"
SOURCE_WEIGHTS = (5.0, 2.0, 1.0)
SHARE, MAX_EPOCHS = 1.5, 2.0
UNRATED, RATED = 2.0, {0: 1.0, 1: 4.0}
ROWS_A_RANGE = 2_000
BROADCAST_SOURCES = 100_000


def word_count(text: Column) -> Column:
    """Number of words in a text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORDS)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, share: float = SHARE, max_epochs: float = MAX_EPOCHS,
                   weights: tuple[float, ...] = SOURCE_WEIGHTS) -> DataFrame:
    """Words that the mix should take from each source.

    ``sizes`` has one row per ``source`` with its ``source_size``.  Sources in code-point
    order, null last, weigh ``weights``, repeated as needed, and share ``share`` times all
    words.  No target exceeds ``max_epochs`` times its source; what a full source can't
    take goes to the others by weight.

    Filling up all sources by weight at the same pace, a source is full at the level
    max_epochs * source_size / weight.  Sources full at a lower level than the final one
    are capped, so one pass in the order of these levels finds it.  The windows see one
    row per source.
    """
    by_name = Window.orderBy(F.col("source").isNull(), "source")
    by_level = Window.orderBy("full", F.col("source").isNull(), "source")
    before = by_level.rowsBetween(Window.unboundedPreceding, -1)
    rest = by_level.rowsBetween(0, Window.unboundedFollowing)
    all_sources = Window.partitionBy()
    return (
        sizes.withColumn("weight", F.get(F.array(*map(F.lit, weights)), (F.row_number().over(by_name) - 1) % len(weights)))
        .withColumn("cap", F.lit(max_epochs) * F.col("source_size"))
        .withColumn("full", F.col("cap") / F.col("weight"))
        .withColumn("level", (F.lit(share) * F.sum("source_size").over(all_sources)
                              - F.coalesce(F.sum("cap").over(before), F.lit(0.0)))
                    / F.sum("weight").over(rest))
        # With earlier sources full and later ones not, the level is the common pace; after
        # the first source that isn't full, levels only fall.
        .withColumn("pace", F.max(F.when(F.col("level") <= F.col("full"), F.col("level"))).over(all_sources))
        .withColumn("target", F.least("cap", F.coalesce(F.col("weight") * F.col("pace"), F.col("cap"))))
        .select(*sizes.columns, "target")
    )


def mix_sources(docs: DataFrame, quality: DataFrame | None = None, share: float = SHARE,
                max_epochs: float = MAX_EPOCHS, seed: int = 7) -> DataFrame:
    """Decide how often the mix takes each document.

    Returns doc_id, size (words), source_size, target and copies, a row for each row of
    ``docs``.  ``quality`` may give a ``quality_weight`` of 1 or more by doc_id.  The
    document at the end of a budget is taken if that comes nearer to the target.  Equal keys
    are ordered by doc_id and size, so reruns agree.  An empty table gives no rows.
    """
    spark = docs.sparkSession
    uniform = (F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(2**52)) + F.lit(0.5)) / F.lit(float(2**52))
    counted = docs.select("doc_id", "source", word_count(F.col("text")).alias("size"))
    if quality is None:
        counted = counted.withColumn("quality_weight", F.lit(UNRATED))
    else:
        counted = counted.join(quality.select("doc_id", "quality_weight"), "doc_id", "left")
    weight = F.coalesce("quality_weight", F.lit(UNRATED))
    path = work_path(spark, "mixing")
    counted.select("doc_id", "source", "size", (-F.log(uniform) / weight).alias("key")).write.parquet(path)
    sized = spark.read.parquet(path)

    sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("rows"))
    # A table of one row per source is sent to all executors up to this size, so that the rows
    # of a large source stay where they are.
    small = F.broadcast if sizes.count() <= BROADCAST_SOURCES else lambda df: df
    # A null source is a source of its own, also in joins.
    named = lambda df: df.withColumn("name", F.concat(F.lit("="), "source")).fillna({"name": ""})
    plan = (named(source_targets(sizes, share, max_epochs))
            .withColumn("ranges", F.ceil(F.col("rows") / ROWS_A_RANGE))
            .withColumn("epochs", F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size")))
                        .otherwise(F.lit(0)))
            .withColumn("rest", F.col("target") - F.col("epochs") * F.col("source_size"))
            .drop("source", "rows"))
    # Keys of weight 1 or more fall evenly enough into equal ranges of 1 - exp(-key).
    dealt = named(sized).join(small(plan), "name").withColumn(
        "range", F.floor((1 - F.exp(-F.col("key"))) * F.col("ranges")))
    running = Window.partitionBy("name").orderBy("range")
    ends = (dealt.groupBy("name", "range", "rest").agg(F.sum("size").alias("words"))
            .withColumn("used", F.sum("words").over(running) - F.col("words"))
            .filter((F.col("used") < F.col("rest")) & (F.col("used") + F.col("words") >= F.col("rest")))
            .select("name", F.col("range").alias("end"), "used"))
    placed = dealt.join(small(ends), "name", "left")
    sure = placed.filter("end is null or range <> end").withColumn("extra", F.coalesce(F.col("range") < F.col("end"), F.lit(False)))
    in_order = Window.partitionBy("name").orderBy("key", "doc_id", "size").rowsBetween(Window.unboundedPreceding, -1)
    last = (placed.filter("range = end")
            .withColumn("before", F.col("used") + F.coalesce(F.sum("size").over(in_order), F.lit(0)))
            .withColumn("extra", F.col("before") + F.col("size") / 2 <= F.col("rest")))
    return sure.unionByName(last.drop("before")).select(
        "doc_id", "size", "source_size", "target", (F.col("epochs") + F.col("extra").cast("long")).alias("copies"))


def label_weights(labels: DataFrame) -> DataFrame:
    """Sampling weight ``quality_weight`` by doc_id, from quality labels; null if unlabelled."""
    weight = F.when(F.col("quality") == 1, RATED[1]).when(F.col("quality") == 0, RATED[0])
    return labels.groupBy("doc_id").agg(F.max(weight).alias("quality_weight"))


def words_taken(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words the mix of all documents takes from each of them."""
    docs, labels = (spark.read.parquet(table_path(sf_dir, t)) for t in ("documents", "labels"))
    return mix_sources(docs, label_weights(labels)).select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def mixed_documents(docs: DataFrame, quality: DataFrame | None = None) -> DataFrame:
    """The rows of ``docs`` as often as the mix takes them, with the same columns.

    Rows without a doc_id are told apart by their text and source.
    """
    own = F.coalesce("doc_id", F.xxhash64("text", "source").cast(docs.schema["doc_id"].dataType))
    named = docs.withColumn("__id", own)
    copies = (mix_sources(named.select(F.col("__id").alias("doc_id"), "source", "text"), quality)
              .groupBy(F.col("doc_id").alias("__id")).agg(F.max("copies").alias("__copies")))
    taken = named.join(copies.filter("__copies > 0"), "__id")
    repeated = taken.withColumn("__copy", F.explode(F.sequence(F.lit(1), F.col("__copies").cast("int"))))
    return repeated.select(*docs.columns)
