"""Information between numeric features and a label, estimated from nearest neighbours (Ross, 2014).

No bins are cut.  For each row the distance to its third-nearest other row of the same label is
found, and the rows of any label within it are counted.  Both work on counts per distinct
value, sorted in narrow value ranges: neighbours beyond a range's border are handed over to it,
and counts up to any value come from running totals.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom import config
from riskloom.operators.statistics import running_counts, value_range

NEIGHBOURS = 3


def digamma(x: Column) -> Column:
    """The digamma function for x of at least 1: its series at x + 10, stepped back."""
    y = x + 10.0
    series = F.ln(y) - 1 / (2 * y) - 1 / (12 * y ** 2) + 1 / (120 * y ** 4) - 1 / (252 * y ** 6)
    for step in range(10):
        series = series - 1 / (x + float(step))
    return series


def _with_borders(counts: DataFrame, key: list[str]) -> DataFrame:
    """Rows by value range, with copies (``lent``) of the nearest rows on both sides of each range."""
    placed = counts.withColumn("range", value_range(F.col("value")))
    own = Window.partitionBy(*key, "range")
    edge = (F.row_number().over(own.orderBy("value")) <= NEIGHBOURS) | (F.row_number().over(own.orderBy(F.desc("value"))) <= NEIGHBOURS)
    edges = placed.withColumn("edge", edge).filter("edge").groupBy(*key, "range").agg(
        F.array_sort(F.collect_list(F.struct("value", "cnt"))).alias("rows"))
    first = lambda rows: F.slice(rows, 1, NEIGHBOURS)
    last = lambda rows: F.slice(rows, F.greatest(F.size(rows) - NEIGHBOURS + 1, F.lit(1)), NEIGHBOURS)
    ranges = Window.partitionBy(*key).orderBy("range")
    before = last(F.flatten(F.collect_list(last(F.col("rows"))).over(ranges.rowsBetween(-NEIGHBOURS, -1))))
    after = first(F.flatten(F.collect_list(first(F.col("rows"))).over(ranges.rowsBetween(1, NEIGHBOURS))))
    lent = edges.select(*key, "range", F.concat(before, after).alias("rows")).select(*key, "range", F.inline("rows"))
    return placed.withColumn("lent", F.lit(False)).unionByName(lent.withColumn("lent", F.lit(True)))


def neighbour_information(df: DataFrame, features: Sequence[str], label: str = config.LABEL) -> DataFrame:
    """Information in nats of each integer feature with the label: feature and mi, at least 0.

    Rows whose label occurs once are left out.  Rows at the third neighbour's distance are not
    counted as near, unless it is 0.  A feature without any row left has no row in the result.
    """
    key = ["feature", label]
    long = df.select(label, *(F.col(f).cast("bigint") for f in features)).unpivot([label], [*features], "feature", "value")
    counts = long.groupBy(*key, "value").agg(F.count("*").alias("cnt"))
    classes = counts.groupBy(*key).agg(F.sum("cnt").alias("rows")).filter("rows > 1")
    # One row for each feature and label.
    counts = counts.join(F.broadcast(classes), key)

    around = Window.partitionBy(*key, "range").orderBy("value")
    place = F.struct("value", "cnt")
    others = F.array(*(move(place, step).over(around) for move in (F.lag, F.lead) for step in range(1, NEIGHBOURS + 1)))
    away = F.array_sort(F.transform(F.filter("others", lambda o: o.isNotNull()), lambda o: F.struct(
        F.abs(o["value"] - F.col("value")).alias("distance"), o["cnt"].alias("cnt"))))
    start = F.struct((F.col("cnt") - 1).alias("held"), F.lit(0).cast("bigint").alias("distance"))
    reach = F.aggregate("away", start, lambda s, o: F.when(s["held"] >= NEIGHBOURS, s).otherwise(
        F.struct((s["held"] + o["cnt"]).alias("held"), o["distance"].alias("distance"))))
    nearer = F.aggregate(F.filter("away", lambda o: o["distance"] < F.col("d")), F.col("cnt"), lambda total, o: total + o["cnt"])
    found = (_with_borders(counts.drop("rows"), key).withColumn("others", others).filter("not lent").withColumn("away", away)
             .withColumn("d", reach["distance"]).withColumn("same", nearer))

    # Near rows lie above ``value - d`` and below ``value + d``; at distance 0 only the value itself.
    ends = F.array(F.struct(F.when(F.col("d") > 0, F.col("value") - F.col("d")).otherwise(F.col("value") - 1).alias("value"), F.lit(-1).alias("sign")),
                   F.struct(F.when(F.col("d") > 0, F.col("value") + F.col("d") - 1).otherwise(F.col("value")).alias("value"), F.lit(1).alias("sign")))
    asked = found.select(*key, F.col("value").alias("own"), F.col("cnt").alias("weight"), "same", F.inline(ends)).withColumn("cnt", F.lit(0).cast("bigint"))
    run = running_counts(counts.select("feature", "value", "cnt").unionByName(asked, allowMissingColumns=True), ["feature"])
    near = run.filter("sign is not null").groupBy(*key, "own", "weight", "same").agg(F.sum(F.col("sign") * F.col("running")).alias("near"))
    terms = near.join(F.broadcast(classes), key).withColumn(
        "term", digamma(F.col("same")) - digamma(F.col("rows")) - digamma(F.col("near")))
    total = terms.groupBy("feature").agg(F.sum("weight").alias("n"), F.sum(F.col("weight") * F.col("term")).alias("sum"))
    return total.select("feature", F.greatest(F.lit(0.0), digamma(F.col("n")) + F.col("sum") / F.col("n")).alias("mi"))
