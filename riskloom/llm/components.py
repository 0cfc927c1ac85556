"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.session import work_path


def stored(df: DataFrame, name: str) -> DataFrame:
    """The rows of ``df``, written to the shared folder once and read from there."""
    path = work_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def connected_components(links: DataFrame) -> DataFrame:
    """Component of every node that has a link: ``node`` and ``component``, its smallest node.

    ``links`` has columns a and b of one orderable type; direction and repeats don't matter.

    Each round points every node and its larger neighbours to the smallest node next to it
    (a "large star"), then does the same among smaller neighbours (a "small star").  Both
    keep components intact, and the links end as stars around the smallest nodes after a
    number of rounds that grows with the logarithm of the component.  Minima are aggregated
    before they are joined back, so no node's neighbours are ever held together.  Nodes are
    many and small: as a few compressed megabytes they would pass for a table to broadcast,
    and fill the driver's memory once unpacked, so all joins are merge joins.
    """
    flat = F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    links = stored(links.filter("a <> b").select(*flat).distinct(), "links")
    while True:
        both = links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        nearest = both.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
        # Large star: b > a links to the smallest neighbour of a.
        large = (links.join(nearest.hint("merge"), "a").select(F.col("m").alias("a"), "b").distinct())
        # Small star: a and its smaller neighbours link to the smallest of them.
        least = large.groupBy("b").agg(F.min("a").alias("m"))
        joined = large.join(least.hint("merge"), "b")
        small = (joined.filter("a <> m").select(F.col("m").alias("a"), F.col("a").alias("b"))
                 .unionByName(least.select(F.col("m").alias("a"), "b")).filter("a <> b").distinct())
        new = stored(small, "links")
        # The links are stars once no node is both a centre and a member, and none has two centres.
        members = new.groupBy(F.col("b").alias("node")).count()
        centres = new.select(F.col("a").alias("node"))
        if members.filter("count > 1").isEmpty() and members.join(centres.hint("merge"), "node", "left_semi").isEmpty():
            break
        links = new
    return new.select(F.col("b").alias("node"), F.col("a").alias("component")).unionByName(
        new.select(F.col("a").alias("node"), F.col("a").alias("component")).distinct())
