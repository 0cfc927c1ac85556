"""Outcomes that became known after a client was scored."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskloom import config


def with_next_outcome(rows: DataFrame, time: str = "uploaded_at", ties: Sequence[str] = ("upload_id", "row_num"),
                      client: str = config.ID, label: str = config.LABEL) -> DataFrame:
    """Rows without a label, each with the first label given to the same client later on.

    ``label`` stays null where none followed.  Of labels given at the same time the one with
    the smallest ``ties`` counts.  The search runs over one row for each client and time, so a
    client that fills whole uploads costs no more than the number of its uploads.
    """
    given = F.when(F.col(label).isNotNull(), F.struct(*ties, label))
    times = rows.groupBy(client, time).agg(F.min(given).alias("given"))
    later = Window.partitionBy(client).orderBy(F.desc(time)).rowsBetween(Window.unboundedPreceding, -1)
    following = times.select(client, time, F.last("given", ignorenulls=True).over(later)[label].alias(label))
    return rows.where(F.col(label).isNull()).drop(label).join(following, [client, time])
