"""Drift of a population's features from a base population: the population stability index."""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.operators.statistics import numeric_long, running_counts, value_counts
from riskloom.session import work_path
from riskloom.sources.sinks import write_table

BINS = 10
#: Shares below this count as this.
LEAST_SHARE = 0.0001


def stored_cuts(df: DataFrame, numeric: Sequence[str], bins: int = BINS) -> dict[str, list[float]]:
    """For each feature the smallest values that at least 1/bins, 2/bins, ... of all rows don't exceed."""
    run = running_counts(value_counts(numeric_long(df, numeric, None), ["feature"]), ["feature"])
    cuts = [F.min(F.when(F.col("running") * bins >= F.col("total") * j, F.col("value"))) for j in range(1, bins)]
    return {r[0]: [*r[1:]] for r in run.groupBy("feature").agg(*cuts).collect()}


def _bin_counts(df: DataFrame, group: Column, cuts: dict[str, list[float]], boolean: Sequence[str]) -> DataFrame:
    """Rows of each group, feature and bin; a missing boolean has bin -1, a missing number bin 0.

    Rows are counted a batch at a time, so only the counts of each batch are grouped.
    """
    values = [F.coalesce(F.col(f).cast("double"), F.lit(-math.inf)).alias(f) for f in cuts]
    flags = [F.coalesce(F.col(f).cast("double"), F.lit(-1.0)).alias(f) for f in boolean]
    rows = df.select(group.alias("group"), *values, *flags)

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = batch["group"].dictionary_encode(null_encoding="encode")
            start = groups.indices.to_numpy() * (BINS + 1) + 1
            for f in batch.schema.names[1:]:
                value = batch[f].to_numpy()
                count = np.bincount(start + (np.searchsorted(cuts[f], value) if f in cuts else value.astype(int)))
                used = np.flatnonzero(count)
                yield pa.RecordBatch.from_pydict({
                    "group": groups.dictionary.take(pa.array(used // (BINS + 1))), "feature": pa.array([f] * len(used), pa.string()),
                    "bin": pa.array(used % (BINS + 1) - 1, pa.int32()), "count": pa.array(count[used], pa.int64())})

    found = rows.mapInArrow(counted, f"group {rows.dtypes[0][1]}, feature string, bin int, count long")
    return found.groupBy("group", "feature", "bin").agg(F.sum("count").alias("count"))


def stability_index(base: DataFrame, rows: DataFrame, group: str, numeric: Sequence[str],
                    boolean: Sequence[str]) -> DataFrame:
    """How far each group of ``rows`` has moved from ``base``, per feature.

    Numeric features have ten bins between values stored in ``base``, booleans two.  With the
    shares p and q of a bin in base and group, the index sums (q - p) ln(q / p).  Returns
    ``group``, feature, lines (the group's rows) and psi; no row if either table is empty.
    """
    cuts = stored_cuts(base, numeric)
    if not cuts:
        return rows.sparkSession.createDataFrame([], f"{group} string, feature string, lines long, psi double")
    known: dict[str, dict[int, int]] = {}
    for r in _bin_counts(base, F.lit(""), cuts, boolean).collect():
        known.setdefault(r["feature"], {})[r["bin"]] = r["count"]
    shares = [(f, [max(LEAST_SHARE, own.get(b, 0) / sum(own.values())) for b in range(2 if f in set(boolean) else BINS)])
              for f, own in known.items()]
    # One row for each feature.
    expected = F.broadcast(rows.sparkSession.createDataFrame(shares, "feature string, expected array<double>"))
    # Stored, as a plan that joins them would take minutes to optimise over the many expressions that encode the rows.
    counts = write_table(_bin_counts(rows, F.col(group), cuts, boolean), work_path(rows.sparkSession, "bin-counts"))
    found = counts.groupBy(F.col("group").alias(group), "feature").agg(
        F.sum("count").alias("lines"), F.map_from_entries(F.collect_list(F.struct("bin", "count"))).alias("bins"))
    share = lambda b: F.greatest(F.lit(LEAST_SHARE), F.coalesce(F.try_element_at("bins", b), F.lit(0)) / F.col("lines"))
    terms = F.transform("expected", lambda p, b: (share(b) - p) * F.ln(share(b) / p))
    return found.join(expected, "feature").select(
        group, "feature", "lines", F.aggregate(terms, F.lit(0.0), lambda total, x: total + x).alias("psi"))
