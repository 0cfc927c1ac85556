"""Association statistics and numeric distributions.

Numeric columns are unpivoted into (feature, label, value) rows and reduced
to counts per distinct value with a map-side combined aggregation first;
quantiles, histograms, densities and box statistics are then computed from
those counts, so their cost grows with the number of distinct values, not
rows, and a value repeated by a third of the table is still one row.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskloom import config
from riskloom.functions.stats import chi2_survival

# Bins of the distribution charts per column and the payment cap applied
# before binning payments.
HISTOGRAM_BINS = {"LIMIT_BAL": 20, "AGE": 20, **{b: 30 for b in config.BILLS},
                  **{p: 60 for p in config.PAYMENTS}}
PAYMENT_CAP = 15000
KDE_POINTS = 200


def numeric_long(df: DataFrame, columns: Sequence[str] = config.NUMERIC,
                 label_col: str | None = config.LABEL, cap_payments: bool = False) -> DataFrame:
    """Unpivot numeric columns to (feature, [label,] value double) rows.

    With ``cap_payments`` payment rows above the cap are left out, as the
    payment histograms do.
    """
    keep = [label_col] if label_col else []
    cast = df.select(*keep, *[F.col(c).cast("double").alias(c) for c in columns])
    long = cast.unpivot(keep, list(columns), "feature", "value")
    if cap_payments:
        long = long.where(~F.col("feature").startswith("PAY_AMT") | (F.col("value") <= PAYMENT_CAP))
    return long


def value_counts(long: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Rows per distinct value within each group (``cnt``)."""
    return long.groupBy(*group_cols, "value").agg(F.count(F.lit(1)).alias("cnt"))


def value_range(value: F.Column) -> F.Column:
    """Number of the narrow range (about 0.4% wide) that holds a value; it rises with the value."""
    size = F.floor(F.log1p(F.abs(value)) * 256)
    return F.when(value < 0, -1 - size).otherwise(size)


def running_counts(counts: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Add ``running``, the group's ``cnt`` up to each value, and ``total``, that of all values.

    Only a narrow range of values is ever sorted by one task.  The rows before
    each range come from a table with one row per group and range.
    """
    group_cols = list(group_cols)
    placed = counts.withColumn("_range", value_range(F.col("value")))
    up_to = Window.partitionBy(*group_cols).orderBy("_range")
    ranges = placed.groupBy(*group_cols, "_range").agg(F.sum("cnt").alias("_n")).select(
        *group_cols, "_range", (F.sum("_n").over(up_to) - F.col("_n")).alias("_before"),
        F.sum("_n").over(Window.partitionBy(*group_cols)).alias("total"))
    within = Window.partitionBy(*group_cols, "_range").orderBy("value")
    return placed.join(ranges, [*group_cols, "_range"]).withColumn(
        "running", F.col("_before") + F.sum("cnt").over(within)).drop("_range", "_before")


def exact_quantiles(counts: DataFrame, group_cols: Sequence[str],
                    probs: dict[str, float]) -> DataFrame:
    """Quantiles with linear interpolation at position (m - 1) p.

    ``counts`` has one row per group and distinct value with its count.  The
    value at a position is the smallest one whose running count exceeds it.
    """
    group_cols = list(group_cols)
    run = running_counts(counts, group_cols).withColumnsRenamed({"running": "_cum", "total": "_m"})
    aggs = []
    for name, p in probs.items():
        pos = (F.col("_m") - 1) * F.lit(float(p))
        lo_idx = F.floor(pos)
        hi_idx = F.least(lo_idx + 1, F.col("_m") - 1)
        aggs += [
            F.min(F.when(F.col("_cum") > lo_idx, F.col("value"))).alias(f"_{name}_lo"),
            F.min(F.when(F.col("_cum") > hi_idx, F.col("value"))).alias(f"_{name}_hi"),
            F.first(pos - lo_idx).alias(f"_{name}_frac"),
        ]
    table = run.groupBy(*group_cols).agg(*aggs)
    return table.select(*group_cols, *[
        (F.col(f"_{n}_lo") + F.col(f"_{n}_frac") * (F.col(f"_{n}_hi") - F.col(f"_{n}_lo"))).alias(n)
        for n in probs
    ])


# --- association with the label ------------------------------------------------

def chi_square(table: DataFrame) -> DataFrame:
    """Chi-square test of independence per feature from (feature, level, label_0, label_1).

    Expected counts come from the margins; with one degree of freedom each
    |O - E| is first reduced by min(0.5, |O - E|) (Yates).  With no degree
    of freedom the statistic is 0 and the p-value 1.
    """
    per = Window.partitionBy("feature")
    t = table.select(
        "feature", "label_0", "label_1",
        F.sum(F.col("label_0") + F.col("label_1")).over(per).alias("n"),
        F.sum("label_0").over(per).alias("c0"),
        F.sum("label_1").over(per).alias("c1"),
        F.count(F.lit(1)).over(per).alias("levels"),
    )
    labels_present = (F.when(F.col("c0") > 0, 1).otherwise(0)
                      + F.when(F.col("c1") > 0, 1).otherwise(0))
    t = t.withColumn("dof", ((F.col("levels") - 1) * (labels_present - 1)).cast("int"))
    r = (F.col("label_0") + F.col("label_1")).cast("double")
    cells = []
    for obs, col_total in (("label_0", "c0"), ("label_1", "c1")):
        e = r * F.col(col_total) / F.col("n")
        diff = F.abs(F.col(obs) - e)
        diff = F.when(F.col("dof") == 1, diff - F.least(F.lit(0.5), diff)).otherwise(diff)
        cells.append((F.when(e > 0, diff * diff / e).otherwise(F.lit(0.0)), e))
    t = t.select("feature", "n", "dof", "levels", labels_present.alias("labels_present"),
                 (cells[0][0] + cells[1][0]).alias("part"),
                 F.least(cells[0][1], cells[1][1]).alias("min_e"))
    agg = t.groupBy("feature").agg(
        F.first("n").cast("bigint").alias("n"), F.first("dof").alias("dof"),
        F.first("levels").alias("levels"), F.first("labels_present").alias("labels_present"),
        F.sum("part").alias("chi2"), F.min("min_e").cast("double").alias("min_expected"),
    )
    agg = agg.withColumn("chi2", F.when(F.col("dof") == 0, F.lit(0.0)).otherwise(F.col("chi2")))
    return agg.select(
        "feature", "n", "dof", F.col("chi2").cast("double").alias("chi2"),
        chi2_survival(F.col("chi2"), F.col("dof")).alias("p_value"), "min_expected",
        "levels", "labels_present",
    )


def cramers_v(chi: DataFrame) -> DataFrame:
    """Cramer's V from the chi-square rows; NULL when it is undefined."""
    k = F.least(F.col("levels") - 1, F.col("labels_present") - 1)
    return chi.select("feature", "chi2", F.when(
        k > 0, F.sqrt(F.col("chi2") / F.col("n") / k)).cast("double").alias("cramers_v"))


# --- distributions -----------------------------------------------------------

def _bounds(long: DataFrame) -> DataFrame:
    """Per-feature range over all rows in scope (widened by 0.5 if constant)."""
    b = long.groupBy("feature").agg(F.min("value").alias("lo"), F.max("value").alias("hi"))
    same = F.col("lo") == F.col("hi")
    return b.select("feature",
                    F.when(same, F.col("lo") - 0.5).otherwise(F.col("lo")).alias("lo"),
                    F.when(same, F.col("hi") + 0.5).otherwise(F.col("hi")).alias("hi"))


def _bin_expr(value: F.Column, lo: F.Column, w: F.Column, bins: F.Column) -> F.Column:
    """Bin b with lo + b w <= value < lo + (b + 1) w; the maximum lands in the last bin."""
    b = F.floor((value - lo) / w)
    b = F.when(value < lo + b * w, b - 1).when(value >= lo + (b + 1) * w, b + 1).otherwise(b)
    return F.greatest(F.lit(0), F.least(b, bins - 1)).cast("int")


def histogram(df: DataFrame, bins: dict[str, int] | None = None,
              label_col: str = config.LABEL) -> DataFrame:
    """Equal-width histograms per feature and label, empty bins included.

    Bin edges are shared by both labels.  The per-feature bounds table has
    one row per feature and is broadcast.
    """
    bins = HISTOGRAM_BINS if bins is None else bins
    spark = df.sparkSession
    long = numeric_long(df, list(bins), label_col, cap_payments=True)
    counts = value_counts(long, ["feature", label_col])
    bins_df = spark.createDataFrame(list(bins.items()), "feature string, bins int")
    bounds = _bounds(counts).join(bins_df, "feature")
    bounds = bounds.withColumn("w", (F.col("hi") - F.col("lo")) / F.col("bins"))
    binned = counts.join(F.broadcast(bounds), "feature").select(
        "feature", label_col, "cnt",
        _bin_expr(F.col("value"), F.col("lo"), F.col("w"), F.col("bins")).alias("bin"))
    per_bin = binned.groupBy("feature", "bin", label_col).agg(F.sum("cnt").alias("count"))
    grid = bounds.select(
        "feature", "lo", "w", F.explode(F.sequence(F.lit(0), F.col("bins") - 1)).alias("bin")
    ).select("*", F.explode(F.array(F.lit(0), F.lit(1))).alias(label_col))
    out = grid.join(per_bin, ["feature", "bin", label_col], "left")
    return out.select(
        "feature", F.col("bin").cast("int").alias("bin"),
        (F.col("lo") + F.col("bin") * F.col("w")).alias("bin_start"),
        (F.col("lo") + (F.col("bin") + 1) * F.col("w")).alias("bin_end"),
        F.col(label_col).cast("int").alias("label"),
        F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count"),
    )


def kde(df: DataFrame, columns: Sequence[str] | None = None, points: int = KDE_POINTS,
        label_col: str = config.LABEL) -> DataFrame:
    """Gaussian kernel density per feature and label on a shared grid.

    Bandwidth is Scott's rule s m^(-1/5) with the sample deviation.  Each
    distinct value contributes its count times the kernel at every grid
    point; contributions are summed with map-side combining, so the shuffle
    carries at most ``points`` rows per feature, label and partition.
    """
    columns = list(HISTOGRAM_BINS) if columns is None else list(columns)
    long = numeric_long(df, columns, label_col, cap_payments=True)
    counts = value_counts(long, ["feature", label_col])
    grid = counts.groupBy("feature").agg(F.min("value").alias("lo"), F.max("value").alias("hi"))
    stats = counts.groupBy("feature", label_col).agg(
        F.sum("cnt").alias("m"),
        F.sum(F.col("cnt") * F.col("value")).alias("sx"),
    )
    # Two-pass deviation: the mean first, then squared deviations, for accuracy.
    means = stats.select("feature", label_col, "m", (F.col("sx") / F.col("m")).alias("mean"))
    dev = counts.join(F.broadcast(means), ["feature", label_col]).groupBy("feature", label_col).agg(
        F.first("m").alias("m"),
        F.sum(F.col("cnt") * F.pow(F.col("value") - F.col("mean"), 2)).alias("ss"))
    params = dev.join(F.broadcast(grid), "feature").select(
        "feature", label_col, "m", "lo", "hi",
        (F.sqrt(F.try_divide(F.col("ss"), F.col("m") - 1)) * F.pow(F.col("m"), -0.2)).alias("h"),
    ).where((F.col("m") >= 2) & (F.col("h") > 0))
    step = (F.col("hi") - F.col("lo")) / F.lit(points - 1)
    contrib = counts.join(F.broadcast(params), ["feature", label_col]).select(
        "feature", label_col, "cnt", "value", "h", "m", "lo", step.alias("step"),
        F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("point"))
    x = F.col("lo") + F.col("point") * F.col("step")
    z = (x - F.col("value")) / F.col("h")
    summed = contrib.groupBy("feature", label_col, "point").agg(
        F.sum(F.col("cnt") * F.exp(-0.5 * z * z)).alias("s"),
        F.first(x).alias("x"), F.first("h").alias("h"), F.first("m").alias("m"))
    return summed.select(
        "feature", F.col(label_col).cast("int").alias("label"), F.col("point").cast("int"),
        F.col("x").cast("double"),
        (F.col("s") / (F.col("m") * F.col("h") * F.lit(math.sqrt(2 * math.pi)))).alias("density"),
        F.col("m").cast("bigint").alias("rows"),
    )


def box_stats(df: DataFrame, columns: Sequence[str] = config.NUMERIC,
              label_col: str = config.LABEL) -> DataFrame:
    """Quartiles, whiskers at the furthest values within 1.5 IQR, and outliers."""
    long = numeric_long(df, columns, label_col)
    counts = value_counts(long, ["feature", label_col])
    q = exact_quantiles(counts, ["feature", label_col], {"q1": 0.25, "median": 0.5, "q3": 0.75})
    q = q.withColumn("iqr", F.col("q3") - F.col("q1"))
    lo_fence = F.col("q1") - 1.5 * F.col("iqr")
    hi_fence = F.col("q3") + 1.5 * F.col("iqr")
    j = counts.join(F.broadcast(q), ["feature", label_col])
    agg = j.groupBy("feature", label_col).agg(
        F.first("q1").alias("q1"), F.first("median").alias("median"), F.first("q3").alias("q3"),
        F.min(F.when(F.col("value") >= lo_fence, F.col("value"))).alias("whisker_low"),
        F.max(F.when(F.col("value") <= hi_fence, F.col("value"))).alias("whisker_high"),
    )
    out = counts.join(F.broadcast(agg), ["feature", label_col]).groupBy(
        "feature", label_col, "q1", "median", "q3", "whisker_low", "whisker_high").agg(
        F.sum(F.when((F.col("value") < F.col("whisker_low"))
                     | (F.col("value") > F.col("whisker_high")), F.col("cnt")).otherwise(0)
              ).cast("bigint").alias("outliers"))
    return out.select("feature", F.col(label_col).cast("int").alias("label"),
                      *[F.col(c).cast("double") for c in
                        ("q1", "median", "q3", "whisker_low", "whisker_high")], "outliers")


def correlation_matrix(df: DataFrame, columns: Sequence[str] = config.NUMERIC + (config.LABEL,)
                       ) -> DataFrame:
    """Pearson correlation of every ordered pair of columns.

    Means and centred cross products come from two aggregations (a d x d
    result); NULL when either column is constant, exactly 1 on the diagonal
    otherwise.
    """
    from riskloom.operators.linalg import correlation, moments

    columns = list(columns)
    r = correlation(moments(df, columns))
    rows = [(a, b, None if math.isnan(r[i, j]) else float(r[i, j]))
            for i, a in enumerate(columns) for j, b in enumerate(columns)]
    return df.sparkSession.createDataFrame(rows, "feature_a string, feature_b string, r double")


def describe(df: DataFrame, columns: Sequence[str] = config.NUMERIC) -> DataFrame:
    """Count, mean, sample deviation, extremes and exact quartiles per column."""
    long = numeric_long(df, columns, None)
    counts = value_counts(long, ["feature"])
    q = exact_quantiles(counts, ["feature"], {"q25": 0.25, "q50": 0.5, "q75": 0.75})
    moments = long.groupBy("feature").agg(
        F.count(F.lit(1)).cast("bigint").alias("count"), F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"), F.min("value").alias("min"),
        F.max("value").alias("max"))
    return moments.join(q, "feature").select(
        "feature", "count", "mean",
        F.when(F.col("count") > 1, F.col("std")).cast("double").alias("std"),
        "min", "q25", "q50", "q75", "max")


def describe_approx(df: DataFrame, columns: Sequence[str] = config.NUMERIC,
                    accuracy: int = 10000) -> DataFrame:
    """As ``describe`` but with approximate quartiles (rank error below count / accuracy).

    One pass with mergeable quantile sketches; no sort of the values.
    """
    long = numeric_long(df, columns, None)
    agg = long.groupBy("feature").agg(
        F.count(F.lit(1)).cast("bigint").alias("count"), F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"), F.min("value").alias("min"),
        F.percentile_approx("value", [0.25, 0.5, 0.75], accuracy).alias("q"),
        F.max("value").alias("max"))
    return agg.select(
        "feature", "count", "mean",
        F.when(F.col("count") > 1, F.col("std")).cast("double").alias("std"), "min",
        F.col("q")[0].alias("q25"), F.col("q")[1].alias("q50"), F.col("q")[2].alias("q75"), "max")
