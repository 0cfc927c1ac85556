"""Evaluation of scored rows: confusion counts, threshold metrics, curves.

Input is any DataFrame with a 0/1 label, a 0/1 prediction and a probability
of class 1.  The positive class is 1 and a zero denominator gives 0.

Curves need running totals over the distinct scores in descending order.  A
window without partitioning would run in one task, so the distinct-score
table is cut into score ranges (quantiles of the scores, each hot score in a
range of its own), totals per range are turned into offsets over a table
of at most a few thousand rows, and running sums are computed per range.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskloom.operators.statistics import running_counts

RANGE_COUNT = 1024
APPROX_BUCKETS = 4096
SCORE_HISTOGRAM_BINS = 20


@dataclass(frozen=True)
class ScoreCols:
    """Names of the label, prediction and probability columns."""

    label: str = "label"
    prediction: str = "prediction"
    probability: str = "probability"


DEFAULT = ScoreCols()


def _div(a, b) -> F.Column:
    """a / b as double, 0 when b is 0."""
    return F.coalesce(F.try_divide(a, b), F.lit(0.0)).cast("double")


def _one_key(df: DataFrame) -> DataFrame:
    return df.withColumn("_one", F.lit(1))


def combine_rows(*frames: DataFrame) -> DataFrame:
    """Side-by-side columns of several one-row DataFrames (equi-join on a constant)."""
    out = _one_key(frames[0])
    for f in frames[1:]:
        out = out.join(F.broadcast(_one_key(f)), "_one")
    return out.drop("_one")


def confusion_counts(scored: DataFrame, cols: ScoreCols = DEFAULT) -> DataFrame:
    """One row: tn, fp, fn, tp and the row count (one aggregation)."""
    y, p = F.col(cols.label), F.col(cols.prediction)
    return scored.agg(
        F.count_if((y == 0) & (p == 0)).alias("tn"), F.count_if((y == 0) & (p == 1)).alias("fp"),
        F.count_if((y == 1) & (p == 0)).alias("fn"), F.count_if((y == 1) & (p == 1)).alias("tp"),
        F.count(F.lit(1)).alias("rows"),
    )


def _threshold_metrics(c: DataFrame) -> DataFrame:
    tp, fp, fn, tn, n = (F.col(x) for x in ("tp", "fp", "fn", "tn", "rows"))
    precision = _div(tp, tp + fp)
    recall = _div(tp, tp + fn)
    return c.select(
        "*", _div(tp + tn, n).alias("accuracy"), precision.alias("precision"),
        recall.alias("recall"), _div(2 * precision * recall, precision + recall).alias("f1"))


def confusion_matrix(scored: DataFrame, cols: ScoreCols = DEFAULT) -> DataFrame:
    """Actual by predicted counts, each also as a percentage of all rows."""
    c = confusion_counts(scored, cols)
    cells = [(0, 0, "tn"), (0, 1, "fp"), (1, 0, "fn"), (1, 1, "tp")]
    return c.select(F.inline(F.array(*[
        F.struct(F.lit(a).alias("actual"), F.lit(p).alias("predicted"),
                 F.col(k).cast("bigint").alias("rows"),
                 (100.0 * _div(F.col(k), F.col("rows"))).alias("pct"))
        for a, p, k in cells])))


def binary_metrics(scored: DataFrame, cols: ScoreCols = DEFAULT) -> DataFrame:
    """Rows, accuracy, precision, recall, F1 and ROC AUC in one row."""
    m = _threshold_metrics(confusion_counts(scored, cols))
    both = combine_rows(m, roc_auc(scored, cols).select("roc_auc"))
    return both.select(F.col("rows").cast("bigint").alias("rows"), "accuracy", "precision",
                       "recall", "f1", "roc_auc")


def classification_report(scored: DataFrame, cols: ScoreCols = DEFAULT) -> DataFrame:
    """Per-class precision, recall, F1 and support; accuracy; macro and weighted means."""
    c = confusion_counts(scored, cols)
    tp, fp, fn, tn, n = (F.col(x) for x in ("tp", "fp", "fn", "tn", "rows"))
    p1, r1 = _div(tp, tp + fp), _div(tp, tp + fn)
    p0, r0 = _div(tn, tn + fn), _div(tn, tn + fp)
    f1_1, f1_0 = _div(2 * p1 * r1, p1 + r1), _div(2 * p0 * r0, p0 + r0)
    s1, s0 = tp + fn, tn + fp
    acc = _div(tp + tn, n)

    def row(name, p, r, f, s):
        return F.struct(F.lit(name).alias("class_name"), p.cast("double").alias("precision"),
                        r.cast("double").alias("recall"), f.cast("double").alias("f1"),
                        s.cast("bigint").alias("support"))

    def weighted(a, b):
        return _div(a * s0 + b * s1, n)

    return c.select(F.inline(F.array(
        row("0", p0, r0, f1_0, s0), row("1", p1, r1, f1_1, s1),
        row("accuracy", F.lit(None), F.lit(None), acc, n),
        row("macro avg", (p0 + p1) / 2, (r0 + r1) / 2, (f1_0 + f1_1) / 2, n),
        row("weighted avg", weighted(p0, p1), weighted(r0, r1), weighted(f1_0, f1_1), n),
    )))


def default_rates(scored: DataFrame, cols: ScoreCols = DEFAULT) -> DataFrame:
    """Rows, actual positive rate and predicted positive rate."""
    return scored.agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.coalesce(F.avg(F.col(cols.label).cast("double")), F.lit(0.0)).alias("actual_rate"),
        F.coalesce(F.avg(F.col(cols.prediction).cast("double")), F.lit(0.0)).alias("predicted_rate"),
    )


def prediction_counts(scored: DataFrame, cols: ScoreCols = DEFAULT) -> DataFrame:
    """Rows predicted 'No Default' and 'Default', zeros included."""
    c = scored.agg(F.count_if(F.col(cols.prediction) == 0).alias("n0"),
                   F.count_if(F.col(cols.prediction) == 1).alias("n1"))
    return c.select(F.inline(F.array(
        F.struct(F.lit("No Default").alias("outcome"), F.col("n0").cast("bigint").alias("rows")),
        F.struct(F.lit("Default").alias("outcome"), F.col("n1").cast("bigint").alias("rows")))))


def probability_histogram(scored: DataFrame, bins: int = SCORE_HISTOGRAM_BINS,
                          cols: ScoreCols = DEFAULT) -> DataFrame:
    """Equal-width bins of the probability with counts and density, empty bins included."""
    p = F.col(cols.probability).cast("double")
    counts = scored.groupBy(p.alias("value")).agg(F.count(F.lit(1)).alias("cnt"))
    b = counts.agg(F.min("value").alias("lo"), F.max("value").alias("hi"),
                   F.sum("cnt").alias("n"))
    same = F.col("lo") == F.col("hi")
    b = b.select(F.when(same, F.col("lo") - 0.5).otherwise(F.col("lo")).alias("lo"),
                 F.when(same, F.col("hi") + 0.5).otherwise(F.col("hi")).alias("hi"), "n")
    b = b.withColumn("w", (F.col("hi") - F.col("lo")) / bins)
    from riskloom.operators.statistics import _bin_expr

    binned = combine_rows(counts, b).select(
        "cnt", _bin_expr(F.col("value"), F.col("lo"), F.col("w"), F.lit(bins)).alias("bin"))
    per_bin = binned.groupBy("bin").agg(F.sum("cnt").alias("rows"))
    grid = b.select("lo", "w", "n", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin"))
    out = grid.join(per_bin, "bin", "left")
    rows = F.coalesce(F.col("rows"), F.lit(0))
    return out.select(
        F.col("bin").cast("int"), (F.col("lo") + F.col("bin") * F.col("w")).alias("bin_start"),
        (F.col("lo") + (F.col("bin") + 1) * F.col("w")).alias("bin_end"),
        rows.cast("bigint").alias("rows"), _div(rows, F.col("n") * F.col("w")).alias("density"))


# --- curves --------------------------------------------------------------------

def score_counts(scored: DataFrame, cols: ScoreCols = DEFAULT) -> DataFrame:
    """Positives and negatives per distinct score (map-side combined)."""
    y = F.col(cols.label)
    return scored.groupBy(F.col(cols.probability).cast("double").alias("score")).agg(
        F.count_if(y == 1).alias("pos"), F.count_if(y == 0).alias("neg"))


def _range_splits(values: list[float]) -> list[float]:
    """Strictly increasing split points that give each boundary value its own range."""
    pts = set()
    for v in values:
        if v is None or math.isnan(v) or math.isinf(v):
            continue
        pts.add(v)
        pts.add(math.nextafter(v, math.inf))
    if not pts:
        pts.add(0.0)
    return [-math.inf] + sorted(pts) + [math.inf]


def score_ranges(counts: DataFrame, ranges: int = RANGE_COUNT) -> DataFrame:
    """Add ``_range``: a score range id increasing with the score.

    Boundaries are approximate quantiles of the distinct scores (one pass,
    a result of ``ranges`` numbers).
    """
    probs = [i / ranges for i in range(1, ranges)]
    q = counts.agg(F.percentile_approx("score", probs, 10 * ranges).alias("q")).first()["q"] or []
    splits = _range_splits(q)
    bucketizer = Bucketizer(splits=splits, inputCol="score", outputCol="_rangef",
                            handleInvalid="keep")
    return bucketizer.transform(counts).withColumn("_range", F.col("_rangef").cast("int")).drop(
        "_rangef")


def ordered_scores(scored: DataFrame, cols: ScoreCols = DEFAULT) -> DataFrame:
    """Distinct scores in descending order with running totals.

    Columns: score, pos, neg, tp and fp (rows with probability >= score),
    idx (0-based position in descending order), next_pos and next_neg (the
    counts of the next lower score, NULL for the last), and the totals
    P, N and m (number of distinct scores) on every row.
    """
    counts = score_ranges(score_counts(scored, cols))
    # Descending order of scores = descending order of ranges.
    per_range = counts.groupBy("_range").agg(
        F.sum("pos").alias("_rp"), F.sum("neg").alias("_rn"), F.count(F.lit(1)).alias("_rc"),
        F.max_by("pos", "score").alias("_first_pos"), F.max_by("neg", "score").alias("_first_neg"))
    w_prev = Window.orderBy(F.col("_range").desc()).rowsBetween(Window.unboundedPreceding, -1)
    w_next = Window.orderBy(F.col("_range").desc())
    w_all = Window.partitionBy()
    # One row per non-empty score range: at most a few thousand rows.
    offsets = per_range.select(
        "_range",
        F.coalesce(F.sum("_rp").over(w_prev), F.lit(0)).alias("_op"),
        F.coalesce(F.sum("_rn").over(w_prev), F.lit(0)).alias("_on"),
        F.coalesce(F.sum("_rc").over(w_prev), F.lit(0)).alias("_oc"),
        F.lead("_first_pos").over(w_next).alias("_np"),
        F.lead("_first_neg").over(w_next).alias("_nn"),
        F.sum("_rp").over(w_all).alias("P"), F.sum("_rn").over(w_all).alias("N"),
        F.sum("_rc").over(w_all).alias("m"),
    )
    j = counts.join(F.broadcast(offsets), "_range")
    w = Window.partitionBy("_range").orderBy(F.col("score").desc())
    run = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    last_in_range = F.lead("score").over(w).isNull()
    return j.select(
        "score", "pos", "neg",
        (F.col("_op") + F.sum("pos").over(run)).alias("tp"),
        (F.col("_on") + F.sum("neg").over(run)).alias("fp"),
        (F.col("_oc") + F.row_number().over(w) - 1).alias("idx"),
        F.when(last_in_range, F.col("_np")).otherwise(F.lead("pos").over(w)).alias("next_pos"),
        F.when(last_in_range, F.col("_nn")).otherwise(F.lead("neg").over(w)).alias("next_neg"),
        "P", "N", "m", "_range",
    )


def _renumber(df: DataFrame, keep: F.Column, point_col: str, first: int) -> DataFrame:
    """Number the kept rows ``first``, ``first + 1``, ... in descending score order."""
    kept = df.where(keep)
    per_range = kept.groupBy("_range").agg(F.count(F.lit(1)).alias("_c"))
    w_prev = Window.orderBy(F.col("_range").desc()).rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_range.select("_range", F.coalesce(F.sum("_c").over(w_prev), F.lit(0)).alias("_o"))
    w = Window.partitionBy("_range").orderBy(F.col("score").desc())
    return kept.join(F.broadcast(offsets), "_range").withColumn(
        point_col, (F.col("_o") + F.row_number().over(w) - 1 + first).cast("int")).drop("_o")


def roc_curve(scored: DataFrame, cols: ScoreCols = DEFAULT) -> DataFrame:
    """ROC points with redundant collinear points dropped, from (0, 0) at +infinity."""
    o = ordered_scores(scored, cols)
    i = F.col("idx") + 1
    collinear = (F.col("pos") == F.col("next_pos")) & (F.col("neg") == F.col("next_neg"))
    keep = (i == 1) | (i == F.col("m")) | ~F.coalesce(collinear, F.lit(False))
    pts = _renumber(o, keep, "point", 1).select(
        "point", F.col("score").alias("threshold"),
        _div(F.col("fp"), F.col("N")).alias("fpr"), _div(F.col("tp"), F.col("P")).alias("tpr"))
    origin = scored.sparkSession.createDataFrame(
        [(0, math.inf, 0.0, 0.0)], "point int, threshold double, fpr double, tpr double")
    return origin.unionByName(pts)


def roc_auc(scored: DataFrame, cols: ScoreCols = DEFAULT) -> DataFrame:
    """Trapezoid area under the ROC curve (ties count half) and the row count."""
    o = ordered_scores(scored, cols)
    area = o.agg(
        F.sum(F.col("neg").cast("double") * (2 * F.col("tp") - F.col("pos"))).alias("_s"),
        F.first("P").alias("P"), F.first("N").alias("N"))
    return area.select(
        (F.coalesce(F.col("P"), F.lit(0)) + F.coalesce(F.col("N"), F.lit(0))).cast("bigint")
        .alias("rows"),
        _div(F.col("_s"), 2.0 * F.col("P") * F.col("N")).alias("roc_auc"))


def roc_auc_approx(scored: DataFrame, buckets: int = APPROX_BUCKETS,
                   cols: ScoreCols = DEFAULT) -> DataFrame:
    """ROC AUC from at most ~2 * ``buckets`` score ranges.

    Boundaries are approximate quantiles of the scores and every boundary
    value has a range of its own, so a score shared by many rows is counted
    as the exact tie it is; only distinct scores sharing a range are
    treated as tied.  Two passes over the rows; the range table is tiny.
    """
    y = F.col(cols.label)
    p = F.col(cols.probability).cast("double")
    probs = [i / buckets for i in range(1, buckets)]
    q = scored.agg(F.percentile_approx(p, probs, 10 * buckets).alias("q")).first()["q"] or []
    bucketizer = Bucketizer(splits=_range_splits(q), inputCol="score", outputCol="_b",
                            handleInvalid="keep")
    per = bucketizer.transform(scored.select(p.alias("score"), y.alias("y"))).groupBy("_b").agg(
        F.count_if(F.col("y") == 1).alias("pos"), F.count_if(F.col("y") == 0).alias("neg"))
    w = Window.orderBy(F.col("_b").desc()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    run = per.select("pos", "neg", F.sum("pos").over(w).alias("tp"))
    area = run.agg(F.sum(F.col("neg").cast("double") * (2 * F.col("tp") - F.col("pos"))).alias("_s"),
                   F.sum("pos").alias("P"), F.sum("neg").alias("N"))
    return area.select((F.coalesce(F.col("P"), F.lit(0)) + F.coalesce(F.col("N"), F.lit(0)))
                       .cast("bigint").alias("rows"),
                       _div(F.col("_s"), 2.0 * F.col("P") * F.col("N")).alias("roc_auc"))


def pr_curve(scored: DataFrame, cols: ScoreCols = DEFAULT) -> DataFrame:
    """Precision and recall per distinct threshold (ascending), then (recall 0, precision 1)."""
    o = ordered_scores(scored, cols)
    pts = o.select(
        (F.col("m") - 1 - F.col("idx")).cast("int").alias("point"),
        F.col("score").alias("threshold"),
        _div(F.col("tp"), F.col("tp") + F.col("fp")).alias("precision"),
        _div(F.col("tp"), F.col("P")).alias("recall"))
    end = o.agg(F.first("m").alias("m")).select(
        F.coalesce(F.col("m"), F.lit(0)).cast("int").alias("point"),
        F.lit(None).cast("double").alias("threshold"),
        F.lit(1.0).alias("precision"), F.lit(0.0).alias("recall"))
    return pts.unionByName(end)


def average_precision(scored: DataFrame, cols: ScoreCols = DEFAULT) -> DataFrame:
    """Step sum of precision over recall increments, thresholds descending."""
    o = ordered_scores(scored, cols)
    precision = _div(F.col("tp"), F.col("tp") + F.col("fp"))
    return o.agg(F.sum(F.col("pos") * precision).alias("_s"), F.first("P").alias("P")).select(
        _div(F.col("_s"), F.col("P")).alias("average_precision"))


def mean_precision(scored: DataFrame, cols: ScoreCols = DEFAULT) -> DataFrame:
    """Plain mean of the precision-recall curve's precision values, end point included."""
    o = ordered_scores(scored, cols)
    precision = _div(F.col("tp"), F.col("tp") + F.col("fp"))
    return o.agg(F.sum(precision).alias("_s"), F.count(F.lit(1)).alias("_n")).select(
        ((F.coalesce(F.col("_s"), F.lit(0.0)) + 1.0) / (F.col("_n") + 1)).cast("double")
        .alias("mean_precision"))


def segment_metrics(scored: DataFrame, segments: dict[str, F.Column]) -> DataFrame:
    """Quality of a scored set within each level of several attributes.

    Rows, rates and threshold metrics per attribute and level; ``roc_auc`` is NULL where a
    segment has one class.  The area comes from counts per distinct score, sorted by ranges,
    so one large segment is spread over tasks.
    """
    pairs = F.array(*(F.struct(F.lit(a).alias("attribute"), level.cast("string").alias("level")) for a, level in segments.items()))
    key = ["attribute", "level"]
    y, said = F.col("label"), F.col("prediction")
    counts = scored.select("label", "prediction", F.col("probability").alias("value"), F.inline(pairs)).groupBy(*key, "value").agg(
        F.count("*").alias("rows"), F.count_if(y == 1).alias("pos"), F.count_if(y == 0).alias("cnt"),
        F.count_if((y == 1) & (said == 1)).alias("tp"), F.count_if((y == 0) & (said == 1)).alias("fp"))
    # Each default scores above the other rows below it, and ties with those of its own score.
    above = F.col("pos") * (F.col("running") - F.col("cnt") / 2)
    total = running_counts(counts, key).groupBy(*key).agg(
        *(F.sum(c).alias(c) for c in ("rows", "pos", "tp", "fp")), F.sum("cnt").alias("neg"), F.sum(above).alias("above"))
    return total.select(
        *key, "rows", _div(F.col("pos"), F.col("rows")).alias("actual_rate"), _div(F.col("tp") + F.col("fp"), F.col("rows")).alias("predicted_rate"),
        _div(F.col("tp"), F.col("tp") + F.col("fp")).alias("precision"), _div(F.col("tp"), F.col("pos")).alias("recall"),
        _div(F.col("fp"), F.col("neg")).alias("false_positive_rate"),
        F.try_divide(F.col("above"), (F.col("pos") * F.col("neg")).cast("double")).alias("roc_auc"))


def curve_summary(scored: DataFrame, cols: ScoreCols = DEFAULT) -> DataFrame:
    """ROC AUC and average precision from one ordered scan of the scores."""
    o = ordered_scores(scored, cols)
    precision = _div(F.col("tp"), F.col("tp") + F.col("fp"))
    agg = o.agg(F.sum(F.col("neg").cast("double") * (2 * F.col("tp") - F.col("pos"))).alias("_s"),
                F.sum(F.col("pos") * precision).alias("_ap"),
                F.first("P").alias("P"), F.first("N").alias("N"))
    return agg.select(_div(F.col("_s"), 2.0 * F.col("P") * F.col("N")).alias("roc_auc"),
                      _div(F.col("_ap"), F.col("P")).alias("average_precision"))


def metric_table(scored: DataFrame, cols: ScoreCols = DEFAULT,
                 with_probability: bool = True) -> DataFrame:
    """Long (metric, value) table of confusion counts, threshold metrics, AUC and AP."""
    m = _threshold_metrics(confusion_counts(scored, cols))
    rates = default_rates(scored, cols).drop("rows")
    parts = [m, rates]
    names = ["tn", "fp", "fn", "tp", "accuracy", "precision", "recall", "f1"]
    if with_probability:
        parts += [curve_summary(scored, cols)]
        names += ["roc_auc", "average_precision"]
    names += ["actual_rate", "predicted_rate"]
    row = combine_rows(*parts)
    return row.select(F.inline(F.array(*[
        F.struct(F.lit(n).alias("metric"), F.col(n).cast("double").alias("value"))
        for n in names])))
