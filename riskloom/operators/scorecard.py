"""A credit scorecard: points for each feature and value range, to be read, applied and explained by hand."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from math import log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom import config
from riskloom.functions.groups import feature_group
from riskloom.operators.drift import BINS, stored_cuts
from riskloom.session import work_path
from riskloom.sources.sinks import write_table

INTERCEPT = "intercept"
#: Weight of the squared coefficients beside the mean loss.
PENALTY = 0.005
#: Passes over the rows that the regression may take; it needs about seven.
MOST_STEPS = 100
CARD_SCHEMA = "feature string, bin int, upper double, rows bigint, defaults bigint, woe double, points double"
#: Feature groups that a score is split into.
PARTS = ("Payment_Delays", "On_Time_Payments", "No_Consumption", "Gender", "Education", "Marital_Status",
         "Demographics_Basic", "Bill_Amounts", "Payment_Amounts", "Derived_Features")


def scorecard(rows: DataFrame, numeric: Sequence[str] = config.SCALED_FEATURES,
              boolean: Sequence[str] = config.BOOLEAN_FEATURES, label: str = config.LABEL) -> DataFrame:
    """Points of every feature's value ranges, and those that everybody starts with.

    Numeric features have up to ten ranges with about equally many rows, booleans two.  A
    range's weight of evidence (``woe``) is how far its log odds of default lie above those of
    all rows; a penalised logistic regression on these gives the points.  ``upper`` is the
    largest value seen in the range.  Without rows of both labels the card is empty.

    Only the counts of ranges reach the driver: at most ten for each feature.
    """
    spark = rows.sparkSession
    cuts = stored_cuts(rows, numeric)
    if not cuts:
        return spark.createDataFrame([], CARD_SCHEMA)
    names = [*numeric, *boolean]
    known = rows.select(F.col(label).cast("int").alias("label"), *(F.col(f).cast("double").alias(f) for f in names))

    def coded(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        """Values and range numbers of all features, one line for each row."""
        values = np.stack([batch[f].to_numpy(zero_copy_only=False) for f in names], 1)
        return values, np.stack([np.searchsorted(cuts[f], v) if f in cuts else v for f, v in zip(names, values.T)], 1).astype(np.uint8)

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        upper, count, defaults = np.full(len(names) * BINS, -np.inf), *np.zeros((2, len(names) * BINS), np.int64)
        for batch in batches:
            values, codes = coded(batch)
            cell = codes + np.arange(len(names)) * BINS
            np.maximum.at(upper, cell.ravel(), values.ravel())
            count += np.bincount(cell.ravel(), minlength=len(count))
            defaults += np.bincount(cell[batch["label"].to_numpy() == 1].ravel(), minlength=len(count))
        used = np.flatnonzero(count)
        yield pa.RecordBatch.from_pydict({"cell": used.astype(np.int32), "upper": upper[used], "rows": count[used], "defaults": defaults[used]})

    counts = known.mapInArrow(counted, "cell int, upper double, rows long, defaults long").groupBy("cell").agg(
        F.max("upper"), F.sum("rows"), F.sum("defaults")).collect()
    total, defaults = (sum(r[k] for r in counts if r["cell"] < BINS) for k in (2, 3))
    if defaults in (0, total):
        return spark.createDataFrame([], CARD_SCHEMA)
    rate = defaults / total
    woe = np.zeros((len(names), BINS))
    for cell, _, n, bad in counts:
        woe.flat[cell] = log((bad + rate) / (n - bad + 1 - rate)) - log(rate / (1 - rate))

    def stored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_pydict({"label": batch["label"], "codes": [c.tobytes() for c in coded(batch)[1]]})

    codes = write_table(known.mapInArrow(stored, "label int, codes binary"), work_path(spark, "value-ranges"))
    intercept, *weights = map(float, fitted_weights(codes, woe, total, rate))
    card = [(names[cell // BINS], cell % BINS, upper, n, bad, float(woe.flat[cell]), weights[cell // BINS] * float(woe.flat[cell]))
            for cell, upper, n, bad in counts]
    return spark.createDataFrame([*card, (INTERCEPT, 0, None, total, defaults, 0.0, intercept)], CARD_SCHEMA)


def fitted_weights(codes: DataFrame, woe: np.ndarray, rows: int, rate: float) -> np.ndarray:
    """Intercept and weights of the penalised logistic regression of ``label`` on weights of evidence.

    ``woe`` holds them by feature and range number.  Newton's method needs few passes: each sums
    the slopes and the curvature of the loss over all rows.  A step that raises the loss is halved.
    """
    width = len(woe)

    def sums(weights: np.ndarray) -> np.ndarray:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            found = np.zeros((width + 3, width + 1))
            for batch in batches:
                label = batch["label"].to_numpy()
                code = np.frombuffer(b"".join(batch["codes"].to_pylist()), np.uint8).reshape(-1, width)
                x = np.column_stack([np.ones(len(code)), woe[np.arange(width), code]])
                odds = x @ weights
                chance = 1 / (1 + np.exp(-odds))
                found[0, 0] += (np.logaddexp(0, odds) - label * odds).sum()
                found[1] += (chance - label) @ x
                found[2:] += (x.T * (chance * (1 - chance))) @ x
            yield pa.RecordBatch.from_pydict({"place": np.arange(found.size, dtype=np.int32), "value": found.ravel()})

        found = codes.mapInArrow(run, "place int, value double").groupBy("place").agg(F.sum("value")).collect()
        return np.array([value for _, value in sorted(found)]).reshape(width + 3, -1) / rows

    penalty = np.r_[0.0, np.full(width, 2 * PENALTY)]
    weights = before = np.r_[log(rate / (1 - rate)), np.zeros(width)]
    lowest = np.inf
    for _ in range(MOST_STEPS):
        (loss, *_), slope, *curve = sums(weights)
        loss += penalty @ weights ** 2 / 2
        if loss > lowest + 1e-12:
            weights = (weights + before) / 2
            continue
        step = np.linalg.solve(curve + np.diag(penalty), slope + penalty * weights)
        before, lowest, weights = weights, loss, weights - step
        if np.abs(step).max() < 1e-7:  # the error left is about its square
            break
    return weights


def explained_scores(rows: DataFrame, card: DataFrame, keep: Sequence[str]) -> DataFrame:
    """Score of encoded rows by a scorecard, with what each group of features adds to it.

    A value earns the points of the first range that reaches up to it, or of the last range if
    it lies beyond them all.  Returns ``keep``, probability of default, score, base, a column
    for each of PARTS and ``main_reason``, the part that raises the score most (ties: the first
    name).  An empty card scores no row.
    """
    ranges: dict[str, list] = {}
    for r in card.withColumn("part", feature_group("feature")).orderBy("feature", "bin").collect():
        ranges.setdefault(r["feature"], []).append(r)
    if not ranges:
        rows = rows.where(F.lit(False))
    base = ranges.pop(INTERCEPT)[0]["points"] if ranges else 0.0
    earned = [(f, own[0]["part"], [r["upper"] for r in own[:-1]], np.array([r["points"] for r in own])) for f, own in ranges.items()]
    names = [f.name for f in rows.select(*keep).schema]

    def added(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = {p: np.zeros(len(batch)) for p in PARTS}
            for feature, part, upper, points in earned:
                parts[part] += points[np.searchsorted(upper, batch[f"value_{feature}"].to_numpy(zero_copy_only=False))]
            yield pa.RecordBatch.from_arrays([*(batch[n] for n in names), *map(pa.array, parts.values())], [*names, *PARTS])

    schema = rows.select(*keep, *(F.lit(0.0).alias(p) for p in PARTS)).schema
    values = rows.select(*keep, *(F.col(f).cast("double").alias(f"value_{f}") for f in ranges))
    summed = values.mapInArrow(added, schema).withColumn("base", F.lit(base)).withColumn("score", sum(map(F.col, PARTS), F.col("base")))
    highest = F.greatest(*PARTS)
    return summed.select(*keep, (1 / (1 + F.exp(-F.col("score")))).alias("probability"), "score", "base", *PARTS,
                         F.coalesce(*(F.when(F.col(p) == highest, p) for p in sorted(PARTS))).alias("main_reason"))
