"""Default probabilities that match observed default rates, from the scores of a classifier."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom import config
from riskloom.operators.bayes import GaussianBayesModel, class_moments, merged


def held_out_scores(folded: DataFrame, folds: int, features: Sequence[str], label: str = config.LABEL) -> DataFrame:
    """``label`` and ``probability`` of every row, by naive Bayes fitted on the other folds.

    Each fold's class moments are taken once and merged for the models of all others.
    """
    parts = [folded.where(F.col("fold") == k) for k in range(folds)]
    moments = [class_moments(part, features, label) for part in parts]
    scored = []
    for k, part in enumerate(parts):
        others = reduce(merged, moments[:k] + moments[k + 1:])
        if others:
            scored.append(GaussianBayesModel.of(others, features).transform(part).select(label, "probability"))
    return reduce(DataFrame.unionByName, scored)


def calibration_curve(scored: DataFrame, label: str = config.LABEL) -> IsotonicRegressionModel:
    """The rising curve from ``probability`` to default rate that fits the labels best.

    Equal scores are merged first, so a score that many rows share is one weighted point.  The
    model adds the column ``calibrated``.
    """
    points = scored.groupBy("probability").agg(F.avg(label).alias("rate"), F.count("*").cast("double").alias("weight"))
    return IsotonicRegression(featuresCol="probability", labelCol="rate", weightCol="weight", predictionCol="calibrated").fit(points)
