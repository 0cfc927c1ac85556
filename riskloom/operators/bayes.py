"""Gaussian naive Bayes from class moments that merge.

A fit needs only the number of rows, means and variances of each class.  Moments of new rows
are merged with those of earlier ones, so a model is brought up to date without reading the
earlier rows again.
"""

from __future__ import annotations

import json
import math
from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark import keyword_only
from pyspark.ml import Model
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasInputCols
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom import config

#: Share of the largest variance that is added to each, so that constant features count.
SMOOTHING = 1e-9


@dataclass(frozen=True)
class Moments:
    """Number of rows, and the mean and population variance of each feature."""

    rows: int
    means: list[float]
    variances: list[float]

    def __add__(self, other: Moments) -> Moments:
        """Moments of both sets of rows together."""
        rows = self.rows + other.rows
        share = other.rows / rows
        means = [a + share * (b - a) for a, b in zip(self.means, other.means)]
        return Moments(rows, means, [v + share * (w - v) + share * (1 - share) * (b - a) ** 2 for v, w, a, b in
                                     zip(self.variances, other.variances, self.means, other.means)])


def class_moments(df: DataFrame, features: Sequence[str], label: str = config.LABEL) -> dict[int, Moments]:
    """Moments of each class, in one aggregation."""
    values = [F.col(f).cast("double") for f in features]
    found = df.groupBy(label).agg(F.count("*"), *map(F.avg, values), *map(F.var_pop, values)).collect()
    return {r[0]: Moments(r[1], [*r[2:2 + len(features)]], [*r[2 + len(features):]]) for r in found}


def merged(one: dict[int, Moments], two: dict[int, Moments]) -> dict[int, Moments]:
    """Class moments of two sets of rows together."""
    return {c: one[c] + two[c] if c in one and c in two else one.get(c) or two[c] for c in one.keys() | two.keys()}


class GaussianBayesModel(Model, HasInputCols, DefaultParamsReadable, DefaultParamsWritable):
    """Scores rows from class moments: ``probability`` of class 1, and ``prediction`` 1 if it is above 0.5.

    With one class among the rows it was fitted on, every row gets that class.
    """

    moments = Param(Params._dummy(), "moments", "moments of each class, as JSON", TypeConverters.toString)

    @keyword_only
    def __init__(self, *, inputCols=None, moments=None):
        super().__init__()
        self._set(**{k: v for k, v in self._input_kwargs.items() if v is not None})

    @classmethod
    def of(cls, moments: dict[int, Moments], features: Sequence[str]) -> GaussianBayesModel:
        """A saveable stage over the given columns."""
        return cls(inputCols=list(features), moments=json.dumps({c: asdict(m) for c, m in moments.items()}))

    def _transform(self, dataset: DataFrame) -> DataFrame:
        classes = {int(c): Moments(**m) for c, m in json.loads(self.getOrDefault(self.moments)).items()}
        whole = sum([*classes.values()][1:], [*classes.values()][0])
        extra = SMOOTHING * max(whole.variances)

        def log_chance(own: Moments) -> F.Column:
            fixed = math.log(own.rows / whole.rows)
            terms = F.lit(0.0)
            for name, mean, variance in zip(self.getInputCols(), own.means, own.variances):
                fixed -= 0.5 * math.log(2 * math.pi * (variance + extra))
                away = F.col(name).cast("double") - F.lit(mean)
                terms = terms + away * away / F.lit(2 * (variance + extra))
            return F.lit(fixed) - terms

        chance = (1 / (1 + F.exp(log_chance(classes[0]) - log_chance(classes[1]))) if len(classes) == 2
                  else F.lit(float(1 in classes)))
        return dataset.withColumn("probability", chance).withColumn("prediction", (F.col("probability") > 0.5).cast("double"))
