"""Z-score scaling with population statistics as a saveable ML stage.

MLlib's ``StandardScaler`` divides by the sample deviation; the modelling
table is scaled by the population deviation (divide by n), with a constant
column scaled by 1 so that it becomes 0.  The fit is one aggregation; the
fitted model is a projection of built-in expressions.
"""

from __future__ import annotations

from pyspark import keyword_only
from pyspark.ml import Estimator, Model
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasInputCols
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class _ZScoreParams(HasInputCols):
    means = Param(Params._dummy(), "means", "fitted means", TypeConverters.toListFloat)
    stds = Param(Params._dummy(), "stds", "fitted population deviations (1 if constant)",
                 TypeConverters.toListFloat)


class ZScoreScaler(Estimator, _ZScoreParams, DefaultParamsReadable, DefaultParamsWritable):
    """Fit the mean and population deviation of each input column."""

    @keyword_only
    def __init__(self, *, inputCols=None):
        super().__init__()
        self._set(**self._input_kwargs)

    def _fit(self, dataset: DataFrame) -> "ZScoreModel":
        cols = self.getInputCols()
        aggs = []
        for i, c in enumerate(cols):
            v = F.col(c).cast("double")
            aggs += [F.avg(v).alias(f"m{i}"), F.stddev_pop(v).alias(f"s{i}")]
        row = dataset.agg(*aggs).first()
        means = [float(row[f"m{i}"] or 0.0) for i in range(len(cols))]
        stds = []
        for i in range(len(cols)):
            s = row[f"s{i}"]
            stds.append(1.0 if s is None or s == 0.0 else float(s))
        model = ZScoreModel(inputCols=cols, means=means, stds=stds)
        return self._copyValues(model)


class ZScoreModel(Model, _ZScoreParams, DefaultParamsReadable, DefaultParamsWritable):
    """Replace each input column by (x - mean) / deviation as double.

    A missing input value is treated as 0 before scaling.
    """

    @keyword_only
    def __init__(self, *, inputCols=None, means=None, stds=None):
        super().__init__()
        self._set(**self._input_kwargs)

    def statistics(self) -> list[tuple[str, float, float]]:
        """(column, mean, deviation) of every scaled column."""
        return list(zip(self.getInputCols(), self.getOrDefault(self.means),
                        self.getOrDefault(self.stds)))

    def scaled_columns(self) -> dict[str, F.Column]:
        """The scaled expression of every input column."""
        return {
            c: ((F.coalesce(F.col(c).cast("double"), F.lit(0.0)) - F.lit(m)) / F.lit(s)).alias(c)
            for c, m, s in self.statistics()
        }

    def _transform(self, dataset: DataFrame) -> DataFrame:
        scaled = self.scaled_columns()
        return dataset.select([scaled.get(c, F.col(c)) for c in dataset.columns])
