"""Principal components of standardized features.

Every feature (booleans as 1/0) is standardized by its mean and population
deviation (a constant column by 1, so it becomes 0).  The covariance of the
standardized features is the correlation matrix, so the fit is one pass for
means and deviations plus MLlib's distributed correlation; the d x d
eigen-problem is solved on the driver.  Components are signed so that each
one's largest absolute loading is positive.

Scores are computed by ``PCAProjection``, a saveable ML stage that is a
single projection of built-in expressions.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import keyword_only
from pyspark.ml import Model
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasInputCols
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.operators.linalg import moments

VARIANCE_THRESHOLD = 0.80
REPORT_COMPONENTS = 5


@dataclass
class PCAFit:
    """A fitted principal-component analysis."""

    features: list[str]
    means: np.ndarray
    stds: np.ndarray            # population deviation, 1 for constant columns
    components: np.ndarray      # rows are unit eigenvectors, by decreasing eigenvalue
    eigenvalues: np.ndarray     # of the sample covariance of standardized features
    n: int

    @property
    def ratios(self) -> np.ndarray:
        total = float(self.eigenvalues.sum())
        return self.eigenvalues / total if total > 0 else np.zeros_like(self.eigenvalues)

    def choose_k(self, threshold: float = VARIANCE_THRESHOLD) -> int:
        """Smallest k whose explained-variance ratios sum to at least ``threshold``."""
        cum = np.cumsum(self.ratios)
        hits = np.nonzero(cum >= threshold)[0]
        return int(hits[0]) + 1 if hits.size else len(self.features)

    def projection(self, k: int | None = None, prefix: str = "PC") -> "PCAProjection":
        """The scoring stage for the first ``k`` components (``choose_k`` by default)."""
        k = self.choose_k() if k is None else k
        return PCAProjection(inputCols=list(self.features), means=self.means.tolist(),
                             stds=self.stds.tolist(),
                             loadings=self.components[:k].reshape(-1).tolist(),
                             outputPrefix=prefix)


TIE = 1e-9


def sign_fixed(vectors: np.ndarray) -> np.ndarray:
    """Flip each row so its largest absolute entry is positive.

    Entries within ``TIE`` of the largest magnitude count as tied (collinear
    one-hot pairs load with equal size and opposite sign); the first of them
    in column order decides.
    """
    out = vectors.copy()
    for i, v in enumerate(out):
        a = np.abs(v)
        j = int(np.nonzero(a >= a.max() - TIE)[0][0])
        if v[j] < 0:
            out[i] = -v
    return out


def fit_pca(df: DataFrame, features: Sequence[str]) -> PCAFit:
    """Fit components of the standardized ``features`` over all rows of ``df``."""
    features = list(features)
    m = moments(df, features)
    stds = np.where(m.std_pop > 0, m.std_pop, 1.0)
    corr = np.nan_to_num(m.corr)
    scale = m.n / (m.n - 1) if m.n > 1 else 1.0
    values, vectors = np.linalg.eigh(corr * scale)
    order = np.argsort(-values, kind="stable")
    values = np.clip(values[order], 0.0, None)
    comps = sign_fixed(vectors[:, order].T)
    return PCAFit(features, m.means, stds, comps, values, m.n)


class _ProjectionParams(HasInputCols):
    means = Param(Params._dummy(), "means", "feature means", TypeConverters.toListFloat)
    stds = Param(Params._dummy(), "stds", "feature deviations", TypeConverters.toListFloat)
    loadings = Param(Params._dummy(), "loadings", "k x d loadings, row-major",
                     TypeConverters.toListFloat)
    outputPrefix = Param(Params._dummy(), "outputPrefix", "score column prefix",
                         TypeConverters.toString)


class PCAProjection(Model, _ProjectionParams, DefaultParamsReadable, DefaultParamsWritable):
    """Append PC1..PCk: standardized features (missing as 0) times the loadings.

    The input feature columns are replaced by the scores; other columns stay.
    """

    @keyword_only
    def __init__(self, *, inputCols=None, means=None, stds=None, loadings=None,
                 outputPrefix="PC"):
        super().__init__()
        self._setDefault(outputPrefix="PC")
        self._set(**self._input_kwargs)

    def components(self) -> int:
        return len(self.getOrDefault(self.loadings)) // len(self.getInputCols())

    def output_columns(self) -> list[str]:
        prefix = self.getOrDefault(self.outputPrefix)
        return [f"{prefix}{j + 1}" for j in range(self.components())]

    def score_columns(self) -> list[F.Column]:
        """One column for each component; all are computed together, a batch of rows at a time."""
        cols = self.getInputCols()
        means, stds = self.getOrDefault(self.means), self.getOrDefault(self.stds)
        w = np.array(self.getOrDefault(self.loadings)).reshape(-1, len(cols))

        @F.arrow_udf("array<double>")
        def scores(values: pa.Array) -> pa.Array:
            x = values.flatten().to_numpy().reshape(-1, len(cols))
            total = np.zeros((len(w), len(x)))
            for value, mean, std, loading in zip(x.T, means, stds, w.T):
                used = loading != 0
                total[used] += np.outer(loading[used], (value - mean) / std)
            ends = np.arange(len(x) + 1, dtype=np.int32) * len(w)
            return pa.ListArray.from_arrays(pa.array(ends), pa.array(total.T.ravel()))

        found = scores(F.array(*(F.coalesce(F.col(c).cast("double"), F.lit(0.0)) for c in cols)))
        return [found[j].alias(name) for j, name in enumerate(self.output_columns())]

    def _transform(self, dataset: DataFrame) -> DataFrame:
        inputs = set(self.getInputCols())
        keep = [F.col(c) for c in dataset.columns if c not in inputs]
        return dataset.select(*keep, *self.score_columns())


# --- reports on a fit (tables sized by components x features) ------------------

def variance_table(spark: SparkSession, fit: PCAFit) -> DataFrame:
    """Scree table: ratio and running total per component."""
    ratios = fit.ratios
    cum = np.cumsum(ratios)
    rows = [(j + 1, float(ratios[j]), float(cum[j])) for j in range(len(ratios))]
    return spark.createDataFrame(rows, "component int, ratio double, cumulative double")


def choose_k_table(spark: SparkSession, fit: PCAFit,
                   threshold: float = VARIANCE_THRESHOLD) -> DataFrame:
    k = fit.choose_k(threshold)
    return spark.createDataFrame([(float(threshold), k, float(np.cumsum(fit.ratios)[k - 1]))],
                                 "threshold double, k int, cumulative double")


def loadings_table(spark: SparkSession, fit: PCAFit,
                   components: int = REPORT_COMPONENTS) -> DataFrame:
    """Long (component, feature, loading) table of the first components."""
    rows = [(j + 1, f, float(fit.components[j, i]))
            for j in range(min(components, len(fit.features)))
            for i, f in enumerate(fit.features)]
    return spark.createDataFrame(rows, "component int, feature string, loading double")


def top_loadings(loadings: DataFrame, n: int = 20) -> DataFrame:
    from pyspark.sql import Window

    w = Window.partitionBy("component").orderBy(F.round(F.abs("loading"), 10).desc(), F.col("feature"))
    return (loadings.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)
            .select("component", F.col("rank").cast("int"), "feature", "loading"))


def signed_contributors(loadings: DataFrame, n: int = 5) -> DataFrame:
    from pyspark.sql import Window

    top = Window.partitionBy("component").orderBy(F.round("loading", 10).desc(), F.col("feature"))
    bottom = Window.partitionBy("component").orderBy(F.round("loading", 10).asc(), F.col("feature"))
    a = loadings.withColumn("rank", F.row_number().over(top)).where(F.col("rank") <= n) \
        .withColumn("side", F.lit("top"))
    b = loadings.withColumn("rank", F.row_number().over(bottom)).where(F.col("rank") <= n) \
        .withColumn("side", F.lit("bottom"))
    return a.unionByName(b).select("component", "side", F.col("rank").cast("int"), "feature",
                                   "loading")


def group_stats(loadings: DataFrame, groups: DataFrame) -> DataFrame:
    j = loadings.join(F.broadcast(groups), "feature")
    a = F.abs("loading")
    return j.groupBy("component", "feature_group").agg(
        F.bround(F.avg(a), 3).alias("mean_abs"), F.bround(F.max(a), 3).alias("max_abs"),
        F.bround(F.sum(a), 3).alias("sum_abs"), F.count(F.lit(1)).cast("bigint").alias("n_features"),
        F.bround(F.avg("loading"), 3).alias("mean_loading"))


def feature_importance(loadings: DataFrame, n: int = 10) -> DataFrame:
    from pyspark.sql import Window

    imp = loadings.groupBy("feature").agg(F.sum(F.abs("loading")).alias("importance"))
    w = Window.orderBy(F.round("importance", 10).desc(), F.col("feature"))
    return (imp.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)
            .select(F.col("rank").cast("int"), "feature", "importance"))


def long_scores(scores: DataFrame, keep: Sequence[str], components: Sequence[str]) -> DataFrame:
    """(keep..., component, score) rows from PC columns."""
    return scores.select(*keep, F.inline(F.array(*[
        F.struct(F.lit(j + 1).alias("component"), F.col(c).alias("score"))
        for j, c in enumerate(components)])))
