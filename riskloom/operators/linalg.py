"""Small dense statistics of many columns: means, deviations, correlations.

The matrices are d x d for d columns.  They are computed on the executors
(MLlib's correlation is a single tree-aggregated pass of BLAS updates over
assembled vectors) and only the d x d result comes to the driver.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.stat import Correlation
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass
class Moments:
    """Row count, column means, population deviations and correlations."""

    columns: list[str]
    n: int
    means: np.ndarray
    std_pop: np.ndarray
    corr: np.ndarray  # NaN rows and columns for constant columns

    def covariance(self, ddof: int = 0) -> np.ndarray:
        """Covariance matrix (population for ddof=0, sample for ddof=1)."""
        cov = np.nan_to_num(self.corr) * np.outer(self.std_pop, self.std_pop)
        if ddof and self.n > ddof:
            cov = cov * self.n / (self.n - ddof)
        return cov


def _values(df: DataFrame, columns: Sequence[str], fill_missing: float | None) -> DataFrame:
    def val(c):
        v = F.col(c).cast("double")
        return F.coalesce(v, F.lit(float(fill_missing))) if fill_missing is not None else v

    return df.select([val(c).alias(f"_x{i}") for i, c in enumerate(columns)])


def moments(df: DataFrame, columns: Sequence[str], fill_missing: float | None = None) -> Moments:
    """Means, population deviations and the correlation matrix of ``columns``.

    Rows with a missing value in any column are skipped unless
    ``fill_missing`` gives a number to count them as.
    """
    columns = list(columns)
    d = _values(df, columns, fill_missing)
    if fill_missing is None:
        d = d.na.drop()
    k = len(columns)
    first = d.agg(F.count(F.lit(1)).alias("n"),
                  *[F.avg(f"_x{i}").alias(f"m{i}") for i in range(k)],
                  *[F.stddev_pop(f"_x{i}").alias(f"s{i}") for i in range(k)]).first()
    n = int(first["n"])
    means = np.array([float(first[f"m{i}"] or 0.0) for i in range(k)])
    std = np.array([float(first[f"s{i}"] or 0.0) for i in range(k)])
    if n < 2:
        corr = np.full((k, k), np.nan)
    else:
        vec = VectorAssembler(inputCols=[f"_x{i}" for i in range(k)], outputCol="_v").transform(d)
        corr = np.array(Correlation.corr(vec, "_v").first()[0].toArray(), dtype=float)
    bad = std <= 0
    corr = np.clip(corr, -1.0, 1.0)
    corr[bad, :] = np.nan
    corr[:, bad] = np.nan
    np.fill_diagonal(corr, np.where(bad, np.nan, 1.0))
    return Moments(columns, n, means, std, corr)


def correlation(m: Moments) -> np.ndarray:
    """Pearson correlation matrix; NaN where a column is constant."""
    return m.corr
