"""Distribution functions applied to small per-feature result rows."""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def chi2_sf(x: float, dof: int) -> float:
    """Upper-tail probability of the chi-square distribution, integer ``dof``.

    Closed-form finite series: for even ``dof`` a Poisson tail, for odd
    ``dof`` the normal tail plus a series of odd powers of sqrt(x).
    """
    if dof is None or x is None or (isinstance(x, float) and math.isnan(x)):
        return float("nan")
    dof = int(dof)
    if dof <= 0:
        return 1.0
    if x <= 0:
        return 1.0
    half = x / 2.0
    if dof % 2 == 0:
        term, total = 1.0, 1.0
        for k in range(1, dof // 2):
            term *= half / k
            total += term
        return min(1.0, math.exp(-half) * total)
    root = math.sqrt(x)
    tail = math.erfc(root / math.sqrt(2.0))
    if dof == 1:
        return tail
    # 2 * phi(sqrt x) * sum_{k=1}^{(dof-1)/2} x^(k-1/2) / (1*3*...*(2k-1))
    term = root
    total = term
    for k in range(2, (dof - 1) // 2 + 1):
        term *= x / (2 * k - 1)
        total += term
    density = math.exp(-half) / math.sqrt(2.0 * math.pi)
    return min(1.0, tail + 2.0 * density * total)


@F.pandas_udf(T.DoubleType())
def _chi2_sf_udf(x: pd.Series, dof: pd.Series) -> pd.Series:
    return pd.Series([chi2_sf(float(a), int(b)) if pd.notna(a) and pd.notna(b) else None
                      for a, b in zip(x, dof)], dtype="float64")


def chi2_survival(x: Column, dof: Column) -> Column:
    """Chi-square upper-tail probability as a column (1 when dof is 0).

    Applied to one row per tested feature, after all aggregation is done.
    """
    return F.when(dof <= 0, F.lit(1.0)).otherwise(_chi2_sf_udf(x, dof))
