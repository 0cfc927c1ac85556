"""Association and distribution reports over the cleaned accounts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskloom.operators import profiling
from riskloom.operators import statistics as S
from riskloom.plans.accounts import CLEAN_ACCOUNTS_SQL, cleaned_accounts


def chi_square(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chi-square test of each category column against default."""
    chi = S.chi_square(profiling.crosstab(cleaned_accounts(spark, data_dir)))
    return chi.select("feature", "n", "dof", "chi2", "p_value", "min_expected")


def cramers_v(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cramer's V of each category column against default."""
    return S.cramers_v(S.chi_square(profiling.crosstab(cleaned_accounts(spark, data_dir))))


def histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Equal-width histograms of the fourteen numeric columns by label."""
    return S.histogram(cleaned_accounts(spark, data_dir))


def kde(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gaussian density curves of the fourteen numeric columns by label."""
    return S.kde(cleaned_accounts(spark, data_dir))


def box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box-plot statistics of the fourteen numeric columns by label."""
    return S.box_stats(cleaned_accounts(spark, data_dir))


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlations of the numeric columns and the label."""
    return S.correlation_matrix(cleaned_accounts(spark, data_dir))


def describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summary statistics with exact quartiles."""
    return S.describe(cleaned_accounts(spark, data_dir))


def describe_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summary statistics with approximate quartiles."""
    return S.describe_approx(cleaned_accounts(spark, data_dir))


_NUMERIC = ["LIMIT_BAL", "AGE"] + [f"BILL_AMT{m}" for m in range(1, 7)] + [
    f"PAY_AMT{m}" for m in range(1, 7)]
_CATS = ["SEX", "EDUCATION", "MARRIAGE"] + [f"PAY_{m}" for m in range(1, 7)]

# Cleaned accounts unpivoted to (feature, value, label) in SQL.
_NUMERIC_LONG = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS feature, CAST({c} AS DOUBLE) AS value, label FROM c" for c in _NUMERIC)
_CAT_LONG = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS feature, CAST({c} AS VARCHAR) AS level, label FROM c" for c in _CATS)

CRAMERS_V_SQL = "WITH c AS (" + CLEAN_ACCOUNTS_SQL + "), l AS (" + _CAT_LONG + """),
t AS (SELECT feature, level, SUM(CASE WHEN label = 0 THEN 1 ELSE 0 END) AS o0,
             SUM(CASE WHEN label = 1 THEN 1 ELSE 0 END) AS o1 FROM l GROUP BY 1, 2),
m AS (SELECT feature, level, o0, o1,
             SUM(o0 + o1) OVER (PARTITION BY feature) AS n,
             SUM(o0) OVER (PARTITION BY feature) AS c0,
             SUM(o1) OVER (PARTITION BY feature) AS c1,
             COUNT(*) OVER (PARTITION BY feature) AS k FROM t),
d AS (SELECT *, (k - 1) * ((CASE WHEN c0 > 0 THEN 1 ELSE 0 END)
                         + (CASE WHEN c1 > 0 THEN 1 ELSE 0 END) - 1) AS dof,
             (CASE WHEN c0 > 0 THEN 1 ELSE 0 END) + (CASE WHEN c1 > 0 THEN 1 ELSE 0 END) AS lp,
             (o0 + o1) * c0 * 1.0 / n AS e0, (o0 + o1) * c1 * 1.0 / n AS e1 FROM m),
y AS (SELECT *, CASE WHEN dof = 1 THEN ABS(o0 - e0) - LEAST(0.5, ABS(o0 - e0)) ELSE ABS(o0 - e0) END AS d0,
                CASE WHEN dof = 1 THEN ABS(o1 - e1) - LEAST(0.5, ABS(o1 - e1)) ELSE ABS(o1 - e1) END AS d1
      FROM d),
chi AS (SELECT feature, MAX(n) AS n, MAX(k) AS k, MAX(lp) AS lp, MAX(dof) AS dof,
               SUM(CASE WHEN e0 > 0 THEN d0 * d0 / e0 ELSE 0 END
                 + CASE WHEN e1 > 0 THEN d1 * d1 / e1 ELSE 0 END) AS chi2 FROM y GROUP BY feature)
SELECT feature, CASE WHEN dof = 0 THEN 0.0 ELSE chi2 END AS chi2,
       CASE WHEN LEAST(k - 1, lp - 1) > 0
            THEN SQRT((CASE WHEN dof = 0 THEN 0.0 ELSE chi2 END) / n / LEAST(k - 1, lp - 1)) END
         AS cramers_v
FROM chi
"""

_BINS = {c: (20 if c in ("LIMIT_BAL", "AGE") else 30 if c.startswith("BILL") else 60)
         for c in _NUMERIC}
_BINS_VALUES = ", ".join(f"('{c}', {b})" for c, b in _BINS.items())

HISTOGRAM_SQL = "WITH c AS (" + CLEAN_ACCOUNTS_SQL + "), l0 AS (" + _NUMERIC_LONG + """),
l AS (SELECT * FROM l0 WHERE feature NOT LIKE 'PAY_AMT%' OR value <= 15000),
nb AS (SELECT * FROM (VALUES """ + _BINS_VALUES + """) v(feature, bins)),
b0 AS (SELECT feature, MIN(value) AS lo, MAX(value) AS hi FROM l GROUP BY feature),
b AS (SELECT b0.feature, CASE WHEN lo = hi THEN lo - 0.5 ELSE lo END AS lo,
             CASE WHEN lo = hi THEN hi + 0.5 ELSE hi END AS hi, bins FROM b0 JOIN nb USING (feature)),
w AS (SELECT *, (hi - lo) / bins AS w FROM b),
x AS (SELECT l.feature, l.label, l.value, w.lo, w.w, w.bins,
             CAST(FLOOR((l.value - w.lo) / w.w) AS INTEGER) AS b0 FROM l JOIN w USING (feature)),
y AS (SELECT feature, label, GREATEST(0, LEAST(bins - 1,
        CASE WHEN value < lo + b0 * w THEN b0 - 1
             WHEN value >= lo + (b0 + 1) * w THEN b0 + 1 ELSE b0 END)) AS bin FROM x),
grid AS (SELECT w.feature, CAST(g.range AS INTEGER) AS bin, lab.label, w.lo, w.w
         FROM w, range(0, 60) g, (VALUES (0), (1)) lab(label) WHERE g.range < w.bins)
SELECT grid.feature, grid.bin, grid.lo + grid.bin * grid.w AS bin_start,
       grid.lo + (grid.bin + 1) * grid.w AS bin_end, CAST(grid.label AS INTEGER) AS label,
       CAST(COUNT(y.bin) AS BIGINT) AS count
FROM grid LEFT JOIN y ON y.feature = grid.feature AND y.bin = grid.bin AND y.label = grid.label
GROUP BY 1, 2, 3, 4, 5
"""

BOX_STATS_SQL = "WITH c AS (" + CLEAN_ACCOUNTS_SQL + "), l AS (" + _NUMERIC_LONG + """),
q AS (SELECT feature, label, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median,
             quantile_cont(value, 0.75) AS q3 FROM l GROUP BY 1, 2),
wk AS (SELECT l.feature, l.label, q1, median, q3,
              MIN(CASE WHEN value >= q1 - 1.5 * (q3 - q1) THEN value END) AS whisker_low,
              MAX(CASE WHEN value <= q3 + 1.5 * (q3 - q1) THEN value END) AS whisker_high
       FROM l JOIN q USING (feature, label) GROUP BY 1, 2, 3, 4, 5)
SELECT wk.feature, CAST(wk.label AS INTEGER) AS label, q1, median, q3, whisker_low, whisker_high,
       CAST(SUM(CASE WHEN value < whisker_low OR value > whisker_high THEN 1 ELSE 0 END) AS BIGINT)
         AS outliers
FROM l JOIN wk USING (feature, label) GROUP BY 1, 2, 3, 4, 5, 6, 7
"""

_CORR_COLS = _NUMERIC + ["label"]
CORRELATION_MATRIX_SQL = "WITH c AS (" + CLEAN_ACCOUNTS_SQL + ")\n" + "\nUNION ALL\n".join(
    f"SELECT '{a}' AS feature_a, '{b}' AS feature_b, "
    + (f"CASE WHEN STDDEV_POP({a}) > 0 THEN 1.0 END" if a == b else
       f"CASE WHEN STDDEV_POP({a}) > 0 AND STDDEV_POP({b}) > 0 THEN "
       f"COVAR_POP({a}, {b}) / (STDDEV_POP({a}) * STDDEV_POP({b})) END")
    + " AS r FROM c"
    for a in _CORR_COLS for b in _CORR_COLS)

DESCRIBE_SQL = "WITH c AS (" + CLEAN_ACCOUNTS_SQL + "), l AS (" + _NUMERIC_LONG + """)
SELECT feature, CAST(COUNT(*) AS BIGINT) AS count, AVG(value) AS mean,
       CASE WHEN COUNT(*) > 1 THEN STDDEV_SAMP(value) END AS std, MIN(value) AS min,
       quantile_cont(value, 0.25) AS q25, quantile_cont(value, 0.5) AS q50,
       quantile_cont(value, 0.75) AS q75, MAX(value) AS max
FROM l GROUP BY feature
"""

KDE_SQL = "WITH c AS (" + CLEAN_ACCOUNTS_SQL + "), l0 AS (" + _NUMERIC_LONG + """),
l AS (SELECT * FROM l0 WHERE feature NOT LIKE 'PAY_AMT%' OR value <= 15000),
g AS (SELECT feature, MIN(value) AS lo, MAX(value) AS hi FROM l GROUP BY feature),
s AS (SELECT feature, label, COUNT(*) AS m, STDDEV_SAMP(value) * POWER(COUNT(*), -0.2) AS h
      FROM l GROUP BY 1, 2),
p AS (SELECT s.feature, s.label, s.m, s.h, CAST(r.range AS INTEGER) AS point,
             g.lo + r.range * (g.hi - g.lo) / 199.0 AS x
      FROM s JOIN g USING (feature), range(0, 200) r WHERE s.m >= 2 AND s.h > 0)
SELECT p.feature, CAST(p.label AS INTEGER) AS label, p.point, p.x,
       SUM(EXP(-0.5 * ((p.x - l.value) / p.h) * ((p.x - l.value) / p.h)))
         / (p.m * p.h * SQRT(2 * PI())) AS density, CAST(p.m AS BIGINT) AS rows
FROM p JOIN l ON l.feature = p.feature AND l.label = p.label
GROUP BY p.feature, p.label, p.point, p.x, p.m, p.h
"""
