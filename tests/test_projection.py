"""Component scores of many rows are computed together."""

import numpy as np
import pytest

from riskloom.operators.pca import PCAProjection


def test_all_components_are_computed_at_once(spark):
    rows = spark.createDataFrame([("a", 1.0, True), ("b", None, False), ("c", -4.0, None)], "ID string, x double, up boolean")
    loadings = [0.5, -0.25, 0.0, 2.0, 1.0, 1.0]
    found = PCAProjection(inputCols=["x", "up"], means=[1.0, 0.5], stds=[2.0, 0.5], loadings=loadings).transform(rows)
    assert found._jdf.queryExecution().executedPlan().toString().count("ArrowEvalPython") == 1
    standard = (np.array([[1, 1], [0, 0], [-4, 0]]) - [1, 0.5]) / [2, 0.5]
    assert found.columns == ["ID", "PC1", "PC2", "PC3"]
    assert [r[1:] for r in found.collect()] == [pytest.approx(tuple(s)) for s in standard @ np.reshape(loadings, (3, 2)).T]
