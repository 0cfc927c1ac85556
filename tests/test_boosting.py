"""Boosted trees against a direct computation of each split, and their use in a search."""

import numpy as np
import pytest

from riskloom.operators import boosting


@pytest.fixture(scope="module")
def rows():
    draw = np.random.default_rng(3)
    values = np.round(draw.normal(size=(500, 3)), 1)
    labels = (values[:, 0] + (values[:, 1] > 0.3) + draw.normal(scale=0.4, size=500) > 0.9).astype(int)
    return values, labels, np.arange(500) % 3


@pytest.fixture(scope="module")
def table(spark, rows):
    values, labels, folds = rows
    return spark.createDataFrame([(int(y), int(f), *map(float, v)) for v, y, f in zip(values, labels, folds)],
                                 "label int, fold int, a double, b double, c double")


def margins(values, labels, cuts, settings, trees):
    """Log-odds after each tree, by trying every cut point of every node."""
    margin = np.full(len(labels), np.log((labels.sum() + 0.5) / (len(labels) - labels.sum() + 0.5)))
    for _ in range(trees):
        chance = 1 / (1 + np.exp(-margin))
        g, h = chance - labels, chance * (1 - chance)
        worth = lambda own: g[own].sum() ** 2 / (h[own].sum() + settings.penalty)
        todo, step = [(np.ones(len(labels), bool), 0)], np.zeros(len(labels))
        while todo:
            own, depth = todo.pop()
            step[own] = -settings.learning_rate * g[own].sum() / (h[own].sum() + settings.penalty)
            best, side = settings.min_gain, None
            for column, points in enumerate(cuts if depth < settings.max_depth else []):
                for point in points:
                    left, right = own & (values[:, column] <= point), own & (values[:, column] > point)
                    gain = worth(left) + worth(right) - worth(own)
                    if min(h[left].sum(), h[right].sum()) >= settings.min_weight and gain > best + 1e-9:
                        best, side = gain, (left, right)
            todo += [(part, depth + 1) for part in side or ()]
        margin += step
    return margin


def test_trees_equal_a_direct_search(spark, rows, table, monkeypatch):
    monkeypatch.setattr(boosting, "TASK_ROWS", 150)
    monkeypatch.setattr(boosting, "STORED_TREES", 2)
    values, labels, folds = rows
    cuts = boosting.cut_points(table, "abc")
    models = [(boosting.Boosting(3, 0.3), -1), (boosting.Boosting(2, 0.1, min_gain=2.0), 1)]
    grower = boosting.Grower(boosting.pack(table, "abc", cuts), models, cuts)
    for _ in range(5):
        grower.grow()
    for m, (settings, fold) in enumerate(models):
        own = folds != fold
        want = margins(values[own], labels[own], cuts, settings, 5)
        assert grower.model(m).margin(values[own]) == pytest.approx(want, abs=1e-5)
    held = folds == 1
    said = grower.model(1).margin(values[held]) > 0
    assert grower.counts()[1] == ((said & (labels[held] == 1)).sum(), (said & (labels[held] == 0)).sum(), (~said & (labels[held] == 1)).sum())
    grower.close()
