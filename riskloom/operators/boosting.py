"""Gradient-boosted trees, many models at a time.

All candidates of a search, for all folds, grow from the same passes over the data.  Features
are coded once by quantile bins and packed into blocks of rows.  A pass sums the first and
second derivatives of the log loss for each model, open node, feature and bin; the sums meet
by model, where the best split of each node is chosen.  Only the splits come to the driver.

A split pays if it lowers the penalised loss by more than ``min_gain``: with sums G and H of
the derivatives, a node counts G^2 / (H + penalty).  Rows and features are drawn anew for
each tree.
"""

from __future__ import annotations

import json
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext, keyword_only
from pyspark.ml import Model
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasInputCols
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom import config
from riskloom.session import work_path
from riskloom.sources.sinks import write_table

BINS = 32
#: Rows for each task: fewer tables are read by one task, without a shuffle.
TASK_ROWS = 8_192
#: After so many trees the scores so far are written, so that a lost executor costs no more.
STORED_TREES = 25
BLOCK = "id long, bins binary, label binary, fold binary"
SPLITS = "model int, feature array<int>, cut array<int>, gain array<double>, sums array<double>"


@dataclass(frozen=True)
class Boosting:
    """Settings of one boosted model."""

    max_depth: int = 6
    learning_rate: float = 0.1
    subsample: float = 1.0
    colsample: float = 1.0
    min_gain: float = 0.0
    penalty: float = 1.0
    min_weight: float = 1.0


@dataclass
class Trees:
    """Trees of one model as arrays (tree, node): the children of node i are 2i + 1 and 2i + 2.

    ``feature`` is -1 at a leaf; a row goes left if its value is at most ``threshold``.
    """

    start: float
    feature: np.ndarray
    threshold: np.ndarray
    value: np.ndarray
    gain: np.ndarray

    def margin(self, rows: np.ndarray) -> np.ndarray:
        """Log-odds of class 1 for a matrix of feature values."""
        total = np.full(len(rows), self.start)
        for feature, threshold, value in zip(self.feature, self.threshold, self.value):
            total += value[reach(rows, feature, threshold)]
        return total

    def to_json(self) -> str:
        """The trees as text: for each, its nodes with feature, threshold, value and gain."""
        nodes = [[[int(k), int(f[k]), float(t[k]), float(v[k]), float(g[k])] for k in range(len(f)) if f[k] >= 0 or v[k]]
                 for f, t, v, g in zip(self.feature, self.threshold, self.value, self.gain)]
        return json.dumps({"start": self.start, "nodes": self.feature.shape[1], "trees": nodes})

    @classmethod
    def from_json(cls, text: str) -> Trees:
        stored = json.loads(text)
        shape = len(stored["trees"]), stored["nodes"]
        found = cls(stored["start"], np.full(shape, -1), *(np.zeros(shape) for _ in range(3)))
        for tree, nodes in enumerate(stored["trees"]):
            for k, *node in nodes:
                found.feature[tree, k], found.threshold[tree, k], found.value[tree, k], found.gain[tree, k] = node
        return found

    def importance(self, features: int) -> np.ndarray:
        """Share of each feature in the loss saved by all splits; all 0 if there is none."""
        split = self.feature >= 0
        saved = np.bincount(self.feature[split], self.gain[split], features)
        return saved / (saved.sum() or 1.0)


def reach(rows: np.ndarray, feature: np.ndarray, cut: np.ndarray) -> np.ndarray:
    """The node in which each row ends."""
    node, place = np.zeros(len(rows), np.int64), np.arange(len(rows))
    for _ in range(len(feature).bit_length() - 1):
        asked = feature[node]
        node = np.where(asked >= 0, 2 * node + 1 + (rows[place, asked] > cut[node]), node)
    return node


def cut_points(df: DataFrame, features: Sequence[str], bins: int = BINS) -> list[np.ndarray]:
    """At most bins - 1 stored values of each feature, near its quantiles."""
    found = df.select(*(F.col(f).cast("double") for f in features)).approxQuantile(
        list(features), [j / bins for j in range(1, bins)], 0.1 / bins)
    return [np.unique(v) for v in found]


def pack(df: DataFrame, features: Sequence[str], cuts: list[np.ndarray], label: str = config.LABEL,
         fold: str = "fold") -> DataFrame:
    """Rows as written blocks of bin numbers, labels and validation folds."""
    tasks = max(1, -(-df.count() // TASK_ROWS))
    rows = df.select(F.col(label).cast("int"), F.col(fold).cast("int"), *(F.col(f).cast("double") for f in features))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()
        for k, batch in enumerate(batches):
            labels, folds, *values = (c.to_numpy(zero_copy_only=False) for c in batch.columns)
            bins = np.stack([np.searchsorted(c, v) for c, v in zip(cuts, values)], 1).astype(np.uint8)
            columns = [[part << 32 | k], [bins.tobytes()], [labels.astype(np.uint8).tobytes()], [folds.astype(np.int8).tobytes()]]
            yield pa.RecordBatch.from_arrays([*map(pa.array, columns)], ["id", "bins", "label", "fold"])

    return write_table(rows.repartition(tasks).mapInArrow(run, BLOCK), work_path(df.sparkSession, "binned-rows"))


class _Block:
    """One block of rows in a task, with the margin of every model."""

    def __init__(self, row: dict, models: int):
        self.id = row["id"]
        self.label = np.frombuffer(row["label"], np.uint8)
        self.fold = np.frombuffer(row["fold"], np.int8)
        self.bins = np.frombuffer(row["bins"], np.uint8).reshape(len(self.label), -1)
        self.margin = np.frombuffer(row["margin"], np.float32).reshape(models, -1) if "margin" in row else None


def _blocks(batches: Iterator[pa.RecordBatch], models: int) -> Iterator[_Block]:
    for batch in batches:
        for row in batch.to_pylist():
            yield _Block(row, models)


class Grower:
    """Grows one tree after another for each of ``models``: settings and the fold left out (-1: none)."""

    def __init__(self, blocks: DataFrame, models: list[tuple[Boosting, int]], cuts: list[np.ndarray], seed: int = 42):
        self.blocks, self.models, self.cuts, self.seed = blocks, models, cuts, seed
        counts = self._counts()
        self.starts = []
        for _, fold in models:
            ones, rows = (sum(c[k] for f, c in counts.items() if f != fold) for k in (0, 1))
            share = (ones + 0.5) / (rows + 1)
            self.starts.append(float(np.log(share / (1 - share))))
        self.trees: list[tuple[np.ndarray, ...]] = []
        self.before: DataFrame | None = None
        self.state = self._add(blocks, np.array(self.starts, np.float32)[:, None], None)

    def _counts(self) -> dict[int, tuple[int, int]]:
        """Rows of class 1 and all rows of each fold."""
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for block in _blocks(batches, 0):
                folds = np.unique(block.fold)
                ones, rows = ([int((block.label[block.fold == f] >= least).sum()) for f in folds] for least in (1, 0))
                yield pa.RecordBatch.from_pydict({"fold": folds.astype(np.int32), "ones": ones, "rows": rows})

        found = self.blocks.mapInArrow(run, "fold int, ones long, rows long").groupBy("fold").agg(F.sum("ones"), F.sum("rows"))
        return {r[0]: (r[1], r[2]) for r in found.collect()}

    def _add(self, state: DataFrame, value: np.ndarray, tree: tuple[np.ndarray, np.ndarray] | None) -> DataFrame:
        """Blocks with the values (model, node) of the last tree added to their margins."""
        models = len(self.models)

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                margins = []
                for block in _blocks([batch], models):
                    if tree is None:
                        margin = np.repeat(value, len(block.label), 1)
                    else:
                        margin = block.margin + np.stack([v[reach(block.bins, f, c)] for v, f, c in zip(value, *tree)])
                    margins.append(margin.astype(np.float32).tobytes())
                kept = [batch[c] for c in ("id", "bins", "label", "fold")]
                yield pa.RecordBatch.from_arrays([*kept, pa.array(margins, pa.binary())], ["id", "bins", "label", "fold", "margin"])

        return state.mapInArrow(run, BLOCK + ", margin binary").persist()

    def _splits(self, feature: np.ndarray, cut: np.ndarray, opened: np.ndarray, depth: int) -> list:
        """Best split of each open node of every model at one depth."""
        models, number, seed, width = self.models, len(self.trees), self.seed, len(self.cuts)
        first, nodes, cells = (1 << depth) - 1, 1 << depth, width * BINS
        # Only open nodes have sums: far fewer than a level could hold.
        held = {int(m): np.flatnonzero(opened[m, first:first + nodes]) for m in np.flatnonzero(opened[:, first:first + nodes].any(1))}

        def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = {m: np.zeros((2, len(own) * cells)) for m, own in held.items()}
            for block in _blocks(batches, len(models)):
                cell = block.bins + np.arange(width) * BINS
                drawn = np.random.default_rng([seed, number, block.id]).random(len(block.label))
                for m, own in held.items():
                    settings, fold = models[m]
                    slot = np.full(first + nodes, -1)
                    slot[first + own] = np.arange(len(own))
                    node = reach(block.bins, feature[m, :first + nodes], cut[m, :first + nodes])
                    rows = np.flatnonzero((block.fold != fold) & (drawn < settings.subsample) & (slot[node] >= 0))
                    chance = 1 / (1 + np.exp(-block.margin[m, rows].astype(np.float64)))
                    place = (cell[rows] + slot[node[rows], None] * cells).ravel()
                    for part, weight in enumerate((chance - block.label[rows], chance * (1 - chance))):
                        total[m][part] += np.bincount(place, np.repeat(weight, width), len(own) * cells)
            for m, own in total.items():
                yield pa.RecordBatch.from_arrays([pa.array([m], pa.int32()), pa.array([own.tobytes()], pa.binary())], ["model", "sums"])

        def best(table: pa.Table) -> pa.Table:
            m = table["model"][0].as_py()
            settings, nodes = models[m][0], len(held[m])
            total = sum(np.frombuffer(part.as_py()) for part in table["sums"]).reshape(2, nodes, width, BINS)
            left = total.cumsum(3)
            whole = left[:, :, :1, -1:]
            right = whole - left
            worth = lambda s: s[0] ** 2 / (s[1] + settings.penalty)
            gain = worth(left) + worth(right) - worth(whole)
            drawn = np.random.default_rng([seed, number, m]).random(width)
            chosen = drawn <= np.sort(drawn)[max(1, round(settings.colsample * width)) - 1]
            fits = (left[1] >= settings.min_weight) & (right[1] >= settings.min_weight) & chosen[:, None]
            gain = np.where(fits, gain, -np.inf).reshape(nodes, -1)
            at = gain.argmax(1)
            side = left.reshape(2, nodes, -1)[:, np.arange(nodes), at]
            return pa.table({"model": pa.array([m], pa.int32()), "feature": pa.array([at // BINS], pa.list_(pa.int32())),
                             "cut": pa.array([at % BINS], pa.list_(pa.int32())), "gain": [gain[np.arange(nodes), at]],
                             "sums": [np.concatenate([whole[:, :, 0, 0], side]).ravel()]})

        return self.state.mapInArrow(sums, "model int, sums binary").groupBy("model").applyInArrow(best, SPLITS).collect()

    def grow(self) -> None:
        """Add one tree to every model."""
        deepest = max(s.max_depth for s, _ in self.models)
        shape = len(self.models), (2 << deepest) - 1
        feature, cut = np.full(shape, -1), np.zeros(shape, np.int64)
        value, gain, opened = np.zeros(shape), np.zeros(shape), np.zeros(shape, bool)
        opened[:, 0] = True
        for depth in range(deepest):
            first, nodes = (1 << depth) - 1, 1 << depth
            if not opened[:, first:first + nodes].any():
                break
            if depth == 1 and self.before:  # the first pass has computed the margins anew
                self.before.unpersist()
                self.before = None
            for row in self._splits(feature, cut, opened, depth):
                m, settings = row["model"], self.models[row["model"]][0]
                found, saved = np.array([row["feature"], row["cut"]]), np.array(row["gain"])
                sums = np.array(row["sums"]).reshape(4, -1)
                leaf = lambda g, h: -settings.learning_rate * g / (h + settings.penalty)
                if depth == 0:
                    value[m, 0] = leaf(*sums[:2, 0])
                pays = saved > settings.min_gain
                node = first + np.flatnonzero(opened[m, first:first + nodes])[pays]
                (feature[m, node], cut[m, node]), gain[m, node] = found[:, pays], saved[pays]
                left = sums[2:, pays]
                value[m, 2 * node + 1], value[m, 2 * node + 2] = leaf(*left), leaf(*(sums[:2, pays] - left))
                opened[m, 2 * node + 1] = opened[m, 2 * node + 2] = depth + 1 < settings.max_depth
        self.trees.append((feature, cut, value, gain))
        self.before, self.state = self.state, self._add(self.state, value, (feature, cut))
        if len(self.trees) % STORED_TREES == 0:
            stored = write_table(self.state, work_path(self.blocks.sparkSession, "boosting-margins"))
            self.close()
            self.state = stored.persist()

    def counts(self) -> dict[int, tuple[int, int, int]]:
        """True positives, false positives and false negatives of each model on the fold it left out."""
        models = self.models

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for block in _blocks(batches, len(models)):
                held = np.stack([block.fold == fold for _, fold in models])
                said, true = block.margin > 0, block.label == 1
                found = [(held & a & b).sum(1) for a, b in ((said, true), (said, ~true), (~said, true))]
                yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(models)), pa.int32()), *map(pa.array, found)], ["model", "tp", "fp", "fn"])

        found = self.state.mapInArrow(run, "model int, tp long, fp long, fn long").groupBy("model").agg(*map(F.sum, ("tp", "fp", "fn")))
        return {r[0]: tuple(r)[1:] for r in found.collect()}

    def model(self, m: int, trees: int | None = None) -> Trees:
        """The first ``trees`` trees of one model, with thresholds in the features' own units."""
        feature, cut, value, gain = (np.stack([t[k][m] for t in self.trees[:trees]]) for k in range(4))
        width = max(map(len, self.cuts), default=0) + 1
        table = np.stack([np.pad(c, (0, width - len(c)), constant_values=np.inf) for c in self.cuts])
        return Trees(self.starts[m], feature, np.where(feature >= 0, table[feature, np.minimum(cut, width - 1)], 0.0), value, gain)

    def close(self) -> None:
        """Free the margins held by the executors."""
        for held in (self.state, self.before):
            if held:
                held.unpersist()
        self.before = None


def fit_trees(df: DataFrame, features: Sequence[str], settings: Boosting, trees: int) -> Trees:
    """One boosted model over all rows."""
    cuts = cut_points(df, features)
    grower = Grower(pack(df.withColumn("fold", F.lit(0)), features, cuts), [(settings, -1)], cuts)
    for _ in range(trees):
        grower.grow()
    grower.close()
    return grower.model(0)


class BoostedTreesModel(Model, HasInputCols, DefaultParamsReadable, DefaultParamsWritable):
    """Scores rows with boosted trees: ``probability`` of class 1, and ``prediction`` 1 if it is above 0.5."""

    trees = Param(Params._dummy(), "trees", "start and nodes of the trees, as JSON", TypeConverters.toString)

    @keyword_only
    def __init__(self, *, inputCols=None, trees=None):
        super().__init__()
        self._set(**{k: v for k, v in self._input_kwargs.items() if v is not None})

    @classmethod
    def of(cls, trees: Trees, features: Sequence[str]) -> BoostedTreesModel:
        """A saveable stage of fitted trees over the given columns."""
        return cls(inputCols=list(features), trees=trees.to_json())

    def fitted(self) -> Trees:
        return Trees.from_json(self.getOrDefault(self.trees))

    def _transform(self, dataset: DataFrame) -> DataFrame:
        trees = self.fitted()

        @F.arrow_udf("double")
        def chance(*columns: pa.Array) -> pa.Array:
            rows = np.stack([c.to_numpy(zero_copy_only=False) for c in columns], 1)
            return pa.array(1 / (1 + np.exp(-trees.margin(rows))))

        scored = dataset.withColumn("probability", chance(*(F.col(c).cast("double") for c in self.getInputCols())))
        return scored.withColumn("prediction", (F.col("probability") > 0.5).cast("double"))
