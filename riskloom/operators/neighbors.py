"""Exact and approximate k-nearest-neighbour search between two row sets.

Brute force over all pairs is quadratic, so distant training rows are left out by regions:

* The features are rotated to the main axes of a bounded sample of training rows.  Along
  these, a tree of cuts deals all training rows to regions of about ``slab_rows`` rows, and
  each region's bounds are taken from all of its rows.
* Every query row is first compared with the training rows of its own region.  The distance
  r of its k-th neighbour there bounds the search: only regions whose bounds come within r
  can hold nearer rows, and the query row visits just those.  The approximate search visits
  the nearest few of them.
* Within a region, rows are grouped into leaves, which are left out in the same way.

Neighbours are ordered by (distance, training id, training label); the result is the same
whatever the partitioning.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.operators.boosting import reach
from riskloom.session import work_path
from riskloom.sources.sinks import write_table

SLAB_ROWS = 32_768   # training rows per region
BLOCK_ROWS = 32_768  # query rows that meet a region in one task
LEAF_ROWS = 256      # training rows compared at once
QUERY_ROWS = 2_048   # query rows compared at once
SAMPLE_ROWS = 65_536  # training rows that the axes and cuts are fitted on, at most about
AXES = 16            # main axes that bounds are kept for
#: Regions beside its own that a query row visits in an approximate search.
NEAREST_REGIONS = 3
#: Rounding error of a squared distance, as a share of the squared lengths.
ERROR = 1e-12

NEAR = "near array<struct<distance double, train_id string, train_label int, train_key long>>"
LISTS = f"q1 long, q2 long, test_id string, test_label int, apart long, {NEAR}"


def _matrix(values: pa.Array | pa.ChunkedArray, width: int = -1) -> np.ndarray:
    """Rows of a list column as a matrix."""
    if isinstance(values, pa.ChunkedArray):
        values = values.combine_chunks()
    return values.flatten().to_numpy(zero_copy_only=False).reshape(len(values), width)


def _cuts(points: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Axis and cut of each node of a full tree that halves the points along their widest axis."""
    feature, cut = np.full((2 << depth) - 1, -1), np.zeros((2 << depth) - 1)
    held = {0: points}
    for node in range((1 << depth) - 1):
        own = held.pop(node)
        feature[node], cut[node] = 0, math.inf
        if len(own):
            axis = int(own.var(0).argmax())
            value = own[:, axis]
            middle, last = np.partition(value, (len(value) - 1) // 2)[(len(value) - 1) // 2], value.max()
            if middle == last and value.min() < last:
                middle = value[value < last].max()
            feature[node], cut[node] = axis, middle
        right = own[:, feature[node]] > cut[node]
        held[2 * node + 1], held[2 * node + 2] = own[~right], own[right]
    return feature, cut


def _gaps(points: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Squared distance from each point to each box."""
    total = np.zeros((len(points), len(low)))
    for p, lo, hi in zip(points.T, low.T, high.T):
        gap = np.maximum(lo - p[:, None], p[:, None] - hi)
        np.maximum(gap, 0, out=gap)
        total += np.square(gap, out=gap)
    return total


@dataclass
class Regions:
    """Regions of the training rows: axes, tree of cuts, bounds, and the parts of crowded regions."""

    axes: np.ndarray
    feature: np.ndarray
    cut: np.ndarray
    low: np.ndarray
    high: np.ndarray
    parts: np.ndarray

    @classmethod
    def fit(cls, train: DataFrame, rows: int, slab_rows: int) -> Regions:
        """Axes and cuts from a sample; bounds and sizes from all rows."""
        kept = F.pmod(F.xxhash64("train_key", F.lit(3)), F.lit(-(-rows // SAMPLE_ROWS))) == 0
        sample = _matrix(train.where(kept).select("x").toArrow()["x"]) if rows else np.zeros((0, 1))
        if not len(sample):
            sample = _matrix(train.select("x").limit(1).toArrow()["x"])
        axes = np.linalg.eigh(np.cov(sample.T, bias=True).reshape(sample.shape[1], -1))[1][:, ::-1][:, :AXES]
        depth = max(0, math.ceil(math.log2(rows / slab_rows)))
        feature, cut = _cuts(sample @ axes, depth)
        cells, width = 1 << depth, axes.shape[1]

        def bounds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            low, high, count = np.full((cells, width), math.inf), np.full((cells, width), -math.inf), np.zeros(cells, int)
            for batch in batches:
                at = _matrix(batch["x"], len(axes)) @ axes
                cell = reach(at, feature, cut) - cells + 1
                np.minimum.at(low, cell, at)
                np.maximum.at(high, cell, at)
                count += np.bincount(cell, minlength=cells)
            used = np.flatnonzero(count)
            yield pa.RecordBatch.from_pydict({"cell": used.astype(np.int32), "rows": count[used], "low": [*low[used]], "high": [*high[used]]})

        found = train.select("x").mapInArrow(bounds, "cell int, rows long, low array<double>, high array<double>")
        found = found.groupBy("cell").agg(F.sum("rows"), F.array(*(F.min(F.col("low")[k]) for k in range(width))),
                                          F.array(*(F.max(F.col("high")[k]) for k in range(width)))).collect()
        self = cls(axes, feature, cut, np.full((cells, width), math.inf), np.full((cells, width), math.inf), np.ones(cells, int))
        for cell, count, low, high in found:
            self.low[cell], self.high[cell], self.parts[cell] = low, high, max(1, round(count / (2 * slab_rows)))
        return self

    def home(self, rows: np.ndarray, keys: np.ndarray) -> np.ndarray:
        """Region of each row; rows of a crowded one are dealt to its parts by key."""
        cell = reach(rows @ self.axes, self.feature, self.cut) - len(self.parts) + 1
        return (self.parts.cumsum() - self.parts)[cell] + keys % self.parts[cell]

    def others(self, rows: np.ndarray, home: int, reached: np.ndarray, most: int | None) -> list[np.ndarray]:
        """Regions beside ``home`` within the squared distance ``reached`` of each row, the nearest ``most`` of them."""
        low, high = (np.repeat(b, self.parts, 0) for b in (self.low, self.high))
        size = np.where(np.isfinite(low), np.maximum(low ** 2, high ** 2), 0).sum(1).max()
        found = []
        for at in range(0, len(rows), QUERY_ROWS):
            part, r = rows[at:at + QUERY_ROWS], reached[at:at + QUERY_ROWS]
            gap = _gaps(part @ self.axes, low, high)
            gap[:, home] = math.inf
            near = (gap <= (r + ERROR * ((part ** 2).sum(1) + size))[:, None]) & np.isfinite(gap)
            for k, own in enumerate(near):
                own = np.flatnonzero(own)
                if most is not None and np.isfinite(r[k]):
                    own = own[np.argsort(gap[k, own], kind="stable")[:most]]
                found.append(own.astype(np.int32))
        return found


def _distinct(rows: np.ndarray, order: np.ndarray, apart: np.ndarray | None, k: int) -> np.ndarray:
    """Row numbers without those that k equal rows precede in ``order``."""
    if apart is not None:
        rows = np.column_stack([rows, apart])
    whole = np.ascontiguousarray(rows[order]).view(np.dtype((np.void, rows.shape[1] * 8))).ravel()
    group = np.unique(whole, return_inverse=True)[1].ravel()
    by = np.argsort(group, kind="stable")
    first = np.r_[0, np.flatnonzero(np.diff(group[by])) + 1]
    place = np.arange(len(by)) - np.repeat(first, np.diff(np.r_[first, len(by)]))
    return order[np.sort(by[place < k])]


def _nearest(query: np.ndarray, train: np.ndarray, k: int, reached: np.ndarray, axes: np.ndarray,
             query_apart: np.ndarray | None, train_apart: np.ndarray | None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Query row, training row and distance of all pairs among each query row's k nearest.

    Training rows come in the order that settles ties.  Squared distances from a matrix product are
    rounded, so every pair within the rounding error of the k-th is kept and measured exactly.
    """
    at = train @ axes
    depth = max(0, math.ceil(math.log2(len(train) / LEAF_ROWS)))
    tree = _cuts(at, depth)
    leaf = reach(at, *tree)
    by = np.argsort(leaf, kind="stable")
    starts = np.r_[0, np.flatnonzero(np.diff(leaf[by])) + 1]
    low, high = (f.reduceat(at[by], starts) for f in (np.minimum, np.maximum))
    members = np.split(by, starts[1:])
    middle = train.mean(0)
    moved = [train[m] - middle for m in members]
    lengths = [(m ** 2).sum(1) for m in moved]
    longest = max(n.max() for n in lengths)
    turned = query @ axes
    rows = np.argsort(reach(turned, *tree), kind="stable")
    found = []
    for part in np.split(rows, range(QUERY_ROWS, len(rows), QUERY_ROWS)):
        x = query[part] - middle
        length = (x ** 2).sum(1)
        error = 2 * ERROR * (length + longest)
        gap = _gaps(turned[part], low, high)
        own = gap.argmin(1)
        best = np.full((len(part), k), math.inf)
        r = reached[part] + error
        kept = []

        def compare(m: int, q: np.ndarray) -> None:
            square = length[q, None] + lengths[m] - 2 * (x[q] @ moved[m].T)
            if query_apart is not None:
                square[query_apart[part[q], None] == train_apart[members[m]]] = math.inf
            best[q] = np.partition(np.hstack([best[q], square]), k - 1)[:, :k]
            r[q] = np.minimum(r[q], best[q].max(1) + 2 * error[q])
            i, j = np.nonzero((square <= r[q, None]) & np.isfinite(square))
            kept.append((q[i], members[m][j], square[i, j]))

        for m in np.unique(own):
            compare(m, np.flatnonzero(own == m))
        for m in np.argsort(gap.min(0), kind="stable"):
            q = np.flatnonzero((gap[:, m] <= r + error) & (own != m))
            if len(q):
                compare(m, q)
        q, t, square = map(np.concatenate, zip(*kept))
        close = square <= r[q]
        q, t = q[close], t[close]
        # The same arithmetic for a pair in every region, so equal distances stay equal.
        apart = train[t] - query[part[q]]
        distance = np.sqrt(np.einsum("ij,ij->i", apart, apart))
        order = np.lexsort((t, distance, q))
        q, t, distance = q[order], t[order], distance[order]
        place = np.arange(len(q)) - np.searchsorted(q, q)
        found.append((part[q[place < k]], t[place < k], distance[place < k]))
    return tuple(map(np.concatenate, zip(*found)))


def nearest_lists(query: DataFrame, train: DataFrame, features: Sequence[str], k: int,
                      id_col: str = "ID", label_col: str = "label", exact: bool = True,
                      exclude_col: str | None = None, query_key: Sequence[str] = ("_key", "_key2"),
                      train_key: str = "_key", slab_rows: int = SLAB_ROWS,
                      block_rows: int = BLOCK_ROWS) -> DataFrame:
    """A sorted list of the k nearest training rows of every query row by Euclidean distance.

    ``query`` must carry a unique row key (``query_key`` columns) and
    ``train`` a unique key (``train_key``); both need the feature columns,
    id and label.  Pairs equal in ``exclude_col`` are never matched (for
    leave-out searches).  Rows that lack a feature have no neighbours.
    Returns (q1, q2, test_id, test_label, apart, near): ``apart`` is the row's own ``exclude_col``,
    and ``near`` lists distance, train_id, train_label and train_key.
    """
    spark = query.sparkSession
    values = F.array(*(F.col(f).cast("double") for f in features)).alias("x")
    apart = (F.col(exclude_col) if exclude_col else F.lit(0)).cast("long").alias("apart")
    t = train.select(F.col(id_col).cast("string").alias("train_id"), F.col(label_col).cast("int").alias("train_label"),
                     F.col(train_key).alias("train_key"), apart, values)
    t = write_table(t.where(F.forall("x", lambda v: v.isNotNull() & ~F.isnan(v))), work_path(spark, "neighbour-training"))
    rows = t.count()
    if not rows:
        return spark.createDataFrame([], LISTS)
    regions = Regions.fit(t, rows, slab_rows)
    most = None if exact else NEAREST_REGIONS

    @F.arrow_udf("int")
    def region(x: pa.Array, key: pa.Array) -> pa.Array:
        return pa.array(regions.home(_matrix(x, len(features)), key.to_numpy()), pa.int32())

    t = t.withColumn("region", region("x", "train_key"))
    q = query.select(F.col(query_key[0]).alias("q1"), F.col(query_key[1]).alias("q2"),
                     F.col(id_col).cast("string").alias("test_id"), F.col(label_col).cast("int").alias("test_label"), apart, values)
    q = write_table(q.withColumn("region", region("x", "q1")).withColumn("reached", F.lit(math.inf)), work_path(spark, "neighbour-queries"))

    def compared(queries: pa.Table, training: pa.Table, first: bool) -> pa.Table:
        """Near training rows of all query rows of a block; after the first, the regions to visit as well."""
        x, reached = _matrix(queries["x"], len(features)), queries["reached"].to_numpy()
        i, j, distance = np.zeros(0, int), np.zeros(0, int), np.zeros(0)
        if len(training) and len(queries):
            y = _matrix(training["x"])
            by_id = np.lexsort((training["train_label"].to_numpy(), training["train_id"].to_numpy().astype(str)))
            own = training["apart"].to_numpy() if exclude_col else None
            by_id = _distinct(y, by_id, own, k)
            i, j, distance = _nearest(x, y[by_id], k, reached, regions.axes, queries["apart"].to_numpy() if exclude_col else None,
                                      own[by_id] if exclude_col else None)
            order = np.lexsort((j, distance, i))
            i, j, distance = i[order], by_id[j[order]], distance[order]
        count = np.bincount(i, minlength=len(x))
        chosen = training.select(["train_id", "train_label", "train_key"]).take(pa.array(j)).combine_chunks()
        near = pa.StructArray.from_arrays([pa.array(distance), *(pa.concat_arrays(c.chunks) if c.num_chunks else pa.array([], c.type) for c in chosen.columns)],
                                          ["distance", *chosen.column_names])
        found = queries.select(["q1", "q2"]).append_column("near", pa.ListArray.from_arrays(pa.array(np.r_[0, count.cumsum()], pa.int32()), near))
        if not first:
            return found
        full = count == k
        reached = np.full(len(x), math.inf)
        reached[full] = distance[count.cumsum()[full] - 1] ** 2 * (1 + 1e-9)
        visits = regions.others(x, queries["region"][0].as_py(), reached, most) if len(x) else []
        for c in ("test_id", "test_label", "apart", "x"):
            found = found.append_column(c, queries[c])
        return (found.append_column("reached", pa.array(reached))
                .append_column("visits", pa.array(visits, pa.list_(pa.int32()))))

    def search(visits: DataFrame, first: bool) -> DataFrame:
        """Query rows with the near training rows of the region that they visit."""
        blocks = F.broadcast(visits.groupBy("region").agg(F.ceil(F.count("*") / block_rows).cast("int").alias("blocks")))
        left = visits.join(blocks, "region").withColumn("block", F.pmod("q1", "blocks").cast("int")).drop("blocks")
        right = t.join(blocks, "region").withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).drop("blocks")
        kind = f"q1 long, q2 long, {NEAR}" + (", test_id string, test_label int, apart long, x array<double>, reached double, "
                                              "visits array<int>" if first else "")
        return left.groupBy("region", "block").cogroup(right.groupBy("region", "block")).applyInArrow(
            lambda a, b: compared(a, b, first), kind)

    home = write_table(search(q, True), work_path(spark, "neighbours-at-home"))
    more = search(home.select("q1", "q2", "apart", "x", "reached", F.explode("visits").alias("region")), False)
    # Only rows that visited other regions have lists to merge.
    columns = "q1", "q2", "test_id", "test_label", "apart"
    done = home.where(F.size("visits") == 0).where(F.size("near") > 0).select(*columns, F.sort_array("near").alias("near"))
    lists = home.where(F.size("visits") > 0).select(*columns, "near").unionByName(more.where(F.size("near") > 0), allowMissingColumns=True)
    merged = lists.groupBy("q1", "q2").agg(
        *(F.max(c).alias(c) for c in columns[2:]), F.slice(F.sort_array(F.flatten(F.collect_list("near"))), 1, k).alias("near"))
    return done.unionByName(merged)


def nearest_neighbors(query: DataFrame, train: DataFrame, features: Sequence[str], k: int, *args, **options) -> DataFrame:
    """The lists of ``nearest_lists``, which takes the same arguments, with a row for each neighbour.

    Returns (q1, q2, test_id, test_label, rank, train_id, train_label, train_key, distance).
    """
    lists = nearest_lists(query, train, features, k, *args, **options)
    return lists.select("q1", "q2", "test_id", "test_label", F.posexplode("near").alias("rank", "n")).select(
        "q1", "q2", "test_id", "test_label", (F.col("rank") + 1).alias("rank"),
        *(F.col(f"n.{c}").alias(c) for c in ("train_id", "train_label", "train_key", "distance")))
