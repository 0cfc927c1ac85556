"""Hard negatives: rows of another label that score nearly as high against an anchor as its positives.

Scores are integer inner products by the method of Four Russians.  For each group of eight
dimensions an anchor has a table of 256 sums, one for each subset of its eight components.
Candidates are packed into bit planes, one byte for each group and plane; the bytes look the
sums up, and shifted by their plane they add up to the full product.

Candidates are dealt into shards and anchors into blocks.  The first pass scores anchors only
against rows of their own label, the second only against all others, so that each pair is
scored once.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.llm.components import stored

SHARD_ROWS, BLOCK_ANCHORS = 8_192, 4_096
#: Anchors whose tables are held at a time, and candidates scored at a time.
TABLE_ANCHORS, CHUNK_ROWS = 64, 2_048
PLACE = ["size", "shard", "block"]
POSITIVE = "anchor_id long, vec_id long, score long"
NEGATIVE = "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long"


def bit_planes(rows: np.ndarray) -> tuple[np.ndarray, list[int]]:
    """Bytes (plane, group, row) of integer vectors, and what a bit of each plane counts.

    Two's complement: the last plane, that of the sign, counts negative.
    """
    width = max(int(np.maximum(rows, ~rows).max(initial=0)).bit_length() + 1, 1)
    padded = np.pad(rows, [(0, 0), (0, -rows.shape[1] % 8)])
    planes = np.stack([np.packbits((padded >> bit) & 1 != 0, axis=1, bitorder="little").T for bit in range(width)])
    return planes, [1 << bit for bit in range(width - 1)] + [-(1 << (width - 1))]


def subset_sums(anchors: np.ndarray, kind: type) -> np.ndarray:
    """Sums (group, byte, anchor) of the components that each byte's bits choose."""
    padded = np.pad(anchors, [(0, 0), (0, -anchors.shape[1] % 8)]).astype(kind)
    parts = padded.reshape(len(anchors), -1, 8).transpose(1, 2, 0)
    sums = np.zeros((parts.shape[0], 1, len(anchors)), kind)
    for bit in range(8):
        sums = np.concatenate([sums, sums + parts[:, bit:bit + 1]], 1)
    return sums


def scores(anchors: np.ndarray, planes: np.ndarray, counts: list[int]) -> Iterator[tuple[slice, np.ndarray]]:
    """Inner products (row, anchor) of all packed rows with a few anchors, a chunk of rows at a time."""
    largest = float(np.abs(anchors.astype(float)).sum(1).max(initial=0)) * 2.0 * abs(counts[-1])
    kind = np.int32 if largest < 2**31 else np.int64
    tables = subset_sums(anchors, kind)
    for at in range(0, planes.shape[2], CHUNK_ROWS):
        total = 0
        for count, plane in zip(counts, planes[:, :, at:at + CHUNK_ROWS]):
            found = tables[0][plane[0]]
            for table, group in zip(tables[1:], plane[1:]):
                found += table[group]
            found *= kind(count)
            total = found + total
        yield slice(at, at + CHUNK_ROWS), total


def _arrays(frame: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    return frame["vec_id"].to_numpy(np.int64), np.stack(frame["vector"]).astype(np.int64)


def _frame(parts: list[tuple[np.ndarray, ...]], schema: str) -> pd.DataFrame:
    names = [c.split()[0] for c in schema.split(", ")]
    return pd.DataFrame(dict(zip(names, map(np.concatenate, zip([np.zeros(0, np.int64)] * len(names), *parts)))))


def best_rows(anchors: np.ndarray, ids: np.ndarray, packed: tuple, k: int,
              conditions: Callable[[slice, np.ndarray], Iterable[np.ndarray]]) -> tuple[np.ndarray, ...]:
    """The k best rows for each anchor under each condition: condition, anchor, id and score.

    ``conditions`` gets a chunk's place and scores and says for each condition which of them count.
    """
    slot, found, best, bound = (np.zeros(0, np.int64) for _ in range(4))
    for place, score in scores(anchors, *packed):
        lowest = np.iinfo(score.dtype).min
        parts = [(slot, found, best)]
        for c, fits in enumerate(conditions(place, score)):
            if len(bound):
                fits &= score >= bound[c]
            elif len(score) > k:
                fits &= score >= np.partition(np.where(fits, score, lowest), -k, axis=0)[-k]
            row, anchor = np.nonzero(fits)
            parts.append((c * len(anchors) + anchor, ids[place][row], score[row, anchor].astype(np.int64)))
        slot, found, best = map(np.concatenate, zip(*parts))
        order = np.lexsort([found, -best, slot])
        slot, found, best = slot[order], found[order], best[order]
        rank = np.arange(len(slot)) - np.searchsorted(slot, slot)
        bound = np.full((len(parts) - 1, len(anchors)), lowest, np.int64)
        bound.ravel()[slot[rank == k - 1]] = best[rank == k - 1]
        slot, found, best = slot[rank < k], found[rank < k], best[rank < k]
    return slot // len(anchors), slot % len(anchors), found, best


def own_label(rows: pd.DataFrame, anchors: pd.DataFrame, k: int) -> pd.DataFrame:
    """The k best rows of each anchor's own label in one shard."""
    out = []
    by_label = dict(iter(rows.groupby("label")))
    for label, asked in anchors.groupby("label"):
        if label not in by_label:
            continue
        (ids, vectors), (anchor_ids, wanted) = _arrays(by_label[label]), _arrays(asked)
        packed = bit_planes(vectors)
        for a in range(0, len(anchor_ids), TABLE_ANCHORS):
            own = anchor_ids[a:a + TABLE_ANCHORS]
            _, anchor, found, score = best_rows(wanted[a:a + TABLE_ANCHORS], ids, packed, k,
                                                lambda place, score: [ids[place, None] != own])
            out.append((own[anchor], found, score))
    return _frame(out, POSITIVE)


def other_labels(rows: pd.DataFrame, anchors: pd.DataFrame, k: int, low: int, high: int) -> pd.DataFrame:
    """The k best rows of other labels in one shard for each anchor and positive, within the bounds.

    ``anchors`` has the lists ``positive_ids`` and ``positive_scores`` of each anchor.
    """
    out = []
    labels, (ids, vectors) = rows["label"].to_numpy(), _arrays(rows)
    for label, asked in anchors.groupby("label"):
        other = labels != label
        if not other.any():
            continue
        packed, (anchor_ids, wanted) = bit_planes(vectors[other]), _arrays(asked)
        count = np.array([*map(len, asked["positive_ids"])])
        positives, levels = (np.array([[*v, *[0] * (count.max() - len(v))] for v in asked[c]], np.int64).T
                             for c in ("positive_ids", "positive_scores"))
        # low * positive <= 100 * negative <= high * positive, in whole numbers that can't overflow.
        least = low * (levels // 100) - (-low * (levels % 100) // 100)
        most = high * (levels // 100) + high * (levels % 100) // 100
        least[np.arange(len(least))[:, None] >= count] = np.iinfo(np.int64).max
        for a in range(0, len(anchor_ids), TABLE_ANCHORS):
            own = slice(a, a + TABLE_ANCHORS)
            place, anchor, found, score = best_rows(
                wanted[own], ids[other], packed, k,
                lambda _, score: ((score >= lower) & (score <= upper) for lower, upper in zip(least[:, own], most[:, own])))
            out.append((anchor_ids[own][anchor], positives[:, own][place, anchor], levels[:, own][place, anchor], found, score))
    return _frame(out, NEGATIVE)


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10,
                   low: int = 30, high: int = 90) -> DataFrame:
    """The best negatives of each anchor and positive.

    ``vectors`` has vec_id, an array<bigint> ``vector`` and an integer ``label``; a row that is
    null in any of them takes no part, repeated rows count once, and vectors of different
    lengths don't meet.  An anchor's positives are its ``positives`` best other rows of the same
    label.  Its negatives have another label and between ``low`` and ``high`` percent of the
    positive's score.  Scores are inner products; ties go to the smaller vec_id.

    Returns anchor_id, positive_id, rank from 1, negative_id, positive_score and
    negative_score; no row where nothing lies within the bounds.
    """
    held = stored(vectors.select("vec_id", "vector", F.col("label").cast("long").alias("label")).dropna().distinct()
                  .withColumn("size", F.size("vector")).filter("size > 0"), "labelled-vectors")
    asked = held.filter(is_anchor)
    shards = max(1, -(-held.count() // SHARD_ROWS))
    blocks = max(1, -(-asked.count() // BLOCK_ANCHORS))
    deal = lambda parts, seed: F.pmod(F.xxhash64(F.lit(seed), "vec_id"), F.lit(parts)).cast("int")
    every = lambda parts: F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))
    data = held.withColumn("shard", deal(shards, 1)).withColumn("block", every(blocks))

    def run(anchors: DataFrame, one: Callable, schema: str) -> DataFrame:
        anchors = anchors.select(*(F.col(c).alias(c) for c in anchors.columns), deal(blocks, 2).alias("block"), every(shards).alias("shard"))
        both = lambda rows, own: one(rows, own) if len(rows) and len(own) else _frame([], schema)
        return data.groupBy(*PLACE).cogroup(anchors.groupBy(*PLACE)).applyInPandas(both, schema)

    best = Window.partitionBy("anchor_id").orderBy(F.desc("score"), "vec_id")
    near = (run(asked, lambda rows, own: own_label(rows, own, positives), POSITIVE)
            .withColumn("place", F.row_number().over(best)).filter(F.col("place") <= positives))
    # At most ``positives`` entries for each anchor.
    near = near.groupBy(F.col("anchor_id").alias("vec_id")).agg(
        F.collect_list("vec_id").alias("positive_ids"), F.collect_list("score").alias("positive_scores"))
    found = run(asked.join(stored(near, "positives"), "vec_id"),
                lambda rows, own: other_labels(rows, own, negatives, low, high), NEGATIVE)
    order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= negatives).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
