"""Hard negatives against a direct search over all pairs."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from riskloom.llm import hardnegatives


def all_pairs(vectors, labels, step):
    """(anchor, positive, rank, negative, positive score, negative score) by sorting every row."""
    found, products = set(), vectors.astype(object) @ vectors.T.astype(object)
    for a in range(0, len(vectors), step):
        order = sorted((b for b in range(len(vectors)) if b != a), key=lambda b: (-products[a, b], b))
        for p in [b for b in order if labels[b] == labels[a]][:5]:
            level = products[a, p]
            fits = [b for b in order if labels[b] != labels[a] and 30 * level <= 100 * products[a, b] <= 90 * level][:10]
            found |= {(a, p, rank + 1, b, level, products[a, b]) for rank, b in enumerate(fits)}
    return found


@pytest.mark.parametrize("width, largest", [(11, 5), (3, 2**27)])
def test_negatives_equal_a_search_over_all_pairs(spark, monkeypatch, width, largest):
    for name, value in (("SHARD_ROWS", 150), ("BLOCK_ANCHORS", 7), ("CHUNK_ROWS", 40)):
        monkeypatch.setattr(hardnegatives, name, value)
    draw = np.random.default_rng(1)
    vectors, labels = draw.integers(-largest, largest, (400, width)), draw.integers(0, 4, 400)
    vectors[10:40], labels[:150] = vectors[10], 0
    rows = [(k, v.tolist(), int(label), "x") for k, (v, label) in enumerate(zip(vectors, labels))]
    rows += [rows[20], (2000, None, 1, "x"), (2020, [1] * width, None, "x"), (2040, [1, 2], 1, "x"), (2060, [], 1, "x")]
    frame = spark.createDataFrame(rows, "vec_id long, vector array<bigint>, label int, shard string")
    found = hardnegatives.hard_negatives(frame, F.col("vec_id") % 20 == 0).collect()
    assert len(found) == len(set(found)) and {tuple(r) for r in found} == all_pairs(vectors, labels, 20)
    assert hardnegatives.hard_negatives(frame.limit(0), F.lit(True)).count() == 0


def test_bit_planes_restore_the_vectors():
    rows = np.array([[-8, 7, 0, -1, 3, 100, -100, 5, 9], [0] * 9])
    planes, counts = hardnegatives.bit_planes(rows)
    bits = np.stack([np.unpackbits(plane.T.copy(), axis=1, bitorder="little") for plane in planes]).astype(int)
    assert (np.tensordot(counts, bits, 1)[:, :9] == rows).all()
