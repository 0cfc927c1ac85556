"""Piece encoding against the sentencepiece library, on odd texts and the stored documents."""

import hashlib
import os
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from riskloom.llm import pieces

library = pytest.importorskip("sentencepiece")


@pytest.fixture(scope="module")
def processor():
    return library.SentencePieceProcessor(model_file=pieces.default_model())


def test_encoding_equals_the_library(spark, processor):
    draw = random.Random(1)
    parts = ["a", "th", "in", "the", " ", "  ", "\n", "'s", "\x1c", "É", "Σ", "漢", "中国", "́", "😀", "<s>", "<0x41>", "▁", "12", "==", "\0"]
    texts = ["".join(draw.choices(parts, k=draw.randrange(60))) for _ in range(1000)]
    texts += ["".join(draw.choices("abcehnort", k=200)) for _ in range(200)]
    texts += ["", "a" * 5000, " " * 3000, "ab" * 999, "word " * 50_000, "same", "same", None]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("decoded", F.lit("x"))
    rows = {r.doc_id: r for r in pieces.encode_documents(frame, pieces.default_model()).collect()}
    for k, text in enumerate(texts):
        ids = processor.encode(text or "", add_bos=True, add_eos=True)
        assert rows[k].piece_ids == ids and rows[k].decoded == processor.decode(ids)
    assert pieces.encode_documents(frame.limit(0), pieces.default_model()).count() == 0


def test_any_ids_decode_as_in_the_library(processor):
    draw, model = random.Random(2), pieces.Model(pieces.default_model())
    rows = [[draw.randrange(259 if draw.random() < 0.5 else 32_000) for _ in range(draw.randrange(9))] for _ in range(5000)]
    found = model.decode(pa.array([*rows, None], pa.list_(pa.int32())), pa.array(model.spelled, pa.binary())).to_pylist()
    assert found == [*map(processor.decode, rows), None]


def test_digests_of_the_stored_documents(spark, small_dir, processor):
    texts = dict(spark.read.parquet(os.path.join(small_dir, "documents.parquet")).select("doc_id", "text").collect())
    rows = pieces.piece_digests(spark, small_dir).collect()
    assert len(rows) == len(texts)
    for row in rows:
        ids = processor.encode(texts[row.doc_id] or "", add_bos=True, add_eos=True)
        assert row.n_tokens == len(ids)
        assert row.ids_sha256 == hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest()
        assert row.decoded_sha256 == hashlib.sha256(processor.decode(ids).encode()).hexdigest()
