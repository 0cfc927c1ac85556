"""SentencePiece encoding and decoding of text columns, exact to the model file's scores.

The symbols of all new words of a batch lie in one flat array.  Each round finds the best
scored pair of every word by a segmented minimum, merges all its occurrences at once from the
left, and closes the gaps; a word leaves when no pair of it makes a piece.

The model file is read where the job is started; tasks receive its tables.
"""

from __future__ import annotations

import codecs
import hashlib
import os
import re
import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

from riskloom.llm.bpe import _gather, _Numbers, _slices
from riskloom.session import table_path

NEVER = 2**60
CACHED_WORDS = 500_000
#: Symbols from here on are characters without a piece of their own, by code point.
LOOSE = 1 << 21
NORMAL, UNKNOWN, CONTROL, BYTE = 1, 2, 3, 6
SPACE = "▁"  # how model files write a space
codecs.register_error("one by one", lambda error: ("�", error.start + 1))


def fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Number and value of each field of a serialised protocol buffer message."""
    at = 0

    def number() -> int:
        nonlocal at
        value = shift = 0
        while True:
            byte = message[at]
            at += 1
            value |= (byte & 127) << shift
            shift += 7
            if byte < 128:
                return value

    while at < len(message):
        key = number()
        size = {1: 8, 5: 4}.get(key & 7)
        if key & 7 == 0:
            yield key >> 3, number()
            continue
        size = number() if size is None else size
        yield key >> 3, message[at:at + size]
        at += size


class Model:
    """Pieces and merge rules of one model file of the BPE kind with byte fallback."""

    def __init__(self, path: str):
        with open(path, "rb") as file:
            parts = [*fields(file.read())]
        pieces = [{1: b"", 2: bytes(4), 3: NORMAL} | dict(fields(value)) for number, value in parts if number == 1]
        trainer = dict(fields(next(value for number, value in parts if number == 2)))
        normal = {3: 1, 4: 1, 5: 1} | dict(fields(next(value for number, value in parts if number == 3)))
        kinds = np.array([p[3] for p in pieces])
        if (trainer.get(3), trainer.get(35), normal.get(2, b""), normal[3], normal[4], normal[5]) != (2, 1, b"", 1, 0, 1) or not (
                np.isin(kinds, [NORMAL, UNKNOWN, CONTROL, BYTE]).all()):
            raise ValueError(f"{path} is no BPE model with byte fallback and unchanged text")
        self.begin, self.end = trainer.get(41, 1), trainer.get(42, 2)
        texts = [p[1].decode().replace(SPACE, " ") for p in pieces]
        own = {t: k for k, t in enumerate(texts) if kinds[k] == NORMAL}
        scores = np.array([struct.unpack("<f", p[2])[0] for p in pieces])
        ranks = np.unique(-scores, return_inverse=True)[1]
        self.byte_ids = np.flatnonzero(kinds == BYTE)

        symbol = lambda part: own.get(part, LOOSE + ord(part) if len(part) == 1 else None)
        rules = {}
        for text, whole in own.items():
            for cut in range(1, len(text)):
                a, b = symbol(text[:cut]), symbol(text[cut:])
                if a is not None and b is not None:
                    rules[a * 2 * LOOSE + b] = whole
        self.pair_codes = np.array(sorted(rules), np.int64)
        self.pair_wholes = np.array([rules[c] for c in sorted(rules)], np.int64)
        self.pair_ranks = ranks[self.pair_wholes]
        #: Pieces that may merge on before others of their own rank: these are made one at a time.
        self.hasty = np.zeros(len(pieces), bool)
        for part in (self.pair_codes // (2 * LOOSE), self.pair_codes % (2 * LOOSE)):
            known = part < LOOSE
            self.hasty[part[known][self.pair_ranks[known] <= ranks[part[known]]]] = True

        single = sorted(t for t in own if len(t) == 1)
        self.letters = np.array([*map(ord, single), NEVER])
        self.letter_ids = np.array([*(own[t] for t in single), 0])
        # Nothing merges between two characters that are neighbours in no piece.
        self.neighbours = np.unique([ord(a) * LOOSE + ord(b) for t in own for a, b in zip(t, t[1:])])
        alone = "".join(c for c in "\t\n\v\f\r" if not any(c in t for t in own if len(t) > 1))
        apart = not any(" " in t.lstrip(" ") for t in own)
        self.words = re.compile(f"[{alone}]| *[^ {alone}]+| +" if apart and alone else "(?s).+")

        spelled = [p[1].replace(SPACE.encode(), b" ") if kind == NORMAL else b"" for p, kind in zip(pieces, kinds)]
        for byte, k in enumerate(self.byte_ids):
            spelled[k] = bytes([byte])
        for k in np.flatnonzero(kinds == UNKNOWN):
            spelled[k] = trainer.get(44, " ⁇ ".encode())
        self.spelled = spelled
        self.spaced = np.array([kind == NORMAL and t.startswith(" ") for t, kind in zip(texts, kinds)])

    def encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of non-empty words, one after the other, and the number of each word's."""
        code = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).astype(np.int64)
        word = np.repeat(np.arange(len(words)), np.fromiter(map(len, words), np.int64, len(words)))
        found = np.searchsorted(self.letters, code)
        made = np.where(self.letters[found] == code, self.letter_ids[found], LOOSE + code)
        near = code[:-1] * LOOSE + code[1:]
        place = np.minimum(np.searchsorted(self.neighbours, near), len(self.neighbours) - 1)
        part = np.cumsum(np.r_[True, (word[1:] != word[:-1]) | (self.neighbours[place] != near)][:len(code)])
        at, ids = np.arange(len(code)), made.copy()
        while len(ids):
            ids, at, part = self._round(ids, at, part, made)
        kept = made >= 0
        ids, sizes = self._bytes(made[kept])
        return ids, np.bincount(word[kept], sizes, len(words)).astype(np.int64)

    def _round(self, ids: np.ndarray, at: np.ndarray, part: np.ndarray,
               made: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Merge the best pair of each part wherever it stands; only parts that had one go on.

        ``at`` is the place of each symbol's first character; ``made`` holds the symbol that
        starts at each character, or -1.
        """
        code = ids[:-1] * 2 * LOOSE + ids[1:]
        rule = np.minimum(np.searchsorted(self.pair_codes, code), len(self.pair_codes) - 1)
        fits = (self.pair_codes[rule] == code) & (part[1:] == part[:-1])
        rank = np.r_[np.where(fits, self.pair_ranks[rule], NEVER), NEVER]
        whole = np.r_[self.pair_wholes[rule], 0]
        first = np.r_[True, part[1:] != part[:-1]]
        starts, own = np.flatnonzero(first), np.cumsum(first) - 1
        now = (rank == np.minimum.reduceat(rank, starts)[own]) & (rank < NEVER)
        # Of pairs that overlap, every second one merges, from the left.
        place = np.arange(len(ids))
        run = np.maximum.accumulate(np.where(now & ~np.r_[False, now[:-1]], place, 0))
        now &= (place - run) % 2 == 0
        before = np.cumsum(now) - now
        alone = np.logical_or.reduceat(now & self.hasty[whole], starts)[own]
        now &= ~alone | (before == before[starts][own])
        ids = np.where(now, whole, ids)
        gone = np.r_[False, now[:-1]]
        made[at[now]], made[at[gone]] = ids[now], -1
        stays = ~gone & np.logical_or.reduceat(now, starts)[own]
        return ids[stays], at[stays], part[stays]

    def _bytes(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of final symbols and how many each has: a loose character is spelled in bytes."""
        loose = symbols >= LOOSE
        sizes = np.ones(len(symbols), np.int64)
        code = symbols[loose] - LOOSE
        sizes[loose] += (code > 0x7F).astype(np.int64) + (code > 0x7FF) + (code > 0xFFFF)
        ids = np.repeat(np.where(loose, -1, symbols), sizes)
        ids[ids < 0] = self.byte_ids[np.frombuffer("".join(map(chr, code)).encode(), np.uint8)]
        return ids, sizes

    def decode(self, ids: pa.Array, table: pa.Array) -> pa.Array:
        """Text of each list of ids, null for null; ``table`` holds the spellings as binary.

        The space that encoding puts before a text goes.  A byte that is part of no character
        becomes U+FFFD.
        """
        lengths = pc.fill_null(pc.list_value_length(ids), 0).to_numpy(zero_copy_only=False)
        borders, flat = np.r_[0, np.cumsum(lengths)], ids.flatten()
        joined = pc.binary_join(pa.ListArray.from_arrays(pa.array(borders, pa.int32()), table.take(flat)), b"")
        tokens = flat.to_numpy(zero_copy_only=False)
        shown = np.flatnonzero(np.array([*map(len, self.spelled)])[tokens])
        lead = np.r_[shown, len(tokens)][np.searchsorted(shown, borders[:-1])]
        spaced = (lead < borders[1:]) & np.r_[self.spaced[tokens], False][lead]
        try:
            texts = joined.cast(pa.string())
        except pa.ArrowInvalid:
            texts = pa.array([t.decode(errors="one by one") for t in joined.to_pylist()], pa.string())
        texts = pc.if_else(pa.array(spaced), pc.utf8_slice_codeunits(texts, 1), texts)
        return pc.if_else(ids.is_null(), pa.scalar(None, pa.string()), texts)


class PieceEncoder:
    """Encodes texts, remembering the words it has seen in this task."""

    def __init__(self, model: Model):
        self.model = model
        self.forget()

    def forget(self) -> None:
        self.known = _Numbers()
        self.flat, self.starts, self.sizes = (np.zeros(0, np.int64) for _ in range(3))

    def encode(self, texts: list[str]) -> pa.Array:
        """One list of ids for each text, from the begin id to the end id."""
        if len(self.known) > CACHED_WORDS:
            self.forget()
        split, number = self.model.words.findall, self.known.__getitem__
        edge = [number("")]  # stands for the ids at both ends of a text
        found = [np.fromiter(map(number, split(" " + t.replace(SPACE, " "))) if t else (), np.int64) for t in texts]
        if fresh := self.known.fresh:
            self.known.fresh = []
            ids, sizes = self.model.encode_words(fresh)
            self.starts = np.r_[self.starts, len(self.flat) + np.cumsum(sizes) - sizes]
            self.flat, self.sizes = np.r_[self.flat, ids], np.r_[self.sizes, sizes]
        words = np.concatenate([part for own in found for part in (edge, own, edge)]).astype(np.int64)
        ids, sizes = _gather(self.flat, self.starts, self.sizes, words)
        ends = np.cumsum([len(own) + 2 for own in found])
        borders = np.r_[0, np.cumsum(sizes)][np.r_[0, ends]]
        # Both edges are empty words so far: put the begin and end ids there.
        ids = np.insert(ids, np.stack([borders[:-1], borders[1:]], 1).ravel(), [self.model.begin, self.model.end] * len(texts))
        return pa.ListArray.from_arrays(pa.array(borders + 2 * np.arange(len(borders)), pa.int32()), pa.array(ids, pa.int32()))


def decode(ids: Column, model: Model) -> Column:
    """Text of an array<int> column of ids; an id outside the model ends the job."""
    @F.arrow_udf("string")
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        table = pa.array(model.spelled, pa.binary())
        for batch in batches:
            yield model.decode(batch, table)

    return run(ids)


def encode_documents(docs: DataFrame, path: str) -> DataFrame:
    """Add ``piece_ids``, begin and end ids included, and ``decoded`` to rows with a ``text``.

    Columns of these two names that the input already has are replaced.  Null and empty texts
    get the begin and end ids alone and an empty string.  Control pieces spelled out in a text
    are ordinary text.
    """
    model = Model(path)
    docs = docs.drop("piece_ids", "decoded")
    schema = StructType([*docs.schema, StructField("piece_ids", ArrayType(IntegerType())), StructField("decoded", StringType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, table = PieceEncoder(model), pa.array(model.spelled, pa.binary())
        for batch in batches:
            at = 0
            for texts in _slices(batch["text"]):
                ids = encoder.encode([t or "" for t in texts.to_pylist()])
                own = batch.slice(at, len(texts))
                yield pa.RecordBatch.from_arrays([*own.columns, ids, model.decode(ids, table)], names=schema.names)
                at += len(texts)

    return docs.mapInArrow(run, schema)


def ids_digest(ids: Column) -> Column:
    """SHA-256 of each list of ids as little-endian unsigned 32-bit integers, in hexadecimal."""
    @F.arrow_udf("string")
    def run(batch: pa.Array) -> pa.Array:
        flat, ends = batch.flatten().to_numpy().astype("<u4"), np.cumsum(pc.list_value_length(batch).to_numpy())
        return pa.array([hashlib.sha256(part.tobytes()).hexdigest() for part in np.split(flat, ends)[:-1]], pa.string())

    return run(ids)


def piece_digests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Id count and SHA-256 digests of the ids and the decoded text of each document."""
    docs = spark.read.parquet(table_path(sf_dir, "documents")).select("doc_id", "text")
    encoded = encode_documents(docs, default_model())
    return encoded.select("doc_id", F.size("piece_ids").cast("long").alias("n_tokens"),
                          ids_digest("piece_ids").alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def default_model() -> str:
    """The SentencePiece model file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
