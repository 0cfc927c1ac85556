"""BPE encoding and decoding of text columns, exact to the vocabulary's own merge order.

A word is first cut greedily into the longest tokens of the vocabulary.  Such a guess is
the true encoding exactly when every adjacent pair of its tokens is compatible, that is,
when merging would never have joined symbols across their border.  The border checks of
all new words of a batch run together in numpy; only words that fail one are merged
symbol by symbol.

Vocabulary files are the JSON files of the ``tokenizers`` library with an end-of-word
suffix.  The file is read where the job is started; tasks receive its tables.
"""

from __future__ import annotations

import json
import os
import re
import unicodedata
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

from riskloom.session import table_path

NEVER = 2**60
CACHED_WORDS = 500_000
SLICE_BYTES = 1_000_000
# White space in the vocabulary's sense: str.split() also splits at the controls 1C to 1F.
SPACE = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]+")
CONTROLS = re.compile("[\x1c-\x1f]")


def byte_letters() -> list[str]:
    """The printable character that stands for each byte in vocabulary files.

    Bytes that print as Latin-1 stand for themselves, the others follow from U+0100 on.
    """
    shown = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    hidden = iter(range(0x100, 0x200))
    return [chr(b if b in shown else next(hidden)) for b in range(256)]


class Vocabulary:
    """Token tables of one vocabulary file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        model = spec["model"]
        self.suffix = model["end_of_word_suffix"] or ""
        self.ids: dict[str, int] = model["vocab"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.pattern = spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        size = max([*self.ids.values(), *self.special.values()]) + 1
        self.tokens = [""] * size
        for token, i in [*self.ids.items(), *self.special.items()]:
            self.tokens[i] = token
        rules: dict[int, tuple[int, int]] = {}
        self.left, self.right = np.arange(size), np.arange(size)
        self.born = np.full(size, -1, np.int64)
        for rank, pair in enumerate(model["merges"]):
            a, b = pair.split(" ") if isinstance(pair, str) else pair
            whole = self.ids[a + b]
            rules[self.ids[a] * size + self.ids[b]] = (rank, whole)
            if self.born[whole] < 0:
                self.left[whole], self.right[whole] = self.ids[a], self.ids[b]
                self.born[whole] = rank
        self.pair_codes = np.array(sorted(rules), np.int64)
        self.pair_ranks, self.pair_wholes = np.array([rules[c] for c in sorted(rules)], np.int64).T.copy()
        letters = byte_letters()
        self.inner = np.array([self.ids[c] for c in letters])
        self.last = np.array([self.ids[c + self.suffix] for c in letters])
        # A token that its own text does not merge into can never stand in an encoding.
        byte = {c: b for b, c in enumerate(letters)}
        spelled = [bytes(map(byte.get, t.removesuffix(self.suffix))) for t in self.ids]
        ended = np.array([t.endswith(self.suffix) for t in self.ids])
        merged, sizes = self.merge(spelled, ended)
        starts = np.cumsum(sizes) - sizes
        ids = np.array([*self.ids.values()])
        real = (sizes == 1) & (merged[starts] == ids)
        self.proposed = {t: i for (t, i), ok in zip(self.ids.items(), real) if ok}
        #: Length of the longest token that starts with these two letters.
        self.reach: dict[str, int] = {}
        for t in self.proposed:
            body = len(t.removesuffix(self.suffix))
            self.reach[t[:2]] = max(body, self.reach.get(t[:2], 1))

    def merge(self, words: list[bytes], ended: np.ndarray | bool = True) -> tuple[np.ndarray, np.ndarray]:
        """Exact encodings of non-empty words, one after the other, and their sizes.

        Each step applies to every word its own rule of lowest rank, the leftmost pair first.
        """
        sizes = np.array([len(w) for w in words], np.int64)
        text = np.frombuffer(b"".join(words), np.uint8)
        ids, ends = self.inner[text], np.cumsum(sizes) - 1
        ids[ends] = np.where(ended, self.last[text[ends]], ids[ends])
        word = np.repeat(np.arange(len(words)), sizes)
        out, at = [], []
        while len(ids):
            rank, whole = self._rule(ids[:-1], ids[1:])
            rank = np.r_[np.where(word[1:] == word[:-1], rank, NEVER), NEVER]
            first = np.r_[True, word[1:] != word[:-1]]
            lowest = np.minimum.reduceat(rank, np.flatnonzero(first))[np.cumsum(first) - 1]
            now = ((rank == lowest) & (rank < np.r_[NEVER, rank[:-1]]))[:-1]
            ids[:-1][now] = whole[now]
            stay = np.r_[True, ~now]
            more = np.zeros(len(words), bool)
            more[word[:-1][now]] = True
            ids, word = ids[stay], word[stay]
            more = more[word]
            out.append(ids[~more])
            at.append(word[~more])
            ids, word = ids[more], word[more]
        order = np.argsort(np.concatenate([*at, word]), kind="stable")
        owner = np.concatenate([*at, word])
        return np.concatenate([*out, ids])[order], np.bincount(owner, minlength=len(words))

    def _rule(self, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank of the rule that joins each pair, NEVER if there is none, and its token."""
        code = a * len(self.tokens) + b
        found = np.minimum(np.searchsorted(self.pair_codes, code), len(self.pair_codes) - 1)
        return np.where(self.pair_codes[found] == code, self.pair_ranks[found], NEVER), self.pair_wholes[found]

    def guess(self, word: str) -> list[int]:
        """Longest-match tokens of a word spelled in byte letters."""
        token, reach, suffix, out = self.proposed.get, self.reach.get, self.suffix, []
        at, end = 0, len(word)
        while at < end:
            to = at + reach(word[at:at + 2], 1)
            if to >= end:
                to = end
                if (found := token(word[at:] + suffix)) is not None:
                    out.append(found)
                    break
                to -= 1
            while (found := token(word[at:to])) is None:
                to -= 1
            out.append(found)
            at = to
        return out

    def compatible(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether merging keeps the border between tokens ``a`` and ``b``, pair by pair.

        Walks back in time along both sides of the border.  At each step the two symbols
        that touch it would have merged if their rule comes before the rules that absorbed
        them into their own tokens; equal rules apply from the left.
        """
        good = np.ones(len(a), bool)
        at = np.arange(len(a))
        gone_a, gone_b = np.full(len(a), NEVER), np.full(len(a), NEVER)
        while len(at):
            rank, _ = self._rule(a, b)
            bad = (rank < gone_a) & (rank <= gone_b) & (rank < NEVER)
            good[at[bad]] = False
            born_a, born_b = self.born[a], self.born[b]
            go = ~bad & ((born_a >= 0) | (born_b >= 0))
            step_a = born_a > born_b
            gone_a, gone_b = np.where(step_a, born_a, gone_a)[go], np.where(step_a, gone_b, born_b)[go]
            a, b = np.where(step_a, self.right[a], a)[go], np.where(step_a, b, self.left[b])[go]
            at = at[go]
        return good

    def encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of non-empty words, one after the other, and the number of each word's."""
        letters = byte_letters()
        guesses = [self.guess(w if w.isascii() and w.isprintable() else
                              "".join([letters[b] for b in w.encode()])) for w in words]
        sizes = np.fromiter(map(len, guesses), np.int64, len(words))
        flat = np.fromiter(chain.from_iterable(guesses), np.int64)
        owner = np.repeat(np.arange(len(words)), sizes)
        inside = owner[1:] == owner[:-1]
        failed = np.zeros(len(words), bool)
        failed[owner[1:][inside][~self.compatible(flat[:-1][inside], flat[1:][inside])]] = True
        merged, exact = self.merge([words[k].encode() for k in np.flatnonzero(failed)])
        kept = ~failed[owner]
        order = np.argsort(np.r_[owner[kept], np.repeat(np.flatnonzero(failed), exact)], kind="stable")
        sizes[failed] = exact
        return np.r_[flat[kept], merged][order], sizes


class Encoder:
    """Encodes texts, remembering the words it has seen in this task."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self.pieces = regex.compile(vocabulary.pattern)
        self.split_special = re.compile("(" + "|".join(map(re.escape, vocabulary.special)) + ")")
        self.forget()

    def forget(self) -> None:
        self.known = _Numbers()
        self.flat, self.starts, self.sizes = (np.zeros(0, np.int64) for _ in range(3))

    def _chunks(self, text: str) -> Iterable[str]:
        if "<" in text and self.vocabulary.special:
            parts = self.split_special.split(text)
            if len(parts) > 1:
                for k, part in enumerate(parts):
                    # Odd parts are special tokens; the mark keeps them from ordinary words.
                    yield from [" " + part] if k % 2 else self._plain(part)
                return
        yield from self._plain(text)

    @staticmethod
    def _plain(text: str) -> list[str]:
        return [c for c in SPACE.split(text) if c] if CONTROLS.search(text) else text.split()

    def _learn(self) -> None:
        """Encode the chunks seen for the first time."""
        new = self.known.fresh
        self.known.fresh = []
        words, owner, special = _Numbers(), [], {}
        for k, chunk in enumerate(new):
            if chunk[0] == " ":
                special[k] = self.vocabulary.special[chunk[1:]]
                continue
            # Sigma is lowered without regard to its place in the word.
            text = chunk.lower() if chunk.isascii() else (
                unicodedata.normalize("NFC", chunk).replace("Σ", "σ").lower())
            found = [text] if text.isascii() and text.isalpha() else self.pieces.findall(text)
            owner += [k] * len(found)
            words.order += map(words.__getitem__, found)
        ids, sizes = self.vocabulary.encode_words(words.fresh)
        flat, lengths = _gather(ids, np.cumsum(sizes) - sizes, sizes, np.array(words.order, np.int64))
        total = np.bincount(np.array(owner, np.int64), lengths, len(new)).astype(np.int64)
        for k, token in special.items():
            flat = np.insert(flat, total[:k].sum(), token)
            total[k] = 1
        self.starts = np.r_[self.starts, len(self.flat) + np.cumsum(total) - total]
        self.flat, self.sizes = np.r_[self.flat, flat], np.r_[self.sizes, total]

    def encode(self, texts: list[str]) -> pa.Array:
        """One list of token ids for each text."""
        if len(self.known) > CACHED_WORDS:
            self.forget()
        number = self.known.__getitem__
        found = [np.fromiter(map(number, self._chunks(t)), np.int64) for t in texts]
        if self.known.fresh:
            self._learn()
        chunks = np.concatenate([*found, np.zeros(0, np.int64)])
        ids, sizes = _gather(self.flat, self.starts, self.sizes, chunks)
        borders = np.r_[0, np.cumsum(sizes)][np.cumsum([0, *map(len, found)])]
        return pa.ListArray.from_arrays(pa.array(borders, pa.int32()), pa.array(ids, pa.int32()))


class _Numbers(dict):
    """Numbers keys in the order of their first use and lists the new ones."""

    def __init__(self):
        super().__init__()
        self.fresh: list[str] = []
        self.order: list[int] = []

    def __missing__(self, key: str) -> int:
        self[key] = n = len(self)
        self.fresh.append(key)
        return n


def _gather(flat: np.ndarray, starts: np.ndarray, sizes: np.ndarray,
            rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The runs of ``flat`` that belong to ``rows``, one after the other, and their sizes."""
    sizes = sizes[rows]
    ends = np.cumsum(sizes)
    return flat[np.repeat(starts[rows] - ends + sizes, sizes) + np.arange(sizes.sum())], sizes


def _slices(texts: pa.Array) -> Iterator[pa.Array]:
    """Runs of rows that hold about SLICE_BYTES of text, or one longer text."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False))
    at = 0
    while at < len(texts):
        done = ends[at - 1] if at else 0
        to = max(at + 1, int(np.searchsorted(ends, done + SLICE_BYTES, "right")))
        yield texts.slice(at, to - at)
        at = to


def spelled(ids: pa.Array, table: pa.Array) -> pa.Array:
    """Text of each list of token ids: their spellings, joined by one space; null for null."""
    lengths = pc.fill_null(pc.list_value_length(ids), 0).to_numpy(zero_copy_only=False)
    borders = pa.array(np.r_[0, np.cumsum(lengths)], pa.int32())
    joined = pc.binary_join(pa.ListArray.from_arrays(borders, table.take(ids.flatten())), " ")
    return pc.if_else(ids.is_null(), pa.scalar(None, pa.string()), joined)


def decode(ids: Column, vocabulary: Vocabulary) -> Column:
    """Text of an array<int> column of token ids; an id outside the vocabulary ends the job."""
    tokens = vocabulary.tokens

    @F.arrow_udf("string")
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        table = pa.array(tokens, pa.string())
        for batch in batches:
            yield spelled(batch, table)

    return run(ids)


def encode_documents(docs: DataFrame, path: str) -> DataFrame:
    """Add ``token_ids`` and the text they decode to, ``decoded``, to rows with a ``text``.

    Columns of these two names that the input already has are replaced.  Null and empty
    texts get an empty list and an empty string.  Special tokens spelled out in a text are
    read as those tokens.
    """
    vocabulary = Vocabulary(path)
    docs = docs.drop("token_ids", "decoded")
    schema = StructType([*docs.schema, StructField("token_ids", ArrayType(IntegerType())), StructField("decoded", StringType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, table = Encoder(vocabulary), pa.array(vocabulary.tokens, pa.string())
        for batch in batches:
            at = 0
            for texts in _slices(batch["text"]):
                ids = encoder.encode([t or "" for t in texts.to_pylist()])
                own = batch.slice(at, len(texts))
                yield pa.RecordBatch.from_arrays([*own.columns, ids, spelled(ids, table)], names=schema.names)
                at += len(texts)

    return docs.mapInArrow(run, schema)


def token_digests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Token count and SHA-256 digests of the ids and the decoded text of each document."""
    docs = spark.read.parquet(table_path(sf_dir, "documents")).select("doc_id", "text")
    return digests(encode_documents(docs, default_vocabulary()))


def digests(encoded: DataFrame) -> DataFrame:
    """Digests of rows with doc_id, token_ids and decoded; ids are joined by one space."""
    ids = F.array_join(F.col("token_ids").cast("array<string>"), " ")
    return encoded.select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(ids, 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def default_vocabulary() -> str:
    """The word-level vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
