"""Scoring texts with a hashed maximum-entropy language model.

A word has a class, given by its last two letters, and a cell within the class, given by its
hash.  Each is chosen by six decisions between halves.  A decision starts from the halves'
shares of the corpus and is shifted by hashed features of the words before: the last one, the
last two, and the last but one by itself.  So they favour words, not just classes.  Words that
share a cell divide its chance by their counts.  Words never seen are spelled out by the
letters' shares of the corpus.

Tasks run gradient steps over their own texts and send back how they changed the weights;
the mean change is applied to all.  Counts of words cover the whole corpus.  The most common
words' counts go to every task; all others are joined.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm.components import stored
from riskloom.llm.textbytes import LOWER, SPACES, text_slices, word_hashes
from riskloom.session import table_path

CLASSES, BINS = 64, 1 << 14
COMMON_WORDS = 1 << 17
ROUNDS, BATCH, RATE = 2, 8_192, np.float32(0.1)
#: Changes of the weights are added up in so many parts.
PARTS = 1024
#: For every class, or cell of one, the six decisions that lead to it (2 and 3 follow 1) and their outcomes.
STEPS = (CLASSES + np.arange(CLASSES))[:, None] >> np.arange(6, 0, -1)
TURNS = (2 * ((CLASSES + np.arange(CLASSES))[:, None] >> np.arange(5, -1, -1) & 1) - 1).astype(np.float32)
SEEDS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9], np.uint64)
END = np.int64(1)  # the hash of the token that ends a text


class Tokens:
    """Tokens of consecutive texts, each followed by an end: hash, class, text and features."""

    def __init__(self, data: np.ndarray, borders: np.ndarray):
        hashes, starts, ends, cuts = word_hashes(data, borders)
        count = np.diff(cuts)
        self.text = np.repeat(np.arange(len(count)), count + 1)
        last = np.cumsum(count + 1) - 1
        word = np.ones(len(self.text), bool)
        word[last] = False
        self.hash = np.full(len(self.text), END, np.int64)
        self.hash[word] = hashes.view(np.int64)
        self.data, self.starts, self.ends = data, starts, ends
        letter = lambda place: LOWER[data[place]].astype(np.int64)
        self.kind = np.zeros(len(self.text), np.int64)
        # What stands before a word of one letter is no part of it.
        before = np.where(ends - starts > 1, letter(ends - 2), 0)
        self.kind[word] = 1 + (letter(ends - 1) * 31 + before * 17) % (CLASSES - 1)
        first = np.zeros(len(self.text), bool)
        first[last[:-1] + 1] = True
        first[:1] = True
        one = np.where(first, 2, np.r_[0, self.hash[:-1]]).astype(np.uint64)
        two = np.where(first, 3, np.r_[0, one[:-1].astype(np.int64)]).astype(np.uint64)
        self.features = [one, two, one * np.uint64(3) + two]
        self.cell = self.kind * CLASSES + (self.hash & (CLASSES - 1))

    def letters(self) -> np.ndarray:
        """How often each byte stands in a word, a space standing for the end of one."""
        found = np.bincount(self.data, minlength=256)
        found[0x61:0x7B] += found[0x41:0x5B]
        found[0x41:0x5B] = found[SPACES] = 0
        found[0x20] = len(self.ends)
        return found

    def spelled(self, place: np.ndarray, logs: np.ndarray) -> np.ndarray:
        """Sum of ``logs`` over the letters and the end of the tokens at the given places; 0 for a text's end."""
        word = np.flatnonzero(self.hash[place] != END)
        own = place[word] - self.text[place[word]]
        sizes = self.ends[own] - self.starts[own]
        first = np.cumsum(sizes) - sizes
        letters = logs[LOWER[self.data[np.repeat(self.starts[own] - first, sizes) + np.arange(sizes.sum())]]]
        total = np.zeros(len(place))
        total[word] = (np.add.reduceat(letters, first) if len(own) else 0) + logs[0x20]
        return total


def shares(counts: np.ndarray) -> np.ndarray:
    """Log odds of every decision by the corpus alone, from the number of tokens in each cell."""
    found = []
    for trees in (1, CLASSES):
        tree = np.zeros((trees, 2 * CLASSES))
        tree[:, CLASSES:] = counts.reshape(trees, CLASSES, -1).sum(2)
        for node in range(CLASSES - 1, 0, -1):
            tree[:, node] = tree[:, 2 * node] + tree[:, 2 * node + 1]
        logs = np.log(np.maximum(tree, 1e-12))
        odds = np.zeros((trees, CLASSES))
        odds[:, 1:] = logs[:, 3::2] - logs[:, 2::2]
        found.append(odds.ravel())
    return np.concatenate(found).astype(np.float32)


def decisions(weights: np.ndarray, odds: np.ndarray, tokens: Tokens, at: int) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """The BATCH tokens from ``at`` on: outcomes, their log odds, and the weights' places by feature."""
    kind, cell = np.divmod(tokens.cell[at:at + BATCH], CLASSES)
    steps, turns = [STEPS.take(x, 0) for x in (kind, cell)], np.hstack([TURNS.take(x, 0) for x in (kind, cell)])
    score = odds.take(np.hstack([steps[0], (1 + kind)[:, None] * CLASSES + steps[1]]))
    places = []
    for k, feature in enumerate(tokens.features):
        feature = feature[at:at + BATCH]
        row = lambda code, seed: (code * seed >> np.uint64(50)).astype(np.int64)[:, None]
        places.append(np.hstack([(row(feature, SEEDS[0]) + k * BINS) * CLASSES + steps[0],
                                 (row(feature + (1 + kind).astype(np.uint64) * SEEDS[2], SEEDS[1]) + (3 + k) * BINS) * CLASSES + steps[1]]))
        score += weights.take(places[-1])
    return turns, np.clip(score * turns, -55, 55), places


def log_chance(weights: np.ndarray, odds: np.ndarray, tokens: Tokens) -> np.ndarray:
    """Log probability of every token's cell after the words before it."""
    return np.concatenate([-np.log((1 + np.exp(-decisions(weights, odds, tokens, at)[1])).prod(1, dtype=np.float64))
                           for at in range(0, len(tokens.cell), BATCH)])


def learn(weights: np.ndarray, odds: np.ndarray, tokens: Tokens, scale: np.ndarray) -> None:
    """One pass of adaptive gradient steps over the tokens, changing the weights in place."""
    for at in range(0, len(tokens.cell), BATCH):
        turns, score, places = decisions(weights, odds, tokens, at)
        slope = turns / (1 + np.exp(score))
        squares, steps = (slope ** 2).ravel(), (RATE * slope).ravel()
        for place in map(np.ravel, places):
            np.add.at(scale, place, squares)
            np.add.at(weights, place, steps / np.sqrt(scale.take(place) + 1))


def letter_logs(share: np.ndarray) -> np.ndarray:
    """Log10 chance of every byte of a word and, at the space, of its end; they add up to 1."""
    possible = ~SPACES
    possible[0x20], possible[0x41:0x5B] = True, False
    chance = np.where(possible, share + 1e-6, 0)
    return np.log10(chance / chance.sum(), out=np.zeros(256), where=possible)


def fit_weights(texts: DataFrame, odds: np.ndarray, rounds: int = ROUNDS) -> tuple[np.ndarray, np.ndarray]:
    """Weights of the features from all rows of ``texts``, by averaged gradient passes, and ``letter_logs``."""
    weights, letters = np.zeros(6 * BINS * CLASSES, np.float32), np.zeros(256)
    for _ in range(rounds):
        sent = texts.sparkSession.sparkContext.broadcast((weights, odds))

        def changes(batches: Iterator[pa.RecordBatch], sent=sent) -> Iterator[pa.RecordBatch]:
            start, odds = sent.value
            # numpy adds at places ten times faster to arrays of its own type object than to copies of unpickled ones.
            own, scale, seen = np.zeros(start.size, np.float32), np.zeros(start.size, np.float32), 0
            own += start
            letters = np.zeros(256)
            for batch in batches:
                for data, borders in text_slices(batch.column(0)):
                    tokens = Tokens(data, borders)
                    learn(own, odds, tokens, scale)
                    seen += len(tokens.cell)
                    letters += tokens.letters()
            if seen:
                # Half precision is enough for a change, and halves what tasks send.  The letters' shares are one more part.
                parts = [*(own - start).astype(np.float16).reshape(PARTS, -1), (letters / max(1, letters.sum())).astype(np.float16)]
                yield pa.RecordBatch.from_arrays([pa.array(range(PARTS + 1)), pa.array([x.tobytes() for x in parts]), pa.array([float(seen)] * (PARTS + 1))],
                                                 names=["part", "change", "seen"])

        def means(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            """Mean change of each part of the weights, a task's change counting by its tokens."""
            sums: dict[int, list] = {}
            for batch in batches:
                for part, change, seen in zip(*(c.to_pylist() for c in batch.columns)):
                    total = sums.setdefault(part, [0.0, 0.0])
                    total[0] = total[0] + np.frombuffer(change, np.float16) * np.float64(seen)
                    total[1] += seen
            for part, (change, seen) in sums.items():
                yield pa.RecordBatch.from_arrays([pa.array([part]), pa.array([(change / seen).astype(np.float32).tobytes()])], names=["part", "change"])

        sent_back = texts.mapInArrow(changes, "part long, change binary, seen double").repartition("part")
        weights = weights.copy()
        for row in sent_back.mapInArrow(means, "part long, change binary").collect():
            change = np.frombuffer(row["change"], np.float32)
            if row["part"] == PARTS:
                letters = change
            else:
                weights.reshape(PARTS, -1)[row["part"]] += change
        sent.unpersist()
    return weights, letter_logs(letters)


def count_words(texts: DataFrame) -> DataFrame:
    """Number of occurrences of every token: word (hash), kind and count."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = [(t.hash, t.kind) for t in (Tokens(*part) for part in text_slices(batch.column(0)))]
            if parts:
                hashes, kinds = map(np.concatenate, zip(*parts))
                words, first, count = np.unique(hashes, return_index=True, return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(words), pa.array(kinds[first]), pa.array(count)], names=["word", "kind", "count"])

    return (texts.mapInArrow(run, "word long, kind long, count long").groupBy("word")
            .agg(F.min("kind").alias("kind"), F.sum("count").alias("count")))


def score_documents(docs: DataFrame, training: Column) -> DataFrame:
    """Log10 probability of every text under the model and under smoothed word frequencies.

    ``training`` marks the rows of ``docs`` to learn from.  Returns doc_id, n_tokens, n_known
    (tokens that occur in training), train_tokens, base_score and score.  Null texts count as
    empty and hold just their end.  Rows that share a doc_id are added up.  Words never seen
    share the probability that words seen once have in training, each by how it is spelled.
    """
    texts = docs.filter(training).select("text")
    counts = stored(count_words(texts), "word-counts")
    total = counts.agg(F.sum("count"), F.count("*"), F.count_if(F.col("count") == 1)).first()
    tokens, words, once = (int(x or 0) for x in total)
    cells = counts.groupBy((F.col("kind") * CLASSES + F.col("word").bitwiseAND(F.lit(CLASSES - 1))).alias("cell")).agg(F.sum("count").alias("n")).toPandas()
    in_cell = np.zeros(CLASSES ** 2)
    in_cell[cells["cell"].to_numpy(np.int64)] = cells["n"]
    odds = shares(in_cell)
    unseen = (once + 1) / (tokens + words + 1)
    common = counts.orderBy(F.desc("count"), "word").limit(COMMON_WORDS).toPandas().sort_values("word")
    spark = docs.sparkSession
    tables = spark.sparkContext.broadcast((
        *fit_weights(texts, odds), odds, np.maximum(in_cell, 1), np.r_[common["word"].to_numpy(np.int64), 2**63 - 1], np.r_[common["count"].to_numpy(np.int64), 0]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Sums over a text's common words, and over each of its rare words, to be joined.

            The former carry any number as their word, so that the join deals them out evenly.
            A rare word's ``base`` is the log of its spelling.
            """
        weights, letters, odds, in_cell, known, count = tables.value
        for batch in batches:
            ids, done = batch.column(0), 0
            for data, borders in text_slices(batch.column(1)):
                t, n = Tokens(data, borders), len(borders) - 1
                chance = log_chance(weights, odds, t) / np.log(10) - np.log10(in_cell[t.cell])
                place = np.searchsorted(known, t.hash)
                found = known[place] == t.hash
                often = np.where(found, count[place], 1)
                sums = lambda x: np.bincount(t.text[found], x[found], n)
                whole = [sums(np.ones(len(often))), sums(np.log10((often + 1) / (tokens + words + 1))),
                         sums(chance + np.log10(often) + np.log10(1 - unseen))]
                order = np.flatnonzero(~found)[np.lexsort([t.hash[~found], t.text[~found]])]
                text, word, own = t.text[order], t.hash[order], chance[order]
                starts = np.flatnonzero(np.r_[True, (text[1:] != text[:-1]) | (word[1:] != word[:-1])]) if len(text) else np.zeros(0, np.int64)
                rare = [np.diff(np.r_[starts, len(text)]).astype(float), t.spelled(order[starts], letters), np.add.reduceat(own, starts) if len(starts) else np.zeros(0)]
                rows = np.r_[np.arange(n), text[starts]]
                yield pa.RecordBatch.from_arrays([
                    ids.slice(done, n).take(pa.array(rows)), pa.array(np.r_[t.hash[np.searchsorted(t.text, np.arange(n))], word[starts]]), pa.array(np.arange(len(rows)) >= n),
                    *(pa.array(np.r_[a, b]) for a, b in zip(whole, rare))], names=["doc_id", "word", "rare", "n", "base", "chance"])
                done += n

    kind = docs.schema["doc_id"].dataType.simpleString()
    parts = docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, word long, rare boolean, n double, base double, chance double")
    joined = parts.join(counts.select("word", F.lit(True).alias("rare"), "count"), ["word", "rare"], "left")
    seen, is_rare = F.col("count").isNotNull(), F.col("rare")
    base = F.when(is_rare, F.col("n") * F.log10((F.coalesce("count", F.lit(0)) + 1) / F.lit(float(tokens + words + 1)))).otherwise(F.col("base"))
    score = (F.when(~is_rare, F.col("chance")).when(seen, F.col("chance") + F.col("n") * (F.log10("count") + F.log10(F.lit(1 - unseen))))
             .otherwise(F.col("n") * (F.col("base") + F.log10(F.lit(unseen)))))
    return joined.groupBy("doc_id").agg(
        F.sum("n").cast("long").alias("n_tokens"), F.sum(F.when(seen | ~is_rare, F.col("n")).otherwise(0.0)).cast("long").alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"), F.sum(base).alias("base_score"), F.sum(score).alias("score"))


def document_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Language-model score of every document, learned from those that are not held out."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    return score_documents(docs, ~held_out).select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
