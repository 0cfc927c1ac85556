"""Toxicity of whole texts by a small recurrent network.

Each word enters as the sum of an embedding of its own and the mean embedding of its letter
trigrams.  Gated recurrent units read a window of words in both directions, attention pools
their states, and a logistic unit gives the window's score.  Windows overlap by half and
cover the whole text; the highest score counts.

A label says that a text is toxic, not where.  Training starts from the words' log-odds in
toxic and other texts and takes the window of each text in which they are highest.
"""

from __future__ import annotations

from collections.abc import Iterator
from copy import copy

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskloom.llm.components import stored
from riskloom.llm.sampling import rows_a_group
from riskloom.llm.textbytes import LOWER, text_slices, word_hashes
from riskloom.session import table_path

#: Labelled texts to learn from, for each label.
TEXTS_A_LABEL = 2_000
#: Letters they may hold together, for each label.
LETTERS_A_LABEL = 50_000_000
WINDOW, STEP = 64, 32
WORD_BINS, LETTER_BINS, WIDTH, STATE = 1 << 15, 1 << 12, 8, 8
BREAKS = ~(((LOWER >= 0x61) & (LOWER <= 0x7A)) | (LOWER >= 0x80))
TOXIC_FROM = 0.3


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * x)


class Words:
    """Words of consecutive texts: their bins, and those of their letter trigrams."""

    def __init__(self, data: np.ndarray, borders: np.ndarray):
        hashes, self.starts, ends, self.borders = word_hashes(data, borders, BREAKS)
        self.bins = (hashes & np.uint64(WORD_BINS - 1)).astype(np.int64)
        letters = np.r_[np.where(BREAKS[data], 0, LOWER[data]), 0, 0].astype(np.uint32)
        code = (letters[:-2] * np.uint32(257) + letters[1:-1]) * np.uint32(257) + letters[2:]
        self.letters = ((code * np.uint32(0x9E3779B1)) >> np.uint32(20)).astype(np.int64)
        self.sizes = ends - self.starts
        self.ends = ends

    def only(self, place: np.ndarray) -> Words:
        """The words at the given places, one after the other."""
        part = copy(self)
        part.sizes, part.bins = self.sizes[place], self.bins[place]
        part.ends = np.cumsum(part.sizes)
        part.starts = part.ends - part.sizes
        part.letters = self.letters[np.repeat(self.starts[place] - part.starts, part.sizes) + np.arange(part.sizes.sum())]
        return part

    def windows(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """First word, number of words and text of every window; an empty text has one without words."""
        sizes = np.diff(self.borders)
        count = 1 + np.maximum(0, -(-(sizes - WINDOW) // STEP))
        text = np.repeat(np.arange(len(sizes)), count)
        place = np.arange(len(text)) - np.repeat(np.cumsum(count) - count, count)
        return self.borders[text] + STEP * place, np.minimum(WINDOW, sizes[text] - STEP * place), text


class Network:
    """Weights of the network, with its forward pass and gradients."""

    def __init__(self, odds: np.ndarray, seed: int = 3):
        random = np.random.default_rng(seed)
        draw = lambda *shape, scale=0.3: random.normal(0, scale, shape).astype(np.float32)
        self.weights = {"word": draw(WORD_BINS, WIDTH, scale=0.01), "letter": draw(LETTER_BINS, WIDTH, scale=0.01),
                        "attend": draw(2 * STATE), "out": draw(2 * STATE), "bias": np.zeros(1, np.float32)}
        self.weights["word"][:, 0] = odds
        for way in "fb":
            self.weights |= {f"{way}x": draw(WIDTH, 3 * STATE), f"{way}h": draw(STATE, 3 * STATE),
                             f"{way}0": np.zeros(3 * STATE, np.float32)}

    def inputs(self, words: Words) -> np.ndarray:
        """Input vector of every word."""
        if not len(words.bins):
            return np.zeros((0, WIDTH), np.float32)
        edges = np.stack([words.starts, words.ends], 1).ravel()
        letters = np.vstack([self.weights["letter"][words.letters], np.zeros((1, WIDTH), np.float32)])
        return self.weights["word"][words.bins] + np.add.reduceat(letters, edges)[::2] / words.sizes[:, None].astype(np.float32)

    def read(self, x: np.ndarray, way: str) -> tuple[np.ndarray, list]:
        """States of one direction over x (steps, windows, width), and what its gradient needs."""
        w, n = self.weights, STATE
        given = x @ w[way + "x"] + w[way + "0"]
        states, kept, h = np.zeros((len(x), x.shape[1], n), np.float32), [], np.zeros((x.shape[1], n), np.float32)
        for t in range(len(x)) if way == "f" else reversed(range(len(x))):
            own = h @ w[way + "h"]
            gates = sigmoid(given[t, :, :2 * n] + own[:, :2 * n])
            z, r = gates[:, :n], gates[:, n:]
            new = np.tanh(given[t, :, 2 * n:] + r * own[:, 2 * n:])
            kept.append((t, h, z, r, new, own[:, 2 * n:]))
            h = new + z * (h - new)
            states[t] = h
        return states, kept

    def forward(self, x: np.ndarray, mask: np.ndarray) -> tuple[np.ndarray, tuple]:
        """Logit of each window; mask (steps, windows) marks real words."""
        (forth, kept_f), (back, kept_b) = self.read(x, "f"), self.read(x, "b")
        h = np.concatenate([forth, back], 2)
        weight = np.where(mask, np.exp(np.clip(h @ self.weights["attend"], -30, 30)), 0)
        weight = weight / np.maximum(weight.sum(0), 1e-30)
        pooled = (weight[:, :, None] * h).sum(0)
        return pooled @ self.weights["out"] + self.weights["bias"], (x, h, weight, pooled, kept_f, kept_b)

    def gradients(self, slope: np.ndarray, cache: tuple) -> tuple[dict, np.ndarray]:
        """Gradients of the weights and of the inputs, from that of the logits."""
        x, h, weight, pooled, kept_f, kept_b = cache
        w, n = self.weights, STATE
        found = {"out": pooled.T @ slope, "bias": slope.sum(keepdims=True)}
        to_pooled = slope[:, None] * w["out"]
        to_weight = (h * to_pooled).sum(2)
        to_score = weight * (to_weight - (weight * to_weight).sum(0))
        found["attend"] = np.einsum("tb,tbn->n", to_score, h)
        to_h = weight[:, :, None] * to_pooled + to_score[:, :, None] * w["attend"]
        to_x = np.zeros_like(x)
        for way, kept, part in (("f", kept_f, to_h[:, :, :n]), ("b", kept_b, to_h[:, :, n:])):
            to_given, to_own = np.zeros((*x.shape[:2], 3 * n), np.float32), np.zeros((n, 3 * n), np.float32)
            carry = np.zeros_like(part[0])
            for t, before, z, r, new, own in reversed(kept):
                now = part[t] + carry
                to_new = now * (1 - z) * (1 - new * new)
                to_gates = np.concatenate([now * (before - new) * z * (1 - z), to_new * own * r * (1 - r), to_new * r], 1)
                to_given[t] = np.concatenate([to_gates[:, :2 * n], to_new], 1)
                to_own += before.T @ to_gates
                carry = now * z + to_gates @ w[way + "h"].T
            found |= {way + "h": to_own, way + "x": np.einsum("tbi,tbj->ij", x, to_given), way + "0": to_given.sum((0, 1))}
            to_x += to_given @ w[way + "x"].T
        return found, to_x

    def logits(self, words: Words, first: np.ndarray, size: np.ndarray) -> np.ndarray:
        """Logit of each of the given windows."""
        place, mask = _places(first, size, 0)
        x = np.zeros((*place.shape, WIDTH), np.float32)
        x[mask] = self.inputs(words.only(place[mask]))
        return self.forward(x, mask)[0]

    def score(self, data: np.ndarray, borders: np.ndarray) -> np.ndarray:
        """Highest window score of each text, from 0 to 1."""
        words = Words(data, borders)
        x = np.vstack([self.inputs(words), np.zeros((1, WIDTH), np.float32)])
        first, size, text = words.windows()
        best = np.zeros(len(borders) - 1)
        for at in range(0, len(first), 2_000):
            place, mask = _places(first[at:at + 2_000], size[at:at + 2_000], len(x) - 1)
            np.maximum.at(best, text[at:at + 2_000], sigmoid(self.forward(x[place], mask)[0]))
        return best


def _places(first: np.ndarray, size: np.ndarray, none: int) -> tuple[np.ndarray, np.ndarray]:
    """Word at each step of each window, ``none`` after its end, and where there is one."""
    step = np.arange(WINDOW)[:, None]
    mask = step < size
    return np.where(mask, first + step, none), mask


def _summed(bins: np.ndarray, rows: np.ndarray, count: int) -> np.ndarray:
    """Sum of the rows of each bin."""
    return np.stack([np.bincount(bins, column, count) for column in rows.T], 1).astype(np.float32)


def train(texts: list[str], toxic: np.ndarray, steps: int = 200, batch: int = 256, rate: float = 0.01) -> Network:
    """Fit the network to texts and their 0/1 labels by about ``steps`` steps of Adam."""
    epochs = -(-steps // max(1, len(texts) // batch))
    encoded = [t.encode() for t in texts]
    words = Words(np.frombuffer(b"".join(encoded), np.uint8), np.cumsum([0, *map(len, encoded)]))
    owner = np.repeat(np.arange(len(texts)), np.diff(words.borders))
    seen = np.unique(owner * WORD_BINS + words.bins)
    counts = [np.bincount(seen % WORD_BINS, toxic[seen // WORD_BINS] == label, WORD_BINS) for label in (0, 1)]
    share = [(c + 1) / (max(1, (toxic == label).sum()) + 2) for label, c in enumerate(counts)]
    odds = np.where(counts[0] + counts[1] >= 5, np.clip(np.log(share[1] / share[0]), -3, 3), 0).astype(np.float32)
    network = Network(odds)

    first, size, text = words.windows()
    padded = np.r_[np.where(odds > 1, odds, 0)[words.bins], 0]
    place, _ = _places(first, size, len(words.bins))
    order = np.lexsort([-padded[place].sum(0), text])
    chosen = order[np.r_[True, text[order][1:] != text[order][:-1]]]
    weight = np.where(toxic == 1, 0.15 / max(1, (toxic == 1).sum()), 0.85 / max(1, (toxic == 0).sum())) * len(toxic)
    moments = {k: [np.zeros_like(v), np.zeros_like(v)] for k, v in network.weights.items()}
    random, step = np.random.default_rng(5), 0
    for epoch in range(epochs):
        if epoch == epochs // 2:  # from now on each text's worst window by the network itself
            scores = np.concatenate([network.logits(words, first[k:k + 2_000], size[k:k + 2_000]) for k in range(0, len(first), 2_000)])
            order = np.lexsort([-scores, text])
            chosen = order[np.r_[True, text[order][1:] != text[order][:-1]]]
        for part in np.array_split(random.permutation(chosen), max(1, len(chosen) // batch)):
            place, mask = _places(first[part], size[part], len(words.bins))
            read = words.only(place[mask])
            x = np.zeros((*place.shape, WIDTH), np.float32)
            x[mask] = network.inputs(read)
            logit, cache = network.forward(x, mask)
            slope = ((sigmoid(logit) - toxic[text[part]]) * weight[text[part]] / len(part)).astype(np.float32)
            found, to_x = network.gradients(slope, cache)
            found["word"] = _summed(read.bins, to_x[mask], WORD_BINS)
            found["letter"] = _summed(read.letters, np.repeat(to_x[mask] / read.sizes[:, None], read.sizes, 0), LETTER_BINS)
            step += 1
            for name, g in found.items():
                m, v = moments[name]
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                network.weights[name] -= rate * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.999 ** step)) + 1e-8)
    return network


def fit(labelled: DataFrame, texts_a_label: int = TEXTS_A_LABEL, letters_a_label: int = LETTERS_A_LABEL) -> Network:
    """Learn from the ``text`` and 0/1 ``toxic`` of ``texts_a_label`` rows for each label.

    The rows are chosen by a hash, so reruns agree; repeated texts count as often as they occur.
    Of these rows, the first are taken that hold ``letters_a_label`` letters together.  Rows
    with a null in either column don't count; without any rows all texts score alike.
    """
    rows = labelled.filter("text is not null and toxic in (0, 1)").select("text", "toxic")
    before = Window.partitionBy("toxic").orderBy(F.xxhash64("text"), "text").rowsBetween(Window.unboundedPreceding, 0)
    chosen = rows_a_group(rows, "toxic", texts_a_label).withColumn("letters", F.sum(F.length("text")).over(before))
    chosen = chosen.filter(F.col("letters") <= letters_a_label).select("text", "toxic").toPandas().sort_values(["text", "toxic"])
    return train([*chosen["text"]], chosen["toxic"].to_numpy(np.int64)) if len(chosen) else Network(np.zeros(WORD_BINS, np.float32))


def labelled_texts(docs: DataFrame, labels: DataFrame, texts_a_label: int = TEXTS_A_LABEL) -> DataFrame:
    """``text`` and ``toxic`` of at most ``texts_a_label`` documents for each label.

    They are chosen by doc_id before any text is read, so that no other text is moved.
    """
    known = labels.filter("toxic in (0, 1)").select("doc_id", "toxic").join(docs.select("doc_id"), "doc_id", "left_semi")
    # Two labels: at most twice ``texts_a_label`` rows are broadcast.
    return docs.join(F.broadcast(rows_a_group(known, "toxic", texts_a_label)), "doc_id").select("text", "toxic")


def toxicity(text: Column, network: Network) -> Column:
    """Toxicity of a text column from 0 to 1; null and empty texts score like a window without words."""
    @F.arrow_udf("double")
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array(np.concatenate([*(network.score(*part) for part in text_slices(batch)), np.zeros(0)]))

    return run.asNondeterministic()(text)


def document_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labelled ones that are not held out."""
    docs, labels = (spark.read.parquet(table_path(sf_dir, t)) for t in ("documents", "labels"))
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    network = fit(stored(labelled_texts(docs.filter(~held_out).select("doc_id", "text"), labels), "labelled-texts"))
    return docs.select("doc_id", held_out.alias("held_out"), toxicity(F.col("text"), network).alias("score")).withColumn(
        "predicted", (F.col("score") >= TOXIC_FROM).cast("int"))
