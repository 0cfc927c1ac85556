"""Language identification in two steps: the language's family, then the language within it.

Linear support vector machines over hashed letter n-grams decide both.  Each family is told
from all others; closely related languages of one family are told apart pair by pair.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm.components import stored
from riskloom.llm.sampling import rows_a_group
from riskloom.llm.textbytes import LOWER, text_slices
from riskloom.session import table_path

UNKNOWN = "und"
#: Languages of each family, by ISO 639-1 code; a language not listed is a family of its own.
FAMILIES = {
    "germanic": "af da de en fy is lb nb nl nn no sv",
    "romance": "ca es fr gl it oc pt ro",
    "slavic": "be bg bs cs hr mk pl ru sk sl sr uk",
    "turkic": "az kk ky tr tt uz",
    "indic": "bn gu hi mr ne pa ur",
}
#: Labelled texts to learn from, per language; more add little to models of this size.
TEXTS_A_LANGUAGE = 500
BINS, SIZES = 1 << 12, (1, 2, 3)
#: Letters of any script count; other ASCII characters are all read as a space.
LETTERS = np.where((LOWER >= 0x80) | ((LOWER >= 0x61) & (LOWER <= 0x7A)), LOWER, 0x20).astype(np.uint32)


def family_of(language: str) -> str:
    return next((f for f, codes in FAMILIES.items() if language in codes.split()), language)


def ngram_bins(data: np.ndarray, borders: np.ndarray) -> Iterator[np.ndarray]:
    """For each n-gram size, the bin of the n-gram at every byte; BINS where the text ends first."""
    letters = np.r_[LETTERS[data], np.zeros(max(SIZES), np.uint32)]
    left = np.repeat(borders[1:], np.diff(borders)) - np.arange(len(data))
    code = np.zeros(len(data), np.uint32)
    for size in range(1, max(SIZES) + 1):
        code = code * np.uint32(257) + letters[size - 1:size - 1 + len(data)]
        if size in SIZES:
            bins = (code * np.uint32(0x9E3779B1) + np.uint32(size * 0x85EBCA6B & 0xFFFFFFFF)) >> np.uint32(20)
            bins[left < size] = BINS
            yield bins.astype(np.int64)


def margins(data: np.ndarray, borders: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Mean over a text's n-grams of the rows of ``weights``, for each text; the last row is the bias."""
    bins = np.stack([*ngram_bins(data, borders)])
    counts = np.zeros((len(borders) - 1, BINS), np.float32)
    for k, (at, to) in enumerate(zip(borders, borders[1:])):
        counts[k] = np.bincount(bins[:, at:to].ravel(), minlength=BINS + 1)[:BINS]
    return counts @ weights[:-1] / np.maximum(np.diff(borders), 1)[:, None] + weights[-1]


def fit_svm(texts: pd.Series, side: np.ndarray, steps: int = 100, penalty: float = 1e-4) -> np.ndarray:
    """Weights of a linear support vector machine with squared hinge loss, sides balanced.

    ``side`` is 1 or -1.  Accelerated gradient descent on mean n-gram counts; returns a
    weight per bin and the bias.
    """
    rows = np.zeros((len(texts), BINS + 1), np.float32)
    for k, text in enumerate(texts):
        data = np.frombuffer(text.encode(), np.uint8)
        for bins in ngram_bins(data, np.array([0, len(data)])):
            rows[k] += np.bincount(bins, minlength=BINS + 1) / max(1, len(data))
    spread = np.sqrt(np.einsum("ij,ij->j", rows, rows)[:BINS] / len(rows)) + 1e-3
    rows[:, :BINS] /= spread
    rows[:, BINS] = np.sqrt(BINS)
    share = np.where(side > 0, 0.5 / max(1, (side > 0).sum()), 0.5 / max(1, (side < 0).sum())).astype(np.float32)
    rate = 1 / (2 * float(share @ np.einsum("ij,ij->i", rows, rows)) + penalty)
    weights = ahead = np.zeros(BINS + 1, np.float32)
    for step in range(steps):
        short = np.maximum(0, 1 - side * (rows @ ahead))
        new = ahead + rate * (2 * (rows.T @ (share * side * short)) - penalty * ahead)
        weights, ahead = new, new + step / (step + 3) * (new - weights)
    weights[BINS] *= np.sqrt(BINS)
    weights[:BINS] /= spread
    return weights.astype(np.float32)


class LanguageModel:
    """Weights of the family and pair machines, one column for each."""

    def __init__(self, languages: list[str], fitted: dict[str, np.ndarray]):
        self.languages = languages
        self.families = sorted({*map(family_of, languages)})
        self.names = sorted(fitted)
        self.weights = np.stack([fitted[n] for n in self.names], 1) if fitted else np.zeros((BINS + 1, 0), np.float32)

    def predict(self, data: np.ndarray, borders: np.ndarray) -> tuple[list[str], np.ndarray]:
        """Language of each text and how sure it is, from 0 to 1."""
        column = dict(zip(self.names, margins(data, borders, self.weights).T))
        count, none = len(borders) - 1, np.zeros(len(borders) - 1)
        sure = lambda margin: 1 / (1 + np.exp(-np.clip(4 * margin, -30, 30)))
        scores = np.stack([column.get(f"family {f}", none) for f in self.families], 1)
        family = scores.argmax(1)
        score = sure(scores.max(1)) if len(self.families) > 1 else np.ones(count)
        language = np.zeros(count, np.int64)
        for k, name in enumerate(self.families):
            own = [n for n in self.languages if family_of(n) == name]
            votes = np.zeros((count, len(own)))
            for i, j in combinations(range(len(own)), 2):
                for_i = sure(column[f"pair {own[i]} {own[j]}"])
                votes[:, i] += for_i / (len(own) - 1)
                votes[:, j] += (1 - for_i) / (len(own) - 1)
            here = family == k
            language[here] = np.array([self.languages.index(n) for n in own])[votes.argmax(1)][here]
            if len(own) > 1:
                score[here] *= votes.max(1)[here]
        return [self.languages[k] for k in language], score


def fit(labelled: DataFrame, texts_a_language: int = TEXTS_A_LANGUAGE) -> LanguageModel:
    """Learn from the ``text`` and non-null ``lang`` of ``texts_a_language`` rows per language.

    The rows are chosen by a hash, so reruns agree; repeated texts count as often as they occur.
    Each machine is fitted in a task of its own.  Rows with a null text or language don't count.
    """
    rows = labelled.filter("text is not null and lang is not null").select("text", "lang")
    chosen = stored(rows_a_group(rows, "lang", texts_a_language), "language-sample")
    languages = sorted(r["lang"] for r in chosen.select("lang").distinct().collect())
    machines = []
    families = sorted({*map(family_of, languages)})
    if len(families) > 1:
        machines += [(f"family {f}", n, 1 if family_of(n) == f else -1) for f in families for n in languages]
    for f in families:
        for a, b in combinations([n for n in languages if family_of(n) == f], 2):
            machines += [(f"pair {a} {b}", a, 1), (f"pair {a} {b}", b, -1)]
    if not machines:
        return LanguageModel(languages, {})
    spark = labelled.sparkSession
    work = chosen.join(F.broadcast(spark.createDataFrame(machines, "machine string, lang string, side int")), "lang")

    def train(part: pd.DataFrame) -> pd.DataFrame:
        part = part.sort_values(["lang", "text"])
        found = fit_svm(part["text"], part["side"].to_numpy(np.float32))
        return pd.DataFrame({"machine": part["machine"].iloc[:1], "weights": [found.tobytes()]})

    fitted = work.groupBy("machine").applyInPandas(train, "machine string, weights binary").collect()
    return LanguageModel(languages, {r["machine"]: np.frombuffer(r["weights"], np.float32) for r in fitted})


def identify(text: Column, model: LanguageModel) -> Column:
    """Language and score of a text column: struct<lang_pred string, score double>.

    A null text and one without any letter are "und", with score 0.
    """
    @F.arrow_udf("lang_pred string, score double")
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            names, scores = [], []
            for data, borders in text_slices(batch):
                found, score = model.predict(data, borders)
                names += found
                scores.append(score)
            yield pa.StructArray.from_arrays(
                [pa.array(names, pa.string()), pa.array(np.concatenate([*scores, np.zeros(0)]))], ["lang_pred", "score"])

    unknown = F.struct(F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"))
    if not model.languages:
        return unknown
    # As if not deterministic: else a filter on the result would run the model a second time.
    found = run.asNondeterministic()(text)
    return F.when(F.coalesce(text.rlike(r"\p{L}"), F.lit(False)), found).otherwise(unknown)


def held_out(docs: DataFrame) -> Column:
    """Whether a document is kept from learning: one in four, by its doc_id."""
    return F.crc32(docs["doc_id"].cast("string")) % 4 == 2


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predicted language of every document, learned from the labelled ones not held out."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    model = fit(docs.filter(~held_out(docs)))
    found = docs.select("doc_id", held_out(docs).alias("held_out"), identify(docs["text"], model).alias("found"))
    return found.select("doc_id", "held_out", "found.lang_pred", "found.score")
