"""Spelling variants: words of a corpus that one edit turns into a far commoner word.

Two words that differ by one edit share the first or the last half of the longer one.  Words
meet under these halves, packed into buckets of bounded size.  A bucket holds, for each
position and letter, the set of its words with that letter there, as bits.  All words are
read against these sets letter by letter: one set of bits follows the words that agree so
far, another those with one error, and shifted positions stand for a letter left out.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.llm.components import stored

BUCKET_WORDS = 8_192
#: 64-bit words of a set matrix worked on at a time, so that it stays in cache.
CHUNK_SETS = 1 << 16
LETTERS = "[A-Za-zÀ-ÿ]+"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def letter_runs(text: Column) -> Column:
    """Maximal runs of Latin letters of a text, A to Z in lower case; none for a null text."""
    return F.coalesce(F.regexp_extract_all(F.translate(text, CAPITALS, CAPITALS.lower()), F.lit(LETTERS), F.lit(0)),
                      F.array().cast("array<string>"))


def count_words(words: DataFrame, least_letters: int = 7, least_count: int = 2) -> DataFrame:
    """Distinct values of ``word`` with their number ``n``; short, rare and null ones are left out."""
    long = words.filter(F.length("word") >= least_letters)
    return long.groupBy("word").agg(F.count("*").alias("n")).filter(F.col("n") >= least_count)


def one_edit(index: np.ndarray, asked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (row of ``asked``, row of ``index``) of words that differ by exactly one edit.

    Words are rows of letter codes from 0.  Those of ``index`` are as long as those of
    ``asked`` (a replaced letter) or one longer (a letter left out).
    """
    shift = index.shape[1] - asked.shape[1]
    codes = np.arange(max(index.max(), asked.max()) + 1)[:, None]

    def sets(position: int) -> np.ndarray:
        """Bits of the index words with each letter at a position."""
        bits = np.packbits(index[:, position] == codes, axis=1, bitorder="little")
        return np.pad(bits, [(0, 0), (0, -bits.shape[1] % 8)]).view(np.uint64)

    step = max(1, CHUNK_SETS // -(-len(index) // 64))
    places = range(0, len(asked), step)
    same = [np.full((len(asked[a:a + step]), -(-len(index) // 64)), 2**64 - 1, np.uint64) for a in places]
    one = [s.copy() if shift else np.zeros_like(s) for s in same]
    after = sets(0)
    for position in range(asked.shape[1]):
        here, after = after, sets(position + 1) if position + 1 < index.shape[1] else None
        for k, a in enumerate(places):
            letter = asked[a:a + step, position]
            agree = here[letter]
            if shift:
                same[k] &= agree
                one[k] = (one[k] & after[letter]) | same[k]
            else:
                one[k] = (one[k] & agree) | (same[k] & ~agree)
                same[k] &= agree
    rows, found = [], []
    for a, bits in zip(places, one):
        row, word = np.nonzero(bits)
        pair, bit = np.nonzero(np.unpackbits(bits[row, word][:, None].view(np.uint8), axis=1, bitorder="little"))
        real = word[pair] * 64 + bit < len(index)
        rows.append(a + row[pair][real])
        found.append((word[pair] * 64 + bit)[real])
    return np.concatenate(rows), np.concatenate(found)


def _letters(words: pd.Series) -> np.ndarray:
    return np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)


def near_in_bucket(rows: pd.DataFrame) -> pd.DataFrame:
    """Near words of one bucket: each word that asks, with its near words in the index, and back if it is shorter."""
    out = [pd.DataFrame({"word": [], "near": [], "near_n": []}).astype({"word": str, "near": str, "near_n": "int64"})]
    for longest, own in rows.groupby("longest"):
        own = own.drop_duplicates(["word", "indexed", "asked"])
        full = own["word"].str.len() == longest
        index = own[full & own["indexed"]]
        for shorter in (False, True):
            asked = own[own["asked"] & (full != shorter)]
            if not len(index) or not len(asked):
                continue
            codes = np.unique(np.concatenate([_letters(index["word"]), _letters(asked["word"])]), return_inverse=True)[1]
            cut = len(index) * longest
            a, b = one_edit(codes[:cut].reshape(len(index), -1), codes[cut:].reshape(len(asked), -1))
            pair = asked.iloc[a], index.iloc[b]
            for left, right in (pair, pair[::-1]) if shorter else (pair,):
                out.append(pd.DataFrame({"word": left["word"].array, "near": right["word"].array, "near_n": right["n"].array}))
    return pd.concat(out)


def near_words(words: DataFrame) -> DataFrame:
    """Pairs ``word``, ``near`` that differ by one edit, in both directions, with near's ``near_n``.

    ``words`` holds each word once, with its count ``n``.
    """
    size = F.length("word")
    sides = F.array(*(F.struct((size + more).alias("longest"), F.lit(first).alias("first"),
                               (F.substring("word", F.lit(1), half) if first else F.right("word", half)).alias("half"))
                      for more in (0, 1) for half in [F.ceil((size + more - 1) / 2).cast("int")] for first in (True, False)))
    key = ["longest", "first", "half"]
    placed = words.select("word", "n", F.explode(sides).alias("side")).select("word", "n", "side.*")
    # A half that very many words share is cut into a grid: each cell reads some words against others.
    counts = placed.groupBy(*key).agg(F.count("*").alias("held")).filter(F.col("held") > BUCKET_WORDS)
    parts = F.coalesce(F.ceil(F.col("held") / BUCKET_WORDS), F.lit(1)).cast("int")
    placed = placed.join(counts, key, "left").withColumn("parts", parts).withColumn("own", F.pmod(F.xxhash64("word"), "parts").cast("int"))
    every = F.sequence(F.lit(0), F.col("parts") - 1)
    cell = lambda row, column, indexed, asked: F.struct(row.alias("row"), column.alias("column"), indexed.alias("indexed"), asked.alias("asked"))
    cells = F.concat(
        F.transform(every, lambda t: cell(F.col("own"), t, F.lit(True), t == F.col("own"))),
        F.transform(F.filter(every, lambda s: s != F.col("own")), lambda s: cell(s, F.col("own"), F.lit(False), F.lit(True))))
    placed = placed.withColumn("cell", F.explode(cells)).select(*key, "word", "n", "cell.*")
    buckets = max(1, -(-4 * words.count() // BUCKET_WORDS))
    bucket = F.pmod(F.xxhash64(*key, "row", "column"), F.lit(buckets))
    found = placed.withColumn("bucket", bucket).groupBy("bucket").applyInPandas(near_in_bucket, "word string, near string, near_n long")
    return found.distinct()


def spelling_variants(words: DataFrame, times: int = 10) -> DataFrame:
    """Each word's likely intended form, for distinct words with their counts ``n``.

    A word's ``form`` is its commonest near word (ties: the smallest in code-point order) if
    that is at least ``times`` as common, else null.  ``root`` follows forms to the last one and
    is the word itself where there is none.  ``n_near`` counts the near words and ``form_n`` is
    the form's count.  Words of any length and any letters count; null words and words without
    a letter are left out.
    """
    words = stored(words.filter(F.length("word") > 0).select("word", "n"), "words")
    best = F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best")
    near = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), best)
    good = -F.col("best.less") >= times * F.col("n")
    found = stored(words.join(near, "word", "left").select(
        "word", F.when(good, F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(good, -F.col("best.less")).alias("form_n")), "forms")
    # Each form is ``times`` commoner than the last, so chains are short; each step doubles their reach.
    most = found.agg(F.max("n")).first()[0] or 1
    roots = found.filter("form is not null").select("word", F.col("form").alias("root"))
    for _ in range(math.ceil(math.log2(1 + math.log(most, max(times, 2))))):
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"))
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
