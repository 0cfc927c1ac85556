"""Prepare the documents of a corpus for training, stage by stage.

Each stage gets the documents that the one before it kept and returns documents again; the
last returns token ids.  Between stages the documents are written as Parquet to the shared
folder, so that a lost executor costs no more than its current stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm import bpe, language, lines, mixing, simhash
from riskloom.session import table_path, work_path


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Set each document's language from its text; documents without any language go."""
    model = language.fit(docs)
    found = docs.withColumn("lang", language.identify(docs["text"], model)["lang_pred"])
    return found.filter(F.col("lang") != language.UNKNOWN)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take out lines that repeat an earlier line of the corpus."""
    return lines.drop_repeated_lines(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group with nearly equal fingerprints."""
    return simhash.first_documents(docs, words=3, max_bits=3)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or drop documents so that each source comes near its share of all words."""
    labels = spark.read.parquet(table_path(sf_dir, "labels"))
    return mixing.mixed_documents(docs, mixing.label_weights(labels))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every text, with the text they decode to."""
    return bpe.encode_documents(docs, bpe.default_vocabulary())


STAGES = [
    ("identify languages", identify_languages),
    ("drop repeated lines", drop_repeated_lines),
    ("drop near duplicates", drop_near_duplicates),
    ("mix sources", mix),
    ("encode", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a data folder."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES:
        path = work_path(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
