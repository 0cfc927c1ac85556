"""Near-duplicate documents by SimHash fingerprints.

Documents link when their 64-bit fingerprints differ in at most ``max_bits`` bits.  Cut into
max_bits // 2 + 1 segments, at least one segment of such a pair differs in at most one bit.
Each fingerprint is therefore indexed under every segment with every one of its bits left
out in turn; pairs that share such a variant are compared in full.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm.components import connected_components, stored
from riskloom.session import table_path

BITS = 64
HASHES_AT_ONCE = 1 << 16


def fingerprint_of(text: str | None, words: int = 3) -> int:
    """SimHash of a text's word shingles as a signed 64-bit number; 0 without words."""
    found = (text or "").encode().lower().split()  # bytes: A to Z and ASCII white space only
    if not found:
        return 0
    count = max(1, len(found) - words + 1)
    shingles = map(b" ".join, zip(*(found[k:] for k in range(words)))) if len(found) >= words else [b" ".join(found)]
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(42)), "<u8", count)
    ones = np.zeros(BITS, np.int64)
    for at in range(0, count, HASHES_AT_ONCE):
        part = hashes[at:at + HASHES_AT_ONCE].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > count, bitorder="little").view("<i8")[0])


def fingerprint(text: Column, words: int = 3) -> Column:
    """SimHash of a text column as bigint."""
    @F.arrow_udf("long")
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array([fingerprint_of(t.as_py(), words) for t in batch], pa.int64())

    return run(text)


def _variants(prints: DataFrame, max_bits: int) -> DataFrame:
    """Each fingerprint once per bit: the bit's segment without the bit, and its number."""
    segments = max_bits // 2 + 1
    masks = []
    for bit in range(BITS):
        mask = sum(1 << k for k in range(BITS) if k * segments // BITS == bit * segments // BITS and k != bit)
        masks.append(mask - (1 << BITS) if mask >> (BITS - 1) else mask)
    return (prints.withColumn("bit", F.explode(F.sequence(F.lit(0), F.lit(BITS - 1))))
            .withColumn("variant", F.col("fingerprint").bitwiseAND(F.get(F.array(*map(F.lit, masks)), "bit"))))


def _links(prints: DataFrame, max_bits: int) -> DataFrame:
    """First documents of all pairs of fingerprints that differ in at most ``max_bits`` bits."""
    index = _variants(prints, max_bits)
    other = index.select("bit", "variant", F.col("fingerprint").alias("other"), F.col("first").alias("other_first"))
    # Spark takes the 64 rows of each fingerprint for one and would broadcast them all.
    return (index.join(other.hint("merge"), ["bit", "variant"])
            .filter((F.col("fingerprint") < F.col("other"))
                    & (F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("other"))) <= max_bits))
            .select(F.col("first").alias("a"), F.col("other_first").alias("b")))


def near_duplicates(docs: DataFrame, words: int = 3, max_bits: int = 3) -> DataFrame:
    """Fingerprint and component of every document.

    Returns doc_id, fingerprint (bigint) and component_id, the smallest doc_id that can be
    reached over links, for each row of ``docs``.  Null and wordless texts have fingerprint
    0 and link like any other.  Equal fingerprints are compared once, however many
    documents share them.  An empty table gives no rows.
    """
    marked = stored(docs.select("doc_id", fingerprint(F.col("text"), words).alias("fingerprint")), "fingerprints")
    prints = stored(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first")), "distinct-fingerprints")
    groups = connected_components(_links(prints, max_bits))
    # As in the components, neither table may be unpacked in the driver.
    placed = prints.join(groups.hint("merge"), prints["first"] == groups["node"], "left").select(
        "fingerprint", F.coalesce("component", "first").alias("component_id"))
    return marked.join(placed.hint("merge"), "fingerprint").select("doc_id", "fingerprint", "component_id")


def document_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fingerprint, in hexadecimal digits, and near-duplicate group of every document."""
    found = near_duplicates(spark.read.parquet(table_path(sf_dir, "documents")))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def first_documents(docs: DataFrame, words: int = 3, max_bits: int = 3) -> DataFrame:
    """The document with the smallest doc_id of each near-duplicate group, all columns kept.

    Documents without a doc_id are compared with none, and all of them stay.
    """
    named = docs.filter("doc_id is not null")
    keep = near_duplicates(named, words, max_bits).filter("doc_id = component_id").select("doc_id").distinct()
    return named.join(keep, "doc_id", "left_semi").select(*docs.columns).unionByName(docs.filter("doc_id is null"))
