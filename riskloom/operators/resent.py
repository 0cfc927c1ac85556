"""Upload files that were sent again under a new identifier."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.sources.uploads import UPLOAD_ATTRIBUTES

FILE = ["lines", "mark_1", "mark_2"]


def resent_uploads(lines: DataFrame) -> DataFrame:
    """Each upload that holds the same file as an earlier one, with the earliest of them.

    Two uploads hold the same file if they have the same line numbers and equal text in every
    value of each line; null differs from empty text.  ``lines`` are raw upload lines, of
    which repeats count once.  A file is compared by its number of lines and 128 bits of
    combined line hashes, so no upload is ever gathered in one place.
    """
    values = [part for c in ("ID", *UPLOAD_ATTRIBUTES, "label") for part in (F.col(c).isNull(), F.col(c))]
    marks = F.struct(*(F.xxhash64(F.lit(seed), "row_num", *values).alias(f"mark_{seed}") for seed in (1, 2)))
    distinct = lines.select("upload_id", "row_num", "uploaded_at", marks.alias("marks")).groupBy(
        "upload_id", "row_num").agg(F.min("marks").alias("marks"), F.min("uploaded_at").alias("uploaded_at"))
    uploads = distinct.groupBy("upload_id").agg(
        F.count("*").alias("lines"), F.bit_xor("marks.mark_1").alias("mark_1"),
        F.bit_xor("marks.mark_2").alias("mark_2"), F.min("uploaded_at").alias("uploaded_at"))
    originals = uploads.groupBy(*FILE).agg(
        F.min(F.struct("uploaded_at", "upload_id")).alias("original"), F.count("*").alias("uploads")
    ).filter("uploads > 1").select(*FILE, F.col("original.upload_id").alias("original_upload_id"))
    return uploads.join(originals, FILE).filter("upload_id <> original_upload_id").select(
        "upload_id", "original_upload_id", "lines", "uploaded_at")
