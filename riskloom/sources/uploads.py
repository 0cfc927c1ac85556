"""Scan of raw scoring uploads: one row per data line, every value as text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from riskloom import config
from riskloom.operators.cleaning import require_columns

UPLOAD_META = ("upload_id", "row_num", "uploaded_at", "received_at", "file_name")
# The 23 attribute columns of an upload line, named as in the raw extract.
UPLOAD_ATTRIBUTES = tuple(c for c in config.RAW_COLUMNS if c not in ("ID", "label"))

UPLOAD_SCHEMA = T.StructType(
    [
        T.StructField("upload_id", T.StringType(), False),
        T.StructField("row_num", T.LongType(), False),
        T.StructField("uploaded_at", T.TimestampType(), False),
        T.StructField("received_at", T.TimestampType(), False),
        T.StructField("file_name", T.StringType(), False),
    ]
    + [T.StructField(name, T.StringType(), True) for name in ("ID",) + UPLOAD_ATTRIBUTES]
    + [T.StructField("label", T.StringType(), True)]
)


def read_uploads(spark: SparkSession, path: str) -> DataFrame:
    """Read raw upload lines with the all-text schema.

    Raises ``ValueError`` naming every column that the files lack; only ``label`` may be missing.
    """
    require_columns(spark.read.parquet(path), [c for c in UPLOAD_SCHEMA.names if c != config.LABEL])
    return spark.read.schema(UPLOAD_SCHEMA).parquet(path)
