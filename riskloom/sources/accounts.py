"""Scans of the labelled account extract and the code book.

The extract is read with an explicit schema, so a file with drifted types
fails at planning time instead of silently changing the results.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskloom import config
from riskloom.functions.parsing import parse_integer_text
from riskloom.operators.cleaning import require_columns

_INT_COLUMNS = {"SEX", "EDUCATION", "MARRIAGE", "label"}

ACCOUNT_SCHEMA = T.StructType(
    [
        T.StructField(name, T.IntegerType() if name in _INT_COLUMNS else T.LongType(), True)
        for name in config.RAW_COLUMNS
    ]
)

CODE_BOOK_SCHEMA = T.StructType(
    [
        T.StructField("attribute", T.StringType(), False),
        T.StructField("code", T.IntegerType(), False),
        T.StructField("level", T.StringType(), True),
        T.StructField("level_order", T.IntegerType(), True),
        T.StructField("description", T.StringType(), False),
    ]
)


def read_accounts(spark: SparkSession, path: str) -> DataFrame:
    """Read the raw account extract (Parquet) with its declared schema.

    Raises ``ValueError`` naming every declared column that the files lack; the schema
    alone would fill it with NULL.
    """
    require_columns(spark.read.parquet(path), config.RAW_COLUMNS)
    return spark.read.schema(ACCOUNT_SCHEMA).parquet(path)


def read_accounts_csv(spark: SparkSession, path: str, banner: bool = False) -> DataFrame:
    """Read the account extract from CSV text.

    Every field is read as text and parsed like an uploaded one, so 50000.0 is
    50000 and a junk value becomes NULL instead of failing the job.  With ``banner=True`` the
    file carries one title line above the real header; that line is read as
    the header and the real header line is filtered out as data.
    """
    text_schema = T.StructType([T.StructField(f.name, T.StringType(), True)
                                for f in ACCOUNT_SCHEMA.fields])
    raw = spark.read.schema(text_schema).option("header", True).csv(path)
    if banner:
        raw = raw.where(F.col("ID").isNull() | (F.trim(F.col("ID")) != F.lit("ID")))
    return raw.select(
        [parse_integer_text(f.name).try_cast(f.dataType).alias(f.name)
         for f in ACCOUNT_SCHEMA.fields]
    )


def read_code_book(spark: SparkSession, path: str) -> DataFrame:
    """Read the documented category codes."""
    return spark.read.schema(CODE_BOOK_SCHEMA).parquet(path)
