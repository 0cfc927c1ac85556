"""Jobs over raw scoring uploads: intake, quality, encoding and projection."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom import config
from riskloom.operators import features
from riskloom.operators import uploads as U
from riskloom.operators.resent import resent_uploads
from riskloom.session import table_path, work_path
from riskloom.sources import read_uploads, write_table

UPLOADS = "scoring_uploads"


def raw_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw upload lines with the all-text schema."""
    return read_uploads(spark, table_path(data_dir, UPLOADS))


def parsed_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct upload lines, typed, with the names of failing columns."""
    return U.parse_lines(U.distinct_lines(raw_uploads(spark, data_dir)))


def valid_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid typed upload rows (lazy; nothing written)."""
    return U.valid_rows(parsed_uploads(spark, data_dir))


def clean_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse and validate the uploads; write valid rows, quarantine and counts.

    The parsed lines are written once; valid rows, quarantined lines and the
    per-upload counts are then read from that table.
    """
    base = work_path(spark, "uploads")
    lines = U.distinct_lines(raw_uploads(spark, data_dir))
    parsed = write_table(U.parse_lines(lines, raw_values=True), f"{base}/parsed")
    write_table(U.quarantined_lines(parsed), f"{base}/quarantine")
    write_table(U.intake_counts(parsed), f"{base}/intake_counts")
    return write_table(U.valid_rows(parsed), f"{base}/valid")


def upload_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-upload intake monitoring table."""
    return U.upload_quality(raw_uploads(spark, data_dir))


def find_resent_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Uploads that repeat an earlier file under a new identifier."""
    return resent_uploads(raw_uploads(spark, data_dir))


def upload_accounts_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct accounts per upload and overall."""
    return U.upload_accounts_approx(valid_uploads(spark, data_dir))


def training_features(spark: SparkSession, data_dir: str) -> list[str]:
    """Feature list of the encoded account table (from the plan's schema, no job)."""
    from riskloom.plans.accounts import encoded_accounts

    cols = encoded_accounts(spark, data_dir).columns
    return [c for c in cols if c not in (config.ID, config.LABEL)]


def encode_valid(valid: DataFrame, feature_list: list[str]) -> DataFrame:
    """Encoded features of valid upload rows, conformed to the training features.

    Absent one-hot levels are false, extra ones are dropped, and the column
    types equal the training table's.
    """
    encoded = features.engineer_features(valid, keep=("upload_id", "row_num", config.ID,
                                                      config.LABEL))
    present = set(encoded.columns)
    cols = [F.col(c) for c in ("upload_id", "row_num", config.ID, config.LABEL)]
    for f in feature_list:
        if f in present:
            cols.append(F.col(f))
        elif f in config.BOOLEAN_FEATURES:
            cols.append(F.lit(False).alias(f))
        else:
            cols.append(F.lit(0.0).alias(f))
    return encoded.select(cols)


def encode_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid upload rows encoded into exactly the training features."""
    return encode_valid(valid_uploads(spark, data_dir), training_features(spark, data_dir))


def _parse_sql(col: str) -> str:
    return (rf"CASE WHEN regexp_matches({col}, '^[\s\x{{00A0}}]*-?[0-9]+(\.0*)?[\s\x{{00A0}}]*$') "
            rf"THEN TRY_CAST(regexp_extract({col}, '(-?[0-9]+)', 1) AS BIGINT) END")


_ATTRS = ["LIMIT_BAL", "SEX", "EDUCATION", "MARRIAGE", "AGE", "PAY_0", "PAY_2", "PAY_3", "PAY_4",
          "PAY_5", "PAY_6"] + [f"BILL_AMT{m}" for m in range(1, 7)] + [
    f"PAY_AMT{m}" for m in range(1, 7)]


def _typed_sql(source: str) -> str:
    cols = [f"CAST({_parse_sql('ID')} AS VARCHAR) AS ID"]
    for c in _ATTRS:
        cols.append(f"{_parse_sql(c)} AS {'PAY_1' if c == 'PAY_0' else c}")
    label = _parse_sql("label")
    cols.append(f"CAST(CASE WHEN {label} IN (0, 1) THEN {label} END AS INTEGER) AS label")
    return ("SELECT upload_id, row_num, CAST(uploaded_at AS TIMESTAMP) AS uploaded_at, "
            + ", ".join(cols) + f" FROM {source}")


_DECODED = """
SELECT upload_id, row_num, uploaded_at, ID, LIMIT_BAL,
  CASE SEX WHEN 1 THEN 'male' WHEN 2 THEN 'female' END AS SEX,
  CASE EDUCATION WHEN 1 THEN 'graduate school' WHEN 2 THEN 'university'
       WHEN 3 THEN 'high school' WHEN 4 THEN 'others' END AS EDUCATION,
  CASE MARRIAGE WHEN 1 THEN 'married' WHEN 2 THEN 'single' WHEN 3 THEN 'divorce' END AS MARRIAGE,
  AGE, PAY_1, PAY_2, PAY_3, PAY_4, PAY_5, PAY_6, BILL_AMT1, BILL_AMT2, BILL_AMT3, BILL_AMT4,
  BILL_AMT5, BILL_AMT6, PAY_AMT1, PAY_AMT2, PAY_AMT3, PAY_AMT4, PAY_AMT5, PAY_AMT6, label
FROM typed
"""

_VALID_WHERE = " AND ".join(
    f"{c} IS NOT NULL" for c in ["ID", "LIMIT_BAL", "SEX", "EDUCATION", "MARRIAGE", "AGE"]
    + [f"PAY_{m}" for m in range(1, 7)] + [f"BILL_AMT{m}" for m in range(1, 7)]
    + [f"PAY_AMT{m}" for m in range(1, 7)])

# Valid typed lines of the uploads, one per (upload_id, row_num).
CLEAN_UPLOADS_SQL = (
    "WITH lines AS (SELECT * FROM scoring_uploads QUALIFY ROW_NUMBER() OVER "
    "(PARTITION BY upload_id, row_num ORDER BY received_at) = 1), typed AS ("
    + _typed_sql("lines") + "), decoded AS (" + _DECODED + ") SELECT * FROM decoded WHERE "
    + _VALID_WHERE)

UPLOAD_QUALITY_SQL = (
    "WITH lines AS (SELECT * FROM scoring_uploads QUALIFY ROW_NUMBER() OVER "
    "(PARTITION BY upload_id, row_num ORDER BY received_at) = 1), typed AS ("
    + _typed_sql("lines") + "), decoded AS (" + _DECODED + "), flags AS ("
    "SELECT upload_id, row_num, CASE WHEN " + _VALID_WHERE + " THEN 1 ELSE 0 END AS ok, label "
    "FROM decoded), per AS (SELECT upload_id, COUNT(*) AS n_rows, "
    "MIN(CAST(uploaded_at AS TIMESTAMP)) AS uploaded_at, "
    "MAX(epoch_us(received_at) - epoch_us(uploaded_at)) AS d FROM scoring_uploads GROUP BY 1) "
    "SELECT f.upload_id, CAST(MAX(p.n_rows) AS BIGINT) AS rows, CAST(COUNT(*) AS BIGINT) AS lines, "
    "CAST(SUM(ok) AS BIGINT) AS valid, CAST(COUNT(*) - SUM(ok) AS BIGINT) AS quarantined, "
    "CAST(SUM(CASE WHEN ok = 1 AND label IS NOT NULL THEN 1 ELSE 0 END) AS BIGINT) AS labelled, "
    "MAX(p.uploaded_at) AS uploaded_at, CAST(FLOOR(MAX(p.d) / 1000000) AS BIGINT) "
    "AS max_delay_seconds FROM flags f JOIN per p USING (upload_id) GROUP BY f.upload_id")
