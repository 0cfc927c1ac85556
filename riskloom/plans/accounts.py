"""Jobs over the labelled account extract: cleaning, encoding, splitting,
profiles.  Each job takes a session and the folder holding the tables and
returns a DataFrame; jobs that publish tables write them to a fresh folder
under the session's shared work folder and return what they wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom import config
from riskloom.functions.codes import level_rank
from riskloom.functions.groups import feature_group
from riskloom.operators import cleaning, features, profiling, splitting
from riskloom.session import table_path, work_path
from riskloom.sources import read_accounts, read_code_book, write_split, write_table
from riskloom.sources.csvfiles import read_training_sets, write_training_sets

ACCOUNTS = "card_accounts"


def raw_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw account extract with its declared schema."""
    return read_accounts(spark, table_path(data_dir, ACCOUNTS))


def cleaned_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned accounts (lazy; nothing written)."""
    return cleaning.clean_accounts(raw_accounts(spark, data_dir))


def encoded_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encoded accounts (lazy; nothing written)."""
    return features.engineer_features(cleaned_accounts(spark, data_dir))


def default_rate_by_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the default rate varies with months of delay in the latest month."""
    clean = cleaned_accounts(spark, data_dir)
    delay = F.when(F.col("PAY_1") > 0, F.col("PAY_1")).otherwise(F.lit(0)).cast("int")
    return clean.groupBy(delay.alias("PAY_1_delay")).agg(
        F.count(F.lit(1)).cast("bigint").alias("clients"),
        F.count_if(F.col(config.LABEL) == 1).cast("bigint").alias("defaults"),
    ).withColumn("default_rate", (F.col("defaults") / F.col("clients")).cast("double"))


DEFAULT_RATE_BY_DELAY_SQL = """
SELECT CAST(CASE WHEN PAY_0 > 0 THEN PAY_0 ELSE 0 END AS INTEGER) AS PAY_1_delay,
       COUNT(*) AS clients,
       SUM(CASE WHEN label = 1 THEN 1 ELSE 0 END) AS defaults,
       SUM(CASE WHEN label = 1 THEN 1 ELSE 0 END) * 1.0 / COUNT(*) AS default_rate
FROM card_accounts
WHERE ID IS NOT NULL AND LIMIT_BAL IS NOT NULL AND SEX IN (1, 2)
  AND EDUCATION IN (1, 2, 3, 4) AND MARRIAGE IN (1, 2, 3) AND AGE IS NOT NULL
  AND PAY_0 IS NOT NULL AND PAY_2 IS NOT NULL AND PAY_3 IS NOT NULL
  AND PAY_4 IS NOT NULL AND PAY_5 IS NOT NULL AND PAY_6 IS NOT NULL
  AND BILL_AMT1 IS NOT NULL AND BILL_AMT2 IS NOT NULL AND BILL_AMT3 IS NOT NULL
  AND BILL_AMT4 IS NOT NULL AND BILL_AMT5 IS NOT NULL AND BILL_AMT6 IS NOT NULL
  AND PAY_AMT1 IS NOT NULL AND PAY_AMT2 IS NOT NULL AND PAY_AMT3 IS NOT NULL
  AND PAY_AMT4 IS NOT NULL AND PAY_AMT5 IS NOT NULL AND PAY_AMT6 IS NOT NULL
  AND label IS NOT NULL
GROUP BY 1
"""

# Cleaned accounts in SQL: the rows a complete decoded extract keeps.
CLEAN_ACCOUNTS_SQL = """
SELECT CAST(ID AS VARCHAR) AS ID, LIMIT_BAL,
       CASE SEX WHEN 1 THEN 'male' WHEN 2 THEN 'female' END AS SEX,
       CASE EDUCATION WHEN 1 THEN 'graduate school' WHEN 2 THEN 'university'
            WHEN 3 THEN 'high school' WHEN 4 THEN 'others' END AS EDUCATION,
       CASE MARRIAGE WHEN 1 THEN 'married' WHEN 2 THEN 'single' WHEN 3 THEN 'divorce' END
         AS MARRIAGE,
       AGE, PAY_0 AS PAY_1, PAY_2, PAY_3, PAY_4, PAY_5, PAY_6,
       BILL_AMT1, BILL_AMT2, BILL_AMT3, BILL_AMT4, BILL_AMT5, BILL_AMT6,
       PAY_AMT1, PAY_AMT2, PAY_AMT3, PAY_AMT4, PAY_AMT5, PAY_AMT6, label
FROM card_accounts
WHERE ID IS NOT NULL AND LIMIT_BAL IS NOT NULL AND SEX IN (1, 2)
  AND EDUCATION IN (1, 2, 3, 4) AND MARRIAGE IN (1, 2, 3) AND AGE IS NOT NULL
  AND PAY_0 IS NOT NULL AND PAY_2 IS NOT NULL AND PAY_3 IS NOT NULL
  AND PAY_4 IS NOT NULL AND PAY_5 IS NOT NULL AND PAY_6 IS NOT NULL
  AND BILL_AMT1 IS NOT NULL AND BILL_AMT2 IS NOT NULL AND BILL_AMT3 IS NOT NULL
  AND BILL_AMT4 IS NOT NULL AND BILL_AMT5 IS NOT NULL AND BILL_AMT6 IS NOT NULL
  AND PAY_AMT1 IS NOT NULL AND PAY_AMT2 IS NOT NULL AND PAY_AMT3 IS NOT NULL
  AND PAY_AMT4 IS NOT NULL AND PAY_AMT5 IS NOT NULL AND PAY_AMT6 IS NOT NULL
  AND label IS NOT NULL
"""


def clean_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the raw extract and write the cleaned table."""
    return write_table(cleaned_accounts(spark, data_dir), work_path(spark, "cleaned"))


def engineer_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the transformed and the encoded tables; return the encoded one."""
    clean = clean_accounts(spark, data_dir)
    write_table(features.transform_features(clean), work_path(spark, "transformed"))
    return write_table(features.engineer_features(clean), work_path(spark, "encoded"))


ENGINEER_FEATURES_SQL = """
WITH c AS (""" + CLEAN_ACCOUNTS_SQL + """)
SELECT ID, label,
  CAST(LIMIT_BAL AS DOUBLE) AS LIMIT_BAL, CAST(AGE AS DOUBLE) AS AGE,
  CAST(BILL_AMT1 AS DOUBLE) AS BILL_AMT1, CAST(BILL_AMT2 AS DOUBLE) AS BILL_AMT2,
  CAST(BILL_AMT3 AS DOUBLE) AS BILL_AMT3, CAST(BILL_AMT4 AS DOUBLE) AS BILL_AMT4,
  CAST(BILL_AMT5 AS DOUBLE) AS BILL_AMT5, CAST(BILL_AMT6 AS DOUBLE) AS BILL_AMT6,
  CAST(PAY_AMT1 AS DOUBLE) AS PAY_AMT1, CAST(PAY_AMT2 AS DOUBLE) AS PAY_AMT2,
  CAST(PAY_AMT3 AS DOUBLE) AS PAY_AMT3, CAST(PAY_AMT4 AS DOUBLE) AS PAY_AMT4,
  CAST(PAY_AMT5 AS DOUBLE) AS PAY_AMT5, CAST(PAY_AMT6 AS DOUBLE) AS PAY_AMT6,
  (BILL_AMT1 + BILL_AMT2 + BILL_AMT3 + BILL_AMT4 + BILL_AMT5 + BILL_AMT6) / 6.0 AS avg_bill,
  PAY_1 = -2 AS PAY_1_no_consumption, PAY_1 = -1 AS PAY_1_paid_duly,
  CAST(GREATEST(PAY_1, 0) AS INTEGER) AS PAY_1_delay,
  PAY_2 = -2 AS PAY_2_no_consumption, PAY_2 = -1 AS PAY_2_paid_duly,
  CAST(GREATEST(PAY_2, 0) AS INTEGER) AS PAY_2_delay,
  PAY_3 = -2 AS PAY_3_no_consumption, PAY_3 = -1 AS PAY_3_paid_duly,
  CAST(GREATEST(PAY_3, 0) AS INTEGER) AS PAY_3_delay,
  PAY_4 = -2 AS PAY_4_no_consumption, PAY_4 = -1 AS PAY_4_paid_duly,
  CAST(GREATEST(PAY_4, 0) AS INTEGER) AS PAY_4_delay,
  PAY_5 = -2 AS PAY_5_no_consumption, PAY_5 = -1 AS PAY_5_paid_duly,
  CAST(GREATEST(PAY_5, 0) AS INTEGER) AS PAY_5_delay,
  PAY_6 = -2 AS PAY_6_no_consumption, PAY_6 = -1 AS PAY_6_paid_duly,
  CAST(GREATEST(PAY_6, 0) AS INTEGER) AS PAY_6_delay,
  SEX = 'female' AS SEX_female, SEX = 'male' AS SEX_male,
  EDUCATION = 'graduate school' AS EDUCATION_graduate_school,
  EDUCATION = 'high school' AS EDUCATION_high_school,
  EDUCATION = 'others' AS EDUCATION_others, EDUCATION = 'university' AS EDUCATION_university,
  MARRIAGE = 'divorce' AS MARRIAGE_divorce, MARRIAGE = 'married' AS MARRIAGE_married,
  MARRIAGE = 'single' AS MARRIAGE_single
FROM c
"""


def build_training_sets(spark: SparkSession, data_dir: str, test_size: float = 0.2,
                        seed: int = splitting.DEFAULT_SPLIT_SEED) -> DataFrame:
    """Cleaned, encoded and split tables, plus the split report.

    Returns the encoded rows with ``split``, read back from the folder that
    holds them partitioned by side.
    """
    encoded = engineer_features(spark, data_dir)
    split = splitting.stratified_split(encoded, test_size, seed)
    written = write_split(split, work_path(spark, "split"))
    write_table(splitting.class_balance(written), work_path(spark, "split-report"))
    return written


def training_split(spark: SparkSession, data_dir: str, test_size: float = 0.2,
                   seed: int = splitting.DEFAULT_SPLIT_SEED) -> DataFrame:
    """The written split (encoded rows with ``split``) that model jobs start from."""
    encoded = write_table(encoded_accounts(spark, data_dir), work_path(spark, "encoded"))
    split = splitting.stratified_split(encoded, test_size, seed)
    return write_split(split, work_path(spark, "split"))


def reload_training_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the training sets as CSV files and read them back with all types restored.

    The variants with principal components and with selected features, both chosen on the
    training rows, are stored and read back likewise.
    """
    from riskloom.operators import pca, selection

    split = training_split(spark, data_dir)
    train = split.where(F.col("split") == "train")
    names = [c for c in split.columns if c not in (config.ID, config.LABEL, "split")]
    information = selection.information(train.select(config.LABEL, *names), config.SCALED_FEATURES, config.BOOLEAN_FEATURES)
    chosen = [f for f, _, _ in selection.mrmr_select(information)]
    projection = pca.fit_pca(train, names).projection()
    key = [config.ID, config.LABEL, "split"]
    variants = {"original": split, "pca": projection.transform(split).select(*key, *projection.output_columns()),
                "mrmr": split.select(*key, *chosen)}
    base = work_path(spark, "training-files")
    for name, rows in variants.items():
        write_training_sets(rows, f"{base}/{name}")
    reloaded = {name: read_training_sets(spark, f"{base}/{name}") for name in variants}
    for name, rows in reloaded.items():
        if dict(rows.dtypes) != dict(variants[name].dtypes):
            raise ValueError(f"the {name} training sets came back with other types")
    return reloaded["original"]


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and class shares on each side of the stratified split."""
    return splitting.expected_balance(encoded_accounts(spark, data_dir))


def stratified_folds(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Stratified fold of every training row."""
    split = training_split(spark, data_dir)
    train = split.where(F.col("split") == "train").drop("split")
    folds = splitting.stratified_folds(train, k)
    return folds.select(config.ID, config.LABEL, "fold")


def standardize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encoded rows with the 21 numeric features z-scored by population statistics."""
    from riskloom.operators.scaling import ZScoreScaler

    encoded = encoded_accounts(spark, data_dir)
    model = ZScoreScaler(inputCols=list(config.SCALED_FEATURES)).fit(encoded)
    model.write().save(work_path(spark, "scaler"))
    scaled = model.transform(encoded)
    return scaled.select(config.ID, config.LABEL, *config.SCALED_FEATURES,
                         *config.BOOLEAN_FEATURES)


def ordinal_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documented rank of each cleaned row's education and marital-status level.

    Ranks come from the code book's ``level_order`` for the row's code (one
    row per attribute and code), by a broadcast join: the code book has a
    fixed size of a few dozen rows.  The documented order fills in where the
    code book has no rank.
    """
    clean = cleaned_accounts(spark, data_dir)
    book = read_code_book(spark, table_path(data_dir, "code_book")).dropDuplicates(
        ["attribute", "code"])

    def code_of(attribute: str) -> F.Column:
        pairs = sorted(config.CODE_LEVELS[attribute].items())
        mapping = F.create_map(*[x for code, level in pairs for x in (F.lit(level), F.lit(code))])
        return F.try_element_at(mapping, F.col(attribute)).alias(f"_{attribute}_code")

    def ranks(attribute: str) -> DataFrame:
        return F.broadcast(book.where(F.col("attribute") == attribute).select(
            F.col("code").alias(f"_{attribute}_code"),
            F.col("level_order").cast("int").alias(f"_{attribute}_book")))

    rows = clean.select(config.ID, "EDUCATION", "MARRIAGE", code_of("EDUCATION"),
                        code_of("MARRIAGE"))
    joined = (rows.join(ranks("EDUCATION"), "_EDUCATION_code", "left")
              .join(ranks("MARRIAGE"), "_MARRIAGE_code", "left"))
    return joined.select(
        config.ID, "EDUCATION",
        F.coalesce("_EDUCATION_book", level_rank("EDUCATION", "EDUCATION")).alias("EDUCATION_rank"),
        "MARRIAGE",
        F.coalesce("_MARRIAGE_book", level_rank("MARRIAGE", "MARRIAGE")).alias("MARRIAGE_rank"),
    )


def feature_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reporting group of each encoded feature name."""
    encoded = encoded_accounts(spark, data_dir)
    names = [c for c in encoded.columns if c not in (config.ID, config.LABEL)]
    frame = spark.createDataFrame([(n,) for n in names], "feature string")
    return frame.select("feature", feature_group("feature").alias("feature_group"))


def schema_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Position, type and non-null count of each raw column."""
    return profiling.schema_profile(raw_accounts(spark, data_dir))


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing values per column after undocumented codes become missing."""
    return profiling.null_profile(cleaning.decode_accounts(raw_accounts(spark, data_dir)))


def dropped_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows before and after cleaning."""
    return profiling.dropped_rows(cleaning.decode_accounts(raw_accounts(spark, data_dir)))


def distinct_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct levels of each category column of the cleaned accounts."""
    return profiling.distinct_profile(cleaned_accounts(spark, data_dir))


def value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and share of each level of each category column."""
    return profiling.value_counts(cleaned_accounts(spark, data_dir))


def lump_rare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Level counts with levels rarer than 1% merged into 'others'."""
    return profiling.lump_rare(profiling.value_counts(cleaned_accounts(spark, data_dir)))


def target_rate_by_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label shares within each level of the nine category columns."""
    return profiling.target_rate_by_level(cleaned_accounts(spark, data_dir))


def crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Level by label counts of the nine category columns."""
    return profiling.crosstab(cleaned_accounts(spark, data_dir))


def sample_rows(spark: SparkSession, data_dir: str, n: int = 200, seed: int = 42) -> DataFrame:
    """An exact-size reproducible sample of raw rows."""
    return profiling.sample_rows(raw_accounts(spark, data_dir), n, seed)


def preview(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The first raw rows in account-number order."""
    return profiling.preview(raw_accounts(spark, data_dir), n)


_CATEGORY_COLUMNS = ["SEX", "EDUCATION", "MARRIAGE"] + [f"PAY_{m}" for m in range(1, 7)]
_LEVELS_LONG = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS feature, CAST({c} AS VARCHAR) AS level, label FROM c"
    for c in _CATEGORY_COLUMNS + ["label"])

VALUE_COUNTS_SQL = "WITH c AS (" + CLEAN_ACCOUNTS_SQL + "), l AS (" + _LEVELS_LONG + """)
SELECT feature, level, CAST(COUNT(*) AS BIGINT) AS count,
       COUNT(*) * 1.0 / SUM(COUNT(*)) OVER (PARTITION BY feature) AS share
FROM l GROUP BY feature, level
"""

LUMP_RARE_SQL = "WITH c AS (" + CLEAN_ACCOUNTS_SQL + "), l AS (" + _LEVELS_LONG + """),
v AS (SELECT feature, level, COUNT(*) AS n,
             COUNT(*) * 1.0 / SUM(COUNT(*)) OVER (PARTITION BY feature) AS share
      FROM l GROUP BY feature, level),
r AS (SELECT feature, CASE WHEN share < 0.01 THEN 'others' ELSE level END AS level, SUM(n) AS n
      FROM v GROUP BY 1, 2)
SELECT feature, level, CAST(n AS BIGINT) AS count, n * 1.0 / SUM(n) OVER (PARTITION BY feature) AS share
FROM r
"""

DISTINCT_PROFILE_SQL = "WITH c AS (" + CLEAN_ACCOUNTS_SQL + "), l AS (" + _LEVELS_LONG + """)
SELECT feature, CAST(COUNT(DISTINCT level) AS BIGINT) AS n_distinct,
       list_sort(list(DISTINCT level)) AS levels
FROM l GROUP BY feature
"""

_ASSOC_LONG = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS feature, CAST({c} AS VARCHAR) AS level, label FROM c"
    for c in _CATEGORY_COLUMNS)

CROSSTAB_SQL = "WITH c AS (" + CLEAN_ACCOUNTS_SQL + "), l AS (" + _ASSOC_LONG + """)
SELECT feature, level, CAST(SUM(CASE WHEN label = 0 THEN 1 ELSE 0 END) AS BIGINT) AS label_0,
       CAST(SUM(CASE WHEN label = 1 THEN 1 ELSE 0 END) AS BIGINT) AS label_1
FROM l GROUP BY feature, level
"""

TARGET_RATE_BY_LEVEL_SQL = "WITH c AS (" + CLEAN_ACCOUNTS_SQL + "), l AS (" + _ASSOC_LONG + """),
t AS (SELECT feature, level, SUM(CASE WHEN label = 0 THEN 1 ELSE 0 END) AS n0,
             SUM(CASE WHEN label = 1 THEN 1 ELSE 0 END) AS n1 FROM l GROUP BY 1, 2)
SELECT feature, level, 0 AS label, CAST(n0 AS BIGINT) AS count, n0 * 1.0 / (n0 + n1) AS share FROM t
UNION ALL
SELECT feature, level, 1, CAST(n1 AS BIGINT), n1 * 1.0 / (n0 + n1) FROM t
"""

_RAW = ["ID", "LIMIT_BAL", "SEX", "EDUCATION", "MARRIAGE", "AGE", "PAY_0", "PAY_2", "PAY_3",
        "PAY_4", "PAY_5", "PAY_6"] + [f"BILL_AMT{m}" for m in range(1, 7)] + [
    f"PAY_AMT{m}" for m in range(1, 7)] + ["label"]
_CLEAN_NAMES = ["PAY_1" if c == "PAY_0" else c for c in _RAW]

NULL_PROFILE_SQL = """WITH d AS (
  SELECT ID, LIMIT_BAL, CASE WHEN SEX IN (1, 2) THEN SEX END AS SEX,
         CASE WHEN EDUCATION IN (1, 2, 3, 4) THEN EDUCATION END AS EDUCATION,
         CASE WHEN MARRIAGE IN (1, 2, 3) THEN MARRIAGE END AS MARRIAGE, AGE, PAY_0 AS PAY_1,
         PAY_2, PAY_3, PAY_4, PAY_5, PAY_6, BILL_AMT1, BILL_AMT2, BILL_AMT3, BILL_AMT4,
         BILL_AMT5, BILL_AMT6, PAY_AMT1, PAY_AMT2, PAY_AMT3, PAY_AMT4, PAY_AMT5, PAY_AMT6, label
  FROM card_accounts)
""" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, CAST(COUNT(*) - COUNT({c}) AS BIGINT) AS missing FROM d"
    for c in _CLEAN_NAMES)

DROPPED_ROWS_SQL = """
SELECT CAST(b AS BIGINT) AS rows_before, CAST(a AS BIGINT) AS rows_after,
       CAST(b - a AS BIGINT) AS rows_removed, (b - a) * 1.0 / b AS removed_share
FROM (SELECT (SELECT COUNT(*) FROM card_accounts) AS b,
             (SELECT COUNT(*) FROM (""" + CLEAN_ACCOUNTS_SQL + """)) AS a)
"""

PREVIEW_SQL = "SELECT * FROM card_accounts ORDER BY " + ", ".join(
    f"{c} ASC NULLS FIRST" for c in _RAW) + " LIMIT 5"

CLASS_BALANCE_SQL = """WITH c AS (""" + CLEAN_ACCOUNTS_SQL + """),
k AS (SELECT label, COUNT(*) AS nc FROM c GROUP BY label),
t AS (SELECT CAST(CEIL(0.2 * SUM(nc)) AS BIGINT) AS t, SUM(nc) AS n FROM k),
q AS (SELECT label, nc, (t.t * nc) // t.n AS base, (t.t * nc) % t.n AS rem, t.t, t.n FROM k, t),
r AS (SELECT label, nc, base + CASE WHEN ROW_NUMBER() OVER (ORDER BY rem DESC, label)
                                     <= t - SUM(base) OVER () THEN 1 ELSE 0 END AS test FROM q)
SELECT 'test' AS split, CAST(label AS INTEGER) AS label, CAST(test AS BIGINT) AS rows,
       test * 1.0 / SUM(test) OVER () AS share FROM r
UNION ALL
SELECT 'train', CAST(label AS INTEGER), CAST(nc - test AS BIGINT),
       (nc - test) * 1.0 / SUM(nc - test) OVER () FROM r
"""

FEATURE_GROUPS_SQL = """
SELECT feature, CASE
  WHEN feature LIKE '%PAY_1%' OR feature LIKE '%PAY_2%' OR feature LIKE '%PAY_3%'
    OR feature LIKE '%PAY_4%' OR feature LIKE '%PAY_5%' OR feature LIKE '%PAY_6%' THEN
    CASE WHEN feature LIKE '%delay%' THEN 'Payment_Delays'
         WHEN feature LIKE '%paid_duly%' THEN 'On_Time_Payments'
         WHEN feature LIKE '%no_consumption%' THEN 'No_Consumption' ELSE 'Payment_Status' END
  WHEN feature LIKE 'SEX\\_%' ESCAPE '\\' THEN 'Gender'
  WHEN feature LIKE 'EDUCATION\\_%' ESCAPE '\\' THEN 'Education'
  WHEN feature LIKE 'MARRIAGE\\_%' ESCAPE '\\' THEN 'Marital_Status'
  WHEN feature IN ('LIMIT_BAL', 'AGE') THEN 'Demographics_Basic'
  WHEN feature LIKE 'BILL_AMT%' THEN 'Bill_Amounts'
  WHEN feature LIKE 'PAY_AMT%' THEN 'Payment_Amounts'
  WHEN feature = 'avg_bill' THEN 'Derived_Features' ELSE 'Other' END AS feature_group
FROM (SELECT UNNEST(['LIMIT_BAL', 'AGE', 'BILL_AMT1', 'BILL_AMT2', 'BILL_AMT3', 'BILL_AMT4',
  'BILL_AMT5', 'BILL_AMT6', 'PAY_AMT1', 'PAY_AMT2', 'PAY_AMT3', 'PAY_AMT4', 'PAY_AMT5',
  'PAY_AMT6', 'avg_bill', 'PAY_1_no_consumption', 'PAY_1_paid_duly', 'PAY_1_delay',
  'PAY_2_no_consumption', 'PAY_2_paid_duly', 'PAY_2_delay', 'PAY_3_no_consumption',
  'PAY_3_paid_duly', 'PAY_3_delay', 'PAY_4_no_consumption', 'PAY_4_paid_duly', 'PAY_4_delay',
  'PAY_5_no_consumption', 'PAY_5_paid_duly', 'PAY_5_delay', 'PAY_6_no_consumption',
  'PAY_6_paid_duly', 'PAY_6_delay', 'SEX_female', 'SEX_male', 'EDUCATION_graduate_school',
  'EDUCATION_high_school', 'EDUCATION_others', 'EDUCATION_university', 'MARRIAGE_divorce',
  'MARRIAGE_married', 'MARRIAGE_single']) AS feature)
"""

ORDINAL_LEVELS_SQL = "WITH c AS (" + CLEAN_ACCOUNTS_SQL + """)
SELECT c.ID, c.EDUCATION,
       CAST(CASE c.EDUCATION WHEN 'high school' THEN 1 WHEN 'university' THEN 2
            WHEN 'graduate school' THEN 3 WHEN 'others' THEN 4 END AS INTEGER) AS EDUCATION_rank,
       c.MARRIAGE,
       CAST(CASE c.MARRIAGE WHEN 'single' THEN 1 WHEN 'married' THEN 2 WHEN 'divorce' THEN 3 END
            AS INTEGER) AS MARRIAGE_rank
FROM c
"""
