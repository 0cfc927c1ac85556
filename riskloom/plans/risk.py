"""Credit-risk jobs around the classifiers: scorecards and their reasons, calibrated
probabilities, scores held against later outcomes, and moves between repayment states.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskloom import config
from riskloom.operators import evaluation as E
from riskloom.operators import models as M
from riskloom.operators.bayes import GaussianBayesModel, class_moments
from riskloom.operators.calibration import calibration_curve, held_out_scores
from riskloom.operators.outcomes import with_next_outcome
from riskloom.operators.scorecard import explained_scores, scorecard
from riskloom.operators.splitting import stratified_folds
from riskloom.plans.accounts import CLEAN_ACCOUNTS_SQL, cleaned_accounts, encoded_accounts, training_split
from riskloom.plans.uploads import encode_uploads, valid_uploads
from riskloom.session import table_path, work_path
from riskloom.sources import read_code_book, write_table

FEATURES = list(config.FEATURES)


def _bayes_pipeline(moments: dict) -> PipelineModel:
    """Naive Bayes from class moments, behind the stages that encode raw rows."""
    return PipelineModel([M.AccountEncoder(), M.FeatureAligner(inputCols=FEATURES), GaussianBayesModel.of(moments, FEATURES)])


def build_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a scorecard from all accounts and save it as a table."""
    rows = write_table(encoded_accounts(spark, data_dir), work_path(spark, "encoded"))
    return write_table(scorecard(rows), work_path(spark, "scorecard"))


def explain_scores(spark: SparkSession, data_dir: str, card_path: str | None = None) -> DataFrame:
    """Score every valid uploaded line with a saved scorecard and show what its score is made of.

    Without ``card_path`` a scorecard is built from the accounts first.
    """
    card = spark.read.parquet(card_path) if card_path else build_scorecard(spark, data_dir)
    scores = explained_scores(encode_uploads(spark, data_dir), card, ("upload_id", "row_num", config.ID))
    return write_table(scores, work_path(spark, "explained-scores"))


def calibrate_scores(spark: SparkSession, data_dir: str, folds: int = 5) -> DataFrame:
    """Naive Bayes scores of the test rows, turned into probabilities that match default rates.

    The curve is fitted to scores that each training row gets from a model of the other folds.
    The saved pipeline encodes, scores and calibrates raw rows.
    """
    split = training_split(spark, data_dir)
    train, test = (split.where(F.col("split") == side).drop("split") for side in ("train", "test"))
    folded = write_table(stratified_folds(train, folds), work_path(spark, "folds"), partition_by=("fold",))
    curve = calibration_curve(held_out_scores(folded, folds, FEATURES))
    model = PipelineModel([*_bayes_pipeline(class_moments(train, FEATURES)).stages, curve])
    model.write().save(work_path(spark, "calibrated-naive-bayes"))
    return model.transform(test).select(
        config.ID, config.LABEL, F.col("probability").alias("raw_probability"), F.col("calibrated").alias("probability"),
        (F.col("calibrated") > 0.5).cast("int").alias("prediction"))


def monitor_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well the scores of each month's uploads predicted the outcomes uploaded later.

    The scorings with a known outcome are written with their probability and that outcome.
    """
    model = _bayes_pipeline(class_moments(encoded_accounts(spark, data_dir), FEATURES))
    # Stored first: the join below would otherwise carry the parsing of every value in its conditions.
    valid = write_table(valid_uploads(spark, data_dir), work_path(spark, "valid-uploads"))
    rows = write_table(with_next_outcome(valid), work_path(spark, "scorings"))
    day = F.date_from_unix_date(F.floor(F.unix_micros("uploaded_at") / 86_400_000_000).cast("int"))  # in UTC
    month = F.date_format(day, "yyyy-MM").alias("month")
    scored = M.score(model, rows.where(F.col(config.LABEL).isNotNull()),
                     keep=("upload_id", "row_num", "uploaded_at", config.ID, config.LABEL))
    matched = write_table(scored.select("*", month), work_path(spark, "scores-with-outcomes"))
    counts = rows.groupBy(month).agg(F.count("*").alias("scorings"), F.count(config.LABEL).alias("matched"))
    means = matched.groupBy("month").agg(F.avg("probability").alias("mean_probability"))
    quality = E.segment_metrics(matched, {"month": F.col("month")}).withColumnRenamed("level", "month")
    return counts.join(means, "month", "left").join(quality, "month", "left").select(
        "month", "scorings", "matched", F.col("actual_rate").alias("default_rate"), "mean_probability",
        F.coalesce("precision", F.lit(0.0)).alias("precision"), F.coalesce("recall", F.lit(0.0)).alias("recall"), "roc_auc")


def roll_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """How accounts move between repayment states from one month to the next.

    ``month`` is the number of the later month, 1 for the latest.  ``share`` is that of the
    accounts that were in the earlier state.
    """
    moves = F.array(*(F.struct(F.lit(n).alias("month"), F.col(f"PAY_{n + 1}").cast("bigint").alias("from_code"),
                               F.col(f"PAY_{n}").cast("bigint").alias("to_code")) for n in config.MONTHS[:-1]))
    counts = cleaned_accounts(spark, data_dir).select(F.inline(moves)).groupBy("month", "from_code", "to_code").agg(
        F.count("*").alias("accounts"))
    levels = read_code_book(spark, table_path(data_dir, "code_book")).where("attribute = 'PAY'").groupBy(
        F.col("code").cast("bigint").alias("code")).agg(F.max("level").alias("level"))
    named = lambda side: levels.select(F.col("code").alias(f"{side}_code"), F.col("level").alias(f"{side}_level"))
    leaving = F.sum("accounts").over(Window.partitionBy("month", "from_code"))
    return counts.withColumn("share", F.col("accounts") / leaving).join(named("from"), "from_code", "left").join(
        named("to"), "to_code", "left").select("month", "from_code", "to_code", "from_level", "to_level", "accounts", "share")


ROLL_RATES_SQL = "WITH c AS (" + CLEAN_ACCOUNTS_SQL + "), moves AS (" + " UNION ALL ".join(
    f"SELECT {n} AS month, PAY_{n + 1} AS from_code, PAY_{n} AS to_code FROM c" for n in config.MONTHS[:-1]) + """),
counts AS (SELECT month, from_code, to_code, COUNT(*) AS accounts FROM moves GROUP BY ALL),
levels AS (SELECT code, MAX(level) AS level FROM code_book WHERE attribute = 'PAY' GROUP BY code)
SELECT CAST(month AS INTEGER) AS month, CAST(from_code AS BIGINT) AS from_code, CAST(to_code AS BIGINT) AS to_code,
       f.level AS from_level, t.level AS to_level, accounts,
       accounts / SUM(accounts) OVER (PARTITION BY month, from_code) AS share
FROM counts LEFT JOIN levels f ON f.code = from_code LEFT JOIN levels t ON t.code = to_code
"""
