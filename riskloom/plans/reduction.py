"""Dimension reduction and feature selection jobs over the encoded accounts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom import config
from riskloom.functions.groups import feature_group
from riskloom.operators import pca as P
from riskloom.operators import selection as S
from riskloom.operators.features import transform_features
from riskloom.operators.neighborinfo import neighbour_information
from riskloom.plans.accounts import cleaned_accounts, encoded_accounts, training_split
from riskloom.session import work_path
from riskloom.sources import write_table

NUMERIC_FEATURES = config.SCALED_FEATURES
DISCRETE_FEATURES = config.BOOLEAN_FEATURES


def _features(df: DataFrame) -> list[str]:
    return [c for c in df.columns if c not in (config.ID, config.LABEL, "split")]


def account_pca(spark: SparkSession, data_dir: str) -> tuple[DataFrame, P.PCAFit]:
    """Encoded accounts and the PCA fit over all of them, straight from the scan."""
    encoded = encoded_accounts(spark, data_dir)
    return encoded, P.fit_pca(encoded, _features(encoded))


def pca_project(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of every encoded account on the components reaching 80% of variance.

    Writes the PC1..PCk variant and saves the scaling-and-projection stage.
    """
    encoded, fit = account_pca(spark, data_dir)
    stage = fit.projection()
    stage.write().save(work_path(spark, "pca-stage"))
    wide = write_table(stage.transform(encoded), work_path(spark, "pca-variant"))
    return P.long_scores(wide, [config.ID, config.LABEL], stage.output_columns())


def pca_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.variance_table(spark, account_pca(spark, data_dir)[1])


def pca_choose_k(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.choose_k_table(spark, account_pca(spark, data_dir)[1])


def pca_loadings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loadings of the first five components; also written as a feature x component file."""
    loadings = P.loadings_table(spark, account_pca(spark, data_dir)[1])
    wide = loadings.groupBy("feature").pivot("component", list(range(1, 6))).agg(
        F.first("loading"))
    write_table(wide.select("feature", *[F.col(str(j)).alias(f"PC{j}") for j in range(1, 6)]),
                work_path(spark, "pca-loadings"), fmt="csv")
    return loadings


def pca_top_loadings(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.top_loadings(P.loadings_table(spark, account_pca(spark, data_dir)[1]))


def pca_signed_contributors(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.signed_contributors(P.loadings_table(spark, account_pca(spark, data_dir)[1]))


def _groups(spark: SparkSession, features: list[str]) -> DataFrame:
    frame = spark.createDataFrame([(f,) for f in features], "feature string")
    return frame.select("feature", feature_group("feature").alias("feature_group"))


def pca_group_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    fit = account_pca(spark, data_dir)[1]
    return P.group_stats(P.loadings_table(spark, fit), _groups(spark, fit.features))


def pca_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.feature_importance(P.loadings_table(spark, account_pca(spark, data_dir)[1]))


def project_uploads_pca(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encoded upload rows scored with the account extract's PCA fit."""
    from riskloom.plans.uploads import encode_uploads

    fit = account_pca(spark, data_dir)[1]
    stage = fit.projection()
    scores = stage.transform(encode_uploads(spark, data_dir))
    return P.long_scores(scores, ["upload_id", "row_num"], stage.output_columns())


# --- selection -------------------------------------------------------------------

def account_information(spark: SparkSession, data_dir: str, pairs: bool = True) -> S.Information:
    encoded = encoded_accounts(spark, data_dir)
    return S.information(encoded, NUMERIC_FEATURES, DISCRETE_FEATURES, pairs=pairs)


def mutual_info(spark: SparkSession, data_dir: str) -> DataFrame:
    info = account_information(spark, data_dir, pairs=False)
    return S.mutual_info_table(spark, info, DISCRETE_FEATURES)


def mutual_info_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Information of each feature with default from nearest neighbours; booleans as in ``mutual_info``."""
    clean = cleaned_accounts(spark, data_dir)
    # Whole numbers keep distances exact: the sum of the bills stands for their average.
    bills = sum((F.col(b) for b in config.BILLS[1:]), F.col(config.BILLS[0]))
    numeric = transform_features(clean).withColumn("avg_bill", bills)
    found = neighbour_information(numeric, NUMERIC_FEATURES).select("feature", F.lit(False).alias("discrete"), "mi")
    return found.unionByName(mutual_info(spark, data_dir).filter("discrete"))


def mi_top_k(spark: SparkSession, data_dir: str, k: int = 15) -> DataFrame:
    return S.top_by_information(mutual_info(spark, data_dir), k)


def mrmr_rank(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    order = S.mrmr_order(account_information(spark, data_dir), k)
    rows = [(i + 1, f, rel, score) for i, (f, rel, score) in enumerate(order)]
    return spark.createDataFrame(rows, "rank int, feature string, relevance double, score double")


def mrmr_select(spark: SparkSession, data_dir: str, k: int = 15) -> DataFrame:
    """k features by mRMR with avg_bill forced in; writes the reduced train and test tables.

    Only training rows have a say; features that are constant among them are dropped first.
    """
    from riskloom.operators.features import constant_columns

    split = training_split(spark, data_dir)
    train = split.where(F.col("split") == "train")
    varied = train.drop(*constant_columns(train, _features(split)))
    chosen = S.mrmr_select(S.information(varied, NUMERIC_FEATURES, DISCRETE_FEATURES), k)
    keep = [f for f, _, _ in chosen]
    reduced = split.select(config.ID, config.LABEL, "split",
                           *[F.coalesce(F.col(f).cast("double"), F.lit(0.0)).alias(f) for f in keep])
    write_table(reduced, work_path(spark, "mrmr-variant"), partition_by=("split",))
    rows = [(i + 1, f, rel, forced) for i, (f, rel, forced) in enumerate(chosen)]
    return spark.createDataFrame(rows, "rank int, feature string, relevance double, forced boolean")


def _numeric_type(feature: str) -> str:
    return "Numerical" if feature in NUMERIC_FEATURES else "Discrete"


def selection_report(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    info = account_information(spark, data_dir)
    order = S.mrmr_order(info, k)
    rel = dict(zip(info.features, info.relevance))
    names = sorted((f for f, _, _ in order), key=lambda f: (-rel[f], f))
    removed = 100.0 * (1 - len(names) / len(info.features))
    rows = [(i + 1, f, float(rel[f]), _numeric_type(f), removed) for i, f in enumerate(names)]
    frame = spark.createDataFrame(
        rows, "position int, feature string, mi double, feature_type string, removed_pct double")
    return frame.select("position", "feature", feature_group("feature").alias("feature_group"),
                        "mi", "feature_type", "removed_pct")


def selection_group_counts(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    order = S.mrmr_order(account_information(spark, data_dir), k)
    frame = spark.createDataFrame([(f,) for f, _, _ in order], "feature string")
    return frame.groupBy(feature_group("feature").alias("feature_group")).agg(
        F.count(F.lit(1)).cast("bigint").alias("selected"))
