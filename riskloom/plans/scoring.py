"""Model comparison and batch scoring jobs.

``train_compare_models`` tunes, refits and evaluates every model family on
every feature variant with and without SMOTE, saving each refitted pipeline
(with its encoder, aligner and reduction stages) so that the saved folder
alone scores raw rows.  The scoring jobs load such a folder and score
uploads or a sample of raw accounts.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskloom import config
from riskloom.operators import evaluation as E
from riskloom.operators import models as M
from riskloom.operators import pca as P
from riskloom.operators import selection as S
from riskloom.operators import tuning as T
from riskloom.operators import uploads as U
from riskloom.operators.bayes import GaussianBayesModel, class_moments, merged
from riskloom.operators.boosting import BoostedTreesModel, fit_trees
from riskloom.operators.cleaning import clean_accounts, require_columns
from riskloom.operators.drift import stability_index
from riskloom.operators.features import enforce_types, engineer_features
from riskloom.operators.profiling import sample_rows
from riskloom.operators.smote import smote
from riskloom.plans.accounts import encoded_accounts, raw_accounts, training_split
from riskloom.plans.models import boosted_search, knn_search, tree_search
from riskloom.plans.uploads import encode_uploads, valid_uploads
from riskloom.session import work_path
from riskloom.sources import write_table
from riskloom.sources.csvfiles import UNREADABLE, read_csv_text

FEATURES = list(config.FEATURES)
FAMILIES = ("naive_bayes", "knn", "decision_tree", "random_forest", "boosted_trees")
VARIANTS = ("original", "pca", "mrmr")
RESAMPLING = ("none", "smote")
UPLOAD_KEY = ("upload_id", "row_num")


def _variant(variant: str, train: DataFrame) -> tuple[list, list[str], DataFrame]:
    """(reduction stages, model features, training rows in the model's feature space)."""
    if variant == "original":
        return [], FEATURES, train
    if variant == "pca":
        stage = P.fit_pca(train, FEATURES).projection()
        return [stage], stage.output_columns(), stage.transform(train)
    info = S.information(train.select(config.LABEL, *FEATURES), config.SCALED_FEATURES,
                         config.BOOLEAN_FEATURES)
    chosen = [f for f, _, _ in S.mrmr_select(info, 15)]
    aligner = M.FeatureAligner(inputCols=chosen)
    return [aligner], chosen, aligner.transform(train)


def tune(family: str, rows: DataFrame, feats: list[str]) -> T.SearchResult | None:
    """Search of the family's whole grid on ``rows``; None if it has nothing to tune."""
    if family == "naive_bayes":
        return None
    if family == "knn":
        return knn_search(rows, features=feats)
    if family == "boosted_trees":
        return boosted_search(rows, features=feats)[0]
    return tree_search(family, rows, features=feats)


def fit_run(family: str, variant_stages: list, feats: list[str], rows: DataFrame,
            best: dict) -> PipelineModel:
    """Fit the ``best`` candidate on ``rows`` and wrap it with its feature stages."""
    head = [M.AccountEncoder(), M.FeatureAligner(inputCols=FEATURES), *variant_stages]
    if family == "knn":
        clf = M.KNNClassifier(inputCols=feats, k=best["k"]).fit(rows)
        return PipelineModel(stages=head + [clf])
    if family == "boosted_trees":
        trees = fit_trees(rows, feats, T.boosting_of(best), best["n_trees"])
        return PipelineModel(stages=[*head, BoostedTreesModel.of(trees, feats)])
    asm = M.assembler(feats)
    clf = M.classifier(family, best).fit(asm.transform(rows))
    return PipelineModel(stages=head + [asm, clf])


def train_compare_models(spark: SparkSession, data_dir: str, families=FAMILIES,
                         variants=VARIANTS, resampling=RESAMPLING, parallelism: int = 3
                         ) -> DataFrame:
    """One metrics row per family x variant x resampling, all on the same test rows.

    Candidates are compared on real training rows only; synthetic ones join for the refit, so
    none of them can leak into a validation fold.
    """
    split = training_split(spark, data_dir)
    train = split.where(F.col("split") == "train").drop("split")
    test = split.where(F.col("split") == "test").drop("split")
    base = work_path(spark, "compare")
    prepared = {}
    for v in variants:
        stages, feats, rows = _variant(v, train)
        rows = write_table(rows.select(config.ID, config.LABEL, *feats), f"{base}/train-{v}")
        for r in resampling:
            data = rows
            if r == "smote":
                data = write_table(smote(rows, feats, 42).drop("synthetic"),
                                   f"{base}/train-{v}-smote")
            prepared[(v, r)] = (stages, feats, data)

    def run(job):
        family, v = job
        search = tune(family, spark.read.parquet(f"{base}/train-{v}"), prepared[(v, resampling[0])][1])
        best = search.best if search else {}
        if search:
            write_table(search.table(spark), f"{base}/cv/{family}-{v}")
        metrics = []
        for r in resampling:
            stages, feats, data = prepared[(v, r)]
            name = f"{family}-{v}-{r}"
            model = fit_run(family, stages, feats, data, best)
            model.write().save(f"{base}/pipelines/{name}")
            m = E.binary_metrics(write_table(M.score(model, test), f"{base}/scored/{name}")).first()
            metrics.append((family, v, r, m["accuracy"], m["precision"], m["recall"], m["f1"],
                            m["roc_auc"], T.params_text(best)))
        return metrics

    jobs = [(f, v) for f in families for v in variants]
    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        rows = [row for found in pool.map(run, jobs) for row in found]
    table = spark.createDataFrame(rows, "model string, variant string, resampling string, "
                                        "accuracy double, precision double, recall double, "
                                        "f1 double, roc_auc double, best_params string")
    return write_table(table, f"{base}/comparison")


def saved_pipeline(spark: SparkSession, data_dir: str, family: str = "naive_bayes",
                   variant: str = "original") -> str:
    """Fit one comparison run on the account split and save it; returns the folder."""
    split = training_split(spark, data_dir)
    train = split.where(F.col("split") == "train").drop("split")
    stages, feats, rows = _variant(variant, train)
    search = tune(family, rows, feats)
    model = fit_run(family, stages, feats, rows, search.best if search else {})
    path = work_path(spark, f"pipeline-{family}-{variant}")
    model.write().save(path)
    return path


def score_valid_rows(model: PipelineModel, valid: DataFrame) -> DataFrame:
    """Scores of valid upload rows: (upload_id, row_num, ID, label, prediction, probability)."""
    return M.score(model, valid, keep=(*UPLOAD_KEY, config.ID, config.LABEL))


def score_upload(spark: SparkSession, data_dir: str, upload_id: str | None = None,
                 pipeline_path: str | None = None) -> DataFrame:
    """Score the valid lines of one upload (every upload when ``upload_id`` is None)."""
    path = pipeline_path or saved_pipeline(spark, data_dir)
    model = PipelineModel.load(path)
    valid = valid_uploads(spark, data_dir)
    if upload_id is not None:
        valid = valid.where(F.col("upload_id") == upload_id)
    base = work_path(spark, "scored-uploads")
    scored = write_table(score_valid_rows(model, valid), f"{base}/scored")
    write_table(E.prediction_counts(scored), f"{base}/prediction_counts")
    write_table(E.probability_histogram(scored), f"{base}/probability_histogram")
    return scored


def score_csv(spark: SparkSession, path: str, pipeline_path: str) -> DataFrame:
    """Score a CSV file of clients, raw or encoded, with a saved pipeline.

    The header tells the kind: a monthly delay column means encoded rows, which only get their
    types back.  Raw records are parsed as upload lines are; those that can't be parsed, and
    records of either kind that don't fit the header, are written to a quarantine table.
    Raises ``ValueError`` naming any missing column.  ``upload_id`` and ``row_num`` are kept
    where the file has them.
    """
    base = work_path(spark, "scored-file")
    # Stored once, with all columns: reading CSV text is slow, and a broken record's text comes only with the other columns.
    rows = write_table(read_csv_text(spark, path), f"{base}/records")
    whole = rows.where(F.col(UNREADABLE).isNull()).drop(UNREADABLE)
    if any(c in rows.columns for c in config.DELAYS):
        clients = enforce_types(whole)
    else:
        if "PAY_1" in whole.columns:
            whole = whole.withColumnRenamed("PAY_1", "PAY_0")
        require_columns(whole, [c for c in config.RAW_COLUMNS if c != config.LABEL])
        if config.LABEL not in whole.columns:
            whole = whole.withColumn(config.LABEL, F.lit(None).cast("string"))
        if "row_num" in whole.columns:
            whole = whole.withColumn("row_num", F.col("row_num").cast("bigint"))
        parsed = write_table(U.parse_lines(whole, raw_values=True), f"{base}/parsed")
        write_table(U.quarantined_lines(parsed), f"{base}/quarantine")
        clients = U.valid_rows(parsed)
    write_table(rows.where(F.col(UNREADABLE).isNotNull()), f"{base}/unreadable")
    return write_table(score_valid_rows(PipelineModel.load(pipeline_path), clients), f"{base}/scores")


def latest_account_scores(spark: SparkSession, data_dir: str, pipeline_path: str | None = None) -> DataFrame:
    """Current default risk of every account, from its latest valid uploaded line.

    The latest line is a maximum over (uploaded_at, upload_id, row_num), so tasks send on one
    line for each account.
    """
    model = PipelineModel.load(pipeline_path or saved_pipeline(spark, data_dir))
    valid = valid_uploads(spark, data_dir)
    rest = [c for c in valid.columns if c not in ("uploaded_at", *UPLOAD_KEY, config.ID)]
    latest = valid.groupBy(config.ID).agg(
        F.max(F.struct("uploaded_at", *UPLOAD_KEY, *rest)).alias("line"), F.count("*").alias("lines"))
    scored = M.score(model, latest.select(config.ID, "line.*", "lines"), keep=(config.ID, *UPLOAD_KEY, "uploaded_at", "lines"))
    return write_table(scored, work_path(spark, "latest-account-scores"))


def upload_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each month's uploaded clients have drifted from the accounts, per feature."""
    day = F.date_from_unix_date(F.floor(F.unix_micros("uploaded_at") / 86_400_000_000).cast("int"))  # in UTC
    uploads = valid_uploads(spark, data_dir).withColumn("month", F.date_format(day, "yyyy-MM"))
    return stability_index(encoded_accounts(spark, data_dir), engineer_features(uploads, keep=("month",)), "month",
                           config.SCALED_FEATURES, config.BOOLEAN_FEATURES)


def retrain_with_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current naive Bayes model against one that also learned from uploaded clients with known outcomes.

    Uploaded rows that are equal in every column count once, and clients of the test side are
    left out.  The class moments of the new rows are added to those of the training rows.
    """
    split = training_split(spark, data_dir)
    test = split.where(F.col("split") == "test")
    known = encode_uploads(spark, data_dir).where(F.col(config.LABEL).isNotNull()).select(config.ID, config.LABEL, *FEATURES)
    new = known.distinct().join(test.select(config.ID), config.ID, "left_anti")
    current = class_moments(split.where(F.col("split") == "train"), FEATURES)
    reports = []
    for name, moments in (("current", current), ("retrained", merged(current, class_moments(new, FEATURES)))):
        model = PipelineModel([M.AccountEncoder(), M.FeatureAligner(inputCols=FEATURES), GaussianBayesModel.of(moments, FEATURES)])
        model.write().save(work_path(spark, f"naive-bayes-{name}"))
        rows = sum(m.rows for m in moments.values())
        reports.append(E.binary_metrics(M.score(model, test)).select(
            F.lit(name).alias("model"), F.lit(rows).cast("bigint").alias("training_rows"), F.col("rows").alias("test_rows"),
            "accuracy", "precision", "recall", "f1", "roc_auc"))
    return reports[0].unionByName(reports[1])


def grouped_metrics(scored: DataFrame, group: str) -> DataFrame:
    """Per group: rows, accuracy, precision, recall, F1 and ROC AUC (NULL with one class)."""
    y, p = F.col(config.LABEL), F.col("prediction")
    counts = scored.groupBy(group).agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.count_if((y == 1) & (p == 1)).alias("tp"), F.count_if((y == 0) & (p == 1)).alias("fp"),
        F.count_if((y == 1) & (p == 0)).alias("fn"), F.count_if((y == 0) & (p == 0)).alias("tn"))
    tp, fp, fn, tn = (F.col(c) for c in ("tp", "fp", "fn", "tn"))
    prec = E._div(tp, tp + fp)
    rec = E._div(tp, tp + fn)
    metrics = counts.select(group, "rows", E._div(tp + tn, F.col("rows")).alias("accuracy"),
                            prec.alias("precision"), rec.alias("recall"),
                            E._div(2 * prec * rec, prec + rec).alias("f1"))
    # AUC per group from counts per distinct score: the window holds one
    # group's distinct scores, not its rows.
    by_score = scored.groupBy(group, F.col("probability").alias("score")).agg(
        F.count_if(y == 1).alias("pos"), F.count_if(y == 0).alias("neg"))
    w = Window.partitionBy(group).orderBy(F.col("score").desc()).rowsBetween(
        Window.unboundedPreceding, 0)
    run = by_score.withColumn("tp_run", F.sum("pos").over(w))
    auc = run.groupBy(group).agg(
        F.sum(F.col("neg").cast("double") * (2 * F.col("tp_run") - F.col("pos"))).alias("_s"),
        F.sum("pos").alias("P"), F.sum("neg").alias("N"))
    auc = auc.select(group, F.when((F.col("P") > 0) & (F.col("N") > 0),
                                   F.col("_s") / (2.0 * F.col("P") * F.col("N"))).alias("roc_auc"))
    return metrics.join(auc, group)


def backtest_uploads(spark: SparkSession, data_dir: str, pipeline_path: str | None = None
                     ) -> DataFrame:
    """Classification metrics of every upload that carries known outcomes."""
    scored = score_upload(spark, data_dir, None, pipeline_path)
    labelled = scored.where(F.col(config.LABEL).isNotNull())
    return grouped_metrics(labelled, "upload_id")


def score_sample_report(spark: SparkSession, data_dir: str, n: int = 200, seed: int = 42,
                        pipeline_path: str | None = None) -> DataFrame:
    """Score a reproducible sample of raw accounts and report its metrics."""
    path = pipeline_path or saved_pipeline(spark, data_dir)
    model = PipelineModel.load(path)
    sample = write_table(sample_rows(raw_accounts(spark, data_dir), n, seed),
                         work_path(spark, "sample"))
    cleaned = clean_accounts(sample)
    scored = M.score(model, cleaned)
    m = E.binary_metrics(scored)
    sampled = sample.agg(F.count(F.lit(1)).cast("bigint").alias("sampled"))
    pred = scored.agg(F.count_if(F.col("prediction") == 1).cast("bigint").alias("predicted_default"))
    out = E.combine_rows(sampled, m, pred)
    return out.select("sampled", F.col("rows").alias("scored"), "predicted_default", "accuracy",
                      "precision", "recall", "f1", "roc_auc")
