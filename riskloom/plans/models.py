"""Training, tuning, resampling, neighbour and persistence jobs.

Every job starts from the written exact train/test split of the encoded
accounts.  Fitted pipelines are saved with their feature stages under the
session's shared work folder, so a saved folder alone scores raw rows.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom import config
from riskloom.functions.groups import feature_group
from riskloom.operators import models as M
from riskloom.operators import tuning as T
from riskloom.operators.boosting import BoostedTreesModel, Trees
from riskloom.operators.neighbors import nearest_lists, nearest_neighbors
from riskloom.operators.pca import fit_pca
from riskloom.operators.ranking import unique_keys
from riskloom.operators.smote import smote as smote_rows
from riskloom.operators.splitting import stratified_folds
from riskloom.plans.accounts import training_split
from riskloom.session import work_path
from riskloom.sources import write_table

FEATURES = list(config.FEATURES)
SCORE_COLUMNS = (config.ID, config.LABEL)


def _sides(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    split = training_split(spark, data_dir)
    train = split.where(F.col("split") == "train").drop("split")
    test = split.where(F.col("split") == "test").drop("split")
    return train, test


def _save(model: PipelineModel, name: str, spark: SparkSession) -> str:
    path = work_path(spark, name)
    model.write().save(path)
    return path


def naive_bayes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gaussian naive Bayes fitted on training rows, scoring the test rows."""
    train, test = _sides(spark, data_dir)
    model = M.model_pipeline("naive_bayes", FEATURES).fit(train)
    _save(model, "naive-bayes", spark)
    return M.score(model, test)


def knn_classify(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """k-nearest-neighbour vote of the training rows for every test row."""
    train, test = _sides(spark, data_dir)
    model = M.model_pipeline("knn", FEATURES, {"k": k}).fit(train)
    _save(model, "knn", spark)
    return M.score(model, test)


def _neighbours(spark: SparkSession, data_dir: str, k: int, exact: bool) -> DataFrame:
    train, test = _sides(spark, data_dir)
    q = unique_keys(test.select(config.ID, config.LABEL, *FEATURES))
    t = unique_keys(train.select(config.ID, config.LABEL, *FEATURES))
    nb = nearest_neighbors(q, t, FEATURES, k, exact=exact)
    return nb.select("test_id", "test_label", "rank", "train_id", "train_label", "distance")


def knn_neighbors(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The k exact nearest training rows of every test row."""
    return _neighbours(spark, data_dir, k, exact=True)


def knn_neighbors_approx(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Approximate nearest training rows: only the nearest regions are searched."""
    return _neighbours(spark, data_dir, k, exact=False)


def knn_neighbors_recall(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Share of the approximate neighbours that are as near as the exact ones, over every test row."""
    train, test = (write_table(unique_keys(side.select(config.ID, config.LABEL, *FEATURES)), work_path(spark, "keyed"))
                   for side in _sides(spark, data_dir))
    reported = nearest_neighbors(test, train, FEATURES, k, exact=False)
    last = nearest_neighbors(test, train, FEATURES, k).groupBy("q1", "q2").agg(F.max("distance").alias("last"))
    exact = F.count_if(F.col("distance") <= F.col("last") * (1 + 1e-9))
    return reported.join(last, ["q1", "q2"]).agg(
        F.lit(test.count()).cast("bigint").alias("test_rows"), F.count("*").alias("neighbours"), exact.alias("exact_neighbours"),
        F.try_divide(exact, F.count("*")).alias("recall"))


def knn_search(train: DataFrame, candidates=T.KNN_NEIGHBOURS, folds: int = 10,
               features=FEATURES) -> T.SearchResult:
    """F1 of class 1 per number of neighbours by leave-one-fold-out votes.

    One neighbour search at the largest k, with each row matched only to rows
    of other folds; every smaller k is read from the head of the same list.
    """
    folded = stratified_folds(train.select(config.ID, config.LABEL, *features), folds)
    keyed = unique_keys(folded).persist()
    top = max(candidates)
    lists = nearest_lists(keyed, keyed, list(features), top, exclude_col="fold")
    ones = lambda k: F.size(F.filter(F.slice("near", 1, k), lambda n: n["train_label"] == 1))
    votes = F.array(*(F.when(F.size("near") >= k, F.struct(F.lit(k).alias("rank"), (ones(k) * 2 > k).alias("said"))) for k in candidates))
    votes = lists.select(F.col("apart").alias("fold"), F.col("test_label").alias("true"), F.inline(F.array_compact(votes)))
    y, p = F.col("true"), F.col("said")
    counts = votes.groupBy("fold", "rank").agg(
        F.count_if((y == 1) & p).alias("tp"), F.count_if((y == 0) & p).alias("fp"), F.count_if((y == 1) & ~p).alias("fn")).collect()
    by = {(r["fold"], r["rank"]): (r["tp"], r["fp"], r["fn"]) for r in counts}
    result = T.SearchResult("knn", folds, [{"k": k} for k in candidates])
    result.scores = [[T._metric("f1", *by.get((f, k), (0, 0, 0))) for f in range(folds)]
                     for k in candidates]
    keyed.unpersist()
    return result


def knn_tune(spark: SparkSession, data_dir: str) -> DataFrame:
    """10-fold F1 per number of neighbours; refits with the best one."""
    train, _ = _sides(spark, data_dir)
    res = knn_search(train)
    best_k = res.best["k"]
    _save(M.model_pipeline("knn", FEATURES, {"k": best_k}).fit(train), "knn-tuned", spark)
    rows = [(c["k"], m, i == res.best_index) for i, (c, m) in enumerate(zip(res.candidates,
                                                                           res.means))]
    return spark.createDataFrame(rows, "neighbours int, mean_f1 double, best boolean")


def boosted_search(train: DataFrame, grid: dict | None = None, features=FEATURES) -> tuple[T.SearchResult, Trees]:
    """Search of the boosted candidates on stratified folds of ``train``, and the best one fitted on all of it."""
    folded = stratified_folds(train.select(config.LABEL, *features), T.FOLDS["boosted_trees"])
    return T.boosted_search(folded, features, T.BOOSTING_GRID if grid is None else grid)


def tree_search(family: str, train: DataFrame, grid: dict | None = None,
                features=FEATURES, parallelism: int = 8) -> T.SearchResult:
    """Cross-validated search of a tree family on stratified folds of ``train``."""
    grid = T.GRIDS[family] if grid is None else grid
    folds = T.FOLDS[family]
    cands = T.distinct_candidates(family, grid)
    folded = stratified_folds(train.select(config.LABEL, *features), folds)
    return T.cross_validate(family, folded, list(features), cands, folds, T.METRIC[family],
                            parallelism)


def tuned_tree(spark: SparkSession, data_dir: str, family: str, grid: dict | None = None):
    """(search result, refitted pipeline, test rows) of a tree family."""
    train, test = _sides(spark, data_dir)
    if family == "boosted_trees":
        res, trees = boosted_search(train, grid)
        model = PipelineModel([M.AccountEncoder(), M.FeatureAligner(inputCols=FEATURES),
                               BoostedTreesModel.of(trees, FEATURES)])
    else:
        res = tree_search(family, train, grid)
        model = M.model_pipeline(family, FEATURES, res.best).fit(train)
    write_table(res.table(spark), work_path(spark, f"{family}-cv"))
    _save(model, family, spark)
    return res, model, test


def _scored_tree(spark, data_dir, family):
    _, model, test = tuned_tree(spark, data_dir, family)
    scored = M.score(model, test)
    return scored.withColumn("prediction", (F.col("probability") > 0.5).cast("int"))


def decision_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decision tree tuned by 5-fold recall, scoring the test rows."""
    return _scored_tree(spark, data_dir, "decision_tree")


def random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Random forest tuned by 5-fold recall, scoring the test rows."""
    return _scored_tree(spark, data_dir, "random_forest")


def boosted_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gradient-boosted trees tuned by 3-fold recall, scoring the test rows."""
    return _scored_tree(spark, data_dir, "boosted_trees")


def grid_search(spark: SparkSession, data_dir: str, family: str = "decision_tree") -> DataFrame:
    """Cross-validated score of every candidate of one family (best refitted)."""
    if family == "knn":
        train, _ = _sides(spark, data_dir)
        return knn_search(train).table(spark)
    res, _, _ = tuned_tree(spark, data_dir, family)
    return res.table(spark)


def validation_curve(spark: SparkSession, data_dir: str, family: str = "decision_tree"
                     ) -> DataFrame:
    """Mean CV score against one parameter of a family."""
    return T.validation_curve(grid_search(spark, data_dir, family), T.CURVE_PARAM[family])


def _classifier_stage(model: PipelineModel):
    return model.stages[-1]


def ranked_importances(model: PipelineModel) -> list[tuple[str, float]]:
    """Every feature with its normalised importance in a fitted tree model, best first, ties by name."""
    last = _classifier_stage(model)
    shares = (last.fitted().importance(len(FEATURES)) if isinstance(last, BoostedTreesModel)
              else last.featureImportances.toArray())
    return sorted(zip(FEATURES, map(float, shares)), key=lambda x: (-x[1], x[0]))


def model_importances(spark: SparkSession, data_dir: str, grids: dict | None = None) -> DataFrame:
    """Importance of every feature in the tuned tree, forest and boosted models, side by side."""
    rows = []
    for family in ("decision_tree", "random_forest", "boosted_trees"):
        _, model, _ = tuned_tree(spark, data_dir, family, (grids or T.GRIDS)[family])
        rows += [(family, f, v, k + 1) for k, (f, v) in enumerate(ranked_importances(model))]
    table = spark.createDataFrame(rows, "model string, feature string, importance double, rank int")
    return table.select("model", "feature", feature_group("feature").alias("feature_group"), "importance", "rank")


def feature_importance(spark: SparkSession, data_dir: str, family: str = "decision_tree",
                       top: int = 15) -> DataFrame:
    """The most important features of a tuned tree model."""
    _, model, _ = tuned_tree(spark, data_dir, family)
    rows = [(family, i + 1, f, v) for i, (f, v) in enumerate(ranked_importances(model)[:top])]
    return spark.createDataFrame(rows, "model string, rank int, feature string, importance double")


def tree_nodes(spark: SparkSession, data_dir: str, max_depth: int = 3) -> DataFrame:
    """Nodes of the tuned decision tree to ``max_depth`` as a table."""
    _, model, _ = tuned_tree(spark, data_dir, "decision_tree")
    path = work_path(spark, "tree")
    _classifier_stage(model).write().save(path)
    nodes = spark.read.parquet(f"{path}/data").collect()
    by_id = {r["id"]: r for r in nodes}
    child = set()
    for r in nodes:
        if r["leftChild"] >= 0:
            child.update((r["leftChild"], r["rightChild"]))
    root = next(r["id"] for r in nodes if r["id"] not in child)
    rows, stack = [], [(root, None, 0)]
    while stack:
        nid, parent, depth = stack.pop()
        r = by_id[nid]
        leaf = r["leftChild"] < 0
        stats = list(r["impurityStats"]) + [0.0, 0.0]
        split = r["split"]
        feature = None if leaf else FEATURES[split["featureIndex"]]
        threshold = None if leaf else float(split["leftCategoriesOrThreshold"][0])
        out_id = len(rows)
        rows.append([out_id, parent, depth, feature, threshold, float(r["impurity"]),
                     int(round(stats[0])), int(round(stats[1])),
                     1 if stats[1] > stats[0] else 0, nid])
        if not leaf and depth < max_depth:
            stack.append((r["rightChild"], out_id, depth + 1))
            stack.append((r["leftChild"], out_id, depth + 1))
    table = [tuple(x[:9]) for x in rows]
    return spark.createDataFrame(table, "node_id int, parent_id int, depth int, feature string, "
                                        "threshold double, impurity double, rows_0 bigint, "
                                        "rows_1 bigint, predicted int")


def model_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save a fitted pipeline, load it in a new session and score identically.

    Its stages select the features, scale them, project them on principal components and
    classify.
    """
    train, test = _sides(spark, data_dir)
    projection = fit_pca(train, FEATURES).projection()
    model = M.model_pipeline("naive_bayes", FEATURES, stages=[projection]).fit(train)
    test_path = work_path(spark, "roundtrip-test")
    test = write_table(test, test_path)
    before = write_table(M.score(model, test), work_path(spark, "roundtrip-before"))
    path = _save(model, "roundtrip", spark)
    other = spark.newSession()
    loaded = PipelineModel.read().session(other).load(path)
    after = write_table(M.score(loaded, other.read.parquet(test_path)),
                        work_path(spark, "roundtrip-after"))
    diff = before.exceptAll(after).count() + after.exceptAll(before).count()
    if diff:
        raise AssertionError(f"reloaded pipeline scores {diff} rows differently")
    return after


def smote(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Training rows plus synthetic defaulters until both classes are equally large."""
    train, _ = _sides(spark, data_dir)
    return smote_rows(train, FEATURES, seed)
