"""Classifier pipelines: feature stages, model families and scoring.

A saved pipeline holds everything needed to score raw rows: the account
encoder (decode + engineer, skipped for already encoded input), the aligner
to the fitted feature list, optional scaling / projection / selection, the
vector assembler and the classifier.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import keyword_only
from pyspark.ml import Pipeline, PipelineModel, Transformer
from pyspark.ml.classification import DecisionTreeClassifier, NaiveBayes, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasInputCols
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom import config
from riskloom.operators import features as feat
from riskloom.operators.cleaning import normalize_names
from riskloom.operators.knn import KNNClassifier, KNNModel

FEATURES_COL = "features"
#: Columns that pass through the feature stages beside the id and the label.
CARRIED = ("upload_id", "row_num", "uploaded_at", "lines")


class AccountEncoder(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """Encode raw or cleaned client rows; leave already encoded rows alone.

    The kind of input is told by its columns: encoded rows have the
    per-month delay columns, cleaned rows have decoded text categories and
    raw rows have integer codes.  Other columns pass through.
    """

    def _transform(self, dataset: DataFrame) -> DataFrame:
        if all(d in dataset.columns for d in config.DELAYS):
            return dataset
        df = normalize_names(dataset)
        if dict(df.dtypes).get("SEX") not in (None, "string"):
            df = _decode_in_place(df)
        extra = [c for c in df.columns if c not in config.CLEAN_COLUMNS]
        keep = [c for c in (*extra, config.ID, config.LABEL) if c in df.columns]
        return feat.engineer_features(df, keep=tuple(keep))


def _decode_in_place(df: DataFrame) -> DataFrame:
    """Decode category codes to level names, keeping every other column."""
    from riskloom.functions.codes import decode_code

    return df.select(*[decode_code(c, c).alias(c) if c in config.CATEGORIES else
                       (F.col(c).cast("string").alias(c) if c == config.ID else F.col(c))
                       for c in df.columns])


class FeatureAligner(Transformer, HasInputCols, DefaultParamsReadable, DefaultParamsWritable):
    """Conform rows to the fitted feature list (absent -> 0, missing -> 0, double)."""

    keepCols = Param(Params._dummy(), "keepCols", "columns kept in front",
                     TypeConverters.toListString)

    @keyword_only
    def __init__(self, *, inputCols=None, keepCols=None):
        super().__init__()
        self._setDefault(keepCols=[config.ID, config.LABEL])
        self._set(**self._input_kwargs)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        keep = [c for c in self.getOrDefault(self.keepCols)]
        extra = [c for c in dataset.columns if c not in self.getInputCols() and c not in keep
                 and c in CARRIED]
        return feat.align_features(dataset, self.getInputCols(), keep=tuple(extra + keep))


def assembler(features: Sequence[str]) -> VectorAssembler:
    return VectorAssembler(inputCols=list(features), outputCol=FEATURES_COL, handleInvalid="keep")


def classifier(family: str, params: dict | None = None, seed: int | None = None):
    """An unfitted classifier of a family with the given parameters."""
    params = dict(params or {})
    if family == "naive_bayes":
        return NaiveBayes(modelType="gaussian", featuresCol=FEATURES_COL, labelCol=config.LABEL)
    if family == "decision_tree":
        return DecisionTreeClassifier(featuresCol=FEATURES_COL, labelCol=config.LABEL,
                                      seed=12345 if seed is None else seed, **params)
    if family == "random_forest":
        params.setdefault("featureSubsetStrategy", "sqrt")
        return RandomForestClassifier(featuresCol=FEATURES_COL, labelCol=config.LABEL,
                                      bootstrap=True, seed=12345 if seed is None else seed,
                                      **params)
    if family == "knn":
        return KNNClassifier(inputCols=None, **params)
    raise ValueError(f"unknown model family: {family}")


def model_pipeline(family: str, features: Sequence[str], params: dict | None = None,
                   stages: Sequence = (), seed: int | None = None) -> Pipeline:
    """Encoder, aligner, optional reduction stages, assembler and classifier."""
    features = list(features)
    head = [AccountEncoder(), FeatureAligner(inputCols=features), *stages]
    if family == "knn":
        knn_features = list(stages[-1].output_columns()) if stages and hasattr(
            stages[-1], "output_columns") else features
        return Pipeline(stages=head + [KNNClassifier(inputCols=knn_features, **(params or {}))])
    model_features = list(stages[-1].output_columns()) if stages and hasattr(
        stages[-1], "output_columns") else features
    return Pipeline(stages=head + [assembler(model_features), classifier(family, params, seed)])


def score(model: PipelineModel | Transformer, df: DataFrame,
          keep: Sequence[str] = (config.ID, config.LABEL)) -> DataFrame:
    """``keep`` columns with ``prediction`` (int) and ``probability`` of class 1."""
    out = model.transform(df)
    prob = out.schema["probability"].dataType.simpleString()
    p = F.col("probability") if prob == "double" else vector_to_array("probability")[1]
    present = [c for c in keep if c in out.columns]
    return out.select(*present, F.col("prediction").cast("int").alias("prediction"),
                      p.cast("double").alias("probability"))


def is_knn(model: PipelineModel) -> bool:
    return any(isinstance(s, KNNModel) for s in model.stages)
