"""Nearest-neighbour classifier as a saveable ML Estimator / Model.

MLlib has no k-nearest-neighbour classifier.  The model keeps its training
rows (written as Parquet next to its metadata when saved) and classifies by
majority vote of the k nearest ones: probability is the share of neighbours
with label 1, and a tied vote gives class 0.
"""

from __future__ import annotations

import os

from pyspark import keyword_only
from pyspark.ml import Estimator, Model
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasInputCols
from pyspark.ml.util import (DefaultParamsReader, DefaultParamsWriter, MLReadable, MLReader,
                             MLWritable, MLWriter)
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.operators.neighbors import nearest_neighbors
from riskloom.operators.ranking import unique_keys
from riskloom.session import checkpoint_root


def materialized(df: DataFrame) -> DataFrame:
    """``df`` written to the shared checkpoint folder, lineage cut.

    Keying rows groups them by every column; planning that over a long chain
    of derived columns is slow, and recomputing it after a lost executor is
    wasteful, so the rows are checkpointed first.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


class _KNNParams(HasInputCols):
    k = Param(Params._dummy(), "k", "number of neighbours", TypeConverters.toInt)
    idCol = Param(Params._dummy(), "idCol", "row id column", TypeConverters.toString)
    labelCol = Param(Params._dummy(), "labelCol", "label column", TypeConverters.toString)
    exact = Param(Params._dummy(), "exact", "exact search", TypeConverters.toBoolean)

    def _defaults(self):
        self._setDefault(k=5, idCol="ID", labelCol="label", exact=True)


class KNNClassifier(Estimator, _KNNParams, MLWritable, MLReadable):
    """Fit = remember the training rows (features, id, label)."""

    @keyword_only
    def __init__(self, *, inputCols=None, k=5, idCol="ID", labelCol="label", exact=True):
        super().__init__()
        self._defaults()
        self._set(**self._input_kwargs)

    def _fit(self, dataset: DataFrame) -> "KNNModel":
        cols = [self.getOrDefault(self.idCol), self.getOrDefault(self.labelCol),
                *self.getInputCols()]
        rows = materialized(unique_keys(materialized(dataset.select(*cols))))
        model = KNNModel(inputCols=self.getInputCols(), k=self.getOrDefault(self.k),
                         idCol=self.getOrDefault(self.idCol),
                         labelCol=self.getOrDefault(self.labelCol),
                         exact=self.getOrDefault(self.exact))
        model.training = rows
        return model

    def write(self) -> MLWriter:
        return DefaultParamsWriter(self)

    @classmethod
    def read(cls) -> MLReader:
        return DefaultParamsReader(cls)


class KNNModel(Model, _KNNParams, MLWritable, MLReadable):
    """Score rows by the labels of their k nearest training rows."""

    @keyword_only
    def __init__(self, *, inputCols=None, k=5, idCol="ID", labelCol="label", exact=True):
        super().__init__()
        self._defaults()
        self._set(**self._input_kwargs)
        self.training: DataFrame | None = None

    def _keyed(self, dataset: DataFrame) -> DataFrame:
        lab = self.getOrDefault(self.labelCol)
        if lab not in dataset.columns:
            dataset = dataset.withColumn(lab, F.lit(None).cast("int"))
        return materialized(unique_keys(materialized(dataset)))

    def neighbours(self, dataset: DataFrame, k: int | None = None) -> DataFrame:
        """The k nearest training rows of every row of ``dataset`` (ranked)."""
        k = self.getOrDefault(self.k) if k is None else k
        idc, lab = self.getOrDefault(self.idCol), self.getOrDefault(self.labelCol)
        return nearest_neighbors(self._keyed(dataset), self.training, self.getInputCols(), k,
                                 idc, lab, exact=self.getOrDefault(self.exact))

    def _transform(self, dataset: DataFrame) -> DataFrame:
        """Input rows with ``probability`` (share of class 1) and ``prediction`` added."""
        idc, lab = self.getOrDefault(self.idCol), self.getOrDefault(self.labelCol)
        keyed = self._keyed(dataset)
        nb = nearest_neighbors(keyed, self.training, self.getInputCols(),
                               self.getOrDefault(self.k), idc, lab,
                               exact=self.getOrDefault(self.exact))
        votes = nb.groupBy("q1", "q2").agg(
            F.avg(F.col("train_label").cast("double")).alias("probability"))
        out = keyed.join(votes.withColumnRenamed("q1", "_key").withColumnRenamed("q2", "_key2"),
                         ["_key", "_key2"], "left")
        return out.drop("_key", "_key2").withColumn(
            "prediction", F.when(F.col("probability") > 0.5, 1).otherwise(0))

    def write(self) -> MLWriter:
        return _KNNModelWriter(self)

    @classmethod
    def read(cls) -> MLReader:
        return _KNNModelReader(cls)


class _KNNModelWriter(MLWriter):
    def __init__(self, instance: KNNModel):
        super().__init__()
        self.instance = instance

    def saveImpl(self, path: str) -> None:
        DefaultParamsWriter.saveMetadata(self.instance, path, self.sparkSession.sparkContext)
        self.instance.training.write.parquet(os.path.join(path, "data"))


class _KNNModelReader(MLReader):
    def __init__(self, cls):
        super().__init__()
        self.cls = cls

    def load(self, path: str) -> KNNModel:
        meta = DefaultParamsReader.loadMetadata(path, self.sparkSession.sparkContext)
        model = self.cls()
        model._resetUid(meta["uid"])
        DefaultParamsReader.getAndSetParams(model, meta)
        model.training = self.sparkSession.read.parquet(os.path.join(path, "data"))
        return model
