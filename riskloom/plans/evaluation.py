"""Evaluation job: score once, then derive and write every report table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskloom.operators import evaluation as E
from riskloom.session import work_path
from riskloom.sources import write_table


def evaluate_scored(spark: SparkSession, scored: DataFrame, name: str = "evaluation",
                    with_probability: bool = True) -> DataFrame:
    """Write the scored rows once, then the confusion matrix, report, curves and metrics.

    Every table is computed from the written scored rows, so the model runs
    a single time however many tables are derived.  Curves are skipped when
    there are no probabilities.  Returns the long metric table.
    """
    base = work_path(spark, name)
    cols = ["label", "prediction"] + (["probability"] if with_probability else [])
    rows = write_table(scored.select(*cols), f"{base}/scored")
    write_table(E.confusion_matrix(rows), f"{base}/confusion_matrix")
    write_table(E.classification_report(rows), f"{base}/classification_report")
    if with_probability:
        write_table(E.roc_curve(rows), f"{base}/roc_curve")
        write_table(E.pr_curve(rows), f"{base}/pr_curve")
    return write_table(E.metric_table(rows, with_probability=with_probability),
                       f"{base}/metrics")
