"""Feature importance and training curve tables for fitted models."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from lapsewise.ml.boosting import BoostedModel
from lapsewise.ml.training import FittedModel
from lapsewise.operators.encoding import feature_name
from lapsewise.sources.literals import create_small_dataframe


def feature_importance(
    spark: SparkSession, model: PipelineModel | BoostedModel, top_n: int | None = None
) -> DataFrame:
    """Rank a tree model's features by their share of the total impurity or loss reduction."""
    if isinstance(model, BoostedModel):
        assembler = model.assembler
        importances = model.importances()
    else:
        assembler = model.stages[0]
        importances = model.stages[-1].featureImportances.toArray().tolist()
    names = map(feature_name, assembler.getInputCols())
    ranking = sorted(
        zip(names, importances, strict=True), key=lambda entry: (-entry[1], entry[0])
    )[:top_n]
    rows = [
        (name, importance, rank)
        for rank, (name, importance) in enumerate(ranking, start=1)
    ]
    return create_small_dataframe(
        spark, rows, "feature string, importance double, importance_rank int"
    )


def training_curve(spark: SparkSession, model: FittedModel) -> DataFrame:
    """Return the loss per iteration of a regression or neural network. Iteration 0 is the initial loss."""
    return create_small_dataframe(
        spark, enumerate(model.loss_history), "iteration int, loss double"
    )
