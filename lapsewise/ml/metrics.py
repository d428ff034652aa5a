"""Evaluation metrics for churn models. Scored rows have an ``is_churn`` label and a ``probability``."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapsewise.functions.numbers import clip, share_of_rows
from lapsewise.ml.training import THRESHOLD, predicted_label

log = logging.getLogger(__name__)

# Probabilities are clipped to [EPSILON, 1 - EPSILON] so that a confident misclassification has a finite loss.
EPSILON = 1e-15


def clip_probability(probability: Column) -> Column:
    """Clip a probability so that both ``log(p)`` and ``log(1 - p)`` are finite."""
    return clip(probability, EPSILON, 1 - EPSILON)


def row_loss(label: Column, probability: Column) -> Column:
    """Return the log loss of a single prediction."""
    clipped = clip_probability(probability)
    return -(label * F.ln(clipped) + (1 - label) * F.ln(1 - clipped))


def mean_log_loss() -> Column:
    """Return an aggregate expression for the mean log loss of the labelled rows."""
    return F.avg(row_loss(F.col("is_churn"), F.col("probability")))


def is_correct(threshold: float = THRESHOLD) -> Column:
    """Return whether the predicted label matches the true label."""
    return predicted_label(F.col("probability"), threshold) == F.col("is_churn")


def confusion_counts(threshold: float = THRESHOLD) -> list[Column]:
    """Return aggregate expressions for the four confusion matrix counts."""
    churned = F.col("is_churn") == 1
    correct = is_correct(threshold)
    cells = {
        "tn": ~churned & correct,
        "fp": ~churned & ~correct,
        "fn": churned & ~correct,
        "tp": churned & correct,
    }
    return [F.count_if(cell).alias(name) for name, cell in cells.items()]


def log_loss(scored_df: DataFrame, *group_cols: str) -> DataFrame:
    """Compute the log loss per group, plus ``base_log_loss``, the baseline of predicting the group's churn rate."""
    churn_rate = F.avg("is_churn")
    return scored_df.groupBy(*group_cols).agg(
        F.count("is_churn").alias("members"),
        churn_rate.alias("churn_rate"),
        mean_log_loss().alias("log_loss"),
        row_loss(churn_rate, churn_rate).alias("base_log_loss"),
    )


def confusion_metrics(
    scored_df: DataFrame, *group_cols: str, threshold: float = THRESHOLD
) -> DataFrame:
    """Compute the confusion matrix counts, accuracy and error rate per group of labelled rows."""
    accuracy = share_of_rows(is_correct(threshold))
    return scored_df.groupBy(*group_cols).agg(
        *confusion_counts(threshold),
        accuracy.alias("accuracy"),
        (1 - accuracy).alias("error_rate"),
    )


def report_model_metrics(title: str, scored_df: DataFrame, *group_cols: str) -> None:
    """Log the loss and accuracy per group of labelled rows. Results are collected, so keep the group count small."""
    metrics = mean_log_loss(), share_of_rows(is_correct())
    for *group, loss, accuracy in sorted(
        scored_df.where(F.isnotnull("is_churn"))
        .groupBy(*group_cols)
        .agg(*metrics)
        .collect()
    ):
        log.info(
            "%s, %s: log loss %.6f, accuracy %.4f",
            title,
            " ".join(map(str, group)),
            loss,
            accuracy,
        )
