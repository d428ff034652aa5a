"""Model evaluation metrics, computed independently of the library."""

import numpy as np
import pandas as pd


def log_loss(labels, probabilities) -> float:
    """Return the mean log loss, clipping probabilities away from 0 and 1."""
    clipped = np.clip(probabilities, 1e-15, 1 - 1e-15)
    return float(
        -np.mean(labels * np.log(clipped) + (1 - labels) * np.log(1 - clipped))
    )


def area_under_roc(predictions: pd.DataFrame) -> float:
    """Return the ROC AUC: the probability that a churner is ranked above a non-churner."""
    num_positives = predictions.is_churn.sum()
    num_negatives = (1 - predictions.is_churn).sum()
    return (
        predictions.probability.rank()[predictions.is_churn == 1].mean()
        - (num_positives + 1) / 2
    ) / num_negatives


def assert_beats_baseline(predictions: pd.DataFrame) -> None:
    """Assert that the scores are valid probabilities with lower log loss than always predicting the churn rate."""
    assert predictions.probability.between(0, 1).all()
    assert log_loss(predictions.is_churn, predictions.probability) < log_loss(
        predictions.is_churn, predictions.is_churn.mean()
    )
