"""Calibrate classifier scores with Platt scaling (Platt, 1999) and select a decision threshold per item kind."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Sorted by distance from 0.5, so F-score ties resolve to the threshold closest to 0.5.
_THRESHOLDS = sorted(
    (step / 20 for step in range(19, 0, -1)),
    key=lambda threshold: round(abs(threshold - 0.5), 2),
)
_NEWTON_STEPS = 50


class Calibration(NamedTuple):
    """An item is predicted positive if ``sigmoid(slope * log_odds + intercept)`` is at least its kind's threshold."""

    slope: float
    intercept: float
    thresholds: dict[str, float]


def calibrate(holdout_df: DataFrame, recall_weight: float) -> Calibration:
    """Fit a calibration on held-out data with ``kind``, ``log_odds`` and a ``label`` of 0 or 1.

    Each kind's threshold maximises the F-beta score, with ``recall_weight`` as beta. Only counts per 0.01-wide log-odds
    bin are collected to the driver. If either class is missing, returns the identity calibration with no thresholds.
    """
    bins = (
        holdout_df.groupBy("kind", F.round("log_odds", 2))
        .agg(F.sum("label"), F.count("*"))
        .collect()
    )
    kinds = np.array([row[0] for row in sorted(bins)])
    scores, positives, totals = (
        np.array([row[1:] for row in sorted(bins)]).reshape(-1, 3).T
    )
    if not 0 < positives.sum() < totals.sum():
        return Calibration(1.0, 0.0, {})
    slope, intercept = _fit_platt_scaling(scores, positives, totals)
    probabilities = _sigmoid(slope * scores + intercept)

    def select_threshold(kind_mask: np.ndarray) -> float:
        predicted_positive = kind_mask & (
            probabilities >= np.array(_THRESHOLDS)[:, None]
        )
        scaled_f_scores = (
            predicted_positive
            @ positives
            / np.maximum(
                recall_weight**2 * (kind_mask @ positives)
                + predicted_positive @ totals,
                1,
            )
        )
        return _THRESHOLDS[scaled_f_scores.argmax()]

    return Calibration(
        slope,
        intercept,
        {kind: select_threshold(kinds == kind) for kind in set(kinds.tolist())},
    )


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def _fit_platt_scaling(
    scores: np.ndarray, positives: np.ndarray, totals: np.ndarray
) -> list[float]:
    """Fit the maximum-likelihood slope and intercept. Platt's label smoothing keeps them finite on separable data."""
    negatives = totals - positives
    targets = positives * (positives.sum() + 1) / (positives.sum() + 2) + negatives / (
        negatives.sum() + 2
    )
    inputs = np.stack([scores, np.ones(len(scores))])
    weights = np.zeros(2)
    for _ in range(_NEWTON_STEPS):
        probabilities = _sigmoid(weights @ inputs)
        hessian = (inputs * totals * probabilities * (1 - probabilities)) @ inputs.T
        weights += np.linalg.lstsq(
            hessian, inputs @ (targets - totals * probabilities), rcond=None
        )[0]
    return weights.tolist()
