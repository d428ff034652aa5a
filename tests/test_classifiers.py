"""Tests for the classifiers, using synthetic members with known churn probabilities."""

import numpy as np
import pandas as pd
import pytest

from lapsewise.ml import classifiers
from lapsewise.ml.explain import feature_importance, training_curve
from lapsewise.ml.metrics import confusion_metrics, log_loss
from lapsewise.ml.splits import split, get_train_split
from lapsewise.ml.training import TrainingSet, score
from lapsewise.sources.literals import create_small_dataframe
from tests import scores
from tests.comparing import assert_rows_equal

FEATURE_COLUMNS = ["signal", "noise", "constant"]


@pytest.fixture(scope="module")
def table():
    rng = np.random.default_rng(3)
    signal = rng.normal(size=900)
    is_churn = rng.random(900) < 1 / (1 + np.exp(2 - 2.5 * signal))
    columns = {
        "signal": 100 * signal,
        "noise": rng.normal(size=900),
        "constant": 1.0,
        "is_churn": is_churn * 1,
    }
    return pd.DataFrame(
        {"new_id": range(900), "msno": [f"m{i}" for i in range(900)], **columns}
    )


@pytest.fixture(scope="module")
def members(spark, table):
    schema = "new_id bigint, msno string, signal double, noise double, constant double, is_churn int"
    return split(
        create_small_dataframe(spark, table.itertuples(index=False), schema), share=0.3
    )


@pytest.fixture(scope="module")
def train(members):
    return TrainingSet.of(get_train_split(members), FEATURE_COLUMNS)


def test_decision_tree_leaf_probability_equals_training_churn_rate(members, train):
    scored = score(classifiers.fit_decision_tree(train, depth=3), members).toPandas()
    churn_rates = scored[scored.split == "train"].groupby("probability").is_churn.mean()
    assert churn_rates.tolist() == pytest.approx(churn_rates.index.tolist())
    scores.assert_beats_baseline(scored[scored.split == "holdout"])


def test_training_set_rejects_empty_input(members):
    with pytest.raises(ValueError, match="no labelled members"):
        TrainingSet.of(members.limit(0), FEATURE_COLUMNS)


def test_logistic_regression_minimizes_l2_regularized_loss(members, train):
    model = classifiers.fit_logistic(train)
    scored = get_train_split(score(model, members)).toPandas()
    errors = scored.probability - scored.is_churn
    gradient = (
        scored[FEATURE_COLUMNS].T @ errors + model.stages[-1].coefficients.toArray()
    )
    assert abs(errors.sum()) < 0.01
    assert (gradient.abs() / [100, 1, 1] < 0.01).all()


def test_training_curve_decreases_from_baseline_to_final_loss(spark, members, train):
    model = classifiers.fit_logistic(train, penalty=0)
    losses = training_curve(spark, model).toPandas().loss
    scored = get_train_split(score(model, members)).toPandas()
    assert losses.iloc[0] == pytest.approx(
        scores.log_loss(scored.is_churn, scored.is_churn.mean())
    )
    assert losses.iloc[-1] == pytest.approx(
        scores.log_loss(scored.is_churn, scored.probability)
    )
    assert losses.is_monotonic_decreasing


def test_metrics_match_hand_computed_values(spark):
    scored = create_small_dataframe(
        spark,
        [(1, 1.0), (1, 0.5), (0, 0.75), (1, 0.0)],
        "is_churn int, probability double",
    )
    expected_loss = (np.log(2) + np.log(4) + np.log(1e15)) / 4
    assert_rows_equal(
        log_loss(scored),
        [(4, 0.75, expected_loss, scores.log_loss(np.array([1, 1, 1, 0]), 0.75))],
    )
    assert_rows_equal(confusion_metrics(scored), [(0, 1, 2, 1, 0.25, 0.75)])
