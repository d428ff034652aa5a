"""Tests for scoring runs and experiments with production settings and a real design matrix."""

import threading

import pytest

from lapsewise.jobs import experiments
from lapsewise.ml.design import CLUSTER_FLAGS
from lapsewise.ml.splits import split
from lapsewise.plans import models
from tests.scores import area_under_roc, assert_beats_baseline, log_loss

SCORING_RUNS = (
    "boosted_early_stop_submission",
    "boosted_trees_submission",
    "forest_submission",
    "segmented_forest_scores",
)
HOLDOUT_SEEDS = {
    "logistic_holdout": 27,
    "svm_holdout": 27,
    "deep_network_holdout": 1,
    "wide_network_holdout": 27,
}
OTHER_EXPERIMENTS = (
    "boosted_cross_validation",
    "compare_classifiers",
    "oversampled_forest_comparison",
    "tree_cross_validation",
    "tree_depth_sweep",
    "undersampled_forest_holdout",
)


@pytest.fixture(scope="module")
def submissions(tmp_path_factory):
    return tmp_path_factory.mktemp("submissions")


@pytest.fixture(scope="module")
def rows(design):
    return design.rows.toPandas()


@pytest.fixture(scope="module")
def labelled(rows):
    return rows[rows.cohort == "train"]


def get_holdout(design, seed=27):
    return (
        split(design.cohort("train"), seed=seed).where("split = 'holdout'").toPandas()
    )


def test_design_matrix_has_null_test_labels_and_one_cluster_per_member(design, rows):
    assert (rows.is_churn.isna() == (rows.cohort == "test")).all()
    assert (rows[list(CLUSTER_FLAGS)].sum(axis=1) == 1).all()
    assert ((rows.cluster_9 == 1) == (rows.total_entries == 0)).all()
    assert not {"msno", "new_id", "is_churn"} & set(design.inputs())


def test_depth_search_uses_given_depths_and_only_members_with_transactions(
    design, labelled
):
    search = experiments.forest_depth_search(design, depths=[6, 1])
    per_depth = (
        search.losses.toPandas()
        .groupby("max_depth")
        .agg({"fold_rows": "sum", "is_best": "all"})
    )
    assert per_depth.fold_rows.tolist() == [(labelled.missing_txns == 0).sum()] * 2
    assert per_depth.is_best.tolist() == [False, True]
    assert search.best == search.model.stages[-1].getMaxDepth() == 6


def test_forest_trained_on_february_generalizes_to_march(spark, medium_dir):
    scored = models.out_of_time_backtest(spark, medium_dir).toPandas()
    assert_beats_baseline(scored[scored.cohort == "train_v1"])
    assert area_under_roc(scored[scored.cohort == "train_v2"]) > 0.7
