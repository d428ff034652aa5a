"""Tests for queries with no SQL equivalent and their jobs, including which models are fitted on which rows."""

from collections import Counter

import numpy as np
import pytest
from pyspark.ml.classification import MultilayerPerceptronClassifier

from lapsewise.jobs import experiments
from lapsewise.ml import classifiers
from lapsewise.plans import models
from lapsewise.plans.catalog import QUERIES
from lapsewise.plans.study import Study
from lapsewise.snapshots import TEST_SNAPSHOT, TRAIN_SNAPSHOT
from tests.awkward import make_edge_case_tables, write_parquet_tables
from tests.comparing import assert_rows_equal
from tests.side_by_side import run_all

TABLES = make_edge_case_tables()
LABELLED = len(TABLES["train_v2"])
TO_SCORE = len(TABLES["test_v2"])
NUM_CHURNERS = sum(label for _, label in TABLES["train_v2"])

# Key columns and expected row count for each query (None if the input tables do not fix the count).
EXPECTED_SHAPES = {
    "tree_depth_search": (["max_depth", "fold"], 40),
    "backtest_gains": (["decile"], 10),
    "feature_importance": (["model", "feature"], None),
    "logistic_training_curve": (["iteration"], None),
    "knn_churn_probability": (["msno"], TO_SCORE),
    "knn_weighted_probability": (["msno"], TO_SCORE),
    "approx_nearest_members": (["msno", "neighbour_msno"], 5 * TO_SCORE),
    "oversample_minority": (["synthetic_id"], LABELLED - 2 * NUM_CHURNERS),
    "undersample_majority": (["msno"], None),
    "holdout_split": (["msno"], LABELLED),
    "usage_clusters": (["msno"], None),
    "usage_cluster_profile": (["cluster9", "year_month"], None),
    "usage_cluster_sweep": (["k", "cluster_no"], None),
    "sample_member_series": (["new_id"], None),
    "usage_features_test": (["new_id"], TO_SCORE),
}


class FitAborted(Exception):
    """Raised to abort a fit once its parameters have been captured."""


@pytest.fixture(scope="module")
def result_of(spark, awkward_dir):
    futures = run_all(
        lambda name: QUERIES[name](spark, awkward_dir).toPandas(), EXPECTED_SHAPES
    )
    return lambda name: futures[name].result()


@pytest.mark.parametrize("name", EXPECTED_SHAPES)
def test_query_returns_one_row_per_key(result_of, name):
    (key_columns, expected_count), result = EXPECTED_SHAPES[name], result_of(name)
    assert (
        len(result.drop_duplicates(key_columns))
        == len(result)
        == (expected_count or len(result))
        > 0
    )


def test_forest_and_boosted_models_rank_same_features(result_of):
    forest, boosted = (
        result_of("feature_importance").query(f"model == '{name}'")
        for name in ("forest", "boosted")
    )
    assert set(forest.feature) == set(
        boosted.feature
    ) and forest.importance.sum() == pytest.approx(1)


def test_scoring_cohort_is_assigned_to_training_snapshot_centroids(
    spark, awkward_dir, result_of
):
    study = Study(spark, awkward_dir)
    train_summary = study.listening(TRAIN_SNAPSHOT)
    test_summary = study.listening(TEST_SNAPSHOT)
    result = result_of("usage_features_test").merge(test_summary.curves.toPandas())

    def assign_clusters(centroids):
        return [
            np.square(np.array(centroids.points) - series).sum(axis=1).argmin()
            for series in result.series
        ]

    assert (
        assign_clusters(train_summary.fit_centres())
        == result.cluster9.tolist()
        != assign_clusters(test_summary.fit_centres())
    )


def test_backtest_fit_has_no_leakage_from_data_after_january(
    spark, awkward_dir, tmp_path
):
    def filter_to_cutoff(table, date_index):
        return [row for row in TABLES[table] if (row[date_index] or 0) <= 20170131]

    modified_tables = TABLES | {
        "train_v2": [(key, 1 - label) for key, label in TABLES["train_v2"]]
    }
    modified_tables |= {
        f"transactions_{v}": filter_to_cutoff(f"transactions_{v}", 6)
        for v in ("v1", "v2")
    }
    modified_tables |= {
        f"user_logs_{v}": filter_to_cutoff(f"user_logs_{v}", 1) for v in ("v1", "v2")
    }
    data_dirs = [awkward_dir, write_parquet_tables(modified_tables, tmp_path)]
    futures = run_all(
        lambda data_dir: models.out_of_time_backtest(spark, data_dir).where(
            "cohort = 'train_v1'"
        ),
        data_dirs,
    )
    assert_rows_equal(*(future.result() for future in futures.values()))


@pytest.mark.parametrize(
    ("name", "hidden"),
    [("deep_network_holdout", [3, 7, 5]), ("wide_network_holdout", [145, 12])],
)
def test_network_has_expected_hidden_layers_and_final_fit_uses_full_train_split(
    design, monkeypatch, name, hidden
):
    fit_calls = []
    original_fit = MultilayerPerceptronClassifier.fit

    def fit_one_iteration(network, df):
        fit_calls.append((network.getLayers()[1:-1], df.count()))
        return original_fit(network.setMaxIter(1), df)

    monkeypatch.setattr(MultilayerPerceptronClassifier, "fit", fit_one_iteration)
    train_count = getattr(experiments, name)(design).where("split = 'train'").count()
    assert fit_calls[-1] == (hidden, train_count) and fit_calls[0][1] < train_count


def test_depth_search_fits_one_forest_per_depth_and_fold(design, monkeypatch):
    fit_calls = []

    def fake_fit_random_forest(train, depth):
        fit_calls.append((depth, id(train)))
        return classifiers.fit_decision_tree(train, 0)

    monkeypatch.setattr(classifiers, "fit_random_forest", fake_fit_random_forest)
    experiments.forest_depth_search(design)
    assert len(set(fit_calls)) == 36 and Counter(
        depth for depth, _ in fit_calls[:-1]
    ) == dict.fromkeys(range(20, 27), 5)
