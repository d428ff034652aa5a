"""Tests for random forests on large training sets, where trees are trained per branch and stored in a table."""

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from lapsewise.ml.binning import BINS, compute_bin_edges
from lapsewise.ml.classifiers import fit_random_forest
from lapsewise.ml.explain import feature_importance
from lapsewise.ml.training import TrainingSet, score
from tests.comparing import assert_rows_equal

NUM_MEMBERS = 30_000
FEATURE_COLUMNS = ["signal", "noise", "constant"]


@pytest.fixture(scope="module")
def members(spark):
    features = spark.range(NUM_MEMBERS).selectExpr(
        "id AS new_id", "id % 10 AS signal", "id % 7 AS noise", "1 AS constant"
    )
    return features.selectExpr(
        "*", "int(pmod(xxhash64(new_id), 12) < signal) AS is_churn"
    )


@pytest.fixture(scope="module")
def model(members):
    return fit_random_forest(
        TrainingSet.of(members, FEATURE_COLUMNS), trees=25, depth=6
    )


def predict_probabilities(model, members):
    return score(model, members).toPandas().sort_values("new_id").probability.to_numpy()


def reference_leaf_values(features, labels, weights, impurity, depth):
    """Return each row's leaf value in a greedy best-split tree, merging leaves that predict the same label."""

    def weighted_impurity(mask):
        counts = np.bincount(labels[mask], weights[mask])
        probs = counts[counts > 0] / counts.sum()
        return counts.sum() * (
            1 - probs @ probs if impurity == "gini" else -probs @ np.log(probs)
        )

    rates = np.full(len(labels), node_rate := np.average(labels, weights=weights))
    splits = [
        column <= value for column in features.T for value in np.unique(column)[:-1]
    ]
    if depth and splits:
        left_mask = min(
            splits, key=lambda mask: weighted_impurity(mask) + weighted_impurity(~mask)
        )
        for side in left_mask, ~left_mask:
            rates[side] = reference_leaf_values(
                features[side], labels[side], weights[side], impurity, depth - 1
            )
    return rates if len(set(rates > 0.5)) == 2 else np.full(len(labels), node_rate)


def test_trees_are_saved_as_table_and_reload_with_same_predictions(
    spark, members, model, tmp_path
):
    model.write().overwrite().save(str(tmp_path / "model"))
    assert (
        spark.read.parquet(str(tmp_path / "model" / "stages" / "*" / "trees")).count()
        == 25
    )
    reloaded = PipelineModel.load(str(tmp_path / "model"))
    assert (
        predict_probabilities(reloaded, members).tolist()
        == predict_probabilities(model, members).tolist()
    )


def test_trees_are_independent_of_partitioning(members, model):
    train = TrainingSet.of(members, FEATURE_COLUMNS)
    repartitioned = TrainingSet(
        train.rows.repartition(3),
        train.assembler,
        train.identity,
        train.size,
        train.churners,
    )
    refitted = fit_random_forest(repartitioned, trees=25, depth=6)
    assert sorted(refitted.stages[-1].table.collect()) == sorted(
        model.stages[-1].table.collect()
    )


@pytest.mark.parametrize("count", [0, 3])
def test_scoring_preserves_duplicate_rows(members, model, count):
    subset = members.where(f"new_id < {count}")
    assert_rows_equal(
        score(model, subset.union(subset)).select(*members.columns),
        subset.union(subset),
    )


def test_feature_importance_ranks_signal_first(spark, model):
    ranking = feature_importance(spark, model).collect()
    assert [row.feature for row in ranking] == FEATURE_COLUMNS
    assert (
        sum(row.importance for row in ranking),
        ranking[-1].importance,
    ) == pytest.approx((1, 0))


def test_skewed_feature_uses_all_bins(members):
    (edges,) = compute_bin_edges(
        TrainingSet.of(
            members.selectExpr("*", "if(signal = 9, new_id, 0) AS rare"), ["rare"]
        ),
        0,
    )
    assert len(edges) == BINS - 1 and edges == sorted(edges) and edges[0] < 200


def test_training_set_is_not_downsampled_by_default(spark):
    labelled = spark.range(1_050_000).selectExpr(
        "id AS new_id", "id % 3 AS signal", "int(id % 2) AS is_churn"
    )
    assert TrainingSet.of(labelled, ["signal"]).rows.count() == 1_050_000
