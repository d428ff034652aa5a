"""Tests for random forests fitted as several sub-forests on large training sets."""

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.classification import RandomForestClassifier

from lapsewise.ml.classifiers import fit_random_forest
from lapsewise.ml.explain import feature_importance
from lapsewise.ml.training import TrainingSet, score
from tests.comparing import assert_rows_equal

NUM_MEMBERS = 20_000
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
    return fit_random_forest(TrainingSet.of(members, FEATURE_COLUMNS), trees=7, depth=3)


def predict_probabilities(model, members):
    return (
        score(model, members.where("new_id < 70"))
        .toPandas()
        .sort_values("new_id")
        .probability.to_numpy()
    )


def test_subforests_fit_deterministically_on_all_rows_in_few_partitions(
    members, model, monkeypatch
):
    fit_calls = []
    original_fit = RandomForestClassifier.fit

    def spy_fit(forest, df):
        fit_calls.append((forest, df.count(), df.rdd.getNumPartitions()))
        return original_fit(forest, df)

    monkeypatch.setattr(RandomForestClassifier, "fit", spy_fit)
    refitted = fit_random_forest(
        TrainingSet.of(members.repartition(5), FEATURE_COLUMNS), trees=7, depth=3
    )
    assert {
        (forest.getImpurity(), forest.getMaxDepth(), *counts)
        for forest, *counts in fit_calls
    } == {("entropy", 3, NUM_MEMBERS, 2)}
    assert sum(forest.getNumTrees() for forest, *_ in fit_calls) == 7
    assert len({forest.getSeed() for forest, *_ in fit_calls}) == len(fit_calls) > 1
    assert (
        predict_probabilities(refitted, members).tolist()
        == predict_probabilities(model, members).tolist()
    )


def test_trees_are_weighted_equally(members, model):
    assembler, ensemble = model.stages
    trees = [
        PipelineModel([assembler, tree])
        for forest in ensemble.forests
        for tree in forest.trees
    ]
    assert predict_probabilities(model, members) == pytest.approx(
        np.mean([predict_probabilities(tree, members) for tree in trees], 0)
    )


@pytest.mark.parametrize("count", [0, 3])
def test_scoring_preserves_duplicate_rows(members, model, count):
    subset = members.where(f"new_id < {count}")
    assert_rows_equal(
        score(model, subset.union(subset)).select(*members.columns),
        subset.union(subset),
    )


def test_feature_importance_aggregates_all_trees(spark, model):
    trees = [tree for forest in model.stages[-1].forests for tree in forest.trees]
    importances = sum(tree.featureImportances.toArray() for tree in trees)
    assert_rows_equal(
        feature_importance(spark, model),
        zip(
            FEATURE_COLUMNS,
            (importances / importances.sum()).tolist(),
            [1, 2, 3],
            strict=True,
        ),
    )


def test_save_and_load_preserves_subforests_and_predictions(members, model, tmp_path):
    model.write().overwrite().save(str(tmp_path / "model"))
    reloaded = PipelineModel.load(str(tmp_path / "model"))
    assert [forest.getNumTrees for forest in reloaded.stages[-1].forests] == [
        2,
        2,
        1,
        1,
        1,
    ]
    assert (
        predict_probabilities(reloaded, members).tolist()
        == predict_probabilities(model, members).tolist()
    )
