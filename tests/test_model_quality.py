"""Model quality tests with production settings on about 8,000 members, evaluated only on held-out members."""

import os
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F
from lapsewise.ml.knn import as_points
from lapsewise.operators.neighbours import (
    APPROXIMATE_CELL_ROWS,
    PROBES,
    CellIndex,
    approximate_neighbours,
)
from lapsewise.plans import models
from lapsewise.plans.study import Study

# Minimum ROC AUC on the holdout set.
HOLDOUT_THRESHOLDS = {
    "boosted_trees_submission": 0.75,
    "wide_network_holdout": 0.75,
    "deep_network_holdout": 0.75,
    "svm_holdout": 0.7,
    "logistic_holdout": 0.75,
    "undersampled_forest_holdout": 0.75,
}


@pytest.fixture(scope="module")
def large_dir():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.1")


@pytest.fixture(scope="module")
def large(spark, large_dir):
    study = Study(spark, large_dir)
    return study.design(study.train, study.test)


def test_approximate_search_recall_is_at_least_90_percent(large):
    train, test = (
        as_points(large.cohort(name), large.features) for name in ("train", "test")
    )
    candidates = np.array([row.point for row in train.collect()])
    queries = test.collect()
    neighbours = approximate_neighbours(test, train, 5).toPandas()
    kth_distances = {
        row.id: np.sort(np.linalg.norm(candidates - row.point, axis=1))[4]
        for row in queries[::10]
    }
    sample = neighbours[neighbours.id.isin(kth_distances)]
    assert len(neighbours) == 5 * len(queries)
    assert (sample.distance <= sample.id.map(kth_distances) + 1e-9).mean() >= 0.9


def test_comparisons_per_query_stay_nearly_constant_as_candidates_grow(large):
    train, test = (
        as_points(large.cohort(name), large.features) for name in ("train", "test")
    )

    def count_comparisons(candidates):
        index = CellIndex.of(candidates, 5, APPROXIMATE_CELL_ROWS)
        probed_cells = index.nearest(test, PROBES).join(
            index.members.groupBy("cell").count(), "cell"
        )
        return probed_cells.agg(F.sum("count")).first()[0]

    assert count_comparisons(train) < 1.3 * count_comparisons(train.where("id % 4 = 0"))
