"""Tests for holdout splits, stratified folds, undersampling and SMOTE."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from lapsewise.ml.resampling import smote, undersample
from lapsewise.ml.splits import split, assign_stratified_folds
from tests.comparing import assert_rows_equal


def cohort(spark, num_members, num_churners):
    """Build a cohort whose feature points lie on a spiral to avoid distance ties."""
    member_id = F.col("id")
    return spark.range(num_members).select(
        member_id.alias("new_id"),
        F.format_string("m%05d", member_id).alias("msno"),
        (member_id < num_churners).cast("int").alias("is_churn"),
        (member_id * F.cos(member_id)).alias("x"),
        (member_id * F.sin(member_id)).alias("y"),
    )


def reorder_rows(df):
    return df.repartition(7).sortWithinPartitions(F.desc("msno"))


def test_split_is_deterministic_and_close_to_expected_size(spark):
    members = cohort(spark, 10_000, 600)
    holdout = split(members).where("split = 'holdout'")
    assert holdout.count() == pytest.approx(2000, abs=200)
    assert_rows_equal(split(reorder_rows(members)).where("split = 'holdout'"), holdout)
    assert split(members, seed=1).intersect(holdout).count() < 600


@pytest.mark.parametrize(("share", "part"), [(0, "train"), (1, "holdout")])
def test_holdout_fraction_of_zero_or_one_yields_single_split(spark, share, part):
    assert_rows_equal(
        split(cohort(spark, 500, 5), share).select("split").distinct(), [(part,)]
    )


def test_folds_are_stratified_and_deterministic(spark):
    members = cohort(spark, 1003, 67)
    folds = assign_stratified_folds(members, 10)
    sizes = folds.toPandas().groupby(["is_churn", "fold"]).size().unstack()
    assert list(sizes.columns) == list(range(10))
    assert (sizes.max(axis=1) - sizes.min(axis=1) <= 1).all()
    assert_rows_equal(assign_stratified_folds(reorder_rows(members), 10), folds)


@pytest.mark.parametrize(
    ("churners", "rare_label", "size"),
    [(300, 1, 300), (700, 0, 300), (500, 1, 500), (0, 1, 0), (1000, 0, 0)],
)
def test_undersamples_majority_to_minority_size_with_replacement(
    spark, churners, rare_label, size
):
    members = cohort(spark, 1000, churners)
    sample = undersample(members).collect()
    majority_copies = [row.copies for row in sample if row.is_churn != rare_label]
    assert [row.copies for row in sample if row.is_churn == rare_label] == [1] * size
    assert (len(sample), sum(majority_copies), max(majority_copies) > 1) == (
        1000,
        size,
        size > 0,
    )
    assert_rows_equal(undersample(reorder_rows(members)), sample)


@pytest.mark.parametrize("churners", [3, 40])
def test_smote_interpolates_between_minority_class_neighbours(spark, churners):
    members = cohort(spark, 2000, churners)
    points = {
        row.msno: np.array([row.x, row.y])
        for row in members.where("is_churn = 1").collect()
    }
    neighbours = {
        key: sorted(
            points, key=lambda other, point=point: np.linalg.norm(points[other] - point)
        )[1:6]
        for key, point in points.items()
    }
    synthetic = smote(members, ["x", "y"]).collect()
    assert sorted(row.synthetic_id for row in synthetic) == list(
        range(2000 - 2 * churners)
    )
    assert {(row.base_msno, row.neighbour_msno) for row in synthetic} == {
        (a, b) for a in neighbours for b in neighbours[a]
    }
    for _, label, base, neighbour, step, features in synthetic:
        assert label == 1 and 0 <= step < 1
        assert features == pytest.approx(
            points[base] + step * (points[neighbour] - points[base])
        )
    assert_rows_equal(smote(reorder_rows(members), ["x", "y"]), synthetic)


@pytest.mark.parametrize("churners", [1, 5])
def test_smote_returns_no_rows_for_single_minority_sample_or_balanced_classes(
    spark, churners
):
    assert smote(cohort(spark, 10, churners), ["x", "y"]).collect() == []
