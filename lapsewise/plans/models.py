"""Queries that prepare model input, and train, compare and apply churn classifiers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsewise.jobs import experiments, feature_tables, scoring
from lapsewise.jobs.model_search import search_models
from lapsewise.jobs.refresh import Release, run_cycle
from lapsewise.ml.design import DesignMatrix
from lapsewise.ml.knn import knn_classify, find_similar_members
from lapsewise.ml.resampling import smote, undersample
from lapsewise.ml.splits import split
from lapsewise.plans.study import Study
from lapsewise.reports.gains import gains_table, add_deciles
from lapsewise.snapshots import BACKTEST_SNAPSHOT, TEST_SNAPSHOT, TRAIN_SNAPSHOT
from lapsewise.sources.exports import Exports
from lapsewise.sources.outputs import write_table
from lapsewise.sources.scratch import new_scratch_path


def _build_train_test_matrix(spark: SparkSession, data_dir: str) -> DesignMatrix:
    study = Study(spark, data_dir)
    return study.design(study.train, study.test)


def _build_train_matrix(spark: SparkSession, data_dir: str) -> DesignMatrix:
    study = Study(spark, data_dir)
    return study.design(study.train)


def _load_stored_matrix(spark: SparkSession, data_dir: str) -> DesignMatrix:
    study = Study(spark, data_dir)
    features_dir = new_scratch_path(spark, "features")
    feature_tables.write_feature_tables(
        study.feature_tables(study.train, study.test), features_dir
    )
    return feature_tables.read_design_matrix(spark, features_dir, study.id_map)


def design_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the stored train and test feature tables into a numeric design matrix with a shared schema."""
    return _load_stored_matrix(spark, data_dir).packed()


def holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the labelled members deterministically into a training set and a 20% holdout."""
    return split(Exports(spark, data_dir).table("train_v2"))


def undersample_majority(spark: SparkSession, data_dir: str) -> DataFrame:
    """Undersample the majority class to the minority class size and return each labelled member's sample count."""
    return undersample(Exports(spark, data_dir).table("train_v2"))


def oversample_minority(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate synthetic minority-class samples with SMOTE to balance the training cohort."""
    matrix = _build_train_matrix(spark, data_dir)
    return smote(matrix.cohort("train"), matrix.features)


def forest_submission(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the train and test cohorts with the final random forest."""
    return scoring.forest_submission(
        _build_train_test_matrix(spark, data_dir), new_scratch_path(spark, "submission")
    )


def segmented_forest_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the train and test cohorts with separate random forests for members with and without transactions."""
    return scoring.segmented_forest_submission(
        _build_train_test_matrix(spark, data_dir), new_scratch_path(spark, "submission")
    )


def boosted_trees_submission(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the train and test cohorts with gradient-boosted trees, reserving a holdout for evaluation."""
    return scoring.boosted_trees_submission(
        _build_train_test_matrix(spark, data_dir), new_scratch_path(spark, "submission")
    )


def boosted_early_stop_submission(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the train and test cohorts using low-learning-rate boosting with early stopping on validation loss."""
    return scoring.boosted_early_stop_submission(
        _build_train_test_matrix(spark, data_dir), new_scratch_path(spark, "submission")
    )


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank features by importance in the final random forest and in the gradient-boosted trees."""
    return scoring.submitted_models_importance(_build_train_matrix(spark, data_dir))


def logistic_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the labelled members with a regularised logistic regression trained without the holdout."""
    return experiments.logistic_holdout(_build_train_matrix(spark, data_dir))


def logistic_training_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training loss per iteration of an unregularised logistic regression, to check convergence."""
    return experiments.logistic_training_curve(_build_train_matrix(spark, data_dir))


def svm_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the labelled members with a calibrated linear SVM."""
    return experiments.svm_holdout(_build_train_matrix(spark, data_dir))


def naive_bayes_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the train and test cohorts with Gaussian naive Bayes."""
    return experiments.naive_bayes_scores(_build_train_test_matrix(spark, data_dir))


def deep_network_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the labelled members using a small neural network with three hidden layers."""
    return experiments.deep_network_holdout(_build_train_matrix(spark, data_dir))


def wide_network_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the labelled members using a wide neural network with two hidden layers."""
    return experiments.wide_network_holdout(_build_train_matrix(spark, data_dir))


def undersampled_forest_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the labelled members with a random forest fitted to an undersampled training set."""
    return experiments.undersampled_forest_holdout(_build_train_matrix(spark, data_dir))


def oversampled_forest_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the labelled members with four random forests fitted to a training set with synthetic churners added."""
    return experiments.oversampled_forest_comparison(
        _build_train_matrix(spark, data_dir)
    )


def compare_classifiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train six classifier types on the same balanced sample and rank them by holdout log loss."""
    return experiments.compare_classifiers(_build_train_matrix(spark, data_dir))


def tree_depth_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare decision trees of increasing depth by log loss and confusion matrix counts."""
    return experiments.tree_depth_sweep(_build_train_matrix(spark, data_dir))


def tree_depth_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a shallow decision tree's cross-validated log loss per depth and fold, flagging the best depth.

    Spark merges sibling leaves that predict the same label. When churners are rare this prunes many early splits, so
    the losses of the shallowest trees also reflect the pruning.
    """
    return experiments.tree_depth_search(_build_train_matrix(spark, data_dir)).losses


def tree_cross_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a decision tree's accuracy on each of ten stratified folds, with the mean and spread across folds."""
    return experiments.tree_cross_validation(_build_train_matrix(spark, data_dir))


def boosted_cross_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each labelled member's out-of-fold churn probability from gradient-boosted trees."""
    return experiments.boosted_cross_validation(_build_train_matrix(spark, data_dir))


def forest_depth_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the final random forest's cross-validated log loss per depth and fold, flagging the best depth."""
    return experiments.forest_depth_search(_build_train_matrix(spark, data_dir)).losses


def out_of_time_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the final random forest on the February cohort and evaluate it on March to simulate production use."""
    study = Study(spark, data_dir, population=("train_v1", "train_v2", "test_v2"))
    matrix = study.design(
        study.cohort("train_v1", "train_v1"), study.cohort("train_v2", "train_v2")
    )
    return experiments.out_of_time_backtest(matrix, "train_v1")


def backtest_gains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the March backtest's gains table: churners captured and observed churn per predicted risk decile."""
    scored = (
        out_of_time_backtest(spark, data_dir)
        .where(F.col("cohort") == "train_v2")
        .drop("cohort")
    )
    return gains_table(
        write_table(add_deciles(scored, "msno"), new_scratch_path(spark, "deciles"))
    )


def stored_feature_model_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank random forests of seven depths and boosted trees by cross-validated loss on the stored feature tables."""
    return search_models(
        _load_stored_matrix(spark, data_dir), new_scratch_path(spark, "search")
    )


def monthly_model_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run one monthly cycle per release and return the scores, with the second release labelling the first's scores."""
    exports = Exports(spark, data_dir)
    store_dir = new_scratch_path(spark, "store")
    release_v1, release_v2 = (Release.of(version, exports.table) for version in (1, 2))
    run_cycle(release_v1, store_dir, BACKTEST_SNAPSHOT, TRAIN_SNAPSHOT)
    return run_cycle(release_v2, store_dir, TRAIN_SNAPSHOT, TEST_SNAPSHOT)


def knn_churn_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each test member by the churn rate of their five nearest labelled neighbours, using exact k-NN."""
    matrix = _build_train_test_matrix(spark, data_dir)
    scored = knn_classify(
        matrix.cohort("train"), matrix.cohort("test"), matrix.features
    )
    return scored.select("msno", "probability", "farthest_distance")


def knn_weighted_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score test members as in ``knn_churn_probability``, weighting neighbours by inverse distance."""
    matrix = _build_train_test_matrix(spark, data_dir)
    scored = knn_classify(
        matrix.cohort("train"),
        matrix.cohort("test"),
        matrix.features,
        weights="distance",
    )
    return scored.select("msno", "probability", "farthest_distance")


def approx_nearest_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each test member's five approximate nearest labelled neighbours by probing a few small index cells."""
    matrix = _build_train_test_matrix(spark, data_dir)
    train = matrix.cohort("train")
    test = matrix.cohort("test")
    neighbours = find_similar_members(
        train, test, matrix.features, ["msno", "is_churn"], exact=False
    )
    return neighbours.join(test, "new_id").select(
        "msno", "neighbour_no", "neighbour_msno", "neighbour_is_churn", "distance"
    )
