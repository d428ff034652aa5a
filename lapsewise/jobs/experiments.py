"""Experiments on the labelled members of a design matrix: holdouts, sweeps, cross-validation and a backtest."""

from __future__ import annotations

import logging
import math
from collections.abc import Callable, Sequence
from statistics import fmean, pstdev

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lapsewise.jobs.scoring import fit_final_forest
from lapsewise.ml import classifiers
from lapsewise.ml.boosting import fit_boosted_trees
from lapsewise.ml.design import DesignMatrix
from lapsewise.ml.explain import training_curve
from lapsewise.ml.knn import knn_classify
from lapsewise.ml.metrics import (
    clip_probability,
    confusion_counts,
    is_correct,
    mean_log_loss,
    report_model_metrics,
    row_loss,
)
from lapsewise.ml.networks import fit_mlp
from lapsewise.ml.resampling import smote, undersample
from lapsewise.ml.splits import SEED, split, get_train_split
from lapsewise.ml.training import FittedModel, TrainingSet, score
from lapsewise.ml.tuning import Folds, GridSearch, cross_validate, grid_search
from lapsewise.operators.numbering import number_rows
from lapsewise.operators.rows import union_batches, union_with_source, repeat_rows
from lapsewise.parallel import run_concurrently, map_concurrently
from lapsewise.sources.literals import create_small_dataframe
from lapsewise.sources.scratch import materialize

log = logging.getLogger(__name__)

Fit = Callable[[TrainingSet], FittedModel]

# Split seed for the decision tree and deep network experiments; all other holdouts use the default seed.
STUDY_SEED = 1

TREE_DEPTHS = range(7, 15)
FOREST_DEPTHS = range(20, 27)
CROSS_VALIDATED_ROUNDS = 50

# Hyperparameters for models trained on balanced samples. Oversampled forests are (impurity, trees, depth) tuples.
UNDERSAMPLED_BOOSTING = {
    "rounds": 100,
    "depth": 3,
    "rate": 0.3,
    "min_leaf_weight": 3,
    "sampling": 1.0,
}
UNDERSAMPLED_FOREST = {"impurity": "gini", "trees": 25, "depth": 15}
OVERSAMPLED_FORESTS = (
    ("gini", 25, 10),
    ("gini", 15, 10),
    ("entropy", 15, 10),
    ("gini", 25, 15),
)

# Boolean features excluded from the neural network inputs.
PAYMENT_FLAGS = ("stopped_ar", "lst_free_trial", "not_equal", "lst_memb_expire_post")
MISSING_FLAGS = ("missing_txns", "missing_memb")


def logistic_holdout(design: DesignMatrix) -> DataFrame:
    """Run a holdout evaluation of L2-regularised logistic regression."""
    return _evaluate_holdout(
        "logistic regression", design, classifiers.fit_logistic
    ).drop("predicted")


def svm_holdout(design: DesignMatrix) -> DataFrame:
    """Run a holdout evaluation of a calibrated linear SVM, including each member's ``margin`` in the output."""
    return _evaluate_holdout(
        "support vector machine", design, classifiers.fit_svm, classifiers.svm_margin()
    ).drop("predicted")


def deep_network_holdout(design: DesignMatrix) -> DataFrame:
    """Run a holdout evaluation of a small MLP with three hidden layers."""
    fit = _with_loss_logging(
        lambda train: fit_mlp(train, hidden=(3, 7, 5), max_iter=2_500)
    )
    return _evaluate_holdout(
        "deep network",
        design,
        fit,
        seed=STUDY_SEED,
        exclude=(*PAYMENT_FLAGS, *MISSING_FLAGS),
    )


def wide_network_holdout(design: DesignMatrix) -> DataFrame:
    """Run a holdout evaluation of a wide MLP with two hidden layers."""
    fit = _with_loss_logging(
        lambda train: fit_mlp(train, hidden=(145, 12), max_iter=10_000)
    )
    return _evaluate_holdout("wide network", design, fit, exclude=PAYMENT_FLAGS)


def _with_loss_logging(fit: Fit) -> Fit:
    def fit_and_log(train: TrainingSet) -> FittedModel:
        model = fit(train)
        for iteration, loss in enumerate(model.loss_history):
            log.info("iteration %d: training loss %.6f", iteration, loss)
        return model

    return fit_and_log


def _evaluate_holdout(
    title: str,
    design: DesignMatrix,
    fit: Fit,
    *extra_columns: Column,
    seed: int = SEED,
    exclude: Sequence[str] = (),
) -> DataFrame:
    """Fit on the train split of the labelled members, then score both splits and report their metrics."""
    split_df = split(design.cohort("train"), seed=seed)
    scored = score(
        fit(_full_training_set(get_train_split(split_df), design.inputs(exclude))),
        split_df,
        *extra_columns,
    )
    return _report_scores(
        title,
        scored.select(
            "msno", "split", "is_churn", *scored.drop(*split_df.columns).columns
        ),
        "split",
    )


def _full_training_set(
    labelled: DataFrame, input_columns: Sequence[str]
) -> TrainingSet:
    """Build a training set with no row limit, for models whose size is independent of the row count."""
    return TrainingSet.of(labelled, input_columns, max_fit_rows=math.inf)


def _report_scores(title: str, scored: DataFrame, by: str) -> DataFrame:
    scores = materialize(scored)
    report_model_metrics(title, scores, by)
    return scores


def naive_bayes_scores(design: DesignMatrix) -> DataFrame:
    """Fit Gaussian naive Bayes on all labelled members and score both cohorts."""
    scored = score(
        classifiers.fit_gaussian_nb(
            _full_training_set(design.cohort("train"), design.features)
        ),
        design.rows,
    )
    probability = clip_probability(F.col("probability")).alias("probability")
    return _report_scores(
        "naive Bayes",
        scored.select("cohort", "msno", "is_churn", probability),
        "cohort",
    )


def logistic_training_curve(design: DesignMatrix, max_iter: int = 2_000) -> DataFrame:
    """Return the training loss per iteration for an unregularised logistic regression."""
    model = classifiers.fit_logistic(
        _full_training_set(design.cohort("train"), design.features), 0.0, max_iter
    )
    return training_curve(design.rows.sparkSession, model)


def out_of_time_backtest(design: DesignMatrix, train_cohort: str) -> DataFrame:
    """Fit the final random forest on an earlier cohort and score all cohorts."""
    scored = score(fit_final_forest(design, train_cohort), design.rows)
    return _report_scores(
        "backtest", scored.select("cohort", "msno", "is_churn", "probability"), "cohort"
    )


def _split_and_undersample(design: DesignMatrix) -> tuple[DataFrame, DataFrame]:
    """Return labelled members with ``split`` and ``copies``, and the balanced sample with a ``sample_id`` per copy."""
    split_df = split(design.cohort("train"))
    sample_counts = undersample(
        get_train_split(split_df).select("msno", "is_churn")
    ).drop("is_churn")
    split_df = materialize(
        split_df.join(sample_counts, "msno", "left").fillna(0, "copies")
    )
    return split_df, number_rows(
        repeat_rows(split_df, "copies"), ["new_id", "copy_no"], "sample_id"
    )


def undersampled_forest_holdout(design: DesignMatrix) -> DataFrame:
    """Evaluate a random forest fitted on an undersampled train split. Probabilities are not recalibrated."""
    split_df, sample = _split_and_undersample(design)
    train = TrainingSet.of(sample, design.inputs(), ["sample_id"])
    forest = classifiers.fit_random_forest(train, **UNDERSAMPLED_FOREST)
    scored = score(forest, split_df).select(
        "msno", "split", "is_churn", "probability", "copies"
    )
    return _report_scores("undersampled forest", scored, "split")


def compare_classifiers(design: DesignMatrix) -> DataFrame:
    """Fit six classifiers on the same balanced sample and rank them by log loss on the imbalanced holdout."""
    spark = design.rows.sparkSession
    split_df, sample = _split_and_undersample(design)
    split_df = split_df.where((F.col("split") == "holdout") | (F.col("copies") > 0))
    train, train_without_clusters = run_concurrently(
        spark,
        lambda: TrainingSet.of(sample, design.inputs(), ["sample_id"]),
        lambda: TrainingSet.of(sample, design.features, ["sample_id"]),
    )
    scorers = {
        "boosted": lambda: score(
            fit_boosted_trees(train, **UNDERSAMPLED_BOOSTING), split_df
        ),
        "forest": lambda: score(
            classifiers.fit_random_forest(train, **UNDERSAMPLED_FOREST), split_df
        ),
        "knn": lambda: knn_classify(
            sample, split_df, design.features, train_id="sample_id"
        ),
        "logistic": lambda: score(classifiers.fit_logistic(train), split_df),
        "naive_bayes": lambda: score(
            classifiers.fit_gaussian_nb(train_without_clusters), split_df
        ),
        "svm": lambda: score(classifiers.fit_svm(train), split_df),
    }

    def evaluate_model(model_name: str) -> tuple:
        loss = row_loss(F.col("is_churn"), F.col("probability"))
        is_holdout = F.col("split") == "holdout"
        losses = F.sum(loss * F.col("copies")) / F.sum("copies"), F.avg(
            F.when(is_holdout, loss)
        )
        return (
            model_name,
            *scorers[model_name]()
            .agg(F.sum("copies"), F.count_if(is_holdout), *losses)
            .first(),
        )

    metrics = create_small_dataframe(
        spark,
        map_concurrently(spark, evaluate_model, scorers),
        "model string, sample_rows bigint, holdout_rows bigint, train_log_loss double, holdout_log_loss double",
    )
    return metrics.withColumn(
        "loss_rank", F.row_number().over(Window.orderBy("holdout_log_loss", "model"))
    )


def oversampled_forest_comparison(design: DesignMatrix) -> DataFrame:
    """Compare four random forests fitted on a SMOTE-balanced train split; synthetic rows are not scored."""
    split_df = split(design.cohort("train"))
    feature_columns = (
        F.col("features")[index].alias(name)
        for index, name in enumerate(design.features)
    )
    synthetic = smote(get_train_split(split_df), design.features).select(
        "synthetic_id", "is_churn", *feature_columns
    )
    balanced = materialize(
        union_batches(
            get_train_split(split_df).select("new_id", "is_churn", *design.features),
            synthetic,
        )
    )
    train = TrainingSet.of(
        balanced, design.features, identity=["new_id", "synthetic_id"]
    )
    configs = {
        f"{impurity}_{trees}_{depth}": (trees, impurity, depth)
        for impurity, trees, depth in OVERSAMPLED_FORESTS
    }

    def evaluate_config(config_name: str) -> DataFrame:
        scored = score(
            classifiers.fit_random_forest(train, *configs[config_name]), split_df
        )
        return _report_scores(
            config_name,
            scored.select("msno", "split", "is_churn", "probability"),
            "split",
        )

    scores = map_concurrently(design.rows.sparkSession, evaluate_config, configs)
    return union_with_source(dict(zip(configs, scores, strict=True)), "setting")


def tree_depth_sweep(
    design: DesignMatrix, depths: Sequence[int] = TREE_DEPTHS
) -> DataFrame:
    """Return train and holdout log loss and holdout confusion counts per decision tree depth, flagging the best."""
    spark = design.rows.sparkSession
    split_df = split(design.cohort("train"), seed=STUDY_SEED)
    train = TrainingSet.of(get_train_split(split_df), design.inputs())

    def evaluate_depth(depth: int) -> tuple:
        scored = score(classifiers.fit_decision_tree(train, depth), split_df)
        holdout_metrics = scored.where(F.col("split") == "holdout").agg(
            mean_log_loss(), *confusion_counts()
        )
        return (
            depth,
            *get_train_split(scored).agg(mean_log_loss()).first(),
            *holdout_metrics.first(),
        )

    metrics = create_small_dataframe(
        spark,
        map_concurrently(spark, evaluate_depth, depths),
        "max_depth int, train_log_loss double, holdout_log_loss double, tn bigint, fp bigint, fn bigint, tp bigint",
    )
    return metrics.withColumn(
        "is_best",
        F.row_number().over(Window.orderBy("holdout_log_loss", "max_depth")) == 1,
    )


def tree_cross_validation(
    design: DesignMatrix, depth: int = 14, folds: int = 10
) -> DataFrame:
    """Cross-validate a decision tree on the train split; return per-fold accuracy, its mean and standard deviation."""
    cv_folds = Folds(
        get_train_split(split(design.cohort("train"), seed=STUDY_SEED)),
        design.inputs(),
        folds,
    )
    scored = cross_validate(
        lambda train: classifiers.fit_decision_tree(train, depth), cv_folds
    )
    per_fold = scored.groupBy("fold").agg(
        F.count("*").alias("fold_rows"),
        F.sum("is_churn").alias("fold_churners"),
        F.count_if(is_correct()).alias("correct"),
    )
    window = Window.partitionBy()
    return per_fold.withColumn(
        "accuracy", F.col("correct") / F.col("fold_rows")
    ).withColumns(
        {
            "mean_accuracy": F.avg("accuracy").over(window),
            "std_accuracy": F.stddev_pop("accuracy").over(window),
        }
    )


def boosted_cross_validation(
    design: DesignMatrix, rounds: int = CROSS_VALIDATED_ROUNDS, folds: int = 5
) -> DataFrame:
    """Cross-validate boosted trees and return each labelled member's out-of-fold probability and fold log loss."""
    cv_folds = Folds(design.cohort("train"), design.inputs(), folds)
    scored = cross_validate(lambda train: fit_boosted_trees(train, rounds), cv_folds)
    losses = [
        loss
        for _, loss in sorted(scored.groupBy("fold").agg(mean_log_loss()).collect())
    ]
    log.info(
        "boosted trees: mean log loss %.6f, standard deviation %.6f over the folds",
        fmean(losses),
        pstdev(losses),
    )
    return scored.withColumn("fold_log_loss", F.lit(losses)[F.col("fold")])


def tree_depth_search(
    design: DesignMatrix, depths: Sequence[int] = range(1, 9), folds: int = 5
) -> GridSearch:
    """Tune the depth of an interpretable decision tree by cross-validation, then refit with the best depth."""
    cv_folds = Folds(design.cohort("train"), design.inputs(), folds)
    return grid_search(
        classifiers.fit_decision_tree, "max_depth", sorted(depths), cv_folds
    )


def forest_depth_search(
    design: DesignMatrix, depths: Sequence[int] = FOREST_DEPTHS, folds: int = 5
) -> GridSearch:
    """Tune the final random forest's depth by cross-validation on members with transactions, then refit."""
    cv_folds = Folds(
        design.cohort("train").where(F.col("missing_txns") == 0), design.inputs(), folds
    )

    def fit_forest(train: TrainingSet, depth: int) -> FittedModel:
        return classifiers.fit_random_forest(train, depth=depth)

    return grid_search(fit_forest, "max_depth", sorted(depths), cv_folds)
