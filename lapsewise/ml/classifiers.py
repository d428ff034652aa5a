"""Classifier training. Each ``fit_*`` function returns a pipeline that ``training.score`` can apply."""

from __future__ import annotations

from pyspark.ml.classification import (
    DecisionTreeClassifier,
    LinearSVC,
    LogisticRegression,
    NaiveBayes,
    RandomForestClassifier,
)
from pyspark.ml.feature import VectorSlicer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column
from pyspark.sql import functions as F

from lapsewise.ml.binning import LARGE_DATASET_ROWS
from lapsewise.ml.groves import UNDIVIDED_ROWS, fit_groves
from lapsewise.ml.large_forest import fit_large_forest
from lapsewise.ml.training import FittedModel, TrainingSet

SEED = 0


def fit_decision_tree(train: TrainingSet, depth: int, seed: int = SEED) -> FittedModel:
    """Fit a decision tree using entropy impurity. At depth 0 it predicts the overall churn rate for every row."""
    return train.fit(
        DecisionTreeClassifier(impurity="entropy", maxDepth=depth, seed=seed)
    )


def fit_random_forest(
    train: TrainingSet,
    trees: int = 100,
    impurity: str = "entropy",
    depth: int = 23,
    seed: int = SEED,
) -> FittedModel:
    """Fit a random forest on bootstrap samples with sqrt(n) features per split. Defaults match the final model."""
    if train.size > LARGE_DATASET_ROWS:
        return fit_large_forest(train, trees, impurity, depth, seed)
    forest = RandomForestClassifier(
        numTrees=trees,
        impurity=impurity,
        maxDepth=depth,
        featureSubsetStrategy="sqrt",
        seed=seed,
        # Cache each row's node ids to avoid sending the partial trees to every task at every level.
        cacheNodeIds=True,
    )
    return (
        train.fit(forest) if train.size <= UNDIVIDED_ROWS else fit_groves(train, forest)
    )


def fit_logistic(
    train: TrainingSet, penalty: float = 1.0, max_iter: int = 100
) -> FittedModel:
    """Fit logistic regression on unscaled features, minimising ``sum(log_loss) + penalty * ||w||^2 / 2``."""
    return train.fit(
        LogisticRegression(
            labelCol="is_churn",
            regParam=penalty / train.size,
            standardization=False,
            maxIter=max_iter,
        )
    )


def fit_gaussian_nb(train: TrainingSet) -> FittedModel:
    """Fit Gaussian naive Bayes, using the class frequencies as priors."""
    if not train.has_both_labels:
        return fit_decision_tree(train, depth=0)
    return train.fit(NaiveBayes(modelType="gaussian"))


def fit_svm(train: TrainingSet, c: float = 10.0, max_iter: int = 100) -> FittedModel:
    """Fit a linear SVM, minimising ``c * sum(hinge_loss) + ||w||^2 / 2``.

    The margins are then calibrated to probabilities with Platt scaling (Platt, 1999).
    """
    svm = LinearSVC(
        regParam=1 / (c * train.size),
        standardization=False,
        maxIter=max_iter,
        rawPredictionCol="svm_scores",
        predictionCol="svm_label",
    )
    margin_slicer = VectorSlicer(
        inputCol="svm_scores", outputCol="svm_margin", indices=[1]
    )
    return train.fit(
        svm,
        margin_slicer,
        LogisticRegression(featuresCol="svm_margin", labelCol="is_churn", tol=1e-9),
    )


def svm_margin() -> Column:
    """Return the signed margin of a ``fit_svm`` model, as an extra output column for ``training.score``."""
    return vector_to_array(F.col("svm_margin"))[0].alias("margin")
