"""Training set preparation, fitting and scoring shared by all models."""

from __future__ import annotations

import logging
import math
from collections.abc import Callable, Hashable, Sequence
from dataclasses import dataclass, field
from threading import Lock
from typing import Protocol, TypeVar

from pyspark import SparkContext
from pyspark.ml import Estimator, PipelineModel, Transformer
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapsewise.functions.draws import random_fraction
from lapsewise.sources.scratch import materialize

log = logging.getLogger(__name__)

Prepared = TypeVar("Prepared")

THRESHOLD = 0.5

FIT_PARTITIONS_SETTING = "spark.lapsewise.fitPartitions"
MAX_FIT_ROWS_SETTING = "spark.lapsewise.maxFitRows"

# Declares two classes, which saves estimators a pass over the data and applies even if one class has no rows.
# With this metadata LogisticRegression treats any constant label as 1, so it uses the raw is_churn column instead.
_BINARY_LABEL_METADATA = {"ml_attr": {"type": "nominal", "num_vals": 2}}


def checkpoint_deterministically(
    df: DataFrame,
    order_by: Sequence[Column | str],
    row_count: int,
    num_tasks: int | None = None,
) -> DataFrame:
    """Checkpoint a DataFrame with deterministic partitioning and row order.

    Estimators sample by row position, so this makes a seeded fit reproducible, even after task retries. A fit runs
    one task per partition in each of hundreds of steps, so by default partition count and size both scale with the
    square root of the row count: 4 partitions of 2,000 rows for 8,000 members, 1,400 of 700,000 for a billion.
    ``FIT_PARTITIONS_SETTING`` and ``num_tasks`` override the partition count, in that order of precedence.
    """
    num_partitions = int(
        df.sparkSession.conf.get(
            FIT_PARTITIONS_SETTING,
            str(num_tasks or max(1, math.isqrt(row_count // 500))),
        )
    )
    return materialize(
        df.repartition(num_partitions, *order_by).sortWithinPartitions(*order_by)
    )


class Model(Protocol):
    """The model interface required by ``score``."""

    def transform(self, df: DataFrame, /) -> DataFrame:
        """Add a ``probability`` vector column with one entry per class."""


class FittedModel(PipelineModel):
    """A pipeline model that also stores its last stage's loss history, starting with the initial loss."""

    def __init__(self, stages: list[Transformer], loss_history: list[float]) -> None:
        super().__init__(stages)
        self.loss_history = loss_history


@dataclass(frozen=True)
class TrainingSet:
    """Checkpointed rows with ``features`` and ``label``, plus the assembler that builds the same vectors for new data."""

    rows: DataFrame
    assembler: VectorAssembler
    identity: Sequence[str]
    size: int
    churners: int
    _prepared: dict = field(default_factory=dict, init=False, repr=False, compare=False)
    _preparing: Lock = field(
        default_factory=Lock, init=False, repr=False, compare=False
    )

    def __post_init__(self) -> None:
        if not self.size:
            raise ValueError("there are no labelled members to fit a model to")

    @classmethod
    def of(
        cls,
        df: DataFrame,
        feature_cols: Sequence[str],
        identity: Sequence[str] = ("new_id",),
        extra_cols: Sequence[str] = (),
        max_fit_rows: float | None = None,
    ) -> TrainingSet:
        """Build a training set. ``identity`` is the unique row key; ``extra_cols`` are retained for later filters.

        All rows are used by default. For quick experiments, larger inputs are sampled down to about ``max_fit_rows``
        rows using a seeded hash of ``identity``. The limit defaults to ``MAX_FIT_ROWS_SETTING``, if set.
        """
        if max_fit_rows is None:
            max_fit_rows = float(df.sparkSession.conf.get(MAX_FIT_ROWS_SETTING, "inf"))
        size, churners = _count_labels(df)
        if (total_rows := size) > max_fit_rows:
            df = df.where(
                random_fraction(F.struct(*identity), 0, "fitted")
                < max_fit_rows / total_rows
            )
            size, churners = _count_labels(df)
            log.warning(
                "fitting to %d of %d labelled rows, as max_fit_rows is %d",
                size,
                total_rows,
                max_fit_rows,
            )
        assembler = VectorAssembler(inputCols=list(feature_cols), outputCol="features")
        label = (
            F.col("is_churn")
            .cast("double")
            .alias("label", metadata=_BINARY_LABEL_METADATA)
        )
        assembled_df = assembler.transform(df).select(
            *identity, *extra_cols, "is_churn", "features", label
        )
        return cls(
            checkpoint_deterministically(assembled_df, identity, size),
            assembler,
            identity,
            size,
            churners,
        )

    @property
    def has_both_labels(self) -> bool:
        """Whether both classes are present."""
        return 0 < self.churners < self.size

    def where(self, condition: Column) -> TrainingSet:
        """Return a filtered training set without copying the data."""
        filtered_df = self.rows.where(condition)
        return TrainingSet(
            filtered_df, self.assembler, self.identity, *_count_labels(filtered_df)
        )

    def prepared(
        self, prepare_fn: Callable[..., Prepared], *args: Hashable
    ) -> Prepared:
        """Return ``prepare_fn(self, *args)``, memoized across all fits on this training set. Thread-safe."""
        with self._preparing:
            if (prepare_fn, args) not in self._prepared:
                self._prepared[prepare_fn, args] = prepare_fn(self, *args)
            return self._prepared[prepare_fn, args]

    def fit(self, *stages: Estimator | Transformer) -> FittedModel:
        """Fit the stages in order. The resulting pipeline selects features by name and is saved with its assembler."""
        df = self.rows
        fitted_stages = [self.assembler]
        loss_history = []
        for stage in stages:
            model = stage.fit(df) if isinstance(stage, Estimator) else stage
            loss_history = _pop_loss_history(model)
            fitted_stages.append(model)
            df = model.transform(df)
        return FittedModel(fitted_stages, loss_history)


def _pop_loss_history(model: Transformer) -> list[float]:
    """Return the loss history from a model's training summary and detach the summary.

    The summary references the session and would be serialized with the model for every scoring task. In Spark 4.1
    that fails once anything in the session has used an ``Observation``.
    """
    if not getattr(model, "hasSummary", False):
        return []
    summary = model.summary() if callable(model.summary) else model.summary
    loss_history = list(summary.objectiveHistory)
    model._java_obj.setSummary(SparkContext._jvm.scala.Option.empty())
    return loss_history


def _count_labels(df: DataFrame) -> tuple[int, int]:
    return tuple(df.agg(F.count("*"), F.count_if(F.col("is_churn") == 1)).first())


def churn_probability() -> Column:
    """Extract the probability of label 1 from the output of a ``pyspark.ml`` classifier."""
    return vector_to_array(F.col("probability"))[1]


def predicted_label(probability: Column, threshold: float = THRESHOLD) -> Column:
    """Return 1 where the probability is strictly above the threshold, else 0."""
    return (probability > threshold).cast("int")


def score(
    model: Model, df: DataFrame, *output_cols: Column, threshold: float = THRESHOLD
) -> DataFrame:
    """Add each row's churn ``probability``, any extra model ``output_cols`` and the ``predicted`` label."""
    scored_df = model.transform(df).select(
        *df.columns, churn_probability().alias("probability"), *output_cols
    )
    return scored_df.withColumn(
        "predicted", predicted_label(F.col("probability"), threshold)
    )
