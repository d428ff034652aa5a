"""Segmented modelling, with a separate model for members missing an entire feature group."""

from __future__ import annotations

from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapsewise.ml.training import TrainingSet, score
from lapsewise.operators.rows import union_with_source
from lapsewise.parallel import run_concurrently


@dataclass(frozen=True)
class SegmentedModel:
    """Scores rows where ``flag`` is 1 with ``own`` and the rest with ``main``. Uses only ``main`` if ``own`` is None."""

    flag: str
    main: PipelineModel
    own: PipelineModel | None

    def score(self, df: DataFrame) -> DataFrame:
        """Apply ``training.score`` and add ``own_model``, which is true for rows scored by the segment model."""
        if self.own is None:
            return union_with_source({False: score(self.main, df)}, "own_model")
        is_flagged = F.col(self.flag) == 1
        scored_dfs = {
            False: score(self.main, df.where(~is_flagged)),
            True: score(self.own, df.where(is_flagged)),
        }
        return union_with_source(scored_dfs, "own_model")


def fit_by_segment(
    labelled_df: DataFrame,
    feature_cols: Sequence[str],
    flag_col: str,
    missing_cols: Collection[str],
    fit: Callable[[TrainingSet], PipelineModel],
) -> SegmentedModel:
    """Fit a main model on the unflagged rows and a segment model on the flagged rows.

    The segment model excludes ``flag_col`` and ``missing_cols``, and is skipped if the segment is empty or has only
    one class. If all rows are flagged, the main model is trained on them too.
    """
    is_flagged = F.col(flag_col) == 1
    num_classes = dict(
        labelled_df.groupBy(is_flagged).agg(F.count_distinct("is_churn")).collect()
    )
    segment_cols = [
        name for name in feature_cols if name != flag_col and name not in missing_cols
    ]
    main_model, segment_model = run_concurrently(
        labelled_df.sparkSession,
        lambda: fit(
            TrainingSet.of(
                labelled_df.where(~is_flagged) if False in num_classes else labelled_df,
                feature_cols,
            )
        ),
        lambda: (
            fit(TrainingSet.of(labelled_df.where(is_flagged), segment_cols))
            if num_classes.get(True) == 2
            else None
        ),
    )
    return SegmentedModel(flag_col, main_model, segment_model)
