"""The design matrix: both feature tables of every cohort, encoded as numeric columns with a shared schema."""

from __future__ import annotations

from collections.abc import Collection, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapsewise.features.listening import CLUSTERS
from lapsewise.features.listening_aggregates import MONTH_BIN_LABELS
from lapsewise.operators.encoding import feature_name, indicator_column, one_hot
from lapsewise.operators.rows import union_with_source
from lapsewise.sources.scratch import materialize

IDENTITY_COLUMNS = ("cohort", "msno", "new_id", "is_churn")
CLUSTER_FLAGS = tuple(
    indicator_column("cluster", cluster_id) for cluster_id in range(CLUSTERS + 1)
)


@dataclass(frozen=True)
class DesignMatrix:
    """``rows`` has the ``IDENTITY_COLUMNS``, then one double column per entry of ``features`` and ``CLUSTER_FLAGS``.

    The cluster flags are kept separate because their numbering is arbitrary and some models exclude them.
    """

    rows: DataFrame
    features: tuple[str, ...]

    def cohort(self, name: str) -> DataFrame:
        """Return the rows of one cohort."""
        return self.rows.where(F.col("cohort") == name)

    def inputs(self, exclude: Collection[str] = ()) -> list[str]:
        """Return the model input columns: the features and cluster flags, minus any in ``exclude``."""
        return [
            name for name in (*self.features, *CLUSTER_FLAGS) if name not in exclude
        ]

    def packed(self) -> DataFrame:
        """Return the rows with their input columns packed into two arrays, ``features`` and ``cluster_flags``."""
        arrays = F.array(*self.features).alias("features"), F.array(
            *CLUSTER_FLAGS
        ).alias("cluster_flags")
        return self.rows.select(*IDENTITY_COLUMNS, *arrays)


def prepare_matrix(
    tables: Mapping[str, DataFrame], unlabelled: Collection[str] = ("test",)
) -> DesignMatrix:
    """Encode each cohort's merged feature table, which must have both ``msno`` and ``new_id``.

    Features are sorted by name. The placeholder label of an ``unlabelled`` cohort is set to null, so that it can
    never be used for training.
    """
    if len({frozenset(table.columns) for table in tables.values()}) > 1:
        raise ValueError(
            "the cohorts' feature tables have different columns; build them from the same members"
        )
    df = union_with_source(tables, "cohort").withColumns(
        {
            "is_churn": F.when(
                ~F.col("cohort").isin(*unlabelled), F.col("is_churn").cast("int")
            ),
            "new_id": F.col("new_id").cast("bigint"),
            "months_listening": F.translate("months_listening", "-", "_"),
        }
    )
    bin_labels = [label.replace("-", "_") for label in MONTH_BIN_LABELS]
    df = one_hot(df, "months_listening", bin_labels, "months_listening")
    df = one_hot(df, "cluster9", range(CLUSTERS + 1), "cluster")
    features = sorted(
        set(df.columns) - {*IDENTITY_COLUMNS, *CLUSTER_FLAGS}, key=feature_name
    )
    numeric_cols = (F.col(name).cast("double") for name in (*features, *CLUSTER_FLAGS))
    return DesignMatrix(
        materialize(df.select(*IDENTITY_COLUMNS, *numeric_cols)), tuple(features)
    )
