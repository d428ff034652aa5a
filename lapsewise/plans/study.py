"""Shared query inputs derived from the raw exports."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date
from functools import cached_property, lru_cache

from pyspark.sql import DataFrame

from lapsewise.features.listening import listening_habits, monthly_activity
from lapsewise.features.members import member_levels
from lapsewise.features.repair import repair_seconds
from lapsewise.jobs.feature_tables import (
    Cohort,
    FeatureTables,
    ListeningSummary,
    build_feature_tables,
)
from lapsewise.ml.design import DesignMatrix, prepare_matrix
from lapsewise.operators.ids import build_id_map, encode_ids
from lapsewise.parallel import run_concurrently
from lapsewise.snapshots import BACKTEST_SNAPSHOT, TEST_SNAPSHOT, TRAIN_SNAPSHOT
from lapsewise.sources.exports import Exports
from lapsewise.sources.files import get_path_signature
from lapsewise.sources.scratch import materialize_to_parquet

# Snapshot date for each cohort. Its members are due for renewal in the following month.
SNAPSHOTS = {
    "train_v1": BACKTEST_SNAPSHOT,
    "train_v2": TRAIN_SNAPSHOT,
    "test_v2": TEST_SNAPSHOT,
}

# Cutoff date that includes every row with a valid date.
ALL_DATES = date.max


@dataclass(frozen=True)
class Study(Exports):
    """A view of the exports scoped to the ``population`` cohort tables, which default to the current release."""

    population: tuple[str, ...] = ("train_v2", "test_v2")

    @cached_property
    def id_map(self) -> DataFrame:
        """The mapping from ``msno`` to a dense surrogate key for each member of the population."""
        return build_id_map(*map(self.table, self.population))

    def cohort(self, name: str, table: str) -> Cohort:
        """Load a cohort with its snapshot date and both keys, ``msno`` and ``new_id``."""
        return Cohort(
            name, self.table(table).join(self.id_map, "msno"), SNAPSHOTS[table]
        )

    @property
    def train(self) -> Cohort:
        """The labelled training cohort."""
        return self.cohort("train", "train_v2")

    @property
    def test(self) -> Cohort:
        """The cohort to score."""
        return self.cohort("test", "test_v2")

    def rekeyed_logs(self, until: date) -> DataFrame:
        """Return the population's log rows with a valid date up to ``until``, keyed by ``new_id``.

        The result is materialized so that later passes do not repeat the join. It is cached across all queries in the
        session until the exports change.
        """
        sources = (*self.population, "user_logs_v1", "user_logs_v2")
        return _materialize_logs(
            self,
            until,
            tuple(
                get_path_signature(self.spark, self.path(table)) for table in sources
            ),
        )

    def repaired_logs(self, until: date) -> DataFrame:
        """Return ``rekeyed_logs`` with invalid listening durations imputed."""
        return repair_seconds(self.rekeyed_logs(until))

    def listening(self, snapshot: date) -> ListeningSummary:
        """Summarise the population's listening activity by month."""
        return ListeningSummary.of(self.rekeyed_logs(snapshot), snapshot)

    def listening_habits(self, snapshot: date) -> DataFrame:
        """Compute the per-listener features that do not require clustering, with both ``msno`` and ``new_id``."""
        activity = monthly_activity(
            self.repaired_logs(snapshot), "new_id", with_median=False
        )
        return listening_habits(activity, "new_id", snapshot).join(
            self.id_map, "new_id"
        )

    def feature_tables(self, *cohorts: Cohort) -> list[FeatureTables]:
        """Build the payment and usage feature tables for each cohort. Pass cohorts in ascending snapshot order.

        ``msno`` dominates the transaction row size, so it is encoded once before the per-cohort shuffles and sorts.
        """
        until, id_map = cohorts[-1].snapshot, self.id_map
        transactions, logs = run_concurrently(
            self.spark,
            lambda: materialize_to_parquet(
                encode_ids(self.transactions(until), id_map), "transactions"
            ),
            lambda: self.rekeyed_logs(until),
        )
        members = self.table("members_v2")
        return build_feature_tables(
            transactions,
            members.join(id_map, "msno"),
            logs,
            cohorts,
            "new_id",
            member_levels(members),
        )

    def design(self, *cohorts: Cohort) -> DesignMatrix:
        """Build the cohorts' design matrix without writing intermediate feature tables."""
        return prepare_matrix(
            {
                tables.cohort: tables.payments.join(tables.usage, "new_id")
                for tables in self.feature_tables(*cohorts)
            }
        )


@lru_cache(maxsize=16)
def _materialize_logs(study: Study, until: date, _signatures: tuple) -> DataFrame:
    return materialize_to_parquet(encode_ids(study.logs(until), study.id_map), "logs")
