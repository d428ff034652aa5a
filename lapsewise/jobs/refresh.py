"""Run the monthly cycle: ingest a release, evaluate last month's scores against its labels, retrain and rescore.

A store holds the ``transactions`` and ``user_logs`` of every release, the ``published`` models, and a folder per cycle
with its id map, feature tables, centroids, scores, submission and, a month later, the ground-truth labels.
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsewise.jobs import feature_tables as tables
from lapsewise.jobs.export import write_submission
from lapsewise.jobs.ingest import DATASETS, store_id_map
from lapsewise.jobs.publishing import publish_forest
from lapsewise.ml.metrics import report_model_metrics
from lapsewise.operators.ids import build_id_map, encode_ids
from lapsewise.operators.rows import union_with_source, as_of
from lapsewise.parallel import run_concurrently
from lapsewise.sources.files import join_path
from lapsewise.sources.outputs import (
    list_partition_values,
    read_receipt,
    write_once,
    write_parquet,
    write_table,
)
from lapsewise.sources.scratch import materialize_to_parquet

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Release:
    """The typed tables of one data release. Its transactions and logs are appended to those of earlier releases."""

    number: int
    members: DataFrame
    train: DataFrame
    test: DataFrame
    transactions: DataFrame
    user_logs: DataFrame

    @classmethod
    def of(cls, number: int, read_table: Callable[[str], DataFrame]) -> Release:
        """Load a release by reading each table by its versioned export name, such as ``members_v2``."""
        return cls(
            number,
            **{dataset: read_table(f"{dataset}_v{number}") for dataset in DATASETS},
        )


def run_cycle(
    release: Release, store_path: str, train_snapshot: date, test_snapshot: date
) -> DataFrame:
    """Run the monthly cycle for a release and return the scores of all cycles.

    Only facts from this and earlier releases are used. An interrupted cycle resumes, and a completed one is a no-op.
    """
    spark = release.train.sparkSession
    folder = _cycle_folder(store_path, release.number)

    def run_pipeline(_: str) -> dict[str, int]:
        transactions, logs, id_map, _ = run_concurrently(
            spark,
            lambda: _append_release_facts(
                release.transactions,
                join_path(store_path, "transactions"),
                release.number,
            ),
            lambda: _append_release_facts(
                release.user_logs, join_path(store_path, "user_logs"), release.number
            ),
            lambda: store_id_map(
                spark,
                lambda: build_id_map(release.train, release.test),
                join_path(folder, "id_map"),
            ),
            lambda: _evaluate_previous_scores(release, store_path),
        )

        def build_features(path: str) -> None:
            train = tables.Cohort(
                "train", release.train.join(id_map, "msno"), train_snapshot
            )
            test = tables.Cohort(
                "test", release.test.join(id_map, "msno"), test_snapshot
            )
            rekeyed_logs = materialize_to_parquet(
                encode_ids(as_of(logs, "log_date", test_snapshot), id_map), "logs"
            )
            tables.write_feature_tables(
                tables.build_feature_tables(
                    transactions, release.members, rekeyed_logs, [train, test]
                ),
                path,
            )

        write_once(spark, join_path(folder, "features"), build_features)
        published_model = publish_forest(
            tables.read_design_matrix(spark, join_path(folder, "features"), id_map),
            store_path,
        )
        count_columns = (
            F.col(name).cast("bigint") for name in ("txn_cnt", "total_entries")
        )
        scores = published_model.members.read().select(
            "msno", *count_columns, F.col("batch_probability").alias("probability")
        )
        write_parquet(
            scores.withColumn("is_churn", F.lit(None).cast("int")),
            join_path(folder, "scores"),
        )
        write_submission(scores, join_path(folder, "submission"))
        return {"model_version": published_model.version}

    write_once(spark, folder, run_pipeline)
    return read_cycle_scores(spark, store_path)


def read_cycle_scores(spark: SparkSession, store_path: str) -> DataFrame:
    """Return two count features, the probability and the label (if known) per completed ``cycle`` and scored member."""

    def read_scores(folder: str) -> DataFrame:
        labelled_path = join_path(folder, "judged")
        return spark.read.parquet(
            labelled_path
            if read_receipt(spark, labelled_path)
            else join_path(folder, "scores")
        )

    return union_with_source(
        {
            cycle: read_scores(_cycle_folder(store_path, cycle))
            for cycle in _list_completed_cycles(spark, store_path)
        },
        "cycle",
    )


def _cycle_folder(store_path: str, cycle: int) -> str:
    return join_path(store_path, "cycles", f"cycle={cycle}")


def _list_completed_cycles(spark: SparkSession, store_path: str) -> list[int]:
    cycles = list_partition_values(spark, join_path(store_path, "cycles"), "cycle")
    return [
        cycle
        for cycle in cycles
        if read_receipt(spark, _cycle_folder(store_path, cycle))
    ]


def _append_release_facts(df: DataFrame, folder: str, release_number: int) -> DataFrame:
    """Write a release's partition unless already committed, and return the rows of this and all earlier releases."""
    spark = df.sparkSession
    write_table(df, join_path(folder, f"release={release_number}"))
    paths = [
        join_path(folder, f"release={number}")
        for number in list_partition_values(spark, folder, "release")
        if number <= release_number
    ]
    if uncommitted_paths := [path for path in paths if not read_receipt(spark, path)]:
        raise ValueError(
            f"{uncommitted_paths[0]} is half-written; run its cycle again first"
        )
    return spark.read.schema(df.schema).parquet(*paths)


def _evaluate_previous_scores(release: Release, store_path: str) -> None:
    """Evaluate the previous cycle's scores against this release's training labels, which cover the same members."""
    spark = release.train.sparkSession
    previous_cycle = release.number - 1
    if previous_cycle in _list_completed_cycles(spark, store_path):
        scores = spark.read.parquet(
            join_path(_cycle_folder(store_path, previous_cycle), "scores")
        ).drop("is_churn")
        labelled_scores = write_table(
            scores.join(release.train, "msno", "left"),
            join_path(_cycle_folder(store_path, previous_cycle), "judged"),
        )
        report_model_metrics(
            "scores of cycle",
            labelled_scores.withColumn("cycle", F.lit(previous_cycle)),
            "cycle",
        )
