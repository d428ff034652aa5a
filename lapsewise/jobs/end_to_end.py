"""End-to-end pipeline from raw CSV exports to the submission."""

from __future__ import annotations

from datetime import date
from functools import cache

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from lapsewise.jobs import feature_tables as tables
from lapsewise.jobs.export import read_submission, write_submission
from lapsewise.jobs.ingest import (
    DATASETS,
    ID_MAP,
    ingest_current_release,
    read_dataset,
    read_id_map,
)
from lapsewise.jobs.scoring import fit_final_forest
from lapsewise.ml.training import score
from lapsewise.parallel import run_concurrently
from lapsewise.snapshots import TEST_SNAPSHOT, TRAIN_SNAPSHOT
from lapsewise.sources.files import join_path, validate_overwrite_path
from lapsewise.sources.outputs import get_output_stamps, write_once


def run_transaction_features(
    spark: SparkSession, datasets: str, features: str, cohort: str, snapshot: date
) -> None:
    """Write the payment feature table for an ingested cohort (``train`` or ``test``)."""
    txn, members, cohort_df = (
        read_dataset(spark, datasets, name)
        for name in ("transactions", "members", cohort)
    )
    tables.write_transaction_features(
        txn, members, tables.Cohort(cohort, cohort_df, snapshot), features
    )


def run_usage_features(
    spark: SparkSession, datasets: str, features: str, cohort: str, snapshot: date
) -> None:
    """Write the listening feature table for an ingested cohort. ``train`` saves the centroids that ``test`` needs."""
    logs, cohort_df = (
        read_dataset(spark, datasets, name, snapshot) for name in ("user_logs", cohort)
    )
    listening = tables.ListeningSummary.of(logs, snapshot)
    if cohort == "train":
        tables.write_centres(listening, features)
    tables.write_usage_features(
        listening, tables.Cohort(cohort, cohort_df, snapshot), features
    )


def run_engagement_features(
    spark: SparkSession, datasets: str, features: str, cohort: str, snapshot: date
) -> None:
    """Write the engagement feature table for an ingested cohort (``train`` or ``test``)."""
    logs, members, cohort_df = (
        read_dataset(spark, datasets, name, snapshot)
        for name in ("user_logs", "members", cohort)
    )
    tables.write_engagement_features(
        logs, members, tables.Cohort(cohort, cohort_df, snapshot), features
    )


def run_plan_indicators(
    spark: SparkSession,
    datasets: str,
    features: str,
    train_snapshot: date,
    test_snapshot: date,
) -> None:
    """Write indicator columns for each member's most frequent plan and payment method, for both ingested cohorts."""
    txn, train, test = (
        read_dataset(spark, datasets, name)
        for name in ("transactions", "train", "test")
    )
    cohorts = [
        tables.Cohort("train", train, train_snapshot),
        tables.Cohort("test", test, test_snapshot),
    ]
    tables.write_plan_indicators(txn, cohorts, features)


def raw_files_to_submission(
    spark: SparkSession,
    input_folder: str,
    output_folder: str,
    train_snapshot: date = TRAIN_SNAPSHOT,
    test_snapshot: date = TEST_SNAPSHOT,
    force: bool = False,
) -> DataFrame:
    """Ingest the raw files, build the feature tables, fit the final random forest, and write and return the submission.

    Outputs are written to ``datasets``, ``features``, ``model`` and ``submission`` under ``output_folder``. Completed
    stages are skipped on restart. Rerunning a stage, whether due to ``force``, a partial write or a changed snapshot,
    also reruns its downstream stages.
    """
    datasets, features, model_path, submission_path = (
        join_path(output_folder, name)
        for name in ("datasets", "features", "model", "submission")
    )
    ingest_current_release(spark, input_folder, datasets, force)
    feature_stamps = _run_feature_stages(
        spark, datasets, features, {"train": train_snapshot, "test": test_snapshot}
    )

    load_design = cache(
        lambda: tables.read_design_matrix(
            spark, features, read_id_map(spark, join_path(datasets, ID_MAP))
        )
    )

    def fit_and_save_model(path: str) -> None:
        fit_final_forest(load_design()).write().overwrite().save(
            validate_overwrite_path(spark, path)
        )

    def export_submission(path: str) -> None:
        write_submission(
            score(PipelineModel.load(model_path), load_design().cohort("test")), path
        )

    model_output = write_once(
        spark, model_path, fit_and_save_model, made_from=feature_stamps
    )
    write_once(
        spark, submission_path, export_submission, made_from=[model_output.stamp]
    )
    return read_submission(spark, submission_path)


def _run_feature_stages(
    spark: SparkSession, datasets: str, features: str, snapshots: dict[str, date]
) -> list[str]:
    """Build any of the four feature tables that are missing or stale, and return version stamps for downstream use."""
    dataset_stamps = get_output_stamps(
        spark, *(join_path(datasets, name) for name in DATASETS)
    )

    def run_payment_stage(cohort: str) -> str:
        return write_once(
            spark,
            tables.transactions_path(features, cohort),
            lambda _: run_transaction_features(
                spark, datasets, features, cohort, snapshots[cohort]
            ),
            made_from=[*dataset_stamps, str(snapshots[cohort])],
        ).stamp

    def run_usage_stage(cohort: str, *upstream_stamps: str) -> str:
        return write_once(
            spark,
            tables.usage_path(features, cohort),
            lambda _: run_usage_features(
                spark, datasets, features, cohort, snapshots[cohort]
            ),
            made_from=[*dataset_stamps, str(snapshots[cohort]), *upstream_stamps],
        ).stamp

    def run_all_usage_stages() -> str:
        """Run train before test, since the test table uses the centroids saved by the train stage."""
        return run_usage_stage("test", run_usage_stage("train"))

    return run_concurrently(
        spark,
        lambda: run_payment_stage("train"),
        lambda: run_payment_stage("test"),
        run_all_usage_stages,
    )
