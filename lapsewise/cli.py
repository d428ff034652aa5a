"""Command-line interface with one subcommand per job."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsewise.features.repair import repair_seconds
from lapsewise.jobs import end_to_end, experiments, ingest, scoring, updates
from lapsewise.jobs.feature_tables import read_design_matrix
from lapsewise.jobs.matrices import write_monthly_matrices
from lapsewise.jobs.model_search import CANDIDATES, search_models
from lapsewise.jobs.publishing import publish_forest
from lapsewise.jobs.refresh import Release, run_cycle
from lapsewise.ml.design import DesignMatrix
from lapsewise.ml.training import MAX_FIT_ROWS_SETTING
from lapsewise.operators.rows import union_batches
from lapsewise.plans.catalog import QUERIES
from lapsewise.session import build_session
from lapsewise.snapshots import TEST_SNAPSHOT, TRAIN_SNAPSHOT
from lapsewise.sources import csv_files, schemas
from lapsewise.sources.files import join_path
from lapsewise.sources.log_lines import read_raw_shards
from lapsewise.sources.outputs import ROWS_PER_SHARD
from lapsewise.streaming.inbox import read_parquet_stream
from lapsewise.streaming.logs import start_monthly_usage, start_rekeying
from lapsewise.streaming.payments import start_renewal_lapses, start_subscription_state
from lapsewise.streaming.scores import start_scoring

MODELS = {
    "forest": scoring.forest_submission,
    "segmented-forests": scoring.segmented_forest_submission,
    "boosted": scoring.boosted_trees_submission,
    "boosted-early-stop": scoring.boosted_early_stop_submission,
}

EXPERIMENTS = {
    "boosted-cross-validation": experiments.boosted_cross_validation,
    "compare-classifiers": experiments.compare_classifiers,
    "deep-network": experiments.deep_network_holdout,
    "feature-importance": scoring.submitted_models_importance,
    "logistic": experiments.logistic_holdout,
    "naive-bayes": experiments.naive_bayes_scores,
    "oversampled-forests": experiments.oversampled_forest_comparison,
    "svm": experiments.svm_holdout,
    "tree-cross-validation": experiments.tree_cross_validation,
    "tree-depths": experiments.tree_depth_sweep,
    "undersampled-forest": experiments.undersampled_forest_holdout,
    "wide-network": experiments.wide_network_holdout,
}

READERS = {
    "members": csv_files.read_members,
    "train": csv_files.read_cohort,
    "test": csv_files.read_cohort,
    "transactions": csv_files.read_transactions,
    "user_logs": csv_files.read_logs,
}

STREAMS = {
    "monthly-usage": (schemas.USER_LOGS_SCHEMA, start_monthly_usage),
    "subscription-state": (schemas.TRANSACTIONS_SCHEMA, start_subscription_state),
    "renewal-lapses": (schemas.TRANSACTIONS_SCHEMA, start_renewal_lapses),
    "churn-scores": (schemas.COHORT_SCHEMA, start_scoring),
}

_OPTIONS = {
    "force": {"action": "store_true", "help": "redo outputs that are already finished"},
    "cohort": {"choices": ("train", "test")},
    "snapshot": {"type": date.fromisoformat, "help": "a month end, such as 2017-02-28"},
    "train_snapshot": {"type": date.fromisoformat, "default": TRAIN_SNAPSHOT},
    "test_snapshot": {"type": date.fromisoformat, "default": TEST_SNAPSHOT},
    "rows_per_file": {"type": int, "default": ROWS_PER_SHARD},
    "release_no": {"type": int},
    "model": {"choices": MODELS},
    "experiment": {"choices": EXPERIMENTS},
    "candidates": {
        "nargs": "+",
        "default": CANDIDATES,
        "help": "forest_<depth>, tree_<depth>, boosted or logistic",
    },
    "max_fit_rows": {
        "type": int,
        "help": "fit trees to about so many members at most (all)",
    },
    "stream": {"choices": STREAMS},
    "interval": {
        "help": "keep running, with a batch every so often ('5 minutes'); otherwise drain and stop"
    },
    "query": {"choices": QUERIES, "metavar": "query", "help": ", ".join(QUERIES)},
}


def _recover_members(
    spark: SparkSession,
    input_folder: str,
    datasets: str,
    output_folder: str,
    force: bool,
) -> DataFrame:
    """Assign ids to labelled members found only in the first release, and re-key their records."""

    def read_tables(
        reader: Callable[[SparkSession, str], DataFrame], *tables: str
    ) -> DataFrame:
        return union_batches(
            *(
                reader(spark, join_path(input_folder, f"{table}.csv"))
                for table in tables
            )
        )

    return ingest.recover_dropped_members(
        read_tables(csv_files.read_cohort, "train_v1"),
        read_tables(csv_files.read_members, "members_v1"),
        read_tables(csv_files.read_transactions, "transactions_v1", "transactions_v2"),
        read_tables(csv_files.read_logs, "user_logs_v1", "user_logs_v2"),
        join_path(datasets, ingest.ID_MAP),
        output_folder,
        force,
    )


def _split_logs(
    spark: SparkSession, log_file: str, output_folder: str, rows_per_file: int
) -> DataFrame:
    """Split a CSV log into shards with a maximum row count."""
    raw_df = csv_files.read_unparsed(spark, log_file, schemas.USER_LOGS_SCHEMA)
    return ingest.split_user_logs(
        raw_df, join_path(output_folder, "user_log_shards"), rows_per_file
    )


def _read_shards(
    spark: SparkSession, input_folder: str, output_folder: str
) -> DataFrame:
    """Parse folders of raw log shards into a typed table and quarantine invalid lines."""
    return read_raw_shards(spark, input_folder, join_path(output_folder, "log_lines"))


def _upsert_members(
    spark: SparkSession, member_file: str, release_no: int, output_folder: str
) -> DataFrame:
    """Upsert a CSV member export into the stored members table."""
    return updates.upsert_members(
        csv_files.read_members(spark, member_file), release_no, output_folder
    )


def _merge_logs(
    spark: SparkSession, log_file: str, release_no: int, output_folder: str
) -> DataFrame:
    """Merge a CSV log release into the stored monthly summaries."""
    return updates.merge_log_release(
        csv_files.read_logs(spark, log_file), release_no, output_folder
    )


def _write_matrices(
    spark: SparkSession, datasets: str, output_folder: str
) -> DataFrame:
    """Write the six member-by-month matrices of the ingested log."""
    logs_df = ingest.read_dataset(spark, datasets, "user_logs").where(
        F.isnotnull("log_date")
    )
    return write_monthly_matrices(repair_seconds(logs_df), "new_id", output_folder)


def _load_design_matrix(
    spark: SparkSession, datasets: str, features: str
) -> DesignMatrix:
    return read_design_matrix(
        spark, features, ingest.read_id_map(spark, join_path(datasets, ingest.ID_MAP))
    )


def _score(
    spark: SparkSession, model: str, datasets: str, features: str, output_folder: str
) -> DataFrame:
    """Fit a model to the stored feature tables and write its submission."""
    return MODELS[model](
        _load_design_matrix(spark, datasets, features),
        join_path(output_folder, "submission"),
    )


def _run_experiment(
    spark: SparkSession,
    experiment: str,
    datasets: str,
    features: str,
    save_to: str | None,
) -> DataFrame | None:
    """Run an experiment on the stored feature tables; show its first rows or save it to a new Parquet table."""
    result_df = EXPERIMENTS[experiment](_load_design_matrix(spark, datasets, features))
    return result_df.write.parquet(save_to) if save_to else result_df


def _search_models(
    spark: SparkSession,
    datasets: str,
    features: str,
    output_folder: str,
    candidates: Sequence[str],
) -> DataFrame:
    """Cross-validate models on the stored feature tables, and write their losses and the best model's submission."""
    return search_models(
        _load_design_matrix(spark, datasets, features), output_folder, candidates
    )


def _refresh(
    spark: SparkSession,
    input_folder: str,
    release_no: int,
    store: str,
    train_snapshot: date,
    test_snapshot: date,
) -> DataFrame:
    """Run the monthly refresh: ingest a CSV release, evaluate the previous scores, retrain, score and publish."""

    def read_table(table: str) -> DataFrame:
        return READERS[table.rpartition("_")[0]](
            spark, join_path(input_folder, f"{table}.csv")
        )

    return run_cycle(
        Release.of(release_no, read_table), store, train_snapshot, test_snapshot
    )


def _publish_model(
    spark: SparkSession, datasets: str, features: str, output_folder: str, force: bool
) -> None:
    """Publish the final random forest to the churn-scores stream's output folder if the features have changed."""
    publish_forest(_load_design_matrix(spark, datasets, features), output_folder, force)


def _run_stream(
    spark: SparkSession,
    stream: str,
    inbox: str,
    output_folder: str,
    interval: str | None,
) -> None:
    """Incrementally update a stored table from Parquet files arriving in an inbox folder."""
    schema, start_query = STREAMS[stream]
    start_query(
        read_parquet_stream(spark, inbox, schema), output_folder, interval
    ).awaitTermination()


def _stream_logs(
    spark: SparkSession,
    inbox: str,
    datasets: str,
    output_folder: str,
    interval: str | None,
) -> None:
    """Validate, re-key and append log files arriving in an inbox folder."""
    id_map = ingest.read_id_map(spark, join_path(datasets, ingest.ID_MAP))
    start_rekeying(
        read_parquet_stream(spark, inbox, schemas.USER_LOGS_SCHEMA),
        id_map,
        output_folder,
        interval,
    ).awaitTermination()


def _run_query(
    spark: SparkSession, query: str, data_dir: str, save_to: str | None
) -> DataFrame | None:
    """Run a named query on a folder of Parquet exports; show its first rows or save it to a new Parquet table."""
    result_df = QUERIES[query](spark, data_dir)
    return result_df.write.parquet(save_to) if save_to else result_df


# Maps each command to its handler and arguments, which are passed by keyword after the SparkSession.
COMMANDS = {
    "ingest": (ingest.ingest_current_release, "input_folder output_folder --force"),
    "ingest-first": (ingest.ingest_first_release, "input_folder output_folder --force"),
    "recover": (_recover_members, "input_folder datasets output_folder --force"),
    "split-logs": (_split_logs, "log_file output_folder --rows-per-file"),
    "read-shards": (_read_shards, "input_folder output_folder"),
    "upsert-members": (_upsert_members, "member_file release_no output_folder"),
    "merge-logs": (_merge_logs, "log_file release_no output_folder"),
    "transaction-features": (
        end_to_end.run_transaction_features,
        "datasets features cohort snapshot",
    ),
    "usage-features": (
        end_to_end.run_usage_features,
        "datasets features cohort snapshot",
    ),
    "engagement-features": (
        end_to_end.run_engagement_features,
        "datasets features cohort snapshot",
    ),
    "plan-indicators": (
        end_to_end.run_plan_indicators,
        "datasets features --train-snapshot --test-snapshot",
    ),
    "matrices": (_write_matrices, "datasets output_folder"),
    "score": (_score, "model datasets features output_folder --max-fit-rows"),
    "experiment": (
        _run_experiment,
        "experiment datasets features --save-to --max-fit-rows",
    ),
    "search": (
        _search_models,
        "datasets features output_folder --candidates --max-fit-rows",
    ),
    "refresh": (
        _refresh,
        "input_folder release_no store train_snapshot test_snapshot --max-fit-rows",
    ),
    "submit": (
        end_to_end.raw_files_to_submission,
        "input_folder output_folder --train-snapshot --test-snapshot --force --max-fit-rows",
    ),
    "publish": (
        _publish_model,
        "datasets features output_folder --force --max-fit-rows",
    ),
    "stream": (_run_stream, "stream inbox output_folder --interval"),
    "stream-logs": (_stream_logs, "inbox datasets output_folder --interval"),
    "query": (_run_query, "query data_dir --save-to"),
}


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser for all subcommands."""
    parser = argparse.ArgumentParser(
        prog="lapsewise", description="Subscription churn analytics on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (handler, arg_spec) in COMMANDS.items():
        summary = inspect.getdoc(handler).splitlines()[0].replace("``", "'")
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(run=handler)
        for arg_name in arg_spec.split():
            subparser.add_argument(
                arg_name, **_OPTIONS.get(arg_name.lstrip("-").replace("-", "_"), {})
            )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a subcommand, logging its reports and printing the first rows of its result to stdout."""
    args = vars(build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("lapsewise").setLevel(logging.INFO)
    max_fit_rows = args.pop("max_fit_rows", None)
    spark = build_session(
        settings={MAX_FIT_ROWS_SETTING: str(max_fit_rows)} if max_fit_rows else None
    )
    result_df = args.pop("run")(spark, **args)
    if result_df is not None:
        result_df.show(truncate=False)
