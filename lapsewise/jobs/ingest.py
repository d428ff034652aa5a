"""Ingest raw CSV exports into typed Parquet datasets keyed by dense member ids.

The input folder holds ``<table>.csv``, each a file or a folder of files. The output folder gets ``id_map`` and one
dataset per entry of ``DATASETS``. Committed outputs are skipped unless forced, and partial outputs are rewritten.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsewise.features.monthly import with_month
from lapsewise.functions.dates import yyyymmdd
from lapsewise.functions.listening import total_plays
from lapsewise.operators.ids import build_id_map, encode_ids, extend_id_map
from lapsewise.operators.joins import assemble_features, count_by_key
from lapsewise.operators.rows import union_batches, union_with_source
from lapsewise.parallel import map_concurrently
from lapsewise.sources import schemas
from lapsewise.sources.csv_files import (
    read_cohort,
    read_logs,
    read_members,
    read_transactions,
    read_unparsed,
)
from lapsewise.sources.files import join_path
from lapsewise.sources.literals import create_small_dataframe
from lapsewise.sources.outputs import (
    ROWS_PER_SHARD,
    CommitMetadata,
    RowCounter,
    read_receipt,
    write_csv_shards,
    get_output_stamps,
    write_once,
    write_parquet,
)

log = logging.getLogger(__name__)

ID_MAP = "id_map"

# The datasets in a release, mapped to their date columns.
DATASETS = {
    "members": "registration_init_time",
    "train": None,
    "test": None,
    "transactions": "transaction_date",
    "user_logs": "log_date",
}

# Sources are loaded lazily, only if their output has to be written.
Source = Callable[[], DataFrame]


def ingest_current_release(
    spark: SparkSession, input_folder: str, output_folder: str, force: bool = False
) -> DataFrame:
    """Ingest release 2, appending its transactions and logs to those of release 1, and return dataset statistics."""

    def get_csv_path(table: str) -> str:
        return join_path(input_folder, f"{table}.csv")

    def load_transactions() -> DataFrame:
        appended_path = join_path(output_folder, "appended_transactions")
        old_csv = get_csv_path("transactions_v1")
        new_csv = get_csv_path("transactions_v2")
        return append_transaction_releases(
            spark,
            old_csv,
            new_csv,
            appended_path,
            force,
            _read_run_stamps(spark, output_folder),
        )

    sources = {
        "members": lambda: read_members(spark, get_csv_path("members_v2")),
        "train": lambda: read_cohort(spark, get_csv_path("train_v2")),
        "test": lambda: read_cohort(spark, get_csv_path("test_v2")),
        "transactions": load_transactions,
        "user_logs": lambda: union_batches(
            *(
                read_logs(spark, get_csv_path(f"user_logs_v{version}"))
                for version in (1, 2)
            )
        ),
    }
    return _ingest(spark, sources, output_folder, force)


def ingest_first_release(
    spark: SparkSession, input_folder: str, output_folder: str, force: bool = False
) -> DataFrame:
    """Ingest release 1 with its own id map, shard its logs, and return dataset statistics."""

    def get_csv_path(table: str) -> str:
        return join_path(input_folder, f"{table}.csv")

    def shard_and_read_logs() -> DataFrame:
        shards_path = join_path(output_folder, "user_log_shards")
        raw_logs = read_unparsed(
            spark, get_csv_path("user_logs_v1"), schemas.USER_LOGS_SCHEMA
        )
        write_csv_shards(
            raw_logs,
            shards_path,
            force=force,
            made_from=_read_run_stamps(spark, output_folder),
        )
        return read_logs(spark, shards_path)

    sources = {
        "members": lambda: read_members(spark, get_csv_path("members_v1")),
        "train": lambda: read_cohort(spark, get_csv_path("train_v1")),
        "test": lambda: read_cohort(spark, get_csv_path("test_v1")),
        "transactions": lambda: read_transactions(
            spark, get_csv_path("transactions_v1")
        ),
        "user_logs": shard_and_read_logs,
    }
    return _ingest(spark, sources, output_folder, force)


def _read_run_stamps(spark: SparkSession, folder: str) -> list[str]:
    """Return the id map's output stamps. A forced run writes the id map first, so any older output is stale."""
    return get_output_stamps(spark, join_path(folder, ID_MAP))


def _ingest(
    spark: SparkSession, sources: Mapping[str, Source], folder: str, force: bool
) -> DataFrame:
    id_map_path = join_path(folder, ID_MAP)
    store_id_map(
        spark,
        lambda: build_id_map(sources["train"](), sources["test"]()),
        id_map_path,
        force,
    )
    _store_all_rekeyed(spark, sources, id_map_path, folder, force)
    return describe_datasets(spark, folder)


def store_id_map(
    spark: SparkSession,
    numbered: Source,
    path: str,
    force: bool = False,
    made_from: Sequence[str] = (),
) -> DataFrame:
    """Write an id map unless one is already committed, and return the stored map. Ids must be stable across runs."""
    write_once(
        spark,
        path,
        lambda target_path: write_parquet(numbered(), target_path),
        force,
        made_from,
    )
    return read_id_map(spark, path)


def read_id_map(spark: SparkSession, path: str) -> DataFrame:
    """Read an id map from Parquet."""
    return spark.read.schema("msno string, new_id bigint").parquet(path)


def store_rekeyed(
    spark: SparkSession,
    source: Source,
    id_map_path: str,
    path: str,
    force: bool = False,
    partition_by: Sequence[str] = (),
) -> CommitMetadata:
    """Replace ``msno`` with ``new_id``, drop unmapped rows and write the result, counting input and output rows.

    Rewriting the id map invalidates the output, so datasets keyed by different maps are never mixed.
    """

    def write(target_path: str) -> dict[str, int]:
        has_id = F.isnotnull("new_id")
        rekeyed_df = encode_ids(
            source(), read_id_map(spark, id_map_path), keep_unmapped=True
        )
        counter = RowCounter(rekeyed_df, rows_in=F.lit(True), rows_out=has_id)
        write_parquet(
            counter.rows.where(has_id),
            target_path,
            partition_by,
            rebalance=bool(partition_by),
        )
        return counter.counts()

    commit = write_once(
        spark, path, write, force, made_from=get_output_stamps(spark, id_map_path)
    )
    log.info(
        "%s: kept %d of %d rows",
        path,
        commit.figures["rows_out"],
        commit.figures["rows_in"],
    )
    return commit


def _store_all_rekeyed(
    spark: SparkSession,
    sources: Mapping[str, Source],
    id_map_path: str,
    folder: str,
    force: bool,
) -> None:
    def store_dataset(name: str) -> CommitMetadata:
        source = sources[name]
        path = join_path(folder, name)
        if name == "user_logs":
            return store_rekeyed(
                spark,
                lambda: with_month(source()),
                id_map_path,
                path,
                force,
                ["year_month"],
            )
        return store_rekeyed(spark, source, id_map_path, path, force)

    map_concurrently(spark, store_dataset, sources)


def read_dataset(
    spark: SparkSession, folder: str, name: str, until: date | None = None
) -> DataFrame:
    """Read an ingested dataset. For logs, monthly partitions after the month of ``until`` are pruned."""
    if name != "user_logs":
        return spark.read.parquet(join_path(folder, name))
    schema = schemas.build_read_schema(
        {**schemas.REKEYED_LOGS_SCHEMA, "year_month": "int"}, dates_as="date"
    )
    logs = spark.read.schema(schema).parquet(join_path(folder, name))
    return (
        logs.where(F.col("year_month") <= yyyymmdd(until) // 100) if until else logs
    ).drop("year_month")


def describe_datasets(spark: SparkSession, folder: str) -> DataFrame:
    """Return each dataset's input row count and its output row count, member count, id checksum and date range.

    The checksum is an exact sum. If it would overflow ``bigint``, it is logged and ``id_sum`` is null.
    """

    def read_ids_and_dates(name: str, date_column: str | None) -> DataFrame:
        day = F.col(date_column) if date_column else F.lit(None).cast("date")
        return read_dataset(spark, folder, name).select("new_id", day.alias("day"))

    combined_df = union_with_source(
        {
            name: read_ids_and_dates(name, date_column)
            for name, date_column in DATASETS.items()
        },
        "dataset",
    )
    member_stats = combined_df.groupBy("dataset", "new_id").agg(
        F.count("*").alias("rows"),
        F.min("day").alias("first"),
        F.max("day").alias("last"),
    )
    id_sum = F.sum(F.col("new_id").cast("decimal(19)") * F.col("rows"))
    totals = member_stats.groupBy("dataset").agg(
        F.sum("rows"), F.count("*"), id_sum, F.min("first"), F.max("last")
    )
    stats_by_dataset = {name: stats for name, *stats in totals.collect()}
    summary_rows = []
    for name in DATASETS:
        rows_out, members_out, checksum, *date_range = stats_by_dataset.get(
            name, (0, 0, 0, None, None)
        )
        if not (fits_bigint := checksum < 2**63):
            log.warning(
                "%s: the ids add up to %d, which is too large for id_sum",
                name,
                checksum,
            )
        rows_in = read_receipt(spark, join_path(folder, name)).figures["rows_in"]
        summary_rows.append(
            (
                name,
                rows_in,
                rows_out,
                members_out,
                int(checksum) if fits_bigint else None,
                *date_range,
            )
        )
    counts_ddl = "rows_in bigint, rows_out bigint, members_out bigint, id_sum bigint"
    return create_small_dataframe(
        spark,
        summary_rows,
        f"dataset string, {counts_ddl}, first_date date, last_date date",
    )


def append_transaction_releases(
    spark: SparkSession,
    old_csv: str,
    new_csv: str,
    path: str,
    force: bool = False,
    made_from: Sequence[str] = (),
) -> DataFrame:
    """Union two transaction files into one typed table without deduplicating, and return the stored table."""

    def write(target_path: str) -> dict[str, int]:
        releases = {
            "old": read_transactions(spark, old_csv),
            "new": read_transactions(spark, new_csv),
        }
        counter = RowCounter(
            union_with_source(releases, "release"),
            **{name: F.col("release") == name for name in releases},
        )
        write_parquet(counter.rows.drop("release"), target_path)
        return counter.counts()

    counts = write_once(spark, path, write, force, made_from).figures
    log.info(
        "transactions: %d old rows, %d new, %d appended",
        counts["old"],
        counts["new"],
        counts["old"] + counts["new"],
    )
    return spark.read.schema(
        schemas.build_read_schema(schemas.TRANSACTIONS_SCHEMA, dates_as="date")
    ).parquet(path)


def rekey_user_logs(
    logs: DataFrame, id_map_path: str, path: str, force: bool = False
) -> DataFrame:
    """Write the logs of members in the id map, partitioned by ``year_month``, and return the stored table."""
    spark = logs.sparkSession
    logs_with_month = with_month(logs)
    store_rekeyed(
        spark,
        lambda: logs_with_month,
        id_map_path,
        path,
        force,
        partition_by=["year_month"],
    )
    schema = {"log_date": "date", "year_month": "int", **schemas.REKEYED_LOGS_SCHEMA}
    return (
        spark.read.schema(schemas.build_read_schema(schema, dates_as="date"))
        .parquet(path)
        .select(*schema)
    )


def split_user_logs(
    raw_logs: DataFrame, folder: str, rows_per_file: int = ROWS_PER_SHARD
) -> DataFrame:
    """Write raw logs as CSV shards unless they already exist, and return a single row of shard statistics."""
    write_csv_shards(raw_logs, folder, rows_per_file)
    shards = read_unparsed(
        raw_logs.sparkSession, folder, schemas.USER_LOGS_SCHEMA
    ).withColumn("file", F.input_file_name())
    is_file = F.grouping("file") == 0
    # Grouping sets produce a row per file and a row per member in a single scan.
    group_stats = shards.groupingSets([["file"], ["msno"]], "file", "msno").agg(
        is_file.alias("is_file"),
        F.when(is_file, F.count("*")).alias("rows"),
        F.when(is_file, F.sum(total_plays())).alias("plays"),
        F.when(is_file, F.count_if(F.isnull("total_secs"))).alias("null_seconds"),
    )
    return group_stats.agg(
        F.sum("rows").alias("row_count"),
        F.count_if(~F.col("is_file")).alias("members"),
        F.sum("plays").alias("plays"),
        F.sum("null_seconds").alias("null_seconds"),
        F.count_if("is_file").alias("files"),
        F.max("rows").alias("largest_file_rows"),
    ).fillna(0)


def recover_dropped_members(
    cohort: DataFrame,
    members: DataFrame,
    transactions: DataFrame,
    logs: DataFrame,
    id_map_path: str,
    output_folder: str,
    force: bool = False,
) -> DataFrame:
    """Assign ids to members of an older cohort who are missing from the stored id map, and re-key their records.

    The stored map is not modified; the new ids and datasets are written to ``output_folder``. Returns one row per
    recovered member, with its label and its row count in each output dataset.
    """
    spark = cohort.sparkSession
    added_ids_path = join_path(output_folder, "added_ids")
    id_map = read_id_map(spark, id_map_path)
    added_ids = store_id_map(
        spark,
        lambda: extend_id_map(id_map, cohort),
        added_ids_path,
        force,
        get_output_stamps(spark, id_map_path),
    )
    sources = {
        "added_train": lambda: cohort,
        "added_members": lambda: members,
        "added_transactions": lambda: transactions,
        "added_user_logs": lambda: logs,
    }
    _store_all_rekeyed(spark, sources, added_ids_path, output_folder, force)

    def read_output(dataset: str, schema: str = "new_id bigint") -> DataFrame:
        return spark.read.schema(schema).parquet(
            join_path(output_folder, f"added_{dataset}")
        )

    datasets = {
        "member_rows": read_output("members"),
        "txn_rows": read_output("transactions"),
        "log_rows": read_output("user_logs"),
    }
    labels = read_output("train", "new_id bigint, is_churn int")
    recovered_df = assemble_features(
        added_ids, labels, count_by_key(datasets, "new_id"), key="new_id"
    )
    return recovered_df.select("msno", "new_id", "is_churn", *datasets).fillna(
        0, list(datasets)
    )
