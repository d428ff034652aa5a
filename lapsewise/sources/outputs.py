"""Idempotent writes that skip committed outputs on a rerun.

An output is a directory, and it is committed once it contains a *commit metadata* file, which is written last. An
interrupted job leaves no metadata, so its partial output is rewritten. The metadata also records the output's
dependencies, so rerunning one pipeline stage invalidates the downstream stages.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass
from typing import Any

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from lapsewise.sources.csv_files import write_csv
from lapsewise.sources.files import (
    join_path,
    list_names,
    read_json,
    validate_overwrite_path,
    write_json,
)

log = logging.getLogger(__name__)

COMMIT_METADATA_FILE = "_receipt.json"
ROWS_PER_SHARD = 15_000_000


@dataclass(frozen=True)
class CommitMetadata:
    """Metadata of a committed write: a unique ID (``stamp``), dependencies (``made_from``) and metrics (``figures``)."""

    stamp: str
    made_from: list[str]
    figures: dict[str, Any]


class RowCounter:
    """Counts the rows matching named conditions while ``rows`` is being written, avoiding a second scan."""

    def __init__(self, df: DataFrame, **conditions: Column) -> None:
        self._df = df
        self._counts = [
            F.count_if(condition).alias(name) for name, condition in conditions.items()
        ]
        self._observation = Observation()
        self.rows = df.observe(self._observation, *self._counts)

    def counts(self) -> dict[str, int]:
        """Return the row count for each condition. Call this after the write has finished."""
        try:
            return self._observation.get
        except Py4JJavaError:
            # Spark prunes empty stages from the plan, along with their observations.
            return self._df.agg(*self._counts).first().asDict()


def read_receipt(spark: SparkSession, path: str) -> CommitMetadata | None:
    """Read an output's commit metadata, or return ``None`` if it is missing or partially written."""
    content = read_json(spark, join_path(path, COMMIT_METADATA_FILE))
    return CommitMetadata(**content) if content else None


def get_output_stamps(spark: SparkSession, *paths: str) -> list[str]:
    """Return the commit IDs of committed outputs, for use as a downstream output's ``made_from``."""
    return [metadata.stamp for path in paths if (metadata := read_receipt(spark, path))]


def write_once(
    spark: SparkSession,
    path: str,
    write_fn: Callable[[str], dict[str, Any] | None],
    force: bool = False,
    made_from: Sequence[str] = (),
) -> CommitMetadata:
    """Call ``write_fn(path)``, which must overwrite the directory, if forced or the output is uncommitted or stale.

    ``made_from`` lists the commit IDs of the inputs and any settings that the output depends on.
    """
    metadata = read_receipt(spark, path)
    if metadata and metadata.made_from == list(made_from) and not force:
        log.info("%s is finished; leaving it as it is", path)
        return metadata
    metrics = write_fn(path) or {}
    metadata = CommitMetadata(uuid.uuid4().hex, list(made_from), metrics)
    write_json(spark, join_path(path, COMMIT_METADATA_FILE), asdict(metadata))
    return metadata


def write_parquet(
    df: DataFrame, path: str, partition_by: Sequence[str] = (), rebalance: bool = False
) -> None:
    """Write a Parquet table, overwriting any existing one.

    ``rebalance`` shuffles by the partition columns first, which avoids small files and still splits skewed partitions.
    """
    writer = (
        df.hint("rebalance", *partition_by) if rebalance else df
    ).write.partitionBy(*partition_by)
    writer.mode("overwrite").option("partitionOverwriteMode", "static").parquet(
        validate_overwrite_path(df.sparkSession, path)
    )


def list_partition_values(spark: SparkSession, path: str, column: str) -> list[int]:
    """List the values of an integer partition column in ascending order."""
    prefix = f"{column}="
    return sorted(
        int(name.removeprefix(prefix))
        for name in list_names(spark, path)
        if name.startswith(prefix)
    )


def write_table(
    df: DataFrame, path: str, force: bool = False, made_from: Sequence[str] = ()
) -> DataFrame:
    """Write a DataFrame as Parquet unless the output is up to date, then read it back."""
    spark = df.sparkSession
    write_once(spark, path, lambda target: write_parquet(df, target), force, made_from)
    return spark.read.schema(df.schema).parquet(path)


def write_csv_shards(
    df: DataFrame,
    path: str,
    rows_per_file: int = ROWS_PER_SHARD,
    force: bool = False,
    made_from: Sequence[str] = (),
) -> CommitMetadata:
    """Write a DataFrame as CSV shards of at most ``rows_per_file`` rows, unless the output is up to date."""
    if rows_per_file < 1:
        raise ValueError("a shard must hold at least one row")
    return write_once(
        df.sparkSession,
        path,
        lambda target: write_csv(df, target, rows_per_file),
        force,
        made_from,
    )
