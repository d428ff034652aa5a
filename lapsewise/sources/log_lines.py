"""Readers for raw log shard directories, which may have missing headers and malformed lines.

Each shard is a single file or a directory of part files at ``<root>/<folder>/<file_name>``. Lines are split on commas,
without quoting or trimming, and validated independently, so files of any size can be read in parallel.
"""

from __future__ import annotations

import logging
import re
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsewise.functions.dates import parse_yyyymmdd_text
from lapsewise.sources.files import join_path, find_files
from lapsewise.sources.literals import create_small_dataframe
from lapsewise.sources.outputs import RowCounter, write_parquet
from lapsewise.sources.schemas import REKEYED_LOGS_SCHEMA, USER_LOGS_SCHEMA, TableSchema
from lapsewise.sources.scratch import materialize_to_parquet

log = logging.getLogger(__name__)

# Non-shard files found in shard directories: the unsplit source file, OS metadata, and previously re-keyed logs.
NON_SHARD_PATTERNS = ("user_logs.csv", ".DS_Store", "new_*", "add_*")

MAX_COUNT = 65_535

_COUNT_PATTERN = r"\A[0-9]+\z"
_ID_PATTERN = r"\A[0-9]{1,18}\z"
_DECIMAL_PATTERN = r"\A[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def _parse_field(text: Column, dtype: str) -> Column:
    """Parse a field as ``dtype``; null if empty or malformed. A plain cast would accept spaces, signs and NaN."""
    if dtype == "string":
        return F.nullif(text, F.lit(""))
    if dtype == "date":
        return parse_yyyymmdd_text(text)
    pattern, limit = {
        "int": (_COUNT_PATTERN, MAX_COUNT + 1),
        "bigint": (_ID_PATTERN, 10**18),
        "double": (_DECIMAL_PATTERN, float("inf")),
    }[dtype]
    number = text.try_cast(dtype)
    return F.when(text.rlike(pattern) & (number < limit) & (number > -limit), number)


def classify_lines(
    lines_df: DataFrame, schema: TableSchema, first_header_field: str
) -> DataFrame:
    """Parse ``line_text`` into the schema's columns and add a ``verdict`` column: good, bad or skipped.

    Empty lines and headers are skipped anywhere in the file. A good line has exactly the schema's fields, all
    well-formed; only ``total_secs`` may be empty.
    """
    fields = {name: F.get("fields", index) for index, name in enumerate(schema)}
    parsed_df = lines_df.withColumn(
        "fields", F.split("line_text", ",", len(schema) + 1)
    ).withColumns(
        {name: _parse_field(fields[name], dtype) for name, dtype in schema.items()}
    )
    checks = [F.isnotnull(name) for name in schema if name != "total_secs"]
    checks.append(F.isnotnull("total_secs") | (fields["total_secs"] == ""))
    is_valid = reduce(Column.__and__, checks, F.size("fields") == len(schema))
    is_skipped = (F.col("line_text") == "") | (F.get("fields", 0) == first_header_field)
    verdict = F.when(is_skipped, "skipped").when(is_valid, "good").otherwise("bad")
    return parsed_df.withColumn("verdict", verdict).drop("fields")


def _read_lines(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    if not paths:
        return create_small_dataframe(
            spark, [], "folder string, file_name string, line_text string"
        )

    def get_path_segment(depth: int) -> Column:
        encoded = F.substring_index(
            F.substring_index("_metadata.file_path", "/", depth), "/", -1
        )
        decoded = F.url_decode(F.replace(encoded, F.lit("+"), F.lit("%2B")))
        return F.when(encoded.contains("%"), decoded).otherwise(encoded)

    folder_depth = paths[0].count("/")
    lines_df = spark.read.text(
        [re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path) for path in paths]
    )
    path_segments = get_path_segment(folder_depth), get_path_segment(folder_depth + 1)
    return lines_df.select(*path_segments, "value").toDF(
        "folder", "file_name", "line_text"
    )


def read_raw_shards(
    spark: SparkSession,
    root: str,
    output_path: str,
    exclude: Sequence[str] = NON_SHARD_PATTERNS,
) -> DataFrame:
    """Read the valid lines of all shards into one typed DataFrame, with ``folder`` and ``file_name`` columns.

    Lines are classified in a single pass and written to ``output_path`` as Parquet, partitioned by ``verdict``. Only
    the quarantine partition, ``verdict=bad``, retains the raw text. Excluded files are never opened.
    """
    counter = RowCounter(
        _read_lines(spark, find_files(spark, join_path(root, "*", "*"), exclude)),
        lines=F.lit(True),
    )
    classified_df = classify_lines(counter.rows, USER_LOGS_SCHEMA, "msno")
    classified_df = classified_df.withColumn(
        "line_text", F.when(F.col("verdict") == "bad", F.col("line_text"))
    )
    write_parquet(classified_df, output_path, ["verdict"])

    stored_df = spark.read.schema(classified_df.schema).parquet(output_path)
    line_count = counter.counts()["lines"]
    verdict_counts = dict(stored_df.groupBy("verdict").count().collect())
    if sum(verdict_counts.values()) != line_count:
        raise RuntimeError(f"read {line_count} lines, but stored {verdict_counts}")
    log.info("read %d lines of log shards: %s", line_count, verdict_counts)
    return stored_df.where(F.col("verdict") == "good").select(
        "folder", "file_name", *USER_LOGS_SCHEMA
    )


def read_quarantine(spark: SparkSession, output_path: str) -> DataFrame:
    """Read the malformed lines quarantined by ``read_raw_shards``."""
    stored_df = spark.read.schema(
        "folder string, file_name string, line_text string, verdict string"
    ).parquet(output_path)
    return stored_df.where(F.col("verdict") == "bad").drop("verdict")


def read_usage_logs(spark: SparkSession, root: str, prefix: str = "new_") -> DataFrame:
    """Read the valid lines of all re-keyed log files whose names start with ``prefix`` into one typed DataFrame."""
    lines_df = _read_lines(spark, find_files(spark, join_path(root, "*", f"{prefix}*")))
    parsed_df = classify_lines(lines_df, REKEYED_LOGS_SCHEMA, "date").select(
        *REKEYED_LOGS_SCHEMA, "verdict"
    )
    classified_df = materialize_to_parquet(parsed_df, "rekeyed_logs")
    log.info(
        "%d bad lines in the re-keyed logs",
        classified_df.where(F.col("verdict") == "bad").count(),
    )
    return classified_df.where(F.col("verdict") == "good").select(*REKEYED_LOGS_SCHEMA)
