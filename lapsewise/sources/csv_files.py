"""Read and write CSV files with headers. A path can be a single file or a directory of files with the same header."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsewise.functions.dates import parse_yyyymmdd_text
from lapsewise.sources import schemas
from lapsewise.sources.files import validate_overwrite_path
from lapsewise.sources.schemas import TableSchema

# Whitespace is significant in keys, and quotes are escaped by doubling as in RFC 4180.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# The null marker never occurs in the data, so unquoted empty fields read as null and quoted ones as empty strings.
_READ_OPTIONS = {
    **_CSV_OPTIONS,
    "nullValue": "\0",
    "mode": "FAILFAST",
    "enforceSchema": False,
}

# Maps alternative headers in some source files to their schema column names.
_COLUMN_ALIASES = {"date": "log_date"}


def read_header(spark: SparkSession, path: str) -> list[str]:
    """Return the column names from a file's header row."""
    return spark.read.options(**_CSV_OPTIONS).csv(path).columns


def read_unparsed(
    spark: SparkSession, path: str, schema: TableSchema, optional: Collection[str] = ()
) -> DataFrame:
    """Read the columns declared in ``schema``, leaving dates as raw strings.

    Columns are matched by name, so their order in the file does not matter and extra columns are ignored. For
    re-keyed files, ``new_id`` replaces ``msno`` and is returned last. A missing required column or a type mismatch
    fails the read instead of producing nulls.
    """
    headers = {
        _COLUMN_ALIASES.get(header, header): header
        for header in read_header(spark, path)
    }
    if "msno" in schema and "msno" not in headers and "new_id" in headers:
        schema = {name: dtype for name, dtype in schema.items() if name != "msno"} | {
            "new_id": "bigint"
        }
    if missing_cols := [
        name for name in schema if name not in headers and name not in optional
    ]:
        raise ValueError(f"{path} lacks the columns {missing_cols}")
    file_schema = {
        header: schema.get(name, "string") for name, header in headers.items()
    }
    raw_df = (
        spark.read.options(**_READ_OPTIONS)
        .schema(schemas.build_read_schema(file_schema, dates_as="string"))
        .csv(path)
    )
    return raw_df.select(
        *(F.col(headers[name]).alias(name) for name in schema if name in headers)
    )


def read_csv(
    spark: SparkSession, path: str, schema: TableSchema, optional: Collection[str] = ()
) -> DataFrame:
    """Read a file with ``read_unparsed`` and parse its date columns. Invalid dates become null; no rows are dropped."""
    raw_df = read_unparsed(spark, path, schema, optional)
    present_schema = {
        name: dtype for name, dtype in schema.items() if name in raw_df.columns
    }
    return schemas.parse_dates(raw_df, present_schema, parse_yyyymmdd_text)


def read_members(spark: SparkSession, path: str) -> DataFrame:
    """Read a members file in either schema version. Only the first release has ``expiration_date``."""
    return read_csv(
        spark,
        path,
        schemas.MEMBERS_WITH_EXPIRATION_SCHEMA,
        optional=["expiration_date"],
    )


def read_cohort(spark: SparkSession, path: str) -> DataFrame:
    """Read a cohort's members and labels. Members yet to be scored have a placeholder label."""
    return read_csv(spark, path, schemas.COHORT_SCHEMA)


def read_transactions(spark: SparkSession, path: str) -> DataFrame:
    """Read a file of payments and cancellations."""
    return read_csv(spark, path, schemas.TRANSACTIONS_SCHEMA)


def read_logs(spark: SparkSession, path: str) -> DataFrame:
    """Read a well-formed listening log. For files with malformed lines, see ``log_lines``."""
    return read_csv(spark, path, schemas.USER_LOGS_SCHEMA)


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a file with schema inference. Intended for feature tables, whose columns depend on the data."""
    return spark.read.options(**_CSV_OPTIONS, inferSchema=True).csv(path)


def write_csv(
    df: DataFrame, path: str, rows_per_file: int = 0, compression: str = "none"
) -> None:
    """Write a directory of CSV files with headers, overwriting any previous output.

    ``rows_per_file`` caps the rows in each file without a shuffle. With 0, partitioning determines file size.
    """
    options = {
        **_CSV_OPTIONS,
        "dateFormat": "yyyyMMdd",
        "maxRecordsPerFile": rows_per_file,
        "compression": compression,
    }
    df.write.options(**options).mode("overwrite").csv(
        validate_overwrite_path(df.sparkSession, path)
    )
