"""Schemas of the raw exports, with columns in table order. Source files store dates as ``yyyyMMdd``."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapsewise.functions.dates import parse_yyyymmdd

TableSchema = Mapping[str, str]

MEMBERS_SCHEMA: TableSchema = {
    "msno": "string",
    "city": "bigint",
    "bd": "int",
    "gender": "string",
    "registered_via": "bigint",
    "registration_init_time": "date",
}
MEMBERS_WITH_EXPIRATION_SCHEMA: TableSchema = {
    **MEMBERS_SCHEMA,
    "expiration_date": "date",
}

COHORT_SCHEMA: TableSchema = {"msno": "string", "is_churn": "int"}

TRANSACTIONS_SCHEMA: TableSchema = {
    "msno": "string",
    "payment_method_id": "bigint",
    "payment_plan_days": "int",
    "plan_list_price": "int",
    "actual_amount_paid": "int",
    "is_auto_renew": "int",
    "transaction_date": "date",
    "membership_expire_date": "date",
    "is_cancel": "int",
}

PLAY_COUNT_COLUMNS = ("num_25", "num_50", "num_75", "num_985", "num_100", "num_unq")
LISTENING_SCHEMA: TableSchema = {
    "log_date": "date",
    **dict.fromkeys(PLAY_COUNT_COLUMNS, "int"),
    "total_secs": "double",
}
USER_LOGS_SCHEMA: TableSchema = {"msno": "string", **LISTENING_SCHEMA}
REKEYED_LOGS_SCHEMA: TableSchema = {**LISTENING_SCHEMA, "new_id": "bigint"}

SUBMISSION_SCHEMA: TableSchema = {"msno": "string", "is_churn": "double"}

TABLE_SCHEMAS: Mapping[str, TableSchema] = {
    "members_v1": MEMBERS_WITH_EXPIRATION_SCHEMA,
    "members_v2": MEMBERS_SCHEMA,
    "train_v1": COHORT_SCHEMA,
    "train_v2": COHORT_SCHEMA,
    "test_v1": COHORT_SCHEMA,
    "test_v2": COHORT_SCHEMA,
    "transactions_v1": TRANSACTIONS_SCHEMA,
    "transactions_v2": TRANSACTIONS_SCHEMA,
    "user_logs_v1": USER_LOGS_SCHEMA,
    "user_logs_v2": USER_LOGS_SCHEMA,
}


def get_date_columns(schema: TableSchema) -> list[str]:
    """Return the names of the schema's date columns."""
    return [name for name, dtype in schema.items() if dtype == "date"]


def build_read_schema(schema: TableSchema, dates_as: str = "int") -> str:
    """Build the DDL schema string for reading a file, with date columns typed as ``dates_as``."""
    return ", ".join(
        f"`{name}` {dates_as if dtype == 'date' else dtype}"
        for name, dtype in schema.items()
    )


def parse_dates(
    raw_df: DataFrame,
    schema: TableSchema,
    parse_fn: Callable[[Column], Column] = parse_yyyymmdd,
) -> DataFrame:
    """Parse the raw date columns. Invalid dates become null; no rows are dropped."""
    return raw_df.withColumns(
        {name: parse_fn(F.col(name)) for name in get_date_columns(schema)}
    )


def filter_valid_dates(parsed_df: DataFrame, column: str) -> DataFrame:
    """Return the rows in which a newly parsed date column is valid.

    Exploding a one-element array makes Spark parse the date once, instead of again in every downstream filter on it.
    """
    return parsed_df.withColumn(column, F.explode(F.array(column))).where(
        F.isnotnull(column)
    )
