"""Read the raw exports from a directory of Parquet tables, ``members_v1.parquet`` to ``user_logs_v2.parquet``.

Members and cohorts are exported in full with each release. Transactions and logs are incremental, so their first
and second releases are unioned on read.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsewise.functions.dates import yyyymmdd
from lapsewise.operators.rows import union_batches
from lapsewise.sources.files import join_path
from lapsewise.sources.schemas import (
    TABLE_SCHEMAS,
    filter_valid_dates,
    build_read_schema,
    parse_dates,
)


@dataclass(frozen=True)
class Exports:
    """Typed access to the tables in an export directory."""

    spark: SparkSession
    folder: str

    def path(self, table: str) -> str:
        """Return the path to a table's Parquet data."""
        return join_path(self.folder, f"{table}.parquet")

    def as_delivered(self, table: str) -> DataFrame:
        """Read a table with the schema stored in its files, for source data audits."""
        return self.spark.read.parquet(self.path(table))

    def raw(self, table: str) -> DataFrame:
        """Read a table with its declared schema, leaving dates as integers."""
        return self.spark.read.schema(build_read_schema(TABLE_SCHEMAS[table])).parquet(
            self.path(table)
        )

    def table(self, table: str) -> DataFrame:
        """Read a table and parse its date columns. Invalid dates become null."""
        return parse_dates(self.raw(table), TABLE_SCHEMAS[table])

    def transactions(self, until: date | None = None) -> DataFrame:
        """Read both transaction releases, optionally filtered to valid dates on or before ``until``."""
        return self._facts("transactions", "transaction_date", until)

    def logs(self, until: date | None = None) -> DataFrame:
        """Read both listening log releases, optionally filtered to valid dates on or before ``until``."""
        return self._facts("user_logs", "log_date", until)

    def _facts(self, dataset: str, date_col: str, until: date | None) -> DataFrame:
        schema = TABLE_SCHEMAS[f"{dataset}_v1"]
        raw_df = union_batches(self.raw(f"{dataset}_v1"), self.raw(f"{dataset}_v2"))
        if until is None:
            return parse_dates(raw_df, schema)
        # Filter on the raw integer date so that predicate pushdown can skip entire row groups.
        filtered_df = raw_df.where(F.col(date_col) <= yyyymmdd(until))
        return filter_valid_dates(parse_dates(filtered_df, schema), date_col)
