"""Small test exports covering the data quality issues that real ones may have. All keys and values are synthetic."""

from __future__ import annotations

import random
from collections.abc import Mapping
from datetime import date, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.csv
import pyarrow.parquet

from lapsewise.functions.dates import yyyymmdd
from lapsewise.sources.schemas import TABLE_SCHEMAS

Tables = Mapping[str, list[tuple]]

HOT_KEY = "venue"

# Keys that differ only in case, whitespace or Unicode normalisation, that look like CSV syntax, or that sort
# differently by code point than in UTF-16.
EDGE_CASE_KEYS = (
    "ab",
    "Ab",
    "ab ",
    " ab",
    "#1",
    "007",
    "NULL",
    "a\\b",
    "\xe9",
    "e\u0301",
    "\uff5e",
    "\U0001f3b5",
    "k" * 400,
)
INVALID_DATES = (None, 0, -20170101, 201702, 20150229, 20161301, 20170100, 99999999)
GENDERS = (None, None, "female", "male", "Male", "male ", "", "n.a.", 'x,"y"')

_ARROW_TYPES = {
    "string": "string",
    "bigint": "int64",
    "int": "int32",
    "date": "int32",
    "double": "float64",
}


def make_edge_case_tables(seed: int = 5) -> Tables:
    """Generate rows for all ten tables. ``HOT_KEY`` accounts for a third of the fact rows, many of them duplicates."""
    rng = random.Random(seed)
    keys = [*EDGE_CASE_KEYS, *(f"member{i}" for i in range(60))]

    def sample_keys(fraction: float) -> list[str]:
        return [HOT_KEY, *rng.sample(keys, int(fraction * len(keys)))]

    def maybe_replace(
        value: object, edge_cases: tuple, probability: float = 0.06
    ) -> object:
        return rng.choice(edge_cases) if rng.random() < probability else value

    def sample_date() -> date:
        month_boundaries = (
            date(2017, 1, 31),
            date(2017, 2, 28),
            date(2017, 3, 1),
            date(2017, 3, 31),
            date(2016, 2, 29),
        )
        return maybe_replace(
            date(2014, 11, 1) + timedelta(3 * rng.randrange(305)), month_boundaries, 0.1
        )

    def make_member(key: str) -> tuple:
        age = rng.choice((0, -3, 1, 27, 100, 101, 1988))
        registration_date = maybe_replace(yyyymmdd(sample_date()), INVALID_DATES, 0.2)
        return (
            key,
            rng.choice((1, 2, 10, -4, 2**40)),
            age,
            rng.choice(GENDERS),
            rng.choice((2, 11)),
            registration_date,
        )

    def make_transaction(key: str) -> tuple:
        txn_date = sample_date()
        plan_days = rng.choice((0, 7, 29, 30, 30, 90))
        price = maybe_replace(149, (0, 1, 65535), 0.3)
        expiry = yyyymmdd(
            txn_date + timedelta(rng.choice((plan_days, plan_days, 0, 33, -1, -40)))
        )
        expiry = maybe_replace(
            expiry, (*INVALID_DATES, 19700101, 19700101, 19700101, 20991231), 0.2
        )
        amount_paid = max(0, min(65535, price + rng.choice((0, 0, -30, 20))))
        raw_txn_date = maybe_replace(yyyymmdd(txn_date), INVALID_DATES)
        method = rng.choice((5, 8, 2**40))
        return (
            key,
            method,
            plan_days,
            price,
            amount_paid,
            rng.randrange(2),
            raw_txn_date,
            expiry,
            int(rng.random() < 0.3),
        )

    def make_log(key: str) -> tuple:
        edge_case_counts = (0,) * 6, (65535,) * 6, (49, 50, 1, 47, 200, 199)
        counts = maybe_replace(
            tuple(rng.randrange(25) for _ in range(6)), edge_case_counts
        )
        seconds = maybe_replace(
            round(rng.uniform(0.2, 31000), 3),
            (None, None, None, 0.0, 0.0, -5.0, -9.2e15),
            0.15,
        )
        return (
            key,
            maybe_replace(yyyymmdd(sample_date()), INVALID_DATES),
            *counts,
            maybe_replace(seconds, (9.2e15,), 0.004),
        )

    def make_fact_rows(make_row, count: int) -> list[tuple]:
        member_keys = sample_keys(0.8)
        weights = [rng.choice((0.2, 1, 8)) for _ in member_keys]
        rows = [make_row(key) for key in rng.choices(member_keys, weights, k=count)]
        rows += [make_row(HOT_KEY) for _ in range(count // 2)]
        rows += rng.choices(rows, k=count // 10) + rows[-3:] * (count // 40)
        return rng.sample(rows, len(rows))

    members = {key: make_member(key) for key in (HOT_KEY, *keys)}
    transactions = make_fact_rows(make_transaction, 700)
    logs = make_fact_rows(make_log, 1800)
    return {
        "members_v1": [
            (*members[key], maybe_replace(20170315, (*INVALID_DATES, 19700101), 0.3))
            for key in sample_keys(0.8)
        ],
        "members_v2": [
            maybe_replace(members[key], (make_member(key),), 0.3)
            for key in sample_keys(0.8)
        ],
        **{
            f"train_{v}": [(key, int(rng.random() < 0.3)) for key in sample_keys(0.7)]
            for v in ("v1", "v2")
        },
        **{f"test_{v}": [(key, 0) for key in sample_keys(0.6)] for v in ("v1", "v2")},
        "transactions_v1": transactions[:900],
        "transactions_v2": transactions[880:],
        "user_logs_v1": logs[:2500],
        "user_logs_v2": logs[2450:],
    }


def to_arrow_table(table_name: str, rows: list[tuple]) -> pa.Table:
    """Convert rows to an Arrow table using the named table's raw schema."""
    schema = pa.schema(
        {name: _ARROW_TYPES[dtype] for name, dtype in TABLE_SCHEMAS[table_name].items()}
    )
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def write_parquet_tables(tables: Tables, output_dir: Path) -> str:
    """Write all ten tables as Parquet exports; omitted tables are written empty."""
    for table_name in TABLE_SCHEMAS:
        pyarrow.parquet.write_table(
            to_arrow_table(table_name, tables.get(table_name, [])),
            output_dir / f"{table_name}.parquet",
        )
    return str(output_dir)


def write_csv_tables(tables: Tables, output_dir: Path) -> str:
    """Write all ten tables as single CSV files with headers; omitted tables are written empty."""
    for table_name in TABLE_SCHEMAS:
        pyarrow.csv.write_csv(
            to_arrow_table(table_name, tables.get(table_name, [])),
            output_dir / f"{table_name}.csv",
        )
    return str(output_dir)
