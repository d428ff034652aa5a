"""Reference SQL for the data quality queries."""

from __future__ import annotations

from lapsewise.plans.study_sql import HISTORY_ORDER, as_date, month_of, with_input_ctes
from lapsewise.sources.schemas import TABLE_SCHEMAS, get_date_columns

_FLAGGED = """(
    SELECT *, coalesce(membership_expire_date < transaction_date, false) AS is_odd,
           coalesce(membership_expire_date = DATE '1970-01-01', false) AS is_epoch
    FROM txn)"""


def _member_exists_sql(table: str) -> str:
    return f"msno IN (SELECT msno FROM {table})"


COMPARE_RELEASES = " UNION ALL ".join(
    f"""
SELECT '{name}' AS dataset, old_rows, new_rows, old_rows - new_rows AS row_diff, * EXCLUDE (old_rows, new_rows)
FROM (SELECT (SELECT count(*) FROM {name}_v1) AS old_rows, (SELECT count(*) FROM {name}_v2) AS new_rows,
             (SELECT count(*)::INTEGER FROM (DESCRIBE {name}_v1)) AS old_columns,
             (SELECT count(*)::INTEGER FROM (DESCRIBE {name}_v2)) AS new_columns,
             (SELECT count(DISTINCT msno) FROM {name}_v1) AS old_members,
             (SELECT count(DISTINCT msno) FROM {name}_v2) AS new_members,
             (SELECT count(DISTINCT msno) FROM {name}_v1 WHERE {_member_exists_sql(f"{name}_v2")}) AS shared_members)"""
    for name in ("members", "train", "test", "transactions", "user_logs")
)

COHORT_PRESENCE_FLAGS = with_input_ctes(" UNION ALL ".join(f"""
SELECT '{cohort}' AS cohort, msno, {_member_exists_sql("members_v2")} AS in_members, {_member_exists_sql("all_txn")} AS in_transactions,
       {_member_exists_sql("all_logs")} AS in_logs, {_member_exists_sql(f"{other_cohort}_v2")} AS in_other_cohort
FROM {cohort}_v2""" for cohort, other_cohort in (("train", "test"), ("test", "train"))))

KEY_COVERAGE = " UNION ALL ".join(
    f"""
SELECT '{cohort}_{release}' AS cohort, name AS found_in, cohort_members, value AS matched,
       value / nullif(cohort_members, 0) AS share
FROM (UNPIVOT (
    SELECT count(*) AS cohort_members, count(*) FILTER (m) AS members, count(*) FILTER (t) AS transactions,
           count(*) FILTER (l) AS user_logs, count(*) FILTER (o) AS other_cohort,
           count(*) FILTER (NOT (m OR t OR l)) AS "none"
    FROM (SELECT {_member_exists_sql(f"members_{release}")} AS m, {_member_exists_sql(f"transactions_{release}")} AS t,
                 {_member_exists_sql(f"user_logs_{release}")} AS l, {_member_exists_sql(f"{other_cohort}_{release}")} AS o
          FROM {cohort}_{release})
) ON COLUMNS(* EXCLUDE (cohort_members)))"""
    for release in ("v1", "v2")
    for cohort, other_cohort in (("train", "test"), ("test", "train"))
)

LATE_ONLY_MEMBERS = with_input_ctes(
    " UNION ALL ".join(
        f"""
SELECT '{cohort}' AS cohort, count(*) AS with_transactions, count(*) FILTER ({_member_exists_sql("txn")}) AS by_snapshot,
       count(*) FILTER (NOT {_member_exists_sql("txn")}) AS late_only
FROM {cohort}_v2 WHERE {_member_exists_sql("all_txn WHERE transaction_date IS NOT NULL")}"""
        for cohort in ("train", "test")
    )
)

NULL_REPORT = " UNION ALL ".join(f"""
SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS row_count,
       count(*) - count({column}) AS null_count, null_count / nullif(row_count, 0) AS null_share
FROM {table}""" for table, schema in TABLE_SCHEMAS.items() for column in schema)

DATE_RANGES = " UNION ALL ".join(
    f"""
SELECT '{table}' AS table_name, '{column}' AS column_name, count(parsed) AS valid_count,
       count(*) - count({column}) AS null_count, count({column}) - count(parsed) AS malformed_count,
       min(parsed) AS first_date, max(parsed) AS last_date
FROM (SELECT {column}, {as_date(column)} AS parsed FROM {table})"""
    for table, schema in TABLE_SCHEMAS.items()
    for column in get_date_columns(schema)
)

# The exact counts that approx_member_counts estimates.
EXACT_MEMBER_COUNTS = with_input_ctes(f"""
SELECT dataset, coalesce(month, 0) AS year_month, count(*) AS row_count, count(DISTINCT msno) AS members
FROM (SELECT 'transactions' AS dataset, msno, {month_of("transaction_date")} AS month FROM all_txn
      UNION ALL SELECT 'user_logs', msno, {month_of("log_date")} FROM all_logs)
WHERE month IS NOT NULL GROUP BY dataset, ROLLUP (month)""")

FLAG_ODD_TRANSACTIONS = with_input_ctes(f"""
SELECT *, bool_or(is_odd) OVER (PARTITION BY msno) AS member_has_odd FROM {_FLAGGED}""")

ODD_TRANSACTION_REPORT = with_input_ctes(f"""
SELECT count(*) AS all_rows, count(DISTINCT msno) AS all_members, count(*) FILTER (is_odd) AS odd_rows,
       count(DISTINCT msno) FILTER (is_odd) AS odd_members, odd_rows / nullif(all_rows, 0) AS odd_share,
       count(*) FILTER (is_odd AND is_auto_renew = 1) AS odd_auto_renew,
       count(*) FILTER (is_odd AND is_cancel = 1) AS odd_cancel,
       count(*) FILTER (is_odd AND is_auto_renew = 1 AND is_cancel = 1) AS odd_auto_renew_cancel,
       count(*) FILTER (is_odd AND is_epoch) AS odd_epoch
FROM {_FLAGGED}""")

ODD_TRANSACTION_CROSSTABS = with_input_ctes(
    f"""
WITH variables AS (
    SELECT *, is_odd::INTEGER AS odd, is_epoch::INTEGER AS epoch, ({_member_exists_sql("train_v2")})::INTEGER AS in_train
    FROM {_FLAGGED}
)"""
    + " UNION ALL ".join(
        f"""
SELECT '{row}' AS row_variable, '{column}' AS column_variable, {row_value} AS row_value,
       {column_value} AS column_value, count(*) FILTER ({column} = {column_value}) AS txn_count,
       txn_count / nullif(count(*), 0) AS row_share
FROM variables WHERE {row} = {row_value}"""
        for row, columns in (
            ("odd", ("epoch", "in_train", "is_auto_renew", "is_cancel")),
            ("in_train", ("epoch",)),
        )
        for column in columns
        for row_value in (0, 1)
        for column_value in (0, 1)
    )
)

UNEXPLAINED_ODD_TRANSACTIONS = with_input_ctes(
    f"""
SELECT row_number() OVER (ORDER BY msno, {HISTORY_ORDER})::INTEGER AS row_no, * EXCLUDE (is_odd, is_epoch)
FROM {_FLAGGED} WHERE is_odd AND NOT is_epoch AND is_auto_renew = 0 ORDER BY row_no LIMIT 15"""
)
