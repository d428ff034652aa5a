"""SQL versions of the derived inputs, defined as common table expressions (CTEs) for the other ``_sql`` modules."""

from __future__ import annotations

from datetime import date

from lapsewise.snapshots import TRAIN_SNAPSHOT

SONGS = (
    "(0.25e0 * num_25 + 0.5e0 * num_50 + 0.75e0 * num_75 + 0.985e0 * num_985 + num_100)"
)

HISTORY_ORDER = """transaction_date, membership_expire_date NULLS LAST, is_cancel, payment_method_id,
    payment_plan_days, plan_list_price, actual_amount_paid, is_auto_renew"""


def as_date(column: str) -> str:
    """Return SQL that parses a ``yyyymmdd`` integer as a date, or null if it is invalid."""
    return f"CASE WHEN {column} BETWEEN 10000000 AND 99999999 THEN try_strptime({column}::VARCHAR, '%Y%m%d')::DATE END"


def month_of(column: str) -> str:
    """Return SQL that converts a date to a ``yyyymm`` integer."""
    return f"(year({column}) * 100 + month({column}))::INTEGER"


def confidence_interval(expr: str) -> str:
    """Return SQL for the lower and upper bounds of the 95% confidence interval of the mean."""
    margin = f"1.96e0 * stddev_samp({expr}) / sqrt(count(*))"
    return f"avg({expr}) - {margin} AS ci_low, avg({expr}) + {margin} AS ci_high"


def with_input_ctes(query: str, snapshot: date = TRAIN_SNAPSHOT) -> str:
    """Prepend the typed input CTEs to a query. ``txn``, ``history`` and ``repaired`` end at the snapshot date."""
    return f"""
WITH ids AS (
    SELECT msno, row_number() OVER (ORDER BY msno) - 1 AS new_id
    FROM (SELECT msno FROM train_v2 UNION SELECT msno FROM test_v2)
), old_members AS (
    SELECT * REPLACE ({as_date("registration_init_time")} AS registration_init_time,
                      {as_date("expiration_date")} AS expiration_date)
    FROM members_v1
), new_members AS (
    SELECT * REPLACE ({as_date("registration_init_time")} AS registration_init_time) FROM members_v2
), all_txn AS (
    SELECT * REPLACE ({as_date("transaction_date")} AS transaction_date,
                      {as_date("membership_expire_date")} AS membership_expire_date)
    FROM (SELECT *, 1 AS release_no FROM transactions_v1 UNION ALL SELECT *, 2 FROM transactions_v2)
), all_logs AS (
    SELECT * REPLACE ({as_date("log_date")} AS log_date), {SONGS} AS songs
    FROM (SELECT *, 1 AS release_no FROM user_logs_v1 UNION ALL SELECT *, 2 FROM user_logs_v2)
), txn AS (
    SELECT * EXCLUDE (release_no) FROM all_txn WHERE transaction_date <= DATE '{snapshot}'
), history AS (
    SELECT *,
           row_number() OVER member AS txn_no,
           CASE WHEN payment_plan_days = 0 THEN greatest(membership_expire_date - transaction_date, 0)
                ELSE payment_plan_days END::INTEGER AS plan_days,
           lag(membership_expire_date) OVER member AS previous_expiry,
           (transaction_date - lag(membership_expire_date) OVER member)::INTEGER AS memb_gap,
           coalesce(payment_method_id <> lag(payment_method_id) OVER member, false) AS pmt_change
    FROM txn WINDOW member AS (PARTITION BY msno ORDER BY {HISTORY_ORDER})
), cohort_logs AS (
    SELECT * FROM all_logs JOIN ids USING (msno) WHERE log_date <= DATE '{snapshot}'
), limits AS (
    SELECT quantile_cont(songs, 0.995) AS max_songs, quantile_cont(total_secs, 0.985) AS max_seconds,
           median(total_secs / nullif(songs, 0)) AS song_length
    FROM cohort_logs
), screened AS (
    SELECT *, least(songs, (SELECT max_songs FROM limits)) AS total_songs,
           coalesce(total_secs <= 0 OR total_secs > (SELECT max_seconds FROM limits), false) AS is_bad
    FROM cohort_logs
), repaired AS (
    SELECT *, CASE WHEN seconds > 0 THEN ln(seconds) END AS logsecs
    FROM (SELECT msno, new_id, log_date, {month_of("log_date")} AS year_month, num_unq, total_songs, is_bad,
                 CASE WHEN is_bad THEN total_songs * (SELECT song_length FROM limits) ELSE total_secs END AS seconds
          FROM screened)
)
SELECT * FROM ({query})"""
