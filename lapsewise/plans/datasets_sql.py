"""Reference SQL for the dataset queries."""

from __future__ import annotations

from datetime import date

from lapsewise.plans.payments_sql import AMOUNTS, RENEWALS, expiry_tenure_sql
from lapsewise.plans.study_sql import month_of, with_input_ctes
from lapsewise.snapshots import BACKTEST_SNAPSHOT, TEST_SNAPSHOT, TRAIN_SNAPSHOT

BUILD_ID_MAP = with_input_ctes("SELECT * FROM ids")

RECOVER_DROPPED_MEMBERS = with_input_ctes("""
SELECT msno, (SELECT count(*) FROM ids) + row_number() OVER (ORDER BY msno) - 1 AS new_id, is_churn,
       (SELECT count(*) FROM members_v1 WHERE msno = dropped.msno) AS member_rows,
       (SELECT count(*) FROM all_txn WHERE msno = dropped.msno) AS txn_rows,
       (SELECT count(*) FROM all_logs WHERE msno = dropped.msno) AS log_rows
FROM train_v1 dropped WHERE msno NOT IN (SELECT msno FROM ids)""")

REKEY_USER_LOGS = with_input_ctes(f"""
SELECT log_date, {month_of("log_date")} AS year_month, num_25, num_50, num_75, num_985, num_100, num_unq, total_secs,
       new_id
FROM all_logs JOIN ids USING (msno)""")

# Spark decides how rows are distributed across files, so the two file-level columns are omitted.
SHARDED_LOG_TOTALS = """
SELECT count(*) AS row_count, count(DISTINCT msno) AS members,
       coalesce(sum(num_25 + num_50 + num_75 + num_985 + num_100), 0)::BIGINT AS plays,
       count(*) - count(total_secs) AS null_seconds
FROM user_logs_v1"""

UPSERT_MEMBERS = with_input_ctes(
    """
SELECT new.*, old.expiration_date,
       CASE WHEN old.msno IS NULL THEN 'inserted'
            WHEN (old.city, old.bd, old.gender, old.registered_via, old.registration_init_time) IS DISTINCT FROM
                 (new.city, new.bd, new.gender, new.registered_via, new.registration_init_time) THEN 'updated'
            ELSE 'unchanged' END AS outcome
FROM new_members new LEFT JOIN old_members old ON old.msno = new.msno
UNION ALL
SELECT *, 'retained' FROM old_members WHERE msno NOT IN (SELECT msno FROM new_members)"""
)

MERGE_LATE_LOGS = with_input_ctes(f"""
SELECT msno, {month_of("log_date")} AS year_month, count(*) AS entries,
       count(*) FILTER (release_no = 2) AS added_entries, sum(songs) AS songs_sum, median(songs) AS songs_median,
       sum(num_unq)::BIGINT AS unq_sum, median(num_unq) AS unq_median
FROM all_logs WHERE log_date IS NOT NULL GROUP BY 1, 2""")


def _snapshot_sql(cohort: str, snapshot: date, label: str) -> str:
    query = f"""
SELECT DATE '{snapshot}' AS snapshot_date, msno, {label}::INTEGER AS is_churn, coalesce(txn_cnt, 0) AS txn_cnt,
       coalesce(avg_daily_paid, 0) AS avg_daily_paid, coalesce(prev_churn_per, 0) AS prev_churn_per,
       coalesce(last_cancel, 0) AS last_cancel, coalesce(lst_memb_expire_days, 0) AS lst_memb_expire_days,
       coalesce(entries, 0) AS total_entries, coalesce(last_day - first_day, 0)::INTEGER AS ul_tenure,
       least(date_diff('month', last_day, DATE '{snapshot}'), 6)::INTEGER AS no_songs_cp6
FROM {cohort}
LEFT JOIN ({AMOUNTS}) USING (msno)
LEFT JOIN ({RENEWALS}) USING (msno)
LEFT JOIN ({expiry_tenure_sql(snapshot)}) USING (msno)
LEFT JOIN (SELECT msno, count(*) AS entries, min(log_date) AS first_day, max(log_date) AS last_day
           FROM all_logs WHERE log_date <= DATE '{snapshot}' GROUP BY msno) USING (msno)"""
    return with_input_ctes(query, snapshot)


SNAPSHOT_BACKFILL = f"""
({_snapshot_sql("train_v1", BACKTEST_SNAPSHOT, "is_churn")})
UNION ALL ({_snapshot_sql("train_v2", TRAIN_SNAPSHOT, "is_churn")})
UNION ALL ({_snapshot_sql("test_v2", TEST_SNAPSHOT, "NULL")})"""
