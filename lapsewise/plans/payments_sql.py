"""Reference SQL for the payment queries."""

from __future__ import annotations

from datetime import date

from lapsewise.plans.study_sql import with_input_ctes
from lapsewise.snapshots import TEST_SNAPSHOT, TRAIN_SNAPSHOT

AMOUNTS = """
SELECT msno, count(*) AS txn_cnt, sum(plan_days)::BIGINT AS payment_plan_days,
       coalesce(sum(actual_amount_paid) / nullif(sum(plan_days), 0), 0) AS avg_daily_paid,
       sum(plan_list_price - actual_amount_paid)::BIGINT AS list_actual_diff,
       avg((plan_list_price > actual_amount_paid)::INTEGER) AS per_lp_high,
       avg((plan_list_price IN (0, 1))::INTEGER) AS per_free_trial,
       arg_max(plan_list_price, txn_no) IN (0, 1) AS lst_free_trial
FROM history GROUP BY msno"""

RENEWALS = """
SELECT msno, count(*) FILTER (memb_gap > 30) AS prev_churn_cnt, prev_churn_cnt / count(*) AS prev_churn_per,
       coalesce(median(memb_gap), 0) AS txn_median_gap, count(*) FILTER (pmt_change) AS pmt_change_cnt,
       avg(is_auto_renew) AS mean_ar, arg_max(is_auto_renew, txn_no) AS last_ar,
       mean_ar > 0 AND last_ar = 0 AS stopped_ar,
       avg(is_cancel) AS mean_cancel, arg_max(is_cancel, txn_no) AS last_cancel
FROM history GROUP BY msno"""


def expiry_tenure_sql(snapshot: date) -> str:
    """Build the SQL for each member's expiry and tenure features as of ``snapshot``."""
    horizon = f"last_day(DATE '{snapshot}' + 1)"
    return f"""
SELECT msno, coalesce(last_expiry <> max_expiry, false) AS not_equal,
       coalesce(last_expiry > {horizon}, false) AS lst_memb_expire_post,
       coalesce(last_expiry - {horizon}, 0)::INTEGER AS lst_memb_expire_days,
       (DATE '{snapshot}' - coalesce(registration_init_time, first_date))::INTEGER AS memb_tenure_days,
       last_plan AS lst_pmt_plan_days, ({horizon} - last_date - last_plan)::INTEGER AS end_lst_txn_days
FROM (SELECT msno, arg_max(membership_expire_date, txn_no) FILTER (membership_expire_date IS NOT NULL) AS last_expiry,
             max(membership_expire_date) AS max_expiry, min(transaction_date) AS first_date,
             max(transaction_date) AS last_date, arg_max(plan_days, txn_no) AS last_plan
      FROM history GROUP BY msno)
LEFT JOIN new_members USING (msno)"""


def _flags(column: str) -> str:
    return f"""coalesce((SELECT list((level IS NOT DISTINCT FROM m.{column})::INTEGER ORDER BY level)
        FROM (SELECT DISTINCT {column} AS level FROM members_v2 WHERE {column} IS NOT NULL)), [])"""


_PROFILE = f"""CASE WHEN m.bd BETWEEN 0 AND 100 THEN m.bd ELSE 0 END AS bd,
    {_flags("registered_via")} AS reg_via_flags, {_flags("gender")} AS gender_flags, {_flags("city")} AS city_flags"""


def _feature_table_sql(cohort: str, snapshot: date) -> str:
    def fillna(default: str, *columns: str) -> str:
        return ", ".join(
            f"coalesce({column}, {default}) AS {column}" for column in columns
        )

    query = f"""
SELECT new_id, {fillna("0", "payment_plan_days", "avg_daily_paid", "list_actual_diff")},
       {fillna("avg(mean_ar) OVER (), 0", "mean_ar")}, {fillna("0", "last_ar")}, {fillna("false", "stopped_ar")},
       {fillna("avg(mean_cancel) OVER (), 0", "mean_cancel")}, {fillna("0", "last_cancel")},
       {fillna("false", "lst_free_trial")}, {fillna("0", "per_free_trial", "txn_cnt", "per_lp_high")},
       {fillna("0", "prev_churn_per", "txn_median_gap", "pmt_change_cnt", "lst_pmt_plan_days")},
       {fillna("false", "not_equal", "lst_memb_expire_post")},
       {fillna("0", "memb_tenure_days", "lst_memb_expire_days", "end_lst_txn_days")}, {_PROFILE},
       amounts.msno IS NULL AS missing_txns, m.msno IS NULL AS missing_memb
FROM {cohort} JOIN ids USING (msno)
LEFT JOIN ({AMOUNTS}) amounts USING (msno)
LEFT JOIN ({RENEWALS}) USING (msno)
LEFT JOIN ({expiry_tenure_sql(snapshot)}) USING (msno)
LEFT JOIN members_v2 m USING (msno)"""
    return with_input_ctes(query, snapshot)


TRANSACTION_FEATURES_TRAIN = _feature_table_sql("train_v2", TRAIN_SNAPSHOT)
TRANSACTION_FEATURES_TEST = _feature_table_sql("test_v2", TEST_SNAPSHOT)
PAYMENT_AMOUNT_FEATURES = with_input_ctes(AMOUNTS)
RENEWAL_FEATURES = with_input_ctes(RENEWALS)
EXPIRY_TENURE_FEATURES = with_input_ctes(expiry_tenure_sql(TRAIN_SNAPSHOT))
MEMBER_PROFILE = f"SELECT msno, {_PROFILE} FROM members_v2 m"

DRAFT_PAYMENT_FEATURES = with_input_ctes("""
WITH totals AS (
    SELECT msno, is_churn, sum(payment_plan_days)::BIGINT AS bought, sum(plan_list_price)::BIGINT AS listed,
           sum(actual_amount_paid)::BIGINT AS paid, sum(payment_plan_days) FILTER (plan_list_price IN (0, 1)) AS free
    FROM train_v2 LEFT JOIN txn USING (msno) GROUP BY ALL
), present AS (
    SELECT * FROM totals WHERE bought IS NOT NULL
), complete AS (
    SELECT msno, is_churn, bought IS NULL AS filled, free,
        coalesce(bought, (SELECT bought FROM present GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1), 0) AS all_days,
        coalesce(listed, (SELECT listed FROM present GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1), 0) AS all_listed,
        coalesce(paid, (SELECT paid FROM present GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1), 0) AS all_paid
    FROM totals
)
SELECT msno, is_churn, filled, all_days AS payment_plan_days, all_listed AS plan_list_price,
       all_paid AS actual_amount_paid, coalesce(all_paid / nullif(all_days, 0), 0) AS avg_daily_paid,
       all_listed - all_paid AS list_actual_diff, coalesce(free / nullif(all_days, 0), 0) AS per_days_free_trial
FROM complete""")

PAYMENT_HISTORY = with_input_ctes("""
SELECT msno, txn_no, transaction_date, membership_expire_date, payment_method_id, is_cancel, plan_days, memb_gap,
       coalesce(memb_gap > 30, false) AS prev_churn, pmt_change
FROM history""")

FIRST_AND_LAST_PAYMENT = with_input_ctes("""
SELECT msno, payment_method_id, payment_plan_days, plan_list_price, actual_amount_paid, is_auto_renew,
       transaction_date, membership_expire_date, is_cancel,
       first_value(transaction_date) OVER member AS first_txn_date,
       first_value(membership_expire_date IGNORE NULLS) OVER member AS first_known_expiry,
       last_value(membership_expire_date IGNORE NULLS) OVER member AS last_known_expiry
FROM history WINDOW member AS (PARTITION BY msno ORDER BY txn_no)
QUALIFY lead(txn_no) OVER member IS NULL""")

_USUAL = """
SELECT *, CASE WHEN plan_days_mode IN (29, 201, 398, 401, 474, 483) THEN 0 ELSE plan_days_mode END AS plan_level,
       CASE WHEN method_mode = 5 THEN 0 ELSE method_mode END AS method_level
FROM (SELECT DISTINCT ON (msno) msno, plan_days AS plan_days_mode, count(*) AS plan_days_rows
      FROM history GROUP BY 1, 2 ORDER BY 3 DESC, 2 DESC)
JOIN (SELECT DISTINCT ON (msno) msno, payment_method_id AS method_mode, count(*) AS method_rows
      FROM history GROUP BY 1, 2 ORDER BY 3 DESC, 2 DESC) USING (msno)"""

USUAL_PLAN_AND_METHOD = with_input_ctes(_USUAL)

PLAN_METHOD_INDICATORS = f"""
WITH levels AS (
    SELECT cohort, msno, coalesce(plan_level, 0) AS plan_level, coalesce(method_level, 0) AS method_level
    FROM (SELECT 'train' AS cohort, * FROM train_v2 LEFT JOIN ({USUAL_PLAN_AND_METHOD}) USING (msno)
          UNION ALL SELECT 'test', * FROM test_v2 LEFT JOIN ({with_input_ctes(_USUAL, TEST_SNAPSHOT)}) USING (msno))
), known AS (
    SELECT coalesce(list_sort(list(DISTINCT plan_level) FILTER (plan_level <> 0)), []) AS plans,
           coalesce(list_sort(list(DISTINCT method_level) FILTER (method_level <> 0)), []) AS methods
    FROM levels WHERE cohort = 'train'
)
SELECT levels.*, [(x = plan_level)::INTEGER FOR x IN plans] AS plan_flags,
       [(x = method_level)::INTEGER FOR x IN methods] AS method_flags
FROM levels, known"""
