"""Reference SQL for the retention queries."""

from __future__ import annotations

from datetime import date

from lapsewise.plans.study_sql import confidence_interval, with_input_ctes
from lapsewise.snapshots import TEST_SNAPSHOT

DERIVE_CHURN_LABELS = with_input_ctes(
    """
WITH snapshots AS (
    SELECT last_day(month) AS snapshot_date
    FROM generate_series(DATE '2015-01-01', DATE '2017-01-01', INTERVAL 1 MONTH) months(month)
), seen AS (
    SELECT *, unnest((SELECT list(snapshot_date) FROM snapshots)) AS snapshot_date FROM history
), due AS (
    SELECT snapshot_date, msno,
           arg_max(membership_expire_date, txn_no)
               FILTER (transaction_date <= snapshot_date AND membership_expire_date IS NOT NULL) AS due_date,
           min(transaction_date) FILTER (transaction_date > snapshot_date AND is_cancel = 0) AS renewed_on,
           min(txn_no) FILTER (transaction_date > snapshot_date AND is_cancel = 0) AS renewal_no
    FROM seen GROUP BY 1, 2 HAVING last_day(due_date) = last_day(snapshot_date + 1)
)
SELECT snapshot_date, due.msno, due_date, least(due_date, min(membership_expire_date)) AS final_expiry, renewed_on,
       CASE WHEN renewed_on - final_expiry <= 30 THEN 0 ELSE 1 END AS is_churn
FROM due LEFT JOIN history ON history.msno = due.msno AND is_cancel = 1 AND transaction_date > snapshot_date
                          AND txn_no < coalesce(renewal_no, 1e18)
GROUP BY snapshot_date, due.msno, due_date, renewed_on""",
    date.max,
)

CHURN_RATE_BY_MONTH = f"""
SELECT snapshot_date, count(*) AS members, sum(is_churn)::BIGINT AS churners, avg(is_churn) AS churn_rate,
       {confidence_interval("is_churn")}
FROM ({DERIVE_CHURN_LABELS}) GROUP BY snapshot_date"""

LABEL_AGREEMENT = f"""
SELECT DATE '2017-01-31' AS snapshot_date, count(*) AS members, count(derived) / count(*) AS due_share,
       count(*) FILTER (is_churn = derived) AS same_label,
       count(*) FILTER (is_churn = 1 AND derived = 0) AS only_supplied_churn,
       count(*) FILTER (is_churn = 0 AND derived = 1) AS only_derived_churn
FROM train_v1
LEFT JOIN (SELECT msno, is_churn AS derived FROM ({DERIVE_CHURN_LABELS}) WHERE snapshot_date = DATE '2017-01-31')
USING (msno) GROUP BY 1"""

SUBSCRIPTION_SPELLS = with_input_ctes(
    """
WITH ends AS (
    SELECT *, CASE WHEN membership_expire_date >= transaction_date THEN membership_expire_date
                   WHEN is_cancel = 1 THEN transaction_date ELSE transaction_date + payment_plan_days END AS ends_on
    FROM history
), starts AS (
    SELECT *, coalesce(transaction_date - lag(ends_on) OVER (PARTITION BY msno ORDER BY txn_no) > 30, true) AS is_start
    FROM ends
)
SELECT msno, spell_no, min(transaction_date) AS start_date, arg_max(ends_on, txn_no) AS end_date,
       arg_min(plan_days, txn_no) AS plan_days, count(*) AS txn_cnt, end_date <= DATE '2017-03-01' AS lapsed
FROM (SELECT *, count(*) FILTER (is_start) OVER (PARTITION BY msno ORDER BY txn_no) AS spell_no FROM starts)
GROUP BY msno, spell_no""",
    TEST_SNAPSHOT,
)

PLAN_SURVIVAL_CURVES = f"""
WITH spans AS (
    SELECT plan_days, lapsed, (least(end_date, DATE '2017-03-01') - start_date)::INTEGER AS span
    FROM ({SUBSCRIPTION_SPELLS}) WHERE spell_no = 1
), steps AS (
    SELECT plan_days, span, count(*) AS lapses,
           (SELECT count(*) FROM spans WHERE plan_days = own.plan_days AND span >= own.span) AS at_risk
    FROM spans own WHERE lapsed GROUP BY 1, 2
)
SELECT plan_days, span AS "days", at_risk, lapses,
       product(1 - lapses / at_risk) OVER (PARTITION BY plan_days ORDER BY span) AS survival
FROM steps"""

LISTENING_BEFORE_EXPIRY = with_input_ctes(f"""
WITH case_weeks AS (
    SELECT *, due_date - 7 * weeks_before AS week_start
    FROM (SELECT *, unnest(range(1, 13))::INTEGER AS weeks_before FROM ({DERIVE_CHURN_LABELS}))
    JOIN (SELECT msno, min(transaction_date) AS first_paid FROM all_txn GROUP BY msno) USING (msno)
    WHERE week_start >= first_paid
), heard AS (
    SELECT is_churn, weeks_before, count(DISTINCT log_date) AS active_days, sum(songs) AS week_songs
    FROM case_weeks
    LEFT JOIN all_logs ON all_logs.msno = case_weeks.msno AND log_date BETWEEN week_start AND week_start + 6
    GROUP BY is_churn, weeks_before, snapshot_date, case_weeks.msno
)
SELECT is_churn, weeks_before, count(*) AS cases, count(week_songs) AS listening_cases,
       avg(active_days) AS mean_active_days, median(week_songs) AS median_songs
FROM heard GROUP BY ALL""")
