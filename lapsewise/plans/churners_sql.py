"""Reference SQL for the churn analysis queries."""

from __future__ import annotations

from lapsewise.plans.listening_sql import UNCLUSTERED_USAGE_FEATURES_TRAIN
from lapsewise.plans.models_sql import DESIGN_CELLS
from lapsewise.plans.payments_sql import RENEWALS, TRANSACTION_FEATURES_TRAIN
from lapsewise.plans.study_sql import confidence_interval, with_input_ctes

FEATURE_MEANS_BY_LABEL = with_input_ctes(f"""
WITH compared AS (
    SELECT is_churn, COLUMNS(['payment_plan_days', 'list_actual_diff', 'per_lp_high', 'mean_ar', 'stopped_ar',
                              'mean_cancel', 'last_cancel', 'lst_free_trial'])::DOUBLE
    FROM ({TRANSACTION_FEATURES_TRAIN}) JOIN ids USING (new_id) JOIN train_v2 USING (msno)
)
SELECT name AS feature, is_churn, count(*) AS members, avg(value) AS mean_value, {confidence_interval("value")}
FROM (UNPIVOT compared ON COLUMNS(* EXCLUDE (is_churn))) GROUP BY 1, 2""")

CHURN_RATE_BY_LEVEL = with_input_ctes(f"""
WITH compared AS (
    SELECT is_churn, coalesce(COLUMNS(['prev_churn_cnt', 'pmt_change_cnt']), 0)::VARCHAR,
           COLUMNS(['no_songs_cp6', 'months_listening', 'listening_p6', 'listening_p12'])::VARCHAR
    FROM ({UNCLUSTERED_USAGE_FEATURES_TRAIN}) JOIN ids USING (new_id) LEFT JOIN ({RENEWALS}) USING (msno)
)
SELECT name AS feature, value AS feature_level, count(*) AS members, sum(is_churn)::BIGINT AS churners,
       avg(is_churn) AS churn_rate, {confidence_interval("is_churn")}
FROM (UNPIVOT compared ON COLUMNS(* EXCLUDE (is_churn))) GROUP BY 1, 2""")

FEATURE_CORRELATIONS = f"""
WITH variables AS MATERIALIZED (
    SELECT msno, name, value FROM ({DESIGN_CELLS}) WHERE cohort = 'train'
    UNION ALL SELECT msno, 'is_churn', is_churn FROM train_v2
)
SELECT a.name AS feature_a, b.name AS feature_b,
       CASE WHEN min(a.value) < max(a.value) AND min(b.value) < max(b.value) THEN corr(a.value, b.value) END
           AS correlation
FROM variables a JOIN variables b USING (msno) GROUP BY 1, 2"""

REGISTRATION_LENGTH_BY_LABEL = with_input_ctes("""
SELECT is_churn, count(*) AS members, avg(span) AS mean_days, count(*) FILTER (span < 0) AS negative_members
FROM (SELECT msno, is_churn, max(membership_expire_date - registration_init_time) AS span
      FROM train_v2 JOIN new_members USING (msno) JOIN all_txn USING (msno) GROUP BY ALL)
WHERE span IS NOT NULL GROUP BY is_churn""")

PLAY_COUNT_BOX_STATS = with_input_ctes("""
WITH kept AS (
    SELECT name AS measure, is_churn, value
    FROM (UNPIVOT (FROM all_logs JOIN train_v2 USING (msno)) ON num_25, num_50, num_985, num_100, num_unq)
    WHERE value < CASE WHEN name IN ('num_100', 'num_unq') THEN 200 ELSE 50 END
), boxes AS (
    SELECT measure, is_churn, quantile_cont(value, 0.25) AS q1, median(value) AS median_value,
           quantile_cont(value, 0.75) AS q3
    FROM kept GROUP BY ALL
)
SELECT measure, is_churn, count(*) AS value_count, q1, median_value, q3, min(value) FILTER (inside) AS whisker_low,
       max(value) FILTER (inside) AS whisker_high, count(*) FILTER (NOT inside) AS outliers
FROM (SELECT *, value BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1) AS inside
      FROM kept JOIN boxes USING (measure, is_churn))
GROUP BY ALL""")

LISTENING_VOLUME_BY_LABEL = f"""
WITH volumes AS MATERIALIZED (
    SELECT is_churn, unnest([months_listening, 'all']) AS months_listening, logavg_secs_p12 AS value
    FROM ({UNCLUSTERED_USAGE_FEATURES_TRAIN})
), boxes AS (
    SELECT is_churn, months_listening, quantile_cont(value, 0.25) AS q1, median(value) AS median_value,
           quantile_cont(value, 0.75) AS q3
    FROM volumes GROUP BY ALL
)
SELECT is_churn, months_listening, count(*) AS members, q1, median_value, q3,
       min(value) FILTER (inside) AS whisker_low, max(value) FILTER (inside) AS whisker_high,
       count(*) FILTER (NOT inside) AS outliers
FROM (SELECT *, value BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1) AS inside
      FROM volumes JOIN boxes USING (is_churn, months_listening))
GROUP BY ALL"""

CHURN_BY_MISSINGNESS = with_input_ctes("""
SELECT is_churn, count(*) AS members, count(*) FILTER (no_txn) AS no_transactions,
       count(*) FILTER (no_record) AS no_member_record, count(*) FILTER (no_txn AND no_record) AS missing_both
FROM (SELECT is_churn, msno NOT IN (SELECT msno FROM txn) AS no_txn,
             msno NOT IN (SELECT msno FROM members_v2) AS no_record
      FROM train_v2)
GROUP BY is_churn""")

GENDER_COUNTS_BY_LABEL = """
SELECT is_churn, gender, count(*) AS members
FROM train_v2 JOIN members_v2 USING (msno) WHERE gender IS NOT NULL GROUP BY ALL"""
