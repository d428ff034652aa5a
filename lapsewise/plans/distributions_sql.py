"""Reference SQL for the distribution queries."""

from __future__ import annotations

from lapsewise.plans.study_sql import with_input_ctes
from lapsewise.sources.schemas import PLAY_COUNT_COLUMNS

CATEGORY_VALUE_COUNTS = with_input_ctes("""
SELECT name AS column_name, value AS value_text, count(*) AS row_count,
       row_number() OVER (PARTITION BY name ORDER BY count(*) DESC, value)::INTEGER AS count_rank
FROM (FROM (UNPIVOT (SELECT COLUMNS(['city', 'gender', 'registered_via'])::VARCHAR FROM members_v2) ON COLUMNS(*))
      UNION ALL
      FROM (UNPIVOT (SELECT COLUMNS(['payment_method_id', 'payment_plan_days', 'plan_list_price', 'is_auto_renew',
                                     'is_cancel'])::VARCHAR FROM all_txn) ON COLUMNS(*)))
GROUP BY name, value""")

CONDITION_SHARES = with_input_ctes(
    " UNION ALL ".join(
        f"""
SELECT '{name}' AS condition_name, count(*) AS row_count, count(*) FILTER ({condition}) AS matching_rows,
       matching_rows / nullif(row_count, 0) AS share
FROM {table}"""
        for name, table, condition in (
            ("churned", "train_v2", "is_churn = 1"),
            ("gender_missing", "members_v2", "gender IS NULL"),
            ("zero_price", "all_txn", "plan_list_price = 0"),
            ("auto_renew", "all_txn", "is_auto_renew = 1"),
            ("cancelled", "all_txn", "is_cancel = 1"),
        )
    )
)

DESCRIBE_LOG_COLUMNS = with_input_ctes(
    """
WITH capped AS (
    SELECT *, CASE WHEN total_secs IS NOT NULL
                   THEN greatest(least(total_secs, (SELECT quantile_cont(total_secs, 0.985) FROM all_logs)), 0)
              END AS secs_capped
    FROM all_logs
)"""
    + " UNION ALL ".join(
        f"""
SELECT '{column}' AS column_name, count(x) AS value_count, favg(x) AS mean_value, stddev_samp(x) AS std_value,
       min(x) AS min_value, quantile_cont(x, 0.25) AS q1, median(x) AS median_value, quantile_cont(x, 0.75) AS q3,
       max(x) AS max_value
FROM (SELECT {column}::DOUBLE AS x FROM capped)"""
        for column in (*PLAY_COUNT_COLUMNS, "total_secs", "secs_capped")
    )
)

LISTENING_QUANTILES = with_input_ctes(
    " UNION ALL ".join(
        f"""
SELECT '{measure}' AS measure, {q}::DOUBLE AS q, count({expr}) AS value_count,
       quantile_cont({expr}, {q}) AS quantile_value
FROM all_logs"""
        for measure, expr in (
            ("total_secs", "total_secs"),
            ("total_songs", "songs"),
            ("avg_song", "total_secs / nullif(songs, 0)"),
        )
        for q in (0, 0.025, 0.5, 0.985, 0.995)
    )
)

ROWS_PER_MEMBER = with_input_ctes("""
SELECT dataset, row_count, count(*) AS members, min(row_count) OVER (PARTITION BY dataset) AS min_rows,
       max(row_count) OVER (PARTITION BY dataset) AS max_rows
FROM (SELECT 'transactions' AS dataset, count(*) AS row_count FROM all_txn GROUP BY msno
      UNION ALL SELECT 'user_logs', count(*) FROM all_logs GROUP BY msno)
GROUP BY dataset, row_count""")

PRICE_PLAN_MATRIX = with_input_ctes("""
SELECT *
FROM (SELECT plan_list_price, unnest((SELECT list(DISTINCT payment_plan_days) FROM txn)) AS payment_plan_days
      FROM (SELECT DISTINCT plan_list_price FROM txn))
LEFT JOIN (SELECT plan_list_price, payment_plan_days, count(*) AS txn_count FROM txn GROUP BY ALL)
USING (plan_list_price, payment_plan_days)""")

CENSORED_HISTOGRAMS = with_input_ctes(
    """
WITH plausible AS (
    SELECT 'age' AS measure, bd::DOUBLE AS x FROM members_v2 WHERE bd BETWEEN 1 AND 100
    UNION ALL SELECT 'log_seconds', ln(total_secs) FROM all_logs WHERE total_secs > 0 AND total_secs < 30001
), ranges AS (
    SELECT measure, count(*) AS total, min(x) AS low, coalesce(nullif(max(x) - min(x), 0), 1) AS span
    FROM plausible GROUP BY measure
), counts AS (
    SELECT measure, least(floor(50 * (x - low) / span), 49)::INTEGER AS bin_no, count(*) AS hits
    FROM plausible JOIN ranges USING (measure) GROUP BY ALL
)
SELECT measure, bin_no, low + span * bin_no / 50 AS bin_low, low + span * (bin_no + 1) / 50 AS bin_high,
       coalesce(hits, 0) AS value_count, value_count / total / (span / 50) AS density
FROM (SELECT *, unnest(range(50))::INTEGER AS bin_no FROM ranges) LEFT JOIN counts USING (measure, bin_no)"""
)

LENGTH_AND_SONGS_HISTOGRAMS = with_input_ctes(
    """
WITH measured AS (
    SELECT 'registration_length' AS measure, max(membership_expire_date - registration_init_time) AS x
    FROM train_v2 JOIN new_members USING (msno) JOIN all_txn USING (msno) GROUP BY msno HAVING x IS NOT NULL
    UNION ALL SELECT 'num_unq', num_unq FROM all_logs JOIN train_v2 USING (msno)
), ranges AS (
    SELECT measure, min(x) AS lo, greatest(max(x) - min(x), 1) AS span, count(*) AS total FROM measured GROUP BY 1
), counts AS (
    SELECT measure, least(50 * (x - lo) // span, 49)::INTEGER AS bin_no, count(*) AS n
    FROM measured JOIN ranges USING (measure) GROUP BY ALL
)
SELECT measure, bin_no, lo + span * bin_no / 50 AS bin_low, lo + span * (bin_no + 1) / 50 AS bin_high,
       coalesce(n, 0) AS value_count, value_count / total / (span / 50) AS density
FROM (SELECT *, unnest(range(50))::INTEGER AS bin_no FROM ranges) LEFT JOIN counts USING (measure, bin_no)"""
)
