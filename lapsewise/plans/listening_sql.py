"""Reference SQL for the listening queries."""

from __future__ import annotations

from datetime import date

from lapsewise.plans.study_sql import with_input_ctes
from lapsewise.snapshots import TEST_SNAPSHOT, TRAIN_SNAPSHOT, months_ending

_RHYTHM = """
SELECT msno, count(*) AS total_entries, (max(log_date) - min(log_date))::INTEGER AS ul_tenure,
       coalesce(1 / nullif(median(gap), 0), 0) AS freq_days, coalesce(1 / nullif(avg(gap), 0), 0) AS freq_days_mean,
       CASE WHEN count(DISTINCT logsecs) > 1 THEN stddev_samp(logsecs) ELSE 0 END AS std_logsecs
FROM (SELECT *, log_date - lag(log_date) OVER (PARTITION BY msno ORDER BY log_date) AS gap FROM repaired)
GROUP BY msno"""

_MONTHLY = """
SELECT new_id, year_month, sum(seconds) AS secs_sum, median(seconds) AS secs_median, sum(total_songs) AS songs_sum,
       median(total_songs) AS songs_median, sum(num_unq)::BIGINT AS unq_sum, median(num_unq) AS unq_median
FROM repaired GROUP BY ALL"""


def _monthly_features_sql(snapshot: date) -> str:
    return f"""
SELECT msno,
       CASE WHEN sum(active) <= 6 THEN '0-6' WHEN sum(active) <= 12 THEN '7-12' WHEN sum(active) <= 18 THEN '13-18'
            WHEN sum(active) <= 24 THEN '19-24' ELSE '25-27' END AS months_listening,
       count(*) FILTER (active = 1 AND age < 6) AS listening_p6,
       count(*) FILTER (active = 1 AND age < 12) AS listening_p12,
       ln((coalesce(sum(total) FILTER (age < 12), 0) + 1) / (listening_p12 + 1)) AS logavg_secs_p12,
       least(min(age), 6)::INTEGER AS no_songs_cp6
FROM (SELECT msno, date_diff('month', log_date, DATE '{snapshot}') AS age, sum(coalesce(seconds, 0)) AS total,
             (total <> 0)::INTEGER AS active
      FROM repaired GROUP BY 1, 2)
GROUP BY msno"""


def _unclustered_feature_table_sql(cohort: str, snapshot: date) -> str:
    query = f"""
SELECT new_id, is_churn, coalesce(no_songs_cp6, 6) AS no_songs_cp6,
       coalesce(months_listening, '0-6') AS months_listening, coalesce(listening_p6, 0) AS listening_p6,
       coalesce(listening_p12, 0) AS listening_p12,
       coalesce(logavg_secs_p12, min(logavg_secs_p12) OVER (), 0) AS logavg_secs_p12,
       coalesce(freq_days, 0) AS freq_days, coalesce(std_logsecs, 0) AS std_logsecs,
       coalesce(total_entries, 0) AS total_entries, coalesce(freq_days_mean, 0) AS freq_days_mean,
       coalesce(ul_tenure, 0) AS ul_tenure
FROM {cohort} JOIN ids USING (msno)
LEFT JOIN ({_RHYTHM}) USING (msno)
LEFT JOIN ({_monthly_features_sql(snapshot)}) USING (msno)"""
    return with_input_ctes(query, snapshot)


# Clusters cannot be fitted in SQL, so these two queries omit the cluster9 column.
UNCLUSTERED_USAGE_FEATURES_TRAIN = _unclustered_feature_table_sql(
    "train_v2", TRAIN_SNAPSHOT
)
UNCLUSTERED_USAGE_FEATURES_TEST = _unclustered_feature_table_sql(
    "test_v2", TEST_SNAPSHOT
)

LISTENING_RHYTHM_FEATURES = with_input_ctes(_RHYTHM)
LISTENING_MONTH_FEATURES = with_input_ctes(_monthly_features_sql(TRAIN_SNAPSHOT))
MONTHLY_USAGE_MATRICES = with_input_ctes(_MONTHLY, date.max)

REPAIR_LISTENING_SECONDS = with_input_ctes(
    """
SELECT msno, log_date, num_unq, total_songs, seconds AS total_secs, is_bad AS repaired, logsecs FROM repaired"""
)

LISTENING_GAPS = with_input_ctes("""
SELECT msno, log_date, (log_date - lag(log_date) OVER (PARTITION BY msno ORDER BY log_date))::INTEGER AS time_lapsed
FROM all_logs WHERE log_date IS NOT NULL""")

_MONTH_COLUMNS = ", ".join(
    f"coalesce(median(logsecs) FILTER (year_month = {month}), 0) AS m{month}"
    for month in months_ending(TRAIN_SNAPSHOT, 26)
)
MONTHLY_LOGSECS_MATRIX = with_input_ctes(
    f"SELECT msno, {_MONTH_COLUMNS} FROM repaired GROUP BY msno"
)

VARIETY_RATIOS = f"""
SELECT new_id, year_month, unq_median / nullif(songs_median, 0) AS variety_songs,
       secs_median / nullif(unq_median, 0) AS variety_secs
FROM ({MONTHLY_USAGE_MATRICES})"""

USAGE_NORM = f"""
SELECT new_id, count(secs_median) AS months_present, sqrt(coalesce(sum(secs_median * secs_median), 0)) AS secs_norm
FROM ({MONTHLY_USAGE_MATRICES}) GROUP BY new_id"""

UNPIVOT_MONTHLY_MATRIX = f"""
WITH monthly AS ({MONTHLY_USAGE_MATRICES})
SELECT new_id, year_month, secs_median
FROM (SELECT new_id, unnest((SELECT list(DISTINCT year_month) FROM monthly)) AS year_month
      FROM (SELECT DISTINCT new_id FROM monthly))
LEFT JOIN monthly USING (new_id, year_month)"""


def _engagement_sql(cohort: str, snapshot: date) -> str:
    shares = ", ".join(
        f"coalesce(sum(num_{band}) / nullif(sum(plays), 0), 0) AS per_songs_{band}"
        for band in (25, 50, 75, 985, 100)
    )
    query = f"""
WITH heard AS (
    SELECT *, num_25 + num_50 + num_75 + num_985 + num_100 AS plays, DATE '{snapshot}' - log_date AS age,
           CASE WHEN is_bad THEN total_songs * (SELECT song_length FROM limits) ELSE total_secs END AS seconds
    FROM screened
)
SELECT '{cohort}' AS cohort, msno, count(DISTINCT age) AS active_days,
       coalesce(sum(plays) / nullif(active_days, 0), 0) AS avg_songs_played,
       coalesce(sum(seconds) / nullif(sum(plays) FILTER (seconds IS NOT NULL), 0), 0) AS avg_length_played, {shares},
       coalesce(sum(plays - num_unq) / nullif(sum(plays), 0), 0) AS replay_share,
       coalesce(active_days / nullif(max(greatest(age, DATE '{snapshot}' - registration_init_time, 0)) + 1, 0), 0)
           AS per_days_active,
       coalesce((count(DISTINCT age) FILTER (age BETWEEN 30 AND 59) - count(DISTINCT age) FILTER (age < 30))
                / nullif(count(DISTINCT age) FILTER (age < 60), 0), 0) AS activity_decline
FROM {cohort}_v2 LEFT JOIN new_members USING (msno) LEFT JOIN heard USING (msno) GROUP BY msno"""
    return with_input_ctes(query, snapshot)


ENGAGEMENT_FEATURES = f"({_engagement_sql('train', TRAIN_SNAPSHOT)}) UNION ALL ({_engagement_sql('test', TEST_SNAPSHOT)})"
