"""Reference SQL for the model queries that do not depend on random sampling."""

from __future__ import annotations

from lapsewise.plans import listening_sql, payments_sql
from lapsewise.plans.datasets_sql import BUILD_ID_MAP


def _indicators_sql(prefix: str, column: str) -> str:
    return f"""
    SELECT cohort, msno, new_id, is_churn, unnest({prefix}_flags),
           '{prefix}_' || unnest((SELECT list(DISTINCT {column} ORDER BY {column}) FROM members_v2
                                  WHERE {column} IS NOT NULL))
    FROM merged"""


# The design matrix in long format (one row per member and feature), excluding the cluster flags.
DESIGN_CELLS = f"""
WITH merged AS MATERIALIZED (
    SELECT * FROM (
        SELECT 'train' AS cohort, * FROM ({payments_sql.TRANSACTION_FEATURES_TRAIN})
        JOIN ({listening_sql.UNCLUSTERED_USAGE_FEATURES_TRAIN}) USING (new_id)
        UNION ALL
        SELECT 'test', * REPLACE (NULL AS is_churn) FROM ({payments_sql.TRANSACTION_FEATURES_TEST})
        JOIN ({listening_sql.UNCLUSTERED_USAGE_FEATURES_TEST}) USING (new_id)
    ) JOIN ({BUILD_ID_MAP}) USING (new_id)
), numbers AS (
    SELECT cohort, msno, new_id, is_churn,
           COLUMNS(* EXCLUDE (cohort, msno, new_id, is_churn, months_listening, reg_via_flags, gender_flags,
                              city_flags))::DOUBLE
    FROM merged
)
SELECT cohort, msno, new_id, is_churn, value, name
FROM (UNPIVOT numbers ON COLUMNS(* EXCLUDE (cohort, msno, new_id, is_churn)))
UNION ALL {_indicators_sql("reg_via", "registered_via")}
UNION ALL {_indicators_sql("gender", "gender")}
UNION ALL {_indicators_sql("city", "city")}
UNION ALL
SELECT cohort, msno, new_id, is_churn, (months_listening = bin)::INTEGER, 'months_listening_' || replace(bin, '-', '_')
FROM (SELECT *, unnest(['0-6', '7-12', '13-18', '19-24', '25-27']) AS bin FROM merged)"""

UNCLUSTERED_DESIGN_MATRIX = f"""
SELECT cohort, msno, new_id, is_churn, list(value ORDER BY name) AS features FROM ({DESIGN_CELLS}) GROUP BY ALL"""

NAIVE_BAYES_SCORES = f"""
WITH cells AS MATERIALIZED ({DESIGN_CELLS}), normals AS (
    SELECT name, is_churn AS label, count(*) AS members, avg(value) AS mean,
           var_pop(value) + 1e-9 * (SELECT max(spread) FROM (SELECT var_pop(value) AS spread FROM cells
                                                             WHERE cohort = 'train' GROUP BY name)) AS variance
    FROM cells WHERE cohort = 'train' GROUP BY 1, 2
), evidence AS (
    SELECT cohort, msno, is_churn, label,
           ln(min(members)) - sum(ln(variance) + (value - mean) * (value - mean) / variance) / 2 AS log_weight
    FROM cells JOIN normals USING (name) GROUP BY ALL
)
SELECT cohort, msno, is_churn, least(greatest(sum(label * weight) / sum(weight), 1e-15), 1 - 1e-15) AS probability
FROM (SELECT *, exp(log_weight - max(log_weight) OVER (PARTITION BY cohort, msno)) AS weight FROM evidence)
GROUP BY ALL"""
