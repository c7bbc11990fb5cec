"""DuckDB SQL for the cohort reports."""

from staycast.plans.common_sql import COMPLETE_LABELS, TRAIN_ROWS
from staycast.plans.panel_sql import ENTRY_WEEKS, EXTENDED_CELLS

ENTRY_COHORT_OUTCOMES = f"""
    SELECT entry_week, count(*) AS n_accounts, count(*) FILTER (last_week = 4) AS n_active_week4,
        avg((survival_time < 64)::INTEGER) AS churn_rate, avg(survival_time) AS mean_survival_time,
        avg(amount_spent) AS mean_amount_spent
    FROM (SELECT acc_id, max(week) AS last_week FROM ({TRAIN_ROWS}) GROUP BY acc_id)
    JOIN ({ENTRY_WEEKS}) USING (acc_id) JOIN ({COMPLETE_LABELS}) USING (acc_id)
    GROUP BY entry_week"""

RETENTION_CURVES = f"""
    SELECT entry_week, day::INTEGER AS day, count(*) FILTER (survival_time = day) AS n_churned,
        count(*) FILTER (survival_time > day) AS n_retained, avg((survival_time > day)::INTEGER) AS account_share,
        sum(if(survival_time > day, amount_spent, 0)) / nullif(sum(amount_spent), 0) AS spend_share
    FROM ({COMPLETE_LABELS}) JOIN ({ENTRY_WEEKS}) USING (acc_id), range(1, 64) AS days(day)
    WHERE acc_id IN (SELECT acc_id FROM ({TRAIN_ROWS})) GROUP BY ALL"""

WEEKLY_CHANGES = f"""
    WITH cells AS MATERIALIZED (FROM ({EXTENDED_CELLS}) WHERE split = 'train' AND NOT starts_with(feature, 'enter_')),
    changes AS (
        SELECT before.feature, if(survival_time = 64, 'survived', 'churned') AS cohort, before.week + 1 AS week,
            after.week IS NULL AS lapsed, before.feature_value AS earlier,
            coalesce(after.feature_value, 0) - before.feature_value AS change
        FROM cells AS before JOIN account_labels USING (acc_id)
        LEFT JOIN cells AS after
            ON after.acc_id = before.acc_id AND after.feature = before.feature AND after.week = before.week + 1
        WHERE before.week < 4 AND survival_time IS NOT NULL)
    SELECT feature, cohort, week, count(*) AS n_accounts, count(*) FILTER (lapsed) AS n_lapsed,
        avg(earlier) AS mean_before, avg(change) AS mean_change, median(change) AS median_change,
        stddev_pop(change) AS stddev_change
    FROM changes GROUP BY ALL"""
