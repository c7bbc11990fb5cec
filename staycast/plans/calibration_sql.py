"""DuckDB SQL for the calibration report. Reads the models' out-of-fold ``probabilities`` table."""

from staycast.functions.targets import BUCKETS

RELIABILITY_BINS = f"""
WITH cells AS (
    SELECT acc_id, week, fold, target, unnest({list(BUCKETS)}) AS survival_time, unnest(balanced) AS balanced
    FROM probabilities
), weighted AS (
    SELECT *, (target = survival_time)::INT AS occurred, balanced * (1
        + sum(occurred) OVER (PARTITION BY week, survival_time)
        - sum(occurred) OVER (PARTITION BY week, survival_time, fold)) AS weight
    FROM cells
), versions AS (
    SELECT *, 'balanced' AS version, balanced AS p FROM weighted
    UNION ALL
    SELECT *, 'adjusted', weight / sum(weight) OVER (PARTITION BY acc_id, week) FROM weighted
)
SELECT version, week, survival_time, least(floor(p * 10), 9)::INT AS bin, count(*) AS n_rows,
    avg(p) AS mean_probability, avg(occurred) AS observed_share, sum((p - occurred) ** 2) AS squared_error
FROM versions GROUP BY ALL
"""
