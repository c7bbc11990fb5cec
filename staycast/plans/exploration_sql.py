"""DuckDB SQL for the exploratory chart data."""

from staycast.plans.common_sql import WEEK, nan_to_null
from staycast.plans.components_sql import COMPONENT_SCORES
from staycast.plans.features_sql import FEATURE_CELLS
from staycast.plans.labels_sql import SPEND_LABELS, SURVIVAL_LABELS

WEEKDAY_PROFILE = f"""
    SELECT day, least(4, greatest(1, {WEEK})) AS week, ((day - 1) % 7 + 7) % 7 + 1 AS weekday,
        avg({nan_to_null("party_exp")}) AS mean_party_exp
    FROM activity_log WHERE split = 'train' GROUP BY day"""

DAILY_TOTALS = f"""
    SELECT day, count(*) AS n_rows, coalesce(sum({nan_to_null("playtime")}), 0) AS total_playtime
    FROM activity_log WHERE split = 'train' GROUP BY day"""

_PAIRS = f"""
    SELECT acc_id, shares.week AS feature_week, coalesce(classes.week, 0) AS label_week,
        on_server / n AS act_server_azmean, bucket, on_server, n
    FROM (
        SELECT acc_id, {WEEK} AS week, count(*) FILTER (server = 'az') AS on_server, count(*) AS n
        FROM activity_log WHERE split = 'train' AND day BETWEEN 1 AND 28 GROUP BY ALL
    ) AS shares LEFT JOIN ({SURVIVAL_LABELS}) AS classes USING (acc_id)"""

FEATURE_LABEL_PAIRS = f"SELECT * EXCLUDE (on_server, n) FROM ({_PAIRS})"

_COHORT_SHARES = f"""
    SELECT row_scope, if(bucket = 64, 'survived', 'churned') AS cohort, act_server_azmean AS v, on_server, n
    FROM ({_PAIRS}), (VALUES ('all'), ('positive')) AS scopes(row_scope)
    WHERE bucket IS NOT NULL AND (row_scope = 'all' OR on_server > 0)"""

COHORT_HISTOGRAMS = f"""
    SELECT row_scope, cohort, least(49, 50 * on_server // n)::INTEGER AS bin_no, count(*) AS n_values,
        50 * count(*) / sum(count(*)) OVER (PARTITION BY row_scope, cohort) AS density
    FROM ({_COHORT_SHARES}) GROUP BY row_scope, cohort, bin_no"""

COHORT_DENSITIES = f"""
    WITH shares AS MATERIALIZED ({_COHORT_SHARES}), curves AS (
        SELECT row_scope, cohort, stddev_samp(v) * pow(count(*), -0.2) AS h, min(v) AS low, max(v) AS high
        FROM shares GROUP BY ALL HAVING low < high
    ), grid AS (
        SELECT *, low - 3 * h + (high - low + 6 * h) * point_no / 99 AS x FROM curves, range(100) AS points(point_no)
    )
    SELECT row_scope, cohort, point_no::INTEGER AS point_no, x,
        avg(exp(-pow((x - v) / h, 2) / 2) / (h * sqrt(2 * pi()))) AS density
    FROM grid JOIN shares USING (row_scope, cohort) GROUP BY ALL"""


def _bin(column: str) -> str:
    low = f"min({column}) OVER (PARTITION BY feature)"
    high = f"max({column}) OVER (PARTITION BY feature)"
    return f"if({high} = {low}, 0, least(19, floor(20 * ({column} - {low}) / ({high} - {low}))))::INTEGER"


FEATURE_TARGET_GRID = f"""
    SELECT feature, x_bin, y_bin, count(*) AS n_rows
    FROM (
        SELECT feature, {_bin("feature_value")} AS x_bin, {_bin("total_amount_spent")} AS y_bin
        FROM ({FEATURE_CELLS}) JOIN ({SPEND_LABELS}) USING (acc_id, week)
        WHERE split = 'train' AND feature IN (
            'act_server_aosum', 'pca_act_server_admax', 'tra_item_type_spellmin_y', 'pca_act_playtimemin')
    ) GROUP BY ALL"""

CLASS_BOX_STATISTICS = f"""
    WITH contributions AS MATERIALIZED (
        SELECT feature, bucket, score FROM ({_PAIRS}) JOIN ({COMPONENT_SCORES}) USING (acc_id)
        WHERE bucket IS NOT NULL AND feature IN ('pca_act_playtimemean', 'pca_tra_item_type_accessorymean_y')
    ), boxes AS (
        SELECT feature, bucket, count(*) AS n_values, quantile_cont(score, 0.25) AS q1,
            quantile_cont(score, 0.5) AS median, quantile_cont(score, 0.75) AS q3
        FROM contributions GROUP BY ALL
    )
    SELECT feature, bucket, n_values, q1, median, q3, min(score) FILTER (inside) AS whisker_low,
        max(score) FILTER (inside) AS whisker_high, count(*) FILTER (NOT inside) AS n_outliers
    FROM (
        SELECT *, score BETWEEN q1 - 1.5 * (q3 - q1) - 1e-9 AND q3 + 1.5 * (q3 - q1) + 1e-9 AS inside
        FROM contributions JOIN boxes USING (feature, bucket)
    ) GROUP BY ALL"""

EXPLORATION_POINTS = f"""
    SELECT 'weekday_profile' AS chart, 'party_exp' AS series, day AS point_no, mean_party_exp AS point_value
    FROM ({WEEKDAY_PROFILE})
    UNION ALL SELECT 'daily_total', 'playtime', day, total_playtime FROM ({DAILY_TOTALS})
    UNION ALL SELECT 'feature_target_grid', feature, 20 * x_bin + y_bin, n_rows FROM ({FEATURE_TARGET_GRID})
    UNION ALL SELECT 'class_box_stats', feature, bucket, median FROM ({CLASS_BOX_STATISTICS})
    UNION ALL SELECT 'cohort_histogram', row_scope || '/' || cohort, bin_no, density FROM ({COHORT_HISTOGRAMS})
    UNION ALL SELECT 'cohort_density', row_scope || '/' || cohort, point_no, density FROM ({COHORT_DENSITIES})"""
