"""DuckDB SQL for the data quality reports."""

from staycast.plans.common_sql import PANEL_ROWS, WEEK, nan_to_null
from staycast.plans.panel_sql import PANEL_CELLS

# Each log's ID, text, integer and double columns, excluding split, day and arrival_day.
_COLUMNS = {
    "activity": (
        "acc_id char_id",
        "server",
        "kills",
        "playtime party_exp game_money_change fishing",
    ),
    "payment": ("acc_id", "", "", "amount_spent"),
    "trade": (
        "source_acc_id target_acc_id source_char_id target_char_id",
        "time type server item_type",
        "",
        "item_amount item_price",
    ),
    "combat": ("acc_id char_id", "server class level", "duels", "damage"),
    "pledge": (
        "acc_id char_id pledge_id",
        "server",
        "members_online",
        "guild_points combat_play_time non_combat_play_time",
    ),
}


def _count_null_rows(exprs: list[str]) -> str:
    return f"count(*) FILTER ({' OR '.join([f'{expr} IS NULL' for expr in exprs] or ['false'])})"


LOG_QUALITY = " UNION ALL ".join(
    f"""
    SELECT '{log}' AS log_name, split, count(*) AS n_rows,
        count(*) - count(DISTINCT (day, {", ".join(f"{id_cols} {text_cols} {int_cols} {double_cols}".split())})) AS repeated_rows,
        count(*) FILTER (day < 1 OR day > 28) AS outside_rows, count(*) FILTER (arrival_day > day) AS late_rows,
        {_count_null_rows(id_cols.split())} AS null_id_rows, {_count_null_rows(text_cols.split())} AS null_category_rows,
        {_count_null_rows([nan_to_null(name) for name in f"{int_cols} {double_cols}".split()])} AS missing_measure_rows
    FROM {log}_log GROUP BY split"""
    for log, (id_cols, text_cols, int_cols, double_cols) in _COLUMNS.items()
)

_RANGES = " UNION ALL ".join(
    f"""
    SELECT '{log}_log' AS table_name, '{name}' AS column_name, count(*) - count({nan_to_null(name)}) AS n_missing,
        min({nan_to_null(name)}) AS min_value, max({nan_to_null(name)}) AS max_value, {name in double_cols.split()} AS is_double
    FROM {log}_log"""
    for log, (id_cols, _, int_cols, double_cols) in _COLUMNS.items()
    for name in f"day arrival_day {id_cols} {int_cols} {double_cols}".split()
)

NARROW_TYPES = f"""
    SELECT * EXCLUDE (is_double), CASE
        WHEN is_double THEN if(greatest(-min_value, max_value) < 3.4028234663852886e38, 'float', 'double')
        WHEN min_value > -128 AND max_value < 127 THEN 'tinyint'
        WHEN min_value > -32768 AND max_value < 32767 THEN 'smallint'
        WHEN min_value > -2147483648 AND max_value < 2147483647 THEN 'int'
        ELSE 'bigint' END AS narrow_type
    FROM ({_RANGES})"""

PANEL_JOIN_LOSS = f"""
    WITH sides AS (
        SELECT 'payment' AS log_side, split, acc_id, day FROM payment_log
        UNION ALL SELECT 'combat', split, acc_id, day FROM combat_log
        UNION ALL SELECT 'pledge', split, acc_id, day FROM pledge_log
        UNION ALL SELECT 'trade_source', split, source_acc_id, day FROM trade_log
        UNION ALL SELECT 'trade_target', split, target_acc_id, day FROM trade_log
    )
    SELECT log_side, split, count(*) AS n_rows, count(*) FILTER (kept IS NULL) AS lost_rows,
        count(DISTINCT (acc_id, week)) AS n_account_weeks,
        count(DISTINCT (acc_id, week)) FILTER (kept IS NULL) AS lost_account_weeks,
        count(DISTINCT acc_id) FILTER (known IS NULL) AS unknown_accounts
    FROM (SELECT *, {WEEK} AS week FROM sides WHERE day BETWEEN 1 AND 28 AND acc_id IS NOT NULL)
    LEFT JOIN (SELECT *, true AS kept FROM ({PANEL_ROWS})) USING (split, acc_id, week)
    LEFT JOIN (SELECT DISTINCT split, acc_id, true AS known FROM ({PANEL_ROWS})) USING (split, acc_id)
    GROUP BY ALL"""

ACCOUNT_COVERAGE = f"""
    SELECT split, acc_id, coalesce(n, 0)::INTEGER AS active_weeks, last_week, CASE
        WHEN n IS NULL THEN 'no_activity'
        WHEN split = 'train' AND labelled IS NULL THEN 'no_label'
        WHEN split = 'train' AND survival_time + {nan_to_null("amount_spent")} IS NULL THEN 'partial_label'
        WHEN last_week < 4 THEN 'no_last_week'
        ELSE 'predicted' END AS status
    FROM (SELECT split, acc_id, count(*) AS n, max(week) AS last_week FROM ({PANEL_ROWS}) GROUP BY ALL)
    FULL JOIN (SELECT *, 'train' AS split, true AS labelled FROM account_labels) USING (split, acc_id)"""

FEATURE_RANGES = f"""
    SELECT split, feature, count(*) AS n_rows, count(*) FILTER (feature_value > 0) AS n_positive,
        min(feature_value) AS min_value, avg(feature_value) AS mean_value,
        max(feature_value) FILTER (feature_value > 0) AS max_positive
    FROM ({PANEL_CELLS}) GROUP BY ALL"""
