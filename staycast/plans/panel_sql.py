"""DuckDB SQL for the weekly panel, play-style ratios and entry week."""

from staycast.plans.common_sql import PANEL_ROWS
from staycast.plans.rollups_sql import BUYER_IDS, SELLER_IDS, weekly_cells

_SIDES = [
    ("'act_' || feature", "activity", "acc_id", ["char_id"]),
    ("'pay_' || feature", "payment", "acc_id", []),
    (
        "'tra_' || feature || if(feature = 'target_acc_idnunique', '', '_x')",
        "trade",
        "source_acc_id",
        SELLER_IDS,
    ),
    (
        "'tra_' || feature || if(feature = 'source_acc_idnunique', '', '_y')",
        "trade",
        "target_acc_id",
        BUYER_IDS,
    ),
    ("'com_' || feature", "combat", "acc_id", ["char_id"]),
    ("'ple_' || feature", "pledge", "acc_id", ["char_id", "pledge_id"]),
]
_LOG_CELLS = " UNION ALL ".join(
    f"SELECT * REPLACE ({name_expr} AS feature) FROM ({weekly_cells(log, account_col, id_cols, min_splits=3)})"
    for name_expr, log, account_col, id_cols in _SIDES
)

# The dense panel in long format: one row per account-week and feature, including zeros.
PANEL_CELLS = f"""
    WITH log_cells AS MATERIALIZED ({_LOG_CELLS})
    SELECT split, acc_id, week, feature, coalesce(feature_value, 0) AS feature_value
    FROM (FROM ({PANEL_ROWS}), (SELECT DISTINCT feature FROM log_cells))
    LEFT JOIN log_cells USING (split, acc_id, week, feature)"""

WEEKLY_PANEL = f"FROM ({PANEL_CELLS}) WHERE feature_value <> 0"

_RATIOS = """
    SELECT split, acc_id, week, 'derive' || totals.feature AS feature,
        if(playtime.feature_value = 0, 0, totals.feature_value / playtime.feature_value) AS feature_value
    FROM panel AS totals JOIN panel AS playtime USING (split, acc_id, week)
    WHERE playtime.feature = 'act_playtimesum' AND totals.feature <> playtime.feature AND totals.feature LIKE '%sum'"""

PLAYSTYLE_RATIOS = f"WITH panel AS MATERIALIZED ({PANEL_CELLS}) FROM ({_RATIOS}) WHERE feature_value <> 0"

ENTRY_WEEKS = f"""
    SELECT acc_id, min(week) AS entry_week,
        (min(week) = 1)::INTEGER AS enter_week1, (min(week) = 2)::INTEGER AS enter_week2,
        (min(week) = 3)::INTEGER AS enter_week3, (min(week) = 4)::INTEGER AS enter_week4
    FROM ({PANEL_ROWS}) GROUP BY acc_id"""

# The long-format panel extended with play-style ratios and entry flags.
EXTENDED_CELLS = f"""
    WITH panel AS MATERIALIZED ({PANEL_CELLS})
    FROM panel UNION ALL {_RATIOS} UNION ALL
    SELECT split, acc_id, week, 'enter_week' || flag, (entry_week = flag)::DOUBLE
    FROM ({PANEL_ROWS}) JOIN ({ENTRY_WEEKS}) USING (acc_id), range(1, 5) AS flags(flag)"""

ACTIVITY_MEASURE_CELLS = f"""
    SELECT * REPLACE ('act_' || feature AS feature) FROM ({weekly_cells("activity", "acc_id", [])})
    WHERE week BETWEEN 1 AND 4
        AND regexp_full_match(feature, '(playtime|party_exp|kills|game_money_change)(sum|mean|min|max)')"""
