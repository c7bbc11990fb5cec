"""DuckDB SQL equivalents of the rollup plans."""

from collections.abc import Sequence

from staycast.plans.common_sql import WEEK, nan_to_null, statistics

_LOGS = {
    "activity": "SELECT *, abs(game_money_change) AS game_money_change_abs FROM activity_log",
    "payment": "FROM payment_log",
    "trade": "SELECT * REPLACE (coalesce(left(time, 2), 'na') AS time) FROM trade_log",
    "combat": """
        SELECT * REPLACE (
            coalesce(server, 'nan') AS server, coalesce(class, 'nan') AS class, coalesce(level, 'nan') AS level)
        FROM combat_log""",
    "pledge": "SELECT * REPLACE (coalesce(server, 'nan') AS server) FROM pledge_log",
}
_MEASURES = {
    "activity": [
        "playtime",
        "party_exp",
        "kills",
        "game_money_change",
        "game_money_change_abs",
    ],
    "payment": ["amount_spent"],
    "trade": ["item_amount", "item_price"],
    "combat": ["duels", "damage"],
    "pledge": ["members_online", "guild_points"],
}
_CATEGORIES = {
    "activity": ["server"],
    "payment": [],
    "trade": ["time", "type", "server", "item_type"],
    "combat": ["server", "class", "level"],
    "pledge": ["server"],
}


def weekly_cells(
    log_name: str, account_col: str, id_cols: Sequence[str], min_splits: int = 1
) -> str:
    """Build SQL for all account-week features, including zeros, with categories explicitly one-hot encoded."""
    key_sql = f"split, {account_col} AS acc_id, {WEEK} AS week"
    value_queries = [
        f"SELECT {key_sql}, '{name}' AS stem, {nan_to_null(name)} AS cell FROM log"
        for name in _MEASURES[log_name]
    ]
    value_queries += [
        f"""SELECT {key_sql}, '{name}_' || category, ({name} IS NOT DISTINCT FROM category)::DOUBLE
            FROM log, (SELECT {name} AS category FROM log WHERE {name} IS NOT NULL
                       GROUP BY ALL HAVING count(DISTINCT split) >= {min_splits})"""
        for name in _CATEGORIES[log_name]
    ]
    count_queries = [
        f"SELECT {key_sql}, '{name}nunique', count(DISTINCT {name}) FROM log GROUP BY ALL"
        for name in ["day", *id_cols]
    ]
    if log_name in ("combat", "pledge"):
        count_queries.append(
            f"SELECT {key_sql}, 'char_idsize', count(*) FROM log GROUP BY ALL"
        )
    return f"""
        WITH log AS ({_LOGS[log_name]}), summaries AS (
            SELECT split, acc_id, week, stem, [sum(cell), avg(cell), min(cell), max(cell)] AS results
            FROM ({" UNION ALL ".join(value_queries)}) GROUP BY ALL
        )
        SELECT split, acc_id, week, feature, coalesce(result, 0) AS feature_value
        FROM (
            SELECT split, acc_id, week, stem || unnest(['sum', 'mean', 'min', 'max']) AS feature,
                unnest(results) AS result
            FROM summaries UNION ALL {" UNION ALL ".join(count_queries)}
        ) WHERE acc_id IS NOT NULL"""


SELLER_IDS = ["source_char_id", "target_char_id", "target_acc_id"]
BUYER_IDS = ["source_char_id", "target_char_id", "source_acc_id"]

ACTIVITY_WEEKLY = (
    f"FROM ({weekly_cells('activity', 'acc_id', ['char_id'])}) WHERE feature_value <> 0"
)
TRADE_SOURCE_WEEKLY = f"FROM ({weekly_cells('trade', 'source_acc_id', SELLER_IDS)}) WHERE feature_value <> 0"
TRADE_TARGET_WEEKLY = f"FROM ({weekly_cells('trade', 'target_acc_id', BUYER_IDS)}) WHERE feature_value <> 0"
COMBAT_WEEKLY = (
    f"FROM ({weekly_cells('combat', 'acc_id', ['char_id'])}) WHERE feature_value <> 0"
)
PLEDGE_WEEKLY = f"FROM ({weekly_cells('pledge', 'acc_id', ['char_id', 'pledge_id'])}) WHERE feature_value <> 0"

PAYMENT_WEEKLY = f"""
    SELECT split, acc_id, {WEEK} AS week, count(DISTINCT day) AS daynunique, {statistics("amount_spent")}
    FROM payment_log GROUP BY ALL"""


def _trade_side(account_col: str, counterparty_col: str, suffix: str) -> str:
    return f"""
        SELECT split, {account_col} AS acc_id, {WEEK} AS week, count(DISTINCT day) AS daynunique{suffix},
            count(DISTINCT source_char_id) AS source_char_idnunique{suffix},
            count(DISTINCT target_char_id) AS target_char_idnunique{suffix},
            count(DISTINCT {counterparty_col}) AS {counterparty_col}nunique,
            {statistics("item_amount", suffix)}, {statistics("item_price", suffix)}
        FROM trade_log WHERE {account_col} IS NOT NULL GROUP BY ALL"""


TRADE_WEEKLY = f"""
    FROM ({_trade_side("source_acc_id", "target_acc_id", "_x")})
    FULL JOIN ({_trade_side("target_acc_id", "source_acc_id", "_y")}) USING (split, acc_id, week)"""

_CATEGORY_CELLS = " UNION ALL ".join(
    f"SELECT '{log_name}' AS log_name, '{name}' AS column_name, {name} AS category, split FROM ({_LOGS[log_name]})"
    for log_name, category_cols in _CATEGORIES.items()
    for name in category_cols
)

CATEGORY_VOCABULARY = f"""
    SELECT log_name, column_name, category,
        count(*) FILTER (split = 'train') AS train_rows, count(*) FILTER (split = 'test1') AS test1_rows,
        count(*) FILTER (split = 'test2') AS test2_rows, count(DISTINCT split) = 3 AS is_common
    FROM ({_CATEGORY_CELLS}) WHERE category IS NOT NULL GROUP BY ALL"""
