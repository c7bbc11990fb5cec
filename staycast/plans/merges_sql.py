"""DuckDB SQL for the final state of the merged tables, recomputed from all rows in a single batch."""

from staycast.plans.common_sql import WEEK, nan_to_null, statistics
from staycast.plans.ingest_sql import DELIVERED_PAYMENTS
from staycast.plans.panel_sql import ENTRY_WEEKS

_LOAD = "CASE WHEN arrival_day <= 21 THEN 1 WHEN arrival_day <= 28 THEN 2 ELSE 3 END"


def _weekly_rollup(log: str, account_col: str, agg_expr: str) -> str:
    return f"""(
        SELECT split, {account_col} AS acc_id, {WEEK} AS week, {agg_expr} AS v, count(DISTINCT day) AS n_days,
            min({_LOAD}) AS first_load, max({_LOAD}) AS last_load
        FROM {log}_log WHERE day BETWEEN 1 AND 28 GROUP BY ALL)"""


MERGED_PANEL = f"""
    SELECT split, acc_id, week, a.n_days AS act_daynunique, coalesce(a.v, 0) AS act_playtimesum,
        coalesce(p.v, 0) AS pay_amount_spentsum, coalesce(s.v, 0) AS tra_item_amountsum_x,
        coalesce(b.v, 0) AS tra_item_amountsum_y, coalesce(c.v, 0) AS com_char_idsize,
        coalesce(g.v, 0) AS ple_pledge_idnunique, entry_week, a.first_load,
        greatest(a.last_load, p.last_load, s.last_load, b.last_load, c.last_load, g.last_load) AS last_load
    FROM {_weekly_rollup("activity", "acc_id", f"sum({nan_to_null('playtime')})")} AS a
    LEFT JOIN {_weekly_rollup("payment", "acc_id", f"sum({nan_to_null('amount_spent')})")} AS p USING (split, acc_id, week)
    LEFT JOIN {_weekly_rollup("trade", "source_acc_id", f"sum({nan_to_null('item_amount')})")} AS s USING (split, acc_id, week)
    LEFT JOIN {_weekly_rollup("trade", "target_acc_id", f"sum({nan_to_null('item_amount')})")} AS b USING (split, acc_id, week)
    LEFT JOIN {_weekly_rollup("combat", "acc_id", "count(*)")} AS c USING (split, acc_id, week)
    LEFT JOIN {_weekly_rollup("pledge", "acc_id", "count(DISTINCT pledge_id)")} AS g USING (split, acc_id, week)
    JOIN ({ENTRY_WEEKS}) USING (acc_id)"""

MERGED_PAYMENTS = f"""
    SELECT split, acc_id, {WEEK} AS week, count(*) AS n_payments, count(DISTINCT day) AS daynunique,
        {statistics("amount_spent")},
        CASE WHEN bool_and(delivered) THEN 'inserted' WHEN bool_or(delivered) THEN 'updated' ELSE 'unchanged' END
            AS merge_action
    FROM (
        SELECT split, acc_id, day, amount_spent, false AS delivered FROM payment_log
        UNION ALL SELECT *, true FROM ({DELIVERED_PAYMENTS})
    ) GROUP BY ALL"""
