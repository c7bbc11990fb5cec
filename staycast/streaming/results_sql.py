"""DuckDB reference queries used in tests to verify the streaming jobs' results after all rows have arrived."""

from staycast.plans.common_sql import WEEK, nan_to_null, statistics
from staycast.plans.ingest_sql import LINE_STATUSES
from staycast.plans.merges_sql import MERGED_PANEL
from staycast.plans.scoring_sql import FORECASTS_WITH_LABELS

LINE_COUNTS = f"""
    SELECT file_name, status, count(*) AS n_lines, min(line_id) AS first_line_id, max(line_id) AS last_line_id
    FROM ({LINE_STATUSES}) JOIN log_lines USING (line_id) GROUP BY ALL"""

ACTIVITY_WEEKS = f"""
    SELECT *, if(playtimesum = 0, 0, party_expsum / playtimesum) AS party_exp_per_playtime
    FROM (
        SELECT split, acc_id, {WEEK} AS week, count(*) AS n_rows, count(DISTINCT day) AS daynunique,
            count(DISTINCT char_id) AS char_idnunique, {statistics("playtime")},
            coalesce(sum({nan_to_null("party_exp")}), 0) AS party_expsum,
            coalesce(sum(abs({nan_to_null("game_money_change")})), 0) AS game_money_change_abssum
        FROM activity_log GROUP BY ALL
    )"""


def _trade_side_sql(account_col: str, partner_col: str) -> str:
    return f"""(
        SELECT split, {account_col} AS acc_id, {WEEK} AS week, count(*) AS n, sum({nan_to_null("item_amount")}) AS amount,
            count(DISTINCT {partner_col}) AS partners
        FROM trade_log WHERE {account_col} IS NOT NULL GROUP BY ALL)"""


TRADE_WEEKS = f"""
    SELECT split, acc_id, week,
        coalesce(s.n, 0) AS n_sold, coalesce(s.amount, 0) AS amount_sold, coalesce(s.partners, 0) AS n_buyers,
        coalesce(b.n, 0) AS n_bought, coalesce(b.amount, 0) AS amount_bought, coalesce(b.partners, 0) AS n_sellers
    FROM {_trade_side_sql("source_acc_id", "target_acc_id")} AS s
    FULL JOIN {_trade_side_sql("target_acc_id", "source_acc_id")} AS b USING (split, acc_id, week)"""

PANEL_WEEKS = f"""
    SELECT * EXCLUDE (entry_week, first_load, last_load),
        if(act_playtimesum = 0, 0, pay_amount_spentsum / act_playtimesum) AS derivepay_amount_spentsum
    FROM ({MERGED_PANEL})"""

ACCOUNT_ENTRIES = f"""
    SELECT acc_id, min(day) AS first_day, max(day) AS last_day, min({WEEK}) AS entry_week,
        count(DISTINCT day)::INTEGER AS active_days, count(DISTINCT {WEEK})::INTEGER AS active_weeks,
        max(day) >= 22 AS active_in_week4
    FROM activity_log WHERE day BETWEEN 1 AND 28 GROUP BY acc_id"""

RUNNING_PROFITS = f"""
    SELECT submission, count(*) AS n_rows, count(*) FILTER (NOT labelled) AS n_unknown, count(profit) AS n_scored,
        coalesce(sum(profit), 0) AS running_profit
    FROM ({FORECASTS_WITH_LABELS}) GROUP BY submission"""
