"""DuckDB SQL equivalents of the forecast scoring plans."""

from staycast.plans.common_sql import PROFIT, nan_to_null
from staycast.plans.panel_sql import ENTRY_WEEKS

FORECASTS_WITH_LABELS = f"""
    SELECT submission, forecast.acc_id, label.acc_id IS NOT NULL AS labelled,
        count(*) OVER (PARTITION BY submission, forecast.acc_id) AS copies,
        {nan_to_null("forecast.survival_time")} AS tp, {nan_to_null("forecast.amount_spent")} AS ap,
        label.survival_time AS ta, {nan_to_null("label.amount_spent")} AS aa, {PROFIT} AS profit
    FROM submitted_forecasts AS forecast LEFT JOIN account_labels AS label ON label.acc_id = forecast.acc_id"""

KEY_MISMATCHES = """
    SELECT submission, acc_id, sum(sent)::BIGINT AS forecast_rows, sum(owed)::BIGINT AS label_rows,
        CASE WHEN sum(sent) = 0 THEN 'missing' WHEN sum(owed) = 0 THEN 'extra' ELSE 'repeated' END AS problem
    FROM (
        SELECT submission, acc_id, 1 AS sent, 0 AS owed FROM submitted_forecasts
        UNION ALL
        SELECT submission, acc_id, 0, 1 FROM (SELECT DISTINCT submission FROM submitted_forecasts), account_labels
    ) GROUP BY submission, acc_id HAVING sum(sent) <> sum(owed)"""

EXPECTED_PROFITS = f"""
    SELECT submission, count(*) AS n_rows, keys_match,
        if(keys_match, count(*) - count(profit), NULL) AS n_unscored,
        if(keys_match, coalesce(sum(profit), 0), NULL) AS expected_profit
    FROM (
        SELECT *, submission NOT IN (SELECT submission FROM ({KEY_MISMATCHES})) AS keys_match
        FROM ({FORECASTS_WITH_LABELS})
    ) GROUP BY submission, keys_match"""

ACCOUNT_PROFITS = f"""
    SELECT submission, acc_id, offered * 0.3 * ap AS cost, offered * 0.3 * aa AS optimal_cost,
        offered * if(aa = 0, 0, least(1, greatest(0, (ap / aa - 0.1) / 0.9))) AS response_rate,
        offered * if(ta = 64, 0, 30 * exp(-(tp - ta) * (tp - ta) / 450)) AS extra_days,
        extra_days * aa AS residual_value, profit
    FROM (SELECT *, if(profit IS NULL, NULL, tp <> 64)::DOUBLE AS offered FROM ({FORECASTS_WITH_LABELS}))
    WHERE labelled AND copies = 1"""

COHORT_PROFITS = f"""
    SELECT submission, coalesce(entry_week, 0) AS entry_week, if(ta = 64, 'survived', 'churned') AS cohort,
        count(*) AS n_accounts, count(*) FILTER (tp <> 64) AS n_offers,
        sum(if(tp = 64, 0, 0.3 * ap)) AS total_cost, sum(profit) AS total_profit
    FROM ({FORECASTS_WITH_LABELS}) LEFT JOIN ({ENTRY_WEEKS}) USING (acc_id)
    WHERE copies = 1 AND profit IS NOT NULL GROUP BY ALL"""

OFFER_SCALE_PROFITS = f"""
    SELECT *, row_number() OVER (PARTITION BY submission ORDER BY total_profit DESC, offer_percent) = 1 AS is_best
    FROM (
        SELECT submission, offer_percent, sum(if(tp = 64, 0, 0.3 * ap)) AS total_cost, sum({PROFIT}) AS total_profit
        FROM (
            SELECT * REPLACE (ap * offer_percent / 100 AS ap)
            FROM ({FORECASTS_WITH_LABELS}), unnest([25, 50, 75, 100, 150, 200, 300, 500, 1000]) AS scales(offer_percent)
            WHERE copies = 1 AND profit IS NOT NULL
        ) GROUP BY ALL
    )"""
