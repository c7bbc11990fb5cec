"""DuckDB SQL for ensemble predictions and evaluation metrics computed from stored fold scores."""

from staycast.plans.common_sql import (
    COMPLETE_LABELS,
    PANEL_ROWS,
    PROFIT,
    bucket,
    nan_to_null,
)

_BUCKETS = "[1, 7, 14, 21, 28, 35, 42, 49, 56, 63, 64]"
_SPEND = f"SELECT acc_id, fold, {nan_to_null('total_spend')} AS spend FROM legacy_spend_scores"
_TRUE_BUCKETS = f"SELECT acc_id, {bucket('survival_time')} AS truth FROM account_labels WHERE survival_time IS NOT NULL"


def _pivot_by_fold(column: str) -> str:
    return ", ".join(
        f"max({column}) FILTER (fold = {fold}) AS pred_{fold}" for fold in range(5)
    )


DECODED_CLASSES = f"""
    SELECT acc_id, fold, place - 1 AS class_index, class_probs[place] AS top_prob, {_BUCKETS}[place] AS survival_time
    FROM (
        SELECT *, CASE WHEN len(class_probs) = 11 AND len([p FOR p IN class_probs IF NOT isnan(p)]) = 11
            THEN list_position(class_probs, list_max(class_probs)) END AS place
        FROM legacy_class_scores
    )"""

FOLD_MEDIANS = f"""
    SELECT acc_id, {_pivot_by_fold("survival_time")}, count(survival_time)::INTEGER AS n_votes,
        median(survival_time) AS survival_time
    FROM ({DECODED_CLASSES}) GROUP BY acc_id"""

FOLD_MEANS = f"""
    SELECT acc_id, {_pivot_by_fold("spend")}, count(spend)::INTEGER AS n_scores, avg(spend) AS mean_total_spend
    FROM ({_SPEND}) GROUP BY acc_id"""

FINAL_PREDICTIONS = f"""
    SELECT split, acc_id, survival_time, if(mean_total_spend < 0, 0, mean_total_spend / survival_time) AS amount_spent
    FROM (SELECT DISTINCT split, acc_id FROM ({PANEL_ROWS}) WHERE split IN ('test1', 'test2'))
    JOIN ({FOLD_MEDIANS}) USING (acc_id) LEFT JOIN ({FOLD_MEANS}) USING (acc_id)
    WHERE n_votes > 0"""

LOG_LOSSES = f"""
    SELECT fold, count(*) AS n_rows,
        avg(-ln(greatest(class_probs[list_position({_BUCKETS}, truth)], 1e-15))) AS log_loss,
        avg((survival_time = truth)::INTEGER) AS accuracy
    FROM ({DECODED_CLASSES}) JOIN legacy_class_scores USING (acc_id, fold)
    JOIN ({_TRUE_BUCKETS}) USING (acc_id)
    WHERE class_index IS NOT NULL GROUP BY fold"""

SURVIVAL_CONFUSION = f"""
    SELECT truth AS bucket, survival_time AS vote, count(*) AS n_votes,
        count(*) / sum(count(*)) OVER (PARTITION BY truth) AS share
    FROM ({DECODED_CLASSES}) JOIN ({_TRUE_BUCKETS}) USING (acc_id)
    WHERE survival_time IS NOT NULL GROUP BY truth, survival_time"""

SPEND_ERRORS = f"""
    SELECT fold, count(*) AS n_rows, sqrt(avg((spend - target) ** 2)) AS rmse, stddev_pop(target) AS baseline_rmse
    FROM ({_SPEND})
    JOIN (SELECT acc_id, amount_spent * least(survival_time, 36) AS target FROM ({COMPLETE_LABELS})) USING (acc_id)
    WHERE spend IS NOT NULL GROUP BY fold"""

ENSEMBLE_PROFITS = f"""
    WITH forecasts AS (
        SELECT 'fold_' || fold AS model, acc_id, survival_time::DOUBLE AS tp, spend
        FROM ({DECODED_CLASSES}) JOIN ({_SPEND}) USING (acc_id, fold)
        UNION ALL
        SELECT 'ensemble', acc_id, survival_time, mean_total_spend
        FROM ({FOLD_MEDIANS}) JOIN ({FOLD_MEANS}) USING (acc_id)
    )
    SELECT model, count(*) AS n_accounts, sum({PROFIT}) AS expected_profit
    FROM (
        SELECT model, tp, greatest(0, spend / tp) AS ap, survival_time AS ta, amount_spent AS aa
        FROM forecasts JOIN ({COMPLETE_LABELS}) USING (acc_id) WHERE tp IS NOT NULL AND spend IS NOT NULL
    ) GROUP BY model"""
