"""DuckDB SQL for the feature table and scoring vectors."""

from staycast.plans.common_sql import PANEL_ROWS
from staycast.plans.components_sql import COMPONENT_SCORES
from staycast.plans.panel_sql import EXTENDED_CELLS, PANEL_CELLS

FEATURE_CELLS = f"""
    FROM ({EXTENDED_CELLS}) UNION ALL
    SELECT split, acc_id, week, feature, score FROM ({PANEL_ROWS}) JOIN ({COMPONENT_SCORES}) USING (acc_id)"""


def _pivot_features(sql_type: str, *names: str) -> str:
    return ", ".join(
        f"(max(feature_value) FILTER (feature = '{name}'))::{sql_type} AS {name}"
        for name in names
    )


FEATURE_TABLE_SUMMARY = f"""
    SELECT split, acc_id, week, {_pivot_features("BIGINT", "act_daynunique")},
        {_pivot_features("DOUBLE", "act_playtimesum", "pay_amount_spentsum", "tra_item_amountsum_x", "tra_item_amountsum_y")},
        {_pivot_features("BIGINT", "com_char_idsize", "ple_pledge_idnunique")}, {_pivot_features("DOUBLE", "deriveact_party_expsum")},
        {_pivot_features("INTEGER", "enter_week1", "enter_week2", "enter_week3", "enter_week4")},
        {_pivot_features("DOUBLE", "pca_act_playtimemean")},
        count(*)::INTEGER AS n_features,
        (count(*) FILTER (feature_value <> 0 AND NOT starts_with(feature, 'pca_')))::INTEGER AS n_nonzero,
        sum(abs(feature_value)) FILTER (starts_with(feature, 'pca_')) AS pca_abs_sum
    FROM ({FEATURE_CELLS}) GROUP BY ALL"""

SCORING_VECTORS = f"""
    SELECT split, acc_id, count(*)::INTEGER AS n_features,
        (count(*) FILTER (feature_value <> 0))::INTEGER AS n_nonzero, list(feature_value ORDER BY feature) AS features
    FROM ({PANEL_CELLS}) WHERE split IN ('test1', 'test2') AND week = 4 GROUP BY ALL"""
