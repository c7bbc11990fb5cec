"""Tests for the physical plan properties that jobs need in order to scale to 1000x the data."""

import operator
import re
from collections import Counter
from itertools import accumulate

import pytest
from pyspark.sql.functions import spark_partition_id

from staycast.operators.components import AccountHistories, fit_components
from staycast.operators.increments import aggregate_load
from staycast.operators.joins import NUM_SALTS, salted_join
from staycast.operators.panel import (
    activity_measures,
    build_panel,
    with_playstyle_ratios,
)
from staycast.operators.sampling import spend_training_sets, survival_training_sets
from staycast.plans import components, features, labels, rollups
from staycast.session import session_settings
from staycast.sources.keyed_table import KeyedTable
from staycast.sources.outputs import Output, materialize
from staycast.sources.tables import read_log, read_logs


@pytest.fixture
def plan_of(spark, capsys):
    """Yield a function returning a DataFrame's physical plan, with auto-broadcast disabled to simulate large tables."""

    def get_physical_plan(df):
        capsys.readouterr()
        df.explain()
        return capsys.readouterr().out

    conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.maxMetadataStringLength": "1000",
    }
    with session_settings(spark, conf):
        yield get_physical_plan


def test_panel_aggregate_count_is_independent_of_category_count(
    spark, tiny_dir, plan_of
):
    logs = read_logs(spark, tiny_dir)
    low_cardinality_plan, high_cardinality_plan = (
        plan_of(
            build_panel(
                logs, {"activity": {"server": list(map(str, range(size)))}}
            ).rows
        )
        for size in (2, 2_000)
    )
    assert (
        re.findall(r"partial_\w+", low_cardinality_plan)
        == re.findall(r"partial_\w+", high_cardinality_plan)
        and "array_position" not in high_cardinality_plan
    )


@pytest.mark.parametrize(
    ("job", "scans"), [(rollups.activity_weekly, 3), (rollups.trade_weekly, 2)]
)
def test_rollup_scans_log_once_per_feature_type(spark, tiny_dir, plan_of, job, scans):
    assert plan_of(job(spark, tiny_dir)).count("FileScan") == scans


def test_aggregate_load_scans_each_log_side_once(spark, tiny_dir, plan_of):
    plan = plan_of(aggregate_load(read_logs(spark, tiny_dir)))
    assert plan.count("FileScan") == 6 and plan.count("Exchange") == 1


def test_account_semi_join_runs_before_version_window(spark, tmp_path, plan_of):
    table = KeyedTable(Output(spark, str(tmp_path)), ["acc_id", "week"])
    for tag in ("first", "second"):
        table.upsert(spark.range(9).selectExpr("id AS acc_id", "1 AS week"), tag)
    plan = plan_of(table.read(among=spark.range(2).toDF("acc_id")))
    assert plan.rindex("Window") < plan.index("LeftSemi")


def test_panel_join_adds_no_extra_shuffle(spark, tiny_dir, plan_of):
    plan = plan_of(features.build_shared_panel(read_logs(spark, tiny_dir)).rows)
    log_shuffles = 5
    distinct_shuffles = 2
    category_shuffles = 2
    assert (
        plan.count("Exchange hashpartitioning")
        == log_shuffles + distinct_shuffles + category_shuffles
    )
    assert "fishing" not in plan and "arrival_day" not in plan and "Expand" not in plan


def test_panel_scans_each_log_once_per_feature_type(spark, tiny_dir, plan_of):
    plan = plan_of(features.build_shared_panel(read_logs(spark, tiny_dir)).rows)
    scans = Counter(re.findall(r"FileScan .*/(\w+)_log", plan))
    assert scans == {"activity": 3, "payment": 1, "trade": 3, "combat": 3, "pledge": 3}


def test_entry_flags_and_components_share_one_shuffle_by_account(
    spark, tiny_dir, plan_of
):
    plan = plan_of(features.feature_histories(read_logs(spark, tiny_dir)).rows)
    assert len(re.findall(r"Exchange hashpartitioning\(acc_id#\w+, \d+\)", plan)) == 1


def test_single_feature_panel_prunes_unused_logs_and_columns(spark, tiny_dir, plan_of):
    plan = plan_of(
        features.build_shared_panel(
            read_logs(spark, tiny_dir), lambda name: name == "act_killsmax"
        ).rows
    )
    assert re.findall("ReadSchema: (.*)", plan) == [
        "struct<acc_id:bigint,day:int,kills:int,split:string>"
    ]
    assert "GreaterThanOrEqual(day,1), LessThanOrEqual(day,28)" in plan


def test_bin_cap_is_applied_before_shuffle(spark, tiny_dir, plan_of):
    plan = plan_of(spend_training_sets(labels.total_spend_label(spark, tiny_dir)))
    assert re.search(r"WindowGroupLimit .*, 46, Partial", plan)


def test_ranking_avoids_single_partition_sort_per_class(spark, tiny_dir, plan_of):
    plan = plan_of(survival_training_sets(labels.survival_rows(spark, tiny_dir)))
    rank_windows = [
        line
        for line in plan.splitlines()
        if "Window [" in line and "shuffle_key" in line
    ]
    assert rank_windows and all("slice#" in line for line in rank_windows)


def test_salted_join_distributes_skewed_key_and_preserves_rows(spark):
    skewed_df = materialize(
        spark.range(20 * NUM_SALTS).selectExpr("id", "if(id % 10 = 0, id, -1) AS key")
    )
    lookup_df = spark.range(-1, 100).selectExpr("id AS key", "true AS known")
    with session_settings(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        },
    ):
        joined = salted_join(skewed_df, lookup_df, "key", ["id"], "left")
        joined = joined.withColumn("task", spark_partition_id()).toPandas()
    assert (
        sorted(joined.id) == list(range(20 * NUM_SALTS))
        and (joined.known.notna() == (joined.key < 100)).all()
    )
    assert joined.task.value_counts(normalize=True).max() < 0.2


def extract_lambda_bodies(plan):
    for match in re.finditer(r"lambdafunction\(", plan):
        depths = accumulate(
            (char == "(") - (char == ")") for char in plan[match.end() :]
        )
        yield plan[match.end() : match.end() + operator.indexOf(depths, -1)]


def test_arrays_are_not_recomputed_per_element(spark, tiny_dir, plan_of):
    measures = activity_measures(read_log(spark, tiny_dir, "activity"))
    histories = AccountHistories.of(measures).materialized()
    panel = fit_components(histories).extend_panel(histories)
    for matrix in (
        panel,
        panel.select(panel.names[::-1]),
        with_playstyle_ratios(measures),
    ):
        bodies = list(extract_lambda_bodies(plan_of(matrix.rows)))
        assert bodies and not [
            body for body in bodies if "filter(" in body or "concat(" in body
        ]


def test_panel_does_not_build_struct_per_element(spark, tiny_dir, plan_of):
    bodies = list(
        extract_lambda_bodies(
            plan_of(features.build_shared_panel(read_logs(spark, tiny_dir)).rows)
        )
    )
    assert bodies and not [body for body in bodies if "struct(" in body]
