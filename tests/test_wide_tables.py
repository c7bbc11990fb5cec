"""Tests that wide feature tables stay small on disk and in shuffles without losing values."""

import re

import numpy as np
import pytest
from pyspark.sql.functions import col

from staycast.operators.components import fit_components
from staycast.operators.matrix import FeatureMatrix
from staycast.plans import features
from staycast.sources import feature_files
from staycast.sources.feature_files import read_features, write_features
from tests.helpers import read_csv_rows
from tests.test_components import make_histories


@pytest.fixture(scope="module")
def histories(spark):
    """Sparse histories for 300 accounts with 200 features, where most values are 0."""
    rng = np.random.default_rng(0)
    return make_histories(
        spark, rng.integers(1, 9, (300, 4, 200)) * (rng.random((300, 4, 200)) < 0.01)
    ).materialized()


@pytest.fixture(scope="module")
def table(histories):
    return fit_components(histories).extend_panel(histories)


def n_bytes(table_dir):
    return sum(path.stat().st_size for path in (table_dir / "rows").rglob("part-*"))


def write_compact(spark, histories, output_dir):
    table = fit_components(histories).extend_panel(histories)
    feature_files.write_histories(histories, str(output_dir))
    feature_files.write_feature_fit(
        spark, feature_files.FeatureFit({}, table.components), str(output_dir)
    )
    feature_files.write_manifest(table, str(output_dir), "compact")
    return table


def rows_of(df):
    return sorted(map(tuple, df.select(sorted(df.columns)).collect()))


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_compressed_csv_is_smaller_and_lossless(spark, table, tmp_path):
    for layout in ("csv", "csv.gz"):
        write_features(table, str(tmp_path / layout), layout)
    assert n_bytes(tmp_path / "csv.gz") < n_bytes(tmp_path / "csv") / 5
    header, rows = read_csv_rows(tmp_path / "csv.gz")
    assert header == ["acc_id", "week", *table.names] and sorted(rows) == sorted(
        read_csv_rows(tmp_path / "csv")[1]
    )
    assert rows_of(read_features(spark, str(tmp_path / "csv.gz")).rows) == rows_of(
        table.rows
    )


def test_compact_layout_is_smaller_and_lossless(spark, histories, table, tmp_path):
    compact_dir = str(tmp_path / "compact")
    feature_files.write_histories(histories, compact_dir)
    feature_files.write_feature_fit(
        spark, feature_files.FeatureFit({}, table.components), compact_dir
    )
    feature_files.write_manifest(table, compact_dir, "compact")
    write_features(table, str(tmp_path / "dense"), "parquet")
    assert n_bytes(tmp_path / "compact") < n_bytes(tmp_path / "dense") / 3
    assert rows_of(read_features(spark, compact_dir).rows) == rows_of(table.rows)


@pytest.mark.parametrize(
    ("names", "stored"),
    [
        (("pca_f9", "f7", "f3", "pca_f7"), ("f3", "f7", "pca_f9")),
        (("f5",), ("f5",)),
        ((), ()),
    ],
    ids=["a score without its feature", "no score", "nothing"],
)
def test_compact_copy_omits_unselected_features(
    spark, histories, tmp_path, names, stored
):
    table = write_compact(spark, histories, tmp_path / "whole")
    feature_files.copy_features(
        spark, str(tmp_path / "whole"), names, str(tmp_path / "slim")
    )
    subset = read_features(spark, str(tmp_path / "slim"))
    entries_df = subset.accounts.selectExpr("inline(weeks)").selectExpr(
        "explode(features)"
    )
    assert {entry.key for entry in entries_df.collect()} == set(range(len(stored)))
    assert (subset.names, subset.components.names) == (names, stored)
    assert rows_of(subset.rows) == rows_of(table.select(names).rows)


def test_panel_is_shuffled_and_sorted_by_account_before_widening(
    spark, tiny_dir, tmp_path, monkeypatch
):
    def raise_with_plan(histories, _):
        raise InterruptedError(get_executed_plan(histories.by_split()))

    monkeypatch.setattr(features, "write_histories", raise_with_plan)
    with pytest.raises(InterruptedError) as exc_info:
        features.ensure_features(spark, tiny_dir, str(tmp_path))
    post_shuffle_plan, pre_shuffle_plan = re.split(
        r"Exchange hashpartitioning\(acc_id#\w+, \d+\)", str(exc_info.value)
    )
    assert (
        "map_from_arrays" in post_shuffle_plan
        and "map_from_arrays" not in pre_shuffle_plan
    )
    assert (
        "HashAggregate" not in post_shuffle_plan
        and "Sort [" not in post_shuffle_plan.rpartition("map_from_arrays")[0]
    )


def test_rows_are_joined_before_densifying(spark, table):
    weeks_df = spark.range(0, 300, 3).selectExpr(
        "id AS acc_id", "1 AS week", "id % 5 AS fold"
    )
    names = ["pca_f7", "f3"]
    joined_df = table.where(col("split") == "train").select(names).join_weeks(weeks_df)
    assert "ArrowEvalPython" not in get_executed_plan(joined_df).partition("Join")[2]
    dense = FeatureMatrix(table.rows, table.names)
    assert rows_of(joined_df) == rows_of(
        dense.select(names).rows.join(weeks_df, ["acc_id", "week"])
    )
    is_active = table.value("f7") > 0
    assert rows_of(table.where(is_active).select(names).rows) == rows_of(
        dense.where(is_active).select(names).rows
    )


def test_unused_features_are_pruned_before_shuffle(spark, table):
    weeks_df = spark.range(300).selectExpr("id AS acc_id", "1 AS week")
    assert (
        "map_filter"
        in get_executed_plan(
            table.select(["pca_f7", "f3"]).join_weeks(weeks_df)
        ).partition("Join")[2]
    )
    assert "map_filter" not in get_executed_plan(table.join_weeks(weeks_df))
    entries_df = (
        table.select(["pca_f7", "f3"])
        ._narrowed()
        .selectExpr("inline(weeks)")
        .selectExpr("explode(features)")
    )
    assert {entry.key for entry in entries_df.collect()} == {3, 7}
