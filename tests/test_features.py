"""Test panel and feature table behavior beyond the returned rows, such as storage, naming and downcasting."""

import numpy as np
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from staycast.operators.matrix import FeatureMatrix, MissingFeatureError
from staycast.operators.vocabulary import MAX_CATEGORIES_SETTING, fit_vocabulary
from staycast.plans import features, features_sql, panel_sql
from staycast.plans.quality import narrow_features, narrow_tables, narrow_types
from staycast.plans.rollups import activity_weekly
from staycast.session import session_settings
from staycast.sources.feature_files import (
    read_components,
    read_features,
    read_manifest,
    write_features,
)
from staycast.sources.schemas import LOG_NAMES, SPLITS
from staycast.sources.tables import read_log, read_logs, create_small_df
from tests.helpers import (
    assert_matches_sql,
    collect_by_key,
    read_csv_rows,
    current_version_dir,
    list_complete_versions,
    run_sql,
    stopping_at,
    write_tables,
)

PACKED_SCHEMA = "split string, acc_id bigint, week int, features array<double>"
EXAMPLE_WEEK_ROWS = [
    {
        "acc_id": 1,
        "day": 1,
        "char_id": 10,
        "server": "aa",
        "playtime": 2.0,
        "game_money_change": -3.0,
        "fishing": 1.0,
    },
    {
        "acc_id": 1,
        "day": 1,
        "char_id": 11,
        "server": "ab",
        "playtime": 4.0,
        "game_money_change": 1.0,
    },
    {
        "acc_id": 1,
        "day": 7,
        "char_id": 10,
        "server": "aa",
        "playtime": 0.0,
        "game_money_change": 5.0,
    },
]


def collect_feature_values(df):
    return {
        name: row.feature_value for name, row in collect_by_key(df, "feature").items()
    }


def test_weekly_features_match_hand_computed_values(spark, tmp_path):
    input_dir = write_tables(tmp_path, activity_log=EXAMPLE_WEEK_ROWS)
    assert collect_feature_values(activity_weekly(spark, input_dir)) == pytest.approx(
        {
            "daynunique": 2,
            "char_idnunique": 2,
            "playtimesum": 6,
            "playtimemean": 2,
            "playtimemax": 4,
        }
        | {
            f"game_money_change{name}": value
            for name, value in dict(sum=3, mean=1, min=-3, max=5).items()
        }
        | {
            f"game_money_change_abs{name}": value
            for name, value in dict(sum=9, mean=3, min=1, max=5).items()
        }
        | {"server_aasum": 2, "server_aamean": 2 / 3, "server_aamax": 1}
        | {"server_absum": 1, "server_abmean": 1 / 3, "server_abmax": 1}
    )
    expected_ratios = {
        "deriveact_game_money_changesum": 0.5,
        "deriveact_game_money_change_abssum": 1.5,
    }
    assert (
        collect_feature_values(features.playstyle_ratios(spark, input_dir))
        == expected_ratios
    )


def test_rerun_after_interrupted_write_preserves_feature_names_and_values(
    spark, odd_dir, tmp_path, monkeypatch
):
    with stopping_at(monkeypatch, "features"):
        features.ensure_features(spark, odd_dir, str(tmp_path), "csv")
    with pytest.raises(FileNotFoundError, match="No feature table"):
        read_features(spark, str(tmp_path / "features"))
    for _ in range(2):
        version = features.ensure_features(spark, odd_dir, str(tmp_path), "csv")
    assert len(list_complete_versions(tmp_path)) == 1

    matrix = read_features(spark, str(tmp_path / "features"))
    assert_matches_sql(
        matrix.to_long(keep_zeros=True), features_sql.FEATURE_CELLS, odd_dir
    )
    assert {
        "act_server_aosum",
        "act_server_AOsum",
        "act_server_ao sum",
        "act_server_ev.1sum",
    } <= set(matrix.names)
    assert not any(
        "only here" in name or "arrival_day" in name or "fishing" in name
        for name in matrix.names
    )
    for split in SPLITS:
        header, _ = read_csv_rows(
            current_version_dir(tmp_path / "features") / "rows" / f"split={split}"
        )
        assert header == ["acc_id", "week", *matrix.names]
    assert (
        read_components(spark, f"{version.path}/components").score_names
        == matrix.names[len(matrix.names) // 2 :]
    )


def test_new_numeric_column_triggers_rebuild_and_is_aggregated(spark, tmp_path):
    input_dir = write_tables(tmp_path / "in", activity_log=EXAMPLE_WEEK_ROWS)
    output_dir = str(tmp_path / "out")
    old_version = features.ensure_features(spark, input_dir, output_dir)
    activity = pq.read_table(f"{input_dir}/activity_log.parquet")
    extended_activity = activity.append_column(
        "quest.exp gained", pc.multiply(activity["day"], 2)
    )
    pq.write_table(extended_activity, f"{input_dir}/activity_log.parquet")

    new_version = features.ensure_features(spark, input_dir, output_dir)
    assert new_version.number == old_version.number + 1
    values = collect_feature_values(
        read_features(spark, new_version.path).to_long(keep_zeros=True)
    )
    assert values["act_quest.exp gainedsum"] == 18
    assert values["deriveact_quest.exp gainedsum"] == 3
    assert values["pca_act_quest.exp gainedmax"] == 0
    assert values["pay_amount_spentsum"] == 0


def test_panel_is_written_in_wide_format(spark, odd_dir, tmp_path):
    features.weekly_panel(spark, odd_dir, str(tmp_path))
    header, rows = read_csv_rows(
        current_version_dir(tmp_path / "panel") / "rows" / "split=test1"
    )
    actual = {
        (int(row[0]), int(row[1]), name): float(cell)
        for row in rows
        for name, cell in zip(header[2:], row[2:])
    }
    cells = run_sql(
        f"FROM ({panel_sql.PANEL_CELLS}) WHERE split = 'test1'", odd_dir
    ).to_pylist()
    expected = {
        (cell["acc_id"], cell["week"], cell["feature"]): cell["feature_value"]
        for cell in cells
    }
    assert actual == pytest.approx(expected)


@pytest.mark.parametrize(
    "names",
    [
        pytest.param(
            (
                "a.b",
                "A.B",
                "with, comma",
                'a "quote"',
                " spaces ",
                "élixir\\",
                "`tick`",
            ),
            id="quoted",
        ),
        pytest.param(("two\nlines", "1,2\n3,4", "\x01"), id="line breaks"),
        pytest.param(
            tuple(f"{'long ' * 100}{number}" for number in range(300)), id="long header"
        ),
    ],
)
def test_csv_round_trip_preserves_exact_names_and_values(spark, tmp_path, names):
    values = np.random.default_rng(0).normal(size=(3, len(names))) * [
        [1e-300],
        [1],
        [1e300],
    ]
    rows = [
        (split, -(2**60), 4, row.tolist()) for split, row in zip(sorted(SPLITS), values)
    ]
    df = create_small_df(spark, rows, PACKED_SCHEMA)
    write_features(FeatureMatrix(df, names), str(tmp_path), "csv")
    assert read_csv_rows(tmp_path)[0] == ["acc_id", "week", *names]
    reloaded = read_features(spark, str(tmp_path))
    assert (
        reloaded.names == names and sorted(map(tuple, reloaded.rows.collect())) == rows
    )

    (tmp_path / "rows" / "split=train" / "short.csv").write_text("1,4,0.5\n")
    with pytest.raises(Exception, match="does not have the header's"):
        read_features(spark, str(tmp_path)).rows.collect()


def test_scoring_vector_manifest_lists_sorted_feature_names(spark, odd_dir, tmp_path):
    row = features.scoring_feature_vectors(spark, odd_dir, str(tmp_path)).first()
    names = read_manifest(spark, str(tmp_path / "scoring_vectors")).names
    assert list(names) == sorted(names) and len(names) == len(row.features)


def test_rejects_high_cardinality_string_column_before_collect(spark, odd_dir):
    with pytest.raises(ValueError, match="more than 5 categories"):
        fit_vocabulary(read_logs(spark, odd_dir), max_categories=5)
    with session_settings(spark, {MAX_CATEGORIES_SETTING: "7"}), pytest.raises(
        ValueError, match="more than 7"
    ):
        features.weekly_panel(spark, odd_dir)


def test_matrix_sparse_dense_round_trip(spark):
    values = [
        [0.0, 0.0, 0.0, 0.0],
        [1.0, 0.0, 0.0, -2.0],
        [0.0, 3.0, 4.0, 0.0],
        [5.0, 6.0, 7.0, 8.0],
    ]
    sparse = FeatureMatrix(
        create_small_df(spark, list(zip(values)), "features array<double>"),
        tuple("abcd"),
    ).sparse()
    assert [len(row.features) for row in sparse.rows.collect()] == [0, 2, 2, 4]
    assert [row.features for row in sparse.dense().rows.collect()] == values


def test_matrix_feature_names_are_case_sensitive_and_unique(spark):
    df = create_small_df(
        spark, [(1, [1.0, 2.0, 3.0])], "acc_id int, features array<double>"
    )
    matrix = FeatureMatrix(df, ("a", "A", "b"))
    assert matrix.select(["b", "A"]).rows.first().features == [3.0, 2.0]
    with pytest.raises(MissingFeatureError, match="'B'"):
        matrix.select(["a", "B"])
    with pytest.raises(ValueError, match="unique"):
        FeatureMatrix(df, ("a", "a", "b"))


def test_downcast_logs_preserve_rows_and_are_readable_as_input(
    spark, odd_dir, tmp_path
):
    narrow_types(spark, odd_dir, str(tmp_path))
    schema = pq.read_table(
        current_version_dir(tmp_path / "narrow") / "combat_log.parquet"
    ).schema
    assert [str(schema.field(name).type) for name in ("day", "duels", "damage")] == [
        "int8",
        "int16",
        "float",
    ]
    for log in LOG_NAMES:
        original_df = read_log(spark, odd_dir, log)
        downcast_df = read_log(spark, str(tmp_path / "narrow"), log)
        assert (
            original_df.count() == downcast_df.count()
            and original_df.exceptAll(downcast_df).isEmpty()
        )


def test_downcasts_arbitrary_table(spark, tmp_path):
    rows = [
        (126, -128, 2**31 - 1, None, [1.0, 1e39, np.nan]),
        (-127, 0, 0, None, [2.0, 0.0, np.nan]),
    ]
    df = create_small_df(
        spark, rows, "a bigint, b int, c bigint, d int, features array<double>"
    )
    wide_df = FeatureMatrix(df, ("x.y", "X.Y", "no `values`")).to_wide()
    report = collect_by_key(
        narrow_tables(spark, {"wide": wide_df}, str(tmp_path)), "column_name"
    )
    expected_types = [
        "tinyint",
        "smallint",
        "bigint",
        "bigint",
        "float",
        "double",
        "double",
    ]
    assert {name: row.narrow_type for name, row in report.items()} == dict(
        zip(wide_df.columns, expected_types)
    )
    assert (
        pq.read_table(
            current_version_dir(tmp_path / "narrow") / "wide.parquet"
        ).column_names
        == wide_df.columns
    )


def test_downcasts_saved_feature_table(spark, tmp_path):
    df = create_small_df(spark, [("train", 1, 4, [0.5, 2.0])], PACKED_SCHEMA)
    write_features(
        FeatureMatrix(df, ("a.b", "c")), str(tmp_path / "features"), "parquet"
    )
    report_df = narrow_features(
        spark, str(tmp_path / "features"), str(tmp_path)
    ).select("column_name", "narrow_type")
    assert dict(report_df.collect()) == {
        "acc_id": "tinyint",
        "week": "tinyint",
        "a.b": "float",
        "c": "float",
    }
