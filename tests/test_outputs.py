"""Tests for versioned outputs, keyed tables and session helpers."""

from types import SimpleNamespace

import pytest

from staycast import session
from staycast.sources.keyed_table import KeyedTable
from staycast.sources.outputs import Output, resolve_path
from staycast.sources.tables import create_small_df
from tests.helpers import list_complete_versions, stopping_at


def test_interrupted_write_keeps_previous_version_current(spark, tmp_path, monkeypatch):
    output = Output(spark, str(tmp_path))
    output.replace(spark.range(3))
    with stopping_at(monkeypatch, "v000002"):
        output.replace(spark.range(5))
    assert spark.read.parquet(f"{resolve_path(spark, str(tmp_path))}/rows").count() == 3

    output.replace(spark.range(7))
    assert spark.read.parquet(f"{output.current().path}/rows").count() == 7


def test_replace_preserves_unrelated_files_in_output_dir(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("mine")
    for _ in range(2):
        Output(spark, str(tmp_path)).replace(spark.range(1))
    assert (tmp_path / "notes.txt").read_text() == "mine"


def test_stage_reruns_only_when_tag_changes(spark, tmp_path):
    output, runs = Output(spark, str(tmp_path)), []
    for tag in ("a", "a", "b", "a"):
        assert output.ensure(tag, runs.append).tag == tag
    assert len(runs) == 3


def test_output_path_supports_spaces(spark, tmp_path):
    output = Output(spark, str(tmp_path / "run 7 + more"))
    output.replace(spark.range(2))
    assert output.read_all("rows", "id bigint").count() == 2


def test_current_raises_when_no_version_exists(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="No complete output"):
        Output(spark, str(tmp_path / "absent")).current()


def test_upserts_keep_latest_values_across_replays_and_compactions(spark, tmp_path):
    table = KeyedTable(Output(spark, str(tmp_path)), ["key"], compact_after=2)
    expected = {}
    assert table.read() is None
    for batch_id in range(5):
        rows = [(key, batch_id) for key in range(batch_id, batch_id + 3)]
        expected.update(rows)
        table.upsert(
            create_small_df(spark, rows, "key int, value int"), f"change{batch_id}"
        )
        assert sorted(map(tuple, table.read().collect())) == sorted(expected.items())

    versions = list_complete_versions(tmp_path)
    for batch_id in range(5):
        table.upsert(
            create_small_df(spark, [(0, -1)], "key int, value int"), f"change{batch_id}"
        )
    assert list_complete_versions(tmp_path) == versions
    assert len({path.split("/rows/")[0] for path in table.read().inputFiles()}) <= 2


def test_session_settings_are_restored_after_exception(spark):
    with pytest.raises(KeyError), session.session_settings(
        spark, {"spark.sql.caseSensitive": "true"}
    ):
        assert spark.conf.get("spark.sql.caseSensitive") == "true"
        raise KeyError
    assert spark.conf.get("spark.sql.caseSensitive") == "false"


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_shared_checkpoint_dir(master):
    context = SimpleNamespace(
        master=master, getCheckpointDir=lambda: None, setCheckpointDir=lambda path: None
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        session.get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))
    configured_spark = SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": "hdfs:///shared/"}
    )
    assert session.new_scratch_dir(configured_spark).startswith(
        "hdfs:///shared/staycast-"
    )
