"""Test the corpus pipeline on documents seeded with one case per stage. The toxic term is a made-up word."""

from pathlib import Path

import pytest

import corpus_pipeline
from staycast import cli
from staycast.llm import jobs
from staycast.sources.tables import create_small_df
from tests.helpers import current_version_dir, list_complete_versions, stopping_at
from tests.llm.corpora import make_documents_df, generate_text, collect_sorted_tuples

ITEM = generate_text("item", 30)
ITEMS = "item_id bigint, text string"


def write_corpus(spark, corpus_dir, rows, labels, benchmark_items):
    make_documents_df(spark, rows, clashing=True).write.parquet(
        f"{corpus_dir}/documents.parquet"
    )
    create_small_df(spark, labels, "doc_id bigint, toxic int").write.parquet(
        f"{corpus_dir}/labels.parquet"
    )
    create_small_df(spark, benchmark_items, ITEMS).write.parquet(
        f"{corpus_dir}/benchmark.parquet"
    )
    return str(corpus_dir)


def test_stages_drop_expected_rows_and_interrupted_run_resumes(
    spark, tmp_path, monkeypatch
):
    clean = [(n, generate_text(n, 60)) for n in range(60)] + [
        (60, generate_text(60, 20_000)),
        (None, generate_text("nameless", 40)),
    ]
    toxic = [(n, f"{generate_text(n, 50)} zworf") for n in range(100, 130)]
    stage_cases = [
        (200, clean[0][1]),
        clean[1],
        (201, None),
        (202, ""),
        (203, clean[60][1] + " more"),
        (204, ITEM),
    ]
    labels = (
        [(n, 0) for n in range(50)]
        + [(n, 1) for n in range(100, 125)]
        + [(None, 1), (5, None)]
    )
    input_dir = write_corpus(
        spark,
        tmp_path / "in",
        clean + toxic + stage_cases,
        labels,
        [(0, ITEM), (None, None)],
    )
    output_dir = tmp_path / "out"

    with stopping_at(monkeypatch, "out/decontamination"):
        corpus_pipeline.run(spark, input_dir, str(output_dir))
    completed_versions = list_complete_versions(output_dir)
    pieces = corpus_pipeline.run(spark, input_dir, str(output_dir))
    rerun_stages = {
        Path(version).parent.name
        for version in list_complete_versions(output_dir) - completed_versions
    }
    assert rerun_stages == {"decontamination", "packing"}

    source_df = spark.read.parquet(f"{input_dir}/documents.parquet")
    remaining_ids = collect_sorted_tuples(source_df, "doc_id")
    dropped_ids_by_stage = {
        "toxicity": range(100, 130),
        "exact_dedup": [0, 1, 201],
        "near_dedup": [203],
        "decontamination": [204],
    }
    for stage, doc_ids in dropped_ids_by_stage.items():
        for doc_id in doc_ids:
            remaining_ids.remove((doc_id,))
        stage_df = spark.read.parquet(
            str(current_version_dir(output_dir / stage) / "rows")
        )
        assert (
            stage_df.dtypes == source_df.dtypes
            and collect_sorted_tuples(stage_df, "doc_id") == remaining_ids
        ), stage
    assert collect_sorted_tuples(pieces.where("start = 0"), "doc_id") == remaining_ids

    completed_versions = list_complete_versions(output_dir)
    monkeypatch.setattr(jobs, "SEQUENCE_LENGTH", 512)
    assert (
        corpus_pipeline.run(spark, input_dir, str(output_dir))
        .selectExpr("max(offset + length)")
        .first()[0]
        == 512
    )
    assert {
        Path(version).parent.name
        for version in list_complete_versions(output_dir) - completed_versions
    } == {"packing"}

    completed_versions = list_complete_versions(output_dir)
    create_small_df(spark, [(1, clean[5][1])], ITEMS).write.mode("append").parquet(
        f"{input_dir}/benchmark.parquet"
    )
    assert (
        corpus_pipeline.run(spark, input_dir, str(output_dir))
        .where("doc_id = 5")
        .isEmpty()
    )
    assert {
        Path(version).parent.name
        for version in list_complete_versions(output_dir) - completed_versions
    } == rerun_stages


def test_empty_input_produces_empty_output(spark, tmp_path):
    assert corpus_pipeline.run(
        spark, write_corpus(spark, tmp_path, [], [], [])
    ).isEmpty()


def test_jobs_run_from_cli(spark, tiny_dir, capsys):
    assert len(cli.discover_jobs([jobs])) == 13
    cli.main(["url_filter", "--input-dir", tiny_dir], [jobs])
    assert "verdict" in capsys.readouterr().out
    with pytest.raises(SystemExit):
        cli.main(
            ["token_counts", "--input-dir", tiny_dir, "--tokenizer-dir", tiny_dir],
            [jobs],
        )
