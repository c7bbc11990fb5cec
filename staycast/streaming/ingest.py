"""Streaming ingestion of raw CSV log lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from staycast.functions.columns import union_by_name
from staycast.operators.lines import classify_lines
from staycast.plans.ingest import write_ingested
from staycast.session import cached
from staycast.sources.outputs import Output
from staycast.sources.schemas import LOG_FIELDS, SPLITS, to_ddl
from staycast.streaming.job import StreamJob

JOB = "ingest_stream"
LINE_COUNTS_SCHEMA = "file_name string, status string, n_lines bigint, first_line_id bigint, last_line_id bigint"
REJECTED_LINES_SCHEMA = (
    "line_id bigint, file_name string, line_text string, reason string"
)


def stream_log_ingest(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append parsed rows and rejected lines exactly once, and return line counts per file and status.

    Each micro-batch's log tables, quarantine table and counts are committed atomically, so they stay consistent.
    """
    job = StreamJob.under(spark, output_dir, JOB)
    output = _get_batches_output(job)

    def write_batch(lines_df: DataFrame, batch_tag: str) -> None:
        output.append_once(batch_tag, lambda folder: _write_lines(lines_df, folder))

    job.run(job.read(input_dir, "log_lines"), write_batch)
    return _aggregate_line_counts(output.read_all("counts", LINE_COUNTS_SCHEMA))


def read_ingested_log(spark: SparkSession, output_dir: str, log: str) -> DataFrame:
    """Read all parsed rows of a log that the stream has ingested so far."""
    output = _get_batches_output(StreamJob.under(spark, output_dir, JOB))
    schema = to_ddl({"line_id": "bigint", **LOG_FIELDS[log]})
    return union_by_name(
        output.read_all(f"{log}_log.parquet/split={split}", schema).withColumn(
            "split", lit(split)
        )
        for split in SPLITS
    )


def read_quarantined_lines(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read all lines that the stream has quarantined so far, with their raw text and rejection reason."""
    return _get_batches_output(StreamJob.under(spark, output_dir, JOB)).read_all(
        "quarantine.parquet", REJECTED_LINES_SCHEMA
    )


def _get_batches_output(job: StreamJob) -> Output:
    return Output(job.spark, f"{job.folder}/batches")


def _write_lines(lines_df: DataFrame, folder: str) -> None:
    with cached(classify_lines(lines_df)) as classified_df:
        per_line_stats = {
            "n_lines": lit(1),
            "first_line_id": col("line_id"),
            "last_line_id": col("line_id"),
        }
        _aggregate_line_counts(classified_df.withColumns(per_line_stats)).write.parquet(
            f"{folder}/counts"
        )
        write_ingested(classified_df, folder)


def _aggregate_line_counts(counts_df: DataFrame) -> DataFrame:
    return counts_df.groupBy("file_name", "status").agg(
        F.sum("n_lines").alias("n_lines"),
        F.min("first_line_id").alias("first_line_id"),
        F.max("last_line_id").alias("last_line_id"),
    )
