"""Build training sequences from raw documents: toxicity filtering, exact and near dedup, decontamination, packing.

Each stage consumes the full output of the previous one, and all stages except packing preserve the input schema.
All five stages treat null text as empty and null ids as valid ids, process very long texts without truncation,
ignore extra columns regardless of their names, and accept empty input. Exact deduplication also collapses fully
duplicated rows into one.
"""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from staycast.llm import jobs
from staycast.llm.corpus import read_corpus
from staycast.llm.decontamination import LeakSearchConfig, drop_contaminated
from staycast.llm.exact_dedup import drop_exact_duplicates
from staycast.llm.factorization import FitConfig
from staycast.llm.simhash import drop_near_duplicates
from staycast.llm.tokenizing import resolve_tokenizer_path
from staycast.llm.toxicity import drop_toxic
from staycast.session import new_scratch_dir
from staycast.sources import files
from staycast.sources.outputs import Output


def toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the labels in ``sf_dir``."""
    return drop_toxic(
        docs, jobs.fit_toxicity_model(spark, sf_dir), jobs.TOXICITY_THRESHOLD
    )


def exact_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by exact text, keeping the one with the largest id."""
    return drop_exact_duplicates(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates by SimHash fingerprint, keeping the smallest id in each cluster."""
    return drop_near_duplicates(docs, jobs.NEAR_DEDUP_CONFIG)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the benchmark in ``sf_dir``."""
    return drop_contaminated(docs, read_corpus(spark, sf_dir, "benchmark"))


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into full training sequences and return the segments with their token ids."""
    return jobs.build_training_segments(docs)


STAGES = [
    ("toxicity", toxicity),
    ("exact_dedup", exact_dedup),
    ("near_dedup", near_dedup),
    ("decontamination", decontamination),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the packed segments.

    Each stage's output is written to Parquet and read back. A rerun with the same ``output_dir`` resumes from
    the first stage that is incomplete or whose input tables or settings have changed.
    """
    output_dir = output_dir or new_scratch_dir(spark)
    docs = read_corpus(spark, sf_dir)
    tag = files.get_path_signature(spark, f"{sf_dir}/documents.parquet")
    dependencies = _stage_dependencies(spark, sf_dir)
    for name, stage in STAGES:
        tag = files.fingerprint(tag, name, dependencies.get(name))
        output = Output.under(spark, output_dir, name)
        if not output.is_current(tag):
            with output.publish(tag) as version_dir:
                stage(spark, docs, sf_dir).write.parquet(f"{version_dir}/rows")
        docs = spark.read.parquet(f"{output.current().path}/rows")
    return docs


def _stage_dependencies(spark: SparkSession, sf_dir: str) -> dict[str, tuple]:
    """Return the inputs and settings each stage depends on, other than its input documents."""
    labels, benchmark = (
        files.get_path_signature(spark, f"{sf_dir}/{table}.parquet")
        for table in ("labels", "benchmark")
    )
    return {
        "toxicity": (labels, FitConfig(), jobs.TOXICITY_THRESHOLD),
        "near_dedup": (jobs.NEAR_DEDUP_CONFIG,),
        "decontamination": (benchmark, LeakSearchConfig()),
        "packing": (
            Path(resolve_tokenizer_path(jobs.WORD_TOKENIZER)).read_bytes(),
            jobs.WORD_END_ID,
            jobs.SEQUENCE_LENGTH,
        ),
    }
