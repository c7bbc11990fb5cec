"""Shared Spark helpers for corpus operators: reading, keying, joining and filtering documents."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, lit, struct, xxhash64

from staycast.sources.outputs import materialize

# Composite document key. The hash distinguishes different texts that share an id.
DOCUMENT_KEYS = ("doc_id", "text_hash")


def read_corpus(
    spark: SparkSession, input_dir: str, table: str = "documents"
) -> DataFrame:
    """Read a Parquet table from a corpus directory."""
    return spark.read.parquet(f"{input_dir}/{table}.parquet")


def null_to_empty(column: str) -> Column:
    """Cast a column to string and replace nulls with the empty string."""
    return coalesce(col(column).cast("string"), lit(""))


def select_keyed_text(docs: DataFrame) -> DataFrame:
    """Select only the ``DOCUMENT_KEYS`` columns and ``text``."""
    return docs.select(*_document_key_columns(), null_to_empty("text").alias("text"))


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on identically named key columns using null-safe equality."""
    right_keys = {key: f"other_{key}" for key in keys}
    conditions = [
        col(key).eqNullSafe(col(right_key)) for key, right_key in right_keys.items()
    ]
    return left.join(right.withColumnsRenamed(right_keys), conditions, how).drop(
        *right_keys.values()
    )


def bounded_sample(
    rows: DataFrame, size: int, sample_hash: Column, n_rows: int
) -> DataFrame:
    """Sample up to ``size`` rows with the lowest 64-bit ``sample_hash``, out of approximately ``n_rows``.

    Rows are prefiltered on a hash threshold, so only a small multiple of ``size`` rows is transferred,
    regardless of the number of tasks.
    """
    fraction = (2 * size + 256) / max(1, n_rows)
    return (
        rows.where(sample_hash / 2.0**64 + 0.5 <= fraction)
        .orderBy(sample_hash)
        .limit(size)
    )


def select_kept_documents(docs: DataFrame, decisions: DataFrame) -> DataFrame:
    """Return one row of ``docs`` per document marked ``kept``. ``decisions`` must have one row per input row.

    The joins use only the keys of rejected or duplicated documents. The text is not shuffled if that key set is
    small enough for Spark to broadcast, and is shuffled once otherwise.
    """
    row_counts = decisions.groupBy(*DOCUMENT_KEYS, "kept").agg(
        count("*").alias("n_rows")
    )
    flagged_keys = materialize(row_counts.where("NOT kept OR n_rows > 1"))
    duplicates = null_safe_join(
        _wrap_in_struct(docs),
        flagged_keys.where("kept").select(*DOCUMENT_KEYS),
        DOCUMENT_KEYS,
        "left_semi",
    )
    return exclude_documents(docs, flagged_keys).union(
        duplicates.dropDuplicates(DOCUMENT_KEYS).select("row.*")
    )


def exclude_documents(docs: DataFrame, excluded: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` whose document keys are not in ``excluded``, preserving all columns."""
    return null_safe_join(
        _wrap_in_struct(docs),
        excluded.select(*DOCUMENT_KEYS),
        DOCUMENT_KEYS,
        "left_anti",
    ).select("row.*")


def _wrap_in_struct(docs: DataFrame) -> DataFrame:
    """Select the document keys and nest the input columns in a ``row`` struct to avoid name collisions."""
    return docs.select(*_document_key_columns(), struct("*").alias("row"))


def _document_key_columns() -> list[Column]:
    return [
        col("doc_id").cast("bigint").alias("doc_id"),
        xxhash64(null_to_empty("text")).alias("text_hash"),
    ]
