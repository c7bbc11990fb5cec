"""Helpers for running NumPy code on a DataFrame in size-bounded Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType, StructType

from staycast.llm.arrays import RaggedArray, batch_ranges, release_memory
from staycast.session import ship_package

# Maps each column name to a list, NumPy array or Arrow array.
Columns = Mapping[str, Any]
# Intermediate arrays are tens of times larger than their input text, so this limit bounds task memory.
BATCH_BYTES = 1 << 20
# A task holds several off-heap copies of its Arrow batch, so Spark's 64 MB default would dominate memory usage.
BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_SIZE = "4m"


def map_batches(
    rows: DataFrame,
    work: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str | StructType,
) -> DataFrame:
    """Apply ``work`` to each partition's Arrow batches and return a DataFrame with the given ``schema``."""
    _prepare_session(rows.sparkSession)
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in work(batches):
            yield _to_record_batch(columns, arrow_schema)
        release_memory()

    return rows.mapInArrow(run, schema)


def map_groups(
    rows: DataFrame,
    keys: Sequence[str],
    work: Callable[[pa.RecordBatch], Columns],
    schema: str,
) -> DataFrame:
    """Apply ``work`` to each group. A group is loaded fully into memory, so ``keys`` must bound its size."""
    _prepare_session(rows.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def run(group: pa.Table) -> pa.Table:
        (batch,) = group.combine_chunks().to_batches()
        return pa.table(_to_record_batch(work(batch), arrow_schema))

    return rows.groupBy(*keys).applyInArrow(run, schema)


def map_texts(
    rows: DataFrame,
    work: Callable[[RaggedArray], Columns],
    added_schema: str,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Replace the ``text`` column with the ``added_schema`` columns, which ``work`` computes from its UTF-8 bytes.

    ``work`` returns either one row per text, or any number of rows with an ``owner`` column holding the index
    of each row's source text.
    """
    passthrough_schema = rows.drop("text").schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in split_batches(batches, "text", batch_bytes):
            columns = work(RaggedArray.of_arrow(batch["text"]))
            passthrough = batch.drop_columns("text")
            passthrough = (
                passthrough.take(pa.array(columns["owner"], pa.int64()))
                if "owner" in columns
                else passthrough
            )
            yield {
                **dict(zip(passthrough.column_names, passthrough.columns)),
                **columns,
            }

    schema = StructType([*passthrough_schema, *StructType.fromDDL(added_schema)])
    return map_batches(rows.withColumn("text", col("text").cast("binary")), run, schema)


def apply_text_udf(
    spark: SparkSession,
    text: Column,
    work: Callable[[RaggedArray], Any],
    result_type: str,
) -> Column:
    """Apply ``work`` to a text column as an Arrow UDF, so that callers can filter rows in place on the result."""
    _prepare_session(spark)
    spark_type = DataType.fromDDL(result_type)
    arrow_type = to_arrow_type(spark_type)

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            chunks = split_batches(
                [pa.record_batch({"text": texts})], "text", BATCH_BYTES
            )
            values = [
                _to_arrow_array(work(RaggedArray.of_arrow(chunk["text"])), arrow_type)
                for chunk in chunks
            ]
            yield pa.chunked_array(values, arrow_type).combine_chunks()
        release_memory()

    # Marked nondeterministic only so it is evaluated once: the optimizer would inline a deterministic UDF at each use.
    return arrow_udf(run, spark_type).asNondeterministic()(text.cast("binary"))


def split_batches(
    batches: Iterable[pa.RecordBatch], column: str, batch_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Yield slices that each hold about ``batch_bytes`` of a binary column. Oversized values are not split."""
    for batch in batches:
        for start, end in batch_ranges(
            RaggedArray.of_arrow(batch[column]).lengths, batch_bytes
        ):
            yield batch.slice(start, end - start)


def decoded(text: bytes) -> str:
    """Decode UTF-8 bytes, substituting the replacement character for invalid sequences."""
    return str(text, "utf-8", "replace")


def _prepare_session(spark: SparkSession) -> None:
    """Ship the package to the executors and set the Arrow batch size if it is not already configured."""
    ship_package(spark)
    if spark.conf.get(BATCH_SETTING, None) is None:
        spark.conf.set(BATCH_SETTING, BATCH_SIZE)


def _to_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    return pa.record_batch(
        [_to_arrow_array(columns[field.name], field.type) for field in schema],
        schema=schema,
    )


def _to_arrow_array(values: Any, arrow_type: pa.DataType) -> pa.Array:
    return (
        values.cast(arrow_type)
        if isinstance(values, pa.Array)
        else pa.array(values, arrow_type)
    )
