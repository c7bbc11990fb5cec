"""Exact distinct counts on a stream, without storing a set of IDs per group."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame

from staycast.functions.columns import union_by_name
from staycast.operators.rollup import KEY


def deduplicate_stream(df: DataFrame) -> DataFrame:
    """Deduplicate a stream, emitting each distinct row in the micro-batch where it first appears.

    Spark's streaming deduplication does no partial aggregation before the shuffle, so all copies of a very
    common row would go to one task. Each Arrow batch is deduplicated first to limit this skew.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from pa.table(batch).group_by(
                batch.schema.names, use_threads=False
            ).aggregate([]).to_batches()

    return df.mapInArrow(deduplicate_batches, df.schema).dropDuplicates()


def with_distinct_id_rows(events_df: DataFrame, id_cols: Sequence[str]) -> DataFrame:
    """Move ``id_cols`` to separate rows, one per account-week and value, so that ``count`` counts distinct IDs.

    At most one of ``id_cols`` may be non-null per event. The state holds one small entry per value, distributed
    across all tasks, whereas a set per account-week would concentrate a hot account's IDs in one task.
    """
    ids_df = events_df.select(*KEY, *id_cols).dropna(how="all", subset=list(id_cols))
    return union_by_name([events_df.drop(*id_cols), deduplicate_stream(ids_df)])
