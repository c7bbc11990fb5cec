"""Write a corpus as binary shards of token ids and read it back. See ``token_shards`` for the file format.

Each task attempt writes to unique file names, and Spark commits the ``manifest`` that lists the shards.
Orphaned files from failed or retried tasks are therefore never read.
"""

from __future__ import annotations

import uuid
from bisect import bisect_left
from collections.abc import Iterator
from itertools import chain, count

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from staycast.llm.arrays import RaggedArray
from staycast.llm.batches import Columns, split_batches, map_batches
from staycast.llm.corpus import select_keyed_text
from staycast.llm.token_shards import Shard, ShardWriter
from staycast.llm.tokenizing import ENCODING_BATCH_BYTES, BroadcastTokenizer
from staycast.sources import files

_MANIFEST_SCHEMA = "task int, part int, file string, n_docs bigint, n_tokens bigint, first_doc_id bigint, last_doc_id bigint"
_TOKENS_PER_READ = 1 << 21


def write_token_files(
    docs: DataFrame,
    output_dir: str,
    tokenizer_path: str,
    end_id: int,
    shard_tokens: int = 1 << 27,
) -> None:
    """Tokenize each row, append ``end_id``, and write to a new ``output_dir`` in ascending ``doc_id`` order.

    A null or empty text is written as just ``end_id``. Null ids sort first, ties are broken by text hash, and
    duplicate rows are all written. Empty input produces an empty manifest. A shard is closed once it reaches
    ``shard_tokens``; documents are never split across shards. Other columns are ignored. The executors must be
    able to open ``output_dir`` with PyArrow.
    """
    spark = docs.sparkSession
    tokenizer = BroadcastTokenizer.load(spark, tokenizer_path)
    files.make_folder(spark, f"{output_dir}/shards")
    shards_uri = files.qualify_path(spark, f"{output_dir}/shards")

    def write_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        partition_id = TaskContext.get().partitionId()
        remaining_batches = split_batches(
            batches, "text", min(ENCODING_BATCH_BYTES, shard_tokens)
        )
        for part, first_batch in zip(count(), remaining_batches):
            name = f"{partition_id:06d}-{part:04d}-{uuid.uuid4().hex[:12]}.bin"
            encoder = tokenizer.encoder
            shard = ShardWriter(f"{shards_uri}/{name}", encoder.dtype)
            for batch in chain([first_batch], remaining_batches):
                shard.append(
                    batch["doc_id"],
                    encoder.ids(
                        encoder.pre_tokens(RaggedArray.of_arrow(batch["text"])), end_id
                    ),
                )
                if shard.n_tokens >= shard_tokens:
                    break
            entry = {
                "task": partition_id,
                "part": part,
                "file": name,
                "n_docs": shard.n_docs,
                "n_tokens": shard.n_tokens,
            }
            entry["first_doc_id"], entry["last_doc_id"] = shard.finish()
            yield {column: [value] for column, value in entry.items()}

    sorted_docs = (
        select_keyed_text(docs)
        .orderBy("doc_id", "text_hash")
        .select("doc_id", col("text").cast("binary"))
    )
    preceding_shards = Window.orderBy("task", "part").rowsBetween(
        Window.unboundedPreceding, -1
    )
    start = coalesce(F.sum("n_tokens").over(preceding_shards), lit(0))
    map_batches(sorted_docs, write_shards, _MANIFEST_SCHEMA).withColumn(
        "start", start
    ).write.parquet(f"{output_dir}/manifest")


def read_token_files(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read each stored document's ``doc_id``, global token offset (``start``), ``n_tokens`` and token ``ids``.

    ``ids`` is a binary column of little-endian unsigned 32-bit integers.
    """
    manifest = spark.read.parquet(f"{input_dir}/manifest")
    shards_uri = files.qualify_path(spark, f"{input_dir}/shards")

    def read_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            with Shard(f"{shards_uri}/{entry['file']}") as shard:
                yield from _read_shard_documents(shard, entry["start"])

    partitioned_manifest = manifest.select("file", "start").repartition(
        max(1, manifest.count())
    )
    return map_batches(
        partitioned_manifest,
        read_shards,
        "doc_id bigint, start bigint, n_tokens bigint, ids binary",
    )


def _read_shard_documents(shard: Shard, shard_start: int) -> Iterator[Columns]:
    start_doc = 0
    while start_doc < len(shard):
        offset = shard.boundaries[start_doc]
        stop_doc = bisect_left(
            shard.boundaries, offset + _TOKENS_PER_READ, start_doc + 1, len(shard)
        )
        ids = shard.ids(start_doc, stop_doc)
        yield {
            "doc_id": shard.doc_ids(start_doc, stop_doc),
            "start": shard_start + offset + ids.offsets[:-1],
            "n_tokens": ids.lengths,
            "ids": RaggedArray(
                ids.values.astype(np.dtype("<u4")), ids.offsets
            ).to_binary(),
        }
        start_doc = stop_doc
