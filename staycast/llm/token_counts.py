"""Count tokens per document without materializing token ids.

Each distinct pre-token in the corpus is tokenized once. A document's token count is the sum of frequency times
piece count over its pre-tokens. Common pre-tokens, which would be hot keys, are joined map-side against a
size-bounded broadcast table. The rest use a shuffle join, salted for pre-tokens that are too long to broadcast
regardless of frequency, such as a long line of dashes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    coalesce,
    col,
    floor,
    inline,
    length,
    lit,
    log2,
    monotonically_increasing_id,
)

from staycast.llm.arrays import RaggedArray
from staycast.llm.batches import Columns, map_batches, map_texts
from staycast.llm.corpus import select_keyed_text
from staycast.llm.tokenizing import (
    ENCODING_BATCH_BYTES,
    SHORT_PRE_TOKEN_BYTES,
    BroadcastTokenizer,
)
from staycast.operators.joins import salted_join
from staycast.sources.outputs import materialize


def piece_counts(docs: DataFrame, tokenizer: BroadcastTokenizer) -> DataFrame:
    """Return each distinct ``pre_token`` in the corpus with its number of ``occurrences`` and ``pieces``."""

    def count_occurrences(texts: RaggedArray) -> Columns:
        distinct, indices = tokenizer.encoder.pre_tokens(texts)
        return {"pre_token": distinct, "occurrences": np.bincount(indices.values)}

    def count_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            pieces = tokenizer.encoder.count(batch["pre_token"].to_pylist())
            yield {
                "pre_token": batch["pre_token"],
                "occurrences": batch["occurrences"],
                "pieces": pieces,
            }

    schema = "pre_token binary, occurrences bigint"
    partial_counts = map_texts(
        select_keyed_text(docs).select("text"),
        count_occurrences,
        schema,
        ENCODING_BATCH_BYTES,
    )
    totals = partial_counts.groupBy("pre_token").agg(
        F.sum("occurrences").alias("occurrences")
    )
    return map_batches(totals, count_pieces, f"{schema}, pieces bigint")


def count_tokens(
    docs: DataFrame, tokenizer_path: str, max_common: int = 1 << 19
) -> DataFrame:
    """Return ``doc_id``, UTF-8 ``n_bytes`` and ``n_tokens`` for each row, excluding BOS, EOS and padding tokens.

    Special token strings count as one token with a JSON tokenizer, and as plain text with a SentencePiece model. Null
    and empty texts have 0 tokens. Rows with duplicate or null ids are counted separately, other columns are ignored,
    and empty input produces empty output. A very long text is counted in full by a single task. ``max_common`` limits
    how many short pre-tokens are broadcast, and only affects performance.
    """
    spark = docs.sparkSession
    tokenizer = BroadcastTokenizer.load(spark, tokenizer_path)
    vocabulary = materialize(piece_counts(docs, tokenizer))
    common_lookup = spark.sparkContext.broadcast(
        _most_common_pre_tokens(vocabulary, max_common).toArrow().combine_chunks()
    )

    def count_common_tokens(texts: RaggedArray) -> Columns:
        distinct, indices = tokenizer.encoder.pre_tokens(texts)
        doc_pre_tokens, frequency = indices.frequencies()
        lookup_indices = pc.index_in(
            distinct.cast(pa.binary()), value_set=common_lookup.value["pre_token"]
        )
        pieces = (
            common_lookup.value["pieces"]
            .take(lookup_indices)
            .fill_null(-1)
            .to_numpy()[doc_pre_tokens.values]
        )
        is_rare = pieces < 0
        rare_counts = RaggedArray.of_owners(
            frequency[is_rare], doc_pre_tokens.owners[is_rare], len(texts)
        )
        return {
            "n_bytes": texts.lengths,
            "common_tokens": doc_pre_tokens.sums(
                np.where(is_rare, 0, frequency * pieces)
            ),
            "pre_token": pa.LargeListArray.from_arrays(
                rare_counts.offsets, distinct.take(doc_pre_tokens.values[is_rare])
            ),
            "frequency": rare_counts.to_lists(),
        }

    schema = "n_bytes bigint, common_tokens bigint, pre_token array<binary>, frequency array<bigint>"
    partial_counts = map_texts(
        select_keyed_text(docs).select("doc_id", "text"),
        count_common_tokens,
        schema,
        ENCODING_BATCH_BYTES,
    )
    rows = materialize(
        partial_counts.withColumn("row_id", monotonically_increasing_id())
    )
    rare_pre_tokens = with_piece_counts(
        rows.select("row_id", inline(arrays_zip("pre_token", "frequency"))), vocabulary
    )
    rare_totals = rare_pre_tokens.groupBy("row_id").agg(
        F.sum(col("frequency") * col("pieces")).alias("rare_tokens")
    )
    n_tokens = col("common_tokens") + coalesce("rare_tokens", lit(0))
    return rows.join(rare_totals, "row_id", "left").select(
        "doc_id", "n_bytes", n_tokens.alias("n_tokens")
    )


def with_piece_counts(pre_tokens: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Add the ``pieces`` count of each ``pre_token``. Long pre-tokens are salted by ``row_id`` to avoid join skew."""
    is_short = length("pre_token") <= SHORT_PRE_TOKEN_BYTES
    pieces = vocabulary.select("pre_token", "pieces")
    long_pre_tokens = salted_join(
        pre_tokens.where(~is_short),
        pieces.where(~is_short),
        "pre_token",
        ["row_id"],
        "inner",
    )
    return (
        pre_tokens.where(is_short)
        .join(pieces.where(is_short), "pre_token")
        .unionByName(long_pre_tokens)
    )


def _most_common_pre_tokens(vocabulary: DataFrame, limit: int) -> DataFrame:
    """Return up to ``limit`` of the most frequent short pre-tokens, using a 64-bin histogram to avoid a sort."""
    short_pre_tokens = vocabulary.where(length("pre_token") <= SHORT_PRE_TOKEN_BYTES)
    frequency_bin = floor(log2("occurrences"))
    min_bin, running_total = 64, 0
    for bin_index, bin_count in sorted(
        short_pre_tokens.groupBy(frequency_bin).count().collect(), reverse=True
    ):
        if (running_total := running_total + bin_count) > limit:
            break
        min_bin = bin_index
    return short_pre_tokens.where(frequency_bin >= min_bin).select(
        "pre_token", "pieces"
    )
