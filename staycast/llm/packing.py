"""Pack documents into training sequences so that similar documents share a sequence.

Each document's hashed pre-token vector is projected to a few dimensions, and documents are sorted along a Hilbert
curve through that space. Their token ids are concatenated in that order and split at every multiple of the
sequence length, so only the last sequence needs padding.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    col,
    collect_list,
    concat,
    lit,
    monotonically_increasing_id,
    rpad,
    sort_array,
    spark_partition_id,
    struct,
    when,
)

from staycast.llm.arrays import RaggedArray, concat_ranges
from staycast.llm.batches import Columns, split_batches, map_batches, map_texts
from staycast.llm.corpus import DOCUMENT_KEYS, select_keyed_text
from staycast.llm.hilbert import hilbert_keys
from staycast.llm.tokenizing import ENCODING_BATCH_BYTES, PreTokens, BroadcastTokenizer
from staycast.operators.ranking import with_offset
from staycast.sources.outputs import materialize

ID_TYPE = np.dtype("<u4")
_SEGMENTS_SCHEMA = (
    "doc_id bigint, start bigint, length bigint, doc_tokens bigint, "
    "sequence_id bigint, offset bigint, curve_key bigint, ids binary"
)


def curve_keys(pre_tokens: PreTokens, dimensions: int) -> np.ndarray:
    """Return each text's position on the Hilbert curve.

    The bits of a pre-token's hash give its signs in a random projection. A projected unit vector is approximately
    normal, so a logistic function spreads the texts over the grid without needing corpus statistics.
    """
    hashes = RaggedArray.of_arrow(pre_tokens.distinct).hashes()
    signs = (hashes[:, None] >> np.arange(dimensions, dtype=np.uint64) & 1).astype(
        np.int64
    ) * 2 - 1
    terms, frequencies = pre_tokens.positions.frequencies()
    # Integer weights make the sums order-independent, so identical texts get identical keys in every task.
    weights = np.rint(16 * np.sqrt(frequencies)).astype(np.int64)
    norms = np.sqrt(np.maximum(terms.sums(weights**2), 1))
    projected = np.column_stack(
        [terms.sums(sign[terms.values] * weights) / norms for sign in signs.T.copy()]
    )
    bits = min(16, 63 // dimensions)
    return hilbert_keys(
        (0.5 + 0.5 * np.tanh(0.85 * projected)) * ((1 << bits) - 1), bits
    )


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    sequence_length: int = 2_048,
    dimensions: int = 6,
) -> DataFrame:
    """Tokenize documents, append ``end_id`` to each, and split them into segments that fill training sequences.

    A segment covers ``length`` of its document's ``doc_tokens`` tokens from ``start``, placed at ``offset`` in
    sequence ``sequence_id``. Its binary ``ids`` column holds little-endian uint32 token ids.

    A null or empty text yields only the end id, and a long text spans as many sequences as needed. Ties on
    ``curve_key`` are broken by document id, nulls first. Duplicate rows are all packed, extra columns are ignored,
    and empty input gives empty output. The result does not depend on how the input is partitioned.
    """
    if sequence_length < 1 or not 1 <= dimensions <= 63:
        raise ValueError(
            "Packing needs a positive sequence length and 1 to 63 dimensions."
        )
    tokenizer = BroadcastTokenizer.load(docs.sparkSession, tokenizer_path)

    def encode(texts: RaggedArray) -> Columns:
        pre_tokens = tokenizer.encoder.pre_tokens(texts)
        ids = tokenizer.encoder.ids(pre_tokens, end_id)
        return {
            "curve_key": curve_keys(pre_tokens, dimensions),
            "doc_tokens": ids.lengths,
            "ids": ids.to_binary(),
        }

    def split_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        return (
            _split_into_segments(batch, sequence_length)
            for batch in split_batches(batches, "ids", ENCODING_BATCH_BYTES)
        )

    encoded = map_texts(
        select_keyed_text(docs),
        encode,
        "curve_key bigint, doc_tokens bigint, ids binary",
        ENCODING_BATCH_BYTES,
    )
    encoded = materialize(encoded.withColumn("row_id", monotonically_increasing_id()))
    # Sort only keys and sizes. The id tie-breakers let range partitioning split a large group of duplicates.
    sort_keys = ["curve_key", *DOCUMENT_KEYS, "row_id"]
    partitioned = materialize(
        encoded.drop("ids")
        .repartitionByRange(*sort_keys)
        .withColumn("stretch", spark_partition_id())
    )
    offsets = with_offset(
        partitioned, [], "stretch", sort_keys, col("doc_tokens")
    ).select("row_id", "offset")
    return map_batches(
        encoded.join(offsets, "row_id").drop("row_id", "text_hash"),
        split_documents,
        _SEGMENTS_SCHEMA,
    )


def assemble_sequences(
    segments: DataFrame, pad_id: int, sequence_length: int = 2_048
) -> DataFrame:
    """Concatenate segments into one row per ``sequence_id``, with ``n_tokens``, segment start ``offsets`` and ``ids``.

    A sequence is padded to ``sequence_length`` unless its own length is a power of two.
    """
    sorted_segments = sort_array(collect_list(struct("offset", "ids")))
    sequences = segments.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), sorted_segments.alias("pieces")
    )
    ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, segment_ids: concat(acc, segment_ids)
    )
    padded = rpad(
        ids,
        ID_TYPE.itemsize * sequence_length,
        lit(np.array(pad_id, ID_TYPE).tobytes()),
    )
    ids = when(bit_count("n_tokens") == 1, ids).otherwise(padded)
    return sequences.select(
        "sequence_id",
        "n_tokens",
        col("pieces.offset").alias("offsets"),
        ids.alias("ids"),
    )


def _split_into_segments(documents: pa.RecordBatch, sequence_length: int) -> Columns:
    """Split documents at sequence boundaries, given each document's global token ``offset``."""
    doc_offsets = documents["offset"].to_numpy()
    sizes = documents["doc_tokens"].to_numpy()
    id_bytes = RaggedArray.of_arrow(documents["ids"]).values
    ids = id_bytes.view(f"<u{len(id_bytes) // sizes.sum()}").astype(ID_TYPE)
    n_segments = (
        (doc_offsets + sizes - 1) // sequence_length
        - doc_offsets // sequence_length
        + 1
    )
    row_indices = np.repeat(np.arange(len(sizes)), n_segments)
    sequence_ids = concat_ranges(doc_offsets // sequence_length, n_segments)
    starts = np.maximum(doc_offsets[row_indices], sequence_ids * sequence_length)
    lengths = (
        np.minimum(
            (doc_offsets + sizes)[row_indices], (sequence_ids + 1) * sequence_length
        )
        - starts
    )
    return {
        **{
            column: documents[column].take(row_indices)
            for column in ("doc_id", "doc_tokens", "curve_key")
        },
        "start": starts - doc_offsets[row_indices],
        "length": lengths,
        "sequence_id": sequence_ids,
        "offset": starts % sequence_length,
        "ids": RaggedArray.of_lengths(ids, lengths).to_binary(),
    }
