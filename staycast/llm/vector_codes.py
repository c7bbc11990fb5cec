"""Product quantization of embeddings to one byte per subvector, with codebooks trained by ball k-means.

Components are converted to integers up front and all later arithmetic is exact, so the codes do not depend on
partitioning or summation order. Each iteration materializes the vectors with their codes. Tasks hold the
codebooks, and only a sum and a count per centroid are collected to the driver.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    asc_nulls_last,
    floor,
    forall,
    size,
    struct,
    transform,
)

from staycast.functions.numeric import is_finite
from staycast.llm.arrays import RaggedArray
from staycast.llm.ball_kmeans import assign, reassign
from staycast.llm.batches import Columns, map_batches
from staycast.operators.joins import salted_join
from staycast.sources.outputs import materialize

_PASSTHROUGH_COLUMNS = ("vec_id", "label", "components")


@dataclass(frozen=True)
class QuantizerConfig:
    """Product quantization settings.

    Vectors are multiplied by ``scale``, floored and split into ``parts`` subvectors. Each subspace has a codebook
    of ``entries`` centroids, trained for ``rounds`` iterations.
    """

    parts: int = 16
    entries: int = 64
    rounds: int = 2
    scale: int = 256

    def __post_init__(self) -> None:
        if self.parts < 1 or self.rounds < 0 or not 1 <= self.entries <= 256:
            raise ValueError(
                "A quantizer needs a part or more, no negative rounds, and 1 to 256 entries."
            )


class VectorCodes(NamedTuple):
    """The ``codebooks``, indexed by (subspace, centroid, dimension), and ``rows`` with a ``code`` byte per subspace."""

    codebooks: np.ndarray
    rows: DataFrame


def compress_vectors(
    vectors: DataFrame, config: QuantizerConfig = QuantizerConfig()
) -> VectorCodes:
    """Quantize ``embedding``, returning codebooks and rows of ``vec_id``, ``label``, ``code`` and squared ``error``.

    Codebooks are initialized from the vectors with the smallest ids, and have fewer centroids if there are too few
    vectors. Each iteration assigns every subvector to its nearest centroid (the first on ties) and updates each
    non-empty cluster's centroid to its floored mean. A final assignment pass produces the codes.

    A row is dropped if its vector is null or has a null, NaN or infinite component. Vectors are zero-padded to the
    maximum length, rounded up to a multiple of ``parts``. Null ids sort last and duplicate ids are ordered by vector.
    Duplicate rows are counted separately, extra columns are ignored, and empty input produces no rows or centroids.
    Raises OverflowError if components are large enough for the squared error to overflow 64 bits.
    """
    valid_vectors = vectors.where(
        forall("embedding", lambda value: is_finite(value.cast("double")))
    )
    components = transform(
        "embedding", lambda value: floor(value.cast("double") * config.scale)
    )
    df = materialize(
        valid_vectors.select("vec_id", "label", components.alias("components"))
    )
    codebooks = _init_codebooks(df, config)
    for _ in range(config.rounds):
        df = materialize(_encode_vectors(df, codebooks).drop("error"))
        codebooks = _update_centroids(df, codebooks)
    return VectorCodes(
        codebooks, materialize(_encode_vectors(df, codebooks).drop("components"))
    )


def with_label_errors(codes: DataFrame) -> DataFrame:
    """Add ``label_error``, the total quantization error per label. Null labels form a single group."""
    keyed = codes.withColumn("group", struct("label"))
    totals = keyed.groupBy("group").agg(F.sum("error").alias("label_error"))
    return salted_join(keyed, totals, "group", ["vec_id", "code"], "inner").drop(
        "group"
    )


def _init_codebooks(df: DataFrame, config: QuantizerConfig) -> np.ndarray:
    agg_exprs = (
        F.max(size("components")),
        F.max(array_max("components")),
        F.min(array_min("components")),
    )
    max_dim, *extrema = (value or 0 for value in df.agg(*agg_exprs).first())
    # Differences are at most twice the largest magnitude, and comparisons multiply squared distances by four.
    if 16 * max(map(abs, extrema)) ** 2 * max_dim >= 2**63:
        raise OverflowError(
            "The vectors have components too large for their errors to be exact in 64 bits."
        )
    seed_rows = (
        df.orderBy(asc_nulls_last("vec_id"), "components")
        .limit(config.entries)
        .collect()
    )
    sub_dim = max(1, math.ceil(max_dim / config.parts))
    return _parts(
        RaggedArray.of_lists([row.components for row in seed_rows], np.int64),
        config.parts,
        sub_dim,
    )


def _encode_vectors(df: DataFrame, codebooks: np.ndarray) -> DataFrame:
    """Compute each row's ``code`` and ``error``, warm-starting ball k-means from the existing code if present."""
    n_subspaces, _, sub_dim = codebooks.shape

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            subvectors = _parts(
                RaggedArray.of_arrow(batch["components"]), n_subspaces, sub_dim
            )
            if "code" in batch.column_names:
                assignments = list(
                    map(
                        reassign,
                        subvectors,
                        codebooks,
                        _centroid_indices(batch, n_subspaces),
                    )
                )
            else:
                assignments = list(map(assign, subvectors, codebooks))
            codes = np.stack(
                [assignment.nearest for assignment in assignments], axis=1
            ).astype(np.uint8)
            yield {
                **{column: batch[column] for column in _PASSTHROUGH_COLUMNS},
                "code": RaggedArray.of_lengths(
                    codes.ravel(), np.full(len(batch), n_subspaces)
                ).to_binary(),
                "error": sum(assignment.distances for assignment in assignments),
            }

    return map_batches(
        df,
        encode_batches,
        f"{df.select(*_PASSTHROUGH_COLUMNS).schema.toDDL()}, code binary, error bigint",
    )


def _update_centroids(df: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """Return new codebooks with each non-empty cluster's centroid set to the floored mean of its subvectors."""
    n_subspaces, n_centroids, sub_dim = codebooks.shape

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        sums = np.zeros(codebooks.size, np.int64)
        counts = np.zeros(n_subspaces * n_centroids, np.int64)
        for batch in batches:
            centroid_ids = (
                _centroid_indices(batch, n_subspaces)
                + n_centroids * np.arange(n_subspaces)[:, None]
            ).ravel()
            subvectors = _parts(
                RaggedArray.of_arrow(batch["components"]), n_subspaces, sub_dim
            )
            np.add.at(
                sums,
                (sub_dim * centroid_ids[:, None] + np.arange(sub_dim)).ravel(),
                subvectors.ravel(),
            )
            counts += np.bincount(centroid_ids, minlength=len(counts))
        used_cells = np.flatnonzero(counts.repeat(sub_dim))
        yield {
            "cell": used_cells,
            "total": sums[used_cells],
            "n": counts[used_cells // sub_dim],
        }

    partial_sums = map_batches(
        df.select("components", "code"),
        sum_partition,
        "cell bigint, total bigint, n bigint",
    )
    cells, totals, counts = map(
        np.asarray, partial_sums.groupBy("cell").sum("total", "n").toArrow().columns
    )
    updated_codebooks = codebooks.copy()
    updated_codebooks.flat[cells] = totals // counts
    return updated_codebooks


def _parts(vectors: RaggedArray, n_subspaces: int, sub_dim: int) -> np.ndarray:
    """Zero-pad vectors and split them into subvectors, indexed by (subspace, vector, dimension)."""
    padded = np.zeros((len(vectors), n_subspaces * sub_dim), np.int64)
    padded[np.arange(n_subspaces * sub_dim) < vectors.lengths[:, None]] = vectors.values
    return np.ascontiguousarray(
        padded.reshape(len(vectors), n_subspaces, sub_dim).swapaxes(0, 1)
    )


def _centroid_indices(batch: pa.RecordBatch, n_subspaces: int) -> np.ndarray:
    """Unpack the ``code`` column into centroid indices, indexed by (subspace, row)."""
    return (
        RaggedArray.of_arrow(batch["code"])
        .values.reshape(-1, n_subspaces)
        .T.astype(np.int64, order="C")
    )
