"""A BM25 inverted index with batched block-max WAND search.

See Broder et al., "Efficient query evaluation using a two-level retrieval process", 2003; Ding and Suel,
"Faster top-k document retrieval using block-max indexes", 2011; and, for blocks that are aligned across posting
lists, Dimopoulos, Nepomnyachiy and Suel, "A candidate filtering mechanism for fast top-k query processing", 2013.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from staycast.llm.arrays import RaggedArray, batch_ranges, concat_ranges, run_start_mask

K1, B = 1.2, 0.75
# Posting lists are split into blocks at entry IDs that are multiples of this size.
BLOCK_SIZE = 8
# Candidate generation skips a query's lowest-impact terms, whose upper bounds sum to at most this fraction of the
# threshold. Their posting lists are only probed during scoring.
_WEAK_SHARE = 0.25
# Number of blocks or cursors per batch, which limits memory usage during a search.
_STEP = 1 << 19
_SCORE_TOLERANCE = 1e-9


class CorpusStatistics(NamedTuple):
    """Corpus-wide entry count, mean entry length and document frequency of each term in ``terms``."""

    n_entries: int
    mean_length: float
    terms: np.ndarray
    frequencies: np.ndarray

    def spread(self, terms: np.ndarray) -> np.ndarray:
        """Return the document frequency of each term. All terms must be in the corpus."""
        hash_order = np.argsort(self.terms)
        return self.frequencies[
            hash_order[np.searchsorted(self.terms, terms, sorter=hash_order)]
        ]


class Matches(NamedTuple):
    """Matching (query, entry) pairs and their scores."""

    queries: np.ndarray
    entries: np.ndarray
    scores: np.ndarray


class Bm25Index:
    """An inverted index over entries, each a list of term hashes.

    Scores are normalised by the entry's maximum score, which is that of a query containing all its terms.
    Term IDs are assigned in ascending order of ``bounds``, the upper bound on each term's score contribution.

    ``sufficient`` is a mask over the values of ``entries``, marking terms that must retrieve their entry on their
    own. Scores are then divided by each entry's ``units``, the lowest impact among its marked terms, so that any
    marked term meets a threshold of 1.
    """

    def __init__(
        self,
        entries: RaggedArray,
        statistics: CorpusStatistics,
        sufficient: np.ndarray | None = None,
    ) -> None:
        self.n_entries = len(entries)
        hash_order = np.argsort(statistics.terms)
        self._hashes = statistics.terms[hash_order]
        doc_freqs = statistics.frequencies[hash_order]
        encoded_entries = RaggedArray(
            np.searchsorted(self._hashes, entries.values), entries.offsets
        )
        distinct_terms, term_freqs = encoded_entries.frequencies()
        entry_ids = distinct_terms.owners
        idf = np.log1p((statistics.n_entries - doc_freqs + 0.5) / (doc_freqs + 0.5))
        saturation = K1 * (
            1 - B + B * entries.lengths[entry_ids] / statistics.mean_length
        )
        weights = (
            idf[distinct_terms.values]
            * term_freqs
            * (K1 + 1)
            / (term_freqs + saturation)
        )
        impacts = weights / distinct_terms.sums(weights)[entry_ids]
        self.units = np.ones(self.n_entries)
        if sufficient is not None:
            marked = encoded_entries.where(sufficient)
            postings = np.searchsorted(
                entry_ids << 32 | distinct_terms.values,
                marked.owners << 32 | marked.values,
            )
            np.minimum.at(self.units, marked.owners, impacts[postings])
            impacts /= self.units[entry_ids]

        bounds = np.zeros(len(self._hashes))
        np.maximum.at(bounds, distinct_terms.values, impacts)
        self._numbers = np.argsort(np.argsort(bounds))
        self.bounds = np.sort(bounds)
        terms = self._numbers[distinct_terms.values]
        order = np.lexsort((entry_ids, terms))
        self._entries = entry_ids[order]
        self._impacts = impacts[order]

        self._n_ranges = -(-self.n_entries // BLOCK_SIZE)
        keys = terms[order] * self._n_ranges + self._entries // BLOCK_SIZE
        block_starts = np.flatnonzero(run_start_mask(keys))
        self._block_keys = keys[block_starts]
        self._block_starts = np.append(block_starts, len(keys))
        self._block_ranges = self._block_keys % self._n_ranges
        self._block_maxima = np.maximum.reduceat(self._impacts, block_starts)
        self._list_starts = np.searchsorted(
            self._block_keys, np.arange(len(bounds) + 1) * self._n_ranges
        )

    def term_numbers(self, hashes: np.ndarray) -> np.ndarray:
        """Return the term ID for each hash, or -1 if it is not in the vocabulary."""
        indices = np.minimum(
            np.searchsorted(self._hashes, hashes), len(self._hashes) - 1
        )
        return np.where(self._hashes[indices] == hashes, self._numbers[indices], -1)

    def search(self, queries: RaggedArray, threshold: float) -> Iterator[Matches]:
        """Yield all matches scoring at least ``threshold``. Each query must list distinct term IDs in ascending order."""
        for start, end in batch_ranges(
            queries.sums(np.diff(self._list_starts)[queries.values]), _STEP
        ):
            batch = queries.take(np.arange(start, end))
            query_ids, range_ids = self._live_ranges(
                batch, threshold - _SCORE_TOLERANCE
            )
            for first, last in batch_ranges(batch.lengths[query_ids], _STEP):
                for matches in self._pivot(
                    batch.take(query_ids[first:last]),
                    range_ids[first:last],
                    threshold - _SCORE_TOLERANCE,
                ):
                    yield matches._replace(
                        queries=start + query_ids[first + matches.queries]
                    )

    def _live_ranges(
        self, queries: RaggedArray, threshold: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the candidate (query, entry range) pairs whose score upper bound meets the threshold."""
        term_query_ids = queries.owners
        bounds = self.bounds[queries.values]
        prefix_sums = np.concatenate([[0], np.cumsum(bounds)])
        low_impact = (
            prefix_sums[1:] - prefix_sums[queries.offsets[term_query_ids]]
            <= _WEAK_SHARE * threshold
        )
        terms = queries.values[~low_impact]
        n_blocks = self._list_starts[terms + 1] - self._list_starts[terms]
        blocks = concat_ranges(self._list_starts[terms], n_blocks)
        # Pack the block index into the low bits so that one sort groups the blocks by (query, range) pair.
        block_bits = len(self._block_keys).bit_length()
        pair_keys = (
            np.repeat(term_query_ids[~low_impact] * self._n_ranges, n_blocks)
            + self._block_ranges[blocks]
        )
        sorted_keys = np.sort(pair_keys << block_bits | blocks)
        pair_starts = np.flatnonzero(run_start_mask(sorted_keys >> block_bits))
        block_max_sums = np.add.reduceat(
            self._block_maxima[sorted_keys & ((1 << block_bits) - 1)], pair_starts
        )
        query_ids, range_ids = np.divmod(
            sorted_keys[pair_starts] >> block_bits, self._n_ranges
        )
        is_candidate = (
            block_max_sums + queries.sums(bounds * low_impact)[query_ids] >= threshold
        )
        return query_ids[is_candidate], range_ids[is_candidate]

    def _pivot(
        self, queries: RaggedArray, entry_ranges: np.ndarray, threshold: float
    ) -> Iterator[Matches]:
        """Run WAND on one entry range per query, with one cursor row per query and block maxima as upper bounds."""
        query_ids = queries.owners
        keys = queries.values * self._n_ranges + entry_ranges[query_ids]
        blocks = np.minimum(
            np.searchsorted(self._block_keys, keys), len(self._block_keys) - 1
        )
        has_block = self._block_keys[blocks] == keys
        query_blocks = RaggedArray.of_owners(
            blocks[has_block], query_ids[has_block], len(queries)
        )
        mask = np.arange(query_blocks.lengths.max()) < query_blocks.lengths[:, None]
        (cursors, ends), maxima = np.zeros((2, *mask.shape), np.int64), np.zeros(
            mask.shape
        )
        cursors[mask], ends[mask] = (
            self._block_starts[query_blocks.values],
            self._block_starts[query_blocks.values + 1],
        )
        maxima[mask] = self._block_maxima[query_blocks.values]

        rows = np.arange(len(queries))
        while len(rows):
            entry_ids = self._entries_at(cursors, ends)
            order = np.argsort(entry_ids, axis=1)
            meets_threshold = (
                np.take_along_axis(maxima * (cursors < ends), order, axis=1).cumsum(
                    axis=1
                )
                >= threshold
            )
            pivots = np.take_along_axis(
                entry_ids,
                np.take_along_axis(order, meets_threshold.argmax(axis=1)[:, None], 1),
                1,
            )
            state = rows, cursors, ends, maxima, pivots
            rows, cursors, ends, maxima, pivots = (
                array[meets_threshold[:, -1]] for array in state
            )
            while (before_pivot := self._entries_at(cursors, ends) < pivots).any():
                cursors += before_pivot
            at_pivot = self._entries_at(cursors, ends) == pivots
            scores = (self._impacts.take(cursors, mode="clip") * at_pivot).sum(axis=1)
            cursors += at_pivot
            is_match = scores >= threshold
            yield Matches(rows[is_match], pivots[is_match, 0], scores[is_match])

    def _entries_at(self, cursors: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return np.where(
            cursors < ends, self._entries.take(cursors, mode="clip"), self.n_entries
        )
