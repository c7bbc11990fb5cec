"""A run-length Burrows-Wheeler transform (BWT) index that samples the suffix array only at run boundaries.

Its size scales with the number of runs, which is small for repetitive text. See Gagie, Navarro and Prezza,
"Optimal-time text indexing in BWT-runs bounded space", 2018, and, for matching statistics from the sampled
run boundaries, Bannai, Gagie and I, "Refining the r-index", 2020.
"""

from __future__ import annotations

import numpy as np
import pyarrow.compute as pc

from staycast.llm.arrays import RaggedArray, concat_ranges, run_start_mask

# Two ranks and a position are packed into one 64-bit sort key.
_POSITION_BITS = 21
MAX_SYMBOLS = (1 << _POSITION_BITS) - 256


class RunIndex:
    """An r-index over byte strings. Each string ends in a unique separator, so matches never span strings.

    A row is a suffix in sorted order, and a run is a range of rows whose suffixes are preceded by the same symbol.
    For each run, ``heads`` and ``tails`` hold its first and last row, ``head_samples`` and ``tail_samples`` hold the
    positions of the symbols preceding those two suffixes, and ``targets`` holds the LF mapping (one backward
    step) of its first row.
    """

    def __init__(self, strings: RaggedArray) -> None:
        if len(strings.values) + len(strings) > MAX_SYMBOLS:
            raise ValueError(
                f"One index holds at most {MAX_SYMBOLS} bytes and separators."
            )
        self.strings = strings
        self._symbols = _insert_separators(strings)
        bwt_positions = _sorted_suffixes(strings) - 1
        bwt = self._symbols[bwt_positions]
        is_run_start = run_start_mask(bwt)
        self._head_bits = np.packbits(
            np.pad(is_run_start, (0, -len(is_run_start) % 64)), bitorder="little"
        ).view("<u8")
        self._heads_up_to = np.cumsum(np.bitwise_count(self._head_bits), dtype=np.int64)
        self.heads = np.flatnonzero(is_run_start)
        self.tails = np.append(self.heads[1:], len(bwt)) - 1
        self.head_samples, self.tail_samples = (
            bwt_positions[self.heads],
            bwt_positions[self.tails],
        )
        self._by_symbol = np.argsort(
            bwt[self.heads].astype(np.min_scalar_type(bwt.max())), kind="stable"
        )
        run_lengths = (self.tails - self.heads + 1)[self._by_symbol]
        self.targets = np.empty_like(self.heads)
        self.targets[self._by_symbol] = np.cumsum(run_lengths) - run_lengths

    def matching_statistics(self) -> np.ndarray:
        """Return, for each byte, the length of the longest substring starting there that also occurs elsewhere.

        All strings are traversed backwards in lockstep. The longest match is the longest common prefix (LCP) with the
        suffix in the row above or below. Within a run that neighbour is preceded by the same symbol, so the LCP grows
        by one. At a run boundary the neighbour changes, and the new LCP is computed from the samples.
        """
        head_lcp, tail_lcp = np.zeros((2, len(self.heads)), np.int64)
        upper = self._by_symbol[:-1]
        lower = self._by_symbol[1:]
        tail_lcp[upper] = head_lcp[lower] = self._common_length(
            self.tail_samples[upper], self.head_samples[lower]
        )

        lengths = self.strings.lengths
        match_lengths = np.zeros(len(self.strings.values), np.int64)
        rows = np.argsort(-lengths)
        ends = self.strings.offsets[rows + 1]
        lcp_above = np.zeros_like(rows)
        lcp_below = np.zeros_like(rows)
        active_counts = len(rows) - np.cumsum(np.bincount(lengths))[:-1]
        for step, n_active in enumerate(active_counts.tolist(), start=1):
            rows = rows[:n_active]
            runs = self._runs_of(rows)
            offset_in_run = rows - self.heads[runs]
            lcp_above = np.where(
                offset_in_run == 0, head_lcp[runs], lcp_above[:n_active] + 1
            )
            lcp_below = np.where(
                rows == self.tails[runs], tail_lcp[runs], lcp_below[:n_active] + 1
            )
            rows = self.targets[runs] + offset_in_run
            match_lengths[ends[:n_active] - step] = np.maximum(lcp_above, lcp_below)
        return match_lengths

    def _runs_of(self, rows: np.ndarray) -> np.ndarray:
        """Return the run index of each row, using a rank query on the bit vector of run heads."""
        word_indices = rows >> 6
        higher_bits = self._head_bits[word_indices] >> (rows & 63).view(np.uint64) >> 1
        return self._heads_up_to[word_indices] - np.bitwise_count(higher_bits) - 1

    def _common_length(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        lengths = np.zeros(len(left), np.int64)
        active = np.arange(len(left))
        while len(active):
            is_match = self._symbols[left] == self._symbols[right]
            active = active[is_match]
            left = left[is_match] + 1
            right = right[is_match] + 1
            lengths[active] += 1
        return lengths


def _insert_separators(strings: RaggedArray) -> np.ndarray:
    return np.insert(
        strings.values.astype(np.int32) + len(strings),
        strings.offsets[1:],
        np.arange(len(strings)),
    )


def _sorted_suffixes(strings: RaggedArray) -> np.ndarray:
    """Build the suffix array of separated strings. Adjacent duplicates are sorted once, as their suffixes stay adjacent."""
    texts = strings.to_binary()
    group_starts = np.flatnonzero(
        np.append(
            True, pc.not_equal(texts[1:], texts[:-1]).to_numpy(zero_copy_only=False)
        )
    )
    distinct = strings.take(group_starts)
    order = suffix_array(_insert_separators(distinct))
    sizes = distinct.lengths + 1
    group_ids = np.repeat(np.arange(len(distinct)), sizes)[order]
    shifts = strings.offsets[group_starts] + group_starts - (np.cumsum(sizes) - sizes)
    counts = np.diff(group_starts, append=len(strings))[group_ids]
    return (order + shifts[group_ids]).repeat(counts) + sizes[group_ids].repeat(
        counts
    ) * concat_ranges(0 * counts, counts)


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling. The last symbol must be unique.

    Each round sorts only the suffixes that are still tied.
    """
    ranks = symbols.astype(np.int64)
    order = np.arange(len(symbols))
    tied = order.copy()
    rows = order.copy()
    prefix_length = 1
    while len(tied):
        rank_pairs = ranks[tied] << _POSITION_BITS | ranks.take(
            tied + prefix_length, mode="clip"
        )
        keys = np.sort(rank_pairs << _POSITION_BITS | tied)
        order[rows] = tied = keys & ((1 << _POSITION_BITS) - 1)
        is_group_start = run_start_mask(keys >> _POSITION_BITS)
        ranks[tied] = np.maximum.accumulate(rows * is_group_start)
        still_tied = ~(is_group_start & np.append(is_group_start[1:], True))
        tied = tied[still_tied]
        rows = rows[still_tied]
        prefix_length = 2 * prefix_length
    return order
