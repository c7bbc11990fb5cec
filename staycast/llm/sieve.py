"""A size-bounded broadcast Bloom filter for dropping non-matching rows before a shuffle."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

# 16 MB, which gives a false positive rate of about 1 in 70 at eight million members.
MAX_WORDS = 1 << 21
_MEMBERS_PER_WORD = 4


@dataclass(frozen=True)
class BloomFilter:
    """A blocked Bloom filter over 64-bit hashes that sets two bits in a single word per member.

    Its size is capped at ``MAX_WORDS``. Larger sets raise the false positive rate but never cause false negatives,
    so downstream steps must do their own exact matching.
    """

    words: Broadcast

    @classmethod
    def of(cls, members: DataFrame, n_members: int) -> BloomFilter:
        """Build a filter from a single-column DataFrame of about ``n_members`` hashes."""
        n_words = min(1 << (n_members // _MEMBERS_PER_WORD).bit_length(), MAX_WORDS)
        bitmask = expr(
            "bit_or(shiftleft(1L, int(member & 63)) | shiftleft(1L, int(member >> 6 & 63)))"
        )
        nonzero_words = (
            members.toDF("member")
            .groupBy(expr(f"member >> 12 & {n_words - 1}"))
            .agg(bitmask)
            .toArrow()
        )
        words = np.zeros(n_words, np.int64)
        words[nonzero_words[0].to_numpy()] = nonzero_words[1].to_numpy()
        return cls(members.sparkSession.sparkContext.broadcast(words))

    @property
    def is_full(self) -> bool:
        """Whether the filter has reached its size limit and may have a high false positive rate."""
        return len(self.words.value) == MAX_WORDS

    def passes(self, hashes: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the signed hashes that may be in the set."""
        words = self.words.value[hashes >> 12 & len(self.words.value) - 1]
        return (words >> (hashes & 63) & words >> (hashes >> 6 & 63) & 1).astype(bool)
