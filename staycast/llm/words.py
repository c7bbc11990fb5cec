"""Word tokenizers for raw bytes and for Unicode matching that ignores case, punctuation and compatibility forms."""

from __future__ import annotations

import sys
import unicodedata
from functools import cache

import numpy as np

from staycast.llm.arrays import RaggedArray, SpanHasher
from staycast.llm.batches import decoded

_SEPARATOR, _LETTER, _WORD_BY_ITSELF = range(3)
# Code points of kana and Han characters, which are written without spaces.
_CJK_RANGES = ((0x3040, 0x3100), (0x3400, 0xA000), (0x20000, 0x40000))


class TokenizedTexts:
    """Texts tokenized into runs of letters, digits and marks. Each kana or Han character is a separate token."""

    def __init__(self, texts: RaggedArray) -> None:
        normalized = [
            unicodedata.normalize("NFKC", decoded(text)).casefold() + " "
            for text in texts
        ]
        code_points = np.frombuffer("".join(normalized).encode("utf-32-le"), np.uint32)
        char_classes = _build_char_class_table()[code_points]
        continues_token = np.zeros(len(code_points) + 1, bool)
        continues_token[1:-1] = (char_classes[:-1] == _LETTER) & (
            char_classes[1:] == _LETTER
        )
        in_token = char_classes != _SEPARATOR
        self.starts = np.flatnonzero(in_token & ~continues_token[:-1])
        self.lengths = np.flatnonzero(in_token & ~continues_token[1:]) + 1 - self.starts
        self.offsets = np.searchsorted(
            self.starts, np.cumsum([0, *map(len, normalized)])
        )
        self._hash = SpanHasher(code_points)

    def hashes(self) -> RaggedArray:
        """Return the 64-bit token hashes of each text, in token order."""
        return RaggedArray(
            self._hash(self.starts, self.starts + self.lengths).view(np.int64),
            self.offsets,
        )

    def stem_hashes(self, length: int) -> RaggedArray:
        """Hash the first ``length`` characters of each token in each text, skipping shorter tokens."""
        token_indices = np.flatnonzero(self.lengths >= length)
        starts = self.starts[token_indices]
        # Invert the bits so that a stem does not collide with a full token of the same spelling.
        return RaggedArray(
            ~self._hash(starts, starts + length).view(np.int64),
            np.searchsorted(token_indices, self.offsets),
        )


def tokenize_bytes(
    texts: RaggedArray, translation_table: bytes
) -> tuple[RaggedArray, np.ndarray]:
    """Return the tokens, each with one trailing space, and the index of each token's source text.

    ``translation_table`` maps each of the 256 byte values to its replacement. Bytes mapped to a space are delimiters.
    """
    terminated = np.insert(texts.values, texts.offsets[1:], ord(" "))
    normalized = np.frombuffer(
        terminated.tobytes().translate(translation_table), np.uint8
    )
    in_token = normalized != ord(" ")
    boundaries = np.flatnonzero(np.diff(in_token, prepend=False))
    starts, ends = boundaries[::2], boundaries[1::2]
    in_token[ends] = True
    n_tokens = np.diff(np.searchsorted(ends, texts.offsets + np.arange(len(texts) + 1)))
    return RaggedArray.of_lengths(normalized[in_token], ends - starts + 1), np.repeat(
        np.arange(len(texts)), n_tokens
    )


@cache
def _build_char_class_table() -> np.ndarray:
    categories = map(unicodedata.category, map(chr, range(sys.maxunicode + 1)))
    char_classes = np.fromiter(
        (_LETTER if category[0] in "LNM" else _SEPARATOR for category in categories),
        np.uint8,
    )
    for start, end in _CJK_RANGES:
        char_classes[start:end][char_classes[start:end] == _LETTER] = _WORD_BY_ITSELF
    return char_classes
