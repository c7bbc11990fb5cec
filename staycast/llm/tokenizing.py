"""Text tokenization with ``tokenizers`` or SentencePiece, deduplicating pre-tokens so each is encoded only once."""

from __future__ import annotations

import os
from abc import ABC, abstractmethod
from array import array
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from staycast.llm.arrays import RaggedArray
from staycast.llm.batches import decoded

# Larger batches have more repeated pre-tokens, so they benefit more from deduplication.
ENCODING_BATCH_BYTES = 4 << 20
# Longer pre-tokens rarely repeat and are not worth caching.
SHORT_PRE_TOKEN_BYTES = 32
_CACHE_CAPACITY = 1 << 19
# Letters at or above this code point may compose with adjacent characters.
_ALPHABETS_END = 0x1100

_SPACE = 1
_BREAK = 2
_SOLID = 4
_ALPHANUMERIC = 8
_STOP = 16
# UTF-8 lead bytes of all non-ASCII whitespace characters.
_WHITESPACE_LEAD_BYTES = b"\xc2\xe1\xe2\xe3"
# SentencePiece represents spaces with this marker, so it also treats the marker as a space in its input.
_SPACE_MARKER = "\N{LOWER ONE EIGHTH BLOCK}".encode()
_PROBE_TEXT = "It's 2,024.5 o'clock:  yes!?\n\nNo.\nCafé ÀΣ,\tx\r\n  y \N{NO-BREAK SPACE}z 中文. camelCaseURL end \n"


class PreTokens(NamedTuple):
    """Dictionary-encoded texts: the ``distinct`` pre-tokens and each text's ``positions`` in that dictionary."""

    distinct: pa.Array
    positions: RaggedArray

    @classmethod
    def at(cls, texts: RaggedArray, split_mask: np.ndarray) -> PreTokens:
        """Split at text boundaries and before each byte set in ``split_mask``, whose last flag marks end of input."""
        split_mask[texts.offsets] = True
        boundaries = np.flatnonzero(split_mask)
        encoded = RaggedArray(texts.values, boundaries).to_binary().dictionary_encode()
        return cls(
            encoded.dictionary,
            RaggedArray(
                encoded.indices.to_numpy(), np.searchsorted(boundaries, texts.offsets)
            ),
        )


class TokenIdCache:
    """Cache of packed token ids for up to ``capacity`` short pre-tokens.

    Entries are never evicted, since common pre-tokens tend to be seen first. They are stored in flat arrays, which
    use a fraction of the memory of a dict. Lookups search by hash and compare bytes to rule out collisions.
    """

    def __init__(self, capacity: int = _CACHE_CAPACITY) -> None:
        self._capacity = capacity
        # A sentinel that sorts last and never matches keeps every binary search in bounds.
        self._hashes = np.array([2**64 - 1], np.uint64)
        self._rows = np.zeros(1, np.int32)
        self._pre_tokens = self._ids = pa.nulls(1, pa.binary())

    def recall(self, pre_tokens: pa.Array, hashes: np.ndarray) -> pa.Array:
        """Return the cached token ids for each pre-token, or null on a cache miss."""
        rows = self._rows[np.searchsorted(self._hashes, hashes)]
        return pc.if_else(
            pc.equal(self._pre_tokens.take(rows), pre_tokens),
            self._ids.take(rows),
            None,
        )

    def add(
        self, pre_tokens: pa.Array, hashes: np.ndarray, token_ids: pa.Array
    ) -> None:
        """Cache new short pre-tokens, up to the remaining capacity."""
        free_slots = self._capacity + 1 - len(self._rows)
        new_indices = np.flatnonzero(
            pc.binary_length(pre_tokens).to_numpy() <= SHORT_PRE_TOKEN_BYTES
        )[:free_slots]
        if not len(new_indices):
            return
        new_indices = new_indices[np.argsort(hashes[new_indices])]
        insertion_points = np.searchsorted(self._hashes, hashes[new_indices])
        self._rows = np.insert(
            self._rows, insertion_points, len(self._rows) + np.arange(len(new_indices))
        )
        self._hashes = np.insert(self._hashes, insertion_points, hashes[new_indices])
        self._pre_tokens = pa.concat_arrays(
            [self._pre_tokens, pre_tokens.take(new_indices).cast(pa.binary())]
        )
        self._ids = pa.concat_arrays(
            [self._ids, token_ids.take(new_indices).cast(pa.binary())]
        )


class Encoder(ABC):
    """Base class for tokenizers that never merge across pre-token boundaries.

    The token ids are identical to those from encoding the whole text. A tokenizer is rejected if a probe text
    shows that it uses different boundaries.
    """

    def __init__(self, vocab_size: int) -> None:
        self.dtype = np.dtype("<u2" if vocab_size <= 1 << 16 else "<u4")
        self._known = TokenIdCache()

    @abstractmethod
    def pre_tokens(self, texts: RaggedArray) -> PreTokens:
        """Split UTF-8 texts into pre-tokens."""

    def count(self, pre_tokens: Sequence[bytes]) -> list[int]:
        """Count the tokens in each pre-token."""
        return [len(ids) for ids in self._encode(pre_tokens)]

    def ids(self, pre_tokens: PreTokens, eos_id: int) -> RaggedArray:
        """Return the token ids of each text, with ``eos_id`` appended."""
        token_ids = RaggedArray.of_arrow(
            self._lookup(pre_tokens.distinct).take(pre_tokens.positions.values),
            self.dtype,
        )
        offsets = token_ids.offsets[pre_tokens.positions.offsets]
        return RaggedArray(
            np.insert(token_ids.values, offsets[1:], eos_id),
            offsets + np.arange(len(offsets)),
        )

    def _lookup(self, pre_tokens: pa.Array) -> pa.Array:
        """Return the packed token ids of each distinct pre-token, encoding any cache misses."""
        hashes = RaggedArray.of_arrow(pre_tokens).hashes()
        cached = self._known.recall(pre_tokens, hashes).cast(pa.large_binary())
        is_miss = cached.is_null().to_numpy(zero_copy_only=False)
        misses = pre_tokens.filter(is_miss)
        packed = pa.array(
            (
                array(self.dtype.char, ids).tobytes()
                for ids in self._encode(misses.to_pylist())
            ),
            cached.type,
        )
        self._known.add(misses, hashes[is_miss], packed)
        return pc.replace_with_mask(cached, is_miss, packed)

    @abstractmethod
    def _encode(self, pre_tokens: Sequence[bytes]) -> Iterator[list[int]]:
        """Yield the token ids of each pre-token."""

    def _ids_in_parts(self, probe: str) -> list[int]:
        token_ids = self.ids(
            self.pre_tokens(RaggedArray.of_lists([probe.encode()], np.uint8)), 0
        )
        self._known = TokenIdCache()
        return token_ids.values[:-1].tolist()


class JsonEncoder(Encoder):
    """Encoder for a ``tokenizers`` BPE tokenizer, built from the contents of its JSON file.

    Boundaries are detected on raw bytes: at the last whitespace before a word, and between a word and its
    trailing punctuation. Boundaries that are ambiguous at the byte level are skipped, so a few segments contain
    several pre-tokens, which the library then splits itself.
    """

    def __init__(self, definition: str) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        super().__init__(self._tokenizer.get_vocab_size())
        added_tokens = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        self._kinds = _build_byte_flags(
            bytes(token.encode()[0] for token in added_tokens)
        )
        probe = _PROBE_TEXT + "".join(
            f"a\n\n{token} b  {token}{token}.\n" for token in added_tokens
        )
        self._spelling = _probe_letter_mapping(self._tokenizer)
        expected_ids = self._tokenizer.encode(probe, add_special_tokens=False).ids
        if self._ids_in_parts(probe) != expected_ids:
            self._spelling = {}
            if self._ids_in_parts(probe) != expected_ids:
                raise ValueError(
                    "This tokenizer merges across white space or punctuation, which is not supported."
                )

    def pre_tokens(self, texts: RaggedArray) -> PreTokens:
        flags = self._kinds[texts.values]
        next_flags = np.zeros_like(flags)
        next_flags[:-1] = flags[1:]
        next_flags[texts.offsets[texts.offsets > 0] - 1] = 0
        is_word_start = (flags & (_SPACE | _BREAK) > 0) & (next_flags & _SOLID > 0)
        split_mask = np.append(is_word_start, True)
        split_mask[1:] |= is_word_start & (flags == _BREAK) | (
            flags & _ALPHANUMERIC > 0
        ) & (next_flags & _STOP > 0)
        return PreTokens.at(texts, split_mask)

    def _encode(self, pre_tokens: Sequence[bytes]) -> Iterator[list[int]]:
        """Yield token ids. A plain word is one pre-token, so it goes directly to the model at a third of the cost."""
        tokenize = self._tokenizer.model.tokenize
        letters = frozenset(map(chr, self._spelling)) - {" "}
        for text in map(decoded, pre_tokens):
            if (word := text.removeprefix(" ")) and letters.issuperset(word):
                yield [token.id for token in tokenize(text.translate(self._spelling))]
            else:
                yield self._tokenizer.encode(text, add_special_tokens=False).ids


class SentencePieceEncoder(Encoder):
    """Encoder for a SentencePiece model that prepends a space to each text, built from the serialized model.

    Each pre-token starts with a space and extends to the end of a word. That space is stripped before encoding
    because the model adds it back.
    """

    def __init__(self, definition: bytes) -> None:
        # Import lazily: this optional dependency is only needed for SentencePiece models.
        from sentencepiece import SentencePieceProcessor

        self._model = SentencePieceProcessor(model_proto=definition)
        super().__init__(self._model.vocab_size())
        if self._ids_in_parts(_PROBE_TEXT) != self._model.encode(_PROBE_TEXT):
            raise ValueError(
                "This model merges across words or adds no space before a text, which is not supported."
            )

    def pre_tokens(self, texts: RaggedArray) -> PreTokens:
        nonempty = texts.lengths > 0
        prefixed = RaggedArray.of_lengths(
            np.insert(texts.values, texts.offsets[:-1][nonempty], 0x20),
            texts.lengths + nonempty,
        )
        prev_bytes = prefixed.values[:-1]
        split_mask = np.append(prefixed.values == 0x20, True)
        split_mask[1:-1] &= (prev_bytes != 0x20) & (prev_bytes != _SPACE_MARKER[-1])
        # Keep a trailing space attached to the last word, since the model returns no ids for an empty string.
        split_mask[prefixed.offsets[1:][nonempty] - 1] = False
        return PreTokens.at(prefixed, split_mask)

    def _encode(self, pre_tokens: Sequence[bytes]) -> Iterator[list[int]]:
        return (self._model.encode(decoded(pre_token[1:])) for pre_token in pre_tokens)


@dataclass(frozen=True)
class BroadcastTokenizer:
    """A tokenizer definition broadcast to the executors so they do not need a local copy of the file."""

    kind: type[Encoder]
    definition: Broadcast

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> BroadcastTokenizer:
        """Read a ``tokenizers`` JSON file or a SentencePiece model on the driver and broadcast it."""
        if path.endswith(".json"):
            return cls(
                JsonEncoder,
                spark.sparkContext.broadcast(Path(path).read_text(encoding="utf-8")),
            )
        if path.endswith(".model"):
            return cls(
                SentencePieceEncoder,
                spark.sparkContext.broadcast(Path(path).read_bytes()),
            )
        raise ValueError(
            f"{path} is neither a .json file of the tokenizers library nor a SentencePiece .model."
        )

    @property
    def encoder(self) -> Encoder:
        """The per-process encoder, whose cache is reused across tasks."""
        return _get_encoder(self.kind, self.definition.value)


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise FileNotFoundError(
            f"Name the folder that holds {name}, or set TOKENIZER_DIR."
        )
    return os.path.join(directory, name)


@lru_cache(maxsize=1)
def _get_encoder(kind: type[Encoder], definition: str | bytes) -> Encoder:
    return kind(definition)


def _probe_letter_mapping(tokenizer: Tokenizer) -> dict[int, str]:
    """Probe how normalization and pre-tokenization map a leading space and each letter to the model's input."""

    def pre_tokenize(text: str) -> list[str]:
        text = (
            tokenizer.normalizer.normalize_str(text) if tokenizer.normalizer else text
        )
        return (
            [part for part, _ in tokenizer.pre_tokenizer.pre_tokenize_str(text)]
            if tokenizer.pre_tokenizer
            else []
        )

    probes = {ord(" "): " a"} | {
        code: f"a{chr(code)}a" for code in range(_ALPHABETS_END) if chr(code).isalpha()
    }
    outputs = {code: pre_tokenize(probe) for code, probe in probes.items()}
    return {
        code: parts[0].removesuffix("a").removeprefix("a")
        for code, parts in outputs.items()
        if len(parts) == 1
    }


def _build_byte_flags(added_token_lead_bytes: bytes) -> np.ndarray:
    """Build a lookup table of flags by byte. ``_SOLID`` bytes cannot start whitespace or an added token."""
    flags = np.zeros(256, np.uint8)
    flags[0x21:] = _SOLID
    flags[list(b".,;:!?")] |= _STOP
    flags[[byte for byte in range(128) if chr(byte).isalnum()]] |= _ALPHANUMERIC
    flags[ord(" ")], flags[list(b"\t\n\r")] = _SPACE, _BREAK
    flags[list(_WHITESPACE_LEAD_BYTES + added_token_lead_bytes)] = 0
    return flags
