"""Binary shard format for token ids, readable by a trainer without Spark.

A shard contains the following sections in order, all little-endian:

1. The concatenated token ids of all documents, as unsigned 16- or 32-bit integers. They can be memory-mapped.
2. The document boundaries in that array, Elias-Fano encoded.
3. The ``doc_id`` offsets from the first id, Elias-Fano encoded. Documents with a null id come first and have no entry.
4. A footer: the byte offsets of sections 2 and 3, the first ``doc_id``, the bytes per token id, and ``MAGIC``.
"""

from __future__ import annotations

import struct
from bisect import bisect_left, bisect_right

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem

from staycast.llm.arrays import RaggedArray
from staycast.llm.elias_fano import EliasFano

MAGIC = b"EFTOKS01"
_FOOTER = struct.Struct("<QQqB8s")


class ShardWriter:
    """Streaming writer for a new shard. Documents must be appended in ascending ``doc_id`` order."""

    def __init__(self, uri: str, dtype: np.dtype) -> None:
        file_system, path = FileSystem.from_uri(uri)
        self._file = file_system.open_output_stream(path)
        self._dtype = dtype
        self._doc_ids: list[np.ndarray] = []
        self._lengths: list[np.ndarray] = []
        self.n_docs = self.n_tokens = 0

    def append(self, doc_ids: pa.Array, token_ids: RaggedArray) -> None:
        """Append a batch of documents."""
        self._file.write(token_ids.values.astype(self._dtype, copy=False))
        self._doc_ids.append(doc_ids.drop_null().to_numpy().copy())
        self._lengths.append(token_ids.lengths)
        self.n_docs += len(token_ids)
        self.n_tokens += len(token_ids.values)

    def finish(self) -> tuple[int | None, int | None]:
        """Write the index and footer, close the file, and return the minimum and maximum ``doc_id``."""
        doc_ids = np.concatenate(self._doc_ids)
        min_doc_id, max_doc_id = (
            (int(doc_ids[0]), int(doc_ids[-1])) if len(doc_ids) else (None, None)
        )
        boundaries = EliasFano.encode(
            np.cumsum(np.concatenate([[0], *self._lengths]))
        ).to_bytes()
        index_start = self.n_tokens * self._dtype.itemsize
        with self._file as file:
            file.write(
                boundaries
                + EliasFano.encode((doc_ids - doc_ids[:1]).view(np.uint64)).to_bytes()
            )
            section_offsets = index_start, index_start + len(boundaries)
            file.write(
                _FOOTER.pack(
                    *section_offsets, min_doc_id or 0, self._dtype.itemsize, MAGIC
                )
            )
        return min_doc_id, max_doc_id


class Shard:
    """Shard reader that keeps the compressed index in memory and reads token ids on demand."""

    def __init__(self, uri: str) -> None:
        file_system, path = FileSystem.from_uri(uri)
        self._file = file_system.open_input_file(path)
        footer_start = max(0, self._file.size() - _FOOTER.size)
        footer = self._read(footer_start, self._file.size())
        if len(footer) < _FOOTER.size or not footer.endswith(MAGIC):
            self._file.close()
            raise ValueError(f"{uri} is not a complete token shard.")
        boundaries_start, doc_ids_start, self._first_doc_id, itemsize, _ = (
            _FOOTER.unpack(footer)
        )
        self._dtype = np.dtype(f"<u{itemsize}")
        self.boundaries = EliasFano.from_bytes(
            self._read(boundaries_start, doc_ids_start)
        )
        self._doc_ids = EliasFano.from_bytes(self._read(doc_ids_start, footer_start))
        self._n_nameless = len(self) - len(self._doc_ids)

    def __enter__(self) -> Shard:
        return self

    def __exit__(self, *_: object) -> None:
        self._file.close()

    def __len__(self) -> int:
        return len(self.boundaries) - 1

    def find(self, doc_id: int) -> tuple[int, int]:
        """Return the index range of the documents matching ``doc_id``, or an empty range if there are none."""
        start, stop = (
            search(self._doc_ids, doc_id - self._first_doc_id)
            for search in (bisect_left, bisect_right)
        )
        return self._n_nameless + start, self._n_nameless + stop

    def doc_ids(self, start: int, stop: int) -> list[int | None]:
        """Return the ``doc_id`` of each document in ``[start, stop)``."""
        id_offsets = self._doc_ids.select(
            max(0, start - self._n_nameless), max(0, stop - self._n_nameless)
        ).tolist()
        return [None] * (stop - start - len(id_offsets)) + [
            self._first_doc_id + offset for offset in id_offsets
        ]

    def ids(self, start: int, stop: int) -> RaggedArray:
        """Fetch the token ids of the documents in ``[start, stop)`` with a single read."""
        offsets = self.boundaries.select(start, stop + 1).astype(np.int64)
        itemsize = self._dtype.itemsize
        data = self._read(offsets[0] * itemsize, offsets[-1] * itemsize)
        return RaggedArray(np.frombuffer(data, self._dtype), offsets - offsets[0])

    def _read(self, start: int, end: int) -> bytes:
        return self._file.read_at(end - start, start)
