"""Inverted lists in packed blocks.

A corpus has far more (hash, document) postings than Spark should carry as rows.  Here the postings of
a few thousand documents travel as one row per index block: sorted hashes, each with the number of its document
in a short list.  A posting's block follows from its hash, which is uniform, so
blocks fill evenly, and there are as many as the corpus needs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

PACKED = "block int, docs binary, keys binary, owners binary"


def planes(values: np.ndarray) -> bytes:
    """Bytes of equal weight side by side: the high ones of sorted hashes hardly change, and compress."""
    return values.view(np.uint8).reshape(-1, values.itemsize).T.tobytes()


def from_planes(data: pa.Scalar, kind) -> np.ndarray:
    """The values that ``planes`` took apart."""
    raw = np.frombuffer(data.as_buffer(), np.uint8)
    return np.ascontiguousarray(raw.reshape(np.dtype(kind).itemsize, -1).T).view(kind).ravel()


class Pile:
    """Postings on their way to ``blocks`` index blocks, sent off once there are more than ``most``."""

    def __init__(self, blocks: int, most: int):
        self.most = most
        self.n_blocks = blocks
        self._clear()

    def _clear(self) -> None:
        self.ids: list[int] = []
        self.keys: list[np.ndarray] = []
        self.held = 0

    def add(self, doc: int, keys: np.ndarray) -> None:
        """Post ``doc`` under every one of ``keys``."""
        self.ids.append(doc)
        self.keys.append(keys.copy())
        self.held += len(keys)

    def full(self) -> Iterator[pa.RecordBatch]:
        """What there is, once it is enough to send."""
        if self.held > self.most or len(self.ids) == 65_535:
            yield from self.rest()

    def rest(self) -> Iterator[pa.RecordBatch]:
        """What there is."""
        if self.held:
            keys, ids = np.concatenate(self.keys), np.array(self.ids, np.int64)
            owners = np.repeat(np.arange(len(ids), dtype=np.uint16), [len(k) for k in self.keys])
            order = np.argsort(keys)  # blocks are ranges of keys
            keys, owners = keys[order], owners[order]
            blocks = block_of(keys, self.n_blocks)
            heads = np.flatnonzero(np.append(True, blocks[1:] != blocks[:-1]))
            for i, j in zip(heads.tolist(), [*heads[1:].tolist(), len(keys)]):
                there, numbers = np.unique(owners[i:j], return_inverse=True)  # a row names its own documents alone, however many blocks there are
                columns = [ids[there].tobytes(), planes(keys[i:j]), planes(numbers.astype(np.uint16))]
                yield pa.RecordBatch.from_arrays([pa.array(blocks[i : i + 1]), *(pa.array([c], pa.binary()) for c in columns)], ["block", "docs", "keys", "owners"])
        self._clear()


def block_of(hashes: np.ndarray, blocks: int) -> np.ndarray:
    """Which of ``blocks`` equal ranges of hashes each one falls into."""
    return ((hashes >> np.uint64(32)) * np.uint64(blocks) >> np.uint64(32)).astype(np.int32)


def unpack(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """The documents and keys of all postings in packed rows."""
    docs = [np.frombuffer(d.as_buffer(), np.int64)[from_planes(o, np.uint16)] for d, o in zip(table.column("docs"), table.column("owners"))]
    keys = [from_planes(k, np.uint64) for k in table.column("keys")]
    return np.concatenate(docs or [np.zeros(0, np.int64)]), np.concatenate(keys or [np.zeros(0, np.uint64)])
