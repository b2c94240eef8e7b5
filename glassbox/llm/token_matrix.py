"""Binary id matrices for training, packed by best-fit decreasing.

A segment tree over free capacities finds the fullest window that still takes a
piece. Pieces are never cut except where a document is longer than a window,
and then losslessly: laying its pieces end to end gives the document back.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame

from .frames import per_worker
from .tokens import WordEncoder

MATRIX_SCHEMA = (
    "sequence_id bigint, n_tokens int, ids binary, position_ids binary, cu_seqlens array<int>, "
    "doc_ids array<bigint>, doc_starts array<bigint>"
)
#: Pieces packed together; bounds a task's memory.
GROUP_PIECES = 4096


class FreeSpace:
    """Windows by free capacity: a segment tree of counts over 0..capacity."""

    def __init__(self, capacity: int):
        self.leaves = 1 << capacity.bit_length()
        self.count = [0] * (2 * self.leaves)
        self.windows: list[list[int]] = [[] for _ in range(capacity + 1)]

    def add(self, window: int, free: int) -> None:
        self.windows[free].append(window)
        self._change(free, 1)

    def _change(self, free: int, by: int) -> None:
        node = free + self.leaves
        while node:
            self.count[node] += by
            node >>= 1

    def take(self, size: int) -> tuple[int, int] | None:
        """Remove and return (window, free) with the least free capacity >= ``size``."""
        node = size + self.leaves
        if not self.count[node]:
            while node > 1 and (node & 1 or not self.count[node + 1]):
                node >>= 1
            if node <= 1:
                return None
            node += 1
            while node < self.leaves:
                node = 2 * node if self.count[2 * node] else 2 * node + 1
        free = node - self.leaves
        self._change(free, -1)
        return self.windows[free].pop(), free


def best_fit_decreasing(sizes: list[int], capacity: int) -> list[list[int]]:
    """Item numbers per window, no window over ``capacity``."""
    windows: list[list[int]] = []
    space = FreeSpace(capacity)
    for item in sorted(range(len(sizes)), key=lambda i: (-sizes[i], i)):
        found = space.take(sizes[item])
        if found is None:
            found = len(windows), capacity
            windows.append([])
        windows[found[0]].append(item)
        space.add(found[0], found[1] - sizes[item])
    return windows


def token_matrices(
    docs: DataFrame, tokenizer_path: str, capacity: int = 2048, end_id: int = 1, pad_id: int = 0
) -> DataFrame:
    """One row per training window, ready to be stacked into an id matrix.

    ``ids`` holds ``capacity`` little-endian unsigned 16-bit ids (32-bit where the
    vocabulary needs them), padded with ``pad_id`` after ``n_tokens``;
    ``position_ids`` has as many 32-bit positions that start again at 0 with each
    piece and in the padding; ``cu_seqlens`` holds 0 and the running end of each
    piece. ``doc_ids`` and ``doc_starts`` name each piece's document and the
    document's tokens before it. A null or empty text is its end token alone.
    Equal or null doc_ids are packed like any other. An empty table gives an
    empty result.
    """
    import pyarrow as pa

    ending = int(end_id).to_bytes(4, "little")
    names = ["sequence_id", "n_tokens", "ids", "position_ids", "cu_seqlens", "doc_ids", "doc_starts"]
    types = [pa.int64(), pa.int32(), pa.binary(), pa.binary(), pa.list_(pa.int32()), pa.list_(pa.int64()), pa.list_(pa.int64())]

    def write(batches):
        from pyspark import TaskContext

        encoder = per_worker("encoder:" + tokenizer_path, lambda: WordEncoder(tokenizer_path))
        kind = "<u2" if max(len(encoder.ends_word), end_id + 1, pad_id + 1) <= 1 << 16 else "<u4"
        sequence = TaskContext.get().partitionId() << 33

        def matrix(pieces):
            nonlocal sequence
            rows = []
            for window in best_fit_decreasing([len(p[2]) for p in pieces], capacity):
                ids, positions = np.full(capacity, pad_id, kind), np.zeros(capacity, "<u4")
                ends = [0]
                for i in window:
                    piece, at = pieces[i][2], ends[-1]
                    ids[at : at + len(piece)] = piece
                    positions[at : at + len(piece)] = np.arange(len(piece))
                    ends.append(at + len(piece))
                positions[ends[-1] :] = np.arange(capacity - ends[-1])
                rows.append(
                    (sequence, ends[-1], ids.tobytes(), positions.tobytes(), ends, [pieces[i][0] for i in window], [pieces[i][1] for i in window])
                )
                sequence += 1
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

        pieces = []
        for doc_id, ids in encoder.encode_batches(batches):
            tokens = np.frombuffer(ids + ending, "<u4")
            for start in range(0, len(tokens), capacity):
                pieces.append((doc_id, start, tokens[start : start + capacity]))
                if len(pieces) == GROUP_PIECES:
                    yield matrix(pieces)
                    pieces = []
        if pieces:
            yield matrix(pieces)

    return docs.selectExpr("cast(doc_id as bigint) doc_id", "cast(text as string) text").mapInArrow(write, MATRIX_SCHEMA)
