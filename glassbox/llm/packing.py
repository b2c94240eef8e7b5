"""Packing documents into training sequences by multiway differencing.

Karmarkar-Karp differencing starts with one partial partition per item and
merges the two most uneven ones, the largest window of one meeting the smallest
of the other, until a single near-equal partition remains. Each task packs the
documents it has read, so no text is shuffled and memory stays at one group of
windows plus one document.
"""

from __future__ import annotations

import heapq
import zlib
from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from .frames import per_worker
from .tokens import WordEncoder

#: Windows balanced against each other at a time.
GROUP_WINDOWS = 16

PIECES = StructType(
    [
        StructField(name, LongType())
        for name in ("doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")
    ]
    + [StructField("padded_length", IntegerType())]
)


def difference(sizes: list[int], windows: int) -> list[list[int]]:
    """Deal item numbers into ``windows`` lists with near-equal total size."""
    if not sizes:
        return [[] for _ in range(windows)]
    heap = []
    for item, size in enumerate(sizes):
        parts = [(size, [item])] + [(0, []) for _ in range(windows - 1)]
        heap.append((-size if windows > 1 else 0, item, parts))
    heapq.heapify(heap)
    while len(heap) > 1:
        _, order, a = heapq.heappop(heap)
        _, _, b = heapq.heappop(heap)
        merged = sorted(
            ((x + y, i + j) for (x, i), (y, j) in zip(a, reversed(b))), key=lambda p: p[0], reverse=True
        )
        heapq.heappush(heap, (merged[-1][0] - merged[0][0], order, merged))
    return [items for _, items in heap[0][2]]


def pack_windows(sizes: list[int], capacity: int, cut: bool = True) -> list[list[tuple[int, int, int]]]:
    """Pack items of at most ``capacity`` into windows as (item, start, length).

    The count of windows starts at the fewest that could hold everything and
    rises whenever a window is over capacity. With ``cut``, what hangs over is
    first cut off and moved to windows with room, which always suffices.
    """
    count = max(1, -(-sum(sizes) // capacity))
    while True:
        dealt = difference(sizes, count)
        windows = [[(i, 0, sizes[i]) for i in items] for items in dealt]
        totals = [sum(sizes[i] for i in items) for items in dealt]
        if max(totals) <= capacity:
            return [w for w in windows if w]
        if cut:
            break
        count += 1
    over = []
    for window, total in zip(windows, totals):
        while total > capacity:
            item, start, length = window.pop()
            keep = max(0, length - (total - capacity))
            if keep:
                window.append((item, start, keep))
            over.append((item, start + keep, length - keep))
            total -= length - keep
    for window in windows:
        room = capacity - sum(length for _, _, length in window)
        while room and over:
            item, start, length = over.pop()
            taken = min(room, length)
            window.append((item, start, taken))
            if taken < length:
                over.append((item, start + taken, length - taken))
            room -= taken
    return [w for w in windows if w]


def packed_pieces(documents: Iterator[tuple], capacity: int, cut: bool = True) -> Iterator[list[tuple]]:
    """Sequences, each a list of (doc_id, ids, start, length), for (doc_id, ids) pairs.

    ``ids`` are little-endian 32-bit bytes. Texts longer than a window fill whole
    windows of their own first; the rest is balanced ``GROUP_WINDOWS`` at a time.
    """
    group, held, full = [], 0, GROUP_WINDOWS * capacity

    def balanced():
        for window in pack_windows([g[3] for g in group], capacity, cut):
            yield [(group[i][0], group[i][1], group[i][2] + start, length) for i, start, length in window]

    for doc_id, ids in documents:
        start, left = 0, len(ids) // 4
        while left >= capacity:
            yield [(doc_id, ids, start, capacity)]
            start, left = start + capacity, left - capacity
        if not left:
            continue
        if held + left > full:
            room = full - held if cut else 0
            if room:
                group.append((doc_id, ids, start, room))
            yield from balanced()
            group, held, start, left = [], 0, start + room, left - room
        group.append((doc_id, ids, start, left))
        held += left
    if group:
        yield from balanced()


def pack_documents(
    docs: DataFrame, tokenizer_path: str, capacity: int = 2048, end_id: int = 1, cut: bool = True
) -> DataFrame:
    """One row per piece of a document in a training sequence.

    A document's tokens are its text's ids and then ``end_id``; a null or empty
    text has only the latter. ``start`` counts the document's tokens before the
    piece, ``offset`` those before it in its sequence, ``ids_crc32`` is the
    checksum of the piece's ids as little-endian unsigned 32-bit numbers, and
    ``padded_length`` what the sequence takes once padded (a power of two needs
    none). Rows with equal or null ids are packed like any other, each on its
    own. An empty table gives an empty result. Other columns are ignored.
    """
    import pyarrow as pa

    ending = int(end_id).to_bytes(4, "little")
    names = PIECES.names

    def pack(batches):
        from pyspark import TaskContext

        encoder = per_worker("encoder:" + tokenizer_path, lambda: WordEncoder(tokenizer_path))
        sequence = TaskContext.get().partitionId() << 33

        documents = ((doc_id, ids + ending) for doc_id, ids in encoder.encode_batches(batches))
        rows = []
        for pieces in packed_pieces(documents, capacity, cut):
            offset, total = 0, sum(p[3] for p in pieces)
            padded = total if total & (total - 1) == 0 else capacity
            for doc_id, ids, start, length in pieces:
                crc = zlib.crc32(ids[4 * start : 4 * (start + length)])
                rows.append((doc_id, start, length, crc, len(ids) // 4, sequence, offset, padded))
                offset += length
            sequence += 1
            if len(rows) >= 20_000:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)
                rows = []
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

    types = [pa.int64()] * 7 + [pa.int32()]
    return docs.selectExpr("cast(doc_id as bigint) doc_id", "cast(text as string) text").mapInArrow(pack, PIECES)
