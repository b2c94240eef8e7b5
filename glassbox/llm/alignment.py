"""Aligning the tokens of two tokenizers over the same bytes.

Both token streams are sorted lists of end offsets, so aligning them is a merge.
Diagonals across the merge, each found by binary search, cut it into pieces of equal
work that need nothing from each other. A piece gives out the ends that both streams
share in it; put together, they cut the streams into groups, which may span pieces.
"""

from __future__ import annotations

import re

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .frames import per_worker, text_or_empty

#: Steps of the merge in one piece.
PIECE_STEPS = 1 << 16
#: Aligned words that a worker keeps, per generation; it holds two.
_MAX_WORDS = 60_000
#: Rows aligned or scored at a time: their links need far more memory than their texts.
_SLICE_ROWS = 200
#: White space next to a space: there the words of a text are not cut apart.
_LOOSE = re.compile(r"\A | (?:\s|\Z)")
_WIDTH = 8

COLUMNS = "doc_id bigint, n_a bigint, n_b bigint, groups string, links array<bigint>"


def diagonal_cuts(a: np.ndarray, b: np.ndarray, steps: int) -> tuple[np.ndarray, np.ndarray]:
    """Where the merge of two sorted arrays stands after every ``steps`` steps: how
    many entries it has taken of each. Of equal entries it takes ``a``'s first. The
    diagonals are searched together, each for itself."""
    diagonal = np.append(np.arange(0, len(a) + len(b), steps), len(a) + len(b))
    low, high = np.maximum(diagonal - len(b), 0), np.minimum(diagonal, len(a))
    while (searching := low < high).any():
        middle = (low + high) // 2
        taken = searching.copy()
        taken[searching] = a[middle[searching]] <= b[(diagonal - middle - 1)[searching]]
        low = np.where(taken, middle + 1, low)
        high = np.where(searching & ~taken, middle, high)
    return low, diagonal - low


def shared_ends(a: np.ndarray, b: np.ndarray, steps: int = PIECE_STEPS) -> tuple[np.ndarray, np.ndarray]:
    """The places in ``a`` and in ``b`` of every end that both have."""
    cuts_a, cuts_b = (cuts.tolist() for cuts in diagonal_cuts(a, b, steps))
    found_a, found_b = [], []
    for a0, a1, b0, b1 in zip(cuts_a, cuts_a[1:], cuts_b, cuts_b[1:]):
        a0 = max(a0 - 1, 0)  # its partner may be the first end of this piece
        if a0 == a1 or b0 == b1:
            continue
        place = np.searchsorted(a[a0:a1], b[b0:b1])
        place[place == a1 - a0] = 0
        same = np.flatnonzero(a[a0 + place] == b[b0:b1])
        found_a.append(a0 + place[same])
        found_b.append(b0 + same)
    if not found_a:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    return np.concatenate(found_a), np.concatenate(found_b)


class TokenTable:
    """The bytes, lengths and written ids of a vocabulary."""

    def __init__(self, tokens: list[bytes]):
        self.tokens = tokens
        self.sizes = np.array([len(t) for t in tokens], np.int64)
        self.written = {mark: np.array([f"{i}{mark}".encode() for i in range(len(tokens))], f"S{_WIDTH}") for mark in ",|;"}

    def spells(self, ids: list[int], data: bytes) -> bool:
        return b"".join(map(self.tokens.__getitem__, ids)) == data


def byte_level_bytes(tokens: list[str]) -> list[bytes]:
    """Tokens of a byte-level vocabulary as bytes. Its letters stand for themselves
    where a byte is a printable character, else for the next number after 255."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    other = [b for b in range(256) if b not in printable]
    byte = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(other)}
    return [bytes(byte[c] for c in t) if all(c in byte for c in t) else t.encode() for t in tokens]


class Aligner:
    """Aligns a byte-level BPE file of ``tokenizers`` with a ``sentencepiece`` model.

    A result is (groups, links, tokens of A, tokens of B): ``groups`` has the ids as
    ``a1,a2|b1;a3|b2``, ``links`` packs the pairs that end together as A's id times
    2**32 plus B's. Texts without tokens give None. Where a space can only start a
    token, unless white space follows it, words between single spaces align alike
    wherever they stand, and a dictionary of aligned words saves most of the work.
    """

    def __init__(self, path_a: str, path_b: str):
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        self.a, self.b = Tokenizer.from_file(path_a), SentencePieceProcessor(model_file=path_b)
        self.a.encode_special_tokens = True
        self.table_a = TokenTable(byte_level_bytes([self.a.id_to_token(i) or "" for i in range(self.a.get_vocab_size())]))
        pieces = [(self.b.id_to_piece(i), self.b.is_byte(i)) for i in range(self.b.get_piece_size())]
        self.table_b = TokenTable([bytes([int(p[3:5], 16)]) if byte else p.replace("▁", " ").encode() for p, byte in pieces])
        inner = [t.decode("utf-8", "replace") for table in (self.table_a, self.table_b) for t in table.tokens if b" " in t.lstrip(b" ")]
        self.by_word = all(map(str.isspace, inner))
        self.words: dict[str, tuple | None] = {}
        self.older: dict[str, tuple | None] = {}

    def align(self, text: str, ends: np.ndarray | None = None) -> list[tuple] | None:
        """Align a whole text; ``ends`` (byte offsets, its space included) cut the
        result into that of its parts."""
        data = b" " + text.encode()
        ids_a, ids_b = self.a.encode_batch_fast([" " + text], add_special_tokens=False)[0].ids, self.b.encode(text)
        if len(data) == 1 or not self.table_a.spells(ids_a, data) or not self.table_b.spells(ids_b, data):
            return None
        a, b = np.array(ids_a), np.array(ids_b)
        ends_a, ends_b = np.cumsum(self.table_a.sizes[a]), np.cumsum(self.table_b.sizes[b])
        last_a, last_b = shared_ends(ends_a, ends_b)
        links = (a[last_a] << 32 | b[last_b]).astype("<i8").tobytes()
        # All ids in the order written: A's of a group, then B's.
        before = np.concatenate([[0], last_b + 1])[np.searchsorted(last_a, np.arange(len(a)))]
        through = last_a[np.searchsorted(last_b, np.arange(len(b)))] + 1
        cells = np.empty(len(a) + len(b), f"S{_WIDTH}")
        place_a, place_b = np.arange(len(a)) + before, np.arange(len(b)) + through
        cells[place_a], cells[place_b] = self.table_a.written[","][a], self.table_b.written[","][b]
        cells[place_a[last_a]], cells[place_b[last_b]] = self.table_a.written["|"][a[last_a]], self.table_b.written[";"][b[last_b]]
        letters = cells.view(np.uint8).reshape(-1, _WIDTH)
        used = letters != 0
        groups = letters[used].tobytes()
        if ends is None:
            return [(groups[:-1], links, len(a), len(b))]
        cut = np.searchsorted(ends_a[last_a], ends)  # the last group of each part
        stops = np.cumsum(used.sum(axis=1))[place_b[last_b[cut]]].tolist()
        upto_a, upto_b = last_a[cut] + 1, last_b[cut] + 1
        sizes = zip([0, *stops], stops, [0, *(8 * cut + 8).tolist()], (8 * cut + 8).tolist(), np.diff(upto_a, prepend=0).tolist(), np.diff(upto_b, prepend=0).tolist())
        return [(groups[g0 : g1 - 1], links[l0:l1], n_a, n_b) for g0, g1, l0, l1, n_a, n_b in sizes]

    def _learn(self, words: list[str]) -> None:
        """Align unseen words as one text, or each alone if they do not spell it."""
        for at in range(0, len(words), 20_000):
            part = words[at : at + 20_000]
            ends = np.cumsum([len(w.encode()) + 1 for w in part])
            found = self.align(" ".join(part), ends)
            self.words.update(zip(part, found or [(self.align(w) or [None])[0] for w in part]))

    def aligned(self, texts: list[str]) -> list[tuple | None]:
        if len(self.words) > _MAX_WORDS:
            self.older, self.words = self.words, {}
        direct = [not self.by_word or bool(_LOOSE.search(t)) for t in texts]
        parts = [[] if alone or not t else t.split(" ") for t, alone in zip(texts, direct)]
        unseen = set().union(*parts).difference(self.words)
        known = unseen.intersection(self.older)
        self.words.update((w, self.older[w]) for w in known)
        self._learn(sorted(unseen - known))
        out = []
        for text, alone, words in zip(texts, direct, parts):
            if alone:
                out.append((self.align(text) or [None])[0])
                continue
            found = list(map(self.words.__getitem__, words))
            if not found or None in found:
                out.append(None)
                continue
            groups, links, n_a, n_b = zip(*found)
            out.append((b";".join(groups), b"".join(links), sum(n_a), sum(n_b)))
        return out


def align_tokens(docs: DataFrame, path_a: str, path_b: str) -> DataFrame:
    """One row per row of ``docs``: (doc_id, n_a, n_b, groups, links).

    A encodes a space and the text, B the text, to which it adds the space itself.
    ``groups`` writes the token ids between two ends that A and B share, ``links``
    the pairs of tokens that end together, see :class:`Aligner`. A null or empty text
    has no tokens, and neither has one that A or B does not spell byte by byte.
    Repeated rows are each aligned. An empty table gives an empty result. Other
    columns are ignored.
    """
    import pyarrow as pa

    def align(batches):
        aligner = per_worker(f"aligner:{path_a}:{path_b}", lambda: Aligner(path_a, path_b))
        for batch in batches:
            for at in range(0, batch.num_rows, _SLICE_ROWS):
                ids, texts = batch.column(0).slice(at, _SLICE_ROWS), batch.column(1).slice(at, _SLICE_ROWS).to_pylist()
                found = [f or (b"", b"", 0, 0) for f in aligner.aligned(texts)]
                groups, links, n_a, n_b = zip(*found)
                offsets = np.cumsum([0, *(len(x) // 8 for x in links)])
                pairs = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(np.frombuffer(b"".join(links), "<i8")))
                columns = [ids, pa.array(n_a, pa.int64()), pa.array(n_b, pa.int64()), pa.array(groups, pa.binary()).cast(pa.string()), pairs]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_a", "n_b", "groups", "links"])

    return docs.select(F.col("doc_id").cast("bigint"), text_or_empty().alias("text")).mapInArrow(align, COLUMNS)


def count_pairs(aligned: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Every pair that ends together somewhere, sorted, and how often it does.

    The bytes of one of the two end with those of the other, so two vocabularies have
    no more such pairs than bytes in all their tokens, whatever the corpus.
    """
    counted = aligned.select(F.explode("links").alias("pair")).groupBy("pair").agg(F.count(F.lit(1)).alias("n")).toArrow()
    pairs, counts = (counted.column(i).to_numpy() for i in range(2))
    order = np.argsort(pairs)
    return pairs[order], counts[order]


def score_links(aligned: DataFrame) -> DataFrame:
    """``aligned`` with (n_links, n_best, count_sum) in place of its ``links``.

    A pair's count is the number of links in the whole table that hold it. ``n_best``
    counts the links whose pair is the most frequent one of its B token, ties
    included; ``count_sum`` adds up the counts of all links.
    """
    import pyarrow as pa

    pairs, counts = count_pairs(aligned)
    _, token = np.unique(pairs & 0xFFFFFFFF, return_inverse=True)
    most = np.zeros(token.max() + 1 if len(token) else 0, np.int64)
    np.maximum.at(most, token, counts)
    shared = aligned.sparkSession.sparkContext.broadcast((pairs, counts, counts == most[token]))
    kept = [c for c in aligned.columns if c != "links"]

    def score(batches):
        pairs, counts, best = shared.value
        for batch in (b.slice(at, _SLICE_ROWS) for b in batches for at in range(0, b.num_rows, _SLICE_ROWS)):
            links = batch.column(len(kept))
            place = np.searchsorted(pairs, links.flatten().to_numpy())
            ends = np.cumsum(links.value_lengths().to_numpy())
            sums = [np.concatenate([[0], np.cumsum(x[place])])[ends] for x in (counts, best.astype(np.int64))]
            count_sum, n_best = (np.diff(s, prepend=0) for s in sums)
            columns = [batch.column(i) for i in range(len(kept))] + [pa.array(c.astype(np.int64)) for c in (np.diff(ends, prepend=0), n_best, count_sum)]
            yield pa.RecordBatch.from_arrays(columns, [*kept, "n_links", "n_best", "count_sum"])

    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in aligned.schema.fields if f.name != "links")
    return aligned.select(*kept, "links").mapInArrow(score, f"{schema}, n_links bigint, n_best bigint, count_sum bigint")
