"""Packing and id matrices: exact round trips and little padding."""

from __future__ import annotations

import os
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from glassbox.llm import jobs, packing, token_matrix
from glassbox.llm.tokens import WordEncoder

from .rows import documents, empty


@pytest.fixture(scope="module")
def reference():
    tokenizer = Tokenizer.from_file(jobs.tokenizer_path())
    return lambda text: np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4")


def test_word_by_word_ids_equal_whole_text_ids(spark, reference):
    texts = [r.text for r in documents(spark).collect()]
    texts += ["it's DON'T 12.5% ab###cd <|endoftext|>x", "Å Å ﬁ ² ½ ß ſs K", "a b c\x85d", "…!?. ... 'tis rock'n'roll", "a_b_c ÇA. ΑΣ.", "İx \u0958a क़ Ǆ ŉ"]
    for text, ids in zip(texts, WordEncoder(jobs.tokenizer_path()).encode(texts)):
        assert np.array_equal(np.frombuffer(ids, "<u4"), reference(text)[:-1]), text


def test_each_token_lies_in_one_piece(spark, reference):
    docs = documents(spark).dropna(subset=["doc_id"]).dropDuplicates(["doc_id"])
    pieces, windows = defaultdict(list), defaultdict(list)
    for r in packing.pack_documents(docs, jobs.tokenizer_path()).collect():
        pieces[r.doc_id].append(r)
        windows[r.sequence_id].append(r)
    for doc in docs.collect():
        ids, at = reference(doc.text), 0
        for r in sorted(pieces[doc.doc_id], key=lambda r: r.start):
            assert (r.start, r.doc_tokens) == (at, len(ids))
            assert r.ids_crc32 == zlib.crc32(ids[at : at + r.length].tobytes())
            at += r.length
        assert at == len(ids)
    for rows in windows.values():
        at = 0
        for r in sorted(rows, key=lambda r: r.offset):
            assert r.offset == at
            at += r.length
        assert at <= 2048


def test_padding_is_small():
    draw = np.random.default_rng(3)
    items = [(i, b"\0" * 4 * int(n)) for i, n in enumerate(draw.integers(1, 5000, 3000))]
    full = [sum(p[3] for p in w) for w in packing.packed_pieces(iter(items), 2048)]
    assert sum(full) == sum(len(b) // 4 for _, b in items)
    assert len(full) * 2048 - sum(full) < 2048 * 2


def test_differencing_balances_and_adds_windows_for_whole_items():
    sizes = [8, 7, 6, 5, 4]
    assert sorted(sum(sizes[i] for i in w) for w in packing.difference(sizes, 2)) == [14, 16]
    whole = packing.pack_windows([6, 6, 6, 6], 10, cut=False)
    assert sorted(len(w) for w in whole) == [1, 1, 1, 1]
    assert packing.pack_windows([], 10) == []


def test_best_fit_matches_a_plain_search():
    draw = np.random.default_rng(5)
    sizes = [int(n) for n in draw.integers(1, 101, 500)]
    free: list[int] = []
    for size in sorted(sizes, reverse=True):
        fits = [f for f in free if f >= size]
        free.remove(min(fits)) if fits else None
        free.append((min(fits) if fits else 100) - size)
    windows = token_matrix.best_fit_decreasing(sizes, 100)
    assert sorted(100 - sum(sizes[i] for i in w) for w in windows) == sorted(free)
    assert sorted(i for w in windows for i in w) == list(range(len(sizes)))


def test_matrices_give_every_document_back(spark, reference):
    docs = documents(spark).dropna(subset=["doc_id"]).dropDuplicates(["doc_id"])
    parts = defaultdict(dict)
    for r in token_matrix.token_matrices(docs, jobs.tokenizer_path(), capacity=256).collect():
        ids, positions = np.frombuffer(r.ids, "<u2"), np.frombuffer(r.position_ids, "<u4")
        assert len(ids) == len(positions) == 256 and r.cu_seqlens[0] == 0 and r.cu_seqlens[-1] == r.n_tokens
        for doc_id, start, a, b in zip(r.doc_ids, r.doc_starts, r.cu_seqlens, r.cu_seqlens[1:]):
            assert positions[a:b].tolist() == list(range(b - a))
            parts[doc_id][start] = ids[a:b]
    for doc in docs.collect():
        assert np.array_equal(np.concatenate([v for _, v in sorted(parts[doc.doc_id].items())]), reference(doc.text))


def test_odd_rows_and_empty_tables(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], jobs.VOCABULARY)
    for job in (packing.pack_documents, token_matrix.token_matrices):
        assert job(documents(spark), path).count() > 0
        assert job(empty(spark), path).count() == 0
