"""Mixing against a direct water-filling."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import pytest

from glassbox.llm import mixing

from .rows import documents, empty


def filled(sizes: dict, weights=(1, 2, 3), epochs=3) -> dict:
    order = sorted((s for s in sizes if s is not None)) + [None] * (None in sizes)
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    capped, left = {}, set(order)
    while True:
        level = (sum(sizes.values()) - sum(capped.values())) / max(1e-9, sum(weight[s] for s in left))
        over = {s for s in left if weight[s] * level > epochs * sizes[s]}
        if not over:
            return capped | {s: weight[s] * level for s in left}
        capped |= {s: epochs * sizes[s] for s in over}
        left -= over


def words(text):
    return len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))


def test_sources_meet_their_targets(spark):
    docs = documents(spark)
    sizes = Counter()
    for r in docs.collect():
        sizes[r.source] += words(r.text)
    want = filled(sizes)
    got = mixing.mix_report(docs)
    rows = got.collect()
    assert len(rows) == docs.count() and sorted(map(str, rows)) == sorted(map(str, mixing.mix_report(docs).collect()))
    taken = defaultdict(int)
    for r in rows:
        assert r.source_size == sizes[r.source] and r.target == pytest.approx(want[r.source]) and 0 <= r.taken <= 3 * r.size
        taken[r.source] += r.taken
    for source, target in want.items():
        assert taken[source] == pytest.approx(target, abs=3)


def test_mixed_rows_hold_what_the_report_says(spark):
    docs = documents(spark)
    mixed = mixing.mix_documents(docs)
    assert mixed.columns == docs.columns
    report, found = Counter(), Counter()
    for r in mixing.mix_report(docs).collect():
        report[r.doc_id] += r.taken
    texts = {(r.doc_id): (r.text or "") for r in docs.collect()}
    for r in mixed.collect():
        found[r.doc_id] += words(r.text)
        assert r.doc_id is None or texts[r.doc_id].startswith(r.text or "")
    assert +found == +report


def test_target_just_below_a_whole_repetition(spark):
    rows = [(i, "one two three four five six seven", "b") for i in range(3)] + [(9, "a b c d e f g h i j", "a")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    taken = Counter()
    for r in mixing.mix_report(docs, weights=(1.0, 2.0)).collect():
        taken[r.source] += r.taken
    assert taken == {"a": 10, "b": 21}
    assert mixing.mix_documents(docs, weights=(1.0, 2.0)).count() == 4


def test_empty_table(spark):
    assert mixing.mix_report(empty(spark)).count() == mixing.mix_documents(empty(spark)).count() == 0
