"""Filter audit, token alignment and line dedup against plain versions. All texts
here are made up for the tests."""

from __future__ import annotations

import os
import random
import re
from collections import Counter, defaultdict
from hashlib import sha256
from itertools import permutations

import numpy as np
from pyspark.sql import functions as F

from glassbox.llm import alignment, filter_audit, jobs, line_dedup

from .rows import documents, empty

WORD = re.compile(r"[^\x20\x09-\x0D]+")
EDGE = " \t\n\x0b\f\r"


def as_table(df, folder, name):
    df.write.parquet(str(folder / f"{name}.parquet"))
    return df.collect()


def test_transducer_counts_bytes_as_plain_code_does(monkeypatch):
    draw = random.Random(3)
    letters = "aB é☃🎉\n\t\x0b#$|Z- "
    texts = ["", " ", "A", "☃"] + ["".join(draw.choices(letters, k=draw.randint(1, 90))) for _ in range(400)]

    def plain(t):
        words = WORD.findall(t)
        return len(words), len(set(words)), sum("A" <= c <= "Z" for c in t), len(t), sum(c in "#$%&*|" for c in t)

    want = [plain(t) for t in texts]
    assert filter_audit.measure_texts([t.encode() for t in texts]) == want
    monkeypatch.setattr(filter_audit, "PIECE_BYTES", 7)  # nearly every text is now a long one
    assert filter_audit.measure_texts([t.encode() for t in texts]) == want


def test_filter_audit_runs_every_order(spark, tmp_path):
    docs = documents(spark)
    shout = spark.createDataFrame([(900 + i, t, None, "s1", 1, None, None, None, None) for i, t in enumerate(["LOUD " * 60, "a | b", "one", "wide words " * 40])], docs.schema)
    rows = as_table(docs.unionByName(shout), tmp_path, "documents")
    labels = [(i, i % 2, int(i % 5 == 0)) for i in range(0, 120, 3)] + [(3, 0, 1), (None, 1, 1)]
    spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    good, toxic = {i for i, q, _ in labels if q == 1}, {i for i, _, t in labels if t == 1}
    least = defaultdict(lambda: float("inf"))
    place = lambda r: float("inf") if r.doc_id is None else r.doc_id
    for r in rows:
        least[r.text or ""] = min(least[r.text or ""], place(r))
    failed = []
    for r in rows:
        text = r.text or ""
        words = WORD.findall(text)
        checks = (len(words) < 50, 100 * len(set(words)) < 65 * len(words), 100 * len(re.findall("[A-Z]", text)) > 5 * len(text), bool(re.search("[#$%&*|]", text)), least[text] < place(r))
        failed.append({name for name, bad in zip("ABCDE", checks) if bad})
    want = Counter()
    parts = {r.source or "" for r in rows}
    for order in map("".join, permutations("ABCDE")):
        for r, bad in zip(rows, failed):
            part, gone = r.source or "", False
            for step, name in enumerate(order, 1):
                key = (part, order, step)
                if name in bad:
                    want[(*key, "redundant" if gone else "removed")] += 1
                    want[(*key, "unique_fails")] += bad == {name}
                    if not gone:
                        want[(part, name, "shapley")] += 1
                        want[(*key, "good_lost")] += r.doc_id in good and r.doc_id is not None
                        want[(*key, "toxic_lost")] += r.doc_id in toxic and r.doc_id is not None
                    gone = True
                want[(*key, "kept")] += not gone
    got = jobs.audit_quality_filters(spark, str(tmp_path)).collect()
    assert len(got) == len(parts) * 600 == len({(g.part, g.filter_order, g.step) for g in got})
    for g in got:
        for column in ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost"):
            assert g[column] == want[(g.part, g.filter_order, g.step, column)], (g, column)
        assert g.shapley == want[(g.part, g.filter_order[g.step - 1], "shapley")]
    labels = spark.createDataFrame([], "doc_id bigint, quality int, toxic int")
    assert filter_audit.audit_filters(empty(spark), labels, {"A": F.col("n_words") < 50}).count() == 0


def test_merge_pieces_find_every_shared_end():
    draw = np.random.default_rng(5)
    for steps in (1, 2, 3, 7, 1000):
        for _ in range(60):
            a, b = (np.unique(draw.integers(1, 60, draw.integers(1, 40))) for _ in range(2))
            at_a, at_b = alignment.shared_ends(a, b, steps)
            assert a[at_a].tolist() == b[at_b].tolist() == sorted(set(a.tolist()) & set(b.tolist()))
            cuts = np.stack(alignment.diagonal_cuts(a, b, steps))
            assert set(np.diff(cuts.sum(axis=0))[:-1]) <= {steps}


def plain_groups(aligner, text):
    """Token groups and linked pairs of a text by stepping through both streams."""
    data = (" " + text).encode()
    ids = aligner.a.encode(" " + text, add_special_tokens=False).ids, aligner.b.encode(text)
    spelled = [[table.tokens[i] for i in part] for table, part in zip((aligner.table_a, aligner.table_b), ids)]
    if not text or any(b"".join(s) != data for s in spelled):
        return [], []
    ends = [dict(zip(np.cumsum([len(t) for t in s]).tolist(), range(1, len(s) + 1))) for s in spelled]
    groups, links, a, b = [], [], 0, 0
    for end in sorted(ends[0].keys() & ends[1].keys()):
        groups.append((ids[0][a : ends[0][end]], ids[1][b : ends[1][end]]))
        a, b = ends[0][end], ends[1][end]
        links.append((ids[0][a - 1], ids[1][b - 1]))
    return groups, links


ODD_TEXTS = [
    " a", "a ", "a  b", "a\n b", "a \nb", "<|endoftext|> x", "x▁y", "▁", "é　 b", "a\x00b", "don't it's", "日本語 テキスト 🎉", "\n", "a\tb  \t c",
    " x  y", "a" * 3000, "A\r\n B", "<s> </s> <0x41> <unk>", "ﬁ ½ x", "a     b", "naïve  x▁ y",
]


def test_aligned_tokens_match_a_plain_walk(spark, tmp_path):
    docs = documents(spark)
    odd = spark.createDataFrame([(900 + i, t, None, "s1", 1, None, None, None, None) for i, t in enumerate(ODD_TEXTS)], docs.schema)
    rows = as_table(docs.unionByName(odd), tmp_path, "documents")
    aligner = alignment.Aligner(*(jobs.tokenizer_path(name=name) for name in jobs.ALIGNED))
    assert aligner.by_word
    found = {r.text or "": plain_groups(aligner, r.text or "") for r in rows}
    counts = Counter(link for r in rows for link in found[r.text or ""][1])
    best = defaultdict(int)
    for (_, b), n in counts.items():
        best[b] = max(best[b], n)
    want = []
    for r in rows:
        groups, links = found[r.text or ""]
        written = ";".join("|".join(",".join(map(str, side)) for side in g) for g in groups)
        sizes = [sum(len(g[side]) for g in groups) for side in range(2)]
        n_best = sum(counts[x] == best[x[1]] for x in links)
        want.append((r.doc_id, *sizes, len(groups), len(links), n_best, sum(counts[x] for x in links), sha256(written.encode()).hexdigest() if groups else ""))
    got = [tuple(r) for r in jobs.align_document_tokens(spark, str(tmp_path)).collect()]
    assert sorted(got, key=str) == sorted(want, key=str)
    none = alignment.align_tokens(empty(spark), *(jobs.tokenizer_path(name=name) for name in jobs.ALIGNED))
    assert alignment.score_links(none).count() == 0


def test_shared_lines_stay_in_one_document(spark, tmp_path):
    docs = documents(spark)
    shared = "  This made-up notice stands under É%d different documents\t"
    texts = []
    for i in range(40):
        lines = [shared % k for k in range(1, 9) if i % k == 0] * (1 + i % 2) + [f"own line {i}", "short", "", (shared % 1).upper() if i % 3 else "x" * 40]
        texts.append("\n".join(lines) + "\n" * (i % 4))
    more = [(500 + 7 * i % 40, t, None, "s1", 1, None, None, None, None) for i, t in enumerate(texts)] + [(None, texts[0], *[None] * 7), (501, texts[3], *[None] * 7)]
    rows = as_table(docs.unionByName(spark.createDataFrame(more, docs.schema)), tmp_path, "documents")
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    key = lambda line: line.strip(EDGE).translate(lower)
    place = lambda r: -1 if r.doc_id is None else r.doc_id
    holders = defaultdict(set)
    for r in rows:
        for line in (r.text or "").split("\n"):
            holders[key(line)].add(place(r))
    want = []
    for r in rows:
        lines = (r.text or "").split("\n")
        kept = [x for x in lines if len(key(x)) < 40 or len(holders[key(x)]) < 5 or max(holders[key(x)]) == place(r)]
        want.append((r.doc_id, len(lines), len(lines) - len(kept), sha256("\n".join(kept).encode()).hexdigest()))
    assert sum(w[2] for w in want) > 50
    got = [tuple(r) for r in jobs.drop_shared_lines(spark, str(tmp_path)).collect()]
    assert sorted(got, key=str) == sorted(want, key=str)
    for batches in (1, 7):
        texts = line_dedup.drop_repeated_lines(spark.read.parquet(str(tmp_path / "documents.parquet")), batches=batches)
        again = texts.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256)).collect()
        assert sorted(map(tuple, again), key=str) == sorted(want, key=str)
    assert line_dedup.drop_repeated_lines(empty(spark)).count() == 0
