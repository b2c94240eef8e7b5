"""Exact and near-duplicate grouping against brute force."""

from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict

import numpy as np
import pytest
import xxhash

from glassbox.llm import exact_dedup, simhash
from glassbox.llm.components import connected_components

from .rows import documents, empty


def fingerprint(text: str | None) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def roots(links, nodes):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in links:
        a, b = sorted((find(a), find(b)))
        parent[b] = a
    return {n: find(n) for n in nodes}


def test_copies_match_brute_force(spark):
    docs = documents(spark)
    groups = defaultdict(list)
    for r in docs.collect():
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", r.text or "")].append(r.doc_id)
    want = {}
    for text, ids in groups.items():
        known = [i for i in ids if i is not None]
        for i in ids:
            want[(i, hashlib.sha256(text.encode()).hexdigest())] = (min(known) if known else None, len(ids))
    got = exact_dedup.find_copies(docs).collect()
    assert len(got) == docs.count()
    assert {(r.doc_id, r.text_sha256): (r.keep_id, r.group_size) for r in got} == want
    assert all(r.kept == (r.doc_id == r.keep_id) for r in got)


def test_dropping_copies_leaves_one_row_per_text(spark):
    docs = documents(spark)
    left = exact_dedup.drop_copies(docs)
    texts = [re.sub(r"[\x20\x09-\x0D]+", " ", r.text or "") for r in left.collect()]
    assert left.columns == docs.columns
    assert len(texts) == len(set(texts)) == len({re.sub(r"[\x20\x09-\x0D]+", " ", r.text or "") for r in docs.collect()})


def test_near_duplicates_match_brute_force(spark):
    docs = documents(spark)
    rows = docs.collect()
    prints = [fingerprint(r.text) for r in rows]
    links = [(i, j) for i in range(len(rows)) for j in range(i) if (prints[i] ^ prints[j]).bit_count() <= 4]
    members = defaultdict(list)
    for i, root in roots(links, range(len(rows))).items():
        members[root].append(i)
    want = set()
    for group in members.values():
        known = [rows[i].doc_id for i in group if rows[i].doc_id is not None]
        want |= {(rows[i].doc_id, f"{prints[i]:016x}", min(known) if known else None) for i in group}
    got = simhash.near_duplicates(docs)
    assert {(r.doc_id, r.fingerprint, r.component_id) for r in got.collect()} == want
    assert got.count() == len(rows)
    assert simhash.drop_near_duplicates(docs).count() == len(members)


def clustered(seed: int, count: int, spread: int) -> np.ndarray:
    """Fingerprints around a few centres, up to ``spread`` bits away."""
    draw = random.Random(seed)
    centres = [draw.getrandbits(64) for _ in range(5)]
    points = {c ^ sum(1 << b for b in draw.sample(range(64), draw.randint(0, spread))) for c in centres for _ in range(count)}
    return np.array(sorted(points), np.uint64)


@pytest.mark.parametrize("spread", [3, 6, 12])
def test_shard_search_connects_what_brute_force_connects(spread):
    points = clustered(spread, 400, spread)
    close = np.argwhere(np.bitwise_count(points[:, None] ^ points[None, :]) <= 4)
    a, b = simhash.shard_links(points, np.ones(len(points), bool), 4)
    at = {int(p): i for i, p in enumerate(points)}
    assert (np.bitwise_count(a ^ b) <= 4).all()
    found = [(at[int(x)], at[int(y)]) for x, y in zip(a, b)]
    assert roots(found, range(len(points))) == roots(close.tolist(), range(len(points)))


def test_split_shards_lose_no_link(spark, monkeypatch):
    monkeypatch.setattr(simhash, "SHARD_ROWS", 60)
    points = clustered(8, 70, 6)
    close = np.argwhere(np.bitwise_count(points[:, None] ^ points[None, :]) <= 4)
    want = {int(points[n]): int(points[r]) for n, r in roots(close.tolist(), range(len(points))).items()}
    frame = spark.createDataFrame([(int(p),) for p in points.view(np.int64)], "point bigint")
    links = [(r.a % 2**64, r.b % 2**64) for r in simhash.near_links(frame, 4).collect()]
    assert all((a ^ b).bit_count() <= 4 for a, b in links)
    assert roots(links, [int(p) for p in points]) == want


def test_components_of_chains_stars_and_pairs(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(300, 200), (5, 5)]
    got = {r.node: r.root for r in connected_components(spark.createDataFrame(links, "a bigint, b bigint")).collect()}
    nodes = {n for link in links for n in link}
    assert got == roots(links, nodes)


def test_empty_tables(spark):
    for job in (exact_dedup.find_copies, exact_dedup.drop_copies, simhash.near_duplicates, simhash.drop_near_duplicates):
        assert job(empty(spark)).count() == 0
