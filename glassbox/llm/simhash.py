"""Near-duplicate detection by SimHash fingerprints in vantage-point trees.

Two fingerprints at most r bits apart agree wholly on two of r + 2 blocks of
bits: at distance 0 the triangle bound lets one branch through, so each pair of
blocks roots a tree whose shards need no copies. A shard that is still large is split
by Hamming distance to a vantage point of its own over all bits. Fingerprints
near the boundary visit both sides, those within r of the vantage point are
linked to it and no longer compared among themselves.
"""

from __future__ import annotations

from itertools import combinations, repeat

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .components import connected_components
from .frames import keep_rows, row_stamp, staged

#: Fingerprints of a shard that one task searches; larger shards are split in Spark.
SHARD_ROWS = 20_000
_CHUNK_CHARS = 1_000_000
#: Hashes whose bits are counted at a time.
_PIECE = 100_000


def fingerprints_of(texts: list[str | None], shingle: int) -> np.ndarray:
    """Signed 64-bit SimHash of each text: lower-cased ASCII, words between ASCII
    white space, shingles hashed by XXH64 with seed 42. No words give 0."""
    from xxhash import xxh64_digest

    digests, counts = [], []
    for text in texts:
        words = (text or "").encode("utf-8", "surrogatepass").lower().split()
        if not words:
            counts.append(0)
            continue
        joined = b" ".join(words)
        sizes = np.fromiter(map(len, words), np.int64, len(words)) + 1
        ends = np.cumsum(sizes) - 1
        size = min(shingle, len(words))
        starts = (ends - sizes + 1)[: len(words) - size + 1].tolist()
        pieces = map(joined.__getitem__, map(slice, starts, ends[size - 1 :].tolist()))
        digests.append(b"".join(map(xxh64_digest, pieces, repeat(42))))
        counts.append(len(starts))
    counts = np.array(counts)
    out = np.zeros(len(texts), np.int64)
    some = np.flatnonzero(counts)
    if len(some):
        hashes = np.frombuffer(b"".join(digests), np.uint8).reshape(-1, 8)
        if len(some) == 1:  # perhaps a very long text
            ones = sum(np.unpackbits(hashes[at : at + _PIECE], axis=1).sum(axis=0, dtype=np.int64) for at in range(0, len(hashes), _PIECE))[None]
        else:
            starts = np.concatenate([[0], np.cumsum(counts[some])[:-1]])
            ones = np.add.reduceat(np.unpackbits(hashes, axis=1), starts, axis=0, dtype=np.int32)
        out[some] = np.packbits(2 * ones > counts[some, None], axis=1).view(">i8")[:, 0]
    return out


def fingerprints(docs: DataFrame, shingle: int) -> DataFrame:
    """(doc_id, stamp, fingerprint) of every row."""
    import pyarrow as pa
    import pyarrow.compute as pc

    def compute(batches):
        for batch in batches:
            texts, at, done = batch.column(2), 0, []
            sizes = np.array(pc.fill_null(pc.binary_length(texts), 0), np.int64)
            while at < len(sizes):
                n = max(1, int(np.searchsorted(np.cumsum(sizes[at:]), _CHUNK_CHARS)))
                done.append(fingerprints_of(texts.slice(at, n).to_pylist(), shingle))
                at += n
            if done:
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), batch.column(1), pa.array(np.concatenate(done))], ["doc_id", "stamp", "fingerprint"]
                )

    return docs.select(F.col("doc_id").cast("bigint"), row_stamp().alias("stamp"), F.col("text").cast("string")).mapInArrow(
        compute, "doc_id bigint, stamp bigint, fingerprint bigint"
    )


def _spanning(points: np.ndarray, bits: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Links that join each dense group of ``points`` without listing all its pairs."""
    links, left = [], points
    while len(left):
        frontier, left = [left[0]], left[1:]
        while frontier and len(left):
            point = frontier.pop()
            near = np.bitwise_count(left ^ point) <= bits
            if near.any():
                found = left[near]
                links.append((np.full(len(found), point), found))
                frontier.extend(found)
                left = left[~near]
    return links


def shard_links(points: np.ndarray, members: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect whatever fingerprints of a shard lie within ``bits``.

    ``members`` are compared with all, visitors from other shards with members
    only. A vantage-point tree splits the shard until a part is small.
    """
    links, stack = [], [(points[members], points[~members])]
    while stack:
        own, guests = stack.pop()
        if not len(own):
            continue
        if len(own) * (len(own) + len(guests)) <= 40_000:
            every = np.concatenate([own, guests])
            a, b = np.nonzero(np.bitwise_count(own[:, None] ^ every[None, :]) <= bits)
            pairs = a < b
            if pairs.sum() > 2 * len(every):
                links += _spanning(every, bits)
            elif pairs.any():
                links.append((own[a[pairs]], every[b[pairs]]))
            continue
        vantage = own[len(own) // 2]
        near, far = np.bitwise_count(own ^ vantage), np.bitwise_count(guests ^ vantage)
        ball = near <= bits
        for group in (own[ball & (near > 0)], guests[far <= bits]):
            if len(group):
                links.append((np.full(len(group), vantage), group))
        ring = guests[(far > bits) & (far <= 2 * bits)]
        for point in own[ball & (near > 0)]:  # one link to the ball joins a visitor to all of it
            if not len(ring):
                break
            hit = np.bitwise_count(ring ^ point) <= bits
            if hit.any():
                links.append((np.full(int(hit.sum()), point), ring[hit]))
                ring = ring[~hit]
        guests, far = np.concatenate([guests, own[ball]]), np.concatenate([far, near[ball]])
        own, near = own[near > bits], near[near > bits]
        if not len(own):
            continue
        edge = int(np.median(near))
        inner = near <= edge
        stack.append((own[inner], guests[far <= edge + bits]))
        stack.append((own[~inner], np.concatenate([guests[far > edge - bits], own[inner & (near > edge - bits)]])))
    if not links:
        return np.array([], np.uint64), np.array([], np.uint64)
    return np.concatenate([a for a, _ in links]), np.concatenate([b for _, b in links])


def _split_shards(shards: DataFrame, bits: int, step: int) -> tuple[DataFrame, DataFrame]:
    """Split large shards (shard, point, member) around one vantage point each.

    Returns the parts and the links found on the way. Members within ``bits`` of
    the vantage point are linked through it: they go on as visitors, and meet
    earlier visitors in a third part."""
    own = F.when(F.col("member"), F.struct(F.xxhash64("point", F.lit(step)).alias("h"), "point"))
    vantage = shards.groupBy("shard").agg(F.min(own)["point"].alias("vantage")).where("vantage is not null")
    far = staged(
        shards.join(vantage, "shard").withColumn("d", F.bit_count(F.col("point").bitwiseXOR(F.col("vantage")))), "distances"
    )
    links = far.where(f"d <= {bits} and point <> vantage").select(F.col("vantage").alias("a"), F.col("point").alias("b"))
    far = far.where("d > 0")
    ring = far.where(f"(member and d <= {bits}) or (not member and d > {bits} and d <= {2 * bits})")
    ring = ring.withColumn("member", ~F.col("member")).withColumn("side", F.lit(2))
    far = far.withColumn("member", F.col("member") & (F.col("d") > bits))
    edges = far.where("member").groupBy("shard").agg(F.percentile_approx("d", 0.5).alias("edge"))
    far = far.join(edges, "shard")
    inner = far.where(f"(member and d <= edge) or (not member and d <= edge + {bits})").withColumn("side", F.lit(0))
    outer = (
        far.where(f"(member and d > edge) or d > edge - {bits}")
        .withColumn("member", F.col("member") & (F.col("d") > F.col("edge")))
        .withColumn("side", F.lit(1))
    )
    parts = inner.unionByName(outer).drop("edge").unionByName(ring)
    return parts.select(F.xxhash64("shard", "side", F.lit(step)).alias("shard"), "point", "member"), links


def near_links(points: DataFrame, bits: int) -> DataFrame:
    """Links (a, b) between distinct fingerprints (column ``point``), at most
    ``bits`` apart, that connect everything within reach."""
    import pyarrow as pa

    blocks = bits + 2
    edges = [64 * i // blocks for i in range(blocks + 1)]
    block = [F.shiftrightunsigned(F.shiftleft("point", 64 - end), 64 - end + start) for start, end in zip(edges, edges[1:])]
    roots = F.array(*[F.xxhash64(F.lit(i * blocks + j), block[i], block[j]) for i, j in combinations(range(blocks), 2)])
    shards = staged(points.select(F.explode(roots).alias("shard"), "point", F.lit(True).alias("member")), "shards")
    small, found, step = [], [], 0
    while True:
        sizes = shards.groupBy("shard").agg(F.count(F.lit(1)).alias("n"), F.max("member").alias("any"))
        large = staged(sizes.where(f"n > {SHARD_ROWS} and any").select("shard"), "large-shards")
        if large.isEmpty():
            small.append(shards)
            break
        small.append(shards.join(large, "shard", "left_anti"))
        parts, links = _split_shards(shards.join(large, "shard"), bits, step)
        shards, step = staged(parts, "shards"), step + 1
        found.append(links)

    def search(batches):
        held = None
        for batch in batches:
            shard, point = (np.array(batch.column(i)) for i in range(2))
            rows = (shard, point.view(np.uint64), np.array(batch.column(2).to_pylist(), bool))
            if held is not None:
                rows = tuple(np.concatenate(pair) for pair in zip(held, rows))
            if not len(rows[0]):
                continue
            cuts = np.concatenate([[0], np.flatnonzero(np.diff(rows[0])) + 1])
            yield from linked(rows, cuts)
            held = tuple(column[cuts[-1] :] for column in rows)
        if held is not None:
            yield from linked(held, np.array([0, len(held[0])]))

    def linked(rows, cuts):
        out = [shard_links(rows[1][a:b], rows[2][a:b], bits) for a, b in zip(cuts[:-1], cuts[1:]) if b - a > 1]
        out = [pair for pair in out if len(pair[0])]
        if out:
            a, b = (np.concatenate(side).view(np.int64) for side in zip(*out))
            yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

    for part in small:
        found.append(part.repartition("shard").sortWithinPartitions("shard").mapInArrow(search, "a bigint, b bigint"))
    links = found[0]
    for more in found[1:]:
        links = links.unionByName(more)
    return links


def near_duplicates(docs: DataFrame, shingle: int = 4, bits: int = 4) -> DataFrame:
    """One row per document: (doc_id, fingerprint, component_id, kept, stamp).

    Documents link when their fingerprints differ in at most ``bits`` bits, and
    ``component_id`` is the smallest doc_id reachable over links. Texts with
    fewer words than a shingle hash as a whole; null and empty texts have
    fingerprint zero and link like any other. Null ids are never the smallest;
    a component of only such rows has a null id. ``kept`` marks the document
    that stands for its component. An empty table gives an empty result.
    """
    rows = staged(fingerprints(docs, shingle), "fingerprints")
    entry = F.struct(F.col("doc_id").isNull().alias("missing"), "doc_id", "stamp")
    points = staged(rows.groupBy(F.col("fingerprint").alias("point")).agg(F.min(entry).alias("first")), "points")
    roots = staged(connected_components(near_links(points.select("point"), bits)), "roots")
    linked = roots.join(points, F.col("node") == F.col("point")).select("root", "node", "first")
    firsts = linked.groupBy("root").agg(F.min("first").alias("component"))
    linked = linked.join(firsts, "root").select("node", "component")
    known = points.join(linked, F.col("node") == F.col("point"), "left").select(
        "point", F.coalesce("component", "first").alias("component")
    )
    known = staged(known, "components")  # written, so that Spark can split the rows of a frequent fingerprint
    return rows.join(known, F.col("fingerprint") == F.col("point")).select(
        "doc_id",
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        F.col("component.doc_id").alias("component_id"),
        (F.col("doc_id").eqNullSafe(F.col("component.doc_id")) & (F.col("stamp") == F.col("component.stamp"))).alias("kept"),
        "stamp",
    )


def drop_near_duplicates(docs: DataFrame, shingle: int = 4, bits: int = 4) -> DataFrame:
    """``docs`` with one document left of each component. All its columns stay,
    whatever their names."""
    return keep_rows(docs, near_duplicates(docs, shingle, bits))
