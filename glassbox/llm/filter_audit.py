"""How the filters of a corpus overlap, for every order in which they could run.

One pass of a table-driven transducer over a text's UTF-8 bytes counts its words,
capitals, code points and symbols and marks where words start and end; the marked
spans go into a hash table that compares bytes before it takes two words for one.
The documents are then counted per combination of failed filters, and every order
is read off these few counts instead of running the filters again.
"""

from __future__ import annotations

import json
import re
from collections import defaultdict
from functools import reduce
from itertools import permutations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .frames import staged, text_or_empty

#: Bytes scanned at a time. A longer text is scanned in pieces that end after white space.
PIECE_BYTES = 1 << 20
_SPACE = re.compile(rb"[\x20\x09-\x0D]")

#: Classes of bytes: white space, capital letters, symbols, the later bytes of a
#: character, and all others.
_CLASS = np.full(256, 4, np.uint8)
_CLASS[[0x20, *range(0x09, 0x0E)]] = 0
_CLASS[ord("A") : ord("Z") + 1] = 1
_CLASS[list(b"#$%&*|")] = 2
_CLASS[0x80:0xC0] = 3
#: The state after a byte, by its class: between words (0) or inside one (1). It does
#: not depend on the state before, so all steps of a text can be looked up at once.
_NEXT = np.array([0, 1, 1, 1, 1], np.uint8)
#: What a step gives out, by the state before it and the byte's class.
_POINT, _CAPITAL, _SYMBOL, _START, _END = 1, 2, 4, 8, 16
_EMIT = np.array(
    [
        [_POINT, _POINT | _CAPITAL | _START, _POINT | _SYMBOL | _START, _START, _POINT | _START],
        [_POINT | _END, _POINT | _CAPITAL, _POINT | _SYMBOL, 0, _POINT],
    ],
    np.uint8,
)

MEASURES = "n_words bigint, n_distinct bigint, n_capitals bigint, n_points bigint, n_symbols bigint"


def _scan(texts: list[bytes]) -> tuple[np.ndarray, list[bytes], np.ndarray]:
    """(words, capitals, code points, symbols) per text, all words in order, and the
    number of words up to the end of each text."""
    data = b"\n".join(texts) + b"\n"
    sizes = np.fromiter(map(len, texts), np.int64, len(texts)) + 1
    ends = np.cumsum(sizes)
    classes = _CLASS[np.frombuffer(data, np.uint8)]
    states = np.zeros_like(classes)
    states[1:] = _NEXT[classes[:-1]]
    out = _EMIT.ravel()[states * np.uint8(_EMIT.shape[1]) + classes]
    out[ends - 1] &= _END  # the byte that parts two texts belongs to neither
    starts = np.flatnonzero(out & _START)
    words = list(map(data.__getitem__, map(slice, starts.tolist(), np.flatnonzero(out & _END).tolist())))
    upto = np.searchsorted(starts, ends)
    tallies = [np.add.reduceat((out & bit) > 0, ends - sizes, dtype=np.int64) for bit in (_CAPITAL, _POINT, _SYMBOL)]
    return np.stack([np.diff(upto, prepend=0), *tallies], axis=1), words, upto


def _measure_long(text: bytes) -> tuple[int, ...]:
    total, seen, at = np.zeros(4, np.int64), set(), 0
    while at < len(text):
        space = _SPACE.search(text, at + PIECE_BYTES)
        end = space.end() if space else len(text)
        tallies, words, _ = _scan([text[at:end]])
        total += tallies[0]
        seen.update(words)
        at = end
    return (int(total[0]), len(seen), *total[1:].tolist())


def measure_texts(texts: list[bytes]) -> list[tuple[int, ...]]:
    """(words, distinct words, capitals, code points, symbols) of each UTF-8 text."""
    found, at = [], 0
    while at < len(texts):
        if len(texts[at]) > PIECE_BYTES:
            found.append(_measure_long(texts[at]))
            at += 1
            continue
        start, held = at, 0
        while at < len(texts) and held + len(texts[at]) <= PIECE_BYTES:
            held += len(texts[at])
            at += 1
        tallies, words, upto = _scan(texts[start:at])
        first = 0
        for (count, *others), last in zip(tallies.tolist(), upto.tolist()):
            found.append((count, len(set(words[first:last])), *others))
            first = last
    return found


def text_measures(docs: DataFrame, keep: list[Column]) -> DataFrame:
    """The columns ``keep`` of every row, then the MEASURES of its whole ``text``.

    A null text counts as empty. Words lie between ASCII white space and differ by
    case; capitals are A to Z; symbols are ``#$%&*|``.
    """
    import pyarrow as pa

    rows = docs.select(*keep, text_or_empty().cast("binary").alias("_bytes"))
    kept = rows.columns[:-1]
    names = [*kept, *(part.split()[0] for part in MEASURES.split(", "))]

    def measure(batches):
        for batch in batches:
            texts = batch.column(len(kept))
            for at in range(0, batch.num_rows, 500):
                found = measure_texts(texts.slice(at, 500).to_pylist())
                columns = [pa.array(c, pa.int64()) for c in zip(*found)]
                yield pa.RecordBatch.from_arrays([batch.column(i).slice(at, 500) for i in range(len(kept))] + columns, names)

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema.fields[:-1])
    return rows.mapInArrow(measure, f"{schema}, {MEASURES}")


def _places(names: str) -> str:
    """Each filter with each set of filters before it, and the orders and steps where
    that occurs. Whatever the order before a filter, it removes the same documents."""
    found = defaultdict(list)
    for order in permutations(names):
        for step, name in enumerate(order):
            earlier = sum(1 << names.index(n) for n in order[:step])
            found[names.index(name), earlier].append({"filter_order": "".join(order), "step": step + 1})
    return json.dumps([{"name": names[i], "own": 1 << i, "earlier": e, "at": at} for (i, e), at in found.items()])


def audit_orders(counts: DataFrame, names: str) -> DataFrame:
    """What each filter does at each step of each order, per ``part``.

    ``counts`` has (part, failed, good, toxic, n): the number of documents that fail
    exactly the filters in the bits of ``failed``, bit i for the filter ``names[i]``.
    ``shapley`` sums a filter's ``removed`` over all orders, so dividing it by their
    number gives the filter's fair share of all removed documents.
    """
    kind = "array<struct<name:string,own:int,earlier:int,at:array<struct<filter_order:string,step:int>>>>"
    placed = counts.withColumn("place", F.explode(F.from_json(F.lit(_places(names)), kind)))
    fails = F.col("failed").bitwiseAND(F.col("place.own")) != 0
    gone = F.col("failed").bitwiseAND(F.col("place.earlier")) != 0

    def documents(which: Column, name: str) -> Column:
        return F.sum(F.when(which, F.col("n")).otherwise(0)).alias(name)

    summed = placed.groupBy("part", F.col("place.name").alias("name"), F.col("place.earlier").alias("earlier")).agg(
        F.first("place.at").alias("at"),
        documents(~fails & ~gone, "kept"),
        documents(fails & ~gone, "removed"),
        documents(fails & gone, "redundant"),
        documents(F.col("failed") == F.col("place.own"), "unique_fails"),
        documents(fails & ~gone & F.col("good"), "good_lost"),
        documents(fails & ~gone & F.col("toxic"), "toxic_lost"),
    )
    whole = F.sum(F.col("removed") * F.size("at")).over(Window.partitionBy("part", "name"))
    return summed.withColumn("shapley", whole).select(
        "part", F.inline("at"), "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"
    )


def audit_filters(docs: DataFrame, labels: DataFrame, filters: dict[str, Column], copies: str = "E") -> DataFrame:
    """Audit ``filters`` and the filter named ``copies`` in every order, per source.

    A document fails a filter whose condition on the MEASURES holds. It fails
    ``copies`` if a row with a smaller doc_id has the same text. A null doc_id comes
    after all others, rows that share an id are no copies of each other, and a null
    source is the part ''. ``labels`` says which documents are good (quality 1) or
    toxic (toxic 1); one that is labelled twice counts if either row says so. An
    empty table gives an empty result. Other columns are ignored.
    """
    text = text_or_empty()
    keep = [
        F.col("doc_id").cast("bigint"),
        F.coalesce(F.col("source").cast("string"), F.lit("")).alias("part"),
        F.unhex(F.sha2(text, 256)).alias("digest"),
    ]
    failed = reduce(Column.bitwiseOR, [F.when(test, 1 << i).otherwise(0) for i, test in enumerate(filters.values())])
    rows = staged(text_measures(docs, keep).select("doc_id", "part", "digest", failed.alias("failed")), "filter-results")
    order = F.struct(F.col("doc_id").isNull().alias("missing"), "doc_id")
    groups = rows.groupBy("digest").agg(F.min(order).alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1")
    firsts = staged(groups.select(F.col("digest").alias("copied"), "first"), "first-copies")
    copy = F.coalesce(order > F.col("first"), F.lit(False))
    rows = rows.join(firsts, F.col("digest") == F.col("copied"), "left").select(
        "doc_id", "part", F.col("failed").bitwiseOR(F.when(copy, 1 << len(filters)).otherwise(0)).alias("failed")
    )
    said = labels.groupBy(F.col("doc_id").cast("bigint").alias("labelled")).agg(
        F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic")
    )
    known = rows.join(said, F.col("doc_id") == F.col("labelled"), "left")
    no = F.lit(False)
    counts = known.groupBy("part", "failed", F.coalesce("good", no).alias("good"), F.coalesce("toxic", no).alias("toxic"))
    return audit_orders(counts.agg(F.count(F.lit(1)).alias("n")), "".join(filters) + copies)
