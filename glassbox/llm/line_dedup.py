"""Removing lines that many documents share, by levelled runs of line hashes.

Documents arrive in batches, the largest ids first. A batch's lines are
merge-anti-joined with the runs of all batches before it: a line that no run has is
new and stays in the batch's largest document, any other only adds to the line's
count. The batch then becomes a sorted run of its own. Whenever a level has
``FANOUT`` runs they merge into one of the next level, so a line is rewritten once
per level and a batch meets few runs, however many came before.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .frames import staged, text_or_empty

#: Runs of one level that merge into a run of the next.
FANOUT = 2
#: Stands for a null id, which counts as the smallest.
_NO_ID = -(1 << 63)


def line_key(line: bytes) -> bytes:
    """What makes two lines the same: their text without ASCII white space at the
    ends and without the case of A to Z."""
    return line.strip().lower()


def _line_hash(line: bytes, least_points: int) -> bytes | None:
    """128-bit hash of a line's key; None for a key under ``least_points`` characters."""
    from xxhash import xxh3_128_digest

    key = line_key(line)
    if len(key) < least_points or len(key) < 4 * least_points and len(key.decode("utf-8", "replace")) < least_points:
        return None
    return xxh3_128_digest(key)


def _identified(docs: DataFrame) -> DataFrame:
    return docs.select(F.coalesce(F.col("doc_id").cast("bigint"), F.lit(_NO_ID)).alias("id"), text_or_empty().cast("binary").alias("text"))


def hashed_lines(docs: DataFrame, least_points: int) -> DataFrame:
    """(id, line) for every distinct long line of every row."""
    import pyarrow as pa

    def lines(batches):
        for batch in batches:
            ids, texts = batch.column(0).to_pylist(), batch.column(1)
            for at in range(0, len(ids), 500):
                found = [{_line_hash(line, least_points) for line in text.split(b"\n")} - {None} for text in texts.slice(at, 500).to_pylist()]
                owners = [i for i, hashes in zip(ids[at : at + 500], found) for _ in hashes]
                hashes = [h for some in found for h in some]
                yield pa.RecordBatch.from_arrays([pa.array(owners, pa.int64()), pa.array(hashes, pa.binary())], ["id", "line"])

    return _identified(docs).mapInArrow(lines, "id bigint, line binary")


def _merged(runs: list[DataFrame]) -> DataFrame:
    """Runs (line, documents, keeper) as one. Only one of them names a line's keeper."""
    rows = reduce(DataFrame.unionByName, runs)
    return rows.groupBy("line").agg(F.sum("documents").alias("documents"), F.max("keeper").alias("keeper"))


def _as_run(rows: DataFrame) -> DataFrame:
    return staged(rows.repartition("line").sortWithinPartitions("line"), "line-run")


def add_batch(levels: list[list[DataFrame]], lines: DataFrame) -> list[list[DataFrame]]:
    """The levels of runs after one more batch of (id, line) rows."""
    own = lines.distinct().groupBy("line").agg(F.count(F.lit(1)).alias("documents"), F.max("id").alias("keeper"))
    runs = [run for level in levels for run in level]
    if runs:
        kept = reduce(DataFrame.unionByName, runs).where("keeper is not null").select("line", F.lit(True).alias("known"))
        own = own.join(kept, "line", "left").withColumn("keeper", F.when(F.col("known").isNull(), F.col("keeper"))).drop("known")
    levels = [[*levels[0], _as_run(own)], *levels[1:]] if levels else [[_as_run(own)]]
    for at in range(len(levels)):
        if len(levels[at]) >= FANOUT:
            if at + 1 == len(levels):
                levels.append([])
            levels[at + 1], levels[at] = [*levels[at + 1], _as_run(_merged(levels[at]))], []
    return levels


def drop_repeated_lines(docs: DataFrame, least_points: int = 40, least_documents: int = 5, batches: int = 4) -> DataFrame:
    """One row per row of ``docs``: (doc_id, n_lines, n_dropped, text).

    Lines end at a newline. One whose key has ``least_points`` characters or more
    and is in ``least_documents`` documents or more goes from every document but
    the one with the largest doc_id that has it; there every copy stays. Rows that
    share an id are one document, and so are all rows without an id, which counts
    as the smallest. A null or empty text is one empty line. The result does not
    depend on ``batches``. An empty table gives an empty result. Other columns are
    ignored.
    """
    import pyarrow as pa

    lines = staged(hashed_lines(docs, least_points), "lines")
    edges = lines.agg(F.percentile_approx("id", [i / batches for i in range(1, batches)])).first()[0] or []
    levels: list[list[DataFrame]] = []
    upper = None
    for lower in [*sorted(set(edges), reverse=True), None]:
        batch = lines if lower is None else lines.where(F.col("id") > lower)
        levels = add_batch(levels, batch if upper is None else batch.where(F.col("id") <= upper))
        upper = lower
    repeated = _merged([run for level in levels for run in level]).where(F.col("documents") >= least_documents)
    repeated = staged(repeated.select(F.col("line").alias("shared"), "keeper"), "repeated-lines")
    gone = lines.join(repeated, (F.col("line") == F.col("shared")) & (F.col("id") < F.col("keeper")))
    gone = gone.groupBy(F.col("id").alias("owner")).agg(F.collect_set("line").alias("gone"))

    def rewrite(batches):
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                ids, texts, gone = (batch.column(i).slice(at, 500).to_pylist() for i in range(3))
                counts, dropped, kept = [], [], []
                for text, drop in zip(texts, gone):
                    left = every = text.split(b"\n")
                    if drop:
                        drop = set(drop)
                        left = [line for line in every if _line_hash(line, least_points) not in drop]
                        text = b"\n".join(left)
                    counts.append(len(every))
                    dropped.append(len(every) - len(left))
                    kept.append(text)
                columns = [pa.array([None if i == _NO_ID else i for i in ids], pa.int64()), pa.array(counts, pa.int64()), pa.array(dropped, pa.int64())]
                yield pa.RecordBatch.from_arrays([*columns, pa.array(kept, pa.binary()).cast(pa.string())], ["doc_id", "n_lines", "n_dropped", "text"])

    rows = _identified(docs).join(gone, F.col("id") == F.col("owner"), "left").select("id", "text", "gone")
    return rows.mapInArrow(rewrite, "doc_id bigint, n_lines bigint, n_dropped bigint, text string")
