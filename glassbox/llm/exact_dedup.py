"""Exact deduplication by a tree merge of digest runs.

Each input partition forms a sorted run with one entry per distinct text. In
every round, groups of neighbouring runs merge into one, keeping the smallest
identifier and the summed count of each digest, until one run remains. A text
that fills a third of the corpus is thus one entry per run after the first
step, whatever its number of copies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .frames import SPACES, keep_rows, row_stamp, staged, text_or_empty

#: Runs merged into one per round, as a power of two.
MERGE_BITS = 4


def digests(docs: DataFrame) -> DataFrame:
    """(doc_id, stamp, digest, check, run) per row. ``check`` holds the length and a
    second hash of the normalised text, so a merge never rests on one digest alone."""
    text = F.regexp_replace(text_or_empty(), SPACES, " ")
    return docs.select("doc_id", row_stamp().alias("stamp"), text.alias("_text")).select(
        "doc_id",
        "stamp",
        F.unhex(F.sha2("_text", 256)).alias("digest"),
        F.struct(F.length("_text").alias("length"), F.xxhash64("_text").alias("hash")).alias("check"),
        F.spark_partition_id().alias("run"),
    )


def merge_runs(rows: DataFrame) -> DataFrame:
    """One row per distinct text: (digest, check, first, copies)."""
    entry = F.struct(F.col("doc_id").isNull().alias("missing"), "doc_id", "stamp")
    runs = rows.select("run", "digest", "check", entry.alias("first"), F.lit(1).cast("bigint").alias("copies"))
    merged = [F.min("first").alias("first"), F.sum("copies").alias("copies")]
    runs = runs.groupBy("run", "digest", "check").agg(*merged)
    last = rows.agg(F.max("run")).first()[0] or 0
    while last:
        last >>= MERGE_BITS
        runs = runs.withColumn("run", F.shiftright("run", MERGE_BITS)).groupBy("run", "digest", "check").agg(*merged)
    return runs.drop("run")


def find_copies(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs``, dropped ones too: which copy of its text stays.

    Texts are equal when they are identical after each run of ASCII white space
    becomes one space; null counts as empty. The smallest doc_id stays, a null
    one only if no other copy has an id. Rows that also share the doc_id and the
    raw text are one document loaded twice and all marked as kept; ``drop_copies``
    leaves one of them. An empty table gives an empty result.
    """
    rows = staged(digests(docs), "digests")
    groups = merge_runs(rows).select(F.col("digest").alias("_digest"), F.col("check").alias("_check"), "first", "copies")
    same = (F.col("digest") == F.col("_digest")) & (F.col("check") == F.col("_check"))
    return rows.join(groups, same).select(
        "doc_id",
        F.col("first.doc_id").alias("keep_id"),
        F.col("copies").alias("group_size"),
        (F.col("doc_id").eqNullSafe(F.col("first.doc_id")) & (F.col("stamp") == F.col("first.stamp"))).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
        "stamp",
    )


def drop_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one row left of each group of equal texts. All its columns stay,
    whatever their names."""
    return keep_rows(docs, find_copies(docs))
