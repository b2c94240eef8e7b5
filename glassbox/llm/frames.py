"""Helpers shared by the corpus operators."""

from __future__ import annotations

import sys
import types
import uuid
from collections.abc import Callable, Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from glassbox.sources.store import shared_root

#: Runs of ASCII white space, and the words between them.
SPACES = r"[\x20\x09-\x0D]+"
WORDS = r"[^\x20\x09-\x0D]+"


def read_corpus(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """One corpus table (``<table>.parquet``, a file or a folder) of ``data_dir``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{table}.parquet")


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and read it back.

    Cuts the lineage, so a lost executor costs a reread and not a recomputation,
    and gives the optimiser the table's true size. Every call takes a new folder.
    """
    spark = df.sparkSession
    path = f"{shared_root(spark)}/corpus/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def text_or_empty(column: str = "text") -> Column:
    return F.coalesce(F.col(column), F.lit(""))


def in_slices(column, rows: int = 200) -> Iterator[list]:
    """An Arrow column as Python lists of a few rows, so that a batch's texts are
    not held twice."""
    for at in range(0, len(column), rows):
        yield column.slice(at, rows).to_pylist()


def per_worker(key: str, make: Callable):
    """An object that lives as long as the Python worker process, so that tasks
    which reuse the worker do not load a tokenizer or refill a cache again."""
    kept = sys.modules.setdefault("_corpus_worker_state", types.ModuleType("_corpus_worker_state"))
    if not hasattr(kept, key):
        setattr(kept, key, make())
    return getattr(kept, key)


def numbered(df: DataFrame, column: str, name: str = "number") -> DataFrame:
    """Add the 0-based place of each row in the order of ``column``, nulls last.

    Rows are sorted within ranges of the column, and a range's offset is the
    total of the ranges before it, so no task sorts the whole table.
    """
    from pyspark.sql import Window

    order = F.col(column).asc_nulls_last()
    ranged = staged(df.repartitionByRange(order).withColumn("_range", F.spark_partition_id()), "ranges")
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = ranged.groupBy("_range").count().withColumn("_before", F.coalesce(F.sum("count").over(before), F.lit(0)))
    within = F.row_number().over(Window.partitionBy("_range").orderBy(order))
    return (
        ranged.join(offsets.drop("count"), "_range")
        .withColumn(name, within + F.col("_before") - 1)
        .drop("_range", "_before")
    )


def row_stamp(text: str = "text") -> Column:
    """Hash of a row's raw text; with ``doc_id`` it finds a row again in a later scan."""
    return F.xxhash64(text_or_empty(text))


def whole_row(docs: DataFrame) -> Column:
    """All columns of ``docs`` as one, so that none of their names can clash with those
    that an operator adds."""
    return F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row")


def keep_rows(docs: DataFrame, judged: DataFrame) -> DataFrame:
    """The rows of ``docs`` that ``judged`` (doc_id, stamp, kept) keeps.

    The join takes the dropped rows, which are few. Rows alike in doc_id and stamp
    are the same document loaded twice: one of them stays. ``docs`` may have further
    columns of any name.
    """
    judged = staged(judged.select(F.col("doc_id").alias("id"), F.col("stamp").alias("mark"), "kept"), "judged-rows")
    rows = docs.select(whole_row(docs), "doc_id", row_stamp().alias("stamp"))
    same = F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("stamp") == F.col("mark"))
    found = rows.join(judged.where("not kept"), same, "left_anti")
    if not judged.where("kept").groupBy("id", "mark").count().where("count > 1").isEmpty():
        found = found.dropDuplicates(["doc_id", "stamp"])
    return found.select("row.*")
