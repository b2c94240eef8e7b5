"""Tables stored in key order, so that asking for a few keys reads a few files."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .store import committed_attempt, write_once

#: Rows of one file; fewer make a lookup read less, but the list of files longer.
FILE_ROWS = 1_000_000


def store_sorted(spark: SparkSession, path: str, key: str, rows: Callable[[], DataFrame], file_rows: int = FILE_ROWS) -> None:
    """Store ``rows`` at ``path`` in the order of ``key``, once, with a table of the first
    and last key of every file. A key may be repeated; rows without one are stored but
    never found."""
    if committed_attempt(spark, f"{path}/rows") is None:
        ordered = rows().repartitionByRange(F.col(f"`{key}`")).sortWithinPartitions(F.col(f"`{key}`"))
        write_once(ordered, f"{path}/rows", maxRecordsPerFile=file_rows)
    if committed_attempt(spark, f"{path}/ranges") is None:
        stored = spark.read.parquet(committed_attempt(spark, f"{path}/rows"))
        keyed = stored.select(F.col("_metadata.file_name").alias("file"), F.col(f"`{key}`").alias("key"))
        write_once(keyed.groupBy("file").agg(F.min("key").alias("first"), F.max("key").alias("last")), f"{path}/ranges")


def take_rows(spark: SparkSession, path: str, key: str, keys: list) -> DataFrame:
    """The stored rows of ``keys``, a list short enough for a filter. Only files whose
    range of keys holds one of them are read."""
    folder = committed_attempt(spark, f"{path}/rows")
    ranges = spark.read.parquet(committed_attempt(spark, f"{path}/ranges"))
    wanted = F.array(*map(F.lit, keys))
    held = F.exists(wanted, lambda k: k.between(F.col("first"), F.col("last"))) if keys else F.lit(False)
    files = [f"{folder}/{r.file}" for r in ranges.where(held).select("file").collect()]
    schema = spark.read.parquet(folder).schema
    if not files:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*files).where(F.col(f"`{key}`").isin(keys))
