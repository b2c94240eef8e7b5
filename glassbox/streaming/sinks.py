"""Idempotent micro-batch sinks.

Each micro-batch is written as its own committed folder, named by the
batch id, below a target folder. A batch replayed after a restart finds its
folder committed and writes nothing; a folder left half-written by a crash
is ignored because readers only take committed folders. Together with the
query checkpoint this gives each row exactly once in the target.

An upserted table is cut into buckets by key. A micro-batch writes to the buckets that it
touches and leaves the others alone. Every second batch merges its rows with the one
before, every fourth with the three before, and so on: a row is written again only as
often as the number of batches doubles, and a bucket consists of few parts.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ..sources.loaders import latest_versions
from ..sources.store import _filesystem, committed_attempt, write_once


def write_batch(df: DataFrame, target: str, batch_id: int) -> None:
    """Commit one micro-batch under ``target/batch=<id>`` unless it is there."""
    write_once(df, f"{target}/batch={batch_id:012d}")


def committed_batches(spark: SparkSession, target: str) -> list[str]:
    """Folders of all committed micro-batches below ``target``."""
    fs, hpath = _filesystem(spark, target)
    if not fs.exists(hpath):
        return []
    out = []
    for status in fs.listStatus(hpath):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith("batch="):
            attempt = committed_attempt(spark, status.getPath().toString())
            if attempt is not None:
                out.append(attempt)
    return sorted(out)


def read_batches(spark: SparkSession, target: str, schema) -> DataFrame:
    """All committed micro-batches as one DataFrame (empty if none)."""
    dirs = committed_batches(spark, target)
    if not dirs:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*dirs)


#: Parts of an upserted table, by a hash of the key.
BUCKETS = 64


def upsert_batch(batch: DataFrame, target: str, batch_id: int, key: str, version: str, buckets: int = BUCKETS) -> None:
    """Merge a micro-batch into the table at ``target``: per ``key`` the row with the greatest
    ``version`` stays. A replayed batch changes nothing."""
    spark = batch.sparkSession
    own = latest_versions(batch, key, version, batch.columns).withColumn("bucket", F.pmod(F.hash(key), F.lit(buckets)))
    held = {b: [path for i, path in parts if i >= _merged_from(batch_id)] for b, parts in _buckets(spark, target, batch_id).items()}
    merged = own
    if any(held.values()):
        own = own.persist()
        touched = {r[0] for r in own.select("bucket").distinct().collect()}
        parts = [spark.read.schema(batch.schema).parquet(*held[b]).withColumn("bucket", F.lit(b)) for b in touched if held.get(b)]
        merged = latest_versions(reduce(DataFrame.unionByName, parts, own), key, version, own.columns)
    write_once(merged.repartition("bucket"), f"{target}/batch={batch_id:012d}", ["bucket"])
    own.unpersist()


def _merged_from(batch_id: int) -> int:
    """The first batch whose rows batch ``batch_id`` takes over: batch 7 merges all since
    batch 0, batch 5 those since batch 4, batch 6 has only its own."""
    return (batch_id + 1) & batch_id


def _buckets(spark: SparkSession, target: str, before: int | None = None) -> dict[int, list[tuple[int, str]]]:
    """The batches and folders that make up each bucket, of batches below ``before``."""
    found: dict[int, list[tuple[int, str]]] = {}
    for path in committed_batches(spark, target):
        batch_id = int(path.rsplit("/batch=", 1)[1].split("/")[0])
        if before is not None and batch_id >= before:
            continue
        fs, hpath = _filesystem(spark, path)
        for status in fs.listStatus(hpath):
            name = status.getPath().getName()
            if name.startswith("bucket="):
                parts = found.setdefault(int(name.removeprefix("bucket=")), [])
                parts[:] = [part for part in parts if part[0] < _merged_from(batch_id)]
                parts.append((batch_id, status.getPath().toString()))
    return found


def read_upserted(spark: SparkSession, target: str, schema: StructType) -> DataFrame:
    """The upserted table at ``target``, one row per key (empty if nothing arrived). The
    first column of ``schema`` is the key, the last one the version."""
    found = _buckets(spark, target).values()
    folders = [path for parts in found for _, path in parts]
    if not folders:
        return spark.createDataFrame([], schema)
    rows = spark.read.schema(schema).parquet(*folders)
    return rows if len(folders) == len(found) else latest_versions(rows, rows.columns[0], rows.columns[-1], rows.columns)
