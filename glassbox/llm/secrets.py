"""Secret scanning over every version of every file, through a ledger of blobs.

A blob is a text named by its SHA-256 digest. The ledger records which blobs a
rule version has scanned and what it found there, so a scan reads only new
blob and rule-version pairs, and findings are joined back to each path and
version that holds the blob.
"""

from __future__ import annotations

import re
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .frames import staged, text_or_empty

FINDINGS = "findings array<struct<kind:string,start:int,end:int>>"
#: Change with any rule below: blobs are then scanned again.
RULES_VERSION = "2"

_ASSIGN = re.compile(
    r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII
)
_ASSIGN_NAMES = ("passw", "secret", "token", "api")
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"[0-9a-f]{24,}")
_PRIVATE_KEY = re.compile(r"-----BEGIN [A-Z ]{0,40}PRIVATE KEY-----(?:[^-]*-----END [A-Z ]{0,40}PRIVATE KEY-----)?")
_WEB_TOKEN = re.compile(r"(?<![A-Za-z0-9_-])eyJ[A-Za-z0-9_-]{8,}+\.[A-Za-z0-9_-]{8,}+\.[A-Za-z0-9_-]{8,}+")
_PREFIXED = re.compile(r"(?<![A-Za-z0-9])(?:gh[pousr]_[A-Za-z0-9]{36,}|xox[abprs]-[A-Za-z0-9-]{10,}|sk_live_[A-Za-z0-9]{16,})")
#: Kinds in the order they are listed for equal starts.
KINDS = ("assign", "access", "hex", "private_key", "web_token", "service_token")


def find_secrets(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) in code points by start, then kind. ``assign`` wants a
    value of 6 characters or more, ``access`` 20 in all, ``hex`` 24."""
    found = []
    folded = text.lower()
    if any(name in folded for name in _ASSIGN_NAMES):
        found += [("assign", *m.span()) for m in _ASSIGN.finditer(text) if len(m[2]) >= 6]
    for kind, mark, rule in (
        ("access", "AKIA", _ACCESS),
        ("hex", "", _HEX),
        ("private_key", "PRIVATE KEY-----", _PRIVATE_KEY),
        ("web_token", "eyJ", _WEB_TOKEN),
    ):
        if mark in text:
            found += [(kind, *m.span()) for m in rule.finditer(text)]
    if any(mark in text for mark in ("gh", "xox", "sk_live_")):
        found += [("service_token", *m.span()) for m in _PREFIXED.finditer(text)]
    return sorted(found, key=lambda f: (f[1], KINDS.index(f[0])))


def open_ledger(spark: SparkSession, path: str) -> DataFrame:
    """The ledger at ``path``, empty where nothing has been scanned yet."""
    schema = f"blob binary, rules string, {FINDINGS}"
    empty = spark.range(0).selectExpr("cast(null as binary) blob", "'' rules", f"cast(null as {FINDINGS.partition(' ')[2]}) findings")
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return spark.read.schema(schema).parquet(path) if files.exists(folder) else empty


def scan_versions(
    versions: DataFrame,
    ledger: str,
    text: str = "text",
    rules: str = RULES_VERSION,
    find: Callable[[str], list[tuple[str, int, int]]] = find_secrets,
) -> DataFrame:
    """``versions`` without its text, plus ``blob`` and ``findings``.

    Each row is one version of one path; ``ledger`` is a folder on shared storage
    that grows with every call and keeps each rule version apart. A null text is an empty blob. Equal texts are
    scanned once, however many rows hold them. An empty table scans nothing.
    """
    import pyarrow as pa

    spark = versions.sparkSession
    blob = F.unhex(F.sha2(text_or_empty(text), 256)).alias("blob")
    other = [c for c in versions.columns if c not in (text, "blob", "findings")]
    version = F.xxhash64(*[F.col(f"`{c}`").cast("string") for c in other]) if other else F.lit(0).cast("bigint")
    row = F.struct(*[F.col(f"`{c}`") for c in other]) if other else F.struct(F.lit(None).cast("string").alias("nothing"))
    rows = staged(versions.select(row.alias("row"), blob, version.alias("version")), "versions")
    seen = open_ledger(spark, ledger).where(F.col("rules") == rules).select("blob")
    held = rows.groupBy("blob").agg(F.min("version").alias("version")).join(seen, "blob", "left_anti")
    unseen = staged(held, "unseen-blobs")

    def scan(batches):
        for batch in batches:
            found = [[dict(zip(("kind", "start", "end"), f)) for f in find(t)] for t in batch.column(1).to_pylist()]
            kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, kind)], ["blob", "findings"])

    texts = versions.select(blob, text_or_empty(text).alias("text"), version.alias("version"))
    new = texts.join(unseen, ["blob", "version"], "left_semi").select("blob", "text").mapInArrow(scan, f"blob binary, {FINDINGS}").groupBy("blob").agg(F.first("findings").alias("findings"))
    new.select("blob", F.lit(rules).alias("rules"), "findings").write.mode("append").partitionBy("rules").parquet(ledger)
    known = open_ledger(spark, ledger).where(F.col("rules") == rules).dropDuplicates(["blob"]).select("blob", "findings")
    known = staged(known.join(rows.select("blob").distinct(), "blob", "left_semi"), "findings")
    return rows.join(known, "blob").select(*[F.col("row").getField(c).alias(c) for c in other], "blob", "findings")
