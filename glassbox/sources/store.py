"""Shared storage for job outputs, written once per artifact.

Every job writes its artifacts below the shared folder the cluster names in
``spark.checkpoint.dir``. An artifact is committed when its folder holds
Spark's ``_SUCCESS`` marker; a rerun after a failure reuses committed
artifacts and writes any missing one into a fresh attempt folder, so nothing
written earlier is ever deleted or overwritten.
"""

from __future__ import annotations

import hashlib
import tempfile
import uuid
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

_PACKAGE_DIR = "glassbox"


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster the setting must be present. A local session without it
    (tests, a laptop) gets a fresh private folder, which is also registered
    as the checkpoint folder for ``DataFrame.checkpoint``.
    """
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None)
    if root:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(root)
        return root.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage "
            "(HDFS, S3, ABFS, ...) so outputs and checkpoints survive executor loss"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="glassbox-"))
    return sc.getCheckpointDir().rstrip("/")


def dataset_tag(data_dir: str) -> str:
    """A short stable name for an input folder, so outputs of runs over
    different inputs never collide."""
    return hashlib.md5(data_dir.rstrip("/").encode("utf-8")).hexdigest()[:12]


def input_files(spark: SparkSession, path: str) -> dict[str, str]:
    """Length and modification time of every file at or below ``path``, by its location."""
    fs, hpath = _filesystem(spark, path)
    found, files = {}, fs.listFiles(hpath, True)
    while files.hasNext():
        status = files.next()
        found[status.getPath().toString()] = f"{status.getLen()} {status.getModificationTime()}"
    return found


def contents_tag(spark: SparkSession, data_dir: str) -> str:
    """Changes whenever a file below ``data_dir`` is added, removed or rewritten:
    a hash of every file's path, length and modification time."""
    found = [f"{path} {version}" for path, version in input_files(spark, data_dir).items()]
    return hashlib.md5("\n".join([data_dir.rstrip("/"), *sorted(found)]).encode("utf-8")).hexdigest()[:12]


def _code_tag() -> str:
    """Hash of this package's source, so a rerun of the same code resumes
    from its committed artifacts while changed code computes afresh."""
    root = Path(__file__).resolve().parent.parent
    digest = hashlib.md5()
    for path in sorted(root.rglob("*")):
        if path.suffix in (".py", ".sql") and path.is_file():
            digest.update(path.relative_to(root).as_posix().encode("utf-8"))
            digest.update(path.read_bytes())
    return digest.hexdigest()[:12]


CODE_TAG = _code_tag()


def artifact_dir(spark: SparkSession, job: str, data_dir: str, artifact: str) -> str:
    """Folder of one artifact of ``job`` computed by this version of the code
    from the files that ``data_dir`` holds now."""
    return f"{shared_root(spark)}/{_PACKAGE_DIR}/{CODE_TAG}/{job}/{contents_tag(spark, data_dir)}/{artifact}"


def stream_dir(spark: SparkSession, job: str, data_dir: str, table: str) -> str:
    """Folder of a stream's checkpoint, target and model. It outlives changes of the code
    and new input files, so a restarted stream goes on where it stopped.

    A file stream reads each path once. If a known file has been rewritten, the stream
    starts anew in a folder of its own, so that the table's new rows count.
    """
    root = f"{shared_root(spark)}/{_PACKAGE_DIR}/streams/{job}/{dataset_tag(data_dir)}"
    now = input_files(spark, f"{data_dir.rstrip('/')}/{table}.parquet")
    generation = 0
    while True:
        base = f"{root}/{generation:06d}"
        fs, hpath = _filesystem(spark, f"{base}/inputs")
        known = dict(spark.read.parquet(f"{base}/inputs").collect()) if fs.exists(hpath) else {}
        if all(now.get(path, version) == version for path, version in known.items()):
            break
        generation += 1
    new = [(path, version) for path, version in now.items() if path not in known]
    if new:
        spark.createDataFrame(new, "path string, version string").coalesce(1).write.mode("append").parquet(f"{base}/inputs")
    return base


def _filesystem(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def committed_attempt(spark: SparkSession, path: str) -> str | None:
    """The committed attempt folder below ``path``, if any."""
    fs, hpath = _filesystem(spark, path)
    if not fs.exists(hpath):
        return None
    jvm = spark.sparkContext._jvm
    done = []
    for status in fs.listStatus(hpath):
        if status.isDirectory():
            marker = jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")
            if fs.exists(marker):
                done.append((status.getModificationTime(), status.getPath().toString()))
    return sorted(done)[0][1] if done else None


def write_once(df: DataFrame, path: str, partition_by: list[str] | None = None, **options: str | int) -> DataFrame:
    """Write ``df`` as the committed artifact at ``path`` unless one exists, with the
    Parquet writer's ``options``.

    Returns the committed artifact read back, so callers continue from
    storage rather than from the lineage that produced it.
    """
    spark = df.sparkSession
    existing = committed_attempt(spark, path)
    if existing is None:
        target = f"{path}/attempt-{uuid.uuid4().hex}"
        writer = df.write.mode("errorifexists").options(**options)
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(target)
        existing = committed_attempt(spark, path)
    return spark.read.parquet(existing)
