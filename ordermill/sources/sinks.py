"""Published tables as numbered snapshot folders.

A table is a folder of snapshots ``v000001``, ``v000002``, ... each a complete
Parquet dataset committed by Spark's output committer (which writes its
``_SUCCESS`` marker last).  Readers take the highest committed snapshot, so a
new version replaces the previous one atomically and a failed write is never
seen.  Writers only ever add a new folder: nothing existing is overwritten or
deleted, and old snapshots stay for readers still using them.  Retention of old
snapshots is an operational choice left to the storage's lifecycle rules.

The folder listing goes through the Hadoop FileSystem of the session, so the
same code works on HDFS, object stores and local disks.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession

_VERSION = re.compile(r"^v(\d{6,})(-r\d+)?$")
# Finds the snapshot number in the path of one of its data files.
SNAPSHOT_OF_FILE = r"/v([0-9]{6,})(?:-r[0-9]+)?/[^/]*$"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p, jvm


def _snapshots(spark: SparkSession, table_dir: str) -> dict[str, tuple[int, bool]]:
    """Snapshot folder name -> (version, committed) for every snapshot folder of ``table_dir``."""
    fs, root, jvm = _fs(spark, table_dir)
    if not fs.exists(root):
        return {}
    out = {}
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        m = _VERSION.match(name)
        if m and status.isDirectory():
            done = fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS"))
            out[name] = (int(m.group(1)), bool(done))
    return out


def _committed(spark: SparkSession, table_dir: str) -> list[tuple[int, str]]:
    """Committed snapshots by version, then by attempt: a longer name is a later attempt."""
    found = [(v, name) for name, (v, done) in _snapshots(spark, table_dir).items() if done]
    return sorted(found, key=lambda x: (x[0], len(x[1]), x[1]))


def committed_versions(spark: SparkSession, table_dir: str) -> list[int]:
    """Snapshot numbers of ``table_dir`` whose write completed, ascending."""
    return sorted({v for v, _ in _committed(spark, table_dir)})


def committed_paths(spark: SparkSession, table_dir: str) -> dict[int, str]:
    """Snapshot number -> path of its last committed attempt, ascending."""
    return {v: f"{table_dir.rstrip('/')}/{name}" for v, name in _committed(spark, table_dir)}


def latest_version(spark: SparkSession, table_dir: str) -> int | None:
    versions = committed_versions(spark, table_dir)
    return versions[-1] if versions else None


def latest_path(spark: SparkSession, table_dir: str, below: int | None = None) -> str | None:
    """Path of the newest committed snapshot (older than ``below`` when given), or None."""
    found = [(v, n) for v, n in _committed(spark, table_dir) if below is None or v < below]
    return f"{table_dir.rstrip('/')}/{found[-1][1]}" if found else None


def publish(df: DataFrame, table_dir: str, version: int | None = None, again: bool = False) -> str:
    """Write ``df`` as snapshot ``version`` of ``table_dir`` (default: the next one); return its path.

    An existing folder is never overwritten.  When ``version`` is already
    committed the write is skipped, or with ``again`` goes to a retry folder that
    readers prefer.  A folder left by a failed attempt is kept as well.
    """
    spark = df.sparkSession
    snaps = _snapshots(spark, table_dir)
    if version is None:
        version = max([v for v, _ in snaps.values()], default=0) + 1
    base = f"v{version:06d}"
    for name, (v, done) in sorted(snaps.items()):
        if v == version and done and not again:
            return f"{table_dir.rstrip('/')}/{name}"
    name, attempt = base, 0
    while name in snaps:
        attempt += 1
        name = f"{base}-r{attempt}"
    path = f"{table_dir.rstrip('/')}/{name}"
    df.write.mode("errorifexists").parquet(path)
    return path


def read_published(spark: SparkSession, table_dir: str) -> DataFrame:
    """The newest committed snapshot of ``table_dir``."""
    path = latest_path(spark, table_dir)
    if path is None:
        raise FileNotFoundError(f"no committed snapshot under {table_dir}")
    return spark.read.parquet(path)


def read_published_or(spark: SparkSession, table_dir: str, empty: DataFrame, below: int | None = None) -> DataFrame:
    """The newest snapshot (older than ``below`` when given), or ``empty`` when there is none."""
    path = latest_path(spark, table_dir, below)
    return empty if path is None else spark.read.schema(empty.schema).parquet(path)
