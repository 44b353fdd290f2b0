"""Versioned tables on a shared file system.

A table is a folder of versions ``v=000001``, ``v=000002``, ...  A version
counts only once its ``_COMMITTED`` marker exists, so a job stopped halfway
leaves nothing a reader would pick up, and rerunning it writes the same
version again.  Readers take the highest committed version.
"""

from __future__ import annotations

import hashlib
import re
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

MARKER = "_COMMITTED"
# "v=000003" or, for a retry after a stopped attempt, "v=000003.1a2b3c4d".
_VERSION = re.compile(r"^v=(\d+)(\.[0-9a-f]+)?$")


def file_system(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = file_system(spark, path)
    return bool(fs.exists(p))


def touch(spark: SparkSession, path: str) -> None:
    fs, p = file_system(spark, path)
    fs.create(p, False).close()


def _committed(spark: SparkSession, table_dir: str) -> dict[int, str]:
    """Committed version number -> folder (the first committed attempt of each number)."""
    fs, p = file_system(spark, table_dir)
    if not fs.exists(p):
        return {}
    out: dict[int, str] = {}
    for status in sorted(fs.listStatus(p), key=lambda s: s.getPath().getName()):
        m = _VERSION.match(status.getPath().getName())
        if m and fs.exists(status.getPath().suffix("/" + MARKER)):
            out.setdefault(int(m.group(1)), status.getPath().toString())
    return out


def committed_versions(spark: SparkSession, table_dir: str) -> list[int]:
    """Committed version numbers of a table, ascending."""
    return sorted(_committed(spark, table_dir))


def committed_path(spark: SparkSession, table_dir: str, version: int) -> str | None:
    return _committed(spark, table_dir).get(version)


def committed_paths(spark: SparkSession, table_dir: str) -> list[str]:
    """Folders of all committed versions, in version order."""
    c = _committed(spark, table_dir)
    return [c[v] for v in sorted(c)]


def latest_path(spark: SparkSession, table_dir: str) -> str | None:
    c = _committed(spark, table_dir)
    return c[max(c)] if c else None


def read_latest(spark: SparkSession, table_dir: str) -> DataFrame | None:
    path = latest_path(spark, table_dir)
    return spark.read.parquet(path) if path else None


def next_version(spark: SparkSession, table_dir: str) -> int:
    versions = committed_versions(spark, table_dir)
    return (versions[-1] + 1) if versions else 1


def fresh_path(spark: SparkSession, table_dir: str, version: int) -> str:
    """A folder for a new attempt at ``version`` that does not exist yet.

    A stopped attempt leaves its folder without a marker; it is never
    deleted or reused, the retry simply writes next to it.
    """
    base = f"{table_dir.rstrip('/')}/v={version:06d}"
    return base if not exists(spark, base) else f"{base}.{uuid.uuid4().hex[:8]}"


def commit_version(df: DataFrame, table_dir: str, version: int | None = None,
                   partition_by: list[str] | None = None, gathered: bool = False) -> str:
    """Write ``df`` as a version (the next one by default) and mark it committed.

    A version that is already committed is left as it is and its folder
    returned, so a rerun after a stop writes nothing twice.  With ``partition_by``, rows of one
    partition are brought together first, so it gets one file, or several if it is large;
    ``gathered`` says that they are together already.
    """
    spark = df.sparkSession
    if version is None:
        version = next_version(spark, table_dir)
    done = committed_path(spark, table_dir, version)
    if done:
        return done
    path = fresh_path(spark, table_dir, version)
    writer = (df.hint("rebalance", *partition_by) if partition_by and not gathered else df).write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    try:
        writer.parquet(path)
    except AnalysisException:
        # Another job created the same folder meanwhile: write a separate attempt.
        path = f"{table_dir.rstrip('/')}/v={version:06d}.{uuid.uuid4().hex[:8]}"
        writer.parquet(path)
    touch(spark, f"{path}/{MARKER}")
    return path


def fingerprint(spark: SparkSession, paths: list[str]) -> str:
    """Hash of the files under ``paths`` (names, sizes, modification times).

    Tables derived from those inputs are stored under this value, so a
    changed input gets new derived tables and an unchanged one reuses them.
    """
    items = []
    for path in paths:
        fs, p = file_system(spark, path)
        if not fs.exists(p):
            items.append((path, None))
            continue
        it = fs.listFiles(p, True)
        while it.hasNext():
            st = it.next()
            items.append((st.getPath().toString(), st.getLen(), st.getModificationTime()))
    return hashlib.sha1(repr(sorted(items, key=repr)).encode()).hexdigest()[:16]


def stored(spark: SparkSession, table_dir: str, build) -> DataFrame:
    """The committed table in ``table_dir``, building and committing it first if it is missing."""
    path = committed_path(spark, table_dir, 1) or commit_version(build(), table_dir, version=1)
    return spark.read.parquet(path)
