"""Versioned table folders: replace a table as a whole without deleting anything.

A table folder holds one sub-folder per write, ``_versions/v=<time>-<id>``.
A plain read of the table folder skips names that begin with an underscore, so
it can never mix versions.
Spark writes each version through its commit protocol and marks it with
``_SUCCESS`` only when every task has committed. Readers open the newest
committed version, so a run stopped midway leaves the previous version in
place and readable, never a mix of the two. Old versions are left for the
table's owner to expire.

Listing goes through the Hadoop FileSystem of the session, so the same code
serves local folders and cluster object stores.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession

_FOLDER = "_versions"
_PREFIX = "v="


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath, jvm


def version_name() -> str:
    """A fresh name that sorts by time."""
    millis = time.time_ns() // 1_000_000
    stamp = time.strftime("%Y%m%dT%H%M%S", time.gmtime(millis // 1000)) + f"{millis % 1000:03d}"
    return f"{_PREFIX}{stamp}-{uuid.uuid4().hex[:8]}"


def new_version_path(table_dir: str) -> str:
    """A fresh, sortable version folder below ``table_dir``."""
    return f"{table_dir.rstrip('/')}/{_FOLDER}/{version_name()}"


def committed_versions(spark: SparkSession, table_dir: str) -> list[str]:
    """Committed version folders of ``table_dir``, oldest first."""
    return committed_folders(spark, f"{table_dir.rstrip('/')}/{_FOLDER}")


def committed_folders(spark: SparkSession, folder: str) -> list[str]:
    """The committed ones of the version folders right below ``folder``, oldest first."""
    fs, hpath, jvm = _fs(spark, folder)
    if not fs.exists(hpath):
        return []
    found = []
    for status in fs.listStatus(hpath):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(_PREFIX):
            marker = jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")
            if fs.exists(marker):
                found.append(status.getPath().toString())
    return sorted(found, key=lambda p: p.rsplit("/", 1)[-1])


def latest_version(spark: SparkSession, table_dir: str) -> str:
    """The newest committed version folder; an error when there is none."""
    versions = committed_versions(spark, table_dir)
    if not versions:
        raise FileNotFoundError(f"no committed version in {table_dir}")
    return versions[-1]


def write_version(df: DataFrame, table_dir: str, fmt: str = "parquet", **options) -> str:
    """Write ``df`` as a new version of ``table_dir`` and return its path."""
    path = new_version_path(table_dir)
    df.write.mode("errorifexists").format(fmt).options(**options).save(path)
    return path


def read_latest(spark: SparkSession, table_dir: str, fmt: str = "parquet", schema=None,
                **options) -> DataFrame:
    """Read the newest committed version of ``table_dir``."""
    reader = spark.read.format(fmt).options(**options)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(latest_version(spark, table_dir))


def mark_committed(spark: SparkSession, path: str) -> None:
    """Mark a version folder written outside a DataFrame writer (a saved
    model, for example) as committed, once everything in it is in place."""
    fs, hpath, jvm = _fs(spark, path)
    fs.create(jvm.org.apache.hadoop.fs.Path(hpath, "_SUCCESS"), True).close()


def move_folder(spark: SparkSession, old: str, new: str) -> None:
    """Rename the folder ``old`` to ``new``, which must not exist."""
    fs, hpath, jvm = _fs(spark, old)
    target = jvm.org.apache.hadoop.fs.Path(new)
    fs.mkdirs(target.getParent())
    if fs.exists(target) or not fs.rename(hpath, target):
        raise OSError(f"could not move {old} to {new}")


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists in the file system that it names."""
    fs, hpath, _ = _fs(spark, path)
    return fs.exists(hpath)


def file_stamps(spark: SparkSession, path: str) -> tuple:
    """Path, time and size of every file below ``path``; changes whenever a file does."""
    fs, hpath, _ = _fs(spark, path)
    files, found = fs.listFiles(hpath, True), []
    while files.hasNext():
        status = files.next()
        found.append((status.getPath().toString(), status.getModificationTime(), status.getLen()))
    return tuple(sorted(found))


def list_subfolders(spark: SparkSession, path: str, prefix: str) -> list[str]:
    """Sub-folders of ``path`` whose names start with ``prefix``, sorted by name."""
    fs, hpath, _ = _fs(spark, path)
    if not fs.exists(hpath):
        return []
    names = [s.getPath().toString() for s in fs.listStatus(hpath)
             if s.isDirectory() and s.getPath().getName().startswith(prefix)]
    return sorted(names, key=lambda p: p.rsplit("/", 1)[-1])


def discard_uncommitted(spark: SparkSession, path: str) -> None:
    """Remove a version folder this run created and will not commit."""
    fs, hpath, jvm = _fs(spark, path)
    if fs.exists(jvm.org.apache.hadoop.fs.Path(hpath, "_SUCCESS")):
        raise ValueError(f"{path} is committed")
    if fs.exists(hpath):
        fs.delete(hpath, True)
