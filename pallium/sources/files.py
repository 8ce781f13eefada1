"""Small file-system helpers over Hadoop's FileSystem API.

Used to see which writes finished: Spark leaves a ``_SUCCESS`` marker in a
folder once a write job commits, so a folder without it is an interrupted
write that readers must ignore.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import SparkSession

# Folders written by this process; nothing else is ever removed.
_made: set[str] = set()


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p))


def committed(spark: SparkSession, path: str) -> bool:
    """True when a Spark write into ``path`` committed."""
    return exists(spark, path.rstrip("/") + "/_SUCCESS")


def subfolders(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders directly inside ``path`` (empty when it does not exist)."""
    fs, p = _fs_path(spark, path)
    if not fs.exists(p):
        return []
    return sorted(st.getPath().getName() for st in fs.listStatus(p) if st.isDirectory())


def list_files(spark: SparkSession, path: str) -> list[str]:
    """Names of the files directly inside ``path``."""
    fs, p = _fs_path(spark, path)
    if not fs.exists(p):
        return []
    return sorted(st.getPath().getName() for st in fs.listStatus(p) if st.isFile())


def size_bytes(spark: SparkSession, path: str) -> int:
    """Bytes stored under ``path``."""
    fs, p = _fs_path(spark, path)
    return int(fs.getContentSummary(p).getLength())


def made(path: str) -> str:
    """Remember that this run wrote the folder ``path``."""
    _made.add(path.rstrip("/"))
    return path


def remove_made(spark: SparkSession, paths: Iterable[str]) -> list[str]:
    """Delete those of the folders that this run wrote; returns the others, which are their owner's to delete."""
    left = []
    for path in paths:
        if path.rstrip("/") in _made:
            fs, p = _fs_path(spark, path)
            fs.delete(p, True)
            _made.discard(path.rstrip("/"))
        else:
            left.append(path)
    return left


def touch(spark: SparkSession, path: str) -> None:
    """Make an empty file; of two jobs that try, one fails."""
    fs, p = _fs_path(spark, path)
    fs.create(p, False).close()
