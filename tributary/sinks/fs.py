"""Driver-side file system calls on a path's own Hadoop file system.

Existence checks, listings and renames go through the JVM gateway of a
classic Spark session, so they work on any Hadoop-compatible store (local,
HDFS, object stores) with the session's configuration.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


class Fs:
    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._jvm = spark.sparkContext._jvm
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()

    def _path(self, p: str):
        return self._jvm.org.apache.hadoop.fs.Path(p)

    def _fs(self, p: str):
        return self._path(p).getFileSystem(self._conf)

    def exists(self, p: str) -> bool:
        return bool(self._fs(p).exists(self._path(p)))

    def list_names(self, p: str) -> list[str]:
        """Names directly under ``p``; empty when ``p`` does not exist."""
        fs = self._fs(p)
        path = self._path(p)
        if not fs.exists(path):
            return []
        return sorted(str(s.getPath().getName()) for s in fs.listStatus(path))

    def glob(self, pattern: str) -> list[tuple[str, int]]:
        """Paths matching ``pattern`` with their modification times."""
        fs = self._fs(pattern)
        found = fs.globStatus(self._path(pattern))
        if found is None:
            return []
        return [(str(s.getPath().toString()), int(s.getModificationTime())) for s in found]

    def rename(self, src: str, dst: str) -> None:
        """Rename ``src`` to ``dst``; ``dst`` must not exist (renaming onto a
        directory would nest ``src`` inside it)."""
        if self.exists(dst):
            raise FileExistsError(dst)
        if not self._fs(src).rename(self._path(src), self._path(dst)):
            raise OSError(f"rename failed: {src} -> {dst}")
        if not self.exists(dst):
            raise OSError(f"rename left no target: {dst}")

    def delete(self, p: str) -> None:
        """Recursively delete ``p``. Callers only pass paths they created."""
        self._fs(p).delete(self._path(p), True)

    def mkdirs(self, p: str) -> None:
        self._fs(p).mkdirs(self._path(p))
