"""A log of what recurring loads have committed: one empty folder per commit, whose name is the entry.

A folder appears whole or not at all, so a load that stops between two commits leaves
the first one done and the second one to do. The log may lie in any file system
that Spark can reach.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


class CommitLog:
    """The commits below `path`, each a tuple of short texts without "~" or "/"."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        hadoop = spark._jvm.org.apache.hadoop.fs
        self._entry = lambda name: hadoop.Path(f"{path}/{name}")
        self._folder = hadoop.Path(path)
        self._store = self._folder.getFileSystem(spark._jsc.hadoopConfiguration())

    def entries(self) -> list[tuple[str, ...]]:
        """All commits, sorted."""
        if not self._store.exists(self._folder):
            return []
        return sorted(tuple(found.getPath().getName().split("~")) for found in self._store.listStatus(self._folder))

    def add(self, *entry: str) -> None:
        """Records a commit; recording it again changes nothing."""
        self._store.mkdirs(self._entry("~".join(entry)))
