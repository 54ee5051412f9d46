"""An append-only log of short entries, kept as the names of empty files in one folder.

Creating a file either happens as a whole or not at all, and listing the folder
shows what is committed now, so readers in other processes see every entry.  A
folder that does not exist is an empty log; any other failure is raised.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


class CommitLog:
    def __init__(self, spark: SparkSession, path: str):
        self._fs = spark._jvm.org.apache.hadoop.fs
        self._folder = self._fs.Path(path)
        self._files = self._folder.getFileSystem(spark._jsc.hadoopConfiguration())

    def entries(self) -> list[tuple[int, str]]:
        """Committed ``(number, entry)`` pairs in order."""
        if not self._files.exists(self._folder):
            return []
        names = [f.getPath().getName() for f in self._files.listStatus(self._folder)]
        return sorted((int(n[:12]), n[13:]) for n in names if n[:12].isdigit())

    def add(self, entry: str, number: int | None = None) -> int:
        """Commit ``entry`` under the next number, or under ``number`` when its only writer keeps count."""
        if number is None:
            number = max((n for n, _ in self.entries()), default=-1) + 1
        self._files.create(self._fs.Path(self._folder, f"{number:012d}_{entry}"), False).close()
        return number
