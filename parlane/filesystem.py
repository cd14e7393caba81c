"""Hadoop file system operations that Spark's writers don't provide. File contents are never read or written here."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


class FileSystem:
    """Hadoop file system wrapper rooted at ``folder``. All paths are relative to that folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self._gateway = spark.sparkContext._gateway
        self._hadoop = spark._jvm.org.apache.hadoop.fs
        self._new_path = self._hadoop.Path
        root = self._new_path(folder)
        self._fs = root.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self.folder: str = self._fs.makeQualified(root).toString().rstrip("/")
        self._claimed: set[str] = set()

    def url(self, path: str) -> str:
        return f"{self.folder}/{path}"

    def exists(self, path: str) -> bool:
        return self._fs.exists(self._path(path))

    def make_folder(self, path: str) -> None:
        self._fs.mkdirs(self._path(path))

    def glob(self, pattern: str) -> list[str]:
        """Return the sorted paths that match ``pattern``."""
        statuses = self._fs.globStatus(self._path(pattern)) or []
        return sorted(
            status.getPath().toString()[len(self.folder) + 1 :] for status in statuses
        )

    def move(self, source: str, target: str) -> None:
        """Move a file or folder, raising ``FileExistsError`` if ``target`` already exists."""
        if self.exists(target):
            raise FileExistsError(self.url(target))
        self._rename(source, target)

    def put(self, source: str, target: str) -> None:
        """Move a completed file to ``target``, overwriting it atomically where the file system supports that."""
        if not self.exists(target):
            self._rename(source, target)
            return
        options = self._gateway.new_array(self._hadoop.Options.Rename, 1)
        options[0] = self._hadoop.Options.Rename.OVERWRITE
        context = self._hadoop.FileContext.getFileContext(
            self._fs.getUri(), self._fs.getConf()
        )
        context.rename(self._path(source), self._path(target), options)

    def claim(self, path: str) -> str:
        """Register a path that doesn't exist yet so that ``release`` can delete its output later."""
        if self.exists(path):
            raise FileExistsError(self.url(path))
        self._claimed.add(path)
        return path

    def release(self, path: str) -> None:
        """Recursively delete a path. Only paths claimed by this instance can be deleted."""
        self._claimed.remove(path)
        self._fs.delete(self._path(path), True)

    @contextmanager
    def staging(self) -> Iterator[str]:
        """Yield a unique staging folder path and delete the folder on exit."""
        path = self.claim(f"_staging/{uuid.uuid4().hex}")
        try:
            yield path
        finally:
            self.release(path)

    def _rename(self, source: str, target: str) -> None:
        destination = self._path(target)
        self._fs.mkdirs(destination.getParent())
        if not self._fs.rename(self._path(source), destination):
            raise OSError(f"Could not move {self.url(source)} to {self.url(target)}.")

    def _path(self, path: str) -> JavaObject:
        return self._new_path(self.url(path))
