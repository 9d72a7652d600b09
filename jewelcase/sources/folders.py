"""Helpers for small files and folders on any file system that Spark supports."""

from __future__ import annotations

import threading
import uuid
from urllib.parse import quote

from pyarrow import fs
from pyspark.sql import SparkSession

# Some file systems overwrite on rename, so the existence check and rename must be atomic.
_RENAME_LOCK = threading.Lock()


class Folder:
    """A folder accessed through the Hadoop FileSystem API, using the session's configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._new_path = spark._jvm.org.apache.hadoop.fs.Path
        hadoop_path = self._new_path(path)
        self._files = hadoop_path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self._path = self._files.makeQualified(hadoop_path)
        self.uri: str = self._path.toString()

    def child(self, name: str) -> Folder:
        return Folder(self._spark, f"{self.uri}/{name}")

    def create_for_this_run(self) -> None:
        """Create this folder, which must not exist yet, and delete it on application exit."""
        if self._files.exists(self._path):
            raise FileExistsError(self.uri)
        self._files.mkdirs(self._path)
        self._files.deleteOnExit(self._path)

    def last_name(self, pattern: str) -> str | None:
        """Return the lexicographically last file name matching a glob pattern, or ``None``."""
        matches = self._files.globStatus(self._new_path(self._path, pattern))
        return matches[len(matches) - 1].getPath().getName() if matches else None

    def read_text(self, name: str) -> str:
        path = self._new_path(self._path, name)
        if not self._files.exists(path):
            raise FileNotFoundError(path.toString())
        stream = self._files.open(path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a text file atomically; raise ``FileExistsError`` if it already exists."""
        temp_path = self._new_path(self._path, f"_{uuid.uuid4().hex}.tmp")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        target_path = self._new_path(self._path, name)
        with _RENAME_LOCK:
            renamed = not self._files.exists(target_path) and self._files.rename(
                temp_path, target_path
            )
        if not renamed:
            self._files.delete(temp_path, False)
            raise FileExistsError(target_path.toString())


def mounted_path(uri: str) -> str | None:
    """Return the local path of a ``file:`` URI, or ``None`` for any other scheme."""
    scheme, _, path = uri.partition(":")
    return path if scheme == "file" else None


def resolve_task_file_system(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop-style URI to a PyArrow file system and path for use in a Python task."""
    if path := mounted_path(uri):
        return fs.LocalFileSystem(), path
    return fs.FileSystem.from_uri(quote(uri, ":/@").replace("s3a://", "s3://"))
