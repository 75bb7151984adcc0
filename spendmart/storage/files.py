"""Directory and small-file operations on Spark's configured file system: HDFS, an object store or local disk."""

import uuid
from collections.abc import Iterable
from hashlib import sha256
from urllib.parse import unquote

from pyspark.sql import SparkSession


class Folder:
    """A directory accessed through the Hadoop FileSystem API."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._root = self._hadoop_path(self.path)
        self._fs = self._root.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self._is_own = False

    @property
    def uri(self) -> str:
        """The fully qualified URI, for libraries that are unaware of Hadoop's default file system."""
        return self._fs.makeQualified(self._root).toUri().toASCIIString()

    def exists(self) -> bool:
        return self._fs.exists(self._root)

    def create(self) -> None:
        self._fs.mkdirs(self._root)

    def create_for_this_run(self) -> None:
        """Create a new temporary directory that is deleted when the application exits."""
        if self.exists():
            raise FileExistsError(self.path)
        self.create()
        self._fs.deleteOnExit(self._root)
        self._is_own = True

    def remove(self, name: str) -> None:
        """Recursively delete an entry of a directory that this instance created with :meth:`create_for_this_run`."""
        if not self._is_own:
            raise PermissionError(f"{self.path} wasn't made by this run.")
        self._fs.delete(self._child(name), True)

    def names(self) -> list[str]:
        """Return the sorted names of non-hidden entries, or an empty list if the directory doesn't exist."""
        if not self.exists():
            return []
        names = (
            status.getPath().getName() for status in self._fs.listStatus(self._root)
        )
        return sorted(name for name in names if not name.startswith((".", "_")))

    def holds(self, name: str) -> bool:
        return self._fs.exists(self._child(name))

    def size(self, name: str) -> int:
        """Return the size in bytes of a file, or of all files under a subdirectory."""
        return self._fs.getContentSummary(self._child(name)).getLength()

    def stamp(self, file_uris: Iterable[str]) -> str:
        """Return a fingerprint of the given files that changes when one is added, removed or rewritten."""
        statuses = (
            self._fs.getFileStatus(self._hadoop_path(unquote(uri)))
            for uri in sorted(file_uris)
        )
        metadata = [
            (status.getPath().toString(), status.getLen(), status.getModificationTime())
            for status in statuses
        ]
        return sha256(repr(metadata).encode()).hexdigest()

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_new(self, name: str, text: str) -> None:
        """Create a file atomically. Raises ``FileExistsError`` if it already exists."""
        temp_path = self._child(f".{uuid.uuid4().hex}")
        target_path = self._child(name)
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self._fs.exists(target_path) or not self._fs.rename(temp_path, target_path):
            raise FileExistsError(f"{self.path}/{name}")

    def _child(self, name: str):
        return self._hadoop_path(self._root, name)
