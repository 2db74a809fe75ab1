"""File utilities built on the Hadoop FileSystem API."""

import posixpath
from contextlib import closing
from threading import Lock
from uuid import uuid4

from pyspark.sql import SparkSession

_own_paths: set[str] = set()
_creation_lock = Lock()


class Files:
    """Wrapper around the Hadoop file system for ``root``.

    All deletes in the library go through :meth:`remove_own`, which only removes paths created by this process.
    """

    def __init__(self, spark: SparkSession, root: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._path(root).getFileSystem(spark._jsc.hadoopConfiguration())

    def qualified(self, path: str) -> str:
        """Return the fully qualified URI, so that the path resolves the same way without the Hadoop configuration."""
        return self._fs.makeQualified(self._path(path)).toString()

    def exists(self, path: str) -> bool:
        return self._fs.exists(self._path(path))

    def names(self, folder: str) -> list[str]:
        """List a folder's entry names in sorted order, excluding those that Spark treats as hidden."""
        if not self.exists(folder):
            return []
        entry_names = (
            status.getPath().getName()
            for status in self._fs.listStatus(self._path(folder))
        )
        return sorted(
            name
            for name in entry_names
            if not name.startswith(".") and (name[0] != "_" or "=" in name)
        )

    def modified_at(self, path: str) -> int:
        """Return the modification time in milliseconds since the epoch."""
        return self._fs.getFileStatus(self._path(path)).getModificationTime()

    def make_folder(self, path: str) -> None:
        self._fs.mkdirs(self._path(path))

    def read_text(self, path: str) -> str:
        with closing(self._fs.open(self._path(path))) as stream:
            return bytes(stream.readAllBytes()).decode()

    def move(self, source: str, target: str) -> None:
        if not self._fs.rename(self._path(source), self._path(target)):
            raise OSError(f"could not move {source} to {target}")

    def create(self, path: str, text: str) -> bool:
        """Atomically create a small file. Return False without overwriting if the path already exists."""
        temp_path = self.new_folder(posixpath.dirname(path), ".pending-")
        with closing(self._fs.create(self._path(temp_path), False)) as stream:
            stream.write(text.encode())
        with _creation_lock:
            created = not self.exists(path) and self._fs.rename(
                self._path(temp_path), self._path(path)
            )
        self.remove_own(temp_path)
        if created:
            _own_paths.add(path)
        return created

    @staticmethod
    def new_folder(parent: str, prefix: str = "") -> str:
        """Reserve a unique path under ``parent`` and register it as removable by this process."""
        folder = f"{parent.rstrip('/')}/{prefix}{uuid4().hex}"
        _own_paths.add(folder)
        return folder

    def remove_own(self, path: str) -> bool:
        """Delete a path this process made with :meth:`create` or in a :meth:`new_folder`. Otherwise return False."""
        segments = path.split("/")
        prefixes = ("/".join(segments[: depth + 1]) for depth in range(len(segments)))
        if ".." in segments or not any(prefix in _own_paths for prefix in prefixes):
            return False
        self._fs.delete(self._path(path), True)
        _own_paths.discard(path)
        return True
