"""Access directories and small text files on any file system Spark is configured to use."""

import uuid

from pyspark.sql import SparkSession


class Folder:
    """A directory accessed through the Hadoop FileSystem API."""

    def __init__(self, spark: SparkSession, path: str):
        self._path_type = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        root = self._path_type(str(path))
        self._settings = spark._jsc.hadoopConfiguration()
        self._files = root.getFileSystem(self._settings)
        self.uri = self._files.makeQualified(root).toString()

    def _path(self, name: str):
        return self._path_type(f"{self.uri}/{name}")

    def shorten(self, path: str) -> str:
        """Make a full path relative if it is under this directory, so the directory can be moved."""
        return (
            f".{path.removeprefix(self.uri)}"
            if path.startswith(f"{self.uri}/")
            else path
        )

    def resolve(self, path: str) -> str:
        """Resolve a path returned by `shorten` to a full path."""
        return self.uri + path[1:] if path.startswith("./") else path

    def discard(self) -> None:
        """Delete this directory recursively. Use only if this application created it."""
        self._files.delete(self._path_type(self.uri), True)
        self._files.cancelDeleteOnExit(self._path_type(self.uri))

    def discard_at_exit(self) -> None:
        """Mark this directory for deletion on exit. Use only if this application just created it."""
        self._files.deleteOnExit(self._path_type(self.uri))

    def has(self, name: str) -> bool:
        """Return whether a file or directory called `name` exists."""
        return self._files.exists(self._path(name))

    def children(self, directory: str, prefix: str = "") -> list[str]:
        """List full paths of entries in `directory` (a full path) whose names start with `prefix`."""
        entries = self._files.listStatus(self._path_type(directory))
        names = [entry.getPath().getName() for entry in entries]
        return sorted(
            f"{directory}/{name}" for name in names if name.startswith(prefix)
        )

    def size(self, paths: list[str]) -> int:
        """Return the total bytes under the given full paths, which may be on other file systems."""
        hadoop_paths = map(self._path_type, paths)
        return sum(
            p.getFileSystem(self._settings).getContentSummary(p).getLength()
            for p in hadoop_paths
        )

    def read(self, name: str) -> str:
        """Read a file as text."""
        stream = self._files.open(self._path(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create(self, name: str, text: str) -> None:
        """Atomically create a text file; raise `FileExistsError` if it already exists."""
        staging_path = self._path(f"{name}.{uuid.uuid4().hex}.staged")
        stream = self._files.create(staging_path, False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        if self.has(name) or not self._files.rename(staging_path, self._path(name)):
            raise FileExistsError(f"{self.uri}/{name} was written by someone else")
