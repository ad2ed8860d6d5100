"""Small-file I/O and directory listings on any file system Spark is configured for."""

from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import SparkSession


class HadoopFolder:
    """A folder accessed through the Hadoop FileSystem API with the session's configuration."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        sc = spark.sparkContext
        self._to_path = sc._jvm.org.apache.hadoop.fs.Path
        self._path = self._to_path(path)
        self._fs = self._path.getFileSystem(sc._jsc.hadoopConfiguration())

    def uri(self) -> str:
        """Return the fully qualified URI, so that tasks do not resolve it as a local path."""
        return self._fs.makeQualified(self._path).toString()

    def exists(self) -> bool:
        """Return whether the path exists. File system errors propagate."""
        return self._fs.exists(self._path)

    def is_folder(self) -> bool:
        """Return whether the path exists and is a folder."""
        return self.exists() and self._fs.getFileStatus(self._path).isDirectory()

    def n_bytes(self) -> int:
        """Return the total size in bytes of the files at or below the path."""
        return self._fs.getContentSummary(self._path).getLength()

    def last_match(self, pattern: str) -> str | None:
        """Return the last glob match by name, or None if nothing matches or the folder is missing."""
        matches = self._fs.globStatus(self._child(pattern))
        return matches[len(matches) - 1].getPath().getName() if matches else None

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 file."""
        stream = self._fs.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Write a small file atomically. Never overwrites an existing file."""
        temp_name = f".draft-{uuid4().hex}"
        stream = self._fs.create(self._child(temp_name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.rename(temp_name, name)

    def rename(self, name: str, new_name: str) -> None:
        """Rename an entry within this folder. The target must not exist."""
        target = self._child(new_name)
        if self._fs.exists(target):
            raise FileExistsError(target.toString())
        if not self._fs.rename(self._child(name), target):
            raise OSError(f"cannot rename {name} to {target.toString()}")

    @contextmanager
    def temporary_subfolder(self, prefix: str) -> Iterator[str]:
        """Create a uniquely named subfolder and delete only that subfolder on exit."""
        temp_dir = self._child(f"{prefix}-{uuid4().hex}")
        self._fs.mkdirs(temp_dir)
        try:
            yield temp_dir.toString()
        finally:
            self._fs.delete(temp_dir, True)

    def _child(self, name: str):
        return self._to_path(self._path, name)
