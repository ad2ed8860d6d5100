"""Access shared storage from within a task using Arrow file systems."""

import io
import re
from collections.abc import Iterable
from typing import BinaryIO
from uuid import uuid4

from pyarrow import NativeFile, fs

_REQUEST_BYTES = 4 * 2**20


class StorageError(Exception):
    """A file system failure. Unlike corrupt data, this must fail the task to trigger a retry."""


class FileOpener:
    """Opens files by their Hadoop path, connecting to each file system only once."""

    def __init__(self) -> None:
        self._roots: dict[str, tuple[fs.FileSystem, str]] = {}

    def locate(self, location: str) -> tuple[fs.FileSystem, str]:
        """Resolve a location to its file system and the path within it."""
        uri_match = re.fullmatch(r"(?s)(\w+://[^/]*)/?(.*)", location)
        if uri_match is None:
            return fs.LocalFileSystem(), location.removeprefix("file:")
        root, relative_path = uri_match.groups()
        if root not in self._roots:
            self._roots[root] = fs.FileSystem.from_uri(
                re.sub("^s3[an]:", "s3:", f"{root}/")
            )
        filesystem, base_path = self._roots[root]
        return filesystem, f"{base_path.rstrip('/')}/{relative_path}"

    def open(self, location: str) -> BinaryIO:
        """Open a file for random-access reads. Small files are fetched in a single request."""
        filesystem, path = self.locate(location)
        file = filesystem.open_input_file(path)
        if file.size() > _REQUEST_BYTES:
            return io.BufferedReader(_SourceFile(file), _REQUEST_BYTES)
        with file:
            return io.BytesIO(file.read())

    def open_body(self, body: bytes | str) -> BinaryIO:
        """Open a body given either as inline bytes or as a file path."""
        return self.open(body) if isinstance(body, str) else io.BytesIO(body)


def write_file(
    filesystem: fs.FileSystem,
    path: str,
    chunks: Iterable[bytes],
    staging_dir: str | None = None,
) -> None:
    """Write a file atomically, even when multiple task attempts write to the same path.

    Data is written to a hidden temporary file in ``staging_dir`` (by default the destination
    directory) and then moved into place.
    """
    temp_path = f"{staging_dir or path.rpartition('/')[0]}/.draft-{uuid4().hex}"
    with filesystem.open_output_stream(temp_path, compression=None) as stream:
        for chunk in chunks:
            stream.write(chunk)
    filesystem.move(temp_path, path)


class _SourceFile(io.RawIOBase):
    """Wraps read errors in ``StorageError`` so they are not mistaken for archive corruption."""

    def __init__(self, file: NativeFile) -> None:
        self._file = file

    def readable(self) -> bool:
        return True

    def seekable(self) -> bool:
        return True

    def seek(self, offset: int, whence: int = io.SEEK_SET) -> int:
        return self._file.seek(offset, whence)

    def readinto(self, buffer: memoryview) -> int:
        try:
            return self._file.readinto(buffer)
        except OSError as error:
            raise StorageError(str(error)) from error

    def close(self) -> None:
        self._file.close()
        super().close()
