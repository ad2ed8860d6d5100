"""Read drop folder files by path, so that a large file can be split across tasks."""

from collections.abc import Iterator
from typing import BinaryIO, NamedTuple

from pyarrow import fs

from landfall.functions.names import ANY_MEMBER, DATA_MEMBER
from landfall.tasks import entries
from landfall.tasks.entries import CHUNK_BYTES, Entry
from landfall.tasks.files import FileOpener


class ListedFile(NamedTuple):
    """A file or subfolder, identified by its path relative to the drop folder."""

    drop_name: str
    length: int | None
    modified_ns: int | None
    is_folder: bool


class FileSplit(NamedTuple):
    """The range of archive members or plain file chunks assigned to one task."""

    start: int
    stop: int


class DropFolder:
    """Lists, splits and reads the files in a drop folder from within a task."""

    def __init__(self, location: str) -> None:
        self._location = location
        self._files = FileOpener()

    def listing(self, subfolder: str) -> Iterator[ListedFile]:
        """List the direct children of the folder, or of a subfolder given with a trailing slash."""
        filesystem, path = self._files.locate(f"{self._location}/{subfolder}")
        for info in filesystem.get_file_info(fs.FileSelector(path)):
            is_folder = info.type == fs.FileType.Directory
            name = subfolder + info.base_name + "/" * is_folder
            yield ListedFile(name, info.size, info.mtime_ns, is_folder)

    def divide(self, name: str, length: int, portion_bytes: int) -> Iterator[FileSplit]:
        """Yield splits of about ``portion_bytes`` uncompressed bytes each.

        Archive member sizes are taken from the central directory.
        """
        if _is_archive(name):
            with self._open(name) as stream:
                members = entries.iter_archive_entries(
                    stream, ANY_MEMBER, entries.describe_member
                )
                sizes = [entry.n_bytes or 0 for entry in members]
        else:
            sizes = [CHUNK_BYTES] * entries.chunk_count(length)
        start = split_bytes = 0
        for stop, size in enumerate(sizes, 1):
            split_bytes += size
            if split_bytes >= portion_bytes or stop == len(sizes):
                yield FileSplit(start, stop)
                start, split_bytes = stop, 0

    def read(
        self, name: str, start: int = 0, stop: int | None = None
    ) -> Iterator[Entry]:
        """Yield the chunks of a file or of one split.

        The first split of a plain file also computes the digest of the whole file.
        """
        split_range = None if stop is None else range(start, stop)
        with self._open(name) as file:
            if _is_archive(name):
                yield from entries.iter_archive_entries(
                    file, DATA_MEMBER, entries.extract_member, split_range
                )
            else:
                file_entry = entries.plain_file_entry(file, with_digest=not start)
                file.seek(start * CHUNK_BYTES)
                yield from entries.iter_chunks(file_entry, file, split_range)

    def _open(self, name: str) -> BinaryIO:
        return self._files.open(f"{self._location}/{name}")


def _is_archive(name: str) -> bool:
    return name.lower().endswith(".zip")
