"""Inspect and write exported files, each stored under its object key."""

import hashlib
from collections.abc import Iterator
from functools import cache
from itertools import batched, groupby
from operator import attrgetter
from typing import NamedTuple

import pyarrow as pa

from landfall.tasks.files import FileOpener, write_file

ADDED = "added"
REPLACED = "replaced"
KEPT = "kept"

_FILES_PER_BATCH = 1000


class ExportedFile(NamedTuple):
    """The export action for an object key, with file metadata read from the export folder."""

    object_key: str
    action: str
    n_bytes: int | None = None
    sha256: str | None = None
    modified_ns: int | None = None


class _ExportChunk(NamedTuple):
    object_key: str
    action: str
    content: pa.Buffer


class ExportFolder:
    """Inspects and writes the files in an export folder from within a task."""

    def __init__(self, location: str) -> None:
        self._location = location
        self._files = FileOpener()

    def inspect(
        self, key: str, sha256: str, recorded: dict | None
    ) -> Iterator[ExportedFile]:
        """Determine whether to add, replace or keep an object's file.

        The file is only read if its size and modification time do not match ``recorded``.
        """
        existing = self._found(key, KEPT, recorded and ExportedFile(**recorded))
        if existing is None:
            yield ExportedFile(key, ADDED)
        else:
            yield existing if existing.sha256 == sha256 else ExportedFile(key, REPLACED)

    def write(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Write files from pre-sorted ``content`` chunks, then read them back for metadata."""
        filesystem, root = self._files.locate(self._location)
        ensure_dir = cache(filesystem.create_dir)
        staging_dir = f"{root}/_drafts"

        def write_object(key: str, action: str, chunks: Iterator[_ExportChunk]) -> dict:
            ensure_dir(staging_dir)
            ensure_dir(f"{root}/{key}".rpartition("/")[0])
            write_file(
                filesystem,
                f"{root}/{key}",
                map(attrgetter("content"), chunks),
                staging_dir,
            )
            return self._found(key, action)._asdict()

        files = groupby(
            _iter_export_chunks(batches), attrgetter("object_key", "action")
        )
        for rows in batched(
            (write_object(*keys, chunks) for keys, chunks in files), _FILES_PER_BATCH
        ):
            yield pa.RecordBatch.from_pylist(list(rows))

    def _found(
        self, key: str, action: str, recorded: ExportedFile | None = None
    ) -> ExportedFile | None:
        filesystem, path = self._files.locate(f"{self._location}/{key}")
        info = filesystem.get_file_info(path)
        if not info.is_file:
            return None
        if recorded and (recorded.n_bytes, recorded.modified_ns) == (
            info.size,
            info.mtime_ns,
        ):
            return recorded._replace(action=action)
        with self._files.open(f"{self._location}/{key}") as stream:
            digest = hashlib.file_digest(stream, "sha256").hexdigest()
        return ExportedFile(key, action, info.size, digest, info.mtime_ns)


def _iter_export_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[_ExportChunk]:
    """Yield rows one at a time to avoid copying an entire batch."""
    for batch in batches:
        for key, action, content in zip(
            batch["object_key"], batch["action"], batch["content"]
        ):
            yield _ExportChunk(key.as_py(), action.as_py(), content.as_buffer())
