"""Read archive entries in memory, one chunk at a time.

Nothing is extracted to disk, so member paths are never used as file system paths. Unreadable data
produces an entry with a ``reason`` instead of raising an exception.
"""

import hashlib
import io
import lzma
import re
import struct
import zlib
from collections.abc import Callable, Container, Iterator, Sequence
from typing import BinaryIO, NamedTuple
from zipfile import BadZipFile, ZipFile, ZipInfo

from landfall import reasons
from landfall.tasks.forward_reader import ForwardReader

CHUNK_BYTES = 8 * 2**20

# Exceptions that zipfile and its codecs raise for corrupt, encrypted or unsupported data.
_CORRUPT_DATA_ERRORS = (
    BadZipFile,
    EOFError,
    OSError,
    OverflowError,
    RuntimeError,
    ValueError,
    lzma.LZMAError,
    struct.error,
    zlib.error,
)


class Entry(NamedTuple):
    """An archive member, one of its chunks, or an archive-level status (no ``member_pos``)."""

    member_pos: int | None = None
    member: str | None = None
    n_bytes: int | None = None
    sha256: str | None = None
    chunk_no: int | None = None
    content: bytes | None = None
    packed_bytes: int | None = None
    crc32: int | None = None
    member_path: str | None = None
    reason: str | None = None


MemberReader = Callable[[ZipFile, int, ZipInfo], Iterator[Entry]]


def describe_member(archive: ZipFile, pos: int, info: ZipInfo) -> Iterator[Entry]:
    """Yield the member's central directory metadata without decompressing it."""
    yield Entry(
        pos,
        info.orig_filename,
        info.file_size,
        packed_bytes=info.compress_size,
        crc32=info.CRC,
    )


def verify_member(archive: ZipFile, pos: int, info: ZipInfo) -> Iterator[Entry]:
    """Yield the member's actual size and digest, or an entry marking it as damaged."""
    yield _verify_member(archive, pos, info)[0]


def extract_member(archive: ZipFile, pos: int, info: ZipInfo) -> Iterator[Entry]:
    """Yield the member's chunks, or an entry marking it as damaged.

    A checksum mismatch is only detected after the last byte, so a multi-chunk member is verified
    in one pass and chunked in a second. Content from a damaged member is never emitted.
    """
    entry, last_chunk = _verify_member(archive, pos, info)
    if entry.reason:
        yield entry
    elif entry.n_bytes == len(last_chunk):
        yield Entry(pos, entry.member, entry.n_bytes, entry.sha256, 0, last_chunk)
    else:
        with archive.open(info) as stream:
            yield from iter_chunks(entry, stream)


def plain_file_entry(source: BinaryIO, with_digest: bool) -> Entry:
    """Describe a plain file as a single unnamed member, and rewind ``source``."""
    digest = _digest_stream(source)[1] if with_digest else None
    n_bytes = source.seek(0, io.SEEK_END)
    source.seek(0)
    return Entry(0, None, n_bytes, digest)


def unpack_verified(source: BinaryIO, entries: Sequence[Entry]) -> Iterator[Entry]:
    """Yield the chunks of already verified entries. An unnamed entry covers all of ``source``."""
    if entries[0].member is None:
        yield from iter_chunks(entries[0], source)
        return
    archive = ZipFile(source)
    central_directory = archive.infolist()
    for entry in entries:
        with archive.open(central_directory[entry.member_pos]) as stream:
            yield from iter_chunks(entry, stream)


def iter_chunks(
    entry: Entry, stream: BinaryIO, chunk_range: range | None = None
) -> Iterator[Entry]:
    """Split a stream of ``entry.n_bytes`` bytes into chunks, limited to ``chunk_range`` if set."""
    for chunk_no in chunk_range or range(chunk_count(entry.n_bytes)):
        digest = None if chunk_no else entry.sha256
        content = stream.read(CHUNK_BYTES)
        yield Entry(
            entry.member_pos, entry.member, entry.n_bytes, digest, chunk_no, content
        )


def chunk_count(n_bytes: int) -> int:
    """Return the number of chunks in a file of ``n_bytes`` bytes. An empty file has one."""
    return max(1, -(-n_bytes // CHUNK_BYTES))


def iter_archive_entries(
    source: BinaryIO,
    pattern: str,
    read_member: MemberReader,
    places: Container[int] | None = None,
) -> Iterator[Entry]:
    """Apply ``read_member`` to each member whose name matches ``pattern``.

    If ``places`` is given, only members at those positions are considered. At least one entry is
    always yielded: an archive with no matching members produces an empty entry.
    """
    try:
        archive = ZipFile(source)
    except _CORRUPT_DATA_ERRORS:
        yield Entry(reason=reasons.CORRUPT_ARCHIVE)
        return
    matches = re.compile(pattern, re.ASCII).search
    selected_members = [
        (pos, info)
        for pos, info in enumerate(archive.infolist())
        if (places is None or pos in places) and matches(info.orig_filename)
    ]
    for pos, info in selected_members:
        yield from read_member(archive, pos, info)
    if not selected_members:
        yield Entry()


def iter_nested_entries(
    source: BinaryIO, pattern: str, max_depth: int, parents: tuple[str, ...] = ()
) -> Iterator[Entry]:
    """Extract the matching members of nested archives, depth first.

    Members are processed in storage order to avoid backward seeks.
    """
    try:
        archive = ZipFile(source)
    except _CORRUPT_DATA_ERRORS:
        yield Entry(member_path="/".join(parents), reason=reasons.CORRUPT_ARCHIVE)
        return
    matches = re.compile(pattern, re.ASCII).search
    for pos, info in sorted(
        enumerate(archive.infolist()), key=lambda pair: pair[1].header_offset
    ):
        path = (*parents, str(pos))
        if info.orig_filename.lower().endswith(".zip"):
            yield from _iter_inner_entries(archive, info, pattern, max_depth, path)
        elif parents and matches(info.orig_filename):
            for entry in extract_member(archive, pos, info):
                yield entry._replace(member_path="/".join(path))


def _iter_inner_entries(
    archive: ZipFile, info: ZipInfo, pattern: str, max_depth: int, path: tuple[str, ...]
) -> Iterator[Entry]:
    """Recurse into the archive at ``path``, unless it is damaged or exceeds ``max_depth``."""
    entry, last_chunk = _verify_member(archive, int(path[-1]), info)
    if entry.reason or len(path) > max_depth:
        reason = entry.reason or reasons.NESTED_TOO_DEEP
        yield entry._replace(member_path="/".join(path), reason=reason)
    else:
        with ForwardReader(
            lambda: archive.open(info), entry.n_bytes, last_chunk
        ) as reader:
            yield from iter_nested_entries(reader, pattern, max_depth, path)


def _verify_member(archive: ZipFile, pos: int, info: ZipInfo) -> tuple[Entry, bytes]:
    """Read a member in full to validate its checksum, and return its entry and last chunk."""
    try:
        with archive.open(info) as stream:
            n_bytes, digest, last_chunk = _digest_stream(stream)
    except _CORRUPT_DATA_ERRORS:
        return Entry(pos, info.orig_filename, reason=reasons.DAMAGED_MEMBER), b""
    return Entry(pos, info.orig_filename, n_bytes, digest), last_chunk


def _digest_stream(stream: BinaryIO) -> tuple[int, str, bytes]:
    """Return the stream's length, SHA-256 digest and last chunk."""
    digest = hashlib.sha256()
    n_bytes = 0
    last_chunk = b""
    while chunk := stream.read(CHUNK_BYTES):
        digest.update(chunk)
        n_bytes += len(chunk)
        last_chunk = chunk
    return n_bytes, digest.hexdigest(), last_chunk
