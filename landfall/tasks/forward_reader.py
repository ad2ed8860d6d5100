"""Seek within a compressed member without decompressing it again on every backward seek."""

import io
from collections.abc import Callable
from typing import BinaryIO

_SKIP_BYTES = 2**20


class ForwardReader(io.RawIOBase):
    """A seekable view of a stream that can only be read sequentially from the start.

    Each read uses the nearest open stream at or before the current position. Reading each member
    of a nested archive twice, in storage order, therefore uses two streams with one pass each.
    ``tail`` caches the end of the stream, where an archive stores its central directory. For a
    short stream, it may hold the entire content.
    """

    def __init__(
        self, open_stream: Callable[[], BinaryIO], n_bytes: int, tail: bytes
    ) -> None:
        self._open_stream = open_stream
        self._n_bytes = n_bytes
        self._tail = tail
        self._streams: list[BinaryIO] = []
        self._position = 0

    def readable(self) -> bool:
        return True

    def seekable(self) -> bool:
        return True

    def seek(self, offset: int, whence: int = io.SEEK_SET) -> int:
        if whence == io.SEEK_SET and offset < 0:
            raise ValueError(f"cannot seek to {offset}")
        self._position = max(0, offset + (0, self._position, self._n_bytes)[whence])
        return self._position

    def read(self, size: int = -1) -> bytes:
        size = self._n_bytes if size < 0 else size
        tail_pos = self._position - (self._n_bytes - len(self._tail))
        data = (
            self._tail[tail_pos : tail_pos + size]
            if tail_pos >= 0
            else self._stream().read(size)
        )
        self._position += len(data)
        return data

    def close(self) -> None:
        for stream in self._streams:
            stream.close()
        super().close()

    def _stream(self) -> BinaryIO:
        if all(stream.tell() > self._position for stream in self._streams):
            self._streams.append(self._open_stream())
        candidates = (
            stream for stream in self._streams if stream.tell() <= self._position
        )
        closest = max(candidates, key=lambda stream: stream.tell())
        for start in range(closest.tell(), self._position, _SKIP_BYTES):
            closest.read(min(_SKIP_BYTES, self._position - start))
        return closest
