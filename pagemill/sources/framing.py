"""Find WARC record boundaries in a byte stream, the only step that can't be expressed in Spark.

This code runs inside tasks and only splits bytes into records. Spark parses the headers downstream.
"""

import copy
import hashlib
import math
import re
import zlib
from collections import deque
from collections.abc import Callable, Iterator
from contextlib import suppress
from typing import BinaryIO, NamedTuple, Self

GZIP_MAGIC = b"\x1f\x8b"
GZIP_FORMAT = zlib.MAX_WBITS | 16
BLANK_LINE = b"\r\n\r\n"
VERSION_LINE = re.compile(rb"WARC/1\.[01]\r\n")

# Maximum safe size of a single value in a Spark row.
MAX_BLOCK_BYTES = 1 << 30

_READ_BYTES = 1 << 20
# Deflate expands data by at most about 1000x, so decompressing in small chunks keeps memory bounded.
_INFLATE_BYTES = 1 << 14

_BLANK_LINE = re.compile(BLANK_LINE)
_LINE_END = re.compile(rb"\r\n")
_END_OF_NAME = re.compile(rb":|\r\n")
_END_OF_HTTP_HEAD = re.compile(rb"\n\r?\n")
# Maximum length of any delimiter the reader searches for.
_MARK_BYTES = 10
_LINE_WITHOUT_NAME = re.compile(rb"\r\n(?![^:\r\n]+:)")
_CONTENT_LENGTH = re.compile(rb"\r\n(?i:content-length):(?: *0*(\d{1,18}) *\r\n)?")


class OversizedRecordError(Exception):
    """Raised when a job requires record content that is too large for a Spark row."""


class Frame(NamedTuple):
    """A single record or, if only `read_error` is set, the error that stopped the read.

    A block over MAX_BLOCK_BYTES is truncated to its HTTP headers, and `outsized_md5` is the full block's digest.
    """

    record_head: bytes | None = None
    block: bytes | None = None
    block_bytes: int | None = None
    plain_offset: int | None = None
    plain_length: int | None = None
    stored_offset: int | None = None
    stored_length: int | None = None
    read_error: str | None = None
    outsized_md5: str | None = None


class GzipMember(NamedTuple):
    """The uncompressed (plain) and compressed (stored) byte ranges of a complete gzip member."""

    plain_start: int
    plain_end: int
    stored_start: int
    stored_end: int


def is_gzip(stream: BinaryIO) -> bool:
    stream.seek(0)
    return stream.read(2) == GZIP_MAGIC


def parse_content_length(head: bytes) -> int | None:
    """Return the Content-Length declared in a record header, or None if the header is malformed."""
    match = _CONTENT_LENGTH.search(head)
    if (
        not match
        or not match[1]
        or _LINE_WITHOUT_NAME.search(head, 0, len(head) - len(BLANK_LINE))
    ):
        return None
    return int(match[1])


def find_candidate_offsets(stream: BinaryIO, start: int, stop: float) -> Iterator[int]:
    """Yield file offsets in [start, stop) where a record may begin. Payload text can cause false positives."""
    gzipped = is_gzip(stream)
    marker = re.compile(GZIP_MAGIC + b"\x08") if gzipped else VERSION_LINE
    while start < stop:
        stream.seek(start)
        window = stream.read(_READ_BYTES + _INFLATE_BYTES)
        for match in marker.finditer(window):
            if match.start() >= min(_READ_BYTES, stop - start):
                break
            prefix = window[match.start() : match.start() + _INFLATE_BYTES]
            with suppress(zlib.error):
                prefix = (
                    zlib.decompressobj(GZIP_FORMAT).decompress(prefix, 16)
                    if gzipped
                    else prefix
                )
            if VERSION_LINE.match(prefix):
                yield start + match.start()
        if len(window) <= _READ_BYTES:
            return
        start += _READ_BYTES


class ArchiveReader:
    """Reads an archive's records starting at a file offset, buffering about one record in memory."""

    def __init__(
        self,
        stream: BinaryIO,
        stored_offset: int = 0,
        plain_offset: int = 0,
        stored_end: float = math.inf,
    ):
        self.stream = stream
        self.gzipped = is_gzip(stream)
        self.buffer = bytearray()
        self.position = plain_offset
        self.failed_member: int | None = None
        self._stored = stored_offset
        self._stored_end = stored_end
        self._unread = memoryview(b"")
        self._members: deque[GzipMember] = deque()
        self._start_member(plain_offset)

    def fork(self) -> Self:
        """Return an independent reader at the same position, for unbounded lookahead."""
        clone = copy.copy(self)
        clone.buffer, clone._members, clone._inflater = (
            self.buffer.copy(),
            self._members.copy(),
            self._inflater.copy(),
        )
        return clone

    def fill(self, size: int) -> bool:
        """Fill the buffer to at least `size` bytes. Return False if not enough data can be read."""
        while len(self.buffer) < size:
            if not self._unread:
                self.stream.seek(self._stored)
                self._unread = memoryview(
                    self.stream.read(min(_READ_BYTES, self._stored_end - self._stored))
                )
            if (
                self.gzipped
                and not self._unread
                and self._stored > self._member_start[1]
            ):
                self.failed_member = self._member_start[1]
            if not self._unread or self.failed_member is not None:
                return False
            self.buffer += (
                self._inflate()
                if self.gzipped
                else self._take_stored(len(self._unread))
            )
        return True

    def discard(
        self, size: int, on_chunk: Callable[[bytearray], None] | None = None
    ) -> None:
        while size and self.fill(1):
            chunk_size = min(size, len(self.buffer))
            if on_chunk:
                on_chunk(self.buffer[:chunk_size])
            del self.buffer[:chunk_size]
            self.position += chunk_size
            size -= chunk_size

    def skip_to(self, pattern: re.Pattern) -> bool:
        """Advance to the next match of `pattern`. If there is none, consume all input and return False."""
        while not (match := pattern.search(self.buffer)):
            self.discard(max(len(self.buffer) - _MARK_BYTES, 0))
            if not self.fill(len(self.buffer) + 1):
                self.discard(len(self.buffer))
                return False
        self.discard(match.start())
        return True

    def head(self) -> bytes | None:
        """Peek at the record header at the current position, including its blank line. Return None if absent."""
        if not self.fill(_MARK_BYTES) or not VERSION_LINE.match(self.buffer):
            return None
        head = self._through(_BLANK_LINE, MAX_BLOCK_BYTES)
        if head is None and self._has_outsized_head():
            raise OversizedRecordError(
                f"the head at offset {self.position} has over {MAX_BLOCK_BYTES} bytes"
            )
        return head

    def read_block(self, size: int) -> tuple[bytes, str | None]:
        """Consume up to `size` bytes and return the frame's `block` and `outsized_md5` values."""
        if size <= MAX_BLOCK_BYTES:
            self.fill(size)
            block = bytes(memoryview(self.buffer)[:size])
            self.discard(size)
            return block, None
        http_head = self._through(_END_OF_HTTP_HEAD, MAX_BLOCK_BYTES)
        digest = hashlib.md5(usedforsecurity=False)
        self.discard(size, digest.update)
        return http_head or b"", digest.hexdigest()

    def next_entry(self) -> int | None:
        """Return the file offset where a new reader could resume, or None if inside a gzip member."""
        if not self.gzipped:
            return self.position
        member = self._member_ending_here()
        return member.stored_end if member else None

    def in_member_spanning(self, start: int, stop: int) -> bool:
        """Return whether the current gzip member covers the entire range of file offsets."""
        return self.gzipped and self._member_start[1] <= start and stop <= self._stored

    def frames(self, blocks: bool = True) -> Iterator[Frame]:
        """Yield records until EOF or the first corruption, which is reported as a final error frame.

        Record boundaries come from Content-Length, so WARC-like text in a block never starts a new record.
        If `blocks` is False, block content is skipped.
        """
        while self.fill(1):
            frame = self._next_frame(blocks)
            yield frame
            if frame.read_error:
                return
        if self.failed_member is not None:
            yield Frame(read_error="broken gzip data")

    def _next_frame(self, blocks: bool) -> Frame:
        start, head = self.position, self.head()
        if head is None:
            return Frame(read_error="stray bytes or incomplete record head")
        length = parse_content_length(head)
        if length is None:
            return Frame(read_error="malformed record head")
        # Validate a fully buffered block before consuming it, so the reader stays at the start of a corrupt record.
        is_buffered = blocks and length <= MAX_BLOCK_BYTES
        if is_buffered and (error_frame := self._bad_end(len(head) + length)):
            return error_frame
        self.discard(len(head) if blocks else len(head) + length)
        block, digest = self.read_block(length) if blocks else (None, None)
        if not is_buffered and (error_frame := self._bad_end(0)):
            return error_frame
        self.discard(len(BLANK_LINE))
        return Frame(
            head,
            block,
            length,
            start,
            self.position - start,
            *self._stored_range(start),
            None,
            digest,
        )

    def _bad_end(self, end: int) -> Frame | None:
        if not self.fill(end + len(BLANK_LINE)):
            return Frame(read_error="record cut short")
        return (
            None
            if self.buffer.startswith(BLANK_LINE, end)
            else Frame(read_error="wrong record length")
        )

    def _through(self, pattern: re.Pattern, max_bytes: int) -> bytes | None:
        """Peek at the bytes through the next match. Return None, without buffering them, if over `max_bytes`."""
        if not (match := pattern.search(self.buffer)):
            lookahead = self.fork()
            if (
                not lookahead.skip_to(pattern)
                or lookahead.position - self.position > max_bytes
            ):
                return None
            self.fill(lookahead.position - self.position + _MARK_BYTES)
            match = pattern.search(self.buffer)
        return bytes(self.buffer[: match.end()]) if match.end() <= max_bytes else None

    def _has_outsized_head(self) -> bool:
        """Return whether the header lines end in a blank line, at any distance, rather than in invalid bytes."""
        lookahead = self.fork()
        while lookahead.skip_to(_LINE_END):
            lookahead.discard(2)
            line_start = lookahead.position
            if not lookahead.skip_to(_END_OF_NAME) or not lookahead.buffer.startswith(
                b":"
            ):
                return lookahead.position == line_start and lookahead.fill(1)
        return False

    def _stored_range(self, start: int) -> tuple[int | None, int | None]:
        """Return the file offset and length of the last record read, or (None, None) if it has no range of its own."""
        if not self.gzipped:
            return start, self.position - start
        member = self._member_ending_here()
        if member is None or member.plain_start != start:
            return None, None
        return member.stored_start, member.stored_end - member.stored_start

    def _member_ending_here(self) -> GzipMember | None:
        self.fill(1)
        while self._members and self._members[0].plain_end < self.position:
            self._members.popleft()
        return (
            self._members[0]
            if self._members and self._members[0].plain_end == self.position
            else None
        )

    def _take_stored(self, size: int) -> memoryview:
        chunk, self._unread = self._unread[:size], self._unread[size:]
        self._stored += size
        return chunk

    def _start_member(self, plain_offset: int) -> None:
        self._inflater, self._member_start = zlib.decompressobj(GZIP_FORMAT), (
            plain_offset,
            self._stored,
        )

    def _inflate(self) -> bytes:
        """Decompress and return the next chunk of input."""
        plain_start, stored_start = self._member_start
        chunk = self._unread[:_INFLATE_BYTES]
        try:
            decompressed = self._inflater.decompress(chunk)
        except zlib.error:
            self.failed_member = stored_start
            return self._inflate_up_to_error(stored_start, chunk)
        self._take_stored(len(chunk) - len(self._inflater.unused_data))
        if self._inflater.eof:
            plain_end = self.position + len(self.buffer) + len(decompressed)
            self._members.append(
                GzipMember(plain_start, plain_end, stored_start, self._stored)
            )
            self._start_member(plain_end)
        return decompressed

    def _inflate_up_to_error(self, member_start: int, chunk: memoryview) -> bytes:
        """Recover the output that precedes the corrupt byte in `chunk`, which zlib discards when it raises."""
        self.stream.seek(member_start)
        inflater = zlib.decompressobj(GZIP_FORMAT)
        recovered = bytearray()
        for offset in range(member_start, self._stored, _INFLATE_BYTES):
            inflater.decompress(
                self.stream.read(min(_INFLATE_BYTES, self._stored - offset))
            )
        with suppress(zlib.error):
            for byte in chunk:
                recovered += inflater.decompress(bytes([byte]))
        return bytes(recovered)
