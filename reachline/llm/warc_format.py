"""Encode and lazily read WARC (ISO 28500) records, either uncompressed or with one gzip member per record."""

import struct
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO

_GZIP_MAGIC = b"\x1f\x8b"
# A gzip header with one extra field, "sl", holding the member's compressed and uncompressed sizes so it can be skipped.
_SKIPPABLE_HEADER = "<4s6x6sII"
_SKIPPABLE_BYTES = struct.calcsize(_SKIPPABLE_HEADER)
_SKIPPABLE_MAGIC = (_GZIP_MAGIC + b"\x08\x04", b"\x0c\x00sl\x08\x00")

_END_OF_HEADERS = b"\r\n\r\n"
_CONTROL_CHAR_ESCAPES = {code: f"%{code:02X}" for code in (*range(32), 127)}
_HEADER_STEP = 512
_MAX_HEADER_BYTES = 16 << 20
_STORED_STEP = 8 << 10
_PLAIN_STEP = 1 << 20


class CorruptArchiveError(ValueError):
    """Raised when an archive is truncated or contains data that is not a valid WARC record."""


def encode_record(
    headers: Mapping[str, str], block: bytes, gzip_level: int | None
) -> bytes:
    """Serialize a WARC record. Control characters in headers are percent-encoded to prevent header injection."""
    fields = {**headers, "Content-Length": len(block)}
    lines = [
        "WARC/1.1",
        *(
            f"{name}: {value}".translate(_CONTROL_CHAR_ESCAPES)
            for name, value in fields.items()
        ),
    ]
    record = b"".join(
        ["\r\n".join(lines).encode(), _END_OF_HEADERS, block, b"\r\n\r\n"]
    )
    if gzip_level is None:
        return record
    compressor = zlib.compressobj(gzip_level, wbits=-zlib.MAX_WBITS)
    body = (
        compressor.compress(record)
        + compressor.flush()
        + struct.pack("<II", zlib.crc32(record), len(record))
    )
    return (
        struct.pack(
            _SKIPPABLE_HEADER,
            *_SKIPPABLE_MAGIC,
            _SKIPPABLE_BYTES + len(body),
            len(record),
        )
        + body
    )


def split_http(block: bytes) -> tuple[str, bytes]:
    """Split an HTTP message into its head (status line and headers) and its raw, undecoded body."""
    delimiter_matches = [
        (offset, len(delimiter))
        for delimiter in (_END_OF_HEADERS, b"\n\n")
        if (offset := block.find(delimiter)) >= 0
    ]
    header_end, delimiter_length = min(delimiter_matches, default=(len(block), 0))
    return (
        block[:header_end].decode(errors="replace"),
        block[header_end + delimiter_length :],
    )


class RecordReader:
    """Iterates over each record's headers, keyed by lowercase name. ``block()`` reads the current record's content.

    Blocks that are not requested are never held in memory. They are skipped without being read or decompressed if the
    file is uncompressed or its gzip members declare their size.
    """

    def __init__(self, file: BinaryIO):
        self._file, self._size = file, file.seek(0, 2)
        file.seek(0)
        self._is_gzip = file.read(2) == _GZIP_MAGIC
        file.seek(0)
        self._inflater = None
        self._stored = b""
        self._plain = b""
        self._n_unread = 0
        self._member_end, self._left_in_member = None, 0

    def __iter__(self) -> Iterator[dict[str, str]]:
        while (raw_headers := self._read_head()) is not None:
            lines = (
                raw_headers.decode(errors="replace")
                .replace("\r\n ", " ")
                .replace("\r\n\t", " ")
                .split("\r\n")[1:]
            )
            headers = {
                name.lower(): value.strip(" \t")
                for name, _, value in (line.partition(":") for line in lines)
            }
            if (
                not raw_headers.startswith(b"WARC/")
                or not headers.get("content-length", "").isdecimal()
            ):
                raise CorruptArchiveError(
                    "a record lacks its version line or its Content-Length"
                )
            self._n_unread = int(headers["content-length"])
            yield headers
            self._skip_block()

    def block(self) -> bytes:
        return b"".join(self._rest_of_block())

    def _read_head(self) -> bytes | None:
        self._plain = self._plain.lstrip(b"\r\n")
        while _END_OF_HEADERS not in self._plain:
            chunk = self._read(max(_HEADER_STEP, len(self._plain)))
            if not chunk and not self._plain:
                return None
            if not chunk or len(self._plain) > _MAX_HEADER_BYTES:
                raise CorruptArchiveError("a record's headers have no end")
            self._plain = (self._plain + chunk).lstrip(b"\r\n")
        raw_headers, _, self._plain = self._plain.partition(_END_OF_HEADERS)
        return raw_headers

    def _rest_of_block(self) -> Iterator[bytes]:
        while self._n_unread:
            buffer = self._plain or self._read(min(self._n_unread, _PLAIN_STEP))
            if not buffer:
                raise CorruptArchiveError("a record is cut short")
            chunk, self._plain = buffer[: self._n_unread], buffer[self._n_unread :]
            self._n_unread -= len(chunk)
            yield chunk

    def _skip_block(self) -> None:
        bytes_to_skip = self._n_unread - len(self._plain)
        seek_offset = None
        if bytes_to_skip > 0 and not self._is_gzip:
            seek_offset = self._file.tell() + bytes_to_skip
        elif bytes_to_skip > 0 and self._left_in_member == bytes_to_skip + len(
            _END_OF_HEADERS
        ):
            seek_offset = self._member_end
        if seek_offset is not None and seek_offset <= self._size:
            self._file.seek(seek_offset)
            self._inflater, self._stored, self._plain, self._n_unread = (
                None,
                b"",
                b"",
                0,
            )
        for _ in self._rest_of_block():
            pass

    def _read(self, limit: int) -> bytes:
        """Read up to ``limit`` uncompressed bytes. The result is empty only at EOF."""
        if not self._is_gzip:
            return self._file.read(limit)
        while True:
            if len(self._stored) < _SKIPPABLE_BYTES:
                self._stored += self._file.read(_STORED_STEP)
            at_eof = not self._stored
            if self._inflater is None or self._inflater.eof:
                if at_eof:
                    return b""
                self._start_member()
            try:
                decompressed = self._inflater.decompress(self._stored, limit)
            except zlib.error as error:
                raise CorruptArchiveError(
                    f"a gzip member is damaged: {error}"
                ) from error
            self._stored = (
                self._inflater.unused_data
                if self._inflater.eof
                else self._inflater.unconsumed_tail
            )
            self._left_in_member -= len(decompressed)
            if decompressed:
                return decompressed
            if at_eof and not self._inflater.eof:
                raise CorruptArchiveError("a gzip member is cut short")

    def _start_member(self) -> None:
        self._inflater, self._member_end = zlib.decompressobj(zlib.MAX_WBITS | 16), None
        header = self._stored.ljust(_SKIPPABLE_BYTES)
        *magic, compressed_size, self._left_in_member = struct.unpack_from(
            _SKIPPABLE_HEADER, header
        )
        if tuple(magic) == _SKIPPABLE_MAGIC and compressed_size > _SKIPPABLE_BYTES:
            self._member_end = self._file.tell() - len(self._stored) + compressed_size
