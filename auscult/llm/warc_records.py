"""Find and hash the WARC records that start in a byte range of a file, skipping corrupt data."""

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator
from itertools import chain

import pyarrow as pa

# A record begins with its version line or, if it is compressed, with the gzip magic number.
_RECORD_START_PATTERN = re.compile(rb"WARC/1\.[01]\r\n|\x1f\x8b\x08")
_BLANK_LINE = b"\r\n\r\n"
_READ_CHUNK_BYTES = 1 << 14
_MAX_HEADER_BYTES = 1 << 20


class FileSplit:
    """An in-memory byte range of a file. Reads past the range to complete its last record."""

    def __init__(self, file: pa.NativeFile, start: int, end: int):
        self._file, self._start = file, start
        self.data = file.read_at(end - start, start)

    def records(self) -> Iterator[dict]:
        """Yield the valid records that start in this split, uncompressed or one per gzip member.

        A record is valid if its length is correct and its gzip checksum and block digest match,
        where present. Anything else is skipped up to the next valid record.
        """
        size = len(self.data)
        buffer = self.data + self._file.read_at(16, self._start + size)
        pos = 0
        while (
            match := _RECORD_START_PATTERN.search(buffer, pos)
        ) and match.start() < size:
            offset = self._start + match.start()
            chunks = self._pieces(offset)
            record = (
                _parse_uncompressed_record(chunks)
                if match[0].startswith(b"WARC")
                else _parse_gzip_record(chunks)
            )
            pos = match.start() + (record["length"] if record else 1)
            if record:
                yield {"offset": offset, **record}

    def _pieces(self, offset: int) -> Iterator[bytes]:
        while True:
            pos = offset - self._start
            chunk = self.data[pos : pos + _READ_CHUNK_BYTES] or self._file.read_at(
                1 << 20, offset
            )
            if not chunk:
                return
            yield chunk
            offset += len(chunk)


def _parse_gzip_record(chunks: Iterator[bytes]) -> dict | None:
    decompressor, bytes_read = zlib.decompressobj(wbits=31), 0

    def decompress_chunks() -> Iterator[bytes]:
        nonlocal bytes_read
        while not decompressor.eof:
            if not (chunk := decompressor.unconsumed_tail):
                chunk = next(chunks, b"")
                bytes_read += len(chunk)
            content = decompressor.decompress(chunk, 1 << 20)
            if not chunk and not content:
                return
            yield content

    try:
        record = _parse_uncompressed_record(content := decompress_chunks())
        if not record or any(content) or not decompressor.eof:
            return None
    except zlib.error:
        return None
    return {**record, "length": bytes_read - len(decompressor.unused_data)}


def _parse_uncompressed_record(chunks: Iterator[bytes]) -> dict | None:
    buffer = b""
    while _BLANK_LINE not in buffer:
        if (chunk := next(chunks, None)) is None or len(buffer) > _MAX_HEADER_BYTES:
            return None
        buffer += chunk
    header, _, rest = buffer.partition(_BLANK_LINE)
    lines = (
        line.partition(":") for line in header.decode(errors="replace").split("\r\n")
    )
    fields = {name.lower(): value.strip() for name, _, value in lines}
    content_length = fields.get("content-length", "")
    if not header.startswith(b"WARC/") or not re.fullmatch(
        "[0-9]{1,18}", content_length
    ):
        return None

    algorithm, _, expected_digest = (
        fields.get("warc-block-digest", "").lower().partition(":")
    )
    is_supported = algorithm in ("md5", "sha1", "sha256", "sha512")
    block_hasher = (
        hashlib.new(algorithm, usedforsecurity=False) if is_supported else None
    )
    record_hasher = hashlib.sha256(header + _BLANK_LINE)
    remaining = int(content_length)
    trailer = b""
    for chunk in chain([rest], chunks):
        content = chunk[:remaining]
        trailer = trailer + chunk[remaining : remaining + 4]
        remaining -= len(content)
        for hasher in filter(None, (record_hasher, block_hasher)):
            hasher.update(content)
        if len(trailer) >= 4:
            break
    if not trailer.startswith(_BLANK_LINE) or (
        block_hasher and not _digest_matches(expected_digest, block_hasher.digest())
    ):
        return None
    return {
        "length": len(header) + int(content_length) + 2 * len(_BLANK_LINE),
        "record_id": fields.get("warc-record-id"),
        "target_uri": fields.get("warc-target-uri"),
        "digest": record_hasher.hexdigest(),
    }


def _digest_matches(expected: str, digest: bytes) -> bool:
    encoders = (base64.b32encode, base64.b16encode, base64.b64encode)
    return any(
        expected.rstrip("=") == encode(digest).decode().lower().rstrip("=")
        for encode in encoders
    )
