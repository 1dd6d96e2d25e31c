"""Serialize and parse WARC (ISO 28500) records, either uncompressed or as one gzip member per record."""

import re
import zlib
from collections.abc import Mapping
from typing import BinaryIO
from urllib.parse import quote

# Magic bytes at the start of an uncompressed record and of a gzip member.
PLAIN_MAGIC = b"WARC/1."
GZIP_MAGIC = b"\x1f\x8b\x08"

_BLANK_LINE = b"\r\n\r\n"
_VERSION_LINE_PATTERN = re.compile(rb"WARC/1\.\d\r\n")
_HEADER_PATTERN = re.compile(
    _VERSION_LINE_PATTERN.pattern + rb"((?:[^\r\n]+\r\n)+)\r\n"
)
_MAX_HEADER_BYTES = 1 << 24
_READ_BYTES = 1 << 14
_GZIP_WBITS = 31


class InvalidRecordError(ValueError):
    """Raised when the bytes at an offset do not form a complete record."""


def format_record(fields: Mapping[str, object], block: bytes, compress: bool) -> bytes:
    """Serialize a record, omitting fields that are None and percent-encoding control characters in field values."""
    lines = [
        "WARC/1.1",
        *(f"{name}: {value}" for name, value in fields.items() if value is not None),
    ]
    escaped_lines = (
        (
            line
            if line.isprintable()
            else re.sub(r"[\x00-\x1f]", lambda m: quote(m[0]), line)
        )
        for line in lines
    )
    header = "\r\n".join([*escaped_lines, f"Content-Length: {len(block)}"]).encode()
    record = b"".join([header, _BLANK_LINE, block, _BLANK_LINE])
    return zlib.compress(record, 1, _GZIP_WBITS) if compress else record


def read_record(
    file: BinaryIO, offset: int, with_block: bool = True
) -> tuple[dict[str, str], bytes, int]:
    """Read the record at ``offset`` and return its fields (keyed by lowercase name), content block and end offset."""
    file.seek(offset)
    data = file.read(_READ_BYTES)
    if data.startswith(GZIP_MAGIC):
        record, end = _decompress_gzip_member(file, data)
        fields, start, length = _parse_header(record)
        if record[start + length :] != _BLANK_LINE:
            raise InvalidRecordError("the gzip member is not exactly one record")
        return fields, record[start : start + length], end

    if not _VERSION_LINE_PATTERN.match(data):
        raise InvalidRecordError("there is no version line")
    while (
        _BLANK_LINE not in data
        and len(data) < _MAX_HEADER_BYTES
        and (chunk := file.read(len(data)))
    ):
        data += chunk
    fields, start, length = _parse_header(data)
    end = offset + start + length + len(_BLANK_LINE)
    if (
        end > file.seek(0, 2)
        or _read_at(file, end - len(_BLANK_LINE), len(_BLANK_LINE)) != _BLANK_LINE
    ):
        raise InvalidRecordError("the block does not end where the header says")
    return fields, _read_at(file, offset + start, length) if with_block else b"", end


def extract_http_payload(block: bytes) -> bytes:
    """Return the body of an HTTP message."""
    return block.partition(_BLANK_LINE)[2]


def _parse_header(data: bytes) -> tuple[dict[str, str], int, int]:
    """Return the header fields and the start offset and length of the content block."""
    if not (header := _HEADER_PATTERN.match(data)):
        raise InvalidRecordError("there is no record header")
    lines = re.sub(r"\r\n[ \t]+", " ", header[1].decode(errors="replace")).split(
        "\r\n"
    )[:-1]
    fields = {
        name.lower(): value.strip(" \t")
        for name, _, value in (line.partition(":") for line in lines)
    }
    if not re.fullmatch(r"[0-9]{1,18}", fields.get("content-length", "")):
        raise InvalidRecordError("the header gives no length")
    return fields, header.end(), int(fields["content-length"])


def _decompress_gzip_member(file: BinaryIO, data: bytes) -> tuple[bytes, int]:
    decompressor = zlib.decompressobj(_GZIP_WBITS)
    chunks = []
    try:
        while data:
            chunks.append(decompressor.decompress(data))
            if not PLAIN_MAGIC.startswith(chunks[0][: len(PLAIN_MAGIC)]):
                raise InvalidRecordError("the gzip member holds something else")
            if decompressor.eof:
                return b"".join(chunks), file.tell() - len(decompressor.unused_data)
            data = file.read(_READ_BYTES)
    except zlib.error as error:
        raise InvalidRecordError("the gzip member is broken") from error
    raise InvalidRecordError("the gzip member is cut off")


def _read_at(file: BinaryIO, offset: int, length: int) -> bytes:
    file.seek(offset)
    return file.read(length)
