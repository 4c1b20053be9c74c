"""Serialize and parse WARC 1.1 records, compressed as one Zstandard frame per record.

An archive starts with a skippable frame containing the dictionary. Once a reader has loaded the
dictionary, it can decompress any record given only its offset.
"""

import hashlib
import re
import struct
import uuid
from collections.abc import Iterable, Iterator, Mapping, Sequence
from typing import Any
from urllib.parse import quote

import zstandard

DICTIONARY_MAGIC = 0x184D2A5D
SKIPPABLE_MAGICS = range(0x184D2A50, 0x184D2A60)
FRAME_HEADER_FORMAT = "<II"
FRAME_HEADER_BYTES = struct.calcsize(FRAME_HEADER_FORMAT)
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
CRLF_CRLF = b"\r\n\r\n"
DEFAULT_TARGET_URI = "about:blank"
# Dictionary training fails with fewer than roughly this many samples.
MIN_DICTIONARY_SAMPLES = 32
READ_CHUNK_BYTES = 16 << 10


def format_record(page: Mapping[str, Any], timestamp: str) -> bytes:
    """Serialize a page as a response record, or as a revisit if it has an ``original`` with the same payload."""
    original = page["original"]
    http_header = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {page['payload_bytes']}"
    block = http_header.encode() + CRLF_CRLF + (b"" if original else page["payload"])
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _make_record_id(page, page["payload_digest"]),
        "WARC-Date": timestamp,
        "WARC-Target-URI": _format_target_uri(page["url"]),
        "WARC-Page-ID": page["page_id"],
        "WARC-Payload-Digest": f"sha1:{page['payload_digest']}",
    }
    if original:
        fields |= {
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": _make_record_id(original, page["payload_digest"]),
            "WARC-Refers-To-Target-URI": _format_target_uri(original["url"]),
            "WARC-Refers-To-Date": timestamp,
            "WARC-Refers-To-Page-ID": original["page_id"],
            "WARC-Truncated": "length",
        }
    fields |= {
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    lines = [
        "WARC/1.1",
        *(f"{name}: {value}" for name, value in fields.items() if value is not None),
    ]
    return "\r\n".join(lines).encode() + CRLF_CRLF + block + CRLF_CRLF


def parse_record(record: bytes) -> dict[str, Any]:
    """Parse a record written by :func:`format_record`, validating any payload against its digest."""
    header, _, body = record.partition(CRLF_CRLF)
    fields = _parse_fields(header)
    if not header.startswith(b"WARC/") or len(body) != int(
        fields["content-length"]
    ) + len(CRLF_CRLF):
        raise ValueError("a frame does not hold exactly one WARC record")
    http_header, _, payload = body[: -len(CRLF_CRLF)].partition(CRLF_CRLF)
    digest = fields["warc-payload-digest"].removeprefix("sha1:")
    is_revisit = fields["warc-type"] == "revisit"
    if not is_revisit and hashlib.sha1(payload).hexdigest() != digest:
        raise ValueError(
            f"the payload of {fields['warc-record-id']} does not match its digest"
        )
    page_id = fields.get("warc-page-id")
    refers_to = fields.get("warc-refers-to-page-id")
    return {
        "page_id": page_id and int(page_id),
        "url": fields["warc-target-uri"],
        "record_type": fields["warc-type"],
        "record_id": fields["warc-record-id"],
        "refers_to": refers_to and int(refers_to),
        "refers_to_record": fields.get("warc-refers-to"),
        "payload": None if is_revisit else payload,
        "payload_bytes": (
            int(_parse_fields(http_header)["content-length"])
            if is_revisit
            else len(payload)
        ),
        "payload_digest": digest,
    }


def train_dictionary(records: Sequence[bytes], max_bytes: int, level: int) -> bytes:
    """Train a Zstandard dictionary of at most ``max_bytes``. Return empty bytes if there are no records."""
    if not records:
        return b""
    samples = list(records) * -(-MIN_DICTIONARY_SAMPLES // len(records))
    return zstandard.train_dictionary(
        max_bytes, samples, k=1024, d=8, level=level
    ).as_bytes()


def pack_archives(
    records: Iterable[bytes], dictionary: bytes, level: int, archive_bytes: int
) -> Iterator[bytearray]:
    """Compress each record into its own frame, rolling over to a new archive at ``archive_bytes``."""
    compression_dict = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
    compressor = zstandard.ZstdCompressor(
        level, dict_data=compression_dict, write_checksum=True
    )
    dictionary_payload = zstandard.ZstdCompressor(level, write_checksum=True).compress(
        dictionary
    )
    dictionary_frame = (
        pack_skippable_header(DICTIONARY_MAGIC, len(dictionary_payload))
        + dictionary_payload
        if dictionary
        else b""
    )
    archive = bytearray(dictionary_frame)
    for record in records:
        archive += compressor.compress(record)
        if len(archive) >= archive_bytes:
            yield archive
            archive = bytearray(dictionary_frame)
    if len(archive) > len(dictionary_frame):
        yield archive


def unpack_archive(archive: memoryview) -> Iterator[tuple[int, int, bytes]]:
    """Yield the offset, compressed length and content of each record. Raise an error if the archive is corrupt."""
    decompressor = zstandard.ZstdDecompressor()
    offset = 0
    while offset < len(archive):
        if offset + FRAME_HEADER_BYTES > len(archive):
            raise ValueError("the archive ends inside a frame")
        magic, size = struct.unpack_from(FRAME_HEADER_FORMAT, archive, offset)
        if magic in SKIPPABLE_MAGICS:
            offset += FRAME_HEADER_BYTES + size
            if magic == DICTIONARY_MAGIC:
                decompressor = _create_decompressor(
                    bytes(archive[offset - size : offset])
                )
            continue
        frame_decoder = decompressor.decompressobj()
        parts = []
        end = offset
        while not frame_decoder.eof:
            if not (chunk := archive[end : end + READ_CHUNK_BYTES]):
                raise ValueError("the archive ends inside a frame")
            parts.append(frame_decoder.decompress(chunk))
            end += len(chunk)
        end -= len(frame_decoder.unused_data)
        yield offset, end - offset, b"".join(parts)
        offset = end


def pack_skippable_header(magic: int, size: int) -> bytes:
    """Build the header of a skippable frame, whose ``size`` bytes of content are ignored by decompressors."""
    return struct.pack(FRAME_HEADER_FORMAT, magic, size)


def _create_decompressor(dictionary_payload: bytes) -> zstandard.ZstdDecompressor:
    dictionary = (
        zstandard.decompress(dictionary_payload)
        if dictionary_payload.startswith(zstandard.FRAME_HEADER)
        else dictionary_payload
    )
    return zstandard.ZstdDecompressor(zstandard.ZstdCompressionDict(dictionary))


def _format_target_uri(url: str | None) -> str:
    return (
        re.sub(r"[\x00-\x20\x7f]", lambda match: quote(match[0]), url)
        if url
        else DEFAULT_TARGET_URI
    )


def _make_record_id(page: Mapping[str, Any], digest: str) -> str:
    name = f"{page['page_id']} {_format_target_uri(page['url'])} {digest}"
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"


def _parse_fields(header: bytes) -> dict[str, str]:
    lines = (line.partition(":") for line in header.decode().split("\r\n")[1:])
    return {name.lower(): value.strip(" ") for name, _, value in lines}
