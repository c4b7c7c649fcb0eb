"""Read and write WARC 1.1 records following the "Zstandard Compression for WARC Files" spec.

Each file starts with a skippable frame containing the compression dictionary. Every record is
compressed as a separate frame, which allows random access by offset.
"""

import hashlib
import struct
import uuid
from collections.abc import Iterator
from string import punctuation
from typing import BinaryIO
from urllib.parse import quote

import zstandard

SUFFIX = ".warc.zst"
DICTIONARY_FRAME_MAGIC = 0x184D2A5D
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
UNKNOWN_URI = "about:blank"
HTTP_HEAD = (
    b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d"
)
BLANK_LINE = b"\r\n\r\n"
# Approximate minimum number of samples required by the dictionary trainer.
MIN_SAMPLES = 16
READ_CHUNK_BYTES = 2**14

_FRAME_HEADER_FORMAT = "<II"


def format_record(
    page_id: int | None,
    url: str | None,
    payload: bytes,
    date: str,
    serial: int = 0,
    original: dict | None = None,
) -> bytes:
    """Serialize a response record, or a payload-free revisit record if ``original`` is given.

    ``original`` identifies the record being revisited. ``serial`` keeps record IDs unique across
    otherwise identical rows.
    """
    digest = hashlib.sha256(payload).hexdigest()
    block = HTTP_HEAD % len(payload) + BLANK_LINE + (b"" if original else payload)
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _make_record_id(digest, page_id, url, serial),
        "WARC-Date": date,
        "WARC-Target-URI": _percent_encode_url(url),
        "WARC-Payload-Digest": f"sha256:{digest}",
        "Page-ID": page_id,
    }
    if original:
        fields |= {
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": _make_record_id(digest, **original),
            "WARC-Refers-To-Target-URI": _percent_encode_url(original["url"]),
            "WARC-Refers-To-Date": date,
            "Refers-To-Page-ID": original["page_id"],
        }
    fields |= {
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    return b"".join(
        ["\r\n".join(["WARC/1.1", *lines]).encode(), BLANK_LINE, block, BLANK_LINE]
    )


def train_dictionary(records: list[bytes], max_bytes: int, level: int) -> bytes:
    """Train a dictionary of at most ``max_bytes``, padding a small sample with empty records."""
    padding = [
        format_record(i, None, b"", "") for i in range(len(records), MIN_SAMPLES)
    ]
    return zstandard.train_dictionary(
        max_bytes, records + padding, k=256, d=8, level=level
    ).as_bytes()


def build_dictionary_frame(dictionary: bytes) -> bytes:
    compressed = zstandard.compress(dictionary)
    return (
        struct.pack(_FRAME_HEADER_FORMAT, DICTIONARY_FRAME_MAGIC, len(compressed))
        + compressed
    )


def read_dictionary_decompressor(file: BinaryIO) -> zstandard.ZstdDecompressor:
    """Read the leading dictionary frame and return a decompressor for the file's records."""
    magic, size = struct.unpack(
        _FRAME_HEADER_FORMAT, file.read(struct.calcsize(_FRAME_HEADER_FORMAT))
    )
    if magic != DICTIONARY_FRAME_MAGIC:
        raise ValueError("the archive does not start with a dictionary frame")
    if (dictionary := file.read(size)).startswith(zstandard.FRAME_HEADER):
        dictionary = zstandard.decompress(dictionary)
    return zstandard.ZstdDecompressor(zstandard.ZstdCompressionDict(dictionary))


def read_records(file: BinaryIO) -> Iterator[dict]:
    """Yield the response and revisit records of an archive, raising on a corrupt record."""
    for record in _iter_decompressed_frames(file, read_dictionary_decompressor(file)):
        header, _, block = record.removesuffix(BLANK_LINE).partition(BLANK_LINE)
        version, *lines = header.decode().split("\r\n")
        fields = {
            name: value.strip()
            for name, _, value in (line.partition(":") for line in lines)
        }
        if not version.startswith("WARC/") or fields.get("Content-Length") != str(
            len(block)
        ):
            raise ValueError(f"the record {fields.get('WARC-Record-ID')} is damaged")
        if fields["WARC-Type"] in ("response", "revisit"):
            yield _record_to_row(fields, block)


def _iter_decompressed_frames(
    file: BinaryIO, decompressor: zstandard.ZstdDecompressor
) -> Iterator[bytes]:
    buffer = b""
    while buffer := buffer or file.read(READ_CHUNK_BYTES):
        frame = decompressor.decompressobj()
        chunks = [frame.decompress(buffer)]
        while not frame.eof:
            if not (buffer := file.read(READ_CHUNK_BYTES)):
                raise ValueError("the archive ends within a record")
            chunks.append(frame.decompress(buffer))
        buffer = frame.unused_data
        yield b"".join(chunks)


def _record_to_row(fields: dict[str, str], block: bytes) -> dict:
    http_header, _, payload = block.partition(BLANK_LINE)
    is_response = fields["WARC-Type"] == "response"
    raw_ids = (fields.get(name) for name in ("Page-ID", "Refers-To-Page-ID"))
    page_id, refers_to = (None if value is None else int(value) for value in raw_ids)
    return {
        "page_id": page_id,
        "url": fields["WARC-Target-URI"],
        "record_type": fields["WARC-Type"],
        "record_id": fields["WARC-Record-ID"],
        "refers_to": refers_to,
        "refers_to_record": fields.get("WARC-Refers-To"),
        "payload_digest": fields["WARC-Payload-Digest"].partition(":")[2],
        "payload_bytes": (
            len(payload) if is_response else int(http_header.rpartition(b" ")[2])
        ),
        "payload": payload if is_response else None,
    }


def _make_record_id(
    digest: str, page_id: int | None, url: str | None, serial: int
) -> str:
    return (
        f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{page_id} {serial} {digest} {url}').urn}>"
    )


def _percent_encode_url(url: str | None) -> str:
    """Percent-encode spaces, control characters and non-ASCII so the URL is safe in a header."""
    return quote(url, safe=punctuation) if url else UNKNOWN_URI
