"""WARC 1.1 record serialization and the ``.warc.zst`` file layout.

A file starts with a skippable Zstandard frame containing the dictionary, followed by one frame per
record, so any record can be read directly from its offset.
"""

import hashlib
import io
import struct
import uuid
from collections.abc import Iterator, Mapping
from typing import BinaryIO
from urllib.parse import quote

import zstandard

# Magic number and header layout of the skippable dictionary frame.
DICTIONARY_MAGIC = 0x184D2A5D
FRAME_HEADER = struct.Struct("<II")
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
PLACEHOLDER_URL = "about:blank"


def encode_record(page: Mapping, captured_at: str) -> bytes:
    """Encode a page as a response record, or as a revisit record if it has an ``original``."""
    payload = page["payload"]
    original = page["original"]
    digest = page["payload_digest"]
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(payload),
    }
    block = _encode_headers("HTTP/1.1 200 OK", http_headers) + (
        b"" if original else payload
    )
    headers = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _record_id(page, digest, captured_at),
        "WARC-Date": captured_at,
        "WARC-Target-URI": _escape_url(page["url"]),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Page-ID": page["page_id"],
    }
    if original:
        headers |= {
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(original, digest, captured_at),
            "WARC-Refers-To-Target-URI": _escape_url(original["url"]),
            "WARC-Refers-To-Date": captured_at,
            "Refers-To-Page-ID": original["page_id"],
        }
    headers |= {
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    return _encode_headers("WARC/1.1", headers) + block + b"\r\n\r\n"


def encode_dictionary_frame(dictionary: bytes) -> bytes:
    """Encode a file's leading dictionary frame, or return ``b""`` if there is no dictionary."""
    return (
        FRAME_HEADER.pack(DICTIONARY_MAGIC, len(dictionary)) + dictionary
        if dictionary
        else b""
    )


def load_dictionary(dictionary: bytes) -> zstandard.ZstdCompressionDict | None:
    """Load a Zstandard dictionary from bytes, or return None if they are empty."""
    return zstandard.ZstdCompressionDict(dictionary) if dictionary else None


def read_records(file: BinaryIO) -> Iterator[dict]:
    """Yield a file's records, verifying each response payload against its digest."""
    magic, size = FRAME_HEADER.unpack(file.read(FRAME_HEADER.size))
    if magic != DICTIONARY_MAGIC:
        file.seek(0)
        size = 0
    decompressor = zstandard.ZstdDecompressor(
        dict_data=load_dictionary(file.read(size))
    )
    stream = io.BufferedReader(
        decompressor.stream_reader(file, read_across_frames=True)
    )
    while stream.peek(1):
        headers = _read_headers(stream)
        block = io.BytesIO(stream.read(int(headers["Content-Length"])))
        if stream.read(4) != b"\r\n\r\n":
            raise ValueError(f"record {headers['WARC-Record-ID']} is cut off")
        http_headers = _read_headers(block)
        payload = block.read()
        digest = headers["WARC-Payload-Digest"].removeprefix("sha1:")
        is_response = headers["WARC-Type"] == "response"
        if is_response and hashlib.sha1(payload).hexdigest() != digest:
            raise ValueError(
                f"the payload of record {headers['WARC-Record-ID']} is damaged"
            )
        yield {
            "page_id": _parse_optional_int(headers.get("Page-ID")),
            "url": headers["WARC-Target-URI"],
            "record_type": headers["WARC-Type"],
            "refers_to": _parse_optional_int(headers.get("Refers-To-Page-ID")),
            "payload_bytes": int(http_headers["Content-Length"]),
            "payload_digest": digest,
            "payload": payload if is_response else None,
        }


def _encode_headers(start_line: str, headers: Mapping) -> bytes:
    header_lines = (
        f"{name}: {value}" for name, value in headers.items() if value is not None
    )
    return "\r\n".join([start_line, *header_lines, "", ""]).encode()


def _read_headers(stream: BinaryIO) -> dict[str, str]:
    stream.readline()
    lines = iter(lambda: stream.readline().decode().rstrip("\r\n"), "")
    return dict(line.split(": ", 1) for line in lines)


def _escape_url(url: str | None) -> str:
    """Percent-encode whitespace and other URL characters that are not allowed in a header."""
    return quote(url or PLACEHOLDER_URL, safe="!#$%&'()*+,/:;=?@[]")


def _record_id(page: Mapping, digest: str, captured_at: str) -> str:
    name = f"{page['page_id']} {page['url']} {digest} {captured_at}"
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"


def _parse_optional_int(text: str | None) -> int | None:
    return None if text is None else int(text)
