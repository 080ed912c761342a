"""WARC record serialisation, one gzip member per record. Writes responses and revisits, and reads all record types."""

import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO
from urllib.parse import quote

# Standard WARC profile for a revisit whose payload is identical to that of an earlier record.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_URI_SAFE_CHARS = "%:/?#[]@!$&'()*+,;="
_GZIP_WBITS = 16 + zlib.MAX_WBITS
_BLANK_LINE = b"\r\n\r\n"
_HEX_SHA256 = re.compile("sha256:([0-9a-f]{64})")
_INFLATE_BYTES = 2**14


def format_record(page: Mapping, date: str) -> bytes:
    """Serialise a page as a compressed WARC record. Revisits include the HTTP response header but omit the payload."""
    http_header = _format_header(
        "HTTP/1.1 200 OK",
        {"Content-Type": "text/html; charset=utf-8", "Content-Length": page["size"]},
    )
    fields = {
        "WARC-Type": page["record_type"],
        "WARC-Record-ID": _build_record_id(
            page["page_id"], page["url"], page["digest"], date
        ),
        "WARC-Date": date,
        "WARC-Target-URI": _encode_target_uri(page["url"]),
        "WARC-Payload-Digest": f"sha256:{page['digest']}",
        "Page-ID": page["page_id"],
    }
    if page["record_type"] == "revisit":
        block = http_header
        fields |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _build_record_id(
                page["refers_to"], page["first_url"], page["digest"], date
            ),
            "WARC-Refers-To-Target-URI": _encode_target_uri(page["first_url"]),
            "WARC-Refers-To-Date": date,
            "Refers-To-Page-ID": page["refers_to"],
        }
    else:
        block = http_header + page["payload"]
    fields |= {
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    return zlib.compress(
        _format_header("WARC/1.1", fields) + block + _BLANK_LINE, wbits=_GZIP_WBITS
    )


def parse_record(member: bytes | memoryview) -> dict:
    """Parse a compressed WARC record. Raises if the record is corrupt or its payload fails SHA-256 verification.

    ``digest`` is the unprefixed hex SHA-256, computed if a response declares no digest. Other formats keep their prefix.
    """
    return _parse_decompressed_record(zlib.decompress(member, _GZIP_WBITS))


def scan_records(file: BinaryIO) -> Iterator[dict]:
    """Yield each record of a file in the ``parse_record`` format, plus its ``offset`` and ``length``."""
    offset, data = 0, b""
    while data := data or file.read(_INFLATE_BYTES):
        decompressor = zlib.decompressobj(_GZIP_WBITS)
        chunks = []
        length = 0
        while not decompressor.eof:
            if not (data := data or file.read(_INFLATE_BYTES)):
                raise ValueError(f"The record at byte {offset} is cut off")
            chunks.append(decompressor.decompress(data))
            length += len(data) - len(decompressor.unused_data)
            data = decompressor.unused_data
        yield _parse_decompressed_record(b"".join(chunks)) | {
            "offset": offset,
            "length": length,
        }
        offset += length


def _parse_decompressed_record(record: bytes) -> dict:
    fields, body = _split_header(record)
    if not {"warc-type", "warc-record-id", "content-length"} <= fields.keys():
        raise ValueError("A record lacks its type, its id or its length")
    block_length = int(fields["content-length"])
    if body[block_length:] != _BLANK_LINE:
        raise ValueError(
            f"The record {fields['warc-record-id']} does not end where its length says"
        )
    payload = body[:block_length]
    if fields.get("content-type", "").startswith("application/http"):
        payload = payload.partition(_BLANK_LINE)[2]

    digest = fields.get("warc-payload-digest")
    is_response = fields["warc-type"] == "response"
    if digest_match := _HEX_SHA256.fullmatch(digest or ""):
        digest = digest_match[1]
        if is_response and hashlib.sha256(payload).hexdigest() != digest:
            raise ValueError(
                f"The payload of {fields['warc-record-id']} does not match its digest"
            )
    elif is_response and not digest:
        digest = hashlib.sha256(payload).hexdigest()
    page_id, refers_to = (
        int(fields[name]) if name in fields else None
        for name in ("page-id", "refers-to-page-id")
    )
    return {
        "page_id": page_id,
        # WARC 1.0 wraps this URI in angle brackets.
        "target_uri": fields.get("warc-target-uri", "").strip("<>") or None,
        "record_type": fields["warc-type"],
        "refers_to": refers_to,
        "digest": digest,
        "payload": payload if is_response else None,
    }


def _encode_target_uri(url: str | None) -> str:
    """Percent-encode a URL for safe use in a header line."""
    return quote(url, safe=_URI_SAFE_CHARS) if url else "about:blank"


def _build_record_id(
    page_id: int | None, url: str | None, digest: str, date: str
) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{page_id} {_encode_target_uri(url)} {digest} {date}').urn}>"


def _format_header(first_line: str, fields: Mapping) -> bytes:
    lines = (f"{name}: {value}" for name, value in fields.items() if value is not None)
    return "\r\n".join([first_line, *lines]).encode() + _BLANK_LINE


def _split_header(data: bytes) -> tuple[dict[str, str], bytes]:
    """Return the header fields keyed by lowercase name, and the remaining bytes."""
    header, _, body = data.partition(_BLANK_LINE)
    fields = (
        line.partition(":")
        for line in header.decode(errors="replace").split("\r\n")[1:]
    )
    return {name.lower(): value.strip() for name, _, value in fields}, body
