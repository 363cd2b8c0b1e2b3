"""Streaming reader and writer for WARC 1.1 records, one payload chunk at a time."""

import hashlib
import zlib
from collections.abc import Iterator
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_DIGEST_LABEL = "sha256:"
_RECORD_END = b"\r\n\r\n"
_NO_URL = "about:blank"

# Characters that are not percent-encoded in a URI, in addition to letters, digits and "_.-~".
_URI_PUNCTUATION = ":/?#[]@!$&'()*+,;=%"

_GZIP_LEVEL = 1
_GZIP_WBITS = 16 + zlib.MAX_WBITS


class Chunk(NamedTuple):
    """A chunk of a record's payload, with the record's metadata."""

    record_id: str
    chunk_no: int
    is_last: bool
    record_type: str
    page_id: int | None
    url: str | None
    refers_to_record: str | None
    stored_bytes: int
    payload_digest: str | None
    data: bytes | None


class RecordWriter:
    """Writes one record as a separate gzip member, validating its chunks as they are written."""

    def __init__(self, sink: BinaryIO, first_chunk: Chunk, date: str) -> None:
        self._sink, self._first = sink, first_chunk
        self._deflater = zlib.compressobj(_GZIP_LEVEL, wbits=_GZIP_WBITS)
        self._digest = hashlib.sha256()
        self._n_chunks = 0
        self._n_bytes = 0
        sink.write(self._deflater.compress(_build_headers(first_chunk, date)))

    def write(self, chunk: Chunk) -> None:
        """Write the next chunk. On the last chunk, verify the payload and finalize the record."""
        record = self._first
        if (chunk.record_id, chunk.chunk_no) != (record.record_id, self._n_chunks):
            raise ValueError(f"chunk {self._n_chunks} of {record.record_id} is missing")
        self._digest.update(chunk.data)
        self._n_chunks, self._n_bytes = self._n_chunks + 1, self._n_bytes + len(
            chunk.data
        )
        self._sink.write(self._deflater.compress(chunk.data))
        if chunk.is_last:
            _verify_payload(record, self._n_bytes, self._digest.hexdigest())
            self._sink.write(
                self._deflater.compress(_RECORD_END) + self._deflater.flush()
            )


def read_records(
    source: BinaryIO, chunk_bytes: int
) -> Iterator[tuple[Chunk, int, str]]:
    """Yield each chunk of an uncompressed stream with its payload's running length and SHA-256."""
    while version := source.readline():
        if not version.startswith(b"WARC/"):
            raise ValueError(f"not the start of a WARC record: {version[:40]!r}")
        record = _read_headers(source)
        digest, n_bytes = hashlib.sha256(), 0
        for chunk_no, start in enumerate(
            range(0, max(record.stored_bytes, 1), chunk_bytes)
        ):
            data = source.read(min(chunk_bytes, record.stored_bytes - start))
            digest.update(data)
            n_bytes += len(data)
            is_last = start + chunk_bytes >= record.stored_bytes
            if is_last:
                _verify_payload(record, n_bytes, digest.hexdigest())
            chunk = record._replace(chunk_no=chunk_no, is_last=is_last, data=data)
            yield chunk, n_bytes, digest.hexdigest()
        if source.read(len(_RECORD_END)) != _RECORD_END:
            raise ValueError(f"{record.record_id} does not end where its header says")


def _verify_payload(record: Chunk, n_bytes: int, digest: str) -> None:
    has_payload = record.record_type != "revisit"
    if n_bytes != record.stored_bytes:
        raise ValueError(
            f"{record.record_id} has {n_bytes} of {record.stored_bytes} bytes"
        )
    if has_payload and record.payload_digest not in (None, digest):
        raise ValueError(f"the payload of {record.record_id} does not match its digest")


def _build_headers(record: Chunk, date: str) -> bytes:
    """Build the WARC header and the HTTP header that starts the record's content block."""
    http_header = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
    fields = {
        "WARC-Type": record.record_type,
        "WARC-Record-ID": f"<{record.record_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": quote(record.url or _NO_URL, _URI_PUNCTUATION),
        "WARC-Payload-Digest": record.payload_digest
        and _DIGEST_LABEL + record.payload_digest,
        "WARC-Refers-To": record.refers_to_record and f"<{record.refers_to_record}>",
        "WARC-Profile": record.refers_to_record and _REVISIT_PROFILE,
        "X-Page-ID": record.page_id,
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": len(http_header) + record.stored_bytes,
    }
    lines = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    return f"WARC/1.1\r\n{lines}\r\n{http_header}".encode()


def _read_headers(source: BinaryIO) -> Chunk:
    """Read the headers after a record's version line, leaving the stream at the payload."""
    fields = {}
    while line := source.readline().decode(errors="replace").rstrip("\r\n"):
        name, _, value = line.partition(":")
        fields[name.lower()] = value.strip().strip("<>")
    if not fields.keys() >= {"content-length", "warc-record-id", "warc-type"}:
        raise ValueError("a WARC header is incomplete")

    remaining_bytes = int(fields["content-length"])
    in_http_header = fields.get("content-type", "").startswith("application/http")
    while in_http_header:
        http_line = source.readline(remaining_bytes)
        remaining_bytes -= len(http_line)
        in_http_header = bool(http_line.strip())

    digest = fields.get("warc-payload-digest", "")
    page_id = fields.get("x-page-id")
    is_hex_sha256 = (
        digest.startswith(_DIGEST_LABEL) and len(digest) == len(_DIGEST_LABEL) + 64
    )
    return Chunk(
        record_id=fields["warc-record-id"],
        chunk_no=0,
        is_last=False,
        record_type=fields["warc-type"],
        page_id=int(page_id) if page_id else None,
        url=fields.get("warc-target-uri"),
        refers_to_record=fields.get("warc-refers-to"),
        stored_bytes=remaining_bytes,
        payload_digest=(
            digest.removeprefix(_DIGEST_LABEL).lower() if is_hex_sha256 else None
        ),
        data=None,
    )
