"""Encode and parse WARC files (ISO 28500) that store each record as a separate gzip member."""

from __future__ import annotations

import base64
import hashlib
import io
import zlib
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field
from typing import BinaryIO

_GZIP = 16 + zlib.MAX_WBITS
_GZIP_MAGIC = b"\x1f\x8b\x08"
_RECORD_END = b"\r\n\r\n"
_CHUNK_BYTES = 1 << 16
_MAX_HEADER_BYTES = 1 << 24
_DIGESTS = ("md5", "sha1", "sha256", "sha512")


def base32(digest: bytes) -> str:
    return base64.b32encode(digest).decode().rstrip("=")


def encode_record(headers: Mapping[str, object], block: bytes) -> bytes:
    """Encode a record as one gzip member, adding block length and digest headers and omitting None-valued headers."""
    block_headers = {
        "WARC-Block-Digest": f"sha1:{base32(hashlib.sha1(block).digest())}",
        "Content-Length": len(block),
    }
    header_text = "".join(
        f"{name}: {value}\r\n"
        for name, value in {**headers, **block_headers}.items()
        if value is not None
    )
    return zlib.compress(
        f"WARC/1.1\r\n{header_text}\r\n".encode() + block + _RECORD_END, wbits=_GZIP
    )


@dataclass
class Record:
    """A record parsed from one gzip member, with lowercase header names and a computed payload size and digest."""

    offset: int
    status: str
    length: int = 0
    headers: dict[str, str] = field(default_factory=dict)
    payload: bytes | None = None
    payload_bytes: int | None = None
    payload_digest: str | None = None


class _GzipMemberReader(io.RawIOBase):
    """A stream that decompresses one gzip member, consuming `pending` before reading from `source`."""

    def __init__(self, source: BinaryIO, pending: bytes) -> None:
        self._source = source
        self._inflater = zlib.decompressobj(_GZIP)
        self.pending = pending

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        decompressed = b""
        while not decompressed and not self._inflater.eof:
            compressed = self.pending or self._source.read(_CHUNK_BYTES)
            decompressed = self._inflater.decompress(compressed, len(buffer))
            if not compressed and not decompressed:
                raise zlib.error("The file ends inside a member")
            self.pending = (
                self._inflater.unused_data
                if self._inflater.eof
                else self._inflater.unconsumed_tail
            )
        buffer[: len(decompressed)] = decompressed
        return len(decompressed)


class _DigestVerifier:
    """Compute a SHA-1 incrementally and verify the data against a header's base32 or hex digest."""

    def __init__(self, declared_digest: str) -> None:
        algorithm, _, self._declared = declared_digest.partition(":")
        self._algorithm = algorithm.lower().replace("-", "")
        self._hashes = {
            name: hashlib.new(name)
            for name in {"sha1", self._algorithm}
            if name in _DIGESTS
        }

    def update(self, data: bytes) -> None:
        for hasher in self._hashes.values():
            hasher.update(data)

    def sha1(self) -> str:
        return base32(self._hashes["sha1"].digest())

    def differs(self) -> bool:
        if self._algorithm not in self._hashes:
            return False
        digest = self._hashes[self._algorithm].digest()
        return self._declared.upper().rstrip("=") not in (
            base32(digest),
            digest.hex().upper(),
        )


def _read_headers(member: BinaryIO) -> dict[str, str]:
    """Parse the header fields, returning an empty dict if the member doesn't start with a complete WARC header."""
    if not member.readline(16).startswith(b"WARC/"):
        return {}
    headers: dict[str, str] = {}
    name, remaining_bytes = "", _MAX_HEADER_BYTES
    while (line := member.readline(remaining_bytes)).rstrip(b"\r\n"):
        remaining_bytes -= len(line)
        text = line.decode(errors="replace")
        if name and text[0] in " \t":
            headers[name] += " " + text.strip()
        else:
            raw_name, _, value = text.partition(":")
            name = raw_name.strip().lower()
            headers[name] = value.strip(" \t\r\n")
    return headers if line else {}


def _read_record(member: BinaryIO, offset: int, keep_payload: bool) -> Record:
    headers = _read_headers(member)
    declared_length = headers.get("content-length", "")
    if not declared_length.isdecimal() or len(declared_length) > 18:
        return Record(offset, "bad_header", headers=headers)

    # Revisit and truncated records lack the full payload, so their declared payload digest can't be verified.
    has_full_payload = (
        headers.get("warc-type") != "revisit" and "warc-truncated" not in headers
    )
    block_verifier = _DigestVerifier(headers.get("warc-block-digest", ""))
    payload_verifier = _DigestVerifier(
        headers.get("warc-payload-digest", "") if has_full_payload else ""
    )
    remaining_bytes, line = int(declared_length), b""
    in_http_headers = headers.get("content-type", "").startswith("application/http")
    while in_http_headers:
        previous_line = line
        line = member.readline(min(remaining_bytes, _CHUNK_BYTES))
        block_verifier.update(line)
        remaining_bytes -= len(line)
        in_http_headers = bool(line) and not (
            previous_line.endswith(b"\n") and line in (b"\r\n", b"\n")
        )

    payload_bytes, chunks = remaining_bytes, []
    while chunk := member.read(min(remaining_bytes, _CHUNK_BYTES)):
        block_verifier.update(chunk)
        payload_verifier.update(chunk)
        remaining_bytes -= len(chunk)
        if keep_payload:
            chunks.append(chunk)

    if remaining_bytes or member.read(len(_RECORD_END) + 1) != _RECORD_END:
        return Record(offset, "bad_length", headers=headers)
    status = (
        "bad_block_digest"
        if block_verifier.differs()
        else "bad_payload_digest" if payload_verifier.differs() else "ok"
    )
    payload = b"".join(chunks) if keep_payload else None
    return Record(
        offset, status, 0, headers, payload, payload_bytes, payload_verifier.sha1()
    )


def _seek_member(source: BinaryIO, offset: int) -> int:
    """Seek to the first gzip member at or after `offset` that starts a WARC record, or to EOF if there is none."""
    while True:
        source.seek(offset)
        chunk = source.read(2 * _CHUNK_BYTES)
        magic_index = -1
        while (
            magic_index := chunk.find(
                _GZIP_MAGIC, magic_index + 1, _CHUNK_BYTES + len(_GZIP_MAGIC)
            )
        ) >= 0:
            try:
                if (
                    zlib.decompressobj(_GZIP).decompress(chunk[magic_index:], 5)
                    == b"WARC/"
                ):
                    return source.seek(offset + magic_index)
            except zlib.error:
                continue
        if len(chunk) <= _CHUNK_BYTES:
            return source.tell()
        offset += _CHUNK_BYTES


def read_records(source: BinaryIO, keep_payloads: bool = True) -> Iterator[Record]:
    """Yield a file's records in order, decompressing in chunks and resuming at the next member after corruption."""
    offset, pending = 0, b""
    while pending := pending or source.read(_CHUNK_BYTES):
        member = _GzipMemberReader(source, pending)
        try:
            with io.BufferedReader(member) as reader:
                record = _read_record(reader, offset, keep_payloads)
                while reader.read(_CHUNK_BYTES):
                    pass
            pending, end = member.pending, source.tell() - len(member.pending)
        except zlib.error:
            record, pending, end = (
                Record(offset, "bad_gzip"),
                b"",
                _seek_member(source, offset + 1),
            )
        record.length, offset = end - offset, end
        yield record
