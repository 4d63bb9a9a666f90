"""Undo the Content-Encoding of an HTTP body as a stream, for live and recorded replies alike."""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator

CHUNK_BYTES = 1 << 20

# The zlib ``wbits`` values for the gzip, zlib-wrapped and raw deflate formats.
_GZIP = 16 + zlib.MAX_WBITS
_WRAPPED = zlib.MAX_WBITS
_BARE = -zlib.MAX_WBITS


def decode_chunks(
    chunks: Iterable[bytes], content_encoding: str | None
) -> Iterator[bytes]:
    """Stream the decoded bytes of a body. Raises ``ValueError`` if it is corrupt or truncated.

    Encodings are listed in the order in which they were applied. Unknown ones are ignored.
    """
    stream = iter(chunks)
    for encoding in reversed((content_encoding or "").lower().split(",")):
        if encoding.strip() in ("gzip", "x-gzip", "deflate"):
            stream = _decompress_chunks(stream, is_gzip="gzip" in encoding)
    return stream


def _decompress_chunks(chunks: Iterator[bytes], is_gzip: bool) -> Iterator[bytes]:
    decompressor, buffer = None, b""
    try:
        for chunk in chunks:
            buffer += chunk
            # Detecting a member's format takes two bytes. A gzip body may have several members.
            while buffer and (decompressor or len(buffer) >= 2):
                decompressor = decompressor or zlib.decompressobj(
                    _GZIP if is_gzip else _detect_deflate_wbits(buffer)
                )
                yield decompressor.decompress(buffer, CHUNK_BYTES)
                decompressor, buffer = (
                    (None, decompressor.unused_data)
                    if decompressor.eof
                    else (decompressor, decompressor.unconsumed_tail)
                )
        if decompressor:
            yield decompressor.flush()
    except zlib.error as error:
        raise ValueError(f"the body cannot be decompressed: {error}") from error
    if buffer or (decompressor and not decompressor.eof):
        raise ValueError("the compressed body is cut off")


def _detect_deflate_wbits(header: bytes) -> int:
    """Return the ``wbits`` for a deflate body. Some servers omit the zlib header that the standard requires."""
    return (
        _WRAPPED
        if header[0] & 0x0F == 8 and int.from_bytes(header[:2]) % 31 == 0
        else _BARE
    )
