"""Pixels of PNG images of 8-bit greyscale or RGB samples, decoded file by file inside Spark tasks."""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np

SIGNATURE = b"\x89PNG\r\n\x1a\n"
#: Channels by colour type.
CHANNELS = {0: 1, 2: 3}


class Malformed(ValueError):
    """A file that is no whole image of a known kind, with what is wrong about it."""


def chunks(content: bytes) -> Iterator[tuple[bytes, bytes]]:
    """Name and data of each chunk up to the last one, once its checksum holds."""
    at, name = len(SIGNATURE), b""
    while name != b"IEND":
        size = int.from_bytes(content[at : at + 4], "big")
        name, data, checksum = content[at + 4 : at + 8], content[at + 8 : at + 8 + size], content[at + 8 + size : at + 12 + size]
        if len(checksum) < 4:
            raise Malformed("is cut short")
        if zlib.crc32(name + data) != int.from_bytes(checksum, "big"):
            raise Malformed("fails a checksum")
        yield name, data
        at += 12 + size


def _nearest(left: int, up: int, corner: int) -> int:
    """Of three neighbours the one closest to ``left + up - corner``; the first of equals."""
    guess = left + up - corner
    return min((left, up, corner), key=lambda value: abs(guess - value))


def unfilter(rows: np.ndarray, channels: int) -> np.ndarray:
    """Samples from scanlines that start with the number of their filter: each adds a guess from its neighbours."""
    above = np.zeros(rows.shape[1] - 1, np.uint8)
    out = np.empty((len(rows), len(above)), np.uint8)
    for y, (kind, line) in enumerate(zip(rows[:, 0], rows[:, 1:])):
        if kind == 1:
            line = np.cumsum(line.reshape(-1, channels), axis=0, dtype=np.uint8).ravel()
        elif kind == 2:
            line = line + above
        elif kind in (3, 4):
            values, up = line.tolist(), above.tolist()
            for x, value in enumerate(values):
                left, corner = (values[x - channels], up[x - channels]) if x >= channels else (0, 0)
                values[x] = (value + ((left + up[x]) // 2 if kind == 3 else _nearest(left, up[x], corner))) & 0xFF
            line = np.array(values, np.uint8)
        elif kind:
            raise Malformed("has an unknown filter")
        out[y] = above = line
    return out


def image(content: bytes | None) -> dict:
    """``height, width, channels, pixels`` of an image, row by row with the channel last; raises ``Malformed``."""
    if not content:
        raise Malformed("has no content")
    if not content.startswith(SIGNATURE):
        raise Malformed("is no PNG image")
    parts = list(chunks(content))
    name, header = parts[0]
    if name != b"IHDR" or len(header) != 13:
        raise Malformed("has no header")
    width, height = (int.from_bytes(header[i : i + 4], "big") for i in (0, 4))
    depth, colour, *methods = header[8:]
    if not width or not height or depth != 8 or colour not in CHANNELS or any(methods):
        raise Malformed("has an unknown layout")
    channels = CHANNELS[colour]
    size = height * (1 + width * channels)
    try:
        # One byte more than there should be tells an image that is too long, however long it is.
        data = zlib.decompressobj().decompress(b"".join(data for name, data in parts if name == b"IDAT"), size + 1)
    except zlib.error:
        raise Malformed("has damaged pixels") from None
    if len(data) != size:
        raise Malformed("has another number of pixels than it says")
    samples = unfilter(np.frombuffer(data, np.uint8).reshape(height, -1), channels)
    return {"height": height, "width": width, "channels": channels, "pixels": samples.ravel().astype(np.float32)}
