"""Minimal baseline-TIFF reader for greyscale slice and volume files.

This is the per-row helper that Spark tasks call on a file's bytes. It reads
only what light-sheet stacks use: one sample per pixel, unsigned 16-bit,
signed 32-bit or 32-bit float samples, either byte order, uncompressed or
deflate-compressed strips or tiles, one or many pages. Anything else is rejected
with a reason instead of being guessed at.
"""

from __future__ import annotations

import struct
import zlib
from dataclasses import dataclass

import numpy as np

# Reasons a file cannot be ingested, in the order they are checked.
EMPTY = "empty"
NOT_TIFF = "not_tiff"
TRUNCATED = "truncated"
UNSUPPORTED = "unsupported"
NAN = "nan"

_TAG_WIDTH = 256
_TAG_HEIGHT = 257
_TAG_BITS = 258
_TAG_COMPRESSION = 259
_TAG_STRIP_OFFSETS = 273
_TAG_SAMPLES_PER_PIXEL = 277
_TAG_STRIP_BYTE_COUNTS = 279
_TAG_PREDICTOR = 317
_TAG_TILE_WIDTH = 322
_TAG_TILE_HEIGHT = 323
_TAG_TILE_OFFSETS = 324
_TAG_TILE_BYTE_COUNTS = 325
_TAG_SAMPLE_FORMAT = 339

# TIFF field type -> (struct code, byte size)
_FIELD_TYPES = {1: ("B", 1), 3: ("H", 2), 4: ("I", 4), 16: ("Q", 8)}

# Compression codes: 1 = none, 8 and 32946 = deflate (Adobe and old-style).
_DEFLATE = (8, 32946)


class TiffError(ValueError):
    """A file that cannot be decoded; ``reason`` is one of the module constants."""

    def __init__(self, reason: str, detail: str = ""):
        super().__init__(f"{reason}: {detail}" if detail else reason)
        self.reason = reason


@dataclass(frozen=True)
class Page:
    width: int
    height: int
    dtype: np.dtype
    compression: int
    strips: tuple[tuple[int, int], ...]  # (offset, byte count) of strips or tiles
    tile: tuple[int, int] | None = None  # (width, height) when the page is tiled


def _read_entry(buf: bytes, pos: int, endian: str) -> tuple[int, list[int]]:
    tag, ftype, count = struct.unpack_from(endian + "HHI", buf, pos)
    if ftype not in _FIELD_TYPES:
        return tag, []
    code, size = _FIELD_TYPES[ftype]
    nbytes = size * count
    if nbytes <= 4:
        data_pos = pos + 8
    else:
        (data_pos,) = struct.unpack_from(endian + "I", buf, pos + 8)
    if data_pos + nbytes > len(buf):
        raise TiffError(TRUNCATED, f"tag {tag} data beyond end of file")
    return tag, list(struct.unpack_from(endian + code * count, buf, data_pos))


def _sample_dtype(bits: int, fmt: int, endian: str) -> np.dtype:
    kinds = {(16, 1): "u2", (32, 2): "i4", (32, 3): "f4"}
    if (bits, fmt) not in kinds:
        raise TiffError(UNSUPPORTED, f"{bits}-bit samples of format {fmt}")
    return np.dtype(endian + kinds[(bits, fmt)])


def read_pages(buf: bytes) -> tuple[str, list[Page]]:
    """Parse every image file directory; returns the byte order and the pages."""
    if len(buf) == 0:
        raise TiffError(EMPTY)
    head = bytes(buf[:4])
    if head == b"II*\x00":
        endian = "<"
    elif head == b"MM\x00*":
        endian = ">"
    else:
        raise TiffError(NOT_TIFF)
    if len(buf) < 8:
        raise TiffError(TRUNCATED, "header")
    (offset,) = struct.unpack_from(endian + "I", buf, 4)
    directories: list[dict[int, list[int]]] = []
    seen: set[int] = set()
    while offset:
        if offset in seen:
            break
        seen.add(offset)
        if offset + 2 > len(buf):
            raise TiffError(TRUNCATED, "directory beyond end of file")
        (n_entries,) = struct.unpack_from(endian + "H", buf, offset)
        end = offset + 2 + 12 * n_entries
        if end + 4 > len(buf):
            raise TiffError(TRUNCATED, "directory beyond end of file")
        tags: dict[int, list[int]] = {}
        for i in range(n_entries):
            tag, values = _read_entry(buf, offset + 2 + 12 * i, endian)
            tags[tag] = values
        directories.append(tags)
        (offset,) = struct.unpack_from(endian + "I", buf, end)
    if not directories:
        raise TiffError(TRUNCATED, "no image directory")
    # A cut file is reported as such, whatever the layout of any page.
    for tags in directories:
        offsets, counts = _data_ranges(tags)
        if any(off + cnt > len(buf) for off, cnt in zip(offsets, counts)):
            raise TiffError(TRUNCATED, "strip beyond end of file")
    return endian, [_page_from_tags(tags, endian) for tags in directories]


def _data_ranges(tags: dict[int, list[int]]) -> tuple[list[int], list[int]]:
    """Offsets and byte counts of a page's tiles or strips."""
    tiled = _TAG_TILE_OFFSETS in tags
    return (tags.get(_TAG_TILE_OFFSETS if tiled else _TAG_STRIP_OFFSETS, []),
            tags.get(_TAG_TILE_BYTE_COUNTS if tiled else _TAG_STRIP_BYTE_COUNTS, []))


def _first(tags: dict[int, list[int]], tag: int, default: int | None = None) -> int:
    values = tags.get(tag)
    if not values:
        if default is None:
            raise TiffError(UNSUPPORTED, f"missing tag {tag}")
        return default
    return values[0]


def _page_from_tags(tags: dict[int, list[int]], endian: str) -> Page:
    offsets, counts = _data_ranges(tags)
    width = _first(tags, _TAG_WIDTH)
    height = _first(tags, _TAG_HEIGHT)
    if _first(tags, _TAG_SAMPLES_PER_PIXEL, 1) != 1:
        raise TiffError(UNSUPPORTED, "several samples per pixel")
    bits = tags.get(_TAG_BITS, [1])
    if len(set(bits)) != 1:
        raise TiffError(UNSUPPORTED, "mixed bit depths")
    dtype = _sample_dtype(bits[0], _first(tags, _TAG_SAMPLE_FORMAT, 1), endian)
    compression = _first(tags, _TAG_COMPRESSION, 1)
    if compression != 1 and compression not in _DEFLATE:
        raise TiffError(UNSUPPORTED, f"compression {compression}")
    if _first(tags, _TAG_PREDICTOR, 1) != 1:
        raise TiffError(UNSUPPORTED, "predictor")
    if not offsets or not counts or len(offsets) != len(counts):
        raise TiffError(UNSUPPORTED, "strip tags")
    tile = (_first(tags, _TAG_TILE_WIDTH), _first(tags, _TAG_TILE_HEIGHT)) if _TAG_TILE_OFFSETS in tags else None
    return Page(width, height, dtype, compression, tuple(zip(offsets, counts)), tile)


def _untiled(parts: list[bytes], page: Page) -> np.ndarray:
    """Tiles put side by side, without the padding at the right and lower edge."""
    nx, ny = page.tile
    across, down = -(-page.width // nx), -(-page.height // ny)
    size = nx * ny * page.dtype.itemsize
    if len(parts) < across * down or any(len(part) < size for part in parts):
        raise TiffError(TRUNCATED, "tile data shorter than the image")
    tiles = np.frombuffer(b"".join(part[:size] for part in parts[: across * down]), dtype=page.dtype)
    return tiles.reshape(down, across, ny, nx).swapaxes(1, 2).reshape(down * ny, across * nx)[: page.height, : page.width]


def decode_page(buf: bytes, page: Page) -> np.ndarray:
    """Samples of one page as a (height, width) array in native byte order."""
    parts = []
    for off, cnt in page.strips:
        raw = bytes(buf[off : off + cnt])
        if page.compression in _DEFLATE:
            try:
                raw = zlib.decompress(raw)
            except zlib.error as exc:
                raise TiffError(TRUNCATED, f"deflate stream: {exc}") from exc
        parts.append(raw)
    if page.tile:
        return _untiled(parts, page).astype(page.dtype.newbyteorder("="))
    data = b"".join(parts)
    need = page.width * page.height * page.dtype.itemsize
    if len(data) < need:
        raise TiffError(TRUNCATED, "strip data shorter than the image")
    arr = np.frombuffer(data, dtype=page.dtype, count=page.width * page.height)
    return arr.reshape(page.height, page.width).astype(page.dtype.newbyteorder("="))


def probe(buf: bytes) -> tuple[str | None, int, int, int, str]:
    """Check a whole file without keeping its pixels.

    Returns (reason or None, width, height, pages, sample type). Every page is
    decoded so a truncated strip or a float NaN is found before ingest. A file with
    NaN samples decodes, so its extent is given as well.
    """
    reason = None
    try:
        _, pages = read_pages(buf)
        for page in pages:
            samples = decode_page(buf, page)
            if samples.dtype.kind == "f" and not np.isfinite(samples).all():
                reason = NAN
    except TiffError as exc:
        return exc.reason, 0, 0, 0, ""
    first = pages[0]
    return reason, first.width, first.height, len(pages), first.dtype.kind + str(first.dtype.itemsize)
