"""A tiny TIFF writer for tests, written from the format's specification so the reader
under test cannot share a mistake with it."""

from __future__ import annotations

import struct
import zlib

import numpy as np

_FORMAT = {"u": 1, "i": 2, "f": 3}


def make_tiff(volume: np.ndarray, endian: str = "<", deflate: bool = False) -> bytes:
    """Greyscale TIFF with one strip per page; ``volume`` is (rows, cols) or (pages, rows, cols)."""
    pages = volume if volume.ndim == 3 else volume[None]
    dtype = volume.dtype.newbyteorder(endian)
    order = b"II*\x00" if endian == "<" else b"MM\x00*"
    out = bytearray(order + b"\x00\x00\x00\x00")
    strips = []
    for page in pages:
        data = np.ascontiguousarray(page, dtype=dtype).tobytes()
        if deflate:
            data = zlib.compress(data)
        strips.append((len(out), len(data)))
        out += data
        if len(out) % 2:
            out += b"\x00"
    ifd_offsets = []
    ny, nx = pages.shape[1], pages.shape[2]
    for i, (offset, count) in enumerate(strips):
        ifd_offsets.append(len(out))
        entries = [
            (256, 4, nx), (257, 4, ny), (258, 3, volume.dtype.itemsize * 8), (259, 3, 8 if deflate else 1),
            (262, 3, 1), (273, 4, offset), (277, 3, 1), (278, 4, ny), (279, 4, count),
            (339, 3, _FORMAT[volume.dtype.kind]),
        ]
        out += struct.pack(endian + "H", len(entries))
        for tag, typ, value in entries:
            if typ == 3:
                out += struct.pack(endian + "HHIH2x", tag, typ, 1, value)
            else:
                out += struct.pack(endian + "HHII", tag, typ, 1, value)
        out += struct.pack(endian + "I", 0)
    # Link the first-IFD pointer and each IFD's next pointer.
    struct.pack_into(endian + "I", out, 4, ifd_offsets[0])
    for i, start in enumerate(ifd_offsets[:-1]):
        n = struct.unpack_from(endian + "H", out, start)[0]
        struct.pack_into(endian + "I", out, start + 2 + 12 * n, ifd_offsets[i + 1])
    return bytes(out)
