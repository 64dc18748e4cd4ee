"""Numpy helpers applied to one chunk or plane inside a Spark task.

Arrays are indexed (z, y, x) in C order, so x is the fastest axis, which is
also the byte layout of stored chunks. Coordinates passed in are absolute
positions of the array's first voxel at its mip.
"""

from __future__ import annotations

import functools

import numpy as np

UINT16_LE = np.dtype("<u2")
#: Planes, chunks or files that a task function turns into a table at once.
ROWS_TOGETHER = 8


def few_at_once(task):
    """Lets a task function over batches see at most ``ROWS_TOGETHER`` rows at a time.

    Spark cuts batches by their packed size, and files and chunks may unpack to a hundred times that, so the
    memory of a task must not depend on the batches.
    """

    @functools.wraps(task)
    def run(batches):
        return task(pdf.iloc[k : k + ROWS_TOGETHER] for pdf in batches for k in range(0, len(pdf), ROWS_TOGETHER))

    return run


def cast_uint16(samples: np.ndarray) -> tuple[np.ndarray, int, int, int]:
    """Plain machine cast to uint16: truncate floats towards zero, wrap modulo 2**16.

    Returns (values as uint16, n_changed, n_wrapped, n_rejected). Non-finite
    floats are rejected and become 0 in the returned array.
    """
    if samples.dtype.kind == "f":
        wide = samples.astype(np.float64)
        finite = np.isfinite(wide)
        n_rejected = int(wide.size - np.count_nonzero(finite))
        safe = np.where(finite, wide, 0.0)
        truncated = np.trunc(safe)
        wrapped = np.mod(truncated, 65536.0)
        out = wrapped.astype(np.uint16)
        n_changed = int(np.count_nonzero(finite & (wrapped != safe)))
        n_wrapped = int(np.count_nonzero(finite & ((safe < 0) | (safe > 65535))))
        return out, n_changed, n_wrapped, n_rejected
    wide = samples.astype(np.int64)
    out64 = np.mod(wide, 65536)
    n_changed = int(np.count_nonzero(out64 != wide))
    return out64.astype(np.uint16), n_changed, n_changed, 0


def weights(x0: int, y0: int, z0: int, nx: int, ny: int, nz: int) -> np.ndarray:
    """Position weights 1 + x%8 + 8*(y%4) + 32*(z%2); they make a checksum see flips and shifts."""
    wx = 1 + (np.arange(x0, x0 + nx) % 8)
    wy = 8 * (np.arange(y0, y0 + ny) % 4)
    wz = 32 * (np.arange(z0, z0 + nz) % 2)
    return (wz[:, None, None] + wy[None, :, None] + wx[None, None, :]).astype(np.int64)


def stats(arr: np.ndarray, x0: int, y0: int, z0: int) -> tuple[int, int, int]:
    """(n_voxels, sum_v, checksum) of a (z, y, x) block at absolute offset (x0, y0, z0)."""
    nz, ny, nx = arr.shape
    if arr.size == 0:
        return 0, 0, 0
    wide = arr.astype(np.int64)
    return int(arr.size), int(wide.sum()), int((wide * weights(x0, y0, z0, nx, ny, nz)).sum())


def masked_stats(arr: np.ndarray, mask: np.ndarray, x0: int, y0: int, z0: int) -> tuple[int, int, int]:
    """Like ``stats`` but over the voxels where ``mask`` is true."""
    nz, ny, nx = arr.shape
    wide = np.where(mask, arr.astype(np.int64), 0)
    return (
        int(np.count_nonzero(mask)),
        int(wide.sum()),
        int((wide * weights(x0, y0, z0, nx, ny, nz)).sum()),
    )


def chunk_name(x0: int, x1: int, y0: int, y1: int, z0: int, z1: int) -> str:
    return f"{x0}-{x1}_{y0}-{y1}_{z0}-{z1}"


def to_bytes(arr: np.ndarray) -> bytes:
    return np.ascontiguousarray(arr, dtype=UINT16_LE).tobytes()


def from_bytes(data: bytes, nx: int, ny: int, nz: int) -> np.ndarray:
    return np.frombuffer(data, dtype=UINT16_LE, count=nx * ny * nz).reshape(nz, ny, nx)


def grid_ranges(start: int, stop: int, step: int) -> list[tuple[int, int]]:
    """Cells of a grid of ``step`` (anchored at 0) that overlap [start, stop)."""
    out = []
    c = (start // step) * step
    while c < stop:
        out.append((max(c, start), min(c + step, stop)))
        c += step
    return out


def pool_mean(block: np.ndarray, mask: np.ndarray, f: tuple[int, int, int]) -> tuple[np.ndarray, np.ndarray]:
    """Per-cell (sum, count) of the voxels present; block dims must be multiples of f (z, y, x order)."""
    fz, fy, fx = f
    nz, ny, nx = block.shape
    shape = (nz // fz, fz, ny // fy, fy, nx // fx, fx)
    vals = np.where(mask, block.astype(np.int64), 0).reshape(shape)
    sums = vals.sum(axis=(1, 3, 5))
    counts = mask.reshape(shape).sum(axis=(1, 3, 5))
    return sums, counts


def pool_mode(block: np.ndarray, mask: np.ndarray, f: tuple[int, int, int]) -> tuple[np.ndarray, np.ndarray]:
    """Most frequent value per cell among voxels present, ties to the lowest value.

    Returns (mode, count of voxels present). Cells with no voxel get 0.
    """
    fz, fy, fx = f
    nz, ny, nx = block.shape
    cz, cy, cx = nz // fz, ny // fy, nx // fx
    k = fz * fy * fx
    vals = block.astype(np.int64).reshape(cz, fz, cy, fy, cx, fx).transpose(0, 2, 4, 1, 3, 5).reshape(-1, k)
    present = mask.reshape(cz, fz, cy, fy, cx, fx).transpose(0, 2, 4, 1, 3, 5).reshape(-1, k)
    # Missing voxels get a sentinel above every label so they never win a tie.
    vals = np.where(present, vals, 1 << 40)
    freq = np.zeros(vals.shape, dtype=np.int64)
    for j in range(k):
        freq[:, j] = np.sum((vals == vals[:, j : j + 1]) & present, axis=1)
    freq = np.where(present, freq, -1)
    # Highest frequency first, then lowest value: encode both into one sort key.
    key = freq * (1 << 41) - vals
    best = np.argmax(key, axis=1)
    mode = vals[np.arange(vals.shape[0]), best]
    counts = present.sum(axis=1)
    mode = np.where(counts > 0, mode, 0)
    return mode.reshape(cz, cy, cx), counts.reshape(cz, cy, cx)
