"""Packed-chunk operators: statistics, cutting on a grid, regridding and pooling.

A chunk row is ``layer_id, mip, x0, y0, z0, nx, ny, nz, data`` with ``data`` the
uint16 little-endian voxels of the box, x fastest. Work inside a task is numpy
over one chunk; anything that spans chunks goes through one shuffle keyed by
the output chunk, so a group never holds more than one output chunk's inputs.

Boxes follow the grid and the layer's extent, not the voxels at hand. Where planes are missing,
``present`` marks the voxels that exist, one bit each in the order of ``data``; null means all. Gaps
hold 0 in ``data`` but never count in statistics, means or votes.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from voxelframe.functions import volume as vol

_INT = T.IntegerType()
CHUNK_FIELDS = [
    T.StructField("layer_id", T.StringType()),
    T.StructField("mip", _INT),
    T.StructField("x0", _INT),
    T.StructField("y0", _INT),
    T.StructField("z0", _INT),
    T.StructField("nx", _INT),
    T.StructField("ny", _INT),
    T.StructField("nz", _INT),
    T.StructField("data", T.BinaryType()),
]
CHUNK_SCHEMA = T.StructType(CHUNK_FIELDS)
CHUNK_COLS = [f.name for f in CHUNK_FIELDS]
GRID_FIELDS = CHUNK_FIELDS + [T.StructField("present", T.BinaryType())]
GRID_SCHEMA = T.StructType(GRID_FIELDS)
GRID_COLS = [f.name for f in GRID_FIELDS]

STATS_SCHEMA = T.StructType(
    CHUNK_FIELDS[:8]
    + [
        T.StructField("chunk_name", T.StringType()),
        T.StructField("n_voxels", T.LongType()),
        T.StructField("sum_v", T.LongType()),
        T.StructField("checksum", T.LongType()),
        T.StructField("min_v", _INT),
        T.StructField("max_v", _INT),
    ]
)


def chunk_name_col() -> Column:
    """'x0-x1_y0-y1_z0-z1', half-open."""
    return F.format_string(
        "%d-%d_%d-%d_%d-%d",
        F.col("x0"), F.col("x0") + F.col("nx"), F.col("y0"), F.col("y0") + F.col("ny"),
        F.col("z0"), F.col("z0") + F.col("nz"),
    )


def pack_mask(mask: np.ndarray) -> bytes | None:
    return None if mask.all() else np.packbits(mask).tobytes()


def unpack_mask(present: bytes | None, nx: int, ny: int, nz: int) -> np.ndarray:
    if present is None:
        return np.ones((nz, ny, nx), dtype=bool)
    bits = np.unpackbits(np.frombuffer(present, dtype=np.uint8), count=nx * ny * nz)
    return bits.astype(bool).reshape(nz, ny, nx)


def _with_gaps(chunks: DataFrame) -> DataFrame:
    """Chunks with their ``present`` column; chunks that lack it have no gaps."""
    return chunks if "present" in chunks.columns else chunks.withColumn("present", F.lit(None).cast("binary"))


@vol.few_at_once
def _stats_rows(batches):
    cols = STATS_SCHEMA.fieldNames()
    for pdf in batches:
        out = []
        for r in pdf.itertuples(index=False):
            arr = vol.from_bytes(r.data, r.nx, r.ny, r.nz)
            mask = unpack_mask(r.present, r.nx, r.ny, r.nz)
            n, s, c = vol.masked_stats(arr, mask, r.x0, r.y0, r.z0)
            arr = arr[mask]
            out.append((r.layer_id, r.mip, r.x0, r.y0, r.z0, r.nx, r.ny, r.nz,
                        vol.chunk_name(r.x0, r.x0 + r.nx, r.y0, r.y0 + r.ny, r.z0, r.z0 + r.nz),
                        n, s, c, int(arr.min()) if n else None, int(arr.max()) if n else None))
        yield pd.DataFrame(out, columns=cols)


def chunk_stats(chunks: DataFrame) -> DataFrame:
    """Per chunk: chunk_name, n_voxels, sum_v, checksum (weights 1+x%8+8(y%4)+32(z%2)), min_v, max_v."""
    return _with_gaps(chunks).select(*GRID_COLS).mapInPandas(_stats_rows, STATS_SCHEMA)


def summary(stats: DataFrame, key: str = "layer_id") -> DataFrame:
    """The reported columns of chunk statistics: key, mip, chunk_name, n_voxels, sum_v, checksum."""
    return stats.select(F.col("layer_id").alias(key), "mip", "chunk_name", "n_voxels", "sum_v", "checksum")


def _cut_rows(grid):
    gx, gy, gz = grid

    @vol.few_at_once
    def run(batches):
        for pdf in batches:
            out = []
            for r in pdf.itertuples(index=False):
                arr = vol.from_bytes(r.data, r.nx, r.ny, r.nz)
                mask = unpack_mask(r.present, r.nx, r.ny, r.nz)
                for za, zb in vol.grid_ranges(r.z0, r.z0 + r.nz, gz):
                    for ya, yb in vol.grid_ranges(r.y0, r.y0 + r.ny, gy):
                        for xa, xb in vol.grid_ranges(r.x0, r.x0 + r.nx, gx):
                            box = (slice(za - r.z0, zb - r.z0), slice(ya - r.y0, yb - r.y0), slice(xa - r.x0, xb - r.x0))
                            if mask[box].any():
                                out.append((r.layer_id, r.mip, xa, ya, za, xb - xa, yb - ya, zb - za,
                                            vol.to_bytes(arr[box]), pack_mask(mask[box])))
            yield pd.DataFrame(out, columns=GRID_COLS)

    return run


def cut(chunks: DataFrame, grid: tuple[int, int, int]) -> DataFrame:
    """Split every chunk on a grid anchored at 0 (x, y, z cell sizes). No shuffle; boxes without voxels go."""
    return _with_gaps(chunks).select(*GRID_COLS).mapInPandas(_cut_rows(grid), GRID_SCHEMA)


@vol.few_at_once
def _fit_rows(batches):
    for pdf in batches:
        out = []
        for r in pdf.itertuples(index=False):
            data, present = r.data, None
            if (r.nx, r.ny) != (r.size_x, r.size_y):
                ny, nx = min(r.ny, r.size_y), min(r.nx, r.size_x)
                plane = np.zeros((r.nz, r.size_y, r.size_x), dtype=np.uint16)
                mask = np.zeros(plane.shape, dtype=bool)
                plane[:, :ny, :nx] = vol.from_bytes(r.data, r.nx, r.ny, r.nz)[:, :ny, :nx]
                mask[:, :ny, :nx] = True
                data, present = vol.to_bytes(plane), pack_mask(mask)
            out.append((r.layer_id, r.mip, 0, 0, r.z0, r.size_x, r.size_y, r.nz, data, present))
        yield pd.DataFrame(out, columns=GRID_COLS)


def fit_planes(planes: DataFrame, extents: DataFrame) -> DataFrame:
    """Whole planes brought to their layer's extent (layer_id, size_x, size_y, size_z).

    Voxels and planes beyond it go; what a smaller plane lacks becomes a gap.
    """
    ext = extents.select("layer_id", "size_x", "size_y", "size_z")
    joined = planes.select(*CHUNK_COLS).join(ext, "layer_id").filter(F.col("z0") < F.col("size_z"))
    return joined.mapInPandas(_fit_rows, GRID_SCHEMA)


def _assemble(grid, bounded: bool):
    gx, gy, gz = grid

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        first = pdf.iloc[0]
        x0, y0, z0 = int(first["_tx"]) * gx, int(first["_ty"]) * gy, int(first["_tz"]) * gz
        if bounded:
            ends = first.size_x, first.size_y, first.size_z
        else:
            ends = (pdf.x0 + pdf.nx).max(), (pdf.y0 + pdf.ny).max(), (pdf.z0 + pdf.nz).max()
        x1, y1, z1 = min(x0 + gx, int(ends[0])), min(y0 + gy, int(ends[1])), min(z0 + gz, int(ends[2]))
        block = np.zeros((z1 - z0, y1 - y0, x1 - x0), dtype=np.uint16)
        mask = np.zeros(block.shape, dtype=bool)
        for r in pdf.itertuples(index=False):  # a piece listed twice lands on itself
            box = (slice(r.z0 - z0, r.z0 - z0 + r.nz), slice(r.y0 - y0, r.y0 - y0 + r.ny), slice(r.x0 - x0, r.x0 - x0 + r.nx))
            block[box] = vol.from_bytes(r.data, r.nx, r.ny, r.nz)
            mask[box] = unpack_mask(r.present, r.nx, r.ny, r.nz)
        return pd.DataFrame(
            [(first.layer_id, int(first.mip), x0, y0, z0, x1 - x0, y1 - y0, z1 - z0, vol.to_bytes(block), pack_mask(mask))],
            columns=GRID_COLS,
        )

    return run


def regrid(chunks: DataFrame, grid: tuple[int, int, int], extents: DataFrame | None = None) -> DataFrame:
    """Regrid chunks onto a new grid: cut pieces map-side, one shuffle keyed by target cell, assemble.

    Each target group holds exactly the voxels of one output chunk. With ``extents`` (layer_id,
    size_x, size_y, size_z) boxes end at the layer's extent; without, where their last voxels end.
    """
    gx, gy, gz = grid
    pieces = cut(chunks, grid).withColumns(
        {"_tx": F.floor(F.col("x0") / gx).cast("int"),
         "_ty": F.floor(F.col("y0") / gy).cast("int"),
         "_tz": F.floor(F.col("z0") / gz).cast("int")}
    )
    if extents is not None:
        pieces = pieces.join(extents.select("layer_id", "size_x", "size_y", "size_z"), "layer_id")
    return pieces.groupBy("layer_id", "mip", "_tx", "_ty", "_tz").applyInPandas(_assemble(grid, extents is not None), GRID_SCHEMA)


# ---------------------------------------------------------------------------
# Pooling
# ---------------------------------------------------------------------------

POOL_PARAMS = ["fx", "fy", "fz", "cx", "cy", "cz", "sx", "sy", "sz"]
MODE, MEAN = "mode", "mean"

_PIECE_SCHEMA = T.StructType(
    [
        T.StructField("layer_id", T.StringType()),
        T.StructField("mip", _INT),
        T.StructField("tx", _INT),
        T.StructField("ty", _INT),
        T.StructField("tz", _INT),
        T.StructField("ox", _INT),
        T.StructField("oy", _INT),
        T.StructField("oz", _INT),
        T.StructField("nx", _INT),
        T.StructField("ny", _INT),
        T.StructField("nz", _INT),
        T.StructField("values", T.BinaryType()),
        T.StructField("counts", T.BinaryType()),
        T.StructField("method", T.StringType()),
    ]
    + [T.StructField(p, _INT) for p in POOL_PARAMS]
)
_PIECE_COLS = _PIECE_SCHEMA.fieldNames()

LEVEL_FIELDS = GRID_FIELDS + [T.StructField("sums", T.BinaryType()), T.StructField("counts", T.BinaryType())]
LEVEL_SCHEMA = T.StructType(LEVEL_FIELDS)
LEVEL_COLS = LEVEL_SCHEMA.fieldNames()


def _ceil_div(a: int, b: int) -> int:
    return -(-a // b)


def _pool_pieces(exact: bool):
    """Map side: cut each source chunk by target chunk; for means, pre-reduce to per-cell (sum, count)."""

    @vol.few_at_once
    def run(batches):
        for pdf in batches:
            out = []
            has_sums = exact and "sums" in pdf.columns
            for r in pdf.itertuples(index=False):
                mode = r.method == MODE
                f = (r.fx, r.fy, r.fz)
                span = (r.cx * r.fx, r.cy * r.fy, r.cz * r.fz)  # source voxels covered by one target chunk
                if has_sums and r.sums is not None:
                    src_sum = np.frombuffer(r.sums, dtype="<i8").reshape(r.nz, r.ny, r.nx)
                    src_cnt = np.frombuffer(r.counts, dtype="<i4").reshape(r.nz, r.ny, r.nx).astype(np.int64)
                else:
                    src_sum = vol.from_bytes(r.data, r.nx, r.ny, r.nz).astype(np.int64)
                    src_cnt = unpack_mask(r.present, r.nx, r.ny, r.nz).astype(np.int64)
                o = (r.x0, r.y0, r.z0)
                n = (r.nx, r.ny, r.nz)
                for za, zb in vol.grid_ranges(o[2], o[2] + n[2], span[2]):
                    for ya, yb in vol.grid_ranges(o[1], o[1] + n[1], span[1]):
                        for xa, xb in vol.grid_ranges(o[0], o[0] + n[0], span[0]):
                            sl = (slice(za - o[2], zb - o[2]), slice(ya - o[1], yb - o[1]), slice(xa - o[0], xb - o[0]))
                            t = (xa // span[0], ya // span[1], za // span[2])
                            params = (r.fx, r.fy, r.fz, r.cx, r.cy, r.cz, r.sx, r.sy, r.sz)
                            if not src_cnt[sl].any():
                                continue
                            if mode:
                                vals = src_sum[sl].astype("<u2")
                                out.append((r.layer_id, r.mip + 1, *t, xa, ya, za, xb - xa, yb - ya, zb - za,
                                            vals.tobytes(), pack_mask(src_cnt[sl] > 0), r.method, *params))
                                continue
                            # Cell-aligned window around the piece, so partial cells sum correctly.
                            lo = (xa // f[0] * f[0], ya // f[1] * f[1], za // f[2] * f[2])
                            hi = (_ceil_div(xb, f[0]) * f[0], _ceil_div(yb, f[1]) * f[1], _ceil_div(zb, f[2]) * f[2])
                            shape = (hi[2] - lo[2], hi[1] - lo[1], hi[0] - lo[0])
                            ws = np.zeros(shape, dtype=np.int64)
                            wc = np.zeros(shape, dtype=np.int64)
                            inner = (slice(za - lo[2], zb - lo[2]), slice(ya - lo[1], yb - lo[1]), slice(xa - lo[0], xb - lo[0]))
                            ws[inner] = src_sum[sl]
                            wc[inner] = src_cnt[sl]
                            cs = ws.reshape(shape[0] // f[2], f[2], shape[1] // f[1], f[1], shape[2] // f[0], f[0]).sum(axis=(1, 3, 5))
                            cc = wc.reshape(cs.shape[0], f[2], cs.shape[1], f[1], cs.shape[2], f[0]).sum(axis=(1, 3, 5))
                            out.append((r.layer_id, r.mip + 1, *t, lo[0] // f[0], lo[1] // f[1], lo[2] // f[2],
                                        cs.shape[2], cs.shape[1], cs.shape[0],
                                        cs.astype("<i8").tobytes(), cc.astype("<i4").tobytes(), r.method, *params))
            yield pd.DataFrame(out, columns=_PIECE_COLS)

    return run


def _pool_assemble():
    """Reduce side: one target chunk per group."""

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        r0 = pdf.iloc[0]
        mode = r0.method == MODE
        fx, fy, fz, cx, cy, cz, sx, sy, sz = (int(r0[p]) for p in POOL_PARAMS)
        tx, ty, tz = int(r0.tx), int(r0.ty), int(r0.tz)
        X0, Y0, Z0 = tx * cx, ty * cy, tz * cz
        X1, Y1, Z1 = min(X0 + cx, sx), min(Y0 + cy, sy), min(Z0 + cz, sz)
        if X1 <= X0 or Y1 <= Y0 or Z1 <= Z0:
            return pd.DataFrame([], columns=LEVEL_COLS)
        shape = (Z1 - Z0, Y1 - Y0, X1 - X0)
        pdf = pdf.drop_duplicates(subset=["ox", "oy", "oz", "nx", "ny", "nz"])
        if mode:
            # Source region of this chunk, padded to whole cells.
            region = (shape[0] * fz, shape[1] * fy, shape[2] * fx)
            block = np.zeros(region, dtype=np.int64)
            mask = np.zeros(region, dtype=bool)
            bx, by, bz = X0 * fx, Y0 * fy, Z0 * fz
            for r in pdf.itertuples(index=False):
                vals = np.frombuffer(r.values, dtype="<u2").reshape(r.nz, r.ny, r.nx)
                za, ya, xa = r.oz - bz, r.oy - by, r.ox - bx
                zc, yc, xc = min(r.nz, region[0] - za), min(r.ny, region[1] - ya), min(r.nx, region[2] - xa)
                if zc <= 0 or yc <= 0 or xc <= 0:
                    continue
                block[za : za + zc, ya : ya + yc, xa : xa + xc] = vals[:zc, :yc, :xc]
                mask[za : za + zc, ya : ya + yc, xa : xa + xc] = unpack_mask(r.counts, r.nx, r.ny, r.nz)[:zc, :yc, :xc]
            values, counts = vol.pool_mode(block, mask, (fz, fy, fx))
            sums = values.astype(np.int64)
        else:
            sums = np.zeros(shape, dtype=np.int64)
            counts = np.zeros(shape, dtype=np.int64)
            for r in pdf.itertuples(index=False):
                s = np.frombuffer(r.values, dtype="<i8").reshape(r.nz, r.ny, r.nx)
                c = np.frombuffer(r.counts, dtype="<i4").reshape(r.nz, r.ny, r.nx)
                za, ya, xa = r.oz - Z0, r.oy - Y0, r.ox - X0
                zc, yc, xc = min(r.nz, shape[0] - za), min(r.ny, shape[1] - ya), min(r.nx, shape[2] - xa)
                if zc <= 0 or yc <= 0 or xc <= 0:
                    continue
                sums[za : za + zc, ya : ya + yc, xa : xa + xc] += s[:zc, :yc, :xc]
                counts[za : za + zc, ya : ya + yc, xa : xa + xc] += c[:zc, :yc, :xc]
            values = np.where(counts > 0, sums // np.maximum(counts, 1), 0)
        if not counts.any():
            return pd.DataFrame([], columns=LEVEL_COLS)
        return pd.DataFrame(
            [(r0.layer_id, int(r0.mip), X0, Y0, Z0, shape[2], shape[1], shape[0], vol.to_bytes(values), pack_mask(counts > 0),
              None if mode else sums.astype("<i8").tobytes(), None if mode else counts.astype("<i4").tobytes())],
            columns=LEVEL_COLS,
        )

    return run


def pool_level(level: DataFrame, params: DataFrame, exact: bool = False) -> DataFrame:
    """Make the next mip of every layer from chunks of the current one.

    ``params`` has one row per layer: ``method`` ('mean': floor of the mean of the voxels present;
    'mode': most frequent value, ties to the lowest), factors fx, fy, fz, output chunk size cx, cy,
    cz and output extent sx, sy, sz. With ``exact`` a mean level pools the exact ``sums`` and
    ``counts`` of its input instead of the floored values, so every level equals a direct mean over
    mip 0. Returns chunks with ``sums`` and ``counts`` for chaining.
    """
    cols = GRID_COLS + (["sums", "counts"] if exact and "sums" in level.columns else [])
    src = _with_gaps(level).select(*cols).join(params.select("layer_id", "method", *POOL_PARAMS), "layer_id")
    pieces = src.mapInPandas(_pool_pieces(exact), _PIECE_SCHEMA)
    return pieces.groupBy("layer_id", "mip", "tx", "ty", "tz").applyInPandas(_pool_assemble(), LEVEL_SCHEMA)
