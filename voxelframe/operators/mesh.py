"""Blocky label surfaces: exposed voxel faces per label and mesh block, and their fragment files.

A face of a voxel with label L > 0 is exposed when the voxel across it lies outside the volume or
holds another label. Work units are 128x128x64 boxes with a one-voxel halo, assembled by one
shuffle; each unit lies inside one 256-voxel mesh block, so per-unit face counts are partial sums
of the block's fragment and combine with an ordinary aggregation.
"""

from __future__ import annotations

import struct

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from voxelframe.functions import constants as C
from voxelframe.functions import volume as vol
from voxelframe.operators import chunks as ch

UNIT = (128, 128, 64)
OUTSIDE = -1

_HALO_SCHEMA = T.StructType(
    [T.StructField("layer_id", T.StringType())]
    + [T.StructField(c, T.IntegerType()) for c in ("ux", "uy", "uz", "x0", "y0", "z0", "nx", "ny", "nz")]
    + [T.StructField("data", T.BinaryType())]
)


@vol.few_at_once
def _halo_pieces(batches):
    ux, uy, uz = UNIT
    for pdf in batches:
        out = []
        for r in pdf.itertuples(index=False):
            arr = vol.from_bytes(r.data, r.nx, r.ny, r.nz)
            # Units whose halo-extended box [u*U - 1, (u+1)*U + 1) overlaps this chunk.
            rng = []
            for lo, n, u in ((r.x0, r.nx, ux), (r.y0, r.ny, uy), (r.z0, r.nz, uz)):
                first, last = max((lo - 1) // u, 0), (lo + n) // u
                rng.append([(k, max(lo, k * u - 1), min(lo + n, (k + 1) * u + 1)) for k in range(first, last + 1)
                            if max(lo, k * u - 1) < min(lo + n, (k + 1) * u + 1)])
            for kz, za, zb in rng[2]:
                for ky, ya, yb in rng[1]:
                    for kx, xa, xb in rng[0]:
                        piece = arr[za - r.z0 : zb - r.z0, ya - r.y0 : yb - r.y0, xa - r.x0 : xb - r.x0]
                        out.append((r.layer_id, kx, ky, kz, xa, ya, za, xb - xa, yb - ya, zb - za, vol.to_bytes(piece)))
        yield pd.DataFrame(out, columns=_HALO_SCHEMA.fieldNames())


_FACE_SCHEMA = T.StructType(
    [T.StructField("layer_id", T.StringType()), T.StructField("label", T.IntegerType())]
    + [T.StructField(c, T.IntegerType()) for c in ("bx", "by", "bz")]
    + [T.StructField(c, T.LongType()) for c in ("faces_x", "faces_y", "faces_z")]
    + [T.StructField("faces", T.BinaryType())]
)


def _unit_faces(with_geometry: bool):
    ux, uy, uz = UNIT

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        r0 = pdf.iloc[0]
        kx, ky, kz = int(r0.ux), int(r0.uy), int(r0.uz)
        ox, oy, oz = kx * ux - 1, ky * uy - 1, kz * uz - 1
        block = np.full((uz + 2, uy + 2, ux + 2), OUTSIDE, dtype=np.int32)
        for r in pdf.itertuples(index=False):
            block[r.z0 - oz : r.z0 - oz + r.nz, r.y0 - oy : r.y0 - oy + r.ny, r.x0 - ox : r.x0 - ox + r.nx] = (
                vol.from_bytes(r.data, r.nx, r.ny, r.nz)
            )
        inner = block[1:-1, 1:-1, 1:-1]
        counts: dict[int, list[int]] = {}
        faces = []
        # axis index in (z, y, x) order and the face axis code stored in fragments (0=x, 1=y, 2=z)
        for arr_axis, code in ((2, 0), (1, 1), (0, 2)):
            for step in (-1, 1):
                nb = np.roll(block, -step, axis=arr_axis)[1:-1, 1:-1, 1:-1]
                exposed = (inner > 0) & (nb != inner)
                labels = inner[exposed]
                if labels.size == 0:
                    continue
                uniq, cnt = np.unique(labels, return_counts=True)
                for lab, c in zip(uniq.tolist(), cnt.tolist()):
                    counts.setdefault(lab, [0, 0, 0])[code] += c
                if with_geometry:
                    zz, yy, xx = np.nonzero(exposed)
                    faces.append(np.stack([labels, np.full(labels.size, code * 2 + (step > 0)),
                                           xx + kx * ux, yy + ky * uy, zz + kz * uz], axis=1))
        bx, by, bz = (kx * ux) // C.MESH_BLOCK, (ky * uy) // C.MESH_BLOCK, (kz * uz) // C.MESH_BLOCK
        allf = np.concatenate(faces) if faces else np.zeros((0, 5), dtype=np.int64)
        rows = []
        for lab, (fx, fy, fz) in sorted(counts.items()):
            geo = allf[allf[:, 0] == lab][:, 1:].astype("<i4").tobytes() if with_geometry else None
            rows.append((r0.layer_id, lab, bx, by, bz, fx, fy, fz, geo))
        return pd.DataFrame(rows, columns=_FACE_SCHEMA.fieldNames())

    return run


def unit_faces(chunks: DataFrame, with_geometry: bool = False) -> DataFrame:
    """Exposed faces per (layer, label, mesh block) and work unit; partial counts per face axis.

    Inputs must not have gaps inside the volume: a missing voxel reads as outside.
    """
    pieces = chunks.select(*ch.CHUNK_COLS).mapInPandas(_halo_pieces, _HALO_SCHEMA)
    return pieces.groupBy("layer_id", "ux", "uy", "uz").applyInPandas(_unit_faces(with_geometry), _FACE_SCHEMA)


def block_box_name(extents_prefix: str = "") -> F.Column:
    """Clipped box of a mesh block: 'x0-x1_y0-y1_z0-z1' from bx, by, bz and size_x, size_y, size_z."""
    b = C.MESH_BLOCK
    parts = []
    for a in "xyz":
        lo = F.col(f"b{a}") * b
        parts += [lo, F.least(lo + b, F.col(f"{extents_prefix}size_{a}"))]
    return F.format_string("%d-%d_%d-%d_%d-%d", *parts)


def segment_faces(chunks: DataFrame, scales: DataFrame) -> DataFrame:
    """Exposed faces per (layer_id, label, block): fragment_name, n_faces, area_nm2.

    ``scales`` holds layer_id, size_x/y/z and res_x/y/z of mip 0.
    """
    faces = unit_faces(chunks).groupBy("layer_id", "label", "bx", "by", "bz").agg(
        *[F.sum(f"faces_{a}").alias(f"faces_{a}") for a in "xyz"]
    )
    s = scales.select("layer_id", "size_x", "size_y", "size_z", "res_x", "res_y", "res_z")
    area = (
        F.col("faces_x").cast("double") * F.col("res_y") * F.col("res_z")
        + F.col("faces_y").cast("double") * F.col("res_x") * F.col("res_z")
        + F.col("faces_z").cast("double") * F.col("res_x") * F.col("res_y")
    )
    return faces.join(s, "layer_id").select(
        "layer_id", "label",
        F.concat(F.col("label").cast("string"), F.lit(":0:"), block_box_name()).alias("fragment_name"),
        (F.col("faces_x") + F.col("faces_y") + F.col("faces_z")).alias("n_faces"),
        area.alias("area_nm2"),
        "bx", "by", "bz",
    )


def mesh_manifests(fragments: DataFrame) -> DataFrame:
    """One manifest per (layer_id, label): manifest_key 'label:0' and its sorted distinct fragment names."""
    return fragments.groupBy("layer_id", "label").agg(
        F.array_sort(F.collect_set("fragment_name")).alias("fragments")
    ).select("layer_id", "label", F.concat(F.col("label").cast("string"), F.lit(":0")).alias("manifest_key"), "fragments")


_CORNERS = {
    # face code -> corner offsets (dx, dy, dz) of the face's four corners, counter-clockwise seen from outside
    0: ((0, 0, 0), (0, 0, 1), (0, 1, 1), (0, 1, 0)),
    1: ((1, 0, 0), (1, 1, 0), (1, 1, 1), (1, 0, 1)),
    2: ((0, 0, 0), (1, 0, 0), (1, 0, 1), (0, 0, 1)),
    3: ((0, 1, 0), (0, 1, 1), (1, 1, 1), (1, 1, 0)),
    4: ((0, 0, 0), (0, 1, 0), (1, 1, 0), (1, 0, 0)),
    5: ((0, 0, 1), (1, 0, 1), (1, 1, 1), (0, 1, 1)),
}


def fragment_bytes(faces: np.ndarray, res: tuple[int, int, int]) -> tuple[bytes, int]:
    """Binary fragment of face rows (code, x, y, z): uint32 vertex count, float32 xyz in nm, uint32 triangles.

    Corners shared by several faces are stored once. Returns (bytes, n_triangles).
    """
    if len(faces) == 0:
        return struct.pack("<I", 0), 0
    offs = np.array([_CORNERS[c] for c in range(6)], dtype=np.int64)  # (6, 4, 3)
    corners = faces[:, None, 1:4].astype(np.int64) + offs[faces[:, 0]]  # (F, 4, 3)
    flat = corners.reshape(-1, 3)
    uniq, inverse = np.unique(flat, axis=0, return_inverse=True)
    quad = inverse.reshape(-1, 4)
    tris = np.concatenate([quad[:, [0, 1, 2]], quad[:, [0, 2, 3]]], axis=0).astype("<u4")
    verts = (uniq * np.array(res, dtype=np.float64)).astype("<f4")
    return struct.pack("<I", len(uniq)) + verts.tobytes() + tris.tobytes(), int(tris.shape[0])


_FRAG_SCHEMA = T.StructType(
    [T.StructField("layer_id", T.StringType()), T.StructField("fragment_name", T.StringType()),
     T.StructField("n_triangles", T.LongType()), T.StructField("n_bytes", T.LongType())]
)


def write_fragments(chunks: DataFrame, scales: DataFrame, root: str) -> DataFrame:
    """Write one fragment file per (layer, label, block) under ``root + layer_path + '/mesh/'``.

    ``scales`` holds layer_id, layer_path, size_* and res_*. Returns receipts: layer_id,
    fragment_name, n_triangles, n_bytes. Groups are one mesh block's faces of one label.
    """
    from voxelframe.sources.store import _write_atomic

    geo = unit_faces(chunks, with_geometry=True)
    s = scales.select("layer_id", "layer_path", "size_x", "size_y", "size_z", "res_x", "res_y", "res_z")
    named = geo.join(s, "layer_id").withColumn(
        "fragment_name", F.concat(F.col("label").cast("string"), F.lit(":0:"), block_box_name())
    )

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        r0 = pdf.iloc[0]
        faces = np.concatenate([np.frombuffer(b, dtype="<i4").reshape(-1, 4) for b in pdf.faces])
        payload, n_tri = fragment_bytes(faces, (int(r0.res_x), int(r0.res_y), int(r0.res_z)))
        _write_atomic(f"{root}{r0.layer_path}/mesh/{r0.fragment_name}", payload)
        return pd.DataFrame([(r0.layer_id, r0.fragment_name, n_tri, len(payload))], columns=_FRAG_SCHEMA.fieldNames())

    return named.select("layer_id", "layer_path", "fragment_name", "faces", "res_x", "res_y", "res_z").groupBy(
        "layer_id", "fragment_name"
    ).applyInPandas(run, _FRAG_SCHEMA)


def write_manifests(manifests: DataFrame, layers: DataFrame, root: str) -> DataFrame:
    """Write ``mesh/<label>:0`` manifest documents ({"fragments": [...]}) for each label; returns receipts."""
    from voxelframe.sources.store import write_documents

    docs = manifests.join(layers.select("layer_id", "layer_path"), "layer_id").select(
        "layer_id", "layer_path", F.concat(F.lit("mesh/"), F.col("manifest_key")).alias("name"),
        F.to_json(F.struct("fragments")).alias("doc"),
    )
    return write_documents(docs, root)


# ---------------------------------------------------------------------------
# Smooth, simplified surfaces
# ---------------------------------------------------------------------------

def quad_mesh(faces: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Blocky surface of face rows (code, x, y, z): unique corner vertices (V, 3) and triangles (T, 3)."""
    if len(faces) == 0:
        return np.zeros((0, 3), dtype=np.int64), np.zeros((0, 3), dtype=np.int64)
    offs = np.array([_CORNERS[c] for c in range(6)], dtype=np.int64)
    corners = faces[:, None, 1:4].astype(np.int64) + offs[faces[:, 0]]
    uniq, inverse = np.unique(corners.reshape(-1, 3), axis=0, return_inverse=True)
    quad = inverse.reshape(-1, 4)
    return uniq, np.concatenate([quad[:, [0, 1, 2]], quad[:, [0, 2, 3]]], axis=0)


def smooth_simplify(
    verts: np.ndarray, tris: np.ndarray, pinned: np.ndarray, iterations: int = 8, cell: int = 2
) -> tuple[np.ndarray, np.ndarray]:
    """Taubin-smooth a surface, then merge vertices that fall in the same ``cell``-voxel grid cell.

    ``pinned`` marks vertices that neither move nor merge (those on a block border), so the
    fragments of neighbouring blocks meet exactly. Alternating shrink and inflate steps keep the
    enclosed volume. Returns float vertex positions in voxel units and triangles; triangles that
    collapse are dropped and repeated triangles kept once.
    """
    if len(tris) == 0:
        return verts.astype(np.float64), tris
    pos = verts.astype(np.float64)
    edges = np.concatenate([tris[:, [0, 1]], tris[:, [1, 2]], tris[:, [2, 0]]])
    edges = np.concatenate([edges, edges[:, ::-1]])
    degree = np.bincount(edges[:, 0], minlength=len(pos)).astype(np.float64)[:, None]
    free = ~pinned[:, None]
    for _ in range(iterations):
        for factor in (0.5, -0.53):
            acc = np.zeros_like(pos)
            np.add.at(acc, edges[:, 0], pos[edges[:, 1]])
            pos = np.where(free, pos + factor * (acc / np.maximum(degree, 1.0) - pos), pos)
    # Cluster free vertices by grid cell; each pinned vertex is a cluster of its own.
    cells = np.floor(pos / cell).astype(np.int64)
    keys = np.concatenate([cells, np.where(pinned, np.arange(len(pos)), -1)[:, None]], axis=1)
    _, cluster = np.unique(keys, axis=0, return_inverse=True)
    n = int(cluster.max()) + 1
    sums = np.zeros((n, 3))
    np.add.at(sums, cluster, pos)
    new_pos = sums / np.bincount(cluster, minlength=n)[:, None]
    t = cluster[tris]
    t = t[(t[:, 0] != t[:, 1]) & (t[:, 1] != t[:, 2]) & (t[:, 0] != t[:, 2])]
    _, first = np.unique(np.sort(t, axis=1), axis=0, return_index=True)
    t = t[np.sort(first)]
    used, remap = np.unique(t, return_inverse=True)
    return new_pos[used], remap.reshape(-1, 3)


def surface_area(verts: np.ndarray, tris: np.ndarray, res: tuple[int, int, int]) -> float:
    """Area in nm^2 of a triangle mesh given in voxel units."""
    if len(tris) == 0:
        return 0.0
    p = verts * np.array(res, dtype=np.float64)
    a, b, c = p[tris[:, 0]], p[tris[:, 1]], p[tris[:, 2]]
    return float(0.5 * np.linalg.norm(np.cross(b - a, c - a), axis=1).sum())


def mesh_bytes(verts: np.ndarray, tris: np.ndarray, res: tuple[int, int, int]) -> bytes:
    """Binary fragment: uint32 vertex count, float32 xyz in nm, uint32 triangle indices."""
    scaled = (verts * np.array(res, dtype=np.float64)).astype("<f4")
    return struct.pack("<I", len(verts)) + scaled.tobytes() + tris.astype("<u4").tobytes()


_SMOOTH_SCHEMA = T.StructType(
    [T.StructField("layer_id", T.StringType()), T.StructField("label", T.IntegerType()),
     T.StructField("fragment_name", T.StringType())]
    + [T.StructField(c, T.LongType()) for c in ("n_vertices", "n_triangles", "n_blocky_triangles")]
    + [T.StructField("area_nm2", T.DoubleType()), T.StructField("n_bytes", T.LongType())]
)


def simplified_fragments(chunks: DataFrame, scales: DataFrame, root: str | None = None,
                         iterations: int = 8, cell: int = 2) -> DataFrame:
    """Smooth, simplified surface of every label in every 256-voxel mesh block.

    ``scales`` holds layer_id, layer_path, size_* and res_* of mip 0. Each group is one label's
    faces in one block, so its size is bounded by the block, not by the volume. With ``root`` each
    fragment is written to ``root + layer_path + '/mesh/' + fragment_name``. Returns one row per
    fragment: n_vertices, n_triangles, n_blocky_triangles, area_nm2, n_bytes.
    """
    from voxelframe.sources.store import _write_atomic

    geo = unit_faces(chunks, with_geometry=True)
    s = scales.select("layer_id", "layer_path", "size_x", "size_y", "size_z", "res_x", "res_y", "res_z")
    named = geo.join(s, "layer_id").withColumn(
        "fragment_name", F.concat(F.col("label").cast("string"), F.lit(":0:"), block_box_name())
    )
    b = C.MESH_BLOCK

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        r0 = pdf.iloc[0]
        res = (int(r0.res_x), int(r0.res_y), int(r0.res_z))
        faces = np.concatenate([np.frombuffer(x, dtype="<i4").reshape(-1, 4) for x in pdf.faces])
        verts, tris = quad_mesh(faces)
        lo = np.array([int(r0.bx), int(r0.by), int(r0.bz)]) * b
        pinned = ((verts == lo) | (verts == lo + b)).any(axis=1)
        pos, simple = smooth_simplify(verts, tris, pinned, iterations, cell)
        payload = mesh_bytes(pos, simple, res)
        if root is not None:
            _write_atomic(f"{root}{r0.layer_path}/mesh/{r0.fragment_name}", payload)
        return pd.DataFrame([(r0.layer_id, int(r0.label), r0.fragment_name, len(pos), len(simple), len(tris),
                              surface_area(pos, simple, res), len(payload))], columns=_SMOOTH_SCHEMA.fieldNames())

    return named.select("layer_id", "layer_path", "label", "bx", "by", "bz", "fragment_name", "faces",
                        "res_x", "res_y", "res_z").groupBy("layer_id", "label", "fragment_name").applyInPandas(
        run, _SMOOTH_SCHEMA
    )
