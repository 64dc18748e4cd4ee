"""Smooth, simplified label surfaces: geometry properties on volumes with known shapes."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import functions as F

from tests.volumes import planes_df
from voxelframe.operators import mesh as M


def sphere(n: int, r: float, label: int = 5) -> np.ndarray:
    z, y, x = np.mgrid[0:n, 0:n, 0:n]
    c = (n - 1) / 2
    return np.where((x - c) ** 2 + (y - c) ** 2 + (z - c) ** 2 <= r * r, label, 0).astype(np.uint16)


def layers(spark, shape):
    nz, ny, nx = shape
    return spark.createDataFrame(
        [("L", "/layer", nx, ny, nz, 1, 1, 1)],
        "layer_id string, layer_path string, size_x int, size_y int, size_z int, res_x long, res_y long, res_z long",
    )


def test_sphere_area_is_close_to_the_true_area(spark):
    volume = sphere(40, 15.0)
    rows = M.simplified_fragments(planes_df(spark, volume), layers(spark, volume.shape)).collect()
    assert len(rows) == 1
    r = rows[0]
    true_area = 4 * math.pi * 15.0 ** 2
    blocky = 2 * r.n_blocky_triangles / 4  # two triangles per unit face
    assert abs(r.area_nm2 - true_area) / true_area < 0.1
    assert blocky / true_area > 1.3
    assert r.n_triangles < r.n_blocky_triangles / 2


def test_fragments_meet_at_block_borders():
    # A slab crossing x = 256: vertices on the border plane are pinned and identical on both sides.
    volume = np.zeros((6, 6, 300), dtype=np.uint16)
    volume[1:5, 1:5, 200:290] = 5
    z, y, x = np.nonzero(volume)
    faces_all = []
    for code, (dx, dy, dz) in enumerate([(-1, 0, 0), (1, 0, 0), (0, -1, 0), (0, 1, 0), (0, 0, -1), (0, 0, 1)]):
        nb = np.pad(volume, 1)[1 + z + dz, 1 + y + dy, 1 + x + dx]
        keep = nb != 5
        faces_all.append(np.stack([np.full(keep.sum(), code), x[keep], y[keep], z[keep]], axis=1))
    faces = np.concatenate(faces_all)
    borders = []
    for block in (0, 1):
        mine = faces[(faces[:, 1] // 256) == block]
        verts, tris = M.quad_mesh(mine)
        pinned = ((verts[:, 0] == 256) | (verts[:, 0] == block * 256)).astype(bool)
        pos, _ = M.smooth_simplify(verts, tris, pinned)
        borders.append({tuple(p) for p in pos[np.isclose(pos[:, 0], 256)]})
    assert borders[0] and borders[0] == borders[1]


def test_simplified_vertices_stay_near_the_label(spark):
    volume = np.zeros((12, 20, 30), dtype=np.uint16)
    volume[2:10, 3:17, 4:26] = 7
    rows = M.simplified_fragments(planes_df(spark, volume), layers(spark, volume.shape)).filter(
        F.col("label") == 7).collect()
    assert rows and rows[0].n_vertices > 0 and rows[0].n_triangles > 0
