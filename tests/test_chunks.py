"""Packed-chunk operators against brute-force numpy over the same small volumes."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.volumes import planes_df, to_array
from voxelframe.operators import chunks as ch
from voxelframe.operators import mesh as M


def pool_params(spark, method, f, size, chunk=(128, 128, 64), layer="L"):
    sizes = [-(-s // k) for s, k in zip(size, f)]
    return spark.createDataFrame(
        [(layer, method, *f, *chunk, *sizes)], ["layer_id", "method", *ch.POOL_PARAMS]
    ).select("layer_id", "method", *[F.col(c).cast("int") for c in ch.POOL_PARAMS])


def brute_pool(volume: np.ndarray, f, method: str) -> np.ndarray:
    fz, fy, fx = f[2], f[1], f[0]
    nz, ny, nx = volume.shape
    out = np.zeros((-(-nz // fz), -(-ny // fy), -(-nx // fx)), dtype=np.int64)
    for z in range(out.shape[0]):
        for y in range(out.shape[1]):
            for x in range(out.shape[2]):
                cell = volume[z * fz:(z + 1) * fz, y * fy:(y + 1) * fy, x * fx:(x + 1) * fx].ravel().astype(np.int64)
                if method == "mean":
                    out[z, y, x] = cell.sum() // cell.size
                else:
                    values, counts = np.unique(cell, return_counts=True)
                    out[z, y, x] = values[np.argmax(counts)]  # unique sorts, so ties go to the lowest label
    return out


@pytest.fixture(scope="module")
def volume():
    rng = np.random.default_rng(3)
    return rng.integers(0, 65535, size=(9, 23, 37), dtype=np.uint16)


def test_regrid_keeps_every_voxel(spark, volume):
    out = ch.regrid(planes_df(spark, volume), (16, 8, 4))
    rows = out.select("x0", "y0", "z0", "nx", "ny", "nz").collect()
    assert all(r.x0 % 16 == 0 and r.y0 % 8 == 0 and r.z0 % 4 == 0 for r in rows)
    assert len(rows) == 3 * 3 * 3
    np.testing.assert_array_equal(to_array(out, volume.shape), volume)


def test_mean_pool_matches_brute_force(spark, volume):
    params = pool_params(spark, "mean", (2, 2, 1), (37, 23, 9), chunk=(8, 4, 2))
    out = ch.pool_level(planes_df(spark, volume), params)
    np.testing.assert_array_equal(to_array(out, (9, 12, 19)), brute_pool(volume, (2, 2, 1), "mean"))


def test_mode_pool_matches_brute_force(spark):
    rng = np.random.default_rng(5)
    labels = rng.integers(0, 4, size=(6, 11, 13), dtype=np.uint16)
    params = pool_params(spark, "mode", (2, 2, 2), (13, 11, 6))
    out = ch.pool_level(planes_df(spark, labels), params)
    pooled = to_array(out, (3, 6, 7))
    np.testing.assert_array_equal(pooled, brute_pool(labels, (2, 2, 2), "mode"))
    assert set(np.unique(pooled)) <= set(np.unique(labels))


def test_small_cases(spark):
    plane = np.array([[1, 2, 3], [4, 5, 6]], dtype=np.uint16)[None]
    mean = ch.pool_level(planes_df(spark, plane), pool_params(spark, "mean", (2, 2, 1), (3, 2, 1)))
    assert to_array(mean, (1, 1, 2)).ravel().tolist() == [3, 4]
    labels = np.array([[7, 7, 0], [3, 3, 9]], dtype=np.uint16)[None]
    mode = ch.pool_level(planes_df(spark, labels), pool_params(spark, "mode", (2, 2, 1), (3, 2, 1)))
    assert to_array(mode, (1, 1, 2)).ravel().tolist() == [3, 0]


def _faces(spark, volume):
    nz, ny, nx = volume.shape
    scales = spark.createDataFrame([("L", nx, ny, nz, 1, 1, 1)],
                                   "layer_id string, size_x int, size_y int, size_z int, res_x long, res_y long, res_z long")
    return M.segment_faces(planes_df(spark, volume), scales).filter(F.col("label") == 5).collect()


def test_single_voxel_has_six_faces(spark):
    volume = np.zeros((3, 3, 3), dtype=np.uint16)
    volume[1, 1, 1] = 5
    rows = _faces(spark, volume)
    assert sum(r.n_faces for r in rows) == 6


def test_faces_do_not_depend_on_block_borders(spark):
    volume = np.zeros((1, 1, 258), dtype=np.uint16)
    volume[0, 0, 255:257] = 5
    rows = _faces(spark, volume)
    assert len(rows) == 2
    assert sum(r.n_faces for r in rows) == 10


@pytest.mark.parametrize("missing", [0, 4, 8])
@pytest.mark.parametrize("method", ["mean", "mode"])
def test_missing_plane_and_narrow_plane_stay_gaps(spark, volume, missing, method):
    labels = volume % 3 + 1 if method == "mode" else volume
    planes = planes_df(spark, labels).filter(F.col("z0") != missing)
    narrow = planes_df(spark, labels[:, :, :20]).filter(F.col("z0") == 2)
    extent = spark.createDataFrame([("L", 37, 23, 9)], "layer_id string, size_x int, size_y int, size_z int")
    fitted = ch.fit_planes(planes.filter(F.col("z0") != 2).unionByName(narrow), extent)
    boxes = ch.regrid(fitted, (128, 128, 64), extent)
    present = np.ones(labels.shape, dtype=bool)
    present[missing] = False
    present[2, :, 20:] = False

    stats = ch.chunk_stats(boxes).first()
    assert (stats.chunk_name, stats.n_voxels) == ("0-37_0-23_0-9", present.sum())
    assert stats.sum_v == labels[present].sum() and stats.min_v == labels[present].min()

    level = ch.pool_level(boxes, pool_params(spark, method, (2, 2, 2), (37, 23, 9)))
    row = level.first()
    got = np.frombuffer(row.data, dtype="<u2").reshape(row.nz, row.ny, row.nx)
    mask = ch.unpack_mask(row.present, row.nx, row.ny, row.nz)
    for z, y, x in np.ndindex(got.shape):
        cell = np.s_[2 * z:2 * z + 2, 2 * y:2 * y + 2, 2 * x:2 * x + 2]
        kept = labels[cell][present[cell]].astype(np.int64)
        assert mask[z, y, x] == bool(kept.size)
        if kept.size:
            assert got[z, y, x] == (kept.sum() // kept.size if method == "mean" else np.bincount(kept).argmax())
