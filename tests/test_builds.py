"""Image layer builds against a brute-force numpy pipeline over the same requests and files.

The pipeline here decodes each indexed plane, crops it to the layer's extent, then computes every
chunk of mips 0-4 directly: mip k is the floor of the mean of the mip-0 voxels present in each
2^k x 2^k x 1 cell, chunked 1024x1024x1 at mip 0 and 128x128x64 above.
"""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from voxelframe.functions import tiff
from voxelframe.functions import volume as vol
from voxelframe.operators import requests as R
from voxelframe.plans import jobs
from voxelframe.sources import listing as LS


def decode(content: bytes):
    try:
        _, pages = tiff.read_pages(content)
        samples = tiff.decode_page(content, pages[0])
    except tiff.TiffError:
        return None
    values, _, _, rejected = vol.cast_uint16(samples)
    return None if rejected else values


def chunk_rows(layer, mip, values, present, grid):
    """Statistics of every grid box holding at least one present voxel."""
    nz, ny, nx = values.shape
    gx, gy, gz = grid
    out = set()
    for z0 in range(0, nz, gz):
        for y0 in range(0, ny, gy):
            for x0 in range(0, nx, gx):
                box = (slice(z0, z0 + gz), slice(y0, y0 + gy), slice(x0, x0 + gx))
                m = present[box]
                if not m.any():
                    continue
                n, s, c = vol.masked_stats(values[box], m, x0, y0, z0)
                z1, y1, x1 = min(z0 + gz, nz), min(y0 + gy, ny), min(x0 + gx, nx)
                out.add((layer, mip, vol.chunk_name(x0, x1, y0, y1, z0, z1), n, s, c))
    return out


def expected_layer(layer, size, planes):
    sx, sy, sz = size
    values = np.zeros((sz, sy, sx), dtype=np.int64)
    present = np.zeros((sz, sy, sx), dtype=bool)
    for z, plane in planes.items():
        h, w = min(plane.shape[0], sy), min(plane.shape[1], sx)
        values[z, :h, :w] = plane[:h, :w]
        present[z, :h, :w] = True
    rows = chunk_rows(layer, 0, values, present, (1024, 1024, 1))
    for k in range(1, 5):
        f = 2 ** k
        ny, nx = -(-sy // f), -(-sx // f)
        sums = np.zeros((sz, ny, nx), dtype=np.int64)
        counts = np.zeros((sz, ny, nx), dtype=np.int64)
        zz, yy, xx = np.nonzero(present)
        np.add.at(sums, (zz, yy // f, xx // f), values[zz, yy, xx])
        np.add.at(counts, (zz, yy // f, xx // f), 1)
        pooled = np.where(counts > 0, sums // np.maximum(counts, 1), 0)
        rows |= chunk_rows(layer, k, pooled, counts > 0, (128, 128, 64))
    return rows


@pytest.mark.parametrize("kind, job", [("raw", jobs.build_raw_image_layer),
                                       ("stitched", jobs.build_stitched_image_layer),
                                       ("blended", jobs.build_blended_image_layer)])
def test_image_build_equals_brute_force(spark, medium, kind, job):
    t = jobs.Tables(spark, medium)
    reqs = R.accepted_requests(t.stack_jobs.filter(F.col("kind") == kind), t.source_files)
    sizes = {r.layer_id: (r.size_x, r.size_y, r.size_z)
             for r in R.effective_extents(reqs, t.source_files).collect()}
    index = LS.index_slices(reqs, t.source_files).collect()
    content = {r.path: bytes(r.content) for r in t.source_files.select("path", "content").collect()}
    expected = set()
    for layer, size in sizes.items():
        planes = {}
        for r in index:
            if r.layer_id == layer and r.z < size[2]:
                plane = decode(content[r.path])
                if plane is not None:
                    planes[r.z] = plane
        expected |= expected_layer(layer, size, planes)
    got = {tuple(r) for r in job(spark, medium).collect()}
    assert expected
    assert got == expected


def pool(values, present, f, method):
    """One level from the previous: floor(mean) or most frequent value (ties to the lowest) per cell."""
    fx, fy, fz = f
    nz, ny, nx = values.shape
    shape = (-(-nz // fz), -(-ny // fy), -(-nx // fx))
    zz, yy, xx = np.nonzero(present)
    v = values[zz, yy, xx]
    cell = np.ravel_multi_index((zz // fz, yy // fy, xx // fx), shape)
    out = np.zeros(int(np.prod(shape)), dtype=np.int64)
    counts = np.bincount(cell, minlength=out.size)
    if method == "mean":
        sums = np.zeros(out.size, dtype=np.int64)
        np.add.at(sums, cell, v)
        out = np.where(counts > 0, sums // np.maximum(counts, 1), 0)
    else:
        pairs, n = np.unique(np.stack([cell, v]), axis=1, return_counts=True)
        order = np.lexsort((pairs[1], -n, pairs[0]))
        cells, first = np.unique(pairs[0][order], return_index=True)
        out[cells] = pairs[1][order][first]
    return out.reshape(shape), (counts > 0).reshape(shape)


def cascade_layer(layer, size, planes, factors, chunks, method, flip):
    sx, sy, sz = size
    values = np.zeros((sz, sy, sx), dtype=np.int64)
    present = np.zeros((sz, sy, sx), dtype=bool)
    for z, plane in planes.items():
        h, w = min(plane.shape[0], sy), min(plane.shape[1], sx)
        values[z, :h, :w] = plane[:h, :w]
        present[z, :h, :w] = True
    if flip:
        values, present = values[:, ::-1, :], present[:, ::-1, :]
    rows = chunk_rows(layer, 0, values, present, (128, 128, 64))
    for k, (f, chunk) in enumerate(zip(factors, chunks), start=1):
        values, present = pool(values, present, f, method)
        rows |= chunk_rows(layer, k, values, present, chunk)
    return rows


FIXED = [(2, 2, 1)] + [(2, 2, 2)] * 4


@pytest.mark.parametrize("kind, job, method, flip", [
    ("corrected", jobs.build_corrected_image_layer, "mean", False),
    ("labels_adaptive", jobs.build_adaptive_label_layer, "mode", False),
    ("labels_fixed", jobs.build_fixed_label_layer, "mode", True),
])
def test_cascaded_build_equals_brute_force(spark, medium, kind, job, method, flip):
    from voxelframe.operators import pyramid as PY

    t = jobs.Tables(spark, medium)
    reqs = R.accepted_requests(t.stack_jobs.filter(F.col("kind") == kind), t.source_files)
    ext = R.effective_extents(reqs, t.source_files)
    sizes = {r.layer_id: (r.size_x, r.size_y, r.size_z) for r in ext.collect()}
    factors = {}
    for r in PY.adaptive_factors(ext.select("layer_id", "size_x", "size_y", "size_z")).orderBy("mip").collect():
        factors.setdefault(r.layer_id, []).append((r.fx, r.fy, r.fz))
    index = LS.index_slices(reqs, t.source_files).collect()
    content = {r.path: bytes(r.content) for r in t.source_files.select("path", "content").collect()}
    expected = set()
    for layer, size in sizes.items():
        planes = {r.z: decode(content[r.path]) for r in index if r.layer_id == layer and r.z < size[2]}
        planes = {z: p for z, p in planes.items() if p is not None}
        if kind == "labels_fixed":
            f, chunks = FIXED, [(128, 128, 64)] * 5
        else:
            f = factors[layer]
            chunks = [(128, 128, 64)] + [(64 * a, 64 * b, 64 * c) for a, b, c in f[1:]]
        expected |= cascade_layer(layer, size, planes, f, chunks, method, flip)
    got = {tuple(r) for r in job(spark, medium).collect()}
    assert expected
    assert got == expected


def test_progress_names_every_pending_decodable_plane(spark, small):
    got = {(r.layer_id, r.axis, r.idx): r.source_path for r in jobs.record_plane_progress(spark, small).collect()}
    pending = {(r.layer_id, r.axis, r.idx) for r in jobs.pending_planes(spark, small).collect()}
    decoded = {(r.layer_id, "z", r.z) for job in (jobs.decode_slice_planes, jobs.decode_volume_pages)
               for r in job(spark, small).collect()}
    assert {key for key, path in got.items() if path} == {p for p in pending if p in decoded or p[1] == "y"}
