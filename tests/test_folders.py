"""Folder trees, tiled pictures, connected pieces and resumed builds, on small volumes made by the tests."""

from __future__ import annotations

import struct

import numpy as np
import pytest
from voxelframe.functions import tiff
from voxelframe.functions import volume as vol
from voxelframe.operators import chunks as ch
from voxelframe.operators.components import label_components
from voxelframe.plans import jobs


def _tiled(picture: np.ndarray, side: int) -> bytes:
    """A little-endian uint16 picture in square tiles, padded with ones at the edges."""
    ny, nx = picture.shape
    padded = np.pad(picture, ((0, -ny % side), (0, -nx % side)), constant_values=1)
    tiles = [padded[y : y + side, x : x + side].astype("<u2").tobytes() for y in range(0, ny, side) for x in range(0, nx, side)]
    n, size = len(tiles), 2 * side * side
    tags = [(256, 4, nx), (257, 4, ny), (258, 3, 16), (259, 3, 1), (277, 3, 1), (322, 3, side), (323, 3, side)]
    data, lists = 8, 8 + n * size
    head = struct.pack("<2sHI", b"II", 42, lists + 8 * n)
    body = b"".join(tiles) + struct.pack(f"<{n}I", *(data + k * size for k in range(n))) + struct.pack(f"<{n}I", *[size] * n)
    entries = b"".join(struct.pack("<HHII", tag, kind, 1, value) for tag, kind, value in tags)
    entries += struct.pack("<HHII", 324, 4, n, lists) + struct.pack("<HHII", 325, 4, n, lists + 4 * n)
    return head + body + struct.pack("<H", len(tags) + 2) + entries + struct.pack("<I", 0)


def test_tiles_are_put_side_by_side():
    picture = np.arange(37 * 50, dtype=np.uint16).reshape(37, 50)
    data = _tiled(picture, 16)
    assert (tiff.decode_page(data, tiff.read_pages(data)[1][0]) == picture).all()


@pytest.mark.parametrize("grid", [(3, 4, 2), (20, 20, 20)])
def test_pieces_dont_depend_on_chunks(spark, grid):
    # A snake of label 7 winds through all rows of a plane; beside it lie two voxels that touch at an edge only.
    volume = np.zeros((3, 9, 11), dtype=np.uint16)
    volume[0, ::2] = 7
    volume[0, 1::4, -1] = volume[0, 3::4, 0] = 7
    volume[2, 0, 0] = volume[2, 1, 1] = 5
    rows = []
    for z in range(0, 3, grid[2]):
        for y in range(0, 9, grid[1]):
            for x in range(0, 11, grid[0]):
                part = volume[z : z + grid[2], y : y + grid[1], x : x + grid[0]]
                rows.append(("L", 0, x, y, z, *part.shape[::-1], vol.to_bytes(part)))
    scales = spark.createDataFrame([("L", 11, 9, 3)], "layer_path string, size_x int, size_y int, size_z int")
    found = label_components(spark.createDataFrame(rows, ch.CHUNK_SCHEMA), scales).collect()
    assert {tuple(r)[1:] for r in found} == {
        (7, 0, int((volume == 7).sum()), 0, 10, 0, 8, 0, 0), (5, 198, 1, 0, 0, 0, 0, 2, 2), (5, 210, 1, 1, 1, 1, 1, 2, 2)}


def test_a_stopped_build_goes_on_in_its_folder(spark, small):
    rows = {(r.layer_id, r.run): r for r in jobs.resume_builds_in_place(spark, small).collect()}
    layers = {layer for layer, _ in rows}
    assert any(rows[layer, 1].n_written for layer in layers) and any(rows[layer, 2].n_written for layer in layers)
    for layer in layers:
        first, second, third = (rows[layer, run] for run in (1, 2, 3))
        assert first.n_marked == first.n_written and second.n_marked == first.n_written + second.n_written
        assert third.n_written == 0 and third[3:] == second[3:]
    whole = jobs.build_stitched_image_layer(spark, small).where("mip = 0").groupBy("layer_id").sum("n_voxels", "sum_v", "checksum").collect()
    assert whole and all(tuple(r)[1:] == tuple(rows[r.layer_id, 2])[4:] for r in whole)
