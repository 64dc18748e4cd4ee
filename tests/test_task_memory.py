"""Task functions unpack a few rows at a time, however many Spark puts into a batch."""

from __future__ import annotations

import gzip
import tracemalloc

import numpy as np
import pandas as pd
import pytest

from tests.tiffs import make_tiff
from voxelframe.functions.volume import ROWS_TOGETHER
from voxelframe.operators import chunks, labels, mesh
from voxelframe.plans import jobs
from voxelframe.sources import decode, ingest, store

SLICE = dict(layer_id="a", z=0, path="p", content=make_tiff(np.ones((4, 4), dtype=np.uint16)))
PAGE = dict(layer_id="a", path="p", z=0, reason=None, width=4, height=4, dtype="<u2", compression=1, strip_sizes=[32], strips=bytes(32))
CHUNK = dict(layer_id="a", layer_path="a", path="p", mip=0, x0=0, y0=0, z0=0, x1=4, y1=4, z1=2, nx=4, ny=4, nz=2, data=bytes(64), present=None,
             content=gzip.compress(bytes(64)), size_x=5, size_y=4, size_z=2, method="mean", fx=2, fy=2, fz=1, cx=4, cy=4, cz=4, sx=2, sy=2, sz=2)


@pytest.mark.parametrize("task, row", [
    (decode._decode_slices, SLICE),
    (decode._decode_page_rows, PAGE),
    (chunks._cut_rows((4, 4, 2)), CHUNK),
    (store._read_rows, CHUNK),
    (chunks._fit_rows, CHUNK),
    (chunks._pool_pieces(False), CHUNK),
    (mesh._halo_pieces, CHUNK),
    (chunks._stats_rows, CHUNK),
])
def test_tasks_unpack_few_rows_at_once(task, row):
    tables = [len(t) for t in task(iter([pd.DataFrame([row] * 5 * ROWS_TOGETHER)]))]
    assert tables == [ROWS_TOGETHER] * 5


def test_voxels_of_a_large_plane_come_in_parts(monkeypatch):
    monkeypatch.setattr(ingest, "VOXELS_TOGETHER", 10)
    values = np.arange(32, dtype="<u2").reshape(2, 4, 4)
    tables = list(ingest._explode_voxels(iter([pd.DataFrame([CHUNK | dict(data=values.tobytes(), x0=7, y0=5, z0=3)])])))
    assert max(map(len, tables)) == 10
    assert all(values[r.z - 3, r.y - 5, r.x - 7] == r.v for r in pd.concat(tables).itertuples()) and sum(map(len, tables)) == 32


def test_well_compressed_labels_are_unpacked_by_and_by():
    row = CHUNK | dict(x1=64, y1=64, z1=64, size_x=64, size_y=64, size_z=64, content=gzip.compress(bytes(2 * 64**3)))
    tables = store._read_rows(iter([pd.DataFrame([row] * 50)]))
    assert max(sum(map(len, t.data)) for t in tables) <= ROWS_TOGETHER * 2 * 64**3


def test_labels_of_a_large_chunk_are_counted_in_parts():
    nx, ny, nz = 1024, 1024, 4
    volume = np.zeros((nz, ny, nx), dtype="<u2")
    volume[1:3, 5:900, 7:800] = 3
    chunk = pd.DataFrame([CHUNK | dict(nx=nx, ny=ny, nz=nz, x0=10, y0=20, z0=30, data=volume.tobytes())])
    tracemalloc.start()
    found = pd.concat(labels.label_rows(iter([chunk]))).set_index("label")
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 6 * volume.size
    assert found.n_voxels.to_dict() == {0: volume.size - 2 * 895 * 793, 3: 2 * 895 * 793}
    assert found.loc[3, ["x_min", "x_max", "y_min", "y_max", "z_min", "z_max"]].tolist() == [17, 809, 25, 919, 31, 32]


def test_unnamed_labels_are_counted_where_chunks_are_unpacked(spark, small):
    plan = jobs.unnamed_labels_report(spark, small)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("MapInArrow") + plan.count("MapInPandas") == 1
