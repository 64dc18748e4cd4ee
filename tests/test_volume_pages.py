"""Page-parallel decoding of 3-D files on small volumes written for the test."""

from __future__ import annotations

import datetime as dt

import numpy as np

from tests.tiffs import make_tiff
from voxelframe.functions import volume as vol
from voxelframe.session import table
from voxelframe.sources.decode import decode_volumes


def volumes_df(spark, small, files):
    schema = table(spark, small, "source_files").schema
    rows = [(p, dt.datetime(2026, 3, 1), len(c), c) for p, c in files.items()]
    return spark.createDataFrame(rows, schema)


def test_pages_decode_in_order_and_nan_rejects_the_whole_volume(spark, small):
    rng = np.random.default_rng(11)
    good = rng.integers(0, 65535, size=(5, 6, 7)).astype(np.uint16)
    floats = rng.uniform(-10, 70000, size=(3, 4, 5)).astype(np.float32)
    bad = floats.copy()
    bad[2, 1, 1] = np.nan
    files = {"/v/good.tif": make_tiff(good, ">", deflate=True), "/v/float.tif": make_tiff(floats),
             "/v/bad.tif": make_tiff(bad), "/v/cut.tif": make_tiff(good)[:200]}
    listing = volumes_df(spark, small, files)
    index = spark.createDataFrame([(f"L{i}", p, None) for i, p in enumerate(files)], "layer_id string, path string, _src string")
    rows = decode_volumes(index, listing).collect()
    by_path = {}
    for r in rows:
        by_path.setdefault(r.path, []).append(r)
    good_rows = sorted(by_path["/v/good.tif"], key=lambda r: r.z)
    assert [r.z for r in good_rows] == list(range(5))
    for r in good_rows:
        assert r.reason is None
        np.testing.assert_array_equal(vol.from_bytes(r.data, r.nx, r.ny, 1)[0], good[r.z])
    float_rows = sorted(by_path["/v/float.tif"], key=lambda r: r.z)
    expected = vol.cast_uint16(floats[1])[0]
    np.testing.assert_array_equal(vol.from_bytes(float_rows[1].data, 5, 4, 1)[0], expected)
    assert len(by_path["/v/bad.tif"]) == 3
    assert all(r.reason == "nan" and r.data is None and r.sum_v is None for r in by_path["/v/bad.tif"])
    assert all(r.reason is not None for r in by_path["/v/cut.tif"])
